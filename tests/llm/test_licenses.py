import re
import textwrap
from itertools import accumulate
from random import Random

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    assert_rows,
    documents,
    prose,
)
from tests.support import get_executed_plan, collect_tuples
from tillroll.llm import queries
from tillroll.llm.license_templates import Template, default_templates
from tillroll.llm.licenses import scan_licenses


def test_each_embedded_template_is_matched_over_similar_templates(spark):
    templates = default_templates()
    rewrapped = (
        "\n# ".join(textwrap.wrap(template.text.upper(), 50)) for template in templates
    )
    rows = [
        (n, f"{prose(n)}\n{text}\n{prose(n + 1)}") for n, text in enumerate(rewrapped)
    ]
    expected = [
        (n, [template.license], template.category, 1.0)
        for n, template in enumerate(templates)
    ]
    result = scan_licenses(documents(spark, rows))
    assert_rows(result, expected, "doc_id", "licenses", "category", "dice")


def test_handles_reworded_multiple_and_missing_notices(spark):
    mit_text = max(
        (
            template.text
            for template in default_templates()
            if template.license == "MIT"
        ),
        key=len,
    )
    cases = {
        mit_text.replace("AUTHORS OR COPYRIGHT HOLDERS", "MAKERS"): (
            ["MIT"],
            "permissive",
        ),
        "Code licenced under the MIT Licence": (["MIT"], "permissive"),
        "Released under the ISC License. Photos: licensed under CC BY-NC 4.0": (
            ["CC-BY-NC-4.0", "ISC"],
            "restricted",
        ),
        "This little tool is released under the MIT License and comes with no support at all": (
            ["MIT"],
            "permissive",
        ),
        "<p>Copyright 2020 the makers, all rights reserved, printed on good paper</p>": (
            ["All-Rights-Reserved"],
            "proprietary",
        ),
        "/* SPDX-License-Identifier: GPL-2.0-or-later */ int main(void)": (
            ["GPL-2.0"],
            "copyleft",
        ),
        "SPDX-License-Identifier: Example": ([], None),
        "Released under the Example License.": ([], None),
        "They read the MIT license aloud and were released under guard.": ([], None),
    }
    result = scan_licenses(documents(spark, list(enumerate(cases))))
    expected = [(text, *labels) for text, labels in cases.items()]
    assert_rows(result, expected, "text", "licenses", "category")


def test_size_pruning_matches_brute_force(spark):
    rng = Random(2)
    template_words = [f"w{n}" for n in range(20)]

    def extract_bigrams(words: list[str]) -> set:
        return set(zip(words, words[1:]))

    def compute_best_dice(text: str) -> float | None:
        words = text.split()
        template = extract_bigrams(template_words)
        line_breaks = {0, *accumulate(len(line.split()) for line in text.split("\n"))}
        starts = line_breaks | {
            i for i in range(len(words)) if words[i : i + 2] == template_words[:2]
        }
        ends = line_breaks | {
            i + 2 for i in range(len(words)) if words[i : i + 2] == template_words[-2:]
        }
        candidates = (
            extract_bigrams(words[start:end]) for start in starts for end in ends
        )
        best = max(
            2 * len(bigrams & template) / (len(bigrams) + len(template))
            for bigrams in candidates
        )
        return best if best >= 0.7 else None

    def make_noisy_text() -> str:
        words = [word for word in template_words if rng.random() < 0.9]
        for n in range(rng.randrange(12)):
            words.insert(
                rng.choice([0, len(words), rng.randrange(len(words))]), f"x{n}"
            )
        return "".join(word + rng.choice("    \n") for word in words)

    rows = [(n, make_noisy_text()) for n in range(200)]
    result = scan_licenses(
        documents(spark, rows), [Template("T", "own", " ".join(template_words))], 70
    )
    expected = [(n, compute_best_dice(text)) for n, text in rows]
    assert 40 < sum(dice is None for _, dice in expected) < 160
    assert_rows(result, expected, "doc_id", "dice")


def test_handles_edge_case_rows_ties_and_empty_template_list(spark):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (1, "Free for all.\n" * 2_000)], "license"
    )
    templates = [
        Template(name, "own", text)
        for name, text in zip("BAC", ["free for all"] * 2 + [""])
    ]
    result = scan_licenses(docs, templates)
    expected = [(doc_id, None, []) for doc_id, _ in EDGE_CASE_ROWS] + [(1, "A", ["A"])]
    assert_rows(result, expected, "doc_id", "license", "licenses")
    assert_extra_columns_preserved(result)
    assert set(collect_tuples(scan_licenses(docs, []), "license")) == {(None,)}


def test_query_detects_license_notices_without_shuffle_or_python_udfs(
    spark, sample_dir
):
    result = queries.stated_licenses(spark, sample_dir)
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(result))
    rows = collect_tuples(queries.read_table(spark, sample_dir), "doc_id", "text")
    expected = [
        (doc_id, bool(re.search("(?i)license|rights", text))) for doc_id, text in rows
    ]
    assert_rows(result, expected, "doc_id", result["license"].isNotNull())
