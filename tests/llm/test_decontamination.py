"""Test spaced-seed decontamination against a brute-force sliding-window comparison."""

import re
from itertools import combinations

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    assert_rows,
    documents,
    prose,
)
from tests.support import session_settings, collect_tuples
from tillroll.llm import hash_filter, queries
from tillroll.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_matching_windows,
)
from tillroll.sources.literals import create_literal_df


def items(spark, rows):
    return create_literal_df(spark, rows, "item_id long, text string")


def words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def replace_words(text: str, positions) -> str:
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(text.split())
    )


@pytest.mark.parametrize("saturated", [False, True], ids=["filtered", "all joined"])
def test_matches_windows_with_at_most_two_substitutions(spark, monkeypatch, saturated):
    if saturated:
        monkeypatch.setattr(hash_filter, "_MAX_WORDS", 1)
    benchmark = [(1, prose(1, 13)), (2, prose(2, 40))]
    edits = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = [
        f"{prose(n + 9, n % 9)} {replace_words(prose(1, 13), positions)}"
        for n, positions in enumerate(edits)
    ]
    rows = list(enumerate([*texts, replace_words(prose(2, 40), range(0, 40, 5))]))

    def iter_windows(text: str):
        return enumerate(zip(*(words(text)[i:] for i in range(13))))

    expected = [
        (doc_id, item_id, start, start + 13, substitutions)
        for doc_id, text in rows
        for start, doc_window in iter_windows(text)
        for item_id, item_text in benchmark
        for _, item_window in iter_windows(item_text)
        if (substitutions := sum(a != b for a, b in zip(doc_window, item_window))) <= 2
    ]
    assert len({row[0] for row in expected}) == 1 + 13 + 78 + 1
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = find_matching_windows(documents(spark, rows), items(spark, benchmark))
        assert_rows(
            result, expected, "row.doc_id", "item_id", "start", "end", "substitutions"
        )


def test_reports_spans_and_handles_short_items_and_edge_case_rows(spark):
    long_item = prose(1, 30)
    short_item = "Über " + prose(2, 8)
    too_short_item = prose(3, 7)
    benchmark = items(
        spark,
        [
            (5, long_item),
            (4, long_item),
            (6, short_item),
            (7, too_short_item),
            (8, None),
            (None, ""),
        ],
    )
    contaminated = {
        (1, f"One two\n{long_item.upper()} three “{short_item}”"): (
            [4, 6],
            [2, 33],
            [32, 42],
        ),
        (907, f"{prose(5, 100_000)} {short_item.lower()}"): ([6], [100_000], [100_009]),
        (None, replace_words(long_item, [14])): ([4], [0], [30]),
    }
    partial_rows = [
        (4, " ".join(long_item.split()[:10])),
        (5, " ".join(long_item.split()[10:20])),
    ]
    clean_rows = [
        *EDGE_CASE_ROWS,
        (2, replace_words(short_item, [4])),
        (3, too_short_item),
        *partial_rows,
    ]
    docs = documents(spark, [*contaminated, *clean_rows], "word_spans")

    result = find_contamination(docs, benchmark)
    expected = [(row[0], True, *details) for row, details in contaminated.items()]
    expected += [(doc_id, False, [], [], []) for doc_id, _ in clean_rows]
    columns = [
        "doc_id",
        "contaminated",
        "item_ids",
        "word_spans.start",
        "word_spans.end",
    ]
    assert_rows(result, expected, *columns)
    assert_extra_columns_preserved(result)
    assert_rows(drop_contaminated(docs, benchmark), clean_rows, "doc_id", "text")
    assert drop_contaminated(docs, items(spark, [])).count() == docs.count()


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    rows = collect_tuples(queries.read_table(spark, sample_dir), "doc_id", "text")
    benchmark = collect_tuples(
        queries.read_table(spark, sample_dir, "benchmark"), "text"
    )

    def find_overlapping_docs(ngram_size: int) -> set[tuple]:
        def extract_ngrams(text: str) -> set:
            tokens = words(text)
            return set(zip(*(tokens[i:] for i in range(ngram_size))))

        benchmark_ngrams = set().union(*(extract_ngrams(text) for (text,) in benchmark))
        return {
            (doc_id,)
            for doc_id, text in rows
            if extract_ngrams(text) & benchmark_ngrams
        }

    flagged = collect_tuples(
        queries.benchmark_overlaps(spark, sample_dir).filter("contaminated"), "doc_id"
    )
    assert set() < find_overlapping_docs(13) <= set(flagged) <= find_overlapping_docs(6)
