"""Test PII detection and redaction. All addresses, numbers and usernames here are synthetic."""

import hashlib
import re

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    assert_rows,
    documents,
)
from tests.support import collect_tuples
from tillroll.llm import pii, queries
from tillroll.llm.mentions import BASE_KINDS, find_base_spans
from tillroll.sources.literals import create_literal_df

TEXT_FRAGMENTS = [*"ab_.@-+ ()019é😀", "255", "256", "10.0.0", "x@y.z"]
TEXT_FRAGMENTS += ["4111 1111 1111 1111", "+1 (555) 01"]


def digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text: str) -> bool:
    weighted = (digit * (1 + i % 2) for i, digit in enumerate(reversed(digits(text))))
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda t: 14 <= len(digits(t)) <= 19 and passes_luhn(t),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 10 <= len(digits(text)) <= 15),
}


def find_reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1_500, deadline=None, derandomize=True)
@example(
    "a@b.c_d@e.f @g.h@i.j 1.2.3.4.5.6.7.8 999.1.2.3.4 0001.2.3.4 ++1 555 010 9999."
)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert sorted(find_base_spans(text)) == sorted(find_reference_spans(text))


def test_bootstrap_iteratively_learns_patterns_and_identifiers(spark):
    texts = [f"Please reach me at user{n}@example.org" for n in range(30)]
    texts += [f"REACH ME AT: kim_{n}." for n in range(6)]
    texts += [f"posted by kim_{n}" for n in range(6)]
    texts += ["posted by lee_99", "😀 thanks, lee_99!", "reach me at home"]
    texts += [f"the 10.0.0.{n}" for n in range(4)] + [
        "the cat and the dog and the bird"
    ] * 3
    texts += ["the model_7", *["signed copy@example.org"] * 9, "signed form_12"]
    texts += [f"look at {word}" for word in ["this"] * 40 + ["page_101"]]
    docs = documents(spark, list(enumerate(texts)))

    extraction = pii.bootstrap(docs)
    assert sorted(
        collect_tuples(extraction.patterns, "step", "side", "phrase", "confidence")
    ) == [
        (1, "before", "me at", pytest.approx(30 / 38)),
    ]
    relaxed_extraction = pii.bootstrap(docs, min_confidence=0.55)
    assert set(
        collect_tuples(relaxed_extraction.patterns.filter("step = 2"), "phrase")
    ) == {("by",), ("posted by",)}
    annotated_df = pii.mark_personal_data(docs, relaxed_extraction)
    redacted = dict(
        collect_tuples(annotated_df, "text", pii.redact(col("text"), col("spans")))
    )
    assert redacted["REACH ME AT: kim_0."] == "REACH ME AT: <EMAIL>."
    assert redacted["😀 thanks, lee_99!"] == "😀 thanks, <EMAIL>!"
    for clean_text in (
        "reach me at home",
        "the model_7",
        "signed form_12",
        "look at page_101",
    ):
        assert redacted[clean_text] == clean_text


def test_bootstrap_learns_new_pii_type_from_custom_seeds(spark):
    docs = documents(spark, [(n, f"badge B-100{n}") for n in range(6)])
    seeds = [(f"B-100{n}", "badge") for n in range(5)] + [(None, None)]
    extraction = pii.bootstrap(
        docs, create_literal_df(spark, seeds, "value string, kind string")
    )
    spans = collect_tuples(
        pii.mark_personal_data(docs, extraction), "spans.kind", "spans.base"
    )
    assert spans == [(["badge"], [False])] * 6


def test_handles_edge_case_rows_and_overlapping_spans(spark):
    overlapping = "+4111111111111111@example.org!"
    long_text = "7" * 300_000 + " a@b" * 50_000
    rows = [*EDGE_CASE_ROWS, *[(None, overlapping)] * 2, (907, f"{long_text} 10.0.0.1")]
    docs = documents(spark, rows, "spans")
    annotated_df = pii.mark_personal_data(docs, pii.bootstrap(docs))
    expected = [(*row, []) for row in EDGE_CASE_ROWS]
    expected += [
        *[(None, "<EMAIL>!", ["email", "card"])] * 2,
        (907, f"{long_text} <IP>", ["ip"]),
    ]
    assert_rows(
        annotated_df,
        expected,
        "doc_id",
        pii.redact(col("text"), col("spans")),
        "spans.kind",
    )
    assert_extra_columns_preserved(annotated_df)


def test_query_reports_base_spans(spark, sample_dir):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = find_reference_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_KINDS]
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
            0,
        )

    rows = collect_tuples(queries.read_table(spark, sample_dir), "doc_id", "text")
    assert_rows(
        queries.personal_data(spark, sample_dir),
        [build_expected_row(*row) for row in rows],
    )
