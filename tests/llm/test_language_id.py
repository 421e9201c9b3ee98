from collections import Counter, defaultdict
from math import log2

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    prose,
)
from tests.support import collect_multiset, collect_tuples
from tillroll.llm import queries
from tillroll.llm.language_id import identify_language, train_language_model
from tillroll.sources.literals import create_literal_df

TRAINING_ROWS = [
    ("en", prose(1, 200)),
    *[("en", "a")] * 2,
    ("de", "der Bär läuft über die Straße und die Bären laufen"),
    ("de", ""),
    ("de", None),
    (None, "sans langue"),
]


def train(spark, rows=TRAINING_ROWS, **options):
    return train_language_model(
        create_literal_df(spark, rows, "lang string, text string"), **options
    )


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    """Return the code length in bits under byte-level prediction by partial matching (PPM).

    Uses escape method C with exclusion.
    """
    context_counts: dict[bytes, Counter] = defaultdict(Counter)
    for data in (b"\xff" * order + sample.encode() for sample in training_texts):
        for i in range(order, len(data)):
            for length in range(order + 1):
                context_counts[data[i - length : i]][data[i]] += 1

    bits, data = 0.0, b"\xff" * order + text.encode()
    for i in range(order, len(data)):
        excluded: set[int] = set()
        for counts in filter(
            None, (context_counts[data[i - n : i]] for n in range(order, -1, -1))
        ):
            total = sum(n for byte, n in counts.items() if byte not in excluded) + len(
                counts
            )
            bits -= log2(counts.get(data[i], len(counts)) / total)
            if data[i] in counts:
                break
            excluded |= counts.keys()
        else:
            bits += log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_ppm(spark, order):
    texts = ["", prose(2), "a", "die Bären", "", "漢字 \x00", ""]
    actual = train(spark, order=order).code_lengths(pa.array(texts))
    corpora = [
        [text for label, text in TRAINING_ROWS if label == lang and text]
        for lang in ("de", "en")
    ]
    expected = [
        [reference_code_length(corpus, text, order) for corpus in corpora]
        for text in texts
    ]
    assert actual == pytest.approx(np.array(expected))


def test_pruned_tree_respects_node_limit_and_probabilities_sum_to_one(spark):
    for tree in train(spark, max_nodes=200).trees.values():
        assert 0 < len(tree.grams) <= 100
        for context in (b" th", b"die", b"???"):
            ngrams = int.from_bytes(b"\x01" + context + b"\x00", "big") + np.arange(256)
            assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (1, "12 + 3 😀"), (2, "die Straße")]
    result = identify_language(documents(spark, rows, "score"), train(spark))
    predictions = collect_tuples(result, "doc_id", "text", "lang_pred", "score")
    assert len(predictions) == len(rows)
    for doc_id, text, lang, score in predictions:
        if any(char.isalpha() for char in text or ""):
            assert (
                0.5 <= score <= 1
                and lang == {2: "de", 904: "en"}.get(doc_id, lang) != "und"
            )
        else:
            assert (lang, score) == ("und", 0)
    assert_extra_columns_preserved(result)


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs = documents(spark, [(1, "same")])
    tied_model = train(spark, [("b", "same text"), ("a", "same text")])
    assert collect_tuples(
        identify_language(docs, tied_model), "lang_pred", "score"
    ) == [("a", 0.5)]
    assert collect_tuples(
        identify_language(docs, train(spark, [])), "lang_pred", "score"
    ) == [("und", 0)]


def test_held_out_accuracy_is_at_least_98_percent(spark, sample_dir):
    predictions = queries.predicted_languages(spark, sample_dir).filter("held_out")
    held_out_df = predictions.join(queries.read_table(spark, sample_dir), "doc_id")
    outcomes = collect_multiset(held_out_df, col("lang_pred") == col("lang"))
    assert outcomes[(True,)] >= 0.98 * outcomes.total() > 0
