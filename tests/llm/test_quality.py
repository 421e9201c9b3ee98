"""Tests for the quality rules and the rule ensemble, using deliberately corrupted texts."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    assert_rows,
    run_reference_sql,
    documents,
    prose,
)
from tests.support import (
    assert_same_rows,
    collect_multiset,
    get_executed_plan,
    collect_tuples,
)
from tillroll.llm import queries
from tillroll.llm.corpus import text_or_empty
from tillroll.llm.quality_classifier import (
    score_quality,
    extract_text_features,
    train_quality_model,
)
from tillroll.llm.quality_rules import assess_quality, fit_profiles, filter_by_quality
from tillroll.llm.rule_fitting import fit_rule_ensemble
from tillroll.llm.text_statistics import character_histogram, jensen_shannon_distance
from tillroll.sources.literals import create_literal_df

TEXT_CORRUPTIONS = {
    "keywords": lambda text: " | ".join(word for word in text.split() if len(word) > 5),
    "symbols": lambda text: text.replace(" ", "### "),
    "shouting": lambda text: text.upper(),
}
BASE_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@pytest.fixture(scope="module")
def profiles(spark):
    return fit_profiles(documents(spark, [(n, prose(n, 200)) for n in range(30)]))


def reference_base_counts(text: str | None) -> tuple:
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    ngram_starts: dict[tuple, list[int]] = {}
    for start in range(len(words) - 7):
        ngram_starts.setdefault(tuple(words[start : start + 8]), []).append(start)
    repeated_positions = {
        start + n
        for starts in ngram_starts.values()
        if starts[1:]
        for start in starts
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_base_counts_match_reference_on_boundaries_and_edge_cases(spark, profiles):
    repeated_phrase = "a b c d e f g h i"
    texts = [
        "x " * 8,
        "x " * 9,
        prose(1, 19),
        prose(1, 20),
        "<a>\n \n \n<a>\n<a>\r\n<A>",
    ]
    texts += [
        f"{repeated_phrase} {prose(2, filler_length)} {repeated_phrase}"
        for filler_length in (41, 42)
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    assessed_df = assess_quality(documents(spark, rows, "kept"), profiles)
    expected = [(doc_id, *reference_base_counts(text)) for doc_id, text in rows]
    assert_rows(assessed_df, expected, "doc_id", *BASE_COLUMNS, "base_failed")
    assert assessed_df.filter(col("kept").eqNullSafe(col("base_failed"))).isEmpty()
    assert_extra_columns_preserved(assessed_df)


def test_histograms_reject_corrupted_texts_that_pass_base_rules(spark, profiles):
    texts = [
        prose(50, 400),
        *(corrupt(prose(50, 400)) for corrupt in TEXT_CORRUPTIONS.values()),
    ]
    docs = documents(spark, list(enumerate(texts)))
    assert collect_multiset(assess_quality(docs, profiles), "base_failed") == {
        (False,): 4
    }
    assert collect_tuples(filter_by_quality(docs, profiles), "doc_id") == [(0,)]
    assert filter_by_quality(docs, []).count() == 4
    assert (
        filter_by_quality(docs.withColumn("lang", lit("rare")), profiles).count() == 4
    )


def test_short_texts_skip_histogram_checks(spark, profiles):
    letters = " ".join("ABCDEFGHIJKLMNOPQRSTU")
    assessed_df = assess_quality(documents(spark, [(1, letters)]), profiles)
    assert collect_tuples(
        assessed_df, "kept", "character_distance", "word_distance"
    ) == [(True, None, None)]


def test_jensen_shannon_distance_and_character_histogram(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distance_cols = [
        jensen_shannon_distance(lit(left), lit(right)) for left, right in pairs
    ]
    histogram_col = character_histogram(lit("Éa漢 42,#😀"))
    *distances, histogram = spark.range(1).select(*distance_cols, histogram_col).first()
    assert distances == pytest.approx([0, 1, 0.5579230])
    assert histogram == [2, 1, 1, 2, 1, 2]


def test_quality_verdicts_match_reference_sql_and_labels(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    expected = run_reference_sql(sample_dir, "base_quality_counts")
    assert_same_rows(verdicts_df.select(*expected.column_names), expected)
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(verdicts_df))
    labelled_df = verdicts_df.join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    outcome_counts = collect_multiset(
        labelled_df, "quality", "kept", col("n_words") >= 20
    )
    assert outcome_counts[1, False, True] <= 0.01 * outcome_counts[1, True, True]
    assert outcome_counts[0, True, True] <= 0.1 * outcome_counts[0, False, True]


def test_lasso_recovers_conjunction_and_excludes_noise_feature():
    rng = np.random.default_rng(1)
    features = {name: rng.random(3_000) for name in ("a", "b", "noise")}
    labels = ((features["a"] > 0.3) & (features["b"] <= 0.6)).astype(float)
    model = fit_rule_ensemble(features, labels, trees=30, depth=2, penalty=0.01)
    rule, weight = model.rules[0]
    assert weight > 0 and len(model.rules) < 10
    assert [
        (condition.feature, condition.above, round(condition.threshold, 1))
        for condition in rule
    ] == [
        ("a", True, 0.3),
        ("b", False, 0.6),
    ]


def test_compiled_rules_match_model_scores_on_edge_cases(spark):
    transforms = [str] * 3 + list(TEXT_CORRUPTIONS.values())
    rows = [(n, transforms[n % 6](prose(n))) for n in range(120)]
    docs = documents(spark, [*rows, *EDGE_CASE_ROWS], "score")
    invalid_labels = [(None, 1), (100, None), (101, 7), (5_000, 0)]
    labels = [(n, int(n % 6 < 3)) for n in range(90)] * 2 + invalid_labels
    model = train_quality_model(
        docs, create_literal_df(spark, labels, "doc_id long, quality int")
    )

    scored_df = score_quality(docs, model)
    actual = collect_tuples(
        scored_df,
        "doc_id",
        extract_text_features(text_or_empty()),
        "score",
        "predicted",
    )
    assert len(actual) == len(rows) + len(EDGE_CASE_ROWS)
    for doc_id, features, score, predicted in actual:
        active_weights = [
            w
            for rule, w in model.rules
            if all(condition.holds(features) for condition in rule)
        ]
        assert score == pytest.approx(
            1 / (1 + np.exp(-model.intercept - sum(active_weights)))
        )
        assert doc_id not in range(90, 120) or predicted == (doc_id % 6 < 3)
    assert_extra_columns_preserved(scored_df)


@pytest.mark.parametrize(
    "marks, score", [([], 0.5), ([(1, 1)], 0.75), ([(1, 1), (1, 0)], 0.5)]
)
def test_uninformative_labels_produce_constant_score(spark, marks, score):
    docs = documents(spark, [(1, prose(1)), (2, None)])
    model = train_quality_model(
        docs, create_literal_df(spark, marks, "doc_id long, quality int")
    )
    assert (
        collect_tuples(score_quality(docs, model), "score")
        == [(pytest.approx(score),)] * 2
    )


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    scores_df = queries.quality_scores(spark, sample_dir)
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(scores_df))
    labels_df = queries.read_table(spark, sample_dir, "labels")
    held_out_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    outcome_counts = collect_multiset(held_out_df, col("predicted") == col("quality"))
    assert outcome_counts[(True,)] >= 0.97 * outcome_counts.total() > 0
