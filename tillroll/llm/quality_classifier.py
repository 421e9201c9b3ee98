"""Score document quality with a small ensemble of weighted rules over text statistics.

The model is small enough to inspect with ``print``. It compiles to a single column expression, so
scoring a corpus takes one scan with no shuffle or Python worker.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    exp,
    get,
    greatest,
    length,
    lit,
    right,
    size,
    when,
    xxhash64,
)

from tillroll.functions import let, named_struct
from tillroll.llm import text_statistics as statistics
from tillroll.llm.corpus import (
    array_sum,
    sample_by_hash,
    text_or_empty,
    with_struct_fields,
)
from tillroll.llm.rule_fitting import RuleEnsemble, fit_rule_ensemble


def extract_text_features(text: Column) -> Column:
    """Return a struct of text features for the rules to test. Ratios over empty input are 0."""

    def safe_ratio(numerator: Column, values: Column) -> Column:
        return numerator / greatest(size(values), lit(1))

    def fraction_matching(values: Column, predicate) -> Column:
        return safe_ratio(size(F.filter(values, predicate)), values)

    def compute_features(parsed_text: Column) -> Column:
        words = parsed_text["words"]
        lines = parsed_text["lines"]
        char_classes = enumerate(statistics.CHARACTER_CLASSES)
        trigrams = statistics.hash_windows(words, 3)
        return named_struct(
            n_words=size(words).cast("double"),
            word_length=safe_ratio(length(concat_ws("", words)), words),
            words_per_line=safe_ratio(size(words), lines),
            short_word_share=fraction_matching(
                words, lambda word: length(word).between(2, 3)
            ),
            echoed_word_share=fraction_matching(
                words, lambda word, i: word == get(words, i - 1)
            ),
            repeated_word_share=safe_ratio(statistics.count_duplicates(words), words),
            repeated_triple_share=safe_ratio(
                statistics.count_duplicates(trigrams), words
            ),
            repeated_line_share=safe_ratio(statistics.count_duplicates(lines), lines),
            ended_line_share=fraction_matching(
                lines, lambda line: right(line, lit(2)).rlike("[.!?]")
            ),
            **{
                f"{name}_share": parsed_text["characters"][index]
                for index, name in char_classes
            },
        )

    parsed_text = named_struct(
        words=statistics.split_words(text),
        lines=statistics.split_nonblank_lines(text),
        characters=statistics.shares(statistics.character_histogram(text)),
    )
    return let(parsed_text, compute_features)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    trees: int = 40,
    depth: int = 3,
    penalty: float = 0.001,
) -> RuleEnsemble:
    """Train a rule ensemble on the texts in ``docs`` and the 0/1 ``quality`` column of ``labels``.

    At most ``max_examples`` labelled documents are sampled by hash, and their features, not their
    texts, are collected to the driver. A larger lasso ``penalty`` produces fewer rules.

    Labels with a null ID, a value other than 0 or 1, or no matching document are ignored, and
    duplicate rows count once. An ID with both labels or multiple texts yields one example per
    combination. Unless both classes are present, every text gets the same score, which is 0.5 if
    there are no examples.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    sampled_labels = sample_by_hash(
        valid_labels.select("doc_id", "quality"), max_examples
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "quality",
            extract_text_features(text_or_empty()).alias("features"),
        )
        .distinct()
        .orderBy(xxhash64("doc_id", "quality", "features"))
        .limit(max_examples)
        .toArrow()
    )
    features = examples["features"].combine_chunks()
    feature_arrays = {
        field.name: features.field(field.name).to_numpy() for field in features.type
    }
    targets = examples["quality"].to_numpy().astype(float)
    return fit_rule_ensemble(feature_arrays, targets, trees, depth, penalty)


def compile_rules(model: RuleEnsemble, features: Column) -> Column:
    """Compile the model to an expression for the probability of label 1, given a feature struct."""

    def compute_log_odds(feature_struct: Column) -> Column:
        contributions = [
            when(
                reduce(and_, (condition.holds(feature_struct) for condition in rule)),
                weight,
            ).otherwise(0.0)
            for rule, weight in model.rules
        ]
        return array_sum(array(lit(model.intercept), *contributions), "double")

    return 1 / (1 + exp(-let(features, compute_log_odds)))


def score_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.5
) -> DataFrame:
    """Add a ``score`` in [0, 1] and ``predicted``, which is 1 if ``score >= threshold``, else 0.

    Only ``text`` is read. Null and empty texts are scored normally, with all features equal to 0.
    Other columns and duplicate rows are preserved, and empty input produces empty output.
    """
    score = compile_rules(model, extract_text_features(text_or_empty()))
    return with_struct_fields(
        docs,
        let(
            score,
            lambda value: named_struct(
                score=value, predicted=(value >= threshold).cast("int")
            ),
        ),
    )
