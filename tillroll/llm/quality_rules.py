"""Rule-based filters for texts that are too short, repetitive, or unlike any known language.

A language profile holds the typical character class distribution and the relative frequencies of
the most common words. Keyword lists, symbol noise and all-caps text all have a high Jensen-Shannon
distance to every profile. Only built-in Spark expressions are used, and assessing a document
requires no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    greatest,
    length,
    lit,
    median,
    regexp_count,
    row_number,
    size,
    transform,
    try_element_at,
    when,
)

from tillroll.functions import let, named_struct
from tillroll.llm import text_statistics as statistics
from tillroll.llm.corpus import array_sum, text_or_empty, with_struct_fields
from tillroll.sources.scratch import temporarily_materialized

_UNDETERMINED_LANG = "und"


@dataclass(frozen=True)
class LanguageProfile:
    """Reference character class and word distributions for one language."""

    lang: str
    character_shares: Sequence[float]
    word_shares: dict[str, float]


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds a text must meet to pass the quality filter.

    ``max_distance`` bounds the Euclidean norm of the character and word distances, after
    correcting for the sampling noise expected in the word histogram of a text of that length.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_distance: float = 0.26
    min_characters_to_compare: int = 100
    min_terms_to_compare: int = 40


def fit_profiles(
    docs: DataFrame,
    common_words: int = 20,
    max_word_length: int = 5,
    min_documents: int = 10,
    max_languages: int = 500,
) -> list[LanguageProfile]:
    """Fit a profile for each ``lang`` from all of its documents.

    The word histogram uses short words to capture function words rather than topics. It has a bin
    for each of the top ``common_words`` words of up to ``max_word_length`` letters, and one bin for
    all other words.

    A language needs at least ``min_documents`` texts containing a letter. A null ``lang`` is
    treated as a separate language. Character shares are medians across documents, so low-quality
    outliers do not skew the profile. Profiles are embedded in the query plan, so more than
    ``max_languages`` of them raises ValueError.
    """
    texts = docs.select(coalesce("lang", lit(_UNDETERMINED_LANG)).alias("lang"), "text")
    texts = texts.filter(col("text").rlike(r"\p{L}"))
    char_shares = dict(
        _compute_median_character_shares(texts, min_documents).take(max_languages + 1)
    )
    if len(char_shares) > max_languages:
        raise ValueError(f"The column lang names more than {max_languages} languages.")
    eligible_texts = texts.filter(col("lang").isin(list(char_shares)))
    word_shares = _compute_common_word_shares(
        eligible_texts, common_words, max_word_length
    )
    return [
        LanguageProfile(
            lang,
            [share / (sum(shares) or 1) for share in shares],
            word_shares.get(lang, {}),
        )
        for lang, shares in sorted(char_shares.items())
    ]


def _compute_median_character_shares(texts: DataFrame, min_documents: int) -> DataFrame:
    shares = statistics.shares(statistics.character_histogram(col("text")))
    # Rounding caps each median's state at 1,001 distinct values, regardless of document count.
    medians = [
        median(F.round(col("shares")[index], 3))
        for index in range(len(statistics.CHARACTER_CLASSES))
    ]
    return (
        texts.select("lang", shares.alias("shares"))
        .groupBy("lang")
        .agg(array(*medians).alias("shares"), F.count("*").alias("documents"))
        .filter(col("documents") >= min_documents)
        .select("lang", "shares")
    )


def _compute_common_word_shares(
    texts: DataFrame, common_words: int, max_length: int
) -> dict[str, dict[str, float]]:
    terms = texts.select(
        "lang", explode(statistics.extract_terms(col("text"))).alias("term")
    )
    short_term = (
        when(length("term") <= max_length, col("term")).otherwise("").alias("term")
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "term"))
    with temporarily_materialized(terms.groupBy("lang", short_term).count()) as counts:
        totals = dict(counts.groupBy("lang").sum("count").collect())
        ranked = counts.filter(col("term") != "").withColumn("rank", rank)
        top_terms = ranked.filter(col("rank") <= common_words).collect()
    shares: dict[str, dict[str, float]] = {lang: {} for lang in totals}
    for lang, term, count, _ in sorted(top_terms):
        shares[lang][term] = count / totals[lang]
    return shares


def assess_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    limits: QualityLimits = QualityLimits(),
) -> DataFrame:
    """Add text statistics, distances to the nearest profile, and a ``kept`` flag to each row.

    * ``n_words`` and ``word_chars``: the number of whitespace-delimited words and their total
      length in code points.
    * ``n_symbols``: the number of characters in ``#*$%&|<>``.
    * ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: the number of words covered by a window that occurs more than once.
    * ``base_failed``: too few words, or too many in repeated windows. Null and empty texts fail.
    * ``nearest_lang``, ``character_distance`` and ``word_distance``: the best-matching profile,
      preferring those within the limits and breaking ties by name. If the text is too short for a
      meaningful histogram, that distance is null and does not count toward rejection.

    Each text is compared with every profile, so a wrong or null ``lang`` is tolerated. If its
    labelled language has no profile, only the base rules apply. Ids are not read, other columns
    and duplicate rows pass through, and empty input returns an empty DataFrame.
    """
    return with_struct_fields(docs, _build_assessment(profiles, limits))


def filter_by_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    limits: QualityLimits = QualityLimits(),
) -> DataFrame:
    """Return the rows that :func:`assess_quality` marks as kept, without adding columns."""
    return docs.filter(_build_assessment(profiles, limits)["kept"])


def _build_assessment(
    profiles: Sequence[LanguageProfile], limits: QualityLimits
) -> Column:
    text = text_or_empty()
    is_comparable = col("lang").isNull() | col("lang").isin([p.lang for p in profiles])

    def apply_rules(metrics: Column) -> Column:
        counts = metrics["counts"]
        nearest = metrics["nearest"]
        base_failed = (counts["n_words"] < limits.min_words) | (
            100 * counts["n_repeat_words"]
            > limits.max_repeat_percent * counts["n_words"]
        )
        count_fields = (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
        return named_struct(
            **{name: counts[name] for name in count_fields},
            base_failed=base_failed,
            kept=~base_failed & ~coalesce(nearest["too_far"], lit(False)),
            nearest_lang=nearest["lang"],
            character_distance=nearest["characters"],
            word_distance=nearest["words"],
        )

    metrics = named_struct(
        counts=_compute_base_counts(text, limits.repeat_window),
        nearest=when(is_comparable, _find_nearest_profile(text, profiles, limits)),
    )
    return let(metrics, apply_rules)


def _compute_base_counts(text: Column, repeat_window: int) -> Column:
    def build_counts(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": statistics.count_duplicates(
                statistics.split_nonblank_lines(text)
            ),
            "n_repeat_words": statistics.count_words_in_repeated_windows(
                words, repeat_window
            ),
        }
        return named_struct(
            **{name: value.cast("long") for name, value in counts.items()}
        )

    return let(statistics.split_words(text), build_counts)


def _find_nearest_profile(
    text: Column, profiles: Sequence[LanguageProfile], limits: QualityLimits
) -> Column:
    if not profiles:
        return lit(None).cast(
            "struct<too_far: boolean, lang: string, characters: double, words: double>"
        )
    vocabulary = sorted({word for profile in profiles for word in profile.word_shares})
    profile_array = array(*map(_profile_literal, profiles))

    def build_histograms(terms: Column) -> Column:
        return named_struct(
            n_terms=size(terms),
            characters=statistics.character_histogram(text),
            words=statistics.value_histogram(
                F.filter(terms, lambda term: term.isin(vocabulary))
            ),
        )

    return let(
        let(statistics.extract_terms(text), build_histograms),
        lambda stats: array_min(
            transform(
                profile_array,
                lambda profile: _compare_to_profile(stats, profile, limits),
            )
        ),
    )


def _profile_literal(profile: LanguageProfile) -> Column:
    shares = list(profile.word_shares.values())
    return named_struct(
        lang=lit(profile.lang),
        characters=lit(list(profile.character_shares)).cast("array<double>"),
        words=lit(list(profile.word_shares)).cast("array<string>"),
        word_shares=lit([*shares, max(1.0 - sum(shares), 0.0)]),
    )


def _compare_to_profile(
    stats: Column, profile: Column, limits: QualityLimits
) -> Column:
    """Compare a text's histograms to a profile, returning a struct that sorts best match first."""
    common_counts = transform(
        profile["words"],
        lambda word: coalesce(try_element_at(stats["words"], word), lit(0)),
    ).cast("array<long>")
    word_counts = let(
        common_counts,
        lambda counts: array_append(counts, stats["n_terms"] - array_sum(counts)),
    )
    distances = named_struct(
        characters=when(
            array_sum(stats["characters"]) >= limits.min_characters_to_compare,
            statistics.jensen_shannon_distance(
                statistics.shares(stats["characters"]), profile["characters"]
            ),
        ),
        words=when(
            stats["n_terms"] >= limits.min_terms_to_compare,
            statistics.jensen_shannon_distance(
                statistics.shares(word_counts), profile["word_shares"]
            ),
        ),
    )

    def apply_threshold(dist: Column) -> Column:
        char_dist, word_dist = (
            coalesce(dist[field], lit(0.0)) for field in ("characters", "words")
        )
        divergence = char_dist * char_dist + word_dist * word_dist
        # The expected divergence, in bits, of a random sample from the profile itself.
        noise = (
            size(profile["words"]) / (8 * log(2)) / greatest(stats["n_terms"], lit(1))
        )
        threshold = limits.max_distance**2 + when(
            dist["words"].isNotNull(), noise
        ).otherwise(0)
        return named_struct(
            too_far=divergence > threshold,
            divergence=divergence,
            lang=profile["lang"],
            characters=dist["characters"],
            words=dist["words"],
        )

    return let(distances, apply_threshold)
