"""Substring and fuzzy matching using equi-joins to avoid all-pairs comparisons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    contains,
    explode,
    inline,
    length,
    levenshtein,
    lit,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tillroll.operators.joins import join_lookup, bloom_prefilter


def generate_candidate_substrings(
    texts: DataFrame, needles: DataFrame, keys: Sequence[str] = (), min_needles: int = 1
) -> DataFrame:
    """Explode ``texts`` into one row per substring of ``text`` that may match a ``needle``.

    Joining the result to ``needles`` on ``keys`` and ``needle`` yields exactly the needles that
    each text contains, possibly with duplicates. Keys with fewer than ``min_needles`` rows in
    ``needles`` are skipped.

    Testing every needle against every text would be quadratic for a key with many of both, so each
    text is joined only to the distinct needle lengths for its key. Lengths with one or two needles,
    which covers nearly all keys, use a direct ``contains`` check. Other lengths emit every sliding
    window of that length. Without keys, most lengths use sliding windows, so a map-side Bloom
    filter on the needles drops nearly all non-matching windows.
    """
    # Byte offsets allow constant-time access, and UTF-8 only matches on character boundaries.
    needle = col("needle").cast("binary")
    text = col("_bytes")
    encoded = texts.withColumn("_bytes", col("text").cast("binary"))
    width, low, high, count = map(col, ("_width", "_low", "_high", "_needles"))
    # Pre-aggregate by key and length, so that a hot key sends only a few rows to its task.
    lengths = needles.groupBy(*keys, length(needle).alias("_width")).agg(
        F.min(needle).alias("_low"),
        F.max(needle).alias("_high"),
        F.count("*").alias("_needles"),
    )
    if min_needles > 1:
        key_total = F.sum(count).over(Window.partitionBy(*keys))
        lengths = lengths.withColumn("_of_key", key_total).filter(
            col("_of_key") >= min_needles
        )
    if keys:
        probes = join_lookup(encoded, lengths, keys)
    else:
        all_lengths = lengths.agg(
            collect_list(struct(width, low, high, count))
        ).scalar()
        probes = encoded.withColumn("_lengths", all_lengths).select(
            "*", inline("_lengths")
        )

    use_contains = (low == high) | (count == 2)
    pos = col("_place")
    max_pos = (
        when(low == high, 1).when(use_contains, 2).otherwise(length(text) - width + 1)
    )
    candidate = (
        when(~use_contains, text.substr(pos, width)).when(pos == 1, low).otherwise(high)
    )
    candidates = (
        probes.withColumn(
            "_place", explode(when(max_pos >= 1, sequence(lit(1), max_pos)))
        )
        .filter(~use_contains | contains(text, candidate))
        .select(*texts.columns, candidate.cast("string").alias("needle"))
    )
    return candidates if keys else bloom_prefilter(candidates, needles, "needle")


def find_one_edit_pairs(df: DataFrame, column: str) -> DataFrame:
    """Find all pairs of values ``a < b`` with a Levenshtein distance of 1.

    Each value is expanded into patterns with a wildcard replacing one character or inserted at one
    position. Two values are one edit apart if and only if they share a pattern, so the patterns
    produce no false candidates, and the number of values per pattern is bounded by alphabet size.
    """
    value = col(column)
    wildcard_pos = col("_hole")
    prefix = value.substr(lit(1), shiftright(wildcard_pos, 1))
    suffix = value.substr(shiftright(wildcard_pos + 1, 1) + 1, length(value))
    patterns = (
        df.select(column)
        .distinct()
        .withColumn("_hole", explode(sequence(lit(0), length(value) * 2)))
        .select(xxhash64(prefix, suffix).alias("_pattern"), column)
    )
    pairs = patterns.toDF("_pattern", "a").join(
        patterns.toDF("_pattern", "b"), "_pattern"
    )
    # Patterns are joined by hash, so verify the edit distance to rule out collisions.
    is_match = (col("a") < col("b")) & (levenshtein("a", "b", 1) == 1)
    return pairs.filter(is_match).select("a", "b").distinct()
