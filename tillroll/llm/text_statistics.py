"""Per-document text statistics as column expressions. All run in the JVM without a shuffle."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_remove,
    coalesce,
    concat,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    lower,
    map_from_arrays,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillroll.functions import let, named_struct
from tillroll.llm.corpus import WHITESPACE, array_sum

# Character histogram classes, most frequent first. Unmatched characters count as symbols.
_CLASS_PATTERNS = {
    "lower": r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+",
    "space": r"[\s\p{Z}]+",
    "upper": r"[\p{Lu}\p{Lt}]+",
    "digit": r"\p{N}+",
    "punctuation": r"[\p{P}&&[^#%&*@_/\\{}]]+",
}
CHARACTER_CLASSES = (*_CLASS_PATTERNS, "symbol")


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    # Splitting on a single character uses Java's fast path, avoiding a regex match per word.
    normalized = regexp_replace(text, f"[{WHITESPACE.replace(' ', '')}]", " ")
    return array_remove(split(normalized, " "), "")


def extract_terms(text: Column) -> Column:
    """Lowercase the text and extract all sequences of letters."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}]+"), 0)


def split_nonblank_lines(text: Column) -> Column:
    """Split text into lines, dropping blank ones."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))


def count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return let(values, lambda arr: size(arr) - size(array_distinct(arr)))


def character_histogram(text: Column) -> Column:
    """Count the code points in each of :data:`CHARACTER_CLASSES`.

    Each class is counted by removing it in turn. Most text is long runs of a-z and spaces, so these
    are removed first and the slower Unicode patterns scan only the remainder.
    """

    def strip_and_count(remaining: Column, patterns: list[str]) -> Column:
        if not patterns:
            return array(length(remaining))
        return let(
            regexp_replace(remaining, patterns[0], ""),
            lambda stripped: concat(
                array(length(remaining) - length(stripped)),
                strip_and_count(stripped, patterns[1:]),
            ),
        )

    def count_classes(parts: Column) -> Column:
        remaining = parts["rest"]
        n_spaces = parts["spaces"]
        ascii_counts = array(
            octet_length(text) - octet_length(remaining) - n_spaces, n_spaces
        )
        other_counts = strip_and_count(remaining, list(_CLASS_PATTERNS.values()))
        return zip_with(
            other_counts, ascii_counts, lambda x, y: x + coalesce(y, lit(0))
        )

    parts = named_struct(
        rest=regexp_replace(text, f"[{string.ascii_lowercase} ]+", ""),
        spaces=octet_length(text) - octet_length(replace(text, lit(" "), lit(""))),
    )
    return let(parts, count_classes)


def value_histogram(values: Column) -> Column:
    """Return a map from value to count. Intended for low-cardinality arrays."""

    def count_runs(sorted_values: Column) -> Column:
        distinct = array_distinct(sorted_values)
        starts = transform(distinct, lambda value: array_position(sorted_values, value))
        return map_from_arrays(distinct, _compute_gaps(starts, size(sorted_values) + 1))

    return let(sort_array(values), count_runs)


def count_words_in_repeated_windows(words: Column, width: int) -> Column:
    """Count the words covered by any ``width``-word window that occurs more than once.

    Windows are compared by 64-bit hash. If any repeat, they are sorted to make duplicates adjacent.
    Longs sort much faster than structs, so candidates are first prefiltered on 32 bits of the hash.
    """

    def count_covered_words(hashes: Column) -> Column:
        packed = transform(hashes, lambda h, start: shiftleft(h, 32) + start)
        candidate_starts = transform(
            _find_duplicates_by_key(packed, lambda entry: shiftright(entry, 32)),
            lambda entry: entry.bitwiseAND(2**31 - 1).cast("int"),
        )
        windows = transform(
            candidate_starts,
            lambda start: named_struct(hash=hashes[start], start=start),
        )
        duplicates = _find_duplicates_by_key(windows, lambda window: window["hash"])
        gaps = _compute_gaps(sort_array(duplicates["start"]), size(hashes) + width)
        n_covered = array_sum(transform(gaps, lambda gap: least(gap, lit(width))))
        return when(count_duplicates(hashes) > 0, n_covered).otherwise(0)

    return let(hash_windows(words, width), count_covered_words)


def hash_windows(words: Column, width: int) -> Column:
    """Hash each sliding window of ``width`` words, building up the width by repeated doubling."""

    def make_combiner(offset: int):
        return lambda arr: zip_with(
            arr,
            F.slice(arr, offset + 1, size(arr)),
            lambda left, right: xxhash64(left, right),
        )

    hashes = words if width > 1 else transform(words, lambda word: xxhash64(word))
    current_width = 1
    while current_width < width:
        offset = min(current_width, width - current_width)
        hashes = let(hashes, make_combiner(offset))
        current_width = current_width + offset
    return let(
        hashes, lambda arr: F.slice(arr, 1, greatest(size(arr) - width + 1, lit(0)))
    )


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return all values with a duplicate key. Sorting the values must also order them by key."""

    def keep_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: (key(value) == key(get(sorted_values, i - 1)))
            | (key(value) == key(get(sorted_values, i + 1))),
        )

    return let(sort_array(values), keep_duplicates)


def _compute_gaps(positions: Column, end: Column) -> Column:
    """Return the distance from each sorted position to the next, or to ``end`` for the last."""
    return let(
        positions,
        lambda arr: transform(arr, lambda pos, i: coalesce(get(arr, i + 1), end) - pos),
    )


def shares(counts: Column) -> Column:
    """Normalize counts to fractions of their sum, returning zeros if the sum is zero."""

    def normalize(arr: Column) -> Column:
        total = greatest(array_sum(arr), lit(1))
        return let(
            total, lambda denominator: transform(arr, lambda count: count / denominator)
        )

    return let(counts, normalize)


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance between distributions: 0 if equal, 1 if disjoint."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    terms = zip_with(left, right, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2)
    return sqrt(greatest(array_sum(terms, "double"), lit(0.0)))
