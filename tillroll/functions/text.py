"""Text normalization for brand names, codes and receipt item descriptions."""

import string
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    btrim,
    coalesce,
    concat,
    contains,
    get,
    java_method,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    split,
    translate,
    upper,
    when,
)

from tillroll.functions import ColumnOrName, as_column
from tillroll.schemas import CONSUMER, ITEM_NOT_FOUND, UNKNOWN

# ASCII whitespace: codes 9 to 13 and 28 to 32.
_WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f "
# Java matches an enumerated character class with one table lookup, many times faster than ranges.
_ALPHANUMERIC = string.ascii_letters + string.digits


def decompose(text: ColumnOrName) -> Column:
    """Apply Unicode NFKD using Spark's bundled ICU library. ASCII-only text skips the call."""
    text = as_column(text)
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), text, lit(True)
    )
    return when(_has_non_ascii(text), decomposed).otherwise(text)


def normalize_text(text: ColumnOrName) -> Column:
    """Reduce text to ASCII letters, digits and inner whitespace, replacing ``&`` with ``and``.

    Accents are stripped, symbols such as the trademark sign become letters, and case is preserved.
    Null or empty input returns null; input with no retained characters returns an empty string.
    """
    text = as_column(text)
    expanded = replace(decompose(text), lit("&"), lit("and"))
    cleaned = regexp_replace(expanded, f"[^{_ALPHANUMERIC}{_WHITESPACE}]+", "")
    return when(text != "", btrim(cleaned, lit(_WHITESPACE)))


def words(text: ColumnOrName) -> Column:
    """Split text into uppercase ASCII alphanumeric tokens, preserving their order."""
    cleaned = upper(regexp_replace(text, f"[^{_ALPHANUMERIC} ]+", " "))
    return array_remove(split(cleaned, " "), "")


def unaccented_words(text: ColumnOrName) -> Column:
    """Strip accents, then tokenize with :func:`words`."""
    text = as_column(text)
    without_symbols = regexp_replace(text, r"\p{So}", " ")
    unaccented = regexp_replace(decompose(without_symbols), r"\p{M}", "")
    return words(when(_has_non_ascii(text), unaccented).otherwise(text))


def consonants(word: ColumnOrName) -> Column:
    """Abbreviate an uppercase word as receipts do, removing vowels after the first letter."""
    word = as_column(word)
    suffix = word.substr(lit(2), length(word))
    return concat(F.substring(word, 1, 1), translate(suffix, "AEIOU", ""))


def contains_ignore_case(text: ColumnOrName, substring: Column) -> Column:
    """Check whether ``text`` contains the literal ``substring``, ignoring case."""
    return contains(lower(text), lower(substring))


def first_keyword_index(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Return the zero-based index in ``keywords`` of the first one found in ``text``, or -1."""
    # Evaluating all keywords without short-circuiting lets Spark lowercase the text only once.
    matches = array(*[contains_ignore_case(text, lit(keyword)) for keyword in keywords])
    return array_position(matches.cast("array<boolean>"), True).cast("int") - 1


def label_by_keywords(text: ColumnOrName, rules: Iterable[tuple[str, str]]) -> Column:
    """Return the label of the first matching ``(keyword, label)`` rule, defaulting to ``text``."""
    rules = list(rules)
    labels = array(*[lit(label) for _, label in rules]).cast("array<string>")
    match_index = first_keyword_index(text, [keyword for keyword, _ in rules])
    return coalesce(get(labels, match_index), as_column(text))


def recode_values(value: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Replace values using ``mapping``, leaving unmapped values and nulls unchanged."""
    value = as_column(value)
    return coalesce(*[when(value == old, new) for old, new in mapping.items()], value)


def derive_brand_code(code: ColumnOrName, name: ColumnOrName) -> Column:
    """Return the normalized code, or the uppercased name if the code is missing or all digits."""
    code = as_column(code)
    has_non_digit = code.rlike(r"\P{Nd}")
    return when(has_non_digit, normalize_text(code)).otherwise(
        upper(normalize_text(name))
    )


def derive_category_code(code: ColumnOrName, category: ColumnOrName) -> Column:
    """Return the code, or the uppercased category if missing, replacing spaces with underscores."""
    code = as_column(code)
    resolved_code = when(code != "", code).otherwise(upper(normalize_text(category)))
    return replace(resolved_code, lit(" "), lit("_"))


def normalize_role() -> Column:
    """Return the consumer role. It is the data model's only role, so staff accounts get it too."""
    return lit(CONSUMER)


def is_valid_barcode(barcode: ColumnOrName) -> Column:
    """Check that a barcode is not null, empty or the placeholder."""
    return ~as_column(barcode).isin("", UNKNOWN)


def is_valid_description(description: ColumnOrName) -> Column:
    """Check that a description is not null, empty or the placeholder."""
    return ~as_column(description).isin("", ITEM_NOT_FOUND)


def _has_non_ascii(text: Column) -> Column:
    return octet_length(text) > length(text)
