"""Extract values from semi-structured JSON documents.

Documents are parsed as Spark variants rather than fixed structs because the cleaning rules
distinguish three cases that a struct conflates: a missing key, an explicit null and a value
of the wrong type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    explode_outer,
    lit,
    lower,
    regexp_replace,
    schema_of_variant,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
)

from tillroll.functions import ColumnOrName, as_column
from tillroll.functions.numbers import coerce_number
from tillroll.functions.times import epoch_millis_to_timestamp

_JSON_WHITESPACE = " \t\r\n"
# Matches numbers the parser would round to a double because of an exponent or too many digits.
_LOSSY_NUMBER_PATTERN = r":\s*+(-?[0-9](?:[0-9.]*+[eE][+-]?[0-9]++|[0-9.]{38,}+))"
_KEY_PATTERN = r'"(?<!\\")(\w++)"\s*+'
_RAW_KEY_SUFFIX = " as written\u2063"


class JsonValue:
    """The value at a JSON path in a variant. Typed accessors return null on a type mismatch."""

    def __init__(self, variant: ColumnOrName, path: str = "$"):
        self._variant = as_column(variant)
        self._path = path

    @classmethod
    def of_document(cls, parsed: ColumnOrName) -> JsonValue:
        """Return the document root of a column produced by :func:`parse_document`."""
        return cls(parsed)[0]

    def __getitem__(self, key: str | int) -> JsonValue:
        segment = f"[{key}]" if isinstance(key, int) else f'["{key}"]'
        return JsonValue(self._variant, self._path + segment)

    def is_absent(self) -> Column:
        return self._read("variant").isNull()

    def has_value(self) -> Column:
        """Return whether the value is present and not an explicit null."""
        return self.spelling().isNotNull()

    def is_empty_object(self) -> Column:
        return self._type() == "OBJECT<>"

    def spelling(self) -> Column:
        """Return the value as a string, regardless of its JSON type."""
        return self._read("string")

    def text(self) -> Column:
        # Strings are the only JSON type that casts to binary, so no type check is needed.
        return self._read("binary").cast("string")

    def flag(self) -> Column:
        return when(self._type() == "BOOLEAN", self._read("boolean"))

    def number(self) -> Column:
        """Parse a JSON number or numeric string. See ``exact_numbers`` in :func:`parse_document`."""
        if not self._path.endswith('"]'):
            return coerce_number(self.spelling())
        raw_value = JsonValue(self._variant, f'{self._path[:-2]}{_RAW_KEY_SUFFIX}"]')
        return coerce_number(coalesce(raw_value.spelling(), self.spelling()))

    def timestamp(self) -> Column:
        """Extract the timestamp from a ``{"$date": epoch milliseconds}`` wrapper."""
        millis = self["$date"]
        return epoch_millis_to_timestamp(
            when(millis._type() == "BIGINT", millis._read("long"))
        )

    def elements(self) -> Column:
        """Return a JSON array as an array of variants, each readable with ``JsonValue``."""
        return self._read("array<variant>")

    def members(self) -> Column:
        """Return a JSON object as a map of keys to variant values."""
        return self._read("map<string,variant>")

    def json_type(self) -> Column:
        """Return the type name (string, number, boolean, null, array, object) or null if absent."""
        base_type = substring_index(self._type(), "<", 1)
        # Detect non-empty arrays by their first element to avoid inferring their full schema.
        return (
            when(~self[0].is_absent(), "array")
            .when(
                base_type.isin("STRING", "BOOLEAN", "ARRAY", "OBJECT"), lower(base_type)
            )
            .when(base_type == "VOID", "null")
            .when(base_type.isNotNull(), "number")
        )

    def scalar_type(self) -> Column:
        """Return the type name of a scalar known to be present. Cheaper than :meth:`json_type`."""
        return (
            when(self.text().isNotNull(), "string")
            .when(~self.has_value(), "null")
            .when(self.flag().isNotNull(), "boolean")
            .otherwise("number")
        )

    def _read(self, sql_type: str) -> Column:
        return try_variant_get(self._variant, self._path, sql_type)

    def _type(self) -> Column:
        return schema_of_variant(self._read("variant"))


def parse_document(line: ColumnOrName, exact_numbers: bool = False) -> Column:
    """Parse a line containing exactly one JSON object, returning null for any other input.

    Read the result with :meth:`JsonValue.of_document`. Spark's parser ignores trailing content
    after the first value, so the line is wrapped in an array with its hash as a sentinel, which
    must parse as the second element. The result is a one-row generator, which prevents Spark
    from inlining the parse into every downstream filter. The parser also rejects nesting deeper
    than 1,000 levels and numbers longer than 1,000 digits.

    A number with an exponent is parsed as a double. With ``exact_numbers``, its original text is
    also stored under a second key, which :meth:`JsonValue.number` reads first.
    """
    line = as_column(line)
    sentinel = F.hash(line).cast("string")
    json_text = line
    if exact_numbers:
        with_raw_numbers = regexp_replace(
            line, _KEY_PATTERN + _LOSSY_NUMBER_PATTERN, f'$0,"$1{_RAW_KEY_SUFFIX}":"$2"'
        )
        json_text = when(line.rlike(_LOSSY_NUMBER_PATTERN), with_raw_numbers).otherwise(
            line
        )
    parsed = try_parse_json(concat(lit("["), json_text, lit(","), sentinel, lit("]")))
    starts_with_brace = btrim(line, lit(_JSON_WHITESPACE)).startswith("{")
    candidate = array(when(starts_with_brace, parsed))
    return explode_outer(
        F.filter(candidate, lambda x: JsonValue(x)[1].spelling() == sentinel)
    )


def extract_object_id(document: JsonValue, field: str = "_id") -> Column:
    """Extract the ID string from a ``{"$oid": text}`` wrapper."""
    return document[field]["$oid"].text()


def default_if_absent(document: JsonValue, field: str, default: str | bool) -> Column:
    """Read a string or boolean, using ``default`` for a missing key but not an explicit null."""
    value = document[field]
    typed_value = value.flag() if isinstance(default, bool) else value.text()
    return coalesce(typed_value, when(value.is_absent(), default))
