"""Numeric parsing, rounding and formatting. Amounts use decimals to avoid precision loss."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    try_divide,
    when,
)

from tillroll.functions import ColumnOrName, as_column, let
from tillroll.schemas import NUMBER, INTEGER

_PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]++(?:\.[0-9]*+)?\z"
# Capture groups: integer part, leading fractional zeros, remaining fractional digits, exponent.
_NUMBER_PATTERN = (
    r"^ *[+-]?(?=\.?[0-9])0*+([0-9]*+)(?:\.(0*+)([0-9]*+))?(?:[eE]([+-]?[0-9]++))? *\z"
)
_INT_PATTERN = r"^[0-9]{1,9}\z"


def coerce_number(text: ColumnOrName) -> Column:
    """Parse text as a decimal with scale 10; null for ``NaN``, ``$4.50``, ``4,50`` and the like."""
    fast_path = regexp_extract(text, _PLAIN_DECIMAL_PATTERN, 0).try_cast(NUMBER)
    return coalesce(fast_path, let(as_column(text), _parse_general_number))


def _parse_general_number(text: Column) -> Column:
    """Zero, underflow and overflow are settled first: rescaling 1e-999999999 would stall a task."""
    number, integer_part, leading_zeros, fraction, exponent = (
        regexp_extract(text, _NUMBER_PATTERN, group) for group in range(5)
    )
    point_offset = when(integer_part != "", length(integer_part)).otherwise(
        -length(leading_zeros)
    )
    magnitude = point_offset + coalesce(exponent.try_cast("double"), lit(0))
    rounds_to_zero = (concat(integer_part, fraction) == "") | (
        magnitude < -NUMBER.scale
    )
    in_range = magnitude <= NUMBER.precision - NUMBER.scale
    return when(
        number != "", when(rounds_to_zero, "0").when(in_range, number)
    ).try_cast(NUMBER)


def digits_to_int(text: ColumnOrName) -> Column:
    """Parse one to nine ASCII digits as an integer; return null for any other input."""
    text = as_column(text)
    return when(text.rlike(_INT_PATTERN), text.try_cast(INTEGER))


def round_to_int(number: ColumnOrName) -> Column:
    """Round to the nearest integer, with ties away from zero; return null on overflow."""
    return F.round(number).try_cast(INTEGER)


def exact_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Multiply two row counts as decimals, since the product can overflow a long."""
    return as_column(left).cast("decimal(17,0)") * as_column(right).cast(
        "decimal(17,0)"
    )


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_quotient(total: ColumnOrName, count: ColumnOrName, places: int) -> Column:
    """Return ``total / count`` rounded to ``places`` decimals, with ties away from zero.

    Decimal division has a limited scale, so rounding its result again can change the last digit.
    Integer division avoids this double rounding.
    """
    total = as_column(total).cast("decimal(24,2)")
    count = as_column(count)
    divisor = when(count > 0, count * 2)
    unscaled = call_function("div", F.abs(total) * (2 * 10**places) + count, divisor)
    return when(total < 0, -unscaled).otherwise(unscaled) * lit(
        Decimal(1).scaleb(-places)
    )


def format_currency(amount: ColumnOrName) -> Column:
    """Format an amount as ``$1234.50`` or ``$-4.50``, preserving nulls."""
    return concat(lit("$"), as_column(amount).cast("decimal(38,2)").cast("string"))


def format_percent(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Format ``count / total`` as a percentage with five decimals, e.g. ``25.00000%``."""
    percent = rounded_quotient(as_column(count) * 100, total, places=5)
    return concat(percent.cast("string"), lit("%"))
