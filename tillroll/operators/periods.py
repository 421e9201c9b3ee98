"""Filter rows to recent months."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, current_timestamp, lit

from tillroll.functions import ColumnOrName, as_column
from tillroll.functions.times import subtract_months


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal. Naive datetimes are treated as UTC."""
    return lit(dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc))


def filter_latest_months(
    df: DataFrame,
    month: ColumnOrName,
    n: int = 1,
    reference_df: DataFrame | None = None,
) -> DataFrame:
    """Filter to the last ``n`` calendar months, ending with the latest month in the data.

    ``month`` must evaluate to the first day of each row's month. The latest month is taken from
    ``reference_df``, which defaults to ``df``. If ``month`` is a partition column, partition
    pruning skips the other months.
    """
    month = as_column(month)
    source = df if reference_df is None else reference_df
    return df.filter(month >= source.agg(add_months(F.max(month), 1 - n)).scalar())


def filter_trailing_months(
    df: DataFrame, timestamp_col: str, months: int = 6, as_of: datetime | None = None
) -> DataFrame:
    """Filter to rows at or after ``as_of`` (default: now) minus ``months`` calendar months."""
    end = current_timestamp() if as_of is None else timestamp_literal(as_of)
    return df.filter(col(timestamp_col) >= subtract_months(end, months))
