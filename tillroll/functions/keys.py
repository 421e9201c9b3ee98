"""Surrogate key and hash expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, pmod, xxhash64

from tillroll.functions import ColumnOrName, as_column


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Build a deterministic, colon-delimited key that is stable across retries and reruns.

    Values must be non-null and contain no colons. They are not hashed, so adjacent keys share a
    prefix and compress to a few bytes.
    """
    return concat_ws(":", *[as_column(col).cast("string") for col in cols])


def row_hash(*cols: ColumnOrName, seed: int = 0) -> Column:
    """Compute a 64-bit hash of the columns that, unlike ``xxhash64``, reflects null positions."""
    columns = [as_column(col) for col in cols]
    return xxhash64(lit(seed), *[column.isNull() for column in columns], *columns)


def hash_bucket(col: ColumnOrName, num_buckets: int | Column) -> Column:
    """Return the zero-based hash bucket for a value."""
    return pmod(xxhash64(col), lit(num_buckets)).cast("int")
