"""Approximate aggregations using mergeable, fixed-size sketches to avoid shuffling every value."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillroll.functions import ColumnOrName, as_column, quoted

# 2^14 registers give a standard error of about 0.8%.
DISTINCT_PRECISION = 14
# Per-task sketches are first merged into this many groups, so no single task receives them all.
MERGE_GROUPS = 256


def to_sketch_key(column: ColumnOrName) -> Column:
    """Hash non-null values for a sketch, since sketches support few types and skip empty strings.

    Select this before the aggregation, so it benefits from codegen and keeps shuffled rows narrow.
    """
    column = as_column(column)
    return when(column.isNotNull(), xxhash64(column))


def distinct_sketch(key: ColumnOrName) -> Column:
    """Aggregate the results of :func:`to_sketch_key` into a HyperLogLog sketch."""
    return hll_sketch_agg(key, DISTINCT_PRECISION)


def estimate_column_cardinality(df: DataFrame) -> DataFrame:
    """Compute each column's exact ``non_null_count`` and approximate distinct count in one pass."""
    columns = df.columns
    keys_df = df.select(
        *[
            to_sketch_key(quoted(name)).alias(f"key_{i}")
            for i, name in enumerate(columns)
        ]
    )
    partial_df = keys_df.groupBy(_merge_group()).agg(
        *[F.count(key).alias(f"count_{i}") for i, key in enumerate(keys_df.columns)],
        *[
            distinct_sketch(key).alias(f"sketch_{i}")
            for i, key in enumerate(keys_df.columns)
        ],
    )

    def build_stats(i: int) -> Column:
        count = coalesce(F.sum(f"count_{i}"), lit(0))
        estimate = hll_sketch_estimate(hll_union_agg(f"sketch_{i}"))
        return struct(
            lit(columns[i]).alias("column_name"),
            count.alias("non_null_count"),
            least(estimate, count).alias("approx_distinct"),
        )

    merged_df = partial_df.agg(
        array(*map(build_stats, range(len(columns)))).alias("columns")
    )
    return merged_df.select(inline("columns"))


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float, tolerance: float
) -> DataFrame:
    """Find values that occur in at least ``min_share`` of each column's non-null rows, in one pass.

    Values with a share below ``min_share - tolerance`` are never reported. The error in
    ``estimated_count`` is at most ``tolerance / 2`` times the column's ``total_count``.
    """
    threshold = min_share - tolerance / 2
    # A frequent-items sketch that tracks k values has a maximum error of 3.5 n / k.
    max_tracked = ceil(3.5 / (tolerance / 2))
    max_reported = ceil(1 / (min_share - tolerance))
    values_df = (
        df.select(*[quoted(name).cast("string").alias(name) for name in columns])
        .unpivot([], None, "column_name", "value")
        .dropna()
    )
    partial_df = values_df.groupBy("column_name", _merge_group()).agg(
        F.count("*").alias("total_count"),
        expr(f"approx_top_k_accumulate(value, {max_tracked})").alias("sketch"),
    )
    merged_df = partial_df.groupBy("column_name").agg(
        F.sum("total_count").alias("total_count"),
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
    )
    return (
        merged_df.select(
            "*", inline(expr(f"approx_top_k_estimate(sketch, {max_reported})"))
        )
        .filter(col("count") >= col("total_count") * threshold)
        .select(
            "column_name",
            col("item").alias("value"),
            col("count").alias("estimated_count"),
            "total_count",
        )
    )


def _merge_group() -> Column:
    return (spark_partition_id() % MERGE_GROUPS).alias("_merge_group")
