"""Deduplication, ranking and median operators that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc_nulls_last,
    floor,
    lit,
    max_by,
    min_by,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
)

from tillroll.functions import ColumnOrName
from tillroll.operators.joins import join_group_values
from tillroll.sources.scratch import materialize


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    last: bool = False,
) -> DataFrame:
    """Keep the first (or ``last``) row per key in ascending ``order_by`` order. Nulls sort first.

    Uses an aggregation instead of a window, so each task shuffles only one row per key.
    """
    agg_func = max_by if last else min_by
    values = struct(*[name for name in df.columns if name not in keys])
    deduped_df = df.groupBy(*keys).agg(
        agg_func(values, struct(*order_by)).alias("_survivor")
    )
    return deduped_df.select(*keys, "_survivor.*").select(*df.columns)


def top_k(df: DataFrame, measures: Sequence[str], k: int, tiebreaker: str) -> DataFrame:
    """Return the top ``k`` rows by descending measures (nulls last), then lowest ``tiebreaker``."""
    order_by = [desc_nulls_last(measure) for measure in measures]
    return df.orderBy(*order_by, asc_nulls_first(tiebreaker)).limit(k)


def top_ranks_per_group(
    df: DataFrame, keys: Sequence[str], measure: str, k: int, name: str = "rank"
) -> DataFrame:
    """Return the rows whose dense rank within their group is at most ``k``.

    Only distinct values are ranked, and each task shuffles only its top ``k`` per group, so tied
    rows never end up in a single task. ``df`` is read twice, as in :func:`dense_rank_by_group`.
    """
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(desc_nulls_last(measure))
    )
    distinct_df = df.select(*keys, measure).distinct()
    top_ranks_df = distinct_df.withColumn(name, rank).filter(col(name) <= k)
    return join_group_values(df, top_ranks_df, [*keys, measure])


def dense_rank_by_group(
    df: DataFrame, keys: Sequence[str], measure: str, name: str = "rank"
) -> DataFrame:
    """Add a descending, nulls-last dense rank per group, or globally if ``keys`` is empty.

    Only distinct values are ranked, and the ranks are then joined back to the rows. ``df`` is read
    twice, so materialize it first if it is expensive to compute.
    """
    distinct_df = df.select(*keys, measure).distinct()
    ranks_df = add_row_number(distinct_df, keys, [desc_nulls_last(measure)], name)
    return join_group_values(df, ranks_df, [*keys, measure])


def add_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a 1-based row number within each group. Scales to groups too large for one task."""
    numbered_df = running_total(df, keys, order_by, lit(1), name)
    return numbered_df.withColumn(name, col(name).cast("int"))


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    amount: Column,
    name: str,
) -> DataFrame:
    """Add the cumulative sum of ``amount`` within each group. ``order_by`` must have no ties.

    A window over the group would put all of its rows in one task. Instead, the rows are evenly
    range-partitioned and each partition is summed independently. A group that spans partitions is
    offset by its total from the preceding ones. At most one group continues into a partition, so
    there is at most one offset per partition.
    """
    ranged_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both reads below the same partitioning.
    partitioned_df = materialize(ranged_df)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(F.sum(amount).alias("_total"))
        .select(
            *keys, "_slice", F.sum("_total").over(preceding_window).alias("_carried")
        )
        .filter(col("_carried").isNotNull())
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_totals_df = partitioned_df.withColumn(
        name, F.sum(amount).over(running_window)
    )
    return (
        join_group_values(local_totals_df, offsets_df, [*keys, "_slice"], "left")
        .withColumn(name, col(name) + coalesce("_carried", lit(0)))
        .drop("_slice", "_carried")
    )


def lower_median(
    counts_df: DataFrame, key: str, price_col: str, name: str
) -> DataFrame:
    """The exact lower median of a ``decimal(10,2)`` column per key, beside its ``value_count``.

    ``counts`` has the ``count`` of each key and price, and is read twice. The middle is found among
    bands of 1,000.00 and again inside the one band that holds it, so no task sorts more than
    200,000 rows for a key.
    """
    prices_df = counts_df.withColumnRenamed("count", "_rows").withColumn(
        "_band", floor(col(price_col).cast("double") / 1000)
    )
    key_window = Window.partitionBy(key)
    buckets_df = (
        prices_df.groupBy(key, "_band")
        .agg(F.sum("_rows").alias("_band_rows"))
        .withColumn("value_count", F.sum("_band_rows").over(key_window))
    )
    preceding_count = F.sum("_band_rows").over(key_window.orderBy("_band")) - col(
        "_band_rows"
    )
    median_bucket_df = buckets_df.withColumn(
        "_position", shiftright(col("value_count") + 1, 1) - preceding_count
    ).filter(col("_position").between(1, col("_band_rows")))
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(key, "_band").orderBy(price_col)
    )
    return (
        prices_df.join(median_bucket_df, [key, "_band"])
        .withColumn("_beyond", cumulative_count - col("_position"))
        .filter(col("_beyond").between(0, col("_rows") - 1))
        .select(key, col(price_col).alias(name), "value_count")
    )
