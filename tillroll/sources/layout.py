"""Table layouts that speed up lookups through partition pruning and data skipping."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lit,
    posexplode,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tillroll.functions.keys import hash_bucket
from tillroll.functions.numbers import ratio
from tillroll.functions.times import month_bucket
from tillroll.sources.tables import VersionedTable

_BYTES_PER_TASK = 128 * 1024 * 1024


@dataclass(frozen=True)
class Partitioning:
    """A partition column ``name``, computed by applying ``derive`` to ``column``.

    The source column stays in the files, as partition paths conflate empty strings and nulls.
    """

    name: str
    column: str
    derive: Callable[[Column], Column]
    keeps_order: bool = False

    @classmethod
    def by_month(cls, column: str) -> Partitioning:
        return cls(f"{column}_month", column, month_bucket, keeps_order=True)

    @classmethod
    def by_hash(cls, column: str, num_buckets: int) -> Partitioning:
        return cls(
            f"{column}_bucket", column, lambda value: hash_bucket(value, num_buckets)
        )

    @classmethod
    def by_listed_value(cls, column: str, values: Sequence[str]) -> Partitioning:
        """Use one partition for each of ``values`` and a default partition for the rest."""
        return cls(
            f"{column}_group",
            column,
            lambda value: when(value.isin(*values), value).otherwise("other"),
        )


@dataclass(frozen=True)
class Layout:
    """A table's partitioning and the sort order within each partition."""

    partition_by: tuple[Partitioning, ...] = ()
    sort_by: tuple[str, ...] = ()

    def equal_to(self, column: str, value: Column) -> Column:
        """Build the filter ``column = value``, with predicates for partition pruning."""
        condition = col(column) == value
        for level in self.levels_of(column):
            condition &= col(level.name) == level.derive(value)
        return condition

    def during(self, column: str, start: Column, end: Column) -> Column:
        """Build the time filter ``start <= column < end``, with partition pruning predicates."""
        inclusive_end = timestamp_micros(unix_micros(end) - 1)
        condition = col(column).between(start, inclusive_end)
        for level in self.levels_of(column):
            if level.keeps_order:
                condition &= col(level.name).between(
                    level.derive(start), level.derive(inclusive_end)
                )
        return condition

    @property
    def folders(self) -> list[str]:
        return [level.name for level in self.partition_by]

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Add the partition columns, then repartition and sort the rows for writing.

        Range partitioning gives each file a narrow range of ``sort_by`` values. End ``sort_by``
        with a unique column so that skewed keys are also split across tasks.
        """
        partition_cols = {
            level.name: level.derive(col(level.column)) for level in self.partition_by
        }
        sort_cols = [*partition_cols, *self.sort_by]
        # An explicit count stops AQE from coalescing tasks that write few bytes but many files.
        repartitioned_df = rows.withColumns(partition_cols).repartitionByRange(
            _num_write_tasks(rows), *sort_cols
        )
        return repartitioned_df.sortWithinPartitions(*sort_cols)

    def levels_of(self, column: str) -> list[Partitioning]:
        return [level for level in self.partition_by if level.column == column]


def _num_write_tasks(rows: DataFrame) -> int:
    """Return one task per core, or more by estimated size, up to the shuffle partition count."""
    spark = rows.sparkSession
    tasks_by_size = (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        // _BYTES_PER_TASK
    )
    target_tasks = max(spark.sparkContext.defaultParallelism, tasks_by_size)
    return min(target_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


def write_with_layout(
    rows: DataFrame, table: VersionedTable, layout: Layout
) -> DataFrame:
    """Overwrite a table using ``layout`` and return it as stored, including partition columns."""
    return table.replace(layout.arrange(rows), layout.folders)


def estimate_lookup_cost(
    df: DataFrame, column: str, layout: Layout = Layout()
) -> DataFrame:
    """Return one row with ``file_count`` and a point lookup's ``worst_share`` and ``worst_rows``.

    A point lookup must scan every file in the value's partitions whose min/max range contains
    the value. ``df`` must be read directly from Parquet files.
    """
    partition_cols = [level.name for level in layout.levels_of(column)]
    file_path = col("_metadata.file_path") if df.inputFiles() else lit("")
    partition_key = struct(lit(column), *partition_cols)
    file_stats_df = df.groupBy(
        file_path.alias("file"), partition_key.alias("folder")
    ).agg(
        F.min(column).alias("low"),
        F.max(column).alias("high"),
        count("*").alias("rows"),
    )
    # Sweep over each file's min and max, keeping a running total of rows in overlapping files.
    bounds_df = file_stats_df.select(
        "folder", "rows", posexplode(array("low", "high")).alias("end", "value")
    )
    is_start = col("end") == 0
    row_delta = (
        when(col("value").isNull(), 0)
        .when(is_start, col("rows"))
        .otherwise(-col("rows"))
    )
    running_window = Window.partitionBy("folder").orderBy("value", "end")
    return bounds_df.withColumn("open_rows", F.sum(row_delta).over(running_window)).agg(
        count_if(is_start).alias("file_count"),
        ratio(F.max("open_rows"), F.sum(when(is_start, col("rows")))).alias(
            "worst_share"
        ),
        F.max("open_rows").alias("worst_rows"),
    )
