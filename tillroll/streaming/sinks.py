"""Idempotent sinks for exactly-once writes: replaying a micro-batch leaves the table unchanged."""

import json
from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    concat_ws,
    from_json,
    get,
    greatest,
    lit,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructType

from tillroll.operators.joins import fits_broadcast
from tillroll.operators.ranking import deduplicate_by_key
from tillroll.sources import filesystem
from tillroll.sources.literals import create_literal_df
from tillroll.sources.tables import VersionedTable, Version, get_partition_names

BATCH_ID = "batch_id"
_RANGE, _RANGES = "key_range", "ranges"


class HistoryTable:
    """An append-only Parquet table with one partition per batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def append(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self._partition(batch_id))

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def of_batch(self, batch_id: int, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._partition(batch_id))

    def before(self, batch_id: int, schema: StructType) -> DataFrame:
        """Return rows from earlier batches, excluding any from a failed attempt at this batch."""
        if not filesystem.exists(self.spark, self._partition(batch_id - 1)):
            return create_literal_df(self.spark, [], schema)
        df = self.spark.read.schema(schema).parquet(self.path)
        return df.filter(col(BATCH_ID) < batch_id).drop(BATCH_ID)

    def _partition(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_ID}={batch_id}"


class UpsertTable:
    """A merge-on-read table with one row per key, for data too large to scan or rewrite per batch.

    Compacted rows are range-partitioned by key, each range the size of a Spark shuffle partition.
    A batch writes only its own rows, which supersede older rows with the same key at read time.
    Every ``compact_after`` batches, those rows are compacted into the affected ranges. Lookups and
    compactions therefore scale with the size of the change and skip the rest of the table.
    """

    def __init__(self, table: VersionedTable, key: str, compact_after: int = 10):
        self.table = table
        self.key = key
        self.compact_after = compact_after

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace the rows in ``df``. Keys must be unique and non-null."""
        version = self.table.version()
        if _is_batch_committed(version, batch_id):
            return
        batch_df = df.withColumn(BATCH_ID, lit(batch_id).cast("long"))
        if not version.number:
            self._fold(batch_df, version, batch_id)
        elif len(self._batch_parts(version)) + 1 < self.compact_after:
            delta_df = batch_df.withColumn(_RANGE, lit(f"batch_{batch_id}"))
            metadata = {**version.notes, BATCH_ID: batch_id}
            self.table.draft_partitions(
                delta_df, _RANGE, (), metadata, version
            ).publish()
        else:
            uncompacted_df = self._rows(self._batch_parts(version), version)
            self._fold(
                self._newest(batch_df.unionByName(uncompacted_df)), version, batch_id
            )

    def read(self) -> DataFrame:
        version = self.table.version()
        df = self._rows([name for _, name in version.notes.get(_RANGES, [])], version)
        if batch_partitions := self._batch_parts(version):
            df = self._overlaid(self._newest(self._rows(batch_partitions, version)), df)
        return df.drop(BATCH_ID)

    def lookup(self, df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``df``, which must have this table's columns."""
        version = self.table.version()
        if not version.number:
            return df.limit(0)
        keys = df.select(self.key)
        join_keys = broadcast(keys) if fits_broadcast(keys) else keys
        partitions = [*self._touched_ranges(keys, version), *self._batch_parts(version)]
        matched_df = self._rows(partitions, version).join(
            join_keys, self.key, "left_semi"
        )
        return self._newest(matched_df).select(*df.columns)

    def _fold(self, changes: DataFrame, version: Version, batch_id: int) -> None:
        """Compact ``changes`` into the affected key ranges, splitting any that grow too large."""
        affected_ranges = self._touched_ranges(changes, version)
        merged_df = (
            self._overlaid(changes, self._rows(affected_ranges, version))
            if affected_ranges
            else changes
        )
        range_id_cols = (
            lit(batch_id),
            self._range_number(merged_df, version),
            spark_partition_id(),
        )
        partitioned_df = merged_df.orderBy(self.key).withColumn(
            _RANGE, concat_ws("_", *range_id_cols)
        )
        superseded = [*affected_ranges, *self._batch_parts(version)]
        draft = self.table.draft_partitions(
            partitioned_df, _RANGE, superseded, base=version
        )

        written_df = self.table.read(
            draft.version.parts.keys() - version.parts.keys(), draft.version
        )
        min_keys = written_df.groupBy(_RANGE).agg(F.min(self.key)).collect()
        previous_ranges = version.notes.get(_RANGES, [])
        ranges = [
            (min_key, name)
            for min_key, name in previous_ranges
            if name not in affected_ranges
        ]
        ranges += [(min_key, f"{_RANGE}={name}") for name, min_key in min_keys]
        metadata = {BATCH_ID: batch_id, _RANGES: sorted(ranges)}
        replace(draft, version=replace(draft.version, notes=metadata)).publish()

    def _range_number(self, df: DataFrame, version: Version) -> Column:
        """Return each key's range index, using binary search over the ranges' lower bounds."""
        min_keys = [min_key for min_key, _ in version.notes.get(_RANGES, [])]
        if len(min_keys) < 2:
            return lit(0)
        key_type = df.schema[self.key].dataType.simpleString()
        bounds = from_json(lit(json.dumps(min_keys)), f"array<{key_type}>")
        steps = lit([2**power for power in reversed(range(len(min_keys).bit_length()))])

        def advance_index(idx: Column, step: Column) -> Column:
            return when(get(bounds, idx + step) <= col(self.key), idx + step).otherwise(
                idx
            )

        return aggregate(steps, lit(0), advance_index)

    def _touched_ranges(self, df: DataFrame, version: Version) -> set[str]:
        range_names = [name for _, name in version.notes.get(_RANGES, [])]
        if len(range_names) < 2:
            return set(range_names)
        range_indices = df.select(self._range_number(df, version)).distinct().collect()
        return {range_names[idx] for (idx,) in range_indices}

    def _batch_parts(self, version: Version) -> list[str]:
        return [name for name in version.parts if name.startswith(f"{_RANGE}=batch")]

    def _rows(self, partitions: Collection[str], version: Version) -> DataFrame:
        return self.table.read(partitions, version).drop(_RANGE)

    def _overlaid(self, updates_df: DataFrame, base_df: DataFrame) -> DataFrame:
        return updates_df.unionByName(
            base_df.join(updates_df.select(self.key), self.key, "left_anti")
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return deduplicate_by_key(df, [self.key], [BATCH_ID], last=True)


class RunningTotals:
    """Running sums per key, updated with each batch's deltas, which may be negative.

    A key whose sums all return to zero is dropped. If ``partition_by`` names a date column in
    ``keys``, only the partitions affected by a batch are rewritten.
    """

    def __init__(
        self,
        table: VersionedTable,
        keys: Sequence[str],
        partition_by: str | None = None,
    ):
        self.table = table
        self.keys = list(keys)
        self.partition_by = partition_by

    def add(self, deltas: DataFrame, batch_id: int) -> None:
        """Add every non-key column of ``deltas`` to the totals. Nulls are treated as zero."""
        version = self.table.version()
        metadata = {BATCH_ID: batch_id}
        if _is_batch_committed(version, batch_id):
            return
        partition_col = self.partition_by
        if partition_col is None:
            self.table.replace(self._summed(deltas, version), notes=metadata)
            return
        affected_partitions = get_partition_names(deltas, partition_col)
        totals = self._summed(deltas, version, affected_partitions).hint(
            "rebalance", partition_col
        )
        self.table.draft_partitions(
            totals, partition_col, affected_partitions, metadata, version
        ).publish()

    def read(self) -> DataFrame:
        return self.table.read()

    def _summed(
        self, df: DataFrame, version: Version, partitions: set[str] | None = None
    ) -> DataFrame:
        measures = df.drop(*self.keys).schema
        if version.number:
            df = df.unionByName(self.table.read(partitions, version))
        sum_exprs = [
            coalesce(F.sum(m.name), lit(0)).cast(m.dataType).alias(m.name)
            for m in measures
        ]
        totals = df.groupBy(*self.keys).agg(*sum_exprs)
        return totals.filter(
            greatest(lit(False), *[col(m.name) != 0 for m in measures])
        )


def _is_batch_committed(version: Version, batch_id: int) -> bool:
    return version.notes.get(BATCH_ID, -1) >= batch_id
