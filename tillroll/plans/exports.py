"""Cleaning job that converts JSON Lines exports into four flat datasets, in both CSV and JSON."""

import logging
from collections import ChainMap
from collections.abc import Callable, Collection
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, when

from tillroll.errors import KeyViolationError, MalformedRecordsError
from tillroll.locations import Locations
from tillroll.operators.joins import fits_broadcast, join_lookup
from tillroll.operators.profile import compute_column_stats
from tillroll.operators.reshape import union_with_label
from tillroll.plans.cleaning import (
    extract_dataset,
    parse_brands,
    parse_receipts,
    parse_users,
)
from tillroll.schemas import CLEANED_SCHEMAS
from tillroll.session import run_concurrently
from tillroll.sources.files import (
    read_csv,
    read_json_records,
    read_lines,
    write_csv,
    write_json,
)
from tillroll.sources.scratch import temporarily_materialized
from tillroll.sources.targets import Target

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Export:
    """A raw export with its key column, parser and derived datasets."""

    name: str
    key: str
    parse: Callable[[DataFrame], DataFrame]
    datasets: tuple[str, ...]

    def columns_for(self, datasets: Collection[str]) -> list[str]:
        """Return the parsed columns required by ``datasets``, so the rest can be pruned."""
        parent_columns = (
            CLEANED_SCHEMAS[self.name].fieldNames()
            if self.name in datasets
            else [self.key]
        )
        return parent_columns + [
            child for child in self.datasets[1:] if child in datasets
        ]


EXPORTS = (
    Export("receipts", "receipt_id", parse_receipts, ("receipts", "items")),
    Export("brands", "brand_id", parse_brands, ("brands",)),
    Export("users", "user_id", parse_users, ("users",)),
)


def get_required_exports(datasets: Collection[str]) -> list[Export]:
    """Return the exports required to build ``datasets``."""
    return [export for export in EXPORTS if set(export.datasets) & set(datasets)]


def clean_exports(
    spark: SparkSession,
    locations: Locations,
    datasets: Collection[str] = tuple(CLEANED_SCHEMAS),
    strict: bool = True,
    settle_repeats: bool = False,
    stage_into: Target | None = None,
) -> None:
    """Clean the exports and overwrite the CSV and JSON files of ``datasets``.

    With ``settle_repeats``, records that share an id are deduplicated if their cleaned values
    match and treated as conflicts otherwise. In strict mode, a malformed or conflicting record
    fails the run before any output is written. Otherwise such records go to the rejects directory.
    If ``stage_into`` is set, the rows are also written to its staging tables to avoid re-parsing.
    """
    with ExitStack() as stack:
        run = _CleaningRun(
            spark, locations, datasets, strict, settle_repeats, stage_into, stack
        )
        read_tasks = {
            export.name: partial(run.read, export)
            for export in get_required_exports(datasets)
        }
        write_tasks = run_concurrently(spark, read_tasks).values()
        run_concurrently(spark, ChainMap(*write_tasks))
    log.info("Cleaned %s", ", ".join(datasets))


def read_cleaned_json(
    spark: SparkSession, locations: Locations, dataset: str
) -> DataFrame:
    """Read a cleaned dataset from JSON. The explicit schema keeps numeric barcodes as strings."""
    return read_json_records(
        spark, _json_path(locations, dataset), CLEANED_SCHEMAS[dataset]
    )


def read_cleaned_csv(
    spark: SparkSession, locations: Locations, dataset: str
) -> DataFrame:
    """Read a cleaned dataset from CSV."""
    return read_csv(spark, _csv_path(locations, dataset), CLEANED_SCHEMAS[dataset])


def compute_output_stats(spark: SparkSession, locations: Locations) -> DataFrame:
    """Read back all eight outputs and compute column statistics to check for data loss."""
    readers = {"csv": read_cleaned_csv, "json": read_cleaned_json}
    outputs = {
        (dataset, file_format): read(spark, locations, dataset)
        for dataset in CLEANED_SCHEMAS
        for file_format, read in readers.items()
    }
    return compute_column_stats(outputs, ["dataset", "file_format"])


@dataclass(frozen=True)
class _CleaningRun:
    spark: SparkSession
    locations: Locations
    datasets: Collection[str]
    strict: bool
    settle_repeats: bool
    stage_into: Target | None
    scratch: ExitStack

    def read(self, export: Export) -> dict[str, Callable[[], None]]:
        """Parse and validate an export. Return its deferred write tasks, keyed by destination."""
        records = export.parse(
            read_lines(self.spark, f"{self.locations.raw}/{export.name}.json")
        )
        is_malformed = col(export.key).isNull()
        columns = export.columns_for(
            export.datasets if self.settle_repeats else self.datasets
        )
        parsed_df = self._keep(
            records.select(*columns, when(is_malformed, col("doc")).alias("doc"))
        )

        valid_df = parsed_df.filter(~is_malformed).drop("doc")
        rejects = {"unusable": parsed_df.filter(is_malformed).select("doc")}
        if self.strict and (example := rejects["unusable"].first()):
            raise MalformedRecordsError(
                f"The {export.name} export has {rejects['unusable'].count()} unusable line(s), "
                f"such as {example.doc!r:.200}"
            )

        if self.settle_repeats:
            valid_df, conflicting_keys = self._without_repeats(valid_df, export.key)
            if example := conflicting_keys.first():
                if self.strict:
                    raise KeyViolationError(
                        f"The {export.name} export has differing lines with id {example[0]!r}"
                    )
                conflicting_df, _ = _split_by_keys(
                    records.select(export.key, "doc"), conflicting_keys
                )
                rejects["conflicting_id"] = conflicting_df.select("doc")
        return self._writes(export, valid_df, union_with_label(rejects, "problem"))

    def _without_repeats(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Return the deduplicated non-conflicting rows and the keys whose rows conflict.

        Duplicates are detected on the key alone, and full rows are compared only for those keys.
        """
        duplicate_keys = self._keep(
            df.groupBy(key).count().filter("count > 1").select(key)
        )
        duplicates_df, unique_df = _split_by_keys(df, duplicate_keys, self._keep)
        deduplicated_df = self._keep(
            _deduplicate_with_conflict_check(duplicates_df, key)
        )
        consistent_df = deduplicated_df.filter(~col("_conflict")).drop("_conflict")
        return unique_df.unionByName(consistent_df), deduplicated_df.filter(
            "_conflict"
        ).select(key)

    def _writes(
        self, export: Export, valid_df: DataFrame, rejects: DataFrame
    ) -> dict[str, Callable[[], None]]:
        rejects_path = f"{self.locations.rejects}/{export.name}"
        write_tasks = {rejects_path: partial(_write_rejects, rejects, rejects_path)}
        for dataset in set(export.datasets) & set(self.datasets):
            df = extract_dataset(valid_df, dataset)
            csv_path = _csv_path(self.locations, dataset)
            json_path = _json_path(self.locations, dataset)
            write_tasks[csv_path] = partial(write_csv, df, csv_path)
            write_tasks[json_path] = partial(write_json, df, json_path, array=True)
            if self.stage_into:
                write_tasks[f"stg_{dataset}"] = partial(
                    self.stage_into.replace, f"stg_{dataset}", df
                )
        return write_tasks

    def _keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for the rest of the run."""
        return self.scratch.enter_context(temporarily_materialized(df))


def _write_rejects(rejects: DataFrame, path: str) -> None:
    write_json(rejects, path)
    if count := read_lines(rejects.sparkSession, path).count():
        log.warning("Set %d line(s) aside in %s", count, path)


def _split_by_keys(
    df: DataFrame,
    keys: DataFrame,
    materialize: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into matched and unmatched rows by ``keys``, which must be distinct.

    ``materialize`` is applied to the unmatched rows when ``keys`` is too large to broadcast.
    """
    if fits_broadcast(keys):
        broadcast_keys = broadcast(keys)
        return df.join(broadcast_keys, keys.columns, "left_semi"), df.join(
            broadcast_keys, keys.columns, "left_anti"
        )
    unmatched_df = materialize(join_lookup(df, keys, keys.columns, "left_anti"))
    return join_lookup(df, keys, keys.columns, "left_semi"), unmatched_df


def _deduplicate_with_conflict_check(df: DataFrame, key: str) -> DataFrame:
    """Return one row per key, setting ``_conflict`` if the key's min and max rows differ."""
    values = struct(*df.drop(key).columns)
    min_max_df = df.groupBy(key).agg(
        F.min(values).alias("least"), F.max(values).alias("greatest")
    )
    return min_max_df.select(
        key, "least.*", (col("least") != col("greatest")).alias("_conflict")
    )


def _csv_path(locations: Locations, dataset: str) -> str:
    return f"{locations.csv}/cleaned_{dataset}.csv"


def _json_path(locations: Locations, dataset: str) -> str:
    return f"{locations.json}/cleaned_{dataset}.json"
