"""Staging tables, which hold the cleaned datasets that the model is built from."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillroll.locations import Locations
from tillroll.operators.reshape import union_with_label
from tillroll.plans.exports import read_cleaned_json
from tillroll.schemas import CLEANED_SCHEMAS
from tillroll.session import run_and_collect_failures
from tillroll.sources.delivery import read_table
from tillroll.sources.targets import Target

log = logging.getLogger(__name__)


class Staging:
    """The four staging tables, each loaded lazily by name."""

    def __init__(self, table_reader: Callable[[str], DataFrame]):
        self.table = table_reader

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> Staging:
        """Create an instance backed by the ``stg_*.parquet`` tables in ``data_dir``."""
        return cls(partial(read_table, spark, data_dir))

    @cached_property
    def users(self) -> DataFrame:
        return self.table("stg_users")

    @cached_property
    def receipts(self) -> DataFrame:
        return self.table("stg_receipts")

    @cached_property
    def items(self) -> DataFrame:
        return self.table("stg_items")

    @cached_property
    def brands(self) -> DataFrame:
        return self.table("stg_brands")

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "stg_users": self.users,
            "stg_receipts": self.receipts,
            "stg_items": self.items,
            "stg_brands": self.brands,
        }


def load_staging(spark: SparkSession, locations: Locations, target: Target) -> Staging:
    """Overwrite each staging table with the contents of its cleaned JSON files.

    Every load is attempted and its outcome logged. A ``PartialFailureError`` then lists any failed
    tables, so that the model is not silently built from stale staging data.
    """

    def load_dataset(dataset: str) -> None:
        try:
            target.replace(
                f"stg_{dataset}", read_cleaned_json(spark, locations, dataset)
            )
        except Exception as error:
            log.error("Could not load stg_%s: %s", dataset, error)
            raise
        log.info("Loaded stg_%s", dataset)

    run_and_collect_failures(
        spark,
        {
            f"stg_{dataset}": partial(load_dataset, dataset)
            for dataset in CLEANED_SCHEMAS
        },
    )
    return Staging(target.read)


def summarize_staging(staging: Staging) -> DataFrame:
    """Count the rows, distinct rows and null values in each staging table."""
    summaries = {name: _summarize_table(df) for name, df in staging.by_name().items()}
    return union_with_label(summaries, "table_name")


def _summarize_table(df: DataFrame) -> DataFrame:
    nulls_per_row = sum(col(name).isNull().cast("int") for name in df.columns)
    totals = (
        df.groupBy(*df.columns)
        .count()
        .agg(
            F.sum("count").alias("record_count"),
            count("*").alias("distinct_rows"),
            F.sum(col("count") * nulls_per_row).alias("null_values"),
        )
    )
    return totals.fillna(0)
