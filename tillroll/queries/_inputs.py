"""Shared query helpers for reading a data directory and creating scratch storage."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillroll.plans.loading import build_model
from tillroll.plans.staging import Staging
from tillroll.plans.warehouse import Warehouse
from tillroll.schemas import ModelTable
from tillroll.sources.scratch import create_scratch_folder
from tillroll.sources.tables import VersionedTable


def build_warehouse_views(spark: SparkSession, data_dir: str) -> Warehouse:
    """Build the model as views over the staging tables in ``data_dir``."""
    return Warehouse.from_staging(Staging.in_folder(spark, data_dir))


def store_model(
    spark: SparkSession, data_dir: str, tables: Sequence[ModelTable]
) -> str:
    """Build model tables from staging in non-strict mode and return their root directory."""
    root = create_scratch_folder(spark, "warehouse")
    build_model(
        spark, Staging.in_folder(spark, data_dir), root, strict=False, tables=tables
    )
    return root


def create_scratch_table(spark: SparkSession, name: str) -> VersionedTable:
    return VersionedTable(spark, create_scratch_folder(spark, name))
