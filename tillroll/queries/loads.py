"""Cleaning, staging and model loads. All run in non-strict mode and return what they wrote."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.locations import Locations
from tillroll.plans import exports, loading, staging
from tillroll.plans.warehouse import Warehouse
from tillroll.queries._inputs import store_model
from tillroll.schemas import (
    CLEANED_SCHEMAS,
    DIM_BRANDS,
    DIM_USERS,
    FCT_ITEMS,
    FCT_RECEIPTS,
    MODEL_TABLES,
)
from tillroll.sources.delivery import write_exports_as_json_lines
from tillroll.sources.scratch import create_scratch_folder
from tillroll.sources.targets import FolderTarget


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the three exports to the model and return control totals."""
    locations = Locations.under(create_scratch_folder(spark, "refresh"))
    write_exports_as_json_lines(spark, data_dir, locations.raw)
    return loading.summarize_model(
        loading.refresh_warehouse(spark, locations, strict=False)
    )


def clean_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the three exports and return column statistics for the CSV and JSON output."""
    return exports.compute_output_stats(
        spark, _run_cleaning(spark, data_dir, *CLEANED_SCHEMAS)
    )


def cleaned_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receipt export as flattened, typed rows."""
    return exports.read_cleaned_json(
        spark, _run_cleaning(spark, data_dir, "receipts"), "receipts"
    )


def cleaned_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receipt export's line items as flattened, typed rows."""
    return exports.read_cleaned_json(
        spark, _run_cleaning(spark, data_dir, "items"), "items"
    )


def cleaned_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brand export with normalized names, derived codes and missing strings filled."""
    return exports.read_cleaned_json(
        spark, _run_cleaning(spark, data_dir, "brands"), "brands"
    )


def cleaned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user export as flattened, typed rows."""
    return exports.read_cleaned_json(
        spark, _run_cleaning(spark, data_dir, "users"), "users"
    )


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned exports into new staging tables and return summary statistics."""
    locations = _run_cleaning(spark, data_dir, *CLEANED_SCHEMAS)
    staging_tables = staging.load_staging(
        spark, locations, FolderTarget(spark, locations.staging)
    )
    return staging.summarize_staging(staging_tables)


def build_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all four model tables from staging and return their control totals."""
    return loading.summarize_model(
        Warehouse.stored(spark, store_model(spark, data_dir, MODEL_TABLES))
    )


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension, with one row per user."""
    return Warehouse.stored(spark, store_model(spark, data_dir, [DIM_USERS])).users


def fct_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the receipt fact table, mapping the finished status to accepted."""
    return Warehouse.stored(
        spark, store_model(spark, data_dir, [FCT_RECEIPTS])
    ).receipts


def fct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the line item fact table, with a unique ID per row."""
    return Warehouse.stored(spark, store_model(spark, data_dir, [FCT_ITEMS])).items


def dim_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the brand dimension, with one catalogue entry per barcode."""
    return Warehouse.stored(spark, store_model(spark, data_dir, [DIM_BRANDS])).brands


def model_limit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged values that exceed the limits of their warehouse columns."""
    return loading.model_limit_violations(staging.Staging.in_folder(spark, data_dir))


def _run_cleaning(spark: SparkSession, data_dir: str, *datasets: str) -> Locations:
    locations = Locations.under(create_scratch_folder(spark, "cleaning"))
    required_exports = [
        export.name for export in exports.get_required_exports(datasets)
    ]
    write_exports_as_json_lines(spark, data_dir, locations.raw, required_exports)
    exports.clean_exports(spark, locations, datasets, strict=False)
    return locations
