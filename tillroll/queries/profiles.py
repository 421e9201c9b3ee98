"""Profiling and validation of the raw exports and staging tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.operators import profile
from tillroll.operators.json_paths import extract_leaves
from tillroll.operators.reshape import union_with_label
from tillroll.plans import estimates, exploration, validation
from tillroll.plans.loading import by_month
from tillroll.plans.staging import Staging
from tillroll.plans.warehouse import SCAN_MONTH
from tillroll.queries._inputs import create_scratch_table, build_warehouse_views
from tillroll.sources.delivery import read_exports, read_table
from tillroll.sources.scratch import materialize, create_scratch_folder

# Covers statuses, receipts per user, items per receipt, duplicate users and the top-brand flag.
VALUE_COUNT_COLUMNS = {
    "stg_receipts": ("rewards_receipt_status", "user_id"),
    "stg_items": ("receipt_id",),
    "stg_users": ("user_id",),
    "stg_brands": ("top_brand",),
}


def validate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid export records and return their validation errors."""
    quarantine_table = create_scratch_table(spark, "quarantine")
    valid_dir = create_scratch_folder(spark, "sound-lines")
    return validation.validate_exports(
        read_exports(spark, data_dir), quarantine_table, valid_dir
    )


def flatten_raw_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw receipts into one row per leaf value, with its dotted JSON path.

    Also writes the wide-format table and the IDs of export lines that failed to parse.
    """
    documents_df = materialize(
        extract_leaves(read_table(spark, data_dir, "receipt_export"))
    )
    create_scratch_table(spark, "wide-receipts").replace(
        exploration.to_wide_format(documents_df)
    )
    create_scratch_table(spark, "refused-lines").replace(
        exploration.refused_lines(documents_df)
    )
    return exploration.to_long_format(documents_df)


def profile_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each JSON path and type in the exports."""
    return exploration.profile_raw_fields(read_exports(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect receipt fields that are added, are removed or change type month over month."""
    return exploration.schema_drift(read_table(spark, data_dir, "receipt_export"))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staging column's data type, null count and non-null count."""
    return profile.profile_columns(Staging.in_folder(spark, data_dir).by_name())


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value frequencies for the staging columns in ``VALUE_COUNT_COLUMNS``."""

    def count_values(table_name: str) -> DataFrame:
        string_cols = [
            col(column).cast("string") for column in VALUE_COUNT_COLUMNS[table_name]
        ]
        df = read_table(spark, data_dir, table_name).select(*string_cols)
        counts = {
            column: profile.value_counts(df, column, sort=False)
            for column in df.columns
        }
        return union_with_label(counts, "column_name")

    return union_with_label(
        {name: count_values(name) for name in VALUE_COUNT_COLUMNS}, "table_name"
    )


def approx_brand_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and receipts per brand, monthly and overall, from stored sketches."""
    sketches_df = estimates.build_brand_reach_sketches(
        build_warehouse_views(spark, data_dir)
    )
    stored_df = create_scratch_table(spark, "brand-reach").replace(
        by_month(sketches_df), [SCAN_MONTH]
    )
    return estimates.brand_reach_by_period(stored_df)


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of spend and processing time per status."""
    return estimates.approx_spend_quantiles(build_warehouse_views(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find barcodes, descriptions and users that appear in at least 0.5% of their table's rows."""
    return estimates.approx_frequent_values(Staging.in_folder(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every staging column."""
    return estimates.approx_column_cardinality(Staging.in_folder(spark, data_dir))
