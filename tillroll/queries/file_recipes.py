"""Usage examples for the readers and writers, each applied to a full table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.plans.loading import rebuild_table
from tillroll.queries._inputs import create_scratch_table
from tillroll.schemas import CLEANED_SCHEMAS
from tillroll.sources import files
from tillroll.sources.delivery import read_table, write_exports_as_json_lines
from tillroll.sources.layout import Layout, Partitioning, write_with_layout
from tillroll.sources.scratch import create_scratch_folder


def raw_role_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user export as JSON Lines and count records by role."""
    raw_dir = create_scratch_folder(spark, "raw")
    write_exports_as_json_lines(spark, data_dir, raw_dir, ["users"])
    users_df = files.read_json_lines(
        spark, f"{raw_dir}/users.json", "role string", f"{raw_dir}/rejects"
    )
    return users_df.dropna().groupBy("role").count()


def items_json_array_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged line items as JSON array files and read them back."""
    items_df = read_table(spark, data_dir, "stg_items")
    path = create_scratch_folder(spark, "json")
    files.write_json(items_df, path, array=True)
    return files.read_json_records(spark, path, items_df.schema)


def receipts_json_lines_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged receipts as JSON Lines and read them back."""
    receipts_df = read_table(spark, data_dir, "stg_receipts")
    path = create_scratch_folder(spark, "json")
    files.write_json(receipts_df, path)
    return files.read_json_lines(spark, path, receipts_df.schema)


def receipts_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged receipts as CSV and read them back."""
    receipts_df = read_table(spark, data_dir, "stg_receipts")
    path = create_scratch_folder(spark, "csv")
    files.write_csv(receipts_df, path)
    return files.read_csv(spark, path, receipts_df.schema)


def catalogue_with_validated_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the staged catalogue to its schema and write it only if every row has a unique ID."""
    brands_df = read_table(spark, data_dir, "stg_brands")
    return rebuild_table(
        create_scratch_table(spark, "catalogue"),
        brands_df,
        ["brand_id"],
        CLEANED_SCHEMAS["brands"],
    )


def items_bucketed_by_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged line items bucketed by receipt ID for fast lookups."""
    items_df = read_table(spark, data_dir, "stg_items")
    # The source row index mitigates skew by letting a very large receipt span multiple tasks.
    indexed_df = items_df.withColumn("source_row", col("_metadata.row_index"))
    layout = Layout(
        (Partitioning.by_hash("receipt_id", 8),), ("receipt_id", "source_row")
    )
    return write_with_layout(
        indexed_df, create_scratch_table(spark, "items"), layout
    ).select(*items_df.columns)
