"""Incremental loads. Each writes the initial tables, merges the changes and returns the result."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import merging
from tillroll.plans.staging import Staging
from tillroll.queries._inputs import create_scratch_table, store_model
from tillroll.schemas import DIM_BRANDS, DIM_USERS, FCT_ITEMS, FCT_RECEIPTS
from tillroll.session import run_concurrently
from tillroll.sources.delivery import read_table


def upsert_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed into the receipt fact table and return each latest receipt version."""
    root = store_model(spark, data_dir, [FCT_RECEIPTS])
    merging.merge_feed(spark, root, read_table(spark, data_dir, "receipt_feed"))
    return merging.read_merged_receipts(spark, root)


def replace_changed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed and return the line items of each receipt's latest version."""
    root = store_model(spark, data_dir, [FCT_RECEIPTS, FCT_ITEMS])
    merging.merge_feed(spark, root, read_table(spark, data_dir, "receipt_feed"))
    return merging.read_merged_items(spark, root).drop("item_id")


def refresh_brand_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly brand summary, merge the change feed and return the refreshed summary."""
    root = store_model(spark, data_dir, [FCT_RECEIPTS, FCT_ITEMS, DIM_BRANDS])
    merging.refresh_brand_month_summary(spark, root)
    merging.merge_feed(spark, root, read_table(spark, data_dir, "receipt_feed"))
    return merging.refresh_brand_month_summary(spark, root)


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the user export into the user dimension and return each user's latest record."""
    root = store_model(spark, data_dir, [DIM_USERS])
    return merging.merge_users(spark, root, read_table(spark, data_dir, "user_export"))


def merge_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the brand export, re-resolve each barcode's brand and return the brand dimension."""
    staging = Staging.in_folder(spark, data_dir)
    catalogue = create_scratch_table(spark, "catalogue")
    initial_loads = {
        "root": partial(store_model, spark, data_dir, [DIM_BRANDS]),
        "catalogue": partial(catalogue.replace, staging.brands),
    }
    root = run_concurrently(spark, initial_loads)["root"]
    brand_export = read_table(spark, data_dir, "brand_export")
    return merging.merge_brands(spark, root, brand_export, catalogue, staging.items)
