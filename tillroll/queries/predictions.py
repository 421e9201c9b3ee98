"""Machine learning predictions for brands, categories and receipt rejection."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tillroll.learning import barcodes, discovery, rejection
from tillroll.plans.staging import Staging
from tillroll.queries._inputs import build_warehouse_views
from tillroll.sources.delivery import read_table
from tillroll.sources.scratch import create_scratch_folder

TRAINING_CUTOFF = datetime(2024, 4, 1, tzinfo=timezone.utc)


def predict_barcode_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a brand name from descriptions for each unlabeled or holdout barcode."""
    model_dir = create_scratch_folder(spark, "brand-model")
    return barcodes.predict_missing(
        spark, build_warehouse_views(spark, data_dir), "name", model_dir
    )


def predict_barcode_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category from descriptions for each unlabeled or holdout barcode."""
    model_dir = create_scratch_folder(spark, "category-model")
    return barcodes.predict_missing(
        spark, build_warehouse_views(spark, data_dir), "category", model_dir
    )


def predict_receipt_rejection(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Score rejection risk for receipts scanned at or after ``cutoff``, training on earlier ones."""
    model_dir = create_scratch_folder(spark, "rejection-model")
    return rejection.predict_rejections(
        spark, build_warehouse_views(spark, data_dir), cutoff, model_dir
    )


def discover_unlisted_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names and keywords for brands that appear only in line item descriptions."""
    staging = Staging.in_folder(spark, data_dir)
    rules_df = read_table(spark, data_dir, "keyword_rules")
    return discovery.discover_unlisted_brands(staging.items, staging.brands, rules_df)
