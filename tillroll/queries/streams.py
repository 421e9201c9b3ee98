"""Streaming jobs, each run until all available feed data is processed."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.staging import Staging
from tillroll.plans.warehouse import Warehouse
from tillroll.queries._inputs import store_model
from tillroll.schemas import DIM_BRANDS
from tillroll.sources.delivery import table_path
from tillroll.sources.scratch import create_scratch_folder
from tillroll.streaming.job import FeedJob, read_feed
from tillroll.streaming.messages import DailyScans, QualityCounts, ReceiptIngest
from tillroll.streaming.receipts import CurrentReceipts, StatusComparison, TopBrands


def stream_ingest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per message, whether loaded into the history tables or rejected."""
    return _run_feed_job(spark, data_dir, ReceiptIngest)


def stream_current_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of every receipt in the feed."""
    return _run_feed_job(spark, data_dir, CurrentReceipts)


def stream_daily_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count receipts and users per scan date, separating out messages over three days late."""
    return _run_feed_job(spark, data_dir, DailyScans)


def stream_status_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipt counts, item counts and average spend by current status."""
    return _run_feed_job(spark, data_dir, StatusComparison)


def stream_top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's top five brand ranks per month, using the stored brand dimension."""
    warehouse = Warehouse.stored(spark, store_model(spark, data_dir, [DIM_BRANDS]))
    return _run_feed_job(spark, data_dir, TopBrands, warehouse.brand_names)


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's data quality issues by publish date."""
    staging = Staging.in_folder(spark, data_dir)
    return _run_feed_job(spark, data_dir, QualityCounts, staging.users, staging.brands)


def _run_feed_job(
    spark: SparkSession, data_dir: str, job_class: type[FeedJob], *lookup_dfs: DataFrame
) -> DataFrame:
    job = job_class(spark, create_scratch_folder(spark, "stream"), *lookup_dfs)
    return job.catch_up(read_feed(spark, table_path(data_dir, "receipt_feed")))
