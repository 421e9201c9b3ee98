"""Data quality checks and their detailed findings."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import anomalies, findings, quality
from tillroll.plans.staging import Staging
from tillroll.plans.warehouse import Warehouse
from tillroll.queries._inputs import create_scratch_table, build_warehouse_views


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all warehouse quality checks, then log and return the results."""
    log_table = create_scratch_table(spark, "quality-log")
    return quality.quality_report(
        spark, build_warehouse_views(spark, data_dir), log_table
    )


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each model table."""
    return quality.check_row_counts(build_warehouse_views(spark, data_dir))


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in each model table and in its staging table."""
    staging = Staging.in_folder(spark, data_dir)
    return quality.check_duplicate_keys(Warehouse.from_staging(staging), staging)


def check_orphaned_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count receipts with no matching user."""
    return quality.check_orphaned_receipts(build_warehouse_views(spark, data_dir))


def check_orphaned_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count line items with no matching receipt."""
    return quality.check_orphaned_items(build_warehouse_views(spark, data_dir))


def check_unbranded_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count line items without a brand."""
    return quality.check_unbranded_items(build_warehouse_views(spark, data_dir))


def check_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count receipts whose dates are out of chronological order."""
    return quality.check_date_order(build_warehouse_views(spark, data_dir))


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count receipts with a negative total, item count or points value."""
    return quality.check_non_negative(build_warehouse_views(spark, data_dir))


def check_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count receipts whose reported item count does not match their line items."""
    return quality.check_item_counts(build_warehouse_views(spark, data_dir))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of receipts by status."""
    return quality.status_distribution(build_warehouse_views(spark, data_dir))


def invalid_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each receipt's rule violations to a findings table and return it."""
    violations_df = findings.invalid_receipts(build_warehouse_views(spark, data_dir))
    return create_scratch_table(spark, "invalid-receipts").replace(violations_df)


def reconcile_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipts whose item count or total does not match their line items."""
    return findings.reconcile_receipts(build_warehouse_views(spark, data_dir))


def unknown_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize receipt activity for user IDs missing from the user dimension."""
    return findings.unknown_users(build_warehouse_views(spark, data_dir))


def weekly_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid receipts per week and flag spikes in the failure rate."""
    return findings.weekly_quality_alerts(build_warehouse_views(spark, data_dir))


def duplicate_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receipts that duplicate an earlier scan of the same purchase."""
    staging = Staging.in_folder(spark, data_dir)
    return anomalies.find_duplicate_scans(staging.receipts, staging.items)


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts linked by scans of the same purchases."""
    staging = Staging.in_folder(spark, data_dir)
    return anomalies.find_linked_accounts(staging.receipts, staging.items)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find line items priced more than a factor of five from their barcode's median."""
    return anomalies.find_price_outliers(Staging.in_folder(spark, data_dir).items)
