"""Business reports and summaries."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import reports, summaries
from tillroll.plans.loading import by_month
from tillroll.plans.warehouse import SCAN_MONTH
from tillroll.queries._inputs import create_scratch_table, build_warehouse_views
from tillroll.sources.delivery import read_table

# Time-dependent reports default to the end of June 2024 so that their results are
# reproducible regardless of the run date.
PERIOD_START = datetime(2024, 6, 1, tzinfo=timezone.utc)
PERIOD_END = datetime(2024, 7, 1, tzinfo=timezone.utc)


def top_brands_latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most scanned brands in the latest month."""
    return reports.top_brands_latest_month(build_warehouse_views(spark, data_dir))


def top_brands_by_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month's top five brands by receipt count, matched using keyword rules."""
    rules_df = read_table(spark, data_dir, "keyword_rules")
    return reports.top_brands_by_description(
        build_warehouse_views(spark, data_dir), rules_df
    )


def top_brands_latest_branded_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most scanned brands in the latest month with a known-brand line item."""
    return reports.top_brands_latest_branded_month(
        build_warehouse_views(spark, data_dir)
    )


def brand_rank_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top five brand ranks of the latest month and the previous month."""
    return reports.brand_rank_month_over_month(build_warehouse_views(spark, data_dir))


def monthly_brand_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brands in each month's top five ranks, with their previous month's rank."""
    return reports.monthly_brand_rankings(build_warehouse_views(spark, data_dir))


def status_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare items purchased and average spend between accepted and rejected receipts."""
    return reports.status_comparison(build_warehouse_views(spark, data_dir))


def new_user_top_brand(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Return the top brand by spend among users created since six months before ``as_of``."""
    return reports.new_user_top_brand(build_warehouse_views(spark, data_dir), as_of)


def cohort_top_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top brand by spend, then transaction count, among all known users."""
    return reports.cohort_top_brand(build_warehouse_views(spark, data_dir))


def cohort_top_brand_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top brand by spend among all known users."""
    return reports.cohort_top_brand_by_spend(build_warehouse_views(spark, data_dir))


def cohort_top_brand_by_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top brand by transaction count among all known users."""
    return reports.cohort_top_brand_by_transactions(
        build_warehouse_views(spark, data_dir)
    )


def new_user_brand_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all brands by brand-level spend and by receipt count among recent sign-ups."""
    return reports.new_user_brand_ranking(build_warehouse_views(spark, data_dir))


def receipt_line_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write branded line items denormalized with receipt and user data, partitioned by month."""
    details_df = summaries.receipt_line_details(build_warehouse_views(spark, data_dir))
    return create_scratch_table(spark, "line-details").replace(
        by_month(details_df), [SCAN_MONTH]
    )


def monthly_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a reporting table of receipts, users, items, points and spend by month and status."""
    summary_df = summaries.monthly_status_summary(
        build_warehouse_views(spark, data_dir)
    )
    return create_scratch_table(spark, "status-summary").replace(summary_df)


def user_activity(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Return each user's active flag and whether they logged in or scanned in ``[start, end)``."""
    return summaries.user_activity(build_warehouse_views(spark, data_dir), start, end)


def signup_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize scans and spend for each monthly sign-up cohort in the months after sign-up."""
    return summaries.signup_cohort_activity(build_warehouse_views(spark, data_dir))


def category_spend_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manufacturer's share of accepted spend per category."""
    return summaries.category_spend_shares(build_warehouse_views(spark, data_dir))


def brands_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return brand pairs that co-occur on at least three receipts, with their lift."""
    return summaries.brands_bought_together(build_warehouse_views(spark, data_dir))
