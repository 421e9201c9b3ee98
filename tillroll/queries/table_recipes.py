"""Usage examples for filtering, joining, aggregating and ranking warehouse tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_first,
    col,
    count,
    count_distinct,
)

from tillroll.functions.numbers import ratio
from tillroll.operators import joins, periods, ranking, reshape
from tillroll.operators.profile import share_of_total
from tillroll.plans.catalogue import enrich_items
from tillroll.plans.model import verify_brands_against_items
from tillroll.plans.quality import (
    violates_any_rule,
    date_order_rules,
    non_negative_rules,
)
from tillroll.plans.staging import Staging
from tillroll.plans.warehouse import SCAN_MONTH, join_receipt_lines
from tillroll.queries._inputs import build_warehouse_views
from tillroll.queries.reports import PERIOD_END
from tillroll.schemas import ACCEPTED, REJECTED

STATUS_COLUMN = "rewards_receipt_status"


def invalid_finalized_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted or rejected receipts with out-of-order dates or negative values."""
    receipts_df = build_warehouse_views(spark, data_dir).receipts
    is_finalized = col(STATUS_COLUMN).isin(ACCEPTED, REJECTED)
    is_invalid = violates_any_rule(date_order_rules() | non_negative_rules())
    return receipts_df.filter(is_finalized & is_invalid).select(
        "receipt_id", STATUS_COLUMN
    )


def receipts_of_latest_two_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipts scanned in the latest month of the data or the previous month."""
    receipts_df = build_warehouse_views(spark, data_dir).dated_receipts.select(
        "receipt_id", SCAN_MONTH
    )
    return periods.filter_latest_months(receipts_df, SCAN_MONTH, 2)


def recent_signups(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Return users created since six months before ``as_of``."""
    users_df = build_warehouse_views(spark, data_dir).users
    return periods.filter_trailing_months(users_df, "created_date", 6, as_of)


def lines_with_scan_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line items that match a receipt and a brand, with scan time and brand name."""
    warehouse = build_warehouse_views(spark, data_dir)
    joined_df = join_receipt_lines(
        warehouse.receipts, warehouse.items, warehouse.brand_names
    )
    return joined_df.select(
        "receipt_id", "date_scanned", "barcode", "brand_name", "final_price"
    )


def candidate_brands_of_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich staged line items with the ID and name of every catalogue entry for their barcode."""
    staging = Staging.in_folder(spark, data_dir)
    items_df = staging.items.select("receipt_id", "barcode")
    return enrich_items(items_df, staging.brands.select("barcode", "brand_id", "name"))


def orphaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged line items with no matching receipt."""
    staging = Staging.in_folder(spark, data_dir)
    return joins.find_orphans(staging.items, staging.receipts, "receipt_id")


def verified_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each catalogue entry is verified by at least one line item."""
    staging = Staging.in_folder(spark, data_dir)
    return verify_brands_against_items(staging.brands, staging.items)


def top_brand_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged line items whose barcode matches a catalogue entry flagged ``top_brand``."""
    staging = Staging.in_folder(spark, data_dir)
    return joins.semi_join(staging.items, staging.brands.filter("top_brand"), "barcode")


def signups_with_latest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sign-up time and the latest sign-up time across all users."""
    users_df = build_warehouse_views(spark, data_dir).users.select(
        "user_id", "created_date"
    )
    return joins.add_scalar_columns(
        users_df, users_df.agg(F.max("created_date").alias("latest_signup"))
    )


def reported_and_actual_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receipt's reported item count and the sum of its line item quantities."""
    warehouse = build_warehouse_views(spark, data_dir)
    receipts_df = warehouse.receipts.select("receipt_id", "purchased_item_count")
    actual_count = F.sum("quantity_purchased").alias("actual_count")
    return joins.join_child_aggregates(
        receipts_df, warehouse.items, "receipt_id", actual_count
    )


def sales_per_barcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and priced line item counts, spend and mean price per barcode."""
    return (
        build_warehouse_views(spark, data_dir)
        .items.groupBy("barcode")
        .agg(
            count("*").alias("line_count"),
            count("final_price").alias("priced_lines"),
            F.sum("final_price").alias("spend"),
            ratio(F.sum("final_price"), count("final_price")).alias("mean_price"),
        )
    )


def receipts_per_barcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct receipts per barcode."""
    items_df = build_warehouse_views(spark, data_dir).items
    return items_df.groupBy("barcode").agg(
        count_distinct("receipt_id").alias("receipt_count")
    )


def scan_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receipt count and the earliest and latest scan times."""
    return build_warehouse_views(spark, data_dir).receipts.agg(
        count("*").alias("receipt_count"),
        F.min("date_scanned").alias("first_scan"),
        F.max("date_scanned").alias("last_scan"),
    )


def distinct_barcode_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct barcode and description pairs."""
    return (
        build_warehouse_views(spark, data_dir)
        .items.select("barcode", "description")
        .distinct()
    )


def statuses_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot receipt counts per status into latest-month and previous-month columns."""
    receipts_df = build_warehouse_views(spark, data_dir).dated_receipts
    latest_month = receipts_df.agg(F.max(SCAN_MONTH)).scalar()
    months = {
        "current_count": latest_month,
        "previous_count": add_months(latest_month, -1),
    }
    counts_df = receipts_df.groupBy(SCAN_MONTH, STATUS_COLUMN).count()
    return reshape.pivot_periods(counts_df, STATUS_COLUMN, SCAN_MONTH, "count", months)


def net_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipt IDs whose line item prices sum to a negative total."""
    items_df = build_warehouse_views(spark, data_dir).items
    totals_df = items_df.groupBy("receipt_id").agg(
        F.sum("final_price").alias("line_total")
    )
    return totals_df.filter(col("line_total") < 0)


def first_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest scanned receipt for each user."""
    scans_df = build_warehouse_views(spark, data_dir).receipts.select(
        "user_id", "receipt_id", "date_scanned"
    )
    return ranking.deduplicate_by_key(
        scans_df.dropna(), ["user_id"], ["date_scanned", "receipt_id"]
    )


def monthly_user_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense-rank users by receipt count within each month."""
    scan_counts_df = _monthly_scans_per_user(spark, data_dir)
    return ranking.dense_rank_by_group(
        scan_counts_df, [SCAN_MONTH], "receipt_count", "user_rank"
    )


def top_users_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users in the top three ranks by receipt count for each month."""
    scan_counts_df = _monthly_scans_per_user(spark, data_dir)
    return ranking.top_ranks_per_group(
        scan_counts_df, [SCAN_MONTH], "receipt_count", 3, "user_rank"
    )


def users_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of users by state."""
    return share_of_total(build_warehouse_views(spark, data_dir).users, ["state"])


def largest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five receipts with the highest totals."""
    totals_df = build_warehouse_views(spark, data_dir).receipts.select(
        "receipt_id", "total_spent"
    )
    return ranking.top_k(totals_df, ["total_spent"], 5, "receipt_id")


def receipts_in_scan_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all receipts by scan time ascending, nulls first."""
    scans_df = build_warehouse_views(spark, data_dir).receipts.select(
        "receipt_id", "date_scanned"
    )
    return scans_df.orderBy(asc_nulls_first("date_scanned"), "receipt_id")


def user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union sign-ups, last logins and scans into a single event table."""
    warehouse = build_warehouse_views(spark, data_dir)

    def select_events(df: DataFrame, timestamp_col: str) -> DataFrame:
        return df.select("user_id", col(timestamp_col).alias("occurred_at")).dropna()

    events_by_type = {
        "signup": select_events(warehouse.users, "created_date"),
        "last_login": select_events(warehouse.users, "last_login"),
        "scan": select_events(warehouse.receipts, "date_scanned"),
    }
    return reshape.union_with_label(events_by_type, "event")


def _monthly_scans_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    scans_df = (
        build_warehouse_views(spark, data_dir)
        .dated_receipts.select(SCAN_MONTH, "user_id")
        .dropna()
    )
    return scans_df.groupBy(SCAN_MONTH, "user_id").agg(
        count("*").alias("receipt_count")
    )
