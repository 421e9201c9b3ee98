"""Denormalized tables and summaries of user activity and purchases."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct

from tillroll.functions.numbers import ratio
from tillroll.functions.times import month_bucket, calendar_months_between
from tillroll.operators.baskets import find_frequent_pairs
from tillroll.operators.joins import join_child_aggregates, join_group_values
from tillroll.operators.periods import timestamp_literal
from tillroll.plans.warehouse import SCAN_MONTH, Warehouse, join_receipt_lines
from tillroll.schemas import ACCEPTED, MONEY_TOTAL, UNKNOWN
from tillroll.sources.scratch import materialize


def receipt_line_details(warehouse: Warehouse) -> DataFrame:
    """Return the reporting columns for every line item with a matching receipt, user and brand."""
    lines = join_receipt_lines(
        warehouse.dated_receipts, warehouse.items, warehouse.brands, warehouse.users
    )
    return lines.select(
        "receipt_id",
        "user_id",
        "state",
        SCAN_MONTH,
        "rewards_receipt_status",
        "barcode",
        col("name").alias("brand_name"),
        "category",
        "quantity_purchased",
        "final_price",
    )


def monthly_status_summary(warehouse: Warehouse) -> DataFrame:
    """Aggregate receipts, users, items, points and spend by scan month and status."""
    return warehouse.dated_receipts.groupBy(SCAN_MONTH, "rewards_receipt_status").agg(
        count("*").alias("receipt_count"),
        count_distinct("user_id").alias("user_count"),
        F.sum("purchased_item_count").alias("total_items_purchased"),
        F.sum("points_earned").alias("points_earned"),
        F.sum("total_spent").alias("total_spent"),
        ratio(F.sum("total_spent"), count("total_spent")).alias("avg_spend"),
    )


def user_activity(warehouse: Warehouse, start: datetime, end: datetime) -> DataFrame:
    """Return each user's active flag and whether they logged in or scanned in ``[start, end)``."""

    def is_in_period(timestamp_col: str) -> Column:
        return (col(timestamp_col) >= timestamp_literal(start)) & (
            col(timestamp_col) < timestamp_literal(end)
        )

    users = join_child_aggregates(
        warehouse.users,
        warehouse.receipts,
        "user_id",
        count("*").alias("receipt_count"),
        F.sum("total_spent").alias("total_spent"),
        F.max("date_scanned").alias("last_scan"),
        bool_or(is_in_period("date_scanned")).alias("recent_scan"),
    )
    return users.select(
        "user_id",
        "active",
        "receipt_count",
        "total_spent",
        "last_scan",
        is_in_period("last_login").alias("recent_login"),
        "recent_scan",
    ).fillna({"receipt_count": 0, "recent_login": False, "recent_scan": False})


def signup_cohort_activity(warehouse: Warehouse) -> DataFrame:
    """Aggregate active users, receipts and spend by sign-up month and months since sign-up."""
    signups = warehouse.users.select(
        "user_id", month_bucket("created_date").alias("signup_month")
    )
    # Pre-aggregate to one row per user and month, regardless of how many receipts a user scans.
    user_months = warehouse.dated_receipts.groupBy("user_id", SCAN_MONTH).agg(
        count("*").alias("receipt_count"), F.sum("total_spent").alias("total_spent")
    )
    activity = (
        user_months.join(signups, "user_id")
        .withColumn("months_since", calendar_months_between("signup_month", SCAN_MONTH))
        .filter(col("months_since") >= 0)
        .groupBy("signup_month", "months_since")
        .agg(
            count("*").alias("active_users"),
            F.sum("receipt_count").alias("receipt_count"),
            F.sum("total_spent").cast(MONEY_TOTAL).alias("total_spent"),
        )
    )
    cohort_sizes = signups.groupBy("signup_month").agg(count("*").alias("cohort_users"))
    return activity.join(cohort_sizes, "signup_month").select(
        "signup_month",
        "months_since",
        "cohort_users",
        "active_users",
        "receipt_count",
        "total_spent",
    )


def category_spend_shares(warehouse: Warehouse) -> DataFrame:
    """Return each manufacturer's share of spend per product category, on accepted receipts."""
    accepted_receipts = warehouse.receipts.filter(
        col("rewards_receipt_status") == ACCEPTED
    )
    manufacturer_totals = materialize(
        join_receipt_lines(accepted_receipts, warehouse.items, warehouse.brands)
        .groupBy("category", "cpg_id")
        .agg(
            count_distinct("name").alias("brand_count"),
            count_distinct("receipt_id").alias("receipt_count"),
            F.sum("final_price").alias("spend"),
        )
    )
    category_totals = manufacturer_totals.groupBy("category").agg(
        F.sum("spend").alias("category_spend")
    )
    return join_group_values(manufacturer_totals, category_totals, ["category"]).select(
        *manufacturer_totals.columns,
        ratio("spend", "category_spend").alias("spend_share")
    )


def brands_bought_together(warehouse: Warehouse, min_receipts: int = 3) -> DataFrame:
    """Return brand pairs that co-occur on at least ``min_receipts`` receipts, with their lift."""
    known_brands = warehouse.brand_names.filter(col("brand_name") != UNKNOWN)
    lines = join_receipt_lines(warehouse.receipts, warehouse.items, known_brands)
    basket_items = lines.select("receipt_id", "brand_name").toDF("basket", "item")
    pairs = find_frequent_pairs(basket_items, min_receipts)
    return pairs.toDF("brand_a", "brand_b", "receipt_count", "lift")
