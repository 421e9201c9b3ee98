"""Data quality drill-down reports: which receipts and users fail checks, and since when."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    lit,
    sequence,
    when,
)

from tillroll.functions.numbers import exact_product, ratio
from tillroll.functions.times import week_bucket
from tillroll.operators.joins import aggregate_orphans, find_orphans
from tillroll.operators.reshape import true_condition_names
from tillroll.plans.quality import (
    violates_any_rule,
    item_count_rules,
    date_order_rules,
    non_negative_rules,
    with_line_totals,
)
from tillroll.plans.warehouse import Warehouse


def invalid_receipts(warehouse: Warehouse) -> DataFrame:
    """Return one row per receipt and violated quality rule."""

    def find_violations(receipts: DataFrame, rules: dict) -> DataFrame:
        invalid_df = receipts.filter(violates_any_rule(rules))
        return invalid_df.select(
            "receipt_id", explode(true_condition_names(rules)).alias("rule")
        )

    # Each rule group reads only the columns it needs, so the joins shuffle only ids and counts.
    orphans = find_orphans(warehouse.receipts, warehouse.users, "user_id")
    return (
        find_violations(warehouse.receipts, date_order_rules() | non_negative_rules())
        .unionByName(find_violations(with_line_totals(warehouse), item_count_rules()))
        .unionByName(orphans.select("receipt_id", lit("unknown_user").alias("rule")))
    )


def reconcile_receipts(warehouse: Warehouse) -> DataFrame:
    """Return receipts whose reported item count or total does not match their line items."""
    rules = item_count_rules() | {
        "total_mismatch": col("total_spent") != col("line_total")
    }
    return (
        with_line_totals(warehouse)
        .filter(violates_any_rule(rules))
        .select(
            "receipt_id",
            "line_count",
            col("purchased_item_count").alias("reported_count"),
            "actual_count",
            "total_spent",
            "line_total",
        )
    )


def unknown_users(warehouse: Warehouse) -> DataFrame:
    """Aggregate receipt activity for each user id that is missing from the user dimension."""
    return aggregate_orphans(
        warehouse.receipts,
        warehouse.users,
        "user_id",
        count("*").alias("receipt_count"),
        F.sum("total_spent").alias("total_spent"),
        F.min("date_scanned").alias("first_scan"),
        F.max("date_scanned").alias("last_scan"),
    )


def weekly_quality_alerts(
    warehouse: Warehouse,
    baseline_weeks: int = 4,
    factor: int = 2,
    min_failures: int = 5,
) -> DataFrame:
    """Count receipts failing date or item count rules per week and flag failure rate spikes.

    A week is flagged if at least ``min_failures`` receipts fail and its failure rate is more than
    ``factor`` times that of the preceding ``baseline_weeks`` calendar weeks.
    """
    weekly_counts = (
        with_line_totals(warehouse)
        .filter(col("date_scanned").isNotNull())
        .groupBy(week_bucket("date_scanned").alias("week"))
        .agg(
            count("*").alias("receipts"),
            count_if(violates_any_rule(date_order_rules() | item_count_rules())).alias(
                "failed"
            ),
        )
    )
    # Explode each week so it counts toward itself and the rolling baselines of later weeks.
    is_current_week = col("weeks_later") == 0
    counts_with_baseline = (
        weekly_counts.withColumn(
            "weeks_later", explode(sequence(lit(0), lit(baseline_weeks)))
        )
        .groupBy(date_add("week", col("weeks_later") * 7).alias("week_start"))
        .agg(
            F.sum(when(is_current_week, col("receipts"))).alias("receipt_count"),
            F.sum(when(is_current_week, col("failed"))).alias("failed_count"),
            F.sum(when(~is_current_week, col("receipts"))).alias("earlier_receipts"),
            F.sum(when(~is_current_week, col("failed"))).alias("earlier_failed"),
        )
        .filter(col("receipt_count").isNotNull())
    )
    exceeds_threshold = exact_product(
        "failed_count", "earlier_receipts"
    ) > exact_product(col("earlier_failed") * factor, "receipt_count")
    return counts_with_baseline.select(
        "week_start",
        "receipt_count",
        "failed_count",
        ratio("earlier_failed", "earlier_receipts").alias("baseline_rate"),
        coalesce(
            exceeds_threshold & (col("failed_count") >= min_failures), lit(False)
        ).alias("alert"),
    )
