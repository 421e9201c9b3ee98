"""Standard business reports: top brands, accepted vs. rejected receipts and new users' brands.

Brands are grouped by name, so barcodes that share a name are aggregated together. Several reports
count line items by default, although their column names refer to receipts or transactions.
``count="receipts"`` counts each receipt once per brand instead.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, asc_nulls_first, col, count_distinct, lit

from tillroll.functions.numbers import format_currency, rounded_quotient
from tillroll.functions.times import month_bucket
from tillroll.operators.joins import join_lookup
from tillroll.operators.periods import filter_latest_months, filter_trailing_months
from tillroll.operators.ranking import dense_rank_by_group, top_k, top_ranks_per_group
from tillroll.operators.reshape import pivot_periods
from tillroll.plans.keywords import apply_rules
from tillroll.plans.warehouse import SCAN_MONTH, Warehouse, join_receipt_lines
from tillroll.schemas import ACCEPTED, MONEY_TOTAL, REJECTED
from tillroll.sources.scratch import materialize

CountMode = Literal["lines", "receipts"]


def top_brands_latest_month(
    warehouse: Warehouse, k: int = 5, count: CountMode = "lines"
) -> DataFrame:
    """Return the latest scan month's top brands by scans; empty if it has no branded items."""
    lines, _ = warehouse.latest_lines()
    return _top_brands_by_scans(_scans_per_brand(warehouse, lines, count), k).drop(
        "latest_month"
    )


def top_brands_by_description(
    warehouse: Warehouse, rules: DataFrame, k: int = 5
) -> DataFrame:
    """Return the latest month's top brands by receipt count, matched by keyword, not barcode."""
    lines, _ = warehouse.latest_lines()
    grouped = apply_rules(lines, rules).groupBy(SCAN_MONTH, "brand_name")
    return _top_brands_by_scans(
        grouped.agg(count_distinct("receipt_id").alias("scans")), k
    )


def top_brands_latest_branded_month(
    warehouse: Warehouse, k: int = 5, count: CountMode = "lines"
) -> DataFrame:
    """Return the top brands by scans for the latest month in which any item has a known brand."""
    lines, _ = warehouse.latest_lines()
    scan_counts = materialize(_scans_per_brand(warehouse, lines, count))
    # The latest month nearly always has branded items, so read the full history only as a fallback.
    if scan_counts.isEmpty():
        scan_counts = materialize(
            _scans_per_brand(warehouse, warehouse.dated_items(), count)
        )
    return _top_brands_by_scans(filter_latest_months(scan_counts, SCAN_MONTH), k)


def brand_rank_month_over_month(
    warehouse: Warehouse, k: int = 5, strict_previous: bool = False
) -> DataFrame:
    """Return the brands ranked in the top ``k`` by receipt count in the latest or previous month.

    Ranks outside the top ``k`` are null. If the previous month has no receipts, the comparison
    falls back to the latest month, unless ``strict_previous`` is set.
    """
    lines, months = warehouse.latest_lines(2)
    latest, earliest = (
        lit(months[i] if months else None).cast("date") for i in (0, -1)
    )
    previous = add_months(latest, -1) if strict_previous else earliest

    scan_counts = materialize(_scans_per_brand(warehouse, lines, "receipts"))
    top_brands = top_ranks_per_group(scan_counts, [SCAN_MONTH], "scans", k)
    ranks = pivot_periods(
        top_brands,
        "brand_name",
        SCAN_MONTH,
        "rank",
        {"current_rank": latest, "previous_rank": previous},
    )
    return ranks.orderBy(asc_nulls_first("current_rank"), "brand_name")


def monthly_brand_rankings(warehouse: Warehouse, k: int = 5) -> DataFrame:
    """Return each month's top brands by receipt count, with their rank in the previous month.

    The previous rank is included even if it is outside the top ``k``.
    """
    scan_counts = materialize(
        _scans_per_brand(warehouse, warehouse.dated_items(), "receipts")
    )
    ranked = dense_rank_by_group(scan_counts, [SCAN_MONTH], "scans", "brand_rank")
    previous_ranks = ranked.select(
        add_months(SCAN_MONTH, 1).alias(SCAN_MONTH),
        "brand_name",
        col("brand_rank").alias("previous_rank"),
    )
    return (
        ranked.filter(col("brand_rank") <= k)
        .withColumnRenamed("scans", "receipt_count")
        .join(previous_ranks, [SCAN_MONTH, "brand_name"], "left")
    )


def status_comparison(
    warehouse: Warehouse, statuses: Sequence[str] = (ACCEPTED, REJECTED)
) -> DataFrame:
    """Return the total items purchased and average spend for each of ``statuses``."""
    avg_spend = rounded_quotient(F.sum("total_spent"), F.count("total_spent"), places=2)
    return (
        warehouse.receipts.filter(col("rewards_receipt_status").isin(list(statuses)))
        .groupBy("rewards_receipt_status")
        .agg(
            F.sum("purchased_item_count").alias("total_items_purchased"),
            format_currency(avg_spend).alias("avg_spend"),
        )
    )


def new_user_top_brand(
    warehouse: Warehouse,
    as_of: datetime | None = None,
    months: int = 6,
    count: CountMode = "lines",
) -> DataFrame:
    """Return the top brand by spend for users created since ``months`` before ``as_of`` (or now)."""
    new_users = filter_trailing_months(warehouse.users, "created_date", months, as_of)
    return _top_brand_for_users(warehouse, new_users, ["total_spend"], count)


def cohort_top_brand(
    warehouse: Warehouse, months: int | None = None, count: CountMode = "lines"
) -> DataFrame:
    """Return a cohort's top brand by spend, then transactions. See :func:`get_signup_cohort`."""
    order_by = ["total_spend", "total_transactions"]
    return _top_brand_for_users(
        warehouse, get_signup_cohort(warehouse, months), order_by, count
    )


def cohort_top_brand_by_spend(
    warehouse: Warehouse, months: int | None = None, count: CountMode = "lines"
) -> DataFrame:
    """Return a cohort's top brand by spend. See :func:`get_signup_cohort`."""
    top_brand = _top_brand_for_users(
        warehouse, get_signup_cohort(warehouse, months), ["total_spend"], count
    )
    return top_brand.drop("total_transactions")


def cohort_top_brand_by_transactions(
    warehouse: Warehouse, months: int | None = None, count: CountMode = "lines"
) -> DataFrame:
    """Return a cohort's top brand by transaction count. See :func:`get_signup_cohort`."""
    top_brand = _top_brand_for_users(
        warehouse, get_signup_cohort(warehouse, months), ["total_transactions"], count
    )
    return top_brand.drop("total_spend")


def new_user_brand_ranking(warehouse: Warehouse, months: int = 6) -> DataFrame:
    """Rank all brands bought by recent sign-ups by line item spend and by receipt count."""
    lines = join_receipt_lines(
        warehouse.receipts,
        warehouse.items,
        warehouse.brand_names,
        get_signup_cohort(warehouse, months),
    )
    # Each receipt belongs to one user, so the per-user distinct counts can safely be summed.
    user_totals = lines.groupBy("brand_name", "user_id").agg(
        F.sum("final_price").alias("spend"),
        count_distinct("receipt_id").alias("receipt_count"),
    )
    brand_totals = materialize(
        user_totals.groupBy("brand_name").agg(
            F.sum("spend").cast(MONEY_TOTAL).alias("spend"),
            F.sum("receipt_count").alias("receipt_count"),
            F.count("*").alias("user_count"),
        )
    )
    ranked_by_spend = dense_rank_by_group(brand_totals, [], "spend", "spend_rank")
    return dense_rank_by_group(ranked_by_spend, [], "receipt_count", "receipt_rank")


def get_signup_cohort(warehouse: Warehouse, months: int | None) -> DataFrame:
    """Return the users who signed up in the latest sign-up month or the ``months`` before it.

    Returns all users if ``months`` is None. The result is always empty if no user has a sign-up
    date.
    """
    users = warehouse.users
    if months is None:
        return users.filter(users.agg(F.max("created_date")).scalar().isNotNull())
    return filter_latest_months(users, month_bucket("created_date"), months + 1)


def _sum_per_brand(
    warehouse: Warehouse,
    lines: DataFrame,
    count: CountMode,
    group_cols: Sequence[str],
    **measures: Column,
) -> DataFrame:
    """Sum receipt-level measures by brand, once per line item or once per receipt."""
    agg_exprs = [F.sum(name).alias(name) for name in measures]
    line_measures = lines.withColumns(measures).select(
        "receipt_id", "barcode", *group_cols, *measures
    )
    if count == "lines":
        barcode_totals = line_measures.groupBy("barcode", *group_cols).agg(*agg_exprs)
        branded = barcode_totals.join(warehouse.brand_names, "barcode")
    elif count == "receipts":
        branded = (
            join_lookup(line_measures, warehouse.brand_names, "barcode")
            .drop("barcode")
            .distinct()
        )
    else:
        raise ValueError(f"count must be one of {get_args(CountMode)}, not {count!r}")
    return branded.groupBy(*group_cols, "brand_name").agg(*agg_exprs)


def _scans_per_brand(
    warehouse: Warehouse, lines: DataFrame, count: CountMode
) -> DataFrame:
    dated_lines = lines.filter(col(SCAN_MONTH).isNotNull())
    return _sum_per_brand(warehouse, dated_lines, count, [SCAN_MONTH], scans=lit(1))


def _top_brands_by_scans(scan_counts: DataFrame, k: int) -> DataFrame:
    return top_k(scan_counts, ["scans"], k, "brand_name").select(
        col(SCAN_MONTH).cast("string").alias("latest_month"),
        "brand_name",
        col("scans").alias("receipts_scanned"),
    )


def _top_brand_for_users(
    warehouse: Warehouse, users: DataFrame, order_by: Sequence[str], count: CountMode
) -> DataFrame:
    """Return the top brand for ``users``. Spend sums the full receipt total per counted row."""
    lines = join_receipt_lines(warehouse.receipts, warehouse.items, users=users)
    brand_totals = _sum_per_brand(
        warehouse,
        lines,
        count,
        [],
        total_spend=col("total_spent"),
        total_transactions=lit(1),
    )
    top_brand = top_k(brand_totals, order_by, 1, "brand_name")
    return top_brand.withColumn("total_spend", format_currency("total_spend"))
