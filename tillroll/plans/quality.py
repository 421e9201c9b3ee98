"""Data quality checks for the warehouse, and the job that runs them and logs the results."""

import logging
import operator
import uuid
from collections.abc import Callable, Mapping
from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from tillroll.errors import PartialFailureError
from tillroll.operators.joins import count_orphans, join_child_aggregates
from tillroll.operators.periods import timestamp_literal
from tillroll.operators.profile import share_of_total
from tillroll.operators.reshape import union_with_label
from tillroll.plans.lookups import check_warehouse_layout
from tillroll.plans.staging import Staging
from tillroll.plans.warehouse import Warehouse
from tillroll.schemas import FCT_RECEIPTS, MODEL_TABLES, ModelTable
from tillroll.session import run_and_collect_failures
from tillroll.sources.literals import create_literal_df
from tillroll.sources.tables import VersionedTable

log = logging.getLogger(__name__)

Rules = Mapping[str, Column]

ORPHANED_RECEIPTS = "Orphaned Receipts"
ORPHANED_ITEMS = "Orphaned Items"
UNBRANDED_ITEMS = "Items without Brands"
INVALID_DATES = "Invalid Date Records"
INVALID_NUMBERS = "Invalid Numeric Values"
COUNT_MISMATCHES = "Receipts with Item Count Mismatch"
REPORT_ORDER = (
    *(
        f"{table.name} {measure}"
        for measure in ("rows", "duplicates")
        for table in MODEL_TABLES
    ),
    ORPHANED_RECEIPTS,
    ORPHANED_ITEMS,
    UNBRANDED_ITEMS,
    INVALID_DATES,
    INVALID_NUMBERS,
    COUNT_MISMATCHES,
)


def date_order_rules() -> dict[str, Column]:
    """Return rules that flag receipts whose dates are out of order."""
    date_scanned = col("date_scanned")
    return {
        "created_after_scan": col("create_date") > date_scanned,
        "scanned_after_finish": date_scanned > col("finished_date"),
        "purchased_after_scan": col("purchase_date") > date_scanned,
    }


def non_negative_rules() -> dict[str, Column]:
    """Return rules that flag negative receipt values. Negative bonus points are allowed."""
    return {
        "negative_spend": col("total_spent") < 0,
        "negative_item_count": col("purchased_item_count") < 0,
        "negative_points": col("points_earned") < 0,
    }


def item_count_rules() -> dict[str, Column]:
    """Return a rule that flags item counts differing from ``actual_count`` (summed quantities)."""
    return {"item_count_mismatch": col("purchased_item_count") != col("actual_count")}


def violates_any_rule(rules: Rules) -> Column:
    """Return whether a receipt violates any rule. A null comparison is not a violation."""
    return coalesce(reduce(operator.or_, rules.values()), lit(False))


def with_line_totals(warehouse: Warehouse) -> DataFrame:
    """Add the line aggregates ``line_count``, ``actual_count`` and ``line_total`` to receipts."""
    return join_child_aggregates(
        warehouse.receipts,
        warehouse.items,
        "receipt_id",
        F.count("*").alias("line_count"),
        F.sum("quantity_purchased").alias("actual_count"),
        F.sum("final_price").alias("line_total"),
    )


def check_row_counts(warehouse: Warehouse) -> DataFrame:
    """Count the rows in each model table."""
    counts = {table.name: _row_count(warehouse.table(table)) for table in MODEL_TABLES}
    return union_with_label(counts, "table_name").withColumnRenamed(
        "count", "record_count"
    )


def check_duplicate_keys(
    warehouse: Warehouse, staging: Staging | None = None
) -> DataFrame:
    """Count duplicate keys in each model table and, if given, in its staging table."""
    model_counts = _count_duplicates_by_table(warehouse.table, "duplicate_count")
    if staging is None:
        return model_counts
    staging_counts = _count_duplicates_by_table(
        lambda t: staging.table(t.staged_as), "staged_duplicate_count"
    )
    return model_counts.join(staging_counts, "test")


def check_orphaned_receipts(warehouse: Warehouse) -> DataFrame:
    """Count the receipts whose user is missing or unknown."""
    return _to_check_result(
        ORPHANED_RECEIPTS, count_orphans(warehouse.receipts, warehouse.users, "user_id")
    )


def check_orphaned_items(warehouse: Warehouse) -> DataFrame:
    """Count the line items with no matching receipt."""
    return _to_check_result(
        ORPHANED_ITEMS, count_orphans(warehouse.items, warehouse.receipts, "receipt_id")
    )


def check_unbranded_items(warehouse: Warehouse) -> DataFrame:
    """Count the line items whose barcode is missing or not in the brand dimension."""
    unbranded_count_df = count_orphans(warehouse.items, warehouse.brands, "barcode")
    return _to_check_result(UNBRANDED_ITEMS, unbranded_count_df)


def check_date_order(warehouse: Warehouse) -> DataFrame:
    """Count the receipts whose dates are out of order."""
    return _count_violations(INVALID_DATES, warehouse.receipts, date_order_rules())


def check_non_negative(warehouse: Warehouse) -> DataFrame:
    """Count the receipts with a negative total, item count or points."""
    return _count_violations(INVALID_NUMBERS, warehouse.receipts, non_negative_rules())


def check_item_counts(warehouse: Warehouse) -> DataFrame:
    """Count the receipts whose reported item count differs from the sum of line quantities."""
    receipts = with_line_totals(warehouse)
    return _count_violations(COUNT_MISMATCHES, receipts, item_count_rules())


def status_distribution(warehouse: Warehouse) -> DataFrame:
    """Return the count and share of receipts per status, without normalizing status values."""
    return share_of_total(warehouse.receipts, ["rewards_receipt_status"])


def quality_report(
    spark: SparkSession,
    warehouse: Warehouse,
    quality_log: VersionedTable,
    run_id: str | None = None,
    run_at: datetime | None = None,
    audit_layout: bool = False,
) -> DataFrame:
    """Run all checks, append their ``test, count, passed`` rows to the log table and return them.

    Reusing a ``run_id`` replaces that run's log rows. Checks that read the same rows are combined
    into one step. If a step raises, the others still run and their results are logged before a
    ``PartialFailureError`` reports the failed step. ``audit_layout`` adds the two layout checks
    for a stored warehouse, each with a count of 1 on failure.
    """

    def run_table_checks(table: ModelTable) -> dict[str, int]:
        agg_exprs = {
            f"{table.name} rows": F.count("*"),
            f"{table.name} duplicates": F.count("*") - count_distinct(table.key),
        }
        if table == FCT_RECEIPTS:
            agg_exprs[INVALID_DATES] = count_if(violates_any_rule(date_order_rules()))
            agg_exprs[INVALID_NUMBERS] = count_if(
                violates_any_rule(non_negative_rules())
            )
        return dict(
            zip(agg_exprs, warehouse.table(table).agg(*agg_exprs.values()).first())
        )

    def run_reconciliation_checks() -> dict[str, int]:
        receipts = warehouse.receipts.withColumn("known", lit(True))
        line_totals = warehouse.items.groupBy("receipt_id").agg(
            F.count("*").alias("lines"),
            F.sum("quantity_purchased").alias("actual_count"),
        )
        orphan_count, mismatch_count = (
            line_totals.join(receipts, "receipt_id", "left")
            .agg(
                F.sum(when(col("known").isNull(), col("lines"))),
                count_if(violates_any_rule(item_count_rules())),
            )
            .first()
        )
        return {ORPHANED_ITEMS: orphan_count or 0, COUNT_MISMATCHES: mismatch_count}

    def run_single_check(check: Callable[[Warehouse], DataFrame]) -> dict[str, int]:
        return dict(check(warehouse).collect())

    def run_layout_checks() -> dict[str, int]:
        return {
            row.test: int(row.result)
            for row in check_warehouse_layout(warehouse).collect()
        }

    def log_results(step_results: Mapping[str, Mapping[str, int]]) -> DataFrame:
        counts = reduce(
            operator.or_, step_results.values(), dict.fromkeys(REPORT_ORDER)
        )
        results = [
            (test, count, count > 0 if test.endswith(" rows") else count == 0)
            for test, count in counts.items()
            if count is not None
        ]
        report = create_literal_df(
            spark, results, "test string, count long, passed boolean"
        )
        resolved_run_id = run_id or uuid.uuid4().hex
        run_timestamp = timestamp_literal(run_at or datetime.now(timezone.utc))
        log_entries = report.select(
            lit(resolved_run_id).alias("run_id"), run_timestamp.alias("run_at"), "*"
        )
        quality_log.append(log_entries.hint("rebalance"), resolved_run_id)
        for test, count, passed in results:
            log.log(logging.INFO if passed else logging.WARNING, "%s: %d", test, count)
        return report

    steps = {
        **{table.name: partial(run_table_checks, table) for table in MODEL_TABLES},
        "check_orphaned_receipts": partial(run_single_check, check_orphaned_receipts),
        "check_unbranded_items": partial(run_single_check, check_unbranded_items),
        "check_orphaned_items and check_item_counts": run_reconciliation_checks,
        **({"layout": run_layout_checks} if audit_layout else {}),
    }
    try:
        return log_results(run_and_collect_failures(spark, steps))
    except PartialFailureError as error:
        log_results(error.results)
        raise


def _count_duplicates_by_table(
    get_table_df: Callable[[ModelTable], DataFrame], count_col: str
) -> DataFrame:
    counts = {
        f"{t.name} duplicates": _count_duplicates(get_table_df(t), t.key)
        for t in MODEL_TABLES
    }
    return union_with_label(counts, "test").withColumnRenamed("count", count_col)


def _count_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Count rows minus distinct keys. Staged items have no key yet, so whole rows are compared."""
    key_expr = col(key) if key in df.columns else struct(*df.columns)
    return df.agg((F.count("*") - count_distinct(key_expr)).alias("count"))


def _count_violations(check_name: str, receipts: DataFrame, rules: Rules) -> DataFrame:
    return _to_check_result(
        check_name, _row_count(receipts.filter(violates_any_rule(rules)))
    )


def _row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count("*").alias("count"))


def _to_check_result(check_name: str, count_df: DataFrame) -> DataFrame:
    return count_df.select(lit(check_name).alias("test"), "count")
