"""Table layout audits and a lookup-optimized copy of the warehouse.

The warehouse's receipts table supports lookups by user and purchase date. The copy drops the scan
month partitioning that merges require, so it can also serve lookups by status, barcode and brand.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tillroll.operators.periods import timestamp_literal
from tillroll.operators.reshape import union_with_label
from tillroll.plans.warehouse import Warehouse
from tillroll.schemas import (
    ACCEPTED,
    DIM_BRANDS,
    FCT_ITEMS,
    FCT_RECEIPTS,
    REJECTED,
    ModelTable,
)
from tillroll.session import run_concurrently
from tillroll.sources.layout import (
    Layout,
    Partitioning,
    estimate_lookup_cost,
    write_with_layout,
)
from tillroll.sources.targets import FolderTarget

# Hash buckets enable partition pruning. Sorting adds data skipping as the buckets gain files.
NUM_BUCKETS = 8

LAYOUTS = {
    FCT_RECEIPTS.name: Layout(
        partition_by=(
            Partitioning.by_hash("user_id", NUM_BUCKETS // 2),
            Partitioning.by_listed_value(
                "rewards_receipt_status", (ACCEPTED, REJECTED)
            ),
            Partitioning.by_month("purchase_date"),
        ),
        sort_by=("user_id", "receipt_id"),
    ),
    FCT_ITEMS.name: Layout(
        (Partitioning.by_hash("barcode", NUM_BUCKETS),), ("barcode", "item_id")
    ),
    DIM_BRANDS.name: Layout(
        (Partitioning.by_hash("brand_id", NUM_BUCKETS),), ("brand_id",)
    ),
}


class LookupStore:
    """Lookup-optimized warehouse copy under ``root``. Lookups return the model's columns."""

    def __init__(self, spark: SparkSession, root: str):
        self._target = FolderTarget(spark, root)
        self._opened: dict[str, DataFrame] = {}

    def write(
        self,
        warehouse: Warehouse,
        tables: Sequence[ModelTable] = (FCT_RECEIPTS, FCT_ITEMS, DIM_BRANDS),
    ) -> None:
        """Overwrite the copy with the warehouse's current rows."""
        write_tasks = {
            t.name: partial(
                write_with_layout,
                warehouse.table(t),
                self._target.table(t.name),
                LAYOUTS[t.name],
            )
            for t in tables
        }
        self._opened.update(run_concurrently(self._target.spark, write_tasks))

    def stored(self, table: ModelTable) -> DataFrame:
        """Return the full table, including its partition columns."""
        if table.name not in self._opened:
            self._opened[table.name] = self._target.read(table.name)
        return self._opened[table.name]

    def receipts_of_user(self, user_id: str | None) -> DataFrame:
        return self._equal_to(FCT_RECEIPTS, "user_id", user_id)

    def receipts_with_status(self, status: str) -> DataFrame:
        return self._equal_to(FCT_RECEIPTS, "rewards_receipt_status", status)

    def receipts_purchased(self, start: datetime, end: datetime) -> DataFrame:
        """Return receipts purchased from ``start`` (inclusive) to ``end`` (exclusive)."""
        layout = LAYOUTS[FCT_RECEIPTS.name]
        return self._find(
            FCT_RECEIPTS,
            layout.during(
                "purchase_date", timestamp_literal(start), timestamp_literal(end)
            ),
        )

    def lines_with_barcode(self, barcode: str | None) -> DataFrame:
        return self._equal_to(FCT_ITEMS, "barcode", barcode)

    def brand_with_id(self, brand_id: str | None) -> DataFrame:
        return self._equal_to(DIM_BRANDS, "brand_id", brand_id)

    def _equal_to(self, table: ModelTable, column: str, value: str | None) -> DataFrame:
        return self._find(
            table, LAYOUTS[table.name].equal_to(column, lit(value).cast("string"))
        )

    def _find(self, table: ModelTable, condition: Column) -> DataFrame:
        return self.stored(table).filter(condition).select(*table.columns)


def check_table_layout(
    stored_df: DataFrame,
    layout: Layout = Layout(),
    columns: Sequence[str] = ("user_id", "purchase_date"),
    max_scan_fraction: float = 0.5,
    row_threshold: int = 100,
) -> DataFrame:
    """Check from a table's files whether each column supports lookups without a full scan.

    ``result`` is true (index missing) if the worst-case lookup would scan more than
    ``max_scan_fraction`` of the rows and more than ``row_threshold`` rows.
    """
    costs = {
        f"Missing {column} index": estimate_lookup_cost(stored_df, column, layout)
        for column in columns
    }
    exceeds_limits = (col("worst_share") > max_scan_fraction) & (
        col("worst_rows") > row_threshold
    )
    is_index_missing = coalesce(exceeds_limits, lit(False))
    return union_with_label(costs, "test").select(
        "test", is_index_missing.alias("result"), "file_count", "worst_share"
    )


def check_warehouse_layout(warehouse: Warehouse) -> DataFrame:
    """Audit the layout of the stored receipts table as of the latest build or merge."""
    return check_table_layout(*warehouse.receipt_storage())
