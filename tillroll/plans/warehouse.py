"""Read access to the warehouse tables used by reports: users, receipts, line items and brands."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collate, desc, lit, year

from tillroll.functions.times import month_bucket
from tillroll.operators.joins import join_lookup
from tillroll.operators.periods import timestamp_literal
from tillroll.plans import model
from tillroll.plans.staging import Staging
from tillroll.schemas import (
    DIM_BRANDS,
    DIM_USERS,
    FCT_ITEMS,
    FCT_RECEIPTS,
    MODEL_TABLES,
    ModelTable,
)
from tillroll.sources.layout import Layout, Partitioning
from tillroll.sources.tables import TableGroup

SCAN_MONTH = "scan_month"

# Storage layout for receipts. The few not purchased in their scan month get their own partition,
# so all other files cover a single month of purchase dates. Hash buckets and then sorted ranges
# allow data skipping by user.
RECEIPT_LAYOUT = Layout(
    partition_by=(
        Partitioning(SCAN_MONTH, "date_scanned", month_bucket, keeps_order=True),
        Partitioning(
            "bought_that_month",
            "date_scanned",
            lambda date_scanned: month_bucket(date_scanned)
            .eqNullSafe(month_bucket("purchase_date"))
            .cast("int"),
        ),
        Partitioning.by_hash("user_id", 4),
    ),
    sort_by=("user_id", "receipt_id"),
)


class Warehouse:
    """The four model tables, each loaded lazily by name.

    Foreign keys are not enforced: receipts may reference unknown users, and line items may
    reference unknown receipts or barcodes.
    """

    def __init__(self, table_reader: Callable[[str], DataFrame]):
        self._open_table = table_reader
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_staging(cls, staging: Staging) -> Warehouse:
        """Build the model as views over the staging tables, without materializing it."""
        builders = {
            DIM_USERS.name: lambda: model.dim_users(staging.users),
            FCT_RECEIPTS.name: lambda: model.fct_receipts(staging.receipts),
            FCT_ITEMS.name: lambda: model.fct_items(staging.items),
            DIM_BRANDS.name: lambda: model.dim_brands(staging.brands, staging.items),
        }
        return cls(lambda name: builders[name]())

    @classmethod
    def stored(cls, spark: SparkSession, root: str) -> Warehouse:
        """Open the current snapshot of all model tables written by ``build_model``.

        Reports that filter by month read only the matching partitions.
        """
        return cls(TableGroup(spark, root).read)

    def table(self, table: ModelTable) -> DataFrame:
        """Return a table with exactly the columns defined by the model."""
        return self._source(table.name).select(*table.columns)

    @cached_property
    def users(self) -> DataFrame:
        return self.table(DIM_USERS)

    @cached_property
    def receipts(self) -> DataFrame:
        return self.table(FCT_RECEIPTS)

    @cached_property
    def items(self) -> DataFrame:
        return self.table(FCT_ITEMS)

    @cached_property
    def brands(self) -> DataFrame:
        return self.table(DIM_BRANDS)

    @cached_property
    def brand_names(self) -> DataFrame:
        """Lookup table from ``barcode`` to ``brand_name``."""
        return self.brands.select("barcode", col("name").alias("brand_name"))

    @cached_property
    def dated_receipts(self) -> DataFrame:
        """The receipts with ``scan_month``, the first day of the UTC month of their scan."""
        source = self._source(FCT_RECEIPTS.name)
        if SCAN_MONTH in source.columns:
            return source.select(*FCT_RECEIPTS.columns, SCAN_MONTH)
        return with_scan_month(self.receipts)

    def receipt_storage(self) -> tuple[DataFrame, Layout]:
        """Return the receipts, including any partition columns, and their storage layout."""
        source = self._source(FCT_RECEIPTS.name)
        is_partitioned = set(RECEIPT_LAYOUT.folders) <= set(source.columns)
        return source, RECEIPT_LAYOUT if is_partitioned else Layout()

    def receipts_of_user(self, user_id: str) -> DataFrame:
        """Return one user's receipts. Most files are pruned when reading a stored warehouse."""
        source, layout = self.receipt_storage()
        predicate = layout.equal_to("user_id", lit(user_id))
        return source.filter(predicate).select(*FCT_RECEIPTS.columns)

    def receipts_purchased(self, start: datetime, end: datetime) -> DataFrame:
        """Return the receipts with a purchase date in ``[start, end)``."""
        source, layout = self.receipt_storage()
        predicate = layout.during(
            "purchase_date", timestamp_literal(start), timestamp_literal(end)
        )
        return source.filter(predicate).select(*FCT_RECEIPTS.columns)

    def dated_items(
        self, transform: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return line items with their receipt's ``scan_month``, null without a receipt or date.

        Stored line items are already partitioned by it. Otherwise they are joined to receipts,
        with ``transform`` applied first so it can derive small columns from those that are
        expensive to shuffle.
        """
        if self._lines_know_their_month():
            lines = self._source(FCT_ITEMS.name).select(*FCT_ITEMS.columns, SCAN_MONTH)
            return transform(lines) if transform else lines
        receipt_months = self.dated_receipts.select("receipt_id", SCAN_MONTH)
        lines = transform(self.items) if transform else self.items
        return join_lookup(lines, receipt_months, "receipt_id", "left").select(
            *lines.columns, SCAN_MONTH
        )

    def latest_lines(self, months: int = 1) -> tuple[DataFrame, list[str]]:
        """Return the dated line items for the last calendar ``months`` up to the latest scan.

        Also returns the months in that range that have receipts, as ``YYYY-MM-01``, latest first.
        """
        month_stats = (
            self.dated_receipts.groupBy(SCAN_MONTH)
            .agg(F.min("receipt_id").alias("low"), F.max("receipt_id").alias("high"))
            .withColumn("number", year(SCAN_MONTH) * 12 + F.month(SCAN_MONTH))
            .dropna(subset="number")
            .select("number", col(SCAN_MONTH).cast("string"), "low", "high")
        )
        if self._lines_know_their_month():
            month_stats = month_stats.drop("low", "high")
        latest_months = month_stats.orderBy(desc("number")).take(months)
        latest_months = [
            row
            for row in latest_months
            if latest_months[0].number - row.number < months
        ]
        month_starts = [row[SCAN_MONTH] for row in latest_months]

        predicate = col(SCAN_MONTH).isin(
            [lit(month).cast("date") for month in month_starts]
        )
        if latest_months and not self._lines_know_their_month():
            # IDs mostly increase over time, so a range filter drops most other lines before the join.
            min_id = min(row.low for row in latest_months)
            max_id = max(row.high for row in latest_months)
            predicate &= col("receipt_id").between(min_id, max_id)
        return self.dated_items().filter(predicate), month_starts

    def with_folded_brand_names(self) -> Warehouse:
        """Return a view that normalizes brand names differing only by case or accents.

        Each name becomes the variant that sorts first. Use this to reproduce reports from a
        database with a case- and accent-insensitive collation.
        """
        names = self.brands.select("name").distinct()
        names = names.withColumn("_folded", collate("name", "UNICODE_CI_AI"))
        canonical_names = names.groupBy("_folded").agg(F.min("name").alias("_smallest"))
        joined = join_lookup(
            self.brands, names.join(canonical_names, "_folded"), "name", "left"
        )
        normalized = joined.withColumn("name", col("_smallest")).select(
            *DIM_BRANDS.columns
        )
        return Warehouse(
            lambda name: normalized if name == DIM_BRANDS.name else self._source(name)
        )

    def create_views(self) -> None:
        """Register the four tables as temporary views under their names, for ``spark.sql``."""
        for table in MODEL_TABLES:
            df = self._source(table.name).drop(*RECEIPT_LAYOUT.folders[1:])
            df.createOrReplaceTempView(table.name)

    def _lines_know_their_month(self) -> bool:
        return SCAN_MONTH in self._source(FCT_ITEMS.name).columns

    def _source(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]


def with_scan_month(receipts: DataFrame) -> DataFrame:
    """Add ``scan_month``, the first day of the UTC month of each receipt's scan."""
    return receipts.withColumn(SCAN_MONTH, month_bucket("date_scanned"))


def join_receipt_lines(
    receipts: DataFrame,
    items: DataFrame,
    brands: DataFrame | None = None,
    users: DataFrame | None = None,
) -> DataFrame:
    """Inner join line items to receipts and, if given, to brands and users.

    Users are joined to receipts first, so filtering users reduces the input to every later join.
    """
    if users is not None:
        receipts = join_lookup(receipts, users, "user_id")
    lines = join_lookup(items, receipts, "receipt_id")
    return lines if brands is None else join_lookup(lines, brands, "barcode")
