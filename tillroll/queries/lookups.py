"""Warehouse storage layouts optimized for lookups."""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillroll.operators.reshape import union_with_label
from tillroll.plans import lookups
from tillroll.plans.warehouse import Warehouse
from tillroll.queries._inputs import store_model, build_warehouse_views
from tillroll.schemas import (
    DIM_BRANDS,
    FCT_ITEMS,
    FCT_RECEIPTS,
    MONEY_TOTAL,
    REJECTED,
    ModelTable,
)
from tillroll.session import run_concurrently
from tillroll.sources.scratch import create_scratch_folder

MARCH_2024 = (
    datetime(2024, 3, 1, tzinfo=timezone.utc),
    datetime(2024, 4, 1, tzinfo=timezone.utc),
)


def write_warehouse_layout(
    spark: SparkSession,
    data_dir: str,
    purchase_range: tuple[datetime, datetime] = MARCH_2024,
) -> DataFrame:
    """Write the lookup store and run each lookup type, using the maximum ID for ID lookups."""
    store = lookups.LookupStore(spark, create_scratch_folder(spark, "lookups"))
    store.write(build_warehouse_views(spark, data_dir))

    def get_max_value(table: ModelTable, column: str) -> str | None:
        return store.stored(table).agg(F.max(column)).first()[0]

    def compute_totals(df: DataFrame, amount_col: str | None = None) -> DataFrame:
        total_amount = F.sum(amount_col) if amount_col else lit(None)
        return df.agg(
            count("*").alias("row_count"),
            total_amount.cast(MONEY_TOTAL).alias("amount"),
        )

    tables_by_key = {
        "user_id": FCT_RECEIPTS,
        "barcode": FCT_ITEMS,
        "brand_id": DIM_BRANDS,
    }
    max_ids = run_concurrently(
        spark,
        {
            key: partial(get_max_value, table, key)
            for key, table in tables_by_key.items()
        },
    )
    totals_by_lookup = {
        "user_id": compute_totals(
            store.receipts_of_user(max_ids["user_id"]), "total_spent"
        ),
        "purchase_date": compute_totals(
            store.receipts_purchased(*purchase_range), "total_spent"
        ),
        "status": compute_totals(store.receipts_with_status(REJECTED), "total_spent"),
        "barcode": compute_totals(
            store.lines_with_barcode(max_ids["barcode"]), "final_price"
        ),
        "brand_id": compute_totals(store.brand_with_id(max_ids["brand_id"])),
    }
    return union_with_label(totals_by_lookup, "lookup")


def check_table_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the receipt fact table and audit the data scanned by user or purchase date lookups."""
    root = store_model(spark, data_dir, [FCT_RECEIPTS])
    return lookups.check_warehouse_layout(Warehouse.stored(spark, root))
