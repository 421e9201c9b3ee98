"""Anomaly detection: duplicate scans, accounts linked by those scans, and price outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from tillroll.functions.keys import row_hash
from tillroll.functions.text import is_valid_barcode
from tillroll.operators.graph import connected_components, build_star_edges
from tillroll.operators.joins import join_lookup
from tillroll.operators.ranking import lower_median
from tillroll.sources.scratch import materialize

# Columns that must match for two line items to count as the same line of a paper receipt.
LINE_FINGERPRINT_COLUMNS = (
    "barcode",
    "description",
    "final_price",
    "quantity_purchased",
)


def with_purchase_fingerprint(receipts_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Return receipts with a ``purchase`` fingerprint shared by scans of the same paper receipt.

    A match requires the same purchase date, total and line items (in any order); receipts missing
    any of the three are dropped. Line items are compared by their count and two independent sums
    of 64-bit hashes. Sums support partial aggregation, so a receipt's items are never collected
    in one task. The collision probability is about 1 in 2^128.
    """
    hash_sums = [
        F.sum(
            row_hash(*LINE_FINGERPRINT_COLUMNS, seed=seed).cast("decimal(20,0)")
        ).alias(f"sum_{seed}")
        for seed in (1, 2)
    ]
    checksums_df = items_df.groupBy("receipt_id").agg(
        count("*").alias("lines"), *hash_sums
    )
    fingerprint = struct("sum_1", "sum_2", "lines", "purchase_date", "total_spent")
    return (
        receipts_df.dropna(subset=["purchase_date", "total_spent"])
        .join(checksums_df, "receipt_id")
        .select("receipt_id", "user_id", "date_scanned", fingerprint.alias("purchase"))
    )


def find_duplicate_scans(receipts_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Find receipts that duplicate an earlier scan of a purchase, with the original receipt ID."""
    scans_df = materialize(with_purchase_fingerprint(receipts_df, items_df))
    sort_key = struct(
        col("date_scanned").isNull(), "date_scanned", "receipt_id", "user_id"
    )
    originals_df = (
        scans_df.groupBy("purchase")
        .agg(F.min(sort_key).alias("original"), count("*").alias("scans"))
        .filter(col("scans") > 1)
    )
    is_same_user = col("user_id") == col("original.user_id")
    return (
        join_lookup(scans_df, originals_df, "purchase")
        .filter(col("receipt_id") != col("original.receipt_id"))
        .select(
            "receipt_id",
            col("original.receipt_id").alias("original_receipt_id"),
            coalesce(is_same_user, lit(False)).alias("same_user"),
        )
    )


def find_linked_accounts(receipts_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Group accounts that are linked, directly or transitively, by scans of the same purchases."""
    scans_df = with_purchase_fingerprint(
        receipts_df.filter(col("user_id").isNotNull()), items_df
    )
    memberships_df = materialize(
        scans_df.select("user_id", "purchase").toDF("node", "link")
    )
    return connected_components(build_star_edges(memberships_df)).toDF(
        "user_id", "group_id", "group_size"
    )


def find_price_outliers(
    items_df: DataFrame, factor: int = 5, min_lines: int = 5
) -> DataFrame:
    """Find items whose unit price is over ``factor`` times above or below their barcode's median.

    Considers only positive prices, and only barcodes with at least ``min_lines`` such line items.
    """
    price = col("item_price")
    median = col("median_price")
    valid_items_df = items_df.filter(is_valid_barcode("barcode") & (price > 0))
    price_counts_df = materialize(
        valid_items_df.groupBy("barcode", "item_price").count()
    )
    medians_df = lower_median(price_counts_df, "barcode", "item_price", "median_price")
    # Materialize so Spark knows how small this is before deciding whether to shuffle the items.
    outliers_df = materialize(
        join_lookup(
            price_counts_df,
            medians_df.filter(col("value_count") >= min_lines),
            "barcode",
        )
        .filter((price > median * factor) | (price * factor < median))
        .select("barcode", "item_price", "median_price")
    )
    return join_lookup(valid_items_df, outliers_df, ["barcode", "item_price"]).select(
        "receipt_id", *outliers_df.columns
    )
