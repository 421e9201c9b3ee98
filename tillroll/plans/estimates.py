"""Approximate reports that trade a small error for a much lower compute cost."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    get,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
)

from tillroll.functions.times import seconds_between
from tillroll.operators.reshape import union_with_label
from tillroll.operators.sketches import (
    estimate_column_cardinality,
    distinct_sketch,
    find_frequent_values,
    to_sketch_key,
)
from tillroll.plans.staging import Staging
from tillroll.plans.warehouse import SCAN_MONTH, Warehouse, join_receipt_lines
from tillroll.schemas import MONEY_TOTAL

# A quantile's maximum rank error is the number of values divided by this.
QUANTILE_ACCURACY = 1_000


def build_brand_reach_sketches(warehouse: Warehouse) -> DataFrame:
    """Build line counts and HyperLogLog sketches of users and receipts per brand and month.

    Store the result so :func:`brand_reach` can estimate any month range without the fact tables.
    """
    receipts_df = warehouse.dated_receipts.filter(
        col(SCAN_MONTH).isNotNull()
    ).withColumns(
        {
            "user_key": to_sketch_key("user_id"),
            "receipt_key": to_sketch_key("receipt_id"),
        }
    )
    return (
        join_receipt_lines(receipts_df, warehouse.items, warehouse.brand_names)
        .groupBy("brand_name", SCAN_MONTH)
        .agg(
            count("*").alias("line_count"),
            distinct_sketch("user_key").alias("users"),
            distinct_sketch("receipt_key").alias("receipts"),
        )
    )


def brand_reach(
    sketches_df: DataFrame,
    first_month: date | None = None,
    last_month: date | None = None,
) -> DataFrame:
    """Return line counts and estimated users and receipts by brand for an inclusive month range."""
    if first_month:
        sketches_df = sketches_df.filter(col(SCAN_MONTH) >= first_month.replace(day=1))
    if last_month:
        sketches_df = sketches_df.filter(col(SCAN_MONTH) <= last_month)
    return sketches_df.groupBy("brand_name").agg(
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        hll_sketch_estimate(hll_union_agg("receipts")).alias("approx_receipts"),
    )


def brand_reach_by_period(sketches_df: DataFrame) -> DataFrame:
    """Estimate each brand's reach per month (period ``YYYY-MM``) and overall (period ``all``)."""
    monthly_df = sketches_df.select(
        "brand_name",
        date_format(SCAN_MONTH, "yyyy-MM").alias("period"),
        "line_count",
        hll_sketch_estimate("users").alias("approx_users"),
        hll_sketch_estimate("receipts").alias("approx_receipts"),
    )
    return monthly_df.unionByName(
        brand_reach(sketches_df).withColumn("period", lit("all"))
    )


def approx_spend_quantiles(
    warehouse: Warehouse, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate spend and processing time percentiles per status, as outliers distort the mean."""
    measures_df = warehouse.receipts.select(
        "rewards_receipt_status",
        col("total_spent").cast("double"),
        seconds_between("date_scanned", "finished_date")
        .cast("double")
        .alias("processing_seconds"),
    ).unpivot("rewards_receipt_status", None, "measure", "value")
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        measures_df.filter(col("value").isNotNull())
        .groupBy("rewards_receipt_status", "measure")
        .agg(
            count("*").alias("value_count"),
            percentile_approx("value", quantiles, QUANTILE_ACCURACY).alias("estimates"),
        )
        .select("*", posexplode(lit(list(percentiles))).alias("position", "percent"))
        .select(
            "rewards_receipt_status",
            "measure",
            "percent",
            "value_count",
            get("estimates", "position").cast(MONEY_TOTAL).alias("estimate"),
        )
    )


def approx_frequent_values(
    staging: Staging, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find frequent barcodes, descriptions and users, often placeholders or test accounts."""
    frequent_by_table = {
        "stg_items": find_frequent_values(
            staging.items, ["barcode", "description"], min_share, tolerance
        ),
        "stg_receipts": find_frequent_values(
            staging.receipts, ["user_id"], min_share, tolerance
        ),
    }
    return union_with_label(frequent_by_table, "table_name")


def approx_column_cardinality(staging: Staging) -> DataFrame:
    """Estimate the cardinality of every staging column, to help choose keys and table layout."""
    estimates = {
        name: estimate_column_cardinality(df) for name, df in staging.by_name().items()
    }
    return union_with_label(estimates, "table_name")
