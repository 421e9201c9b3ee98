"""Streaming jobs that count each message once, regardless of later updates to its receipt."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    explode,
    lit,
    size,
    unix_micros,
    when,
)

from tillroll.functions.numbers import round_to_int
from tillroll.functions.times import day_bucket
from tillroll.operators.joins import find_orphans
from tillroll.operators.reshape import explode_struct_array, union_all
from tillroll.plans.cleaning import parse_receipts
from tillroll.plans.messages import is_valid_message, parse_messages
from tillroll.plans.quality import (
    violates_any_rule,
    item_count_rules,
    date_order_rules,
    non_negative_rules,
)
from tillroll.schemas import FEED_SCHEMA
from tillroll.session import run_concurrently
from tillroll.streaming.job import FeedJob
from tillroll.streaming.sinks import HistoryTable, RunningTotals


class ReceiptIngest(FeedJob):
    """Append valid messages to the receipt and item history tables, and invalid ones to rejects."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.receipts = HistoryTable(spark, f"{self.folder}/receipt_history")
        self.items = HistoryTable(spark, f"{self.folder}/item_history")
        self.rejects = HistoryTable(spark, f"{self.folder}/rejects")

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        messages_df = parse_receipts(self.first_deliveries(feed_df))
        return messages_df.withColumn("doc", when(~is_valid_message(), col("doc")))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter(is_valid_message())
        dfs_by_table = {
            self.receipts: valid_df.withColumn("item_count", size("items")).drop(
                "doc", "items"
            ),
            self.items: explode_struct_array(
                valid_df, ["message_id", "receipt_id"], "items"
            ),
            self.rejects: batch_df.filter(~is_valid_message()).select(
                *FEED_SCHEMA.fieldNames()
            ),
        }
        writes = {
            table.path: partial(table.append, df, batch_id)
            for table, df in dfs_by_table.items()
        }
        run_concurrently(self.spark, writes)

    def result(self) -> DataFrame:
        """Return one row per message with its outcome: loaded or rejected."""
        message_cols = ["message_id", "published_at"]
        receipt_cols = [
            "receipt_id",
            "rewards_receipt_status",
            "total_spent",
            "item_count",
        ]
        loaded_df = self.receipts.read().select(
            *message_cols, lit("loaded").alias("outcome"), *receipt_cols
        )
        rejected_df = self.rejects.read().select(
            *message_cols, lit("rejected").alias("outcome")
        )
        return loaded_df.unionByName(rejected_df, allowMissingColumns=True)


class DailyScans(FeedJob):
    """Count distinct receipts and users per scan day, tracking late messages separately.

    Lateness is measured from scan to publish time, not arrival time, so no watermark is used.
    """

    def __init__(self, spark: SparkSession, folder: str, allowed_hours: int = 72):
        super().__init__(spark, folder)
        self.allowed_hours = allowed_hours
        self.counts = RunningTotals(self.tables.table("daily_scans"), ["scan_day"])
        self.late_messages = HistoryTable(spark, f"{self.folder}/late_messages")
        self.counted_ids = HistoryTable(spark, f"{self.folder}/counted_ids")

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        delay_micros = unix_micros("published_at") - unix_micros("date_scanned")
        is_late = delay_micros > self.allowed_hours * 3_600_000_000
        valid_df = parse_messages(feed_df).filter(
            is_valid_message() & col("date_scanned").isNotNull()
        )
        return self.first_deliveries(
            valid_df.select(
                "message_id",
                "published_at",
                when(is_late, col("doc")).alias("doc"),
                "receipt_id",
                "user_id",
                day_bucket("date_scanned").alias("scan_day"),
                is_late.alias("late"),
            )
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        steps = {
            "late": partial(
                self.late_messages.append,
                batch_df.filter("late").drop("late"),
                batch_id,
            ),
            "counts": partial(self._count, batch_df, batch_id),
        }
        run_concurrently(self.spark, steps)

    def result(self) -> DataFrame:
        return self.counts.read()

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late, id_type = col("late"), col("kind")
        message_counts_df = batch_df.select(
            "scan_day",
            _indicator(~is_late).alias("on_time_messages"),
            _indicator(is_late).alias("late_messages"),
        )
        id_counts_df = self._first_seen(batch_df.filter(~is_late), batch_id).select(
            "scan_day",
            _indicator(id_type == "receipt_id").alias("receipt_count"),
            _indicator(id_type == "user_id").alias("user_count"),
        )
        self.counts.add(
            union_all([message_counts_df, id_counts_df], fill_missing=True), batch_id
        )

    def _first_seen(self, on_time_df: DataFrame, batch_id: int) -> DataFrame:
        """Record and return the receipt and user IDs not yet counted for their scan day."""
        unpivoted_df = on_time_df.unpivot(
            "scan_day", ["receipt_id", "user_id"], "kind", "id"
        )
        ids_df = unpivoted_df.dropna().distinct()
        # On-time messages have recent scan days, so this filter skips files from older batches.
        is_recent = col("scan_day") >= on_time_df.agg(F.min("scan_day")).scalar()
        counted_df = self.counted_ids.before(batch_id, ids_df.schema).filter(is_recent)
        self.counted_ids.append(
            ids_df.join(counted_df, ids_df.columns, "left_anti"), batch_id
        )
        return self.counted_ids.of_batch(batch_id, ids_df.schema)


class QualityCounts(FeedJob):
    """Run the warehouse quality checks on each message and count violations per publish day."""

    def __init__(
        self, spark: SparkSession, folder: str, users: DataFrame, brands: DataFrame
    ):
        super().__init__(spark, folder)
        self.users = users
        self.brands = brands
        self.counts = RunningTotals(
            self.tables.table("quality_counts"), ["published_day"]
        )

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        def add_quantity(total: Column, item: Column) -> Column:
            quantity = round_to_int(item["quantity_purchased"])
            return coalesce(total + quantity, total, quantity.cast("long"))

        messages_df = parse_messages(
            feed_df, ["barcode", "quantity_purchased"]
        ).withColumn(
            "actual_count", aggregate("items", lit(None).cast("long"), add_quantity)
        )
        checks = {
            "bad_dates": date_order_rules(),
            "negative_values": non_negative_rules(),
            "count_mismatches": item_count_rules(),
        }
        return self.first_deliveries(
            messages_df.select(
                "message_id",
                day_bucket("published_at").alias("published_day"),
                "user_id",
                col("items.barcode").alias("barcodes"),
                _indicator(lit(True)).alias("message_count"),
                _indicator(~is_valid_message()).alias("unusable"),
                *[
                    _indicator(is_valid_message() & violates_any_rule(rules)).alias(
                        name
                    )
                    for name, rules in checks.items()
                ],
            )
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        def count_orphans(
            df: DataFrame, dim_df: DataFrame, join_key: str, count_col: str
        ) -> DataFrame:
            key_counts_df = df.groupBy("published_day", join_key).agg(
                count("*").alias(count_col)
            )
            return find_orphans(key_counts_df, dim_df, join_key).drop(join_key)

        valid_df = batch_df.filter(col("unusable") == 0)
        items_df = valid_df.withColumn("barcode", explode("barcodes"))
        count_dfs = [
            batch_df.drop("message_id", "user_id", "barcodes"),
            count_orphans(valid_df, self.users, "user_id", "orphaned"),
            count_orphans(items_df, self.brands, "barcode", "unbranded_items"),
        ]
        self.counts.add(union_all(count_dfs, fill_missing=True), batch_id)

    def result(self) -> DataFrame:
        return self.counts.read().select(
            "published_day",
            "message_count",
            "unusable",
            "orphaned",
            "bad_dates",
            "negative_values",
            "count_mismatches",
            "unbranded_items",
        )


def _indicator(condition: Column) -> Column:
    return condition.cast("long")
