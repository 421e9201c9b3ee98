"""Streaming jobs that use the latest version of each receipt, regardless of arrival order."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    lit,
    struct,
    when,
)

from tillroll.functions.numbers import ratio
from tillroll.operators.joins import join_lookup
from tillroll.operators.ranking import top_ranks_per_group
from tillroll.plans.messages import (
    VERSION_ORDER,
    is_valid_message,
    filter_newer_versions,
    get_latest_versions,
    parse_messages,
)
from tillroll.plans.warehouse import SCAN_MONTH, with_scan_month
from tillroll.sources.scratch import temporarily_materialized
from tillroll.streaming.job import FeedJob
from tillroll.streaming.sinks import UpsertTable, RunningTotals

STATUS_COLUMN = "rewards_receipt_status"


class CurrentReceipts(FeedJob):
    """Maintain each receipt's latest state, initial status and version count."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.receipts = UpsertTable(self.tables.table("current_receipts"), "receipt_id")

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        version_cols = [*VERSION_ORDER, STATUS_COLUMN, "total_spent", "user_id"]
        messages = (
            parse_messages(feed_df)
            .filter(is_valid_message())
            .select("receipt_id", *version_cols)
        )
        by_receipt = self.first_deliveries(messages).groupBy("receipt_id")
        receipt_states = by_receipt.agg(
            F.max(struct(*version_cols)).alias("newest"),
            F.min(struct(*VERSION_ORDER, STATUS_COLUMN)).alias("oldest"),
            count("*").alias("versions"),
        )
        return receipt_states.select(
            "receipt_id",
            *[
                f"newest.{name}"
                for name in (STATUS_COLUMN, "modify_date", "total_spent", "user_id")
            ],
            col(f"oldest.{STATUS_COLUMN}").alias("first_status"),
            "versions",
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.receipts.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.receipts.read()


class LatestVersionTotals(FeedJob):
    """Base class for incremental aggregations over the latest version of each receipt.

    A newer version is added to the totals and the version it supersedes is retracted, so a
    micro-batch never re-aggregates unchanged receipts. Duplicate and stale messages are
    ignored because they are not newer than the stored version.
    """

    totals: RunningTotals

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.counted = UpsertTable(self.tables.table("counted_versions"), "receipt_id")

    @abstractmethod
    def amounts(self, versions: DataFrame) -> DataFrame:
        """Return each version's contribution to the totals, multiplied by its ``sign`` column."""

    def as_counted(self, versions: DataFrame) -> DataFrame:
        """Return the state to store for each version so that it can be retracted later."""
        return versions

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        with (
            temporarily_materialized(
                self.as_counted(get_latest_versions(batch_df))
            ) as incoming,
            temporarily_materialized(
                filter_newer_versions(incoming, self.counted.lookup(incoming))
            ) as changes,
        ):
            additions = changes.select(*incoming.columns)
            retractions = changes.filter(col("old").isNotNull()).select("old.*")
            sign = lit(1).cast("long")
            changelog = additions.withColumn("sign", sign).unionByName(
                retractions.withColumn("sign", -sign)
            )
            # Commit the totals first: a retry only finds the same changes until the upsert commits.
            self.totals.add(self.amounts(changelog), batch_id)
            self.counted.upsert(additions, batch_id)


class StatusComparison(LatestVersionTotals):
    """Maintain receipt count, item count and average spend per status as receipts change status."""

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.totals = RunningTotals(self.tables.table("status_totals"), [STATUS_COLUMN])

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        value_cols = [STATUS_COLUMN, "purchased_item_count", "total_spent"]
        return parse_messages(feed_df).select("receipt_id", *VERSION_ORDER, *value_cols)

    def amounts(self, versions: DataFrame) -> DataFrame:
        sign = col("sign")
        item_count = col("purchased_item_count")
        spend = col("total_spent")
        return versions.select(
            STATUS_COLUMN,
            sign.alias("receipt_count"),
            (item_count * sign).alias("items"),
            when(item_count.isNotNull(), sign).alias("receipts_with_items"),
            (spend * sign).cast("decimal(28,2)").alias("spend"),
            when(spend.isNotNull(), sign).alias("receipts_with_spend"),
        )

    def result(self) -> DataFrame:
        return self.totals.read().select(
            STATUS_COLUMN,
            "receipt_count",
            when(col("receipts_with_items") > 0, col("items")).alias(
                "total_items_purchased"
            ),
            ratio("spend", "receipts_with_spend").alias("avg_spend"),
        )


class TopBrands(LatestVersionTotals):
    """Maintain the brands in the top ``k`` ranks by receipt count for each month.

    ``brand_names`` maps ``barcode`` to ``brand_name``. Each version is stored with its resolved
    brand names, so the counts stay consistent when the job restarts with a newer catalogue.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, brand_names: DataFrame, k: int = 5
    ):
        super().__init__(spark, base_dir)
        self.brand_names = brand_names
        self.k = k
        self.totals = RunningTotals(
            self.tables.table("brand_receipts"),
            [SCAN_MONTH, "brand_name"],
            partition_by=SCAN_MONTH,
        )
        self.ranking = self.tables.table("top_brands")

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        barcodes = array_distinct("items.barcode").alias("barcodes")
        messages = with_scan_month(parse_messages(feed_df, ["barcode"]))
        return messages.select("receipt_id", *VERSION_ORDER, SCAN_MONTH, barcodes)

    def as_counted(self, versions: DataFrame) -> DataFrame:
        line_items = versions.withColumn("barcode", explode_outer("barcodes"))
        # collect_set is bounded here because each group comes from a single message.
        return (
            join_lookup(line_items, self.brand_names, "barcode", "left")
            .groupBy("receipt_id", *VERSION_ORDER, SCAN_MONTH)
            .agg(collect_set("brand_name").alias("brand_names"))
        )

    def amounts(self, versions: DataFrame) -> DataFrame:
        return versions.filter(col(SCAN_MONTH).isNotNull()).select(
            SCAN_MONTH,
            explode("brand_names").alias("brand_name"),
            col("sign").alias("receipt_count"),
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        super().absorb(batch_df, batch_id)
        self._rank_changed_months()

    def result(self) -> DataFrame:
        return self.ranking.read()

    def _rank_changed_months(self) -> None:
        totals_version = self.totals.table.version()
        ranking_version = self.ranking.version()
        changed_months = totals_version.changed_since(
            ranking_version.notes.get("counts", {})
        )
        brand_counts = self.totals.table.read(changed_months, totals_version)
        top_brands = top_ranks_per_group(
            brand_counts, [SCAN_MONTH], "receipt_count", self.k, "brand_rank"
        )
        metadata = {"counts": totals_version.parts}
        self.ranking.draft_partitions(
            top_brands, SCAN_MONTH, changed_months, metadata, ranking_version
        ).publish()
