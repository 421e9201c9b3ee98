"""The streaming feed reader and the base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.schemas import FEED_SCHEMA
from tillroll.session import temporary_defaults
from tillroll.sources.filesystem import escape_glob
from tillroll.sources.scratch import temporarily_materialized
from tillroll.sources.targets import FolderTarget

MAX_BATCH_BYTES = 16 * 1024**3

# Deduplication state (every message ID seen) outgrows the heap, so keep it on disk in RocksDB.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession, path: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream feed messages from a Parquet file or a folder of incoming Parquet files."""
    parent, _, name = path.rstrip("/").rpartition("/")
    # Spark's file stream source only accepts folders and globs, so wrap the name in a glob.
    pattern = "{" + escape_glob(name) + "}"
    reader = spark.readStream.schema(FEED_SCHEMA).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    # By default, Spark ignores files more than a week older than the newest file.
    return reader.option("maxFileAge", "36500d").parquet(f"{parent or '.'}/{pattern}")


class FeedJob(ABC):
    """Base class for streaming jobs that keep their tables and checkpoint under ``folder``.

    Restarting with the same folder resumes from the checkpoint. Messages can be redelivered at
    any time, so jobs that count messages keep every ID in state.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.tables = FolderTarget(spark, folder)

    @abstractmethod
    def prepare(self, feed_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the feed."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the tables. The last batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the job's tables."""

    def start(self, feed_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger every ``interval`` (e.g. ``"5 minutes"``), or process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(feed_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._absorb_once_computed)
        )
        # The query copies the session config at startup, so the defaults can be temporary.
        with temporary_defaults(self.spark, STATE_STORE_DEFAULTS):
            return writer.start()

    def catch_up(self, feed_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(feed_df).awaitTermination()
        return self.result()

    def first_deliveries(self, messages_df: DataFrame) -> DataFrame:
        """Deduplicate the stream by ``message_id``."""
        return messages_df.dropDuplicates(["message_id"])

    def _absorb_once_computed(self, batch_df: DataFrame, batch_id: int) -> None:
        # Reload in the job's session, because stateful streaming disables adaptive execution.
        with temporarily_materialized(batch_df, self.spark) as materialized_df:
            self.absorb(materialized_df, batch_id)
