"""Salting of hot join keys, for sessions where adaptive query execution cannot handle skew."""

import logging
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from tillroll.sources.literals import create_literal_df

log = logging.getLogger(__name__)

SAMPLE_FRACTION = 0.01
# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000


def can_aqe_handle_skew(spark: SparkSession) -> bool:
    """Return whether adaptive query execution (AQE) can detect and split skewed join partitions.

    Above 2,000 partitions, a task reports only the average size of its shuffle blocks. This hides
    skewed blocks unless the application was started with ``accurateBlockSkewedFactor``.
    """
    get_conf = spark.conf.get
    aqe_flags = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    partition_threshold = int(
        get_conf("spark.shuffle.minNumPartitionsToHighlyCompress", "2000")
    )
    reports_skewed_blocks = (
        float(get_conf("spark.shuffle.accurateBlockSkewedFactor", "-1")) > 0
    )
    has_accurate_sizes = (
        reports_skewed_blocks or _shuffle_partitions(spark) <= partition_threshold
    )
    return has_accurate_sizes and all(
        get_conf(flag).lower() == "true" for flag in aqe_flags
    )


def salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Salt the long-typed join column ``key`` to spread each hot value across multiple tasks.

    ``df`` is sampled only to detect hot keys; no rows are dropped. Each hot key gets a number of
    salts proportional to its frequency, and its ``lookup_df`` rows are replicated once per salt.
    """
    spark = df.sparkSession
    sample_df = df.select(key).sample(SAMPLE_FRACTION, seed=0)
    counts = dict(
        sample_df.rollup(key).count().orderBy(desc("count")).take(MAX_HOT_KEYS + 1)
    )
    avg_load = counts.pop(None, 0) / _shuffle_partitions(spark)
    hot_keys = [
        (value, ceil(n / avg_load))
        for value, n in counts.items()
        if n > max(avg_load, 1)
    ]
    if not hot_keys:
        return df, lookup_df
    log.info("Salting %d hot join key(s)", len(hot_keys))

    count_col = f"{key}_tasks"
    salt_col = f"{key}_salt"
    hot_keys_df = broadcast(
        create_literal_df(spark, hot_keys, f"{key} long, {count_col} int")
    )
    num_salts = coalesce(count_col, lit(1))
    salted_key = col(key).bitwiseXOR(col(salt_col))
    # Unlike a random salt, the partition ID is stable across task retries.
    partition_salt = spark_partition_id() % num_salts
    exploded_salts = explode(sequence(lit(0), num_salts - 1))
    left_df, right_df = (
        side_df.join(hot_keys_df, key, "left")
        .withColumn(salt_col, salt)
        .withColumn(key, salted_key)
        for side_df, salt in ((df, partition_salt), (lookup_df, exploded_salts))
    )
    return left_df.drop(count_col, salt_col), right_df.drop(count_col, salt_col)


def _shuffle_partitions(spark: SparkSession) -> int:
    aqe_initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_initial or spark.conf.get("spark.sql.shuffle.partitions"))
