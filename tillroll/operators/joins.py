"""Skew-resistant joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillroll.functions.keys import hash_bucket
from tillroll.operators.skew import salt_hot_keys, can_aqe_handle_skew
from tillroll.sources.scratch import materialize

Keys = str | Sequence[str]

MAX_BROADCAST_BYTES = 128 * 1024 * 1024
_BYTES_PER_HASHED_ROW = 64
# 2^27 bits take at most 2^21 rows of two longs (32 MB), regardless of the number of keys.
_FILTER_BITS = 2**27


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup`` table with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup table if its runtime size allows, and
    otherwise splits the skewed partitions of ``df`` across tasks. Splitting requires that both
    inputs come directly from a shuffle and that nothing downstream relies on the join's
    partitioning, so a table just aggregated by the join key would disable it. Adding the key's
    hash to the join keys gives the join its own partitioning, which always meets both conditions.

    If AQE cannot detect skew in this session, the hot keys are salted instead, at the cost of one
    extra pass over the keys of ``df``.
    """
    keys = _normalize_keys(on)
    hash_col = unique_column_name("_key_hash", df, lookup)
    key_hash = _join_key_hash(df, lookup, keys)
    left, right = (side.withColumn(hash_col, key_hash) for side in (df, lookup))
    if not can_aqe_handle_skew(df.sparkSession):
        left, right = salt_hot_keys(left, right, hash_col)
    return left.join(right, [hash_col, *keys], how).drop(hash_col)


def _join_key_hash(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, cast to a common type so that equal keys hash the same on both sides."""
    schema = left.select(*keys).union(right.select(*keys)).schema
    return xxhash64(
        *(col(key).cast(field.dataType) for key, field in zip(keys, schema))
    )


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a helper column name that does not collide with any column in ``dfs``."""
    existing = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing:
        name += "_"
    return name


def left_join_one_to_many(
    left: DataFrame, right: DataFrame, on: str, block_size: int = 16
) -> DataFrame:
    """Left join to a ``right`` side that may have a very large number of rows per key.

    Spark detects skew from a join's input size, so it misses keys with high fan-out. For those
    keys, the ``right`` rows are salted into blocks and the ``left`` rows are replicated to every
    block. The output is then distributed like the input, and no task holds all ``right`` rows of a
    key. Null keys never match, so they are salted by input partition id to spread them out.
    """
    sizes = right.groupBy(on).agg(
        ceil(count(on) / block_size).cast("int").alias("_blocks")
    )
    hot_keys = materialize(sizes.filter(col("_blocks") > 1))
    num_blocks = coalesce("_blocks", lit(1))
    salted_right = join_lookup(right, hot_keys, on, "left").select(
        *right.columns,
        hash_bucket(struct(*right.columns), num_blocks).alias("_block"),
        lit(True).alias("_matched"),
    )
    first_block = when(col(on).isNull(), spark_partition_id()).otherwise(0)
    salted_left = left.withColumn("_block", first_block)
    block_ids = explode(sequence("_block", col("_block") + num_blocks - 1))
    replicated = join_lookup(salted_left, hot_keys, on, "left").withColumn(
        "_block", block_ids
    )
    joined = join_lookup(replicated, salted_right, [on, "_block"], "left")
    # A hot key always has a match, so drop replicas that landed in an empty block.
    return joined.filter(col("_matched") | (num_blocks == 1)).drop(
        "_block", "_blocks", "_matched"
    )


def join_group_values(
    df: DataFrame, per_group: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group values onto each row. The join is null-safe, consistent with ``groupBy``."""
    group_key = struct(*keys)
    values = per_group.withColumn("_group", group_key).drop(*keys)
    return join_lookup(df.withColumn("_group", group_key), values, "_group", how).drop(
        "_group"
    )


def semi_join(df: DataFrame, keys_df: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose key exists in ``keys_df``, without duplicating them."""
    return join_lookup(df, keys_df.select(on).distinct(), on, "left_semi").select(
        *df.columns
    )


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, on: Keys) -> DataFrame:
    """Keep the rows whose key exists in ``keys_df``, plus false positives, without shuffling ``df``.

    Use this before an exact join or filter. The keys are hashed into a bounded-size Bloom filter,
    which is broadcast. More keys raise the false positive rate but not the size bound.
    """
    bit = xxhash64(*_normalize_keys(on)).bitwiseAND(_FILTER_BITS - 1)
    word = shiftright("_bit", 6)
    mask = expr("shiftleft(1L, int(_bit & 63))")
    key_bits = keys_df.select(bit.alias("_bit"))
    bitset = key_bits.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    is_set = (word == col("_word")) & (col("_bits").bitwiseAND(mask) != 0)
    return (
        df.withColumn("_bit", bit)
        .join(broadcast(bitset), is_set, "left_semi")
        .drop("_bit")
    )


def find_orphans(child: DataFrame, parent: DataFrame, on: Keys) -> DataFrame:
    """Return the child rows whose key is null or missing from ``parent``."""
    return join_lookup(child, parent.select(on).distinct(), on, "left_anti").select(
        *child.columns
    )


def aggregate_orphans(
    child: DataFrame, parent: DataFrame, on: str, *measures: Column
) -> DataFrame:
    """Aggregate orphan rows by key. Each task shuffles only one row per key."""
    # Use an outer join, because the optimizer would push an anti join below the aggregation.
    parent_keys = parent.select(on).distinct().withColumn("_known", lit(True))
    per_key = child.groupBy(on).agg(*measures).join(parent_keys, on, "left")
    return per_key.filter(col("_known").isNull()).drop("_known")


def count_orphans(child: DataFrame, parent: DataFrame, on: str) -> DataFrame:
    """Return a single row with the ``count`` of orphan rows."""
    orphans = aggregate_orphans(child, parent, on, count("*").alias("count"))
    return orphans.agg(coalesce(F.sum("count"), lit(0)).alias("count"))


def join_child_aggregates(
    parent: DataFrame, child: DataFrame, on: str, *measures: Column
) -> DataFrame:
    """Join child aggregates onto each parent row. Parents without children get nulls.

    Children are pre-aggregated, so even a hot key contributes only one row to the join.
    """
    return parent.join(child.groupBy(on).agg(*measures), on, "left")


def add_scalar_columns(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Add the columns of ``scalars`` (at most one row) using a scalar subquery instead of a join."""
    values = scalars.select(struct(*scalars.columns)).scalar()
    return df.withColumns({name: values[name] for name in scalars.columns})


def fits_broadcast(keys: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Scan a single column of string keys to check whether it is small enough to broadcast."""
    size = F.sum(octet_length(keys.columns[0]) + _BYTES_PER_HASHED_ROW)
    return (keys.agg(size).first()[0] or 0) <= max_bytes


def _normalize_keys(on: Keys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
