"""Item co-occurrence counts for market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tillroll.functions.keys import hash_bucket
from tillroll.operators.joins import add_scalar_columns, join_lookup
from tillroll.operators.ranking import top_k
from tillroll.sources.scratch import materialize

BLOCK_SIZE = 256


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find ``item`` pairs ``a < b`` that co-occur in at least ``min_baskets`` ``basket`` values.

    Returns each pair's exact support count (``baskets``) and its ``lift``. Three optimizations
    limit the cost of large baskets without affecting the counts:

    * Items in fewer than ``min_baskets`` baskets cannot be in a frequent pair and are pruned.
    * Up to ``min_baskets - 1`` of the largest baskets are excluded from candidate generation. Any
      frequent pair also occurs in another basket, and the excluded counts are added afterwards.
    * Other large baskets are split into blocks, so each pair of blocks can run in its own task.
    """
    basket_items = materialize(
        basket_items.select("basket", "item").dropna().distinct()
    )
    sizes = materialize(basket_items.groupBy("basket").agg(count("*").alias("_size")))

    # Assign each of the largest baskets one bit of a long, and give each item a membership bitmask.
    largest = top_k(sizes, ["_size"], min(min_baskets - 1, 63), "basket").collect()
    bit_cases = [
        when(col("basket") == row.basket, 1 << i) for i, row in enumerate(largest)
    ]
    basket_bit = coalesce(*bit_cases, lit(0).cast("long"))
    frequent_items = (
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"), bit_or(basket_bit).alias("bits"))
        .filter(col("baskets") >= min_baskets)
    )
    candidates = join_lookup(
        basket_items.filter(basket_bit == 0), frequent_items, "item"
    )
    item_structs = candidates.select(
        "basket", struct("item", "baskets", "bits").alias("item")
    )
    pairs = _count_pairs(item_structs, sizes, block_size)

    support = col("count") + bit_count(col("a.bits").bitwiseAND(col("b.bits")))
    support_product = col("a.baskets").cast("double") * col("b.baskets")
    lift = support.cast("double") * col("_all_baskets") / support_product
    total_baskets = sizes.agg(count("*").alias("_all_baskets"))
    return (
        add_scalar_columns(pairs.filter(support >= min_baskets), total_baskets)
        .select("a.item", "b.item", support, lift)
        .toDF("a", "b", "baskets", "lift")
    )


def _count_pairs(
    basket_items: DataFrame, sizes: DataFrame, block_size: int
) -> DataFrame:
    """Count item pairs by tile (one or two blocks of a basket). Most baskets have a single tile."""
    large_baskets = sizes.filter(col("_size") > block_size)
    num_blocks = coalesce(ceil(col("_size") / block_size).cast("int"), lit(1))
    replicated = join_lookup(basket_items, large_baskets, "basket", "left").select(
        "basket",
        "item",
        hash_bucket("item", num_blocks).alias("_own"),
        explode(sequence(lit(0), num_blocks - 1)).alias("_other"),
    )
    own, other = col("_own"), col("_other")
    tiles = replicated.groupBy(
        "basket", least(own, other).alias("_row"), greatest(own, other).alias("_column")
    ).agg(
        collect_list(when(own <= other, col("item"))).alias("_row_items"),
        collect_list(when(own > other, col("item"))).alias("_column_items"),
    )
    is_diagonal = col("_row") == col("_column")
    right_items = when(is_diagonal, col("_row_items")).otherwise(col("_column_items"))
    return (
        tiles.withColumn("_x", explode("_row_items"))
        .withColumn("_y", explode(right_items))
        .filter(~is_diagonal | (col("_x") < col("_y")))
        .groupBy(least("_x", "_y").alias("a"), greatest("_x", "_y").alias("b"))
        .count()
    )
