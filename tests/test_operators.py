"""Tests comparing the distributed operators with plain Python on multi-partition inputs."""

from collections import Counter
from decimal import Decimal
from itertools import combinations, product
from random import Random
from statistics import median_low

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc,
    desc_nulls_last,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from tests.support import (
    assert_same_rows,
    collect_multiset,
    session_settings,
    make_staging,
    collect_tuples,
)
from tillroll.operators import joins, ranking
from tillroll.operators.baskets import find_frequent_pairs
from tillroll.operators.graph import (
    connected_components,
    propagate_labels,
    build_star_edges,
)
from tillroll.operators.matching import (
    generate_candidate_substrings,
    find_one_edit_pairs,
)
from tillroll.operators.profile import value_counts
from tillroll.operators.reshape import flatten_structs
from tillroll.plans.anomalies import find_duplicate_scans
from tillroll.plans.keywords import apply_rules
from tillroll.sources.delivery import read_table
from tillroll.sources.literals import create_literal_df


@pytest.fixture(autouse=True)
def partitions_stay_apart(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def grouped(spark):
    rng = Random(3)
    keys = ["hot"] * 5 + [None] * 3 + list("abcd")
    values = [None, *range(60)]
    rows = [(n, rng.choice(keys), rng.choice(values)) for n in range(600)]
    return create_literal_df(spark, rows, "id int, key string, value int")


def test_row_numbers_are_consecutive_across_partitions_of_a_group(grouped):
    order_by = [desc("value"), col("id")]
    expected_row_number = row_number().over(
        Window.partitionBy("key").orderBy(*order_by)
    )
    assert_same_rows(
        ranking.add_row_number(grouped, ["key"], order_by, "n"),
        grouped.withColumn("n", expected_row_number),
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_dense_rank_by_group_matches_window_function(grouped, keys):
    expected_rank = dense_rank().over(
        Window.partitionBy(*keys).orderBy(desc_nulls_last("value"))
    )
    assert_same_rows(
        ranking.dense_rank_by_group(grouped, keys, "value"),
        grouped.withColumn("rank", expected_rank),
    )


def test_deduplicate_by_key_sorts_nulls_first(spark):
    df = create_literal_df(
        spark, [("k", None, "a"), ("k", 1, None)], "key string, time int, v string"
    )
    assert collect_tuples(ranking.deduplicate_by_key(df, ["key"], ["time"])) == [
        ("k", None, "a")
    ]
    assert collect_tuples(
        ranking.deduplicate_by_key(df, ["key"], ["time"], last=True)
    ) == [("k", 1, None)]


def test_lower_median_across_value_buckets(spark):
    rng = Random(4)
    prices = [
        Decimal(text)
        for text in ("-1000", "-0.01", "0", "999.99", "1000", "2500", "99999999.99")
    ]
    groups = {key: rng.choices(prices, k=1 + key % 9) for key in range(200)}
    rows = [(key, price) for key, group in groups.items() for price in group]
    prices_df = create_literal_df(spark, rows, "key int, price decimal(10,2)")
    counts_df = prices_df.groupBy("key", "price").count()
    actual = sorted(
        collect_tuples(ranking.lower_median(counts_df, "key", "price", "median"))
    )
    assert actual == [
        (key, median_low(group), len(group)) for key, group in groups.items()
    ]


def test_null_keys_are_orphans_and_duplicate_parent_keys_are_ignored(spark):
    child_df = create_literal_df(spark, [("a",), ("a",), ("b",), (None,)], "key string")
    parent_df = create_literal_df(spark, [("a",), ("a",), (None,)], "key string")
    assert collect_multiset(joins.semi_join(child_df, parent_df, "key")) == {("a",): 2}
    assert collect_multiset(joins.find_orphans(child_df, parent_df, "key")) == {
        ("b",): 1,
        (None,): 1,
    }
    assert collect_tuples(joins.count_orphans(child_df, parent_df, "key")) == [(2,)]


@pytest.mark.parametrize("adaptive", ["true", "false"], ids=["split", "salted"])
@pytest.mark.parametrize(
    "types", [("int", "bigint"), ("decimal(5,1)", "decimal(30,4)")]
)
def test_join_lookup_matches_keys_of_different_types(spark, types, adaptive):
    key = when(col("id") < 6, col("id")).otherwise(2)
    df = spark.range(0, 2_000, 1, 2).select(key.cast(types[0]).alias("key"), "id")
    lookup_df = spark.range(2, 9, 1, 1).select(col("id").cast(types[1]).alias("key"))
    df = df.withColumn("_key_hash", lit("the caller's own"))
    with session_settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        for how in ("inner", "left", "left_semi", "left_anti"):
            joined_df = joins.join_lookup(df, lookup_df, "key", how)
            assert_same_rows(joined_df, df.join(lookup_df, "key", how))


@pytest.mark.parametrize("block_size", [1, 16])
def test_one_to_many_join_matches_left_join_on_skewed_keys(spark, grouped, block_size):
    right_df = grouped.filter("id < 90").drop("id")
    left_df = create_literal_df(
        spark, [("hot",), ("hot",), ("a",), ("absent",), (None,)], "key string"
    )
    joined_df = joins.left_join_one_to_many(left_df, right_df, "key", block_size)
    assert_same_rows(joined_df, left_df.join(right_df, "key", "left"))


def test_value_counts_sorts_by_count_descending(spark):
    df = create_literal_df(
        spark, [("a",), ("b",), ("b",), (None,), (None,), (None,)], "key string"
    )
    assert collect_tuples(value_counts(df, "key")) == [("b", 2), ("a", 1)]
    assert collect_tuples(value_counts(df, "key", dropna=False))[0] == (None, 3)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = joins.bloom_prefilter(
        spark.range(1_000_000), spark.range(0, 1_000_000, 10), "id"
    )
    assert filtered_df.filter("id % 10 = 0").count() == 100_000
    assert filtered_df.count() < 102_000


def test_broadcast_size_is_measured_in_bytes(spark):
    keys_df = create_literal_df(spark, [("x" * 1_000,)], "key string")
    assert joins.fits_broadcast(keys_df, 2_000) and not joins.fits_broadcast(
        keys_df, 1_000
    )
    assert joins.fits_broadcast(keys_df.limit(0), 0)


@pytest.mark.parametrize("keys", [["key"], []])
def test_candidate_substrings_include_every_match(spark, keys):
    rng = Random(5)

    def generate_rows(count: int, max_length: int) -> list[tuple[int, str]]:
        texts = [
            "".join(rng.choices("ab%é😀", k=rng.randint(0, max_length)))
            for _ in range(count)
        ]
        return [
            (rng.choice([0, 0, 0, 0, *range(12)]) if keys else 0, text)
            for text in texts
        ]

    texts = generate_rows(200, 12)
    needles = generate_rows(120, 4)
    needles_df = create_literal_df(spark, needles, "key int, needle string")
    candidates_df = generate_candidate_substrings(
        create_literal_df(spark, texts, "key int, text string"), needles_df, keys
    )
    actual = set(
        collect_tuples(
            candidates_df.join(needles_df, ["key", "needle"]), "key", "text", "needle"
        )
    )
    assert actual == {
        (k, t, n)
        for (k, t), (needle_key, n) in product(texts, needles)
        if k == needle_key and n in t
    }


def test_rule_results_are_unchanged_above_inline_limit(spark, awkward_dir):
    items_df, rules_df = (
        read_table(spark, awkward_dir, name) for name in ("stg_items", "keyword_rules")
    )
    assert_same_rows(
        apply_rules(items_df, rules_df, max_inline_rules=2),
        apply_rules(items_df, rules_df),
    )


def test_one_edit_pairs_match_brute_force(spark):
    words = {
        "".join(letters)
        for size in range(5)
        for letters in product("ab😀", repeat=size)
    }

    def is_one_edit_apart(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    pairs_df = find_one_edit_pairs(
        create_literal_df(spark, [(word,) for word in words], "word string"), "word"
    )
    assert sorted(collect_tuples(pairs_df)) == [
        p for p in combinations(sorted(words), 2) if is_one_edit_apart(*p)
    ]


def test_connected_components_on_long_chain_star_and_pair(spark):
    chain = [(n, n + 1) for n in range(299)]
    star = [(2_000, leaf) for leaf in range(1_000, 1_200)]
    edges_df = create_literal_df(
        spark, [*chain, *star, (501, 500), (500, 501), (900, 900)], "a int, b int"
    )
    components_df = connected_components(edges_df)
    assert collect_multiset(components_df, "component", "size") == {
        (0, 300): 300,
        (1_000, 201): 201,
        (500, 2): 2,
    }
    assert len(collect_multiset(components_df, "node")) == 503


def test_shared_link_produces_star_edges_instead_of_all_pairs(spark):
    memberships_df = spark.range(1_000).select(
        col("id").alias("node"), lit("x").alias("link")
    )
    assert build_star_edges(memberships_df).count() == 999


def test_label_propagation_uses_shortest_path_and_breaks_ties_by_smallest_label(spark):
    # Node n connects links n and n + 1, so node 4 is equidistant from both seed labels.
    chain = [(node, link) for node in range(9) for link in (node, node + 1)]
    memberships_df = create_literal_df(
        spark, [*chain, (50, 50), (51, 50)], "node int, link int"
    )
    seeds_df = create_literal_df(
        spark, [(0, "west"), (9, "east")], "link int, label string"
    )
    expected_rows = [(n, "west", n + 1) for n in range(4)] + [
        (n, "east", 9 - n) for n in range(4, 9)
    ]
    assert (
        sorted(collect_tuples(propagate_labels(memberships_df, seeds_df)))
        == expected_rows
    )


@pytest.mark.parametrize("min_baskets, block_size", [(3, 256), (3, 4), (1, 4)])
def test_frequent_pairs_with_large_baskets(spark, min_baskets, block_size):
    rng = Random(6)
    sizes = [60, 55, 40, 30] + [rng.randint(1, 6) for _ in range(80)]
    baskets = [sorted(rng.sample(range(60), size)) for size in sizes]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected_rows = [
        (a, b, count, count * len(baskets) / (item_counts[a] * item_counts[b]))
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    ]
    rows = [
        (basket_id, item)
        for basket_id, basket in enumerate(baskets)
        for item in basket * 2
    ]
    pairs_df = find_frequent_pairs(
        create_literal_df(spark, rows, "basket int, item int"), min_baskets, block_size
    )
    assert sorted(collect_tuples(pairs_df)) == sorted(expected_rows)


def test_duplicate_scan_detection_compares_items_as_multisets(spark):
    a, b = {"barcode": "x"}, {"description": "x"}
    baskets = {
        "first": [a, a, b],
        "reordered": [b, a, a],
        "other counts": [a, b, b],
        "fewer": [a, b],
    }
    staging = make_staging(
        spark,
        receipts=[
            {"receipt_id": r, "purchase_date": "2024-01-01", "total_spent": 1}
            for r in baskets
        ],
        items=[
            item | {"receipt_id": r} for r, basket in baskets.items() for item in basket
        ],
    )
    assert collect_tuples(find_duplicate_scans(staging.receipts, staging.items)) == [
        ("reordered", "first", False)
    ]


def test_flatten_structs_preserves_arrays(spark):
    nested_df = spark.sql(
        "SELECT named_struct('b', named_struct('c.d', 1), 'e', array(2)) AS `a.z`, 3 AS f"
    )
    assert flatten_structs(nested_df).first().asDict() == {
        "a.z.b.c.d": 1,
        "a.z.e": [2],
        "f": 3,
    }


@pytest.mark.parametrize("k", [1, 2, 3])
def test_top_ranks_per_group_keeps_all_ties_without_partition_skew(spark, k):
    row_id = col("id")
    df = spark.range(0, 6_000, numPartitions=6).select(
        when(row_id % 10 > 0, "hot").alias("group"),
        when(row_id % 7 > 0, row_id % 2).alias("score"),
        "id",
    )
    rank = dense_rank().over(
        Window.partitionBy("group").orderBy(desc_nulls_last("score"))
    )
    expected_df = df.withColumn("rank", rank).filter(col("rank") <= k)
    actual_df = ranking.top_ranks_per_group(df, ["group"], "score", k)
    assert actual_df.dtypes == expected_df.dtypes
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())
    partition_sizes = Counter(actual_df.select(spark_partition_id()).collect())
    assert max(partition_sizes.values()) <= 1_000
