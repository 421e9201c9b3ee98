"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, spark_partition_id

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    assert_rows,
    run_reference_sql,
    documents,
    prose,
)
from tests.support import assert_same_rows, collect_multiset, collect_tuples
from tillroll.llm import jaccard, queries
from tillroll.llm.jaccard import JaccardJoin, drop_near_duplicates
from tillroll.llm.shingles import index_shingles


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[i : i + width]) for i in starts)


def meets_jaccard_threshold(a: frozenset, b: frozenset, threshold_pct: int) -> bool:
    return bool(a) and 100 * len(a & b) >= threshold_pct * len(a | b)


def brute_force_components(
    rows, width: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    shingle_sets = [shingles(text, width) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if groups[a] is not groups[b] and meets_jaccard_threshold(
            shingle_sets[a], shingle_sets[b], threshold_pct
        ):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    ids = [
        [rows[member][0] for member in group if rows[member][0] is not None]
        for group in groups
    ]
    return [
        (row[0], len(shingle_set), min(member_ids, default=None), len(group))
        for row, shingle_set, member_ids, group in zip(rows, shingle_sets, ids, groups)
    ]


def apply_random_edits(text: str, rng: Random, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(4)}"
    return " ".join(words)


def generate_near_duplicate_rows() -> list[tuple]:
    """Generate clusters near the similarity threshold and a transitive chain with disjoint ends."""
    rng = Random(1)
    chain_words = prose(9, 200).split()
    texts = [
        apply_random_edits(prose(n % 3, 70), rng, rng.randrange(1, 4))
        for n in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 100, 7)]
    texts += [f"{prose(5, 60)} {prose(100 + n, 4 * n)}" for n in range(8)]
    return list(zip(rng.sample(range(800), len(texts)), texts))


def test_components_match_brute_force_on_near_duplicates_and_edge_cases(spark):
    short_rows = [
        (801, "One two"),
        (802, "one\tTWO "),
        (803, "one two three"),
        (804, "É"),
        (805, "é"),
    ]
    at_threshold = [
        (806, "a b c d e f g"),
        (807, "a b c d e f g h"),
        (808, "c d e f g h"),
    ]
    rows = [
        *generate_near_duplicate_rows(),
        *short_rows,
        *at_threshold,
        *EDGE_CASE_ROWS,
        (950, prose(909)),
    ]
    assert_rows(
        JaccardJoin.of(documents(spark, rows, "set_id")).components(),
        brute_force_components(rows),
    )


def test_components_match_brute_force_with_extra_hub_passes_and_custom_settings(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "MEETINGS_WORTH_A_PASS", 500)
    monkeypatch.setattr(jaccard, "_TILE_SETS", 4)
    rows = generate_near_duplicate_rows()
    join = JaccardJoin.of(
        documents(spark, rows), 2, 88, fragments=3, shingles_per_task=800
    )
    assert_rows(join.components(), brute_force_components(rows, 2, 88))


def test_links_returns_all_similar_pairs_of_distinct_sets(spark):
    rows = [
        *generate_near_duplicate_rows(),
        *generate_near_duplicate_rows()[:5],
        (900, None),
    ]
    join = JaccardJoin.of(documents(spark, rows))
    texts = dict(rows)
    members = collect_tuples(join.memberships().dropna())
    sets = {set_id: shingles(texts[doc_id], 5) for doc_id, _, set_id in members}
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if meets_jaccard_threshold(sets[a], sets[b], 75)
    ]
    assert (
        len(expected) > 100 and len(collect_multiset(join._segments(), "fragment")) == 8
    )
    assert_rows(join.links(), expected)

    row_shingles = [shingles(text, 5) for _, text in rows]
    match_counts = [
        sum(meets_jaccard_threshold(left, right, 75) for right in row_shingles)
        - bool(left)
        for left in row_shingles
    ]
    assert_rows(
        join.link_counts(), [(row[0], count) for row, count in zip(rows, match_counts)]
    )


def test_large_cluster_needs_linear_comparisons_and_avoids_partition_skew(
    spark, monkeypatch
):
    docs = documents(spark, [(n, f"{prose(1, 50)} copy{n}") for n in range(1_500)])
    candidate_counts = []
    original_verified = JaccardJoin._verified

    def count_and_verify(join, candidates):
        candidate_counts.append(candidates.count())
        return original_verified(join, candidates)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    assert collect_multiset(JaccardJoin.of(docs).components(), "component_id") == {
        (0,): 1_500
    }
    assert sum(candidate_counts) < 1_500
    _, tokens = index_shingles(docs, 5)
    assert max(collect_multiset(tokens, "token", spark_partition_id()).values()) < 300


def test_shared_boilerplate_does_not_produce_quadratic_candidate_pairs(spark):
    rows = [(n, f"{prose(1, 80)} {prose(n + 2, 20)}") for n in range(1_000)]
    join = JaccardJoin.of(
        documents(spark, [*rows, (1_000, prose(1, 80)), (1_001, prose(1, 30))])
    )
    prefix_entries = join._contested(join._prefixes())
    assert 0 < prefix_entries.agg(F.sum("partners")).first()[0] < 50 * len(rows)


def test_shuffle_bytes_per_ngram_are_bounded_and_independent_of_task_count(
    spark, monkeypatch
):
    docs = documents(spark, [(n, prose(n, 24)) for n in range(300)])
    shuffle_bytes = []
    original_repartition = type(docs).repartitionById

    def measure_and_repartition(postings, *args):
        row_bytes = sum(
            octet_length(name) for name, dtype in postings.dtypes if dtype == "binary"
        )
        shuffle_bytes.append(postings.agg(F.sum(row_bytes)).first()[0])
        return original_repartition(postings, *args)

    monkeypatch.setattr(type(docs), "repartitionById", measure_and_repartition)
    for shingles_per_task in (1_000, 5):
        index_shingles(docs, 5, shingles_per_task)
    assert shuffle_bytes[0] == shuffle_bytes[1] <= 12 * 300 * 20


def test_sets_with_colliding_id_suffixes_get_unique_numbers(spark):
    members, _ = index_shingles(
        documents(spark, [(n, prose(n % 100)) for n in range(120)]), 5
    )
    id_number_pairs = set(collect_tuples(members, "set_id", "number"))
    numbers = {number for _, number in id_number_pairs}
    assert len(id_number_pairs) == len(numbers) == 100
    assert min(numbers) < 128 <= max(numbers) < 256


def test_keeps_one_row_per_near_duplicate_cluster(spark):
    near_duplicates = [
        (3, prose(1, 90)),
        (2, prose(1, 90) + " more"),
        (None, prose(1, 90)),
    ]
    result = drop_near_duplicates(documents(spark, [*near_duplicates, *EDGE_CASE_ROWS]))
    assert_rows(
        result, [near_duplicates[1], *Counter(EDGE_CASE_ROWS)], "doc_id", "text"
    )
    assert_extra_columns_preserved(result)


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError):
        JaccardJoin.of(documents(spark, []), percent=0)


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.jaccard_components(spark, sample_dir)
    assert_same_rows(result, run_reference_sql(sample_dir, "jaccard_components"))
