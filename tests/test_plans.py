"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, spark_partition_id, when

from tests.support import (
    assert_same_rows,
    collect_multiset,
    get_executed_plan,
    session_settings,
    collect_tuples,
    parse_utc,
    written_plans,
)
from tillroll.operators import joins
from tillroll.operators.skew import can_aqe_handle_skew
from tillroll.plans import cleaning, merging, model, quality, reports
from tillroll.plans.loading import build_model
from tillroll.plans.lookups import (
    LAYOUTS,
    LookupStore,
    check_table_layout,
    check_warehouse_layout,
)
from tillroll.plans.staging import Staging
from tillroll.plans.warehouse import Warehouse
from tillroll.queries import lookups
from tillroll.schemas import DIM_BRANDS, FCT_ITEMS, FCT_RECEIPTS
from tillroll.sources.delivery import read_table
from tillroll.sources.layout import Layout, estimate_lookup_cost, write_with_layout
from tillroll.sources.tables import VersionedTable

# Simulate large inputs: disable auto-broadcast and lower the skew threshold to a few kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


def count_scanned_rows(df) -> int:
    """Execute a shuffle-free query and return the number of rows read by its scans."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(i).metrics().apply("numOutputRows").value()
        for i in range(leaves.size())
    )


@pytest.fixture
def hot_rows(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5_000)
    return spark.range(0, 150_000, 1, 8).select(
        key.alias("key"), md5(F.hex("id")).alias("payload")
    )


@pytest.fixture(scope="module")
def sample(spark, sample_dir) -> Warehouse:
    return Warehouse.from_staging(Staging.in_folder(spark, sample_dir))


@pytest.fixture(scope="module")
def store(spark, sample, tmp_path_factory) -> LookupStore:
    root = str(tmp_path_factory.mktemp("lookups"))
    LookupStore(spark, root).write(sample)
    return LookupStore(spark, root)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_aqe_splits_skewed_join_between_aggregations_on_join_key(spark, hot_rows, how):
    lookup_df = spark.range(4_000).groupBy((col("id") % 3_000).alias("key")).count()
    with session_settings(spark, LARGE_SCALE_CONF):
        joined_df = joins.join_lookup(hot_rows, lookup_df, "key", how)
        assert "skew=true" in get_executed_plan(
            joined_df.groupBy("key").agg(F.max(F.hash(*joined_df.columns)))
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", [0, None])
def test_hot_key_is_salted_when_aqe_is_disabled(spark, hot_rows, how, hot_key):
    df = hot_rows.replace(0, hot_key, "key")
    lookup_df = spark.range(3_000).toDF("key")
    with session_settings(
        spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = joins.join_lookup(df, lookup_df, "key", how)
        assert (
            max(collect_multiset(joined_df, spark_partition_id()).values())
            < df.count() / 8
        )
        assert_same_rows(joined_df, df.join(lookup_df, "key", how))


def test_null_join_keys_do_not_cause_partition_skew(spark, hot_rows):
    left_df = hot_rows.replace(0, None, "key")
    right_df = spark.range(3_000).toDF("key")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_join_conf):
        joined_df = joins.left_join_one_to_many(left_df, right_df, "key")
        assert (
            max(collect_multiset(joined_df, spark_partition_id()).values())
            < left_df.count() / 6
        )
        assert_same_rows(joined_df, left_df.join(right_df, "key", "left"))


def test_aqe_skew_handling_needs_accurate_block_sizes_at_high_partition_counts(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        assert can_aqe_handle_skew(spark)
        with session_settings(spark, {"spark.shuffle.accurateBlockSkewedFactor": "-1"}):
            assert not can_aqe_handle_skew(spark)


def test_count_orphans_aggregates_by_key_before_join(spark, hot_rows):
    plan = get_executed_plan(
        joins.count_orphans(hot_rows, spark.range(9).toDF("key"), "key")
    )
    assert re.search(r"Join.*partial_count", plan.split("Initial Plan")[0], re.DOTALL)


@pytest.mark.parametrize(
    "clean, export",
    [
        (cleaning.cleaned_receipts, "receipt_export"),
        (cleaning.cleaned_items, "receipt_export"),
        (cleaning.cleaned_brands, "brand_export"),
        (cleaning.cleaned_users, "user_export"),
    ],
)
def test_cleaning_parses_each_line_once_in_the_jvm_without_a_shuffle(
    spark, sample_dir, clean, export
):
    plan = get_executed_plan(clean(read_table(spark, sample_dir, export)))
    assert plan.count("parseJson") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


def test_fact_tables_are_built_without_a_shuffle(spark, sample_dir):
    staging = Staging.in_folder(spark, sample_dir)
    assert "Exchange" not in get_executed_plan(model.fct_items(staging.items))
    assert "Exchange" not in get_executed_plan(model.fct_receipts(staging.receipts))


def test_report_prunes_unused_columns(sample):
    with session_settings(
        sample.receipts.sparkSession, {"spark.sql.maxMetadataStringLength": "999"}
    ):
        schema_match = re.search(
            r"ReadSchema: struct<(.*)>",
            get_executed_plan(reports.status_comparison(sample)),
        )
    columns = re.findall(r"(\w+):", schema_match[1])
    assert columns == ["purchased_item_count", "total_spent", "rewards_receipt_status"]


def test_latest_month_read_prunes_other_partitions(spark, sample_dir, tmp_path):
    warehouse = build_model(
        spark, Staging.in_folder(spark, sample_dir), str(tmp_path), strict=False
    )
    items_df, _ = warehouse.latest_lines()
    assert (
        0
        < count_scanned_rows(items_df)
        == items_df.count()
        < warehouse.items.count() / 5
    )


@pytest.mark.parametrize(
    "table", [FCT_RECEIPTS, FCT_ITEMS, DIM_BRANDS], ids=lambda table: table.name
)
def test_lookup_layout_preserves_rows(sample, store, table):
    assert_same_rows(store.stored(table).select(*table.columns), sample.table(table))


def test_each_lookup_skips_most_of_its_table(sample, store):
    (user_id,) = sample.receipts.agg(F.max("user_id")).first()
    barcode, brand_id = sample.brands.agg(F.max("barcode"), F.max("brand_id")).first()
    cases = [
        (store.receipts_of_user(user_id), sample.receipts),
        (store.receipts_with_status("REJECTED"), sample.receipts),
        (
            store.receipts_purchased(parse_utc("2024-03-01"), parse_utc("2024-04-01")),
            sample.receipts,
        ),
        (store.lines_with_barcode(barcode), sample.items),
        (store.brand_with_id(brand_id), sample.brands),
    ]
    for result_df, full_df in cases:
        assert 0 < count_scanned_rows(result_df) < full_df.count() / 3


def test_layout_audit_distinguishes_clustered_from_unclustered_files(
    spark, sample, store, tmp_path
):
    def get_failed_checks(stored_df, layout=Layout()) -> list[str]:
        return [
            check
            for check, failed, *_ in collect_tuples(
                check_table_layout(stored_df, layout)
            )
            if failed
        ]

    table = VersionedTable(spark, str(tmp_path))
    sorted_by_user_df = write_with_layout(
        sample.receipts, table, Layout(sort_by=("user_id", "receipt_id"))
    )
    unclustered_df = table.replace(sample.receipts.repartition(8))
    assert (
        get_failed_checks(store.stored(FCT_RECEIPTS), LAYOUTS[FCT_RECEIPTS.name]) == []
    )
    assert get_failed_checks(sorted_by_user_df) == ["Missing purchase_date index"]
    assert get_failed_checks(unclustered_df) == [
        "Missing user_id index",
        "Missing purchase_date index",
    ]
    assert get_failed_checks(table.replace(sample.receipts.limit(0), ["user_id"])) == []


@pytest.mark.parametrize("column", ["user_id", "purchase_date"])
def test_lookup_cost_estimate_matches_brute_force(spark, awkward_dir, tmp_path, column):
    receipts_df = read_table(spark, awkward_dir, "stg_receipts")
    stored_df = VersionedTable(spark, str(tmp_path)).replace(
        receipts_df.repartitionByRange(60, "user_id", "receipt_id")
    )
    file_values = [
        pq.ParquetFile(path).read()[column].to_pylist()
        for path in tmp_path.rglob("part-*")
    ]
    non_null_values = [
        [value for value in values if value is not None] for values in file_values
    ]

    def count_rows_read(lookup_value) -> int:
        return sum(
            len(f)
            for f, v in zip(file_values, non_null_values)
            if v and min(v) <= lookup_value <= max(v)
        )

    max_rows = max(
        count_rows_read(value) for values in non_null_values for value in values
    )
    assert collect_tuples(estimate_lookup_cost(stored_df, column)) == [
        (len(file_values), max_rows / receipts_df.count(), max_rows)
    ]


def test_lookup_layout_passes_audit_on_all_datasets(spark, any_dir, tmp_path):
    store = LookupStore(spark, str(tmp_path))
    store.write(
        Warehouse.from_staging(Staging.in_folder(spark, any_dir)), [FCT_RECEIPTS]
    )
    audit_df = check_table_layout(
        store.stored(FCT_RECEIPTS), LAYOUTS[FCT_RECEIPTS.name]
    )
    assert collect_tuples(audit_df, "result") == [(False,), (False,)]


def test_warehouse_passes_layout_audit_unless_purchase_and_scan_dates_diverge(
    spark, sample_dir, awkward_dir, empty_dir
):
    for data_dir, fails_date_check in (
        (sample_dir, False),
        (empty_dir, False),
        (awkward_dir, True),
    ):
        audit_df = lookups.check_table_layout(spark, data_dir)
        assert collect_tuples(audit_df, "result") == [(False,), (fails_date_check,)]


def test_merge_preserves_data_skipping(spark, sample_dir, tmp_path):
    root = str(tmp_path)
    build_model(
        spark, Staging.in_folder(spark, sample_dir), root, False, [FCT_RECEIPTS]
    )
    merging.merge_feed(spark, root, read_table(spark, sample_dir, "receipt_feed"))
    warehouse = Warehouse.stored(spark, root)
    assert collect_tuples(check_warehouse_layout(warehouse), "result") == [
        (False,),
        (False,),
    ]

    (user_id,), march_start = warehouse.receipts.agg(
        F.max("user_id")
    ).first(), parse_utc("2024-03-01")
    in_march = col("purchase_date").between(
        march_start, parse_utc("2024-03-31 23:59:59")
    )
    for result_df, predicate in [
        (warehouse.receipts_of_user(user_id), col("user_id") == user_id),
        (warehouse.receipts_purchased(march_start, parse_utc("2024-04-01")), in_march),
    ]:
        assert 0 < count_scanned_rows(result_df) < warehouse.receipts.count() / 3
        assert_same_rows(result_df, warehouse.receipts.filter(predicate))


def test_build_shuffles_items_at_most_twice(spark, sample_dir, tmp_path):
    staging = Staging.in_folder(spark, sample_dir)
    fact_tables = [FCT_RECEIPTS, FCT_ITEMS]
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, no_broadcast_conf), written_plans() as plans:
        build_model(spark, staging, str(tmp_path), False, fact_tables)
    (items_plan,) = [plan for plan in plans if "item_id" in plan]
    # One of the three exchanges shuffles the receipt months rather than the items.
    assert items_plan.count("Exchange") == 3


def test_brand_dimension_scans_catalogue_twice_without_bloom_filter(sample):
    plan = sample.brands._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation \[brand_id", plan)) == 2
    assert "bit_or" not in plan


def test_quality_report_scans_items_three_times(spark, sample, tmp_path, monkeypatch):
    plans = []
    original_collect = type(sample.items).collect

    def record_and_collect(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_collect(df)

    monkeypatch.setattr(type(sample.items), "collect", record_and_collect)
    assert (
        quality.quality_report(
            spark, sample, VersionedTable(spark, str(tmp_path))
        ).count()
        == 14
    )
    assert len(re.findall(r"Relation \[receipt_id#\d+,barcode", "".join(plans))) == 3
