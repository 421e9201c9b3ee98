"""Tests that incremental loads produce the same tables despite batching, replays or failures."""

import pytest
from pyspark.sql.functions import col, month

from tests.support import (
    assert_same_rows,
    collect_multiset,
    document,
    expected,
    to_json_date,
    make_staging,
    stop_before_publishing,
    table,
    collect_tuples,
)
from tillroll.plans import merging
from tillroll.plans.loading import build_model
from tillroll.plans.staging import Staging
from tillroll.plans.warehouse import Warehouse
from tillroll.schemas import DIM_BRANDS
from tillroll.sources.delivery import read_table
from tillroll.sources.tables import TableGroup
from tillroll.sources.targets import FolderTarget


@pytest.fixture
def root(spark, awkward_dir, tmp_path) -> str:
    build_model(
        spark, Staging.in_folder(spark, awkward_dir), str(tmp_path), strict=False
    )
    return str(tmp_path)


@pytest.fixture
def feed(spark, awkward_dir):
    return read_table(spark, awkward_dir, "receipt_feed")


def assert_whole_feed_is_merged(spark, root: str, data_dir: str) -> None:
    items_df = merging.read_merged_items(spark, root)
    summary_df = merging.refresh_brand_month_summary(spark, root)
    assert_same_rows(
        merging.read_merged_receipts(spark, root), expected(data_dir, "upsert_receipts")
    )
    assert_same_rows(
        items_df.drop("item_id"), expected(data_dir, "replace_changed_items")
    )
    assert_same_rows(summary_df, expected(data_dir, "refresh_brand_month_summary"))
    assert set(collect_multiset(items_df, "item_id").values()) == {1}

    messages = expected(data_dir, "stream_ingest_receipts").to_pylist()
    expected_rejects = {
        (m["message_id"],): 1 for m in messages if m["outcome"] == "rejected"
    }
    assert (
        collect_multiset(
            FolderTarget(spark, root).read(merging.FEED_REJECTS), "message_id"
        )
        == expected_rejects
    )


def test_merge_handles_out_of_order_and_replayed_batches(
    spark, awkward_dir, root, feed
):
    original_items_df = Warehouse.stored(spark, root).items
    for batch in (2, 0, 2, 1):
        merging.merge_feed(spark, root, feed.filter(col("message_id") % 3 == batch))
        merging.refresh_brand_month_summary(spark, root)
    assert_whole_feed_is_merged(spark, root, awkward_dir)

    unchanged_items_df = (
        merging.read_merged_items(spark, root)
        .filter("origin = 'staged'")
        .drop("origin")
    )
    assert collect_multiset(unchanged_items_df) <= collect_multiset(original_items_df)

    version = TableGroup(spark, root).version("fct_receipts")
    merging.merge_feed(spark, root, feed)
    assert (
        version.number > 1
        and TableGroup(spark, root).version("fct_receipts") == version
    )


def test_merge_handles_change_set_too_large_to_broadcast(
    spark, awkward_dir, root, feed, monkeypatch
):
    monkeypatch.setattr(merging, "fits_broadcast", lambda keys: False)
    merging.merge_feed(spark, root, feed)
    assert_whole_feed_is_merged(spark, root, awkward_dir)


@pytest.mark.parametrize("table_name", ["fct_items", "fct_receipts"])
def test_interrupted_merge_leaves_both_fact_tables_unchanged(
    spark, awkward_dir, root, feed, table_name
):
    with stop_before_publishing(table_name):
        merging.merge_feed(spark, root, feed)
    warehouse = Warehouse.stored(spark, root)
    assert_same_rows(warehouse.receipts, expected(awkward_dir, "fct_receipts"))
    assert_same_rows(
        warehouse.items.drop("item_id"), expected(awkward_dir, "typed_items")
    )
    merging.merge_feed(spark, root, feed)
    assert_whole_feed_is_merged(spark, root, awkward_dir)


def test_merge_rewrites_only_affected_month_partitions(spark, tmp_path):
    def build_staging(brand_name: str) -> Staging:
        scan_dates = {"stays": "2024-01-10", "moves": "2024-02-10"}
        return make_staging(
            spark,
            receipts=[
                {"receipt_id": r, "date_scanned": day} for r, day in scan_dates.items()
            ],
            items=[{"receipt_id": r, "barcode": "1"} for r in scan_dates],
            brands=[
                {"brand_id": "b", "barcode": "1", "brand_code": "A", "name": brand_name}
            ],
        )

    def refresh_summary() -> list[tuple]:
        summary_df = merging.refresh_brand_month_summary(spark, str(tmp_path))
        return sorted(
            collect_tuples(summary_df, month("scan_month"), "brand_name", "line_count")
        )

    def get_table_versions() -> list:
        fact_versions = map(
            TableGroup(spark, str(tmp_path)).version, ["fct_receipts", "fct_items"]
        )
        summary_table = FolderTarget(spark, str(tmp_path)).table(
            merging.BRAND_MONTH_SUMMARY
        )
        return [*fact_versions, summary_table.version()]

    build_model(spark, build_staging("Acme"), str(tmp_path))
    assert refresh_summary() == [(1, "Acme", 1), (2, "Acme", 1)]
    versions_before = get_table_versions()

    items = [{"barcode": "1"}] * 2
    updated_receipt = document(
        "moves", dateScanned=to_json_date("2024-03-10"), rewardsReceiptItemList=items
    )
    merging.merge_feed(
        spark,
        str(tmp_path),
        table(spark, "receipt_feed", [{"message_id": 1, "doc": updated_receipt}]),
    )

    assert refresh_summary() == [(1, "Acme", 1), (3, "Acme", 2)]
    for old, new in zip(versions_before, get_table_versions()):
        assert new.changed_since(old.parts) == {
            "scan_month=2024-02-01",
            "scan_month=2024-03-01",
        }

    build_model(spark, build_staging("Renamed"), str(tmp_path), tables=[DIM_BRANDS])
    assert refresh_summary() == [(1, "Renamed", 1), (3, "Renamed", 2)]


def test_merge_users_is_idempotent(spark, awkward_dir, root):
    for _ in range(2):
        merged_df = merging.merge_users(
            spark, root, read_table(spark, awkward_dir, "user_export")
        )
        assert_same_rows(merged_df, expected(awkward_dir, "upsert_users"))


def test_merge_brands_recovers_from_interruption_and_is_idempotent(
    spark, awkward_dir, root
):
    staging = Staging.in_folder(spark, awkward_dir)
    catalogue = FolderTarget(spark, root).table("entries")
    catalogue.replace(staging.brands)

    def run_merge():
        export_df = read_table(spark, awkward_dir, "brand_export")
        return merging.merge_brands(spark, root, export_df, catalogue, staging.items)

    with stop_before_publishing("entries"):
        run_merge()
    for _ in range(2):
        assert_same_rows(run_merge(), expected(awkward_dir, "merge_brands"))
