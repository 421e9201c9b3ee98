"""Tests for the cleaning, staging and modelling jobs: strict/lenient modes, failures and reruns."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.small_shop import RECEIPTS, USERS, write_exports
from tests.support import (
    assert_same_rows,
    collect_multiset,
    document,
    make_staging,
    stop_before_publishing,
    collect_tuples,
)
from tillroll.errors import (
    KeyViolationError,
    LimitViolationError,
    PartialFailureError,
    MalformedRecordsError,
)
from tillroll.plans.exports import clean_exports, read_cleaned_csv, read_cleaned_json
from tillroll.plans.loading import build_model, refresh_warehouse, summarize_model
from tillroll.plans.reports import top_brands_latest_month
from tillroll.plans.staging import Staging, load_staging
from tillroll.plans.warehouse import Warehouse
from tillroll.schemas import CLEANED_SCHEMAS, FCT_RECEIPTS
from tillroll.sources.literals import create_literal_df
from tillroll.sources.targets import DatabaseTarget, FolderTarget

# Synthetic test data: a truncated JSON line, and a record with a conflicting state for user u2.
MALFORMED_LINE = '{"_id": {"$oid": "r9'
CONFLICTING_U2 = document("u2", state="TX")


def test_strict_refresh_fails_before_writing_any_output(spark, tmp_path):
    locations = write_exports(tmp_path, receipts=[*RECEIPTS, MALFORMED_LINE])
    with pytest.raises(MalformedRecordsError, match="receipts export has 1 unusable"):
        refresh_warehouse(spark, locations)
    write_exports(tmp_path, users=[*USERS, ""])
    with pytest.raises(MalformedRecordsError, match="users"):
        refresh_warehouse(spark, locations)
    write_exports(tmp_path, users=[*USERS, CONFLICTING_U2])
    with pytest.raises(KeyViolationError, match="u2"):
        refresh_warehouse(spark, locations)
    assert [folder.name for folder in tmp_path.iterdir()] == ["raw"]


def test_full_refresh_overwrites_previous_output(spark, tmp_path):
    locations = write_exports(tmp_path, receipts=RECEIPTS[:1])
    first_summary = collect_multiset(
        summarize_model(refresh_warehouse(spark, locations))
    )
    assert (
        collect_multiset(
            summarize_model(refresh_warehouse(spark, write_exports(tmp_path)))
        )
        != first_summary
    )
    write_exports(tmp_path, receipts=RECEIPTS[:1])
    assert (
        collect_multiset(summarize_model(refresh_warehouse(spark, locations)))
        == first_summary
    )
    assert read_cleaned_csv(spark, locations, "receipts").count() == 1


def test_staging_table_failure_does_not_block_other_tables(spark, tmp_path):
    locations = write_exports(tmp_path)
    clean_exports(spark, locations, ["receipts", "items", "users"])
    target = FolderTarget(spark, locations.staging)
    with pytest.raises(PartialFailureError) as exc_info:
        load_staging(spark, locations, target)
    assert list(exc_info.value.failures) == ["stg_brands"]
    assert [target.read(name).count() for name in exc_info.value.results] == [4, 5, 3]


def test_staging_supports_jdbc_target(spark, tmp_path):
    # Derby ships with Spark and runs as an embedded, in-memory database.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    target = DatabaseTarget(
        spark, "jdbc:derby:memory:staging;create=true", connections=3
    )
    locations = write_exports(tmp_path)
    clean_exports(spark, locations)
    for _ in range(2):
        staging = load_staging(spark, locations, target)
    for dataset in CLEANED_SCHEMAS:
        cleaned_df = read_cleaned_json(spark, locations, dataset)
        assert collect_multiset(staging.table(f"stg_{dataset}")) == collect_multiset(
            cleaned_df
        )
    items_df = build_model(spark, staging, locations.warehouse).items
    assert len(collect_multiset(items_df, "item_id")) == 5


def test_jdbc_read_is_partitioned_by_id_range(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    target = DatabaseTarget(
        spark, "jdbc:derby:memory:ranges;create=true", connections=4
    )
    ids = [f"5ff1{n * 163:04x}" for n in range(400)] + ["5ff18 not hex", "5ff18'"]
    df = create_literal_df(spark, [(key, 1) for key in ids], "receipt_id string, n int")
    target.replace("stg_ranges", df)
    assert collect_multiset(target.read("stg_ranges")) == collect_multiset(df)
    partition_sizes = collect_multiset(
        target.read("stg_ranges"), spark_partition_id()
    ).values()
    assert len(partition_sizes) == 4 and max(partition_sizes) < 110
    target.replace("stg_ranges", df.limit(0))
    assert target.read("stg_ranges").isEmpty()


def test_build_is_published_atomically(spark, tmp_path):
    def build_staging(scan_date: str, brand_name: str) -> Staging:
        return make_staging(
            spark,
            receipts=[{"receipt_id": "r", "date_scanned": scan_date}],
            items=[{"receipt_id": "r", "barcode": "1"}],
            brands=[
                {"brand_id": "b", "barcode": "1", "brand_code": "X", "name": brand_name}
            ],
        )

    root = str(tmp_path)
    new_staging = build_staging("2024-06-02", "New")
    build_model(spark, build_staging("2024-05-02", "Old"), root)
    for table_name in ("fct_items", "dim_brands"):
        with stop_before_publishing(table_name):
            build_model(spark, new_staging, root)
        assert collect_tuples(
            top_brands_latest_month(Warehouse.stored(spark, root))
        ) == [("Old", 1)]

    old_snapshot = Warehouse.stored(spark, root)
    build_model(spark, new_staging, root)
    assert collect_tuples(top_brands_latest_month(old_snapshot)) == [("Old", 1)]
    assert collect_tuples(top_brands_latest_month(Warehouse.stored(spark, root))) == [
        ("New", 1)
    ]


def test_key_violation_in_one_table_aborts_entire_build(spark, tmp_path):
    build_model(
        spark, make_staging(spark, receipts=[{"receipt_id": "old"}]), str(tmp_path)
    )
    users = [{"user_id": "u", "state": "OR"}, {"user_id": "u", "state": "TX"}]
    with pytest.raises(KeyViolationError, match="dim_users"):
        build_model(
            spark,
            make_staging(spark, receipts=[{"receipt_id": "new"}], users=users),
            str(tmp_path),
        )
    assert collect_tuples(
        Warehouse.stored(spark, str(tmp_path)).receipts, "receipt_id"
    ) == [("old",)]


def test_length_limit_is_enforced_only_in_strict_mode(spark, tmp_path):
    staging = make_staging(spark, users=[{"user_id": "u", "state": "Wisconsin"}])
    with pytest.raises(LimitViolationError, match="stg_users.state"):
        build_model(spark, staging, str(tmp_path))
    users_df = build_model(spark, staging, str(tmp_path), strict=False).users
    assert collect_tuples(users_df, "state") == [("Wisconsin",)]


def test_rebuilding_receipts_updates_item_scan_month(spark, tmp_path):
    def build_staging(scan_date: str) -> Staging:
        receipt = {"receipt_id": "r", "date_scanned": scan_date}
        return make_staging(spark, receipts=[receipt], items=[{"receipt_id": "r"}])

    build_model(spark, build_staging("2024-05-02"), str(tmp_path))
    warehouse = build_model(
        spark, build_staging("2024-06-02"), str(tmp_path), tables=[FCT_RECEIPTS]
    )
    assert [
        str(month) for (month,) in collect_tuples(warehouse.dated_items(), "scan_month")
    ] == ["2024-06-01"]


def test_item_ids_are_deterministic_across_builds(spark, sample_dir, tmp_path):
    staging = Staging.in_folder(spark, sample_dir)
    warehouse = build_model(spark, staging, str(tmp_path), strict=False)
    assert_same_rows(warehouse.items, Warehouse.from_staging(staging).items)
