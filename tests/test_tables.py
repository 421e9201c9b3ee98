from datetime import date

import pytest
from pyspark.sql.functions import assert_true, col

from tests.support import session_settings, collect_tuples
from tillroll.errors import (
    ConcurrentWriteError,
    KeyViolationError,
    LimitViolationError,
    MissingTableError,
)
from tillroll.plans.loading import rebuild_table
from tillroll.schemas import STRING, INTEGER, make_schema
from tillroll.sources.literals import create_literal_df
from tillroll.sources.scratch import (
    materialize,
    release_scratch,
    temporarily_materialized,
)
from tillroll.sources.tables import VersionedTable, TableGroup, get_partition_names

MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)


@pytest.fixture
def stored(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, str(tmp_path / "table"))


def ids(df) -> list[int]:
    return sorted(value for (value,) in collect_tuples(df, "id"))


def test_table_exists_only_after_publish(spark, stored):
    draft = stored.draft(spark.range(2))
    assert not stored.exists()
    with pytest.raises(MissingTableError):
        stored.read()
    draft.publish()
    assert ids(stored.read()) == [0, 1]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, stored):
    snapshot_df = stored.replace(spark.range(2))
    for version in range(2, 8):
        stored.replace(spark.range(version, version + 1))
        assert stored.version().number == version
    assert (ids(snapshot_df), ids(stored.read())) == ([0, 1], [7])
    assert len(stored.superseded_folders()) == 6


def test_failed_write_preserves_table_and_leaves_no_orphan_files(spark, stored):
    stored.replace(spark.range(1))
    with pytest.raises(Exception, match="no good"):
        stored.replace(
            spark.range(9)
            .filter(assert_true(col("id") < 8, "no good").isNull())
            .coalesce(1)
        )
    assert ids(stored.read()) == [0]
    assert stored.superseded_folders() == []


@pytest.mark.parametrize("keys", [[1, 1], [2, None]])
def test_rebuild_rejects_null_or_duplicate_keys_and_preserves_table(
    spark, stored, keys
):
    rebuild_table(stored, spark.range(1), ["id"])
    with pytest.raises(KeyViolationError):
        rebuild_table(
            stored,
            create_literal_df(spark, [(key,) for key in keys], "id long"),
            ["id"],
        )
    assert ids(stored.read()) == [0]


def test_rebuild_applies_schema_and_enforces_length_limits(spark, stored):
    df = create_literal_df(
        spark, [("Oregon", 2.5, "extra")], "state string, id double, note string"
    )
    schema = make_schema(id=INTEGER, state=STRING)
    rebuilt_df = rebuild_table(stored, df, ["id"], schema, widths={"state": 6})
    assert (rebuilt_df.schema, collect_tuples(rebuilt_df)) == (schema, [(3, "Oregon")])
    with pytest.raises(LimitViolationError, match="state takes 5 characters"):
        rebuild_table(stored, df, ["id"], schema, widths={"state": 5})
    assert stored.version().number == 1


def test_table_group_writers_conflict_only_on_same_table(spark, tmp_path):
    first, second, third = (TableGroup(spark, str(tmp_path)) for _ in range(3))
    first.table("a").replace(spark.range(1))
    second.table("b").replace(spark.range(2))
    with pytest.raises(ConcurrentWriteError):
        third.table("a").replace(spark.range(3))
    latest = TableGroup(spark, str(tmp_path))
    assert (ids(latest.read("a")), ids(latest.read("b"))) == ([0], [0, 1])


def test_publishing_stale_draft_raises_concurrent_write_error(spark, stored):
    stale_draft = stored.draft(spark.range(5))
    stored.replace(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        stale_draft.publish()
    assert ids(stored.read()) == [0]


def test_partition_overwrite_replaces_or_clears_only_target_partitions(spark, stored):
    df = create_literal_df(
        spark, [(MAY, 1), (JUNE, 2), (None, 3)], "month date, id int"
    )
    stored.replace(df, ["month"])
    previous_version = stored.version()
    target_partitions = get_partition_names(df.filter("id > 1"), "month")
    stored.draft_partitions(
        create_literal_df(spark, [(None, 4)], df.schema), "month", target_partitions
    ).publish()
    assert set(collect_tuples(stored.read())) == {(MAY, 1), (None, 4)}
    assert stored.version().changed_since(previous_version.parts) == target_partitions


def test_append_with_same_name_replaces_previous_part(spark, stored):
    for name, value in [("a", 1), ("b/=c", 2), ("a", 3)]:
        stored.append(spark.range(value, value + 1), name)
    assert ids(stored.read()) == [2, 3]


def test_scratch_uses_checkpoint_dir_and_cleanup_preserves_unrelated_dirs(
    spark, tmp_path
):
    (tmp_path / "foreign").mkdir()
    with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
        assert all(
            str(tmp_path) in file for file in materialize(spark.range(3)).inputFiles()
        )
        with temporarily_materialized(spark.range(3)):
            assert len(list(tmp_path.iterdir())) == 3
    assert len(list(tmp_path.iterdir())) == 2
    release_scratch(spark)
    assert [folder.name for folder in tmp_path.iterdir()] == ["foreign"]
