"""Streaming results must not depend on batch boundaries, arrival order, redelivery or restarts."""

import os
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, md5

from tests.support import (
    assert_same_rows,
    collect_multiset,
    expected,
    session_settings,
    stop_before_publishing,
    collect_tuples,
)
from tillroll.cli import STREAMS
from tillroll.plans.loading import build_model
from tillroll.plans.staging import Staging
from tillroll.schemas import DIM_BRANDS, DIM_USERS
from tillroll.sources.literals import create_literal_df
from tillroll.sources.tables import VersionedTable
from tillroll.streaming.job import read_feed
from tillroll.streaming.sinks import UpsertTable, RunningTotals

QUERY_NAMES_BY_JOB = {
    "ingest": "stream_ingest_receipts",
    "current-receipts": "stream_current_receipts",
    "daily-scans": "stream_daily_scans",
    "status-comparison": "stream_status_comparison",
    "top-brands": "stream_top_brands",
    "quality-counts": "stream_quality_counts",
}


@pytest.fixture(scope="module")
def warehouse(spark, awkward_dir, tmp_path_factory):
    staging = Staging.in_folder(spark, awkward_dir)
    root = str(tmp_path_factory.mktemp("warehouse"))
    return build_model(
        spark, staging, root, strict=False, tables=[DIM_USERS, DIM_BRANDS]
    )


@pytest.fixture
def new_job(spark, warehouse, tmp_path):
    def create_job(name: str):
        job_class, tables = STREAMS[name]
        return job_class(
            spark, f"{tmp_path}/job", *[getattr(warehouse, table) for table in tables]
        )

    return create_job


@pytest.fixture
def deliver(spark, awkward_dir, tmp_path):
    """Return a function that writes thirds of the shuffled feed and streams one file per batch."""
    feed = pq.read_table(f"{awkward_dir}/receipt_feed.parquet")
    shuffled_indices = Random(7).sample(range(len(feed)), len(feed))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def deliver_chunks(*chunks: int):
        for chunk in chunks:
            pq.write_table(
                feed.take(shuffled_indices[chunk::3]), input_dir / f"{chunk}.parquet"
            )
        if 2 in chunks:
            os.utime(input_dir / "2.parquet", (1e9, 1e9))
        return read_feed(spark, str(input_dir), max_batch_bytes=1)

    return deliver_chunks


@pytest.mark.parametrize("name", STREAMS)
def test_batch_replay_after_failure_is_idempotent(awkward_dir, new_job, deliver, name):
    job = new_job(name)
    process_batch = job.absorb

    def process_batch_then_fail(batch, batch_id):
        process_batch(batch, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped on purpose")

    job.absorb = process_batch_then_fail
    with pytest.raises(Exception, match="stopped on purpose"):
        job.catch_up(deliver(0, 1))

    resumed_job = new_job(name)
    assert_same_rows(
        resumed_job.catch_up(deliver(2)),
        expected(awkward_dir, QUERY_NAMES_BY_JOB[name]),
    )

    if name == "ingest":
        assert resumed_job.items.read().count() == len(
            expected(awkward_dir, "feed_items")
        )
        feed = pq.read_table(f"{awkward_dir}/receipt_feed.parquet").to_pylist()
        delivered = {(message["message_id"], message["doc"]) for message in feed}
        assert (
            set(collect_tuples(resumed_job.rejects.read(), "message_id", "doc"))
            <= delivered
        )
    if name == "daily-scans":
        late_counts = collect_multiset(
            resumed_job.late_messages.read().dropna(subset="doc"), "message_id"
        )
        assert list(late_counts.values()) == [1] * sum(
            n for (n,) in collect_tuples(resumed_job.result(), "late_messages")
        )


@pytest.mark.parametrize(
    "name, table",
    [
        ("status-comparison", "counted_versions"),
        ("top-brands", "top_brands"),
        ("daily-scans", "daily_scans"),
    ],
)
def test_recovers_from_partially_committed_batch(
    awkward_dir, new_job, deliver, name, table
):
    new_job(name).catch_up(deliver(0))
    with stop_before_publishing(table):
        new_job(name).catch_up(deliver(1))
    assert_same_rows(
        new_job(name).catch_up(deliver(2)),
        expected(awkward_dir, QUERY_NAMES_BY_JOB[name]),
    )


def test_ingest_uses_rocksdb_state_store_and_preserves_session_config(
    spark, new_job, deliver
):
    original_conf = spark.conf.getAll
    query = new_job("ingest").start(deliver(0))
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert any(metric.startswith("rocksdb") for metric in state_operator.customMetrics)
    assert spark.conf.getAll == original_conf


def test_upsert_table_compaction_preserves_data(spark, tmp_path):
    sink, expected_state = (
        UpsertTable(VersionedTable(spark, str(tmp_path)), "key", compact_after=2),
        {},
    )
    for batch_id, keys in enumerate(["ab", "bc", "ad", "c"]):
        batch_df = create_literal_df(
            spark, [(key, batch_id) for key in keys], "key string, value int"
        )
        assert dict(collect_tuples(sink.lookup(batch_df))) == {
            key: expected_state[key] for key in keys if key in expected_state
        }
        sink.upsert(batch_df, batch_id)
        expected_state |= dict.fromkeys(keys, batch_id)
        assert sorted(collect_tuples(sink.read())) == sorted(expected_state.items())
        assert len(sink.table.version().parts) <= 2


def test_small_batch_reads_and_rewrites_small_fraction_of_upsert_table(spark, tmp_path):
    def count_rows(files) -> int:
        return sum(
            pq.read_metadata(file.removeprefix("file://")).num_rows for file in files
        )

    def make_batch(ids_df, value: int):
        return ids_df.select(md5(F.hex("id")).alias("key"), lit(value).alias("value"))

    sink = UpsertTable(VersionedTable(spark, str(tmp_path)), "key", compact_after=2)
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": "30",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, many_partitions_conf):
        sink.upsert(make_batch(spark.range(30_000), 0), 0)
    initial_files = set(sink.read().inputFiles())

    for batch_id, ids_df in ((1, spark.range(5, 7)), (2, spark.range(29_999, 30_001))):
        assert (
            0
            < count_rows(sink.lookup(make_batch(ids_df, batch_id)).inputFiles())
            < 4_000
        )
        sink.upsert(make_batch(ids_df, batch_id), batch_id)
    assert not [name for name in sink.table.version().parts if "batch" in name]
    assert 0 < count_rows(set(sink.read().inputFiles()) - initial_files) < 7_000
    all_keys_df = make_batch(spark.range(30_001), 9)
    assert collect_multiset(sink.lookup(all_keys_df), "value") == {
        (0,): 29_997,
        (1,): 2,
        (2,): 2,
    }


def test_running_totals_skip_replayed_batch_and_drop_zero_totals(spark, tmp_path):
    totals = RunningTotals(VersionedTable(spark, str(tmp_path)), ["key"])
    batches = [[("a", 2), (None, 1)], [("a", -2), (None, 1)]]
    for batch_id in (0, 1, 1):
        totals.add(
            create_literal_df(spark, batches[batch_id], "key string, n long"), batch_id
        )
    assert collect_tuples(totals.read()) == [(None, 2)]
