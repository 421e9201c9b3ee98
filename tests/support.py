"""Test helpers for building small inputs and comparing results."""

import json
import unicodedata
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.plans.staging import Staging
from tillroll.plans.warehouse import Warehouse
from tillroll.queries import get_equivalent_sql
from tillroll.schemas import INPUT_SCHEMAS
from tillroll.sources.literals import create_literal_df
from tillroll.sources.tables import Draft, TableGroup


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def to_json_date(text: str) -> dict:
    return {"$date": round(parse_utc(text).timestamp() * 1000)}


def document(object_id: str, **fields) -> str:
    return json.dumps({"_id": {"$oid": object_id}, **fields})


def make_arrow_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow input table, coercing timestamps and decimals. Missing columns are null."""
    schema = to_arrow_schema(INPUT_SCHEMAS[name])

    def coerce_value(column: str, value):
        data_type = schema.field(column).type
        if value is not None and pa.types.is_decimal(data_type):
            return Decimal(str(value))
        return (
            parse_utc(value)
            if isinstance(value, str) and pa.types.is_timestamp(data_type)
            else value
        )

    return pa.Table.from_pylist(
        [{k: coerce_value(k, v) for k, v in row.items()} for row in rows], schema
    )


def table(spark: SparkSession, name: str, rows: Sequence[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_SCHEMAS[name])


def lines(spark: SparkSession, *docs: str | None) -> DataFrame:
    return create_literal_df(spark, list(enumerate(docs)), "line_id long, doc string")


def make_staging(spark: SparkSession, **rows: Sequence[Mapping]) -> Staging:
    """Build staging tables from rows passed as ``users``, ``receipts``, ``items`` and ``brands``."""
    return Staging(
        lambda name: table(spark, name, rows.get(name.removeprefix("stg_"), []))
    )


def make_warehouse(spark: SparkSession, **rows: Sequence[Mapping]) -> Warehouse:
    return Warehouse.from_staging(make_staging(spark, **rows))


def write_data_folder(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.create_function("nfkd", _nfkd, ["VARCHAR"], "VARCHAR")
        for name in INPUT_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def _nfkd(text: str) -> str:
    return unicodedata.normalize("NFKD", text)


def expected(data_dir: str, query_name: str) -> pa.Table:
    return run_sql(data_dir, get_equivalent_sql(query_name))


def collect_tuples(df: DataFrame, *columns) -> list[tuple]:
    """Collect rows as tuples, preserving row order, with timestamps in UTC."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def collect_multiset(df: DataFrame, *columns) -> Counter:
    return Counter(collect_tuples(df, *columns))


def assert_same_rows(actual_df: DataFrame, expected_rows: DataFrame | pa.Table) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    left = _normalize_for_comparison(actual_df.toArrow())
    right = _normalize_for_comparison(
        expected_rows
        if isinstance(expected_rows, pa.Table)
        else expected_rows.toArrow()
    )
    assert left[0] == right[0], f"columns {left[0]} differ from {right[0]}"
    extra = list(left[1] - right[1])
    missing = list(right[1] - left[1])
    assert not extra and not missing, f"unexpected {extra[:3]}, missing {missing[:3]}"


def _normalize_for_comparison(
    arrow_table: pa.Table,
) -> tuple[list[tuple[str, str]], Counter]:
    def normalize_column(column: pa.ChunkedArray) -> list:
        if pa.types.is_timestamp(column.type):
            return column.cast(pa.int64()).to_pylist()
        if pa.types.is_floating(column.type):
            return [value and f"{value:.11e}" for value in column.to_pylist()]
        return column.to_pylist()

    columns = [
        (field.name, str(field.type).partition("[")[0]) for field in arrow_table.schema
    ]
    return columns, Counter(zip(*map(normalize_column, arrow_table.columns)))


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stop_before_publishing(table_name: str) -> Iterator[None]:
    """Simulate a job crash just before ``table_name`` is published and assert the block raises."""
    original_draft_publish = Draft.publish
    original_group_publish = TableGroup.publish

    def publish_draft_or_fail(draft: Draft) -> Draft:
        if draft.table.path.endswith(f"/{table_name}"):
            raise RuntimeError("stopped on purpose")
        return original_draft_publish(draft)

    def publish_group_or_fail(group: TableGroup, versions: Mapping) -> None:
        if table_name in versions:
            raise RuntimeError("stopped on purpose")
        original_group_publish(group, versions)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Draft, "publish", publish_draft_or_fail)
        patch.setattr(TableGroup, "publish", publish_group_or_fail)
        yield


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written to files within the block."""
    plans: list[str] = []

    def wrap_write_method(write_method):
        def record_and_write(writer: DataFrameWriter, *args, **options) -> None:
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
            write_method(writer, *args, **options)

        return record_and_write

    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "json", "csv", "text"):
            patch.setattr(
                DataFrameWriter, name, wrap_write_method(getattr(DataFrameWriter, name))
            )
        yield plans
