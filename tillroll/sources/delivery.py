"""Input tables (exports, change feed, staging and rules), each stored as ``<name>.parquet``."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import INPUT_SCHEMAS
from tillroll.session import run_concurrently
from tillroll.sources.files import write_lines

# Maps each export to the table that holds its raw lines.
EXPORT_TABLES = {
    "receipts": "receipt_export",
    "brands": "brand_export",
    "users": "user_export",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory using its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_exports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the three exports as ``line_id, doc`` DataFrames, keyed by table name."""
    return {
        table: read_table(spark, data_dir, table) for table in EXPORT_TABLES.values()
    }


def write_exports_as_json_lines(
    spark: SparkSession,
    data_dir: str,
    raw_dir: str,
    exports: Iterable[str] = EXPORT_TABLES,
) -> None:
    """Write the export tables as JSON Lines files for the cleaning job to read."""
    steps = {
        export: partial(
            write_lines,
            read_table(spark, data_dir, EXPORT_TABLES[export]),
            f"{raw_dir}/{export}.json",
        )
        for export in exports
    }
    run_concurrently(spark, steps)
