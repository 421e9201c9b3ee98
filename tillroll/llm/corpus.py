"""Shared Spark helpers for corpus operators: row keys, result columns, holdouts and sampling."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, coalesce, col, crc32, lit, struct, xxhash64

from tillroll.functions import named_struct
from tillroll.operators.joins import join_lookup, unique_column_name

WHITESPACE = " \t\n\v\f\r"
ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def row_key() -> Column:
    """Build a composite key that distinguishes rows with null or duplicate ids.

    Rows with the same id and text share a key.
    """
    return named_struct(
        doc_id=col("doc_id").cast("long"), text_hash=xxhash64(text_or_empty())
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``row`` key and ``text``, replacing null text with an empty string."""
    return docs.select(row_key().alias("row"), text_or_empty().alias("text"))


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join ``results`` to ``docs`` and add the columns returned by ``build_columns``.

    ``results`` must have at most one row per ``row`` key. Its other columns are passed to
    ``build_columns`` as a single struct, which is null for unmatched documents.
    """
    key_col = unique_column_name("_row", docs)
    result_col = unique_column_name("_found", docs)
    lookup = results.select(
        col("row").alias(key_col),
        struct(*results.drop("row").columns).alias(result_col),
    )
    joined = join_lookup(docs.withColumn(key_col, row_key()), lookup, key_col, "left")
    return joined.withColumns(dict(build_columns(col(result_col)))).drop(
        key_col, result_col
    )


def with_struct_fields(docs: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct expression once per row and add its fields as top-level columns."""
    temp_col = unique_column_name("_fields", docs)
    df = docs.withColumn(temp_col, struct_expr)
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )


def array_sum(values: Column, data_type: str = "long") -> Column:
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def held_out(num_folds: int = 5) -> Column:
    """Return whether a document is in the evaluation holdout set, or null if its id is null."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == 0


def sample_by_hash(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct rows by hash, independently of partitioning."""
    normalized_hash = xxhash64(*df.columns) / 2.0**64 + 0.5
    # Pre-filter to keep the final sort small regardless of the number of upstream tasks.
    candidates = df.filter(normalized_hash <= 2 * sample_size / max(df.count(), 1))
    return candidates.distinct().orderBy(normalized_hash).limit(sample_size)
