"""Exact column statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    inline,
    length,
    lit,
    posexplode,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import StructField

from tillroll.functions import quoted
from tillroll.functions.numbers import format_percent
from tillroll.operators.joins import add_scalar_columns
from tillroll.operators.reshape import union_all, union_with_label
from tillroll.schemas import STRING, TIMESTAMP
from tillroll.sources.literals import create_literal_df


def value_counts(
    df: DataFrame, column: str, dropna: bool = True, sort: bool = True
) -> DataFrame:
    """Return the row ``count`` for each ``value`` of a column, most frequent first if ``sort``."""
    values = df.select(quoted(column).alias("value"))
    counts = (values.dropna() if dropna else values).groupBy("value").count()
    return counts.orderBy(desc("count"), "value") if sort else counts


def share_of_total(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's row ``count`` and its ``percentage`` of all rows."""
    groups = df.groupBy(*keys).count()
    counts = add_scalar_columns(groups, groups.agg(F.sum("count").alias("_total")))
    return counts.select(
        *keys, "count", format_percent("count", "_total").alias("percentage")
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's data type, null count and non-null count, scanning each table once."""
    return union_with_label(
        {name: _profile_table(df) for name, df in tables.items()}, "table_name"
    )


def _profile_table(df: DataFrame) -> DataFrame:
    columns = [
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            (F.count("*") - F.count(quoted(name))).alias("null_count"),
            F.count(quoted(name)).alias("non_null_count"),
        )
        for name, data_type in df.dtypes
    ]
    return df.agg(array(*columns).alias("columns")).select(inline("columns"))


def compute_column_stats(
    tables: Mapping[tuple[str, ...], DataFrame], labels: Sequence[str]
) -> DataFrame:
    """Compute row, null and exact distinct counts per column, plus character counts for strings.

    ``tables`` is keyed by the values of the ``labels`` columns. All columns of all tables are
    unpivoted into a single aggregation, so each table is scanned once.
    """
    columns, unpivoted_dfs = [], []
    for label, df in tables.items():
        string_values = array(*[_to_lossless_string(column) for column in df.schema])
        unpivoted = df.select(posexplode(string_values).alias("_column", "value"))
        unpivoted_dfs.append(
            unpivoted.withColumn("_column", col("_column") + len(columns))
        )
        columns += [
            (*label, column.name, column.dataType == STRING) for column in df.schema
        ]

    count, value = col("count"), col("value")
    metrics = {
        "row_count": F.sum(count),
        "null_count": F.sum(when(value.isNull(), count)),
        "distinct_count": F.count(value),
        "char_count": F.sum(length(value) * count),
    }
    frequencies = union_all(unpivoted_dfs).groupBy("_column", "value").count()
    stats = frequencies.groupBy("_column").agg(
        *[c.alias(name) for name, c in metrics.items()]
    )
    label_ddl = "".join(f"{label} string, " for label in labels)
    column_metadata = create_literal_df(
        stats.sparkSession,
        [(index, *column) for index, column in enumerate(columns)],
        f"_column int, {label_ddl}column_name string, _is_text boolean",
    )
    return (
        column_metadata.join(stats, "_column", "left")
        .fillna(0, list(metrics))
        .withColumn("char_count", when(col("_is_text"), col("char_count")))
        .drop("_column", "_is_text")
    )


def _to_lossless_string(column: StructField) -> Column:
    """Cast to string, preserving equality. Timestamps use epoch micros to avoid DST ambiguity."""
    value = quoted(column.name)
    return (unix_micros(value) if column.dataType == TIMESTAMP else value).cast(
        "string"
    )
