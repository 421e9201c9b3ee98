"""Reshaping and type conversion operators. Only :func:`pivot_periods` shuffles."""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, lit, posexplode, when
from pyspark.sql.types import DataType, StructType

from tillroll.functions import quoted
from tillroll.functions.numbers import digits_to_int, round_to_int
from tillroll.functions.times import round_to_second
from tillroll.schemas import STRING, TIMESTAMP, UNKNOWN, INTEGER


def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Flatten nested structs into columns named by their path. Arrays are left unchanged."""

    def flatten(column: Column, path: str, data_type: DataType) -> Iterator[Column]:
        if isinstance(data_type, StructType):
            for field in data_type:
                yield from flatten(
                    column[field.name], f"{path}{sep}{field.name}", field.dataType
                )
        else:
            yield column.alias(path)

    return df.select(
        [
            leaf
            for root in df.schema
            for leaf in flatten(quoted(root.name), root.name, root.dataType)
        ]
    )


def explode_struct_array(df: DataFrame, keys: Sequence[str], array: str) -> DataFrame:
    """Explode ``array`` to one row per struct, with the parent keys and a 0-based ``position``."""
    exploded_df = df.select(*keys, posexplode(array).alias("position", "_child"))
    return exploded_df.select(*keys, "position", "_child.*")


def fill_unknown(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill null and empty values in ``columns`` (default: all string columns) with ``UNKNOWN``."""
    if columns is None:
        columns = [field.name for field in df.schema if field.dataType == STRING]
    return df.withColumns(
        {name: when(col(name) != "", col(name)).otherwise(UNKNOWN) for name in columns}
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the columns of ``schema``, followed by ``extra_cols`` unchanged.

    Timestamps and numbers are rounded where a plain cast would truncate them. Numbers that
    overflow the target type become null.
    """
    source_schema = df.schema
    cast_cols = [
        _cast_column(
            col(field.name), source_schema[field.name].dataType, field.dataType
        ).alias(field.name)
        for field in schema
    ]
    return df.select(*cast_cols, *extra_cols)


def _cast_column(
    column: Column, source_type: DataType, target_type: DataType
) -> Column:
    if target_type == TIMESTAMP:
        return round_to_second(column)
    if source_type == target_type:
        return column
    if target_type == INTEGER:
        return digits_to_int(column) if source_type == STRING else round_to_int(column)
    return column.try_cast(target_type)


def union_all(dfs: Sequence[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. ``fill_missing`` fills missing columns with nulls."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column that names each row's source."""
    return union_all(
        [df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()]
    )


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the name of each condition that is true for the row."""
    return array_compact(
        F.array(*[when(cond, name) for name, cond in conditions.items()])
    )


def pivot_periods(
    df: DataFrame,
    key: str,
    period_col: str,
    value_col: str,
    periods: Mapping[str, Column],
) -> DataFrame:
    """Pivot to one row per key and one column per named period, with null for missing periods."""
    exprs = {
        name: when(col(period_col) == p, col(value_col)) for name, p in periods.items()
    }
    return (
        df.withColumns(exprs)
        .groupBy(key)
        .agg(*[F.max(name).alias(name) for name in periods])
    )
