"""Data profiling and schema drift detection for the raw exports."""

import logging
from collections.abc import Mapping
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_position,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    inline,
    least,
    transform,
)

from tillroll.functions.documents import JsonValue, extract_object_id
from tillroll.functions.numbers import exact_product
from tillroll.functions.times import month_bucket
from tillroll.operators.joins import join_lookup
from tillroll.operators.json_paths import count_paths
from tillroll.operators.reshape import union_with_label
from tillroll.plans.cleaning import parse_documents
from tillroll.sources.scratch import materialize

log = logging.getLogger(__name__)

_SQL_TYPES = {("number",): "double", ("boolean",): "boolean"}


def profile_raw_fields(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Count the values and lines for every path and JSON type in each export.

    Lines that cannot be parsed as a single JSON object are excluded, and their count is logged.
    """
    counts_by_export = {name: count_paths(df) for name, df in exports.items()}
    counts_df = materialize(union_with_label(counts_by_export, "source"))
    for rejected in counts_df.filter(col("path").isNull()).collect():
        log.warning(
            "The parser refused %d line(s) of %s", rejected.line_count, rejected.source
        )
    return counts_df.filter(col("path").isNotNull())


def refused_lines(documents_df: DataFrame) -> DataFrame:
    """Return the ``line_id`` of each line that ``extract_leaves`` failed to parse."""
    return documents_df.filter(col("leaves").isNull()).select("line_id")


def to_long_format(documents_df: DataFrame) -> DataFrame:
    """Explode the output of ``extract_leaves`` to one row per line and leaf."""
    return documents_df.select("line_id", inline("leaves")).drop("json")


def to_wide_format(documents_df: DataFrame) -> DataFrame:
    """Pivot the output of ``extract_leaves`` to one row per line and one column per path.

    Paths containing only numbers or only booleans are cast to that type. All others are strings,
    with arrays serialized as JSON. Spark column names are case-insensitive, so names that would
    collide get a suffix such as ``~2``.
    """
    paths_df = (
        documents_df.select(inline("leaves"))
        .groupBy("path")
        .agg(collect_set("json_type").alias("types"))
    )
    types_by_path = {row.path: set(row.types) - {"null"} for row in paths_df.collect()}

    columns, used_names = [], {"", "line_id"}
    for path in sorted(types_by_path):
        candidate_names = chain([path], (f"{path}~{suffix}" for suffix in count(2)))
        name = next(name for name in candidate_names if name.lower() not in used_names)
        used_names.add(name.lower())
        text = get("_texts", array_position("_paths", path).cast("int") - 1)
        columns.append(
            text.cast(_SQL_TYPES.get(tuple(types_by_path[path]), "string")).alias(name)
        )

    leaf_texts = transform(
        "leaves", lambda leaf: coalesce(leaf["text_value"], leaf["json"])
    )
    valid_df = documents_df.filter(col("leaves").isNotNull())
    path_values_df = valid_df.withColumns(
        {"_paths": col("leaves.path"), "_texts": leaf_texts}
    )
    return path_values_df.select("line_id", *columns)


def schema_drift(raw_receipts_df: DataFrame, min_pct_points: int = 20) -> DataFrame:
    """Find top-level keys and types whose share of receipts changed by at least ``min_pct_points``.

    Each calendar month is compared with the previous one to detect added, removed or retyped keys.
    """
    parsed_df, receipt = parse_documents(raw_receipts_df)
    counts_df = materialize(
        parsed_df.filter(extract_object_id(receipt).isNotNull())
        .withColumn("scan_month", month_bucket(receipt["dateScanned"].timestamp()))
        .filter(col("scan_month").isNotNull())
        .select("scan_month", explode(receipt.members()).alias("field", "value"))
        .groupBy(
            "scan_month", "field", JsonValue("value").json_type().alias("json_type")
        )
        .count()
    )
    lagged_df = counts_df.withColumn("scan_month", add_months("scan_month", 1))
    field_counts_df = (
        counts_df.withColumnRenamed("count", "field_lines")
        .unionByName(
            lagged_df.withColumnRenamed("count", "previous"), allowMissingColumns=True
        )
        .groupBy("scan_month", "field", "json_type")
        .agg(
            F.sum("field_lines").alias("field_lines"),
            F.sum("previous").alias("previous_field_lines"),
        )
        .fillna(0)
    )
    # Every valid line has exactly one _id object, so the _id counts are the monthly totals.
    monthly_totals_df = field_counts_df.filter(
        (col("field") == "_id") & (least("field_lines", "previous_field_lines") > 0)
    ).select(
        "scan_month",
        col("field_lines").alias("month_lines"),
        col("previous_field_lines").alias("previous_month_lines"),
    )
    delta = F.abs(
        exact_product("field_lines", "previous_month_lines")
        - exact_product("previous_field_lines", "month_lines")
    )
    return (
        join_lookup(field_counts_df, monthly_totals_df, "scan_month")
        .filter(
            delta * 100
            >= exact_product("month_lines", "previous_month_lines") * min_pct_points
        )
        .select(
            "scan_month",
            "field",
            "json_type",
            "field_lines",
            "month_lines",
            "previous_field_lines",
            "previous_month_lines",
        )
    )
