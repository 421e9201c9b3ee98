"""Validate raw exports before loading and quarantine invalid lines.

Cleaning silently converts unparseable values to null. Validation reports where that happens.
"""

import operator
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, exists, explode, lit, size, when
from pyspark.sql.types import DataType

from tillroll.functions.documents import JsonValue, extract_object_id
from tillroll.operators.joins import join_lookup
from tillroll.operators.reshape import true_condition_names, union_with_label
from tillroll.plans.cleaning import ITEM_LIST_KEY, to_document_key, parse_documents
from tillroll.schemas import CLEANED_SCHEMAS, BOOLEAN, NUMBER, TIMESTAMP
from tillroll.session import run_concurrently
from tillroll.sources.delivery import EXPORT_TABLES
from tillroll.sources.files import write_lines
from tillroll.sources.scratch import temporarily_materialized
from tillroll.sources.tables import VersionedTable


def validate_exports(
    exports: Mapping[str, DataFrame], quarantine: VersionedTable, valid_dir: str
) -> DataFrame:
    """Split the ``line_id, doc`` rows of the three export tables into valid and invalid lines.

    Invalid lines overwrite the ``quarantine`` table, unchanged and with their ``problems``. Valid
    lines are written to ``valid_dir``, which the cleaning job can use as its raw input directory.
    Returns one row per line and problem.
    """
    spark = quarantine.spark
    results_by_table = {
        table: _validate_lines(exports[table], dataset)
        for dataset, table in EXPORT_TABLES.items()
    }
    with (
        temporarily_materialized(
            union_with_label(results_by_table, "source")
        ) as validation_results,
        temporarily_materialized(_find_invalid_lines(validation_results)) as failures,
    ):
        lines = union_with_label(
            {table: exports[table] for table in results_by_table}, "source"
        )
        invalid_lines = lines.join(failures, ["source", "line_id"])
        write_tasks = {"quarantine": partial(quarantine.replace, invalid_lines)}
        for dataset, table in EXPORT_TABLES.items():
            table_failures = failures.filter(col("source") == table)
            valid_lines = exports[table].join(table_failures, "line_id", "left_anti")
            write_tasks[dataset] = partial(
                write_lines, valid_lines, f"{valid_dir}/{dataset}.json"
            )
        quarantined = run_concurrently(spark, write_tasks)["quarantine"]
    return quarantined.select("source", "line_id", explode("problems").alias("problem"))


def _validate_lines(lines: DataFrame, dataset: str) -> DataFrame:
    """Return each line's ``id`` and the ``problems`` found by row-level checks."""
    parsed, document = parse_documents(lines, exact_numbers=dataset == "receipts")
    object_id = extract_object_id(document)
    has_invalid_number = _any_field_invalid(
        document, dataset, NUMBER, _is_invalid_number
    )
    if dataset == "receipts":
        has_invalid_number |= exists(
            document[ITEM_LIST_KEY].elements(),
            lambda item: _any_field_invalid(
                JsonValue(item), "items", NUMBER, _is_invalid_number
            ),
        )
    value_checks = {
        "bad_date": _any_field_invalid(document, dataset, TIMESTAMP, _is_invalid_date),
        "bad_number": has_invalid_number,
        "bad_flag": _any_field_invalid(document, dataset, BOOLEAN, _is_invalid_boolean),
    }
    problems = (
        when(document.is_absent(), lit(["not_an_object"]))
        .when(object_id.isNull(), lit(["missing_id"]))
        .otherwise(true_condition_names(value_checks))
    )
    return parsed.select("line_id", object_id.alias("id"), problems.alias("problems"))


def _find_invalid_lines(validation_results: DataFrame) -> DataFrame:
    duplicate_ids = (
        validation_results.groupBy("source", "id")
        .agg(F.min("line_id").alias("first_line"), count("*").alias("lines"))
        .filter(col("lines") > 1)
    )
    duplicate_problems = true_condition_names(
        {"repeated_id": col("line_id") > col("first_line")}
    )
    return (
        join_lookup(validation_results, duplicate_ids, ["source", "id"], "left")
        .select(
            "source",
            "line_id",
            concat("problems", duplicate_problems).alias("problems"),
        )
        .filter(size("problems") > 0)
    )


def _any_field_invalid(
    document: JsonValue,
    dataset: str,
    data_type: DataType,
    is_invalid: Callable[[JsonValue], Column],
) -> Column:
    keys = [
        to_document_key(field.name)
        for field in CLEANED_SCHEMAS[dataset]
        if field.dataType == data_type
    ]
    return reduce(operator.or_, [is_invalid(document[key]) for key in keys], lit(False))


def _is_invalid_date(value: JsonValue) -> Column:
    return value.timestamp().isNull() & value.has_value() & ~value.is_empty_object()


def _is_invalid_number(value: JsonValue) -> Column:
    return value.number().isNull() & (value.spelling() != "")


def _is_invalid_boolean(value: JsonValue) -> Column:
    return value.flag().isNull() & value.has_value()
