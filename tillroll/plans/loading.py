"""Full warehouse loads, from staging or end to end from the raw exports."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    col,
    count,
    count_distinct,
    left,
    length,
    lit,
    substring_index,
)
from pyspark.sql.types import StructType

from tillroll.errors import KeyViolationError, LimitViolationError, PartialFailureError
from tillroll.locations import Locations
from tillroll.operators.reshape import conform_to_schema, union_with_label
from tillroll.plans.exports import clean_exports
from tillroll.plans.model import find_limit_violations
from tillroll.plans.staging import Staging
from tillroll.plans.warehouse import RECEIPT_LAYOUT, SCAN_MONTH, Warehouse
from tillroll.schemas import (
    FCT_ITEMS,
    FCT_RECEIPTS,
    MODEL_TABLES,
    MONEY_TOTAL,
    ModelTable,
)
from tillroll.session import run_and_collect_failures
from tillroll.sources.tables import Draft, VersionedTable, TableGroup
from tillroll.sources.targets import FolderTarget, Target

log = logging.getLogger(__name__)

FACT_TABLES = (FCT_RECEIPTS, FCT_ITEMS)


def refresh_warehouse(
    spark: SparkSession,
    locations: Locations,
    strict: bool = True,
    staging_target: Target | None = None,
) -> Warehouse:
    """Clean the three exports, stage the results and rebuild the model from them.

    Every step fully overwrites its output, so an interrupted run is safe to retry.
    """
    target = staging_target or FolderTarget(spark, locations.staging)
    clean_exports(
        spark, locations, strict=strict, settle_repeats=True, stage_into=target
    )
    return build_model(spark, Staging(target.read), locations.warehouse, strict)


def build_model(
    spark: SparkSession,
    staging: Staging,
    root: str,
    strict: bool = True,
    tables: Sequence[ModelTable] = MODEL_TABLES,
) -> Warehouse:
    """Rebuild model tables from staging and store them under ``root``.

    All tables are written and their keys validated before being published atomically, so a failed
    or interrupted build leaves the existing warehouse unchanged. Strict mode also fails on values
    that violate column limits.

    Both fact tables are partitioned by the receipt's scan month, so they are always rebuilt
    together. Line items are stored unpartitioned only if the warehouse has no receipts table.
    """
    target = TableGroup(spark, root)
    views = Warehouse.from_staging(staging)
    if any(fact in tables for fact in FACT_TABLES):
        tables = [
            t
            for t in MODEL_TABLES
            if t in tables or (t in FACT_TABLES and target.table(t.name).exists())
        ]

    def build_draft(table: ModelTable) -> Draft:
        if strict:
            _validate_column_limits(table.staged_as, staging.table(table.staged_as))
        target_table = target.table(table.name)
        if table == FCT_RECEIPTS:
            receipts_df = RECEIPT_LAYOUT.arrange(views.receipts)
            return write_validated_draft(
                target_table, receipts_df, table.unique_keys, RECEIPT_LAYOUT.folders
            )
        if table != FCT_ITEMS:
            return write_validated_draft(
                target_table, views.table(table), table.unique_keys
            )
        _validate_unique_line_ids(views.items)
        if FCT_RECEIPTS in tables:
            return target_table.draft(by_month(views.dated_items()), [SCAN_MONTH])
        return target_table.draft(views.items)

    try:
        drafts = run_and_collect_failures(
            spark, {table.name: partial(build_draft, table) for table in tables}
        )
    except PartialFailureError as error:
        for draft in error.results.values():
            draft.discard()
        log.error("The model was left unchanged: %s", error)
        raise error.__cause__ from None
    target.publish({name: draft.version for name, draft in drafts.items()})
    log.info("Published %s", ", ".join(drafts))
    return Warehouse(target.read)


def rebuild_table(
    table: VersionedTable,
    df: DataFrame,
    unique_keys: Sequence[str],
    schema: StructType | None = None,
    widths: Mapping[str, int] | None = None,
) -> DataFrame:
    """Overwrite a table with ``df``, conformed to ``schema`` if given, and return the stored rows.

    Raises and leaves the table unchanged if a key is null or duplicated, or if a value exceeds
    its column's character limit in ``widths``.
    """
    conformed_df = df if schema is None else conform_to_schema(df, schema)
    if widths:
        max_lengths = conformed_df.agg(
            *(F.max(length(name)) for name in widths)
        ).first()
        for (name, width), max_length in zip(widths.items(), max_lengths):
            if (max_length or 0) > width:
                raise LimitViolationError(
                    f"{name} takes {width} characters, but got {max_length}"
                )
    return write_validated_draft(table, conformed_df, unique_keys).publish().read()


def write_validated_draft(
    table: VersionedTable,
    df: DataFrame,
    unique_keys: Sequence[str],
    partition_by: Sequence[str] = (),
) -> Draft:
    """Write a draft and validate its keys on the written files to avoid recomputing ``df``."""
    draft = table.draft(df, partition_by)
    try:
        written_df = draft.read()
        for key in unique_keys:
            is_invalid_key = col(key).isNull() | (col("count") > 1)
            if (
                example := written_df.groupBy(key)
                .count()
                .filter(is_invalid_key)
                .first()
            ):
                raise KeyViolationError(
                    f"{table.path} would have {example['count']} row(s) with {key} {example[key]!r}"
                )
    except Exception:
        draft.discard()
        raise
    return draft


def by_month(df: DataFrame) -> DataFrame:
    """Rebalance by scan month before writing. Spark splits skewed months across tasks."""
    return df.hint("rebalance", SCAN_MONTH)


def model_limit_violations(staging: Staging) -> DataFrame:
    """Return every column limit violation in staging that would fail a strict build."""
    violations = {
        name: find_limit_violations(df) for name, df in staging.by_name().items()
    }
    return union_with_label(violations, "table_name")


def summarize_model(warehouse: Warehouse) -> DataFrame:
    """Compute control totals per table: row count, a distinct count and, for facts, an amount."""

    def compute_totals(
        df: DataFrame, distinct_column: str, amount_column: str | None = None
    ) -> DataFrame:
        return df.agg(
            count("*").alias("record_count"),
            count_distinct(distinct_column).alias("distinct_count"),
            (F.sum(amount_column) if amount_column else lit(None))
            .cast(MONEY_TOTAL)
            .alias("amount"),
        )

    summaries = {
        "dim_users": compute_totals(warehouse.users, "state"),
        "fct_receipts": compute_totals(warehouse.receipts, "user_id", "total_spent"),
        "fct_items": compute_totals(warehouse.items, "barcode", "final_price"),
        "dim_brands": compute_totals(warehouse.brands, "name"),
    }
    return union_with_label(summaries, "table_name")


def _validate_unique_line_ids(items: DataFrame) -> None:
    """Raise if any ``item_id`` is duplicated.

    Each id ends in the row's position in its file, so bitmap aggregation avoids a full shuffle.
    """
    suffix = substring_index("item_id", ":", -1)
    prefix = left("item_id", length("item_id") - length(suffix))
    position = suffix.cast("long")
    distinct_count = bitmap_count(bitmap_construct_agg(bitmap_bit_position(position)))
    buckets = items.groupBy(prefix.alias("source"), bitmap_bucket_number(position))
    duplicates = buckets.agg((count("*") - distinct_count).alias("repeats")).filter(
        "repeats > 0"
    )
    if example := duplicates.first():
        raise KeyViolationError(
            f"Line ids that start with {example.source!r} would repeat"
        )


def _validate_column_limits(table_name: str, staging_df: DataFrame) -> None:
    if example := find_limit_violations(staging_df).first():
        raise LimitViolationError(
            f"{table_name}.{example.column_name} is {example.problem} in the row of {example.row_key!r}; "
            "model_limit_violations lists all such values"
        )
