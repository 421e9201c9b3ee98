"""Incremental loads that merge changes into a stored warehouse without rebuilding it.

Every merge is idempotent and safe to retry after an interruption. Merged tables gain an
``outcome`` column that records what happened to each row since the last full build.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    struct,
    when,
)

from tillroll.functions.keys import surrogate_key
from tillroll.operators.joins import fits_broadcast, join_lookup, semi_join
from tillroll.operators.ranking import deduplicate_by_key
from tillroll.operators.reshape import conform_to_schema, explode_struct_array
from tillroll.plans import model
from tillroll.plans.cleaning import parse_brands, parse_users
from tillroll.plans.loading import by_month, rebuild_table
from tillroll.plans.messages import (
    VERSION_ORDER,
    is_valid_message,
    filter_newer_versions,
    get_latest_versions,
    parse_messages,
)
from tillroll.plans.warehouse import RECEIPT_LAYOUT, SCAN_MONTH, with_scan_month
from tillroll.schemas import (
    CLEANED_SCHEMAS,
    DIM_BRANDS,
    DIM_USERS,
    FCT_ITEMS,
    FCT_RECEIPTS,
    FEED_SCHEMA,
)
from tillroll.session import run_concurrently
from tillroll.sources.scratch import temporarily_materialized
from tillroll.sources.tables import VersionedTable, TableGroup, get_partition_names
from tillroll.sources.targets import FolderTarget

log = logging.getLogger(__name__)

FEED_REJECTS = "feed_rejects"
BRAND_MONTH_SUMMARY = "brand_month_summary"


def merge_feed(spark: SparkSession, root: str, feed: DataFrame) -> None:
    """Upsert the change feed into the receipts table and, if it exists, the items table.

    A message replaces a receipt and all its line items if it is the newer version. Changed rows
    store their ``message_id``, so the feed can be merged in any batches and in any order. Only the
    old and new month partitions of changed receipts are rewritten, and both fact tables are
    published atomically. Invalid messages are appended to the ``feed_rejects`` table.
    """
    messages = parse_messages(feed)
    tasks = {
        "facts": partial(_merge_facts, TableGroup(spark, root), messages),
        "rejects": partial(
            _append_rejects, FolderTarget(spark, root).table(FEED_REJECTS), messages
        ),
    }
    run_concurrently(spark, tasks)


def read_merged_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Read the stored receipts with their ``outcome``: inserted, updated or kept."""
    return _with_outcome(
        TableGroup(spark, root).read(FCT_RECEIPTS.name), FCT_RECEIPTS.columns
    )


def read_merged_items(spark: SparkSession, root: str) -> DataFrame:
    """Read the stored line items with their ``origin``: staged or feed."""
    items_df = _add_missing_columns(
        TableGroup(spark, root).read(FCT_ITEMS.name), message_id="long"
    )
    origin = when(col("message_id").isNull(), "staged").otherwise("feed")
    return items_df.select(*FCT_ITEMS.columns, origin.alias("origin"))


def merge_users(spark: SparkSession, root: str, export: DataFrame) -> DataFrame:
    """Upsert a user export into the user dimension and return the merged table.

    Keeps the record with the latest ``last_login`` for each user. On a tie, later export records
    take precedence over earlier ones, and export records over the stored row.
    """
    table = TableGroup(spark, root).table(DIM_USERS.name)
    stored_df = _with_outcome(table.read(), DIM_USERS.columns)
    parsed_df = conform_to_schema(parse_users(export), DIM_USERS.schema, ["line_id"])
    valid_df = parsed_df.dropna(subset="user_id")
    latest_df = deduplicate_by_key(
        valid_df, ["user_id"], ["last_login", "line_id"], last=True
    )

    new, old = col("new"), col("old")
    should_upsert = new.isNotNull() & (
        struct(new["last_login"]) >= struct(old["last_login"])
    )
    merged_row = when(
        should_upsert, new.withField("outcome", _upsert_outcome(old))
    ).otherwise(old)
    joined_df = _pack_as_struct(latest_df.drop("line_id"), "user_id", "new").join(
        _pack_as_struct(stored_df, "user_id", "old"), "user_id", "full"
    )
    return table.replace(joined_df.select(merged_row.alias("user")).select("user.*"))


def merge_brands(
    spark: SparkSession,
    root: str,
    export: DataFrame,
    catalogue: VersionedTable,
    items: DataFrame,
) -> DataFrame:
    """Upsert a brand export into the staged ``catalogue`` and the brand dimension.

    Only the old and new barcodes of changed entries are recomputed, using ``items`` to verify
    entries. A previously outranked entry may then be selected, and a barcode with no remaining
    entries is deleted. Returns the merged dimension.
    """
    table = TableGroup(spark, root).table(DIM_BRANDS.name)
    stored_df = _with_outcome(table.read(), DIM_BRANDS.columns)
    catalogue_df = catalogue.read()
    parsed_df = parse_brands(export).select(
        "line_id", *CLEANED_SCHEMAS["brands"].fieldNames()
    )
    latest_df = deduplicate_by_key(
        parsed_df.dropna(subset="brand_id"), ["brand_id"], ["line_id"], last=True
    )

    with temporarily_materialized(latest_df.drop("line_id")) as changes:
        unchanged_df = catalogue_df.join(changes, "brand_id", "left_anti")
        replaced_df = catalogue_df.join(changes, "brand_id", "left_semi")
        catalogue_draft = catalogue.draft(unchanged_df.unionByName(changes))
        affected_barcodes = (
            replaced_df.unionByName(changes).select("barcode").distinct()
        )
        recomputed_df = model.dim_brands(
            semi_join(catalogue_draft.read(), affected_barcodes, "barcode"), items
        )

        old = col("old")
        is_unchanged = old.dropFields("outcome") == struct(*DIM_BRANDS.columns)
        outcome = when(is_unchanged, old["outcome"]).otherwise(_upsert_outcome(old))
        joined_df = recomputed_df.join(
            _pack_as_struct(stored_df, "barcode", "old"), "barcode", "left"
        )
        merged_df = stored_df.join(
            affected_barcodes, "barcode", "left_anti"
        ).unionByName(joined_df.select(*DIM_BRANDS.columns, outcome.alias("outcome")))
        # Publish the catalogue last so a retry can still find the changed entries' old barcodes.
        dimension = rebuild_table(table, merged_df, DIM_BRANDS.unique_keys)
        catalogue_draft.publish()
    return dimension


def refresh_brand_month_summary(spark: SparkSession, root: str) -> DataFrame:
    """Incrementally refresh the stored month-by-brand summary and return it.

    The summary tracks each month's source files. Only months whose line items were rewritten since
    the last refresh are recomputed, or all months if the brand dimension changed.
    """
    target = TableGroup(spark, root)
    summary = FolderTarget(spark, root).table(BRAND_MONTH_SUMMARY)
    items = target.table(FCT_ITEMS.name)
    brands = target.table(DIM_BRANDS.name)
    base_version = summary.version()
    items_version = items.version()
    brands_version = brands.version()
    sources = {"items": items_version.parts, "brands": brands_version.parts}

    processed_partitions = base_version.notes.get("items", {})
    stale_partitions = items_version.changed_since(processed_partitions)
    if base_version.notes.get("brands") != brands_version.parts:
        stale_partitions |= processed_partitions.keys()
    if base_version.number and not stale_partitions:
        return summary.read(version=base_version)

    items_df = _add_missing_columns(
        items.read(stale_partitions, items_version), **{SCAN_MONTH: "date"}
    )
    summary_df = (
        join_lookup(
            items_df.dropna(subset=SCAN_MONTH),
            brands.read(version=brands_version),
            "barcode",
        )
        .groupBy(SCAN_MONTH, col("name").alias("brand_name"))
        .agg(
            count_distinct("receipt_id").alias("receipt_count"),
            count("*").alias("line_count"),
            F.sum("final_price").alias("spend"),
        )
    )
    log.info("Summarising %d month(s)", len(stale_partitions))
    draft = summary.draft_partitions(
        by_month(summary_df), SCAN_MONTH, stale_partitions, sources, base_version
    )
    return draft.publish().read()


def _merge_facts(target: TableGroup, messages: DataFrame) -> None:
    receipts = target.table(FCT_RECEIPTS.name)
    items = target.table(FCT_ITEMS.name)
    stored_df = _add_missing_columns(
        receipts.read(), message_id="long", outcome="string"
    )
    extra_columns = ["message_id", "items"] if items.exists() else ["message_id"]
    latest_df = with_scan_month(
        get_latest_versions(messages.select(*FCT_RECEIPTS.columns, *extra_columns))
    )

    old = col("old")
    upserts_df = (
        filter_newer_versions(
            latest_df,
            stored_df.select("receipt_id", *VERSION_ORDER, "outcome", SCAN_MONTH),
        )
        .withColumns({"outcome": _upsert_outcome(old), "month_left": old[SCAN_MONTH]})
        .drop("old")
    )
    with temporarily_materialized(upserts_df) as changes:
        # A new receipt's old month is null, the partition holding any of its orphaned line items.
        affected_month = explode(array(SCAN_MONTH, "month_left")).alias(SCAN_MONTH)
        months = get_partition_names(changes.select(affected_month), SCAN_MONTH)
        if not months:
            return
        _rewrite_months(target, changes, months)
    log.info("Merged the feed into %d month(s)", len(months))


def _rewrite_months(target: TableGroup, changes: DataFrame, months: set[str]) -> None:
    """Rewrite the ``months`` partitions, replacing changed receipts and all their line items."""
    receipts = target.table(FCT_RECEIPTS.name)
    items = target.table(FCT_ITEMS.name)
    changed_ids = changes.select("receipt_id")
    can_broadcast = fits_broadcast(changed_ids)

    def union_with_unchanged(new_df: DataFrame, table: VersionedTable) -> DataFrame:
        if can_broadcast:
            unchanged_df = table.read(months).join(
                broadcast(changed_ids), "receipt_id", "left_anti"
            )
        else:
            unchanged_df = join_lookup(
                table.read(months), changed_ids, "receipt_id", "left_anti"
            )
        return new_df.unionByName(unchanged_df, allowMissingColumns=True)

    receipts_df = RECEIPT_LAYOUT.arrange(
        union_with_unchanged(changes.drop("items", "month_left"), receipts)
    )
    write_tasks = {
        FCT_RECEIPTS.name: partial(
            receipts.draft_partitions, receipts_df, RECEIPT_LAYOUT.folders, months
        )
    }
    if items.exists():
        items_df = explode_struct_array(
            changes, ["receipt_id", SCAN_MONTH, "message_id"], "items"
        )
        item_id = surrogate_key(lit("message"), "message_id", "position")
        items_df = model.fct_items(items_df, item_id).drop("position")
        if can_broadcast:
            # Unchanged items are already partitioned by month, so rewrite them without a shuffle.
            items_df = union_with_unchanged(by_month(items_df), items)
        else:
            items_df = by_month(union_with_unchanged(items_df, items))
        write_tasks[FCT_ITEMS.name] = partial(
            items.draft_partitions, items_df, SCAN_MONTH, months
        )
    drafts = run_concurrently(target.spark, write_tasks)
    target.publish({name: draft.version for name, draft in drafts.items()})


def _append_rejects(table: VersionedTable, messages: DataFrame) -> None:
    rejects = (
        messages.filter(~is_valid_message())
        .select(*FEED_SCHEMA.fieldNames())
        .distinct()
    )
    version = table.version()
    if version.number:
        rejects = rejects.join(table.read(version=version), "message_id", "left_anti")
    table.append(rejects, f"merge {version.number + 1}")


def _upsert_outcome(old: Column) -> Column:
    is_new = old.isNull() | (old["outcome"] == "inserted")
    return when(is_new, "inserted").otherwise("updated")


def _with_outcome(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    outcome = coalesce("outcome", lit("kept")).alias("outcome")
    return _add_missing_columns(df, outcome="string").select(*columns, outcome)


def _add_missing_columns(df: DataFrame, **column_types: str) -> DataFrame:
    """Add missing columns as nulls of the given SQL types. Tables lack them until first merged."""
    missing = {
        name: sql_type
        for name, sql_type in column_types.items()
        if name not in df.columns
    }
    return df.withColumns(
        {name: lit(None).cast(sql_type) for name, sql_type in missing.items()}
    )


def _pack_as_struct(df: DataFrame, key: str, name: str) -> DataFrame:
    """Select the key and the full row as a struct, which is null if unmatched in an outer join."""
    return df.select(key, struct(*df.columns).alias(name))
