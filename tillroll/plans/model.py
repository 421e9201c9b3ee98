"""Transformations from staging to the warehouse's two dimension tables and two fact tables."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    upper,
    when,
    xxhash64,
)

from tillroll.functions.keys import surrogate_key
from tillroll.functions.numbers import digits_to_int
from tillroll.functions.text import recode_values
from tillroll.operators.joins import join_lookup
from tillroll.operators.matching import generate_candidate_substrings
from tillroll.operators.ranking import deduplicate_by_key
from tillroll.operators.reshape import conform_to_schema
from tillroll.schemas import (
    ACCEPTED,
    BYTE_LIMITS,
    DEFAULT_TEXT_LIMIT,
    DIM_BRANDS,
    DIM_USERS,
    FCT_ITEMS,
    FCT_RECEIPTS,
    FINISHED,
    STRING,
    TEXT_LIMITS,
    ModelTable,
)

# The source system's finished status is what the business calls accepted.
STATUS_RECODING = {FINISHED: ACCEPTED}


def dim_users(users: DataFrame) -> DataFrame:
    """Drop exact duplicate users. Conflicting rows for an id remain for key validation to catch."""
    return conform_to_schema(users.distinct(), DIM_USERS.schema)


def fct_receipts(receipts: DataFrame) -> DataFrame:
    """Cast receipts to the model's types and recode finished to accepted, keeping extra columns."""
    status = recode_values("rewards_receipt_status", STATUS_RECODING)
    recoded_df = receipts.withColumn("rewards_receipt_status", status)
    return conform_to_schema(
        recoded_df, FCT_RECEIPTS.schema, _extra_columns(receipts, FCT_RECEIPTS)
    )


def fct_items(items: DataFrame, item_id: Column | None = None) -> DataFrame:
    """Cast line items to the model's types and add a surrogate key, keeping extra columns.

    Identical line items are separate purchases, so the key cannot be derived from their values.
    By default it is derived from the row's source position, which requires no shuffle.
    """
    if item_id is None:
        item_id = _source_row_position(items)
    items_with_id = items.withColumn("item_id", item_id)
    return conform_to_schema(
        items_with_id, FCT_ITEMS.schema, _extra_columns(items, FCT_ITEMS)
    )


def _source_row_position(df: DataFrame) -> Column:
    """Build a key from the Parquet file and row index, or else a monotonically increasing id."""
    try:
        metadata_fields = (
            df.select(df.metadataColumn("_metadata")).schema[0].dataType.fieldNames()
        )
    except AnalysisException:
        metadata_fields = []
    if "row_index" in metadata_fields:
        return surrogate_key(
            F.hex(xxhash64("_metadata.file_path")), "_metadata.row_index"
        )
    return surrogate_key(monotonically_increasing_id())


def _extra_columns(df: DataFrame, table: ModelTable) -> list[str]:
    return [name for name in df.columns if name not in table.columns]


def dim_brands(brands: DataFrame, items: DataFrame) -> DataFrame:
    """Deduplicate brands by barcode, preferring entries verified by line items, then the lowest id.

    Verification only matters for barcodes with multiple entries, so it is skipped for the rest.
    """
    entries = verify_brands_against_items(brands, items, min_entries=2)
    return deduplicate_by_key(entries, ["barcode"], brand_precedence_order()).select(
        *DIM_BRANDS.columns
    )


def brand_precedence_order() -> list[Column]:
    """Return the sort order for entries that share a barcode: verified first, then by id."""
    return [~col("is_verified"), col("brand_id")]


def verify_brands_against_items(
    brands: DataFrame, items: DataFrame, min_entries: int = 1
) -> DataFrame:
    """Add ``is_verified``: whether the brand code appears in an item description for its barcode.

    Barcodes with fewer than ``min_entries`` entries are skipped and their entries marked false.
    """
    entries = brands.withColumn("needle", upper("brand_code"))
    descriptions = (
        items.select("barcode", "description")
        .distinct()
        .select("barcode", upper("description").alias("text"))
    )
    candidates = (
        generate_candidate_substrings(descriptions, entries, ["barcode"], min_entries)
        .select("barcode", "needle")
        .distinct()
        .withColumn("is_verified", lit(True))
    )
    joined_df = join_lookup(entries, candidates, ["barcode", "needle"], "left")
    return joined_df.select(
        *brands.columns, col("is_verified").isNotNull().alias("is_verified")
    )


def find_limit_violations(staging_df: DataFrame) -> DataFrame:
    """Return one row per staged value that violates its warehouse column's type or length limit."""
    reasons = {
        column.name: _limit_violation_reason(column.name)
        for column in staging_df.schema
        if column.dataType == STRING
    }
    violation_structs = [
        struct(
            lit(name).alias("column_name"),
            reason.alias("problem"),
            length(name).alias("value_length"),
        )
        for name, reason in reasons.items()
    ]
    return (
        staging_df.filter(coalesce(*reasons.values()).isNotNull())
        .select(
            col(staging_df.columns[0]).alias("row_key"),
            inline(array(*violation_structs)),
        )
        .filter(col("problem").isNotNull())
    )


def _limit_violation_reason(name: str) -> Column:
    value = col(name)
    if name == "partner_item_id":
        return when(value.isNotNull() & digits_to_int(value).isNull(), "not_an_integer")
    if name in BYTE_LIMITS:
        return when(octet_length(value) > BYTE_LIMITS[name], "too_long")
    return when(length(value) > TEXT_LIMITS.get(name, DEFAULT_TEXT_LIMIT), "too_long")
