"""Cleaning rules that convert raw documents into flat, typed rows.

The input, ``lines``, is a DataFrame with one document per row in column ``doc``. A line is valid
if it is a JSON object with a string ``_id.$oid``. The ``parse_*`` functions add the cleaned
columns to every line, with a null ID for invalid lines; the ``cleaned_*`` functions return only
the cleaned columns of the valid lines. None of these functions shuffles.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, struct, transform, when
from pyspark.sql.types import StructField, StructType

from tillroll.functions.documents import (
    JsonValue,
    default_if_absent,
    extract_object_id,
    parse_document,
)
from tillroll.functions.text import (
    derive_brand_code,
    derive_category_code,
    normalize_role,
    normalize_text,
)
from tillroll.operators.reshape import explode_struct_array, fill_unknown
from tillroll.schemas import (
    CLEANED_SCHEMAS,
    BOOLEAN,
    ITEM_NOT_FOUND,
    CPG_COLLECTION,
    NUMBER,
    STRING,
    TIMESTAMP,
    UNKNOWN,
)

ITEM_LIST_KEY = "rewardsReceiptItemList"
ITEM_FIELDS = tuple(CLEANED_SCHEMAS["items"].fieldNames()[1:])

# Default column values, used when the key is absent from the document.
DEFAULTS = {
    "bonus_points_earned_reason": UNKNOWN,
    "description": ITEM_NOT_FOUND,
    "state": UNKNOWN,
    "top_brand": False,
}

_READERS = {
    STRING: JsonValue.text,
    NUMBER: JsonValue.number,
    TIMESTAMP: JsonValue.timestamp,
    BOOLEAN: JsonValue.flag,
}


def to_document_key(column: str) -> str:
    """Convert a snake_case column name to its camelCase JSON key."""
    first, *rest = column.split("_")
    return first + "".join(word.capitalize() for word in rest)


def parse_documents(
    lines: DataFrame, exact_numbers: bool = False
) -> tuple[DataFrame, JsonValue]:
    """Parse each line once and return the parsed DataFrame with an accessor for its documents."""
    parsed_df = lines.withColumn("_document", parse_document("doc", exact_numbers))
    return parsed_df, JsonValue.of_document("_document")


def parse_receipts(
    lines: DataFrame, item_fields: Sequence[str] = ITEM_FIELDS
) -> DataFrame:
    """Add the receipt columns and an ``items`` array of line items with ``item_fields``."""
    parsed_df, receipt = parse_documents(lines, exact_numbers=True)

    def parse_item(element: Column) -> Column:
        fields = [CLEANED_SCHEMAS["items"][name] for name in item_fields]
        return struct(
            *[_read(JsonValue(element), field).alias(field.name) for field in fields]
        )

    items = coalesce(receipt[ITEM_LIST_KEY].elements(), array())
    columns = _extract_columns(receipt, CLEANED_SCHEMAS["receipts"])
    return parsed_df.withColumns(
        {**columns, "items": transform(items, parse_item)}
    ).drop("_document")


def parse_brands(lines: DataFrame) -> DataFrame:
    """Add the brand columns, normalizing names, deriving codes and filling missing strings."""
    parsed_df, brand = parse_documents(lines)
    schema = CLEANED_SCHEMAS["brands"]
    raw_df = parsed_df.withColumns(
        _extract_columns(brand, schema, **unpack_cpg(brand["cpg"]))
    )
    derived_df = raw_df.withColumns(
        {
            "brand_code": derive_brand_code("brand_code", "name"),
            "category": normalize_text("category"),
            "category_code": derive_category_code("category_code", "category"),
            "name": normalize_text("name"),
        }
    )
    string_cols = [field.name for field in schema[1:] if field.dataType == STRING]
    brand_id = when(col("brand_id") == "", UNKNOWN).otherwise(col("brand_id"))
    return (
        fill_unknown(derived_df, string_cols)
        .withColumn("brand_id", brand_id)
        .drop("_document")
    )


def parse_users(lines: DataFrame) -> DataFrame:
    """Add the user columns."""
    parsed_df, user = parse_documents(lines)
    columns = _extract_columns(user, CLEANED_SCHEMAS["users"], role=normalize_role())
    return parsed_df.withColumns(columns).drop("_document")


def unpack_cpg(cpg: JsonValue) -> dict[str, Column]:
    """Extract the manufacturer (CPG) ID and normalize the collection name, which exports vary."""
    return {
        "cpg_id": extract_object_id(cpg, "$id"),
        "cpg_ref": when(cpg["$ref"].text() != "", CPG_COLLECTION),
    }


def extract_dataset(parsed_df: DataFrame, dataset: str) -> DataFrame:
    """Extract one of the four cleaned datasets from the valid parsed lines."""
    columns = CLEANED_SCHEMAS[dataset].fieldNames()
    valid_df = parsed_df.filter(col(columns[0]).isNotNull())
    if dataset == "items":
        valid_df = explode_struct_array(valid_df, ["receipt_id"], "items")
    return valid_df.select(*columns)


def cleaned_receipts(lines: DataFrame) -> DataFrame:
    """Return one row per valid receipt document, keeping duplicates."""
    return extract_dataset(parse_receipts(lines), "receipts")


def cleaned_items(lines: DataFrame) -> DataFrame:
    """Return one row per item of each valid receipt. Descriptions stay raw to keep pack sizes."""
    return extract_dataset(parse_receipts(lines), "items")


def cleaned_brands(lines: DataFrame) -> DataFrame:
    """Return one row per valid brand document, keeping duplicates."""
    return extract_dataset(parse_brands(lines), "brands")


def cleaned_users(lines: DataFrame) -> DataFrame:
    """Return one row per valid user document, keeping duplicates."""
    return extract_dataset(parse_users(lines), "users")


def _extract_columns(
    document: JsonValue, schema: StructType, **overrides: Column
) -> dict[str, Column]:
    """Map the first schema field to the object ID and the rest to an override or their JSON key."""
    overrides[schema[0].name] = extract_object_id(document)
    return {
        field.name: (
            overrides[field.name] if field.name in overrides else _read(document, field)
        )
        for field in schema
    }


def _read(document: JsonValue, field: StructField) -> Column:
    key = to_document_key(field.name)
    if field.name in DEFAULTS:
        return default_if_absent(document, key, DEFAULTS[field.name])
    return _READERS[field.dataType](document[key])
