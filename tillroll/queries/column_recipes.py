"""Usage examples for the column functions, each applied to a full table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, from_json

from tillroll.functions import numbers, text, times
from tillroll.functions.documents import JsonValue, default_if_absent, extract_object_id
from tillroll.functions.keys import surrogate_key
from tillroll.operators import reshape
from tillroll.operators.joins import join_lookup
from tillroll.plans.cleaning import parse_documents, parse_receipts, unpack_cpg
from tillroll.plans.model import STATUS_RECODING
from tillroll.schemas import FCT_RECEIPTS, UNKNOWN
from tillroll.sources.delivery import read_exports, read_table

# Keyword rules, in order of precedence, for roughly classifying line items by aisle.
AISLE_RULES = (
    ("milk", "Dairy"),
    ("yogurt", "Dairy"),
    ("juice", "Drinks"),
    ("cola", "Drinks"),
)


def export_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the object ID from every line of the three exports, or null if missing."""

    def extract_ids(export_df: DataFrame) -> DataFrame:
        parsed_df, document = parse_documents(export_df)
        return parsed_df.select(
            "line_id", extract_object_id(document).alias("object_id")
        )

    exports = read_exports(spark, data_dir)
    return reshape.union_with_label(
        {name: extract_ids(df) for name, df in exports.items()}, "source"
    )


def raw_bonus_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each raw receipt's bonus reason, defaulting absent keys but keeping explicit nulls."""
    return _extract_per_document(
        read_table(spark, data_dir, "receipt_export"),
        lambda receipt: {
            "reason": default_if_absent(receipt, "bonusPointsEarnedReason", UNKNOWN)
        },
    )


def raw_scan_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw receipt's scan timestamp from epoch milliseconds."""
    return _extract_per_document(
        read_table(spark, data_dir, "receipt_export"),
        lambda receipt: {"date_scanned": receipt["dateScanned"].timestamp()},
    )


def raw_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw receipt's numeric total, plus the original value if it was a string."""

    def extract_total(receipt: JsonValue) -> dict[str, Column]:
        total_spent = receipt["totalSpent"]
        return {"as_text": total_spent.text(), "total_spent": total_spent.number()}

    return _extract_per_document(
        read_table(spark, data_dir, "receipt_export"), extract_total
    )


def raw_brand_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each raw brand's code, without filling missing values."""

    def extract_brand_code(brand: JsonValue) -> dict[str, Column]:
        raw_code = brand["brandCode"].text()
        name = brand["name"].text()
        return {"brand_code": text.derive_brand_code(raw_code, name)}

    return _extract_per_document(
        read_table(spark, data_dir, "brand_export"), extract_brand_code
    )


def raw_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each raw brand's category code, without filling missing values."""

    def extract_category_code(brand: JsonValue) -> dict[str, Column]:
        raw_code = brand["categoryCode"].text()
        category = brand["category"].text()
        return {"category_code": text.derive_category_code(raw_code, category)}

    return _extract_per_document(
        read_table(spark, data_dir, "brand_export"), extract_category_code
    )


def raw_brand_cpgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each raw brand's manufacturer from its nested CPG reference."""
    brands_df = read_table(spark, data_dir, "brand_export")
    return _extract_per_document(brands_df, lambda brand: unpack_cpg(brand["cpg"]))


def raw_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw user's exported role and the normalized role used in the model."""
    return _extract_per_document(
        read_table(spark, data_dir, "user_export"),
        lambda user: {
            "exported_role": user["role"].text(),
            "role": text.normalize_role(),
        },
    )


def flattened_brand_cpgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each raw brand's nested CPG reference into one column per leaf field."""
    cpg_schema = "cpg struct<`$id`: struct<`$oid`: string>, `$ref`: string>"
    cpg_refs_df = _extract_per_document(
        read_table(spark, data_dir, "brand_export"),
        lambda _: {"cpg": from_json("doc", cpg_schema)["cpg"]},
    )
    return reshape.flatten_structs(cpg_refs_df, sep="_")


def raw_line_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode raw receipts into one row per line item, with its position and barcode."""
    receipts_df = parse_receipts(
        read_table(spark, data_dir, "receipt_export"), ["barcode"]
    )
    valid_df = receipts_df.dropna(subset="receipt_id")
    return reshape.explode_struct_array(valid_df, ["line_id", "receipt_id"], "items")


def raw_line_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a deterministic surrogate key to each raw line item."""
    item_id = surrogate_key("receipt_id", "line_id", "position")
    return raw_line_positions(spark, data_dir).withColumn("item_id", item_id)


def items_with_filled_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null and empty strings in the staged line items with the placeholder."""
    return reshape.fill_unknown(read_table(spark, data_dir, "stg_items"))


def receipts_in_model_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast staged receipts to whole seconds, integer counts and cents, with no other changes."""
    return reshape.conform_to_schema(
        read_table(spark, data_dir, "stg_receipts"), FCT_RECEIPTS.schema
    )


def recoded_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each staged receipt's status to its business label."""
    status = text.recode_values("rewards_receipt_status", STATUS_RECODING)
    return read_table(spark, data_dir, "stg_receipts").select(
        "receipt_id", status.alias("status")
    )


def scan_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged receipt's scan month."""
    month = times.month_bucket("date_scanned").alias("scan_month")
    return read_table(spark, data_dir, "stg_receipts").select("receipt_id", month)


def lookback_start_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp six calendar months before each staged receipt's scan."""
    start = times.subtract_months("date_scanned", 6).alias("look_back_start")
    return read_table(spark, data_dir, "stg_receipts").select("receipt_id", start)


def totals_in_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each staged receipt's total as currency for reporting."""
    total = numbers.format_currency("total_spent").alias("total")
    return read_table(spark, data_dir, "stg_receipts").select("receipt_id", total)


def barcode_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of each receipt's line items that have a barcode."""
    rate = numbers.format_percent(count("barcode"), count("*")).alias("with_barcode")
    return read_table(spark, data_dir, "stg_items").groupBy("receipt_id").agg(rate)


def normalized_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each staged line item's description."""
    normalized = text.normalize_text("description").alias("normalized")
    return read_table(spark, data_dir, "stg_items").select(
        "receipt_id", "description", normalized
    )


def lines_by_aisle(
    spark: SparkSession, data_dir: str, rules: Sequence[tuple[str, str]] = AISLE_RULES
) -> DataFrame:
    """Label each staged line item using keyword rules defined in code."""
    label = text.label_by_keywords("description", rules).alias("label")
    return read_table(spark, data_dir, "stg_items").select(
        "receipt_id", "description", label
    )


def brand_name_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count descriptions containing the brand name, per barcode with a single brand name."""
    brand_names_df = (
        read_table(spark, data_dir, "stg_brands")
        .groupBy("barcode")
        .agg(F.min("name").alias("name"), F.max("name").alias("last_name"))
        .filter(col("name") == col("last_name"))
    )
    mentions_brand = text.contains_ignore_case("description", col("name"))
    return (
        join_lookup(read_table(spark, data_dir, "stg_items"), brand_names_df, "barcode")
        .groupBy("barcode", "name")
        .agg(count("*").alias("line_count"), count_if(mentions_brand).alias("mentions"))
    )


def _extract_per_document(
    export_df: DataFrame, extractor: Callable[[JsonValue], dict[str, Column]]
) -> DataFrame:
    """Select ``line_id`` and the columns from ``extractor`` for documents with an object ID."""
    parsed_df, document = parse_documents(export_df, exact_numbers=True)
    columns = [column.alias(name) for name, column in extractor(document).items()]
    return parsed_df.filter(extract_object_id(document).isNotNull()).select(
        "line_id", *columns
    )
