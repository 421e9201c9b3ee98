"""Schemas for each layer: raw inputs, cleaned datasets, staging and the warehouse model."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()
INTEGER = IntegerType()
LONG = LongType()
NUMBER = DecimalType(38, 10)
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _receipts_schema(count_type: DataType, amount_type: DataType) -> StructType:
    return make_schema(
        receipt_id=STRING,
        create_date=TIMESTAMP,
        date_scanned=TIMESTAMP,
        finished_date=TIMESTAMP,
        modify_date=TIMESTAMP,
        points_awarded_date=TIMESTAMP,
        purchase_date=TIMESTAMP,
        bonus_points_earned=count_type,
        points_earned=count_type,
        purchased_item_count=count_type,
        total_spent=amount_type,
        rewards_receipt_status=STRING,
        user_id=STRING,
        bonus_points_earned_reason=STRING,
    )


def _items_schema(
    count_type: DataType, amount_type: DataType, line_number_type: DataType = STRING
) -> StructType:
    return make_schema(
        receipt_id=STRING,
        barcode=STRING,
        description=STRING,
        final_price=amount_type,
        item_price=amount_type,
        quantity_purchased=count_type,
        partner_item_id=line_number_type,
    )


_BRAND_DETAIL_FIELDS = {
    "brand_code": STRING,
    "category": STRING,
    "category_code": STRING,
    "cpg_id": STRING,
    "cpg_ref": STRING,
    "top_brand": BOOLEAN,
    "name": STRING,
}
_BRANDS_SCHEMA = make_schema(brand_id=STRING, barcode=STRING, **_BRAND_DETAIL_FIELDS)
_USERS_SCHEMA = make_schema(
    user_id=STRING,
    created_date=TIMESTAMP,
    last_login=TIMESTAMP,
    state=STRING,
    role=STRING,
    active=BOOLEAN,
)

EXPORT_SCHEMA = make_schema(line_id=LONG, doc=STRING)
FEED_SCHEMA = make_schema(message_id=LONG, published_at=TIMESTAMP, doc=STRING)

# Schemas of the input tables in a data directory, keyed by table name.
INPUT_SCHEMAS = {
    "receipt_export": EXPORT_SCHEMA,
    "brand_export": EXPORT_SCHEMA,
    "user_export": EXPORT_SCHEMA,
    "receipt_feed": FEED_SCHEMA,
    "stg_users": _USERS_SCHEMA,
    "stg_receipts": _receipts_schema(MONEY, MONEY),
    "stg_items": _items_schema(MONEY, MONEY),
    "stg_brands": _BRANDS_SCHEMA,
    "keyword_rules": make_schema(rule_id=LONG, keyword=STRING, label=STRING),
}

# Output schemas of the cleaning job, keyed by dataset. Dataset ``x`` is staged as ``stg_x``.
CLEANED_SCHEMAS = {
    "receipts": _receipts_schema(NUMBER, NUMBER),
    "items": _items_schema(NUMBER, NUMBER),
    "brands": _BRANDS_SCHEMA,
    "users": _USERS_SCHEMA,
}


@dataclass(frozen=True)
class ModelTable:
    """A warehouse table definition: its staging source, schema and unique keys."""

    name: str
    staged_as: str
    schema: StructType
    unique_keys: tuple[str, ...]

    @property
    def key(self) -> str:
        return self.unique_keys[0]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


DIM_USERS = ModelTable("dim_users", "stg_users", _USERS_SCHEMA, ("user_id",))
FCT_RECEIPTS = ModelTable(
    "fct_receipts", "stg_receipts", _receipts_schema(INTEGER, MONEY), ("receipt_id",)
)
FCT_ITEMS = ModelTable(
    "fct_items",
    "stg_items",
    StructType(
        [StructField("item_id", STRING), *_items_schema(INTEGER, MONEY, INTEGER)]
    ),
    ("item_id",),
)
DIM_BRANDS = ModelTable(
    "dim_brands",
    "stg_brands",
    make_schema(barcode=STRING, brand_id=STRING, **_BRAND_DETAIL_FIELDS),
    ("barcode", "brand_id"),
)
MODEL_TABLES = (DIM_USERS, FCT_RECEIPTS, FCT_ITEMS, DIM_BRANDS)

# Maximum lengths of the model's text columns, as declared in a relational copy of the warehouse.
DEFAULT_TEXT_LIMIT = 255
TEXT_LIMITS = {
    "state": 7,
    "role": 10,
    "rewards_receipt_status": 50,
    "category_code": 225,
}
BYTE_LIMITS = {"bonus_points_earned_reason": 65_535}

# Data model constants: placeholders, the consumer role, the CPG collection and receipt statuses.
UNKNOWN = "UNKNOWN"
ITEM_NOT_FOUND = "ITEM NOT FOUND"
CONSUMER = "CONSUMER"
CPG_COLLECTION = "Cogs"
FINISHED = "FINISHED"
ACCEPTED = "ACCEPTED"
REJECTED = "REJECTED"
