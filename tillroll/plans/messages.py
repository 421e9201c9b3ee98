"""Change feed processing. Each message is a full snapshot of a receipt and may be redelivered."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from tillroll.operators.ranking import deduplicate_by_key
from tillroll.plans.cleaning import ITEM_FIELDS, parse_receipts
from tillroll.plans.model import fct_receipts

# Sort key for a receipt's versions (nulls first), independent of arrival order.
VERSION_ORDER = ("modify_date", "message_id")


def parse_messages(
    feed: DataFrame, item_fields: Sequence[str] = ITEM_FIELDS
) -> DataFrame:
    """Add each message's receipt columns, cast to the model's types, and its cleaned ``items``."""
    return fct_receipts(parse_receipts(feed, item_fields))


def is_valid_message() -> Column:
    """Return a predicate that is true if a parsed message contained a JSON object with an id."""
    return col("receipt_id").isNotNull()


def get_latest_versions(messages: DataFrame) -> DataFrame:
    """Return the latest valid message for each receipt."""
    return deduplicate_by_key(
        messages.filter(is_valid_message()), ["receipt_id"], VERSION_ORDER, last=True
    )


def filter_newer_versions(versions: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return versions newer than their receipt's stored row, adding that row as struct ``old``.

    ``old`` is null for a new receipt. A row that did not come from the feed has a null
    ``message_id``, so a message with the same ``modify_date`` supersedes it.
    """
    old_df = stored_df.select("receipt_id", struct(*stored_df.columns).alias("old"))
    is_newer = struct(*VERSION_ORDER) > struct(
        *[f"old.{name}" for name in VERSION_ORDER]
    )
    return versions.join(old_df, "receipt_id", "left").filter(is_newer)
