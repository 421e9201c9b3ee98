"""Assign brand names to line items using manually maintained keyword rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, get, lit, lower

from tillroll.functions.text import first_keyword_index, label_by_keywords
from tillroll.operators.joins import join_lookup
from tillroll.operators.matching import generate_candidate_substrings
from tillroll.operators.ranking import deduplicate_by_key

MAX_INLINE_RULES = 100


def apply_rules(
    items: DataFrame, rules: DataFrame, max_inline_rules: int = MAX_INLINE_RULES
) -> DataFrame:
    """Add ``rule_id`` and ``brand_name`` from the lowest-id rule matching the description.

    A rule matches if the description contains its keyword. ``brand_name`` is the rule's label, or
    the description if none matches. A small rule table is compiled into an expression to avoid a
    shuffle. A larger one is joined to the distinct descriptions, with the same result.
    """
    rule_rows = rules.orderBy("rule_id").limit(max_inline_rules + 1).collect()
    if len(rule_rows) > max_inline_rules:
        return _apply_rules_by_join(items, rules)
    rule_ids = array(*[lit(rule.rule_id) for rule in rule_rows]).cast("array<bigint>")
    match_index = first_keyword_index(
        "description", [rule.keyword for rule in rule_rows]
    )
    label = label_by_keywords(
        "description", [(rule.keyword, rule.label) for rule in rule_rows]
    )
    return items.withColumns(
        {"rule_id": get(rule_ids, match_index), "brand_name": label}
    )


def _apply_rules_by_join(items: DataFrame, rules: DataFrame) -> DataFrame:
    keywords = deduplicate_by_key(
        rules.withColumn("needle", lower("keyword")), ["needle"], ["rule_id"]
    )
    descriptions = (
        items.select("description").distinct().withColumn("text", lower("description"))
    )
    matches = join_lookup(
        generate_candidate_substrings(descriptions, keywords), keywords, "needle"
    )
    best_matches = deduplicate_by_key(
        matches.select("description", "rule_id", "label"), ["description"], ["rule_id"]
    )
    return join_lookup(items, best_matches, "description", "left").select(
        *items.columns, "rule_id", coalesce("label", "description").alias("brand_name")
    )
