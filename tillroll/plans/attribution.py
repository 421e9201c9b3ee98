"""Brand attribution for the many line items whose barcode is missing from the catalogue.

Item descriptions are highly repetitive, so these jobs aggregate by distinct description before
processing the text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    get,
    length,
    lit,
    lower,
    md5,
    posexplode,
    regexp_replace,
    size,
    trim,
    unhex,
    when,
)

from tillroll.functions.numbers import ratio
from tillroll.functions.text import (
    is_valid_barcode,
    is_valid_description,
    normalize_text,
    words,
)
from tillroll.operators.graph import propagate_labels
from tillroll.operators.joins import (
    add_scalar_columns,
    find_orphans,
    join_lookup,
    semi_join,
    bloom_prefilter,
)
from tillroll.operators.ranking import deduplicate_by_key
from tillroll.plans.keywords import apply_rules
from tillroll.plans.warehouse import SCAN_MONTH, Warehouse
from tillroll.schemas import MONEY_TOTAL, UNKNOWN
from tillroll.sources.scratch import materialize


def normalize_descriptions(items_df: DataFrame) -> DataFrame:
    """Return each description with its normalized form and that form's number of spellings."""
    descriptions_df = materialize(
        items_df.filter(col("description").isNotNull())
        .groupBy("description")
        .agg(count("*").alias("line_count"))
        .select(
            "description",
            normalize_text("description").alias("normalized"),
            "line_count",
        )
    )
    lowercased_df = descriptions_df.withColumn("folded", lower("normalized"))
    spelling_counts_df = lowercased_df.groupBy("folded").agg(
        count("*").alias("spellings")
    )
    return join_lookup(lowercased_df, spelling_counts_df, "folded", "left").drop(
        "folded"
    )


def label_descriptions(items_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Label each line item with its matching keyword rule and the resulting brand name."""
    return apply_rules(
        items_df.select("receipt_id", "barcode", "description"), rules_df
    )


def brand_coverage_by_month(warehouse: Warehouse, rules_df: DataFrame) -> DataFrame:
    """Break down monthly line counts and spend by attribution: barcode, keyword or unmatched."""

    def with_keyword_flag(items_df: DataFrame) -> DataFrame:
        return apply_rules(items_df, rules_df).withColumn(
            "has_keyword", col("rule_id").isNotNull()
        )

    barcode_totals_df = (
        warehouse.dated_items(with_keyword_flag)
        .groupBy(SCAN_MONTH, "barcode", "has_keyword")
        .agg(count("*").alias("line_count"), F.sum("final_price").alias("spend"))
    )
    known_barcodes_df = warehouse.brands.select("barcode", lit(True).alias("listed"))
    attribution = (
        when(col("listed"), "barcode")
        .when(col("has_keyword"), "keyword")
        .when(col("barcode").isNotNull(), "unlisted_barcode")
        .otherwise("no_barcode")
    )
    monthly_line_count = F.sum("line_count").over(Window.partitionBy(SCAN_MONTH))
    return (
        join_lookup(barcode_totals_df, known_barcodes_df, "barcode", "left")
        .groupBy(SCAN_MONTH, attribution.alias("attribution"))
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("spend").cast(MONEY_TOTAL).alias("spend"),
        )
        .withColumn("line_share", ratio("line_count", monthly_line_count))
    )


def find_unmatched_barcodes(items_df: DataFrame, brands_df: DataFrame) -> DataFrame:
    """Find barcodes not in the catalogue, with their volume, top description and suggested fix."""
    barcoded_df = items_df.filter(col("barcode").isNotNull())
    volumes_df = barcoded_df.groupBy("barcode").agg(
        count("*").alias("line_count"),
        count_distinct("receipt_id").alias("receipt_count"),
        F.sum("final_price").cast(MONEY_TOTAL).alias("spend"),
    )
    counts_df = (
        barcoded_df.filter(is_valid_description("description"))
        .groupBy("barcode", col("description").alias("top_description"))
        .count()
    )
    top_desc_df = deduplicate_by_key(
        counts_df, ["barcode"], [-col("count"), "top_description"]
    )
    corrections_df = (
        brands_df.groupBy(_normalize_barcode().alias("digits"))
        .agg(F.min("barcode").alias("repaired_barcode"))
        .filter(col("digits") != "")
    )
    unmatched_df = find_orphans(volumes_df, brands_df, "barcode")
    report_df = unmatched_df.join(top_desc_df.drop("count"), "barcode", "left")
    return join_lookup(
        report_df.withColumn("digits", _normalize_barcode()),
        corrections_df,
        "digits",
        "left",
    ).drop("digits")


def _normalize_barcode() -> Column:
    """Strip a barcode's padding and leading zeros, which point-of-sale systems may add or drop."""
    return regexp_replace(trim("barcode"), "^0+", "")


def backfill_missing_brands(items_df: DataFrame, brands_df: DataFrame) -> DataFrame:
    """For each unmatched barcode, suggest the known brand code mentioned by the most line items.

    Each description token is joined to the word counts of the codes that start with it. N-grams
    of those lengths are then joined to the codes, so cost does not grow with the number of codes.
    """
    codes_df = materialize(
        brands_df.select("brand_code")
        .distinct()
        .select(words("brand_code").alias("words"))
        .select(
            array_join("words", " ").alias("brand_code"),
            get("words", 0).alias("word"),
            size("words").alias("size"),
        )
        .filter(~col("brand_code").isin("", UNKNOWN))
    )
    counts_df = (
        items_df.filter(col("barcode").isNotNull())
        .groupBy("barcode", "description")
        .count()
    )
    unmatched_df = materialize(find_orphans(counts_df, brands_df, "barcode"))

    tokens_df = (
        add_scalar_columns(unmatched_df, codes_df.agg(F.max("size").alias("longest")))
        .withColumns({"words": words("description"), "text": unhex(md5("description"))})
        .select("*", posexplode("words").alias("start", "word"))
        .withColumn("ahead", F.slice("words", col("start") + 1, col("longest")))
    )
    lengths_df = codes_df.select("word", "size").distinct()
    ngrams_df = join_lookup(
        bloom_prefilter(tokens_df, codes_df, "word"), lengths_df, "word"
    ).select(
        "barcode",
        "text",
        "count",
        array_join(F.slice("ahead", 1, "size"), " ").alias("brand_code"),
    )
    # Deduplicate so a line item that mentions a code twice is counted only once.
    candidates_df = (
        semi_join(ngrams_df, codes_df, "brand_code")
        .distinct()
        .groupBy("barcode", "brand_code")
        .agg(F.sum("count").alias("supporting_lines"))
    )
    order_by = [-col("supporting_lines"), -length("brand_code"), "brand_code"]
    totals_df = unmatched_df.groupBy("barcode").agg(F.sum("count").alias("line_count"))
    return deduplicate_by_key(candidates_df, ["barcode"], order_by).join(
        totals_df, "barcode"
    )


def propagate_brands(warehouse: Warehouse) -> DataFrame:
    """Propagate known brands to barcodes that are transitively linked by shared descriptions.

    Descriptions shared by barcodes of different brands are ambiguous, so they are excluded from
    the graph.
    """
    brands_df = warehouse.brand_names.filter(col("brand_name") != UNKNOWN)
    pairs_df = materialize(
        join_lookup(
            get_barcode_descriptions(warehouse.items), brands_df, "barcode", "left"
        )
    )
    labels_df = (
        pairs_df.filter(col("brand_name").isNotNull())
        .groupBy(col("description").alias("link"))
        .agg(
            F.min("brand_name").alias("label"), F.max("brand_name").alias("other_label")
        )
    )
    is_unambiguous = col("label") == col("other_label")
    unlabeled_df = pairs_df.filter(col("brand_name").isNull()).select(
        "barcode", "description"
    )
    memberships_df = find_orphans(
        unlabeled_df.toDF("node", "link"), labels_df.filter(~is_unambiguous), "link"
    )
    propagated_df = propagate_labels(
        memberships_df, labels_df.filter(is_unambiguous).select("link", "label")
    )
    return propagated_df.toDF("barcode", "brand_name", "hops")


def get_barcode_descriptions(items_df: DataFrame) -> DataFrame:
    """Return distinct ``barcode, description`` pairs where neither is missing or a placeholder."""
    valid_df = items_df.filter(
        is_valid_barcode("barcode") & is_valid_description("description")
    )
    return valid_df.select("barcode", "description").distinct()
