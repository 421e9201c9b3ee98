"""Discover brands that appear on receipts but not in the catalogue or the keyword rules.

Descriptions start with the brand, so each candidate is a prefix *phrase*. A phrase starts as one
word and is extended while the next word is part of the brand name rather than a product name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    contains,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    initcap,
    length,
    lit,
    lower,
    min_by,
    nullif,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    zip_with,
)

from tillroll.functions import ColumnOrName, let
from tillroll.functions.numbers import ratio
from tillroll.functions.text import (
    consonants,
    decompose,
    is_valid_barcode,
    is_valid_description,
    normalize_text,
)
from tillroll.operators.joins import find_orphans, join_lookup
from tillroll.operators.matching import generate_candidate_substrings
from tillroll.operators.ranking import deduplicate_by_key
from tillroll.operators.reshape import union_all
from tillroll.plans.keywords import apply_rules
from tillroll.schemas import MONEY_TOTAL, UNKNOWN
from tillroll.sources.scratch import materialize

# Minimum share of a phrase's lines that a next word must cover to count as predictable.
PREDICTABILITY_THRESHOLD = 0.8
# A word that follows at least this many distinct first words is treated as a product word.
PRODUCT_WORD_MIN_PREFIXES = 3

_WORD = r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*"
_GAP = r"[^\p{L}\p{Nd}]*"
_QUANTITY_PATTERN = r" \d+[A-Z]*( [A-Z]{1,4}\b)?"


def discover_unlisted_brands(
    items: DataFrame,
    brands: DataFrame,
    rules: DataFrame,
    min_lines: int = 3,
    min_lead_share: float = 0.8,
) -> DataFrame:
    """Propose a name and a keyword rule for each unknown brand, with affected line counts.

    A prefix phrase of any length and script qualifies as an unknown brand if

    * it starts at least ``min_lines`` lines, across at least two distinct descriptions;
    * it is the prefix in at least ``min_lead_share`` of its occurrences, which excludes product
      words that only come first when the brand is omitted;
    * most lines that start with it have no brand yet, by barcode or by rule;
    * it is not a prefix of a known name, code or keyword, or an abbreviation of another phrase.

    Rules use substring matching, so each keyword is tested against all descriptions. A trailing
    space is added if it reduces false positives, and ``foreign_lines`` counts those that remain.
    """
    descriptions = materialize(_aggregate_descriptions(items, brands, rules))
    known_phrases = materialize(_build_known_phrases(brands, rules))
    with_phrases = _with_prefix_phrases(descriptions, known_phrases)
    candidates = materialize(
        find_orphans(
            _merge_abbreviations(materialize(_summarize_phrases(with_phrases))),
            known_phrases,
            "squeezed",
        )
        .filter(col("varied") & (col("line_count") >= min_lines))
        .filter(col("unbranded_lines") * 2 > col("line_count"))
    )
    return (
        _with_keywords(candidates, with_phrases)
        .withColumn(
            "lead_share", ratio("line_count", col("line_count") + col("other_uses"))
        )
        .filter(col("lead_share") >= min_lead_share)
        .select(
            "proposed_name",
            "keyword",
            lower("abbreviation").alias("abbreviation"),
            "line_count",
            "abbreviated_lines",
            "barcode_count",
            "spend",
            "lead_share",
            "foreign_lines",
            col("example").alias("example_description"),
        )
    )


def _tokenize(text: ColumnOrName) -> Column:
    """Split text in any script into uppercase alphanumeric tokens with accents stripped."""
    joined_words = array_join(regexp_extract_all(text, lit(_WORD), 0), " ")
    normalized = upper(regexp_replace(decompose(joined_words), r"\p{M}", ""))
    return array_remove(split(normalized, " "), "")


def _to_match_key(phrase: Column) -> Column:
    """Build a catalogue join key by removing spaces and any non-leading ``AND``.

    This is needed because the catalogue drops apostrophes and spells out ``&``.
    """
    return regexp_replace(phrase, r" AND\b| ", "")


def _aggregate_descriptions(
    items: DataFrame, brands: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return ``lines``, ``unbranded_lines``, spend and words per barcode and description."""
    descriptions = (
        items.filter(is_valid_description("description"))
        .groupBy("barcode", "description")
        .agg(count("*").alias("lines"), F.sum("final_price").alias("spend"))
    )
    known_brands = brands.filter(is_valid_barcode("barcode") & (col("name") != UNKNOWN))
    known_barcodes = known_brands.select(
        "barcode", lit(True).alias("listed")
    ).distinct()
    has_brand = col("listed").isNotNull() | col("rule_id").isNotNull()
    return join_lookup(
        apply_rules(descriptions, rules), known_barcodes, "barcode", "left"
    ).select(
        *descriptions.columns,
        when(has_brand, 0).otherwise(col("lines")).alias("unbranded_lines"),
        _tokenize("description").alias("words"),
    )


def _build_known_phrases(brands: DataFrame, rules: DataFrame) -> DataFrame:
    """Build join keys for known names, codes, keywords and labels, including shortened forms."""

    def explode_phrases(*columns: str | Column) -> Column:
        return explode(array(*columns)).alias("phrase")

    def build_prefixes(words: Column) -> Column:
        return transform(words, lambda _, i: array_join(F.slice(words, 1, i + 1), " "))

    names = brands.select(explode_phrases("name", "brand_code"))
    names = names.union(rules.select(explode_phrases("keyword", "label"))).distinct()
    prefixes = names.select(
        explode(let(_tokenize("phrase"), build_prefixes)).alias("phrase")
    )
    # "Zeds" or "ZedTM" in the catalogue may appear as "Zed" on a receipt.
    stems = prefixes.select(
        explode_phrases("phrase", regexp_replace("phrase", "(S|TM)$", ""))
    )
    variants = stems.select(explode_phrases("phrase", _abbreviate("phrase")))
    return variants.select(_to_match_key(col("phrase")).alias("squeezed")).distinct()


def _with_prefix_phrases(
    descriptions: DataFrame, known_phrases: DataFrame
) -> DataFrame:
    """Add each description's prefix ``phrase``. Each pass reads only rows still being extended."""
    active = descriptions.filter(size("words") > 0).withColumn(
        "phrase", get("words", 0)
    )
    product_words = materialize(
        active.select(
            "phrase", explode(F.slice("words", 2, size("words"))).alias("word")
        )
        .groupBy("word")
        .agg(count_distinct(_abbreviate("phrase")).alias("openings"))
        .filter(col("openings") >= PRODUCT_WORD_MIN_PREFIXES)
    )
    completed = []
    while not completed or not active.isEmpty():
        with_next_word = active.withColumn("word", get("words", len(completed) + 1))
        extensions = _find_name_continuations(
            with_next_word, product_words, known_phrases
        )
        joined = materialize(
            join_lookup(with_next_word, extensions, ["phrase", "word"], "left")
        )
        completed.append(joined.filter(col("longer").isNull()).select(*active.columns))
        extended = joined.dropna(subset="longer").withColumn("phrase", col("longer"))
        active = extended.select(*active.columns)
    return union_all(completed)


def _find_name_continuations(
    descriptions: DataFrame, product_words: DataFrame, known_phrases: DataFrame
) -> DataFrame:
    """Return the ``phrase`` and next ``word`` pairs that form a ``longer`` brand name prefix.

    A word extends a phrase if the result is known, or if it is not a product word and at least two
    products follow it, as with "Blue Harbor" and "Blue Summit". A predictable word needs only one
    product, or three if it is a product word. An unknown phrase is extended only if most of its
    lines qualify, which avoids splitting a brand on one of its product ranges.
    """

    def with_known_flag(df: DataFrame, phrase_col: str, flag_col: str) -> DataFrame:
        keyed = df.withColumn("squeezed", _to_match_key(col(phrase_col)))
        joined = join_lookup(
            keyed, known_phrases.withColumn(flag_col, lit(True)), "squeezed", "left"
        )
        return joined.fillna({flag_col: False}).drop("squeezed")

    extended_phrase = concat("phrase", lit(" "), "word")
    suffix = substr(array_join("words", " "), length(extended_phrase) + 1)
    product = nullif(regexp_replace(suffix, _QUANTITY_PATTERN, ""), lit(""))
    candidates = descriptions.groupBy(
        "phrase", "word", extended_phrase.alias("longer")
    ).agg(
        F.sum("unbranded_lines").alias("lines"),
        count_distinct(product).alias("products"),
    )
    candidates = with_known_flag(
        with_known_flag(candidates, "phrase", "known_start"), "longer", "known"
    )
    candidates = materialize(join_lookup(candidates, product_words, "word", "left"))

    unknown_lines = F.sum(when(~col("known"), col("lines")))
    totals = candidates.groupBy("phrase").agg(unknown_lines.alias("unknown_lines"))
    is_predictable = (col("lines") > 0) & (
        col("lines") >= PREDICTABILITY_THRESHOLD * col("unknown_lines")
    )
    min_products = when(
        col("openings").isNull(), when(is_predictable, 1).otherwise(2)
    ).when(is_predictable, 3)
    is_continuation = col("known") | (col("products") >= min_products)
    candidates = join_lookup(candidates, totals, "phrase")
    shares = candidates.groupBy("phrase").agg(
        ratio(F.sum(when(is_continuation, col("lines"))), F.sum("lines")).alias("share")
    )
    should_extend = col("known_start") | (col("share") >= PREDICTABILITY_THRESHOLD)
    extensions = join_lookup(
        candidates.filter(is_continuation), shares, "phrase"
    ).filter(should_extend)
    return extensions.select("phrase", "word", "longer")


def _summarize_phrases(descriptions: DataFrame) -> DataFrame:
    """Return each phrase's totals, ``spelling`` on its most frequent line, and ``proposed_name``.

    Mixed-case descriptions spell out names that others truncate. If three or more of them share a
    common prefix longer than the phrase, that prefix becomes the proposed name.
    """
    valid_barcode = when(is_valid_barcode("barcode"), col("barcode"))
    mixed_case_text = when(
        col("description").rlike(r"^[\p{Lu}\d]\P{Ll}*(?<=\p{Lu})\p{Ll}"),
        col("description"),
    )
    phrase_stats = descriptions.groupBy("phrase").agg(
        F.sum("lines").alias("line_count"),
        F.sum("unbranded_lines").alias("unbranded_lines"),
        count_distinct(valid_barcode).alias("barcode_count"),
        F.sum("spend").cast(MONEY_TOTAL).alias("spend"),
        min_by("description", struct(-col("lines"), "description")).alias("example"),
        (F.min("description") != F.max("description")).alias("varied"),
        F.min(mixed_case_text).alias("first_in_full"),
        F.max(mixed_case_text).alias("last_in_full"),
        count_distinct(
            regexp_replace(upper(mixed_case_text), _QUANTITY_PATTERN, "")
        ).alias("in_full"),
    )
    word_count = size(split("phrase", " "))
    word_matches = zip_with(
        _tokenize("first_in_full"),
        _tokenize("last_in_full"),
        lambda a, b: a.eqNullSafe(b),
    )
    common_prefix_len = when(
        col("in_full") >= 3, array_position(word_matches, False).cast("int") - 1
    )
    name = coalesce(
        _extract_leading_words(
            "first_in_full", greatest(common_prefix_len, word_count)
        ),
        initcap(_extract_leading_words("example", word_count)),
    )
    return phrase_stats.withColumns(
        {
            "squeezed": _to_match_key(col("phrase")),
            "spelling": lower(_extract_leading_words("example", word_count)),
            "proposed_name": let(
                name, lambda raw: coalesce(nullif(normalize_text(raw), lit("")), raw)
            ),
        }
    )


def _extract_leading_words(text_col: str, word_count: Column) -> Column:
    """Extract the first ``word_count`` words, preserving their spelling and separators."""
    segments = F.slice(
        regexp_extract_all(text_col, lit(_GAP + _WORD), 0), 1, word_count
    )
    return regexp_replace(array_join(segments, ""), f"^{_GAP}", "")


def _abbreviate(phrase_col: str) -> Column:
    return array_join(
        transform(split(phrase_col, " "), lambda word: consonants(word)), " "
    )


def _merge_abbreviations(phrases: DataFrame) -> DataFrame:
    """Drop abbreviated phrases and attach their line counts to the most frequent full form."""
    with_abbreviations = phrases.select(
        "phrase", "line_count", _abbreviate("phrase").alias("abbreviation")
    )
    canonical_forms = deduplicate_by_key(
        with_abbreviations.filter(col("phrase") != col("abbreviation")),
        ["abbreviation"],
        [-col("line_count"), "phrase"],
    ).drop("line_count")
    abbreviation_counts = phrases.select("phrase", "line_count").toDF(
        "abbreviation", "abbreviated_lines"
    )
    full_forms = phrases.join(
        canonical_forms.select(col("abbreviation").alias("phrase")),
        "phrase",
        "left_anti",
    )
    merged = full_forms.join(
        canonical_forms.join(abbreviation_counts, "abbreviation"), "phrase", "left"
    )
    return merged.fillna({"abbreviated_lines": 0})


def _with_keywords(candidates: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Add the ``keyword`` with the fewest ``foreign_lines``, that count, and ``other_uses``."""
    variants = explode(array("spelling", concat("spelling", lit(" "))))
    keywords = candidates.select("phrase", variants.alias("needle"))
    texts = descriptions.groupBy(
        col("phrase").alias("own_phrase"), lower("description").alias("text")
    ).agg(F.sum("lines").alias("lines"))

    def pad_with_spaces(phrase: ColumnOrName) -> Column:
        return concat(lit(" "), phrase, lit(" "))

    is_whole_word_match = contains(
        pad_with_spaces(array_join(_tokenize("text"), " ")), pad_with_spaces("phrase")
    )
    false_positives = (
        join_lookup(generate_candidate_substrings(texts, keywords), keywords, "needle")
        .filter(col("own_phrase") != col("phrase"))
        .distinct()
        .withColumn("as_words", is_whole_word_match)
        .groupBy("phrase", "needle")
        .agg(
            F.sum("lines").alias("foreign_lines"),
            F.sum(when(col("as_words"), col("lines"))).alias("other_uses"),
        )
    )
    keyword_stats = keywords.join(false_positives, ["phrase", "needle"], "left").fillna(
        0
    )
    best_keywords = keyword_stats.groupBy("phrase").agg(
        F.min(struct("foreign_lines", col("needle").alias("keyword"))).alias("best"),
        F.max("other_uses").alias("other_uses"),
    )
    return candidates.join(
        best_keywords.select("phrase", "best.*", "other_uses"), "phrase"
    )
