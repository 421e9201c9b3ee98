"""Detect license notices and texts by Dice similarity to templates over word bigrams.

A notice is usually a small part of its document, so matching is done on *passages*. A passage
starts at a line or sentence boundary or at the template's first bigram, and ends at a line or
sentence boundary or at the template's last bigram.

Two sets can reach a Dice coefficient of t only if the smaller is at least t / (2 - t) times the
size of the larger. This bound first prunes templates that share too few bigrams with the whole
document and then, for the few remaining candidates, passages that are too short or too long.

The scan is a single built-in expression per row and requires no shuffle.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_remove,
    concat,
    flatten,
    from_json,
    get,
    lit,
    lower,
    replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    try_element_at,
    when,
)

from tillroll.functions import let, named_struct
from tillroll.llm.corpus import text_or_empty, with_struct_fields
from tillroll.llm.license_templates import CATEGORIES, Template, default_templates
from tillroll.sources.literals import create_literal_df

# Templates are embedded in the query plan, which is sent to every task.
MAX_TEMPLATE_CHARACTERS = 2_000_000
_TEMPLATES_TYPE = (
    "array<struct<license: string, category: string, bigrams: array<string>, "
    "opening: string, closing: string, fewest: int, most: int>>"
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] | None = None, percent: int = 80
) -> DataFrame:
    """Add license columns for passages with a Dice similarity of at least ``percent`` percent.

    * ``matches``: the ``license``, ``category`` and ``dice`` of each passage, with its ``start``
      and exclusive ``end`` as offsets into the normalized tokens. Overlapping matches are resolved
      by coefficient, then length, then name.
    * ``licenses``: the distinct license names, sorted.
    * ``license`` and ``dice``: the best match. ``category``: the most restrictive one matched.

    Matching ignores case, punctuation and line wrapping, and treats "licence" as "license". Texts
    with no match, including null and empty texts, get empty arrays and nulls. Only ``text`` is
    read. Other columns and duplicate rows are preserved, and empty input produces empty output.
    """
    templates = default_templates() if templates is None else templates
    if not 0 < percent <= 100:
        raise ValueError("The coefficient must be from 1 to 100 percent.")
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError("The templates are too large for one scan.")
    prepared_templates = _prepare_templates(docs.sparkSession, templates, percent)
    matches = _resolve_overlaps(
        _find_all_matches(text_or_empty(), prepared_templates, percent)
    )
    return with_struct_fields(docs, let(matches, _summarize_matches))


def _tokenize(text: Column) -> Column:
    normalized = replace(lower(text), lit("licenc"), lit("licens"))
    return array_remove(split(normalized, r"[^\p{L}\p{N}]+"), "")


def _build_bigrams(words: Column) -> Column:
    def join_adjacent(tokens: Column) -> Column:
        next_tokens = F.slice(tokens, 2, size(tokens))
        return transform(
            next_tokens, lambda token, i: concat(tokens[i], lit(" "), token)
        )

    return let(words, join_adjacent)


def _prepare_templates(
    spark: SparkSession, templates: Sequence[Template], percent: int
) -> list[dict]:
    """Compute each template's bigram set and the min and max bigram count of a matching passage."""
    templates_df = create_literal_df(
        spark, templates, "license string, category string, text string"
    )
    normalized = templates_df.select(
        "license", "category", _build_bigrams(_tokenize(text_or_empty()))
    )
    return [
        {
            "license": license_id,
            "category": category,
            "bigrams": sorted(set(bigrams)),
            "opening": bigrams[0],
            "closing": bigrams[-1],
            "fewest": -(-len(set(bigrams)) * percent // (200 - percent)),
            "most": len(bigrams) * (200 - percent) // percent,
        }
        for license_id, category, bigrams in normalized.collect()
        if bigrams
    ]


def _find_all_matches(text: Column, templates: list[dict], percent: int) -> Column:
    template_array = from_json(lit(json.dumps(templates)), _TEMPLATES_TYPE)
    vocabulary = sorted(
        {bigram for template in templates for bigram in template["bigrams"]}
    )
    known_bigrams = F.filter(
        _build_bigrams(_tokenize(text)), lambda bigram: bigram.isin(vocabulary)
    )

    def find_candidates(bigrams: Column) -> Column:
        return F.filter(
            template_array, lambda template: _has_min_overlap(bigrams, template)
        )

    def match_candidates(candidates: Column) -> Column:
        def find_passages(doc: Column) -> Column:
            return flatten(
                transform(
                    candidates,
                    lambda template: _find_matching_passages(doc, template, percent),
                )
            )

        return when(
            size(candidates) > 0,
            let(_build_bigrams_and_boundaries(text), find_passages),
        ).otherwise(array())

    return let(let(array_distinct(known_bigrams), find_candidates), match_candidates)


def _has_min_overlap(bigrams: Column, template: Column) -> Column:
    overlap = size(array_intersect(template["bigrams"], bigrams))
    return (size(bigrams) >= template["fewest"]) & (overlap >= template["fewest"])


def _build_bigrams_and_boundaries(text: Column) -> Column:
    """Return the text's bigrams and a passage boundary flag before each word and at the end."""

    def build_struct(sentences: Column) -> Column:
        start_flags = transform(
            sentences, lambda words: transform(words, lambda _, i: i == 0)
        )
        boundaries = array_append(flatten(start_flags), True)
        return named_struct(
            bigrams=_build_bigrams(flatten(sentences)), breaks=boundaries
        )

    sentences = split(text, r"[\n\r|]|[.!?;:]\s")
    return let(transform(sentences, lambda sentence: _tokenize(sentence)), build_struct)


def _find_matching_passages(doc: Column, template: Column, percent: int) -> Column:
    """Return all passages within the template's length bounds that meet the Dice threshold."""
    bigrams = doc["bigrams"]
    boundaries = doc["breaks"]

    def slice_bigrams(start: Column, length: Column) -> Column:
        return transform(sequence(start, start + length - 1), lambda i: get(bigrams, i))

    def is_valid_start(start: Column) -> Column:
        is_boundary = boundaries[start] | (bigrams[start] == template["opening"])
        return is_boundary & let(
            slice_bigrams(start, template["most"]),
            lambda window: _has_min_overlap(window, template),
        )

    def is_valid_end(last_index: Column) -> Column:
        return get(boundaries, last_index + 2) | (
            get(bigrams, last_index) == template["closing"]
        )

    def compute_dice(passage_bigrams: Column) -> Column:
        overlap = size(array_intersect(template["bigrams"], passage_bigrams))
        return 2 * overlap / (size(passage_bigrams) + size(template["bigrams"]))

    def score_passages_from(start: Column) -> Column:
        lengths = sequence(template["fewest"], template["most"])
        return transform(
            F.filter(lengths, lambda length: is_valid_end(start + length - 1)),
            lambda length: named_struct(
                start=start,
                end=start + length + 1,
                license=template["license"],
                category=template["category"],
                dice=let(array_distinct(slice_bigrams(start, length)), compute_dice),
            ),
        )

    starts = F.filter(sequence(lit(0), size(bigrams) - 1), is_valid_start)
    scored_passages = flatten(transform(starts, score_passages_from))
    return F.filter(scored_passages, lambda match: match["dice"] >= percent / 100)


def _match_sort_key(match: Column) -> Column:
    """Return a key that sorts the best match first: highest Dice coefficient, then longest."""
    return named_struct(
        dice=-match["dice"], words=match["start"] - match["end"], match=match
    )


def _resolve_overlaps(matches: Column) -> Column:
    """Scan left to right, replacing the last retained match when a better one overlaps it."""

    def merge_match(acc: Column, match: Column) -> Column:
        previous = try_element_at(acc, lit(-1))
        replaced = array_append(F.slice(acc, 1, size(acc) - 1), match)
        return (
            when(
                previous.isNull() | (match["start"] >= previous["end"]),
                array_append(acc, match),
            )
            .when(_match_sort_key(match) < _match_sort_key(previous), replaced)
            .otherwise(acc)
        )

    matches_type = "array<struct<start: int, end: int, license: string, category: string, dice: double>>"
    return aggregate(sort_array(matches), array().cast(matches_type), merge_match)


def _summarize_matches(matches: Column) -> Column:
    best_match = array_min(transform(matches, _match_sort_key))["match"]
    ranked_categories = transform(
        matches["category"],
        lambda name: named_struct(
            rank=array_position(lit(list(CATEGORIES)), name), name=name
        ),
    )
    return named_struct(
        license=best_match["license"],
        dice=best_match["dice"],
        category=array_max(ranked_categories)["name"],
        licenses=sort_array(array_distinct(matches["license"])),
        matches=matches,
    )
