"""Detect PII by format, then bootstrap additional identifiers from their context.

Email addresses, IP addresses, card numbers and phone numbers are the seeds. The surrounding words
become lexical patterns, such as "reach me at ___". Patterns and the values they match form a
bipartite graph and are scored alternately, as in Agichtein and Gravano's Snowball (2000): a
pattern's confidence reflects the fraction of its occurrences that match known values, and a new
value inherits the confidence of its best pattern. This discovers handles, local numbers and other
identifiers from the corpus without explicit rules.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
    substr,
    upper,
    when,
)

from tillroll.functions import let, named_struct
from tillroll.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    slice_text_batches,
    hash_windows,
    locate_windows,
    hash_words,
)
from tillroll.llm.corpus import ROW_KEY_TYPE, select_keyed_texts, join_document_results
from tillroll.llm.hash_filter import broadcast_bloom_filter, probe_bloom_filter
from tillroll.llm.mentions import BASE_KINDS, SEPARATORS, find_mentions
from tillroll.operators.joins import find_orphans, join_lookup
from tillroll.sources.scratch import materialize

_PATTERN_KEY_COLUMNS = ["side", "phrase_hash"]
_MENTIONS_SCHEMA = (
    f"row {ROW_KEY_TYPE}, kind string, start long, end long, value string, "
    "patterns array<struct<side: string, phrase: string, phrase_hash: long>>"
)


@dataclass(frozen=True)
class PiiExtraction:
    """The result of PII bootstrapping on a corpus.

    ``mentions`` contains all base spans and identifier-like words. ``patterns`` contains the
    accepted ``side`` and ``phrase`` pairs, and ``instances`` the known values. Both have a
    ``kind``, a ``confidence`` and the ``step`` in which the row was added; seeds are step 0.
    """

    mentions: DataFrame
    patterns: DataFrame
    instances: DataFrame


def bootstrap(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = 0.6,
    min_support: int = 3,
) -> PiiExtraction:
    """Iteratively learn patterns and identifiers from all ``docs`` until no new values are found.

    ``seeds`` can supply additional known identifiers as ``value`` and ``kind``. A pattern must
    match at least ``min_support`` distinct known values, so duplicate texts add no support, and it
    propagates their most common kind. Confidence decays with each step from the seeds and assigned
    scores never increase, which limits semantic drift.

    Texts are never shuffled. They are scanned twice: to extract mentions and to count phrases.
    """
    texts = select_keyed_texts(docs)
    candidate_texts = texts.filter(col("text").rlike("[0-9@_]"))
    mentions = materialize(candidate_texts.mapInArrow(_scan_mentions, _MENTIONS_SCHEMA))
    graph = materialize(_build_pattern_graph(texts, mentions, min_support))

    all_seeds = mentions.select("value", "kind")
    all_seeds = (
        all_seeds if seeds is None else all_seeds.union(seeds.select("value", "kind"))
    ).dropna()
    instances = all_seeds.groupBy("value").agg(F.min("kind").alias("kind"))
    instances = instances.withColumns({"confidence": lit(1.0), "step": lit(0)})
    patterns, step = None, 0
    while True:
        step += 1
        accepted = _score_patterns(graph, instances).filter(
            (col("support") >= min_support) & (col("confidence") >= min_confidence)
        )
        new_patterns = (
            accepted
            if patterns is None
            else find_orphans(accepted, patterns, _PATTERN_KEY_COLUMNS)
        )
        new_patterns = materialize(new_patterns.withColumn("step", lit(step)))
        patterns = (
            new_patterns if patterns is None else patterns.unionByName(new_patterns)
        )
        if new_patterns.isEmpty():
            return PiiExtraction(mentions, patterns, instances)
        new_instances = find_orphans(
            _score_values(graph, new_patterns), instances, "value"
        )
        instances = instances.unionByName(
            materialize(new_instances.withColumn("step", lit(step)))
        )


def mark_personal_data(docs: DataFrame, extraction: PiiExtraction) -> DataFrame:
    """Add PII ``spans`` to the documents that ``extraction`` was built from.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``confidence`` and
    a ``base`` flag that is true if it was detected by format. Every occurrence of a learned
    identifier is marked. Spans are sorted by start, then by ``BASE_KINDS`` order; spans of
    different base kinds may overlap. Null and empty texts have no spans.

    Each row is annotated from its own text, regardless of its ID. Other columns and duplicate rows
    are preserved, and empty input produces empty output.
    """
    mentions = extraction.mentions.drop("patterns")
    is_base = col("kind").isNotNull()
    base_spans = mentions.filter(is_base).withColumns(
        {"confidence": lit(1.0), "base": lit(True)}
    )
    learned_spans = join_lookup(
        mentions.filter(~is_base).drop("kind"), extraction.instances, "value"
    )
    all_spans = base_spans.unionByName(
        learned_spans.drop("step").withColumn("base", lit(False))
    )

    sortable_span = named_struct(
        start=col("start"),
        rank=array_position(lit(list(BASE_KINDS)), col("kind")),
        span=struct("kind", "start", "end", "confidence", "base"),
    )
    spans = all_spans.groupBy("row").agg(
        sort_array(collect_set(sortable_span))["span"].alias("spans")
    )
    return join_document_results(
        docs, spans, lambda result: {"spans": coalesce(result["spans"], array())}
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, e.g. ``<EMAIL>``. Spans must be sorted."""

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = text.substr(acc["end"] + 1, span["start"] - acc["end"])
        piece = concat(preceding_text, lit("<"), upper(span["kind"]), lit(">"))
        pieces = when(span["start"] >= acc["end"], array_append(acc["pieces"], piece))
        return named_struct(
            pieces=pieces.otherwise(acc["pieces"]),
            end=greatest(acc["end"], span["end"]),
        )

    initial_state = named_struct(
        pieces=array().cast("array<string>"), end=lit(0).cast("long")
    )
    return let(
        aggregate(spans, initial_state, redact_span),
        lambda acc: concat(array_join(acc["pieces"], ""), substr(text, acc["end"] + 1)),
    )


def _build_pattern_graph(
    texts: DataFrame, mentions: DataFrame, min_support: int
) -> DataFrame:
    """Count pattern-value co-occurrences and the corpus frequency of each pattern's phrase.

    The corpus frequency distinguishes specific patterns such as "e-mail ___" from generic ones
    such as "the ___", which also match ordinary words.
    """
    edges = (
        mentions.select("value", inline("patterns"))
        .groupBy(*_PATTERN_KEY_COLUMNS, "phrase", "value")
        .agg(count("*").alias("fills"))
    )
    candidate_patterns = (
        edges.groupBy(*_PATTERN_KEY_COLUMNS).count().filter(col("count") >= min_support)
    )
    edges = materialize(
        join_lookup(edges, candidate_patterns.drop("count"), _PATTERN_KEY_COLUMNS)
    )
    bloom_filter = broadcast_bloom_filter(edges.select("phrase_hash").distinct())

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            word_hashes, offsets = hash_words(batch["text"], SEPARATORS)
            for width in (1, 2):
                phrase_hashes = hash_windows(word_hashes, width)
                starts = probe_bloom_filter(bloom_filter.value, phrase_hashes)
                hits = phrase_hashes[
                    starts[locate_windows(starts, width, offsets)[0]]
                ].view(np.int64)
                yield pa.record_batch(
                    [*np.unique(hits, return_counts=True)], ["phrase_hash", "n"]
                )

    partial_counts = texts.select("text").mapInArrow(
        count_phrases, "phrase_hash long, n long"
    )
    phrase_counts = partial_counts.groupBy("phrase_hash").agg(
        F.sum("n").alias("occurrences")
    )
    return join_lookup(edges, phrase_counts, "phrase_hash")


def _score_patterns(graph: DataFrame, instances: DataFrame) -> DataFrame:
    group_columns = [*_PATTERN_KEY_COLUMNS, "phrase", "occurrences"]
    # Decimal sums are order-independent, which keeps results deterministic at the threshold.
    evidence = F.sum(col("fills") * col("confidence").cast("decimal(7,6)")).alias(
        "evidence"
    )
    stats_by_kind = (
        join_lookup(graph, instances, "value")
        .groupBy(*group_columns, "kind")
        .agg(evidence, count("*").alias("support"))
    )
    capped_evidence = least(F.sum("evidence").cast("double"), col("occurrences"))
    return stats_by_kind.groupBy(*group_columns).agg(
        F.min(named_struct(votes=-col("support"), kind=col("kind")))["kind"].alias(
            "kind"
        ),
        F.sum("support").alias("support"),
        (capped_evidence / (col("occurrences") + 1)).alias("confidence"),
    )


def _score_values(graph: DataFrame, patterns: DataFrame) -> DataFrame:
    scored_edges = join_lookup(
        graph,
        patterns.select(*_PATTERN_KEY_COLUMNS, "kind", "confidence"),
        _PATTERN_KEY_COLUMNS,
    )
    best_scores = scored_edges.groupBy("value").agg(
        F.max(struct("confidence", "kind")).alias("best")
    )
    return best_scores.select("value", "best.kind", "best.confidence")


def _scan_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    field_types = {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "value": pa.string(),
    }
    for batch in slice_text_batches(batches):
        mentions_by_row = [
            list(find_mentions(text)) for text in batch["text"].to_pylist()
        ]
        mentions = [
            mention for row_mentions in mentions_by_row for mention in row_mentions
        ]
        row_indices = np.repeat(np.arange(len(batch)), list(map(len, mentions_by_row)))
        yield pa.record_batch(
            {
                "row": batch["row"].take(row_indices),
                **{
                    name: pa.array(
                        [mention[name] for mention in mentions], field_types[name]
                    )
                    for name in field_types
                },
                "patterns": _hash_patterns(
                    [mention["patterns"] for mention in mentions]
                ),
            }
        )


def _hash_patterns(patterns_by_mention: list[list[tuple[str, str]]]) -> pa.ListArray:
    """Add ``phrase_hash``, the join key for corpus-wide counts, to each (side, phrase) pair."""
    patterns = [pattern for group in patterns_by_mention for pattern in group]
    sides, phrases = (
        pa.array([pattern[i] for pattern in patterns], pa.string()) for i in (0, 1)
    )
    word_hashes, offsets = hash_words(phrases, SEPARATORS)
    phrase_hashes = word_hashes[offsets[:-1]]
    is_bigram = np.diff(offsets) == 2
    phrase_hashes[is_bigram] = hash_windows(word_hashes, 2)[offsets[:-1][is_bigram]]
    fields = [sides, pc.ascii_lower(phrases), pa.array(phrase_hashes.view(np.int64))]
    pattern_structs = pa.StructArray.from_arrays(
        fields, ["side", "phrase", "phrase_hash"]
    )
    return to_list_array(
        pattern_structs, sizes_to_offsets(list(map(len, patterns_by_mention)))
    )
