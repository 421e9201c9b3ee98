"""Detect benchmark passages in training texts, allowing for word substitutions.

Each sliding window of words is hashed under seven fixed masks, or *spaced seeds*. Mask m ignores
positions m, m + 1 and m + 3 modulo 7. These triples are the lines of the Fano plane, so every pair
of positions is ignored by some mask, and two windows that differ in at most two words always share
a seed. Windows are joined on their seeds, and each candidate match is verified word by word.

The corpus is scanned once and not shuffled: a task emits a window only if a Bloom filter indicates
that the benchmark may contain one of its seeds.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from tillroll.functions import let, named_struct
from tillroll.llm.arrays import (
    to_list_array,
    slice_text_batches,
    locate_windows,
    hash_words,
)
from tillroll.llm.corpus import (
    ROW_KEY_TYPE,
    select_keyed_texts,
    row_key,
    join_document_results,
)
from tillroll.llm.hash_filter import broadcast_bloom_filter, probe_bloom_filter
from tillroll.operators.joins import join_lookup, unique_column_name
from tillroll.sources.scratch import materialize

_SEED_MASK_PERIOD = 7
_MASKED_OFFSETS = (0, 1, 3)
_ASCII_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_WINDOW_SCHEMA = "words array<long>, seeds array<long>"


def find_matching_windows(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_substitutions: int = 2,
    min_words: int = 8,
) -> DataFrame:
    """Find all spans of ``window`` words that match a benchmark item within ``max_substitutions``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are case-insensitive runs of
    letters and digits. Items shorter than the window must match exactly and in full. Items with no
    text or fewer than ``min_words`` words are ignored to avoid chance matches. A window shared by
    several items is attributed to the smallest id. Items with a null id are matched normally.

    Returns the document's ``row`` key, the ``item_id``, the window's ``start`` and exclusive
    ``end`` word offsets in the document, and the number of ``substitutions``.
    """
    if not 0 <= max_substitutions <= 2 or not _SEED_MASK_PERIOD <= min_words <= window:
        raise ValueError(
            "The masks find up to 2 substitutions, in windows of 7 words or more."
        )
    item_windows = materialize(_build_benchmark_windows(benchmark, window, min_words))
    widths = [
        width for (width,) in item_windows.select(size("words")).distinct().collect()
    ]
    item_seeds = item_windows.select(
        "item_id", col("words").alias("expected"), _explode_seeds()
    )
    bloom_filter = broadcast_bloom_filter(item_seeds.select("seed"))

    def find_candidate_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words, offsets = _hash_normalized_words(batch["text"])
            for width in widths:
                seeds = _compute_spaced_seeds(words, width, width == window)
                hits = [
                    probe_bloom_filter(bloom_filter.value, mask_seeds)
                    for mask_seeds in seeds
                ]
                starts = np.unique(np.concatenate(hits))
                is_valid, text_idx = locate_windows(starts, width, offsets)
                starts = starts[is_valid]
                text_idx = text_idx[is_valid]
                keys = {
                    "row": batch["row"].take(text_idx),
                    "start": starts - offsets[text_idx],
                }
                yield _build_window_batch(
                    pa.record_batch(keys), words, seeds, starts, width
                )

    schema = f"row {ROW_KEY_TYPE}, start long, {_WINDOW_SCHEMA}"
    probes = select_keyed_texts(docs).mapInArrow(find_candidate_windows, schema)
    hits = join_lookup(
        probes.select("row", "start", "words", _explode_seeds()), item_seeds, "seed"
    )
    mismatches = zip_with(
        "words", "expected", lambda actual, expected: actual != expected
    )
    scored_hits = hits.select(
        "row",
        "item_id",
        "start",
        (col("start") + size("words")).alias("end"),
        size(array_remove(mismatches, False)).alias("substitutions"),
    )
    return scored_hits.filter(col("substitutions") <= max_substitutions).distinct()


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Add a ``contaminated`` flag, the matching ``item_ids``, and the ``word_spans`` they cover.

    ``options`` are passed to :func:`find_matching_windows`. Overlapping or adjacent windows are
    merged into one span. Null and empty texts are never flagged, and an empty benchmark flags
    nothing. Each row is evaluated on its own text, regardless of its id. Other columns and
    duplicate rows are preserved, and empty input yields empty output.
    """
    matches = (
        find_matching_windows(docs, benchmark, **options)
        .groupBy("row")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            _merge_spans(collect_set(struct("start", "end"))).alias("word_spans"),
        )
    )
    return join_document_results(
        docs,
        matches,
        lambda result: {
            "contaminated": result.isNotNull(),
            "item_ids": coalesce(result["item_ids"], array()),
            "word_spans": coalesce(result["word_spans"], array()),
        },
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag, leaving the rest unchanged."""
    key = unique_column_name("_row", docs)
    matched_keys = find_matching_windows(docs, benchmark, **options).select(
        col("row").alias(key)
    )
    # Materialize the keys so that Spark knows their size and can avoid shuffling the texts.
    contaminated = materialize(matched_keys.distinct())
    return join_lookup(
        docs.withColumn(key, row_key()), contaminated, key, "left_anti"
    ).drop(key)


def _build_benchmark_windows(
    benchmark: DataFrame, window: int, min_words: int
) -> DataFrame:
    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words, offsets = _hash_normalized_words(batch["text"])
            widths = np.minimum(np.diff(offsets), window)
            for width in np.unique(widths[widths >= min_words]).tolist():
                starts = np.arange(len(words))
                is_valid, text_idx = locate_windows(starts, width, offsets)
                is_valid &= widths[text_idx] == width
                seeds = _compute_spaced_seeds(words, width, width == window)
                item_ids = batch.select(["item_id"]).take(text_idx[is_valid])
                yield _build_window_batch(
                    item_ids, words, seeds, starts[is_valid], width
                )

    items = benchmark.select("item_id", "text").filter(col("text").isNotNull())
    id_type = items.schema["item_id"].dataType.simpleString()
    windows = items.mapInArrow(extract_windows, f"item_id {id_type}, {_WINDOW_SCHEMA}")
    return windows.groupBy("words", "seeds").agg(F.min("item_id").alias("item_id"))


def _explode_seeds() -> Column:
    return explode("seeds").alias("seed")


def _hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7f\p{L}\p{M}\p{N}]", " ")
    return hash_words(pc.utf8_lower(cleaned), _ASCII_SEPARATORS)


def _compute_spaced_seeds(
    words: np.ndarray, width: int, apply_masks: bool
) -> list[np.ndarray]:
    """Hash every window under each mask, as a position-weighted sum of its word hashes."""
    num_windows = max(len(words) - width + 1, 0)
    weights = np.random.PCG64(width).random_raw(width) | np.uint64(1)
    residue_sums = np.zeros((_SEED_MASK_PERIOD, num_windows), np.uint64)
    for pos, weight in enumerate(weights):
        residue_sums[pos % _SEED_MASK_PERIOD] += words[pos : pos + num_windows] * weight
    unmasked_hashes = residue_sums.sum(axis=0)
    if not apply_masks:
        return [unmasked_hashes]
    seeds = [unmasked_hashes.copy() for _ in range(_SEED_MASK_PERIOD)]
    for mask, seed in enumerate(seeds):
        for offset in _MASKED_OFFSETS:
            seed -= residue_sums[(mask + offset) % _SEED_MASK_PERIOD]
    return seeds


def _build_window_batch(
    keys: pa.RecordBatch, words: np.ndarray, seeds: list, starts: np.ndarray, width: int
) -> pa.RecordBatch:
    def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
        offsets = np.arange(len(starts) + 1) * matrix.shape[1]
        return to_list_array(matrix.ravel().view(np.int64), offsets)

    window_words = matrix_to_lists(words[starts[:, None] + np.arange(width)])
    window_seeds = matrix_to_lists(
        np.column_stack([mask_seeds[starts] for mask_seeds in seeds])
    )
    return keys.append_column("words", window_words).append_column(
        "seeds", window_seeds
    )


def _merge_spans(windows: Column) -> Column:
    def build_contiguous_spans(positions: Column) -> Column:
        def make_gap_predicate(step: int):
            return lambda position, i: ~get(positions, i + step).eqNullSafe(
                position + step
            )

        return zip_with(
            F.filter(positions, make_gap_predicate(-1)),
            F.filter(positions, make_gap_predicate(1)),
            lambda first, last: named_struct(start=first, end=last + 1),
        )

    word_positions = flatten(
        transform(windows, lambda w: sequence(w["start"], w["end"] - 1))
    )
    return let(sort_array(array_distinct(word_positions)), build_contiguous_spans)
