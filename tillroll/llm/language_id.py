"""Compression-based language identification using one PPM model per language.

Each language has a byte-level context tree for prediction by partial matching (Cleary and Witten,
1984), with Moffat's escape method C and full exclusion. Counts are frozen after training, so a
byte's code length depends only on the few preceding bytes. Each task can therefore compute the
code length of each distinct n-gram once and sum the results per document.

An n-gram is packed into one integer: a leading 1 followed by its bytes. Dropping the last byte
gives its context.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, broadcast, col, desc, explode, when

from tillroll.llm.arrays import (
    find_sorted,
    flatten_to_bytes,
    mark_run_starts,
    slice_text_batches,
)
from tillroll.llm.corpus import text_or_empty, with_struct_fields
from tillroll.sources.scratch import temporarily_materialized

UNDETERMINED = "und"
# Pads the context before the start of a text. This byte never occurs in valid UTF-8.
_PADDING = 0xFF


class ContextTree:
    """N-gram counts for one language. ``grams`` must be sorted and include all their suffixes."""

    def __init__(self, order: int, grams: np.ndarray, counts: np.ndarray):
        context_starts = np.flatnonzero(mark_run_starts(grams >> 8))
        suffixes = np.zeros_like(grams)
        for length in range(2, order + 2):
            length_mask = grams >> (8 * length) == 1
            suffixes[length_mask] = _get_ngram_suffix(grams[length_mask], length - 1)
        self.order = order
        self.grams = grams
        self.contexts = grams[context_starts] >> 8
        # Append a zero to each array so that unseen keys (index -1) resolve to 0.
        self.counts = np.append(counts, 0)
        self.totals = np.append(np.add.reduceat(counts, context_starts), 0)
        self.branches = np.append(np.diff(context_starts, append=len(grams)), 0)
        # Counts of each context's bytes in the next shorter context, excluded after an escape.
        excluded_counts = self.counts[find_sorted(grams, suffixes)]
        self.excluded = np.append(np.add.reduceat(excluded_counts, context_starts), 0)

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the bits needed to encode each full-length n-gram's last byte, escapes included."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        excluded = np.zeros(len(grams), np.int64)
        for length in range(self.order + 1, 0, -1):
            suffixes = _get_ngram_suffix(grams[pending], length)
            context = find_sorted(self.contexts, suffixes >> 8)
            count = self.counts[find_sorted(self.grams, suffixes)]
            escapes = self.branches[context]
            total = self.totals[context] - excluded + escapes
            # An unseen context has a zero total and is skipped without adding any bits.
            probability = np.maximum(
                np.where(count > 0, count, escapes), 1
            ) / np.maximum(total, 1)
            bits[pending] -= np.log2(probability)
            pending = pending[count == 0]
            excluded = self.excluded[context[count == 0]]
        bits[pending] += np.log2(256 - self.branches[0])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per language."""
        grams, offsets = _extract_byte_ngrams(texts, self.order)
        encoded = pa.array(grams).dictionary_encode()
        unique_grams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy()
        sort_order = np.argsort(unique_grams)
        gram_bits = np.empty(len(unique_grams))
        nonempty = np.flatnonzero(np.diff(offsets))
        bits = np.zeros((len(texts), len(self.trees)))
        for lang_index, tree in enumerate(self.trees.values()):
            gram_bits[sort_order] = tree.code_lengths(unique_grams[sort_order])
            bits[nonempty, lang_index] = np.add.reduceat(
                gram_bits[indices], offsets[nonempty]
            )
        return bits


def train_language_model(
    docs: DataFrame, order: int = 3, max_nodes: int = 2_000_000
) -> LanguageModel:
    """Train a model with contexts of up to ``order`` bytes on every ``text`` that has a ``lang``.

    Rows are not deduplicated. The model is sent to every executor, so it is capped at
    ``max_nodes`` n-grams, split evenly across languages. A tree that exceeds its budget has its
    rarest branches pruned, and the affected bytes back off to shorter contexts.
    """
    if not 0 <= order <= 6:
        raise ValueError(
            "The order must be from 0 to 6, so that an n-gram fits a long."
        )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for texts in slice_text_batches(
                    [batch["text"].filter(pc.equal(batch["lang"], lang))]
                ):
                    grams, counts = np.unique(
                        _extract_byte_ngrams(texts, order)[0], return_counts=True
                    )
                    columns = {
                        "lang": pa.repeat(lang, len(grams)),
                        "gram": grams,
                        "n": counts,
                    }
                    yield pa.record_batch(columns)

    labelled = docs.select(col("lang").cast("string"), "text").dropna()
    partial_counts = labelled.mapInArrow(count_ngrams, "lang string, gram long, n long")
    suffixes = [
        col("gram") % 256**length + 256**length for length in range(1, order + 2)
    ]
    nodes = _summed(
        _summed(partial_counts).withColumn("gram", explode(array(*suffixes)))
    )
    with temporarily_materialized(nodes) as materialized_nodes:
        table = (
            _prune_rare_nodes(materialized_nodes, max_nodes).toArrow().sort_by("gram")
        )

    trees = {}
    for lang in sorted(table["lang"].unique().to_pylist()):
        lang_nodes = table.filter(pc.equal(table["lang"], lang))
        trees[lang] = ContextTree(
            order, lang_nodes["gram"].to_numpy(), lang_nodes["n"].to_numpy()
        )
    return LanguageModel(order, trees)


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _prune_rare_nodes(nodes: DataFrame, max_nodes: int) -> DataFrame:
    """Prune each language at the lowest power-of-two count threshold that fits its node budget.

    An n-gram is never more frequent than its suffixes, so retaining it also retains them.
    """
    lang_budget = max_nodes // max(nodes.select("lang").distinct().count(), 1)
    banded = nodes.withColumn("band", F.length(F.bin("n")))
    running_total = F.sum("count").over(
        Window.partitionBy("lang").orderBy(desc("band"))
    )
    bands = banded.groupBy("lang", "band").count().withColumn("so_far", running_total)
    # Safe to broadcast: each retained band has at least one node, so at most max_nodes rows.
    retained_bands = broadcast(bands.filter(col("so_far") <= lang_budget))
    return banded.join(retained_bands, ["lang", "band"], "left_semi").drop("band")


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred``, with its ``score`` and ``bits_per_byte``.

    The prediction is the language with the shortest code length, with ties broken by name. The
    score is its posterior probability under a uniform prior. If the text is null or has no letters,
    or the model has no languages, the result is ``und`` with score 0 and null ``bits_per_byte``.

    Only ``text`` is read. Other columns and duplicate rows are preserved, and empty input produces
    empty output.
    """

    @arrow_udf("lang_pred string, score double, bits_per_byte double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_text_batches(batches):
            yield _predict_languages(texts, model)

    text_with_letters = when(text_or_empty().rlike(r"\p{L}"), col("text")).otherwise("")
    return with_struct_fields(docs, predict(text_with_letters))


def _predict_languages(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    byte_lengths = pc.binary_length(texts).to_numpy()
    bits = model.code_lengths(texts) if model.trees else np.zeros((len(texts), 1))
    has_prediction = (byte_lengths > 0) & bool(model.trees)
    min_bits = bits.min(axis=1)
    labels = pa.array([UNDETERMINED, *model.trees])
    columns = {
        "lang_pred": labels.take(np.where(has_prediction, bits.argmin(axis=1) + 1, 0)),
        "score": pa.array(
            has_prediction / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        ),
        "bits_per_byte": pa.array(
            min_bits / np.maximum(byte_lengths, 1), mask=~has_prediction
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _get_ngram_suffix(grams: np.ndarray, length: int) -> np.ndarray:
    return grams & (256**length - 1) | 256**length


def _extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte packed with its ``order`` preceding bytes, and the offsets of each text."""
    data, offsets = flatten_to_bytes(texts)
    starts = offsets[:-1][np.diff(offsets) > 0]
    gram_bytes = np.zeros((len(data), 8), np.uint8)
    for lag in range(order + 1):
        gram_bytes[:, lag] = data
        data = np.roll(data, 1)
        data[starts] = _PADDING
    gram_bytes[:, order + 1] = 1
    return gram_bytes.view("<i8").ravel(), offsets
