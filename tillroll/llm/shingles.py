"""Word n-gram (shingle) sets and an inverted index of the n-grams they share.

Most n-grams in a corpus occur in only one text, and the rest come in long runs shared by the same
texts. A single shuffle of packed hashes identifies both cases. Unshared n-grams are dropped and
each run is aggregated into one weighted *token*, which greatly reduces the join input while
preserving overlap counts.

In a large corpus a set's n-grams all go to different tasks, so each must carry a set identifier.
To reduce shuffle size, set ids are encoded as compact numbers and restored after aggregation.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    conv,
    count,
    desc,
    explode,
    inline,
    lit,
    shiftright,
    size,
    substring,
)

from tillroll.llm.arrays import (
    to_binary_array,
    find_sorted,
    flatten_to_bytes,
    to_list_array,
    mark_run_starts,
    slice_text_batches,
    hash_windows,
    hash_words,
)
from tillroll.llm.corpus import ROW_KEY_TYPE, select_keyed_texts
from tillroll.sources.scratch import materialize

SHINGLES_PER_TASK = 2_000_000
# An n-gram outside the top million cannot account for more than a millionth of all occurrences.
_MAX_HOT_SHINGLES = 1_000_000
# Widen set numbers by one byte if more sets than this are expected to collide.
_EXPECTED_COLLISIONS = 250_000
_SETS_SCHEMA = (
    f"row {ROW_KEY_TYPE}, set_id binary, n_shingles long, "
    "repeats array<struct<shingle: long, sets: long>>"
)
_POSTINGS_SCHEMA = "bucket int, owners binary, shingles binary"
_TOKENS_SCHEMA = "number long, token long, frequency long, weight long"


@dataclass(frozen=True)
class _SetNumbers:
    """Maps each set id to a unique ``width``-byte number that any task can compute locally.

    The number is the id's last ``width`` bytes shifted right by one bit. Colliding sets are
    assigned ``spare`` numbers from the upper half of the range.
    """

    width: int
    spare: dict[bytes, int]

    @classmethod
    def among(cls, sets: DataFrame, max_sets: int) -> "_SetNumbers":
        """Build the mapping for a ``set_id`` column with at most ``max_sets`` distinct values."""
        capacity = max(max_sets, max_sets**2 // _EXPECTED_COLLISIONS)
        width = min(capacity.bit_length() // 8 + 1, 7)
        id_suffix = conv(F.hex(substring("set_id", -width, width)), 16, 10).cast("long")
        colliding_ids = (
            sets.groupBy(shiftright(id_suffix, 1))
            .agg(collect_set("set_id").alias("set_ids"))
            .filter(size("set_ids") > 1)
            .select(explode("set_ids"))
            .toArrow()
        )
        spare = enumerate(sorted(colliding_ids.column(0).to_pylist()), 256**width // 2)
        return cls(width, {set_id: number for number, set_id in spare})

    def of(self, set_ids: Iterable[bytes]) -> np.ndarray:
        numbers = (
            self.spare.get(set_id, int.from_bytes(set_id[-self.width :], "big") >> 1)
            for set_id in set_ids
        )
        return np.fromiter(numbers, np.int64)

    def packed(self, numbers: np.ndarray) -> np.ndarray:
        number_bytes = (
            numbers.astype("<i8").view(np.uint8).reshape(-1, 8)[:, : self.width]
        )
        return number_bytes.flatten().view(f"V{self.width}")

    def unpacked(self, buffer: bytearray) -> np.ndarray:
        number_bytes = np.frombuffer(buffer, np.uint8).reshape(-1, self.width)
        return np.pad(number_bytes, ((0, 0), (0, 8 - self.width))).ravel().view("<i8")


def index_shingles(
    docs: DataFrame, width: int, shingles_per_task: int = SHINGLES_PER_TASK
) -> tuple[DataFrame, DataFrame]:
    """Return each row's shingle set metadata and the tokens each distinct set shares with others.

    The first DataFrame has ``row, set_id, n_shingles, number``, with a null id for an empty set.
    The second has ``number, token, frequency, weight``: the set contains ``weight`` n-grams that
    all occur in the same ``frequency`` sets. A token may span several rows, whose weights add up.

    The texts are scanned twice. The first scan sizes the shuffle and finds hot n-grams that would
    skew a task. The second partitions hot n-grams by set, and all others by their own hash.
    """
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    sets = materialize(
        texts.mapInArrow(lambda batches: _describe_sets(batches, width), _SETS_SCHEMA)
    )
    n_shingles, n_sets = sets.agg(
        coalesce(F.sum("n_shingles"), lit(0)), count("set_id")
    ).first()
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(shuffle_partitions, ceil(n_shingles / shingles_per_task))

    hot_shingles = (
        sets.select(inline("repeats"))
        .groupBy("shingle")
        .agg(F.sum("sets").alias("sets"))
        .filter(col("sets") > n_shingles / n_buckets / 10)
        .orderBy(desc("sets"), "shingle")
        .limit(_MAX_HOT_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    hot_bc = spark.sparkContext.broadcast(
        [column.to_numpy() for column in hot_shingles.columns]
    )
    numbering_bc = spark.sparkContext.broadcast(_SetNumbers.among(sets, n_sets))

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _partition_postings(
            batches, width, n_buckets, numbering_bc.value, hot_bc.value[0]
        )

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _aggregate_postings(batches, numbering_bc.value, *hot_bc.value)

    @arrow_udf("long")
    def encode_set_ids(set_ids: pa.Array) -> pa.Array:
        set_numbers = numbering_bc.value.of(set_ids.fill_null(b"").to_pylist())
        return pa.array(
            set_numbers, mask=set_ids.is_null().to_numpy(zero_copy_only=False)
        )

    postings = texts.select("text").mapInArrow(partition_batches, _POSTINGS_SCHEMA)
    tokens = postings.repartitionById(n_buckets, "bucket").mapInArrow(
        aggregate_batches, _TOKENS_SCHEMA
    )
    return sets.drop("repeats").withColumn("number", encode_set_ids("set_id")), tokens


def build_shingle_sets(
    texts: pa.Array, width: int
) -> Iterator[tuple[bytes | None, np.ndarray]]:
    """Yield each text's set id and sorted, distinct n-gram hashes.

    A non-blank text with fewer than ``width`` words produces a single n-gram.
    """
    word_hashes, offsets = hash_words(texts)
    window_hashes = hash_windows(word_hashes, width)
    for start, end in pairwise(offsets.tolist()):
        if end - start >= width:
            shingles = window_hashes[start : end - width + 1]
        else:
            shingles = hash_windows(word_hashes[start:end], max(end - start, 1))
        shingles = np.sort(shingles.view(np.int64))
        shingles = shingles[mark_run_starts(shingles)]
        # Sets are content-addressed: the id is the set's size followed by 96 bits of its hash.
        set_id = (
            len(shingles).to_bytes(4, "big") + xxhash.xxh3_128_digest(shingles)[:12]
        )
        yield set_id if len(shingles) else None, shingles


def _describe_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each row's set id and shingle count.

    The first row of each batch slice also carries the counts of n-grams shared within that slice.
    """
    for batch in slice_text_batches(batches):
        sets = list(build_shingle_sets(batch["text"], width))
        shingles, counts = np.unique(
            np.concatenate([*dict(sets).values()]), return_counts=True
        )
        repeat_columns = [shingles[counts > 1], counts[counts > 1]]
        repeats = pa.StructArray.from_arrays(repeat_columns, ["shingle", "sets"])
        yield pa.record_batch(
            {
                "row": batch["row"],
                "set_id": pa.array([set_id for set_id, _ in sets], pa.binary()),
                "n_shingles": pa.array([len(hashes) for _, hashes in sets], pa.int64()),
                "repeats": to_list_array(
                    repeats, np.append(0, np.full(len(batch), len(repeats)))
                ),
            }
        )


def _hash_set_numbers(numbers: np.ndarray) -> np.ndarray:
    """Return a unique, non-zero 64-bit hash for each set number (SplitMix64)."""
    bits = (numbers.view(np.uint64) + 1) * np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    return (bits ^ bits >> 31).view(np.int64)


def _partition_postings(
    batches: Iterator[pa.RecordBatch],
    width: int,
    n_buckets: int,
    numbering: _SetNumbers,
    hot_shingles: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Pack the n-grams and set numbers of unseen sets into one row per batch slice and bucket."""
    seen_ids: set[bytes | None] = {None}
    for batch in slice_text_batches(batches):
        new_sets = {
            set_id: hashes
            for set_id, hashes in build_shingle_sets(batch["text"], width)
            if set_id not in seen_ids
        }
        if not new_sets:
            continue
        seen_ids.update(new_sets)
        shingles = np.concatenate([*new_sets.values()])
        set_numbers = np.repeat(
            numbering.of(new_sets), [len(hashes) for hashes in new_sets.values()]
        )
        partition_keys = shingles.copy()
        is_hot = find_sorted(hot_shingles, shingles) >= 0
        partition_keys[is_hot] = _hash_set_numbers(set_numbers[is_hot])
        bucket_ids = (partition_keys.view(np.uint64) % n_buckets).astype(
            np.min_scalar_type(n_buckets)
        )

        order = np.argsort(bucket_ids, kind="stable")
        bucket_ids = bucket_ids[order]
        offsets = np.append(
            np.flatnonzero(mark_run_starts(bucket_ids)), len(bucket_ids)
        )
        yield pa.record_batch(
            {
                "bucket": bucket_ids[offsets[:-1]].astype(np.int32),
                "owners": to_binary_array(
                    numbering.packed(set_numbers[order]), offsets
                ),
                "shingles": to_binary_array(shingles[order], offsets),
            }
        )


def _unpack_postings(
    batches: Iterator[pa.RecordBatch], numbering: _SetNumbers
) -> tuple[np.ndarray, np.ndarray]:
    """Return a bucket's sorted n-grams and the corresponding set numbers."""
    buffers = {"owners": bytearray(), "shingles": bytearray()}
    for batch in batches:
        for name, buffer in buffers.items():
            buffer += flatten_to_bytes(batch[name])[0].data
    set_numbers = numbering.unpacked(buffers.pop("owners"))
    shingles = np.frombuffer(buffers.pop("shingles"), np.int64)

    # Deduplicate sets emitted by multiple tasks; each copy is the same ascending run of n-grams.
    is_run_start = mark_run_starts(set_numbers)
    is_run_start[1:] |= shingles[1:] <= shingles[:-1]
    run_starts = np.flatnonzero(is_run_start)
    is_first_run = np.zeros(len(run_starts), bool)
    is_first_run[np.unique(set_numbers[run_starts], return_index=True)[1]] = True
    keep_mask = np.repeat(is_first_run, np.diff(run_starts, append=len(set_numbers)))
    shingles = shingles[keep_mask]
    set_numbers = set_numbers[keep_mask]
    order = np.argsort(shingles)
    return shingles[order], set_numbers[order]


def _aggregate_postings(
    batches: Iterator[pa.RecordBatch],
    numbering: _SetNumbers,
    hot_shingles: np.ndarray,
    hot_frequencies: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Group shared n-grams into tokens keyed by the sum of their set hashes, weighted by count."""
    shingles, set_numbers = _unpack_postings(batches, numbering)
    starts = mark_run_starts(shingles)
    is_shared = ~(starts & np.roll(starts, -1)) | (
        find_sorted(hot_shingles, shingles) >= 0
    )
    shingles = shingles[is_shared]
    set_numbers = set_numbers[is_shared]
    starts = np.flatnonzero(starts[is_shared])

    set_counts = np.diff(starts, append=len(shingles))
    token = np.add.reduceat(_hash_set_numbers(set_numbers), starts)
    frequency = set_counts.copy()
    # This task sees only some of a hot n-gram's sets, so each hot n-gram remains a separate token.
    hot_idx = find_sorted(hot_shingles, shingles[starts])
    is_hot = hot_idx >= 0
    token[is_hot], frequency[is_hot] = (
        hot_shingles[hot_idx[is_hot]],
        hot_frequencies[hot_idx[is_hot]],
    )

    _, first_idx, counts = np.unique(token, return_index=True, return_counts=True)
    weight = np.zeros(len(token), np.int64)
    weight[first_idx] = counts
    shingle_idx = np.repeat(np.arange(len(token)), set_counts)
    output_idx = np.flatnonzero(weight[shingle_idx])
    output_idx = output_idx[np.argsort(set_numbers[output_idx], kind="stable")]
    for rows in np.array_split(output_idx, len(output_idx) // 100_000 + 1):
        yield pa.record_batch(
            {
                "number": set_numbers[rows],
                "token": token[shingle_idx[rows]],
                "frequency": frequency[shingle_idx[rows]],
                "weight": weight[shingle_idx[rows]],
            }
        )
