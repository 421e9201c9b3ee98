"""Shared executor-side helpers for converting Arrow text columns to NumPy bytes and word hashes."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillroll.llm.corpus import WHITESPACE

# Target amount of text that a task processes at a time. Larger documents are not split.
SLICE_BYTES = 2 * 1024 * 1024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split a sequence into contiguous slices whose sizes sum to about ``target_size``."""
    chunk_ids = (np.cumsum(sizes) - sizes) // target_size
    boundaries = [*np.flatnonzero(mark_run_starts(chunk_ids)).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def slice_text_batches(batches: Iterable, target_bytes: int = SLICE_BYTES) -> Iterator:
    """Split text arrays, or record batches with a ``text`` column, into size-bounded chunks."""
    for batch in batches:
        texts = batch["text"] if isinstance(batch, pa.RecordBatch) else batch
        for span in split_by_size(pc.binary_length(texts).to_numpy(), target_bytes):
            yield batch[span]


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Convert sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_sorted(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_values``, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == keys, indices, -1)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``values`` in a zero-copy Arrow binary array, split at the element ``offsets``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def hash_words(
    texts: pa.Array, separators: str = WHITESPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per ASCII-lowercased word, and each text's offsets into the hashes.

    Words are delimited by the ASCII ``separators``. Each distinct word is hashed only once.
    """
    data, offsets = flatten_to_bytes(pc.ascii_lower(texts))
    lookup_table = bytes(chr(byte) not in separators for byte in range(256))
    in_word = np.frombuffer(data.tobytes().translate(lookup_table), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
    words = to_binary_array(
        data[in_word], sizes_to_offsets(inclusive_ends + 1 - starts)
    ).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return hashes[words.indices.to_numpy()], np.searchsorted(starts, offsets)


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` word hashes, including those that span texts."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += hashes[offset : offset + num_windows]
    return window_hashes


def locate_windows(
    starts: np.ndarray, window_size: int, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each window fits within the text it starts in, and that text's index."""
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    return starts + window_size <= offsets[text_indices + 1], text_indices
