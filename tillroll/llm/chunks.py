"""Chunk-level caching that lets byte-level BPE tokenizers encode each distinct word once.

These tokenizers pre-tokenize text with :data:`SPLIT_PATTERN` and never merge across the resulting
boundaries. Some boundaries can be detected from just two adjacent bytes. Splitting there produces
*chunks*, mostly single words, whose concatenated ids exactly match those of the full text. Most
chunks are already in the worker's cache.
"""

import os
import string
from collections.abc import Callable
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from tillroll.llm.arrays import to_binary_array, flatten_to_bytes, to_list_array

# The pre-tokenization pattern used by common byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_VOCABULARY_BYTES = 64 * 1024 * 1024

_LETTERS = frozenset(string.ascii_letters.encode())
# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = frozenset(b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3")


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """Read a vocabulary file from ``folder`` or ``$TOKENIZER_DIR``, unless ``name`` is absolute.

    The content is broadcast, so the file is only needed on the driver and its size is limited.
    """
    path = (
        Path(name)
        if os.path.isabs(name)
        else Path(folder or os.environ["TOKENIZER_DIR"], name)
    )
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to be a tokenizer's vocabulary.")
    return path.read_text(encoding="utf-8")


def create_worker_cache(spark: SparkSession) -> Broadcast:
    """Broadcast an empty dict to give each Python worker a cache that persists across tasks."""
    return spark.sparkContext.broadcast({})


class ChunkEncoder:
    """Caching text encoder that calls ``encode`` only for chunks missing from ``cache``.

    The cache holds about ``capacity`` chunks, at roughly 150 bytes each.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], pa.ListArray],
        cache: dict | None = None,
        capacity: int = 800_000,
    ):
        self._encode, self._capacity = encode, capacity
        self._known: dict[bytes, bytes] = {} if cache is None else cache

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        chunks, text_offsets = split_into_chunks(texts)
        dict_array = chunks.dictionary_encode()
        unique_chunks = dict_array.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = np.fromiter(
            map(self._known.get, unique_chunks), object, len(unique_chunks)
        )
        cache_misses = np.flatnonzero(~packed_ids.astype(bool))
        packed_ids[cache_misses] = self._learn(unique_chunks[cache_misses])
        data, offsets = flatten_to_bytes(
            pa.array(packed_ids, pa.binary()).take(dict_array.indices)
        )
        return to_list_array(data.view(np.int32), offsets[text_offsets] // 4)

    def _learn(self, chunks: np.ndarray) -> np.ndarray:
        """Encode and cache new chunks, returning each chunk's ids as packed int32 bytes."""
        ids = self._encode(list(map(bytes.decode, chunks)))
        offsets = ids.offsets.to_numpy()
        packed_ids = to_binary_array(ids.flatten().to_numpy(), offsets - offsets[0])
        packed_ids = packed_ids.to_numpy(zero_copy_only=False)
        if len(self._known) > self._capacity:
            # Evict the newest entries, since frequent words tend to be cached first.
            for chunk in list(
                islice(reversed(self._known), self._capacity // 8 + len(chunks))
            ):
                del self._known[chunk]
        self._known.update(zip(chunks, packed_ids))
        return packed_ids


def split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all chunks in order, and each text's offsets into it.

    Texts are split between an ASCII letter and a following ASCII non-letter, and before a space
    followed by non-whitespace. No match of :data:`SPLIT_PATTERN` crosses either boundary.
    """
    data, text_offsets = flatten_to_bytes(texts)
    is_letter = _is_in(data, _LETTERS)
    maybe_whitespace = _is_in(data, _WHITESPACE_LEAD_BYTES)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & ~maybe_whitespace[1:]
    is_boundary[text_offsets[1:] - 1] = False
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, chunk_offsets), np.searchsorted(
        chunk_offsets, text_offsets
    )


def concatenate_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``group_offsets``."""
    offsets = lists.offsets.to_numpy()
    return to_list_array(pc.list_flatten(lists), offsets[group_offsets] - offsets[0])


def _is_in(data: np.ndarray, byte_values: frozenset[int]) -> np.ndarray:
    lookup_table = bytes(byte in byte_values for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)
