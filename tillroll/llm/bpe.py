"""Byte-level BPE as recursive SQL, run by an embedded DuckDB inside each Spark task.

A word starts as one row per byte. Each iteration joins adjacent tokens to the merge table and
merges the word's leftmost lowest-ranked pair, until no mergeable pair remains. The token ids match
tiktoken's output for the same ranks. No shuffle is required.
"""

import base64
import heapq
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col

from tillroll.llm.arrays import (
    sizes_to_offsets,
    flatten_to_bytes,
    to_list_array,
    split_by_size,
    slice_text_batches,
)
from tillroll.llm.chunks import (
    SPLIT_PATTERN,
    ChunkEncoder,
    concatenate_lists,
    read_vocabulary,
    create_worker_cache,
)
from tillroll.llm.corpus import text_or_empty, with_struct_fields

# Each row holds a token and its right neighbour. A merge's rank is also the merged token's id. The
# rank and both positions are packed into one integer, so min() selects the next pair to merge. A
# word has converged once none of its pairs are in the merge table.
MERGE_SQL = """
WITH RECURSIVE state(word, position, token, next_position, next_token, final) AS (
    SELECT word, position, token, position + 1, next_token, false FROM symbols
    UNION ALL (
        WITH lowest AS (
            SELECT word, min((merged::BIGINT * 1048576 + position) * 1048576 + next_position) best
            FROM state JOIN merges ON pair = token * 4294967296 + next_token
            WHERE NOT final
            GROUP BY word
        ), chosen AS (
            SELECT word, (best >> 40)::INT AS merged,
                   (best >> 20 & 1048575)::INT AS head, (best & 1048575)::INT AS tail
            FROM lowest
        )
        SELECT word, if(position = tail, head, position), if(position = tail, merged, token),
               next_position, if(next_position = head, merged, next_token), merged IS NULL
        FROM state LEFT JOIN chosen USING (word)
        WHERE NOT final AND position IS DISTINCT FROM head
    )
)
SELECT word, token FROM state WHERE final ORDER BY position
"""

# Sorting costs more than joining, so each row holds several consecutive ids. A document's last row
# is padded with an id that decodes to empty bytes.
_IDS_PER_ROW, _FILLER, _UNKNOWN = 8, -1, -2
_ID_COLUMNS = [f"id{slot}" for slot in range(_IDS_PER_ROW)]
DECODE_SQL = f"""
WITH spelled AS (
    SELECT document, position, {" || ".join(f"of_{slot}.hex" for slot in _ID_COLUMNS)} AS hex
    FROM ids
    {" ".join(f"LEFT JOIN vocabulary AS of_{slot} ON of_{slot}.token = {slot}" for slot in _ID_COLUMNS)}
)
SELECT document,
       if(count(hex) = count(*), unhex(string_agg(hex, '' ORDER BY position)), NULL) AS bytes
FROM spelled
GROUP BY document
"""

# The recursive query rescans the whole word for every merge, so it is quadratic in word length.
MAX_SQL_WORD_BYTES = 256
# Limits memory per query and keeps the positions in MERGE_SQL within 20 bits.
_ROWS_PER_QUERY = 250_000
# Smaller than the default chunk cache capacity, to leave worker memory for DuckDB.
_REMEMBERED_CHUNKS = 400_000
_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)


@dataclass(frozen=True)
class Vocabulary:
    """The token and merge tables of a BPE vocabulary.

    ``tokens`` maps each ``token`` to its ``bytes``, and ``merges`` maps each ``pair`` to its merged
    token. The ``unassigned`` letters and digits are treated as symbols during pre-tokenization.
    """

    tokens: pa.Table
    merges: pa.Table
    unassigned: str

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> "Vocabulary":
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte."
            )
        merges = {
            (ranks[token[:split]] << 32) + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        ids, merged_ids = (
            pa.array(list(d.values()), pa.int32()) for d in (ranks, merges)
        )
        return cls(
            pa.table({"token": ids, "bytes": pa.array(list(ranks), pa.binary())}),
            pa.table(
                {"pair": pa.array(list(merges), pa.int64()), "merged": merged_ids}
            ),
            _find_chars_unassigned_in_tiktoken(),
        )

    @classmethod
    def from_file(cls, name: str, directory: str | None = None) -> "Vocabulary":
        """Load a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        lines = map(str.split, read_vocabulary(name, directory).strip().splitlines())
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )


@cache
def _find_chars_unassigned_in_tiktoken() -> str:
    """Return letters and digits known to ``regex`` but not to tiktoken's older Unicode version."""
    is_alnum = regex.compile(r"[\p{L}\p{N}]").match
    alnum_chars = "".join(filter(is_alnum, map(chr, range(sys.maxunicode + 1))))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    # An encoding skips any characters that its pattern does not match.
    symbol_encoding = tiktoken.Encoding(
        "symbols",
        pat_str=r"[^\p{L}\p{N}]",
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    return bytes(symbol_encoding.encode_ordinary(alnum_chars)).decode()


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each text into an ``ids`` column, treating special tokens as ordinary text.

    Null or empty text yields an empty array. Only ``text`` is read. Other columns and duplicate
    rows are preserved, and empty input yields empty output.
    """

    def encode_batches(codec: Codec, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(codec.encode, slice_text_batches(batches))

    return docs.withColumn(
        "ids",
        _make_codec_udf(docs, vocabulary, encode_batches, "array<int>")(
            text_or_empty()
        ),
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` into a binary ``decoded`` column.

    A null or empty array yields empty bytes. An array containing a null or unknown id yields null.
    """

    def decode_batches(codec: Codec, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(codec.decode, batches)

    ids = coalesce(col("ids").cast("array<int>"), array())
    return df.withColumn(
        "decoded", _make_codec_udf(df, vocabulary, decode_batches, "binary")(ids)
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode`, using a single Python worker per task."""

    def round_trip_batches(
        codec: Codec, batches: Iterator[pa.Array]
    ) -> Iterator[pa.Array]:
        for ids in map(codec.encode, slice_text_batches(batches)):
            yield pa.StructArray.from_arrays(
                [ids, codec.decode(ids)], ["ids", "decoded"]
            )

    udf = _make_codec_udf(
        docs, vocabulary, round_trip_batches, "ids array<int>, decoded binary"
    )
    return with_struct_fields(docs, udf(text_or_empty()))


def _make_codec_udf(
    df: DataFrame, vocabulary: Vocabulary, run: Callable, return_type: str
) -> Callable[[Column], Column]:
    chunk_cache = create_worker_cache(df.sparkSession)

    @arrow_udf(return_type)
    def byte_pair_codec(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Spark allocates one core per task. Queries are small, so spilling to disk is disabled.
        with duckdb.connect(config={"threads": 1, "temp_directory": ""}) as conn:
            yield from run(Codec(conn, vocabulary, chunk_cache.value), batches)

    return byte_pair_codec


class Codec:
    """BPE encoder and decoder for a single Spark task."""

    def __init__(self, conn, vocabulary: Vocabulary, chunk_cache: dict | None = None):
        self._database = conn
        self._vocabulary = vocabulary
        conn.from_arrow(vocabulary.merges).create("merges")
        conn.from_arrow(vocabulary.tokens).select("token, hex(bytes) hex").create(
            "vocabulary"
        )
        conn.execute("INSERT INTO vocabulary VALUES (?, '')", [_FILLER])
        self._byte_tokens = self._look_up(
            pa.array([bytes([n]) for n in range(256)])
        ).to_numpy()
        self._unassigned = frozenset(vocabulary.unassigned)
        self._merges: dict[int, int] = {}
        self.encode = ChunkEncoder(self._encode_chunks, chunk_cache, _REMEMBERED_CHUNKS)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        sizes = pc.list_value_length(ids).to_numpy()
        decoded: list[bytes | None] = [b""] * len(ids)
        for span in split_by_size(sizes, _ROWS_PER_QUERY * _IDS_PER_ROW):
            flat_ids = ids[span].flatten().fill_null(_UNKNOWN).to_numpy()
            n_pad = -sizes[span] % _IDS_PER_ROW
            pad_positions = np.repeat(np.cumsum(sizes[span]), n_pad)
            padded = np.insert(
                np.where(flat_ids < 0, _UNKNOWN, flat_ids), pad_positions, _FILLER
            )
            doc_idx = np.arange(span.start, span.stop).repeat(
                (sizes[span] + n_pad) // _IDS_PER_ROW
            )
            id_columns = dict(zip(_ID_COLUMNS, padded.reshape(-1, _IDS_PER_ROW).T))
            columns = {
                "document": doc_idx,
                "position": np.arange(len(doc_idx)),
                **id_columns,
            }
            self._database.register("ids", pa.table(columns))
            for document, doc_bytes in self._database.execute(DECODE_SQL).fetchall():
                decoded[document] = doc_bytes
        return pa.array(decoded, pa.binary())

    def _split(self, chunk: str) -> list[str]:
        if chunk.isascii() or self._unassigned.isdisjoint(chunk):
            return _SPLIT_REGEX.findall(chunk)
        masked = "".join(
            "?" if character in self._unassigned else character for character in chunk
        )
        return [
            chunk[match.start() : match.end()]
            for match in _SPLIT_REGEX.finditer(masked)
        ]

    def _encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        matches = list(map(self._split, chunks))
        words = pa.array(
            list(chain.from_iterable(matches)), pa.binary()
        ).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return concatenate_lists(ids, sizes_to_offsets(list(map(len, matches))))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word by direct vocabulary lookup, falling back to byte-pair merging."""
        sizes = pc.binary_length(words).to_numpy()
        vocab_ids = self._look_up(words).fill_null(-1).to_numpy()
        word_indices = [np.flatnonzero(vocab_ids >= 0)]
        tokens = [vocab_ids[vocab_ids >= 0]]

        short_indices = np.flatnonzero((vocab_ids < 0) & (sizes <= MAX_SQL_WORD_BYTES))
        # Words of similar length converge together, so most queries avoid a long iteration tail.
        short_indices = short_indices[np.argsort(sizes[short_indices], kind="stable")]
        for span in split_by_size(sizes[short_indices], _ROWS_PER_QUERY):
            merged = self._merge_in_sql(words.take(short_indices[span]))
            word_indices.append(short_indices[span][merged["word"]])
            tokens.append(merged["token"])
        for index in np.flatnonzero((vocab_ids < 0) & (sizes > MAX_SQL_WORD_BYTES)):
            tokens.append(self._merge_long_word(words[index].as_py()))
            word_indices.append(np.full(len(tokens[-1]), index))

        word_idx = np.concatenate(word_indices)
        ids = np.concatenate(tokens)[np.argsort(word_idx, kind="stable")]
        return to_list_array(
            ids, sizes_to_offsets(np.bincount(word_idx, minlength=len(words)))
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        tokens = self._vocabulary.tokens
        return (
            tokens["token"].take(pc.index_in(words, tokens["bytes"])).combine_chunks()
        )

    def _merge_in_sql(self, words: pa.Array) -> dict[str, np.ndarray]:
        data, offsets = flatten_to_bytes(words)
        word_idx = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(offsets))
        tokens = self._byte_tokens[data]
        symbols = {
            "word": word_idx,
            "position": np.arange(len(data), dtype=np.int32),
            "token": tokens,
            "next_token": pa.array(
                np.roll(tokens, -1), mask=np.diff(word_idx, append=-1) != 0
            ),
        }
        self._database.register("symbols", pa.table(symbols))
        return self._database.execute(MERGE_SQL).fetchnumpy()

    def _merge_long_word(self, word: bytes) -> np.ndarray:
        """Apply the same merges as :data:`MERGE_SQL`, in the same order, using a min-heap."""
        if not self._merges:
            self._merges = dict(zip(*self._vocabulary.merges.to_pydict().values()))
        tokens = [
            None,
            *self._byte_tokens[np.frombuffer(word, np.uint8)].tolist(),
            None,
        ]
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))

        def get_rank(pos: int) -> int | None:
            if tokens[pos] is None or tokens[next_pos[pos]] is None:
                return None
            return self._merges.get((tokens[pos] << 32) + tokens[next_pos[pos]])

        def get_mergeable_pairs(positions) -> list[tuple[int, int]]:
            return [
                (rank, pos) for pos in positions if (rank := get_rank(pos)) is not None
            ]

        heap = sorted(get_mergeable_pairs(range(1, len(word))))
        while heap:
            merged_id, pos = heapq.heappop(heap)
            if get_rank(pos) == merged_id:
                tokens[pos], tokens[next_pos[pos]] = merged_id, None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for pair in get_mergeable_pairs((prev_pos[pos], pos)):
                    heapq.heappush(heap, pair)
        return np.array([token for token in tokens if token is not None], np.int32)
