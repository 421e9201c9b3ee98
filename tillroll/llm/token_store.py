"""On-disk token id storage, compressed per document with a shared zstandard dictionary.

Each document is a separate frame, so a loader can fetch any document with one read. The dictionary
improves the ratio for short documents, which compress poorly on their own. Directory layout:

``manifest.json``
    The dictionary, its SHA-256, the bytes per id and the end-of-document id. Written last.
``shards/*.bin``
    :data:`MAGIC`, the dictionary's SHA-256, then one checksummed frame of little-endian unsigned
    ids per document, sorted by ``doc_id``.
``index/``
    Parquet: each document's shard, byte offset, byte length and token offset within the shard.
``shard_index/``
    Parquet: each shard's file name and the total token count of the preceding shards.

Each task attempt writes a uniquely named file, which becomes visible only after Spark commits the
index rows that reference it. Failed or retried tasks therefore cannot corrupt the store.
"""

import base64
import hashlib
import json
import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length, spark_partition_id, xxhash64
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillroll.errors import TillrollError
from tillroll.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    sizes_to_offsets,
    to_list_array,
    split_by_size,
    slice_text_batches,
)
from tillroll.llm.chunks import ChunkEncoder, create_worker_cache
from tillroll.llm.corpus import sample_by_hash, text_or_empty
from tillroll.operators.joins import join_lookup
from tillroll.sources import filesystem

MAGIC = b"TOKZSTD1"
_SHORT_DOCUMENT_BYTES = 4_096
_CHUNKS_PER_RUN = 100
_INDEX_SCHEMA = "doc_id long, shard int, file string, offset long, length long, start long, n_tokens long"


@dataclass(frozen=True)
class Manifest:
    id_bytes: int
    end_id: int
    dictionary_sha256: str
    dictionary_base64: str

    def header(self) -> bytes:
        return MAGIC + bytes.fromhex(self.dictionary_sha256)

    def dictionary(self) -> zstandard.ZstdCompressionDict:
        content = base64.b64decode(self.dictionary_base64)
        if hashlib.sha256(content).hexdigest() != self.dictionary_sha256:
            raise ValueError("The store's dictionary does not match its hash.")
        return zstandard.ZstdCompressionDict(content)


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int = 0,
    dictionary_bytes: int = 64 * 1024,
    dictionary_documents: int = 2_000,
    level: int = 3,
) -> None:
    """Tokenize each document, append ``end_id`` and write a new token store to ``path``.

    ``tokenizer_json`` is a tokenizer serialized by the tokenizers library. No special tokens are
    added, and special-token strings in the input are encoded as ordinary text. ``path`` must not
    exist and must be accessible to PyArrow on every executor. The dictionary is trained on a
    hash-based sample of at most ``dictionary_documents`` short documents, and is empty if there
    are too few; it only affects the compression ratio.

    Every row is stored, including duplicates. Null or empty text is stored as just ``end_id``.
    Null document ids sort first, and ties are broken by text hash. Only ``doc_id`` and ``text``
    are read. Empty input produces an empty store. The text is shuffled once, and each shuffle
    partition becomes one shard.
    """
    spark = docs.sparkSession
    if filesystem.exists(spark, path):
        raise TillrollError(f"{path} already exists.")
    root = filesystem.qualify_path(spark, path)
    max_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_bytes = 2 if max_id < 2**16 else 4
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer_json)
    cache = create_worker_cache(spark)

    def to_bytes(texts: pa.Array) -> pa.Array:
        if not cache.value:
            cache.value["encode"] = make_text_encoder(
                Tokenizer.from_str(tokenizer_bc.value)
            )
        return _serialize_ids(cache.value["encode"](texts), end_id, id_bytes)

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    dictionary = _train_dictionary(
        texts, to_bytes, dictionary_bytes, dictionary_documents
    )
    digest = hashlib.sha256(dictionary).hexdigest()
    encoded = base64.b64encode(dictionary).decode()
    manifest = Manifest(id_bytes, end_id, digest, encoded)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is not None:
            yield from _write_shard(
                chain([first], batches), root, manifest, to_bytes, level
            )

    # The input partition id is only a salt, to spread large groups of duplicate rows over shards.
    tiebreakers = {"text_hash": xxhash64("text"), "task": spark_partition_id()}
    sorted_df = (
        texts.withColumns(tiebreakers)
        .orderBy("doc_id", *tiebreakers)
        .drop(*tiebreakers)
    )
    sorted_df.mapInArrow(write_shard, _INDEX_SCHEMA).write.parquet(f"{root}/index")

    shards = (
        _read_index(spark, root)
        .groupBy("shard", "file")
        .agg(F.sum("n_tokens").alias("ids"))
    )
    ids_before = F.sum("ids").over(Window.orderBy("shard")) - col("ids")
    shards.withColumn("ids_before", ids_before).write.parquet(f"{root}/shard_index")
    filesystem.create_file_atomically(
        spark, f"{root}/manifest.json", json.dumps(asdict(manifest))
    )


def read_token_store(
    spark: SparkSession,
    path: str,
    doc_ids: list[int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read documents as ``doc_id, start, n_tokens, ids``, optionally filtered to ``doc_ids``.

    ``start`` is the document's global token offset. ``ids`` is an array or, if ``packed``, a binary
    value of little-endian unsigned 32-bit integers. Only the requested frames are read. The read
    fails on a corrupt frame or a shard written with a different dictionary.
    """
    root = filesystem.qualify_path(spark, path)
    manifest = Manifest(
        **json.loads(filesystem.read_text(spark, f"{root}/manifest.json"))
    )
    index = _read_index(spark, root)
    if doc_ids is not None:
        index = index.filter(col("doc_id").isin(doc_ids))
    shards = spark.read.schema("shard int, ids_before long").parquet(
        f"{root}/shard_index"
    )
    entries = join_lookup(index, shards, "shard").withColumn(
        "start", expr("start + ids_before")
    )

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in split_by_size(batch["n_tokens"].to_numpy(), SLICE_BYTES):
                rows = batch[span]
                ids = _read_ids(rows, root, manifest)
                offsets = sizes_to_offsets(rows["n_tokens"])
                column = (
                    to_binary_array(ids, offsets)
                    if packed
                    else to_list_array(ids, offsets)
                )
                yield rows.select(["doc_id", "start", "n_tokens"]).append_column(
                    "ids", column
                )

    # The index is tiny relative to the data it references, so force one partition per shard.
    by_shard = entries.repartitionById(max(shards.count(), 1), "shard")
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return by_shard.sortWithinPartitions("shard", "offset").mapInArrow(
        read_frames, schema
    )


def make_text_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.ListArray]:
    """Build a text-to-ids encoder. Plain byte-level tokenizers encode each distinct word once."""
    # Spark allocates one core per task.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(inputs: list, **options) -> list[list[int]]:
        encodings = tokenizer.encode_batch_fast(
            inputs, add_special_tokens=False, **options
        )
        return [encoding.ids for encoding in encodings]

    if not _supports_chunking(tokenizer):
        return lambda texts: pa.array(encode(texts.to_pylist()), pa.list_(pa.int32()))

    # Each character of a byte-level token is one input byte, so token lengths locate chunk ends.
    vocabulary = tokenizer.get_vocab()
    token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode_chunks(chunks: list[str]) -> pa.ListArray:
        ids = np.fromiter(
            chain.from_iterable(encode(_coalesce_chunks(chunks))), np.int32
        )
        chunk_bounds = sizes_to_offsets(pc.binary_length(pa.array(chunks, pa.string())))
        return to_list_array(
            ids, np.searchsorted(sizes_to_offsets(token_bytes[ids]), chunk_bounds)
        )

    return ChunkEncoder(encode_chunks)


def _coalesce_chunks(chunks: list[str]) -> list[str]:
    """Concatenate adjacent chunks where the tokenizer is guaranteed to split them again."""
    starts = [
        i
        for i, chunk in enumerate(chunks)
        if i % _CHUNKS_PER_RUN == 0 or chunk[0] != " " or not chunk[1:2].isalnum()
    ]
    return [
        "".join(chunks[start:end]) for start, end in pairwise([*starts, len(chunks)])
    ]


def _supports_chunking(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not getattr(tokenizer.model, "continuing_subword_prefix", None)
        and not getattr(tokenizer.model, "end_of_word_suffix", None)
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _serialize_ids(ids: pa.ListArray, end_id: int, id_bytes: int) -> pa.Array:
    sizes = pc.list_value_length(ids).to_numpy()
    flat_ids = np.insert(
        ids.flatten().to_numpy().astype(f"<u{id_bytes}"), np.cumsum(sizes), end_id
    )
    return to_binary_array(flat_ids, sizes_to_offsets(sizes + 1))


def _train_dictionary(
    texts: DataFrame, to_bytes: Callable, size: int, max_docs: int
) -> bytes:
    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"ids": to_bytes(rows["text"])})
            for rows in slice_text_batches(batches)
        )

    short_texts = texts.select("text").filter(
        octet_length("text") <= _SHORT_DOCUMENT_BYTES
    )
    sample = sample_by_hash(short_texts, max_docs).mapInArrow(serialize, "ids binary")
    examples = sorted(sample.toArrow()["ids"].to_pylist())
    try:
        return zstandard.train_dictionary(size, examples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    root: str,
    manifest: Manifest,
    to_bytes: Callable[[pa.Array], pa.Array],
    level: int,
) -> Iterator[pa.RecordBatch]:
    shard_id = TaskContext.get().partitionId()
    name = f"{shard_id:06d}-{uuid.uuid4().hex}.bin"
    compressor = zstandard.ZstdCompressor(
        level, manifest.dictionary(), write_checksum=True
    )
    fs, folder = _resolve_shard_folder(root)
    fs.create_dir(folder)
    with fs.open_output_stream(f"{folder}/{name}") as output:
        output.write(manifest.header())
        token_offset = 0
        for rows in slice_text_batches(batches):
            payloads = to_bytes(rows["text"]).to_pylist()
            frames = list(map(compressor.compress, payloads))
            offsets = output.tell() + sizes_to_offsets(list(map(len, frames)))
            starts = (
                token_offset
                + sizes_to_offsets(list(map(len, payloads))) // manifest.id_bytes
            )
            output.write(b"".join(frames))
            token_offset = starts[-1]
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "shard": np.full(len(rows), shard_id, np.int32),
                    "file": pa.repeat(name, len(rows)),
                    "offset": offsets[:-1],
                    "length": np.diff(offsets),
                    "start": starts[:-1],
                    "n_tokens": np.diff(starts),
                }
            )


def _read_ids(rows: pa.RecordBatch, root: str, manifest: Manifest) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor(manifest.dictionary())
    fs, folder = _resolve_shard_folder(root)
    locations = zip(*rows.select(["file", "length", "offset"]).to_pydict().values())
    payloads = []
    for name, group in groupby(locations, key=lambda loc: loc[0]):
        with fs.open_input_file(f"{folder}/{name}") as shard:
            if shard.read(len(manifest.header())) != manifest.header():
                raise ValueError(
                    f"The shard {name} was not written with this store's dictionary."
                )
            payloads += map(
                decompressor.decompress, _read_frames(shard, [loc[1:] for loc in group])
            )
    if [len(ids) // manifest.id_bytes for ids in payloads] != rows[
        "n_tokens"
    ].to_pylist():
        raise ValueError("The store's index does not match its shards.")
    return np.frombuffer(b"".join(payloads), f"<u{manifest.id_bytes}").astype("<i4")


def _read_frames(
    shard: pa.NativeFile, byte_ranges: list[tuple[int, int]]
) -> Iterator[bytes]:
    """Yield the frame at each ``(length, offset)``, coalescing contiguous ranges into one read."""
    lengths, offsets = np.array(byte_ranges).T
    breaks = np.flatnonzero(offsets[1:] != (offsets + lengths)[:-1]) + 1
    for run_lengths, run_offsets in zip(
        np.split(lengths, breaks), np.split(offsets, breaks)
    ):
        block = shard.read_at(int(run_lengths.sum()), int(run_offsets[0]))
        for length, start in zip(run_lengths, run_offsets - run_offsets[0]):
            yield block[start : start + length]


def _read_index(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{root}/index")


def _resolve_shard_folder(root: str) -> tuple[FileSystem, str]:
    fs, path = FileSystem.from_uri(root.replace("s3a://", "s3://", 1))
    return fs, f"{path}/shards"
