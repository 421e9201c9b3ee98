"""Test the SQL tokenizer against tiktoken, and the token store against the tokenizers library."""

import base64
import hashlib
import json
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    assert_rows,
    documents,
    prose,
)
from tests.support import session_settings, collect_tuples
from tillroll.errors import TillrollError
from tillroll.llm import bpe, queries
from tillroll.llm.chunks import SPLIT_PATTERN, read_vocabulary
from tillroll.llm.corpus import text_or_empty
from tillroll.llm.token_store import (
    read_token_store,
    make_text_encoder,
    write_token_store,
)
from tillroll.sources.literals import create_literal_df

TEXT_FRAGMENTS = [
    *" \n\t\r\x1f\x00\x85  　'.,-7½asdÉя漢あ😀́",
    "  ",
    "'ll",
    " the",
    "aaaa",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), min_size=20
)
SPECIAL_TOKEN_ROW = (1, "before<|endoftext|> after")


def build_reference_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def load_reference_tokenizer(name: str = queries.STORE_TOKENIZER):
    tokenizer = Tokenizer.from_str(read_vocabulary(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_file(queries.MULTILINGUAL_RANKS)


@pytest.fixture(scope="module")
def tiktoken_ids():
    lines = map(str.split, read_vocabulary(queries.MULTILINGUAL_RANKS).splitlines())
    encoding = build_reference_encoding(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def encoders(vocabulary, tiktoken_ids):
    store_encoder = make_text_encoder(
        Tokenizer.from_str(read_vocabulary(queries.STORE_TOKENIZER))
    )
    with duckdb.connect() as conn:
        sql_encoder = bpe.Codec(conn, vocabulary).encode
        yield [(sql_encoder, tiktoken_ids), (store_encoder, load_reference_tokenizer())]


@settings(max_examples=40, deadline=None, derandomize=True)
@given(TEXTS)
def test_chunked_encoding_matches_whole_text_encoding(encoders, texts):
    for encode, reference_encode in encoders:
        assert encode(pa.array(texts)).to_pylist() == list(map(reference_encode, texts))


def test_splitting_matches_tiktoken_across_unicode_versions():
    # "a" and "1" merge with the first byte of the next character within the same regex match.
    tokens = [
        prefix + bytes([byte]) for prefix in (b"", b"a", b"1") for byte in range(256)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    chars = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"a{char}\n1{char}\n" for char in chars[start : start + 64])
        for start in range(0, len(chars), 64)
    ]
    with duckdb.connect() as conn:
        actual = bpe.Codec(conn, bpe.Vocabulary.from_ranks(ranks)).encode(
            pa.array(texts)
        )
    expected = map(build_reference_encoding(ranks).encode_ordinary, texts)
    mismatches = [
        text[1]
        for text, expected_ids, actual_ids in zip(texts, expected, actual.to_pylist())
        if expected_ids != actual_ids
    ]
    assert not mismatches


def test_chunk_cache_size_is_bounded(vocabulary, tiktoken_ids, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_CHUNKS", 200)
    chunk_cache: dict = {}
    with duckdb.connect() as conn:
        codec = bpe.Codec(conn, vocabulary, chunk_cache)
        for text in [*map(prose, range(20)), prose(0), ""]:
            assert codec.encode(pa.array([text])).to_pylist() == [tiktoken_ids(text)]
            assert len(chunk_cache) < 270


def test_merges_follow_rank_then_position_in_short_and_long_words():
    # "aba" has a lower rank than its component "ab", and no merge produces "bbb".
    merged_tokens = [b"aba", b"aa", b"ab", b"ba", b"abab", b"bbb"]
    ranks = {
        token: rank
        for rank, token in enumerate([bytes([n]) for n in range(256)] + merged_tokens)
    }
    rng = np.random.default_rng(0)
    sizes = [*range(40), 256, 257, 900]
    texts = ["bbb", *("".join(rng.choice(["a", "b"], size)) for size in sizes)]
    with duckdb.connect() as conn:
        actual = bpe.Codec(conn, bpe.Vocabulary.from_ranks(ranks)).encode(
            pa.array(texts)
        )
    assert actual.to_pylist() == list(
        map(build_reference_encoding(ranks).encode_ordinary, texts)
    )


def test_edge_case_rows_round_trip(spark, vocabulary, tiktoken_ids):
    rows = [*EDGE_CASE_ROWS, SPECIAL_TOKEN_ROW]
    result_df = bpe.decode(
        bpe.encode(documents(spark, rows, "ids"), vocabulary), vocabulary
    )
    expected = [
        (doc_id, tiktoken_ids(text), (text or "").encode()) for doc_id, text in rows
    ]
    assert_rows(result_df, expected, "doc_id", "ids", "decoded")
    assert_extra_columns_preserved(result_df)


def test_unknown_ids_decode_to_null(spark, vocabulary):
    id_lists = [None, [], [0, None], [0, 999_999], [-1]]
    df = create_literal_df(spark, [(ids,) for ids in id_lists], "ids array<long>")
    assert (
        collect_tuples(bpe.decode(df, vocabulary), "decoded")
        == [(b"",)] * 2 + [(None,)] * 3
    )


def test_round_trip_query(spark, sample_dir, tiktoken_ids):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = tiktoken_ids(text)
        hash_inputs = (",".join(map(str, ids)), text)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    rows = collect_tuples(queries.read_table(spark, sample_dir), "doc_id", "text")
    assert_rows(
        queries.bpe_round_trip(spark, sample_dir),
        [build_expected_row(*row) for row in rows],
    )


def build_expected_store_rows(docs, encode, end_id: int = 0) -> list[tuple]:
    rows = collect_tuples(
        docs.orderBy("doc_id", xxhash64(text_or_empty())), "doc_id", "text"
    )
    id_lists = [[*encode(text), end_id] for _, text in rows]
    offsets = accumulate(map(len, id_lists), initial=0)
    return [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(rows, offsets, id_lists)
    ]


@pytest.mark.parametrize(
    "name, end_id", [("byte_bpe_50k.json", 0), ("word_bpe_49k.json", 70_000)]
)
def test_token_store_round_trips_edge_case_rows_in_order(spark, tmp_path, name, end_id):
    docs = documents(spark, [*EDGE_CASE_ROWS, SPECIAL_TOKEN_ROW], "task")
    store_path = f"{tmp_path}/a store"
    write_token_store(docs, store_path, read_vocabulary(name), end_id)
    assert_rows(
        read_token_store(spark, store_path),
        build_expected_store_rows(docs, load_reference_tokenizer(name), end_id),
    )
    with pytest.raises(TillrollError, match="already exists"):
        write_token_store(docs, store_path, read_vocabulary(name))


def test_dictionary_compression_shrinks_short_documents_and_allows_random_access(
    spark, tmp_path
):
    texts = [f"{prose(n % 7, 30)} {prose(100 + n, 5)}" for n in range(400)]
    docs = documents(spark, list(enumerate(texts)))
    tokenizer_json = read_vocabulary(queries.STORE_TOKENIZER)
    write_token_store(docs, f"{tmp_path}/with", tokenizer_json, dictionary_bytes=4_096)
    write_token_store(
        docs, f"{tmp_path}/without", tokenizer_json, dictionary_documents=0
    )
    dict_shard, no_dict_shard = (
        min(tmp_path.glob(f"{name}/shards/*.bin")) for name in ("with", "without")
    )
    assert dict_shard.stat().st_size < no_dict_shard.stat().st_size / 2
    manifest = json.loads((tmp_path / "with" / "manifest.json").read_text())
    assert dict_shard.read_bytes()[8:40].hex() == manifest["dictionary_sha256"]

    # Corrupt the last frame and simulate a failed task's orphaned file next to the shard.
    dict_shard.write_bytes(dict_shard.read_bytes()[:-4] + b"oops")
    dict_shard.with_name("000000-lost.bin").write_bytes(b"half written")
    (row,) = collect_tuples(
        read_token_store(spark, f"{tmp_path}/with", doc_ids=[7]), "ids"
    )
    assert row == ([*load_reference_tokenizer()(texts[7]), 0],)
    with pytest.raises(Exception, match="checksum"):
        read_token_store(spark, f"{tmp_path}/with").collect()
    no_dict_shard.write_bytes(dict_shard.read_bytes())
    with pytest.raises(Exception, match="this store's dictionary"):
        read_token_store(spark, f"{tmp_path}/without").collect()


def test_stored_tokens_query(spark, sample_dir):
    store_rows = build_expected_store_rows(
        queries.read_table(spark, sample_dir), load_reference_tokenizer()
    )
    expected = [
        (*row, zlib.crc32(np.array(ids, "<u4").tobytes())) for *row, ids in store_rows
    ]
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(spark, no_coalesce_conf):
        assert_rows(queries.stored_tokens(spark, sample_dir), expected)
