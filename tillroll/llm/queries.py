"""Predefined queries that run each corpus operator over a data folder's full ``documents`` table.

The folder contains ``documents.parquet`` and, for the queries that need them, ``labels.parquet``
and ``benchmark.parquet``. Every query returns one row per document. Large outputs such as texts and
token ids are reported as counts and digests; call the operator directly for the full values.

Queries expressible in SQL have a DuckDB reference implementation in ``sql/<query>.sql``, and the
tests compare the two.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tillroll.llm import bpe, pii
from tillroll.llm.chunks import read_vocabulary
from tillroll.llm.corpus import held_out, text_or_empty
from tillroll.llm.decontamination import find_contamination
from tillroll.llm.jaccard import JaccardJoin
from tillroll.llm.language_id import identify_language, train_language_model
from tillroll.llm.licenses import scan_licenses
from tillroll.llm.line_dedup import drop_shared_lines
from tillroll.llm.mentions import BASE_KINDS
from tillroll.llm.quality_classifier import score_quality, train_quality_model
from tillroll.llm.quality_rules import assess_quality, fit_profiles
from tillroll.llm.token_store import read_token_store, write_token_store
from tillroll.sources.scratch import create_scratch_folder

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
STORE_TOKENIZER = "byte_bpe_50k.json"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB reference SQL for the named query, or None if there is none."""
    sql_file = resources.files(__package__) / "sql" / f"{name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by five-word shingles at Jaccard similarity >= 0.75."""
    return JaccardJoin.of(read_table(spark, data_dir)).components()


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest of the base spans."""

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    docs = read_table(spark, data_dir)
    base_spans = F.filter("spans", lambda span: span["base"])
    return pii.mark_personal_data(docs, pii.bootstrap(docs)).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        (size("spans") - size(base_spans)).cast("long").alias("n_learned"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.from_file(MULTILINGUAL_RANKS)
    return bpe.encode_and_decode(read_table(spark, data_dir), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a token store and read back each document's offset, token count and checksum."""
    store_path = create_scratch_folder(spark, "tokens")
    write_token_store(
        read_table(spark, data_dir), store_path, read_vocabulary(STORE_TOKENIZER)
    )
    return read_token_store(spark, store_path, packed=True).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit language profiles on the corpus; return each document's counts, distances and verdict."""
    docs = read_table(spark, data_dir).select("doc_id", "text", "lang")
    return assess_quality(docs, fit_profiles(docs)).drop("text", "lang")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a rule ensemble fitted on the training split's labels."""
    docs = read_table(spark, data_dir)
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    return score_quality(docs, model, threshold=0.3).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with context trees fitted on the training split."""
    docs = read_table(spark, data_dir)
    return identify_language(
        docs, train_language_model(docs.filter(~held_out()))
    ).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and their positions."""
    return scan_licenses(read_table(spark, data_dir).select("doc_id", "text")).drop(
        "text"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return line counts and the remaining text's digest."""
    return drop_shared_lines(read_table(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, with the matching item ids and word spans."""
    docs = read_table(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    contamination = find_contamination(docs, benchmark)
    return contamination.select("doc_id", "contaminated", "item_ids", "word_spans")
