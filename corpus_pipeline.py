"""Filter, deduplicate, decontaminate and tokenize a raw text corpus.

Each stage takes a session, the previous stage's output, and the data directory. Its result is
checkpointed to shared scratch space as Parquet and read back, so losing an executor only requires
recomputing the current stage. All stages except the last preserve their input columns, including
any extra ones. Every stage returns an empty result for empty input.

Run it as ``python corpus_pipeline.py DATA_DIR OUTPUT``, or through ``spark-submit``.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct

from tillroll.llm import bpe
from tillroll.llm.corpus import text_or_empty
from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.jaccard import drop_near_duplicates
from tillroll.llm.line_dedup import drop_shared_lines
from tillroll.llm.quality_rules import fit_profiles, filter_by_quality
from tillroll.llm.queries import MULTILINGUAL_RANKS, read_table
from tillroll.session import build_session
from tillroll.sources.scratch import (
    materialize,
    release_scratch,
    temporarily_materialized,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the row-level quality rules, including null and empty texts."""
    return filter_by_quality(docs, fit_profiles(docs))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents and recompute ``n_chars``.

    A shared line is kept only under the lowest ``doc_id`` that contains it. No rows are dropped,
    even if all their lines are removed. Null text stays null.
    """
    # Nest the input columns in a struct so they cannot collide with the operator's count columns.
    packed = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("own")
    )
    cleaned = col("own").withField("text", col("text"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withField("n_chars", length("text").cast("long"))
    return drop_shared_lines(packed).select(cleaned.alias("own")).select("own.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id per near-duplicate cluster. Blank texts are not clustered."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a passage from the ``benchmark`` table. Blank texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids`` and ``n_tokens``. Null or empty text yields no tokens.

    ``round_trip`` indicates whether the ids decode back to the original bytes.
    """
    passthrough_cols = struct("*").dropFields("text").alias("own")
    vocabulary = bpe.Vocabulary.from_file(MULTILINGUAL_RANKS)
    encoded = (
        col("own")
        .withField("ids", col("ids"))
        .withField("n_tokens", size("ids").cast("long"))
        .withField("round_trip", col("decoded") == text_or_empty().cast("binary"))
    )
    tokenized_df = bpe.encode_and_decode(
        docs.select("text", passthrough_cols), vocabulary
    )
    return tokenized_df.select(encoded.alias("own")).select("own.*")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_shared_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table in ``sf_dir``."""
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    docs = read_table(spark, sf_dir)
    with ExitStack() as stack:
        for stage in upstream_stages:
            # Delete each stage's materialized input as soon as its output is written.
            with stack.pop_all():
                docs = stack.enter_context(
                    temporarily_materialized(stage(spark, docs, sf_dir))
                )
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the encoded documents, as Parquet"
    )
    args = parser.parse_args()
    with build_session() as spark:
        try:
            run(spark, args.data_dir).write.parquet(args.output)
        finally:
            release_scratch(spark)


if __name__ == "__main__":
    main()
