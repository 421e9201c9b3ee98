"""The corpus pipeline from end to end, and every query on empty tables."""

from functools import partial

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    prose,
)
from tests.support import collect_multiset, collect_tuples
from tillroll.llm import bpe, queries
from tillroll.session import run_and_collect_failures
from tillroll.sources import filesystem
from tillroll.sources.literals import create_literal_df
from tillroll.sources.scratch import materialize

FOOTER = "Subscribe to the newsletter today."
QUESTION = prose(77, 25)


@pytest.fixture
def folder_of(spark, tmp_path):
    def write(rows, benchmark=()) -> str:
        tables = {
            "documents": documents(spark, rows, "n_lines", "ids", "decoded").withColumn(
                "n_chars", length("text").cast("long")
            ),
            "benchmark": create_literal_df(
                spark, benchmark, "item_id long, text string"
            ),
            "labels": create_literal_df(spark, [], "doc_id long, quality int"),
        }
        for name, table in tables.items():
            table.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def test_each_stage_removes_what_it_should_and_nothing_else(spark, folder_of):
    rows = [
        (1, f"{prose(1, 150)}\n{FOOTER}"),
        (2, f"{FOOTER}\n{prose(2, 150)}"),
        (3, prose(3, 150).replace(" ", "$$$ ")),
        (4, f"{prose(1, 150)} And more."),
        (5, f"{prose(5, 100)} {QUESTION}"),
    ]
    folder = folder_of([*rows, *EDGE_CASE_ROWS], [(1, QUESTION)])
    docs = first = queries.read_table(spark, folder)
    removed = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == first.dtypes
        before, docs = docs, materialize(stage(spark, docs, folder))
        removed.append(
            {
                doc_id
                for (doc_id,) in collect_multiset(before, "doc_id")
                - collect_multiset(docs, "doc_id")
            }
        )
    assert removed == [{3, 901, 902, 903, 905, None, -910}, set(), {4, 906}, {5}, set()]

    assert set(collect_tuples(docs, "round_trip", "n_lines", "decoded")) == {
        (True, "extra", "extra")
    }
    assert_extra_columns_preserved(docs)
    vocabulary = bpe.Vocabulary.from_file(queries.MULTILINGUAL_RANKS)
    decoded = bpe.decode(docs.filter("doc_id < 3"), vocabulary)
    assert sorted(
        collect_tuples(decoded, "doc_id", col("decoded").cast("string"), "n_chars")
    ) == [
        (1, rows[0][1], len(rows[0][1])),
        (2, prose(2, 150), len(prose(2, 150))),
    ]


def test_a_run_keeps_one_stage_on_disk_at_a_time(spark, folder_of, monkeypatch):
    inputs, present = [], []

    def note_inputs(spark, docs, folder):
        inputs.append(docs.inputFiles()[0])
        present.append([filesystem.exists(spark, path) for path in inputs])
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("note_inputs", note_inputs)] * 4)
    result = corpus_pipeline.run(spark, folder_of([(1, "some text")]))
    assert collect_tuples(result, "doc_id", "text") == [(1, "some text")]
    assert present[-1] == [True, False, False, True]
    assert [filesystem.exists(spark, path) for path in inputs] == [
        True,
        False,
        False,
        False,
    ]


def test_empty_tables_give_empty_results(spark, folder_of):
    folder = folder_of([])
    jobs = [
        corpus_pipeline.run,
        queries.jaccard_components,
        queries.personal_data,
        queries.bpe_round_trip,
        queries.stored_tokens,
        queries.quality_verdicts,
        queries.quality_scores,
        queries.predicted_languages,
        queries.stated_licenses,
        queries.deduplicated_lines,
        queries.benchmark_overlaps,
    ]

    def rows_of(job) -> list:
        return job(spark, folder).collect()

    results = run_and_collect_failures(
        spark, {job.__name__: partial(rows_of, job) for job in jobs}
    )
    assert not any(results.values())
