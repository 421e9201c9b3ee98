from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    assert_rows,
    run_reference_sql,
    documents,
)
from tests.support import assert_same_rows
from tillroll.llm import queries
from tillroll.llm.line_dedup import drop_shared_lines

COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def test_keeps_shared_line_only_for_lowest_doc_id(spark):
    rows = [
        (1, "Ten chars!\nnine char\nTen chars!\nÉlan of its own"),
        (2, " \tTEN CHARS!\r\nnine char\n\nélan of its own\nten chars!"),
        *[(3, "ten chars!")] * 2,
        (3, "another text\nten chars!"),
        (None, "ten chars!\nanother text\nits own"),
    ]
    expected = [
        (*rows[0], 4, 0),
        (2, "nine char\n\nélan of its own", 5, 2),
        *[(3, "", 1, 1)] * 2,
        (3, "another text", 2, 1),
        (None, "its own", 3, 2),
    ]
    assert_rows(drop_shared_lines(documents(spark, rows)), expected, *COLUMNS)


def test_threshold_counts_documents_not_line_occurrences(spark):
    rows = [(1, "twice\nthrice"), (2, "twice\ntwice\nthrice"), (3, "thrice")]
    result = drop_shared_lines(documents(spark, rows), min_documents=3, min_length=1)
    assert_rows(result, [rows[0], (2, "twice\ntwice"), (3, "")], "doc_id", "text")


def test_preserves_text_of_edge_case_rows(spark):
    long_text = "\n".join(f"line number {n}" for n in range(50_000))
    result = drop_shared_lines(
        documents(spark, [*EDGE_CASE_ROWS, (1, long_text), (2, long_text)], "n_lines")
    )
    unchanged = [
        (*row, (row[1] or "").count("\n") + 1, 0)
        for row in [*EDGE_CASE_ROWS, (1, long_text)]
    ]
    assert_rows(result, [*unchanged, (2, "", 50_000, 50_000)], *COLUMNS)
    assert_extra_columns_preserved(result)


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.deduplicated_lines(spark, sample_dir)
    assert_same_rows(result, run_reference_sql(sample_dir, "deduplicated_lines"))
