"""Small test corpora and assertion helpers. All text is synthetic."""

from collections import Counter
from collections.abc import Sequence
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import collect_tuples
from tillroll.functions import quoted
from tillroll.llm.queries import get_reference_sql
from tillroll.sources.literals import create_literal_df

Rows = Sequence[tuple[int | None, str | None]]

_COMMON_WORDS = (
    "the of and to a in is that it for was on with as by be this are at from".split()
)
# Names that collide with the operators' internal columns, plus one that needs quoting.
_EXTRA_COLUMNS = [
    "row",
    "_row",
    "_found",
    "_fields",
    "_key_hash",
    "position",
    "count",
    "own",
    "a.b",
]


def prose(seed: int, words: int = 60) -> str:
    """Generate synthetic sentences in which about a third of the words are English stop words."""
    rng = Random(seed)

    def make_word() -> str:
        if rng.random() < 0.35:
            return rng.choices(_COMMON_WORDS, [1 / rank for rank in range(1, 21)])[0]
        return "".join(
            rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(3)
        )

    sentences = (
        " ".join(make_word() for _ in range(min(10, words - i)))
        for i in range(0, words, 10)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


# Nulls, blank and very long texts, a duplicate row, and a duplicate id with different texts.
EDGE_CASE_ROWS: Rows = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\v\f"),
    (904, prose(904, 120_000)),
    (905, "x" * 200_000),
    (906, prose(906)),
    (906, prose(906)),
    (907, prose(907)),
    (907, prose(908)),
    (None, prose(909)),
    (None, None),
    (-910, "Ünï cödé 😀 \x00 漢字 \r\nİ\x1f"),
]


def documents(spark: SparkSession, rows: Rows, *conflicting_cols: str) -> DataFrame:
    """Build a multi-partition ``doc_id, text`` DataFrame.

    Adds a null ``lang`` and extra columns that exercise name collisions and quoting.
    """
    extra_cols = {name: lit("extra") for name in (*_EXTRA_COLUMNS, *conflicting_cols)}
    df = create_literal_df(spark, rows, "doc_id long, text string").repartition(3)
    return df.withColumns({"lang": lit(None).cast("string"), **extra_cols})


def assert_extra_columns_preserved(result: DataFrame) -> None:
    assert len(set(result.columns)) == len(result.columns)
    assert set(collect_tuples(result, *map(quoted, _EXTRA_COLUMNS))) == {
        ("extra",) * len(_EXTRA_COLUMNS)
    }


def assert_rows(result: DataFrame, expected_rows: Sequence[tuple], *columns) -> None:
    """Assert that ``result`` has exactly the expected rows, in any order. Values may be lists."""
    actual, expected = (
        Counter(map(repr, rows))
        for rows in (collect_tuples(result, *columns), expected_rows)
    )
    extra, missing = (
        [row[:300] for row in rows] for rows in (actual - expected, expected - actual)
    )
    assert not extra and not missing, f"unexpected {extra[:3]}, missing {missing[:3]}"


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        return conn.sql(get_reference_sql(query_name)).to_arrow_table()
