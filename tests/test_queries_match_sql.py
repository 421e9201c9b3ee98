"""Tests that queries with a SQL equivalent match DuckDB on sample, edge-case and empty data."""

import re
from functools import partial

import pytest

from tests.support import assert_same_rows, expected, written_plans
from tillroll.queries import all_queries, get_equivalent_sql, loads
from tillroll.session import run_and_collect_failures

QUERIES = all_queries()
# Python may run on executors only to finalize JSON array files.
FORBIDDEN_PLAN_NODES = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|MapInArrow (?!join_into_arrays)"
)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_equivalent_sql(name)])
def test_query_matches_equivalent_sql(spark, sample_dir, awkward_dir, empty_dir, name):
    def check_query(data_dir: str) -> None:
        result_df = QUERIES[name](spark, data_dir)
        assert_same_rows(result_df, expected(data_dir, name))
        plans.append(result_df._jdf.queryExecution().executedPlan().toString())

    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}
    with written_plans() as plans:
        run_and_collect_failures(
            spark,
            {
                dataset: partial(check_query, path)
                for dataset, path in data_dirs.items()
            },
        )
    assert not FORBIDDEN_PLAN_NODES.findall("\n".join(plans))


def test_fct_items_preserves_all_rows_and_assigns_unique_ids(spark, any_dir):
    items_df = loads.fct_items(spark, any_dir)
    assert_same_rows(items_df.drop("item_id"), expected(any_dir, "typed_items"))
    assert items_df.select("item_id").dropna().distinct().count() == items_df.count()
