"""Test that approximate reports match the exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest

from tests.support import expected, run_sql, collect_tuples
from tillroll.plans import estimates
from tillroll.plans.staging import Staging
from tillroll.plans.warehouse import Warehouse
from tillroll.queries import get_equivalent_sql, profiles


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_exact_query(
    data_dir: str, query_name: str, select_list: str, clauses: str = "GROUP BY ALL"
) -> list[tuple]:
    result = run_sql(
        data_dir,
        f"SELECT {select_list} FROM ({get_equivalent_sql(query_name)}) {clauses}",
    )
    return [tuple(row.values()) for row in result.to_pylist()]


def test_brand_reach(spark, data_dir):
    period_expr = "coalesce(strftime(scan_month, '%Y-%m'), 'all')"
    select_list = f"brand_name, {period_expr}, count(*), count(DISTINCT user_id), count(DISTINCT receipt_id)"
    clauses = "WHERE scan_month IS NOT NULL GROUP BY brand_name, ROLLUP (scan_month)"
    exact = sorted(run_exact_query(data_dir, "branded_lines", select_list, clauses))
    actual = sorted(collect_tuples(profiles.approx_brand_reach(spark, data_dir)))

    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    errors = [(abs(a[i] - e[i]), e[i]) for a, e in zip(actual, exact) for i in (3, 4)]
    assert all(error <= max(0.05 * exact_count, 2) for error, exact_count in errors)


def test_stored_sketches_support_month_range_queries(spark, awkward_dir):
    warehouse = Warehouse.from_staging(Staging.in_folder(spark, awkward_dir))
    sketches = estimates.build_brand_reach_sketches(warehouse)
    actual_df = estimates.brand_reach(sketches, date(2024, 2, 1), date(2024, 5, 1))
    select_list = (
        "brand_name, count(*), count(DISTINCT user_id), count(DISTINCT receipt_id)"
    )
    clauses = "WHERE scan_month BETWEEN '2024-02-01' AND '2024-05-01' GROUP BY ALL"
    assert sorted(collect_tuples(actual_df)) == sorted(
        run_exact_query(awkward_dir, "branded_lines", select_list, clauses)
    )


def test_spend_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for receipt in expected(data_dir, "fct_receipts").to_pylist():
        status, start, end = (
            receipt[c]
            for c in ("rewards_receipt_status", "date_scanned", "finished_date")
        )
        if receipt["total_spent"] is not None:
            groups[status, "total_spent"].append(receipt["total_spent"])
        if start and end:
            groups[status, "processing_seconds"].append(
                int((end - start).total_seconds())
            )

    actual = collect_tuples(profiles.approx_spend_quantiles(spark, data_dir))
    assert Counter(row[:3] for row in actual) == {
        (*g, p): 1 for g in groups for p in (50, 90, 99)
    }
    for status, measure, percentile, count, estimate in actual:
        values = sorted(groups[status, measure])
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        rank_tolerance = 0.005 * count + 1
        assert count == len(values) and min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= count * percentile / 100
            <= max_rank + rank_tolerance
        )


def test_frequent_values(spark, data_dir):
    profiled_columns = (
        "('stg_items.barcode', 'stg_items.description', 'stg_receipts.user_id')"
    )
    clauses = f"WHERE cell IS NOT NULL AND table_name || '.' || column_name IN {profiled_columns} GROUP BY ALL"
    counts = {
        row[:3]: row[3]
        for row in run_exact_query(data_dir, "staged_cells", "*, count(*)", clauses)
    }
    totals = Counter()
    for key, count in counts.items():
        totals[key[:2]] += count

    actual = {
        row[:3]: row[3:]
        for row in collect_tuples(profiles.approx_frequent_values(spark, data_dir))
    }
    assert {
        key for key, count in counts.items() if count >= 0.005 * totals[key[:2]]
    } <= set(actual)
    for key, (estimate, total) in actual.items():
        assert total == totals[key[:2]]
        assert counts[key] >= 0.004 * total
        assert abs(estimate - counts[key]) <= 0.001 * total


def test_column_cardinality(spark, data_dir):
    select_list = "table_name, column_name, count(cell), count(DISTINCT cell)"
    exact = {
        row[:2]: row[2:]
        for row in run_exact_query(data_dir, "staged_cells", select_list)
    }
    actual = collect_tuples(profiles.approx_column_cardinality(spark, data_dir))
    assert len(actual) == 36
    for table, column, non_null, estimate in actual:
        exact_non_null, exact_distinct = exact.get((table, column), (0, 0))
        assert (
            non_null == exact_non_null
            and estimate <= exact_non_null
            and (estimate == 0) == (exact_non_null == 0)
        )
        assert abs(estimate - exact_distinct) <= max(0.05 * exact_distinct, 2)
