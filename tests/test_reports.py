"""Test reports and quality checks on a stored warehouse against hand-calculated values."""

import pytest

from tests.small_shop import write_exports
from tests.support import (
    assert_same_rows,
    collect_multiset,
    expected,
    make_staging,
    table,
    collect_tuples,
    parse_utc,
    make_warehouse,
)
from tillroll.cli import REPORTS
from tillroll.errors import PartialFailureError
from tillroll.plans import findings, quality, reports
from tillroll.plans.loading import build_model, refresh_warehouse
from tillroll.plans.staging import Staging
from tillroll.schemas import DIM_USERS, FCT_ITEMS, FCT_RECEIPTS
from tillroll.sources.delivery import read_table
from tillroll.sources.tables import VersionedTable

ACME, ZEDS = "Acme and Sons", "Zeds"


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return refresh_warehouse(spark, write_exports(tmp_path_factory.mktemp("shop")))


@pytest.fixture(scope="module")
def stored_awkward(spark, awkward_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    return build_model(spark, Staging.in_folder(spark, awkward_dir), root, strict=False)


def scans(*purchases: tuple[str, str | None]) -> dict[str, list[dict]]:
    """Build staging rows with one receipt per (scan time, brand); None means an unmatched brand."""
    names = {name for _, name in purchases if name}
    return {
        "receipts": [
            {"receipt_id": str(i), "date_scanned": p[0]}
            for i, p in enumerate(purchases)
        ],
        "items": [
            {"receipt_id": str(i), "barcode": p[1]} for i, p in enumerate(purchases)
        ],
        "brands": [
            dict.fromkeys(["brand_id", "barcode", "brand_code", "name"], n)
            for n in names
        ],
    }


def test_brand_deduplication_prefers_confirmed_entry_over_lower_id(shop):
    assert sorted(collect_tuples(shop.brands)) == [
        (
            "100",
            "b2",
            "Acme",
            "Beer and Wine",
            "BEER_AND_WINE",
            "c1",
            "Cogs",
            True,
            ACME,
        ),
        (
            "200",
            "b3",
            "ZEDS",
            "UNKNOWN",
            "frozen_food",
            "UNKNOWN",
            "UNKNOWN",
            False,
            ZEDS,
        ),
    ]


def test_top_brands_counts_lines_by_default_or_receipts_on_request(shop):
    assert collect_tuples(reports.top_brands_latest_month(shop)) == [
        (ACME, 2),
        (ZEDS, 1),
    ]
    assert collect_tuples(reports.top_brands_latest_month(shop, count="receipts")) == [
        (ACME, 1),
        (ZEDS, 1),
    ]
    assert collect_tuples(reports.top_brands_latest_branded_month(shop, k=1)) == [
        ("2021-02-01", ACME, 2)
    ]
    with pytest.raises(ValueError):
        reports.top_brands_latest_month(shop, count="users")


def test_top_brands_by_description(spark, shop):
    rules = table(
        spark, "keyword_rules", [{"rule_id": 1, "keyword": "acme", "label": "Acme"}]
    )
    actual = collect_tuples(
        reports.top_brands_by_description(shop, rules), "brand_name", "receipts_scanned"
    )
    assert actual == [("Acme", 1), ("ITEM NOT FOUND", 1), ("loose fruit", 1)]


def test_reports_handle_latest_month_without_branded_items(spark):
    warehouse = make_warehouse(
        spark, **scans(("2024-01-05", "A"), ("2024-03-05", "B"), ("2024-04-05", None))
    )
    assert collect_tuples(reports.top_brands_latest_month(warehouse)) == []
    assert collect_tuples(reports.top_brands_latest_branded_month(warehouse)) == [
        ("2024-03-01", "B", 1)
    ]
    assert collect_tuples(reports.brand_rank_month_over_month(warehouse)) == [
        ("B", None, 1)
    ]


def test_brand_rank_month_over_month(shop):
    assert collect_tuples(reports.brand_rank_month_over_month(shop)) == [
        (ACME, 1, None),
        (ZEDS, 1, 1),
    ]


def test_empty_previous_month_falls_back_to_latest_month_unless_strict(spark):
    warehouse = make_warehouse(spark, **scans(("2024-01-05", "A"), ("2024-03-05", "B")))
    assert collect_tuples(reports.brand_rank_month_over_month(warehouse)) == [
        ("B", 1, 1)
    ]
    assert collect_tuples(
        reports.brand_rank_month_over_month(warehouse, strict_previous=True)
    ) == [("B", 1, None)]


def test_top_brands_handles_min_and_max_timestamps(spark, tmp_path):
    staging = make_staging(
        spark, **scans(("0001-01-01", "A"), ("9999-12-31 23:59:59.999", "B"))
    )
    warehouse = build_model(spark, staging, str(tmp_path))
    assert collect_tuples(reports.top_brands_latest_month(warehouse)) == [("B", 1)]


def test_brand_name_folding_ignores_case_and_accents(spark):
    warehouse = make_warehouse(
        spark, **scans(*[("2024-01-05", n) for n in ("Café", "CAFE", "cafe", "Tea")])
    )
    assert len(collect_tuples(reports.top_brands_latest_month(warehouse))) == 4
    normalized = warehouse.with_folded_brand_names()
    assert collect_tuples(reports.top_brands_latest_month(normalized)) == [
        ("CAFE", 3),
        ("Tea", 1),
    ]


def test_status_comparison(shop):
    assert sorted(collect_tuples(reports.status_comparison(shop))) == [
        ("ACCEPTED", 8, "$17.50"),
        ("REJECTED", 1, "$-4.50"),
    ]


def test_new_user_lookback_is_relative_to_run_time(shop):
    assert collect_tuples(
        reports.new_user_top_brand(shop, parse_utc("2021-07-03"))
    ) == [(ACME, "$20.00", 2)]
    assert (
        collect_tuples(
            reports.new_user_top_brand(shop, parse_utc("2021-07-03 00:00:01"))
        )
        == []
    )
    assert collect_tuples(reports.new_user_top_brand(shop)) == []


def test_cohort_reports(shop):
    assert collect_tuples(reports.cohort_top_brand(shop)) == [(ZEDS, "$35.00", 2)]
    assert collect_tuples(reports.cohort_top_brand(shop, months=6)) == [
        (ACME, "$20.00", 2)
    ]
    assert collect_tuples(
        reports.cohort_top_brand(shop, months=6, count="receipts")
    ) == [(ACME, "$10.00", 1)]
    assert collect_tuples(reports.cohort_top_brand_by_spend(shop)) == [(ZEDS, "$35.00")]
    assert collect_tuples(reports.cohort_top_brand_by_transactions(shop)) == [(ACME, 2)]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_match_expected_results_on_stored_warehouse(
    spark, awkward_dir, stored_awkward, name
):
    args_by_report = {
        "top_brands_by_description": [read_table(spark, awkward_dir, "keyword_rules")],
        "new_user_top_brand": [parse_utc("2024-07-01")],
    }
    report_df = REPORTS[name](stored_awkward, *args_by_report.get(name, []))
    assert_same_rows(report_df, expected(awkward_dir, name))


def test_quality_report_counts_violations_and_logs_idempotently(spark, shop, tmp_path):
    quality_log = VersionedTable(spark, str(tmp_path))
    for run_id in ("monday", "tuesday", "monday"):
        report = collect_tuples(
            quality.quality_report(spark, shop, quality_log, run_id)
        )
    assert [count for _, count, _ in report] == [
        2,
        4,
        5,
        2,
        0,
        0,
        0,
        0,
        1,
        0,
        1,
        1,
        1,
        1,
    ]
    assert sum(passed for *_, passed in report) == 9
    assert collect_multiset(quality_log.read(), "run_id") == {
        ("monday",): 14,
        ("tuesday",): 14,
    }


def test_error_in_one_check_does_not_block_other_checks(spark, tmp_path):
    tables = [DIM_USERS, FCT_RECEIPTS, FCT_ITEMS]
    without_brands = build_model(
        spark, make_staging(spark), f"{tmp_path}/warehouse", tables=tables
    )
    quality_log = VersionedTable(spark, f"{tmp_path}/log")
    with pytest.raises(PartialFailureError, match="check_unbranded_items"):
        quality.quality_report(spark, without_brands, quality_log)
    assert quality_log.read().count() == 11


def test_weekly_alert_fires_only_above_twice_the_baseline(spark):
    def make_week_receipts(week_start: str, num_invalid: int, total: int) -> list[dict]:
        create_dates = ["2030-01-01"] * num_invalid + [week_start] * (
            total - num_invalid
        )
        return [
            {
                "receipt_id": f"{week_start} {i}",
                "date_scanned": week_start,
                "create_date": day,
            }
            for i, day in enumerate(create_dates)
        ]

    at_threshold = make_week_receipts("2024-01-01", 5, 20) + make_week_receipts(
        "2024-01-29", 5, 10
    )
    above_threshold = make_week_receipts("2024-06-03", 5, 20) + make_week_receipts(
        "2024-06-10", 5, 9
    )
    alerts_df = findings.weekly_quality_alerts(
        make_warehouse(spark, receipts=at_threshold + above_threshold)
    )
    assert collect_tuples(
        alerts_df.orderBy("week_start"), "baseline_rate", "alert"
    ) == [
        (None, False),
        (0.25, False),
        (None, False),
        (0.25, True),
    ]
