"""Test ties, nulls and boundary conditions on small tables with hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    document,
    to_json_date,
    collect_tuples,
    parse_utc,
    write_data_folder,
)
from tillroll.queries import all_queries

MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)
# This timestamp falls in June when rounded to the nearest second.
END_OF_MAY = "2024-05-31 23:59:59.500"


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, **tables) -> set[tuple]:
        result = collect_tuples(
            all_queries()[name](spark, write_data_folder(tmp_path, **tables))
        )
        assert len(result) == len(set(result))
        return set(result)

    return run_query


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


def catalogue(columns: str, *values: tuple) -> list[dict]:
    entries = enumerate(rows(columns, *values))
    return [
        {"brand_id": f"b{i}", "brand_code": "UNKNOWN", **entry} for i, entry in entries
    ]


def test_schema_drift_requires_twenty_percentage_point_change_and_previous_month(run):
    def make_documents(scan_date: str, *extra_fields: dict) -> list[str]:
        return [
            document("r", dateScanned=to_json_date(scan_date), **fields)
            for fields in extra_fields
        ]

    docs = make_documents("2024-02-10", {"gone": 1})
    docs += make_documents("2024-04-10", {"tip": 1}, {}, {}, {}, {})
    docs += make_documents(
        END_OF_MAY, {"rare": 1}, {"tip": None}, {"tip": None}, {}, {}, {}
    )
    assert run(
        "schema_drift", receipt_export=rows("line_id doc", *enumerate(docs))
    ) == {
        (MAY, "tip", "number", 0, 6, 1, 5),
        (MAY, "tip", "null", 2, 6, 0, 5),
    }


def test_spend_shares_are_null_when_category_total_is_zero(run):
    brands = catalogue(
        "barcode category cpg_id name",
        *[("1", "Tea", "x", "A"), ("2", "Tea", "x", "B"), ("3", "Tea", "y", "C")],
        *[("4", "Tea", "z", "D"), ("5", "Jam", "x", "A"), ("6", "Jam", "y", "C")],
    )
    items = rows(
        "receipt_id barcode final_price",
        *[("r1", "1", 2), ("r2", "2", 3), ("r1", "3", -1), ("r1", "4", None)],
        *[("r1", "5", 7), ("r2", "6", -7), ("r3", "1", 100)],
    )
    statuses = [("r1", "FINISHED"), ("r2", "ACCEPTED"), ("r3", "accepted")]
    receipts = rows("receipt_id rewards_receipt_status", *statuses)
    assert run(
        "category_spend_shares",
        stg_receipts=receipts,
        stg_items=items,
        stg_brands=brands,
    ) == {
        ("Tea", "x", 2, 2, 5, 1.25),
        ("Tea", "y", 1, 1, -1, -0.25),
        ("Tea", "z", 1, 1, None, None),
        ("Jam", "x", 1, 1, 7, None),
        ("Jam", "y", 1, 1, -7, None),
    }


def test_cohorts_use_calendar_months_and_include_users_without_receipts(run):
    users = [
        ("a", "2024-05-30"),
        ("a", "2024-05-30"),
        ("idle", "2024-05-01"),
        ("undated", None),
    ]
    receipts = rows(
        "receipt_id user_id date_scanned total_spent",
        *[("r1", "a", "2024-05-02", None), ("r2", "a", END_OF_MAY, 2)],
        ("r3", "a", "2024-06-30", 3),
        *[
            ("r4", "a", "2024-04-30", 9),
            ("r5", "a", None, 9),
            ("r6", "undated", END_OF_MAY, 9),
        ],
    )
    assert run(
        "signup_cohort_activity",
        stg_users=rows("user_id created_date", *users),
        stg_receipts=receipts,
    ) == {(MAY, 0, 2, 1, 1, None), (MAY, 1, 2, 1, 2, 5)}


def test_recent_activity_window_includes_start_and_excludes_end(run):
    users = [
        ("in", END_OF_MAY, False),
        ("out", "2024-07-01", True),
        ("idle", None, None),
    ]
    receipts = rows(
        "receipt_id user_id date_scanned total_spent",
        *[("r1", "in", "2024-06-30 23:59:59", 1), ("r2", "in", "2024-08-01", None)],
        *[
            ("r3", "out", "2024-06-30 23:59:59.500", None),
            ("r4", "stranger", END_OF_MAY, 5),
        ],
    )
    assert run(
        "user_activity",
        stg_users=rows("user_id last_login active", *users),
        stg_receipts=receipts,
    ) == {
        ("in", False, 2, 1, parse_utc("2024-08-01"), True, True),
        ("out", True, 1, None, parse_utc("2024-07-01"), False, False),
        ("idle", None, 0, None, None, False, False),
    }


def test_new_user_window_starts_six_months_before_latest_signup_month(run):
    users = [
        ("last", "2024-07-20"),
        ("edge", "2024-01-01"),
        ("old", "2023-12-31 23:59:59"),
    ]
    items = rows(
        "receipt_id barcode final_price",
        *[("r1", "1", 2), ("r1", "1", 2), ("r2", "1", 1), ("r2", "2", 5)],
        *[("r1", "3", -1), ("r1", "4", None), ("r3", "2", 50)],
    )
    assert run(
        "new_user_brand_ranking",
        stg_users=rows("user_id created_date", *users),
        stg_receipts=rows(
            "receipt_id user_id", ("r1", "last"), ("r2", "edge"), ("r3", "old")
        ),
        stg_items=items,
        stg_brands=catalogue("barcode name", *zip("1234", "ABCD")),
    ) == {
        ("A", 5, 2, 2, 1, 1),
        ("B", 5, 1, 1, 1, 2),
        ("C", -1, 1, 1, 2, 2),
        ("D", None, 1, 1, 3, 2),
    }


def test_monthly_rankings_rank_ties_equally_and_compare_previous_calendar_month(run):
    # May receipt counts decrease from six for A to one for F. G ties with E.
    may_counts = {"A": 6, "B": 5, "C": 4, "D": 3, "E": 2, "F": 1, "G": 2}
    items = [
        (f"m{i}", name) for name, count in may_counts.items() for i in range(count)
    ]
    items += [
        ("june", "F"),
        ("june", "F"),
        ("june", "H"),
        ("march", "A"),
        ("undated", "A"),
    ]
    receipts = [(f"m{i}", "2024-05-05") for i in range(6)]
    receipts += [("june", END_OF_MAY), ("march", "2024-03-05"), ("undated", None)]
    assert run(
        "monthly_brand_rankings",
        stg_receipts=rows("receipt_id date_scanned", *receipts),
        stg_items=rows("receipt_id barcode", *items),
        stg_brands=catalogue("barcode name", *zip("ABCDEFGH", "ABCDEFGH")),
    ) == {
        (date(2024, 3, 1), "A", 1, 1, None),
        *[
            (MAY, name, count, 7 - count, None)
            for name, count in may_counts.items()
            if name != "F"
        ],
        (JUNE, "F", 1, 1, 6),
        (JUNE, "H", 1, 1, None),
    }


def test_reconciliation_rounds_each_quantity_and_ignores_nulls(run):
    receipts = rows(
        "receipt_id purchased_item_count total_spent",
        *[("halves", 1, None), ("cent", None, 2.01), ("even", 2, 2)],
        *[("blank", 5, 5), ("bare", 1, 1)],
    )
    items = rows(
        "receipt_id quantity_purchased final_price",
        *[("halves", 0.5, 1), ("cent", 1, 1), ("even", 1, 1)] * 2,
        *[("blank", None, None), ("lost", 1, 1)],
    )
    assert run("reconcile_receipts", stg_receipts=receipts, stg_items=items) == {
        ("halves", 2, 1, 2, None, 2),
        ("cent", 2, None, 2, Decimal("2.01"), 2),
    }
