"""Tests for the cleaning rules on individual documents. The malformed lines are synthetic."""

import json
from decimal import Decimal

from tests.support import collect_multiset, document, lines, collect_tuples, parse_utc
from tillroll.operators.json_paths import count_paths, extract_leaves
from tillroll.plans.cleaning import (
    cleaned_brands,
    cleaned_items,
    cleaned_receipts,
    cleaned_users,
)
from tillroll.plans.exploration import profile_raw_fields, refused_lines, to_wide_format
from tillroll.plans.validation import validate_exports

INVALID_JSON_OBJECT_LINES = [
    "",
    "{x",
    "[]",
    f"[{document('a')}]",
    f"{document('a')} trailing",
    f"{document('a')}{document('b')}",
    f"{document('a')},{document('b')}",
    f"{document('a')}]",
    f"{document('a')},0]",
    document("a", value=float("nan")),
    document("a").replace('"', "'"),
    document("a")[:-1] + ",}",
]


def test_line_must_contain_exactly_one_json_object(spark):
    raw_df = lines(
        spark, *INVALID_JSON_OBJECT_LINES, None, f" \t{document('padded')} \r"
    )
    assert collect_tuples(cleaned_receipts(raw_df), "receipt_id") == [("padded",)]
    rejected_count_row = (None, len(INVALID_JSON_OBJECT_LINES) + 1)
    expected = {("_id", 1): 1, ("_id.$oid", 1): 1, rejected_count_row: 1}
    assert collect_multiset(count_paths(raw_df), "path", "line_count") == expected


def test_date_must_be_json_integer_within_timestamp_range(spark):
    cases = [
        ({"$date": 0}, parse_utc("1970-01-01")),
        ({"$date": -1}, parse_utc("1969-12-31 23:59:59.999")),
        ({"$date": -62135596800000}, parse_utc("0001-01-01")),
        ({"$date": 253402300799999}, parse_utc("9999-12-31 23:59:59.999")),
        *[
            ({"$date": invalid}, None)
            for invalid in (253402300800000, -62135596800001, 10**30)
        ],
        *[
            ({"$date": invalid}, None)
            for invalid in (1000.0, "1000", True, None, {"$numberLong": "1"})
        ],
        *[(invalid, None) for invalid in ({}, 1000, None)],
    ]
    raw_df = lines(spark, *[document("r", dateScanned=value) for value, _ in cases])
    assert collect_tuples(cleaned_receipts(raw_df), "date_scanned") == [
        (expected,) for _, expected in cases
    ]


def test_default_applies_only_to_missing_keys(spark):
    items = [
        {},
        None,
        7,
        {"description": None},
        {"description": ""},
        {"description": 7},
    ]
    cleaned_df = cleaned_items(
        lines(spark, document("r", rewardsReceiptItemList=items))
    )
    assert [text for (text,) in collect_tuples(cleaned_df, "description")] == [
        *["ITEM NOT FOUND"] * 3,
        None,
        "",
        None,
    ]


def test_empty_or_non_array_item_list_produces_no_rows(spark):
    docs = [
        document("r", rewardsReceiptItemList=value)
        for value in ([], None, {}, "[{}]", 1)
    ]
    assert cleaned_items(lines(spark, document("r"), *docs)).isEmpty()


def test_barcodes_remain_strings_and_prices_accept_numeric_strings(spark):
    items = [
        {"barcode": "007", "finalPrice": "1.10"},
        {"barcode": 7, "finalPrice": 1.1},
    ]
    cleaned_df = cleaned_items(
        lines(spark, document("r", rewardsReceiptItemList=items))
    )
    assert collect_tuples(cleaned_df, "barcode", "final_price") == [
        ("007", Decimal("1.1")),
        (None, Decimal("1.1")),
    ]


def test_brand_code_falls_back_to_name_only_if_missing_or_all_digits(spark):
    cases = {"ab-c": "abc", "1.5": "15", "***": "UNKNOWN"} | dict.fromkeys(
        ["007", "", 1.5, None], "ZEDS"
    )
    raw_df = lines(
        spark, *[document("b", name="Zed's", brandCode=code) for code in cases]
    )
    assert collect_tuples(cleaned_brands(raw_df), "brand_code") == [
        (code,) for code in cases.values()
    ]


def test_missing_or_null_brand_strings_default_to_unknown(spark):
    null_fields = dict.fromkeys(["barcode", "name", "category", "cpg", "topBrand"])
    assert collect_tuples(
        cleaned_brands(lines(spark, document("a"), document("b", **null_fields)))
    ) == [
        ("a", *["UNKNOWN"] * 6, False, "UNKNOWN"),
        ("b", *["UNKNOWN"] * 6, None, "UNKNOWN"),
    ]


def test_user_role_is_always_consumer_and_keys_are_case_sensitive(spark):
    raw_df = lines(spark, document("u", role="staff", State="OR", active="true"))
    assert collect_tuples(cleaned_users(raw_df), "state", "role", "active") == [
        ("UNKNOWN", "CONSUMER", None)
    ]


def test_count_paths_handles_deeply_nested_json(spark):
    nested_json = '{"a":' * 200 + "[[1, 2]]" + "}" * 200
    deepest_path_row = (".".join("a" * 200) + "[][]", "number", 2, 1)
    assert deepest_path_row in collect_tuples(count_paths(lines(spark, nested_json)))


def test_wide_format_has_one_typed_column_per_path(spark):
    raw_df = lines(
        spark,
        '{"a": {"n": 1.5}, "b": true, "B": [1], "c": 2}',
        '{"c": "x"}',
        "{}",
        "[]",
    )
    wide_df = to_wide_format(extract_leaves(raw_df))
    assert wide_df.dtypes[1:] == [
        ("B", "string"),
        ("a.n", "double"),
        ("b~2", "boolean"),
        ("c", "string"),
    ]
    assert collect_tuples(wide_df) == [
        (0, "[1]", 1.5, True, "2"),
        (1, None, None, None, "x"),
        (2, *[None] * 4),
    ]


def test_wide_format_has_no_column_limit(spark):
    fields = {f"k{n:04}": n for n in range(2_500)}
    wide_df = to_wide_format(extract_leaves(lines(spark, json.dumps(fields))))
    assert wide_df.columns == ["line_id", *fields]
    assert collect_tuples(wide_df, "k0000", "k2499") == [(0, 2_499)]


def test_reports_lines_rejected_by_parser(spark, caplog):
    raw_df = lines(spark, '{"a": 1}', '{"a": ' + "9" * 5_000 + "}", "[]", "{}", None)
    assert collect_tuples(refused_lines(extract_leaves(raw_df))) == [(1,), (2,), (4,)]
    assert collect_tuples(profile_raw_fields({"users": raw_df})) == [
        ("users", "a", "number", 1, 1)
    ]
    assert "refused 3 line(s) of users" in caplog.text


def test_json_numbers_preserve_decimal_precision(spark):
    long_decimal = "0.12345678904" + "9" * 40
    embedded_json = '"totalSpent": 1e5'
    line = (
        '{"_id": {"$oid": "r"}, "totalSpent" : 1234567890.1234567891e0, "pointsEarned": 1e-99999,'
        f'"userId": 1e5, "bonusPointsEarnedReason": {json.dumps(embedded_json)},'
        '"rewardsReceiptItemList": [{"finalPrice": -12345678901234567891E-10,'
        f'"itemPrice": {long_decimal}}}]}}'
    )
    columns = ["total_spent", "points_earned", "user_id", "bonus_points_earned_reason"]
    expected_amount = Decimal("1234567890.1234567891")
    assert collect_tuples(cleaned_receipts(lines(spark, line)), *columns) == [
        (expected_amount, 0, None, embedded_json)
    ]
    assert collect_tuples(
        cleaned_items(lines(spark, line)), "final_price", "item_price"
    ) == [(-expected_amount, Decimal("0.1234567890"))]
