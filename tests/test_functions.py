import string
import unicodedata
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.support import collect_tuples, parse_utc
from tillroll.functions import numbers, text, times
from tillroll.functions.keys import row_hash
from tillroll.sources.literals import create_literal_df


def assert_maps(spark, column_fn, cases: dict, sql_type: str = "string"):
    df = create_literal_df(spark, [(value,) for value in cases], f"value {sql_type}")
    assert dict(collect_tuples(df, "value", column_fn("value"))) == cases


def reference_normalize(value: str | None) -> str | None:
    if not value:
        return None
    expanded = [
        "and" if char == "&" else char for char in unicodedata.normalize("NFKD", value)
    ]
    return "".join(
        c for c in expanded if c.isascii() and (c.isalnum() or c.isspace())
    ).strip()


def test_normalize_text(spark):
    cases = {
        None: None,
        "": None,
        "!!!": "",
        "A&B's": "AandBs",
        "A＆B": "AandB",
        "x_y%z": "xyz",
        "Zip™": "ZipTM",
        "Zip®": "Zip",
        "½ gal": "12 gal",
        "Straße": "Strae",
        "Łódź": "odz",
        "a - b": "a  b",
        "\t\x1c pad \n\x1f": "pad",
    }
    assert_maps(spark, text.normalize_text, cases)


def test_normalize_text_matches_python_on_every_bmp_character(spark):
    characters = [
        chr(code_point)
        for code_point in range(0x10000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    samples = [f"{char}a{char}b{char}" for char in characters]
    assert_maps(
        spark,
        text.normalize_text,
        {value: reference_normalize(value) for value in samples},
    )


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(st.text(string.printable + "éǅ™½＆ ́\x1e😀"), min_size=20))
def test_normalize_text_matches_python_on_mixed_text(spark, values):
    assert_maps(
        spark,
        text.normalize_text,
        {value: reference_normalize(value) for value in values},
    )


def test_words(spark):
    assert_maps(
        spark,
        text.words,
        {"": [], " a-1\tb ": ["A", "1", "B"], "maße": ["MA", "E"], None: None},
    )
    assert_maps(spark, text.unaccented_words, {"Zéd's™ Crème": ["ZED", "S", "CREME"]})
    assert_maps(spark, text.consonants, {"ORCHARD": "ORCHRD", "A": "A", "": ""})


def test_label_by_keywords_uses_first_literal_match(spark):
    rules = [("acme ch", "Chips"), ("ACME", "Acme"), ("1.5%", "Light")]
    cases = {
        "Acme CHIPS": "Chips",
        "acme": "Acme",
        "1.5% fat": "Light",
        "125%": "125%",
        None: None,
    }
    assert_maps(spark, lambda value: text.label_by_keywords(value, rules), cases)
    assert_maps(
        spark, lambda value: text.label_by_keywords(value, []), {"acme": "acme"}
    )


def test_coerce_number(spark):
    valid = {"5.0": 5, "1e2": 100, " 4.50 ": 4.5, "450e-2": 4.5, "+.5": 0.5, "-7.": -7}
    rounded = {
        "0.00000000005": Decimal("1e-10"),
        "-0.00000000005": Decimal("-1e-10"),
        "1e-400": 0,
    }
    invalid = [
        "",
        " ",
        ".",
        "1d",
        "NaN",
        "Infinity",
        "$4.50",
        "4,50",
        "0x10",
        "١٢",
        "4\n",
        None,
    ]
    out_of_range = ["1e28", "1e999999999", "0.1e29", "1e" + "9" * 400]
    cases = valid | rounded | dict.fromkeys(invalid + out_of_range)
    assert_maps(spark, numbers.coerce_number, cases)


def test_coerce_number_handles_extreme_exponents(spark):
    zeros = [
        "1e-10000",
        "1e-999999999",
        "0e50",
        "-0.00e999999999999",
        "1e-" + "9" * 400,
        "4e-11",
    ]
    nonzero_cases = {
        "5e-11": Decimal("1e-10"),
        "0.1e28": Decimal("1e27"),
        "1" + "0" * 20_000 + "e-20000": 1,
        "0." + "0" * 20_000 + "25e20001": 2.5,
        "-3E+0000000000002": -300,
    }
    assert_maps(spark, numbers.coerce_number, dict.fromkeys(zeros, 0) | nonzero_cases)


def test_round_to_int(spark):
    cases = {
        "2.5": 3,
        "-2.5": -3,
        "-0.4": 0,
        "2147483647.4": 2147483647,
        "2147483647.5": None,
    }
    assert_maps(
        spark,
        numbers.round_to_int,
        {Decimal(k): v for k, v in cases.items()},
        "decimal(38,10)",
    )


def test_rounded_quotient_avoids_double_rounding(spark):
    pairs = [
        ("49999.99", 10_000_000),
        ("0.01", 2),
        ("-0.01", 2),
        ("-0.01", 3),
        ("1e17", 7_000),
    ]
    df = create_literal_df(
        spark, [(Decimal(t), n) for t, n in pairs], "total decimal(20,2), n long"
    )
    expected = [
        ((Decimal(t) / n).quantize(Decimal("0.01"), ROUND_HALF_UP),) for t, n in pairs
    ]
    assert collect_tuples(df, numbers.rounded_quotient("total", "n", 2)) == expected


def test_format_currency_and_percent(spark):
    amounts = {
        Decimal("1234.5"): "$1234.50",
        Decimal("0.4"): "$0.40",
        Decimal("-4.5"): "$-4.50",
    }
    assert_maps(spark, numbers.format_currency, amounts | {None: None}, "decimal(10,2)")
    percentages = {0: "0.00000%", 2: "66.66667%", 3: "100.00000%"}
    assert_maps(
        spark,
        lambda numerator: numbers.format_percent(numerator, lit(3)),
        percentages,
        "long",
    )


def test_round_to_second_rounds_half_up(spark):
    cases = {
        "2021-01-31 23:59:59.500": "2021-02-01 00:00:00",
        "2021-01-31 23:59:59.499": "2021-01-31 23:59:59",
        "1969-12-31 23:59:58.500": "1969-12-31 23:59:59",
    }
    assert_maps(
        spark,
        times.round_to_second,
        {parse_utc(k): parse_utc(v) for k, v in cases.items()},
        "timestamp",
    )


@pytest.mark.parametrize(
    "bucket, first_day",
    [
        (times.day_bucket, date(2024, 9, 1)),
        (times.week_bucket, date(2024, 8, 26)),
        (times.month_bucket, date(2024, 9, 1)),
    ],
)
def test_time_buckets_use_utc(spark, bucket, first_day):
    assert_maps(
        spark,
        bucket,
        {parse_utc("2024-09-01 00:00:01"): first_day, None: None},
        "timestamp",
    )


def test_subtract_months_preserves_time_of_day_and_clamps_to_month_end(spark):
    cases = {parse_utc("2024-08-31 01:02:03.004"): parse_utc("2024-02-29 01:02:03.004")}
    assert_maps(
        spark, lambda value: times.subtract_months(value, 6), cases, "timestamp"
    )


def test_row_hash_distinguishes_null_positions(spark):
    df = create_literal_df(
        spark, [("x", None), (None, "x"), ("x", ""), ("", "x")], "a string, b string"
    )
    assert len(set(collect_tuples(df, row_hash("a", "b")))) == 4
