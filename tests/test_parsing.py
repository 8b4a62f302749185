from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

from shelfcast.functions.parsing import (
    MISSING_MARKERS,
    null_if_missing,
    parse_amount,
    parse_date,
)
from shelfcast.functions.pricing import discount_pct, promo_flag
from shelfcast.functions.sql_text import double
from shelfcast.functions.weeks import utc_date, week_of
from tests.building import make_df, collect_tuples


def evaluate_expression(
    spark, expression: str, values, data_type: str = "string"
) -> dict:
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.selectExpr("value", expression).collect())


def test_parses_valid_amounts(spark):
    expected = {
        "1,200": "1200",
        " 4\t": "4",
        "\xa0-2.5\n": "-2.5",
        "+.5": "0.5",
        "7.": "7",
        "1.2e1": "12",
        "5E-0001": "0.5",
        "0.00005": "0.0001",
        "-0.00025": "-0.0003",
        "0.00004": "0",
        "99999999999999.9999": "99999999999999.9999",
        "1e-999999999": "0",
        "0.0e50": "0",
    }
    assert evaluate_expression(spark, parse_amount("value"), expected) == {
        text: Decimal(n) for text, n in expected.items()
    }


def test_invalid_amounts_parse_to_null(spark):
    malformed = [
        None,
        "",
        " ",
        ".",
        "$4",
        "(5)",
        "2d",
        "1f",
        "0x1p3",
        "NaN",
        "inf",
        "1 2",
        "1e",
        "--1",
        "١٢",
    ]
    out_of_range = ["1e14", "99999999999999.99995", "1e2147483647"]
    assert set(
        evaluate_expression(
            spark, parse_amount("value"), malformed + out_of_range
        ).values()
    ) == {None}


def test_parses_valid_dates_and_returns_null_otherwise(spark):
    valid_cases = dict.fromkeys(
        ["02/07/2026", "2/7/2026", " 2/07/2026\t", "2026-02-07", "2026-02-07\n"],
        date(2026, 2, 7),
    )
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            "TBD",
            "02/30/2026",
            "13/01/2026",
            "2/7/26",
            "2026-2-7",
            "2026",
            "2/7/2026 10:00",
            "1/1/0000",
        ]
    )
    expected = {
        **valid_cases,
        **invalid_cases,
        "2/29/2024": date(2024, 2, 29),
        "2/29/2023": None,
        "x\n2/7/2026": None,
    }
    assert evaluate_expression(spark, parse_date("value"), expected) == expected


def test_missing_value_markers_require_exact_match(spark):
    expected = {
        **dict.fromkeys(MISSING_MARKERS),
        **{text: text for text in [" NA", "na", "NONE", " ", "0"]},
    }
    assert evaluate_expression(spark, null_if_missing("value"), expected) == expected


def test_discount_rounds_to_whole_percent_and_determines_promo_flag(spark):
    cases = [
        ("10", "6.5", 35, 1),
        ("200", "139", 30, 0),
        ("200", "137", 32, 1),
        ("2", "1.39", 31, 1),
        ("5", "6", 0, 0),
        ("10", "-1", 110, 1),
        ("0", "1", 0, 0),
        ("-5", "1", 0, 0),
        ("5", None, 0, 0),
        (None, "5", 0, 0),
        ("0.0001", "-99999999999", 2**31 - 1, 1),
    ]
    discount_expr = discount_pct(parse_amount("regular"), parse_amount("net"))
    cases_df = make_df(
        spark, "regular string, net string, discount int, flag int", cases
    )
    actual_df = cases_df.selectExpr(
        "regular",
        "net",
        f"{discount_expr} AS discount",
        f"{promo_flag(discount_expr)} AS flag",
    )
    assert collect_tuples(actual_df) == collect_tuples(cases_df)


def test_weeks_start_on_monday(spark):
    monday = date(2026, 2, 16)
    expected = {
        monday: monday,
        date(2026, 2, 22): monday,
        date(1969, 12, 31): date(1969, 12, 29),
    }
    assert evaluate_expression(spark, week_of("value"), expected, "date") == expected


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(*day, 23, 59, 59, 999_999, timezone.utc)
        for day in [(1969, 12, 31), (2026, 1, 4)]
    ]
    df = make_df(spark, "moment timestamp", [(timestamp,) for timestamp in timestamps])
    assert collect_tuples(df.selectExpr(f"{utc_date('moment')} AS day")) == [
        (timestamp.date(),) for timestamp in timestamps
    ]


def test_double_literals_are_exact(spark):
    numbers = (0.1 + 0.2, 1e-300, -5.0, float("inf"), None)
    assert spark.range(1).selectExpr(*map(double, numbers)).first() == numbers
