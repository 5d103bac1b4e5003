from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest

from boxclock.functions.container_numbers import (
    compute_check_digit,
    is_valid_container_number,
    stem,
)
from boxclock.functions.dates import count_time_boundaries, date_key, year_month
from boxclock.functions.numbers import rounded_ratio
from boxclock.functions.text import clean_code, parse_as_type
from boxclock.operators.rows import constant_rows


def results_by_text(spark, texts, column):
    return dict(
        constant_rows(spark, {"text": "string"}, zip(texts))
        .select("text", column)
        .collect()
    )


def test_clean_code_uppercases_and_trims_only_ascii_spaces(spark):
    cases = {
        " ab c ": "AB C",
        "\tab": "\tAB",
        "é\u00a0": "É\u00a0",
        "it's\\": "IT'S\\",
        "  ": None,
        "": None,
        None: None,
    }
    assert results_by_text(spark, cases, clean_code("text")) == cases


@pytest.mark.parametrize(
    "sql_type, accepted, refused",
    [
        (
            "date",
            {" 2024-02-29 ": date(2024, 2, 29)},
            ["2026-02-29", "2026-1-1", "0000-01-01", "2026-01-01 x", "2026"],
        ),
        (
            "timestamp_ntz",
            {
                "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
                "9999-12-31 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
            },
            [
                "2026-03-08 24:00:00",
                "2026-03-08 02:30",
                "2026-03-08 02:30:00.5",
                "2026-03-08 02:30:00\n",
            ],
        ),
        (
            "int",
            {"007": 7, "999999999": 999999999},
            ["-1", "+1", "1.0", "1000000000", "٣", ""],
        ),
        (
            "decimal(10,2)",
            {"12.5": Decimal("12.50"), "0": Decimal(0)},
            ["1.", ".5", "1.234", "1e2", "123456789"],
        ),
    ],
)
def test_parsing_enforces_strict_format(spark, sql_type, accepted, refused):
    cases = accepted | dict.fromkeys(refused)
    assert results_by_text(spark, cases, parse_as_type("text", sql_type)) == cases


def test_container_number_validity_check_digit_and_stem(spark):
    validity_cases = {
        "CSQU3054383": True,
        "XXXU0000002": True,
        "CSQU3054384": False,
        "CSQU305438": False,
        "CSQU3054383\n": False,
        None: False,
    }
    check_digit_cases = {
        "CSQU305438": 3,
        "CSQU305438??": 3,
        "CSQU30543": None,
        "CSQU-05438": None,
        None: None,
    }
    stem_cases = {"CSQU 305438-9": "CSQU305438", "CSQU-30543": None}
    assert (
        results_by_text(spark, validity_cases, is_valid_container_number("text"))
        == validity_cases
    )
    assert (
        results_by_text(spark, check_digit_cases, compute_check_digit("text"))
        == check_digit_cases
    )
    assert results_by_text(spark, stem_cases, stem("text")) == stem_cases


def test_time_boundaries_use_wall_clock_time_regardless_of_timezone(spark):
    intervals = [
        ("2026-03-08 01:59:59", "2026-03-08 03:00:00"),
        ("1969-12-31 10:00:00", "1969-12-31 10:59:59.9"),
        ("2026-01-01 11:00:00", "2026-01-01 10:59:00"),
    ]
    df = constant_rows(spark, {"a": "timestamp_ntz", "b": "timestamp_ntz"}, intervals)
    result_df = df.select(
        *(
            count_time_boundaries(unit, "a", "b")
            for unit in ("hour", "minute", "second")
        ),
        date_key("a"),
        year_month("a")
    )
    assert result_df.collect() == [
        (2, 61, 3601, 20260308, "2026-03"),
        (0, 59, 3599, 19691231, "1969-12"),
        (-1, -1, -60, 20260101, "2026-01"),
    ]


def test_ratios_round_half_away_from_zero_without_double_rounding(spark):
    pairs = [
        (1, 8),
        (-1, 8),
        (1, -8),
        (2, 3),
        (0, 5),
        (10**15 - 1, 2 * 10**17),
        (10**15, 2 * 10**17),
    ]
    df = constant_rows(spark, {"a": "bigint", "b": "bigint"}, [*pairs, (1, 0)])
    exact_cents = (Fraction(100 * a, b) for a, b in pairs)
    expected = [
        Decimal(int(cents + Fraction(1 if cents > 0 else -1, 2))) / 100
        for cents in exact_cents
    ]
    assert [
        value for (value,) in df.select(rounded_ratio("a", "b", 10, 2)).collect()
    ] == [*expected, None]
