"""Test column expressions against plain Python reference results."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.awkward import BAD_DATES, INF, NAN
from tests.support import assert_rows_equal, make_calendar_rows, create_df
from tillroll.functions import dates, fields, money
from tillroll.functions.hashing import set_fingerprint
from tillroll.operators.calendar import build_calendar


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()


def test_parse_day_accepts_padded_and_unpadded_dates(spark):
    date_strings = ["2003-01-02", "2003-1-2", "2003-01-2", "2003-1-02"]
    assert evaluate(spark, dates.parse_day, date_strings) == [date(2003, 1, 2)] * 4
    (variants,) = evaluate(spark, dates.day_spellings, [date(2003, 1, 2)], "date")
    assert sorted(variants) == sorted(date_strings)


def test_parse_day_returns_null_for_invalid_dates(spark):
    assert set(evaluate(spark, dates.parse_day, BAD_DATES)) == {None}


def test_build_calendar_handles_leap_year_and_week_53(spark):
    expected = make_calendar_rows(2020, 2021)
    days_df = create_df(
        spark, [(date.fromisoformat(row[0]),) for row in expected], "day date"
    )
    assert_rows_equal(build_calendar(days_df), expected)


def test_weeks_start_on_monday_before_and_after_epoch(spark):
    days = [date(1969, 12, 15) + timedelta(offset) for offset in range(28)]
    weeks = evaluate(spark, dates.week_index, days, "date")
    assert [week - weeks[0] for week in weeks] == [offset // 7 for offset in range(28)]


def test_clock_micros_ignores_daylight_saving(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime(2025, 11, 2, 1, 30),
        datetime(1960, 1, 1),
    ]
    micros = [
        (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1) for ts in timestamps
    ]
    assert evaluate(spark, dates.clock_micros, timestamps, "timestamp_ntz") == micros


def test_to_cents_rounds_decimal_representation_half_away_from_zero(spark):
    rng = random.Random(1)
    amounts = [thousandths / 1000 for thousandths in range(-3000, 3000)]
    amounts += [
        round(rng.uniform(-1, 1) * 10 ** rng.randrange(13), 3) for _ in range(3000)
    ]
    expected = [
        int((Decimal(repr(x)) * 100).to_integral_value(ROUND_HALF_UP)) for x in amounts
    ]
    assert evaluate(spark, money.to_cents, amounts, "double") == expected


def test_to_cents_returns_zero_for_non_finite_amounts(spark):
    assert evaluate(spark, money.to_cents, [NAN, INF, -INF], "double") == [0, 0, 0]


def test_cents_and_excess_are_mutually_exclusive(spark):
    amounts = [9.99e12, 1e13, -1e18, 1e300, INF, NAN]
    assert evaluate(spark, money.to_cents, amounts, "double") == [
        999 * 10**12,
        0,
        0,
        0,
        0,
        0,
    ]
    assert evaluate(spark, money.to_excess, amounts, "double") == [
        0,
        1e13,
        -1e18,
        1e300,
        0,
        0,
    ]


@pytest.mark.parametrize(
    ("amounts", "total"),
    [([0.1, 0.2, 1.005, None, NAN], 1.31), ([1e300, 2.5, INF], 1e300)],
)
def test_control_totals_handle_amounts_of_any_magnitude(spark, amounts, total):
    assert evaluate(spark, money.sum_of_any_size, amounts, "double") == [total]


def test_parse_integer_accepts_only_ascii_int32_values(spark):
    valid = {
        "+007": 7,
        "-0": 0,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
        "0" * 40: 0,
    }
    invalid = dict.fromkeys(
        ["", "2147483648", "1.0", "1e3", "\t7", "7\n", "٣", "0x10", "--1"]
    )
    cases = valid | invalid
    assert evaluate(spark, fields.parse_integer, cases) == list(cases.values())


def test_parse_decimal_accepts_only_finite_ascii_values(spark):
    valid = {".5": 0.5, "5.": 5.0, "-1E-2": -0.01, "+1e3": 1000.0, "1e-999": 0.0}
    invalid = dict.fromkeys(
        ["", ".", "1e", "1e999", "NaN", "Infinity", "1d", "0x1p3", "1_0"]
    )
    cases = valid | invalid
    assert evaluate(spark, fields.parse_decimal, cases) == list(cases.values())


def test_fold_code_normalizes_case_whitespace_and_fullwidth_characters(spark):
    assert set(
        evaluate(spark, fields.fold_code, ["LC1", " lc1", "L C1\t", "ＬＣ１"])
    ) == {"LC1"}


def test_set_fingerprint_ignores_row_order_but_not_null_position(spark):
    rows = [(1, "a", None), (1, "b", "c"), (2, "b", "c"), (2, "a", None)]
    rows += [(3, None, "a"), (3, "b", "c")]
    df = create_df(spark, rows, "id int, x string, y string")
    fingerprints = dict(df.groupBy("id").agg(set_fingerprint("x", "y")).collect())
    assert fingerprints[1] == fingerprints[2] != fingerprints[3]
