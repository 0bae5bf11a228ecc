"""Test column expressions against hand-computed results. Malformed inputs are synthetic."""

from __future__ import annotations

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterloom.domain import SheetLayout, lookback_start
from meterloom.functions import cells, decimals
from meterloom.functions.time import time_bucket, timestamp_literal
from tests.builders import ts, make_df

CELL_TYPE = "struct<kind: string, text: string>"


def evaluate(spark, function, input_type: str, inputs) -> list:
    df = make_df(spark, f"n int, x {input_type}", enumerate(inputs)).repartition(2)
    return [row[1] for row in sorted(df.select("n", function(F.col("x"))).collect())]


def assert_cases(spark, function, input_type: str, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, function, input_type, cases))) == cases


def test_parses_dates(spark):
    day = date(2025, 8, 1)
    valid = (
        "2025/8/1",
        "2025-08-01",
        "20250801",
        "8/1/2025",
        " 2025-8-1 noon",
        "2025-08-01T09",
    )
    invalid = (
        "2025/2/29",
        "2025-8",
        "2025-8/1",
        "25/8/1",
        "13/1/2025",
        "0000-01-01",
        "45870",
        "sum",
    )
    cases = {("text", text): day for text in valid} | {
        ("text", text): None for text in invalid
    }
    cases |= {
        ("number", "45870"): day,
        ("number", "45870.9"): day,
        ("number", "-1.5"): date(1899, 12, 29),
        ("number", "2958465"): date(9999, 12, 31),
        ("number", "2958466"): None,
        ("number", "1e300"): None,
        ("datetime", "2025-08-01 23:59:59"): day,
    }
    assert_cases(spark, cells.cell_date, CELL_TYPE, cases)


def test_parses_times(spark):
    noon = 12 * 3600
    valid = ("12", "12:00", " 12 : 0 : 0 ", "0012:000", "12:00:00:99", "12:00:00:")
    invalid = (
        "24:00",
        "12:60",
        "12:00:60",
        "12:00:00.5",
        "12:",
        ":00",
        "-1",
        "１２",
        "1 2",
        "12\n",
    )
    cases = {("text", text): noon for text in valid} | {
        ("text", text): None for text in invalid
    }
    cases |= {
        ("number", "0"): 0,
        ("number", "0.5"): noon,
        ("number", "0.99999999"): 86399,
        ("number", "0.9999999999"): None,
        ("number", "1"): None,
        ("number", "-0.25"): None,
        ("datetime", "1900-01-01 12:00:00"): noon,
        ("time", "23:59:59"): 86399,
    }
    assert_cases(spark, cells.cell_second_of_day, CELL_TYPE, cases)


def test_every_second_round_trips_through_day_fraction(spark):
    text = (F.col("id") / 86400).cast("string").alias("text")
    second = cells.cell_second_of_day(F.struct(F.lit("number").alias("kind"), text))
    assert spark.range(86400).filter(second == F.col("id")).count() == 86400


def test_parses_numbers(spark):
    valid = {
        "0": 0,
        " 1.5 ": 1.5,
        "1e3": 1000,
        "1_000": 1000,
        "　１２": 12,
        "-Inf": -math.inf,
    }
    invalid = (
        "abc",
        "1d",
        "1f",
        "1,000",
        "0x1A",
        "１．５",
        "1__0",
        "1 0",
        "9_" * 50_000,
    )
    cases = {
        ("text", text): value
        for text, value in (valid | dict.fromkeys(invalid)).items()
    }
    cases |= {
        ("bool", "true"): 1,
        ("bool", "false"): 0,
        ("error", "1"): None,
        ("time", "1"): None,
    }
    assert_cases(spark, cells.cell_number, CELL_TYPE, cases)


_TEXT_FRAGMENTS = [*"07９_.eE+- \t\xa0d", "inf", "inity", "NaN"]
_TEXT_STRATEGY = st.lists(st.sampled_from(_TEXT_FRAGMENTS), min_size=1, max_size=5).map(
    "".join
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(_TEXT_STRATEGY, min_size=150, max_size=150))
def test_number_parsing_matches_python_float(spark, texts):
    def try_parse_float(text: str) -> float | None:
        try:
            return float(text)
        except ValueError:
            return None

    numbers = evaluate(
        spark, cells.cell_number, CELL_TYPE, [("text", text) for text in texts]
    )
    assert list(map(repr, numbers)) == [repr(try_parse_float(text)) for text in texts]


def test_ids_truncate_to_integers_without_precision_loss(spark):
    cases = {
        "3": 3,
        " +3.0 ": 3,
        "-3.9": -3,
        ".9": 0,
        "2." + "9" * 40: 2,
        "12e2": 1200,
        "1234e-2": 12,
        "0.0012E4": 12,
        "0e999999999999": 0,
        "1e-999999999999": 0,
        "9007199254740993.0": 2**53 + 1,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    invalid = (
        "9223372036854775808",
        "1e999999999999",
        "",
        ".",
        "e5",
        "３",
        "3\t",
        "NaN",
        None,
    )
    assert_cases(spark, decimals.to_id, "string", cases | dict.fromkeys(invalid))


def test_bounds_round_half_away_from_zero(spark):
    valid = {
        "1.0005": "1.001",
        "-1.0005": "-1.001",
        "1.0004" + "9" * 40: "1.000",
        " 5e-4 ": "0.001",
        "1e-999999999": "0",
        "0e99": "0",
        "9999999.9994": "9999999.999",
    }
    cases = {text: Decimal(value) for text, value in valid.items()}
    invalid = ("9999999.9995", "1e7", "NaN", "inf", "none", None)
    assert_cases(spark, decimals.to_bound, "string", cases | dict.fromkeys(invalid))


def test_time_bucket_floors_regardless_of_session_time_zone(spark):
    cases = {
        ts("2026-03-08 02:34:59.999999"): ts("2026-03-08 02:30"),
        ts("2026-03-08 02:35"): ts("2026-03-08 02:35"),
        ts("1969-12-31 23:59:59"): ts("1969-12-31 23:55"),
    }
    assert_cases(
        spark,
        lambda time: time_bucket(time, timedelta(minutes=5)),
        "timestamp_ntz",
        cases,
    )
    dst_gap_timestamp = ts("2026-03-08 02:30")
    assert (
        spark.range(1).select(timestamp_literal(dst_gap_timestamp)).first()[0]
        == dst_gap_timestamp
    )


def test_lookback_from_leap_day():
    assert lookback_start(date(2028, 2, 29)) == date(2026, 2, 28)
    assert lookback_start(date(2026, 3, 1)) == date(2024, 3, 1)


def test_layout_rejects_zero_column_step():
    with pytest.raises(ValueError, match="column_step"):
        SheetLayout(column_step=0)
