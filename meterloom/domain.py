"""Telemetry domain model: measure types, rollups, dimensions and sheet layout."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

# Measure type names as they appear in master workbooks. Matching is exact.
TEMPERATURE = "温度"
HUMIDITY = "湿度"
POWER = "電力"
ENERGY = "積算電力"

# Measure types that report instantaneous values, as opposed to cumulative counters.
GAUGE_MEASURES = (TEMPERATURE, HUMIDITY, POWER)

LOOKBACK_YEARS = 2


@dataclass(frozen=True)
class Period:
    """Time range from `start` (inclusive) to `end` (exclusive). Dates represent midnight UTC."""

    start: date | None = None
    end: date | None = None


# Readings dated outside this range come from loggers whose clock was reset.
STORABLE_PERIOD = Period(date(2024, 1, 1), date(2031, 1, 1))


@dataclass(frozen=True)
class Rollup:
    """A time-bucketed aggregation of one measure type, with its dashboard label."""

    name: str
    measure: str
    width: timedelta
    label: str


TEMP_1MIN = Rollup("temp_1min", TEMPERATURE, timedelta(minutes=1), "温度_1分")
TEMP_5MIN = Rollup("temp_5min", TEMPERATURE, timedelta(minutes=5), "温度_5分")
HUMID_5MIN = Rollup("humid_5min", HUMIDITY, timedelta(minutes=5), "湿度")
POWER_1MIN = Rollup("power_1min", POWER, timedelta(minutes=1), "電力")
COUNTER_30MIN = Rollup(
    "integrated_power_30min", ENERGY, timedelta(minutes=30), "積算電力"
)

STATISTICS_ROLLUPS = (TEMP_1MIN, TEMP_5MIN, HUMID_5MIN, POWER_1MIN)


def lookback_start(as_of: date) -> date:
    """Return the first day of the rollup lookback window. February 29 maps to February 28."""
    day = 28 if (as_of.month, as_of.day) == (2, 29) else as_of.day
    return date(as_of.year - LOOKBACK_YEARS, as_of.month, day)


@dataclass(frozen=True)
class Dimensions:
    """The four dimension tables that describe the sensors. A tag is one sensor channel."""

    buildings: DataFrame
    locations: DataFrame
    measure_types: DataFrame
    tags: DataFrame


@dataclass(frozen=True)
class SheetLayout:
    """Layout of a logger sheet. Row and column indexes are 1-based.

    `clock_zone` is the logger's time zone, as a region name or an offset such as "+09:00".
    `date_format` is a Spark datetime pattern, such as "d.M.yyyy", that takes precedence over the
    built-in formats when parsing date strings.
    """

    header_row: int = 36
    first_data_row: int = 40
    date_column: int = 1
    time_column: int = 2
    first_value_column: int = 4
    column_step: int = 2
    clock_zone: str = "UTC"
    date_format: str = ""

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if isinstance(value, int) and value < 1:
                raise ValueError(f"{name} must be at least 1, not {value}")
