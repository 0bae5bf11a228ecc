"""Schema and layout definitions for every table in the store."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterloom import schemas
from meterloom.domain import COUNTER_30MIN, STATISTICS_ROLLUPS


@dataclass(frozen=True)
class Table:
    """A Parquet table definition.

    If `time` is set, the table is partitioned by that column's month and then by day. `order` is
    the sort order across a partition's files, which enables file skipping for selective reads and
    upserts. `key` uniquely identifies a row within a day and defaults to the sort columns.
    """

    name: str
    ddl: str
    order: tuple[str, ...]
    time: str | None = None
    key: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def order_columns(self) -> list[str]:
        return [sort_expr.removesuffix(" desc") for sort_expr in self.order]

    @property
    def key_columns(self) -> list[str]:
        return list(self.key) or self.order_columns

    def sort_order(self) -> list[Column]:
        return [
            F.asc(column) if column == sort_expr else F.desc(column)
            for column, sort_expr in zip(self.order_columns, self.order)
        ]


# Dimensions.

BUILDINGS = Table("buildings", schemas.BUILDINGS, ("building_id",))
LOCATIONS = Table(
    "locations", schemas.LOCATIONS, ("building_id", "floor", "location_id")
)
MEASURE_TYPES = Table("measure_types", schemas.MEASURE_TYPES, ("measure_type_id",))
TAGS = Table(
    "tags", schemas.TAGS, ("building_id", "location_id", "measure_type_id", "tag_id")
)
DIMENSIONS = (BUILDINGS, LOCATIONS, MEASURE_TYPES, TAGS)

# Per-site dimensions, with the path of their source workbook.
SITE_DIMENSIONS = {
    table.name: Table(
        f"site_{table.name}",
        f"site string, {table.ddl}, source_path string",
        ("site", *table.order),
    )
    for table in DIMENSIONS
}

MASTER_VALIDATION_RESULTS = Table(
    "master_verdicts",
    f"{schemas.DELIVERY}, site string, verdict string, error string, column_violations bigint, "
    "key_violations bigint, reference_violations bigint, tag_rows bigint",
    ("path", "modified"),
)
MASTER_VIOLATIONS = Table(
    "master_violations",
    "path string, table_name string, row_no int, check_name string, subject string, detail string",
    ("path", "table_name", "row_no"),
)

# Readings. The source columns record each value's lineage down to the cell, and are null for
# bulk-loaded rows.

MEASUREMENTS = Table(
    "measurements",
    f"{schemas.MEASUREMENTS}, source_modified timestamp_ntz, source_path string, "
    "source_row_no int, source_col_no int",
    ("tag_id", "timestamp desc"),
    time="timestamp",
)
OUT_OF_RANGE = Table(
    "out_of_range_measurements", schemas.MEASUREMENTS, ("tag_id", "timestamp")
)

# Keys changed by upserts since the last rollup refresh.
CHANGED_READINGS = Table(
    "changed_readings", "timestamp timestamp_ntz, tag_id bigint", ("tag_id",)
)

# Rollups.

_LOCATION_DDL = (
    "building_id bigint, building_name string, location_id bigint, location_name string, "
    "floor string"
)
_STATISTICS_DDL = "avg_value double, min_value double, max_value double, sample_count bigint, stddev_value double"
_STATISTICS_KEY_COLUMNS = (
    "time_bucket",
    "building_id",
    "location_id",
    "measure_type_id",
)
_LAST_READING_DDL = (
    "last_value double, last_timestamp timestamp_ntz, monthly_reset boolean"
)
_METER_DAY_DDL = (
    "tag_id bigint, half_hour_bucket timestamp_ntz, opening_value double, opening_reset boolean, "
    "last_value double"
)

STATISTICS = {
    rollup.name: Table(
        rollup.name,
        f"time_bucket timestamp_ntz, {_LOCATION_DDL}, measure_type_id bigint, measure_type_name string, "
        f"{_STATISTICS_DDL}",
        ("building_id", "floor", "time_bucket desc", "location_id"),
        time="time_bucket",
        key=_STATISTICS_KEY_COLUMNS,
    )
    for rollup in STATISTICS_ROLLUPS
}
COUNTER_ROLLUP = Table(
    COUNTER_30MIN.name,
    f"half_hour_bucket timestamp_ntz, {_LOCATION_DDL}, tag_id bigint, {_LAST_READING_DDL}",
    ("half_hour_bucket desc", "building_id", "tag_id"),
    time="half_hour_bucket",
)
ROLLUPS = (*STATISTICS.values(), COUNTER_ROLLUP)

# Tables created when a store is initialized.
CORE_TABLES = (*DIMENSIONS, MEASUREMENTS, *ROLLUPS)

# One row per meter and day of COUNTER_ROLLUP. Provides the values before and after a changed day.
METER_DAYS = Table("meter_days", _METER_DAY_DDL, ("tag_id",), time="half_hour_bucket")

# Ingestion results for each delivery. These tables are partitioned by delivery time.

_CELL_SORT_COLUMNS = ("path", "modified", "row_no", "col_no")

LEDGER = Table(
    "ledger",
    f"{schemas.DELIVERY}, status string, archive_name string, readings_accepted bigint, "
    "readings_rejected bigint",
    ("path", "modified"),
    time="modified",
)
QUARANTINE = Table(
    "quarantine",
    f"{schemas.DELIVERY}, archive_name string, error string, content binary",
    ("path", "modified"),
    time="modified",
)
UNKNOWN_CODES = Table(
    "unknown_codes",
    f"{schemas.DELIVERY}, col_no int, tag_code string",
    ("path", "modified", "col_no"),
    time="modified",
)
REJECTED_READINGS = Table(
    "rejected_readings",
    f"{schemas.INCOMING_READINGS}, raw_text string, reject_reason string",
    _CELL_SORT_COLUMNS,
    time="modified",
)

# Tables maintained by the live monitors in `meterloom.streaming`.

LIVE_STATISTICS = Table(
    "live_statistics",
    "time_bucket timestamp_ntz, building_id bigint, location_id bigint, measure_type_id bigint, "
    f"{_STATISTICS_DDL}",
    ("building_id", "location_id", "time_bucket desc"),
    time="time_bucket",
    key=_STATISTICS_KEY_COLUMNS,
)
LIVE_COUNTER = Table(
    "live_counter",
    f"tag_id bigint, half_hour_bucket timestamp_ntz, {_LAST_READING_DDL}",
    ("tag_id", "half_hour_bucket desc"),
    time="half_hour_bucket",
)
LIVE_METER_DAYS = Table(
    "live_meter_days", _METER_DAY_DDL, ("tag_id",), time="half_hour_bucket"
)
LIVE_BOARD = Table("live_board", MEASUREMENTS.ddl, ("tag_id",))
CELL_OUTCOMES = Table(
    "cell_outcomes",
    f"{schemas.CELL}, outcome string",
    _CELL_SORT_COLUMNS,
    time="modified",
)
OUTCOME_COUNTS = Table(
    "outcome_counts",
    "delivery_hour timestamp_ntz, outcome string, cell_count bigint",
    ("delivery_hour", "outcome"),
    time="delivery_hour",
)
DAILY_SESSIONS = Table(
    "daily_sessions",
    "tag_id bigint, started timestamp_ntz, ended timestamp_ntz, sample_count bigint",
    ("tag_id", "started"),
    time="started",
)
DEMAND_PANES = Table(
    "demand_panes",
    "tag_id bigint, pane_start timestamp_ntz, power_sum double, max_power double, "
    "sample_count bigint",
    ("tag_id", "pane_start"),
    time="pane_start",
)
CLIMATE_READINGS = Table(
    "climate_readings",
    f"{schemas.MEASUREMENTS}, location_id bigint, feed string",
    ("location_id", "feed", "timestamp", "tag_id"),
    time="timestamp",
)
CLIMATE_PAIRS = Table(
    "climate_pairs",
    "temperature_tag_id bigint, temperature_timestamp timestamp_ntz, humidity_tag_id bigint, "
    "humidity_timestamp timestamp_ntz, location_id bigint, temperature double, humidity double",
    (
        "location_id",
        "temperature_timestamp",
        "temperature_tag_id",
        "humidity_timestamp",
    ),
    time="temperature_timestamp",
    key=(
        "temperature_tag_id",
        "temperature_timestamp",
        "humidity_tag_id",
        "humidity_timestamp",
    ),
)

TABLES_BY_NAME = {
    table.name: table
    for table in (
        *DIMENSIONS,
        *SITE_DIMENSIONS.values(),
        MASTER_VALIDATION_RESULTS,
        MASTER_VIOLATIONS,
        MEASUREMENTS,
        OUT_OF_RANGE,
        CHANGED_READINGS,
        *ROLLUPS,
        METER_DAYS,
        LEDGER,
        QUARANTINE,
        UNKNOWN_CODES,
        REJECTED_READINGS,
        LIVE_STATISTICS,
        LIVE_COUNTER,
        LIVE_METER_DAYS,
        LIVE_BOARD,
        CELL_OUTCOMES,
        OUTCOME_COUNTS,
        DAILY_SESSIONS,
        DEMAND_PANES,
        CLIMATE_READINGS,
        CLIMATE_PAIRS,
    )
}
