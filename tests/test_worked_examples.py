"""Test report business rules on synthetic rows against hand-calculated results."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest

from meterloom.domain import ENERGY, HUMIDITY, POWER, TEMPERATURE, Period
from meterloom.plans import (
    browse,
    climate,
    energy,
    masters,
    models,
    quality,
    rollups,
    sheets,
    storage,
)
from tests.awkward_exports import write_exports
from tests.builders import MEASURE_IDS, ts, tag, collect_sorted_tuples

DAY = date(2026, 2, 23)
T, H, P, E = (
    MEASURE_IDS[measure] for measure in (TEMPERATURE, HUMIDITY, POWER, ENERGY)
)

# Tags 1-4 and 11-14 are in location 1, tags 21-24 in location 2. The last digit is the measure type.
TAGS = [
    tag(base + n, n, location=1 + base // 20)
    for base in (0, 10, 20)
    for n in (T, H, P, E)
]


def when(time: str | datetime) -> datetime:
    """Convert a full timestamp, or a time of day on `DAY` (a Monday), to a datetime."""
    if isinstance(time, datetime):
        return time
    return ts(time if "-" in time else f"{DAY} {time}")


def make_series(
    tag_id: int, values: list, minutes: int = 30, start: str = "00:00"
) -> list[tuple]:
    times = (when(start) + timedelta(minutes=minutes * n) for n in range(len(values)))
    return [
        (time, tag_id, value) for time, value in zip(times, values) if value is not None
    ]


@pytest.fixture
def run(spark, tmp_path):
    """Run a plan on (timestamp, tag_id, value) rows and return selected columns as sorted tuples."""

    def run(
        plan, readings, columns: str, tags=TAGS, extra_tables=None, **options
    ) -> list[tuple]:
        tables = {
            "buildings": [(1, "Hall"), (2, "Annex")],
            "locations": [(1, 1, "Office", "1F"), (2, 1, "Lab", "2F")],
            "measure_types": [
                (measure_id, name, "u") for name, measure_id in MEASURE_IDS.items()
            ],
            "tags": tags,
            "measurements": [
                (when(time), tag_id, float(v)) for time, tag_id, v in readings
            ],
        }
        write_exports(tmp_path, tables | (extra_tables or {}))
        return collect_sorted_tuples(
            plan(spark, str(tmp_path), **options), *columns.split()
        )

    return run


def test_consumption_handles_gaps_and_counter_resets(run):
    readings = [*make_series(E, [10, 10, None, 14, 3]), ("00:10", E, 9)]
    actual = run(
        energy.energy_consumption_30min, readings, "consumption elapsed_minutes"
    )
    assert actual == [(1, 30), (3, 30), (4, 60), (None, None)]


def test_consumption_deltas_roll_up_by_month_at_every_level(run):
    readings = make_series(E, [10, 12, 1], start="2026-01-31 23:00") + make_series(
        20 + E, [5, 9]
    )
    columns = "level consumption meter_count reset_count"
    actual = run(energy.energy_monthly_hierarchy, readings, columns)
    totals = [(2, 1, 0), (5, 2, 1)]
    subtotals = [(1, 1, 1), (2, 1, 0), (4, 1, 0)]
    levels = {
        "building": totals,
        "estate": totals,
        "floor": subtotals,
        "location": subtotals,
    }
    assert actual == [(level, *row) for level, rows in levels.items() for row in rows]


def test_classifies_counter_reset_causes(run):
    cases = [
        ("dip", [1000, 0, 1003], "00:00"),
        ("dip", [1000, 0, 0, 1000], "00:00"),
        ("dip", [1000, *[0] * 10, 1010], "2026-01-31 23:30"),
        ("dip dip", [1000, 500, 0, 1003], "00:00"),
        ("month_start", [10, 0, 4, 8, 12], "2026-01-31 23:30"),
        ("replaced", [10, 0, 4, 8, 12], "00:00"),
        ("replaced", [1000, *[None] * 47, 5, 6], "00:00"),
        ("unconfirmed", [1000, *[None] * 48 * 28, 5, 6], "2026-01-20"),
        ("unconfirmed", [1000, 0], "00:00"),
    ]
    readings = [
        row
        for n, case in enumerate(cases)
        for row in make_series(n, case[1], start=case[2])
    ]
    meters = [tag(n, ENERGY) for n in range(len(cases))]
    expected = [(n, cause) for n, case in enumerate(cases) for cause in case[0].split()]
    assert (
        run(energy.counter_reset_causes, readings, "tag_id cause", meters) == expected
    )


def test_peak_demand_sums_tag_means_and_breaks_ties_by_earliest_bucket(run):
    readings = [*make_series(P, [4, 9, 9, 2]), ("00:10", P, 8), ("00:20", 10 + P, 2)]
    columns = "peak_rank half_hour_bucket demand mean_demand"
    actual = run(energy.peak_demand_monthly, readings, columns)
    assert actual == [
        (1, when("00:30"), 9, 7),
        (2, when("01:00"), 9, 7),
        (3, when("00:00"), 8, 7),
    ]


def test_power_integration_caps_intervals_at_one_hour_and_splits_at_midnight(run):
    readings = [("10:00", P, 2), ("23:00", P, 4), ("23:30", P, 8)]
    actual = run(
        energy.power_to_energy_daily,
        readings,
        "reading_date covered_seconds energy_kwh",
    )
    assert actual == [(DAY, 7200, 8), (date(2026, 2, 24), 1800, 4)]


def test_reconciliation_ratio_is_null_when_power_is_zero(run):
    readings = [
        *make_series(E, [1, 7]),
        ("05:00", P, 4),
        *make_series(20 + E, [1, 2]),
        ("05:00", 20 + P, 0),
    ]
    actual = run(
        energy.meter_power_reconciliation, readings, "metered_kwh integrated_kwh ratio"
    )
    assert actual == [(1, 0, None), (6, 4, 1.5)]


def test_weekly_load_profile_weights_hours_equally(run):
    readings = [
        ("09:00", P, 1),
        ("09:59", P, 3),
        ("09:30", 10 + P, 4),
        ("2026-02-16 09:00", P, 2),
    ]
    columns = "iso_weekday hour_of_day hour_count mean_load min_load max_load"
    assert run(energy.weekly_load_profile, readings, columns) == [(1, 9, 2, 4, 2, 6)]


def test_load_duration_curve_rounds_ranks_up(run):
    actual = run(
        energy.load_duration_curve,
        make_series(P, [1, 5, 5, 9]),
        "share_percent load_value",
    )
    assert [value for _, value in actual] == [9] * 6 + [5] * 10 + [1] * 5


def test_tag_search_and_enrichment_include_inactive_tags(run):
    tags = [tag(1, H), tag(2, T, active=None), tag(3, T, building=2), tag(4, P)]
    tags.append(tag(5, T, location=9))
    actual = run(browse.find_tags, [], "tag_id position building_mismatch", tags)
    assert actual == [(1, 2, False), (2, 1, False), (3, 1, True)]
    readings = [("00:00", tag_id, 0) for tag_id in (2, 3, 5, 6)]
    enriched = run(
        browse.enrich_measurements, readings, "tag_id building_name location_name", tags
    )
    assert enriched == [(2, "Hall", "Office"), (3, "Annex", "Office")]


@pytest.mark.parametrize("limit", [1, 2, 9])
def test_dashboard_extends_lookback_to_fill_page(run, limit):
    days = ("2026-03-02", "2026-03-01", "2026-02-10", "2025-01-01")
    readings = [(day, P, value) for value, day in enumerate(days)]
    actual = run(browse.dashboard_page, readings, "position value", limit=limit)
    assert actual == [(1, 1), (2, 2), (3, 3)][:limit]


def test_tag_history_and_rollup_slice_include_start_and_exclude_end(run):
    readings = [
        *make_series(T, [1, 2, 3, 4], minutes=24 * 60, start="2026-02-22"),
        ("00:00", 20 + T, 9),
    ]
    period = Period(DAY, date(2026, 2, 25))
    history = run(
        browse.tag_history, readings, "position value", tag_code="T1", period=period
    )
    assert history == run(
        browse.rollup_slice, readings, "position avg_value", period=period
    )
    assert history == [(1, 3), (2, 2)]


def test_latest_reading_is_stale_when_older_than_two_hours(run):
    readings = [
        ("2026-03-01 22:00", 1, 1),
        ("2026-03-01 21:59:59", 2, 2),
        ("2026-03-02", 3, 3),
    ]
    readings.append(("2026-03-02 00:00:01", 4, 4))
    actual = run(browse.latest_readings, readings, "last_value stale", TAGS[:4])
    assert actual == [(1, False), (2, True), (3, False), (None, True)]


def test_daily_stats_aggregate_raw_readings_by_local_date(run):
    readings = [("14:00", T, 1), ("14:01", T, 2), ("14:59", 10 + T, 6), ("15:00", T, 9)]
    actual = run(
        climate.daily_stats_local_time, readings, "bucket_count avg_value stddev_value"
    )
    assert actual == [(1, 9, None), (2, 3, pytest.approx(math.sqrt(7)))]


def test_asof_join_matches_latest_humidity_within_30_minutes(run):
    readings = [("00:45", H, 40), ("00:45", 10 + H, 50), ("00:50", 20 + H, 60)]
    readings += [("00:44", T, 1), ("00:45", T, 2), ("01:15", T, 3), ("01:15:01", T, 4)]
    actual = run(climate.climate_asof_pairs, readings, "temperature humidity")
    assert actual == [(1, None), (2, 40), (3, 40), (4, None)]


def test_excursions_end_at_threshold_or_after_long_gap(run):
    readings = make_series(
        T, [27, 28, 26, 17, 16, None, 15, 18], minutes=120, start="22:00"
    )
    actual = run(
        climate.temperature_excursions, readings, "direction sample_count extreme_value"
    )
    assert actual == [("cold", 1, 15), ("cold", 2, 16), ("hot", 2, 28)]


def test_sensor_drift_is_measured_from_group_median(run):
    tags = [tag(n, T, location=1 + n // 4) for n in range(6)]
    readings = [
        ("00:00", n, value) for n, value in enumerate([19, 20, 21, 22.1, 0, 50])
    ]
    actual = run(
        climate.sibling_sensor_drift, readings, "tag_id group_median drifting", tags
    )
    assert actual == [
        (0, 20.5, False),
        (1, 20.5, False),
        (2, 20.5, False),
        (3, 20.5, True),
    ]


def test_interpolation_only_fills_gaps_up_to_two_hours(run):
    readings = [("00:00", T, 0), ("02:00", T, 8), ("04:00:01", T, 99)]
    actual = run(climate.resample_interpolate, readings, "value interpolated")
    assert actual == [(value, 0 < value < 8) for value in range(9)]


def test_downsampling_keeps_endpoints_and_earliest_min_and_max(run):
    actual = run(
        climate.chart_downsample,
        make_series(T, [5, 1, 3, 1, 5]),
        "timestamp is_min is_max",
    )
    times = map(when, ("00:00", "00:30", "02:00"))
    assert actual == list(zip(times, (False, True, False), (True, False, False)))


def test_wide_table_and_bucket_stats_aggregate_across_tags(run):
    readings = [
        ("00:00", T, 20),
        ("00:29:59", 10 + T, 22),
        ("00:10", P, 5),
        ("01:00", T, 30),
    ]
    wide_rows = run(
        climate.location_wide_table, readings, "temperature humidity power sample_count"
    )
    assert wide_rows == [(21, None, 5, 3), (30, None, None, 1)]
    stats = run(rollups.bucket_stats, readings, "width_seconds avg_value")
    assert stats == [(3600, 5), (3600, 21), (3600, 30), (86400, 5), (86400, 24)]


def test_audit_treats_bounds_as_inclusive(run):
    tags = [tag(1, T, bounds=("0", "25.3")), tag(2, T, active=None), tag(3, T)]
    readings = [
        *make_series(1, [-1, 0, 25.3, 26, 27]),
        ("00:00", 2, 0),
        ("00:00", 4, 0),
    ]
    actual = run(
        quality.audit_stored_readings,
        readings,
        "status below_minimum above_maximum",
        tags,
    )
    assert actual == [
        ("active", 1, 2),
        ("inactive", 0, 0),
        ("orphan", 0, 0),
        ("silent", 0, 0),
    ]


def test_daily_completeness_requires_all_24_hours(run):
    readings = make_series(T, [0] * 47, minutes=60)
    days = Period(DAY, date(2026, 2, 26))
    actual = run(
        quality.daily_completeness,
        readings,
        "hours_covered status",
        TAGS[:1],
        days=days,
    )
    assert actual == [(0, "missing"), (23, "partial"), (24, "complete")]


def test_stuck_sensor_detection_requires_six_readings_and_three_hours(run):
    readings = (
        make_series(T, [7] * 6, 36, "23:00")
        + make_series(H, [7] * 6, 35)
        + make_series(P, [7] * 5, 60)
    )
    assert run(quality.stuck_sensors, readings, "tag_id sample_count") == [(T, 6)]


def test_model_recovers_temperature_slope_despite_daily_seasonality(run):
    temperatures = [hour * 7 % 11 for hour in range(168)]
    loads = [
        2 * temperature + 10 * (hour % 24)
        for hour, temperature in enumerate(temperatures)
    ]
    readings = (
        make_series(T, temperatures, 60)
        + make_series(P, loads, 60)
        + make_series(10 + P, loads[1:], 60)
    )
    actual = run(models.power_temperature_model, readings, "tag_id slope rmse_model")
    assert actual == [(P, pytest.approx(2), pytest.approx(0, abs=1e-6))]


def test_reports_upsert_changes_and_conflicting_deliveries(run):
    incoming = [
        ("a", "01:00", 1.0),
        ("b", "01:00", 1.0),
        ("a", "02:00", 7.0),
        ("b", "02:00", 8.0),
    ]
    incoming.append(("a", "03:00", 3.0))
    rows = [
        (p, ts("2026-02-25"), n, 4, when(t), T, v)
        for n, (p, t, v) in enumerate(incoming)
    ]
    stored = [("01:00", T, 1), ("02:00", T, 2)]
    extra_tables = {"incoming_readings": rows}
    change_log = run(
        storage.upsert_change_log,
        stored,
        "action old_value new_value days_late",
        extra_tables=extra_tables,
    )
    assert change_log == [
        ("insert", None, 3, 2),
        ("unchanged", 1, 1, 2),
        ("update", 2, 8, 2),
    ]
    conflicts = run(
        storage.conflicting_deliveries,
        [],
        "value_count conflicting",
        extra_tables=extra_tables,
    )
    assert conflicts == [(1, False), (2, True)]


def test_reports_known_unknown_and_mistyped_sheet_columns(run):
    grid = {
        36: ["", "", "", "T1", "", " ｔ2", "", "other"],
        40: ["2026-02-23", "9:00", "", "20", "", "5"],
        41: ["2026-02-23", "9:00", "", "21", "", "n/a", "", "1"],
        42: ["2026-02-23", "24:00", "", "22"],
    }
    rows = [
        ("a", when("12:00"), n, [("text", t) for t in texts])
        for n, texts in grid.items()
    ]
    extra_tables = {"sheet_rows": rows}
    columns = (
        "sheet_width known_columns unknown_columns accepted rejected distinct_keys"
    )
    assert run(sheets.ingest_summary, [], columns, extra_tables=extra_tables) == [
        (8, 1, 2, 2, 1, 1)
    ]
    unknown_tags = run(
        sheets.unknown_tags, [], "tag_code ignored_cells", extra_tables=extra_tables
    )
    assert unknown_tags == [(" ｔ2", 2), ("other", 1)]
    assert run(
        sheets.mistyped_tag_codes, [], "suggested_code", extra_tables=extra_tables
    ) == [("T2",)]


def test_master_draft_removes_tags_only_from_its_own_locations(run):
    tags = [tag(1, T), tag(2, T, active=None), tag(3, T), tag(4, T, location=2)]
    rows = [("d", "tbl_tags", n, [("tag_code", f"T{n}")]) for n in (1, 2, 9)]
    rows.append(
        ("d", "tbl_locations", 1, [("location_id", "1"), ("location_name", "Office")])
    )
    actual = run(
        masters.master_tag_changes, [], "tag_code change", tags, {"master_rows": rows}
    )
    assert actual == [("T2", "changed"), ("T3", "removed"), ("T9", "added")]
