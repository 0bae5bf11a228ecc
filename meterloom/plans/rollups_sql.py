"""DuckDB SQL equivalents of the plans in `rollups`."""

from __future__ import annotations

from meterloom.plans.common_sql import STATISTICS, time_bucket_sql, rollup_input_sql

# Statistics rollup name -> (measure type, bucket width in seconds, dashboard label).
ROLLUP_DEFINITIONS = {
    "temp_1min": ("温度", 60, "温度_1分"),
    "temp_5min": ("温度", 300, "温度_5分"),
    "humid_5min": ("湿度", 300, "湿度"),
    "power_1min": ("電力", 60, "電力"),
}


def statistics_sql(name: str, **inputs: str) -> str:
    measure_type, bucket_seconds, _ = ROLLUP_DEFINITIONS[name]
    return f"""
        SELECT {time_bucket_sql("timestamp", bucket_seconds)} AS time_bucket, building_id, building_name,
            location_id, location_name, floor, measure_type_id, measure_type_name, {STATISTICS}
        FROM {rollup_input_sql(measure_type, **inputs)} GROUP BY ALL"""


def closings_sql(readings: str) -> str:
    """Build SQL that selects the last reading per tag and half hour, with a reset flag."""
    return f"""
        SELECT *, value AS last_value, timestamp AS last_timestamp,
            coalesce(lag(value) OVER (PARTITION BY tag_id ORDER BY timestamp) > value, false)
                AS monthly_reset
        FROM (
            FROM (SELECT *, {time_bucket_sql("timestamp", 1800)} AS half_hour_bucket FROM {readings})
            QUALIFY timestamp = max(timestamp) OVER (PARTITION BY tag_id, half_hour_bucket))"""


def counter_sql(**inputs: str) -> str:
    return f"""
        SELECT half_hour_bucket, building_id, building_name, location_id, location_name, floor,
            tag_id, last_value, last_timestamp, monthly_reset
        FROM ({closings_sql(rollup_input_sql("積算電力", **inputs))})"""


def dashboard_sql(**inputs: str) -> str:
    statistics_queries = [
        f"""SELECT time_bucket, building_name, location_name, floor, '{label}' AS data_type,
            avg_value AS value, min_value, max_value, sample_count
        FROM ({statistics_sql(name, **inputs)})"""
        for name, (_, _, label) in ROLLUP_DEFINITIONS.items()
    ]
    counter_query = f"""
        SELECT half_hour_bucket, building_name, location_name, floor, '積算電力',
            last_value, last_value, last_value, 1
        FROM ({counter_sql(**inputs)})"""
    return " UNION ALL ".join([*statistics_queries, counter_query])


TEMP_1MIN = statistics_sql("temp_1min")
TEMP_5MIN = statistics_sql("temp_5min")
HUMID_5MIN = statistics_sql("humid_5min")
POWER_1MIN = statistics_sql("power_1min")
INTEGRATED_POWER_30MIN = counter_sql()
BI_DASHBOARD = dashboard_sql()

BUCKET_STATS = f"""
    SELECT width_seconds, {time_bucket_sql("timestamp", "width_seconds")} AS time_bucket, building_id,
        location_id, measure_type_id, unit, {STATISTICS}
    FROM (SELECT *, unnest([3600, 86400]) AS width_seconds FROM {rollup_input_sql()}) GROUP BY ALL"""
