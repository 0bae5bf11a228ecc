"""DuckDB SQL equivalents of the plans in `streams`, run as one batch over the full table."""

from meterloom.plans import common_sql
from meterloom.plans.common_sql import (
    active_readings_sql,
    finite_readings_sql,
    time_bucket_sql,
    upsert_sql,
    deduplicate_sql,
)
from meterloom.plans.rollups_sql import closings_sql

STREAM_UPSERT_READINGS = f"SELECT * FROM {upsert_sql()}"

STREAM_BUCKET_STATS = f"""
    SELECT date_trunc('minute', timestamp) AS time_bucket, building_id, location_id,
        measure_type_id, {common_sql.STATISTICS}
    FROM {active_readings_sql("温度", "電力", source=deduplicate_sql())} GROUP BY ALL"""

STREAM_COUNTER_RESETS = f"""
    SELECT tag_id, half_hour_bucket, last_value, last_timestamp, monthly_reset
    FROM ({closings_sql(active_readings_sql("積算電力", source=deduplicate_sql()))})"""

STREAM_LATEST_READINGS = f"""
    SELECT tag_id, timestamp AS last_timestamp, value AS last_value, path AS source_path
    FROM {deduplicate_sql()} QUALIFY timestamp = max(timestamp) OVER (PARTITION BY tag_id)"""

STREAM_REJECT_COUNTS = f"""
    SELECT date_trunc('hour', modified) AS delivery_hour, outcome,
        count(DISTINCT (path, modified, row_no, col_no)) AS cell_count
    FROM {common_sql.INCOMING_OUTCOMES} GROUP BY ALL"""

STREAM_REPORTING_SESSIONS = """
    WITH starts AS (
        SELECT *, (timestamp < lag(timestamp) OVER (PARTITION BY tag_id ORDER BY timestamp)
            + INTERVAL 100 MINUTE) IS NOT TRUE AS is_start
        FROM measurements)
    SELECT tag_id, started, max(timestamp) AS ended, count(*) AS sample_count
    FROM (
        SELECT *, max(timestamp) FILTER (is_start) OVER (PARTITION BY tag_id ORDER BY timestamp)
            AS started
        FROM starts)
    GROUP BY ALL"""

STREAM_SLIDING_DEMAND = f"""
    SELECT tag_id, {time_bucket_sql("timestamp", 600)} - to_minutes(back) AS window_start,
        avg(value) AS mean_power, max(value) AS max_power, count(*) AS sample_count
    FROM (SELECT *, unnest([0, 10, 20]) AS back FROM {finite_readings_sql("電力")}) GROUP BY ALL"""

STREAM_CLIMATE_JOIN = f"""
    SELECT t.tag_id AS temperature_tag_id, t.timestamp AS temperature_timestamp,
        h.tag_id AS humidity_tag_id, h.timestamp AS humidity_timestamp, location_id,
        t.value AS temperature, h.value AS humidity
    FROM {finite_readings_sql("温度")} t JOIN {finite_readings_sql("湿度")} h USING (location_id)
    WHERE t.value >= 24 AND h.value >= 50
        AND abs(date_diff('microsecond', t.timestamp, h.timestamp)) <= 60000000"""
