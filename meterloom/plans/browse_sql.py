"""DuckDB reference queries for the plans in `browse`."""

from meterloom.plans import rollups_sql
from meterloom.plans.common_sql import (
    enriched_readings_sql,
    time_bucket_sql,
    rollup_input_sql,
)

ENRICH_MEASUREMENTS = f"SELECT * FROM {enriched_readings_sql()}"

FIND_TAGS = """
    SELECT tag_id, tag_code, t.building_id, building_name, location_id, location_name, floor,
        measure_type_id, measure_type_name, unit, is_active,
        row_number() OVER (
            PARTITION BY t.building_id ORDER BY location_id, measure_type_id, tag_id
        )::INTEGER AS position,
        t.building_id <> l.building_id AS building_mismatch
    FROM tags t
    JOIN buildings b ON b.building_id = t.building_id
    JOIN locations l USING (location_id)
    JOIN measure_types USING (measure_type_id)
    WHERE measure_type_name IN ('温度', '湿度', 'CO2')"""

DASHBOARD_PAGE = f"""
    SELECT row_number() OVER (
            ORDER BY time_bucket DESC, data_type, building_name, location_name, floor, min_value,
                max_value, sample_count, value
        )::INTEGER AS position, *
    FROM ({rollups_sql.BI_DASHBOARD})
    WHERE time_bucket < TIMESTAMP '2026-03-02'
    QUALIFY position <= 5000"""

TAG_HISTORY = """
    SELECT row_number() OVER (ORDER BY timestamp DESC)::INTEGER AS position, timestamp, tag_id,
        value
    FROM measurements JOIN tags USING (tag_id)
    WHERE tag_code = 'CH00000001'
        AND timestamp >= TIMESTAMP '2026-02-01' AND timestamp < TIMESTAMP '2026-03-01'
    QUALIFY position <= 5000"""

ROLLUP_SLICE = f"""
    SELECT *, row_number() OVER (
        PARTITION BY building_id ORDER BY time_bucket DESC, location_id, measure_type_id
    ) AS position
    FROM ({rollups_sql.TEMP_5MIN})
    WHERE floor = '1F'
        AND time_bucket >= TIMESTAMP '2026-02-16' AND time_bucket < TIMESTAMP '2026-03-02'"""

LATEST_READINGS = """
    SELECT tag_id, tag_code, max(timestamp) AS last_timestamp,
        arg_max(value, timestamp) AS last_value,
        coalesce(max(timestamp) < TIMESTAMP '2026-03-01 22:00:00', true) AS stale
    FROM tags
    LEFT JOIN (FROM measurements WHERE timestamp <= TIMESTAMP '2026-03-02') USING (tag_id)
    GROUP BY ALL"""

DRILL_DOWN_PEAKS = f"""
    WITH readings AS MATERIALIZED (
        SELECT *, {time_bucket_sql("timestamp", "width")} AS time_bucket
        FROM {rollup_input_sql()} JOIN (VALUES
            ('temp_5min', '温度', 300), ('humid_5min', '湿度', 300), ('power_1min', '電力', 60)
        ) r(rollup_name, measure_type_name, width) USING (measure_type_name)),
    peaks AS (
        SELECT DISTINCT ON (rollup_name, building_id, floor) * FROM readings
        WHERE time_bucket >= TIMESTAMP '2026-02-16' AND time_bucket < TIMESTAMP '2026-03-02'
        ORDER BY value DESC, time_bucket DESC, location_id, measure_type_id)
    SELECT p.rollup_name, building_id, p.floor, location_id, p.time_bucket, p.value AS peak_value,
        r.tag_id, r.timestamp, r.value, r.time_bucket = p.time_bucket AS in_bucket
    FROM peaks p JOIN readings r USING (building_id, location_id, measure_type_id)
    WHERE r.timestamp >= p.time_bucket - INTERVAL 1 HOUR
        AND r.timestamp < p.time_bucket + INTERVAL 1 HOUR"""
