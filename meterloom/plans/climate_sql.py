"""DuckDB reference queries for the plans in `climate`."""

from meterloom.plans import common_sql
from meterloom.plans.common_sql import (
    active_readings_sql,
    finite_readings_sql,
    time_bucket_sql,
    rollup_input_sql,
)

_TEMPERATURE_READINGS = finite_readings_sql("温度")

DAILY_STATS_LOCAL_TIME = f"""
    SELECT (timestamp + INTERVAL 9 HOUR)::DATE AS local_date, building_id, location_id,
        measure_type_id, count(DISTINCT {time_bucket_sql("timestamp", 300)}) AS bucket_count,
        {common_sql.STATISTICS}
    FROM {rollup_input_sql("温度", "湿度")} GROUP BY ALL"""

CLIMATE_ASOF_PAIRS = f"""
    WITH humid AS (
        SELECT location_id, timestamp, min(tag_id) AS tag_id, arg_min(value, tag_id) AS value
        FROM {active_readings_sql("湿度")} GROUP BY ALL),
    paired AS (
        SELECT t.*, CASE WHEN h.timestamp >= t.timestamp - INTERVAL 30 MINUTE THEN h END AS partner
        FROM {active_readings_sql("温度")} t
        ASOF LEFT JOIN humid h ON h.location_id = t.location_id AND t.timestamp >= h.timestamp)
    SELECT tag_id, timestamp, location_id, value AS temperature, partner.tag_id AS humidity_tag_id,
        partner.timestamp AS humidity_timestamp, partner.value AS humidity
    FROM paired"""

TEMPERATURE_EXCURSIONS = f"""
    WITH sides AS (
        SELECT *, CASE WHEN value < 18 THEN 'cold' WHEN value > 26 THEN 'hot' END AS direction
        FROM {_TEMPERATURE_READINGS}),
    starts AS (
        SELECT *, (direction = lag(direction) OVER series
            AND timestamp <= lag(timestamp) OVER series + INTERVAL 2 HOUR) IS NOT TRUE AS is_start
        FROM sides WINDOW series AS (PARTITION BY tag_id ORDER BY timestamp)),
    episodes AS (
        SELECT *, max(timestamp) FILTER (is_start) OVER (PARTITION BY tag_id ORDER BY timestamp)
            AS started
        FROM starts)
    SELECT tag_id, started, max(timestamp) AS ended, direction, count(*) AS sample_count,
        if(direction = 'cold', min(value), max(value)) AS extreme_value
    FROM episodes WHERE direction IS NOT NULL GROUP BY tag_id, started, direction"""

SIBLING_SENSOR_DRIFT = f"""
    SELECT tag_id, reading_date, location_id, count(*) OVER siblings AS tag_count, day_mean,
        median(day_mean) OVER siblings AS group_median,
        round(abs(day_mean - group_median), 6) > 1.5 AS drifting
    FROM (SELECT tag_id, timestamp::DATE AS reading_date, location_id, avg(value) AS day_mean
        FROM {_TEMPERATURE_READINGS} GROUP BY ALL)
    WINDOW siblings AS (PARTITION BY location_id, reading_date)
    QUALIFY tag_count >= 3"""

SENSOR_CORRELATIONS = f"""
    WITH hourly AS (
        SELECT building_id, tag_id, date_trunc('hour', timestamp) AS hour_start, avg(value) AS mean
        FROM {_TEMPERATURE_READINGS} GROUP BY ALL)
    SELECT a.tag_id AS tag_a, b.tag_id AS tag_b, building_id, count(*) AS hour_count,
        CASE WHEN least(max(a.mean) - min(a.mean), max(b.mean) - min(b.mean)) >= 1e-6
            THEN corr(a.mean, b.mean) END AS correlation
    FROM hourly a JOIN hourly b USING (building_id, hour_start)
    WHERE a.tag_id < b.tag_id GROUP BY ALL HAVING count(*) >= 48"""

CORRELATED_SENSOR_GROUPS = f"""
    WITH RECURSIVE links AS (
        SELECT unnest([tag_a, tag_b]) AS here, unnest([tag_b, tag_a]) AS there
        FROM ({SENSOR_CORRELATIONS}) WHERE correlation >= 0.9),
    reach AS (
        SELECT DISTINCT tag_id, building_id, tag_id AS here FROM {_TEMPERATURE_READINGS}
        UNION SELECT tag_id, building_id, there FROM reach JOIN links USING (here))
    SELECT tag_id, building_id, min(here) AS zone_id, count(*) AS zone_size
    FROM reach GROUP BY ALL"""

RESAMPLE_INTERPOLATE = f"""
    WITH readings AS {finite_readings_sql("温度", "湿度")},
    segments AS (
        SELECT *, lead(timestamp) OVER series AS next_time, lead(value) OVER series AS next_value
        FROM readings WINDOW series AS (PARTITION BY tag_id ORDER BY timestamp)
        QUALIFY next_time <= timestamp + INTERVAL 2 HOUR)
    SELECT tag_id, timestamp AS grid_time, value, false AS interpolated
    FROM readings WHERE timestamp = {time_bucket_sql("timestamp", 900)}
    UNION ALL
    SELECT tag_id, grid_time, value + (next_value - value)
        * date_diff('microsecond', timestamp, grid_time)
        / date_diff('microsecond', timestamp, next_time), true
    FROM (
        SELECT *, unnest(range({time_bucket_sql("timestamp", 900)}, next_time, INTERVAL 15 MINUTE))
            AS grid_time
        FROM segments)
    WHERE grid_time > timestamp"""

CHART_DOWNSAMPLE = f"""
    SELECT tag_id, timestamp, slot_start, value,
        row_number() OVER (slot ORDER BY timestamp) = 1 AS is_first,
        row_number() OVER (slot ORDER BY timestamp DESC) = 1 AS is_last,
        row_number() OVER (slot ORDER BY value, timestamp) = 1 AS is_min,
        row_number() OVER (slot ORDER BY value DESC, timestamp) = 1 AS is_max
    FROM (SELECT *, {time_bucket_sql("timestamp", 43200)} AS slot_start FROM measurements)
    WINDOW slot AS (PARTITION BY tag_id, slot_start)
    QUALIFY is_first OR is_last OR is_min OR is_max"""

LOCATION_WIDE_TABLE = f"""
    SELECT {time_bucket_sql("timestamp", 1800)} AS half_hour_bucket, building_id, location_id,
        building_name, location_name, floor,
        avg(value) FILTER (measure_type_name = '温度') AS temperature,
        avg(value) FILTER (measure_type_name = '湿度') AS humidity,
        avg(value) FILTER (measure_type_name = '電力') AS power, count(*) AS sample_count
    FROM {rollup_input_sql("温度", "湿度", "電力")} GROUP BY ALL"""
