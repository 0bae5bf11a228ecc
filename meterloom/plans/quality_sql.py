"""DuckDB SQL equivalents of the plans in `quality` that produce exact results."""

from meterloom.plans.common_sql import finite_readings_sql

_LEVEL_READINGS = finite_readings_sql("温度", "湿度", "電力")

AUDIT_STORED_READINGS = """
    SELECT tag_id,
        CASE WHEN count(tag_code) = 0 THEN 'orphan' WHEN count(value) = 0 THEN 'silent'
            WHEN bool_or(is_active) THEN 'active' ELSE 'inactive' END AS status,
        count(value) AS reading_count, min(timestamp) AS first_timestamp,
        max(timestamp) AS last_timestamp,
        count(*) FILTER (value < min_value::DOUBLE) AS below_minimum,
        count(*) FILTER (value > max_value::DOUBLE) AS above_maximum
    FROM measurements FULL JOIN tags USING (tag_id) GROUP BY ALL"""

READING_GAPS = """
    WITH pauses AS (
        SELECT tag_id, lag(timestamp) OVER (PARTITION BY tag_id ORDER BY timestamp) AS gap_start,
            timestamp AS gap_end, date_diff('microsecond', gap_start, gap_end) AS micros
        FROM measurements QUALIFY gap_start IS NOT NULL),
    medians AS (
        SELECT tag_id, list(micros ORDER BY micros)[(count(*) + 1) // 2] AS usual
        FROM pauses GROUP BY tag_id)
    SELECT tag_id, gap_start, gap_end, micros / 1e6 AS gap_seconds, usual / 1e6 AS usual_seconds
    FROM pauses JOIN medians USING (tag_id) WHERE micros > 3 * usual AND micros > 60000000"""

DAILY_COMPLETENESS = """
    SELECT t.tag_id, reading_date, building_id, count(timestamp) AS reading_count,
        count(DISTINCT hour(timestamp))::INTEGER AS hours_covered,
        CASE hours_covered WHEN 24 THEN 'complete' WHEN 0 THEN 'missing' ELSE 'partial' END
            AS status
    FROM (
        SELECT *, DATE '2026-01-26' + unnest(range(35))::INTEGER AS reading_date
        FROM tags WHERE is_active) t
    LEFT JOIN measurements m ON m.tag_id = t.tag_id AND timestamp::DATE = reading_date
    GROUP BY t.tag_id, reading_date, building_id"""

STUCK_SENSORS = f"""
    SELECT tag_id, min(timestamp) AS started, max(timestamp) AS ended, value,
        count(*) AS sample_count
    FROM (
        SELECT *, row_number() OVER (PARTITION BY tag_id ORDER BY timestamp)
            - row_number() OVER (PARTITION BY tag_id, value ORDER BY timestamp) AS others_before
        FROM {_LEVEL_READINGS})
    GROUP BY tag_id, value, others_before
    HAVING sample_count >= 6 AND ended >= started + INTERVAL 3 HOUR"""

ROLLING_SPIKES = f"""
    SELECT tag_id, timestamp, value, avg(value) OVER history AS baseline_mean,
        stddev_samp(value) OVER history AS baseline_stddev
    FROM {_LEVEL_READINGS}
    WINDOW history AS (
        PARTITION BY tag_id ORDER BY timestamp ROWS BETWEEN 48 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER history = 48 AND min(value) OVER history < max(value) OVER history
        AND abs(value - baseline_mean) > 4 * baseline_stddev"""
