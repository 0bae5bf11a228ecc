"""DuckDB SQL equivalents of the plans in `models` that produce exact results."""

from meterloom.plans.common_sql import finite_readings_sql

_CLIPPING_PASSES = ", ".join(f"""kept_{n} AS MATERIALIZED (
        SELECT tag_id, value, rounds + bool_or(outlying) OVER (PARTITION BY tag_id)::INTEGER
            AS rounds
        FROM (
            SELECT *, min(value) OVER tag < max(value) OVER tag
                AND abs(value - avg(value) OVER tag) > 3 * stddev_samp(value) OVER tag AS outlying
            FROM kept_{n - 1} WINDOW tag AS (PARTITION BY tag_id))
        QUALIFY NOT outlying)""" for n in range(1, 11))

CLIPPED_SENSOR_BASELINES = f"""
    WITH kept_0 AS (
        SELECT tag_id, value, 0 AS rounds FROM {finite_readings_sql("温度", "湿度", "電力")}),
    {_CLIPPING_PASSES}
    SELECT tag_id, rounds, count(*) AS kept_count, total - count(*) AS discarded_count,
        avg(value) AS mean_value, stddev_samp(value) AS stddev_value, min(value) AS min_value,
        max(value) AS max_value
    FROM kept_10 JOIN (SELECT tag_id, count(*) AS total FROM kept_0 GROUP BY tag_id) USING (tag_id)
    GROUP BY tag_id, rounds, total"""

POWER_TEMPERATURE_MODEL = f"""
    WITH loads AS (
        SELECT building_id, tag_id, date_trunc('hour', timestamp) AS hour_start, avg(value) AS kw
        FROM {finite_readings_sql("電力")} GROUP BY ALL),
    temperatures AS (
        SELECT building_id, date_trunc('hour', timestamp) AS hour_start, avg(value) AS degrees
        FROM {finite_readings_sql("温度")} GROUP BY ALL),
    centred AS (
        SELECT tag_id, kw - avg(kw) OVER slot AS y, degrees - avg(degrees) OVER slot AS x,
            max(degrees) OVER slot - min(degrees) OVER slot AS span
        FROM loads JOIN temperatures USING (building_id, hour_start)
        WINDOW slot AS (PARTITION BY tag_id, hour(hour_start), isodow(hour_start) >= 6)),
    slopes AS (
        SELECT tag_id, CASE WHEN max(span) >= 1e-6 THEN sum(x * y) / sum(x * x) END AS slope
        FROM centred GROUP BY tag_id)
    SELECT tag_id, count(*) AS hour_count, slope, sqrt(avg(y * y)) AS rmse_routine,
        sqrt(avg(pow(y - coalesce(slope, 0) * x, 2))) AS rmse_model
    FROM centred JOIN slopes USING (tag_id) GROUP BY tag_id, slope HAVING count(*) >= 168"""
