"""DuckDB SQL equivalents of the plans in `energy`."""

from __future__ import annotations

from meterloom.plans.common_sql import finite_readings_sql, time_bucket_sql
from meterloom.plans.rollups_sql import counter_sql

_POWER_READINGS = finite_readings_sql("電力")

_CONSUMPTION_DELTAS = f"""(
    SELECT *, if(monthly_reset, last_value, last_value - lag(last_value) OVER meter) AS consumption,
        date_diff('minute', lag(half_hour_bucket) OVER meter, half_hour_bucket) AS elapsed_minutes
    FROM ({counter_sql()}) WINDOW meter AS (PARTITION BY tag_id ORDER BY half_hour_bucket))"""


def _building_loads_sql(bucket_seconds: int) -> str:
    return f"""(
        SELECT building_id, bucket, sum(mean) AS demand
        FROM (SELECT building_id, tag_id, {time_bucket_sql("timestamp", bucket_seconds)} AS bucket,
            avg(value) AS mean FROM {_POWER_READINGS} GROUP BY ALL)
        GROUP BY ALL)"""


ENERGY_CONSUMPTION_30MIN = f"""
    SELECT tag_id, half_hour_bucket, last_value AS closing_value, consumption, elapsed_minutes
    FROM {_CONSUMPTION_DELTAS}"""

ENERGY_MONTHLY_HIERARCHY = f"""
    SELECT date_trunc('month', half_hour_bucket)::DATE AS month_start,
        ['location', 'floor', 'building', 'estate'][
            1 + grouping(building_id) + grouping(floor) + grouping(location_id)] AS level,
        building_id, floor, location_id, sum(consumption) AS consumption,
        count(DISTINCT tag_id) AS meter_count, count(*) FILTER (monthly_reset) AS reset_count
    FROM {_CONSUMPTION_DELTAS} WHERE elapsed_minutes IS NOT NULL
    GROUP BY month_start, ROLLUP (building_id, floor, location_id)"""

COUNTER_RESET_CAUSES = f"""
    WITH steps AS MATERIALIZED (
        SELECT tag_id, half_hour_bucket, building_id, lag(half_hour_bucket) OVER w AS bucket_before,
            lag(c.last_value) OVER w AS value_before, c.last_value AS value,
            lead(c.last_value) OVER w AS value_next
        FROM ({counter_sql()}) c WINDOW w AS (PARTITION BY tag_id ORDER BY half_hour_bucket)),
    beginnings AS (
        SELECT tag_id, half_hour_bucket AS began, value_before AS level
        FROM steps WHERE value != value_before
        QUALIFY value < value_before AND NOT lag(value < value_before, 1, false) OVER (
            PARTITION BY tag_id ORDER BY half_hour_bucket)),
    stretches AS MATERIALIZED (
        SELECT s.*, began, level, min(value) OVER (PARTITION BY s.tag_id, began) AS bottom,
            half_hour_bucket > bucket_before + INTERVAL 1 DAY AS after_outage
        FROM steps s ASOF JOIN beginnings b ON s.tag_id = b.tag_id AND half_hour_bucket >= began),
    recoveries AS (
        SELECT DISTINCT ON (tag_id, began) tag_id, began,
            NOT after_outage AND 2 * (value - value_before) >= level - bottom AS jumped
        FROM stretches WHERE value >= level ORDER BY half_hour_bucket)
    SELECT tag_id, half_hour_bucket, building_id, bucket_before, value_before, value, value_next,
        CASE WHEN jumped THEN 'dip' WHEN after_outage THEN 'unconfirmed'
            WHEN bucket_before < date_trunc('month', half_hour_bucket) THEN 'month_start'
            WHEN value_next IS NULL THEN 'unconfirmed' ELSE 'replaced' END AS cause
    FROM stretches LEFT JOIN recoveries USING (tag_id, began) WHERE value < value_before"""

PEAK_DEMAND_MONTHLY = f"""
    SELECT building_id, date_trunc('month', bucket)::DATE AS month_start,
        row_number() OVER (
            PARTITION BY building_id, month_start ORDER BY round(demand, 6) DESC, bucket
        )::INTEGER AS peak_rank,
        bucket AS half_hour_bucket, demand,
        avg(demand) OVER (PARTITION BY building_id, month_start) AS mean_demand
    FROM {_building_loads_sql(1800)} QUALIFY peak_rank <= 3"""

POWER_TO_ENERGY_DAILY = f"""
    WITH spans AS (
        SELECT tag_id, value, timestamp AS since, least(
            lead(timestamp) OVER (PARTITION BY tag_id ORDER BY timestamp),
            timestamp + INTERVAL 1 HOUR) AS till
        FROM {_POWER_READINGS}),
    pieces AS (
        SELECT tag_id, value, reading_date, date_diff(
            'microsecond', greatest(since, reading_date), least(till, reading_date + 1)) AS micros
        FROM (SELECT *, unnest([since::DATE, since::DATE + 1]) AS reading_date FROM spans))
    SELECT tag_id, reading_date, sum(micros) / 1e6 AS covered_seconds,
        sum(value * micros) / 3.6e9 AS energy_kwh, sum(value * micros) / sum(micros) AS mean_power
    FROM pieces WHERE micros > 0 GROUP BY ALL"""

METER_POWER_RECONCILIATION = f"""
    SELECT location_id, reading_date, metered_kwh, integrated_kwh,
        coalesce(meters, 0) AS meter_count, coalesce(power_tags, 0) AS power_tag_count,
        metered_kwh / nullif(integrated_kwh, 0) AS ratio
    FROM (
        SELECT location_id, half_hour_bucket::DATE AS reading_date, sum(consumption) AS metered_kwh,
            count(DISTINCT tag_id) AS meters
        FROM {_CONSUMPTION_DELTAS} WHERE consumption IS NOT NULL GROUP BY ALL)
    FULL JOIN (
        SELECT location_id, reading_date, sum(energy_kwh) AS integrated_kwh, count(*) AS power_tags
        FROM ({POWER_TO_ENERGY_DAILY}) JOIN tags USING (tag_id)
        WHERE reading_date >= DATE '2024-03-02' GROUP BY ALL)
    USING (location_id, reading_date)"""

WEEKLY_LOAD_PROFILE = f"""
    SELECT building_id, isodow(bucket)::INTEGER AS iso_weekday,
        hour(bucket)::INTEGER AS hour_of_day, count(*) AS hour_count, avg(demand) AS mean_load,
        min(demand) AS min_load, max(demand) AS max_load
    FROM {_building_loads_sql(3600)} GROUP BY ALL"""

LOAD_DURATION_CURVE = f"""
    SELECT tag_id, share::INTEGER AS share_percent,
        loads[greatest((len(loads) * share + 99) // 100, 1)] AS load_value,
        len(loads) AS sample_count
    FROM (
        SELECT tag_id, list(value ORDER BY value DESC) AS loads, unnest(range(0, 101, 5)) AS share
        FROM {_POWER_READINGS} GROUP BY tag_id)"""
