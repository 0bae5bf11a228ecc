"""DuckDB SQL equivalents of the plans in `refreshes`. Each fully recomputes its rollups."""

from __future__ import annotations

from meterloom.plans.common_sql import upsert_sql
from meterloom.plans.rollups_sql import ROLLUP_DEFINITIONS, counter_sql, statistics_sql

_SERIES_KEY = "rollup_name, time_bucket, building_id, location_id, series_id"


def _all_statistics_sql(**inputs: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS rollup_name, * FROM ({statistics_sql(name, **inputs)})"
        for name in ROLLUP_DEFINITIONS
    )


def _series_sql(**inputs: str) -> str:
    return f"""(
        SELECT rollup_name, time_bucket, building_id, location_id, measure_type_id AS series_id,
            avg_value AS value, sample_count, false AS is_reset
        FROM ({_all_statistics_sql(**inputs)})
        UNION ALL
        SELECT 'integrated_power_30min', half_hour_bucket, building_id, location_id, tag_id,
            last_value, 1, monthly_reset
        FROM ({counter_sql(**inputs)}))"""


def reload_impact_sql(new_tags: str) -> str:
    return f"""
        SELECT {_SERIES_KEY}, b.value AS value_before, a.value AS value_after,
            coalesce(b.sample_count, 0) AS count_before, a.sample_count AS count_after
        FROM {_series_sql(tags=new_tags)} a LEFT JOIN {_series_sql()} b USING ({_SERIES_KEY})
        WHERE a.sample_count IS DISTINCT FROM b.sample_count"""


REFRESH_ROLLUPS = f"""
    SELECT rollup_name, building_id, time_bucket::DATE AS bucket_date, count(*) AS row_count,
        sum(sample_count)::BIGINT AS sample_count, sum(value) AS value_sum,
        count(*) FILTER (is_reset) AS reset_count
    FROM {_series_sql()} GROUP BY ALL"""

LATE_DATA_STATS = f"""
    WITH updated AS MATERIALIZED {upsert_sql()}
    SELECT rollup_name, time_bucket, building_id, location_id, measure_type_id, avg_value,
        min_value, max_value, sample_count, stddev_value
    FROM ({_all_statistics_sql(source="updated")})"""

LATE_DATA_COUNTER = f"""
    SELECT tag_id, half_hour_bucket, a.last_value, a.last_timestamp, a.monthly_reset,
        CASE WHEN b.last_timestamp IS NULL THEN 'new'
            WHEN a.last_value <> b.last_value OR a.last_timestamp <> b.last_timestamp THEN 'reading'
            WHEN a.monthly_reset <> b.monthly_reset THEN 'flag' ELSE 'none' END AS change
    FROM ({counter_sql(source=upsert_sql())}) a
    LEFT JOIN ({counter_sql()}) b USING (tag_id, half_hour_bucket)"""

ADVANCE_LOOKBACK = f"""
    SELECT rollup_name, building_id, count(*) AS rows_before, count(a.series_id) AS rows_after,
        min(a.time_bucket) AS first_bucket,
        count(*) FILTER (b.is_reset AND NOT a.is_reset) AS flags_cleared
    FROM {_series_sql(since="2024-02-28")} b LEFT JOIN {_series_sql(since="2024-03-01")} a USING ({_SERIES_KEY})
    GROUP BY ALL"""
