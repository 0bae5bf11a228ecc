"""DuckDB SQL fragments shared by the reference queries. Subqueries include their parentheses."""

from __future__ import annotations


def time_bucket_sql(timestamp_expr: str, seconds: int | str) -> str:
    return (
        f"time_bucket(to_seconds({seconds}), {timestamp_expr}, TIMESTAMP '1970-01-01')"
    )


def _measure_filter_sql(measures: tuple[str, ...]) -> str:
    quoted_measures = ", ".join(f"'{measure}'" for measure in measures)
    return f"measure_type_name IN ({quoted_measures})" if measures else "true"


def active_readings_sql(*measures: str, source: str = "measurements") -> str:
    return f"""(
        SELECT m.timestamp, m.tag_id, m.value, t.building_id, t.location_id, t.measure_type_id,
            measure_type_name
        FROM {source} m JOIN tags t USING (tag_id) JOIN measure_types USING (measure_type_id)
        WHERE t.is_active AND {_measure_filter_sql(measures)})"""


def finite_readings_sql(*measures: str) -> str:
    return f"(FROM {active_readings_sql(*measures)} WHERE isfinite(value))"


def enriched_readings_sql(source: str = "measurements", tags: str = "tags") -> str:
    return f"""(
        SELECT m.timestamp, m.tag_id, m.value, t.tag_code, t.is_active, t.building_id,
            b.building_name, t.location_id, l.location_name, l.floor, t.measure_type_id,
            y.measure_type_name, y.unit
        FROM {source} m
        JOIN {tags} t ON t.tag_id = m.tag_id
        JOIN buildings b ON b.building_id = t.building_id
        JOIN locations l ON l.location_id = t.location_id
        JOIN measure_types y ON y.measure_type_id = t.measure_type_id)"""


def rollup_input_sql(
    *measures: str,
    source: str = "measurements",
    tags: str = "tags",
    since: str = "2024-03-02",
) -> str:
    return f"""(
        FROM {enriched_readings_sql(source, tags)}
        WHERE is_active AND timestamp >= TIMESTAMP '{since}' AND {_measure_filter_sql(measures)})"""


# DuckDB raises an error where IEEE arithmetic would give a standard deviation of NaN.
STATISTICS = """
    avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value,
    count(*) AS sample_count,
    CASE WHEN count(*) > 1 AND NOT bool_and(isfinite(value)) THEN 'NaN'::DOUBLE
        ELSE stddev_samp(value) FILTER (isfinite(value)) END AS stddev_value"""

INCOMING_OUTCOMES = """(
    SELECT i.*, CASE
        WHEN t.tag_id IS NULL THEN 'unknown_tag'
        WHEN timestamp IS NULL THEN 'bad_timestamp'
        WHEN year(timestamp) NOT BETWEEN 2024 AND 2030 THEN 'outside_time_range'
        WHEN value IS NULL THEN 'not_numeric'
        WHEN isnan(value) THEN 'nan'
        WHEN value < min_value::DOUBLE THEN 'below_minimum'
        WHEN value > max_value::DOUBLE THEN 'above_maximum'
        ELSE 'accepted' END AS outcome
    FROM incoming_readings i LEFT JOIN tags t ON t.tag_id = i.tag_id)"""

VALID_INCOMING = f"(FROM {INCOMING_OUTCOMES} WHERE outcome = 'accepted')"


def deduplicate_sql(source: str = VALID_INCOMING) -> str:
    return f"""(
        FROM {source}
        QUALIFY row_number() OVER (
            PARTITION BY timestamp, tag_id
            ORDER BY modified DESC, path DESC, row_no DESC, col_no DESC) = 1)"""


def upsert_sql(source: str = VALID_INCOMING) -> str:
    return f"""(
        SELECT timestamp, tag_id, coalesce(w.value, m.value) AS value, w.modified AS source_modified
        FROM measurements m FULL JOIN {deduplicate_sql(source)} w USING (timestamp, tag_id))"""
