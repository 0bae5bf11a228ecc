"""DuckDB SQL equivalents of the plans in `storage`."""

from meterloom.plans.common_sql import upsert_sql, deduplicate_sql

INIT_STORE = """
    SELECT object_name, object_kind, 0::BIGINT AS rows_after_init, rows_after_load
    FROM (
        SELECT 'buildings', 'table', count(*) FROM buildings
        UNION ALL SELECT 'locations', 'table', count(*) FROM locations
        UNION ALL SELECT 'measure_types', 'table', count(*) FROM measure_types
        UNION ALL SELECT 'tags', 'table', count(*) FROM tags
        UNION ALL SELECT 'measurements', 'table', count(*) FROM measurements
            WHERE year(timestamp) BETWEEN 2024 AND 2030
        UNION ALL SELECT unnest(
            ['temp_1min', 'temp_5min', 'humid_5min', 'power_1min', 'integrated_power_30min']
        ), 'rollup', 0
        UNION ALL SELECT 'bi_dashboard', 'view', 0
    ) counts (object_name, object_kind, rows_after_load)"""

WRITE_PARTITIONED = """
    SELECT strftime(month, 'measurements_%Y_%m') AS partition_name, month::DATE AS range_start,
        (month + INTERVAL 1 MONTH)::DATE AS range_end, count(tag_id) AS row_count,
        count(DISTINCT tag_id) AS tag_count, count(DISTINCT day(timestamp)) AS day_count,
        min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2031-01-01', INTERVAL 1 MONTH) months (month)
    LEFT JOIN measurements ON date_trunc('month', timestamp) = month
    GROUP BY month"""

WRITE_CLUSTERED = """
    SELECT tag_id, date_trunc('month', timestamp)::DATE AS month_start, count(*) AS row_count,
        min(timestamp) AS oldest, max(timestamp) AS newest,
        arg_max(value, timestamp) AS newest_value
    FROM measurements GROUP BY ALL"""

SCAN_MEASUREMENTS = """
    SELECT timestamp, tag_id, value FROM measurements
    WHERE timestamp >= TIMESTAMP '2026-02-22 12:00:00'"""

UPSERT_MEASUREMENTS = f"SELECT timestamp, tag_id, value FROM {upsert_sql()}"

UPSERT_CHANGE_LOG = f"""
    SELECT timestamp, tag_id,
        CASE WHEN m.value IS NULL THEN 'insert' WHEN m.value = w.value THEN 'unchanged'
            ELSE 'update' END AS action,
        m.value AS old_value, w.value AS new_value, path AS source_path,
        (modified::DATE - timestamp::DATE)::INTEGER AS days_late
    FROM {deduplicate_sql()} w LEFT JOIN measurements m USING (timestamp, tag_id)"""

CONFLICTING_DELIVERIES = """
    SELECT timestamp, tag_id, count(*) AS row_count,
        count(DISTINCT (path, modified, row_no, col_no)) AS cell_count,
        count(DISTINCT (path, modified)) AS delivery_count, count(DISTINCT number) AS value_count,
        min(number) AS min_value, max(number) AS max_value, value_count > 1 AS conflicting
    FROM (SELECT *, CASE WHEN NOT isnan(value) THEN value END AS number FROM incoming_readings)
    WHERE timestamp IS NOT NULL AND tag_id IS NOT NULL
    GROUP BY timestamp, tag_id HAVING count(*) > 1"""
