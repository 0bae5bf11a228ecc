"""DuckDB SQL equivalents of the plans in `masters` that take decoded rows as input."""

_MASTER_CTES = r"""
    WITH wanted AS (
        SELECT table_name, fields[1] AS name_field, unnest(fields) AS field
        FROM (VALUES
            ('tbl_buildings', ['building_name', 'building_id']),
            ('tbl_locations', ['location_name', 'location_id', 'building_id', 'floor']),
            ('tbl_measure_types', ['measure_type_name', 'measure_type_id', 'unit']),
            ('tbl_tags', ['tag_code', 'tag_id', 'building_id', 'location_id', 'measure_type_id',
                'min_value', 'max_value', 'is_active'])) tables (table_name, fields)),
    cells AS (SELECT path, table_name, row_no, unnest(cells, recursive := true) FROM master_rows),
    found AS (
        SELECT r.path, r.table_name, r.row_no, field, name_field,
            CASE WHEN count(header) = 1 THEN max(text) END AS text
        FROM master_rows r JOIN wanted USING (table_name)
        LEFT JOIN cells c ON c.path = r.path AND c.table_name = r.table_name AND c.row_no = r.row_no
            AND if(suffix(field, '_id') AND r.table_name <> 'tbl_buildings',
                contains(header, field), header = field)
        GROUP BY ALL),
    fields AS (
        SELECT *, suffix(field, '_id') AS is_id, suffix(field, '_value') AS is_bound,
            text SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *' AS is_numeric,
            CASE WHEN is_numeric
                THEN try_cast(trunc(try_cast(text AS DECIMAL(38, 18))) AS BIGINT) END AS id,
            CASE WHEN is_numeric THEN try_cast(text AS DECIMAL(10, 3)) END AS bound,
            max(text) FILTER (field = name_field) OVER (PARTITION BY path, table_name, row_no)
                AS name
        FROM found QUALIFY name IS NOT NULL),
    typed AS (
        SELECT path, table_name, row_no, name,
            max(id) FILTER (field = 'building_id') AS building_id,
            max(id) FILTER (field = 'location_id') AS location_id,
            max(id) FILTER (field = 'measure_type_id') AS measure_type_id,
            max(id) FILTER (field = 'tag_id') AS tag_id,
            max(text) FILTER (field = 'floor') AS floor,
            max(text) FILTER (field = 'unit') AS unit,
            max(bound) FILTER (field = 'min_value') AS min_value,
            max(bound) FILTER (field = 'max_value') AS max_value,
            max(text IS DISTINCT FROM 'false') FILTER (field = 'is_active') AS is_active
        FROM fields GROUP BY ALL)"""

CONFORM_MASTER_ROWS = f"{_MASTER_CTES} SELECT * FROM typed"

CHECK_MASTER_COLUMNS = f"""{_MASTER_CTES}
    SELECT path, table_name, row_no, field AS column_name,
        CASE WHEN text IS NULL AND (is_id OR field IN ('floor', 'unit')) THEN 'not_null'
            WHEN is_bound AND lower(trim(text, ' ')) = 'nan' THEN NULL
            WHEN (is_id OR is_bound) AND NOT is_numeric THEN 'not_numeric'
            WHEN is_numeric AND (is_id AND id IS NULL OR is_bound AND bound IS NULL) THEN 'overflow'
            WHEN field = 'unit' AND length(text) > 5 OR field = 'tag_code' AND length(text) > 10
                THEN 'too_long' END AS rule
    FROM fields WHERE rule IS NOT NULL"""

CHECK_MASTER_KEYS = f"""{_MASTER_CTES},
    claims AS (
        SELECT path, table_name, row_no, 'primary' AS key_name, [id::VARCHAR] AS parts FROM fields
        WHERE table_name = 'tbl_' || replace(field, '_id', 's')
        UNION ALL
        SELECT path, table_name, row_no, 'unique',
            if(table_name = 'tbl_locations', [building_id::VARCHAR, name, floor], [name])
        FROM typed WHERE table_name <> 'tbl_measure_types')
    SELECT path, table_name, row_no, key_name, count(*) OVER same AS occurrences,
        min(row_no) OVER same AS first_row_no
    FROM claims WHERE list_count(parts) = len(parts)
    WINDOW same AS (PARTITION BY path, table_name, key_name, parts)
    QUALIFY occurrences > 1"""

CHECK_MASTER_REFERENCES = f"""{_MASTER_CTES}
    SELECT path, table_name, row_no, field AS column_name, id AS missing_id FROM fields c
    WHERE is_id AND id IS NOT NULL AND NOT EXISTS (
        FROM fields p WHERE p.path = c.path AND p.field = c.field AND p.id = c.id
            AND p.table_name = 'tbl_' || replace(c.field, '_id', 's'))"""

MASTER_TAG_CHANGES = f"""{_MASTER_CTES},
    drafted AS (
        SELECT path, name AS tag_code, min_value AS new_min, max_value AS new_max,
            is_active AS new_active
        FROM typed WHERE table_name = 'tbl_tags'
        QUALIFY row_no = min(row_no) OVER (PARTITION BY path, name)),
    kept AS (
        SELECT tag_code, location_id, min_value AS old_min, max_value AS old_max,
            coalesce(is_active, false) AS old_active
        FROM tags)
    SELECT path, tag_code, if(old_active IS NULL, 'added', 'changed') AS change, old_min, old_max,
        old_active, new_min, new_max, new_active
    FROM drafted LEFT JOIN kept USING (tag_code)
    WHERE old_min IS DISTINCT FROM new_min OR old_max IS DISTINCT FROM new_max
        OR old_active IS DISTINCT FROM new_active
    UNION ALL
    SELECT DISTINCT path, tag_code, 'removed', old_min, old_max, old_active, NULL, NULL, NULL
    FROM typed JOIN kept USING (location_id) ANTI JOIN drafted USING (path, tag_code)
    WHERE table_name = 'tbl_locations'"""
