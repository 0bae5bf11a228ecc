"""DuckDB SQL equivalents of the plans in `sheets`."""

from __future__ import annotations


def sheet_ctes_sql(source: str) -> str:
    """Build the CTEs that parse sheet rows in `source` into `judged`, one row per candidate cell."""
    return rf"""
    WITH filled AS (
        SELECT path, modified, row_no, col_no::INTEGER AS col_no, cell.kind AS kind,
            cell.text AS text
        FROM (SELECT *, unnest(cells) AS cell, generate_subscripts(cells, 1) AS col_no
            FROM {source})
        WHERE cell.text <> ''),
    headers AS (
        SELECT path, modified, col_no, text AS tag_code, tag_id IS NOT NULL AS known, tag_id,
            min_value, max_value
        FROM filled LEFT JOIN tags ON tags.tag_code = text
        WHERE row_no = 36 AND col_no >= 4 AND col_no % 2 = 0
            AND (kind = 'number' AND try_cast(text AS DOUBLE) = 0) IS NOT TRUE
            AND (kind = 'bool' AND text = 'false') IS NOT TRUE),
    clock_cells AS (
        SELECT path, row_no, d.kind AS date_kind, t.kind AS time_kind,
            trunc(try_cast(d.text AS DOUBLE)) AS serial,
            regexp_extract(trim(d.text, ' '), '^[^ T]*') AS date_text,
            round(try_cast(t.text AS DOUBLE) * 86400000) AS millis,
            list_transform(
                string_split(if(t.kind = 'datetime', t.text[12:], t.text) || ':0:0', ':')[1:3],
                lambda p: try_cast(regexp_extract(p, '^ *([0-9]+) *$', 1) AS BIGINT)) AS hms
        FROM (FROM filled WHERE col_no = 1) d JOIN (FROM filled WHERE col_no = 2) t
            USING (path, row_no)
        WHERE row_no >= 40 AND (d.kind = 'number' AND try_cast(d.text AS DOUBLE) = 0) IS NOT TRUE),
    clocks AS (
        SELECT path, row_no,
            CASE WHEN date_kind = 'number' THEN
                    CASE WHEN abs(serial) < 1e7 THEN DATE '1899-12-30' + serial::INTEGER END
                WHEN date_text SIMILAR TO '\d{{8}}' THEN try_strptime(date_text, '%Y%m%d')
                WHEN date_text SIMILAR TO '\d{{4}}[-/]\d\d?[-/]\d\d?'
                    THEN try_strptime(date_text, ['%Y-%m-%d', '%Y/%m/%d'])
                WHEN date_text SIMILAR TO '\d\d?/\d\d?/\d{{4}}'
                    THEN try_strptime(date_text, '%m/%d/%Y') END AS midnight,
            CASE WHEN time_kind = 'number' THEN
                    CASE WHEN millis BETWEEN 0 AND 86399999 THEN floor(millis / 1000) END
                WHEN hms[1] < 24 AND hms[2] < 60 AND hms[3] < 60
                    THEN hms[1] * 3600 + hms[2] * 60 + hms[3] END AS second_of_day
        FROM clock_cells),
    stamps AS (
        SELECT path, row_no, CASE WHEN year(midnight) BETWEEN 1 AND 9999
            THEN midnight + to_seconds(second_of_day) END AS timestamp
        FROM clocks),
    literals AS (
        SELECT *, translate(
            regexp_replace(text, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g'),
            '０１２３４５６７８９EINFTYA', '0123456789einftya') AS literal
        FROM filled WHERE row_no >= 40 AND col_no >= 4 AND col_no % 2 = 0),
    numbers AS (
        SELECT path, modified, row_no, col_no, text AS raw_text,
            CASE WHEN kind = 'bool' THEN (text = 'true')::DOUBLE
                WHEN kind IN ('number', 'text')
                    AND regexp_replace(literal, '\d+(_\d+)*', '9', 'g')
                        SIMILAR TO '[+-]?((9|9\.|9\.9|\.9)(e[+-]?9)?|inf|infinity|nan)'
                THEN try_cast(ltrim(replace(literal, '_', ''), '+') AS DOUBLE) END AS number
        FROM literals),
    judged AS (
        SELECT n.* EXCLUDE (number), timestamp, tag_id, number AS value,
            CASE WHEN timestamp IS NULL THEN 'bad_timestamp'
                WHEN year(timestamp) NOT BETWEEN 2024 AND 2030 THEN 'outside_time_range'
                WHEN number IS NULL THEN 'not_numeric'
                WHEN isnan(number) THEN 'nan'
                WHEN number < min_value::DOUBLE THEN 'below_minimum'
                WHEN number > max_value::DOUBLE THEN 'above_maximum' END AS reject_reason
        FROM numbers n JOIN stamps USING (path, row_no) JOIN headers USING (path, col_no)
        WHERE known)"""


_SHEET_CTES = sheet_ctes_sql("sheet_rows")

RESOLVE_TAG_HEADERS = f"{_SHEET_CTES} SELECT * EXCLUDE (modified) FROM headers"

SHEET_TIMESTAMPS = (
    f"{_SHEET_CTES} SELECT *, timestamp - INTERVAL 9 HOUR AS utc_from_tokyo FROM stamps"
)

UNPIVOT_SHEET_VALUES = f"""{_SHEET_CTES}
    SELECT path, n.row_no, col_no, h.text AS tag_code,
        CASE WHEN number IS NULL THEN 'not_numeric' WHEN isnan(number) THEN 'nan' ELSE 'ok' END
            AS status,
        CASE WHEN status = 'ok' THEN number END AS value
    FROM numbers n LEFT JOIN (FROM filled WHERE row_no = 36) h USING (path, col_no)"""

ACCEPTED_READINGS = f"""{_SHEET_CTES}
    SELECT path, row_no, col_no, timestamp, tag_id, value FROM judged WHERE reject_reason IS NULL"""

REJECTED_READINGS = f"""{_SHEET_CTES}
    SELECT path, row_no, col_no, tag_id, raw_text, reject_reason FROM judged
    WHERE reject_reason IS NOT NULL"""

INGEST_SUMMARY = f"""{_SHEET_CTES},
    good AS (FROM judged WHERE reject_reason IS NULL)
    SELECT path, sheet_width,
        (SELECT count(*) FROM headers WHERE path = s.path AND known) AS known_columns,
        (SELECT count(*) FROM headers WHERE path = s.path AND NOT known) AS unknown_columns,
        (SELECT count(timestamp) FROM stamps WHERE path = s.path) AS timestamp_rows,
        (SELECT count(*) FROM good WHERE path = s.path) AS accepted,
        (SELECT count(reject_reason) FROM judged WHERE path = s.path) AS rejected,
        (SELECT count(DISTINCT (timestamp, tag_id)) FROM good WHERE path = s.path) AS distinct_keys,
        (SELECT min(timestamp) FROM good WHERE path = s.path) AS first_timestamp,
        (SELECT max(timestamp) FROM good WHERE path = s.path) AS last_timestamp
    FROM (SELECT path, max(len(cells))::INTEGER AS sheet_width FROM sheet_rows GROUP BY path) s"""

UNKNOWN_TAGS = f"""{_SHEET_CTES}
    SELECT tag_code, count(DISTINCT path) AS file_count,
        count(DISTINCT (path, col_no)) AS column_count, count(row_no) AS ignored_cells,
        min(h.modified) AS first_seen, max(h.modified) AS last_seen
    FROM headers h LEFT JOIN numbers USING (path, col_no) WHERE NOT known GROUP BY tag_code"""

_NORMALIZED_TAG_CODE = r"""upper(array_to_string(list_transform(
    string_split(regexp_replace(tag_code, '[\s\pZ]', '', 'g'), ''),
    lambda c: if(c BETWEEN '！' AND '～', chr(unicode(c) - 65248), c)), '')) AS loose"""

MISTYPED_TAG_CODES = f"""
    SELECT u.tag_code, file_count, ignored_cells, count(*) AS candidates,
        if(count(*) = 1, min(tag_id), NULL) AS suggested_tag_id,
        if(count(*) = 1, min(t.tag_code), NULL) AS suggested_code
    FROM (SELECT *, {_NORMALIZED_TAG_CODE} FROM ({UNKNOWN_TAGS})) u
    JOIN (SELECT *, {_NORMALIZED_TAG_CODE} FROM tags) t USING (loose)
    GROUP BY ALL"""
