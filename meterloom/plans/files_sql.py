"""DuckDB SQL equivalent of `files.route_files`. Only routing is covered: DuckDB cannot read workbooks."""

ROUTE_FILES = """
    SELECT path, string_split(path, '/')[-1] AS file_name,
        CASE WHEN path SIMILAR TO 'inbox/[^/]*[.]xlsx' THEN 'workbook'
            WHEN path SIMILAR TO 'inbox/[^/]*[.]csv' THEN 'csv' ELSE 'ignored' END AS route,
        octet_length(content) AS size_bytes
    FROM logger_files"""
