"""Compare plans that read raw files with reference decoders followed by DuckDB queries."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from meterloom import schemas
from meterloom.plans import (
    common_sql,
    files,
    masters,
    masters_sql,
    rollups_sql,
    sheets_sql,
)
from meterloom.store import Store, tables, views
from tests import brute_force
from tests.builders import make_arrow_table, collect_sorted_tuples
from tests.compare import assert_results_equal, connect_duckdb


@pytest.fixture(scope="module")
def grids(exports):
    return brute_force.read_inbox_grids(exports)


@pytest.fixture(scope="module")
def duck(spark, exports, grids):
    """Return a DuckDB connection with candidate inbox cells in `cells` and accepted ones in `valid`."""
    connection = connect_duckdb(exports)
    decoded = make_arrow_table(
        schemas.SHEET_ROWS, brute_force.grids_to_sheet_rows(grids)
    )
    connection.register("decoded", decoded)
    connection.sql(
        f"CREATE TABLE cells AS {sheets_sql.sheet_ctes_sql('decoded')} FROM judged"
    )
    connection.sql("CREATE VIEW valid AS FROM cells WHERE reject_reason IS NULL")
    return connection


@pytest.mark.parametrize(
    ("plan", "suffix"),
    [(files.scan_workbooks, ".xlsx"), (files.scan_logger_csv, ".csv")],
)
def test_scans_return_cells_and_report_unreadable_files(
    spark, exports, grids, tmp_path, plan, suffix
):
    matching_grids = {
        path: grid for (path, _), grid in grids.items() if path.endswith(suffix)
    }
    cells = [
        (p, *position, *cell)
        for p, grid in matching_grids.items()
        for position, cell in (grid or {}).items()
    ]
    report_path = str(tmp_path / "report")
    assert collect_sorted_tuples(plan(spark, exports, report=report_path)) == sorted(
        cells
    )
    unreadable_paths = sorted(
        (path,) for path, grid in matching_grids.items() if grid is None
    )
    assert (
        unreadable_paths
        and collect_sorted_tuples(spark.read.parquet(report_path), "path")
        == unreadable_paths
    )


def test_file_ledger(spark, exports, grids):
    ledger = {row.path: row for row in files.file_ledger(spark, exports).collect()}
    assert len(ledger) == len(grids)
    for (path, _), grid in grids.items():
        name = path.replace("inbox/", "20260306_093000_")
        expected = (
            ("error", f"ERROR_{name}", True)
            if grid is None
            else ("processed", name, False)
        )
        assert (*ledger[path][1:3], bool(ledger[path].error)) == expected


def test_ingest_logger_files(spark, exports, duck):
    expected_sql = (
        f"SELECT timestamp, tag_id, value FROM {common_sql.upsert_sql('valid')}"
    )
    assert_results_equal(
        files.ingest_logger_files(spark, exports), duck.sql(expected_sql)
    )


def test_files_to_dashboard(spark, exports, duck):
    expected_sql = rollups_sql.dashboard_sql(source=common_sql.deduplicate_sql("valid"))
    assert_results_equal(
        files.files_to_dashboard(spark, exports), duck.sql(expected_sql)
    )


def test_watch_inbox_updates_all_tables(spark, exports, duck, tmp_path):
    location = str(tmp_path / "store")
    deduplicated_sql = f"SELECT timestamp, tag_id, value, path AS source_path FROM {common_sql.deduplicate_sql('valid')}"
    assert_results_equal(
        files.watch_inbox(spark, exports, location=location), duck.sql(deduplicated_sql)
    )

    release = Store(spark, location).latest()
    dashboard_sql = rollups_sql.dashboard_sql(source=common_sql.upsert_sql("valid"))
    assert_results_equal(views.dashboard(release), duck.sql(dashboard_sql))
    rejected_df = release.read(tables.REJECTED_READINGS)
    columns = ", ".join(rejected_df.columns)
    assert_results_equal(
        rejected_df,
        duck.sql(f"SELECT {columns} FROM cells WHERE reject_reason IS NOT NULL"),
    )


def test_resume_inbox_after_stop(spark, exports, grids, duck):
    accepted_counts, deduplicated_counts = (
        Counter(path for (path,) in duck.sql(f"SELECT path FROM {source}").fetchall())
        for source in ("valid", common_sql.deduplicate_sql("valid"))
    )
    assert collect_sorted_tuples(
        files.resume_inbox_after_stop(spark, exports)
    ) == sorted(
        (
            path,
            "error" if grid is None else "processed",
            accepted_counts[path],
            deduplicated_counts[path],
        )
        for (path, _), grid in grids.items()
    )


@pytest.fixture(scope="module")
def workbooks(exports):
    file_records = pq.read_table(f"{exports}/master_files.parquet").to_pylist()
    return [
        f | {"rows": brute_force.master_rows(f["path"], f["content"])}
        for f in file_records
    ]


@pytest.fixture(scope="module")
def body_rows(workbooks):
    return [
        row
        for file in workbooks
        if isinstance(file["rows"], list)
        for row in file["rows"]
    ]


@pytest.fixture(scope="module")
def master_duck(spark, exports, body_rows):
    connection = connect_duckdb(exports)
    connection.register("decoded", make_arrow_table(schemas.MASTER_ROWS, body_rows))
    connection.sql("CREATE OR REPLACE VIEW master_rows AS FROM decoded")
    return connection


@pytest.fixture(scope="module")
def verdicts(workbooks, master_duck):
    statements = (
        masters_sql.CHECK_MASTER_COLUMNS,
        masters_sql.CHECK_MASTER_KEYS,
        masters_sql.CHECK_MASTER_REFERENCES,
        f"{masters_sql.CONFORM_MASTER_ROWS} WHERE table_name = 'tbl_tags'",
    )
    counts_by_path = [
        Counter(row[0] for row in master_duck.sql(sql).fetchall()) for sql in statements
    ]

    def get_validation_result(file: dict) -> tuple:
        if isinstance(file["rows"], str):
            return file["rows"], None, None, None, None
        counts = [counter[file["path"]] for counter in counts_by_path]
        return "refused" if any(counts[:3]) else "accepted", *counts

    return sorted(
        (file["path"], file["site"], *get_validation_result(file)) for file in workbooks
    )


def test_scan_named_tables(spark, exports, body_rows):
    cells = [
        (*row[:3], n, *cell) for row in body_rows for n, cell in enumerate(row[3], 1)
    ]
    assert collect_sorted_tuples(masters.scan_named_tables(spark, exports)) == sorted(
        cells
    )


def test_master_workbook_verdicts(spark, exports, verdicts):
    assert (
        collect_sorted_tuples(masters.master_workbook_verdicts(spark, exports))
        == verdicts
    )


def test_load_master_workbooks(spark, exports, workbooks, verdicts, master_duck):
    accepted_paths = {path for path, _, status, *_ in verdicts if status == "accepted"}
    sorted_workbooks = sorted(
        workbooks, key=lambda file: (file["modified"], file["path"])
    )
    latest_path_by_site = {
        file["site"]: file["path"]
        for file in sorted_workbooks
        if file["path"] in accepted_paths
    }
    expected_sql = f"""
        WITH r AS ({masters_sql.CONFORM_MASTER_ROWS})
        SELECT site, t.tag_id, t.name AS tag_code, b.name AS building_name, l.name AS location_name,
            l.floor, y.name AS measure_type_name, y.unit, t.min_value, t.max_value, t.is_active,
            path AS source_path
        FROM r t JOIN master_files USING (path)
        JOIN (SELECT path, building_id, name FROM r WHERE table_name = 'tbl_buildings') b
            USING (path, building_id)
        JOIN (SELECT path, location_id, name, floor FROM r WHERE table_name = 'tbl_locations') l
            USING (path, location_id)
        JOIN (FROM r WHERE table_name = 'tbl_measure_types') y USING (path, measure_type_id)
        WHERE t.table_name = 'tbl_tags' AND list_contains({list(latest_path_by_site.values())}, path)"""
    assert_results_equal(
        masters.load_master_workbooks(spark, exports), master_duck.sql(expected_sql)
    )
