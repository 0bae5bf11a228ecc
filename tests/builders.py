"""Builders for small test tables and files. All data is synthetic."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterloom import schemas
from meterloom.domain import ENERGY, HUMIDITY, POWER, TEMPERATURE, Dimensions

MEASURE_IDS = {TEMPERATURE: 1, HUMIDITY: 2, POWER: 3, ENERGY: 4}

ts = datetime.fromisoformat


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_arrow_table(ddl: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from a DDL schema, padding short rows with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    padded_rows = [(*row, *[None] * (len(schema) - len(row))) for row in rows]
    return pa.Table.from_struct_array(pa.array(padded_rows, pa.struct(schema)))


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def tag(
    tag_id: int,
    measure: str | int,
    *,
    building: int = 1,
    location: int = 1,
    bounds: tuple[str | None, str | None] = (None, None),
    active: bool | None = True,
) -> tuple:
    """Build a `tags` row with the tag code T<id>."""
    decimal_bounds = (bound and Decimal(bound) for bound in bounds)
    measure_id = MEASURE_IDS.get(measure, measure)
    return tag_id, building, location, measure_id, f"T{tag_id}", *decimal_bounds, active


def dimensions(spark: SparkSession, *tags: tuple) -> Dimensions:
    """Build dimension tables for the tags and every building and location they reference."""
    buildings = {(row[1], f"Hall {row[1]}") for row in tags}
    locations = {row[2]: (row[2], row[1], f"Room {row[2]}", "1F") for row in tags}
    return Dimensions(
        make_df(spark, schemas.BUILDINGS, buildings),
        make_df(spark, schemas.LOCATIONS, locations.values()),
        make_df(
            spark,
            schemas.MEASURE_TYPES,
            [(i, name, "u") for name, i in MEASURE_IDS.items()],
        ),
        make_df(spark, schemas.TAGS, tags),
    )


def make_measurements_df(
    spark: SparkSession, *rows: tuple[str, int, float]
) -> DataFrame:
    return make_df(
        spark, schemas.MEASUREMENTS, [(ts(t), i, float(v)) for t, i, v in rows]
    )


def make_delivery_df(
    spark: SparkSession, path: str, modified: str, *rows: tuple
) -> DataFrame:
    """Build one file's incoming readings from (time, tag, value) rows, in the given order."""
    cells = [
        (path, ts(modified), 40 + n, 4, ts(t), i, v) for n, (t, i, v) in enumerate(rows)
    ]
    return make_df(spark, schemas.INCOMING_READINGS, cells)


def make_logger_grid(
    tag_codes: Sequence[str], rows: Sequence[Sequence]
) -> dict[int, list]:
    """Build a sheet in the default layout. Each row has a date, a time and one value per tag."""

    def interleave_blanks(values: Sequence) -> list:
        return [cell for value in values for cell in (None, value)]

    data_rows = {
        40 + n: [*row[:2], *interleave_blanks(row[2:])] for n, row in enumerate(rows)
    }
    return {36: ["date", "time", *interleave_blanks(tag_codes)]} | data_rows


def make_csv_bytes(grid: Mapping[int, Sequence]) -> bytes:
    lines = (grid.get(n, []) for n in range(1, max(grid) + 1))
    return "\n".join(
        ",".join("" if v is None else str(v) for v in line) for line in lines
    ).encode()


def make_sheet_xml(grid: Mapping[int, Sequence]) -> str:
    """Serialize rows of numbers, booleans, strings and None as the inner XML of `sheetData`."""

    def render_cell(value) -> str:
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        if isinstance(value, bool):
            return f'<c t="b"><v>{int(value)}</v></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    return "".join(
        f'<row r="{n}">{"".join(map(render_cell, row))}</row>'
        for n, row in grid.items()
    )


_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def _make_relationships_xml(relationships: Iterable[tuple[str, str, str]]) -> str:
    elements = (
        f'<Relationship Id="{i}" Type="{_RELATIONSHIPS_NS}/{k}" Target="{t}"/>'
        for i, k, t in relationships
    )
    return f"<Relationships>{''.join(elements)}</Relationships>"


def make_workbook(
    sheets: Mapping[str, str],
    *,
    active: int = 0,
    date1904: bool = False,
    strings: str = "",
    formats: Sequence[int | str] = (0,),
    tables: Mapping[str, str] | None = None,
) -> bytes:
    """Build an XLSX archive from sheets produced by `make_sheet_xml`.

    Style n uses the number format `formats[n]`. Every table is attached to every sheet.
    """
    tables = tables or {}
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="s{n}"/>' for n, name in enumerate(sheets)
    )
    format_ids = [f if isinstance(f, int) else 170 + n for n, f in enumerate(formats)]
    custom_formats_xml = "".join(
        f'<numFmt numFmtId="{i}" formatCode={quoteattr(f)}/>'
        for i, f in zip(format_ids, formats)
        if i != f
    )
    styles_xml = "".join(f'<xf numFmtId="{i}"/>' for i in format_ids)
    parts = {
        "_rels/.rels": _make_relationships_xml(
            [("w", "officeDocument", "xl/workbook.xml")]
        ),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        f'<workbookPr date1904="{int(date1904)}"/>'
        f'<bookViews><workbookView activeTab="{active}"/></bookViews>'
        f"<sheets>{sheets_xml}</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": _make_relationships_xml(
            [
                (f"s{n}", "worksheet", f"/xl/worksheets/{n}.xml")
                for n in range(len(sheets))
            ]
            + [("f", "styles", "styles.xml"), ("t", "sharedStrings", "strings.xml")]
        ),
        "xl/styles.xml": f'<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts>{custom_formats_xml}</numFmts>'
        f"<cellXfs>{styles_xml}</cellXfs></styleSheet>",
        "xl/strings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{strings}</sst>',
    }
    for n, rows_xml in enumerate(sheets.values()):
        parts[f"xl/worksheets/{n}.xml"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
        parts[f"xl/worksheets/_rels/{n}.xml.rels"] = _make_relationships_xml(
            (name, "table", f"../tables/{name}.xml") for name in tables
        )
    for name, cell_range in tables.items():
        parts[f"xl/tables/{name}.xml"] = (
            f'<table xmlns="{_SPREADSHEET_NS}" name="{name}" ref="{cell_range}"/>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_logger_workbook(tag_codes: Sequence[str], rows: Sequence[Sequence]) -> bytes:
    return make_workbook({"log": make_sheet_xml(make_logger_grid(tag_codes, rows))})


def make_master_workbook(
    tags: Sequence[Sequence], building: str = "Hall", omit: str = ""
) -> bytes:
    """Build a master workbook with one building and one location.

    Each row of `tags` is (tag_id, measure_type_id, tag_code, min_value, max_value).
    """
    rows_by_table = {
        "tbl_buildings": [["building_id", "building_name"], [1, building]],
        "tbl_locations": [
            ["location_id", "building_id.1", "location_name", "floor"],
            [1, 1, "Room", "1F"],
        ],
        "tbl_measure_types": [
            ["measure_type_id", "measure_type_name", "unit"],
            *([i, name, "u"] for name, i in MEASURE_IDS.items()),
        ],
        "tbl_tags": [
            ["building_id", "location_id", "tag_id", "measure_type_id", "tag_code"]
            + ["min_value", "max_value"],
            *([1, 1, *row] for row in tags),
        ],
    }
    grid, table_ranges = {}, {}
    for name, rows in rows_by_table.items():
        top = len(grid) + 1
        grid |= dict(
            enumerate([*rows, ["a note under the table", "is not read"]], start=top)
        )
        if name != omit:
            table_ranges[name] = f"A{top}:{chr(64 + len(rows[0]))}{top + len(rows) - 1}"
    return make_workbook(
        {"cover": "", "tbl": make_sheet_xml(grid)}, tables=table_ranges
    )
