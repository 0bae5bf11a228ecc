"""Simple, unoptimized reference parsers used to verify the library's parsers."""

from __future__ import annotations

import csv
import io
import re
import zipfile
from datetime import datetime, timedelta
from fractions import Fraction
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq

PARSE_ERRORS = (zipfile.BadZipFile, KeyError, ExpatError, UnicodeDecodeError)
MASTER_TABLES = ("tbl_buildings", "tbl_locations", "tbl_measure_types", "tbl_tags")

Grid = dict[tuple[int, int], tuple[str, str]]


def _parse_cell_reference(reference: str) -> tuple[int, int]:
    letters, row = re.fullmatch(r"(\D+)(\d+)", reference).groups()
    column = 0
    for letter in letters:
        column = column * 26 + ord(letter) - ord("A") + 1
    return int(row), column


def _extract_text(node, tag: str) -> str:
    elements = (
        t for t in node.getElementsByTagName(tag) if t.parentNode.tagName != "rPh"
    )
    return "".join(child.data for element in elements for child in element.childNodes)


class _WorkbookReader:
    def __init__(self, content: bytes) -> None:
        self.archive = zipfile.ZipFile(io.BytesIO(content))
        relationships = self.all("xl/_rels/workbook.xml.rels", "Relationship")
        targets = {
            rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
        }
        self.sheets = {
            sheet.getAttribute("name"): targets[sheet.getAttribute("r:id")].split("/")[
                -1
            ]
            for sheet in self.all("xl/workbook.xml", "sheet")
        }

    def all(self, part: str, tag: str) -> list:
        return minidom.parseString(self.archive.read(part)).getElementsByTagName(tag)

    def setting(self, tag: str, attribute: str) -> int:
        return int(self.all("xl/workbook.xml", tag)[0].getAttribute(attribute) or 0)

    def shows_dates(self) -> list[bool]:
        formats = self.all("xl/styles.xml", "numFmt")
        codes = {
            int(f.getAttribute("numFmtId")): f.getAttribute("formatCode")
            for f in formats
        }
        styles = self.all("xl/styles.xml", "cellXfs")[0].childNodes
        return [
            14 <= format_id <= 22
            or 45 <= format_id <= 47
            or bool(
                set("ymdhs")
                & set(re.sub(r'".*?"|\[.*?\]|\\.', "", codes.get(format_id, "")))
            )
            for format_id in (int(style.getAttribute("numFmtId")) for style in styles)
        ]

    def grid(self, sheet_name: str, parse_dates: bool) -> Grid:
        strings_part = "xl/sharedStrings.xml"
        shared_strings = (
            self.all(strings_part, "si")
            if strings_part in self.archive.namelist()
            else []
        )
        is_date_style = self.shows_dates()
        epoch = datetime(1899, 12, 30) + timedelta(
            1462 * self.setting("workbookPr", "date1904")
        )
        cells = {}
        for node in self.all(f"xl/worksheets/{self.sheets[sheet_name]}", "c"):
            cell_type = node.getAttribute("t")
            text = _extract_text(node, "v") or _extract_text(node, "t")
            kind = {"": "number", "b": "bool", "e": "error"}.get(cell_type, "text")
            if cell_type == "s":
                text = _extract_text(shared_strings[int(text)], "t")
            elif cell_type == "b":
                text = ["false", "true"][int(text)]
            elif (
                text
                and parse_dates
                and not cell_type
                and is_date_style[int(node.getAttribute("s") or 0)]
            ):
                timestamp = epoch + timedelta(
                    seconds=round(Fraction(text) * 86_400_000) // 1000
                )
                is_time = Fraction(text) < 1
                kind, text = (
                    ("time", str(timestamp.time()))
                    if is_time
                    else ("datetime", str(timestamp))
                )
            if text:
                cells[_parse_cell_reference(node.getAttribute("r"))] = (kind, text)
        return cells


def parse_logger_grid(path: str, content: bytes) -> Grid | None:
    """Return a logger file's non-empty cells by (row, column), or None if it is unreadable."""
    try:
        if path.endswith(".xlsx"):
            workbook = _WorkbookReader(content)
            return workbook.grid(
                list(workbook.sheets)[workbook.setting("workbookView", "activeTab")],
                True,
            )
        lines = re.split("\r?\n", content.decode("utf-8-sig"))
    except PARSE_ERRORS:
        return None
    fields = (
        ((row_no, col_no), ("text", field))
        for row_no, line in enumerate(lines, 1)
        for col_no, field in enumerate(next(csv.reader([line])), 1)
        if field
    )
    return dict(fields) if content else None


def read_inbox_grids(folder: str) -> dict[tuple[str, datetime], Grid | None]:
    """Return the parsed grid of each XLSX or CSV inbox file, keyed by path and delivery time."""
    return {
        (file["path"], file["modified"]): parse_logger_grid(
            file["path"], file["content"]
        )
        for file in pq.read_table(f"{folder}/logger_files.parquet").to_pylist()
        if re.fullmatch(r"inbox/[^/]*\.(xlsx|csv)", file["path"])
    }


def grids_to_sheet_rows(grids: dict[tuple[str, datetime], Grid | None]) -> list[tuple]:
    rows = []
    for file_key, grid in grids.items():
        columns = range(1, max((col_no for _, col_no in grid or {}), default=0) + 1)
        for row_no in {row_no for row_no, _ in grid or {}}:
            rows.append(
                (*file_key, row_no, [grid.get((row_no, col_no)) for col_no in columns])
            )
    return rows


def master_rows(path: str, content: bytes) -> list[tuple] | str:
    """Return the data rows of a master workbook's four tables, or an error code on failure."""
    try:
        workbook = _WorkbookReader(content)
        grid = workbook.grid("tbl", False) if "tbl" in workbook.sheets else None
        table_parts = (
            name
            for name in workbook.archive.namelist()
            if name.startswith("xl/tables/")
        )
        tables = [workbook.all(name, "table")[0] for name in table_parts]
    except PARSE_ERRORS:
        return "unreadable"
    table_ranges = {
        table.getAttribute("name"): table.getAttribute("ref") for table in tables
    }
    if grid is None or not table_ranges.keys() >= set(MASTER_TABLES):
        return "missing_table"
    texts = {position: text for position, (_, text) in grid.items()}
    rows = []
    for name in MASTER_TABLES:
        (top, left), (bottom, right) = map(
            _parse_cell_reference, table_ranges[name].split(":")
        )
        for row in range(top + 1, bottom + 1):
            cells = [
                (texts.get((top, c)), texts.get((row, c)))
                for c in range(left, right + 1)
            ]
            rows.append((path, name, row - top, cells))
    return rows
