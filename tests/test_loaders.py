"""Tests for the logger file and master data loaders, using synthetic files."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import date

import pytest

from meterloom import schemas
from meterloom.cli import main
from meterloom.domain import TEMPERATURE
from meterloom.jobs import masters
from meterloom.jobs.setup import bulk_load
from meterloom.plans.masters import master_tag_versions
from meterloom.sources import folders
from meterloom.store import Store, tables, views
from tests.awkward_exports import write_exports
from tests.builders import (
    ts,
    dimensions,
    make_df,
    make_logger_workbook,
    make_master_workbook,
    make_measurements_df,
    tag,
    collect_sorted_tuples,
)


@pytest.fixture
def tagged(spark, store):
    tags = (tag(n, TEMPERATURE, bounds=("0", "100")) for n in range(1, 9))
    bulk_load(store, dimensions=dimensions(spark, *tags))
    return store


def make_logger_files_df(spark, *files: tuple[str, str, bytes]):
    rows = [
        (f"inbox/{name}", ts(modified), content) for name, modified, content in files
    ]
    return make_df(spark, schemas.LOGGER_FILES, rows)


def make_single_reading_workbook(tag_code: str, value) -> bytes:
    return make_logger_workbook([tag_code], [["2026-03-02", "9:00", value]])


def collect_stored_readings(store) -> list[tuple]:
    return collect_sorted_tuples(store.read(tables.MEASUREMENTS), "tag_id", "value")


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "in box"
    (folder / "old.xlsx").mkdir(parents=True)
    (folder / "old.xlsx" / "below.xlsx").write_bytes(
        make_single_reading_workbook("T8", 8)
    )
    return folder


def write_inbox_file(inbox, name: str, content: bytes, hour: int = 0) -> None:
    """Atomically write a file to the inbox with its mtime set to `hour` UTC on 2026-03-03."""
    temp_file = inbox / "pending.tmp"
    temp_file.write_bytes(content)
    os.utime(temp_file, (0, ts(f"2026-03-03 {hour:02}:00Z").timestamp()))
    temp_file.rename(inbox / name)


def test_replayed_batch_returns_same_files(inbox):
    for hour in range(5):
        write_inbox_file(inbox, f"{hour}.xlsx", b"", hour)
    options = {"folder": str(inbox), "settle_seconds": "0", "max_files": "2"}
    reader, restarted_reader = (
        folders.FolderListing(options).simpleStreamReader(None) for _ in range(2)
    )
    batch, end_offset = reader.read(start_offset := reader.initialOffset())
    assert len(batch := list(batch)) == 2
    assert list(restarted_reader.readBetweenOffsets(start_offset, end_offset)) == batch


def test_only_newer_valid_master_replaces_site_dimensions(spark, store):
    def load_masters(load_time: str, *files: tuple) -> dict:
        rows = [
            (path, site, ts(modified), content)
            for path, site, modified, content in files
        ]
        masters.load_workbooks(
            store, make_df(spark, schemas.MASTER_FILES, rows), ts(load_time)
        )
        tags_df = masters.site_dimensions(store.latest()).tags
        return {
            code: (site, f"{t:%m-%d}")
            for code, site, t in collect_sorted_tuples(tags_df, *columns)
        }

    columns = ("tag_code", "site", "created_at")
    bulk_load(store, make_measurements_df(spark, ("2026-01-01", 1, 1)))
    north_file = (
        "n2",
        "north",
        "2026-02-02",
        make_master_workbook([[1, 1, "A"], [2, 1, "B"]]),
    )
    south_file = ("s1", "south", "2026-02-01", make_master_workbook([[1, 1, "C"]]))
    initial_tags = load_masters("2026-03-01", north_file, south_file)
    assert initial_tags == {
        "A": ("north", "03-01"),
        "B": ("north", "03-01"),
        "C": ("south", "03-01"),
    }

    invalid_workbook = make_master_workbook(
        [[1, 1, "D", 0, 1e7], [1.0, 9, "E"]], building="Annex"
    )
    stale_or_invalid_files = [
        ("n1", "north", "2026-02-01", make_master_workbook([[1, 1, "OLDER"]])),
        ("n3", "north", "2026-02-03", invalid_workbook),
        (
            "n4",
            "north",
            "2026-02-04",
            make_master_workbook([[1, 1, "F"]], omit="tbl_locations"),
        ),
        ("n5", "north", "2026-02-05", b"made-up junk"),
    ]
    assert (
        load_masters("2026-03-02", north_file, *stale_or_invalid_files) == initial_tags
    )
    assert collect_sorted_tuples(
        store.read(tables.MASTER_VIOLATIONS), "row_no", "subject", "detail"
    ) == [
        (1, "max_value", "overflow"),
        (1, "primary", "first in row 1"),
        (2, "measure_type_id", "no id 9"),
        (2, "primary", "first in row 1"),
    ]

    newer_file = (
        "n6",
        "north",
        "2026-02-02",
        make_master_workbook([[2, 1, "G"]], building="Annex"),
    )
    assert load_masters("2026-03-03", newer_file) == {
        "G": ("north", "03-03"),
        "C": initial_tags["C"],
    }
    buildings_df = masters.site_dimensions(store.latest(), "north").buildings
    assert collect_sorted_tuples(buildings_df, "building_name") == [("Annex",)]
    assert store.read(tables.MASTER_VALIDATION_RESULTS).count() == 7
    assert collect_stored_readings(store) == [(1, 1)]


def test_tag_versions_track_accepted_revisions(spark, tmp_path):
    revisions = {
        1: [[1, 1, "A", 0, 10], [2, 1, "B"]],
        2: [[1, 1, "A", 0, 10]],
        3: [[1, 9, "A", 0, 99]],
        4: [[1, 1, "A", 0, 20], [2, 1, "B"]],
        5: [[1, 1, "A", 0, 10], [2, 1, "B"]],
    }
    files = [
        (f"v{n}", "s", ts(f"2026-02-0{n}"), make_master_workbook(r))
        for n, r in revisions.items()
    ]
    write_exports(tmp_path, {"master_files": files})
    versions_df = master_tag_versions(spark, str(tmp_path))
    validity_df = versions_df.selectExpr(
        "tag_code", "day(valid_from)", "day(valid_until)", "max_value"
    )
    assert collect_sorted_tuples(validity_df) == [
        ("A", 1, 4, 10),
        ("A", 4, 5, 20),
        ("A", 5, None, 10),
        ("B", 1, 2, None),
        ("B", 4, None, None),
    ]


def test_cli_end_to_end_from_workbooks_to_dashboard(spark, tmp_path, inbox, capsys):
    location = str(tmp_path / "store")
    master_dir = tmp_path / "master"
    as_of_arg = "--as-of=2026-03-02"
    master_dir.mkdir()
    write_inbox_file(
        master_dir, "v1.xlsx", make_master_workbook([[1, 2, "RH", 0, 100]])
    )
    write_inbox_file(inbox, "a.xlsx", make_single_reading_workbook("RH", 41.5))
    assert main(["refresh", location]) == 2
    assert main(["init", location]) == 0
    assert main(["load", location, str(inbox), as_of_arg]) == 2
    assert main(["load-master", location, str(master_dir), as_of_arg]) == 0
    assert main(["load", location, str(inbox), as_of_arg]) == 0
    capsys.readouterr()
    assert (
        main(
            [
                "sql",
                location,
                "SELECT building_name, data_type, value FROM bi_dashboard",
            ]
        )
        == 0
    )
    assert "|Hall|湿度|41.5|" in capsys.readouterr().out.replace(" ", "")

    write_inbox_file(
        master_dir, "v2.xlsx", make_master_workbook([[1, 9, "RH"]]), hour=1
    )
    assert main(["load-master", location, str(master_dir), as_of_arg]) == 1
    assert main(["refresh", location, "--as-of=2029-01-01"]) == 0
    assert views.dashboard(Store(spark, location).latest()).isEmpty()
