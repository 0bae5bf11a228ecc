"""Atomic commits across multiple Parquet tables.

Spark writes every change to a new folder, `<table>/<version>/month=.../day=...`, whose files each
cover a range of the table's sort key. A *release* is a small JSON manifest that lists the folders
of each table's day partitions and the superseded files in them. Writing the manifest is the only
step visible to readers, so a failed or interrupted job has no effect and is safe to rerun. Data
files are immutable, so a DataFrame stays valid while later jobs publish.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from functools import reduce
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.domain import Dimensions, Period
from meterloom.execution import (
    PARQUET_OPTIONS,
    create_copy_session,
    estimate_input_bytes,
    materialize,
    materialize_compactly,
)
from meterloom.filesystem import Folder, NewFolder
from meterloom.functions.time import day_of, month_of, in_period
from meterloom.operators.joins import (
    plan_bloom_filter_batches,
    possibly_matching,
    hint_shuffle_join,
    broadcast_if_small,
)
from meterloom.store import dashboard_view
from meterloom.store.tables import TABLES_BY_NAME, DIMENSIONS, ROLLUPS, Table

Days = Collection[date]

# Maps each folder of a day partition to the names of its superseded files.
DayFolders = dict[str, list[str]]

RELEASE_FILE_TEMPLATE = "releases/{:010d}.json"
VERSION_GLOB = f"{'[0-9]' * 10}-*"
WHOLE_TABLE = "all"

# AQE would coalesce a small write into one task, which writes its day partitions sequentially.
SMALL_WRITE_BYTES = 64 * 1024**2
SMALL_WRITE_TASKS = 8

# Changing a day partition also compacts its files below this size, so they do not accumulate.
SMALL_FILE_BYTES = 4 * 1024**2

# An upsert compacts immediately if that is cheap, or else once this many writes left small files.
CHEAP_MERGE_BYTES = 256 * 1024
UNMERGED_WRITES = 12

# Approximate number of superseded row positions to broadcast per batch.
SUPERSEDED_PER_COPY = 2_000_000


class DataFile(NamedTuple):
    day: str
    folder: str
    name: str
    size: int

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"


@dataclass(frozen=True)
class Change:
    """The rows that an upsert inserted or updated, and the affected day partitions."""

    rows: DataFrame
    days: set[date]


class Release:
    """A point-in-time snapshot of a store's tables.

    `notes` holds small job metadata that is committed along with the tables.
    """

    def __init__(
        self, spark: SparkSession, root: Folder, content: dict[str, Any]
    ) -> None:
        self.spark = spark
        self.root = root
        self.number: int = content["number"]
        self.published = datetime.fromtimestamp(content.get("published", 0), UTC)
        self.notes: dict[str, Any] = content["notes"]
        # A day with one folder and no superseded files is serialized as just the folder name.
        self._tables: dict[str, dict[str, DayFolders]] = {
            name: {
                day: {entry: []} if isinstance(entry, str) else entry
                for day, entry in days.items()
            }
            for name, days in content["tables"].items()
        }

    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def folders(self, table: Table) -> dict[str, DayFolders]:
        """Return each day's folders by ISO date. A day's data changes only if its entry does."""
        return dict(self._tables.get(table.name, {}))

    def days(self, table: Table) -> set[date]:
        return {date.fromisoformat(day) for day in self.folders(table)}

    def paths(self, table: Table, days: Days | None = None) -> list[str]:
        """Return the folder and file paths of the table or `days`, relative to the store root."""
        folders = self.folders(table)
        selected_days = (
            folders.keys() if days is None else folders.keys() & set(map(str, days))
        )
        paths = []
        for day in sorted(selected_days):
            for folder, dropped in folders[day].items():
                paths += (
                    [f"{folder}/{name}" for name in self._files(folder, dropped)]
                    if dropped
                    else [folder]
                )
        return paths

    def read(self, table: Table, days: Days | None = None) -> DataFrame:
        """Read the table, or only the given days. Other partitions are pruned before listing."""
        return self._read_paths(table, self.paths(table, days))

    def read_period(self, table: Table, period: Period) -> DataFrame:
        """Read the rows within `period`, scanning only the overlapping day partitions."""
        first_day = _as_datetime(period.start or date.min).date()
        end = _as_datetime(period.end or datetime.max)
        days = [
            day
            for day in self.days(table)
            if first_day <= day and _as_datetime(day) < end
        ]
        return self.read(table, days).filter(in_period(table.time, period))

    def dimensions(self) -> Dimensions:
        return Dimensions(**{table.name: self.read(table) for table in DIMENSIONS})

    def _files(self, folder: str, dropped: Collection[str]) -> dict[str, int]:
        sizes = self.root.file_sizes(f"{folder}/part-*.parquet")
        return {name: size for name, size in sizes.items() if name not in dropped}

    def _read_paths(self, table: Table, paths: Sequence[str]) -> DataFrame:
        if not paths:
            nulls = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in table.schema
            )
            return self.spark.range(0).select(*nulls).limit(0)
        return self.spark.read.schema(table.schema).parquet(*map(self.root.path, paths))


class Draft(Release):
    """An uncommitted release on top of `base`, with read-your-writes semantics.

    Different tables may be written from different threads.
    """

    def __init__(self, base: Release, created_folders: list[NewFolder]) -> None:
        content = {
            "number": base.number + 1,
            "notes": base.notes,
            "tables": base._tables,
        }
        super().__init__(base.spark, base.root, deepcopy(content))
        self.base = base
        self._made = created_folders
        self._used: set[Table] = set()

    def folders(self, table: Table) -> dict[str, DayFolders]:
        self._used.add(table)
        return super().folders(table)

    def reset(self, tables: Sequence[Table]) -> None:
        """Clear all tables and notes, then initialize `tables` as empty."""
        self._used.update(TABLES_BY_NAME.values())
        self.notes.clear()
        self._tables = {table.name: {} for table in tables}

    def adopt(
        self, other: Release, tables: Collection[Table], notes: Collection[str]
    ) -> None:
        """Copy the manifest entries for `tables` and `notes` from `other`. No data is copied."""
        self._used.update(tables)
        _copy_entries(other._tables, self._tables, [table.name for table in tables])
        _copy_entries(other.notes, self.notes, notes)

    def drop_days(self, table: Table, days: Days) -> None:
        self._swap(table, days, {})

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        days: Days | None = None,
        *,
        arranged: bool = False,
    ) -> None:
        """Overwrite the table, or only the given day partitions, with `rows`.

        Set `arranged` to skip the shuffle if the rows are already range-partitioned by the table's
        layout.
        """
        if days is None or days:
            if arranged:
                version = self._save_sorted(
                    table.name, table, _cast_to_schema(table, rows)
                )
            else:
                version = self._write(table.name, table, rows, None)
            self._swap(table, days, self._written(table, version))

    def replace_each(
        self,
        tables: Sequence[Table],
        rows: DataFrame,
        table_name_col: str,
        days: Days | None = None,
        *,
        arranged: bool = False,
    ) -> None:
        """Like `replace`, but overwrite several tables with the same layout in a single pass.

        `table_name_col` is the column that names each row's target table. Set `arranged` to skip
        the shuffle if the rows are already range-partitioned by the tables' layout.
        """
        if days is None or days:
            parent = f"by_{table_name_col}"
            template = tables[0]
            if arranged:
                rows = _cast_to_schema(template, rows, table_name_col)
                version = self._save_sorted(parent, template, rows, table_name_col)
            else:
                version = self._write(parent, template, rows, None, table_name_col)
            for table in tables:
                self._swap(
                    table,
                    days,
                    self._written(table, f"{version}/{table_name_col}={table.name}"),
                )

    def replace_groups(
        self,
        table: Table,
        rows: DataFrame,
        group_keys: DataFrame,
        days: Days | None = None,
    ) -> None:
        """Replace the stored rows that match `group_keys` with `rows`.

        The groups must fall within `days`. Only small files and files with a match are rewritten.
        """
        days = [WHOLE_TABLE] if days is None else days
        if not days:
            return
        files = self._list_files(table, days)
        stale_counts = {}
        if any(file.size >= SMALL_FILE_BYTES for file in files):
            stored = self._with_files(table, days)
            stale_counts = _count_rows_by_day_and_file(
                stored.join(
                    broadcast_if_small(group_keys), group_keys.columns, "left_semi"
                )
            )
        rows_to_rewrite = self._take_out(
            table, _get_small_or_stale_files(files, stale_counts)
        )
        unchanged_rows = rows_to_rewrite.join(
            broadcast_if_small(group_keys), group_keys.columns, "left_anti"
        )
        self.append(
            table, unchanged_rows.unionByName(_cast_to_schema(table, rows)), days
        )

    def append(
        self, table: Table, rows: DataFrame, days: Collection | None = None
    ) -> None:
        """Append `rows`, which fall within `days`, as new files without reading existing data."""
        self._add(table, self._write(table.name, table, rows, days))

    def upsert(
        self,
        table: Table,
        rows: DataFrame,
        prefer: Sequence[str] = (),
        *,
        written: bool = False,
    ) -> Change:
        """Upsert `rows`, which must have unique keys, into the table.

        On a key match, the row with the greater `prefer` values is kept. Nulls sort lowest and
        ties go to the incoming row. Only a superseded row or compaction of a changed day causes a
        file rewrite, so a replay writes nothing. Unchanged rows in large files are not shuffled.
        The input is read several times, so it is materialized to a scratch table unless `written`
        indicates that it already has been.
        """
        rows = _cast_to_schema(table, rows)
        rows = (rows if written else materialize_compactly(rows)).withColumn(
            "_day", _day(table)
        )
        sort_col = F.col(
            next(column for column in table.order_columns if column != table.time)
        )
        day_stats = (
            rows.groupBy("_day")
            .agg(F.count("*"), F.min(sort_col), F.max(sort_col))
            .collect()
        )
        day_stats = {str(day): stats for day, *stats in day_stats}
        days = set(day_stats)
        join_keys = table.key_columns + (
            [] if table.time in table.key_columns else ["_day"]
        )

        def find_changed_rows(batch_days: list[str]) -> DataFrame:
            _, min_values, max_values = zip(*(day_stats[day] for day in batch_days))
            incoming = rows.filter(_day_partition_filter(table, batch_days))
            # Files cover ranges of the leading sort column, so this skips most of a large partition.
            stored = self._with_files(table, batch_days).filter(
                sort_col.between(min(min_values), max(max_values))
            )
            old_row = F.struct(*table.schema.names).alias("_old")
            candidates = possibly_matching(stored, incoming, join_keys).select(
                *join_keys, "_file", "_row", old_row
            )
            joined = incoming.join(hint_shuffle_join(candidates), join_keys, "left")
            return materialize_compactly(
                joined.filter(_upsert_condition(table, prefer)).drop("_old")
            )

        if stored_days := self.folders(table).keys() & days:
            in_stored_days = _day_partition_filter(table, stored_days)
            batches = plan_bloom_filter_batches(
                {day: day_stats[day][0] for day in stored_days}
            )
            changed_rows = reduce(
                DataFrame.unionByName, map(find_changed_rows, batches)
            )
            stale_counts = _count_rows_by_day_and_file(changed_rows)
            days = (days - stored_days) | {day for day, _ in stale_counts}
            files = self._list_files(table, days)
            superseded = changed_rows.dropna(subset="_file")
            files_to_compact = _select_files_to_compact(files, stale_counts)
            files_to_copy = {
                f: n
                for f in files
                if f not in files_to_compact
                and (n := stale_counts.get((f.day, f.name)))
            }
            self._copy_without(table, files_to_copy, superseded)
            unchanged_rows = self._take_out(table, files_to_compact).withColumn(
                "_day", _day(table)
            )
            unchanged_rows = unchanged_rows.join(
                broadcast_if_small(superseded), join_keys, "left_anti"
            )
            rows = rows.filter(~in_stored_days).unionByName(
                changed_rows.select(*rows.columns)
            )
            rows_to_append = unchanged_rows.unionByName(rows)
        else:
            rows_to_append = rows
        if days:
            self.append(table, rows_to_append, days)
        changed_days = set(map(date.fromisoformat, days)) if table.time else set()
        return Change(rows.select(*table.schema.names), changed_days)

    def _with_files(self, table: Table, days: Collection) -> DataFrame:
        return _add_file_metadata(table, self.read(table, days))

    def _list_files(self, table: Table, days: Collection) -> list[DataFile]:
        folders = self.folders(table)
        return [
            DataFile(day, folder, *file)
            for day in folders.keys() & set(map(str, days))
            for folder, dropped in folders[day].items()
            for file in self._files(folder, dropped).items()
        ]

    def _take_out(self, table: Table, files: Collection[DataFile]) -> DataFrame:
        """Drop `files` from the table and return their rows."""
        self._drop_files(table, files)
        return self._read_paths(table, [file.path for file in files])

    def _drop_files(self, table: Table, files: Collection[DataFile]) -> None:
        folders = self.folders(table)
        changed = {day: deepcopy(folders[day]) for day in {file.day for file in files}}
        for file in sorted(files):
            changed[file.day][file.folder].append(file.name)
        for day, folder in {(file.day, file.folder) for file in files}:
            if not self._files(folder, changed[day][folder]):
                del changed[day][folder]
        self._swap(
            table, changed, {day: entry for day, entry in changed.items() if entry}
        )

    def _copy_without(
        self, table: Table, files: dict[DataFile, int], superseded: DataFrame
    ) -> None:
        """Rewrite `files` without the `superseded` rows.

        `files` maps each file to its superseded row count. Rows are deleted by position, so the
        remaining rows are neither shuffled nor sorted.
        """
        batches, running_count = defaultdict(list), 0
        for file, count in files.items():
            batches[running_count // SUPERSEDED_PER_COPY].append(file)
            running_count += count
        file_key = F.concat_ws("/", "_day", "_file")
        bitmap_keys = {
            "_file_id": F.xxhash64("_day", "_file"),
            "_word": F.shiftright("_row", 6),
        }
        row_mask = F.expr("shiftleft(1L, _row & 63)")
        for batch in batches.values():
            session = create_copy_session(self.spark)
            deletion_bitmap = (
                superseded.filter(
                    file_key.isin([f"{file.day}/{file.name}" for file in batch])
                )
                .groupBy(*(column.alias(name) for name, column in bitmap_keys.items()))
                .agg(F.bit_or(row_mask).alias("_bits"))
            )
            is_deleted = row_mask.bitwiseAND(F.col("_bits")) != 0
            for name, column in bitmap_keys.items():
                is_deleted &= column == F.col(name)
            paths = (self.root.path(file.path) for file in batch)
            stored = _add_file_metadata(
                table, session.read.schema(table.schema).parquet(*paths)
            )
            unchanged_rows = stored.join(
                F.broadcast(materialize(deletion_bitmap, session)),
                is_deleted,
                "left_anti",
            )
            version = self._save(
                table.name,
                *_add_partition_columns(
                    table, unchanged_rows.select(*table.schema.names)
                ),
            )
            self._drop_files(table, batch)
            self._add(table, version)

    def _add(self, table: Table, version: str) -> None:
        folders = self.folders(table)
        for day, new_folders in self._written(table, version).items():
            folders[day] = folders.get(day, {}) | new_folders
        self._tables[table.name] = folders

    def _write(
        self,
        parent: str,
        table: Table,
        rows: DataFrame,
        days: Collection | None,
        *outer_partition_cols: str,
    ) -> str:
        small_write_tasks = (
            min(len(days), SMALL_WRITE_TASKS) if days else SMALL_WRITE_TASKS
        )
        repartitioned = _repartition_by_layout(
            table,
            _cast_to_schema(table, rows, *outer_partition_cols),
            small_write_tasks,
            *outer_partition_cols,
        )
        return self._save_sorted(parent, table, repartitioned, *outer_partition_cols)

    def _save_sorted(
        self, parent: str, table: Table, rows: DataFrame, *outer_partition_cols: str
    ) -> str:
        rows, partition_cols = _add_partition_columns(
            table, rows, *outer_partition_cols
        )
        sorted_rows = rows.sortWithinPartitions(*partition_cols, *table.sort_order())
        return self._save(parent, sorted_rows, partition_cols)

    def _save(self, parent: str, rows: DataFrame, partition_cols: list[str]) -> str:
        version = f"{parent}/{self.number:010d}-{uuid4().hex[:12]}"
        self._made.append(folder := NewFolder(self.root, version))
        with folder.filling() as location:
            rows.write.options(**PARQUET_OPTIONS).partitionBy(partition_cols).parquet(
                location
            )
        return version

    def _written(self, table: Table, version: str) -> dict[str, DayFolders]:
        if table.time is None:
            return {WHOLE_TABLE: {version: []}}
        folders = self.root.glob(f"{version}/month=*/day=*")
        return {folder.rpartition("=")[2]: {folder: []} for folder in folders}

    def _swap(
        self, table: Table, days: Collection | None, written: dict[str, DayFolders]
    ) -> None:
        stored = self.folders(table)
        replaced_days = (
            stored.keys() | written.keys() if days is None else set(map(str, days))
        )
        if unexpected_days := written.keys() - replaced_days:
            raise ValueError(
                f"rows for {table.name} lie outside the days given: {unexpected_days}"
            )
        self._tables[table.name] = {
            day: stored[day] for day in stored.keys() - replaced_days
        } | written

    def _commit(self) -> bool:
        """Commit any changes. Return False if another job already committed this release number."""
        if (self._tables, self.notes) == (self.base._tables, self.base.notes):
            return True
        tables = {
            name: {
                day: min(entry) if list(entry.values()) == [[]] else entry
                for day, entry in days.items()
            }
            for name, days in self._tables.items()
        }
        content = {"number": self.number, "notes": self.notes, "tables": tables}
        manifest_json = json.dumps(
            content | {"published": datetime.now(UTC).timestamp()}, sort_keys=True
        )
        try:
            self.root.create_text(
                RELEASE_FILE_TEMPLATE.format(self.number), manifest_json
            )
        except FileExistsError:
            return False
        return True

    def _repeat(self, rejected_draft: Draft) -> bool:
        """Rebase a rejected draft onto this one. Return False if a concurrent commit conflicts."""
        old_base = rejected_draft.base
        new_base = self.base
        notes = _get_changed_keys(rejected_draft.notes, old_base.notes)
        if notes & _get_changed_keys(new_base.notes, old_base.notes):
            return False
        if any(
            old_base.folders(table) != new_base.folders(table)
            for table in rejected_draft._used
        ):
            return False
        self.adopt(rejected_draft, rejected_draft._used, notes)
        return True


class Store:
    """The tables under one root folder. Supports concurrent readers and writers."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.root = Folder(spark, location)
        self._newest_seen = 0
        self._made: list[NewFolder] = []

    def latest(self) -> Release:
        # Release numbers are contiguous, so an exponential search finds the latest in a few probes.
        number, step = self._newest_seen, 1
        while step:
            if self.root.exists(RELEASE_FILE_TEMPLATE.format(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        self._newest_seen = number
        return self._release(number)

    def read(self, table: Table) -> DataFrame:
        return self.latest().read(table)

    @contextmanager
    def publish(
        self, on_conflict: Callable[[Draft, Draft], None] | None = None
    ) -> Iterator[Draft]:
        """Yield a draft and commit it as the next release unless the block raises.

        A concurrent commit conflicts only if it changes a table that the draft read or wrote, or a
        note that the draft changed. `on_conflict` is then called with a fresh draft to populate
        from the rejected one. Without a callback, a conflict raises `FileExistsError`.
        """
        created_folders: list[NewFolder] = []
        try:
            yield (draft := Draft(self.latest(), created_folders))
            while not draft._commit():
                rejected_draft, draft = draft, Draft(self.latest(), created_folders)
                if not draft._repeat(rejected_draft):
                    if on_conflict is None:
                        raise FileExistsError(
                            "another job changed a table that this one used"
                        )
                    on_conflict(draft, rejected_draft)
        finally:
            self._made += created_folders
        if any(draft.folders(table) != draft.base.folders(table) for table in ROLLUPS):
            dashboard_view.refresh_view(self.latest)

    def data_files(self, table: Table) -> list[str]:
        """List all of the table's data files in storage, including unreferenced ones."""
        versions = f"{{{table.name}/{VERSION_GLOB},by_*/{VERSION_GLOB}/*={table.name}}}"
        return self.root.glob(
            f"{versions}{'/month=*/day=*' if table.time else ''}/part-*.parquet"
        )

    def obsolete_files(self, grace: timedelta) -> list[str]:
        """List data files unreferenced throughout the `grace` period, for a retention job to delete.

        `grace` must exceed the longest job runtime, as uncommitted files are identified by age.
        """
        releases = self._current_within(grace)
        is_in_use = _build_path_in_use_check(releases)
        oldest_number = releases[-1].number
        files = (
            file for table in TABLES_BY_NAME.values() for file in self.data_files(table)
        )
        candidates = (
            file for file in files if int(file.split("/")[1][:10]) <= oldest_number
        )
        return [self.root.path(file) for file in candidates if not is_in_use(file)]

    def reclaim(self, grace: timedelta) -> None:
        """Delete files that this instance wrote and that went unreferenced throughout `grace`.

        This covers replaced and dropped data and the output of failed jobs, but not the output of
        running jobs. Files from other runs are never deleted; see `obsolete_files`.
        """
        expired_folders = [
            created
            for created in self._made
            if created.filled_at <= datetime.now(UTC) - grace
        ]
        is_in_use = _build_path_in_use_check(self._current_within(grace))
        for folder in expired_folders:
            if not folder.keep_only(is_in_use):
                self._made.remove(folder)

    def _current_within(self, grace: timedelta) -> list[Release]:
        releases = [self.latest()]
        while (
            releases[-1].number and releases[-1].published > datetime.now(UTC) - grace
        ):
            releases.append(self._release(releases[-1].number - 1))
        return releases

    def _release(self, number: int) -> Release:
        content = {"number": 0, "tables": {}, "notes": {}}
        if number:
            content = json.loads(
                self.root.read_text(RELEASE_FILE_TEMPLATE.format(number))
            )
        return Release(self.spark, self.root, content)


def _build_path_in_use_check(releases: Sequence[Release]) -> Callable[[str], bool]:
    """Return a predicate that checks whether any of `releases` references a file."""
    dropped_by_all: dict[str, set[str]] = {}
    for days in (days for release in releases for days in release._tables.values()):
        for folder_path, dropped in (
            entry for folders in days.values() for entry in folders.items()
        ):
            dropped_by_all[folder_path] = dropped_by_all.get(
                folder_path, set(dropped)
            ).intersection(dropped)

    def is_in_use(file: str) -> bool:
        folder, _, name = file.rpartition("/")
        return folder in dropped_by_all and name not in dropped_by_all[folder]

    return is_in_use


def _copy_entries(source: dict, target: dict, names: Collection[str]) -> None:
    for name in names:
        target.pop(name, None)
    target.update(deepcopy({name: source[name] for name in names if name in source}))


def _get_changed_keys(left: dict, right: dict) -> set[str]:
    return {
        name for name in left.keys() | right.keys() if left.get(name) != right.get(name)
    }


def _as_datetime(value: date) -> datetime:
    return value if isinstance(value, datetime) else datetime.combine(value, time.min)


def _day(table: Table) -> Column:
    return day_of(table.time) if table.time else F.lit(WHOLE_TABLE)


def _day_partition_filter(table: Table, days: Collection[str]) -> Column:
    return F.col("_day").isin(
        [date.fromisoformat(day) if table.time else day for day in days]
    )


def _add_file_metadata(table: Table, stored: DataFrame) -> DataFrame:
    """Add each row's partition (`_day`), file name (`_file`) and index in that file (`_row`)."""
    file_name = F.col("_metadata.file_name")
    row_index = F.col("_metadata.row_index")
    return stored.select(
        "*",
        _day(table).alias("_day"),
        file_name.alias("_file"),
        row_index.alias("_row"),
    )


def _count_rows_by_day_and_file(rows: DataFrame) -> dict[tuple[str, str], int]:
    """Count rows per (day, file).

    The collected result is no larger than the file listing Spark needs to read those days.
    """
    counts = rows.groupBy("_day", "_file").count().collect()
    return {(str(day), file): count for day, file, count in counts}


def _get_small_or_stale_files(
    files: Sequence[DataFile], stale_files: Collection
) -> list[DataFile]:
    return [
        f for f in files if f.size < SMALL_FILE_BYTES or (f.day, f.name) in stale_files
    ]


def _select_files_to_compact(
    files: Sequence[DataFile], stale_files: Collection
) -> set[DataFile]:
    """Select the files that an upsert compacts together with its incoming rows."""
    files_by_day = defaultdict(list)
    files_to_compact = set()
    for file in _get_small_or_stale_files(files, stale_files):
        files_by_day[file.day].append(file)
    for candidates in files_by_day.values():
        small_files = [file for file in candidates if file.size < SMALL_FILE_BYTES]
        if sum(file.size for file in candidates) <= CHEAP_MERGE_BYTES:
            files_to_compact.update(candidates)
        elif len({file.folder for file in small_files}) >= UNMERGED_WRITES:
            files_to_compact.update(small_files)
    return files_to_compact


def _add_partition_columns(
    table: Table, rows: DataFrame, *outer_partition_cols: str
) -> tuple[DataFrame, list[str]]:
    """Return `rows` with any date partition columns added, and all partition column names."""
    date_cols = (
        {"month": month_of(table.time), "day": day_of(table.time)} if table.time else {}
    )
    return rows.select("*", *(c.alias(name) for name, c in date_cols.items())), [
        *outer_partition_cols,
        *date_cols,
    ]


def _upsert_condition(table: Table, prefer: Sequence[str]) -> Column:
    """Match new rows, and rows that differ from `_old` and rank at least as high on `prefer`."""
    should_update = F.struct(*table.schema.names) != F.col("_old")
    if prefer:
        should_update &= F.struct(*prefer) >= F.struct(
            *(f"_old.{column}" for column in prefer)
        )
    return F.col("_old").isNull() | should_update


def _cast_to_schema(table: Table, rows: DataFrame, *extra_cols: str) -> DataFrame:
    return rows.selectExpr(
        *(
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in table.schema
        ),
        *extra_cols,
    )


def _repartition_by_layout(
    table: Table, rows: DataFrame, small_write_tasks: int, *outer_partition_cols: str
) -> DataFrame:
    """Range-partition rows by the table's layout, splitting a skewed day or tag across tasks."""
    if not table.time:
        return rows.repartitionByRange(*outer_partition_cols, *table.sort_order())
    range_cols = (*outer_partition_cols, day_of(table.time), *table.sort_order())
    if estimate_input_bytes(rows) < SMALL_WRITE_BYTES:
        return rows.repartitionByRange(small_write_tasks, *range_cols)
    return rows.repartitionByRange(*range_cols)
