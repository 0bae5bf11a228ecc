"""Full and incremental refresh of the five stored rollups.

An upsert logs the readings it changed in `CHANGED_READINGS`, and only their buckets are
recomputed. A day that changed in any other way, or is missing from the rollups, is rebuilt in full.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from datetime import date
from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.domain import COUNTER_30MIN, STATISTICS_ROLLUPS, Rollup, lookback_start
from meterloom.execution import (
    run_concurrently,
    collect_distinct_dates,
    materialize,
    materialize_compactly,
)
from meterloom.functions.time import time_bucket, day_of
from meterloom.operators import meter_days, rollups, sensors
from meterloom.operators.joins import (
    plan_bloom_filter_batches,
    lookup_join,
    semi_join,
    broadcast_if_small,
)
from meterloom.store import Change, Draft, Release, Store, Table, tables, views

# Key of the note that records which dimension and measurement folders each rollup was built from,
# and whether it has pending changes in `CHANGED_READINGS`.
ROLLUP_BASIS_KEY = "rollup_basis"
DERIVED_TABLES = (*tables.ROLLUPS, tables.METER_DAYS, tables.CHANGED_READINGS)

MAX_CATCH_UP_ATTEMPTS = 2

RollupUpdate = Callable[[Draft, date], None]


def record_changed_readings(draft: Draft, old_folders: dict, change: Change) -> None:
    """Log an upsert for the next refresh. `old_folders` are the pre-upsert measurement folders."""
    new_folders = draft.folders(tables.MEASUREMENTS)
    pending_days = set()
    for basis in draft.notes.get(ROLLUP_BASIS_KEY, {}).values():
        for day in map(str, change.days):
            if day in old_folders and basis["days"].get(day) == old_folders[day]:
                basis["days"][day], basis["behind"] = new_folders[day], True
                pending_days.add(day)
    if pending_days:
        is_pending_day = day_of("timestamp").isin(
            *map(date.fromisoformat, pending_days)
        )
        draft.append(tables.CHANGED_READINGS, change.rows.filter(is_pending_day))


def update_statistics(draft: Draft, as_of: date) -> None:
    """Update the four statistics rollups, which share each scan of the readings."""
    targets = list(tables.STATISTICS.values())
    dimensions = draft.dimensions()
    days, changed_df = _drop_stale_days(draft, "statistics", targets, as_of)
    if days:
        inputs = (readings := draft.read(tables.MEASUREMENTS, days), dimensions, as_of)
        if prepartition := rollups.should_prepartition(readings):
            stats_df = rollups.build_partitioned_statistics(
                *inputs, "day", "building_id", "floor"
            )
        else:
            stats_df = rollups.build_statistics_rollups(*inputs)
        draft.replace_each(
            targets, stats_df, "rollup_name", days, arranged=prepartition
        )
    if changed_df is not None:
        readings = get_readings_in_changed_buckets(
            draft, changed_df, STATISTICS_ROLLUPS
        )
        stats_df = materialize_compactly(
            rollups.build_statistics_rollups(readings, dimensions, as_of)
        )
        stats_by_table = {
            table: stats_df.filter(F.col("rollup_name") == table.name)
            for table in targets
        }
        upserts = (
            partial(draft.upsert, *entry, written=True)
            for entry in stats_by_table.items()
        )
        run_concurrently(draft.spark, *upserts)


def update_counter(draft: Draft, as_of: date) -> None:
    """Update the energy rollup where readings changed, along with any dependent reset flags."""
    targets = (tables.COUNTER_ROLLUP, tables.METER_DAYS)
    days, changed_df = _drop_stale_days(draft, "counter", targets, as_of)
    build_closings = partial(
        rollups.placed_closings, dimensions=draft.dimensions(), as_of=as_of
    )
    if days or draft.folders(tables.COUNTER_ROLLUP) != draft.base.folders(
        tables.COUNTER_ROLLUP
    ):
        if rollups.should_prepartition(
            readings := draft.read(tables.MEASUREMENTS, days)
        ):
            closings = rollups.build_partitioned_closings(
                readings, draft.dimensions(), as_of
            )
        else:
            closings = build_closings(readings)
        _overwrite_counter_days(draft, *targets, closings, days)
    if changed_df is not None:
        update_counter_incrementally(
            draft, *targets, changed_df, build_closings, complete=True
        )


def update_rollups(draft: Draft, as_of: date) -> None:
    """Bring all five rollups of the draft up to date with its measurements and dimensions."""
    updates = (
        partial(update, draft, as_of) for update in (update_statistics, update_counter)
    )
    run_concurrently(draft.spark, *updates)


def refresh_rollups(
    store: Store,
    as_of: date,
    *,
    full: bool = False,
    update: RollupUpdate = update_rollups,
) -> None:
    """Publish rollups that cover all data from two years before `as_of` onwards.

    The refresh is incremental unless `full` is set; both modes give the same result.
    """
    with publish_with_catch_up(store, partial(update, as_of=as_of)) as draft:
        if full:
            draft.notes.pop(ROLLUP_BASIS_KEY, None)
        update(draft, as_of)


def publish_with_catch_up(
    store: Store, update: Callable[[Draft], None], replaced_tables: Sequence[Table] = ()
) -> AbstractContextManager[Draft]:
    """Wrap `Store.publish` for a long-running job that writes the rollups and `replaced_tables`.

    If a concurrent loader publishes first, the job's output is reused and `update` recomputes the
    days the loader changed. After repeated conflicts, those days wait for the loader's next batch.
    """
    attempts = count()

    def catch_up(draft: Draft, rejected_draft: Draft) -> None:
        draft.adopt(
            rejected_draft, (*DERIVED_TABLES, *replaced_tables), [ROLLUP_BASIS_KEY]
        )
        same_dimensions = all(
            draft.folders(t) == rejected_draft.folders(t) for t in tables.DIMENSIONS
        )
        if next(attempts) < MAX_CATCH_UP_ATTEMPTS or not same_dimensions:
            update(draft)

    return store.publish(catch_up)


def get_readings_in_changed_buckets(
    release: Release, changed_df: DataFrame, rollup_specs: Sequence[Rollup]
) -> DataFrame:
    """Return the stored readings that share a `rollup_specs` bucket with a changed reading."""
    bucket = time_bucket("timestamp", rollups.common_bucket_width(rollup_specs)).alias(
        "span"
    )
    tags = sensors.get_active_tags(
        release.dimensions(), *{rollup.measure for rollup in rollup_specs}
    )
    group_keys = list(sensors.TAG_FOREIGN_KEYS)
    changed_buckets = (
        lookup_join(changed_df, tags, "tag_id", spread_by="timestamp")
        .select(*group_keys, bucket)
        .distinct()
    )
    tag_buckets = materialize(
        changed_buckets.join(broadcast_if_small(tags), group_keys).select(
            "tag_id", "span"
        )
    )

    def read_buckets(buckets: DataFrame) -> DataFrame:
        readings = views.read_pruned_measurements(release, buckets, "span").select(
            "*", bucket
        )
        return semi_join(readings, buckets, ["tag_id", "span"]).drop("span")

    batches = plan_bloom_filter_batches(
        dict(tag_buckets.groupBy(day_of("span")).count().collect())
    )
    if len(batches) < 2:
        return read_buckets(tag_buckets)
    batch_dfs = (
        read_buckets(tag_buckets.filter(day_of("span").isin(days))) for days in batches
    )
    return reduce(DataFrame.unionByName, map(materialize_compactly, batch_dfs))


def update_counter_incrementally(
    draft: Draft,
    counter: Table,
    summary: Table,
    changed_df: DataFrame,
    build_closings: Callable[[DataFrame], DataFrame],
    *,
    complete: bool = False,
) -> None:
    """Update a counter table for only the meter-days that have readings in `changed_df`.

    A meter's later day is updated only if its first reset flag changes. If the table was `complete`
    for all earlier readings, only the rows that the changes can affect are upserted.
    """
    join_keys = ["tag_id", "day"]

    def get_meter_days(df: DataFrame, time_col: str) -> DataFrame:
        return materialize(
            df.select("tag_id", day_of(time_col).alias("day")).distinct()
        )

    def keep_meter_days(df: DataFrame, time_col: str, keys_df: DataFrame) -> DataFrame:
        return semi_join(
            df.withColumn("day", day_of(time_col)), keys_df, join_keys
        ).drop("day")

    def drop_meter_days(df: DataFrame, keys_df: DataFrame) -> DataFrame:
        dated_df = df.withColumn("day", day_of(summary.time))
        return dated_df.join(broadcast_if_small(keys_df), join_keys, "left_anti").drop(
            "day"
        )

    meters = sensors.get_active_tags(draft.dimensions(), COUNTER_30MIN.measure)
    changed_df = lookup_join(
        changed_df, meters, "tag_id", spread_by="timestamp", how="left_semi"
    )
    changed_keys = get_meter_days(changed_df, "timestamp")
    if changed_keys.isEmpty():
        return
    readings = keep_meter_days(
        views.read_pruned_measurements(draft, changed_keys, "day"),
        "timestamp",
        changed_keys,
    )
    closings = materialize_compactly(build_closings(readings))
    history = drop_meter_days(
        draft.read(summary).join(
            broadcast_if_small(changed_keys), "tag_id", "left_semi"
        ),
        changed_keys,
    )
    stale_keys = get_meter_days(
        meter_days.find_stale_days(closings, history), summary.time
    )
    if days := collect_distinct_dates(stale_keys, "day"):
        later_closings = keep_meter_days(
            draft.read(counter, days), counter.time, stale_keys
        ).drop("monthly_reset")
        closings = closings.unionByName(later_closings)
        history = drop_meter_days(history, stale_keys)
    flagged_df = materialize_compactly(
        meter_days.flag_affected_rows(closings, history, changed_df)
    )
    upsert_df = flagged_df.filter("affected") if complete else flagged_df
    run_concurrently(
        draft.spark,
        partial(draft.upsert, counter, upsert_df, written=True),
        partial(draft.upsert, summary, meter_days.summarise(flagged_df)),
    )


def _drop_stale_days(
    draft: Draft, basis_name: str, targets: Sequence[Table], as_of: date
) -> tuple[set[date], DataFrame | None]:
    """Drop the stale day partitions of `targets`. Return the days to rebuild and the changed
    readings on the remaining days, or None if no changes are pending for them.

    No bucket spans multiple days, so a day stays valid until its measurements are replaced, it
    leaves the lookback window, or the dimensions are replaced.
    """
    first_day = lookback_start(as_of).isoformat()
    dimension_folders = [draft.folders(table) for table in tables.DIMENSIONS]
    input_folders = {
        day: folder
        for day, folder in draft.folders(tables.MEASUREMENTS).items()
        if day >= first_day
    }
    bases = draft.notes.setdefault(ROLLUP_BASIS_KEY, {})
    basis = bases.get(basis_name, {})
    processed_folders = (
        basis["days"] if basis.get("dimensions") == dimension_folders else {}
    )
    valid_days = {
        date.fromisoformat(day)
        for day, folder in input_folders.items()
        if processed_folders.get(day) == folder
    }
    changed_df = None
    if valid_days and basis.get("behind"):
        changed_df = draft.read(tables.CHANGED_READINGS).filter(
            F.to_date("timestamp").isin(valid_days)
        )

    bases[basis_name] = {"dimensions": dimension_folders, "days": input_folders}
    caught_up = not any(other.get("behind") for other in list(bases.values()))
    if caught_up and (changelog_folders := draft.folders(tables.CHANGED_READINGS)):
        draft.drop_days(tables.CHANGED_READINGS, changelog_folders)
    for table in targets:
        draft.drop_days(table, draft.days(table) - valid_days)
    return set(map(date.fromisoformat, input_folders)) - valid_days, changed_df


def _overwrite_counter_days(
    draft: Draft, counter: Table, summary: Table, closings: DataFrame, days: set[date]
) -> None:
    """Overwrite the given days for all meters with `closings`, keeping reset flags consistent.

    A later day is rewritten only if some meter's first reset flag changes on it. `summary` is the
    counter's meter-day summary table.
    """
    other_days = draft.days(counter) - days
    if other_days:
        closings = materialize_compactly(closings) if days else closings
        stale_df = meter_days.find_stale_days(closings, draft.read(summary, other_days))
        stale_days = collect_distinct_dates(stale_df, counter.time)
        closings = closings.unionByName(
            draft.read(counter, stale_days).drop("monthly_reset")
        )
        days = days | stale_days
        other_days = other_days - stale_days
    draft.replace(
        counter,
        meter_days.flag_resets_with_history(closings, draft.read(summary, other_days)),
        days,
    )
    draft.replace(summary, meter_days.summarise(draft.read(counter, days)), days)
