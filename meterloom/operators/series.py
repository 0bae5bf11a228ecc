"""Skew-resistant window operations on time series.

One high-frequency sensor can produce a third of all readings. To avoid processing a whole series in
one task, series are split into independent time slices and only slice boundary rows are combined
per tag. The number of boundary rows depends on the time range, not on the sampling rate. Results
never depend on the slice width.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterloom.execution import estimate_input_bytes, materialize, estimate_num_tasks
from meterloom.functions.time import DAY, HOUR, MINUTE, day_of
from meterloom.operators.joins import lookup_join

# All widths divide a day evenly, so no slice crosses midnight.
SLICE_WIDTHS = (HOUR, 10 * MINUTE, MINUTE)
SLICE_BYTES = 256 * 1024**2

SLICE_READINGS = 1_000_000
UNCOUNTED_BELOW_BYTES = 16 * 1024**2
DAY_MICROSECONDS = DAY // timedelta.resolution


def choose_slice_width(readings: DataFrame) -> timedelta:
    """Choose the widest slice that fits one task even if the input is one month of one series."""
    bytes_per_day = estimate_input_bytes(readings) / 30
    candidates = (
        width for width in SLICE_WIDTHS if bytes_per_day * (width / DAY) <= SLICE_BYTES
    )
    return next(candidates, SLICE_WIDTHS[-1])


def assign_time_slices(readings: DataFrame) -> tuple[DataFrame, WindowSpec]:
    """Return the readings with `slice_start` added, and a time-ordered window per tag and slice.

    Slices default to one day. Tags that exceed `SLICE_READINGS` on any day get narrower slices,
    sized for their peak daily count. Small inputs cannot contain such tags, so they skip the count.
    Large inputs are repartitioned by tag and slice, with the task count based on the row count.
    """
    slice_start = midnight = day_of("timestamp").cast("timestamp_ntz")
    rows, num_tasks = readings, None
    if estimate_input_bytes(readings) >= UNCOUNTED_BELOW_BYTES:
        counts = materialize(
            readings.groupBy("tag_id", midnight)
            .count()
            .groupBy("tag_id")
            .agg(
                F.ceil(F.max("count") / SLICE_READINGS).alias("_parts"),
                F.sum("count").alias("_readings"),
            )
        )
        num_tasks = estimate_num_tasks(
            readings.sparkSession, counts.agg(F.sum("_readings")).first()[0] or 0
        )
        skewed_tags = materialize(counts.filter("_parts > 1").drop("_readings"))
        rows = lookup_join(
            readings, skewed_tags, "tag_id", spread_by="timestamp", how="left"
        )
        width_us = F.ceil(DAY_MICROSECONDS / F.coalesce("_parts", F.lit(1)))
        elapsed_us = (
            (F.col("timestamp") - midnight).cast("decimal(11,6)") * 10**6
        ).cast("bigint")
        slice_start = F.col("timestamp") - F.lit(timedelta.resolution) * (
            elapsed_us % width_us
        )
    slice_window = Window.partitionBy("tag_id", "slice_start").orderBy("timestamp")
    rows = rows.select(*readings.columns, slice_start.alias("slice_start"))
    return (
        rows.repartition(num_tasks, "tag_id", "slice_start") if num_tasks else rows
    ), slice_window


def compute_reading_intervals(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the intervals between consecutive readings, and their frequencies per tag.

    The first DataFrame has the tag, timestamp and preceding interval (`pause`) of every reading
    except each tag's first. The second, much smaller, has the count (`copies`) per tag and
    interval. Only these counts and the slice boundary rows are materialized.
    """
    rows, slice_window = assign_time_slices(readings.select("tag_id", "timestamp"))

    def time_since_previous(window: WindowSpec) -> Column:
        return F.col("timestamp") - F.lag("timestamp").over(window)

    slice_intervals = rows.withColumn("pause", time_since_previous(slice_window))
    is_first = F.col("pause").isNull()
    is_boundary = is_first | F.lead("timestamp").over(slice_window).isNull()
    summary = materialize(
        slice_intervals.select(
            "tag_id",
            F.when(is_boundary, F.col("timestamp")).alias("timestamp"),
            "pause",
        )
        .groupBy("tag_id", "timestamp", "pause")
        .agg(F.count("*").alias("copies"))
    )
    between_slices = (
        summary.dropna(subset="timestamp")
        .withColumn(
            "bridge",
            time_since_previous(Window.partitionBy("tag_id").orderBy("timestamp")),
        )
        .filter(is_first)
        .withColumn("pause", F.col("bridge"))
    )

    def add_boundary_intervals(within_slices: DataFrame, *columns: str) -> DataFrame:
        combined = within_slices.select(*columns).union(between_slices.select(*columns))
        return combined.dropna(subset="pause")

    intervals = add_boundary_intervals(slice_intervals, "tag_id", "timestamp", "pause")
    return intervals, add_boundary_intervals(summary, "tag_id", "pause", "copies")


def _assign_run_ids(
    rows: DataFrame, continues_run: Column, window: WindowSpec
) -> DataFrame:
    """Add a `_run` id that increments at each row that does not continue the previous run."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = rows.withColumn("_run", F.when(continues_run, 0).otherwise(1))
    return flagged.withColumn("_run", F.sum("_run").over(cumulative_window))


def runs(
    readings: DataFrame,
    state: Column,
    run_filter: Column,
    max_gap: timedelta | None = None,
) -> DataFrame:
    """Find each tag's maximal runs of consecutive readings with equal `state` (gaps and islands).

    A gap longer than `max_gap` also ends a run. A run has the columns tag_id, state, started,
    ended, sample_count, min_value and max_value; `run_filter` is a predicate on these columns that
    selects the runs to return.
    """

    def merge_runs(partial_runs: DataFrame, partition_column: str) -> DataFrame:
        window = Window.partitionBy("tag_id", partition_column).orderBy("started")
        continues_run = F.col("state").eqNullSafe(F.lag("state").over(window)) & F.col(
            "_may_join"
        )
        if max_gap is not None:
            continues_run &= F.col("started") <= F.lag("ended").over(window) + F.lit(
                max_gap
            )
        boundary_flags = {
            "_first": F.lag("started").over(window).isNull(),
            "_last": F.lead("started").over(window).isNull(),
        }
        return (
            _assign_run_ids(
                partial_runs.withColumns(boundary_flags), continues_run, window
            )
            .groupBy("tag_id", partition_column, "_run", "state")
            .agg(
                F.min("started").alias("started"),
                F.max("ended").alias("ended"),
                F.sum("sample_count").alias("sample_count"),
                F.min("min_value").alias("min_value"),
                F.max("max_value").alias("max_value"),
                F.max("_first").alias("_opens_lane"),
                F.max("_last").alias("_closes_lane"),
            )
        )

    single_readings = assign_time_slices(readings)[0].select(
        "tag_id",
        "slice_start",
        state.alias("state"),
        *(F.col("timestamp").alias(name) for name in ("started", "ended")),
        *(F.col("value").alias(name) for name in ("min_value", "max_value")),
        F.lit(1).alias("sample_count"),
        F.lit(True).alias("_may_join"),
    )
    # Interior runs are complete, so filter them now and keep them partitioned by slice. A tag's
    # boundary runs share one partition, where a slice's first run can merge with the previous run.
    is_boundary = F.col("_opens_lane") | F.col("_closes_lane")
    partial_runs = (
        merge_runs(single_readings, "slice_start")
        .filter(is_boundary | run_filter)
        .withColumn("_lane", F.when(~is_boundary, F.col("slice_start")))
        .withColumn("_may_join", F.col("_opens_lane"))
    )
    return (
        merge_runs(partial_runs, "_lane")
        .filter(run_filter)
        .select(
            "tag_id",
            "state",
            "started",
            "ended",
            "sample_count",
            "min_value",
            "max_value",
        )
    )


def merge_spans(spans: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Merge spans (started, ended, sample_count) that are less than `gap` apart within a group.

    Each group is sorted in one task, so callers pre-aggregate it to a few spans per unit of time.
    """
    window = Window.partitionBy(*keys).orderBy("started", "ended")
    previous_max_end = F.max("ended").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _assign_run_ids(spans, F.col("started") < previous_max_end + F.lit(gap), window)
        .groupBy(*keys, "_run")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("sample_count").alias("sample_count"),
        )
        .drop("_run")
    )
