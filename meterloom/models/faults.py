"""Rank sensor-days by the likelihood of a sensor fault.

An anomalous reading can reflect a real change in the room or a faulty sensor. The model separates
the two in three steps, all on hourly aggregates (at most 24 rows per tag per day):

1. Fit each sensor's weekly baseline and compute its deviations from it.
2. Regress those deviations on the other temperature, humidity and power sensors at the same
   location (its peers). The explained part is attributed to the room.
3. Aggregate the residuals by day and compare each day with the sensor's other days.

Medians and clipping keep faults from biasing the baseline. A sensor that has been faulty for most
of its history still looks normal; the checks in `operators.quality` do not require a fault-free
history.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.domain import HUMIDITY, POWER, TEMPERATURE, Dimensions
from meterloom.execution import materialize
from meterloom.functions.time import DAY, HOUR, time_bucket, day_of, hour_of_day_slot
from meterloom.functions.values import first_match
from meterloom.operators import ranking, sensors
from meterloom.operators.kernels import FLAT_SPAN

PEER_MEASURES = {"t": TEMPERATURE, "h": HUMIDITY, "p": POWER}
FAULT_TYPES = ("offset", "spike", "stuck", "drift")
SENSOR_DAY_KEY = ("tag_id", "reading_date", "location_id", "measure_type_name")

# Converts a median absolute deviation (MAD) to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826
# Day-over-day changes above this many standard deviations are excluded from the regression.
OUTLIER_THRESHOLD = 4.0
# Shrinks the coefficients of peers with little history. Expressed in hours of training data.
RIDGE_PENALTY = 10.0
# Lower bound on the day-to-day spread per fault type, so a very stable sensor does not score high
# on a negligible change. `stuck` is in hours, the others in hourly standard deviations.
MIN_SPREAD = {"offset": 0.5, "spike": 1.0, "stuck": 0.75, "drift": 0.3}
# Window size of the rolling median, so a single anomalous day is not flagged as drift.
LEVEL_WINDOW_DAYS = 9
FAULT_SCORE_THRESHOLD = 4.0


def compute_fault_scores(measurements: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return one scored row per sensor and day, with `fault_rank` 1 for the likeliest fault overall.

    Each of `FAULT_TYPES` is scored in robust standard deviations above the sensor's typical day:
    `offset` for a daily level shift not seen in its peers, `spike` for isolated extreme readings,
    `stuck` for hours with a constant value, and `drift` for a sustained shift away from both its
    initial level and its peers. `fault_score` is the highest of these scores. `symptom` is the
    corresponding fault type, or "none" below `FAULT_SCORE_THRESHOLD`.
    """
    deviations = materialize(
        _compute_baseline_deviations(_aggregate_hourly(measurements, dimensions))
    )
    daily = _aggregate_daily(
        _with_expected_deviation(_with_peer_deviations(deviations))
    )
    scored = materialize(_score_days(_with_drift(daily)))
    order_by = [F.desc("fault_score"), "tag_id", "reading_date"]
    return ranking.with_position(scored, [], order_by).withColumnRenamed(
        "position", "fault_rank"
    )


def _aggregate_hourly(measurements: DataFrame, dimensions: Dimensions) -> DataFrame:
    hour = time_bucket("timestamp", HOUR).alias("hour_start")
    readings = sensors.get_finite_readings(
        measurements, dimensions, *PEER_MEASURES.values()
    )
    return readings.groupBy("tag_id", "location_id", "measure_type_name", hour).agg(
        F.avg("value").alias("mean"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _compute_baseline_deviations(hourly: DataFrame) -> DataFrame:
    """Standardize mean, low and high against the baseline, and flag constant hours as `frozen`."""
    tag_window = Window.partitionBy("tag_id")
    last_two_rows = tag_window.orderBy("hour_start").rowsBetween(-1, 0)
    is_constant = F.min("low").over(last_two_rows) == F.max("high").over(last_two_rows)
    abs_dev = F.abs(F.col("mean") - F.col("routine"))
    abs_dev = F.when(abs_dev < FLAT_SPAN, 0.0).otherwise(abs_dev)
    # The MAD is zero if a sensor mostly matches its baseline exactly, so fall back to the mean.
    scale = (
        F.coalesce(
            F.nullifzero(F.median(abs_dev).over(tag_window)),
            F.avg(abs_dev).over(tag_window),
        )
        * MAD_TO_SIGMA
    )

    def standardize(column: str) -> Column:
        return F.zeroifnull(
            F.try_divide(F.col(column) - F.col("routine"), "scale")
        ).alias(column)

    return (
        hourly.withColumn(
            "frozen", is_constant & (F.count("*").over(last_two_rows) == 2)
        )
        .withColumn("slot", hour_of_day_slot("hour_start"))
        .withColumn(
            "routine", F.median("mean").over(Window.partitionBy("tag_id", "slot"))
        )
        .withColumn("scale", scale)
        .select(
            "tag_id",
            "location_id",
            "measure_type_name",
            "hour_start",
            "frozen",
            *map(standardize, ("mean", "low", "high")),
        )
    )


def _with_peer_deviations(deviations: DataFrame) -> DataFrame:
    """Add the mean deviation of the location's other sensors for each of `PEER_MEASURES`."""
    join_keys = ["location_id", "hour_start"]
    own_deviation = {
        p: F.when(F.col("measure_type_name") == m, F.col("mean"))
        for p, m in PEER_MEASURES.items()
    }
    totals = deviations.groupBy(*join_keys).agg(
        *(F.sum(own_deviation[p]).alias(f"sum_{p}") for p in PEER_MEASURES),
        *(F.count(own_deviation[p]).alias(f"count_{p}") for p in PEER_MEASURES),
    )

    def compute_peer_mean(p: str) -> Column:
        peer_sum = F.col(f"sum_{p}") - F.zeroifnull(own_deviation[p])
        peer_count = F.col(f"count_{p}") - own_deviation[p].isNotNull().cast("int")
        return F.zeroifnull(F.try_divide(peer_sum, peer_count)).alias(p)

    return deviations.join(totals, join_keys).select(
        *deviations.columns, *map(compute_peer_mean, PEER_MEASURES)
    )


def _determinant_sql(matrix: list[list[str]]) -> str:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return (
        f"({a}*({e}*{i} - {f}*{h}) - {b}*({d}*{i} - {f}*{g}) + {c}*({d}*{h} - {e}*{g}))"
    )


def _with_expected_deviation(deviations: DataFrame) -> DataFrame:
    """Add the `expected` deviation from a ridge regression on the peers, solved by Cramer's rule.

    The model is fitted to day-over-day differences, since a fit to levels would absorb slow drift.
    """
    tag_window = Window.partitionBy("tag_id")
    hour_window = Window.partitionBy("tag_id", F.hour("hour_start")).orderBy(
        "hour_start"
    )
    has_previous_day = F.col("hour_start") - F.lag("hour_start").over(
        hour_window
    ) == F.lit(DAY)
    daily_diffs = {
        f"d_{column}": F.when(
            has_previous_day, F.col(column) - F.lag(column).over(hour_window)
        )
        for column in (*PEER_MEASURES, "mean")
    }
    is_inlier = ~F.col("frozen") & (
        F.greatest(*map(F.abs, daily_diffs)) <= OUTLIER_THRESHOLD
    )

    def get_moment_name(x: str, y: str) -> str:
        return "_".join(sorted((x, y)))

    pairs = [
        *combinations_with_replacement(PEER_MEASURES, 2),
        *((p, "mean") for p in PEER_MEASURES),
    ]
    moments = {
        get_moment_name(x, y): F.sum(F.expr(f"if(ordinary, d_{x} * d_{y}, 0)")).over(
            tag_window
        )
        + RIDGE_PENALTY * (x == y)
        for x, y in pairs
    }

    def build_determinant(replaced_column: str | None) -> str:
        return _determinant_sql(
            [
                [
                    get_moment_name(x, "mean" if y == replaced_column else y)
                    for y in PEER_MEASURES
                ]
                for x in PEER_MEASURES
            ]
        )

    numerator = " + ".join(f"{p} * {build_determinant(p)}" for p in PEER_MEASURES)
    return (
        deviations.withColumns(daily_diffs)
        .withColumn("ordinary", is_inlier)
        .withColumns(moments)
        .select(
            *deviations.columns,
            F.expr(f"({numerator}) / {build_determinant(None)}").alias("expected"),
        )
    )


def _aggregate_daily(hourly: DataFrame) -> DataFrame:
    def compute_residual(column: str) -> Column:
        # Peers can only reduce a residual, so a faulty sensor causes no false positives in others.
        lower = F.least("expected", F.lit(0.0))
        upper = F.greatest("expected", F.lit(0.0))
        return F.greatest(lower - F.col(column), F.col(column) - upper, F.lit(0.0))

    offset = F.median(compute_residual("mean"))
    return (
        hourly.withColumn("reading_date", day_of("hour_start"))
        .groupBy(*SENSOR_DAY_KEY)
        .agg(
            F.count("*").alias("hour_count"),
            offset.alias("offset"),
            (
                F.max(F.greatest(compute_residual("low"), compute_residual("high")))
                - offset
            ).alias("spike"),
            F.count_if("frozen").alias("stuck"),
            F.median("mean").alias("level"),
            F.median(F.col("mean") - F.col("expected")).alias("gap"),
        )
    )


def _with_drift(daily: DataFrame) -> DataFrame:
    """Add `drift`: the smaller absolute shift in `level` and peer `gap`, if their signs agree.

    Using only the gap would also flag the healthy peers of a drifting sensor, and using only the
    level would flag seasonal changes. `gap_step` is the day-over-day change in the gap.
    """
    tag_window = Window.partitionBy("tag_id")
    ordered_window = tag_window.orderBy("reading_date")
    rolling_window = ordered_window.rowsBetween(
        -(LEVEL_WINDOW_DAYS // 2), LEVEL_WINDOW_DAYS // 2
    )

    def compute_shift(column: str) -> Column:
        initial_median = F.median(
            F.when(F.col("day_no") <= LEVEL_WINDOW_DAYS, F.col(column))
        ).over(tag_window)
        return F.percentile(column, 0.5).over(rolling_window) - initial_median

    same_sign = F.col("level") * F.col("gap") > 0
    return (
        daily.withColumn("day_no", F.row_number().over(ordered_window))
        .withColumn("gap_step", F.col("gap") - F.lag("gap").over(ordered_window))
        .withColumns({column: compute_shift(column) for column in ("level", "gap")})
        .withColumn(
            "drift",
            F.when(same_sign, F.least(F.abs("level"), F.abs("gap"))).otherwise(0.0),
        )
    )


def _score_days(daily: DataFrame) -> DataFrame:
    tag_window = Window.partitionBy("tag_id")
    median_centered = {
        fault: F.col(fault) - F.median(fault).over(tag_window)
        for fault in FAULT_TYPES
        if fault != "drift"
    }

    def compute_score(fault: str) -> Column:
        spread = (
            F.median(F.abs("gap_step" if fault == "drift" else fault)).over(tag_window)
            * MAD_TO_SIGMA
        )
        z_score = F.col(fault) / F.greatest(spread, F.lit(MIN_SPREAD[fault]))
        return F.round(F.greatest(z_score, F.lit(0.0)), 6).alias(f"{fault}_score")

    max_score = F.col("fault_score")
    fault_type = first_match(
        {"none": max_score < FAULT_SCORE_THRESHOLD}
        | {fault: F.col(f"{fault}_score") == max_score for fault in FAULT_TYPES}
    )
    return (
        daily.withColumns(median_centered)
        .select(*SENSOR_DAY_KEY, "hour_count", *map(compute_score, FAULT_TYPES))
        .withColumn(
            "fault_score", F.greatest(*(f"{fault}_score" for fault in FAULT_TYPES))
        )
        .withColumn("symptom", fault_type)
    )
