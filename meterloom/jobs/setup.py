"""Store creation and bulk loading of existing data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.domain import STORABLE_PERIOD, Dimensions, Period
from meterloom.execution import run_concurrently
from meterloom.functions.time import in_period
from meterloom.operators.deliveries import SOURCE_COLUMNS
from meterloom.operators.layout import repartition_by_day_and_tag
from meterloom.operators.rollups import should_prepartition
from meterloom.store import Draft, Store, dashboard_view, tables


def create_store(
    spark: SparkSession,
    location: str,
    view_name: str = dashboard_view.DEFAULT_VIEW_NAME,
) -> Store:
    """Create a store with empty tables at `location`, dropping any existing contents.

    Registers the dashboard view in the catalog as `view_name`; it reflects every later refresh.
    """
    store = Store(spark, location)
    with store.publish() as draft:
        reset_store(draft, view_name)
    dashboard_view.create(store.latest())
    return store


def reset_store(draft: Draft, view_name: str) -> None:
    draft.reset(tables.CORE_TABLES)
    if view_name != dashboard_view.DEFAULT_VIEW_NAME:
        draft.notes[dashboard_view.VIEW_NAME_KEY] = view_name


def write_dimensions(draft: Draft, dimensions: Dimensions) -> None:
    writes = (
        partial(draft.replace, t, getattr(dimensions, t.name))
        for t in tables.DIMENSIONS
    )
    run_concurrently(draft.spark, *writes)


def write_measurements(draft: Draft, measurements: DataFrame, storable: Period) -> None:
    """Overwrite the measurements, routing rows outside `storable` to the out-of-range table."""
    in_range = in_period("timestamp", storable)
    readings = measurements.filter(in_range)
    if prepartition := should_prepartition(readings):
        readings = repartition_by_day_and_tag(readings)
    output_df = readings.withColumns({name: F.lit(None) for name in SOURCE_COLUMNS})
    writes = [
        partial(draft.replace, tables.MEASUREMENTS, output_df, arranged=prepartition)
    ]
    if storable != Period():
        writes.append(
            partial(draft.replace, tables.OUT_OF_RANGE, measurements.filter(~in_range))
        )
    run_concurrently(draft.spark, *writes)


def bulk_load(
    store: Store,
    measurements: DataFrame | None = None,
    dimensions: Dimensions | None = None,
    storable: Period = STORABLE_PERIOD,
) -> None:
    """Overwrite the measurements, dimensions or both with trusted data. Rollups are not refreshed.

    Measurements must be unique on (timestamp, tag_id). Their tags and values are not validated.
    """
    with store.publish() as draft:
        writes = []
        if measurements is not None:
            writes.append(partial(write_measurements, draft, measurements, storable))
        if dimensions is not None:
            writes.append(partial(write_dimensions, draft, dimensions))
        run_concurrently(store.spark, *writes)
