"""Bootstrap a new installation in one call."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from meterloom.domain import Dimensions
from meterloom.jobs.logger_files import LoaderSettings, load_files
from meterloom.jobs.setup import bulk_load
from meterloom.store import Store, dashboard_view


def install(
    store: Store, dimensions: Dimensions, files_df: DataFrame, settings: LoaderSettings
) -> DataFrame:
    """Load dimensions and raw logger files, refresh the rollups and return the dashboard view."""
    bulk_load(store, dimensions=dimensions)
    load_files(store, files_df, replace(settings, refresh=True))
    return store.spark.table(dashboard_view.get_qualified_name(store.latest()))
