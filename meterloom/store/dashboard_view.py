"""Manage the dashboard view, which is visible to every session sharing the Spark catalog.

The view references the files of a single release, so a query never mixes data from two refreshes.
A job that publishes new rollups atomically repoints the view at them.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TYPE_CHECKING
from urllib.parse import quote

from meterloom.domain import COUNTER_30MIN, STATISTICS_ROLLUPS, Rollup
from meterloom.store.tables import TABLES_BY_NAME

if TYPE_CHECKING:
    from meterloom.store.releases import Release

DEFAULT_VIEW_NAME = "bi_dashboard"
VIEW_NAME_KEY = "dashboard_view"
OWNER_PROPERTY = "meterloom.store"

_LOCATION_COLUMNS = "building_name, location_name, floor"
_STATISTICS_PROJECTION = (
    f"time_bucket, {_LOCATION_COLUMNS}, '{{}}' AS data_type, avg_value AS value, min_value, max_value, "
    "sample_count"
)
_COUNTER_PROJECTION = f"half_hour_bucket, {_LOCATION_COLUMNS}, '{{}}', last_value, last_value, last_value, 1L"


def get_qualified_name(release: Release) -> str:
    """Return the database-qualified view name, so that a temporary view cannot shadow it."""
    name = release.notes.get(VIEW_NAME_KEY, DEFAULT_VIEW_NAME)
    return name if "." in name else f"default.{name}"


def create(release: Release) -> None:
    """Create the store's view, replacing any existing view with the same name."""
    release.spark.catalog.dropTempView(get_qualified_name(release).rpartition(".")[2])
    release.spark.sql(
        f"CREATE OR REPLACE VIEW {get_qualified_name(release)} "
        f"TBLPROPERTIES ('{OWNER_PROPERTY}' = '{_get_owner_id(release)}') AS {_build_view_sql(release)}"
    )


def refresh_view(get_latest_release: Callable[[], Release]) -> None:
    """Point the view at the latest release, if the view exists and belongs to this store."""
    release = get_latest_release()
    applied_release_number = None
    spark = release.spark
    name = get_qualified_name(release)
    if not spark.catalog.tableExists(name):
        return
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
    # Recheck after each update so that a race between jobs cannot leave the view on a stale release.
    while (
        properties.get(OWNER_PROPERTY) == _get_owner_id(release)
        and release.number != applied_release_number
    ):
        spark.sql(f"ALTER VIEW {name} AS {_build_view_sql(release)}")
        release, applied_release_number = get_latest_release(), release.number


def _get_owner_id(release: Release) -> str:
    return quote(release.root.location)


def _build_view_sql(release: Release) -> str:
    def build_select(rollup: Rollup, projection: str) -> str:
        table = TABLES_BY_NAME[rollup.name]
        if paths := release.paths(table):
            pattern = release.root.path(f"{{{','.join(paths)}}}").replace("`", "``")
            source = f"parquet.`{pattern}`"
        else:
            null_columns = (
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
                for f in table.schema
            )
            source = f"(SELECT {', '.join(null_columns)} WHERE false)"
        return f"SELECT {projection.format(rollup.label)} FROM {source}"

    statistics_selects = [
        build_select(rollup, _STATISTICS_PROJECTION) for rollup in STATISTICS_ROLLUPS
    ]
    return " UNION ALL ".join(
        [*statistics_selects, build_select(COUNTER_30MIN, _COUNTER_PROJECTION)]
    )
