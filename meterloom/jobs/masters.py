"""Load master workbooks and update the store's active dimensions."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.domain import Dimensions
from meterloom.execution import run_concurrently, materialize
from meterloom.functions.time import timestamp_literal
from meterloom.jobs.refresh import publish_with_catch_up, update_rollups
from meterloom.jobs.setup import write_dimensions
from meterloom.operators import masters
from meterloom.operators.joins import lookup_join
from meterloom.sources import decoding
from meterloom.store import Release, Store, tables


@dataclass(frozen=True)
class Review:
    """Master workbook validation output: typed rows, violations and a result per workbook."""

    rows: DataFrame
    violations: DataFrame
    verdicts: DataFrame


def review_workbooks(files_df: DataFrame) -> Review:
    """Decode and validate workbooks (path, site, modified, content). Paths must be unique."""
    decoded_df = materialize(decoding.decode_masters(files_df, masters.MASTER_TABLES))
    raw_df = masters.extract_raw_fields(decoding.rows(decoded_df))
    typed_df = materialize(masters.cast_fields(raw_df))
    violations_df = materialize(masters.violations(raw_df, typed_df))
    return Review(
        typed_df,
        violations_df,
        masters.verdicts(decoding.receipts(decoded_df), typed_df, violations_df),
    )


def load_workbooks(store: Store, files_df: DataFrame, load_time: datetime) -> DataFrame:
    """Load each site's four dimension tables from its latest accepted workbook.

    Workbooks that are not accepted or are older than the site's current one leave the dimensions
    unchanged. Validation results and violations are persisted for reporting, and measurements are
    not modified. Returns the validation results.
    """
    validation = review_workbooks(files_df)
    results_df = materialize(validation.verdicts)
    with store.publish() as txn:
        superseding_df = materialize(
            masters.find_superseding_workbooks(
                results_df, txn.read(tables.MASTER_VALIDATION_RESULTS)
            )
        )
        dimension_rows_df = lookup_join(
            validation.rows, superseding_df, "path", spread_by="row_no"
        ).withColumns(
            {
                "source_path": F.col("path"),
                "created_at": timestamp_literal(load_time),
                "updated_at": timestamp_literal(load_time),
            }
        )
        dimension_writes = (
            partial(
                txn.replace_groups,
                tables.SITE_DIMENSIONS[table.dimension],
                dimension_rows_df.filter(F.col("table_name") == name).withColumnRenamed(
                    "name", table.name
                ),
                superseding_df.select("site"),
            )
            for name, table in masters.MASTER_TABLES.items()
        )
        run_concurrently(
            store.spark,
            *dimension_writes,
            lambda: txn.upsert(tables.MASTER_VALIDATION_RESULTS, results_df),
            lambda: txn.replace_groups(
                tables.MASTER_VIOLATIONS,
                validation.violations,
                results_df.select("path"),
            ),
        )
    return results_df


def site_dimensions(release: Release, site: str | None = None) -> Dimensions:
    """Return the workbook-sourced dimensions for one site or all sites, with a `site` column."""
    site_filter = F.lit(True) if site is None else F.col("site") == site
    return Dimensions(
        **{
            name: release.read(t).filter(site_filter)
            for name, t in tables.SITE_DIMENSIONS.items()
        }
    )


def reload_dimensions(store: Store, dimensions: Dimensions, as_of: date) -> None:
    """Replace the dimensions used to validate and aggregate readings, and refresh the rollups."""
    update_fn = partial(update_rollups, as_of=as_of)
    with publish_with_catch_up(store, update_fn, tables.DIMENSIONS) as txn:
        write_dimensions(txn, dimensions)
        update_fn(txn)


def activate_site(store: Store, site: str, as_of: date) -> None:
    """Reload dimensions from the master data of the site whose readings are in this store."""
    dimensions = site_dimensions(store.latest(), site)
    if dimensions.tags.isEmpty():
        raise ValueError(f"site {site!r} has no accepted master with tags")
    reload_dimensions(store, dimensions, as_of)
