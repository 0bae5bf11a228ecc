"""Defaults and setup helpers shared by the plans."""

from __future__ import annotations

import logging
from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterloom.domain import Period
from meterloom.execution import materialize, create_scratch_folder
from meterloom.jobs.logger_files import LoaderSettings
from meterloom.jobs.setup import bulk_load, create_store
from meterloom.sources import decoding
from meterloom.sources.exports import read_dimensions, read_telemetry
from meterloom.store import Store

log = logging.getLogger(__name__)

# Plans never read the system clock, so reruns are deterministic.
AS_OF = date(2026, 3, 2)
RUN_TIME = datetime(2026, 3, 6, 9, 30)

INBOX = "inbox"
LOADER = LoaderSettings(INBOX, as_of=AS_OF, run_time=RUN_TIME)


def open_store(spark: SparkSession, location: str | None) -> Store:
    """Open the store at `location`, defaulting to a temporary store scoped to the application."""
    return Store(spark, location or create_scratch_folder(spark, "store"))


def new_store(spark: SparkSession, location: str | None) -> Store:
    """Create an empty store and its dashboard view.

    Temporary stores use a unique view name to avoid colliding with the default view.
    """
    if location:
        return create_store(spark, location)
    return create_store(
        spark, create_scratch_folder(spark, "store"), f"bi_dashboard_{uuid4().hex[:12]}"
    )


def store_with_dimensions(
    spark: SparkSession, folder: str, location: str | None
) -> Store:
    store = open_store(spark, location)
    bulk_load(store, dimensions=read_dimensions(spark, folder))
    return store


def store_with_history(spark: SparkSession, folder: str, location: str | None) -> Store:
    """Return a store loaded with all exported dimensions and measurements, regardless of date."""
    store = open_store(spark, location)
    bulk_load(store, *read_telemetry(spark, folder), storable=Period())
    return store


def quarantine_unreadable_files(
    decoded: DataFrame, report_path: str | None
) -> DataFrame:
    """Return decoded rows, writing failed files and their errors to a new table at `report_path`."""
    decoded = materialize(decoded)
    report_path = (
        report_path
        or f"{create_scratch_folder(decoded.sparkSession, 'report')}/unreadable"
    )
    write_metrics = Observation()
    failed_files = (
        decoding.receipts(decoded).filter(F.col("error").isNotNull()).drop("content")
    )
    failed_files.observe(write_metrics, F.count("*").alias("files")).write.parquet(
        report_path
    )
    if failed_count := write_metrics.get["files"]:
        log.warning(
            "%d files could not be used; they are listed in %s",
            failed_count,
            report_path,
        )
    return decoding.rows(decoded)
