"""Routing, decoding and batch or streaming ingestion of raw logger files."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.execution import run_concurrently, materialize
from meterloom.jobs.install import install
from meterloom.jobs.logger_files import (
    DELIVERY_KEY,
    DeliveryLog,
    LoaderSettings,
    ledger_with_kept,
    load_files,
)
from meterloom.plans.common import (
    INBOX,
    LOADER,
    RUN_TIME,
    new_store,
    open_store,
    quarantine_unreadable_files,
    store_with_dimensions,
    store_with_history,
)
from meterloom.sources import decoding
from meterloom.sources.exports import read_dimensions, read_export
from meterloom.store import tables, views
from meterloom.streaming.inbox import watch_listing
from meterloom.streaming.replay import replay


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_export(spark, folder, "logger_files")


def route_files(spark: SparkSession, folder: str, *, inbox: str = INBOX) -> DataFrame:
    """Select the reader, if any, for each listed file based only on its path."""
    return decoding.routes(_files(spark, folder), inbox)


def scan_workbooks(
    spark: SparkSession, folder: str, *, inbox: str = INBOX, report: str | None = None
) -> DataFrame:
    """Read typed cells from the inbox workbooks. Unreadable files are listed in `report`."""
    decoded_df = decoding.decode_workbooks(_files(spark, folder), inbox)
    return decoding.sheet_cells(quarantine_unreadable_files(decoded_df, report))


def scan_logger_csv(
    spark: SparkSession, folder: str, *, inbox: str = INBOX, report: str | None = None
) -> DataFrame:
    """Read cells from the inbox CSV files. Empty and non-UTF-8 files are listed in `report`."""
    decoded_df = decoding.decode_csv(_files(spark, folder), inbox)
    return decoding.sheet_cells(quarantine_unreadable_files(decoded_df, report))


def file_ledger(
    spark: SparkSession,
    folder: str,
    *,
    inbox: str = INBOX,
    run_time: datetime = RUN_TIME,
    location: str | None = None,
) -> DataFrame:
    """Check that each inbox file is readable, and write the ledger and quarantine tables."""
    decoded_df = decoding.decode_logger_files(_files(spark, folder), inbox)
    store = open_store(spark, location)
    with store.publish() as draft:
        delivery_log = DeliveryLog(
            draft, materialize(decoding.receipts(decoded_df)), run_time
        )
        run_concurrently(
            spark, delivery_log.write_ledger, delivery_log.write_quarantine
        )
    errors_df = store.read(tables.QUARANTINE).select(*DELIVERY_KEY, "error")
    ledger_df = store.read(tables.LEDGER).join(errors_df, list(DELIVERY_KEY), "left")
    return ledger_df.select("path", "status", "archive_name", "error")


def ingest_logger_files(
    spark: SparkSession,
    folder: str,
    *,
    settings: LoaderSettings = LOADER,
    location: str | None = None,
) -> DataFrame:
    """Batch-load logger files into a store with historical data and return all stored readings."""
    store = store_with_history(spark, folder, location)
    load_files(store, _files(spark, folder), settings)
    return views.read_measurements(store.latest())


def files_to_dashboard(
    spark: SparkSession,
    folder: str,
    *,
    settings: LoaderSettings = LOADER,
    location: str | None = None,
) -> DataFrame:
    """Bootstrap a new store from only dimensions and raw files, and return its dashboard."""
    store = new_store(spark, location)
    return install(
        store, read_dimensions(spark, folder), _files(spark, folder), settings
    )


def watch_inbox(
    spark: SparkSession,
    folder: str,
    *,
    settings: LoaderSettings = LOADER,
    location: str | None = None,
) -> DataFrame:
    """Stream logger files into a store with historical data and return the ingested readings."""
    store = store_with_history(spark, folder, location)
    replay(
        _files(spark, folder), partial(watch_listing, settings=settings), store, "path"
    )
    ingested_df = store.read(tables.MEASUREMENTS).filter(
        F.col("source_path").isNotNull()
    )
    return ingested_df.select("timestamp", "tag_id", "value", "source_path")


def resume_inbox_after_stop(
    spark: SparkSession,
    folder: str,
    *,
    settings: LoaderSettings = replace(LOADER, refresh=False),
    location: str | None = None,
) -> DataFrame:
    """Stream logger files into an empty store, stopping and restarting the loader mid-stream.

    Returns the ledger with each file's count of readings not superseded by another cell.
    """
    store = store_with_dimensions(spark, folder, location)
    replay(
        _files(spark, folder), partial(watch_listing, settings=settings), store, "path"
    )
    ledger_df = ledger_with_kept(store.latest())
    return ledger_df.select("path", "status", "readings_accepted", "readings_kept")
