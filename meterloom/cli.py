"""Run telemetry store jobs from the command line or through spark-submit."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence
from dataclasses import fields, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.domain import STORABLE_PERIOD, Period, SheetLayout
from meterloom.jobs import masters
from meterloom.jobs.logger_files import Archive, LoaderSettings, load_folder, utc_now
from meterloom.jobs.refresh import refresh_rollups
from meterloom.jobs.setup import bulk_load, create_store
from meterloom.operators.browse import PAGE_ROWS
from meterloom.sources import decoding, folders
from meterloom.sources.exports import read_telemetry
from meterloom.store import Store, tables, views
from meterloom.streaming.inbox import watch_folder
from meterloom.streaming.sink import StoreSink, run_until_signalled


def init(store: Store, options: argparse.Namespace) -> int:
    """Initialize an empty store, dropping any existing data."""
    create_store(store.spark, options.store)
    if options.exports:
        bulk_load(store, *read_telemetry(store.spark, options.exports))
    return 0


def load_master(store: Store, options: argparse.Namespace) -> int:
    """Load dimension tables from the latest valid master workbook in a folder."""
    folder = folders.resolve_folder_path(store.spark, options.folder)
    listing_df = folders.list_folder(store.spark, folder)
    workbooks_df = listing_df.filter(decoding.route(folder) == "workbook")
    files_df = folders.with_content(workbooks_df).withColumn(
        "site", F.lit(options.site)
    )
    results_df = masters.load_workbooks(store, files_df, utc_now())
    sorted_results_df = results_df.orderBy(F.desc("modified"), F.desc("path"))
    _show_page(sorted_results_df)
    if not results_df.filter(F.col("verdict") == "accepted").isEmpty():
        masters.activate_site(store, options.site, _resolve_as_of(options))
    latest_result = sorted_results_df.first()
    return 0 if latest_result and latest_result.verdict == "accepted" else 1


def load(store: Store, options: argparse.Namespace) -> int:
    """Load pending logger files from a folder and refresh the rollups."""
    _require_tags(store)
    load_folder(store, _build_loader_settings(options), reload=options.reload)
    counts = (
        F.sum(name).alias(name) for name in ("readings_accepted", "readings_rejected")
    )
    _show_page(
        store.read(tables.LEDGER)
        .groupBy("status")
        .agg(F.count("*").alias("files"), *counts)
    )
    return 0


def watch(store: Store, options: argparse.Namespace) -> int:
    """Load pending logger files, then ingest new files as they arrive until stopped."""
    _require_tags(store)
    sink = StoreSink(store, options.checkpoint, timedelta(seconds=options.poll_seconds))
    sink = replace(sink, reclaim_after=options.reclaim_after)
    run_until_signalled(watch_folder(sink, _build_loader_settings(options)))
    return 0


def refresh(store: Store, options: argparse.Namespace) -> int:
    """Refresh the five rollup tables."""
    refresh_rollups(store, _resolve_as_of(options), full=options.full)
    return 0


def sql(store: Store, options: argparse.Namespace) -> int:
    """Run a SQL query against the store's tables and the bi_dashboard view."""
    views.register_views(store.latest())
    result_df = store.spark.sql(options.query)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        _show_page(result_df)
    return 0


def obsolete(store: Store, options: argparse.Namespace) -> int:
    """List data files unreferenced for longer than the grace period, without deleting them."""
    for file in store.obsolete_files(options.grace):
        print(file)
    return 0


def _require_tags(store: Store) -> None:
    """Raise `ValueError` if the store has no tags.

    Without tags, every file would be marked as processed but none of its readings would be stored.
    """
    if store.read(tables.TAGS).isEmpty():
        raise ValueError(
            f"the store at {store.root.location} has no tags; run load-master first"
        )


def _show_page(df: DataFrame) -> None:
    df.show(PAGE_ROWS, truncate=False)


def _resolve_as_of(options: argparse.Namespace) -> date:
    return options.as_of or utc_now().date()


def _build_loader_settings(options: argparse.Namespace) -> LoaderSettings:
    layout = SheetLayout(
        **{f.name: getattr(options, f.name) for f in fields(SheetLayout)}
    )
    storable_period = Period(options.storable_from, options.storable_until)
    archive = options.archive and Archive(*options.archive)
    return LoaderSettings(
        options.inbox, layout, storable_period, options.as_of, archive=archive
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    add_arg = {}
    for command in (init, load_master, load, watch, refresh, sql, obsolete):
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        subparser.add_argument("store", help="folder or URI of the store")
        add_arg[command] = subparser.add_argument

    date_kwargs = {"type": date.fromisoformat, "metavar": "DATE"}
    hours_kwargs = {
        "type": lambda text: timedelta(hours=float(text)),
        "metavar": "HOURS",
    }
    archive_kwargs = {"nargs": 2, "metavar": ("PROCESSED", "ERROR")}
    add_arg[init]("--exports", help="folder of Parquet exports to fill the store from")
    add_arg[load_master]("folder", help="folder with revisions of the master workbook")
    add_arg[load_master](
        "--site", default="main", help="the site that the workbooks describe"
    )
    for command in (load, watch):
        add_arg[command]("inbox", help="folder or URI that loggers deliver to")
        add_arg[command](
            "--archive", help="folders to move recorded files to", **archive_kwargs
        )
        add_arg[command](
            "--storable-from",
            default=STORABLE_PERIOD.start,
            help="first valid day",
            **date_kwargs,
        )
        add_arg[command](
            "--storable-until",
            default=STORABLE_PERIOD.end,
            help="first invalid day",
            **date_kwargs,
        )
        for field in fields(SheetLayout):
            flag = f"--{field.name.replace('_', '-')}"
            default = field.default
            add_arg[command](
                flag, type=type(default), default=default, help=f"default: {default!r}"
            )
    for command in (load_master, load, watch, refresh):
        add_arg[command](
            "--as-of",
            help="day that the rollups look back from (default: today)",
            **date_kwargs,
        )
    add_arg[load](
        "--reload", action="store_true", help="also load files that the ledger has"
    )
    add_arg[watch](
        "--checkpoint", required=True, help="shared folder for the stream's progress"
    )
    add_arg[watch]("--poll-seconds", type=float, default=5.0)
    add_arg[watch](
        "--reclaim-after",
        help="remove this run's files once unused so long",
        **hours_kwargs,
    )
    add_arg[refresh](
        "--full", action="store_true", help="also recompute days that have not changed"
    )
    add_arg[sql]("query")
    add_arg[sql](
        "--output", help="new folder for the whole result (default: print a page)"
    )
    add_arg[obsolete](
        "--grace",
        default="24",
        help="longer than any query or job runs",
        **hours_kwargs,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or (
        SparkSession.builder.appName("meterloom")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    store = Store(spark, options.store)
    try:
        if options.command is not init and store.latest().number == 0:
            raise FileNotFoundError(
                f"there is no store at {store.root.location}; run init first"
            )
        return options.command(store, options)
    except (OSError, ValueError) as error:
        print(f"meterloom: {error}", file=sys.stderr)
        return 2
