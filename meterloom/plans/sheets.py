"""Plans for each step of parsing decoded logger sheets into validated readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterloom.domain import SheetLayout
from meterloom.execution import materialize, repartition_if_small
from meterloom.functions.cells import to_utc
from meterloom.operators import deliveries
from meterloom.operators.sheets import Sheets
from meterloom.plans.common import open_store
from meterloom.sources.exports import read_export
from meterloom.store import tables

LAYOUT = SheetLayout()
TOKYO_OFFSET = "+09:00"
CELL_KEY = ("path", "row_no", "col_no")


def _read_sheets(spark: SparkSession, folder: str, layout: SheetLayout) -> Sheets:
    return Sheets(
        repartition_if_small(
            read_export(spark, folder, "sheet_rows"), "path", "row_no"
        ),
        layout,
    )


def resolve_tag_headers(
    spark: SparkSession, folder: str, *, layout: SheetLayout = LAYOUT
) -> DataFrame:
    """Return each value column's header code, with its tag and bounds if the code is known."""
    headers_df = _read_sheets(spark, folder, layout).resolved_headers(
        read_export(spark, folder, "tags")
    )
    return headers_df.select(
        "path", "col_no", "tag_code", "known", "tag_id", "min_value", "max_value"
    )


def sheet_timestamps(
    spark: SparkSession, folder: str, *, layout: SheetLayout = LAYOUT
) -> DataFrame:
    """Return each data row's timestamp and its UTC equivalent, assuming Tokyo local time."""
    utc_from_tokyo = to_utc("timestamp", TOKYO_OFFSET).alias("utc_from_tokyo")
    rows_df = _read_sheets(spark, folder, layout).data_rows()
    return rows_df.select("path", "row_no", "timestamp", utc_from_tokyo)


def unpivot_sheet_values(
    spark: SparkSession, folder: str, *, layout: SheetLayout = LAYOUT
) -> DataFrame:
    """Unpivot to one row per non-empty value cell, with its number or parse failure reason."""
    return _read_sheets(spark, folder, layout).values()


def accepted_readings(
    spark: SparkSession, folder: str, *, layout: SheetLayout = LAYOUT
) -> DataFrame:
    """Return the readings that pass validation, each with its source cell key."""
    validated_df = _read_sheets(spark, folder, layout).readings(
        read_export(spark, folder, "tags")
    )
    return deliveries.accepted(validated_df).select(
        *CELL_KEY, "timestamp", "tag_id", "value"
    )


def rejected_readings(
    spark: SparkSession,
    folder: str,
    *,
    layout: SheetLayout = LAYOUT,
    location: str | None = None,
) -> DataFrame:
    """Upsert and return the cells that fail validation, with their raw text and reject reason."""
    validated_df = _read_sheets(spark, folder, layout).readings(
        read_export(spark, folder, "tags")
    )
    store = open_store(spark, location)
    with store.publish() as draft:
        draft.upsert(
            tables.REJECTED_READINGS,
            materialize(deliveries.filter_rejected(validated_df)),
        )
    return store.read(tables.REJECTED_READINGS).select(
        *CELL_KEY, "tag_id", "raw_text", "reject_reason"
    )


def ingest_summary(
    spark: SparkSession, folder: str, *, layout: SheetLayout = LAYOUT
) -> DataFrame:
    """Return one row per sheet summarizing how much of its data was valid."""
    return _read_sheets(spark, folder, layout).summary(
        read_export(spark, folder, "tags")
    )


def unknown_tags(
    spark: SparkSession, folder: str, *, layout: SheetLayout = LAYOUT
) -> DataFrame:
    """Find logger tag codes missing from master data, with the amount of data dropped for each."""
    return _read_sheets(spark, folder, layout).unknown_codes(
        read_export(spark, folder, "tags")
    )


def mistyped_tag_codes(
    spark: SparkSession, folder: str, *, layout: SheetLayout = LAYOUT
) -> DataFrame:
    """Find unknown tag codes that are typos of known codes, so the logger can be corrected."""
    return _read_sheets(spark, folder, layout).mistyped_codes(
        read_export(spark, folder, "tags")
    )
