"""Plans to read, validate, preview and load master data workbooks and drafts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterloom.execution import repartition_if_small
from meterloom.jobs.masters import load_workbooks, review_workbooks, site_dimensions
from meterloom.operators import masters
from meterloom.operators.joins import lookup_join
from meterloom.plans.common import RUN_TIME, open_store, quarantine_unreadable_files
from meterloom.sources import decoding
from meterloom.sources.exports import read_export


def _read_draft_fields(spark: SparkSession, folder: str) -> DataFrame:
    return masters.extract_raw_fields(
        repartition_if_small(
            read_export(spark, folder, "master_rows"), *masters.ROW_KEY
        )
    )


def scan_named_tables(
    spark: SparkSession, folder: str, *, report: str | None = None
) -> DataFrame:
    """Read data cells from the four named tables. Workbooks missing any are listed in `report`."""
    files_df = read_export(spark, folder, "master_files")
    decoded_df = decoding.decode_masters(files_df, masters.MASTER_TABLES)
    return decoding.table_cells(quarantine_unreadable_files(decoded_df, report))


def conform_master_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return draft rows that have a name, with fields mapped by header and cast to their types."""
    return masters.cast_fields(_read_draft_fields(spark, folder))


def check_master_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Find draft fields that violate the dimension tables' column constraints."""
    return masters.find_column_violations(_read_draft_fields(spark, folder))


def check_master_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find draft rows whose id, name or code violates a uniqueness constraint."""
    return masters.find_key_violations(conform_master_rows(spark, folder))


def check_master_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find draft rows with a foreign key to a missing building, location or measure type."""
    return masters.find_reference_violations(conform_master_rows(spark, folder))


def master_tag_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Diff each draft against the stored tags so changes can be approved before loading."""
    tags_df = read_export(spark, folder, "tags")
    return masters.diff_tags(conform_master_rows(spark, folder), tags_df)


def master_workbook_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each workbook's validation result, with violation counts if it was rejected."""
    review = review_workbooks(read_export(spark, folder, "master_files"))
    return review.verdicts.select(
        "path", "site", "verdict", *masters.VIOLATION_COUNTS, "tag_rows"
    )


def master_tag_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Build each tag's version history for point-in-time lookups of bounds and location."""
    review = review_workbooks(read_export(spark, folder, "master_files"))
    return masters.build_tag_versions(review.rows, review.verdicts)


def load_master_workbooks(
    spark: SparkSession,
    folder: str,
    *,
    load_time: datetime = RUN_TIME,
    location: str | None = None,
) -> DataFrame:
    """Publish each site's latest valid master and return its tags with dimension attributes."""
    store = open_store(spark, location)
    load_workbooks(store, read_export(spark, folder, "master_files"), load_time)
    dimensions = site_dimensions(store.latest())
    lookups = (
        (dimensions.buildings, "building_id", ("building_name",)),
        (dimensions.locations, "location_id", ("location_name", "floor")),
        (dimensions.measure_types, "measure_type_id", ("measure_type_name", "unit")),
    )
    tags_df = dimensions.tags
    for dim_df, join_key, cols in lookups:
        tags_df = lookup_join(
            tags_df,
            dim_df.select("site", join_key, *cols),
            ["site", join_key],
            spread_by="tag_id",
        )
    dimension_cols = (col_name for _, _, cols in lookups for col_name in cols)
    tag_cols = ("min_value", "max_value", "is_active", "source_path")
    return tags_df.select("site", "tag_id", "tag_code", *dimension_cols, *tag_cols)
