"""Read a folder of `<table>.parquet` exports with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterloom import schemas
from meterloom.domain import Dimensions

SCHEMAS = {
    "buildings": schemas.BUILDINGS,
    "locations": schemas.LOCATIONS,
    "measure_types": schemas.MEASURE_TYPES,
    "tags": schemas.TAGS,
    "measurements": schemas.MEASUREMENTS,
    "incoming_readings": schemas.INCOMING_READINGS,
    "logger_files": schemas.LOGGER_FILES,
    "sheet_rows": schemas.SHEET_ROWS,
    "master_files": schemas.MASTER_FILES,
    "master_rows": schemas.MASTER_ROWS,
}


def read_export(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(f"{folder}/{table}.parquet")


def read_dimensions(spark: SparkSession, folder: str) -> Dimensions:
    return Dimensions(
        buildings=read_export(spark, folder, "buildings"),
        locations=read_export(spark, folder, "locations"),
        measure_types=read_export(spark, folder, "measure_types"),
        tags=read_export(spark, folder, "tags"),
    )


def read_telemetry(spark: SparkSession, folder: str) -> tuple[DataFrame, Dimensions]:
    """Return the measurements and dimensions in the argument order most operators expect."""
    return read_export(spark, folder, "measurements"), read_dimensions(spark, folder)
