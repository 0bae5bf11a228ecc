"""Export measurements and rollups clustered for queries on a single tag or building.

The store partitions its tables by day, which keeps late updates small but spreads a long history
over many files. These exports are immutable, so each history can be stored contiguously. Their
files cover disjoint sort key ranges, so readers can use Parquet statistics for data skipping.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom import schemas
from meterloom.domain import TEMP_1MIN, Dimensions
from meterloom.execution import run_concurrently
from meterloom.functions.time import month_of
from meterloom.operators import rollups
from meterloom.store import Table, tables

# Data skipping within a file works at row group and page granularity. By default a page would hold
# many times the readings that one tag has in a month.
PARQUET_OPTIONS = {
    "parquet.block.size": 16 * 1024**2,
    "parquet.page.row.count.limit": 2000,
}


def export_clustered(
    measurements: DataFrame, dimensions: Dimensions, as_of: date, location: str
) -> None:
    """Write clustered Parquet datasets to these new directories under `location`:

    measurements/month=...      sorted by tag, then newest first
    statistics/rollup_name=...  sorted by building, floor, then newest first
    integrated_power_30min      sorted newest first, then by building
    """

    def write(
        df: DataFrame,
        subdir: str,
        table: Table,
        *partition_cols: str,
        arranged: bool = False,
    ) -> None:
        sort_cols = [*partition_cols, *table.sort_order()]
        df = df if arranged else df.repartitionByRange(*sort_cols)
        writer = df.sortWithinPartitions(*sort_cols).write
        writer.options(**PARQUET_OPTIONS).partitionBy(*partition_cols).parquet(
            f"{location}/{subdir}"
        )

    spark = measurements.sparkSession
    with_month_df = measurements.withColumn("month", month_of("timestamp"))
    counter_df = rollups.build_counter_rollup(measurements, dimensions, as_of)
    run_concurrently(
        spark,
        lambda: write(with_month_df, "measurements", tables.MEASUREMENTS, "month"),
        lambda: write(counter_df, tables.COUNTER_ROLLUP.name, tables.COUNTER_ROLLUP),
    )
    clustered_df = spark.read.schema(with_month_df.schema).parquet(
        f"{location}/measurements"
    )
    if prepartitioned := rollups.should_prepartition(clustered_df):
        range_cols = ("building_id", "floor", F.desc("day"))
        stats_df = rollups.build_partitioned_statistics(
            clustered_df, dimensions, as_of, *range_cols
        )
    else:
        stats_df = rollups.build_statistics_rollups(clustered_df, dimensions, as_of)
    stats_table = tables.STATISTICS[TEMP_1MIN.name]
    write(stats_df, "statistics", stats_table, "rollup_name", arranged=prepartitioned)


def read_clustered_measurements(spark: SparkSession, location: str) -> DataFrame:
    schema = f"{schemas.MEASUREMENTS}, month date"
    return spark.read.schema(schema).parquet(f"{location}/measurements")
