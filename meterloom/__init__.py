"""Building-sensor telemetry on Apache Spark: from logger spreadsheets to dashboard rollups."""

__version__ = "0.1.0"
