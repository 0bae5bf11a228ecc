"""Readers for Parquet exports, folders of logger files and master workbooks."""
