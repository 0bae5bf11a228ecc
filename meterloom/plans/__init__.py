"""End-to-end jobs and reports over a folder of Parquet exports.

Every plan takes a session and the folder (see `meterloom.sources.exports`) and returns a DataFrame.
Its settings are keyword arguments. A plan that writes tables takes the `location` of its store; by
default it creates a temporary store in the scratch folder.

Each `x_sql` module contains the DuckDB reference queries that tests use to verify the plans in `x`.
"""
