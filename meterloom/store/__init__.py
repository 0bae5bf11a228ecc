"""The telemetry store: plain Parquet tables that are published together."""

from meterloom.store.releases import Change, Draft, Release, Store
from meterloom.store.tables import Table

__all__ = ["Change", "Draft", "Release", "Store", "Table"]
