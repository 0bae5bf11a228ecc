"""Predicates and aggregates for measurement values."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

STATISTICS = ("avg_value", "min_value", "max_value", "sample_count", "stddev_value")


def is_finite(value_column: str = "value") -> Column:
    """Check whether the value is finite. Also excludes NaN, which Spark orders above infinity."""
    return F.abs(value_column) < math.inf


def statistics_aggregates(value_column: str = "value") -> list[Column]:
    """Return the `STATISTICS` aggregates. The standard deviation is null for a single reading."""
    aggregates = (
        F.avg(value_column),
        F.min(value_column),
        F.max(value_column),
        F.count("*"),
        F.stddev_samp(value_column),
    )
    return [aggregate.alias(name) for aggregate, name in zip(aggregates, STATISTICS)]


def first_match(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null. Chain `otherwise` to set a default."""
    case_expr = F
    for name, condition in conditions.items():
        case_expr = case_expr.when(condition, name)
    return case_expr


def switch(key_column: str, choices: Mapping[object, object]) -> Column:
    """Map `key_column` to a column or constant in `choices`, or to null if no key matches."""
    case_expr = F
    for key, choice in choices.items():
        case_expr = case_expr.when(F.col(key_column) == key, choice)
    return case_expr
