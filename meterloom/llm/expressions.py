"""Column expression helpers for processing a whole text within a single row."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(func: Callable[..., Column], *values: Column) -> Column:
    """Return `func(*values)`, evaluating each value exactly once per row.

    A plain alias does not guarantee this: the optimiser may inline its expression into a filter or
    a lambda, where splitting a text would then be repeated for each of its words.
    """
    if not values:
        return func()
    return F.transform(
        F.array(values[0]), lambda value: bind(partial(func, value), *values[1:])
    )[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as running sums or maxima.

    The stride doubles on every pass, so the cost is O(n log n). Appending to a result array
    instead would copy it for every element.
    """

    def apply_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(values: Column) -> Column:
        last_step = F.log2(F.size(values) + 1).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), values, apply_step)

    return bind(scan, values)


def total(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / 2.0**52
