"""Aggregates whose partial results can be merged across slices or incremental batches."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, zeroifnull


class Fold(NamedTuple):
    """An aggregate with a function to merge two partial results. Null represents empty input."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> Fold:
    """Return a fold that sums `value`, yielding 0 for empty input."""
    return Fold(value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right))


def max_fold(value: Column) -> Fold:
    """Return a fold for the maximum non-null value.

    For structs whose first field is a timestamp, this selects the latest one.
    """
    return Fold(value, F.max, greatest)


def min_fold(value: Column) -> Fold:
    """Return a fold for the minimum non-null value."""
    return Fold(value, F.min, least)
