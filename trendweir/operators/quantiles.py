"""Exact quantiles for groups of any size.

Spark's exact percentile holds all values of a group in one task's memory. This module first
aggregates the values into frequency counts. While a group still has too many distinct values,
those far from every requested quantile are collapsed into buckets, which does not affect the
result. The remaining values are then sorted.
"""

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnan, lit, when

from trendweir.functions.numbers import log_bucket, safe_divide
from trendweir.operators.joins import LookupTable, lookup_join
from trendweir.sources.scratch import materialize

VALUES_PER_TASK = 100_000

# Each pass splits the bucket containing a quantile into about a thousand smaller buckets.
_RESOLUTIONS = (2**10, 2**20, 2**30, 2**40)


def value_counts(
    df: DataFrame, keys: Sequence[str], column: str, *extra_aggs: Column
) -> DataFrame:
    """Materialize each group's distinct numbers (`value`) and their `frequency`.

    Null and NaN are excluded. `extra_aggs` adds aggregates, so that a report can also derive its
    sums from this table instead of recomputing its input.
    """
    valid_df = df.filter(col(column).isNotNull() & ~isnan(column))
    grouped = valid_df.groupBy(*keys, col(column).alias("value"))
    return materialize(grouped.agg(count("*").alias("frequency"), *extra_aggs))


def weighted_mean() -> Column:
    """Return an aggregate that computes the mean of the original rows from their `value_counts`."""
    return safe_divide(
        F.sum(col("value").cast("double") * col("frequency")), F.sum("frequency")
    )


def compute_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Compute the named quantiles and the number of `observations` per group of `value_counts`.

    For n values in ascending order, quantile p is the value at 1-based position ceil(p * n).
    There is no interpolation, so the median of an even count is the lower middle value.
    """
    if not all(0 < p <= 1 for p in quantiles.values()):
        raise ValueError(f"shares must be above 0 and at most 1: {quantiles}")
    counts = counts.select(*keys, "value", "frequency")
    small_group_counts = []
    for resolution in _RESOLUTIONS:
        group_sizes = counts.groupBy(*keys).count()
        oversized_keys = group_sizes.filter(col("count") > values_per_task).select(
            *keys
        )
        if oversized_keys.isEmpty():
            break
        oversized_lookup = LookupTable(oversized_keys, keys)
        small_group_counts.append(oversized_lookup.attach_to(counts, "left_anti"))
        oversized_counts = oversized_lookup.attach_to(counts, "left_semi")
        counts = materialize(
            _collapse_non_quantile_buckets(
                oversized_counts, keys, quantiles.values(), resolution
            )
        )

    counts = reduce(DataFrame.unionByName, small_group_counts, counts)
    quantile_aggs = [
        F.min(when(_contains_quantile(p), col("value"))).alias(name)
        for name, p in quantiles.items()
    ]
    observations = F.sum("frequency").alias("observations")
    return (
        _with_positions(counts, keys).groupBy(*keys).agg(observations, *quantile_aggs)
    )


def exact_quantile(df: DataFrame, column: str, share: float = 0.5) -> DataFrame:
    """Return a column's exact quantile as one row, aliased to `column`; null if it has no values."""
    counts = value_counts(df.withColumn("_group", lit(0)), ["_group"], column)
    return compute_quantiles(counts, ["_group"], {column: share}).agg(
        F.max(column).alias(column)
    )


def impute_median(df: DataFrame, column: str) -> DataFrame:
    """Fill a column's nulls with its exact median. They stay null if the column has no values."""
    return df.withColumn(column, coalesce(column, exact_quantile(df, column).scalar()))


def _collapse_non_quantile_buckets(
    counts: DataFrame, keys: Sequence[str], quantiles: Iterable[float], resolution: int
) -> DataFrame:
    """Collapse each bucket that contains no requested quantile to its minimum value."""
    bucketed = counts.withColumn("_slice", log_bucket(col("value"), resolution))
    buckets = bucketed.groupBy(*keys, "_slice").agg(
        F.min("value").alias("value"), F.sum("frequency").alias("frequency")
    )
    has_quantile = reduce(or_, map(_contains_quantile, quantiles))
    buckets = materialize(
        _with_positions(buckets, keys).withColumn("_wanted", has_quantile)
    )
    target_buckets = buckets.filter("_wanted").select(*keys, "_slice")
    candidates = lookup_join(
        bucketed, target_buckets, target_buckets.columns, "left_semi"
    ).select(*counts.columns)
    return candidates.unionByName(buckets.filter("NOT _wanted").select(*counts.columns))


def _with_positions(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("value")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    frequency = F.sum("frequency")
    return counts.withColumns(
        {"_last": frequency.over(running_window), "_size": frequency.over(full_window)}
    )


def _contains_quantile(share: float) -> Column:
    """Check whether a row's position range includes ceil(share * size), in integer arithmetic."""
    fraction = Fraction(str(share))
    target = col("_size").cast("decimal(19,0)") * fraction.numerator
    upper_bound = col("_last").cast("decimal(19,0)")
    lower_bound = upper_bound - col("frequency")
    return (lower_bound * fraction.denominator < target) & (
        target <= upper_bound * fraction.denominator
    )
