"""Running aggregates that also handle keys too large for one task.

A standard window sorts all rows of a key in a single task. This module splits a hot key's rows
into consecutive slices that are processed independently. Only one row per slice is shuffled to a
shared partition, to compute the aggregates over the preceding and following slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, row_number, when

from trendweir.functions.times import time_bucket
from trendweir.operators.folds import Fold
from trendweir.operators.skew import split_by_hot_keys

# This gives 4,032 slices for four weeks, and only about half a million for a decade.
SLICE_LENGTH = timedelta(minutes=10)

_Direction = Callable[[str | Column], Column]
_Folds = Sequence[tuple[str, Fold, _Direction]]


@dataclass(frozen=True)
class Series:
    """The partition keys and sort order for running aggregates.

    `slices` gives each row's slice number, which must be non-null and non-decreasing in sort
    order. Without it, each key is one window partition, which takes one shuffle instead of three.
    """

    keys: Sequence[str]
    order: Sequence[str | Column]
    slices: Column | None = None

    def running(
        self,
        df: DataFrame,
        before: Mapping[str, Fold] | None = None,
        after: Mapping[str, Fold] | None = None,
    ) -> DataFrame:
        """Add named aggregates over the same key's rows that come `before` or `after` each row."""
        folds = [(name, fold, asc) for name, fold in (before or {}).items()]
        folds += [(name, fold, desc) for name, fold in (after or {}).items()]
        return (
            self._whole(df, folds) if self.slices is None else self._sliced(df, folds)
        )

    def _whole(self, df: DataFrame, folds: _Folds) -> DataFrame:
        key_window = Window.partitionBy(*self.keys)
        result_cols = {
            name: combine(
                aggregate(value).over(
                    _preceding_window(key_window, self.order, direction)
                ),
                lit(None),
            )
            for name, (value, aggregate, combine), direction in folds
        }
        return df.withColumns(result_cols)

    def _sliced(self, df: DataFrame, folds: _Folds) -> DataFrame:
        slice_window = Window.partitionBy(*self.keys, "_slice")
        full_slice_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

        # Each slice's first row is its representative. Representatives get a null `_venue`, so they
        # share one window partition per key, while all other rows stay partitioned by slice.
        partition_key = when(
            row_number().over(slice_window.orderBy(*self.order)) > 1, col("_slice")
        )
        is_representative = col("_venue").isNull()
        cross_slice_window = Window.partitionBy(*self.keys, "_venue")

        slice_cols = {"_venue": partition_key}
        cross_slice_cols = {}
        result_cols = {}
        for name, (value, aggregate, combine), direction in folds:
            summary_col = f"_summary_{name}"
            slice_cols[name] = aggregate(value).over(
                _preceding_window(slice_window, self.order, direction)
            )
            slice_cols[summary_col] = aggregate(value).over(
                full_slice_window.orderBy(*self.order)
            )
            cross_slice_agg = aggregate(col(summary_col)).over(
                _preceding_window(cross_slice_window, ["_slice"], direction)
            )
            cross_slice_cols[summary_col] = when(is_representative, cross_slice_agg)
            result_cols[name] = combine(
                col(name), F.max(summary_col).over(full_slice_window)
            )

        result = df.withColumn("_slice", self.slices)
        for columns in (slice_cols, cross_slice_cols, result_cols):
            result = result.withColumns(columns)
        return result.drop("_slice", "_venue", *cross_slice_cols)


def time_sliced_series(keys: Sequence[str], time_col: str) -> Series:
    """Return a `Series` ordered and sliced by timestamp, suitable for keys of any size."""
    return Series(keys, [time_col], time_bucket(col(time_col), SLICE_LENGTH))


def apply_over_time(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    transform: Callable[[DataFrame, Series], DataFrame],
) -> DataFrame:
    """Apply a time series transformation per key, slicing only the hot keys.

    Non-hot keys are repartitioned once, and every grouping and window in `transform` that includes
    the keys reuses that shuffle. `transform` should first aggregate to one row per key and time.
    """
    non_hot_df, hot_df = split_by_hot_keys(df, keys)
    result = transform(non_hot_df.repartition(*keys), Series(keys, [time_col]))
    return (
        result
        if hot_df is None
        else result.unionByName(transform(hot_df, time_sliced_series(keys, time_col)))
    )


def _preceding_window(
    window: WindowSpec, order: Sequence[str | Column], direction: _Direction
) -> WindowSpec:
    """Return a window over all preceding rows. An unbounded following frame is O(n^2) in Spark."""
    return window.orderBy(*map(direction, order)).rowsBetween(
        Window.unboundedPreceding, -1
    )
