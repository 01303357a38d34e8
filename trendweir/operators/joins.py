"""Many-to-one joins that handle skewed join keys."""

import json
import re
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    explode,
    from_json,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from trendweir.functions.times import to_micros, micros_between
from trendweir.operators.folds import max_fold
from trendweir.operators.rows import filter_not_null
from trendweir.operators.skew import find_hot_keys, split_by_hot_keys
from trendweir.operators.windows import Series, time_sliced_series
from trendweir.sources import filesystem
from trendweir.sources.scratch import materialize, new_scratch_path


class LookupTable:
    """A table with at most one row per key, materialized so that its actual size is known.

    It is broadcast if it fits `spark.sql.autoBroadcastJoinThreshold`, which avoids shuffling the
    other side. Parquet can compress heavily, so an estimate of eight bytes per value must also
    fit the threshold. Larger tables use a salted join.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        spark = table.sparkSession
        path = new_scratch_path(spark, "lookup")
        self.keys = list(keys)
        self.table = materialize(table, path)
        threshold = _get_broadcast_threshold(spark)
        self.is_small = (
            filesystem.get_disk_usage(spark, path).size <= threshold
            and 8 * len(table.columns) * self.table.count() <= threshold
        )

    def attach_to(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join `df` to this table. `how` is left, inner, left_semi or left_anti."""
        if self.is_small:
            return null_safe_join(df, broadcast(self.table), self.keys, how)
        return salted_join(df, self.table, self.keys, how)


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a table with unique keys, using a broadcast or salted join based on its size."""
    return LookupTable(table, keys).attach_to(df, how)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe key equality: null matches null, as in `groupBy`."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in right_keys.items()]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def salted_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a shuffle join, salting each hot key of `df` in proportion to its row count.

    Only the hot-key rows of `table` are replicated. The salt is a hash of the whole row, so it is
    deterministic across task retries; rows should therefore have an id or be distinct. The join
    keys must have the same types on both sides.
    """
    salt_counts = find_hot_keys(df, keys)
    if not salt_counts:
        return null_safe_join(df, table, keys, how)

    # `find_hot_keys` returns a bounded number of keys, so this table is safe to broadcast.
    hot_keys_json = json.dumps(
        [{"_hot_key": key, "_shares": count} for key, count in salt_counts.items()]
    )
    entries = from_json(
        lit(hot_keys_json), "array<struct<_hot_key: long, _shares: long>>"
    )
    hot_keys_df = broadcast(
        df.sparkSession.range(1, numPartitions=1).select(inline(entries))
    )

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined = side_df.join(hot_keys_df, xxhash64(*keys) == col("_hot_key"), "left")
        return joined.withColumn("_salt", salt).drop(*hot_keys_df.columns)

    num_salts = coalesce("_shares", lit(1))
    salted = with_salt(df, pmod(xxhash64(*df.columns), num_salts))
    replicated = with_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return null_safe_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_age: timedelta | None = None,
) -> DataFrame:
    """Add a `match` struct with the key's latest history row at or before each row's timestamp.

    Timestamp ties go to the history row with the greatest remaining columns, compared in order.
    `match` is null if there is no such row or it is older than `max_age`. Both sides are unioned
    and scanned in time order, so the work is linear, whereas a range join would pair each row
    with its key's entire history.
    """
    value_cols = [name for name in history.columns if name not in (*keys, time_col)]
    entries = filter_not_null(history, keys).select(
        *keys, time_col, struct(time_col, *value_cols).alias("_entry")
    )
    is_left_row = col("_entry").isNull()
    latest_entry = {"match": max_fold(col("_entry"))}

    non_hot_df, hot_df = split_by_hot_keys(
        df.unionByName(entries, allowMissingColumns=True), keys
    )
    matched = (
        Series(keys, [time_col, is_left_row])
        .running(non_hot_df, before=latest_entry)
        .filter(is_left_row)
    )
    if hot_df is not None:
        # Timestamps can be skewed too, so look up each (key, timestamp) pair only once.
        timestamps = hot_df.groupBy(*keys, time_col).agg(
            F.max("_entry").alias("_entry"), bool_or(is_left_row).alias("_wanted")
        )
        resolved = (
            time_sliced_series(keys, time_col)
            .running(timestamps, before=latest_entry)
            .filter("_wanted")
        )
        lookup_df = resolved.select(
            *keys, time_col, greatest("match", "_entry").alias("match")
        )
        matched = matched.unionByName(
            lookup_join(hot_df.filter(is_left_row), lookup_df, [*keys, time_col])
        )

    match = col("match")
    if max_age is not None:
        match = when(
            micros_between(match[time_col], col(time_col)) <= to_micros(max_age), match
        )
    return matched.select(*df.columns, match.alias("match"))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
