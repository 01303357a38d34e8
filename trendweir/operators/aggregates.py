"""Aggregations that reduce each group on the map side, before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bit_count,
    bool_or,
    col,
    desc,
    grouping_id,
    lit,
    timestamp_micros,
    unix_micros,
)


def aggregate_by_group(
    df: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, Column],
    means: Mapping[str, Column],
) -> DataFrame:
    """Compute named sums and means per group. Nulls are ignored; all-null input yields null."""
    return df.groupBy(*keys).agg(
        *(F.sum(value).alias(name) for name, value in sums.items()),
        *(avg(value).alias(name) for name, value in means.items()),
    )


def mean_by_group(
    df: DataFrame, keys: Sequence[str], input_col: str, output_col: str
) -> DataFrame:
    """Compute the unweighted mean of a column per group. Null keys form their own group."""
    return aggregate_by_group(df, keys, sums={}, means={output_col: col(input_col)})


def rollup_by_levels(
    df: DataFrame, levels: Mapping[str, str], measures: Mapping[str, Column]
) -> DataFrame:
    """Roll up measures over `levels`, which maps `grain` names to key columns, coarsest first.

    The grain distinguishes totals from groups with a null key. The grand total (grain 'all') is
    returned even for empty input. A placeholder row is added for it, so measures must ignore nulls.
    """
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        lit(False).alias("_real")
    )
    padded = df.withColumn("_real", lit(True)).unionByName(
        placeholder, allowMissingColumns=True
    )
    grain = lit([*reversed(levels), "all"])[bit_count(grouping_id())]
    groups = padded.rollup(*levels.values()).agg(
        grain.alias("grain"),
        bool_or("_real").alias("_real"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return groups.filter("_real OR grain = 'all'").select(
        "grain", *levels.values(), *measures
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    For `n` below 1,000, Spark applies the limit in every task before the shuffle, so even a skewed
    group shuffles only a few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group, sorted by the `order_by` columns."""
    return top_n_per_group(
        df, keys, [desc(name) for name in order_by], 1, "_rank"
    ).drop("_rank")


def get_earliest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group, sorted by the `order_by` columns."""
    return top_n_per_group(df, keys, [asc(name) for name in order_by], 1, "_rank").drop(
        "_rank"
    )


def get_min_timestamp(df: DataFrame, timestamp_col: str) -> Column:
    """Return the minimum timestamp as a literal, so scans can skip files. Triggers a Spark job."""
    epoch_micros = df.agg(unix_micros(F.min(timestamp_col))).first()[0]
    return timestamp_micros(lit(epoch_micros).cast("long"))
