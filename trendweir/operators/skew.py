"""Data skew detection: find hot keys that have too many rows for one task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

# An average shuffle partition counts as this many shares. A key larger than one share is hot.
SHARES_PER_PARTITION = 4

# Below this row count, the skew costs less than the extra stages needed to split the key.
MIN_HOT_ROWS = 10_000


def find_frequent_keys(
    df: DataFrame, keys: Sequence[str | Column], threshold: float, min_rows: int
) -> dict[int, float]:
    """Return the `xxhash64` and row fraction of each key whose fraction exceeds `threshold`.

    Triggers a Spark job. The result has fewer than `1 / threshold` keys, regardless of data size.
    """
    key_counts = df.groupBy(xxhash64(*keys).alias("key_hash")).count()
    fraction = (col("count") / key_counts.agg(F.sum("count")).scalar()).alias(
        "fraction"
    )
    candidates = key_counts.filter(col("count") >= min_rows).select(
        "key_hash", fraction
    )
    return dict(candidates.filter(col("fraction") > threshold).collect())


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the `xxhash64` of each hot key to its size in shares, rounded up."""
    total_shares = SHARES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    fractions = find_frequent_keys(df, keys, 1 / total_shares, MIN_HOT_ROWS)
    return {
        key_hash: math.ceil(fraction * total_shares)
        for key_hash, fraction in fractions.items()
    }


def split_by_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into non-hot-key rows and hot-key rows. The latter is None if no key is hot."""
    hot_hashes = list(find_hot_keys(df, keys))
    if not hot_hashes:
        return df, None
    is_hot = xxhash64(*keys).isin(hot_hashes)
    return df.filter(~is_hot), df.filter(is_hot)
