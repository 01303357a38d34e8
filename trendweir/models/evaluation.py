"""Train/holdout splitting and reporting of evaluation metrics."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when, xxhash64

from trendweir.operators.skew import find_frequent_keys
from trendweir.sources.files import read_parquet, write_parquet

log = logging.getLogger(__name__)

HOLDOUT_FRACTION = 0.2

# Maximum random deviation of the holdout fraction from its target.
FRACTION_TOLERANCE = 0.025

# A key with at least this many rows would skew the split if its share also exceeds the tolerance.
_LARGE_ROW_COUNT = 20


def is_holdout(df: DataFrame, key: Column) -> Column:
    """Flag holdout rows. Rows with the same key share a split; null keys are never held out.

    The split is based on a hash of the key, so it is deterministic across runs and task retries.
    On large data the threshold is constant; on small or skewed data it is adjusted just enough to
    keep the holdout fraction within tolerance.
    """
    keyed = df.filter(key.isNotNull())
    hot_key_hashes = list(
        find_frequent_keys(keyed, [key], FRACTION_TOLERANCE, _LARGE_ROW_COUNT)
    )
    key_hash = xxhash64(key)
    split_score = when(key.isNull() | key_hash.isin(hot_key_hashes), 1.0).otherwise(
        key_hash / 2.0**64 + 0.5
    )
    bounds = [
        HOLDOUT_FRACTION - FRACTION_TOLERANCE,
        HOLDOUT_FRACTION + FRACTION_TOLERANCE,
    ]
    low, high = (
        keyed.select(split_score.alias("draw")).approxQuantile("draw", bounds, 1e-4)
        or bounds
    )
    return split_score < min(max(HOLDOUT_FRACTION, low), high)


def save_metrics(metrics: DataFrame, model_path: str) -> None:
    """Save a single row of evaluation metrics alongside the model and log it."""
    write_parquet(metrics, f"{model_path}/metrics")
    log.info("%s: %s", model_path, read_metrics(metrics.sparkSession, model_path))


def read_metrics(spark: SparkSession, model_path: str) -> dict[str, float | None]:
    """Read the evaluation metrics saved with a model."""
    return read_parquet(spark, f"{model_path}/metrics").first().asDict()
