"""Forecast each video's next view count and backtest against its latest snapshot.

Views rise quickly after publication and then slow to a steady rate, so linear extrapolation works
for older videos but overestimates new ones. The model uses all earlier snapshots to learn the
ratio of actual to projected gain for each bucket of growth rate and time span.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    log1p,
    log2,
    struct,
)

from trendweir.functions.numbers import clamp
from trendweir.functions.times import hours_between
from trendweir.models.evaluation import save_metrics
from trendweir.operators.folds import max_fold, min_fold, total
from trendweir.operators.quantiles import compute_quantiles, value_counts
from trendweir.operators.records import get_view_snapshots
from trendweir.operators.rows import filter_not_null
from trendweir.sources.files import read_parquet, write_parquet
from trendweir.sources.scratch import materialize

# Growth rate (pace) and time span each have a bounded number of buckets, so the fitted table has
# at most 16 * 12 rows, plus one fallback row per pace bucket.
_BUCKET_COLUMNS = ("pace_class", "span_class")
_PACE_BUCKET_RANGE = (-10, 5)
_SPAN_BUCKET_RANGE = (0, 11)

# Buckets with fewer examples than this fall back to the estimate for their pace across all spans.
MIN_EXAMPLES = 8


def build_growth_steps(videos: DataFrame) -> DataFrame:
    """Project the next view gain for each snapshot that has both a previous and a next snapshot.

    `is_final` marks the step whose target is the video's latest snapshot.
    """
    snapshot = struct("fetched_at", "views")
    snapshots = get_view_snapshots(
        videos,
        before={"earlier": max_fold(snapshot)},
        after={"target": min_fold(snapshot), "later_readings": total(lit(1))},
    )
    views = col("views")
    fetched_at = col("fetched_at")
    hours_since_prev = hours_between(col("earlier.fetched_at"), fetched_at)
    hours_to_next = hours_between(fetched_at, col("target.fetched_at"))
    hourly_gain = greatest(views - col("earlier.views"), lit(0)) / hours_since_prev
    return filter_not_null(snapshots, ["earlier", "target"]).select(
        "video_id",
        col("target.fetched_at").alias("target_at"),
        views.alias("previous_views"),
        col("target.views").alias("actual_views"),
        (col("later_readings") == 1).alias("is_final"),
        # A drop in views indicates a stale response, so forecast from the higher count.
        greatest(views, col("earlier.views")).alias("start_views"),
        (hourly_gain * hours_to_next).alias("projected_gain"),
        _log2_bucket(hourly_gain * 24 / (views + 1), *_PACE_BUCKET_RANGE).alias(
            "pace_class"
        ),
        _log2_bucket(hours_since_prev + hours_to_next, *_SPAN_BUCKET_RANGE).alias(
            "span_class"
        ),
    )


def fit(steps: DataFrame) -> DataFrame:
    """Compute the median ratio of actual to projected gain per (pace, span) and per pace alone."""
    growing = steps.filter(col("projected_gain") > 0)
    gain_ratio = (col("actual_views") - col("start_views")) / col("projected_gain")
    spans = explode(array("span_class", lit(None))).alias("span_class")
    examples = growing.select("pace_class", spans, gain_ratio.alias("arrived"))
    ratios = compute_quantiles(
        value_counts(examples, _BUCKET_COLUMNS, "arrived"),
        _BUCKET_COLUMNS,
        {"share": 0.5},
    )
    return ratios.filter(col("observations") >= MIN_EXAMPLES).drop("observations")


def predict(ratios: DataFrame, steps: DataFrame) -> DataFrame:
    """Add `predicted_views`, using half the projected gain if the pace has no fitted ratio."""
    pace_ratios = ratios.filter(col("span_class").isNull()).select(
        "pace_class", col("share").alias("pace_share")
    )
    joined = steps.join(broadcast(ratios), list(_BUCKET_COLUMNS), "left").join(
        broadcast(pace_ratios), "pace_class", "left"
    )
    gain_ratio = greatest(coalesce("share", "pace_share", lit(0.5)), lit(0))
    forecast = col("start_views") + gain_ratio * col("projected_gain")
    return joined.select(*steps.columns, forecast.alias("predicted_views"))


def forecast_views(videos: DataFrame, model_path: str) -> DataFrame:
    """Hold out each video's latest snapshot from training, forecast it, and save error metrics."""
    steps = materialize(build_growth_steps(videos))
    write_parquet(fit(steps.filter("NOT is_final")), f"{model_path}/shares")
    ratios = read_parquet(videos.sparkSession, f"{model_path}/shares")
    forecasts = predict(ratios, steps.filter("is_final")).select(
        "video_id", "target_at", "previous_views", "actual_views", "predicted_views"
    )

    def mean_abs_log_error(prediction_col: str) -> Column:
        return avg(F.abs(log1p(prediction_col) - log1p("actual_views")))

    metrics = forecasts.agg(
        count("*").alias("videos"),
        mean_abs_log_error("predicted_views").alias("mean_log_error"),
        mean_abs_log_error("previous_views").alias("baseline_mean_log_error"),
    )
    save_metrics(metrics, model_path)
    return forecasts


def _log2_bucket(value: Column, min_bucket: int, max_bucket: int) -> Column:
    return floor(log2(clamp(value, 2.0**min_bucket, 2.0**max_bucket)))
