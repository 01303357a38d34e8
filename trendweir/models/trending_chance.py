"""Predict the probability that a video trends, using its earliest search record."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    length,
    lit,
    log10,
    log1p,
    unix_seconds,
    zeroifnull,
)

from trendweir.functions.numbers import clamp, log_bucket, safe_divide
from trendweir.functions.times import DAY
from trendweir.models.evaluation import is_holdout, save_metrics
from trendweir.operators.aggregates import get_earliest_records
from trendweir.operators.folds import total
from trendweir.operators.records import parse_counters
from trendweir.operators.rows import filter_not_null
from trendweir.operators.windows import Series
from trendweir.schemas import FETCH_ORDER
from trendweir.sources.scratch import materialize


def build_first_seen_features(videos: DataFrame, trending: DataFrame) -> DataFrame:
    """Build `features` from each video's earliest search record and flag if it ever `trended`."""
    first_seen = get_earliest_records(
        filter_not_null(videos, ["video_id"]), ["video_id"], FETCH_ORDER
    )
    trending_ids = trending.select("video_id", lit(True).alias("trended")).distinct()
    return parse_counters(first_seen.join(trending_ids, "video_id", "left")).select(
        "video_id",
        col("trended").isNotNull().alias("trended"),
        _feature_vector().alias("features"),
    )


def score_videos(videos: DataFrame, trending: DataFrame, model_path: str) -> DataFrame:
    """Train and save a logistic regression, reload it to score videos, and save the holdout AUC."""
    features_df = materialize(build_first_seen_features(videos, trending))
    features_df = features_df.withColumn(
        "held_out", is_holdout(features_df, col("video_id"))
    )
    train_df = features_df.filter("NOT held_out").withColumn(
        "label", col("trended").cast("double")
    )
    if train_df.isEmpty():
        return features_df.drop("features").withColumn("chance", lit(0.5))

    # Declaring both classes lets the model be fitted even if no video has trended yet.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    regression = LogisticRegression(regParam=1e-3, tol=1e-4)
    model = regression.fit(train_df.withMetadata("label", label_metadata))
    model.write().overwrite().save(f"{model_path}/regression")

    saved_model = LogisticRegressionModel.load(f"{model_path}/regression")
    probability = vector_to_array(col("probability"))[1].alias("chance")
    predictions = saved_model.transform(features_df).select(
        "video_id", "trended", "held_out", probability
    )
    save_metrics(compute_auc(predictions.filter("held_out")), model_path)
    return predictions


def compute_auc(predictions: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC over all positive-negative pairs, counting ties as half."""
    counts_by_score = predictions.groupBy("chance").agg(
        count_if("trended").cast("double").alias("hits"),
        count_if(~col("trended")).cast("double").alias("misses"),
    )
    score_series = Series([], ["chance"], log_bucket(col("chance"), 2**10))
    ranked = score_series.running(
        counts_by_score, before={"beaten": total(col("misses"))}
    )
    u_statistic = F.sum(col("hits") * (col("beaten") + col("misses") / 2))
    return ranked.agg(
        F.sum(col("hits") + col("misses")).cast("long").alias("held_out_videos"),
        safe_divide(u_statistic, F.sum("hits") * F.sum("misses")).alias(
            "area_under_roc"
        ),
    )


def _feature_vector() -> Column:
    def log_rate(counter_col: str) -> Column:
        return log10(clamp((col(counter_col) + 1) / (col("views") + 100), 1e-5, 0.2))

    log_views = clamp(log10(col("views") + 1), 1, 8) - 4
    nullable_features = [log_views, log_rate("likes"), log_rate("comments")]
    features = [
        *nullable_features,
        *(feature.isNull() for feature in nullable_features),
        log_views * log_views,
        unix_seconds("fetched_at") / DAY.total_seconds(),
        log1p(length("title")),
    ]
    return array_to_vector(
        array(*(zeroifnull(feature.cast("double")) for feature in features))
    )
