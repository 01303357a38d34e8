"""A naive Bayes classifier for video categories, trained on the titles of trending videos.

The model is a table with one row per word, so its size grows with the training vocabulary.
"""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    avg,
    col,
    explode,
    explode_outer,
    lit,
    log,
    struct,
    when,
    zeroifnull,
)

from trendweir.functions.labels import category_label
from trendweir.functions.text import words
from trendweir.models.evaluation import is_holdout, save_metrics
from trendweir.operators.aggregates import get_latest_records
from trendweir.operators.joins import lookup_join
from trendweir.operators.rows import filter_not_null
from trendweir.schemas import FETCH_ORDER
from trendweir.sources.files import read_parquet, write_parquet
from trendweir.sources.scratch import materialize

SMOOTHING = 0.1


def get_latest_titles(trending: DataFrame, videos: DataFrame) -> DataFrame:
    """Return each video's latest title, preferring trending records, which also supply a label."""
    trending_titles = trending.select(
        "video_id", *FETCH_ORDER, "title", "category", lit(1).alias("rank")
    )
    search_titles = videos.select(
        "video_id", *FETCH_ORDER, "title", lit(0).alias("rank")
    )
    records = trending_titles.unionByName(search_titles, allowMissingColumns=True)
    valid_records = filter_not_null(records, ["video_id", "title"])
    label = category_label(col("category")).alias("known_category")
    return get_latest_records(
        valid_records, ["video_id"], ["rank", *FETCH_ORDER]
    ).select("video_id", "title", label)


@dataclass(frozen=True)
class CategoryModel:
    """Training counts per label (`videos`) and log-likelihoods per `word` (`log_chances`).

    Log-likelihoods are ordered by label name. The label count is bounded by the category count.
    """

    labels: DataFrame
    vocabulary: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Fit a model that predicts `known_category` from `title`."""
        label = col("known_category")
        labels = materialize(train_df.groupBy(label).agg(F.count("*").alias("videos")))
        tokens = train_df.select(label, explode(_title_words()).alias("word"))
        counts = materialize(tokens.groupBy("word", label).count())
        label_totals = dict(counts.groupBy(label).sum("count").collect())
        smoothing_total = SMOOTHING * counts.select("word").distinct().count()

        def log_likelihood(name: str) -> Column:
            word_count = F.sum(when(label == name, col("count")).otherwise(0))
            return log(
                (word_count + SMOOTHING) / (label_totals.get(name, 0) + smoothing_total)
            )

        log_likelihoods = array(
            *(log_likelihood(name) for name, _ in sorted(labels.collect()))
        )
        return cls(
            labels, counts.groupBy("word").agg(log_likelihoods.alias("log_chances"))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        return cls(
            read_parquet(spark, f"{path}/labels"),
            read_parquet(spark, f"{path}/vocabulary"),
        )

    def save(self, path: str) -> None:
        """Write the model as Parquet tables under `path`."""
        write_parquet(self.labels, f"{path}/labels")
        write_parquet(self.vocabulary, f"{path}/vocabulary")

    def predict(self, videos: DataFrame) -> DataFrame:
        """Replace `title` with `predicted_category` and `baseline_category` (the majority class).

        The remaining columns must uniquely identify a video. Out-of-vocabulary words are ignored.
        """
        label_counts = dict(sorted(self.labels.collect()))
        scores = [
            struct(
                (zeroifnull(F.sum(col("log_chances")[index])) + math.log(count)).alias(
                    "score"
                ),
                lit(name).alias("name"),
            )
            for index, (name, count) in enumerate(label_counts.items())
        ]
        key_cols = videos.drop("title").columns
        tokens = videos.select(*key_cols, explode_outer(_title_words()).alias("word"))
        return (
            lookup_join(tokens, self.vocabulary, ["word"])
            .groupBy(*key_cols)
            .agg(
                array_max(array(*scores))["name"].alias("predicted_category"),
                lit(max(label_counts, key=label_counts.get)).alias("baseline_category"),
            )
        )


def categorise_videos(
    trending: DataFrame, videos: DataFrame, model_path: str
) -> DataFrame:
    """Train and save a model, reload it to classify all videos, and save the holdout accuracy."""
    titles = materialize(get_latest_titles(trending, videos))
    labelled_video_id = when(col("known_category").isNotNull(), col("video_id"))
    titles = titles.withColumn("held_out", is_holdout(titles, labelled_video_id))
    train_df = filter_not_null(titles, ["known_category"]).filter("NOT held_out")
    if train_df.isEmpty():
        return titles.drop("title").withColumn(
            "predicted_category", lit(None).cast("string")
        )

    CategoryModel.fit(train_df).save(model_path)
    predictions = materialize(
        CategoryModel.load(titles.sparkSession, model_path).predict(titles)
    )
    label = col("known_category")
    metrics = predictions.filter("held_out").agg(
        F.count("*").alias("held_out_videos"),
        avg((label == col("predicted_category")).cast("int")).alias("accuracy"),
        avg((label == col("baseline_category")).cast("int")).alias("baseline_accuracy"),
    )
    save_metrics(metrics, model_path)
    return predictions.drop("baseline_category")


def _title_words() -> Column:
    return array_distinct(words(col("title")))
