"""Sentiment classification for posts, trained on a sample rated by readers.

The model is a multinomial logistic regression over words, emoji and word bigrams. The bigrams let
it learn negation in any language. Feature hashing covers the full vocabulary with a fixed-size
model, and L1 regularization keeps only the few features that carry sentiment.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    concat,
    count,
    count_if,
    lit,
    lower,
    max_by,
    mode,
    regexp_extract_all,
    struct,
    trim,
)

from trendweir.functions.text import clean_post_text
from trendweir.functions.times import utc_day
from trendweir.models.evaluation import is_holdout, save_metrics
from trendweir.operators.records import deduplicate_posts
from trendweir.sources.scratch import materialize

# Ordered by class index.
SENTIMENT_LABELS = ("neutral", "positive", "negative")

NUM_FEATURES = 2**16

# The L1 penalty, in training examples. A term needs about this much net evidence to get a
# non-zero coefficient.
MIN_EVIDENCE = 1.0

_TOKEN_PATTERN = r"[\p{L}\p{M}]++|\p{So}"


def label_by_majority_vote(ratings: DataFrame) -> DataFrame:
    """Label each rated `text` with its most frequent `tone`, breaking ties by latest rating."""
    sentiment = lower(trim("tone")).alias("tone")
    valid_ratings = (
        ratings.select("rating_id", "text", sentiment)
        .filter(col("tone").isin(*SENTIMENT_LABELS))
        .dropna()
    )
    support = struct(count("*"), F.max("rating_id")).alias("support")
    votes = valid_ratings.groupBy("text", "tone").agg(support)
    return votes.groupBy("text").agg(max_by("tone", "support").alias("tone"))


def fit(train_df: DataFrame) -> PipelineModel | None:
    """Fit a pipeline that predicts `tone` from `text`. Return None if the input is empty."""
    if not (num_examples := train_df.count()):
        return None
    regression = LogisticRegression(
        family="multinomial",
        regParam=MIN_EVIDENCE / num_examples,
        elasticNetParam=1.0,
        standardization=False,
        tol=1e-3,
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    label = (array_position(lit(list(SENTIMENT_LABELS)), col("tone")) - 1).alias(
        "label"
    )
    return Pipeline(stages=[hashing_tf, regression]).fit(
        train_df.select(label, _extract_ngrams())
    )


def predict(model: PipelineModel | None, posts: DataFrame) -> DataFrame:
    """Add `predicted_tone` for each `text`, defaulting to neutral if there is no model."""
    if model is None:
        return posts.withColumn("predicted_tone", lit(SENTIMENT_LABELS[0]))
    sentiment = lit(list(SENTIMENT_LABELS))[col("prediction").cast("int")].alias(
        "predicted_tone"
    )
    return model.transform(posts.select("*", _extract_ngrams())).select(
        *posts.columns, sentiment
    )


def predict_daily_sentiment(
    responses: DataFrame, ratings: DataFrame, model_path: str
) -> DataFrame:
    """Train, save and evaluate a model, then count posts by sentiment per search term and day.

    `net_approval` is the share of positive posts minus the share of negative posts.
    """
    labelled = materialize(label_by_majority_vote(ratings))
    is_held_out = is_holdout(labelled, col("text"))
    if model := fit(labelled.filter(~is_held_out)):
        model.write().overwrite().save(f"{model_path}/pipeline")
    majority_class = labelled.filter(~is_held_out).agg(mode("tone", True)).scalar()
    holdout_predictions = predict(model, labelled.filter(is_held_out)).withColumn(
        "commonest", majority_class
    )
    metrics = holdout_predictions.agg(
        count("*").alias("held_out_texts"),
        avg((col("tone") == col("predicted_tone")).cast("int")).alias("accuracy"),
        avg((col("tone") == col("commonest")).cast("int")).alias("baseline_accuracy"),
    )
    save_metrics(metrics, model_path)

    posts = predict(model, deduplicate_posts(responses, within=["search_term"]))
    daily_counts = posts.groupBy(
        "search_term", utc_day(col("created_at")).alias("post_day")
    ).agg(
        count("*").alias("posts"),
        *(
            count_if(col("predicted_tone") == label).alias(f"{label}_posts")
            for label in SENTIMENT_LABELS
        ),
    )
    net_positive = col("positive_posts") - col("negative_posts")
    return daily_counts.withColumn("net_approval", net_positive / col("posts"))


def _extract_ngrams() -> Column:
    normalized_text = lower(clean_post_text(col("text")))
    unigrams = regexp_extract_all(normalized_text, lit(_TOKEN_PATTERN), 0)
    bigrams = regexp_extract_all(
        normalized_text, lit(r"(?<![\p{L}\p{M}])(?=(\p{L}++ \p{L}++))"), 1
    )
    return concat(unigrams, bigrams).alias("terms")
