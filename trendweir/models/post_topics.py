"""Topic modelling for posts, based on word co-occurrence.

Posts are too short for latent Dirichlet allocation to converge reliably. Instead, a single pass
over the posts builds a word co-occurrence matrix. The topics are its leading eigenvectors, rotated
with varimax so that each word loads on few of them (Rohe and Zeng, "Vintage factor analysis with
varimax performs statistical inference"). The full vocabulary is used: words and word pairs stay
distributed, and only aggregates whose size depends solely on the number of topics are collected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    asc,
    col,
    count,
    desc,
    exp,
    explode,
    explode_outer,
    get,
    inline,
    lit,
    log,
    posexplode,
    sqrt,
    struct,
    when,
    xxhash64,
)

from trendweir.functions.text import clean_post_text, words
from trendweir.functions.times import utc_day
from trendweir.operators.aggregates import top_n_per_group
from trendweir.operators.eigenvectors import (
    leading_eigenvectors,
    multiply_by_matrix,
    varimax_rotation,
)
from trendweir.operators.joins import lookup_join
from trendweir.operators.records import deduplicate_posts
from trendweir.sources.files import write_parquet
from trendweir.sources.scratch import materialize

NUM_TOPICS = 10
WORDS_PER_TOPIC = 8

# Maximum distance between co-occurring words. This keeps the cost linear in post length.
COOCCURRENCE_WINDOW = 20


@dataclass(frozen=True)
class TopicModel:
    """The top words of each topic, and a DataFrame of `word` and its per-topic `weights`."""

    names: list[str]
    weights: DataFrame


def compute_topic_shares(
    responses: DataFrame, model_path: str, themes: int = NUM_TOPICS
) -> DataFrame:
    """Return each topic's top words, daily post count and share of the day's posts.

    Each post is assigned to its highest-scoring topic. Posts with no weighted words get a null
    `topic`, so that each day's shares sum to 1.
    """
    posts = materialize(
        deduplicate_posts(responses).select(
            "created_at",
            xxhash64("text").alias("text_hash"),
            words(clean_post_text(col("text"))).alias("words"),
        )
    )
    if model := fit(posts, themes):
        write_parquet(model.weights, f"{model_path}/weights")
        assigned = assign_topics(model, posts)
    else:
        null_topic_cols = {
            "topic": lit(None).cast("int"),
            "top_words": lit(None).cast("string"),
        }
        assigned = posts.withColumns(null_topic_cols)

    day = utc_day(col("created_at")).alias("post_day")
    daily_counts = assigned.groupBy(day, "topic", "top_words").agg(
        count("*").alias("posts")
    )
    daily_total = F.sum("posts").over(Window.partitionBy("post_day"))
    return daily_counts.withColumn("share", col("posts") / daily_total)


def fit(posts: DataFrame, themes: int = NUM_TOPICS) -> TopicModel | None:
    """Fit topics on the `words` column, largest first. Return None if no words co-occur."""
    cooccurrences = materialize(_build_cooccurrence_matrix(posts))
    degrees = materialize(
        cooccurrences.groupBy("row").agg(F.sum("value").alias("company"))
    )
    # Normalizing by degree (`company`) downweights common words. Regularizing with the weighted
    # geometric mean degree keeps rare words, whose counts are mostly noise, from dominating.
    mean_degree = degrees.agg(
        exp(F.sum(col("company") * log("company")) / F.sum("company"))
    )
    if not (regularizer := mean_degree.first()[0]):
        return None
    scales = degrees.select(
        "row", ((col("company") + regularizer) ** -0.5).alias("scale")
    )
    for join_key in ("row", "column"):
        joined = lookup_join(cooccurrences, scales.toDF(join_key, "scale"), [join_key])
        cooccurrences = joined.withColumn("value", col("value") * col("scale")).drop(
            "scale"
        )

    eigenvectors = leading_eigenvectors(materialize(cooccurrences), themes)
    rotated = multiply_by_matrix(eigenvectors, varimax_rotation(eigenvectors))
    word_stats = rotated.join(degrees, "row").join(_compute_idf(posts), "row")
    loadings = materialize(
        word_stats.select("*", posexplode("vector").alias("direction", "element"))
        .filter(col("element") > 0)
        .select(
            col("row").alias("word"),
            "company",
            "direction",
            (col("element") * col("rarity")).alias("loading"),
        )
    )
    sizes = loadings.groupBy("direction").agg(
        F.sum(col("company") * col("loading") ** 2)
    )
    topic_order = [
        row.direction for row in sorted(sizes.collect(), key=lambda row: -row[1])
    ]

    order_by = [desc(F.round("loading", 9)), asc("word")]
    top_words = top_n_per_group(
        loadings, ["direction"], order_by, WORDS_PER_TOPIC, "rank"
    ).orderBy("rank")
    top_word_rows = top_words.collect()
    names = [
        " ".join(row.word for row in top_word_rows if row.direction == d)
        for d in topic_order
    ]
    weight = col("loading") / sqrt(col("company") + regularizer)
    weights = [
        F.sum(when(col("direction") == d, weight).otherwise(0)) for d in topic_order
    ]
    return TopicModel(
        names, loadings.groupBy("word").agg(array(*weights).alias("weights"))
    )


def assign_topics(model: TopicModel, posts: DataFrame) -> DataFrame:
    """Replace `words` with the highest-scoring `topic` and its `top_words`.

    The remaining columns must uniquely identify a post.
    """
    key_cols = posts.drop("words").columns
    tokens = posts.select(
        *key_cols, explode_outer(array_distinct("words")).alias("word")
    )
    scores = [
        struct(F.sum(col("weights")[topic]).alias("score"), lit(topic).alias("topic"))
        for topic in range(len(model.names))
    ]
    weighted = lookup_join(tokens, model.weights, ["word"])
    best_topics = weighted.groupBy(*key_cols).agg(
        array_max(array(*scores)).alias("best")
    )
    topic = when(col("best.score") > 0, col("best.topic"))
    topic_name = get(lit(model.names), topic)
    return best_topics.select(
        *key_cols, topic.alias("topic"), topic_name.alias("top_words")
    )


def _compute_idf(posts: DataFrame) -> DataFrame:
    """Compute the inverse document frequency of each word.

    No stop word list is used, but a word that appears in every post scores near 0.
    """
    by_word = posts.select(explode(array_distinct("words")).alias("row")).groupBy("row")
    return by_word.agg(log((posts.count() + 1) / count("*")).alias("rarity"))


def _build_cooccurrence_matrix(posts: DataFrame) -> DataFrame:
    """Build a symmetric matrix counting the posts in which the `row` and `column` words co-occur."""
    distinct_words = posts.select(array_distinct("words").alias("words"))
    tokens = distinct_words.select("words", posexplode("words").alias("place", "first"))
    context_word = explode(
        F.slice("words", col("place") + 2, COOCCURRENCE_WINDOW)
    ).alias("second")

    def make_entry(row: str, column: str) -> Column:
        return struct(col(row).alias("row"), col(column).alias("column"))

    symmetric_pairs = inline(
        array(make_entry("first", "second"), make_entry("second", "first"))
    )
    entries = tokens.select("first", context_word).select(symmetric_pairs)
    return entries.groupBy("row", "column").agg(count("*").alias("value"))
