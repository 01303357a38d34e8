"""Sentiment analysis of posts, using a small seed lexicon expanded from the posts themselves.

The seeds are emoji and a few English words of known polarity. Other words, in any language, are
weighted by their co-occurrence with positive or negative seeds, with shrinkage toward zero when
there are few observations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    arrays_overlap,
    avg,
    col,
    count,
    count_if,
    explode,
    flatten,
    get,
    inline_outer,
    lit,
    lower,
    regexp_extract_all,
    split,
    sqrt,
    struct,
    tanh,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from trendweir.functions.numbers import clamp
from trendweir.functions.text import clean_post_text
from trendweir.functions.times import utc_day
from trendweir.operators.joins import lookup_join
from trendweir.operators.records import deduplicate_posts
from trendweir.sources.files import read_parquet, write_parquet
from trendweir.sources.scratch import materialize

# Words and emoji of known polarity.
POSITIVE_SEEDS = (
    "amazing awesome beautiful best brilliant enjoy enjoyed excellent fantastic favorite favourite "
    "fun funny good great happy hilarious love loved lovely masterpiece nice perfect recommend "
    "superb thanks wonderful 😀 😁 😂 😄 😊 😍 🤣 🤩 🥰 👍 👏 🙌 🎉 🔥 💯 ❤"
).split()
NEGATIVE_SEEDS = (
    "angry annoying awful bad boring broken disappointed disappointing disgusting dull fake "
    "garbage hate hated horrible overrated poor sad scam stupid terrible trash ugly useless waste "
    "worse worst 😒 😞 😠 😡 😢 🤬 🤮 🙄 👎 💔 💩"
).split()

# Words that flip the polarity of the next NEGATION_WINDOW tokens.
NEGATIONS = (
    "not no never hardly isn't wasn't aren't don't doesn't didn't can't won't".split()
)
NEGATION_WINDOW = 3

# Strength of the prior that a word is neutral. It takes about 100 texts to outweigh it.
PRIOR_PRECISION = 25.0

# Minimum absolute sentiment score for a post to count as positive or negative.
SENTIMENT_THRESHOLD = 0.2

_TOKEN_PATTERN = r"[\p{L}\p{M}]++(?:'\p{L}++)?|\p{So}"


def learn_lexicon(posts: DataFrame) -> DataFrame:
    """Return a sentiment `weight` in [-1, 1] for each seed and each word co-occurring with one.

    `posts` must have a `tokens` array column from `tokenize_with_negation`.
    """
    word = col("word")
    seed_words = posts.sparkSession.range(1, numPartitions=1).select(
        explode(lit(POSITIVE_SEEDS + NEGATIVE_SEEDS)).alias("word")
    )
    seeds = seed_words.withColumn("weight", _seed_polarity(word).cast("double"))

    counts = materialize(_count_texts_by_polarity(posts))
    positive = col("positive")
    total = col("positive") + col("negative")
    base_rate = counts.filter(word == "").select(positive / total).scalar()
    residual = positive - total * base_rate
    variance = total * base_rate * (1 - base_rate)
    # Soft-threshold the residual by one standard deviation to discount sampling noise, then take
    # one Newton step from zero toward the log odds ratio.
    shrunk_residual = residual - clamp(residual, -sqrt(variance), sqrt(variance))
    log_odds_ratio = shrunk_residual / (variance + PRIOR_PRECISION)
    non_seeds = counts.filter((word != "") & (_seed_polarity(word) == 0))
    return seeds.unionByName(
        non_seeds.select(word, tanh(log_odds_ratio / 2).alias("weight"))
    )


def tokenize_with_negation(text: Column) -> Column:
    """Split a post into words and emoji, with `sign` -1 if negated within the clause, else 1."""
    normalized = translate(lower(clean_post_text(text)), "’", "'")
    clauses = transform(
        split(normalized, r"[.,;!?\n]"),
        lambda clause: regexp_extract_all(clause, lit(_TOKEN_PATTERN), 0),
    )

    def mark_negation(clause: Column) -> Column:
        def build_token(word: Column, index: Column) -> Column:
            preceding = array(
                *(get(clause, index - i - 1) for i in range(NEGATION_WINDOW))
            )
            is_negated = arrays_overlap(preceding, lit(NEGATIONS))
            return struct(
                word.alias("word"), when(is_negated, -1).otherwise(1).alias("sign")
            )

        return transform(clause, build_token)

    return flatten(transform(clauses, mark_negation))


def compute_daily_sentiment(responses: DataFrame, model_path: str) -> DataFrame:
    """Compute post counts by polarity and mean sentiment in [-1, 1] per search term and day."""
    posts = materialize(
        deduplicate_posts(responses, within=["search_term"]).select(
            "search_term",
            "created_at",
            xxhash64("text").alias("text_hash"),
            tokenize_with_negation(col("text")).alias("tokens"),
        )
    )
    write_parquet(learn_lexicon(posts), f"{model_path}/lexicon")
    lexicon = read_parquet(responses.sparkSession, f"{model_path}/lexicon")

    post_keys = ["search_term", "created_at", "text_hash"]
    weighted_tokens = lookup_join(
        posts.select(*post_keys, inline_outer("tokens")), lexicon, ["word"]
    )
    score = zeroifnull(F.sum(col("sign") * col("weight")))
    scored_posts = weighted_tokens.groupBy(*post_keys).agg(
        tanh(score / 2).alias("tone")
    )
    sentiment = col("tone")
    return scored_posts.groupBy(
        "search_term", utc_day(col("created_at")).alias("post_day")
    ).agg(
        count("*").alias("posts"),
        count_if(sentiment >= SENTIMENT_THRESHOLD).alias("positive_posts"),
        count_if(sentiment <= -SENTIMENT_THRESHOLD).alias("negative_posts"),
        count_if(F.abs(sentiment) < SENTIMENT_THRESHOLD).alias("neutral_posts"),
        avg(sentiment).alias("mean_tone"),
    )


def _count_texts_by_polarity(posts: DataFrame) -> DataFrame:
    """Count the seed-labelled positive and negative texts in which each word occurs unnegated.

    Texts are deduplicated, so reposts count once. The empty string is added to every text as a
    sentinel word, so its counts are the total numbers of positive and negative texts.
    """
    score = aggregate(
        "tokens",
        lit(0),
        lambda acc, token: acc + token["sign"] * _seed_polarity(token["word"]),
    )
    unnegated_words = F.filter("tokens", lambda token: token["sign"] > 0)["word"]
    words = array_union(unnegated_words, lit([""]))
    texts = posts.select(score.alias("score"), words.alias("words"))
    occurrences = (
        texts.filter(col("score") != 0).distinct().withColumn("word", explode("words"))
    )
    return occurrences.groupBy("word").agg(
        count_if(col("score") > 0).alias("positive"),
        count_if(col("score") < 0).alias("negative"),
    )


def _seed_polarity(word: Column) -> Column:
    return (
        when(word.isin(POSITIVE_SEEDS), 1)
        .when(word.isin(NEGATIVE_SEEDS), -1)
        .otherwise(0)
    )
