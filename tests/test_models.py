"""Models outperform their baselines on holdout data, which never leaks into training."""

import math
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, signum, when, zeroifnull

from tests.support import assert_rows_equal, timestamp_at, create_df, rows
from trendweir.functions.text import clean_post_text, words
from trendweir.models import (
    listing_prices,
    place_index,
    post_tone,
    post_topics,
    queries,
    rated_tone,
    segments,
    trending_chance,
    video_categories,
    view_forecast,
)
from trendweir.models.evaluation import is_holdout, read_metrics
from trendweir.operators.eigenvectors import leading_eigenvectors
from trendweir.operators.records import (
    deduplicate_posts,
    valid_construction_decade,
    filter_priced_listings,
)
from trendweir.schemas import LISTINGS_RAW, POST_RATINGS, POST_RESPONSES
from trendweir.sources.archive import read_table
from trendweir.sources.files import read_parquet


@pytest.fixture
def sample(spark, data_dir):
    return lambda name: read_table(spark, str(data_dir / "sf0.01"), name)


def listing(listing_id, area, price, **fields):
    attributes = {"apartment_total_area": f"{area} m²", "price_in_usd": float(price)}
    return {"listing_id": listing_id, "country": "A"} | attributes | fields


def make_search_responses(spark, texts_by_term):
    """Build a DataFrame with one response of synthetic posts per search term."""

    def make_posts(texts):
        return [
            {"created_at": timestamp_at(seconds=n), "text": text}
            for n, text in enumerate(texts)
        ]

    responses = [
        {"search_term": term, "data": make_posts(t)}
        for term, t in texts_by_term.items()
    ]
    return create_df(spark, POST_RESPONSES, responses)


@pytest.mark.parametrize("seed", range(6))
def test_holdout_is_about_20_percent_of_small_skewed_dataset(spark, seed):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id")) + seed * 1000
    df = spark.range(200).select(key.alias("key"))
    flagged_pdf = df.withColumn("held_out", is_holdout(df, col("key"))).toPandas()
    assert 0.15 <= flagged_pdf.held_out.mean() <= 0.25
    assert flagged_pdf.groupby("key").held_out.nunique().max() == 1


def test_listing_prices(spark, sample, tmp_path):
    listings_df = sample("listings_raw")
    scored_df = listing_prices.estimate_prices(listings_df, f"{tmp_path}/first")
    priced_pdf = (
        scored_df.drop("price_in_usd")
        .join(filter_priced_listings(listings_df), "listing_id")
        .toPandas()
    )
    test_pdf = priced_pdf[priced_pdf.held_out]
    train_pdf = priced_pdf[~priced_pdf.held_out]
    error = np.log(test_pdf.predicted_price / test_pdf.price_in_usd).abs().median()
    baseline = (
        np.log(train_pdf.price_per_sqm.median() / test_pdf.price_per_sqm).abs().median()
    )
    assert 0.15 <= priced_pdf.held_out.mean() <= 0.25
    assert priced_pdf.groupby("url").held_out.nunique().max() == 1
    assert error <= 0.8 * baseline
    metrics = read_metrics(spark, f"{tmp_path}/first")
    assert metrics["median_log_error"] == pytest.approx(error, rel=0.02)
    assert metrics["baseline_median_log_error"] == pytest.approx(baseline, rel=0.02)

    factor = when(col("listing_id").isin(test_pdf.listing_id.tolist()), 50).otherwise(1)
    perturbed_df = listings_df.withColumn("price_in_usd", col("price_in_usd") * factor)
    rescored_df = listing_prices.estimate_prices(perturbed_df, f"{tmp_path}/second")
    assert_rows_equal(rescored_df.drop("price_in_usd"), scored_df.drop("price_in_usd"))


def test_video_categories(spark, data_dir, tmp_path):
    trending_df, videos_df = (
        read_table(spark, str(data_dir / "sf0.01"), name)
        for name in ("trending_raw", "videos_raw")
    )
    scored_df = video_categories.categorise_videos(
        trending_df, videos_df, f"{tmp_path}/first"
    )
    scored_pdf = scored_df.toPandas()
    labelled_pdf = scored_pdf.dropna(subset="known_category")
    test_pdf = labelled_pdf[labelled_pdf.held_out]
    train_pdf = labelled_pdf[~labelled_pdf.held_out]
    accuracy = (test_pdf.predicted_category == test_pdf.known_category).mean()
    baseline = (test_pdf.known_category == train_pdf.known_category.mode()[0]).mean()
    assert 0.15 <= labelled_pdf.held_out.mean() <= 0.25
    assert scored_pdf.held_out.sum() == len(test_pdf)
    assert set(scored_pdf.predicted_category) <= set(train_pdf.known_category)
    assert accuracy >= baseline + 0.1
    assert read_metrics(spark, f"{tmp_path}/first")["accuracy"] == pytest.approx(
        accuracy
    )

    in_test_set = col("video_id").isin(test_pdf.video_id.tolist())
    perturbed_df = trending_df.withColumn(
        "category", when(in_test_set, "44").otherwise(col("category"))
    )
    rescored_df = video_categories.categorise_videos(
        perturbed_df, videos_df, f"{tmp_path}/second"
    )
    assert_rows_equal(
        rescored_df.drop("known_category"), scored_df.drop("known_category")
    )


@pytest.mark.parametrize(("size", "least_quality"), [("sf0.01", 0.6), ("sf0.1", 0.7)])
def test_trending_chance(spark, data_dir, tmp_path, size, least_quality):
    videos_df = read_table(spark, str(data_dir / size), "videos_raw")
    trending_df = read_table(spark, str(data_dir / size), "trending_raw")
    scored_df = trending_chance.score_videos(
        videos_df, trending_df, f"{tmp_path}/first"
    )
    scored_pdf = scored_df.toPandas()
    test_pdf = scored_pdf[scored_pdf.held_out]
    margins = (
        test_pdf.chance[test_pdf.trended].values[:, None]
        - test_pdf.chance[~test_pdf.trended].values
    )
    auc = (np.sign(margins).mean() + 1) / 2
    assert 0.15 <= scored_pdf.held_out.mean() <= 0.25
    assert auc >= least_quality
    assert read_metrics(spark, f"{tmp_path}/first")["area_under_roc"] == pytest.approx(
        auc
    )

    perturbed_df = trending_df.where(~col("video_id").isin(test_pdf.video_id.tolist()))
    rescored_df = trending_chance.score_videos(
        videos_df, perturbed_df, f"{tmp_path}/second"
    )
    assert_rows_equal(rescored_df.drop("trended"), scored_df.drop("trended"))


def test_view_forecast(spark, sample, tmp_path):
    videos_df = sample("videos_raw")
    forecasts_df = view_forecast.forecast_views(videos_df, f"{tmp_path}/first")
    log_views = np.log1p(forecasts_df.drop("video_id", "target_at").toPandas())
    error = (log_views.predicted_views - log_views.actual_views).abs().mean()
    assert (
        error <= 0.85 * (log_views.previous_views - log_views.actual_views).abs().mean()
    )
    assert read_metrics(spark, f"{tmp_path}/first")["mean_log_error"] == pytest.approx(
        error
    )

    valid_df = videos_df.where(
        col("views").rlike(r"\A\d{1,15}\z") & col("video_id").isNotNull()
    )
    series_by_video = {}
    for video_id, fetched_at, views in rows(
        valid_df.select("video_id", "fetched_at", "views")
    ):
        series = series_by_video.setdefault(video_id, {})
        series[fetched_at] = max(series.get(fetched_at, 0), int(views))
    latest_points = {
        video_id: sorted(series.items())[-3:]
        for video_id, series in series_by_video.items()
    }
    expected = [
        (video_id, p[2][0], p[1][1], p[2][1])
        for video_id, p in latest_points.items()
        if len(p) == 3
    ]
    assert_rows_equal(forecasts_df.drop("predicted_views"), expected)

    targets_df = forecasts_df.select(
        "video_id", col("target_at").alias("fetched_at"), "actual_views"
    )
    perturbed_df = valid_df.join(
        targets_df, ["video_id", "fetched_at"], "left"
    ).withColumn(
        "views", when(col("actual_views").isNull(), col("views")).otherwise("1")
    )
    rescored_df = view_forecast.forecast_views(perturbed_df, f"{tmp_path}/second")
    assert_rows_equal(
        rescored_df.drop("actual_views"), forecasts_df.drop("actual_views")
    )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_segmentation_converges_to_compact_clusters(spark, data_dir, tmp_path, size):
    listings_df = read_table(spark, str(data_dir / size), "listings_raw")
    segmented_pdf = segments.segment_listings(listings_df, str(tmp_path)).toPandas()
    log_features = np.log(segmented_pdf[["area", "price_per_sqm"]])
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(segmented_pdf.segment).mean()
    distances = ((points.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (distances.argmin(axis=1) == segmented_pdf.segment).mean() >= 0.97
    assert (
        distances[np.arange(len(segmented_pdf)), segmented_pdf.segment].sum()
        <= 0.4 * (points.values**2).sum()
    )
    saved_df = read_parquet(spark, f"{tmp_path}/segments").select("segment", "listings")
    assert dict(rows(saved_df)) == Counter(segmented_pdf.segment)


@pytest.mark.parametrize("areas", [[50] * 30, [50, 50, 70]])
def test_identical_points_share_a_segment(spark, tmp_path, areas):
    listings_df = create_df(
        spark, LISTINGS_RAW, [listing(n, a, a * 11) for n, a in enumerate(areas)]
    )
    segmented_df = segments.segment_listings(listings_df, str(tmp_path))
    assert segmented_df.select("area", "segment").distinct().count() == len(set(areas))


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_price_index_matches_least_squares_solution(spark, sample, awkward, source):
    listings_df = sample("listings_raw")
    if source == "awkward":
        listings_df = read_table(spark, str(awkward), "listings_raw")
    priced_df = filter_priced_listings(listings_df).dropna(
        subset=["country", "location"]
    )
    priced_pdf = priced_df.withColumn(
        "decade", zeroifnull(valid_construction_decade())
    ).toPandas()
    location_dummies = pd.get_dummies(
        priced_pdf.country + "|" + priced_pdf.location, dtype=float
    )
    decade_dummies = pd.get_dummies(priced_pdf.decade, dtype=float)
    log_prices = np.log(priced_pdf.price_per_sqm)
    effects = np.linalg.lstsq(
        np.hstack([location_dummies, decade_dummies]), log_prices
    )[0]
    location_effects, decade_effects = np.split(effects, [location_dummies.shape[1]])
    adjusted_prices = np.exp(
        location_effects + (decade_dummies.values @ decade_effects).mean()
    )

    expected = [
        (
            *name.split("|"),
            int(indicator.sum()),
            math.exp(log_prices[indicator > 0].mean()),
            float(price),
        )
        for (name, indicator), price in zip(
            location_dummies.items(), adjusted_prices, strict=True
        )
    ]
    assert_rows_equal(place_index.compute_price_index(listings_df), expected)


def test_locations_without_shared_decades_are_adjusted_independently(spark):
    records = [
        ("mixed", 1950, 100),
        ("mixed", 2000, 800),
        ("new", 2000, 8000),
        ("apart", 1900, 7),
    ]
    listings = [
        listing(n, 1, price, location=location, building_construction_year=float(year))
        for n, (location, year, price) in enumerate(records)
    ]
    index_df = place_index.compute_price_index(create_df(spark, LISTINGS_RAW, listings))
    adjusted_df = index_df.select("location", "adjusted_price_per_sqm")
    assert_rows_equal(adjusted_df, [("mixed", 400.0), ("new", 4000.0), ("apart", 7.0)])


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_topic_model_recovers_synthetic_topics_in_unseen_posts(spark, seed):
    rng = Random(seed)

    def make_posts(count):
        true_topics = [i % 4 for i in range(count)]
        topic_words = [
            [f"t{topic}w{rng.randrange(30)}" for _ in range(6)] for topic in true_topics
        ]
        noisy_words = [
            [*tokens, "the", f"noise{rng.randrange(50)}"] for tokens in topic_words
        ]
        records = zip(range(count), true_topics, noisy_words, strict=True)
        return create_df(spark, "id int, planted int, words array<string>", records)

    model = post_topics.fit(make_posts(800), themes=4)
    assigned = post_topics.assign_topics(model, make_posts(200)).collect()
    assert len({post.topic for post in assigned}) == 4
    assert (
        sum(post.top_words.startswith(f"t{post.planted}") for post in assigned) >= 190
    )


def test_topic_model_recovers_dominant_and_rare_word_topics(spark):
    # Each of the 1,200 common-topic words has a higher document frequency than any rare-topic word.
    rng = Random(14)
    topic_sizes = {
        "huge": (2200, 6),
        "one": (2000, 600),
        "two": (2000, 600),
        "rare": (400, 320),
    }
    records = []
    for topic, (count, vocab_size) in topic_sizes.items():
        tokens = [f"{topic}{i % vocab_size}" for i in range(8 * count)]
        rng.shuffle(tokens)
        records += [
            (n, topic, ["the", *tokens[8 * n : 8 * n + 8]]) for n in range(count)
        ]
    posts_df = create_df(spark, "id int, planted string, words array<string>", records)
    assigned_df = post_topics.assign_topics(
        post_topics.fit(posts_df, themes=4), posts_df
    )
    is_match = col("top_words").contains(col("planted")).eqNullSafe(True).cast("int")
    assert (
        min(
            recall
            for _, recall in rows(assigned_df.groupBy("planted").agg(avg(is_match)))
        )
        > 0.95
    )


def test_block_power_iteration_finds_leading_eigenvectors(spark):
    basis = np.linalg.qr(np.random.default_rng(15).normal(size=(40, 40)))[0]
    matrix = basis * [10, 9, *np.linspace(3, -6, 38)] @ basis.T
    entries = [
        (row, column, float(value)) for (row, column), value in np.ndenumerate(matrix)
    ]
    matrix_df = create_df(spark, "row int, column int, value double", entries)
    eigenvectors = np.array(
        [row.vector for row in leading_eigenvectors(matrix_df, 2).sort("row").collect()]
    )
    assert np.abs(basis[:, :2].T @ eigenvectors) == pytest.approx(np.eye(2), abs=0.01)


def test_saving_price_model_fully_overwrites_previous_model(spark, sample, tmp_path):
    priced_df = listing_prices.prepare_listing_features(sample("listings_raw")).dropna(
        subset="price_per_sqm"
    )
    for train_df in (priced_df, priced_df.limit(0)):
        listing_prices.PriceModel.fit(train_df).save(str(tmp_path))
    assert not any(listing_prices.PriceModel.load(spark, str(tmp_path)).adjustment)


def test_sentiment_weight_increases_smoothly_with_sample_size(spark):
    def learn_weight(num_posts):
        phrases = [
            f"{phrase} {'b' * n}"
            for phrase in ("zumi 😍", "drub 😡")
            for n in range(num_posts)
        ]
        posts_df = create_df(spark, "text string", [(phrase,) for phrase in phrases])
        tokens_df = posts_df.select(
            post_tone.tokenize_with_negation(col("text")).alias("tokens")
        )
        return dict(rows(post_tone.learn_lexicon(tokens_df)))["zumi"]

    assert (
        0
        < learn_weight(2)
        < 0.05
        < learn_weight(99)
        < learn_weight(101)
        < learn_weight(99) + 0.01
    )


def test_daily_topic_shares_cover_all_posts(spark, sample, tmp_path):
    responses_df = sample("post_responses")
    shares_df = post_topics.compute_topic_shares(responses_df, str(tmp_path))
    assert_rows_equal(
        post_topics.compute_topic_shares(responses_df.repartition(5), str(tmp_path)),
        shares_df,
    )
    shares_pdf = shares_df.toPandas()
    assert shares_pdf.posts.sum() == deduplicate_posts(responses_df).count()
    assert np.allclose(shares_pdf.groupby("post_day").share.sum(), 1)
    assert shares_pdf.topic.nunique() == post_topics.NUM_TOPICS


def test_unsupervised_topics_align_with_search_terms(spark, data_dir):
    responses_df = read_table(spark, str(data_dir / "sf0.1"), "post_responses")
    posts_df = deduplicate_posts(responses_df, within=["search_term"]).withColumn(
        "words", words(clean_post_text(col("text")))
    )
    assigned_pdf = post_topics.assign_topics(
        post_topics.fit(posts_df), posts_df
    ).toPandas()
    counts_by_term = pd.crosstab(assigned_pdf.search_term, assigned_pdf.topic)
    assert counts_by_term.max(axis="columns").sum() >= 0.85 * len(assigned_pdf)
    assert counts_by_term.sum().max() <= 0.5 * len(assigned_pdf)


def test_majority_vote_breaks_ties_by_latest_rating(spark):
    votes = [("a", "positive"), ("a", "Positive"), ("a", "negative"), ("b", "neutral")]
    votes += [("b", "negative"), ("b", "unsure"), ("c", None), (None, "neutral")]
    ratings_df = create_df(
        spark,
        POST_RATINGS,
        [(rating_id, *vote) for rating_id, vote in enumerate(votes)],
    )
    assert_rows_equal(
        rated_tone.label_by_majority_vote(ratings_df),
        [("a", "positive"), ("b", "negative")],
    )


def test_supervised_sentiment_beats_baseline_and_covers_all_posts(
    spark, data_dir, tmp_path
):
    archive = str(data_dir / "sf0.1")
    daily_pdf = queries.rated_opinions(
        spark, archive, model_path=str(tmp_path)
    ).toPandas()
    posts_df = deduplicate_posts(
        read_table(spark, archive, "opinion_responses"), ["search_term"]
    )
    assert (
        daily_pdf[[f"{label}_posts" for label in rated_tone.SENTIMENT_LABELS]]
        .sum()
        .sum()
        == posts_df.count()
    )
    metrics = read_metrics(spark, str(tmp_path))
    assert metrics["accuracy"] >= metrics["baseline_accuracy"] + 0.25


def test_sentiment_accounts_for_words_emoji_and_negation(spark, tmp_path):
    texts = {
        "positive": ["I LOVE it", "😂", "not bad at all", "No, it is great ❤️"],
        "negative": ["so boring 👎", "it isn’t very good", "never any fun"],
        "neutral": ["a video", "", "@great https://x.example/awful", "good and bad"],
    }
    sentiment_df = post_tone.compute_daily_sentiment(
        make_search_responses(spark, texts), str(tmp_path)
    )
    counts_df = sentiment_df.drop("post_day", "mean_tone")
    expected = [
        ("positive", 4, 4, 0, 0),
        ("negative", 3, 0, 3, 0),
        ("neutral", 4, 0, 0, 4),
    ]
    assert_rows_equal(counts_df, expected)


def test_sentiment_is_learned_for_words_in_unknown_language(spark, tmp_path):
    filler_words = ["".join(letters) for letters in product("bdfgk", "aeiou", "bdfgk")]
    texts = {
        "teaching": [
            f"{phrase} {word}"
            for phrase in ("zumi 😍", "drub 😡")
            for word in filler_words
        ],
        "liked": ["zumi bab", "keg zumi"],
        "disliked": ["drub bab"],
        "neither": ["bab keg"],
    }
    sentiment_df = post_tone.compute_daily_sentiment(
        make_search_responses(spark, texts), str(tmp_path)
    )
    signs = dict(rows(sentiment_df.select("search_term", signum("mean_tone"))))
    assert (signs["liked"], signs["disliked"], signs["neither"]) == (1, -1, 0)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("query", "is_sound"),
    [
        (
            queries.listing_price_model,
            "predicted_price > 0 AND predicted_price < double('inf')",
        ),
        (
            queries.video_category_model,
            "predicted_category IN ('Music', 'Comedy', 'Gaming')",
        ),
        (queries.trending_chance_model, "chance BETWEEN 0 AND 1"),
        (
            queries.view_forecast,
            "predicted_views >= 0 AND predicted_views < double('inf')",
        ),
        (queries.listing_segments, "segment BETWEEN 0 AND 5"),
        (queries.post_topics, "share > 0 AND share <= 1"),
        (
            queries.post_sentiment,
            "posts = positive_posts + negative_posts + neutral_posts",
        ),
    ],
)
def test_edge_case_rows_produce_valid_output(spark, awkward, query, is_sound):
    assert set(rows(query(spark, str(awkward)).selectExpr(is_sound))) == {(True,)}
