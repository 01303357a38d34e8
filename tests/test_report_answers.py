"""Tests for every report, using small inputs and hand-computed expected results."""

import math
from unittest.mock import patch

import pytest

from tests.by_hand import (
    day,
    make_details_response,
    make_fetch_record,
    listing,
    make_chart_polls,
    post,
    search,
)
from tests.support import assert_rows_equal, timestamp_at
from trendweir.operators.components import connected_components

LINK_PREFIX = "https://video.example/v/"


@pytest.fixture(params=[2, 1000], ids=["in many chunks", "in one chunk"])
def chunked_graphs(request):
    with patch.object(connected_components, "__defaults__", (request.param,)):
        yield


def test_author_leaderboard_assigns_same_rank_to_ties(ask):
    records = [
        ("1", "x", 99),
        ("1", "a", 30),
        ("2", "a", 10),
        ("3", "b", 40),
        ("4", "c", 20),
    ]
    videos = [
        make_fetch_record(video, author=author, views=str(views))
        for video, author, views in records
    ]
    assert_rows_equal(
        ask(
            "author_leaderboard",
            videos_raw=[*videos, make_fetch_record("4", 1, author="c", views="N/A")],
        ),
        [
            ("a", 2, 40, 1, 0.4, 0.8),
            ("b", 1, 40, 1, 0.4, 0.8),
            ("c", 1, 20, 3, 0.2, 1.0),
        ],
    )


def test_author_rolling_reach_uses_seven_day_window(ask):
    records = [("x", 0), ("y", 0), ("y", 6), ("z", 7)]
    videos = [
        make_fetch_record(video, 24 * days, author="a") for video, days in records
    ]
    expected = [("a", day(0), 2, 2, 2), ("a", day(6), 1, 2, 0), ("a", day(7), 1, 2, 1)]
    assert_rows_equal(ask("author_rolling_reach", videos_raw=videos), expected)


def test_author_trending_rate(ask):
    videos = [
        make_fetch_record(video, author=author)
        for video, author in ("xb", "xa", "ya", "zb")
    ]
    charts = [
        make_fetch_record("x", slot=7),
        make_fetch_record("x", slot=4, chart_id=2),
        make_fetch_record("x", slot=9),
        make_fetch_record("q"),
    ]
    expected = [("a", 2, 1, 0.5, 2, 4), ("b", 1, 0, 0.0, 0, None)]
    assert_rows_equal(
        ask("author_trending_rate", videos_raw=videos, trending_raw=charts), expected
    )


def test_author_alias_groups_are_transitive(ask, chunked_graphs):
    video_authors = ["1e", "1b", "2b", "2d", "3d", "3a", "4a", "4c", "5z"]
    video_authors += [(None, "y"), ("5", ""), ("4", "")]
    videos = [
        make_fetch_record(video, author=author) for video, author in video_authors
    ]
    expected = [(name, "a", 5, "c", 4) for name in "abcde"]
    singletons = [("z", "z", 1, "z", 1), ("y", "y", 1, "y", 0)]
    assert_rows_equal(
        ask("author_alias_groups", videos_raw=videos), expected + singletons
    )


def test_video_daily_views(ask):
    videos = [
        make_fetch_record("v", hour, views=views)
        for hour, views in [(1, "9"), (23, "7"), (48, "5")]
    ]
    expected = [(day(0), True, 7, None), (day(1), False, 7, 0), (day(2), True, 5, -2)]
    assert_rows_equal(
        ask("video_daily_views", videos_raw=videos), [("v", *row) for row in expected]
    )


def test_engagement_by_audience_size(ask):
    metrics = {
        "a": ("999", "1998"),
        "b": ("1000", "500"),
        "c": ("4000", "400"),
        "d": ("0", "1"),
    }
    videos = [
        make_fetch_record(video, views=views, likes=likes)
        for video, (views, likes) in metrics.items()
    ]
    expected = [(100, 1, 2.0, 2.0, 2.0, 2.0), (1000, 2, 0.3, 0.18, 0.1, 0.5)]
    assert_rows_equal(ask("engagement_by_audience_size", videos_raw=videos), expected)


def test_frequent_title_words(ask):
    videos = [
        make_fetch_record("v", title="La " * 1995),
        make_fetch_record("v", title="É2-é2, é2!É2 rare"),
    ]
    expected = [("la", 1995, 2000), ("é2", 4, 2000)]
    assert_rows_equal(ask("frequent_title_words", videos_raw=videos), expected)


def test_category_summary(ask):
    records = [
        ("a", "10", 5),
        ("a", "23", 10),
        ("b", "34", 30),
        ("b", "10", -1),
        ("c", "010", 0),
    ]
    charts = [
        make_fetch_record(video, category=id_, views=n, likes=2, comments=1)
        for video, id_, n in records
    ]
    expected = [("Comedy", 2, 40, 4, 2, 10, 0.1), (None, 1, 0, 2, 1, 0, None)]
    assert_rows_equal(ask("category_summary", trending_raw=charts), expected)


def test_top_videos_per_category_breaks_ties_by_id(ask):
    charts = [
        make_fetch_record(video, category="10", views=5) for video in "kjihgfedcba"
    ]
    charts += [
        make_fetch_record("k", hours, category="10", views=6, title="T")
        for hours in (167, 168)
    ]
    tied = [
        (day(0), "Music", rank, video, None, 5)
        for rank, video in enumerate("abcdefghi", 2)
    ]
    top_ranked = [(week, "Music", 1, "k", "T", 6) for week in (day(0), day(7))]
    assert_rows_equal(
        ask("top_videos_per_category", trending_raw=charts), top_ranked + tied
    )


def test_time_to_trend(ask):
    records = [("a", -1), ("a", 3), ("a", 9), ("b", 24), ("c", 24.75)]
    published_at = "2025-03-03T00:00:00.9Z"
    charts = [
        make_fetch_record(*record, category="20", published_date=published_at)
        for record in records
    ]
    charts.append(
        make_fetch_record("d", 5, category="20", published_date="2025-02-30T00:00:00Z")
    )
    assert_rows_equal(
        ask("time_to_trend", trending_raw=charts),
        [("Gaming", 3, 2, 17.25, 24.0, 24.75)],
    )


def test_publish_hour_heatmap(ask):
    sunday_night = "2025-03-02T23:59:59Z"
    records = [("a", 1), ("a", 4), ("b", 5), ("c", -1)]
    charts = [
        make_fetch_record(video, views=views, published_date=sunday_night)
        for video, views in records
    ]
    cells = [
        (weekday, hour, 0, 0, None) for weekday in range(1, 8) for hour in range(24)
    ]
    assert_rows_equal(
        ask("publish_hour_heatmap", trending_raw=charts),
        [*cells[:-1], (7, 23, 2, 9, 4.5)],
    )


def test_category_title_keywords_requires_three_videos(ask):
    records = [
        ("10", "The song, song!"),
        ("10", "the SONG two"),
        ("10", "the song two"),
    ]
    records.append(("20", "the"))
    charts = [
        make_fetch_record(str(n), category=id_, title=title)
        for n, (id_, title) in enumerate(records)
    ]
    expected = [("Music", 1, "song", 3, 3, 4 / 3), ("Music", 2, "the", 3, 4, 1.0)]
    assert_rows_equal(ask("category_title_keywords", trending_raw=charts), expected)


def test_category_changes(ask):
    category_ids = ["10", "99", "23", "34", "10", "23"]
    charts = [
        make_fetch_record("v", hour, category=id_)
        for hour, id_ in enumerate(category_ids)
    ]
    expected = [
        ("Music", "Comedy", 2, 1, timestamp_at(5)),
        ("Comedy", "Music", 1, 1, timestamp_at(4)),
    ]
    assert_rows_equal(ask("category_changes", trending_raw=charts), expected)


def test_approx_view_quantiles_preserves_integer_precision(ask):
    views = 2**53 + 3
    result_df = ask(
        "approx_view_quantiles",
        trending_raw=[make_fetch_record("v", category="10", views=views)],
    )
    assert_rows_equal(result_df, [("Music", 1, views, views, views, views)])


def test_trending_streaks(ask):
    assert_rows_equal(
        ask(
            "trending_streaks", trending_raw=make_chart_polls("ab", "", "ba", "b", "ca")
        ),
        [
            (1, "a", timestamp_at(0), timestamp_at(24), 2, 1, False),
            (1, "b", timestamp_at(0), timestamp_at(36), 3, 1, False),
            (1, "a", timestamp_at(48), timestamp_at(48), 1, 2, True),
            (1, "c", timestamp_at(48), timestamp_at(48), 1, 1, True),
        ],
    )


@pytest.mark.parametrize(
    ("charts", "expected"),
    [
        (["a", "b"], [(1, 2, 1, 1, 0.0)]),
        (["a"], [(1, 1, 0, 1, 1.0)]),
        # Of a, b and c, only b and c survive past one poll; of those, only c survives past two. d is censored.
        (
            ["abc", "bc", "cd"],
            [(1, 4, 1, 1, 2 / 3), (2, 2, 1, 0, 1 / 3), (3, 1, 0, 1, 1 / 3)],
        ),
    ],
)
def test_chart_survival_does_not_count_censored_streaks_as_survivors(
    ask, charts, expected
):
    assert_rows_equal(
        ask("chart_survival", trending_raw=make_chart_polls(*charts)), expected
    )


def test_chart_movers(ask):
    second_poll = [("b", 1, 2, "up"), ("a", 2, 1, "down"), ("c", None, 3, "out")]
    third_poll = [("b", 1, 1, "same"), ("c", 2, None, "back"), ("d", 3, None, "new")]
    third_poll.append(("a", None, 2, "out"))
    expected = [(1, timestamp_at(12), *move) for move in second_poll] + [
        (1, timestamp_at(24), *move) for move in third_poll
    ]
    assert_rows_equal(
        ask("chart_movers", trending_raw=make_chart_polls("abc", "ba", "bcd")), expected
    )


def test_trending_with_author_is_point_in_time_correct(ask):
    videos = [
        make_fetch_record("v", hour, author=name)
        for hour, name in [(1, "old"), (5, ""), (6, None)]
    ]
    charts = [make_fetch_record("v", hour, batch_id=hour) for hour in (0, 1, 1, 4, 900)]
    matches_by_hour = {
        0: (None, None),
        1: ("old", timestamp_at(1)),
        4: ("old", timestamp_at(1)),
        900: ("", timestamp_at(5)),
    }
    expected = [
        (hour, 1, "v", timestamp_at(hour), *match)
        for hour, match in matches_by_hour.items()
    ]
    assert_rows_equal(
        ask("trending_with_author", videos_raw=videos, trending_raw=charts), expected
    )


def test_search_term_top_authors(ask):
    searches = [search(1, "t", "wxxyz"), search(2, "t", "xy")]
    responses = [
        make_details_response(1, w="b", x="z", y="a", z=None),
        make_details_response(1, x="c"),
        make_details_response(2, x="c"),
    ]
    result_df = ask(
        "search_term_top_authors", search_responses=searches, video_responses=responses
    )
    expected = [
        ("t", 1, "c", 2, 1, 0.5),
        ("t", 2, "a", 1, 1, 0.25),
        ("t", 3, "b", 1, 1, 0.25),
    ]
    assert_rows_equal(result_df, expected)


def test_search_term_overlap(ask):
    searches = [
        search(1, "t", "ab"),
        search(2, "t", "bc"),
        search(3, "T", "c-d"),
        search(4, "u", "-e"),
    ]
    assert_rows_equal(
        ask("search_term_overlap", search_responses=searches),
        [("T", "t", 2, 3, 1, 0.25)],
    )


def test_search_term_novelty(ask):
    searches = [search(1, "t", "ab"), search(2, "u", "bc", 1), search(3, "t", "ac", 24)]
    expected = [
        ("t", day(0), 2, 2, 1.0),
        ("u", day(0), 2, 1, 0.5),
        ("t", day(1), 2, 0, 0.0),
    ]
    assert_rows_equal(ask("search_term_novelty", search_responses=searches), expected)


def test_post_daily_engagement(ask):
    duplicates = [
        post("hi", like_count=5, retweet_count=1),
        post("hi", like_count=2, retweet_count=3),
    ]
    other_posts = [post("RT @a: hi", 23, like_count=1), post("hi", term="T")]
    expected = [("t", day(0), 2, 1, 6, 3, 5), ("T", day(0), 1, 0, 0, 0, 0)]
    assert_rows_equal(
        ask("post_daily_engagement", post_responses=duplicates + other_posts), expected
    )


def test_top_hashtags_daily(ask):
    posts = [
        post("#B #b"),
        post("#B #b"),
        post("#b#a_1!", 24),
        post("#b", 72),
        post("# no"),
    ]
    second_day = [(day(1), 1, "a_1", 1, 0), (day(1), 2, "b", 1, 1)]
    expected = [(day(0), 1, "b", 1, 0), *second_day, (day(3), 1, "b", 1, 0)]
    assert_rows_equal(ask("top_hashtags_daily", post_responses=posts), expected)


def test_post_video_mentions(ask):
    posts = [
        post(f"{LINK_PREFIX}a-1 {LINK_PREFIX}a-1.", 1, like_count=4),
        post(f"{LINK_PREFIX}a-1?x {LINK_PREFIX}A-1", 2),
    ]
    result_df = ask(
        "post_video_mentions",
        post_responses=posts,
        trending_raw=[make_fetch_record("a-1", 2)],
    )
    assert_rows_equal(
        result_df,
        [
            ("a-1", 2, 4, timestamp_at(1), timestamp_at(2), 1),
            ("A-1", 1, 0, timestamp_at(2), None, None),
        ],
    )


def test_listing_price_rollup(ask):
    same_location = [
        listing(*row, location="x", url="u") for row in [(1, 10, 100), (2, 30, 900)]
    ]
    assert_rows_equal(
        ask(
            "listing_price_rollup",
            listings_raw=[*same_location, listing(3, 0, 5, country=None)],
        ),
        [
            ("location", "A", "x", 2, 1, 2, 20.0, 25.0),
            ("country", "A", None, 2, 1, 2, 20.0, 25.0),
            ("location", None, None, 1, 0, 0, None, None),
            ("country", None, None, 1, 0, 0, None, None),
            ("all", None, None, 3, 1, 2, 20.0, 25.0),
        ],
    )


def test_country_price_quartiles_includes_ties(ask):
    listings = [
        listing(n, 1, price) for n, price in enumerate([2, 2, 3, 4, 6, 9, 9, 100, -1])
    ]
    expected = [("A", 8, 2.0, 4.0, 9.0, 5.0)]
    assert_rows_equal(ask("country_price_quartiles", listings_raw=listings), expected)


def test_price_by_decade_and_size(ask):
    records = [
        (50, 1999.9),
        (51, 1990),
        (100, 1995),
        (200, 2030),
        (201, 2031),
        (201, math.nan),
    ]
    listings = [
        listing(n, area, area * n, year)
        for n, (area, year) in enumerate(records, start=1)
    ]
    assert_rows_equal(
        ask("price_by_decade_and_size", listings_raw=listings),
        [
            ("A", 1990, 3, 1.0, 2.5, None, None),
            ("A", 2030, 1, None, None, 4.0, None),
            ("A", None, 2, None, None, None, 5.5),
        ],
    )


def test_price_area_elasticity_requires_thirty_rows(ask):
    listings = [listing(n, n * n, 7 * n) for n in range(1, 31)]
    listings += [listing(-n, n, n, country="B") for n in range(1, 30)]
    assert_rows_equal(
        ask("price_area_elasticity", listings_raw=listings), [("A", 30, 0.5, 70.0, 1.0)]
    )


def test_listing_price_outliers_requires_ten_listings_for_location_baseline(ask):
    prices_by_location = {
        "ten": [41, 40, 2.5, 2, *[10] * 6],
        "nine": [100] * 9,
        None: [20] * 3,
    }
    records = [
        (location, price)
        for location, prices in prices_by_location.items()
        for price in prices
    ]
    listings = [
        listing(n, 1, price, location=location)
        for n, (location, price) in enumerate(records)
    ]
    location_outliers = [
        (0, 41.0, "location", 10.0, "high"),
        (3, 2.0, "location", 10.0, "low"),
    ]
    country_outliers = [(n, 100.0, "country", 20.0, "high") for n in range(10, 19)]
    assert_rows_equal(
        ask("listing_price_outliers", listings_raw=listings),
        location_outliers + country_outliers,
    )


def test_impute_year_by_location_requires_five_valid_years(ask):
    years_by_location = {
        ("A", "five"): range(1901, 1906),
        ("A", "four"): range(1951, 1955),
    }
    years_by_location["B", "x"] = [2000] * 4
    valid_records = [
        (*key, year) for key, years in years_by_location.items() for year in years
    ]
    records = [(*key, 1799) for key in years_by_location] + valid_records
    listings = [
        listing(n, year=y, country=c, location=loc)
        for n, (c, loc, y) in enumerate(records)
    ]
    imputed = [(0, 1903, "location"), (1, 1905, "country"), (2, 1952, "all")]
    unchanged = [
        (listing_id, year, "given")
        for listing_id, (*_, year) in enumerate(valid_records, start=3)
    ]
    assert_rows_equal(
        ask("impute_year_by_location", listings_raw=listings), imputed + unchanged
    )


def test_comparable_listings_breaks_ties_by_id(ask):
    areas = {1: 50, 2: 51, 3: 49, 4: 52, 5: 48, 6: 53, 7: 47}
    same_location = [
        listing(n, area, area * n, location="x", url=str(n))
        for n, area in areas.items()
    ]
    other_listings = [
        listing(0, 50, 1, location="x", url="1"),
        listing(9, 50, 1, location="y", url="9"),
    ]
    result_df = ask("comparable_listings", listings_raw=same_location + other_listings)
    expected = [(1, 5, 2, 50 * 4.0), (7, 5, 5, 47 * 3.0), (9, 0, None, None)]
    assert_rows_equal(result_df.filter("listing_id IN (0, 1, 7, 9)"), expected)


def test_advert_price_changes(ask):
    scrapes = [(0, 100), (1, 100), (2, 0), (3, 999), (3, 80)]
    listings = [
        listing(n, 1, p, url="u", scraped_at=timestamp_at(h))
        for n, (h, p) in enumerate(scrapes)
    ]
    expected = [("u", timestamp_at(1), timestamp_at(3), 100.0, 80.0, -0.2)]
    assert_rows_equal(ask("advert_price_changes", listings_raw=listings), expected)


def test_relisted_property_groups_are_transitive(ask, chunked_graphs):
    url_image_pairs = ["ap", "aq", "bq", "br", "cr", "cs", "pa", ("", ""), ("", None)]
    listings = [
        listing(n, url=url, image=image)
        for n, (url, image) in enumerate(url_image_pairs)
    ]
    listings[2]["scraped_at"] = timestamp_at(1)
    expected = [(n, 0, 6, n == 2) for n in range(6)] + [
        (n, n, 1, True) for n in (6, 7, 8)
    ]
    assert_rows_equal(ask("relisted_property_groups", listings_raw=listings), expected)
