"""Test each audit query on a small input against hand-computed results."""

import math

from tests.by_hand import (
    day,
    make_details_response,
    make_fetch_record,
    listing,
    message,
    search,
)
from tests.support import assert_rows_equal, timestamp_at


def test_raw_column_profile(ask):
    videos = [
        make_fetch_record("v", views=text)
        for text in ("12", "12", "N/A", "", None, "😀é😀é")
    ]
    listings = [
        listing(n, price=price) for n, price in enumerate([math.nan, math.nan, 1, None])
    ]
    profile_df = ask("raw_column_profile", videos_raw=videos, listings_raw=listings)
    assert_rows_equal(
        profile_df.filter("column_name IN ('views', 'price_in_usd', 'author')"),
        [
            ("videos_raw", "views", 6, 1, 2, 4, 4),
            ("videos_raw", "author", 6, 6, 0, 0, None),
            ("trending_raw", "views", 0, 0, 0, 0, None),
            ("listings_raw", "price_in_usd", 4, 1, 2, 2, None),
        ],
    )


def test_message_schema_drift(ask):
    videos = [
        message({"views": "1", "Title": {"inner": 1}}, 1),
        message({"views": "2", "category": None}, 5),
        message({"views": 3}, 3),
        message([{"views": 4}]),
    ]
    charts = [message({"category": [True]})]
    assert_rows_equal(
        ask("message_schema_drift", video_messages=videos, trending_messages=charts),
        [
            ("videos", "views", "string", True, 2, timestamp_at(1), timestamp_at(5)),
            ("videos", "views", "number", True, 1, timestamp_at(3), timestamp_at(3)),
            ("videos", "Title", "object", False, 1, timestamp_at(1), timestamp_at(1)),
            ("videos", "category", "null", False, 1, timestamp_at(5), timestamp_at(5)),
            (
                "trending",
                "category",
                "array",
                True,
                1,
                timestamp_at(0),
                timestamp_at(0),
            ),
        ],
    )


def test_unknown_category_audit(ask):
    entries = [
        ("a", "010"),
        ("a", "010"),
        ("b", "010"),
        (None, ""),
        ("a", "10"),
        ("b", None),
    ]
    charts = [
        make_fetch_record(video_id, hour, category=category)
        for hour, (video_id, category) in enumerate(entries)
    ]
    expected = [
        ("010", 3, 2, 1, timestamp_at(0), timestamp_at(2)),
        ("", 1, 0, 0, timestamp_at(3), timestamp_at(3)),
    ]
    assert_rows_equal(ask("unknown_category_audit", trending_raw=charts), expected)


def test_reconcile_lake_and_topic(ask):
    lake_records = [make_fetch_record("v", views=views) for views in (1, 2, 2, 7, -1)]
    messages = [
        message({"video_id": "v", "views": views}) for views in (2, "007", 9, "1.0")
    ]
    assert_rows_equal(
        ask(
            "reconcile_lake_and_topic",
            trending_raw=lake_records,
            trending_messages=messages,
        ),
        [
            ("v", 1, 1, 0, "lake_only"),
            ("v", 2, 2, 1, "count_differs"),
            ("v", 9, 0, 1, "topic_only"),
        ],
    )


def test_search_hits_without_details(ask):
    searches = [search(1, "t", "a-bb"), search(2, "u", "a"), search(3, "t", "b")]
    responses = [
        make_details_response(1, a=None),
        make_details_response(3),
        make_details_response(4, b=None),
    ]
    assert_rows_equal(
        ask(
            "search_hits_without_details",
            search_responses=searches,
            video_responses=responses,
        ),
        [
            (1, "b", "t", 3, "not_returned"),
            (2, "a", "u", 1, "no_response"),
            (3, "b", "t", 1, "not_returned"),
        ],
    )


def test_view_count_regressions(ask):
    snapshots = [(0, "5"), (1, "9"), (1, "2"), (2, "9"), (3, "6"), (4, "-1"), (5, "8")]
    videos = [make_fetch_record("v", hour, views=views) for hour, views in snapshots]
    expected = [
        ("v", timestamp_at(3), 6, 9, timestamp_at(1), 3),
        ("v", timestamp_at(5), 8, 9, timestamp_at(1), 1),
    ]
    assert_rows_equal(ask("view_count_regressions", videos_raw=videos), expected)


def test_chart_polling_gaps_reports_intervals_over_18_hours(ask):
    charts = [make_fetch_record(None, hour) for hour in (0, 18, 36.5, 66.5)] + [
        make_fetch_record(None, 50, chart_id=2)
    ]
    expected = [
        (1, timestamp_at(18), timestamp_at(36.5), 18.5, 1),
        (1, timestamp_at(36.5), timestamp_at(66.5), 30.0, 2),
    ]
    assert_rows_equal(ask("chart_polling_gaps", trending_raw=charts), expected)


def test_listing_area_audit(ask):
    areas = ["1 200", "85,5", "100.9", "1000 FT", "80-100", "on request"]
    assert_rows_equal(
        ask(
            "listing_area_audit",
            listings_raw=[listing(*row) for row in enumerate(areas)],
        ),
        [
            (0, "1 200 m²", 1.0, 1200.0, True),
            (1, "85,5 m²", 85.0, 85.5, False),
            (2, "100.9 m²", 100.0, 100.9, True),
            (3, "1000 FT m²", 1000.0, 92.90304, True),
        ],
    )


def test_batch_landing_delays(ask):
    videos = [
        make_fetch_record("v", landed_at=timestamp_at(seconds=delay))
        for delay in (10, 20, 30, 900)
    ]
    tables = {
        "videos_raw": videos + videos[-1:] * 5,
        "trending_raw": [make_fetch_record("v", 24)],
    }
    expected = [
        ("videos", day(0), 4, 20.0, 900.0, 900.0),
        ("trending", day(1), 1, 0.0, 0.0, 0.0),
    ]
    assert_rows_equal(ask("batch_landing_delays", **tables), expected)


def test_country_spelling_audit(ask):
    countries = ["Old Land", "Old Land", "old  land ", "b", "B", "C", None]
    listings = [
        listing(listing_id, country=name) for listing_id, name in enumerate(countries)
    ]
    expected = [("old  land ", 1, "Old Land", 2), ("b", 1, "B", 1)]
    assert_rows_equal(ask("country_spelling_audit", listings_raw=listings), expected)
