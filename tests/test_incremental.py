"""Incremental tables match a full recomputation regardless of how batches are split or replayed."""

from pathlib import Path

import pytest

from tests.support import assert_rows_equal, timestamp_at, create_df, rows
from trendweir.drills import Outage
from trendweir.incremental import queries
from trendweir.incremental.author_totals import AuthorTotals
from trendweir.incremental.category_days import DailyCategoryStats
from trendweir.incremental.current_rows import CurrentAdverts, CurrentVideos
from trendweir.incremental.title_history import TitleHistory
from trendweir.schemas import LISTINGS_RAW, TRENDING_RAW, VIDEOS_RAW
from trendweir.sources.archive import read_table

TABLES = [
    (CurrentVideos, queries.current_videos_upsert, "videos_raw"),
    (AuthorTotals, queries.author_totals_incremental, "videos_raw"),
    (TitleHistory, queries.video_title_history, "videos_raw"),
    (DailyCategoryStats, queries.category_daily_refresh, "trending_raw"),
    (CurrentAdverts, queries.current_adverts_upsert, "listings_raw"),
]


def make_fetch_record(hours, batch_id=0, **fields):
    metadata = {
        "batch_id": batch_id or hours,
        "slot": 1,
        "fetched_at": timestamp_at(hours),
        "chart_id": 1,
    }
    return metadata | {"video_id": "v"} | fields


def test_totals_recover_after_failure_and_drop_authors_without_videos(
    spark, space, monkeypatch
):
    def raise_outage(*_):
        raise Outage("between the two tables")

    table = AuthorTotals(space.warehouse)
    table.apply(
        create_df(spark, VIDEOS_RAW, [make_fetch_record(1, author="old", views="5")]),
        "first",
    )
    monkeypatch.setattr(table.totals, "upsert", raise_outage)
    with pytest.raises(Outage):
        table.apply(
            create_df(
                spark, VIDEOS_RAW, [make_fetch_record(3, author="new", likes="4")]
            ),
            "second",
        )
    assert rows(table.read()) == [("old", 1, 5, None, None)]

    restarted = AuthorTotals(space.warehouse)
    restarted.apply(
        create_df(spark, VIDEOS_RAW, [make_fetch_record(2, author="late", views="9")]),
        "third",
    )
    assert rows(restarted.read()) == [("new", 1, None, 4.0, None)]


def test_late_arriving_records_split_and_merge_title_versions(spark, space):
    table = TitleHistory(space.warehouse)
    table.apply(
        create_df(
            spark,
            VIDEOS_RAW,
            [make_fetch_record(hour, title="A") for hour in (1, 3, 4)],
        ),
        "first",
    )
    table.apply(create_df(spark, VIDEOS_RAW, [make_fetch_record(2, title="B")]), "late")
    versions = [
        ("A", timestamp_at(1), timestamp_at(2), False),
        ("B", timestamp_at(2), timestamp_at(3), False),
        ("A", timestamp_at(3), None, True),
    ]
    assert_rows_equal(
        table.read(),
        [("v", version, *fields) for version, fields in enumerate(versions, 1)],
    )
    table.apply(
        create_df(spark, VIDEOS_RAW, [make_fetch_record(2, batch_id=9, title="A")]),
        "overruling",
    )
    assert_rows_equal(table.read(), [("v", 1, "A", timestamp_at(1), None, True)])


def test_batch_overwrites_only_affected_partitions(spark, space):
    def list_partition_files(day):
        return sorted(Path(table.path).glob(f"fetch_day={day}/*.parquet"))

    table = DailyCategoryStats(space.warehouse)
    initial_records = [
        make_fetch_record(1, category="10"),
        make_fetch_record(25, category="10"),
    ]
    table.apply(create_df(spark, TRENDING_RAW, initial_records), "first")
    monday_files = list_partition_files("2025-03-03")
    tuesday_files = list_partition_files("2025-03-04")
    table.apply(
        create_df(spark, TRENDING_RAW, [make_fetch_record(2, category="20")]), "late"
    )
    assert list_partition_files("2025-03-03") != monday_files
    assert list_partition_files("2025-03-04") == tuesday_files
    shares_df = table.read().select("category", "entry_share")
    assert_rows_equal(shares_df, [("Music", 0.5), ("Gaming", 0.5), ("Music", 1.0)])


def test_listings_with_null_url_are_quarantined_once(spark, space):
    table = CurrentAdverts(space.warehouse)
    listings = [{"listing_id": 0, "url": ""}, {"listing_id": 1, "url": None}]
    for _ in range(2):
        table.apply(create_df(spark, LISTINGS_RAW, listings), "first")
    assert rows(table.set_aside.read().select("listing_id")) == [(1,)]
    assert rows(table.read().select("url", "scrapes")) == [("", 1)]
