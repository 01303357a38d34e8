"""Tests for the video, trending and property jobs: expected output, reruns and recovery."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import count

from tests.support import assert_rows_equal, timestamp_at, create_df, rows
from trendweir.drills import Fault, Outage, UnreliableWarehouse
from trendweir.plans import compaction, feeds, listings, refresh
from trendweir.schemas import TRENDING_RECORD, VIDEO_RECORD, VIDEOS_RAW
from trendweir.sources.files import land_raw
from trendweir.sources.lake import VIDEOS

VIDEO_ROWS = [
    ("v1", "t", "a", "100", "10", "1"),
    ("v1", "t", "a", "100", "10", "1"),
    ("v2", "t", "a", "200", "N/A", "3"),
    ("v3", "t", "b", "0", "5", "0"),
    ("v4", "t", "b", "3000000000", "7", "2"),
    ("v5", None, "b", "50", "1", "1"),
    (None, "t", "c", "10", "N/A", "N/A"),
]
AUTHOR_TOTALS = [("a", 400.0, 10.0, 5.0), ("b", 3e9, 6.0, 2.0), ("c", 10.0, None, None)]

EXPORT_CSV = """country,apartment_total_area,price_in_USD,building_construction_year,floor
A,120 m²,240000,1990,01
A,200 m²,200000,,"two, ""top"" floor"
A,100.9 m²,100000,2000,
B,1 200 m²,500000,2011,
B,0 m²,1000,2020,
B,150 m²,,,
B,on request,1000,,
,101 m²,303000,,
"""
LARGE_LISTINGS = [
    ("A", 120.0, 240000.0, 1990, "01", 2000.0),
    ("A", 200.0, 200000.0, 2000, 'two, "top" floor', 1000.0),
    ("B", 150.0, None, 2000, None, None),
    (None, 101.0, 303000.0, 2000, None, 3000.0),
]
COUNTRY_PRICES = [("A", 1500.0), ("B", None), (None, 3000.0)]


@pytest.fixture
def export(tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(EXPORT_CSV, encoding="utf-8")
    return str(path)


def test_video_job_output_matches_for_staged_run_and_rerun(spark, space):
    job = feeds.VIDEO_JOB
    land_raw(
        create_df(spark, VIDEO_RECORD, VIDEO_ROWS), space.lake.raw(VIDEOS), "first"
    )
    for stage in feeds.STAGES:
        assert not Path(space.warehouse.path).exists()
        job.run(spark, space.lake, space.warehouse, [stage])
    assert_rows_equal(space.warehouse.read(job.table), AUTHOR_TOTALS)
    job.run(spark, space.lake, space.warehouse)
    assert_rows_equal(space.warehouse.read(job.table), AUTHOR_TOTALS)


def test_rejects_unknown_stage(spark, space):
    with pytest.raises(ValueError, match="unknown stages"):
        feeds.VIDEO_JOB.run(spark, space.lake, space.warehouse, ["lod"])


def test_labels_are_looked_up_after_incomplete_records_are_dropped(spark):
    records = [
        (None, "t", category, 1, 2, 3, "") for category in ("10", "34", "010", None)
    ]
    cleaned_df = feeds.clean_trending(create_df(spark, TRENDING_RECORD, records))
    labels_df = feeds.label_categories(cleaned_df).select("category")
    assert_rows_equal(labels_df, [("Music",), ("Comedy",), (None,)])


@pytest.mark.parametrize("multiline", [True, False])
def test_median_year_is_computed_before_area_filter(spark, space, export, multiline):
    listings.load_listings(spark, export, space.warehouse, multiline=multiline)
    assert_rows_equal(
        space.warehouse.read(listings.LARGE_LISTINGS_TABLE), LARGE_LISTINGS
    )
    assert_rows_equal(
        space.warehouse.read(listings.COUNTRY_PRICES_TABLE), COUNTRY_PRICES
    )


def test_materializes_only_year_for_small_listings(spark, space, export):
    with patch.object(
        listings, "materialize", wraps=listings.materialize
    ) as materialize_spy:
        listings.load_listings(spark, export, space.warehouse, min_area=120)
    materialized_df = materialize_spy.call_args.args[0].drop("floor")
    large_rows = [("A", "200 m²", 200000.0, None), ("B", "150 m²", None, None)]
    year_only_rows = [
        (None, None, None, year) for year in (1990.0, 2000.0, 2011.0, 2020.0)
    ]
    assert_rows_equal(materialized_df, large_rows + year_only_rows)


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize("min_area", [-1, 100, 1000])
def test_edge_case_listings_match_full_export_results(
    spark, space, tmp_path, multiline, min_area
):
    # Synthetic data: duplicate, empty, truncated and malformed rows, and a dotted column name.
    lines = [
        "listing_id,country,apartment_total_area,price_in_usd,building_construction_year,floor.no",
        *["1,A,50 m²,1,1900,x"] * 3,
        *["2,,200 m²,4,,y"] * 2,
        '3,"",101,NaN,NaN,',
        "4,A,,1,1950.9,",
        "5,A,300 m²,cheap,2020,z",
        "6,B,100 m²,1,1e12,",
        "7,B,0 m²,1,,",
        "8,B,150 m²",
        ",,,,,",
    ]
    path = tmp_path / "odd.csv"
    path.write_text("\n".join(lines), encoding="utf-8")
    listings.load_listings(spark, str(path), space.warehouse, min_area, multiline)
    expected_df = listings.large_listings(
        listings.read_export(spark, str(path), multiline), min_area
    )
    assert_rows_equal(space.warehouse.read(listings.LARGE_LISTINGS_TABLE), expected_df)
    assert_rows_equal(
        space.warehouse.read(listings.COUNTRY_PRICES_TABLE),
        listings.country_prices(expected_df),
    )


def test_rerun_recovers_from_failure_between_table_writes(spark, space, export):
    warehouse = UnreliableWarehouse(
        space.warehouse, listings.COUNTRY_PRICES_TABLE, Fault.BEFORE_WRITE
    )
    with pytest.raises(Outage):
        listings.load_listings(spark, export, warehouse, min_area=120)
    listings.load_listings(spark, export, warehouse, min_area=120)
    assert_rows_equal(
        warehouse.read(listings.LARGE_LISTINGS_TABLE), LARGE_LISTINGS[1:3]
    )
    assert_rows_equal(
        warehouse.read(listings.COUNTRY_PRICES_TABLE), [("A", 1000.0), ("B", None)]
    )


def test_refresh_retries_once_isolates_jobs_and_resumes(spark, space):
    calls, failure_counts = [], {"a1": 1, "b2": 2}

    def make_stage(name):
        def run():
            calls.append(name)
            if calls.count(name) <= failure_counts.get(name, 0):
                raise Outage(name)

        return run

    jobs = {job: {step: make_stage(job + step) for step in "123"} for job in "ab"}
    with pytest.raises(ExceptionGroup, match="failed jobs: b"):
        refresh.refresh(spark, jobs, space.lake, "monday")
    assert [name for name in calls if name[0] == "a"] == ["a1", "a1", "a2", "a3"]
    assert [name for name in calls if name[0] == "b"] == ["b1", "b2", "b2"]

    refresh.refresh(spark, jobs, space.lake, "monday")
    assert calls[7:] == ["b2", "b3"]
    refresh.refresh(spark, {"a": jobs["a"]}, space.lake, "tuesday")
    assert calls[9:] == ["a1", "a2", "a3"]


def test_compacting_one_day_leaves_other_partitions_unchanged(spark, space):
    def land_batch(name, batch_id, hours):
        record = {
            "batch_id": batch_id,
            "fetched_at": timestamp_at(),
            "landed_at": timestamp_at(hours),
        }
        records = [
            record | {"slot": 1, "title": ""},
            record | {"slot": 2, "title": None},
        ]
        space.lake.land(create_df(spark, VIDEOS_RAW, records), VIDEOS, name)

    def list_partition_files(day):
        return sorted(
            Path(space.lake.compacted(VIDEOS)).glob(f"landed_day={day}/*.parquet")
        )

    def get_batch_counts():
        grouped = compaction.read_compacted_records(spark, space.lake, VIDEOS).groupBy(
            "batch_id"
        )
        return rows(grouped.agg(count("*"), count("title")))

    monday = date(2025, 3, 3)
    tuesday = date(2025, 3, 4)
    land_batch("first", 1, 0)
    land_batch("first again", 1, 0)
    land_batch("second", 2, 30)
    compaction.compact(spark, space.lake, VIDEOS)
    assert get_batch_counts() == [(1, 2, 1), (2, 2, 1)]

    monday_files = list_partition_files(monday)
    land_batch("third", 3, 31)
    land_batch("not asked for", 4, 1)
    for _ in range(2):
        compaction.compact(spark, space.lake, VIDEOS, [tuesday])
        assert get_batch_counts() == [(1, 2, 1), (2, 2, 1), (3, 2, 1)]
    assert list_partition_files(monday) == monday_files
    assert len(list_partition_files(tuesday)) == 1
