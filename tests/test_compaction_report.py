"""Tests for the compaction report. All records are synthetic."""

from unittest.mock import patch

import pytest

from tests.by_hand import day, make_fetch_record
from tests.support import assert_rows_equal, create_df
from trendweir.plans import compaction
from trendweir.plans.compaction import (
    compact,
    read_compacted_records,
    build_compaction_report,
)
from trendweir.schemas import VIDEOS_RAW
from trendweir.sources.lake import RAW_SCHEMAS, VIDEOS

UNTITLED = make_fetch_record(None)
BLANK = make_fetch_record("a", title="")
TITLED_RECORD = make_fetch_record("a", 30, title="é😀\r\n")
DISTINCT_RECORDS = [UNTITLED, BLANK, TITLED_RECORD, TITLED_RECORD | {"slot": 2}]
RECORDS = [*DISTINCT_RECORDS, UNTITLED, UNTITLED, TITLED_RECORD]
MONDAY = (day(0), 4, 2, 2, 1, 0)
TUESDAY = (day(1), 3, 2, 1, 0, 8)


@pytest.fixture
def land(spark, space):
    return lambda name, records: space.lake.land(
        create_df(spark, VIDEOS_RAW, records), VIDEOS, name
    )


def test_report_does_not_rescan_raw_zone(ask):
    report_df = ask("compact_raw_zone", videos_raw=RECORDS)
    assert_rows_equal(report_df, [MONDAY, TUESDAY])
    assert {file.rpartition(".")[2] for file in report_df.inputFiles()} == {"parquet"}


def test_compaction_counts_match_recount(spark, space, land, foreign_session):
    land("first", RECORDS[:4])
    land("second", RECORDS[4:])
    for _ in range(2):
        counts = compact(spark, space.lake, VIDEOS)
        assert_rows_equal(
            build_compaction_report(spark, space.lake, VIDEOS, counts),
            [MONDAY, TUESDAY],
        )
    assert_rows_equal(
        build_compaction_report(spark, space.lake, VIDEOS), [MONDAY, TUESDAY]
    )

    compacted_df = read_compacted_records(spark, space.lake, VIDEOS)
    assert compacted_df.columns == [*RAW_SCHEMAS[VIDEOS].names, "landed_day"]
    assert_rows_equal(
        compacted_df.select(*VIDEOS_RAW.names),
        create_df(spark, VIDEOS_RAW, DISTINCT_RECORDS),
    )


def test_other_partitions_and_late_batches_are_counted_from_raw_zone(
    spark, space, land
):
    land("first", RECORDS)
    compact(spark, space.lake, VIDEOS)
    counts = compact(spark, space.lake, VIDEOS, [day(1)])
    land("late", [TITLED_RECORD, make_fetch_record("b", 50)])
    expected = [MONDAY, (day(1), 4, 2, 1, 0, 8), (day(2), 1, 0, 0, 0, 0)]
    assert_rows_equal(
        build_compaction_report(spark, space.lake, VIDEOS, counts), expected
    )
    assert_rows_equal(build_compaction_report(spark, space.lake, VIDEOS), expected)


def test_report_excludes_partitions_removed_from_raw_zone(spark, space, land):
    land("first", RECORDS)
    _, tuesday = compact(spark, space.lake, VIDEOS)
    with patch.object(compaction, "_day_folders", return_value=[tuesday]):
        assert_rows_equal(build_compaction_report(spark, space.lake, VIDEOS), [TUESDAY])
