"""Tests for collection, routing and import. All malformed files and lines are synthetic."""

import csv
import json
import re
from random import Random

import pytest
from pyspark.sql.functions import col, substring_index

from tests.awkward import write_archive
from tests.support import assert_rows_equal, timestamp_at, create_df, rows
from trendweir import schemas
from trendweir.drills import Outage
from trendweir.plans import (
    collection,
    collector_files,
    feeds,
    listing_import,
    queries,
    steps,
)
from trendweir.sources.archive import read_table
from trendweir.sources.files import read_json, read_parquet
from trendweir.sources.lake import POSTS, TRENDING, VIDEOS
from trendweir.sources.topics import FolderBroker


class UnreachableBroker(FolderBroker):
    def publish(self, messages, batch):
        raise Outage("no broker")


@pytest.fixture(params=["sample", "awkward"])
def archive(request, data_dir, awkward):
    return str(awkward if request.param == "awkward" else data_dir / "sf0.01")


def parse_file_objects(body):
    """Return the file's (slot, object) pairs, or None if it is not a valid JSON array."""
    try:
        elements = json.loads(body or "")
    except ValueError:
        return None
    if not isinstance(elements, list):
        return None
    return [
        (slot, item) for slot, item in enumerate(elements, 1) if isinstance(item, dict)
    ]


def test_all_objects_in_valid_files_are_published_unchanged(spark, archive):
    expected = {
        (file.file_id, slot, file.feed): item
        for file in read_table(spark, archive, "collector_files").collect()
        for slot, item in parse_file_objects(file.body) or ()
    }
    published = queries.route_collector_files(spark, archive).collect()
    for actual in (published, steps.collector_records(spark, archive).collect()):
        assert len(actual) == len(expected)
        assert {row[:3]: json.loads(row[3]) for row in actual} == expected
    for row in published:
        fields = json.loads(row.message, parse_int=str, parse_float=str)
        assert (row.video_id, row.likes) == (
            fields.get("video_id"),
            fields.get("likes"),
        )


def test_arbitrary_feed_names_map_to_distinct_topics(spark, tmp_path):
    feed_names = [
        "videos",
        "Videos",
        " videos ",
        "",
        "../up",
        "_hidden",
        "007",
        "a=b%20*",
        "é",
    ]
    files = [
        (file_id, name, timestamp_at(), "[{}]")
        for file_id, name in enumerate(feed_names)
    ]
    archive = str(write_archive(tmp_path, {"collector_files": files}))
    published_df = queries.route_collector_files(spark, archive)
    assert_rows_equal(published_df.select("file_id", "feed"), enumerate(feed_names))


def test_lake_records_round_trip_through_topic(spark, archive):
    published_df = queries.publish_lake_records(spark, archive)
    source_df = read_table(spark, archive, "videos_raw").drop("fetched_at", "landed_at")
    assert_rows_equal(published_df.drop("message"), source_df)
    for row in published_df.collect():
        assert "\n" not in row.message
        assert json.loads(row.message) == {
            name: row[name] for name in schemas.VIDEO_RECORD.names
        }


def test_incremental_routing_stores_and_publishes_each_file_once(spark, awkward, space):
    files_df = read_table(spark, str(awkward), "collector_files")
    collector_files.route_files(
        files_df.filter("file_id < 20"), space.lake, space.broker
    )
    with pytest.raises(Outage):
        failing_broker = UnreachableBroker(spark, space.root)
        collector_files.route_files(
            files_df.filter("file_id < 40"), space.lake, failing_broker
        )
    for _ in range(2):
        collector_files.route_files(files_df, space.lake, space.broker)

    contents = {
        (file.file_id, file.feed): parse_file_objects(file.body)
        for file in files_df.collect()
    }
    for feed in (VIDEOS, TRENDING, POSTS):
        expected_count = sum(
            len(objects or ())
            for (_, name), objects in contents.items()
            if name == feed
        )
        assert space.broker.replay_topic(feed).count() == expected_count
        stored_df = read_json(
            spark, space.lake.raw(feed), schemas.string_struct("likes")
        )
        assert len(stored_df.collect()) == expected_count
    quarantined_df = read_parquet(
        spark, space.lake.quarantine(collector_files.UNROUTED_FILES)
    )
    invalid_ids = [
        file_id for (file_id, _), objects in contents.items() if objects is None
    ]
    assert_rows_equal(
        quarantined_df.select(*files_df.columns),
        files_df.filter(col("file_id").isin(invalid_ids)),
    )

    feeds.VIDEO_JOB.run(spark, space.lake, space.warehouse, ["clean"])
    cleaned_df = read_parquet(spark, space.lake.cleaned(VIDEOS))
    assert_rows_equal(cleaned_df, queries.clean_video_files(spark, str(awkward)))


def test_ingestion_retries_are_idempotent(spark, awkward, space):
    responses_df = read_table(spark, str(awkward), "trending_responses")
    with pytest.raises(Outage):
        failing_broker = UnreachableBroker(spark, space.root)
        collection.ingest_trending_videos(
            responses_df.filter("response_id < 20"), space.lake, failing_broker
        )
    with pytest.raises(ValueError, match="not yet delivered"):
        next_batch_df = responses_df.filter("response_id >= 20")
        collection.ingest_trending_videos(next_batch_df, space.lake, space.broker)
    for _ in range(2):
        collection.ingest_trending_videos(responses_df, space.lake, space.broker)

    expected_df = steps.chart_entries(spark, str(awkward)).select("response_id", "slot")
    landed_df = read_json(spark, space.lake.raw(TRENDING), schemas.TRENDING_RAW)
    assert_rows_equal(landed_df.select("batch_id", "slot"), expected_df)
    keys = [
        json.loads(message.key)
        for message in space.broker.replay_topic(TRENDING).collect()
    ]
    assert_rows_equal(expected_df, [(key["batch_id"], key["slot"]) for key in keys])


def test_responses_without_posts_write_no_json_files(spark, space, tmp_path):
    empty_responses = [
        (1, timestamp_at(), "a", []),
        (2, timestamp_at(), "a", None),
        (3, timestamp_at(), "a", [None]),
    ]
    collection.ingest_posts(
        create_df(spark, schemas.POST_RESPONSES, empty_responses), space.lake
    )
    assert not list(tmp_path.rglob("*.json"))


def test_post_files_from_drop_folder_are_merged_or_quarantined(spark, space, tmp_path):
    post = {
        "created_at": "2025-03-03 00:00:00",
        "text": "é\n",
        "likes": 1,
        "retweets": "2",
    }
    invalid_post = post | {"created_at": "2025-02-30 00:00:00"}
    folder = tmp_path / "drop" / POSTS
    folder.mkdir(parents=True)
    (folder / "a.json").write_text(
        json.dumps([post, invalid_post, post | {"likes": 9}], indent=4)
    )
    (folder / "cut.json").write_text(json.dumps([post, post])[:-9])
    (folder / "binary.json").write_bytes(b'["\xff"]')

    files_df = collector_files.read_collector_files(spark, str(tmp_path / "drop"))
    collector_files.load_post_output(files_df, space.lake, space.warehouse)
    assert_rows_equal(
        space.warehouse.read(collector_files.POSTS_TABLE),
        [(timestamp_at(), "é\n", 9, None, 2)],
    )
    quarantined_posts_df = read_parquet(
        spark, space.lake.quarantine(collector_files.INVALID_POSTS)
    )
    assert rows(quarantined_posts_df.select("slot", "created_at")) == [
        (2, invalid_post["created_at"])
    ]
    quarantined_files_df = read_parquet(spark, space.lake.quarantine("posts_files"))
    file_names_df = quarantined_files_df.select(substring_index("file_id", "/", -1))
    assert rows(file_names_df) == [("binary.json",), ("cut.json",)]


def expected_import(line_id, line):
    """Return the expected import row for a line, using Python's CSV reader as the reference."""

    def make_rejected_row(status):
        return (line_id, status, *[None] * 7)

    if not line:
        return make_rejected_row("blank")
    if line == ",".join(listing_import.EXPORT_FIELDS.names):
        return make_rejected_row("header")
    try:
        fields = [field or None for field in next(csv.reader([line], strict=True))]
    except csv.Error:
        return make_rejected_row("malformed")
    if len(fields) != 7:
        return make_rejected_row("malformed")
    number_pattern = re.compile(r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?", re.ASCII)
    if not all(number_pattern.fullmatch(field) for field in fields[5:] if field):
        return make_rejected_row("bad_number")
    return (
        line_id,
        "ok",
        *fields[:5],
        *(field and float(field) for field in fields[5:]),
    )


def test_sample_line_import_matches_python_csv_reader(spark, data_dir):
    archive = str(data_dir / "sf0.01")
    expected = [
        expected_import(*row)
        for row in rows(read_table(spark, archive, "listing_lines"))
    ]
    assert_rows_equal(queries.import_listing_csv(spark, archive), expected)


def test_malformed_line_import_matches_python_csv_reader(spark, tmp_path):
    rng = Random(8)
    valid_fields = [
        "a",
        " b ",
        "",
        '""',
        '"x,y"',
        '"a""b"',
        '""""',
        'a"b',
        "\\",
        '"\\"',
        "é" * 9000,
    ]
    malformed_fields = ['"open', '"a"b', '"a" ']
    numeric_fields = ["1", "-2.5e3", '"7"', "", "1", "", " 1", "1d", "NaN", "١"]

    def generate_line():
        text_fields = rng.choices(
            valid_fields * 6 + malformed_fields, k=rng.choice([4, 5, 5, 5, 6])
        )
        return ",".join(text_fields + rng.choices(numeric_fields, k=2))

    header = ",".join(listing_import.EXPORT_FIELDS.names)
    lines = list(
        enumerate(
            [None, "", " ", ",,,,,,", header, *(generate_line() for _ in range(500))]
        )
    )
    archive = write_archive(tmp_path, {"listing_lines": lines})
    expected = [expected_import(*line) for line in lines]
    assert len({row[1] for row in expected}) == 5
    assert_rows_equal(queries.import_listing_csv(spark, str(archive)), expected)


def test_quarantined_lines_preserve_raw_text(spark, space):
    lines = [(1, "u,t,c,l,a,1,2"), (2, 'u,"t,c'), (3, "u,t,c,l,a,cheap,2")]
    listing_import.import_lines(
        create_df(spark, schemas.LISTING_LINES, lines), space.lake
    )
    quarantined_df = read_parquet(
        spark, space.lake.quarantine(listing_import.IMPORTED_LINES)
    )
    assert rows(quarantined_df) == [(*lines[1], "malformed"), (*lines[2], "bad_number")]
