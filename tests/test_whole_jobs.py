"""End-to-end tests from raw files to reports. All input data is synthetic."""

import json

import pytest
from pyspark.errors import PySparkException

from tests.support import assert_rows_equal, timestamp_at, create_df, rows, settings
from trendweir import cli, schemas
from trendweir.drills import Fault, UnreliableWarehouse
from trendweir.plans import (
    collection,
    collector_files,
    compaction,
    listing_import,
    listings,
)
from trendweir.session import DEFAULTS
from trendweir.sources.files import land_raw, read_parquet
from trendweir.sources.lake import VIDEOS
from trendweir.sources.responses import read_responses

FETCH_METADATA = {"fetched_at": "2025-03-03T00:00:00Z"}
HEADER = ",".join(listing_import.EXPORT_FIELDS.names)
MALFORMED_EXPORT = f"""{HEADER}
u,t,A,x,200 m²,1000,1990
u,"unclosed,A,x,200 m²,1000,1990
u,t,A,x,150 m²,1500,

u,t,A,x,100 m²,1,1970
u,t,B,x,on request,1,1980
u,t,B,x,300 m²,cheap,2000
"""


def video(video_id, views):
    snippet = {"title": "T", "channelTitle": "someone"}
    return {
        "id": video_id,
        "snippet": snippet,
        "statistics": {"viewCount": views},
        "etag": "?",
    }


def write_responses(output_dir):
    hits = [{"id": {"videoId": video_id}} for video_id in "ab"]
    post = {"created_at": "2025-03-01T08:15:00.250Z", "text": "hi\n{"}
    responses_by_kind = {
        "searches": [
            {"run_id": 1, "search_term": "cats", "items": [*hits, None]},
            {"run_id": 2, "search_term": "cats", "error": {"code": 403}},
        ],
        "videos": [
            {
                "response_id": 1,
                "run_id": 1,
                "items": [video("a", "5"), video("no hit", "99")],
            },
            {
                "response_id": 2,
                "run_id": 1,
                "items": [video("a", "7"), video("b", "1e3")],
            },
        ],
        "trending": [{"response_id": 1, "chart_id": 1, "items": [video("b", "1")]}],
        "posts": [
            {
                "response_id": n,
                "search_term": "dogs",
                "data": [post | {"public_metrics": metrics}],
            }
            for n, metrics in enumerate([{"like_count": 2}, {"like_count": 3}])
        ],
    }
    for kind, responses in responses_by_kind.items():
        (output_dir / kind).mkdir()
        lines = "\n".join(
            json.dumps(response | FETCH_METADATA) for response in responses
        )
        (output_dir / kind / "all.jsonl").write_text(f"{lines}\nnot json\n")
        (output_dir / kind / "copy.json").write_text(
            json.dumps(responses[0] | FETCH_METADATA, indent=2)
        )


@pytest.fixture
def run(spark, space):
    with settings(spark, DEFAULTS):
        yield lambda command: cli.main(command.replace("~", space.root).split())


def test_builds_reports_from_json_responses_and_csv_export(spark, space, tmp_path, run):
    write_responses(tmp_path)
    (tmp_path / "export.csv").write_text(MALFORMED_EXPORT, encoding="utf-8")
    for _ in range(2):
        run(
            "report-responses --searches ~/searches --videos ~/videos --trending ~/trending"
            " --posts ~/posts --lake ~/lake --warehouse ~/warehouse"
        )
        run(
            "load-faulty-export --input ~/export.csv --quarantine ~/bad --warehouse ~/warehouse"
        )
    run("compact --lake ~/lake --feed videos")
    run("query author_leaderboard --lake ~/lake --warehouse ~/warehouse")

    read_table = space.warehouse.read
    expected_terms = [("cats", 2, 1, 2, 1, 7, 0, 0), ("dogs", 2, 0, 0, 0, 0, 1, 3)]
    assert_rows_equal(read_table("search_terms"), expected_terms)
    assert compaction.read_compacted_records(spark, space.lake, VIDEOS).count() == 3
    assert_rows_equal(
        read_table("author_leaderboard"), [("someone", 1, 7, 1, 1.0, 1.0)]
    )
    rejected_df = read_parquet(spark, space.lake.quarantine("searches_responses"))
    faults_df = rejected_df.filter("file LIKE '%all.jsonl'").select("fault")
    assert rows(faults_df) == [("error",), ("malformed",)]

    skipped_keys = [
        (status, None) for status in ("header", "blank", "malformed", "bad_number")
    ]
    skipped_keys += [("filtered", "A"), ("filtered", "B")]
    expected_audit = [
        ("loaded", "A", 2, 7.5, 1985.0),
        *((*key, 1, None, None) for key in skipped_keys),
    ]
    assert_rows_equal(read_table("listing_export_account"), expected_audit)
    lines = MALFORMED_EXPORT.splitlines()
    quarantined_df = read_parquet(spark, f"{space.root}/bad").filter(
        "file LIKE '%export.csv'"
    )
    assert_rows_equal(
        quarantined_df.drop("file"),
        [(lines[2], "malformed"), (lines[-1], "bad_number")],
    )


@pytest.mark.parametrize("whole_file_bytes", [200, 10**6])
def test_read_responses_handles_json_lines_and_multiline_json(
    spark, tmp_path, whole_file_bytes
):
    def build_json(run_id, indent=None):
        return json.dumps(
            {"run_id": run_id, "items": [{"id": {}}]} | FETCH_METADATA, indent=indent
        )

    (tmp_path / "lines").write_text(
        "\r\n".join(
            [build_json(1), build_json(2)[:-9], "", build_json(3), build_json(4)]
        )
    )
    (tmp_path / "flush").write_text(build_json(5, indent=0))
    (tmp_path / "joined").write_text(
        f"{build_json(6, indent=1)}\n{build_json(7, indent=1)}"
    )
    responses_df = read_responses(
        spark, str(tmp_path), schemas.SEARCH_RESPONSES, whole_file_bytes
    )
    expected = [(None, "malformed"), *((run_id, None) for run_id in (1, 3, 4, 5, 6, 7))]
    assert_rows_equal(responses_df.select("run_id", "fault"), expected)


def test_file_and_response_records_share_raw_zone(spark, space, run):
    body = '[{"video_id": "a", "slot": "its own", "search_term": "its own"}, 7, {}]'
    file_rows = [(1, VIDEOS, timestamp_at(), body), (2, "other", timestamp_at(), body)]
    hit = {"id": {"videoId": "a"}}
    files_df = create_df(spark, schemas.COLLECTOR_FILES, file_rows)
    searches_df = create_df(
        spark, schemas.SEARCH_RESPONSES, [(9, timestamp_at(), "cats", [hit])]
    )
    details_df = create_df(
        spark, schemas.VIDEO_RESPONSES, [(1, 9, timestamp_at(), [{"id": "a"}])]
    )
    for _ in range(2):
        collector_files.route_files(files_df, space.lake, None, feeds=[VIDEOS])
        collection.ingest_search_videos(searches_df, details_df, space.lake)
        run("compact --lake ~/lake --feed videos")
        run("publish --lake ~/lake --feed videos --broker ~/topics --batch refill")

    compacted_df = compaction.read_compacted_records(spark, space.lake, VIDEOS)
    keys = [("file", 1, 1), ("file", 1, 3), ("response", 1, 1)]
    assert_rows_equal(
        compacted_df.select(
            "origin", "batch_id", "slot", "video_id", "search_term", "run_id"
        ),
        [
            (*keys[0], "a", None, None),
            (*keys[1], None, None, None),
            (*keys[2], "a", "cats", 9),
        ],
    )
    published = space.broker.replay_topic(VIDEOS).collect()
    assert (
        sorted(tuple(json.loads(message.key).values()) for message in published) == keys
    )
    quarantined_df = read_parquet(
        spark, space.lake.quarantine(collector_files.UNROUTED_FILES)
    )
    assert_rows_equal(quarantined_df.select("file_id", "body"), [(2, body)])


def test_compaction_fails_on_missing_keys_or_partitions(spark, space):
    space.lake.land(
        create_df(spark, schemas.VIDEOS_RAW, [{"landed_at": timestamp_at()}]),
        VIDEOS,
        "nameless",
    )
    with pytest.raises(PySparkException, match="cannot be compacted"):
        compaction.compact(spark, space.lake, VIDEOS)
    land_raw(spark.range(1), space.lake.raw(VIDEOS), "undated")
    with pytest.raises(ValueError, match="not filed by batch and day"):
        compaction.compact(spark, space.lake, VIDEOS)


def test_single_export_file_is_parsed_once_in_parallel(
    spark, space, tmp_path, run, monkeypatch
):
    partition_counts = []
    original_materialize = listings.materialize

    def materialize_spy(parsed_df):
        partition_counts.append(parsed_df.rdd.getNumPartitions())
        materialized_df = original_materialize(parsed_df)
        export_path.write_text("")
        return materialized_df

    export_path = tmp_path / "export.csv"
    export_path.write_text(
        HEADER + "\n" + 'u,"t, t",A,x,200 m²,1000,\n' * 2000, encoding="utf-8"
    )
    monkeypatch.setattr(listings, "materialize", materialize_spy)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        run(
            "refresh-warehouse --jobs listings --listings ~/export.csv --run-id 1 --lake ~/lake"
            " --warehouse ~/warehouse"
        )
    assert partition_counts == [6]
    assert space.warehouse.read(listings.LARGE_LISTINGS_TABLE).count() == 2000


def test_multiline_record_requires_multiline_option(spark, tmp_path):
    (tmp_path / "export.csv").write_text(f'{HEADER}\nu,"two\nlines",A,x,200,1000,\n')
    with pytest.raises(PySparkException, match="multiline"):
        listings.read_export(spark, str(tmp_path)).collect()
    multiline_df = listings.read_export(spark, str(tmp_path), multiline=True)
    assert [row.title for row in multiline_df.collect()] == ["two\nlines"]


def test_mid_write_failure_preserves_previous_export_load(spark, space, tmp_path):
    (tmp_path / "export.csv").write_text(MALFORMED_EXPORT, encoding="utf-8")
    paths = f"{tmp_path}/export.csv", f"{tmp_path}/bad"
    listing_import.load_export_with_quarantine(spark, *paths, space.warehouse)
    failing_warehouse = UnreliableWarehouse(
        space.warehouse, listings.LARGE_LISTINGS_TABLE, Fault.MID_WRITE
    )
    with pytest.raises(PySparkException, match="Outage"):
        listing_import.load_export_with_quarantine(
            spark, *paths, failing_warehouse, min_area=0
        )
    assert space.warehouse.read(listings.LARGE_LISTINGS_TABLE).count() == 2
