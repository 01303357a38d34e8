"""End-to-end CLI tests, from collector output to warehouse tables."""

import json

import pytest

from tests.support import assert_rows_equal, run_sql, settings
from trendweir import cli
from trendweir.catalog import QUERIES
from trendweir.plans import compaction
from trendweir.session import DEFAULTS
from trendweir.sources.archive import read_table
from trendweir.sources.files import write_csv
from trendweir.sources.warehouse import JdbcWarehouse
from trendweir.sql_twins import build_equivalent_sql


@pytest.fixture
def archive(data_dir):
    return data_dir / "sf0.001"


@pytest.fixture
def run(spark, space, archive):
    """Yield a CLI runner that fills placeholders such as {lake} and {archive} with test paths."""
    placeholders = {
        "archive": archive,
        "root": space.root,
        "files": f"--input={archive}/collector_files.parquet",
        "videos": f"--input={archive}/videos_raw.parquet",
        "lake": f"--lake={space.lake.root}",
        "warehouse": f"--warehouse={space.warehouse.path}",
        "broker": f"--broker={space.root}/topics",
        "checkpoints": f"--checkpoints={space.checkpoints}",
    }
    with settings(spark, DEFAULTS):
        yield lambda command: cli.main(
            [arg.format(**placeholders) for arg in command.split()]
        )


def test_responses_load_into_warehouse_via_lake_and_topic(spark, space, run):
    run("collect-trending --input {archive}/trending_responses.parquet {lake} {broker}")
    run("batch trending {lake} {warehouse} --stages clean transform")
    run("batch trending {lake} {warehouse} --stages load")
    run("stream trending_feed {broker} {warehouse} {checkpoints} --batch-limit 5")
    batch_df = space.warehouse.read("labelled_trending")
    streamed_df = space.warehouse.read("trending_feed").drop("video_id")
    assert streamed_df.count() > 0
    assert streamed_df.exceptAll(batch_df).isEmpty()

    message_count = space.broker.replay_topic("trending").count()
    run("compact {lake} --feed trending")
    run("convert {lake} --feed trending --format orc")
    run("publish {lake} --feed trending {broker} --batch refill")
    assert (
        compaction.read_compacted_records(spark, space.lake, "trending").count()
        == message_count
    )
    assert spark.read.orc(space.lake.converted("trending")).count() == message_count
    assert space.broker.replay_topic("trending").count() == 2 * message_count


def test_refresh_loads_routed_and_collected_data(spark, space, archive, run):
    write_csv(read_table(spark, str(archive), "listings_raw"), space.export)
    run("route-files {files} {lake} {broker}")
    run(
        "collect-videos --input {archive}/video_responses.parquet"
        " --searches {archive}/search_responses.parquet {lake} {broker}"
    )
    run(
        "refresh-warehouse {lake} {warehouse} --run-id 1 --listings {root}/export --multiline"
    )
    run("replay {broker} {warehouse}")
    run("stream video_state {broker} {warehouse} {checkpoints}")
    for table in ("author_totals", "labelled_trending", "video_engagement_backfill"):
        assert space.warehouse.read(table).count() > 0
    assert space.warehouse.read("video_state", ["video_id"]).count() > 0
    expected = run_sql(build_equivalent_sql(QUERIES["country_prices"]), archive)
    assert_rows_equal(space.warehouse.read("country_prices"), expected)

    run("load-listings --input {root}/export {warehouse} --min-area 1e9 --multiline")
    assert space.warehouse.read("large_listings").isEmpty()


@pytest.mark.parametrize(
    ("line", "output"),
    [
        ("clean-video-files {files} {lake}", "lake/cleaned"),
        ("convert-trending-files {files} {lake} --format orc", "lake/converted"),
        ("load-post-files {files} {lake} {warehouse}", "warehouse"),
        (
            "import-listing-lines --input {archive}/listing_lines.parquet {lake}",
            "lake/cleaned",
        ),
        ("collect-posts --input {archive}/post_responses.parquet {lake}", "lake/raw"),
        ("apply current_videos {videos} {warehouse} --delivery first", "warehouse"),
        (
            "stream collector_health --archive {archive} {warehouse} {checkpoints}",
            "warehouse",
        ),
        ("query view_forecast --archive {archive} --model-path {root}/model", "model"),
    ],
)
def test_command_writes_output(run, tmp_path, line, output):
    run(line)
    assert list((tmp_path / output).rglob("part-*"))


def test_credentials_are_passed_to_database(spark, archive, run, tmp_path):
    # These are dummy credentials. Derby gives each user a separate schema.
    credentials = {"user": "analyst", "password": "not-a-real-password"}
    (tmp_path / "login.json").write_text(json.dumps({"warehouse": credentials}))
    url = "jdbc:derby:memory:command_line;create=true"
    run(
        "query median_year --archive {archive} --credentials {root}/login.json --warehouse "
        + url
    )
    stored_df = JdbcWarehouse(spark, url).read("analyst.median_year")
    assert_rows_equal(
        stored_df, run_sql(build_equivalent_sql(QUERIES["median_year"]), archive)
    )


def test_query_without_warehouse_prints_results(run, capsys):
    run("query author_totals --archive {archive}")
    assert "total_views" in capsys.readouterr().out
