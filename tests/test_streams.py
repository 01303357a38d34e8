"""Streaming results are independent of arrival order, micro-batch boundaries and failures."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    timestamp_at,
    create_df,
    rows,
    settings,
)
from trendweir.drills import Fault, Outage, UnreliableWarehouse
from trendweir.schemas import MESSAGE
from trendweir.sources.archive import stream_table
from trendweir.sources.tables import AppendOnlyTable
from trendweir.streaming import aggregates, enrichment, loads, queries, spells
from trendweir.streaming.jobs import AppendJob

VIDEOS = "video_messages"
TRENDING = "trending_messages"
FILES = "collector_files"

# (job, query whose equivalent SQL defines the expected output, source tables)
JOBS = [
    (loads.ENGAGEMENT_LOAD, queries.video_engagement_stream, [VIDEOS]),
    (loads.TRENDING_LOAD, queries.trending_feed_stream, [TRENDING]),
    (aggregates.CURRENT_VIDEOS, queries.merge_video_streams, [VIDEOS, TRENDING]),
    (aggregates.AUTHOR_TOTALS, queries.author_totals_stream, [VIDEOS]),
    (aggregates.CATEGORY_WINDOWS, queries.category_window_stream, [TRENDING]),
    (aggregates.DISTINCT_VIDEOS, queries.video_dedup_stream, [VIDEOS]),
    (aggregates.VIEW_MILESTONES, queries.view_milestone_stream, [VIDEOS]),
    (aggregates.COLLECTOR_HEALTH, queries.collector_health_stream, [FILES]),
    (spells.TRENDING_SESSIONS, queries.trending_session_stream, [TRENDING]),
    (
        enrichment.TRENDING_ENRICHMENT,
        queries.search_trending_join_stream,
        [VIDEOS, TRENDING],
    ),
]


class StreamHarness:
    """Writes files to an archive one at a time and restarts a streaming job to process them."""

    def __init__(self, workspace, job, table_names):
        self.space, self.job = workspace, job
        self.folders = {
            name: Path(workspace.root) / f"{name}.parquet" for name in table_names
        }
        for folder in self.folders.values():
            folder.mkdir()
        self.received = 0

    def receive(self, table_name, records):
        self.received += 1
        pq.write_table(records, self.folders[table_name] / f"{self.received}.parquet")

    def send(self, table_name, hours, **payload):
        message = (
            self.received,
            0,
            timestamp_at(hours),
            json.dumps({"video_id": "v"} | payload).encode(),
        )
        self.receive(table_name, create_arrow_table(MESSAGE, [message]))

    def source(self):
        streams = [
            stream_table(self.space.spark, self.space.root, name)
            for name in self.folders
        ]
        return aggregates.combine_sources(streams)

    def run(self):
        self.job.run(self.source(), self.space.warehouse, self.space.checkpoints)
        return self.job.result(self.space.warehouse)

    def fail(self, failure_mode, table=None):
        warehouse = UnreliableWarehouse(
            self.space.warehouse, table or self.job.table, failure_mode
        )
        with pytest.raises(StreamingQueryException, match="Outage"):
            self.job.run(self.source(), warehouse, self.space.checkpoints)


def test_each_message_is_accepted_or_rejected_exactly_once(spark, space, awkward):
    messages = pq.read_table(awkward / f"{VIDEOS}.parquet")
    harness = StreamHarness(space, loads.VIDEO_QUARANTINE, [VIDEOS])
    harness.receive(VIDEOS, messages)
    harness.fail(Fault.AFTER_WRITE, loads.ACCEPTED_TABLE)
    rejected_by_id = dict(rows(harness.run().select("message_id", "value")))

    accepted_df = space.warehouse.read(loads.ACCEPTED_TABLE)
    expected_df = loads.video_engagement(
        spark.createDataFrame(messages), keep=["message_id"]
    )
    assert_rows_equal(accepted_df, expected_df)
    accepted_ids = {row[0] for row in rows(accepted_df)}
    assert rejected_by_id == {
        row[0]: row[3] for row in rows(messages) if row[0] not in accepted_ids
    }


def test_late_messages_update_then_retract_milestone_alert(space):
    harness = StreamHarness(space, aggregates.VIEW_MILESTONES, [VIDEOS])
    harness.send(VIDEOS, 1, views="500")
    harness.send(VIDEOS, 5, views="20000")
    assert_rows_equal(
        harness.run(),
        [("v", 1000, timestamp_at(5), 20000), ("v", 10000, timestamp_at(5), 20000)],
    )
    harness.send(VIDEOS, 3, views=1000)
    assert_rows_equal(
        harness.run(),
        [("v", 1000, timestamp_at(3), 1000), ("v", 10000, timestamp_at(5), 20000)],
    )
    harness.send(VIDEOS, 0, views="2000")
    assert_rows_equal(harness.run(), [("v", 10000, timestamp_at(5), 20000)])


def test_late_message_merges_two_sessions(space):
    harness = StreamHarness(space, spells.TRENDING_SESSIONS, [TRENDING])
    harness.send(TRENDING, 0, views=7)
    harness.send(TRENDING, 48)
    assert_rows_equal(
        harness.run(),
        [
            ("v", timestamp_at(0), timestamp_at(0), 1, 7),
            ("v", timestamp_at(48), timestamp_at(48), 1, None),
        ],
    )
    harness.send(TRENDING, 24, views=3)
    assert_rows_equal(harness.run(), [("v", timestamp_at(0), timestamp_at(48), 3, 7)])


def test_late_video_message_enriches_existing_trending_message(space):
    harness = StreamHarness(space, enrichment.TRENDING_ENRICHMENT, [VIDEOS, TRENDING])
    harness.send(TRENDING, 24, views=50)
    harness.send(VIDEOS, -0.001, views=1, author="too old")
    assert rows(harness.run()) == [(0, "v", 50, None, None, None)]
    harness.send(VIDEOS, 0, views=20, author="just in time")
    assert rows(harness.run()) == [(0, "v", 50, 2, "just in time", 30)]
    harness.send(VIDEOS, 1, views="N/A")
    assert rows(harness.run()) == [(0, "v", 50, 2, "just in time", 30)]


def test_downstream_job_can_stream_deduplicated_records(spark, space):
    harness = StreamHarness(space, aggregates.DISTINCT_VIDEOS, [VIDEOS])
    downstream_job = AppendJob("followed", lambda df: df.select("views"))
    for views in ("7", "007", 8):
        harness.send(VIDEOS, 0, title="t", author="a", views=views, likes=0, comments=0)
        reader = spark.readStream.schema(harness.run().schema)
        deduplicated_df = reader.parquet(f"{space.warehouse.path}/{harness.job.table}")
        downstream_job.run(deduplicated_df, space.warehouse, space.checkpoints)
    assert rows(downstream_job.result(space.warehouse)) == [(7,), (8,)]


def test_running_stream_processes_new_messages(space):
    harness = StreamHarness(space, aggregates.DISTINCT_VIDEOS, [VIDEOS])
    query = harness.job.start(
        harness.source(), space.warehouse, space.checkpoints, "0 seconds"
    )
    try:
        for views in (1, 1, 2):
            harness.send(
                VIDEOS, 0, title="t", author="a", views=views, likes=0, comments=0
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows(harness.run().select("views")) == [(1,), (2,)]


def test_batches_from_new_checkpoint_are_not_skipped_as_duplicates(space):
    harness = StreamHarness(space, loads.ENGAGEMENT_LOAD, [VIDEOS])
    harness.send(VIDEOS, 0, title="t", author="a", views=0, likes=5, comments=0)
    harness.job.run(harness.source(), space.warehouse, f"{space.root}/elsewhere")
    assert rows(harness.run()) == [("v", "t", "a", 0, 5, 0, None)] * 2


def test_state_store_defaults_to_rocksdb_and_session_conf_is_unchanged(spark, space):
    original_conf = spark.conf.getAll
    harness = StreamHarness(space, aggregates.AUTHOR_TOTALS, [VIDEOS])
    harness.send(VIDEOS, 0, title="t", author="a", views=1, likes=2, comments=3)
    assert_rows_equal(harness.run(), [("a", 1, 1, 2.0, 3, timestamp_at(0))])
    assert len(list(Path(space.checkpoints).glob("*/state/0/*/1.changelog"))) == 8
    assert spark.conf.getAll == original_conf


def test_configured_state_store_provider_is_respected(spark, space):
    provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    harness = StreamHarness(space, aggregates.AUTHOR_TOTALS, [VIDEOS])
    harness.send(VIDEOS, 0, title="t", author="a", views=1, likes=2, comments=3)
    with settings(spark, {"spark.sql.streaming.stateStore.providerClass": provider}):
        harness.run()
    assert list(Path(space.checkpoints).glob("*/state/0/*/1.delta"))


@pytest.mark.parametrize("step", ["propose", "commit"])
def test_retried_publish_is_consumed_exactly_once(spark, space, monkeypatch, step):
    def raise_outage(*_, **__):
        raise Outage("after the files were written")

    def consume_messages():
        consumer = AppendJob("consumed", lambda df: df.select("value"))
        consumer.run(
            space.broker.read_topic("videos"), space.warehouse, space.checkpoints
        )
        return rows(consumer.result(space.warehouse))

    messages_df = create_df(
        spark, "topic string, key string, value string", [("videos", "k", "v")]
    )
    with monkeypatch.context() as patch, pytest.raises(Outage):
        patch.setattr(AppendOnlyTable, step, raise_outage)
        space.broker.publish(messages_df, "only")
    assert len(consume_messages()) == (step == "commit")
    space.broker.publish(messages_df, "only")
    assert consume_messages() == [(b"v",)]
    assert space.broker.replay_topic("videos").count() == 1


def test_nested_checkpoint_location_is_rejected(space):
    harness = StreamHarness(space, loads.ENGAGEMENT_LOAD, [VIDEOS])
    harness.send(VIDEOS, 0)
    harness.run()
    with pytest.raises(ValueError, match="inside the checkpoint"):
        nested_checkpoint = f"{space.checkpoints}/{harness.job.table}"
        loads.TRENDING_LOAD.run(harness.source(), space.warehouse, nested_checkpoint)
