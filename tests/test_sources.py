"""Tests for file I/O, tables, topics and scratch directories."""

import json
from pathlib import Path
from random import Random
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import col, lit, raise_error, sha2, xxhash64
from pyspark.sql.streaming import DataStreamReader

from tests.support import (
    assert_rows_equal,
    timestamp_at,
    create_df,
    get_physical_plan,
    rows,
    settings,
)
from trendweir.operators.joins import LookupTable
from trendweir.schemas import DOUBLE, TEXT, string_struct, struct
from trendweir.sources import files, filesystem, scratch, topics
from trendweir.sources.archive import split_into_time_batches, read_spread, stream_table
from trendweir.sources.lake import object_store_options
from trendweir.sources.tables import AppendOnlyTable, KeyedTable, build_changeset
from trendweir.sources.timelines import DayPartitionedTable


@pytest.fixture
def tricky(spark):
    """Return edge-case values that text formats often corrupt. The strings are random synthetic data."""
    rng = Random(4)
    tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "'",
        "é😀",
        "null",
        "\ufeff",
        "\0",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(600)]
    numbers = [1.5, -0.0, 1e-300, 3e10, float("nan"), float("inf"), float("-inf"), None]
    records = [
        (
            text,
            timestamp_at(n, microseconds=n),
            rng.choice(numbers),
            rng.choice([*texts, None]),
        )
        for n, text in enumerate([*texts, None])
    ]
    return create_df(
        spark, "first string, time timestamp, x double, last string", records
    )


@pytest.mark.usefixtures("foreign_session")
def test_csv_round_trip_preserves_values(spark, tmp_path, tricky):
    files.write_csv(tricky, f"{tmp_path}/csv")
    options = {"multiLine": True, **files.STANDARD_CSV_OPTIONS}
    assert_rows_equal(
        files.read_csv(spark, f"{tmp_path}/csv", tricky.schema, **options), tricky
    )


def test_read_csv_matches_columns_by_name_and_keeps_extra_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b"floor,price_in_USD,country\r\n03,12.5,A\r\n,cheap,B\r\n"
    )
    result_df = files.read_csv(
        spark, str(tmp_path), struct(country=TEXT, price_in_usd=DOUBLE)
    )
    assert result_df.columns == ["floor", "price_in_usd", "country"]
    assert_rows_equal(result_df, [("03", 12.5, "A"), (None, None, "B")])
    assert dict(files.read_csv(spark, str(tmp_path)).dtypes)["floor"] == "int"


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b\n1,2\n")
    (tmp_path / "b.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        files.read_csv(spark, str(tmp_path), string_struct("a", "b")).collect()


@pytest.mark.usefixtures("foreign_session")
def test_land_raw_is_idempotent_and_keeps_earlier_batches(spark, tmp_path, tricky):
    for batch in ("one", "two/../odd name", "one"):
        files.land_raw(tricky, str(tmp_path), batch)
    assert_rows_equal(
        files.read_json(spark, str(tmp_path), tricky.schema), tricky.union(tricky)
    )


@pytest.mark.parametrize(("indent", "file_format"), [(None, "parquet"), (4, "orc")])
def test_json_arrays_convert_to_one_row_per_element(
    spark, tmp_path, indent, file_format
):
    source = tmp_path / "in.json"
    target = str(tmp_path / "out")
    source.write_text(json.dumps([{"a": "x", "n": 1}, {"n": 2}], indent=indent))
    files.convert_records(
        spark, str(source), target, file_format, multiline=bool(indent)
    )
    assert_rows_equal(spark.read.load(target, file_format), [("x", 1), (None, 2)])


def test_write_parquet_overwrites_only_table_directories(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            files.write_parquet(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"

    (tmp_path / "interrupted" / "_temporary").mkdir(parents=True)
    for count in (3, 2):
        files.write_parquet(spark.range(count), f"{tmp_path}/interrupted")
        assert files.read_parquet(spark, f"{tmp_path}/interrupted").count() == count


@pytest.mark.parametrize(("file_count", "is_shuffled"), [(1, True), (8, False)])
def test_read_spread_repartitions_only_tables_with_few_files(
    spark, tmp_path, file_count, is_shuffled
):
    payload = sha2(col("id").cast("string"), 512)
    lines_df = spark.range(30_000, numPartitions=file_count).select("id", payload)
    lines_df.toDF("line_id", "csv_line").write.parquet(
        f"{tmp_path}/listing_lines.parquet"
    )
    result_df = read_spread(spark, str(tmp_path), "listing_lines")
    has_idle_cores = spark.sparkContext.defaultParallelism >= 4
    assert ("Exchange" in get_physical_plan(result_df)) == (
        is_shuffled and has_idle_cores
    )
    assert result_df.count() == 30_000


def test_stream_table_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="video_messages"):
        stream_table(spark, str(tmp_path), "video_messages")


def test_time_batches_cover_every_row_once_in_order(spark):
    df = create_df(
        spark, "time timestamp", [(timestamp_at(hour),) for hour in (0, 0, 1, 4, 8, 9)]
    )
    assert [
        batch_df.count() for batch_df in split_into_time_batches(df, "time").values()
    ] == [3, 1, 2]


def test_append_is_idempotent_per_batch_name(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path))
    batch_names = ["b_2", "a/1 *%=é", "b_2"]
    assert [table.append(spark.range(2), name) for name in batch_names] == [
        True,
        True,
        False,
    ]
    assert table.batches() == batch_names[:2]
    assert rows(table.read()) == [(0,), (0,), (1,), (1,)]


def test_failed_upsert_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(2).withColumn("x", lit("old")), "first")
    failing_df = spark.range(2).withColumn("x", raise_error("stop").cast("string"))
    with pytest.raises(PySparkException):
        table.upsert(failing_df, "second")
    assert rows(table.read()) == [(0, "old"), (1, "old")]
    assert table.upsert(spark.range(1).withColumn("x", lit("new")), "second")
    assert rows(table.read()) == [(0, "new"), (1, "old")]


@pytest.mark.parametrize("bucket_bytes", [1500, 2**20])
def test_keyed_table_matches_reference_dict_across_compactions(
    spark, tmp_path, bucket_bytes
):
    rng, expected = Random(6), {}
    table = KeyedTable(spark, str(tmp_path), ["k"], bucket_bytes)
    keys = ["a", "b", "c", "d", "", None]
    for step in range(8):
        deleted_keys, upserts = rng.sample(keys, 2), dict.fromkeys(
            rng.sample(keys, 3), step
        )
        changeset = build_changeset(
            create_df(spark, "k string", [(key,) for key in deleted_keys]),
            create_df(spark, "k string, x int", upserts.items()),
        )
        assert table.upsert(changeset, f"step {step}")
        assert not table.upsert(changeset, "step 0")
        expected = {
            key: x for key, x in expected.items() if key not in deleted_keys
        } | upserts
        assert_rows_equal(table.read(), expected.items())
    assert len(table.newest()["parts"]) < 6
    key_filter = LookupTable(create_df(spark, "k string", [("a",), (None,)]), ["k"])
    assert_rows_equal(
        table.read(only=key_filter),
        [row for row in expected.items() if row[0] in ("a", None)],
    )


def test_small_batch_prunes_buckets_and_does_not_rewrite_large_files(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], bucket_bytes=40_000)
    table.upsert(spark.range(20_000).withColumn("x", xxhash64("id")), "large")
    large_files = set(table.read().inputFiles())
    for step in range(5):
        table.upsert(create_df(spark, "id long, x long", [(7, step)]), f"small {step}")
    result_df = table.read(
        only=LookupTable(create_df(spark, "id long", [(7,)]), ["id"])
    )
    assert rows(result_df) == [(7, 4)]
    assert large_files <= set(table.read().inputFiles())
    assert (len(large_files), len(large_files & set(result_df.inputFiles()))) == (8, 1)


def test_small_batch_reads_only_nearby_day_partitions(spark, tmp_path):
    table = DayPartitionedTable(spark, str(tmp_path), "time")
    for name, days in {"old": range(9), "new": [4], "newer": [5]}.items():
        table.append(
            create_df(
                spark, "time timestamp", [(timestamp_at(days=day),) for day in days]
            ),
            name,
        )
    nearby_df = table.around("new", days_before=1, days_after=2)
    assert_rows_equal(nearby_df, [(timestamp_at(days=day),) for day in (3, 4, 4, 5, 6)])
    assert len(nearby_df.inputFiles()) == 5


def test_append_cost_is_independent_of_commit_history(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path))

    def measure_append_cost(batch):
        listed, list_names = [], filesystem.names
        with patch.object(
            filesystem,
            "names",
            lambda *args: listed.extend(list_names(*args)) or list_names(*args),
        ):
            with patch.object(
                filesystem, "resolve", wraps=filesystem.resolve
            ) as resolve_spy:
                table.append(spark.range(1), batch)
        return len(listed), resolve_spy.call_count

    table.append(spark.range(1), "first")
    baseline_cost = measure_append_cost("early")
    for number in range(100):
        table.propose(f"filler {number}")
        table.commit()
    assert measure_append_cost("late") == baseline_cost


def test_interrupted_move_resumes_without_losing_files(spark, tmp_path):
    for path in ("from/day=1/b", "from/day=2/c", "to/day=1/a"):
        filesystem.touch(spark, f"{tmp_path}/{path}")
    filesystem.move(spark, f"{tmp_path}/from", f"{tmp_path}/to")
    actual_paths = sorted(
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/*/[abc]")
    )
    assert actual_paths == ["to/day=1/a", "to/day=1/b", "to/day=2/c"]


def test_highly_compressed_lookup_with_many_rows_is_not_broadcast(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert not LookupTable(
            spark.range(50_000).select(lit(1).alias("key")), ["key"]
        ).is_small


def test_file_backed_topic_assigns_message_ids_and_skips_duplicate_batches(
    spark, space
):
    df = create_df(spark, "id int, title string", [(1, 'é\n"'), (2, None)])
    for topic, batch in (
        ("videos", "a"),
        ("other", "b"),
        ("videos", "c"),
        ("videos", "a"),
    ):
        topics.publish_records(df, space.broker, topic, batch, key=["id"])
    messages = space.broker.replay_topic("videos").orderBy("message_id").collect()
    assert len({message.message_id for message in messages}) == 4
    assert [(json.loads(m.key), json.loads(m.value)) for m in messages] == 2 * [
        ({"id": 1}, {"title": 'é\n"'}),
        ({"id": 2}, {"title": None}),
    ]


def test_kafka_reads_from_earliest_offset(spark):
    broker = topics.open_broker(
        spark, "kafka://a:9092,b:9092", {"kafka.security.protocol": "SSL"}
    )
    assert broker.subscription("videos", batch_limit=500) == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "videos",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }


def test_kafka_round_trip_uses_connector_schema(spark, monkeypatch):
    # The Kafka connector is not installed, so stub save() and load() with an in-memory loopback.
    published_dfs = []

    def fake_save(writer, **options):
        assert options == {"format": "kafka", "kafka.bootstrap.servers": "a:9092"}
        published_dfs.append(writer._df)

    def fake_load(_, **options):
        metadata = {
            "partition": lit(0),
            "offset": lit(0),
            "timestamp": lit(timestamp_at()),
        }
        return (
            published_dfs[0]
            .filter(col("topic") == options["subscribe"])
            .withColumns(metadata)
        )

    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    for reader in (DataFrameReader, DataStreamReader):
        monkeypatch.setattr(reader, "load", fake_load)
    broker = topics.open_broker(spark, "kafka://a:9092")
    topics.publish_records(
        create_df(spark, "id int, t string", [(1, "x")]), broker, "a", "b", ["id"]
    )
    for received_df in (broker.read_topic("a"), broker.replay_topic("a")):
        assert_rows_equal(
            received_df, [(0, 0, timestamp_at(), '{"t":"x"}', '{"id":1}')]
        )


def test_kafka_message_ids_are_unique_and_increase_within_partition(spark):
    positions = [(0, 0), (1, 0), (0, 1), (1, 2**40)]
    schema = "partition int, offset long, timestamp timestamp, key binary, value binary"
    kafka_df = create_df(
        spark,
        schema,
        [(*position, timestamp_at(), None, b"{}") for position in positions],
    )
    ids = [message.message_id for message in topics.from_kafka(kafka_df).collect()]
    assert ids == sorted(set(ids))


def test_object_store_options_use_path_style_access():
    # The access key and secret are dummy test values.
    assert object_store_options("http://store.example", "a-key", "a-secret") == {
        "spark.hadoop.fs.s3a.endpoint": "http://store.example",
        "spark.hadoop.fs.s3a.access.key": "a-key",
        "spark.hadoop.fs.s3a.secret.key": "a-secret",
        "spark.hadoop.fs.s3a.path.style.access": "true",
    }


def test_scratch_scope_cleans_up_only_its_own_directories(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_path = scratch.new_scratch_path(spark, "test")
        scratch.materialize(spark.range(3), scoped_path)
        assert filesystem.exists(spark, scoped_path)
    assert not filesystem.exists(spark, scoped_path)
    assert outer_df.count() == 3


def test_scratch_path_is_under_checkpoint_dir(spark):
    scratch_path = Path(scratch.new_scratch_path(spark, "test"))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_path.is_relative_to(checkpoint_dir)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "test")
