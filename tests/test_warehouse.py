"""Tests that the folder and JDBC warehouse backends behave consistently.

The JDBC tests use Derby, which ships with Spark, as an embedded in-memory database.
"""

import uuid

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, spark_partition_id

from tests.support import assert_rows_equal, create_df, rows, run_sql
from trendweir.drills import Outage
from trendweir.plans import listings, queries
from trendweir.sources import jdbc
from trendweir.sources.archive import read_table, stream_table
from trendweir.sources.files import write_csv
from trendweir.sources.tables import SnapshotTable, build_changeset
from trendweir.sources.warehouse import open_warehouse, require_folder
from trendweir.sql_twins import build_equivalent_sql
from trendweir.streaming.aggregates import CURRENT_VIDEOS, union_topics
from trendweir.streaming.loads import ENGAGEMENT_LOAD, video_engagement
from trendweir.streaming.queries import merge_video_streams

SCHEMA = "id int, text string"


@pytest.fixture
def database(spark):
    return open_warehouse(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


@pytest.fixture(params=["folder", "database"])
def warehouse(request, space):
    return (
        space.warehouse
        if request.param == "folder"
        else request.getfixturevalue("database")
    )


def test_replace_overwrites_rows_and_schema(spark, warehouse):
    warehouse.replace("things", create_df(spark, "old double", [(1.0,)]))
    warehouse.replace("things", create_df(spark, SCHEMA, [(1, "é😀\n'"), (2, None)]))
    assert rows(warehouse.read("things")) == [(1, "é😀\n'"), (2, None)]


def test_opening_replaced_folder_table_triggers_no_spark_job(spark, space):
    space.warehouse.replace("things", create_df(spark, SCHEMA, [(1, "a")]))
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    initial_job_count = scheduler.numTotalJobs()
    assert space.warehouse.read("things").columns == ["id", "text"]
    assert scheduler.numTotalJobs() == initial_job_count


@pytest.mark.parametrize(
    "records", [[], [(None, None, None), *[(1, ["", None], {"a": 1.5})] * 2]]
)
def test_snapshot_reads_match_with_logged_and_inferred_schema(spark, space, records):
    df = create_df(
        spark, "id int, tags array<string>, `a.b` struct<a: double>", records
    )
    df = df.withColumn("never_null", lit(1).cast("decimal(28,0)"))
    table = SnapshotTable(spark, f"{space.root}/things")
    table.propose(table.write(df, "version"))
    table.commit()
    inferred_df = table.read()
    table.replace(df)
    assert table.read().schema == inferred_df.schema
    assert rows(table.read()) == rows(inferred_df) == rows(df)


def test_mid_write_replace_failure_preserves_previous_rows(spark, warehouse):
    warehouse.replace("things", create_df(spark, SCHEMA, [(1, "old")]))
    with pytest.raises(PySparkException, match="Outage"):
        warehouse.replace("things", Outage.amid(create_df(spark, SCHEMA, [(2, "new")])))
    assert rows(warehouse.read("things")) == [(1, "old")]


def test_append_is_idempotent_per_table_and_batch(spark, warehouse):
    batch_df = create_df(spark, SCHEMA, [(1, "a"), (1, "a")])
    assert [warehouse.append("things", batch_df, batch_id) for batch_id in "aba"] == [
        True,
        True,
        False,
    ]
    assert warehouse.append("others", batch_df, "a")
    assert rows(warehouse.read("things")) == [(1, "a")] * 4


def test_upsert_inserts_updates_and_deletes(spark, warehouse):
    initial_df = create_df(
        spark, SCHEMA, [(1, "kept"), (2, "old"), (3, "deleted"), (None, "old")]
    )
    changes_df = build_changeset(
        create_df(spark, "id int", [(2,), (3,)]),
        create_df(spark, SCHEMA, [(2, "new"), (4, None), (None, "new")]),
    )
    for batch_id, df in (
        ("first", initial_df),
        ("second", changes_df),
        ("first", initial_df),
    ):
        warehouse.upsert("things", df, ["id"], batch_id)
    expected = [(1, "kept"), (2, "new"), (4, None), (None, "new")]
    assert_rows_equal(warehouse.read("things", ["id"]), expected)


def test_failed_transaction_rolls_back_rows_and_ledger_entry(spark, database):
    database.upsert("things", create_df(spark, SCHEMA, [(1, "old")]), ["id"], "first")
    # The batch ID is too long for the ledger, so that insert fails after the rows are merged.
    with pytest.raises(Py4JJavaError):
        database.upsert(
            "things", create_df(spark, SCHEMA, [(1, "new")]), ["id"], "x" * 300
        )
    assert rows(database.read("things")) == [(1, "old")]
    assert rows(database.read(jdbc.LEDGER_TABLE)) == [("things", "first")]


def test_duplicate_rows_from_task_retry_fail_the_load(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(writer, url, table, mode, properties):
        original_jdbc(writer, url, table, mode, properties)
        original_jdbc(writer, url, table, "append", properties)

    batch_df = create_df(spark, SCHEMA, [(1, "a")])
    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "jdbc", write_twice)
        with pytest.raises(jdbc.IncompleteLoadError):
            database.append("things", batch_df, "first")
    assert database.append("things", batch_df, "first")
    assert rows(database.read("things")) == [(1, "a")]


def test_jdbc_read_is_partitioned(spark, database):
    records = [(row_id, "a") for row_id in (None, *range(-20, 20))]
    database.replace("things", create_df(spark, SCHEMA, records))
    assert_rows_equal(database.read("things"), records)
    assert database.read("things").select(spark_partition_id()).distinct().count() > 10


def test_sql_injection_in_table_name_is_rejected(spark, database):
    with pytest.raises(ValueError, match="table name"):
        database.replace("things; DROP TABLE others", spark.range(1))


def test_require_folder_rejects_jdbc_warehouse(database):
    with pytest.raises(ValueError, match="folder"):
        require_folder(database)


def test_stream_appends_to_jdbc_warehouse(spark, awkward, space, database):
    for _ in range(2):
        messages_df = stream_table(spark, str(awkward), "video_messages")
        ENGAGEMENT_LOAD.run(messages_df, database, space.checkpoints)
    expected_df = video_engagement(read_table(spark, str(awkward), "video_messages"))
    assert_rows_equal(ENGAGEMENT_LOAD.result(database), expected_df)


def test_stream_upserts_into_jdbc_warehouse(spark, awkward, space, database):
    # Strings map to CLOB by default, which Derby cannot compare.
    database.properties["createTableColumnTypes"] = "video_id VARCHAR(100)"
    streams = (
        stream_table(spark, str(awkward), f"{n}_messages")
        for n in ("video", "trending")
    )
    CURRENT_VIDEOS.run(union_topics(*streams), database, space.checkpoints)
    assert_rows_equal(
        CURRENT_VIDEOS.result(database),
        run_sql(build_equivalent_sql(merge_video_streams), awkward),
    )
