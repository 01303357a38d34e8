"""Tests that shards contain every row exactly once, in Fisher-Yates shuffle order."""

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import col, collect_list, lit, sort_array

from tests.llm.corpora import (
    create_documents_df,
    edge_case_documents,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, create_df, get_physical_plan, rows
from trendweir.llm.sharding import (
    fisher_yates,
    shuffle_into_shards,
    swap_target,
    write_shards,
)


def make_skewed_documents(spark, count):
    """Build a DataFrame in which a third of the documents have identical text."""
    return create_documents_df(
        spark, [(n, f"text {n if n % 3 else 0}") for n in range(count)]
    )


def test_fisher_yates_matches_sequential_algorithm(spark):
    buckets_df = create_df(
        spark, "bucket long, count long", enumerate([1, 2, 3, 50, 3000])
    )
    for bucket, count, positions in fisher_yates(buckets_df, seed=5).collect():
        target = swap_target(5, lit(bucket).cast("long"), col("id").cast("int"))
        records = list(range(count))
        for step, (swap_index,) in enumerate(
            spark.range(count).select(target).collect()
        ):
            records[step], records[swap_index] = records[swap_index], records[step]
        assert [records[position] for position in positions] == list(range(count))


def test_permutations_are_uniformly_distributed(spark):
    buckets_df = spark.range(4800).select(
        col("id").alias("bucket"), lit(4).alias("count")
    )
    counts = [
        count
        for _, count in fisher_yates(buckets_df, 0).groupBy("places").count().collect()
    ]
    assert len(counts) == 24
    assert sum((count - 200) ** 2 / 200 for count in counts) < 50


def test_written_shards_contain_each_row_once_in_contiguous_slots(spark, tmp_path):
    docs_df = with_clashing_columns(
        make_skewed_documents(spark, 500).union(
            create_documents_df(spark, edge_case_documents())
        )
    )
    sharded_df = shuffle_into_shards(
        docs_df.withColumn("slot", lit("old")), 7, bucket_bytes=20_000
    )
    stored_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert_rows_equal(stored_df.drop("shard", "slot"), docs_df)

    slots_by_shard = dict(
        stored_df.groupBy("shard").agg(sort_array(collect_list("slot"))).collect()
    )
    assert sorted(slots_by_shard) == list(range(7))
    assert all(
        slots in (list(range(74)), list(range(75))) for slots in slots_by_shard.values()
    )
    for file in (tmp_path / "shards").glob("shard=*/*.parquet"):
        file_slots = pq.ParquetFile(file).read(["slot"])["slot"].to_pylist()
        assert file_slots == sorted(file_slots)


def test_shuffle_order_depends_only_on_seed(spark):
    def get_shuffle_order(df, seed):
        return rows(
            shuffle_into_shards(df, 1, seed, bucket_bytes=8).select("doc_id", "slot")
        )

    docs_df = make_skewed_documents(spark, 2000)
    baseline = get_shuffle_order(docs_df, 1)
    assert (
        baseline
        == get_shuffle_order(docs_df.repartition(3), 1)
        != get_shuffle_order(docs_df, 2)
    )
    assert sorted(slot for _, slot in baseline) == list(range(2000))
    assert abs(np.corrcoef(np.array(baseline).T)[0, 1]) < 0.08


def test_handles_fewer_rows_than_shards_and_empty_input(spark, tmp_path):
    sharded_df = shuffle_into_shards(make_skewed_documents(spark, 3), 24)
    assert (
        sharded_df.filter("slot = 0 AND shard < 24").select("shard").distinct().count()
        == 3
    )
    assert "Python" not in get_physical_plan(sharded_df)
    assert_rows_equal(
        write_shards(
            shuffle_into_shards(make_skewed_documents(spark, 0), 24),
            str(tmp_path / "no"),
        ),
        [],
    )
