"""Seeded two-pass global shuffle of a corpus into shards, without Python UDFs.

The first pass hash-partitions the records into buckets that fit in memory. The second applies a
Fisher-Yates shuffle to each bucket and writes it. Concatenating the buckets gives a uniform
permutation of the corpus (Rao 1961, Sandelius 1962), which is split into equal contiguous shards.
Records are shuffled between executors once. Only rows with the same key must share a bucket, so a
large source or a heavily duplicated text does not cause skew.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    lead,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from trendweir.llm.blocks import estimate_document_bytes
from trendweir.sources.scratch import materialize

BUCKET_BYTES = 8 * 1024**2

# Fisher-Yates moves a record at most about ln(n) times. Exceeding this limit fails the job rather
# than producing an incomplete shuffle.
_MAX_MOVES = 64

# Cumulative sums are computed within groups of this many buckets, then across groups.
_BUCKETS_PER_GROUP = 4096


def shuffle_into_shards(
    docs: DataFrame,
    shards: int,
    seed: int = 0,
    key_cols: Sequence[str] = ("doc_id", "text"),
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Add a zero-based `shard` and `slot`, the row's consecutive index within that shard.

    Shard sizes differ by at most one row. The order depends only on the seed and `key_cols`, not
    on the input partitioning. Every row gets its own slot, including rows with null or empty
    values or duplicate keys. Existing `shard` and `slot` columns are replaced; others are kept.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    total_rows, total_bytes = docs.agg(
        count("*"), F.sum(estimate_document_bytes())
    ).first()
    bucket_count = math.ceil((total_bytes or 1) / bucket_bytes)
    bucketed = docs.drop("shard", "slot").select(
        pmod(xxhash64(lit(seed), *key_cols), lit(bucket_count)).alias("bucket"),
        xxhash64(*key_cols).alias("digest"),
        struct("*").alias("record"),
    )
    buckets = _add_start_offsets(materialize(bucketed.groupBy("bucket").count()))

    # Row order after a shuffle is nondeterministic, so sort to make task retries reproducible.
    bucket_window = Window.partitionBy("bucket").orderBy("digest")
    numbered = bucketed.withColumn("step", row_number().over(bucket_window) - 1)
    joined = numbered.join(fisher_yates(buckets, seed).hint("merge"), "bucket")
    position = col("start") + col("places")[col("step")]
    row_count = lit(max(total_rows, 1)).cast("long")
    shard = call_function("div", position * shards, row_count)
    slot = position - call_function("div", shard * row_count + shards - 1, lit(shards))
    return joined.select(
        "record.*", shard.cast("int").alias("shard"), slot.alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by `shard` and return a DataFrame that reads it back.

    Each file is sorted by slot. The path must not already exist.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def fisher_yates(buckets: DataFrame, seed: int) -> DataFrame:
    """Add `places`, the shuffled position of each record, to rows of `bucket` and `count`.

    Step i swaps position i with a random position from 0 to i. Spark arrays are immutable, so the
    swaps are traced rather than applied: record i moves to the target of step i, and whenever a
    later step j targets its current position, it moves to position j. This reproduces the
    sequential algorithm exactly, in O(n log n) time.
    """
    steps = buckets.repartition("bucket").withColumn(
        "step", explode(sequence(lit(0), col("count").cast("int") - 1))
    )
    step = col("step")
    steps = steps.withColumn("target", swap_target(seed, col("bucket"), step))
    accesses = steps.withColumn(
        "place", explode(array_distinct(array("target", "step")))
    )
    next_access = lead(step).over(Window.partitionBy("bucket", "place").orderBy(step))

    def collect_accesses(position_col: str) -> Column:
        access = when(
            col("place") == col(position_col), struct(step, "place", "next_touch")
        )
        return sort_array(collect_list(access))

    def resolve_position(first_swap: Column) -> Column:
        def get_next_position(pos: Column) -> Column:
            return col("stays")[pos]["next_touch"]

        def assert_final(pos: Column) -> Column:
            return when(get_next_position(pos).isNull(), pos).otherwise(
                raise_error("too many moves")
            )

        iterations = array_repeat(lit(0), _MAX_MOVES)
        final_position = aggregate(
            iterations,
            first_swap["next_touch"],
            lambda pos, _: coalesce(get_next_position(pos), pos),
            assert_final,
        )
        return when(first_swap["next_touch"].isNull(), first_swap["place"]).otherwise(
            final_position
        )

    return (
        accesses.withColumn("next_touch", next_access)
        .groupBy(*buckets.columns)
        .agg(
            collect_accesses("target").alias("landings"),
            collect_accesses("step").alias("stays"),
        )
        .select(
            *buckets.columns, transform("landings", resolve_position).alias("places")
        )
    )


def swap_target(seed: int, bucket: Column, step: Column) -> Column:
    """Return the pseudorandom swap index, from 0 to `step`, for one step of a bucket's shuffle."""
    return pmod(xxhash64(lit(seed), bucket, step), step + 1).cast("int")


def _add_start_offsets(buckets: DataFrame) -> DataFrame:
    """Add `start`, the number of records in all preceding buckets."""
    grouped = buckets.withColumn("group", floor(col("bucket") / _BUCKETS_PER_GROUP))
    group_counts = grouped.groupBy("group").agg(F.sum("count").alias("count"))
    group_offset = F.sum("count").over(Window.orderBy("group")) - col("count")
    local_offset = F.sum("count").over(
        Window.partitionBy("group").orderBy("bucket")
    ) - col("count")
    joined = grouped.join(
        group_counts.select("group", group_offset.alias("base")), "group"
    )
    return joined.select("bucket", "count", (col("base") + local_offset).alias("start"))
