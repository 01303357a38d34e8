"""Compact a raw zone's many small JSON files into Parquet partitioned by day."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    input_file_name,
    length,
    lit,
    raise_error,
    when,
    zeroifnull,
)

from trendweir.functions.json_text import parse_record, payload_text
from trendweir.functions.text import first_match
from trendweir.functions.times import utc_day
from trendweir.operators.rows import expand_struct
from trendweir.schemas import DATE, LONG, merge_schemas, struct
from trendweir.sources import filesystem
from trendweir.sources.files import read_parquet, overwrite_partitions
from trendweir.sources.lake import RAW_SCHEMAS, RECORD_KEY, Lake

# Stored with each compacted record: its number of copies in the raw zone at compaction time.
_COPIES_COLUMN = "landed_copies"


def compact(
    spark: SparkSession, lake: Lake, feed: str, days: Sequence[date] = ()
) -> list[str]:
    """Compact the given landing days (all by default), deduplicating batches stored twice.

    Other partitions are neither read nor written, and the raw zone is left unchanged, so an
    interrupted job can simply be rerun. Rather than dropping data, it fails on a raw file outside
    a day partition, and on a record that lacks a batch_id, a slot or a landing time matching its
    partition. Returns the raw folders that were read.
    """
    raw_path = lake.raw(feed)
    for pattern, expected_prefix in (
        (f"{raw_path}/[^_.]*", "/batch="),
        (f"{raw_path}/*/[^_.]*", "/landed_day="),
    ):
        for path in filesystem.glob_paths(spark, pattern):
            if not path[path.rindex("/") :].startswith(expected_prefix):
                raise ValueError(
                    f"{path} is not filed by batch and day, so it cannot be compacted"
                )
    folders = _day_folders(spark, lake, feed, days)
    raw_df = spark.read.json(
        folders, schema=RAW_SCHEMAS[feed], recursiveFileLookup=True
    )
    file_path = col("_metadata.file_path")
    day = utc_day(col("landed_at"))
    has_key = col("batch_id").isNotNull() & col("slot").isNotNull()
    is_valid = has_key & file_path.contains(
        concat(lit("/landed_day="), day.cast("string"))
    )
    error = raise_error(
        concat(file_path, lit(" holds a record that cannot be compacted"))
    )
    validated = raw_df.withColumn(
        "landed_at", when(is_valid, raw_df.landed_at).otherwise(error)
    )
    deduplicated = validated.groupBy(*raw_df.columns).agg(
        count("*").alias(_COPIES_COLUMN)
    )
    records = deduplicated.withColumn("landed_day", day)
    # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
    overwrite_partitions(
        records.hint("rebalance", "landed_day"), lake.compacted(feed), ["landed_day"]
    )
    return folders


def read_compacted_records(
    spark: SparkSession, lake: Lake, feed: str, with_copies: bool = False
) -> DataFrame:
    """Read the table that `compact` writes, optionally including `landed_copies`."""
    schema = merge_schemas(RAW_SCHEMAS[feed], struct(landed_day=DATE)).add(
        _COPIES_COLUMN, LONG
    )
    records = read_parquet(spark, lake.compacted(feed), schema)
    return records if with_copies else records.drop(_COPIES_COLUMN)


def build_compaction_report(
    spark: SparkSession, lake: Lake, feed: str, counted: Sequence[str] = ()
) -> DataFrame:
    """Report daily record counts before and after compaction, with checksums of retained titles.

    `counted` takes the folders that `compact` has just returned. Their records are already
    counted, so only the raw zone's other folders are read.
    """
    uncounted_folders = sorted(set(_day_folders(spark, lake, feed)) - set(counted))
    # Raw files have one record per line, so records can be counted without parsing.
    lines = spark.read.text(uncounted_folders, recursiveFileLookup=True)
    line_counts = lines.groupBy(input_file_name().alias("file")).count()
    day = first_match(col("file"), r"landed_day=([0-9-]+)/[^/]*\z").cast("date")
    raw_counts = line_counts.groupBy(day.alias("landed_day")).agg(
        F.sum("count").alias("landed_records")
    )
    counted_days = sorted({folder.rpartition("=")[2] for folder in counted})
    is_counted = col("landed_day").cast("string").isin(counted_days)
    compacted_stats = (
        read_compacted_records(spark, lake, feed, with_copies=True)
        .groupBy("landed_day")
        .agg(
            when(is_counted, F.sum(_COPIES_COLUMN)).alias(_COPIES_COLUMN),
            count("*").alias("kept_records"),
            count_distinct("batch_id").alias("batches"),
            count_if(col("title").isNull()).alias("null_titles"),
            F.sum(length("title")).alias("title_chars"),
        )
    )
    daily_stats = raw_counts.join(compacted_stats, "landed_day", "full").fillna(0)
    report = daily_stats.withColumn(
        "landed_records", col("landed_records") + col(_COPIES_COLUMN)
    )
    return report.filter(col("landed_records") > 0).drop(_COPIES_COLUMN)


def build_lake_inventory(
    spark: SparkSession, lake: Lake, received: DataFrame
) -> DataFrame:
    """Summarize compacted records and their matching messages per feed, origin and day.

    `received` has the `feed` and `key` of each consumed message.
    """

    def read_feed(feed: str) -> DataFrame:
        records = read_compacted_records(spark, lake, feed)
        video_id = (
            col("video_id")
            if "video_id" in records.columns
            else lit(None).cast("string")
        )
        columns = lit(feed).alias("feed"), video_id.alias("video_id")
        return records.select(*columns, *RECORD_KEY, "landed_day", "search_term")

    records = reduce(DataFrame.unionByName, map(read_feed, RAW_SCHEMAS))
    parsed_key = parse_record(
        payload_text(col("key")), records.select(*RECORD_KEY).schema
    )
    key_counts = received.groupBy("feed", "key").count().withColumn("key", parsed_key)
    grouped = expand_struct(key_counts, "key").groupBy("feed", *RECORD_KEY)
    message_counts = grouped.agg(
        F.sum("count").alias("messages"), count("*").alias("keys")
    )
    joined = records.join(message_counts, ["feed", *RECORD_KEY], "left")
    return joined.groupBy("feed", "origin", "landed_day").agg(
        count("*").alias("records"),
        count_distinct("batch_id").alias("sources"),
        count_distinct("video_id").alias("videos"),
        count_distinct("search_term").alias("search_terms"),
        zeroifnull(F.sum("messages")).alias("messages"),
        zeroifnull(F.sum("keys")).alias("message_keys"),
    )


def _day_folders(
    spark: SparkSession, lake: Lake, feed: str, days: Sequence[date] = ()
) -> list[str]:
    day_glob = "{" + ",".join(map(str, days)) + "}" if days else "*"
    return filesystem.glob_paths(spark, f"{lake.raw(feed)}/*/landed_day={day_glob}")
