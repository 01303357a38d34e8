"""Readers for an archive: a directory of all collected data, as Parquet tables named NAME.parquet.

Reports read it directly. Jobs are backfilled from it, as streams or as a series of batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from trendweir import schemas
from trendweir.sources import filesystem
from trendweir.sources.files import read_parquet

TABLES = {
    "videos_raw": schemas.VIDEOS_RAW,
    "trending_raw": schemas.TRENDING_RAW,
    "video_messages": schemas.MESSAGE,
    "trending_messages": schemas.MESSAGE,
    "search_responses": schemas.SEARCH_RESPONSES,
    "video_responses": schemas.VIDEO_RESPONSES,
    "trending_responses": schemas.TRENDING_RESPONSES,
    "post_responses": schemas.POST_RESPONSES,
    "opinion_responses": schemas.POST_RESPONSES,
    "post_ratings": schemas.POST_RATINGS,
    "collector_files": schemas.COLLECTOR_FILES,
    "listings_raw": schemas.LISTINGS_RAW,
    "listing_lines": schemas.LISTING_LINES,
}

# Maximum files per backfill micro-batch, which limits reprocessing after a restart.
FILES_PER_BATCH = 10_000

# Minimum amount of compressed Parquet that justifies a separate parsing or encoding task.
_MIN_BYTES_PER_TASK = 1024**2

# Files are splittable only at row group boundaries. Row groups are usually no larger than this.
_ROW_GROUP_BYTES = 128 * 1024**2


def read_table(spark: SparkSession, archive: str, name: str) -> DataFrame:
    """Read an archive table with its declared schema."""
    return read_parquet(spark, f"{archive}/{name}.parquet", TABLES[name])


def read_spread(spark: SparkSession, archive: str, name: str) -> DataFrame:
    """Read an archive table with enough parallelism for CPU-bound work, such as parsing.

    A table with too few files to use the available cores is repartitioned. Large tables are not
    shuffled.
    """
    return _maybe_repartition(
        read_table(spark, archive, name), f"{archive}/{name}.parquet"
    )


def stream_table(
    spark: SparkSession, archive: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream an archive table, picking up new files and repartitioning as `read_spread` does."""
    path = f"{archive}/{name}.parquet"
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"{archive} has no table {name}")
    reader = spark.readStream.schema(TABLES[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The streaming file source rejects a single-file path, but accepts a glob that matches it.
    return _maybe_repartition(reader.parquet(f"{archive}/{{{name}}}.parquet"), path)


def split_into_time_batches(
    df: DataFrame, time_column: str, count: int = 3
) -> dict[str, DataFrame]:
    """Split a DataFrame into named batches that cover equal time ranges, oldest first.

    The time column must be non-null. The range filters are simple comparisons, so they are pushed
    down to the Parquet scan.
    """
    time = col(time_column)
    min_micros, max_micros = df.agg(
        unix_micros(F.min(time)), unix_micros(F.max(time))
    ).first()
    start, end = (0, 0) if min_micros is None else (min_micros, max_micros + 1)
    bounds = [
        timestamp_micros(lit(start + (end - start) * index // count))
        for index in range(count + 1)
    ]
    return {
        f"delivery-{index + 1}": df.filter(
            (time >= bounds[index]) & (time < bounds[index + 1])
        )
        for index in range(count)
    }


def _maybe_repartition(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    num_files, size_bytes = filesystem.get_disk_usage(spark, path)
    num_data_files = num_files - filesystem.exists(spark, f"{path}/_SUCCESS")
    num_tasks = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    should_repartition = num_tasks >= 2 * max(
        num_data_files, size_bytes // _ROW_GROUP_BYTES, 1
    )
    return df.repartition(num_tasks, df.columns[0]) if should_repartition else df
