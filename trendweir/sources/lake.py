"""Data lake layout on a file system or object store."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    left,
    length,
    lit,
    struct,
    substr,
    to_json,
    when,
)

from trendweir import schemas
from trendweir.functions.times import utc_day
from trendweir.sources.files import TIMESTAMP_FORMAT, land_raw, overwrite_partitions

# Feed names. Each identifies a raw zone and a topic.
VIDEOS = "videos"
TRENDING = "trending"
POSTS = "posts"

# Source types of landed records. Files and responses have separate ID sequences.
FILE = "file"
RESPONSE = "response"

# Composite key that uniquely identifies a landed record within a feed.
RECORD_KEY = ("origin", "batch_id", "slot")

# Per-feed schemas of the collector output and of the raw zone, which adds ingestion metadata.
RECORD_SCHEMAS = {
    VIDEOS: schemas.VIDEO_RECORD,
    TRENDING: schemas.TRENDING_RECORD,
    POSTS: schemas.POST_RECORD,
}
RAW_SCHEMAS = {
    VIDEOS: schemas.merge_schemas(schemas.VIDEOS_RAW, schemas.PROVENANCE),
    TRENDING: schemas.merge_schemas(schemas.TRENDING_RAW, schemas.PROVENANCE),
    POSTS: schemas.merge_schemas(schemas.POSTS_RAW, schemas.PROVENANCE),
}


@dataclass(frozen=True)
class Lake:
    """Data lake zones under one root. Zones are not nested, so no job reads its own output."""

    root: str

    @property
    def raw_zones(self) -> str:
        """The root path of all raw zones, as one table partitioned by feed, batch and day."""
        return f"{self.root}/raw"

    def raw(self, feed: str) -> str:
        """Return the path of a feed's append-only raw JSON records."""
        return f"{self.raw_zones}/feed={feed}"

    @property
    def archive(self) -> str:
        """The root path of the compacted feeds, which reports and models can read as an archive."""
        return f"{self.root}/compacted"

    def compacted(self, feed: str) -> str:
        """Return the path of a feed's raw records, compacted to daily Parquet."""
        return f"{self.archive}/{feed}_raw.parquet"

    def converted(self, feed: str) -> str:
        """Return the path of a feed's collector files, converted to typed records."""
        return f"{self.root}/converted/{feed}"

    def cleaned(self, name: str) -> str:
        """Return the path for records that passed validation."""
        return f"{self.root}/cleaned/{name}"

    def aggregated(self, name: str) -> str:
        """Return the path for aggregates that are ready to load into the warehouse."""
        return f"{self.root}/aggregated/{name}"

    def quarantine(self, name: str) -> str:
        """Return the path where a job's rejected input is kept for inspection."""
        return f"{self.root}/quarantine/{name}"

    def progress(self, name: str) -> str:
        """Return the path where a job tracks its completed work."""
        return f"{self.root}/progress/{name}"

    def land(self, records: DataFrame, feed: str, batch: str) -> None:
        """Add records to a feed's raw zone, partitioned by the UTC date of `landed_at`."""
        with_day = records.withColumn("landed_day", utc_day(col("landed_at")))
        land_raw(with_day, self.raw(feed), batch, partition_by=["landed_day"])

    def land_json(self, records: DataFrame, batch: str) -> None:
        """Like `land`, but for JSON objects in the `record` column, routed by the `feed` column.

        Each object keeps all its keys and values. The remaining columns are appended to it, so they
        override any existing keys with the same names.
        """
        metadata = struct(*records.drop("feed", "record").columns)
        options = {"timestampFormat": TIMESTAMP_FORMAT, "ignoreNullFields": "false"}
        json_suffix = substr(to_json(metadata, options), lit(2))
        json_prefix = left("record", length("record") - 1)
        line = concat(
            json_prefix, when(json_prefix == "{", "").otherwise(","), json_suffix
        )
        day = utc_day(col("landed_at")).alias("landed_day")
        lines = records.select(
            line.alias("line"), "feed", lit(batch).alias("batch"), day
        )
        overwrite_partitions(
            lines, self.raw_zones, lines.columns[1:], file_format="text"
        )


def object_store_options(
    endpoint: str, access_key: str, secret_key: str
) -> dict[str, str]:
    """Return the Spark configuration for accessing an S3-compatible store via `s3a://` paths."""
    settings = {
        "endpoint": endpoint,
        "access.key": access_key,
        "secret.key": secret_key,
        "path.style.access": "true",
    }
    return {f"spark.hadoop.fs.s3a.{name}": value for name, value in settings.items()}
