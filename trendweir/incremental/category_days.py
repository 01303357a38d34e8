"""Daily share of chart entries per category, recomputed when late batches arrive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_distinct

from trendweir.functions.times import utc_day
from trendweir.incremental.base import IncrementalTable
from trendweir.operators.rows import filter_not_null
from trendweir.plans.feeds import label_categories
from trendweir.schemas import DATE, DOUBLE, INT, LONG, TEXT, struct
from trendweir.sources.batch_log import BatchLog
from trendweir.sources.files import read_parquet, overwrite_partitions
from trendweir.sources.tables import AppendOnlyTable
from trendweir.sources.warehouse import FolderWarehouse

_ENTRY_SCHEMA = struct(
    batch_id=LONG, slot=INT, chart_id=LONG, video_id=TEXT, category=TEXT, fetch_day=DATE
)
_SUMMARY_SCHEMA = struct(
    fetch_day=DATE,
    category=TEXT,
    entries=LONG,
    videos=LONG,
    charts=LONG,
    entry_share=DOUBLE,
)


class DailyCategoryStats(IncrementalTable):
    """A table partitioned by day, where each batch overwrites only the partitions it affects.

    Distinct counts are not additive, so a narrow projection of the chart entries is also stored,
    partitioned by day. Recomputing a day reads only that day's partition.
    """

    def __init__(self, warehouse: FolderWarehouse) -> None:
        self.spark = warehouse.spark
        self.path = f"{warehouse.path}/category_days"
        self.entries = AppendOnlyTable(
            self.spark, f"{self.path}_entries", _ENTRY_SCHEMA, ["fetch_day"]
        )
        self.summarised = BatchLog(self.spark, f"{self.entries.path}/_summarised")

    def apply(self, df: DataFrame, batch: str) -> None:
        labelled_df = label_categories(filter_not_null(df, ["category"]))
        entries_df = labelled_df.withColumn("fetch_day", utc_day(col("fetched_at")))
        self.entries.append(entries_df.select(*_ENTRY_SCHEMA.names), batch)
        for pending_batch in self.entries.batches(self.summarised.batch_count()):
            self._replace_days_of(pending_batch)
            self.summarised.propose(pending_batch)
            self.summarised.commit()

    def read(self) -> DataFrame:
        return read_parquet(self.spark, self.path, _SUMMARY_SCHEMA).select(
            *_SUMMARY_SCHEMA.names
        )

    def _replace_days_of(self, batch: str) -> None:
        affected_days = (
            self.entries.read([batch]).agg(collect_set("fetch_day")).first()[0]
        )
        affected_entries_df = self.entries.read_partitions(
            set(map(str, affected_days)).__contains__
        )
        overwrite_partitions(
            compute_daily_shares(affected_entries_df), self.path, ["fetch_day"]
        )


def compute_daily_shares(entries_df: DataFrame) -> DataFrame:
    """Deduplicate chart entries and compute each category's daily counts and share of entries."""
    counts_df = (
        entries_df.distinct()
        .groupBy("fetch_day", "category")
        .agg(
            count("*").alias("entries"),
            count_distinct("video_id").alias("videos"),
            count_distinct("chart_id").alias("charts"),
        )
    )
    daily_total = F.sum("entries").over(Window.partitionBy("fetch_day"))
    return counts_df.withColumn("entry_share", col("entries") / daily_total)
