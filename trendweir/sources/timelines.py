"""An append-only table partitioned by day, with partition pruning for date range reads."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, unix_date

from trendweir.functions.times import utc_day
from trendweir.sources.tables import AppendOnlyTable

_DAY_COLUMN = "filed_day"


class DayPartitionedTable(AppendOnlyTable):
    """A table partitioned by the UTC date of `time_column`, which must not be null."""

    def __init__(self, spark: SparkSession, path: str, time_column: str) -> None:
        super().__init__(spark, path, partition_by=[_DAY_COLUMN])
        self.time = time_column

    def append(self, df: DataFrame, batch: str) -> bool:
        dated_df = df.withColumn(_DAY_COLUMN, unix_date(utc_day(col(self.time))))
        return super().append(dated_df.hint("rebalance", _DAY_COLUMN), batch)

    def around(
        self, batch: str, days_before: int, days_after: float = math.inf
    ) -> DataFrame:
        """Read partitions within the given range of any day in `batch`, excluding later batches."""
        batch_days_df = self.read([batch]).agg(
            collect_set(unix_date(utc_day(col(self.time))))
        )
        batch_days = batch_days_df.first()[0]

        def is_in_range(day: str) -> bool:
            return any(
                -days_before <= int(day) - batch_day <= days_after
                for batch_day in batch_days
            )

        return self.read_partitions(is_in_range, first=self.number(batch) + 1)

    def _load(self, paths: list[str]) -> DataFrame:
        return super()._load(paths).drop(_DAY_COLUMN)
