"""A data lake, warehouse, topics and checkpoints under one root directory."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

from trendweir.sources.lake import Lake
from trendweir.sources.scratch import new_scratch_path
from trendweir.sources.topics import FolderBroker
from trendweir.sources.warehouse import FolderWarehouse


@dataclass(frozen=True)
class Workspace:
    """A job's output locations, isolated from production tables for backfills and experiments."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty temporary workspace that lasts until the Spark application ends."""
        return cls(spark, new_scratch_path(spark, "workspace"))

    @property
    def lake(self) -> Lake:
        return Lake(f"{self.root}/lake")

    @property
    def warehouse(self) -> FolderWarehouse:
        return FolderWarehouse(self.spark, f"{self.root}/warehouse")

    @property
    def broker(self) -> FolderBroker:
        return FolderBroker(self.spark, f"{self.root}/topics")

    @property
    def checkpoints(self) -> str:
        return f"{self.root}/checkpoints"

    @property
    def export(self) -> str:
        return f"{self.root}/export"
