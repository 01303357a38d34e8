"""The warehouse that serves dashboards, backed by a SQL database or by Parquet tables."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from trendweir.sources import jdbc
from trendweir.sources.tables import AppendOnlyTable, KeyedTable, SnapshotTable
from trendweir.sources.timelines import DayPartitionedTable


class Warehouse(ABC):
    """Interface for named tables. Each table uses one write mode: replace, append or upsert."""

    @abstractmethod
    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite a table. The existing rows remain until the write completes."""

    @abstractmethod
    def append(self, table: str, df: DataFrame, batch: str) -> bool:
        """Atomically append a batch. Return False if it is already committed."""

    @abstractmethod
    def upsert(
        self, table: str, df: DataFrame, keys: Sequence[str], batch: str
    ) -> bool:
        """Atomically upsert or delete by key. Return False if the batch is already committed."""

    @abstractmethod
    def read(self, table: str, keys: Sequence[str] = ()) -> DataFrame:
        """Read a table's current rows. Pass `keys` for tables written with `upsert`."""


class FolderWarehouse(Warehouse):
    """Stores each table as a Parquet directory. Unlike a database, it scales with the cluster."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def appended(self, table: str) -> AppendOnlyTable:
        """Return the named append-only table."""
        return AppendOnlyTable(self.spark, f"{self.path}/{table}")

    def timeline(self, table: str, time_column: str) -> DayPartitionedTable:
        """Return the named append-only table, partitioned by day for date range reads."""
        return DayPartitionedTable(self.spark, f"{self.path}/{table}", time_column)

    def keyed(self, table: str, keys: Sequence[str]) -> KeyedTable:
        """Return the named keyed table, which supports upserts."""
        return KeyedTable(self.spark, f"{self.path}/{table}", keys)

    def replace(self, table: str, df: DataFrame) -> None:
        SnapshotTable(self.spark, f"{self.path}/{table}").replace(df)

    def append(self, table: str, df: DataFrame, batch: str) -> bool:
        return self.appended(table).append(df, batch)

    def upsert(
        self, table: str, df: DataFrame, keys: Sequence[str], batch: str
    ) -> bool:
        return self.keyed(table, keys).upsert(df, batch)

    def read(self, table: str, keys: Sequence[str] = ()) -> DataFrame:
        if keys:
            return self.keyed(table, keys).read()
        append_table = self.appended(table)
        if "staged" in append_table.newest():
            return append_table.read()
        return SnapshotTable(self.spark, append_table.path).read()


class JdbcWarehouse(Warehouse):
    """A JDBC warehouse, such as PostgreSQL. `properties` holds credentials and write options."""

    def __init__(
        self, spark: SparkSession, url: str, properties: Mapping[str, str] | None = None
    ) -> None:
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})

    def replace(self, table: str, df: DataFrame) -> None:
        jdbc.write_table(df, self.url, table, self.properties)

    def append(self, table: str, df: DataFrame, batch: str) -> bool:
        return jdbc.apply_batch(df, self.url, table, self.properties, batch)

    def upsert(
        self, table: str, df: DataFrame, keys: Sequence[str], batch: str
    ) -> bool:
        return jdbc.apply_batch(df, self.url, table, self.properties, batch, keys)

    def read(self, table: str, keys: Sequence[str] = ()) -> DataFrame:
        return jdbc.read_table(self.spark, self.url, table, self.properties)


def open_warehouse(
    spark: SparkSession, location: str, properties: Mapping[str, str] | None = None
) -> Warehouse:
    """Return a `JdbcWarehouse` for a `jdbc:` URL, otherwise a `FolderWarehouse`."""
    if location.startswith("jdbc:"):
        return JdbcWarehouse(spark, location, properties)
    return FolderWarehouse(spark, location)


def require_folder(warehouse: Warehouse) -> FolderWarehouse:
    """Require a `FolderWarehouse`, for jobs that scan their own tables on every batch."""
    if not isinstance(warehouse, FolderWarehouse):
        raise ValueError(
            "this job reads its own tables in bulk and needs a folder warehouse"
        )
    return warehouse
