"""Incrementally written Parquet tables with exactly-once batch commits.

Each write goes to a new directory and takes effect once it is committed to the table's log. Data
files are never modified or deleted, so a failure at any point leaves the previous state readable.
Concurrent writers are not supported.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.types import StructType

from trendweir.operators.joins import LookupTable
from trendweir.sources import filesystem
from trendweir.sources.batch_log import BatchLog

# Tombstone flag: a changeset row with this column set to true deletes its key.
DELETED_COLUMN = "is_deleted"

# Target bucket size: roughly the maximum that a single-key lookup scans per keyed table part.
BUCKET_BYTES = 64 * 1024**2

# A part is compacted once the newer parts total this many times its size.
_MERGE_RATIO = 3

_PART_COLUMN = "table_part"
_BUCKET_COLUMN = "key_bucket"


class SnapshotTable(BatchLog):
    """A versioned table where readers see only the latest committed snapshot."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table by committing a new snapshot."""
        folder = self.write(df, "version")
        self.propose(folder, schema=df.schema.jsonValue())
        self.commit()

    def read(self) -> DataFrame:
        """Read the latest snapshot. If the log lacks its schema, a Spark job infers it."""
        version = self.newest()
        schema = StructType.fromJson(version["schema"]) if "schema" in version else None
        return self.spark.read.load(f"{self.path}/{version['name']}", "parquet", schema)


class AppendOnlyTable(BatchLog):
    """An append-only table whose directory any Parquet reader or file stream can read.

    Each batch is written to a hidden staging directory and moved into place once complete. If the
    move is interrupted, the next writer finishes it using the same staged files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path)
        self.schema = schema
        self.partition_by = partition_by

    def append(self, df: DataFrame, batch: str) -> bool:
        """Append a batch and return True, or return False if it is already committed."""
        self.finish_move()
        self.schema = self.schema or df.schema
        if self.has(batch):
            return False
        self.propose(batch, staged=self.write(df, "_staged/batch", self.partition_by))
        self.finish_move()
        return True

    def finish_move(self) -> None:
        """Move the pending staged batch, if any, into place and commit it."""
        batch_number = self.batch_count()
        if not (entry := self.entry(batch_number)):
            return
        batch_path = self._folder(batch_number)
        filesystem.move(self.spark, f"{self.path}/{entry['staged']}", batch_path)
        for name in (
            filesystem.names(self.spark, batch_path) if self.partition_by else ()
        ):
            if "=" in name:
                filesystem.touch(
                    self.spark, f"{self.log}/partitions/{name}/{batch_number}"
                )
        self.commit()

    def read(self, batches: Sequence[str] | None = None) -> DataFrame:
        """Read the named batches, or all batches by default."""
        batch_numbers = (
            range(self.batch_count()) if batches is None else map(self.number, batches)
        )
        return self._load(
            [self._folder(batch_number) for batch_number in batch_numbers]
        )

    def read_partitions(
        self, partition_filter: Callable[[str], bool], first: float = math.inf
    ) -> DataFrame:
        """Read the partitions that match `partition_filter`, pruning all others.

        The filter receives the first partition column's value as a string. `first` limits the read
        to the first N batches.
        """
        index_path = f"{self.log}/partitions"
        batch_limit = min(first, self.batch_count())
        paths = [
            f"{self._folder(batch_number)}/{partition}"
            for partition in filesystem.names(self.spark, index_path)
            if partition_filter(partition.partition("=")[2])
            for batch_number in map(
                int, filesystem.names(self.spark, f"{index_path}/{partition}")
            )
            if batch_number < batch_limit
        ]
        return self._load(paths)

    def _folder(self, batch_number: int) -> str:
        return f"{self.path}/{_PART_COLUMN}={batch_number:09d}"

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths and self.schema is None:
            raise FileNotFoundError(f"no batch has been written to {self.path}")
        return self.spark.read.load(
            paths, "parquet", self.schema, basePath=self.path
        ).drop(_PART_COLUMN)


class _Part(NamedTuple):
    folder: str
    size: int
    buckets: int


class KeyedTable(BatchLog):
    """A merge-on-read table with one row per key, whose write cost scales with the changed rows.

    Reads resolve each key from the latest part that contains it. Compaction is size-tiered, so
    large parts are rarely rewritten and the part count stays logarithmic. Large parts are
    hash-bucketed on the first key column, so lookups scan only the buckets they need.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        bucket_bytes: int = BUCKET_BYTES,
    ) -> None:
        super().__init__(spark, path)
        self.keys = list(keys)
        self.bucket_bytes = bucket_bytes

    def upsert(self, changes_df: DataFrame, batch: str) -> bool:
        """Upsert rows by key and return True, or return False if the batch is already committed.

        A row with `DELETED_COLUMN` set deletes its key, unless the batch also has a live row for it.
        """
        if self.has(batch):
            return False
        new_part = self._write_part(with_deleted_flag(changes_df), "changes", 1)
        parts = [*(self._parts() if self.batch_count() else ()), new_part]
        newer_sizes = [
            sum(part.size for part in parts[index + 1 :]) for index in range(len(parts))
        ]
        needs_merge = [
            _MERGE_RATIO * part.size <= size
            for part, size in zip(parts, newer_sizes, strict=True)
        ]
        needs_merge[-1] = new_part.size > self.bucket_bytes
        if any(needs_merge):
            merge_start = needs_merge.index(True)
            merged_df = self._newest_rows(parts[merge_start:]).filter(
                ~col(DELETED_COLUMN) | lit(merge_start > 0)
            )
            min_buckets = math.ceil(
                (parts[merge_start].size + newer_sizes[merge_start]) / self.bucket_bytes
            )
            parts[merge_start:] = [
                self._write_part(
                    merged_df, "merged", 1 << (min_buckets - 1).bit_length()
                )
            ]
        self.propose(batch, changes=new_part.folder, parts=parts)
        self.commit()
        return True

    def read(self, only: LookupTable | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to `only` on leading key columns."""
        return (
            self._newest_rows(self._parts(), only)
            .filter(~col(DELETED_COLUMN))
            .drop(DELETED_COLUMN)
        )

    def changes(self, batch: str) -> DataFrame:
        """Read the changeset written by one batch, including `DELETED_COLUMN`."""
        return self.spark.read.parquet(
            f"{self.path}/{self.entry(self.number(batch))['changes']}"
        )

    def _parts(self) -> list[_Part]:
        return [_Part(*part) for part in self.newest()["parts"]]

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(self.keys[0]), lit(num_buckets))

    def _write_part(self, df: DataFrame, kind: str, num_buckets: int) -> _Part:
        if num_buckets > 1:
            bucketed_df = df.withColumn(_BUCKET_COLUMN, self._bucket(num_buckets)).hint(
                "rebalance", _BUCKET_COLUMN
            )
            df = bucketed_df.sortWithinPartitions(_BUCKET_COLUMN, *self.keys)
        folder = self.write(df, kind, [_BUCKET_COLUMN] * (num_buckets > 1))
        size = filesystem.get_disk_usage(self.spark, f"{self.path}/{folder}").size
        return _Part(folder, size, num_buckets)

    def _newest_rows(
        self, parts: Sequence[_Part], only: LookupTable | None = None
    ) -> DataFrame:
        lookup_buckets = None
        if (
            only is not None
            and (max_buckets := max(part.buckets for part in parts)) > 1
        ):
            lookup_buckets = only.table.agg(
                collect_set(self._bucket(max_buckets))
            ).first()[0]
        unbucketed_folders = [part.folder for part in parts if part.buckets == 1] or [
            self.newest()["changes"]
        ]
        schema = self.spark.read.parquet(f"{self.path}/{unbucketed_folders[-1]}").schema

        def read_part(part_index: int, part: _Part) -> DataFrame:
            paths = [f"{self.path}/{part.folder}"]
            if lookup_buckets is not None and part.buckets > 1:
                bucket_paths = {
                    f"{paths[0]}/{_BUCKET_COLUMN}={bucket % part.buckets}"
                    for bucket in lookup_buckets
                }
                paths = [
                    path for path in bucket_paths if filesystem.exists(self.spark, path)
                ]
            part_df = self.spark.read.load(
                paths, "parquet", schema, recursiveFileLookup=True
            )
            return part_df.withColumn(_PART_COLUMN, lit(part_index))

        df = reduce(DataFrame.unionByName, map(read_part, range(len(parts)), parts))
        if only is not None:
            df = only.attach_to(df, "left_semi")
        dedup_window = Window.partitionBy(*self.keys).orderBy(
            desc(_PART_COLUMN), DELETED_COLUMN
        )
        if len(parts) > 1:
            df = df.withColumn(_PART_COLUMN, row_number().over(dedup_window)).filter(
                col(_PART_COLUMN) == 1
            )
        return df.drop(_PART_COLUMN)


def with_deleted_flag(changes_df: DataFrame) -> DataFrame:
    """Add `DELETED_COLUMN`, defaulting to False, if it is not already present."""
    return (
        changes_df
        if DELETED_COLUMN in changes_df.columns
        else changes_df.withColumn(DELETED_COLUMN, lit(False))
    )


def build_changeset(delete_keys_df: DataFrame, upserts_df: DataFrame) -> DataFrame:
    """Build a changeset from the keys to delete and the rows to upsert."""
    tombstones_df = delete_keys_df.withColumn(DELETED_COLUMN, lit(True))
    return with_deleted_flag(upserts_df).unionByName(
        tombstones_df, allowMissingColumns=True
    )
