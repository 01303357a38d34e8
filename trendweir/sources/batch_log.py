"""Commit log of the named batches in a file-based table, stored as small files next to its data."""

import json
import uuid
from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from trendweir.sources import filesystem


class BatchLog:
    """A log of sequentially numbered entries, with a commit counter stored as a file name.

    Only entries numbered below the counter are committed. Appending a batch, or looking one up by
    name or number, takes a constant number of file operations regardless of the log's length.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.log = f"{path}/_log"

    def batch_count(self) -> int:
        """Return the number of committed batches."""
        return max(
            map(int, filesystem.names(self.spark, f"{self.log}/count")), default=0
        )

    def batches(self, start: int = 0) -> list[str]:
        """Return the batch names in commit order, beginning at sequence number `start`."""
        return [
            self.entry(seq_num)["name"] for seq_num in range(start, self.batch_count())
        ]

    def has(self, batch: str) -> bool:
        """Return whether the batch has been committed."""
        return self.number(batch) is not None

    def number(self, batch: str) -> int | None:
        """Return the batch's zero-based sequence number, or None if it is not committed."""
        for seq_num in map(int, filesystem.names(self.spark, self._attempts(batch))):
            if seq_num < self.batch_count() and self.entry(seq_num)["name"] == batch:
                return seq_num
        return None

    def entry(self, seq_num: int) -> dict | None:
        """Return the `name` and metadata last proposed at `seq_num`, or None if incomplete."""
        text = filesystem.read_text(self.spark, f"{self.log}/entries/{seq_num}")
        return json.loads(text) if text.endswith("\n") else None

    def newest(self) -> dict:
        """Return the entry of the latest committed batch."""
        if not (count := self.batch_count()):
            raise FileNotFoundError(f"no batch has been written to {self.path}")
        return self.entry(count - 1)

    def write(
        self, df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
    ) -> str:
        """Write a DataFrame to a new subdirectory of the table and return the directory name."""
        dir_name = f"{prefix}-{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(f"{self.path}/{dir_name}")
        return dir_name

    def propose(self, batch: str, **metadata: object) -> None:
        """Write a pending entry for the next batch, which takes effect on `commit`."""
        seq_num = self.batch_count()
        filesystem.touch(self.spark, f"{self._attempts(batch)}/{seq_num}")
        entry = json.dumps({"name": batch, **metadata}) + "\n"
        filesystem.write_text(self.spark, f"{self.log}/entries/{seq_num}", entry)

    def commit(self) -> None:
        """Commit the pending batch by incrementing the counter."""
        counter_dir = f"{self.log}/count"
        if count := self.batch_count():
            filesystem.move(
                self.spark, f"{counter_dir}/{count}", f"{counter_dir}/{count + 1}"
            )
        else:
            filesystem.touch(self.spark, f"{counter_dir}/1")

    def _attempts(self, batch: str) -> str:
        return f"{self.log}/names/{sha256(batch.encode()).hexdigest()}"
