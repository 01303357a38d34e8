"""Deterministic range partitioning of documents by id, into ranges of roughly equal size.

Unlike `repartitionByRange`, the boundaries depend only on the data. Results that depend on the
boundaries are therefore reproducible across clusters and retries.
"""

import json
import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    get,
    lit,
    struct,
    when,
    xxhash64,
)

from trendweir.llm.blocks import estimate_document_bytes

RANGE_BYTES = 4 * 1024**2

# Past this limit, ranges grow in size instead of number, which keeps the boundary list bounded.
MAX_RANGES = 2**16

_SAMPLES_PER_RANGE = 8
_KEY_TYPE = "struct<id: long, tie: long>"


def order_key() -> Column:
    """Return the sort key: id ascending with nulls last, and a text hash as the tiebreaker."""
    max_id = lit(2**63 - 1)
    return struct(
        coalesce(col("doc_id").cast("long"), max_id).alias("id"),
        xxhash64("text").alias("tie"),
    )


@dataclass(frozen=True)
class RangeBoundaries:
    """The lower bound of each range, stored as the `order_key` of its first document."""

    first_keys: tuple[tuple[int, int], ...]

    @classmethod
    def of(cls, docs: DataFrame, range_bytes: int = RANGE_BYTES) -> Self:
        """Compute boundaries from a hash-based sample weighted by document size."""
        total_bytes, min_key = docs.agg(
            F.sum(estimate_document_bytes()), F.min(order_key())
        ).first()
        num_ranges = min(math.ceil((total_bytes or 0) / range_bytes), MAX_RANGES)
        keys = {tuple(min_key or (0, 0))}
        if num_ranges > 1:
            probability = estimate_document_bytes() * (
                num_ranges * _SAMPLES_PER_RANGE / total_bytes
            )
            sampled_docs = docs.filter(
                xxhash64(order_key()) / 2.0**64 + 0.5 < probability
            )
            sampled_keys = (
                sampled_docs.select(order_key().alias("key")).select("key.*").distinct()
            )
            keys.update(map(tuple, sampled_keys.collect()))
        return cls(tuple(sorted(keys)[::_SAMPLES_PER_RANGE]))

    def __len__(self) -> int:
        return len(self.first_keys)

    def first_key(self, range_number: Column) -> Column:
        """Return the lower bound of the given range."""
        keys_json = json.dumps(
            [{"id": doc_id, "tie": text_hash} for doc_id, text_hash in self.first_keys]
        )
        return get(from_json(lit(keys_json), f"array<{_KEY_TYPE}>"), range_number)

    def number(self, key: Column) -> Column:
        """Find the number of the range containing `key` using binary search."""

        def advance(acc: Column, stride: Column) -> Column:
            candidate = acc["number"] + stride
            can_advance = self.first_key(candidate) <= acc["key"]
            return when(can_advance, acc.withField("number", candidate)).otherwise(acc)

        strides = lit([1 << bit for bit in reversed(range(len(self).bit_length()))])
        initial = struct(lit(0).alias("number"), key.alias("key"))
        return aggregate(strides, initial, advance, lambda acc: acc["number"])
