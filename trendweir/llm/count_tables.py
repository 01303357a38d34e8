"""Corpus-wide counts of hashed keys, partitioned by hash and joined back to the documents.

Equivalent to `explode`, `groupBy(key).sum()` and a join on the key, for corpora where nearly every
word produces a key. One row per key would shuffle ten times the input size. Instead, each document
block pre-aggregates its keys and sends each hash partition one row of sorted, delta-encoded keys,
at two to five bytes per key. Even a hot key is sent at most once per block.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from trendweir.llm.arrays import (
    to_binary_array,
    to_flat_bytes,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
)
from trendweir.llm.blocks import DocumentBlocks, ColumnArrays

Measures = dict[str, np.ndarray]

# Minimum average row size at which varint-encoded rows are worth compressing.
_MIN_COMPRESS_BYTES = 256

# Trailing byte that marks a compressed row. No LEB128 varint can end with it.
_COMPRESSED_MARKER = b"\x80"


@dataclass(frozen=True)
class CountLayout:
    """The mapping from 64-bit hashes to keys, and the measures stored for each key.

    A key is a partition number followed by `bits` more bits of the hash. `measures` maps the name
    of each non-negative integer measure to its aggregation function, and includes `count`.
    """

    partitions: int
    bits: int
    measures: Mapping[str, np.ufunc] = field(default_factory=lambda: {"count": np.add})

    @classmethod
    def for_corpus(
        cls, blocks: DocumentBlocks, extra_bits: int, **extra_aggs: np.ufunc
    ) -> Self:
        """Create a layout with a partition per block and `2 ** extra_bits` keys per text byte."""
        target_bits = (blocks.block_bytes - 1).bit_length() + extra_bits
        bits = min(target_bits, 63 - blocks.count.bit_length())
        return cls(blocks.count, bits, {"count": np.add, **extra_aggs})

    def explode(
        self,
        blocks: DocumentBlocks,
        extract: Callable[[int, pa.Table], tuple[np.ndarray, Measures]],
    ) -> DataFrame:
        """Emit each block's keys by partition. `extract` returns its sorted hashes and measures."""

        def partition_keys(block_id: int, documents: pa.Table) -> ColumnArrays:
            hashes, measures = extract(block_id, documents)
            rows = self._packed(*self._combined(self._keys(hashes), measures))
            return {"block": np.full(len(rows["partition"]), block_id), **rows}

        return blocks.apply(
            partition_keys, f"block long, partition long, keys binary, {self._columns}"
        )

    def total(self, exploded_df: DataFrame, min_count: int = 1) -> DataFrame:
        """Aggregate into a count table, one row per partition, dropping keys below `min_count`."""

        def aggregate_partition(rows: pa.Table) -> pa.Table:
            keys = self._unpacked_keys(rows)[0]
            order = np.argsort(keys)
            measures = {
                name: decode_varints(rows[name])[0][order] for name in self.measures
            }
            keys, totals = self._combined(keys[order], measures)
            mask = totals["count"] >= min_count
            return pa.table(
                self._packed(keys[mask], {name: totals[name][mask] for name in totals})
            )

        schema = f"partition long, keys binary, {self._columns}"
        return exploded_df.groupBy("partition").applyInArrow(
            aggregate_partition, schema
        )

    def join(self, exploded_df: DataFrame, counts_df: DataFrame) -> DataFrame:
        """Left-join exploded keys to the counts, returning measures by block (0 if unmatched)."""

        def join_partition(probe: pa.Table, lookup: pa.Table) -> pa.Table:
            keys, offsets = self._unpacked_keys(probe)
            lookup_keys = self._unpacked_keys(lookup)[0]
            indices = np.searchsorted(lookup_keys, keys)
            indices[np.append(lookup_keys, -1)[indices] != keys] = len(lookup_keys)
            matches = probe.select(["block", "partition"])
            for name in self.measures:
                values = np.append(decode_varints(lookup[name])[0], 0)
                matches = matches.append_column(
                    name, encode_varints(values[indices], offsets)
                )
            return matches

        groups = exploded_df.groupBy("partition").cogroup(
            counts_df.groupBy("partition")
        )
        return groups.applyInArrow(
            join_partition, f"block long, partition long, {self._columns}"
        )

    def read(self, matches: pa.Table, hashes: np.ndarray) -> Measures:
        """Decode `join` output into measures for each hash a block exploded. Runs within a task."""
        sorted_rows = matches.sort_by("partition")
        key_index = parent_indices(run_offsets(self._keys(hashes)))
        return {
            name: decode_varints(sorted_rows[name])[0][key_index]
            for name in self.measures
        }

    @property
    def _columns(self) -> str:
        return ", ".join(f"{name} binary" for name in self.measures)

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        hashes_per_key = 2**64 // (self.partitions << self.bits) + 1
        return (hashes // np.uint64(hashes_per_key)).view(np.int64)

    def _combined(
        self, keys: np.ndarray, measures: Measures
    ) -> tuple[np.ndarray, Measures]:
        starts = run_offsets(keys)[:-1]
        return keys[starts], {
            name: agg_func.reduceat(measures[name], starts)
            for name, agg_func in self.measures.items()
        }

    def _packed(
        self, keys: np.ndarray, measures: Measures
    ) -> dict[str, np.ndarray | pa.Array]:
        offsets = run_offsets(keys >> self.bits)
        starts = offsets[:-1]
        deltas = np.diff(keys, prepend=0)
        deltas[starts] = keys[starts] & ((1 << self.bits) - 1)
        columns = {"keys": deltas, **measures}
        encoded = {
            name: encode_varints(values, offsets) for name, values in columns.items()
        }
        return {"partition": keys[starts] >> self.bits, **encoded}

    def _unpacked_keys(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        deltas, offsets = decode_varints(rows["keys"])
        prefix_sums = lengths_to_offsets(deltas)
        bases = (rows["partition"].to_numpy() << self.bits) - prefix_sums[offsets[:-1]]
        return prefix_sums[1:] + np.repeat(bases, np.diff(offsets)), offsets


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode ragged non-negative integers as a binary column of LEB128 (base-128) varints."""
    widths = np.ones(len(values), dtype=np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    starts = lengths_to_offsets(widths)
    encoded = np.empty(starts[-1], dtype=np.uint8)
    positions, remaining = starts[:-1], values
    while len(remaining):
        has_more = remaining > 0x7F
        encoded[positions] = remaining.astype(np.uint8) | has_more.view(
            np.uint8
        ) * np.uint8(0x80)
        pending = np.flatnonzero(has_more)
        positions = positions[pending] + 1
        remaining = remaining[pending] >> 7
    rows = to_binary_array(encoded, starts[offsets])
    if len(encoded) < _MIN_COMPRESS_BYTES * len(rows):
        return rows
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(
        [compress(row) + _COMPRESSED_MARKER for row in rows.to_pylist()], pa.binary()
    )


def decode_varints(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column produced by `encode_varints` back into values and offsets."""
    if pc.any(pc.ends_with(column, _COMPRESSED_MARKER)).as_py():
        decompress = zstandard.ZstdDecompressor().decompress
        rows = column.to_pylist()
        column = pa.array(
            [
                decompress(row[:-1]) if row.endswith(_COMPRESSED_MARKER) else row
                for row in rows
            ]
        )
    encoded, byte_offsets = to_flat_bytes(column)
    last_positions = np.flatnonzero(encoded < 0x80)
    values = encoded[last_positions].astype(np.int64)
    pending = np.flatnonzero(encoded[last_positions - 1] >= 0x80)
    positions = last_positions[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | encoded[positions] & 0x7F
        still_pending = np.flatnonzero(encoded[positions - 1] >= 0x80)
        pending = pending[still_pending]
        positions = positions[still_pending] - 1
    return values, np.searchsorted(last_positions, byte_offsets)
