"""Merge the Burrows-Wheeler transforms (BWTs) of text shards within a task.

The merge uses the interleave refinement of Holt and McMillan ("Merging of multi-string BWTs with
applications"). Longest common prefix (LCP) lengths are a by-product, as in Egidi and Manzini
("Lightweight BWT and LCP merging via the Gap algorithm"). Shards are treated as cyclic strings, and
suffixes only need sorting to a given depth, since longer matches are chains of matches of that
depth.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from trendweir.llm.arrays import sliding_uint64, lengths_to_offsets, run_offsets


class ShardIndex(NamedTuple):
    """A shard's suffix array and BWT (the byte preceding each sorted suffix)."""

    suffixes: np.ndarray
    transform: np.ndarray


def build_shard_index(text: np.ndarray, depth: int) -> ShardIndex:
    """Sort a shard's suffixes by at least `depth` bytes, using prefix doubling to break ties."""
    size = len(text)
    keys = sliding_uint64(np.resize(text, size + 7))[:size].byteswap()
    suffixes, tied = np.arange(size), np.arange(size)
    rank = np.empty(size, dtype=np.int64)
    prefix_len = 8
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = suffixes[tied[order]]
        if prefix_len >= depth:
            break
        runs = run_offsets(keys[order])
        lengths = np.diff(runs)
        rank[suffixes[tied]] = np.repeat(tied[runs[:-1]], lengths)
        tied = tied[np.repeat(lengths > 1, lengths)]
        starts = suffixes[tied]
        keys = rank[starts] * size + rank.take(starts + prefix_len % size, mode="wrap")
        prefix_len *= 2
    return ShardIndex(suffixes, text[suffixes - 1])


def merge_transforms(
    transforms: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge shards using only their BWTs, without reading any suffixes.

    For each row of the merged suffix array, return the shard that supplies the suffix and its LCP
    with the previous row, capped at `depth`. Each pass reads the BWTs in interleave order and
    stable-sorts the interleave by the bytes read, extending the correctly sorted prefix by one
    byte.
    """
    stacked = np.concatenate(transforms)
    shard_ids = np.arange(len(transforms), dtype=np.min_scalar_type(len(transforms)))
    interleave = np.repeat(shard_ids, [len(transform) for transform in transforms])
    byte_counts = np.bincount(stacked)
    bucket_starts = lengths_to_offsets(byte_counts)[:-1][byte_counts > 0]

    merged = np.empty_like(stacked)
    interval_ids = np.zeros(len(stacked), dtype=np.uint32)
    is_boundary = np.zeros(len(stacked), dtype=bool)
    lcp = np.zeros(len(stacked), dtype=np.min_scalar_type(depth))
    for _ in range(depth):
        merged[interleave.argsort(kind="stable")] = stacked
        order = merged.argsort(kind="stable")
        interleave = interleave.take(order)
        prev_interval_ids = interval_ids.take(order)
        # Adjacent suffixes still match if they share a first byte and their tails matched before.
        np.not_equal(prev_interval_ids[1:], prev_interval_ids[:-1], out=is_boundary[1:])
        is_boundary[bucket_starts] = True
        lcp += ~is_boundary
        np.cumsum(is_boundary, dtype=np.uint32, out=interval_ids)
    return interleave, lcp


def repeated_intervals(
    text: np.ndarray, shard_offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the merged suffix array of the shards, as positions in `text`, and interval offsets.

    Suffixes in the same interval share their first `depth` bytes.
    """
    starts = shard_offsets[:-1]
    ends = shard_offsets[1:]
    shards = [
        build_shard_index(text[start:end], depth)
        for start, end in zip(starts, ends, strict=True)
    ]
    interleave, lcp = merge_transforms([shard.transform for shard in shards], depth)
    positions = np.empty(len(text), dtype=np.int64)
    positions[interleave.argsort(kind="stable")] = np.concatenate(
        [shard.suffixes + start for shard, start in zip(shards, starts, strict=True)]
    )
    return positions, np.append(np.flatnonzero(lcp < depth), len(text))
