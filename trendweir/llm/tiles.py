"""One tile of the product of an incidence matrix with its transpose, inside a task.

A tile's rows are sets: the `resident` ones of a row block, and visitors from other blocks. Each
has its `n_shingles` and, in `shared`, the hashes of those shingles that other sets have too.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from trendweir.llm.arrays import (
    to_flat_bytes,
    lengths_to_offsets,
    parent_indices,
    chunk_ranges,
    concat_ranges,
    unique_inverse,
)

_STRIP_ROWS = 256
_DENSE_COLUMNS = 1024
_MAX_INCREMENTS_PER_BATCH = 1_000_000

# A column that adds to more than this share of the cells is cheaper to multiply densely.
_DENSITY_THRESHOLD = 1 / 200


class _SparseBinaryMatrix(NamedTuple):
    """A matrix of zeros and ones: its number of rows, and the coordinates of the ones."""

    height: int
    rows: np.ndarray
    columns: np.ndarray


def linked_pairs(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Every pair of sets that this tile finds similar, with the size of overlap and union."""
    tile = tile.sort_by("n_shingles")
    none = np.zeros((3, 0), dtype=np.int64)
    left, right, overlap = np.concatenate(
        [none, *_iter_matches(tile, threshold)], axis=1
    )
    ids = tile["first_id"]
    sizes = tile["n_shingles"].to_numpy()
    return pa.table(
        {
            "left_id": ids.take(left),
            "right_id": ids.take(right),
            "n_common": overlap,
            "n_union": sizes[left] + sizes[right] - overlap,
        }
    )


def summarize_matches(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """One row per linked set: the documents that it links to here, and a leader of its group."""
    tile = tile.sort_by([("n_shingles", "ascending"), ("signature", "ascending")])
    copies = tile["copies"].to_numpy()
    linked_documents = np.zeros(len(tile), dtype=np.int64)
    leader = np.arange(len(tile))
    for left, right, _ in _iter_matches(tile, threshold):
        np.add.at(linked_documents, left, copies[right])
        np.add.at(linked_documents, right, copies[left])
        while (leader[left] != leader[right]).any():
            ends = leader[left], leader[right]
            np.minimum.at(leader, np.maximum(*ends), np.minimum(*ends))
            while (leader != leader[leader]).any():
                leader = leader[leader]
    linked = np.flatnonzero(linked_documents)
    return pa.table(
        {
            "signature": tile["signature"].take(linked),
            "leader": tile["signature"].take(leader[linked]),
            "n_linked": linked_documents[linked],
        }
    )


def _iter_matches(tile: pa.Table, threshold: Fraction) -> Iterator[np.ndarray]:
    """The (row, resident row, overlap) of similar sets in a tile sorted by size, strip by strip.

    Residents are compared with each other only in the block's first lane.
    """
    part = threshold.numerator
    whole = threshold.denominator
    sizes = tile["n_shingles"].to_numpy()
    is_resident = tile["resident"].to_numpy()
    data, byte_offsets = to_flat_bytes(tile["shared"])
    shingles, columns = unique_inverse(data.view(np.uint64))
    starts = byte_offsets[:-1] // 8
    lengths = np.diff(byte_offsets) // 8

    def matrix(rows: np.ndarray) -> _SparseBinaryMatrix:
        entries = concat_ranges(starts[rows], lengths[rows])
        return _SparseBinaryMatrix(
            len(rows),
            parent_indices(lengths_to_offsets(lengths[rows])),
            columns[entries],
        )

    residents = np.flatnonzero(is_resident)
    probes = np.flatnonzero(~is_resident | (tile["lane"].to_numpy() == 0))
    for first in range(0, len(probes), _STRIP_ROWS):
        strip = probes[first : first + _STRIP_ROWS]
        is_large_enough = sizes[residents] * whole >= sizes[strip[0]] * part
        is_small_enough = sizes[residents] * part <= sizes[strip[-1]] * whole
        partners = residents[is_large_enough & is_small_enough]
        overlap = _compute_overlaps(matrix(strip), matrix(partners), len(shingles))
        is_similar = overlap * (part + whole) >= part * (
            sizes[strip, None] + sizes[partners]
        )
        is_new = ~is_resident[strip, None] | (strip[:, None] < partners)
        down, across = np.nonzero(is_similar & is_new)
        yield np.stack([strip[down], partners[across], overlap[down, across]])


def _compute_overlaps(
    left: _SparseBinaryMatrix, right: _SparseBinaryMatrix, width: int
) -> np.ndarray:
    """`left` times the transpose of `right`: how many columns each pair of rows shares."""
    cells = left.height * right.height
    in_right = np.bincount(right.columns, minlength=width)
    increments = np.bincount(left.columns, minlength=width) * in_right
    is_dense = increments > _DENSITY_THRESHOLD * cells

    overlap = np.zeros(cells, dtype=np.int64)
    holders = right.rows[np.argsort(right.columns)]
    holder_offsets = lengths_to_offsets(in_right)
    fan_out = np.where(is_dense, 0, in_right)[left.columns]
    for first, end in chunk_ranges(
        lengths_to_offsets(fan_out), _MAX_INCREMENTS_PER_BATCH
    ):
        counts = fan_out[first:end]
        across = holders[concat_ranges(holder_offsets[left.columns[first:end]], counts)]
        down = np.repeat(left.rows[first:end], counts)
        overlap += np.bincount(down * right.height + across, minlength=cells)
    overlap = overlap.reshape(left.height, right.height)

    dense_number = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    for first in range(0, np.count_nonzero(is_dense), _DENSE_COLUMNS):
        panels = []
        for side in (left, right):
            place = dense_number[side.columns] - first
            inside = (place >= 0) & (place < _DENSE_COLUMNS)
            panels.append(np.zeros((side.height, _DENSE_COLUMNS), dtype=np.float32))
            panels[-1][side.rows[inside], place[inside]] = 1
        overlap += (panels[0] @ panels[1].T).astype(np.int64)
    return overlap
