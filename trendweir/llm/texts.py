"""The words, n-grams and characters of many texts at once, for use inside tasks."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trendweir.llm.arrays import (
    LOW_BYTE_MASKS,
    GOLDEN_GAMMA,
    to_flat_bytes,
    sliding_uint64,
    lengths_to_offsets,
    chunk_ranges,
    concat_ranges,
    mix64,
    segment_sums,
    find_true_runs,
)

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class Words(NamedTuple):
    """All words of some texts: their hashes and byte spans, with offsets by text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def places(self) -> np.ndarray:
        """How many words of its own text come before each word."""
        return concat_ranges(0, np.diff(self.offsets))

    def ngrams(self, longest: int) -> Iterator[np.ndarray]:
        """For n from 1 to `longest`, a hash of the n words that end with each word.

        Near the start of a text, it is a hash of as many words as there are.
        """
        firsts = self.offsets[:-1][np.diff(self.offsets) > 0]
        grams = np.zeros_like(self.hashes)
        for _ in range(longest):
            context = np.roll(grams, 1)
            context[firsts] = 0
            grams = mix64(context * GOLDEN_GAMMA + self.hashes)
            yield grams


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the matches of `WORD_PATTERN` in UTF-8 texts start and end."""
    return find_true_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets)


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of UTF-8 texts."""
    starts, ends = word_spans(data, offsets)
    return Words(
        span_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, offsets)
    )


def split_lowercase_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """The words of a column, with A to Z read as lower case. A null text has none."""
    data, offsets = to_flat_bytes(texts)
    is_capital = (data >= ord("A")) & (data <= ord("Z"))
    return split_words(data + is_capital.view(np.uint8) * np.uint8(32), offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of all bytes of each non-empty span, read eight at a time."""
    eights = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix64(eights[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64) * GOLDEN_GAMMA

    long = np.flatnonzero(lengths > 8)
    steps = (lengths[long] - 1) // 8
    span = np.repeat(long, steps)
    skipped = 8 * concat_ranges(1, steps)
    rest = (
        eights[starts[span] + skipped]
        & LOW_BYTE_MASKS[np.minimum(lengths[span] - skipped, 8)]
    )
    hashes[long] += segment_sums(
        mix64(mix64(rest) + skipped.astype(np.uint64)), lengths_to_offsets(steps)
    )
    return hashes


def code_points(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A column of valid UTF-8 as flat code points with offsets. Null is empty."""
    decoded = to_flat_bytes(texts)[0].tobytes().decode()
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
    return np.frombuffer(decoded.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        lengths
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches down to about `size` bytes of `text`, which bounds the arrays made of them."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for first, end in chunk_ranges(lengths_to_offsets(lengths + 64), size):
            yield batch.slice(first, end - first)
