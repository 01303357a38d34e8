"""Pack tokenized documents into training sequences, in document id order.

Splitting is free at a document boundary, has a small penalty at a sentence boundary, and a larger
one inside a long sentence. Dynamic programming finds the splits that minimize padding plus
penalties. Each batch of about two million tokens is solved independently, so any number of tasks
can run in parallel with bounded memory, at the cost of one partially filled sequence per batch.
"""

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    rpad,
    sort_array,
    struct,
)

from trendweir.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from trendweir.llm.ordering import RANGE_BYTES, RangeBoundaries, order_key
from trendweir.llm.shipping import broadcast_model
from trendweir.llm.texts import split_batches
from trendweir.llm.tokens import Encoder

_BATCH_BYTES = 2 * 1024**2
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "token_ids binary"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and split penalties, with penalties measured in padding tokens.

    A sentence may be split every `forced_stride` tokens.
    """

    max_tokens: int = 4096
    sentence_penalty: int = 32
    forced_penalty: int = 128
    forced_stride: int = 128
    run_tokens: int = 2**21


class _TokenizedDocument(NamedTuple):
    range_number: int
    doc_id: int | None
    ids: np.ndarray
    sentence_ends: np.ndarray


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it into pieces assigned to sequences.

    Each piece has `doc_id`, `start` (token offset in the document), `length`, `doc_tokens`,
    `sequence_id`, `offset` (token offset in the sequence) and `token_ids` (little-endian 32-bit
    integers). Sequence ids increase with document ids but are not consecutive. The texts are
    shuffled once, and the result is independent of the input partitioning.

    Null or empty text yields only `eos_id`, and long text spans as many sequences as needed. Rows
    are not deduplicated; ties on id are broken by a text hash, and null ids sort last. Extra
    columns are ignored, and empty input returns an empty result.
    """
    encoder_broadcast = broadcast_model(docs.sparkSession, encoder)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _tokenize_documents(batches, encoder_broadcast.value, eos_id)
        for range_number, range_docs in groupby(
            documents, lambda document: document.range_number
        ):
            next_sequence_id = range_number << 32
            for doc_batch in _batch_documents(range_docs, config.run_tokens):
                pieces = _build_pieces(doc_batch, config, next_sequence_id)
                next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
                yield pieces

    keyed_docs = docs.select(
        RangeBoundaries.of(docs, range_bytes).number(order_key()).alias("range_number"),
        order_key().alias("key"),
        col("doc_id").cast("long").alias("doc_id"),
        make_valid_utf8("text").alias("text"),
    )
    sorted_docs = keyed_docs.repartition("range_number").sortWithinPartitions(
        "key.id", "key.tie", "doc_id"
    )
    return sorted_docs.drop("key").mapInArrow(pack_partition, _PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame, max_tokens: int, pad_id: int) -> DataFrame:
    """Return one row per sequence with `n_tokens`, piece `offsets` and padded `token_ids`."""
    parts = sort_array(collect_list(struct("offset", "token_ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    concatenated = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded = rpad(concatenated, 4 * max_tokens, lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.offset").alias("offsets"),
        padded.alias("token_ids"),
    )


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], max_tokens: int
) -> list[int]:
    """Return the minimum-cost split positions, including the first and last position.

    `positions` must be ascending, with gaps of at most `max_tokens`. A split at j after one at i
    costs `cost[i] + max_tokens - (positions[j] - positions[i]) + penalties[j]`, so the best i
    minimizes `cost[i] + positions[i]` within `max_tokens` of j. A monotonic queue gives this
    sliding-window minimum in amortized constant time. Ties go to the later split.
    """
    backpointers = [0] * len(positions)
    queue = deque([(0, positions[0] + max_tokens, 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position:
            queue.popleft()
        min_cost, _, backpointers[index] = queue[0]
        cost = min_cost + max_tokens + penalties[index]
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position + max_tokens, index))

    split_indices = [len(positions) - 1]
    while split_indices[-1]:
        split_indices.append(backpointers[split_indices[-1]])
    return [positions[index] for index in reversed(split_indices)]


def _tokenize_documents(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, eos_id: int
) -> Iterator[_TokenizedDocument]:
    for batch in split_batches(batches, _BATCH_BYTES):
        ids, offsets, sentence_ends = encoder.encode(batch["text"])
        ids_with_eos = np.insert(ids, offsets[1:], eos_id)
        sentence_offsets = np.searchsorted(sentence_ends, offsets, "right")
        doc_keys = zip(
            batch["range_number"].to_pylist(), batch["doc_id"].to_pylist(), strict=True
        )
        for row, (range_number, doc_id) in enumerate(doc_keys):
            start, end = offsets[row], offsets[row + 1]
            boundaries = sentence_ends[
                sentence_offsets[row] : sentence_offsets[row + 1]
            ]
            token_ids = ids_with_eos[start + row : end + row + 1]
            yield _TokenizedDocument(
                range_number, doc_id, token_ids, boundaries[boundaries < end] - start
            )


def _batch_documents(
    documents: Iterable[_TokenizedDocument], batch_tokens: int
) -> Iterator[list[_TokenizedDocument]]:
    batch, num_tokens = [], 0
    for document in documents:
        if num_tokens >= batch_tokens:
            yield batch
            batch, num_tokens = [], 0
        batch.append(document)
        num_tokens += len(document.ids)
    yield batch


def _candidate_splits(
    documents: Sequence[_TokenizedDocument], offsets: np.ndarray, config: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return a batch's candidate split positions in ascending order, and their penalties."""
    sentence_ends = [
        start + doc.sentence_ends
        for start, doc in zip(offsets, documents, strict=False)
    ]
    boundaries = np.sort(np.concatenate([offsets, *sentence_ends]))
    boundaries = boundaries[run_offsets(boundaries)[:-1]]
    penalties = np.full(len(boundaries), config.sentence_penalty)
    penalties[np.searchsorted(boundaries, offsets)] = 0

    stride = min(config.forced_stride, config.max_tokens)
    forced_counts = (np.diff(boundaries) - 1) // stride
    sentence_indices = np.repeat(np.arange(len(forced_counts)), forced_counts)
    forced_splits = boundaries[sentence_indices] + stride * concat_ranges(
        1, forced_counts
    )
    return (
        np.insert(boundaries, sentence_indices + 1, forced_splits).tolist(),
        np.insert(penalties, sentence_indices + 1, config.forced_penalty).tolist(),
    )


def _build_pieces(
    documents: Sequence[_TokenizedDocument],
    config: PackingConfig,
    first_sequence_id: int,
) -> pa.RecordBatch:
    lengths = np.array([len(document.ids) for document in documents])
    offsets = lengths_to_offsets(lengths)
    splits = np.array(
        find_optimal_splits(
            *_candidate_splits(documents, offsets, config), config.max_tokens
        )
    )
    piece_offsets = np.union1d(offsets, splits)
    starts = piece_offsets[:-1]
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    sequence_indices = np.searchsorted(splits, starts, "right") - 1
    return pa.record_batch(
        {
            "doc_id": pa.array(
                [document.doc_id for document in documents], pa.int64()
            ).take(doc_indices),
            "start": starts - offsets[doc_indices],
            "length": np.diff(piece_offsets),
            "doc_tokens": lengths[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - splits[sequence_indices],
            "token_ids": to_binary_array(
                np.concatenate([document.ids for document in documents]), piece_offsets
            ),
        }
    )
