"""Exact substring deduplication against earlier documents, using merged suffix arrays.

A window is a `min_bytes`-byte substring of one document. A corpus-wide suffix array is too large
for one task, so suffixes are first partitioned so that equal windows land in the same group:

1. A window's anchor (minimizer) is its substring with the lowest hash. A count table identifies
   anchors that occur in multiple documents and assigns each a bucket (the `home` column): the
   first page of text containing it. Windows with other anchors cannot be duplicates.
2. Consecutive windows with the same bucket are shuffled there as one passage. A copied passage
   maps to the same bucket throughout, so it is not fragmented.
3. Each group's passages are distributed across shards. Shards are sorted independently, and their
   Burrows-Wheeler transforms are merged. In each interval of suffixes that share a window, all
   except those from the earliest document are marked as duplicates.
4. The duplicate spans are joined back to their documents.

Skewed buckets are salted by document into slices. Each slice is deduplicated locally, and only
its earliest document for each window is compared across slices. Hashes are used only for
partitioning; window equality is always checked on the raw bytes.
"""

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, when, xxhash64

from trendweir.llm.arrays import (
    LOW_BYTE_MASKS,
    GOLDEN_GAMMA,
    to_binary_array,
    to_flat_bytes,
    span_mask,
    sliding_uint64,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    chunk_ranges,
    concat_ranges,
    unique_inverse,
    run_offsets,
    mix64,
    find_true_runs,
)
from trendweir.llm.blocks import BLOCK_BYTES, DocumentBlocks, ColumnArrays, quoted_col
from trendweir.llm.bwt import repeated_intervals
from trendweir.llm.count_tables import CountLayout, Measures

# If an anchor occurs in more documents than this, its bucket is salted into slices.
DOCS_PER_SLICE = 1024

_PAGE_BYTES = 1024
_EXTRA_HASH_BITS = 8
_GROUPS_PER_BLOCK = 4

# Chunk sizes that keep each step's arrays in the CPU cache.
_SCAN_BYTES = 32 * 1024
_SHARD_BYTES = 16 * 1024
_MERGE_BYTES = 96 * 1024

_MAX_ID = np.iinfo(np.int64).max
_PASSAGES_SCHEMA = (
    "home long, sliced boolean, block long, start long, doc_id long, passage binary"
)
_REPEAT_SPANS_SCHEMA = (
    "block long, doc_id long, length long, undecided binary, start_list array<long>"
)


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    whole_characters: bool = False,
    carry: Sequence[str] = (),
    block_bytes: int = BLOCK_BYTES,
    holders_per_slice: int = DOCS_PER_SLICE,
) -> DataFrame:
    """Find all bytes covered by a window that also occurs in a document with a smaller id.

    Returns one row per input row with `doc_id`, the `carry` passthrough columns, `removed` (maximal
    duplicate UTF-8 byte spans, as `start` and exclusive `end`) and `kept` (the remaining bytes).
    Windows are matched against the original input and never cross document boundaries. Repeats
    within a document are allowed. `whole_characters` expands spans to character boundaries.

    Null text yields no spans and a null `kept`; text shorter than a window is unchanged. Rows with
    the same id are not deduplicated against each other, and null ids sort last. Extra columns are
    ignored, and empty input returns an empty result. Long texts are never truncated.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    blocks = DocumentBlocks(docs, carry, block_bytes)
    layout = CountLayout.for_corpus(blocks, _EXTRA_HASH_BITS, home=np.minimum)
    anchors = layout.explode(blocks, partial(_anchor_entries, min_bytes, blocks.count))
    anchor_buckets = layout.join(anchors, layout.total(anchors, min_count=2))
    extract_passages = partial(
        _extract_candidate_passages, min_bytes, layout, holders_per_slice
    )
    passages = blocks.apply(extract_passages, _PASSAGES_SCHEMA, anchor_buckets)

    groups = passages.withColumn(
        "group", pmod("home", lit(_GROUPS_PER_BLOCK * blocks.count))
    )
    spans = groups.groupBy("group").applyInArrow(
        lambda table: _find_group_repeats(table, min_bytes), _REPEAT_SPANS_SCHEMA
    )
    return blocks.per_document(
        partial(_remove_spans, whole_characters),
        "removed array<struct<start: long, end: long>>, kept binary",
        _resolve_undecided_windows(spans),
    )


def remove_repeats(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove duplicate passages from `text`, preserving all other columns.

    Spans are aligned to character boundaries. Rows are retained even if their text becomes empty,
    and null text stays null. See `find_repeats` for the matching rules.
    """
    extra_cols = [name for name in docs.columns if name not in ("doc_id", "text")]
    aliases = {name: f"other_{index}" for index, name in enumerate(extra_cols)}
    renamed = docs.select(
        "doc_id", "text", *(quoted_col(n).alias(aliases[n]) for n in extra_cols)
    )
    repeats = find_repeats(
        renamed, min_bytes, whole_characters=True, carry=list(aliases.values())
    )
    deduplicated = repeats.withColumn("text", col("kept").cast("string"))
    return deduplicated.select(
        *(col(aliases.get(name, name)).alias(name) for name in docs.columns)
    )


class _AnchorRuns(NamedTuple):
    """Runs of windows sharing an anchor: anchor hash, range of start positions and document row."""

    anchors: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def _window_anchors(data: np.ndarray, min_bytes: int) -> np.ndarray:
    """Return each window's minimum hash over substrings of about two thirds its length.

    The low bit is always set, so anchors are odd.
    """
    anchor_length = max(1, 2 * min_bytes // 3)
    width = min(anchor_length, 8)
    anchor_length -= anchor_length % width
    chunk_hashes = mix64(sliding_uint64(data) & LOW_BYTE_MASKS[width])
    count = len(data) - anchor_length + 1
    hashes = chunk_hashes[:count].copy()
    for offset in range(width, anchor_length, width):
        hashes *= GOLDEN_GAMMA
        hashes += chunk_hashes[offset : offset + count]

    window_size = 1
    target_size = min_bytes - anchor_length + 1
    while step := min(window_size, target_size - window_size):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        window_size += step
    return hashes | np.uint64(1)


def _window_starts(offsets: np.ndarray, min_bytes: int) -> np.ndarray:
    """Return a mask of the byte positions that start a full window within one text."""
    starts = offsets[:-1]
    return span_mask(
        offsets[-1], starts, np.maximum(starts, offsets[1:] - min_bytes + 1)
    )


def _anchor_runs(data: np.ndarray, offsets: np.ndarray, min_bytes: int) -> _AnchorRuns:
    is_window_start = _window_starts(offsets, min_bytes)
    chunk_runs = [
        (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    ]
    for offset in range(0, len(data) - min_bytes + 1, _SCAN_BYTES):
        anchors = _window_anchors(
            data[offset : offset + _SCAN_BYTES + min_bytes - 1], min_bytes
        )
        anchors[~is_window_start[offset : offset + len(anchors)]] = 0
        runs = run_offsets(anchors)
        valid = np.flatnonzero(anchors[runs[:-1]])
        chunk_runs.append(
            (anchors[runs[valid]], offset + runs[valid], offset + runs[valid + 1])
        )
    anchors, starts, ends = map(np.concatenate, zip(*chunk_runs, strict=True))
    return _AnchorRuns(
        mix64(anchors), starts, ends, parent_indices(np.searchsorted(starts, offsets))
    )


def _anchor_entries(
    min_bytes: int, block_count: int, block: int, documents: pa.Table
) -> tuple[np.ndarray, Measures]:
    """Return a block's anchors, each with its first page and size-weighted document count.

    An anchor found in multiple documents has a count of at least 2. So does one that covers much
    of a single document, which causes an unnecessary search but keeps slice sizes bounded.
    """
    runs = _anchor_runs(*to_flat_bytes(documents["text"]), min_bytes)
    order = np.argsort(runs.anchors)
    anchors = runs.anchors[order]
    rows = runs.rows[order]
    group_starts = run_offsets(anchors)[:-1]
    total_bytes = np.add.reduceat(
        (runs.ends - runs.starts + min_bytes)[order], group_starts
    )
    is_shared = np.minimum.reduceat(rows, group_starts) < np.maximum.reduceat(
        rows, group_starts
    )
    doc_counts = np.where(
        is_shared | (total_bytes > _PAGE_BYTES), total_bytes // min_bytes, 1
    )
    first_page = np.minimum.reduceat(runs.starts[order], group_starts) // _PAGE_BYTES
    return anchors[group_starts], {
        "count": doc_counts,
        "home": first_page * block_count + block,
    }


def _extract_candidate_passages(
    min_bytes: int,
    layout: CountLayout,
    holders_per_slice: int,
    block: int,
    documents: pa.Table,
    matches: pa.Table,
) -> ColumnArrays:
    """Extract a block's passages that may contain duplicate windows, keyed by bucket."""
    data, offsets = to_flat_bytes(documents["text"])
    runs = _anchor_runs(data, offsets, min_bytes)
    hashes, inverse = unique_inverse(runs.anchors)
    totals = layout.read(matches, hashes)
    candidates = np.flatnonzero(totals["count"][inverse])
    doc_counts = totals["count"][inverse[candidates]]
    buckets = totals["home"][inverse[candidates]]
    starts = runs.starts[candidates]
    ends = runs.ends[candidates]
    rows = runs.rows[candidates]

    # Round up to a power of two so that anchors in a passage usually get the same slice count.
    num_slices = 2 ** np.ceil(
        np.log2(np.maximum(doc_counts / holders_per_slice, 1))
    ).astype(np.int64)
    segment_ids = np.cumsum(starts != np.roll(ends, 1))
    passage_offsets = run_offsets(
        buckets, num_slices, segment_ids, starts // _SCAN_BYTES
    )
    first = passage_offsets[:-1]
    last = passage_offsets[1:] - 1
    lengths = ends[last] - starts[first] + min_bytes - 1

    doc_keys = (rows[first] * layout.partitions + block).astype(np.uint64)
    salt = mix64(doc_keys) % num_slices[first].astype(np.uint64)
    return {
        "home": mix64(buckets[first].astype(np.uint64) * GOLDEN_GAMMA + salt).view(
            np.int64
        ),
        "sliced": num_slices[first] > 1,
        "block": np.full(len(first), block),
        "start": starts[first],
        "doc_id": documents["doc_id"].fill_null(_MAX_ID).to_numpy()[rows[first]],
        "passage": to_binary_array(
            data[concat_ranges(starts[first], lengths)], lengths_to_offsets(lengths)
        ),
    }


def _find_group_repeats(passages: pa.Table, min_bytes: int) -> pa.Table:
    """Find duplicate spans in a group's passages, processing a few buckets at a time."""
    passages = passages.sort_by("home").combine_chunks()
    bucket_offsets = run_offsets(passages["home"].to_numpy())
    byte_offsets = lengths_to_offsets(pc.binary_length(passages["passage"]).to_numpy())
    return pa.concat_tables(
        _find_bucket_repeats(
            passages.slice(
                bucket_offsets[start], bucket_offsets[end] - bucket_offsets[start]
            ),
            min_bytes,
        )
        for start, end in chunk_ranges(byte_offsets[bucket_offsets], _MERGE_BYTES)
    )


def _find_bucket_repeats(passages: pa.Table, min_bytes: int) -> pa.Table:
    """Return confirmed duplicate spans and undecided windows that need a cross-slice check."""
    block, start, doc_id, is_sliced = (
        passages[name].to_numpy() for name in ("block", "start", "doc_id", "sliced")
    )
    data, offsets = to_flat_bytes(passages["passage"])
    lengths = np.diff(offsets)
    min_doc_ids = _min_doc_id_per_window(passages["passage"], doc_id, min_bytes)
    is_repeat = min_doc_ids < np.repeat(doc_id, lengths)
    run_starts, run_ends = find_true_runs(is_repeat, offsets)
    is_undecided = (
        np.repeat(is_sliced, lengths) & ~is_repeat & _window_starts(offsets, min_bytes)
    )
    undecided_starts = np.flatnonzero(is_undecided)

    first_windows = np.concatenate([run_starts, undecided_starts])
    last_windows = np.concatenate([run_ends - 1, undecided_starts])
    rows = np.searchsorted(offsets, first_windows, "right") - 1
    payload_lengths = np.repeat(
        [0, min_bytes], [len(run_starts), len(undecided_starts)]
    )
    group_cols = {
        "block": block[rows],
        "doc_id": doc_id[rows],
        "length": last_windows - first_windows + min_bytes,
        "undecided": to_binary_array(
            data[concat_ranges(first_windows, payload_lengths)],
            lengths_to_offsets(payload_lengths),
        ),
    }
    # Pre-aggregate so that a window repeated within a document is shuffled as a single row.
    spans = pa.table(
        {**group_cols, "start": first_windows + start[rows] - offsets[rows]}
    )
    return spans.group_by(list(group_cols), use_threads=False).aggregate(
        [("start", "list")]
    )


def _min_doc_id_per_window(
    passages: pa.ChunkedArray, doc_id: np.ndarray, min_bytes: int
) -> np.ndarray:
    """For each byte position, return the smallest id of a document containing the window there."""
    encoded = passages.combine_chunks().dictionary_encode()
    distinct = encoded.dictionary
    num_shards = min(len(distinct), max(2, math.ceil(distinct.nbytes / _SHARD_BYTES)))
    # Round-robin separates similar passages, so each shard has few long common prefixes to sort.
    shard_ids = np.arange(len(distinct)) % num_shards
    shard_order = np.argsort(shard_ids, kind="stable")
    inverse = np.argsort(shard_order)[encoded.indices.to_numpy()]
    text, offsets = to_flat_bytes(distinct.take(shard_order))
    lengths = np.diff(offsets)

    passage_min_ids = np.full(len(distinct), _MAX_ID)
    np.minimum.at(passage_min_ids, inverse, doc_id)
    window_min_ids = np.repeat(passage_min_ids, lengths)
    is_truncated = ~_window_starts(offsets, min_bytes)
    window_min_ids[is_truncated] = _MAX_ID

    suffixes, intervals = repeated_intervals(
        text, offsets[run_offsets(shard_ids[shard_order])], min_bytes
    )
    interval_min_ids = np.minimum.reduceat(window_min_ids[suffixes], intervals[:-1])
    window_min_ids[suffixes] = np.repeat(interval_min_ids, np.diff(intervals))
    window_min_ids[is_truncated] = _MAX_ID
    return window_min_ids[concat_ranges(offsets[inverse], lengths[inverse])]


def _resolve_undecided_windows(spans: DataFrame) -> DataFrame:
    """Return confirmed spans, plus undecided windows found in another slice with a smaller id."""
    is_confirmed = length("undecided") == 0
    window_spec = Window.partitionBy(
        "undecided", when(is_confirmed, xxhash64("block", "start_list"))
    )
    with_min_id = spans.withColumn("earliest", F.min("doc_id").over(window_spec))
    duplicates = with_min_id.filter(is_confirmed | (col("earliest") < col("doc_id")))
    return duplicates.select("block", "length", "start_list")


def _remove_spans(
    whole_characters: bool, documents: pa.Table, spans: pa.Table
) -> ColumnArrays:
    data, offsets = to_flat_bytes(documents["text"])
    starts = pc.list_flatten(spans["start_list"]).to_numpy()
    occurrences = pc.list_value_length(spans["start_list"]).to_numpy()
    ends = starts + np.repeat(spans["length"].to_numpy(), occurrences)
    if whole_characters:
        is_continuation = np.append((data & 0xC0) == 0x80, False)
        is_continuation[offsets] = False
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]

    is_removed = span_mask(len(data), starts, ends)
    starts, ends = find_true_runs(is_removed, offsets)
    span_offsets = np.searchsorted(starts, offsets)
    doc_starts = offsets[parent_indices(span_offsets)]
    removed_spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    retained_bytes = to_binary_array(
        data[~is_removed], offsets - lengths_to_offsets(ends - starts)[span_offsets]
    )
    return {
        "removed": to_list_array(removed_spans, span_offsets),
        "kept": pc.if_else(documents["text"].is_null(), None, retained_bytes),
    }
