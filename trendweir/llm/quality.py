"""Document quality scoring with a line-level conditional random field (CRF).

Each line is classified as good or bad from surface features of itself and its two neighbours. No
features depend on vocabulary, so one model covers all whitespace-delimited languages. A document's
score is the expected fraction of its bytes that are in good lines.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, xxhash64

from trendweir.llm.arrays import (
    GOLDEN_GAMMA,
    to_flat_bytes,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    segment_sums,
)
from trendweir.llm.crf import LinearChainCrf
from trendweir.llm.shipping import broadcast_model
from trendweir.llm.texts import split_batches, split_words

# Maximum number of labelled documents used for training.
SAMPLE_DOCUMENTS = 3000

_BATCH_BYTES = 256 * 1024

# Character classes by byte. Unlisted bytes, such as those of non-ASCII letters, get class 0.
_CHAR_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".!?",
    "pauses": b"\"'(),-:;",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
}
_LINE_FEATURES = (
    *_CHAR_CLASSES,
    "log_length",
    "log_word_length",
    "short_words",
    "stutters",
    "repeated_pairs",
    "starts_with_capital",
    "ends_with_stop",
    "exists",
)
FEATURE_NAMES = tuple(
    f"{line}_{name}" for line in ("own", "previous", "next") for name in _LINE_FEATURES
)


class _LineFeatures(NamedTuple):
    """Document-relative byte spans and features of non-blank lines, with per-document offsets."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    offsets: np.ndarray

    def shares(self) -> np.ndarray:
        lengths = self.ends - self.starts
        return (
            lengths / segment_sums(lengths, self.offsets)[parent_indices(self.offsets)]
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = SAMPLE_DOCUMENTS,
    seed: int = 0,
) -> LinearChainCrf:
    """Fit the CRF on `labels`, which has columns `doc_id` and `quality` (1 = good, 0 = bad).

    Trains on all lines of at most `sample_size` documents, sampled by hash. Label rows containing
    nulls are dropped, and multiple labels for a document are averaged. With no labelled text, the
    model gives every line a probability of 0.5.
    """

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            lines = _extract_line_features(batch["text"])
            features = to_list_array(
                lines.features.ravel(), lines.offsets * len(FEATURE_NAMES)
            )
            featurized = batch.drop_columns("text").append_column("features", features)
            yield featurized.append_column(
                "shares", to_list_array(lines.shares(), lines.offsets)
            )

    sample_hash = xxhash64(lit(seed), "doc_id")
    valid_labels = labels.select(
        "doc_id", col("quality").cast("double").alias("quality")
    ).dropna()
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("quality"))
    matched_labels = mean_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    # The broadcast is bounded by `sample_size` rows.
    sampled_labels = broadcast(matched_labels.orderBy(sample_hash).limit(sample_size))
    texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    examples = texts.select(
        xxhash64(sample_hash, "text").alias("draw"), "quality", "text"
    ).distinct()
    schema = "draw long, quality double, features array<float>, shares array<double>"
    featurized = examples.mapInArrow(featurize, schema)
    sample = featurized.orderBy("draw").limit(sample_size).toArrow()

    features = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(FEATURE_NAMES))
    )
    if len(features) == 0:
        return LinearChainCrf(np.zeros(len(FEATURE_NAMES)))
    offsets = lengths_to_offsets(pc.list_value_length(sample["shares"]).to_numpy())
    line_weights = pc.list_flatten(sample["shares"]).to_numpy()
    return LinearChainCrf.fit(
        features, line_weights, offsets, sample["quality"].to_numpy()
    )


def score_quality(docs: DataFrame, model: LinearChainCrf) -> DataFrame:
    """Add a quality `score` in [0, 1], computed from all lines of `text` alone, without a shuffle.

    Null or blank text scores 0. All rows, including duplicates, and all other columns are
    preserved. An existing `score` column is overwritten.
    """

    def aggregate_scores(lines: _LineFeatures, good_probs: np.ndarray) -> pa.Array:
        return pa.array(
            segment_sums(good_probs * lines.shares(), lines.offsets).round(9)
        )

    return docs.withColumn(
        "score",
        _predict_line_quality(docs.sparkSession, model, aggregate_scores, "double"),
    )


def label_lines(docs: DataFrame, model: LinearChainCrf) -> DataFrame:
    """Add `lines`, with each non-blank line's UTF-8 byte span and probability of being `good`.

    Null or blank text has no lines. An existing `lines` column is overwritten.
    """

    def to_line_structs(lines: _LineFeatures, good_probs: np.ndarray) -> pa.Array:
        columns = [lines.starts, lines.ends, good_probs]
        return to_list_array(
            pa.StructArray.from_arrays(columns, ["start", "end", "good"]), lines.offsets
        )

    result_type = "array<struct<start: long, end: long, good: double>>"
    return docs.withColumn(
        "lines",
        _predict_line_quality(docs.sparkSession, model, to_line_structs, result_type),
    )


def _predict_line_quality(
    spark: SparkSession,
    model: LinearChainCrf,
    postprocess: Callable[[_LineFeatures, np.ndarray], pa.Array],
    result_type: str,
) -> Column:
    model_broadcast = broadcast_model(spark, model)

    @arrow_udf(result_type)
    def predict_lines(texts: pa.Array) -> pa.Array:
        results = []
        for batch in split_batches([pa.record_batch({"text": texts})], _BATCH_BYTES):
            lines = _extract_line_features(batch["text"])
            results.append(
                postprocess(
                    lines,
                    model_broadcast.value.marginals(lines.features, lines.offsets),
                )
            )
        return pa.concat_arrays(results)

    return predict_lines("text")


def _extract_line_features(texts: pa.Array) -> _LineFeatures:
    data, offsets = to_flat_bytes(texts)
    words = split_words(data, offsets)
    doc_indices = parent_indices(words.offsets)
    newlines_before = np.searchsorted(np.flatnonzero(data == ord("\n")), words.starts)
    word_offsets = run_offsets(doc_indices, newlines_before)
    starts = words.starts[word_offsets[:-1]]
    ends = words.ends[word_offsets[1:] - 1]
    lengths = ends - starts
    word_counts = np.diff(word_offsets)

    class_lookup = np.zeros(256, dtype=np.uint8)
    codes = {name: code for code, name in enumerate(_CHAR_CLASSES, start=1)}
    for name, chars in _CHAR_CLASSES.items():
        class_lookup[list(chars)] = codes[name]
    char_classes = class_lookup[data]

    def char_class_ratio(name: str) -> np.ndarray:
        positions = np.flatnonzero(char_classes == codes[name])
        return (
            np.searchsorted(positions, ends) - np.searchsorted(positions, starts)
        ) / lengths

    *_, bigrams = words.ngrams(2)
    values = {
        **{name: char_class_ratio(name) for name in _CHAR_CLASSES},
        "log_length": np.log(lengths),
        "log_word_length": np.log(lengths / word_counts),
        "short_words": segment_sums(words.ends - words.starts <= 3, word_offsets)
        / word_counts,
        "stutters": 1
        - _count_per_segment(run_offsets(doc_indices, words.hashes)[:-1], word_offsets)
        / word_counts,
        "repeated_pairs": 1
        - _count_per_segment(_first_occurrences(bigrams, doc_indices), word_offsets)
        / word_counts,
        "starts_with_capital": char_classes[starts] == codes["capitals"],
        "ends_with_stop": char_classes[ends - 1] == codes["stops"],
        "exists": np.ones(len(starts)),
    }
    current = np.column_stack([values[name] for name in _LINE_FEATURES]).astype(
        np.float32
    )

    line_doc_indices = doc_indices[word_offsets[:-1]]
    previous = np.zeros_like(current)
    following = np.zeros_like(current)
    adjacent = np.flatnonzero(line_doc_indices[1:] == line_doc_indices[:-1])
    previous[adjacent + 1], following[adjacent] = (
        current[adjacent],
        current[adjacent + 1],
    )
    doc_starts = offsets[line_doc_indices]
    line_offsets = np.searchsorted(line_doc_indices, np.arange(len(offsets)))
    return _LineFeatures(
        starts - doc_starts,
        ends - doc_starts,
        np.hstack([current, previous, following]),
        line_offsets,
    )


def _first_occurrences(hashes: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Return the sorted positions of each hash's first occurrence within each document."""
    keys = hashes + doc_indices.astype(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(keys)
    return np.sort(np.minimum.reduceat(order, run_offsets(keys[order])[:-1]))


def _count_per_segment(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(positions, offsets))
