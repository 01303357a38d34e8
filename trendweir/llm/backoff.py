"""Stupid-backoff scoring (Brants et al., "Large language models in machine translation").

A word's score is `count(n-gram) / count(its first n - 1 words)` for the longest observed n-gram
ending at that word, multiplied by `backoff` for each context word dropped. With no context, the
score is `count(word) / total words`. An out-of-vocabulary word gets a count of 1 and one extra
backoff step. Words at the start of a text use whatever context is available. Text is tokenised on
ASCII whitespace, with A to Z lowercased.

The model is a hash-partitioned count table that is never collected onto one node. Document n-grams
are exploded and joined to it, and their log scores are summed per document. N-grams are keyed by
hash, with keys wide enough for a collision rate of about one in a million on corpora up to 50 TB.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from trendweir.llm.arrays import (
    unique_counts,
    parent_indices,
    unique_inverse,
    segment_sums,
)
from trendweir.llm.blocks import BLOCK_BYTES, DocumentBlocks, ColumnArrays
from trendweir.llm.count_tables import CountLayout, Measures
from trendweir.llm.texts import Words, split_lowercase_words
from trendweir.sources.scratch import materialize

_EXTRA_HASH_BITS = 17


@dataclass(frozen=True)
class NgramCounts:
    """Corpus-wide counts of all n-grams of up to `order` words."""

    table: DataFrame
    layout: CountLayout
    order: int


def count_ngrams(
    corpus: DataFrame,
    order: int = 3,
    path: str | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> NgramCounts:
    """Count all n-grams in the corpus and materialise the table at `path` or in scratch space.

    Rows with the same id and text are counted once.
    """
    blocks = DocumentBlocks(corpus, block_bytes=block_bytes)
    layout = CountLayout.for_corpus(blocks, _EXTRA_HASH_BITS)
    counts_df = layout.total(_explode_ngrams(blocks, layout, order))
    return NgramCounts(materialize(counts_df, path), layout, order)


def score_documents(
    docs: DataFrame,
    counts: NgramCounts | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each document using `counts`, or leave-one-out `order`-gram counts if omitted.

    Leave-one-out scoring stops a document's own n-grams from inflating its score, though a
    duplicate with a different id still does. Each input row yields `doc_id`, `n_words`,
    `n_backed_off` (words that needed backoff), `log10_score` (summed over words) and `perplexity`.

    Null or blank text has no words, a score of 0 and a null perplexity. Rows with a null id are
    scored normally. Rows with the same id and text count as one document, but each gets an output
    row. Other columns are ignored, and empty input produces empty output.
    """
    blocks = DocumentBlocks(docs, block_bytes=block_bytes)
    leave_one_out = counts is None
    if leave_one_out:
        layout = CountLayout.for_corpus(blocks, _EXTRA_HASH_BITS)
        exploded_df = _explode_ngrams(blocks, layout, order)
        # Prune singletons: they occur in no other document, so their counts are never needed.
        counts_df = layout.total(exploded_df, min_count=2)
    else:
        counts_df, layout, order = counts.table, counts.layout, counts.order
        exploded_df = _explode_ngrams(blocks, layout, order)

    def score_block(documents: pa.Table, matches: pa.Table) -> ColumnArrays:
        words = split_lowercase_words(documents["text"])
        ngram_counts = _ngram_counts_per_word(
            words, order, layout, matches, leave_one_out
        )
        scores, backoff_steps = _word_scores(ngram_counts, words.places(), backoff)
        return {
            "n_words": np.diff(words.offsets),
            "n_backed_off": segment_sums(backoff_steps > 0, words.offsets),
            "log10_score": segment_sums(scores, words.offsets),
        }

    scored_df = blocks.per_document(
        score_block,
        "n_words long, n_backed_off long, log10_score double",
        layout.join(exploded_df, counts_df),
    )
    return scored_df.withColumn(
        "perplexity", F.pow(10.0, -try_divide("log10_score", "n_words"))
    )


def _hash_ngrams(words: Words, order: int) -> np.ndarray:
    """Return 0 for the empty n-gram, then the n-gram hashes for each length in text order."""
    positions = words.places()
    complete = (
        hashes[positions >= context]
        for context, hashes in enumerate(words.ngrams(order))
    )
    return np.concatenate([np.zeros(1, dtype=np.uint64), *complete])


def _explode_ngrams(
    blocks: DocumentBlocks, layout: CountLayout, order: int
) -> DataFrame:
    if order < 1:
        raise ValueError("order must be at least 1")

    def count_block_ngrams(_: int, documents: pa.Table) -> tuple[np.ndarray, Measures]:
        words = split_lowercase_words(documents["text"])
        hashes, counts = unique_counts(_hash_ngrams(words, order))
        # The empty n-gram is the context of every unigram, so its count is the total word count.
        counts[0] = len(words.hashes)
        return hashes, {"count": counts}

    return layout.explode(blocks, count_block_ngrams)


def _ngram_counts_per_word(
    words: Words,
    order: int,
    layout: CountLayout,
    matches: pa.Table,
    leave_one_out: bool,
) -> np.ndarray:
    """Return the count of the n-gram ending at each word, with one row per n from 0 to `order`."""
    hashes, inverse = unique_inverse(_hash_ngrams(words, order))
    totals = layout.read(matches, hashes)["count"]
    doc_indices = parent_indices(words.offsets)
    positions = words.places()

    counts = np.zeros((order + 1, len(positions)), dtype=np.int64)
    counts[0] = totals[0] - leave_one_out * np.diff(words.offsets)[doc_indices]
    inverse = inverse[1:]
    for n in range(1, order + 1):
        ends = np.flatnonzero(positions >= n - 1)
        ngram_ids = inverse[: len(ends)]
        inverse = inverse[len(ends) :]
        counts[n, ends] = totals[ngram_ids]
        if leave_one_out:
            doc_ngram_ids = unique_inverse(doc_indices[ends] * len(hashes) + ngram_ids)[
                1
            ]
            counts[n, ends] -= np.bincount(doc_ngram_ids)[doc_ngram_ids]
    return np.maximum(counts, 0, out=counts)


def _word_scores(
    counts: np.ndarray, positions: np.ndarray, backoff: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's log10 score and number of backoff steps."""
    order = len(counts) - 1
    ratio = 1 / np.maximum(counts[0], 1)
    matched_order = np.zeros(len(positions), dtype=np.int64)
    for n in range(1, order + 1):
        ends = np.flatnonzero(counts[n])
        context_counts = counts[0, ends] if n == 1 else counts[n - 1, ends - 1]
        ratio[ends] = counts[n, ends] / np.maximum(context_counts, counts[n, ends])
        matched_order[ends] = n
    backoff_steps = np.minimum(positions + 1, order) - matched_order
    return np.log10(ratio) + backoff_steps * math.log10(backoff), backoff_steps
