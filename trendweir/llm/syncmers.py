"""Closed syncmer fingerprints, built from native Spark expressions without Python UDFs.

A k-mer, here a sequence of k words, is a closed syncmer if its first or last s-mer (sequence of s
words) has the minimum hash among its s-mers (Edgar, "Syncmers are more sensitive than minimizers
for selecting conserved k-mers"). Selection depends only on the k-mer, so a passage has the same
anchors in every text that contains it, regardless of whitespace. About 2 in k - s + 1 k-mers are
selected, including at least one of any k - s consecutive k-mers, so texts that share a passage of
2k - s - 1 words always share an anchor.

Null or blank texts have no anchors. A text too short to contain a syncmer gets a single anchor
covering the whole text. Long texts are never truncated.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_repeat,
    array_union,
    coalesce,
    col,
    concat,
    get,
    least,
    lit,
    lpad,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

KMER_WORDS = 6
SMER_WORDS = 2

# Thai, kana and Chinese are written without spaces, so each character is treated as a word.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0E7F\u3040-\u9FFF"
_WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"


def fingerprint_documents(
    docs: DataFrame, k: int = KMER_WORDS, s: int = SMER_WORDS
) -> DataFrame:
    """Add `anchors`, the closed syncmers of `text`, without a shuffle.

    Keeps all rows, including duplicates, and all other columns. Replaces any existing `anchors`.
    """
    return docs.withColumn("anchors", closed_syncmers(col("text"), k, s))


def closed_syncmers(text: Column, k: int = KMER_WORDS, s: int = SMER_WORDS) -> Column:
    """Return a text's anchors in order, as structs of word `position` and 32-bit `hash`.

    A k-mer is also selected if its first or last s-mer ties for the minimum hash.
    """
    if not 0 < s < k:
        raise ValueError("s must be above 0 and below k")
    last_offset = k - s

    def is_minimum(candidate: Column, others: list[Column]) -> Column:
        # Right-nested ANDs short-circuit, rejecting most k-mers after one or two comparisons.
        return reduce(
            lambda acc, cond: cond & acc, [candidate <= other for other in others]
        )

    def select_syncmers(smer_hashes: Column) -> Column:
        def is_closed(start: Column) -> Column:
            hashes = [
                smer_hashes[start],
                *(smer_hashes[start + i] for i in range(1, last_offset + 1)),
            ]
            return is_minimum(hashes[0], hashes[1:]) | is_minimum(
                hashes[-1], hashes[:-1]
            )

        def build_anchor(start: Column) -> Column:
            covering_offsets = [*range(0, last_offset, s), last_offset]
            return _anchor_struct(
                start, F.hash(*(smer_hashes[start + i] for i in covering_offsets))
            )

        starts = sequence(lit(0), size(smer_hashes) - 1 - last_offset)
        return transform(F.filter(starts, is_closed), build_anchor)

    def extract_anchors(words: Column) -> Column:
        smer_hashes = transform(
            sequence(lit(0), size(words) - s),
            lambda start: F.hash(
                words[start], *(words[start + i] for i in range(1, s))
            ),
        )
        syncmers = when(size(words) >= k, _evaluate_once(smer_hashes, select_syncmers))
        fallback = array_repeat(
            _anchor_struct(lit(0), F.hash(words)), least(size(words), lit(1))
        )
        return _evaluate_once(
            syncmers,
            lambda anchors: when(size(anchors) > 0, anchors).otherwise(fallback),
        )

    return _evaluate_once(
        regexp_extract_all(coalesce(text, lit("")), lit(_WORD_PATTERN), 0),
        extract_anchors,
    )


def fingerprint_text(anchors: Column) -> Column:
    """Concatenate the anchor hashes in order, formatting each as eight hexadecimal digits."""

    def to_hex(anchor: Column) -> Column:
        return lpad(F.hex(anchor["hash"].cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")

    return array_join(transform(anchors, to_hex), "")


def likeness(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two texts' anchor sets, or 1.0 if both are empty."""
    intersection_size = size(array_intersect(left["hash"], right["hash"]))
    union_size = size(array_union(left["hash"], right["hash"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def matching_positions(left: Column, right: Column) -> Column:
    """Return the `left` and `right` positions of each shared anchor, sorted by `left`.

    Matches from the same passage have the same position difference. For a repeated anchor, the
    last occurrence in the left text is matched with the first occurrence in the right.
    """

    def tag_side(anchors: Column, side: int) -> Column:
        return transform(
            anchors, lambda x: struct(x["hash"], lit(side).alias("side"), x["position"])
        ).cast("array<struct<hash: int, side: int, position: int>>")

    def find_matches(merged: Column) -> Column:
        def match_adjacent(first: Column, index: Column) -> Column:
            second = get(merged, index + 1)
            is_match = (first["hash"] == second["hash"]) & (
                first["side"] < second["side"]
            )
            positions = first["position"].alias("left"), second["position"].alias(
                "right"
            )
            return when(is_match, struct(*positions))

        return sort_array(array_compact(transform(merged, match_adjacent)))

    return _evaluate_once(
        sort_array(concat(tag_side(left, 0), tag_side(right, 1))), find_matches
    )


def _anchor_struct(position: Column, hash_value: Column) -> Column:
    return struct(position.alias("position"), hash_value.alias("hash"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if a lambda in `func` reuses it."""
    return transform(array(value), lambda x: func(x))[0]
