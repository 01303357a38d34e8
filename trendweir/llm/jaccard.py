"""Exact Jaccard similarity self-join on word shingles, using a blocked sparse matrix product.

With one row per document and one column per shingle, the incidence matrix times its transpose
gives all intersection sizes. Two sets of sizes a and b reach similarity t only if
`t * a <= b <= a / t` and their overlap is at least `t * (a + b) / (1 + t)`, so most of the product
can be pruned:

1. A count table gives each shingle's document frequency. Shingles unique to one document add no
   overlap and are dropped, as are rows left with less than a fraction t of their entries.
   Identical rows are deduplicated.
2. Rows are partitioned into bounded blocks by minimum hash, which co-locates similar rows.
3. Prefix filtering: similar rows share one of their rarest shingles, their prefix. A row probes
   another block only if a row of compatible size there has one of them in its prefix too.
4. Each block is multiplied by its own (resident) rows and by its probe rows. Probes are split into
   bounded batches (lanes), and each task processes one (block, lane) tile.

A cluster of near duplicates spans as many tiles as it needs, and `cluster_near_duplicates` never
emits its pairs. Counting them takes quadratic work. Without `count_links`, rows that are already
connected are not compared again, and the work for a densely connected cluster is roughly linear.

Text is split on ASCII whitespace, and A to Z are lowercased. A document's set holds the 64-bit
hashes of its distinct shingles, and a text shorter than one shingle is treated as a single
shingle. A null or blank text has an empty set, which matches nothing.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from trendweir.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    unique_counts,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    unique_inverse,
    mix64,
    segment_sums,
)
from trendweir.llm.blocks import BLOCK_BYTES, DocumentBlocks, ColumnArrays
from trendweir.llm.count_tables import CountLayout, Measures
from trendweir.llm.texts import split_lowercase_words
from trendweir.llm.tiles import summarize_matches, linked_pairs
from trendweir.operators.components import connected_components
from trendweir.operators.joins import lookup_join
from trendweir.sources.scratch import materialize, new_scratch_path, scratch_scope

# Target number of matrix entries per row block, and per lane of probe rows.
TILE_ENTRIES = 2**17

# Each row counts as at least this many entries, which bounds the number of rows per block.
_MIN_ROW_WEIGHT = 128

# Key collisions only overestimate shingle frequencies, so they never cause a missed match.
_EXTRA_HASH_BITS = 2

_MATRIX_ROW_SCHEMA = "n_shingles long, signature binary, n_shared long, home long, prefix array<long>, shared binary"


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
    tile_entries: int = TILE_ENTRIES,
    count_links: bool = True,
) -> DataFrame:
    """Link documents with similarity of at least `threshold` and label the connected components.

    Returns one row per input row with `doc_id`, `n_shingles`, `component_id` (the smallest id in
    its component), `n_links` (the number of other rows it is linked to), `representative_id` (the
    smallest id with an identical shingle set) and `text_hash` (the `xxhash64` of its text). If
    `count_links` is false, `n_links` is omitted and the same components take fewer comparisons.

    Every row is treated as a document, so duplicate rows are linked to each other. Rows with a null
    id are included, but `component_id` is null only if the whole component has null ids. Other
    columns are ignored, and empty input gives empty output.
    """
    spark = docs.sparkSession
    result_path = new_scratch_path(spark, "classes")
    min_similarity = _to_fraction(threshold)
    with scratch_scope(spark):
        matrix = _build_incidence_matrix(
            docs, shingle_words, min_similarity, block_bytes
        )
        sets = _distinct_sets(matrix)
        product = _GramMatrix(
            matrix, _assign_row_blocks(sets, tile_entries), min_similarity, tile_entries
        )
        clusters = _summarize_clusters(
            sets, product.all_links() if count_links else product.connecting_links()
        )
        members = matrix.select("doc_id", "text_hash", "n_shingles", "signature")
        result = lookup_join(members, clusters, ["signature"]).select(
            "doc_id",
            "n_shingles",
            coalesce("component_id", "doc_id").alias("component_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
            coalesce("first_id", "doc_id").alias("representative_id"),
            "text_hash",
        )
        return materialize(
            result if count_links else result.drop("n_links"), result_path
        )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
    tile_entries: int = TILE_ENTRIES,
) -> DataFrame:
    """Return one row per pair of distinct, similar shingle sets.

    The columns are `left_id`, `right_id`, `n_common` and `similarity`. Each set is identified by
    the `representative_id` that `cluster_near_duplicates` assigns to its documents, and `left_id`
    is the smaller id. Documents with a null id are excluded.
    """
    spark = docs.sparkSession
    result_path = new_scratch_path(spark, "pairs")
    min_similarity = _to_fraction(threshold)
    with scratch_scope(spark):
        docs_with_id = docs.filter(col("doc_id").isNotNull())
        matrix = _build_incidence_matrix(
            docs_with_id, shingle_words, min_similarity, block_bytes
        )
        block_assignments = _assign_row_blocks(_distinct_sets(matrix), tile_entries)
        tiles = _GramMatrix(
            matrix, block_assignments, min_similarity, tile_entries
        ).all_tiles()
        pairs = tiles.applyInArrow(
            lambda tile: linked_pairs(tile, min_similarity),
            "left_id long, right_id long, n_common long, n_union long",
        )
        result = pairs.select(
            least("left_id", "right_id").alias("left_id"),
            greatest("left_id", "right_id").alias("right_id"),
            "n_common",
            (col("n_common") / col("n_union")).alias("similarity"),
        )
        return materialize(result, result_path)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    skip_connected: bool = False,
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all its columns.

    If several rows share that id, one is kept per distinct text. Documents with no words belong to
    no cluster and are kept. See `cluster_near_duplicates` for the clustering rules.

    `skip_connected` gives the same result without comparing documents already in the same cluster.
    It runs more Spark jobs, and is meant for corpora where a cluster has very many distinct texts.
    """
    clusters = cluster_near_duplicates(
        docs, shingle_words, threshold, count_links=not skip_connected
    )
    # The hash of a long is one-to-one and never null, so the anti join and the deduplication can
    # share one shuffle on it.
    join_keys = ["id_hash", "text_hash"]
    id_hash = xxhash64(col("doc_id").cast("long")).alias("id_hash")
    duplicates = clusters.filter(~col("doc_id").eqNullSafe(col("component_id")))
    keyed_docs = docs.select(
        id_hash, xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    retained_docs = keyed_docs.join(
        duplicates.select(id_hash, "text_hash"), join_keys, "left_anti"
    )
    return retained_docs.dropDuplicates(join_keys).select("row.*")


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def _build_incidence_matrix(
    docs: DataFrame, shingle_words: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Build one row per document. `shared` and `prefix` are populated only for match candidates."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    hashed_docs = docs.select("doc_id", "text", xxhash64("text").alias("text_hash"))
    blocks = DocumentBlocks(hashed_docs, ["text_hash"], block_bytes)
    layout = CountLayout.for_corpus(blocks, _EXTRA_HASH_BITS)

    def count_doc_frequencies(
        _: int, documents: pa.Table
    ) -> tuple[np.ndarray, Measures]:
        shingles, columns, _ = _index_shingles(documents, shingle_words)
        return shingles, {"count": np.bincount(columns)}

    entries = layout.explode(blocks, count_doc_frequencies)
    frequencies = layout.join(entries, layout.total(entries, min_count=2))
    prune = partial(_prefix_filter_rows, shingle_words, threshold, layout)
    return materialize(blocks.per_document(prune, _MATRIX_ROW_SCHEMA, frequencies))


def _index_shingles(documents: pa.Table, shingle_words: int) -> tuple[np.ndarray, ...]:
    """Return a block's distinct shingles, sorted shingle indices per document, and row offsets."""
    words = split_lowercase_words(documents["text"])
    *_, ngrams = words.ngrams(shingle_words)
    rows = parent_indices(words.offsets)
    is_full_shingle = (
        words.places() >= np.minimum(np.diff(words.offsets), shingle_words)[rows] - 1
    )
    shingles, columns = unique_inverse(ngrams[is_full_shingle])
    entries = unique_counts(rows[is_full_shingle] << 32 | columns)[0]
    offsets = np.searchsorted(entries, np.arange(len(documents) + 1) << 32)
    return shingles, entries & 0xFFFFFFFF, offsets


def _prefix_filter_rows(
    shingle_words: int,
    threshold: Fraction,
    layout: CountLayout,
    documents: pa.Table,
    matches: pa.Table,
) -> ColumnArrays:
    shingles, columns, offsets = _index_shingles(documents, shingle_words)
    hashes = shingles[columns]
    frequency = layout.read(matches, shingles)["count"][columns]
    sizes = np.diff(offsets)
    signature = np.column_stack(
        [
            segment_sums(hashes, offsets),
            segment_sums(mix64(hashes + GOLDEN_GAMMA), offsets),
        ]
    )

    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    is_candidate = (segment_sums(frequency > 0, offsets) >= min_overlap) & (sizes > 0)
    keep_mask = (frequency > 0) & np.repeat(is_candidate, sizes)
    n_shared = segment_sums(keep_mask, offsets)
    shared = hashes[keep_mask].view(np.int64)
    shared_offsets = lengths_to_offsets(n_shared)

    frequency_order = np.lexsort([frequency[keep_mask], parent_indices(shared_offsets)])
    prefix_sizes = np.where(is_candidate, n_shared - min_overlap + 1, 0)
    prefix = shared[frequency_order[concat_ranges(shared_offsets[:-1], prefix_sizes)]]
    return {
        "n_shingles": sizes,
        "signature": to_binary_array(signature.ravel(), 2 * np.arange(len(sizes) + 1)),
        "n_shared": n_shared,
        "home": pa.array(np.append(shared, 0)[shared_offsets[:-1]], mask=~is_candidate),
        "prefix": to_list_array(prefix, lengths_to_offsets(prefix_sizes)),
        "shared": to_binary_array(shared, shared_offsets),
    }


def _distinct_sets(matrix: DataFrame) -> DataFrame:
    """Return one narrow row per shingle set that is duplicated or is a match candidate."""
    sets = (
        matrix.filter(col("n_shingles") > 0)
        .groupBy("signature")
        .agg(
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
            F.min("home").alias("home"),
            greatest(F.min("n_shared"), lit(_MIN_ROW_WEIGHT)).alias("weight"),
        )
    )
    return materialize(sets.filter(col("home").isNotNull() | (col("copies") > 1)))


def _assign_row_blocks(sets: DataFrame, tile_entries: int) -> DataFrame:
    """Assign candidate sets to blocks, combining small `home` buckets and splitting large ones."""
    candidates = sets.filter(col("home").isNotNull())
    n_blocks = math.ceil(
        (candidates.agg(F.sum("weight")).first()[0] or 1) / tile_entries
    )
    buckets = candidates.groupBy("home").agg(
        ceil(F.sum("weight") / tile_entries).alias("parts")
    )
    rows = lookup_join(candidates, buckets.filter(col("parts") > 1), ["home"])
    salted_block = xxhash64("home", pmod(xxhash64("signature"), "parts"))
    block = when(col("parts") > 1, salted_block).otherwise(pmod("home", lit(n_blocks)))
    return materialize(rows.withColumn("block", block).drop("home", "parts"))


@dataclass(frozen=True)
class _GramMatrix:
    """The product of an incidence matrix and its transpose, using the row blocks in `placed`.

    A posting lists the `sets` in a `block` whose prefix contains a given `column`, along with their
    minimum (`least`) and maximum (`most`) size. A probe pairs the `sets` of a posting in block
    `origin` with another posting for that column. A column shared by a large cluster therefore
    produces rows at the block level, never per pair of documents.
    """

    matrix: DataFrame
    placed: DataFrame
    threshold: Fraction
    tile_entries: int

    def all_tiles(self) -> GroupedData:
        """Return tiles that cover each pair of similar sets exactly once."""
        postings = self._postings()
        probe_side = postings.select(col("block").alias("origin"), "column", "sets")
        probes = probe_side.join(postings.drop("sets"), "column").filter(
            col("origin") < col("block")
        )
        return self._tiles(
            self._per_set("shared"), _seats(self.placed, self._visits(probes))
        )

    def all_links(self) -> DataFrame:
        """Return match summaries covering all links."""
        return self._summaries(self.all_tiles())

    def connecting_links(self) -> DataFrame:
        """Summarize enough links to give the same connected components as the full product.

        In the first pass, a set probes only the next block for each of its columns, which is enough
        to connect the blocks of a large cluster. The second pass runs the skipped probes only
        between sets still in different components, from the smaller component to the larger.
        """
        column_window = Window.partitionBy("column")
        neighbour_cols = {
            "host": lead(struct("block", "least", "most")).over(
                column_window.orderBy("block")
            ),
            "n_blocks": count("*").over(column_window),
        }
        postings = materialize(
            self._postings().withColumns(neighbour_cols).filter("n_blocks > 1")
        )
        probes = postings.select(col("block").alias("origin"), "sets", "host.*")
        assignments = _seats(
            self.placed, self._visits(probes.filter(col("block").isNotNull()))
        )
        initial_links = self._summaries(
            self._tiles(self._per_set("shared"), assignments)
        )

        probe_rows = self._visits(
            _cross_component_probes(
                postings.filter("n_blocks > 2"), _label_components(initial_links)
            )
        )
        target_sets = self.placed.join(probe_rows.select("block").distinct(), "block")
        # Skip lane 0: it compares a block's own rows with each other, which the first pass did.
        assignments = materialize(
            _seats(target_sets, probe_rows).withColumn("lane", col("lane") + 1)
        )
        assigned_sets = self._per_set("shared").join(
            assignments, "signature", "left_semi"
        )
        return initial_links.unionByName(
            self._summaries(self._tiles(assigned_sets, assignments))
        )

    def _per_set(self, column: str) -> DataFrame:
        candidates = self.matrix.filter(col("home").isNotNull())
        return candidates.select("signature", "n_shingles", column).dropDuplicates(
            ["signature"]
        )

    def _postings(self) -> DataFrame:
        prefixes = self._per_set("prefix").join(self.placed, "signature")
        return _build_postings(
            prefixes.repartition("block").withColumn("column", explode("prefix"))
        )

    def _visits(self, probes: DataFrame) -> DataFrame:
        """Return (signature, block, lane) for each probing set that passes the size filter."""
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator

        def passes_size_filter(probe_set: Column) -> Column:
            size = probe_set["n_shingles"]
            return (size * denominator >= col("least") * numerator) & (
                size * numerator <= col("most") * denominator
            )

        probe_groups = probes.groupBy("block", "origin").agg(
            array_distinct(
                flatten(collect_set(F.filter("sets", passes_size_filter)))
            ).alias("sets")
        )
        weight = aggregate("sets.weight", lit(0).cast("long"), lambda acc, x: acc + x)
        block_window = Window.partitionBy("block").orderBy("origin")
        lane = floor((F.sum(weight).over(block_window) - weight) / self.tile_entries)
        signature = explode("sets.signature").alias("signature")
        return materialize(
            probe_groups.withColumn("lane", lane).select(signature, "block", "lane")
        )

    def _tiles(self, rows: DataFrame, assignments: DataFrame) -> GroupedData:
        rows_with_ids = rows.join(
            self.placed.select("signature", "first_id", "copies"), "signature"
        )
        return rows_with_ids.join(assignments, "signature").groupBy("block", "lane")

    def _summaries(self, tiles: GroupedData) -> DataFrame:
        threshold = self.threshold
        schema = "signature binary, leader binary, n_linked long"
        return materialize(
            tiles.applyInArrow(lambda tile: summarize_matches(tile, threshold), schema)
        )


def _build_postings(entries: DataFrame, *extra_cols: str) -> DataFrame:
    """Aggregate prefix entries into one posting list per block and column."""
    return entries.groupBy("block", "column").agg(
        collect_list(struct("signature", "n_shingles", "weight", *extra_cols)).alias(
            "sets"
        ),
        F.min("n_shingles").alias("least"),
        F.max("n_shingles").alias("most"),
    )


def _cross_component_probes(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """Build probes from each set to other blocks where a larger component shares a prefix column.

    A column's largest component issues no probes, so it is filtered out before the postings join.
    """
    sized_labels = lookup_join(
        labels, labels.groupBy("component").count(), ["component"]
    )
    entries = postings.select("block", "column", inline("sets")).join(
        sized_labels, "signature", "left"
    )
    rank = struct(coalesce("count", lit(1)), coalesce("component", "signature"))
    ranked_postings = _build_postings(
        entries.withColumn("rank", rank), "rank"
    ).withColumn("top", array_max("sets.rank"))
    is_outranked = array_min("sets.rank") < F.max("top").over(
        Window.partitionBy("column")
    )
    probe_side = ranked_postings.withColumn("outranked", is_outranked).filter(
        "outranked"
    )
    return (
        probe_side.select(col("block").alias("origin"), "column", "sets")
        .join(ranked_postings.drop("sets"), "column")
        .withColumn(
            "sets", F.filter("sets", lambda probe_set: probe_set["rank"] < col("top"))
        )
        .filter((col("origin") != col("block")) & (F.size("sets") > 0))
    )


def _seats(hosts: DataFrame, visits: DataFrame) -> DataFrame:
    """Assign rows to tiles: each probe row to its lane, and a block's own rows to all its lanes."""
    last_lanes = visits.groupBy("block").agg(F.max("lane").alias("last_lane"))
    lanes = sequence(lit(0), coalesce("last_lane", lit(0)))
    resident_rows = hosts.join(last_lanes, "block", "left").select(
        "signature", "block", explode(lanes).alias("lane"), lit(True).alias("resident")
    )
    return resident_rows.unionByName(visits.withColumn("resident", lit(False)))


def _label_components(summaries: DataFrame) -> DataFrame:
    """Return the connected `component` of each linked `signature`."""
    edges = summaries.select(
        col("signature").alias("source"), col("leader").alias("target")
    )
    return connected_components(edges).withColumnRenamed("node", "signature")


def _summarize_clusters(sets: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return each set's smallest id, its cluster's smallest id, and its per-document link count."""
    link_counts = summaries.groupBy("signature").agg(
        F.sum("n_linked").alias("n_linked")
    )
    labelled = materialize(
        sets.join(_label_components(summaries), "signature", "left")
        .join(link_counts, "signature", "left")
        .select(
            "signature",
            "first_id",
            coalesce("component", "signature").alias("component"),
            (coalesce("n_linked", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup_join(labelled, component_ids, ["component"]).drop("component")
