"""Exact top-k vector search with a KD-tree per shard.

Vectors are hash-partitioned into shards of bounded size, and each shard's tree is built once.
Queries are grouped into blocks and run in rounds: first against one shard, then fifteen more, and
so on. Each query's k-th best score becomes its lower bound for the next round, which prunes nodes
from the start and limits the task's output to better candidates.

Pruning is effective on low-dimensional or clustered data. On dense, high-dimensional vectors most
leaves must be scanned, and the cost approaches queries times vectors, as for any exact search.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from trendweir.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from trendweir.llm.kd_tree import METRICS, KdTree
from trendweir.sources.scratch import materialize

SHARD_ROWS = 8192
LEAF_ROWS = 64
BLOCK_QUERIES = 16384

_QUERY_BATCH_SIZE = 256
_ROUND_GROWTH_FACTOR = 16


@dataclass(frozen=True)
class KdIndex:
    """A table with one KD-tree per shard. Vector components are of type `long` or `double`."""

    trees: DataFrame
    shards: int
    component_type: str


def build_index(
    vectors: DataFrame, shard_rows: int = SHARD_ROWS, leaf_rows: int = LEAF_ROWS
) -> KdIndex:
    """Build a sharded KD-tree index from `vec_id` and the numeric array column `embedding`.

    Rows with a null id, a null vector, or a null or non-finite component are skipped. Rows are
    deduplicated by id and vector, shorter vectors are zero-padded, and other columns are ignored.
    """
    is_integral = isinstance(
        vectors.schema["embedding"].dataType.elementType, IntegralType
    )
    component_type = "long" if is_integral else "double"
    valid_vectors = _filter_valid_vectors(vectors, component_type)
    n_shards = max(1, math.ceil(valid_vectors.count() / shard_rows))
    sharded = valid_vectors.distinct().withColumn("shard", pmod("key", lit(n_shards)))

    def build_shard_tree(key: tuple, rows: pa.Table) -> pa.Table:
        tree = KdTree.build(
            rows["vec_id"].to_numpy(), _to_matrix(rows["embedding"]), leaf_rows
        )
        arrays = {
            name: to_list_array(values.ravel(), np.array([0, values.size]))
            for name, values in tree._asdict().items()
        }
        return pa.table({"shard": [key[0].as_py()], **arrays})

    coordinate_fields = f"points array<{component_type}>, low array<{component_type}>, high array<{component_type}>"
    trees = sharded.groupBy("shard").applyInArrow(
        build_shard_tree, f"shard long, ids array<long>, {coordinate_fields}"
    )
    return KdIndex(materialize(trees), n_shards, component_type)


def find_nearest_neighbours(
    index: KdIndex,
    queries: DataFrame,
    k: int = 10,
    metric: str = "inner_product",
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the top k vectors per query as rows of `query_id`, `rank`, `vec_id` and `score`.

    The score is the inner product, or the negative squared distance for `euclidean`. Integer
    scores are exact and are clamped to the range of a long. Ties go to the smaller id, and vectors
    with the query's own id are excluded. Queries are validated as in `build_index` and cast to the
    index's type; distinct queries that share an id are ranked separately. A query with fewer than
    k candidates returns all of them.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(f"k must be positive, and metric one of {METRICS}")
    valid_queries = materialize(
        _filter_valid_vectors(queries, index.component_type).distinct()
    )
    n_blocks = max(1, math.ceil(valid_queries.count() / block_queries))
    schema = f"key long, query_id long, vec_id long, score {index.component_type}"
    rank = row_number().over(Window.partitionBy("key").orderBy(desc("score"), "vec_id"))
    search = partial(_search_shard, k, metric)

    top_k = valid_queries.sparkSession.createDataFrame([], f"{schema}, rank int").limit(
        0
    )
    start, end = 0, 1
    while start < index.shards:
        min_scores = top_k.where(col("rank") == k).select(
            "key", col("score").alias("floor")
        )
        shard_queries = valid_queries.join(min_scores, "key", "left").withColumns(
            {
                "block": pmod("key", lit(n_blocks)),
                "shard": explode(sequence(lit(start).cast("long"), lit(end - 1))),
            }
        )
        trees = index.trees.where(col("shard").between(start, end - 1)).withColumn(
            "block", explode(sequence(lit(0).cast("long"), lit(n_blocks - 1)))
        )
        cogrouped = trees.groupBy("shard", "block").cogroup(
            shard_queries.groupBy("shard", "block")
        )
        candidates = cogrouped.applyInArrow(
            lambda tree, block: search(tree, block), schema
        )
        ranked = candidates.unionByName(top_k.drop("rank")).withColumn("rank", rank)
        top_k = materialize(ranked.where(col("rank") <= k))
        start = end
        end = min(end * _ROUND_GROWTH_FACTOR, index.shards)
    return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame, component_type: str) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    valid_vectors = vectors.where(col("vec_id").isNotNull() & is_finite).select(
        col("vec_id").cast("long").alias("vec_id"),
        col("embedding").cast(f"array<{component_type}>").alias("embedding"),
    )
    return valid_vectors.withColumn("key", xxhash64("vec_id", "embedding"))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), dtype=values.dtype)
    matrix[parent_indices(lengths_to_offsets(lengths)), concat_ranges(0, lengths)] = (
        values
    )
    return matrix


def _search_shard(k: int, metric: str, stored: pa.Table, block: pa.Table) -> pa.Table:
    empty = np.zeros(0, dtype=np.int64)
    results = [(empty, empty, empty.astype(block["floor"].type.to_pandas_dtype()))]
    if len(stored):
        ids, *flat_arrays = (
            pc.list_flatten(stored[name]).to_numpy() for name in KdTree._fields
        )
        matrices = [
            values.reshape(-1, len(flat_arrays[0]) // len(ids))
            for values in flat_arrays
        ]
        matrices.append(_to_matrix(block["embedding"]))
        n_dims = max(matrix.shape[1] for matrix in matrices)
        *tree_arrays, queries = (
            np.pad(matrix, [(0, 0), (0, n_dims - matrix.shape[1])])
            for matrix in matrices
        )
        tree = KdTree(ids, *tree_arrays)
        excluded_ids = block["vec_id"].to_numpy()
        min_scores = (
            block["floor"].cast(pa.float64(), safe=False).fill_null(-np.inf).to_numpy()
        )
        for start in range(0, len(block), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            rows, *hits = tree.search(
                queries[batch], excluded_ids[batch], min_scores[batch], k, metric
            )
            results.append((start + rows, *hits))
    rows, ids, scores = map(np.concatenate, zip(*results, strict=True))
    keys = block["key"].take(rows)
    query_ids = block["vec_id"].take(rows)
    return pa.table(
        {"key": keys, "query_id": query_ids, "vec_id": ids, "score": scores}
    )
