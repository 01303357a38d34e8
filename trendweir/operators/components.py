"""Connected components by randomized contraction.

Each iteration maps every node to a representative, the node with the lowest random priority that
it is known to be connected to, and rewrites the edges between representatives. This removes a
constant fraction of the nodes regardless of graph shape, so even a long chain takes a logarithmic
number of iterations, each cheaper than the last (Bögeholz, Brand and Todor, "In-database connected
component analysis").
"""

import math
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from trendweir.operators.joins import LookupTable, lookup_join
from trendweir.schemas import LONG, struct
from trendweir.sources.scratch import materialize

# A task holds about this many edges in memory at a time and finds their components locally.
EDGES_PER_CHUNK = 500_000

_Batches = Iterator[pa.RecordBatch]


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Find the connected components of an undirected graph of non-null (source, target) edges.

    Return a (node, component) row for every node with an edge to another node. Each component is
    identified by one of its nodes, but which one is unspecified.
    """
    edges = _normalize_edges(edges)
    mappings: list[DataFrame] = []
    while num_edges := edges.count():
        chunks = edges.coalesce(math.ceil(num_edges / edges_per_chunk))
        representatives = LookupTable(
            _find_representatives(chunks, len(mappings), edges_per_chunk), ["node"]
        )
        mappings.append(representatives.table)
        for endpoint in ("source", "target"):
            relabelled = representatives.attach_to(
                edges.withColumn("node", col(endpoint)), "inner"
            )
            edges = relabelled.drop("node").withColumnRenamed(
                "component", f"new_{endpoint}"
            )
        edges = _normalize_edges(
            edges.select("new_source", "new_target").toDF("source", "target")
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        merged = lookup_join(
            mapping, labels.toDF("component", "merged_into"), ["component"]
        )
        labels = merged.select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, order each edge's endpoints, then deduplicate and materialize the edges."""
    ordered = edges.filter(col("source") != col("target")).select(
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    )
    return materialize(ordered.distinct())


def _find_representatives(
    edges: DataFrame, iteration: int, edges_per_chunk: int
) -> DataFrame:
    """Map each node to its lowest-priority candidate representative across all edge chunks."""
    node_type = edges.schema["source"].dataType
    ranked = edges.withColumns(
        {
            f"{endpoint}_priority": xxhash64(lit(iteration), endpoint)
            for endpoint in ("source", "target")
        }
    )
    candidates = ranked.mapInArrow(
        _make_candidate_mapper(edges_per_chunk),
        struct(node=node_type, leader=node_type, priority=LONG),
    )
    return candidates.groupBy("node").agg(
        min_by("leader", "priority").alias("component")
    )


def _make_candidate_mapper(edges_per_chunk: int) -> Callable[[_Batches], _Batches]:
    """Build the `mapInArrow` function that finds candidate representatives within each chunk.

    The closure is serialized by value, so executors do not need to import it.
    """

    def find_candidates(batches: _Batches) -> _Batches:
        for first_batch in batches:
            next_batches = islice(batches, edges_per_chunk // first_batch.num_rows)
            edges = pa.Table.from_batches([first_batch, *next_batches])
            endpoints = pa.concat_arrays(
                edges["source"].chunks + edges["target"].chunks
            )
            encoded = endpoints.dictionary_encode()
            nodes = encoded.dictionary
            source, target = np.split(encoded.indices.to_numpy(), 2)
            priority = np.empty(len(nodes), dtype=np.int64)
            priority[source] = edges["source_priority"].to_numpy()
            priority[target] = edges["target_priority"].to_numpy()

            # Union-find: rank nodes by priority, then link each edge's higher root to its lower one.
            by_priority = np.argsort(priority)
            rank = np.argsort(by_priority)
            left, right = rank[source], rank[target]
            root = np.arange(len(nodes))
            while (left != right).any():
                np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
                while (root != root[root]).any():
                    root = root[root]
                left, right = root[left], root[right]

            candidate = by_priority[root[rank]]
            yield pa.record_batch(
                {
                    "node": nodes,
                    "leader": nodes.take(candidate),
                    "priority": priority[candidate],
                }
            )

    return find_candidates
