"""Connected components by iterative graph contraction.

Each iteration maps every node to the lowest-hash node reachable within its task, then rewrites the edges
between those representatives. The hash seed changes per iteration, so even a long chain shrinks by
half or more each time, and the iteration count is logarithmic in the size of the largest component.
"""

import sys
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from tillsight.operators.skew import skew_aware_left_join
from tillsight.runtime.workspace import stage

# A task merges this many Arrow batches of edges at a time, which bounds its memory usage.
_BATCHES_PER_MERGE = 100

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges between ``a`` and ``b``, return each connected ``node`` with its component's representative, ``leader``."""
    edges, mappings = _deduplicate_edges(edges), []
    while not mappings or not edges.isEmpty():
        representatives = stage(_find_representatives(edges, seed=len(mappings)))
        mappings.append(representatives)
        edges = _deduplicate_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "a", representatives), "b", representatives
            )
        )
    return reduce(
        lambda acc, mapping: stage(_relabel_nodes(mapping, "leader", acc)),
        reversed(mappings),
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate undirected edges."""
    canonical_edges = edges.where(col("a") != col("b")).select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return stage(canonical_edges.distinct())


def _relabel_nodes(
    df: DataFrame, node_col: str, representatives: DataFrame
) -> DataFrame:
    """Replace the nodes in ``node_col`` with their representatives."""
    joined_df = skew_aware_left_join(
        df,
        representatives.toDF(node_col, "_leader"),
        node_col,
        spread_by=struct(*df.columns),
    )
    return joined_df.withColumn(node_col, coalesce("_leader", node_col)).select(
        *df.columns
    )


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    bidirectional_edges = edges.union(edges.select("b", "a"))
    # Rebalancing co-locates a node's edges, but splits those of a high-degree node across several tasks.
    hashed_edges = bidirectional_edges.hint("rebalance", "a").select(
        "a",
        "b",
        xxhash64("a", lit(seed)).alias("a_place"),
        xxhash64("b", lit(seed)).alias("b_place"),
    )
    node_type = edges.schema["a"].dataType.simpleString()
    candidates = hashed_edges.mapInPandas(
        _find_local_components, f"node {node_type}, leader {node_type}, place bigint"
    )
    return candidates.groupBy("node").agg(
        F.min(struct("place", "leader"))["leader"].alias("leader")
    )


def _find_local_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run union-find on each chunk of a task's edges, yielding each node with the lowest-hash node in its component."""
    for chunk in batched(batches, _BATCHES_PER_MERGE):
        edges = pd.concat(chunk)
        endpoints = pd.DataFrame(
            {
                "node": np.append(edges.a, edges.b),
                "place": np.append(edges.a_place, edges.b_place),
            }
        )
        nodes = endpoints.drop_duplicates("node").sort_values(["place", "node"])
        node_ids = pd.Index(nodes.node)
        hashes = nodes.place.to_numpy()
        a = node_ids.get_indexer(edges.a)
        b = node_ids.get_indexer(edges.b)
        root = np.arange(len(node_ids))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        yield pd.DataFrame(
            {"node": node_ids, "leader": node_ids[root], "place": hashes[root]}
        )
