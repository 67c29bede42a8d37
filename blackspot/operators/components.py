"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration ranks the nodes at random and replaces every node with the lowest-ranked node known to be
connected to it. This shrinks any graph by a constant factor, so even a long chain needs only a logarithmic
number of iterations. Each task also merges components within its partition, which saves most iterations.
"""

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, lit, min_by, xxhash64

from blackspot.workspace import materialize, materialize_with_metric

# Pickle this module's helpers by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bounds task memory by limiting how many Arrow batches of edges are merged at a time.
_BATCHES_PER_CHUNK = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node in the edge list (``a``, ``b``), ignoring self-loops.

    Each component is identified by an arbitrary one of its nodes.
    """
    edges, n_edges = materialize_with_metric(
        edges.select("a", "b").where("a != b"), count("*")
    )
    if not n_edges:
        return edges.toDF("node", "component")
    parent_mappings = []
    while n_edges:
        parents = materialize(_choose_parents(edges, seed=len(parent_mappings)))
        parent_mappings.append(parents)
        edges, n_edges = materialize_with_metric(
            _contract_edges(edges, parents), count("*")
        )

    components = parent_mappings.pop().toDF("node", "component")
    for parents in reversed(parent_mappings):
        components = parents.join(
            components.toDF("parent", "component"), "parent", "left"
        ).select("node", coalesce("component", "parent").alias("component"))
    return components


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    # Rebalancing co-locates each node's edges, but splits partitions skewed by high-degree nodes across tasks.
    ranked = edges.hint("rebalance", "a").withColumns(
        {f"rank_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
    )
    candidates = ranked.mapInPandas(
        _propose_parents, f"node {node_type}, parent {node_type}, rank bigint"
    )
    return candidates.groupBy("node").agg(min_by("parent", "rank").alias("parent"))


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    return (
        edges.join(parents.toDF("a", "parent_a"), "a")
        .join(parents.toDF("b", "parent_b"), "b")
        .where("parent_a != parent_b")
        .selectExpr(
            "least(parent_a, parent_b) AS a", "greatest(parent_a, parent_b) AS b"
        )
        .distinct()
    )


def _propose_parents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each node to the lowest-ranked node in its local component, for each chunk of a partition's edges."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pd.concat(chunk)
        endpoints = np.concatenate([edges["a"], edges["b"]])
        ranks = np.concatenate([edges["rank_a"], edges["rank_b"]])
        rank_order = np.argsort(ranks)
        node_indices = np.empty(len(endpoints), dtype=np.int64)
        node_indices[rank_order], nodes = pd.factorize(endpoints[rank_order])
        node_ranks = np.empty(len(nodes), dtype=np.int64)
        node_ranks[node_indices] = ranks
        roots = _label_components(*np.split(node_indices, 2), len(nodes))
        yield pd.DataFrame(
            {"node": nodes, "parent": nodes[roots], "rank": node_ranks[roots]}
        )


def _label_components(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    root = np.arange(n_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root
