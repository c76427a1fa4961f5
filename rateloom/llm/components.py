"""Distributed connected components, computed without collecting the graph to the driver."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateloom.llm.batches import Batches, map_batches, lengths_to_offsets
from rateloom.llm.tables import stored

_EDGES_PER_BATCH = 500_000
_STAR_SCHEMA = "root bigint, members array<bigint>, changed boolean"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for a graph of ``(node, other)`` edges. A component's id is its smallest node.

    The smallest node of each component and isolated nodes are omitted from the output. Duplicate edges are allowed;
    self-loops and edges with a null endpoint are ignored.

    Each task contracts its local edges into stars. Each iteration then attaches every star to its root's parent and
    merges stars that share a member, so the number of iterations is logarithmic in the longest path. Storing each star
    as a single row avoids key skew, however large the component.
    """
    initial_edges = edges.dropna(subset=["node", "other"]).select(
        "node", F.array("other").alias("roots"), F.lit(True).alias("changed")
    )
    stars = stored(map_batches(initial_edges, _contract_edges, _STAR_SCHEMA))
    while stars.filter("changed").count():
        parents = (
            _explode_stars(stars)
            .groupBy(F.col("node").alias("root"))
            .agg(F.min("component").alias("above"))
        )
        roots = F.collect_set(F.coalesce("above", "root"))
        node_roots = (
            stars.join(parents.hint("merge"), "root", "left")
            .select("root", "above", F.explode("members").alias("node"))
            .groupBy("node")
            .agg(
                roots.alias("roots"),
                ((F.count("above") > 0) | (F.size(roots) > 1)).alias("changed"),
            )
        )
        stars = stored(map_batches(node_roots, _contract_edges, _STAR_SCHEMA))
    return _explode_stars(stars)


def spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges with the same components as the input, from each non-root node to its component's smallest node."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(node_indices, 2)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def _explode_stars(stars: DataFrame) -> DataFrame:
    return stars.select(
        F.explode("members").alias("node"), F.col("root").alias("component")
    )


def _contract_edges(batches: Batches) -> Iterator[tuple]:
    nodes, roots, changed = [], [], False
    for batch in batches:
        nodes.append(
            np.repeat(batch["node"].to_numpy(), batch["roots"].value_lengths())
        )
        roots.append(batch["roots"].flatten().to_numpy())
        changed = changed or batch["changed"].true_count > 0
        if sum(map(len, nodes)) >= _EDGES_PER_BATCH:
            yield _build_stars(nodes, roots, changed)
            nodes, roots = [], []
    if nodes:
        yield _build_stars(nodes, roots, changed)


def _build_stars(
    left: list[np.ndarray], right: list[np.ndarray], changed: bool
) -> tuple:
    members, member_roots = spanning_edges(np.concatenate(left), np.concatenate(right))
    roots, sizes = np.unique(member_roots, return_counts=True)
    return (
        roots,
        pa.ListArray.from_arrays(
            lengths_to_offsets(sizes), members[np.argsort(member_roots)]
        ),
        [changed] * len(roots),
    )
