"""Find near-duplicate vectors with an exact metric range join (after Das Sarma, He and Chaudhuri, 2014).

For unit vectors, a cosine threshold is equivalent to a radius ``r``. Each vector is a member of its home cell, the
Voronoi cell of its nearest pivot. By the triangle inequality, it can have a neighbor in another cell only if that
cell's pivot is at most ``2r`` further away than its own, and only if it lies within ``r`` of the hyperplane between the
two pivots. It is replicated as a probe to those cells only, and each cell joins its members with its probes
independently. Within a cell, short single-precision sketches give an upper bound on each cosine, and only the vectors
that pass this filter are compared in double precision.

Pivots prune well when the data is clustered or has low intrinsic dimension. Vectors spread uniformly over many
dimensions are near most cell boundaries; the result is still exact, but the cost approaches an all-pairs comparison.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateloom.llm.batches import Batches, map_batches, lengths_to_offsets
from rateloom.llm.components import connected_components, spanning_edges
from rateloom.llm.tables import sample_by_key, stored
from rateloom.session import materialize_lookup_table

_TILE_SIZE = 512
_SKETCH_SAMPLE_SIZE = 256
_MIN_PIVOTS = 16

# Assumed cost of replicating a vector to one more cell, measured in vector comparisons.
_REPLICATION_COST = 16_384

# Added to the radius when routing vectors, so that rounding errors cannot drop a pair.
_EPSILON = 1e-6


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.95,
    max_pivots: int = 2048,
    slice_values: int = 2**21,
) -> DataFrame:
    """Cluster ``(vec_id, embedding)`` rows by cosine similarity, returning ``(vec_id, n_links, component_id)`` per row.

    Two rows are linked if their double-precision cosine is at least ``threshold``. ``n_links`` counts a row's direct
    links, and ``component_id`` is the smallest id in its connected component. A row has no links if its id or vector is
    null, or if the vector is empty, zero or has a null or non-finite element. Vectors of different dimensions are never
    linked. Duplicate rows are linked to each other; each id is assumed to identify one vector. Empty input gives empty
    output, and other columns are ignored.

    Pivots are drawn from a sample of ``max_pivots`` vectors plus a few more, which is also used to choose the cheapest
    pivot count. Identical vectors are deduplicated before the join, and a cell whose members or probes contain more
    than ``slice_values`` elements is split into a grid. These optimizations do not affect the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    rows = vectors.select("vec_id", "embedding")
    valid_rows = rows.filter(_is_valid_vector())
    deduped = stored(
        valid_rows.groupBy("embedding").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
    )
    radius = math.sqrt(2 - 2 * threshold) + _EPSILON
    route = partial(
        _route_to_cells,
        pivots=_select_pivots(deduped, radius, max_pivots),
        radius=radius,
    )
    vector_type = rows.schema["embedding"].dataType.simpleString()
    schema = f"node bigint, copies bigint, embedding {vector_type}, home int, cells array<int>"

    def join_cell(cell: pa.Table) -> pa.Table:
        return _join_cell(cell, threshold)

    cells = _assign_grid_partitions(
        stored(map_batches(deduped, route, schema)), slice_values
    ).groupBy("cell", "row", "column")
    edges = stored(
        cells.applyInArrow(join_cell, "node bigint, other bigint, links bigint")
    )
    clusters = (
        deduped.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")).hint("merge"),
            "node",
            "left",
        )
        .join(connected_components(edges).hint("merge"), "node", "left")
        .select(
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    # Materialize the clusters so that adaptive query execution can split the skewed join key of a very common vector.
    clustered = valid_rows.join(stored(clusters).hint("merge"), "embedding").select(
        "vec_id", "n_links", "component_id"
    )
    return clustered.union(
        rows.filter(~_is_valid_vector()).select("vec_id", F.lit(0), "vec_id")
    )


def _is_valid_vector() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    ).eqNullSafe(True)


def _normalize_rows(vectors: pa.ListArray) -> np.ndarray:
    """Return same-dimension vectors as an L2-normalized matrix. Scaling by a power of two first avoids overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_by_dimension(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    dims = batch["embedding"].value_lengths().to_numpy()
    return ((dim, batch.filter(dims == dim)) for dim in np.unique(dims).tolist())


def _select_pivots(
    deduped: DataFrame, radius: float, max_pivots: int
) -> dict[int, tuple[int, np.ndarray]]:
    """Sample the vectors and map each dimension in the sample to its first cell id and its pivots."""
    sample_size = max_pivots + _TILE_SIZE
    total = deduped.count()
    sample = (
        sample_by_key(deduped, "node", sample_size)
        .orderBy(F.xxhash64("node"))
        .limit(sample_size)
        .toArrow()
        .combine_chunks()
    )
    pivots, first_cell = {}, 0
    for dim, rows in (
        group for batch in sample.to_batches() for group in _group_by_dimension(batch)
    ):
        points = _normalize_rows(rows["embedding"])
        count = _choose_pivot_count(
            points[:max_pivots],
            points[-_TILE_SIZE:],
            total * len(rows) / len(sample),
            radius,
        )
        pivots[dim] = first_cell, points[:count]
        first_cell += count
    return pivots


def _choose_pivot_count(
    candidates: np.ndarray, sample: np.ndarray, total: float, radius: float
) -> int:
    """Return the pivot count with the lowest estimated cost for ``total`` vectors distributed like ``sample``.

    More pivots give smaller cells but more replication.
    """

    def estimate_cost(count: int) -> float:
        home_cells, probe_mask = _assign_cells(sample, candidates[:count], radius)
        return probe_mask.mean(axis=0) @ (
            total * np.bincount(home_cells, minlength=count) / len(sample)
            + _REPLICATION_COST
        )

    counts = {
        min(_MIN_PIVOTS << shift, len(candidates))
        for shift in range(len(candidates).bit_length())
    }
    return min(sorted(counts), key=estimate_cost)


def _assign_cells(
    points: np.ndarray, centers: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's home cell (nearest center) and a mask of the cells it must probe, including its own."""
    distances = _pairwise_distances(points, centers)
    home_cells = distances.argmin(axis=1)
    min_dist = distances.min(axis=1, keepdims=True)
    in_range = distances <= min_dist + 2 * radius
    near_boundary = distances**2 - min_dist**2 <= 2 * radius * (
        _pairwise_distances(centers[home_cells], centers) + _EPSILON
    )
    # Each pair of cells is probed in one direction only. Parity picks the direction, to balance probes across cells.
    cell_offset = np.arange(len(centers)) - home_cells[:, None]
    return home_cells, in_range & near_boundary & (
        (cell_offset >= 0) == (cell_offset % 2 == 0)
    )


def _route_to_cells(
    batches: Batches, pivots: dict[int, tuple[int, np.ndarray]], radius: float
) -> Iterator[tuple]:
    tiles = (
        batch[start : start + _TILE_SIZE]
        for batch in batches
        for start in range(0, len(batch), _TILE_SIZE)
    )
    for dim, rows in (group for tile in tiles for group in _group_by_dimension(tile)):
        # A dimension too rare to appear in the sample falls back to a single cell.
        first_cell, centers = pivots.get(dim, (-dim, np.eye(1, dim)))
        home_cells, probe_mask = _assign_cells(
            _normalize_rows(rows["embedding"]), centers, radius
        )
        cells = pa.ListArray.from_arrays(
            lengths_to_offsets(probe_mask.sum(axis=1)),
            first_cell + np.nonzero(probe_mask)[1],
        )
        yield rows["node"], rows["copies"], rows[
            "embedding"
        ], first_cell + home_cells, cells


def _pairwise_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * points @ centers.T, 0))


def _assign_grid_partitions(routed: DataFrame, slice_values: int) -> DataFrame:
    """Split each cell into a grid of partitions.

    Members are replicated across one row and probes down one column, so each pair shares exactly one partition.
    """
    probes = routed.withColumn("cell", F.explode("cells"))
    is_home_cell = F.col("cell") == F.col("home")
    slices_per_vector = F.max(F.size("embedding")) / slice_values
    grid_sizes = probes.groupBy("cell").agg(
        F.ceil(F.count_if(is_home_cell) * slices_per_vector).alias("rows"),
        F.ceil(F.count("*") * slices_per_vector).alias("columns"),
    )
    probes = probes.join(
        materialize_lookup_table(grid_sizes.filter("rows > 0")), "cell"
    )

    def replicate(
        vectors: DataFrame, hash_axis: str, explode_axis: str, is_member: bool
    ) -> DataFrame:
        return vectors.select(
            *(
                "cell",
                "node",
                "copies",
                "embedding",
                is_home_cell.alias("at_home"),
                F.lit(is_member).alias("is_member"),
            ),
            F.pmod(F.xxhash64("node"), f"{hash_axis}s").alias(hash_axis),
            F.explode(F.sequence(F.lit(0), F.col(f"{explode_axis}s") - 1)).alias(
                explode_axis
            ),
        )

    return replicate(probes.filter(is_home_cell), "row", "column", True).unionByName(
        replicate(probes, "column", "row", False)
    )


def _join_cell(cell: pa.Table, threshold: float) -> pa.Table:
    """Join one grid partition of a cell, returning each linked vector's link count and an edge to its local root."""
    is_member, is_home_cell, copies = (
        cell[name].to_numpy() for name in ("is_member", "at_home", "copies")
    )
    nodes, node_indices = np.unique(cell["node"].to_numpy(), return_inverse=True)
    points = _normalize_rows(cell["embedding"].combine_chunks())
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for probes, members in _candidate_tile_pairs(points, is_member, threshold):
        adjacency = points[probes] @ points[members].T >= threshold
        # Vectors with the same home cell are paired in both orders and with themselves; drop duplicates and self-pairs.
        adjacency &= ~is_home_cell[probes, None] | (
            node_indices[probes, None] < node_indices[members]
        )
        np.add.at(
            link_counts,
            node_indices[probes],
            np.einsum("ij,j->i", adjacency, copies[members]),
        )
        np.add.at(
            link_counts,
            node_indices[members],
            np.einsum("ij,i->j", adjacency, copies[probes]),
        )
        roots = _merge_components(
            roots, node_indices[probes], node_indices[members], adjacency
        )
    has_links = link_counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "other": nodes[roots[has_links]],
            "links": link_counts[has_links],
        }
    )


def _candidate_tile_pairs(
    points: np.ndarray, is_member: np.ndarray, threshold: float
) -> Iterator[tuple]:
    """Yield row indices for each pair of probe and member tiles, pruning rows whose sketches rule out a match."""
    probe_tiles = _split_into_tiles(np.flatnonzero(~is_member))
    member_tiles = _split_into_tiles(np.flatnonzero(is_member))
    if not probe_tiles or not member_tiles:
        return
    # This margin exceeds the rounding error of a single-precision dot product of unit vectors.
    cutoff = threshold - (points.shape[1] + 4) * float(np.finfo(np.float32).eps)
    samples = (
        points[tiles[0][:_SKETCH_SAMPLE_SIZE]] for tiles in (probe_tiles, member_tiles)
    )
    sketches = _compute_sketch(points, _choose_sketch_width(*samples, cutoff))
    member_sketches = [
        np.ascontiguousarray(sketches[members].T) for members in member_tiles
    ]
    for probes in probe_tiles:
        probe_sketch = sketches[probes]
        for members, member_sketch in zip(member_tiles, member_sketches):
            if (is_candidate := probe_sketch @ member_sketch >= cutoff).any():
                yield probes[is_candidate.any(axis=1)], members[
                    is_candidate.any(axis=0)
                ]


def _compute_sketch(points: np.ndarray, width: int) -> np.ndarray:
    """Return the first ``width`` components of each point and the norm of the rest.

    By Cauchy-Schwarz, the dot product of two sketches is an upper bound on the cosine.
    """
    return np.column_stack(
        [points[:, :width], np.linalg.norm(points[:, width:], axis=1)]
    ).astype(np.float32)


def _choose_sketch_width(probes: np.ndarray, members: np.ndarray, cutoff: float) -> int:
    """Return the smallest width, in eighths of the dimension, that gives at most one false positive on the samples."""
    dim = probes.shape[1]
    num_matches = np.count_nonzero(probes @ members.T >= cutoff)
    for width in (dim * eighths // 8 for eighths in range(1, 8)):
        if (
            np.count_nonzero(
                _compute_sketch(probes, width) @ _compute_sketch(members, width).T
                >= cutoff
            )
            <= num_matches + 1
        ):
            return width
    return dim


def _split_into_tiles(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _TILE_SIZE] for start in range(0, len(rows), _TILE_SIZE)
    ]


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Merge the components connected by the ``adjacency`` matrix. Each pass follows only one edge per node."""
    while (unmerged := adjacency & (roots[left, None] != roots[right])).any():
        rows = np.concatenate([np.arange(len(left)), unmerged.argmax(axis=0)])
        columns = np.concatenate([unmerged.argmax(axis=1), np.arange(len(right))])
        is_edge = unmerged[rows, columns]
        old_roots, new_roots = spanning_edges(
            roots[left[rows[is_edge]]], roots[right[columns[is_edge]]]
        )
        roots[old_roots] = new_roots
        roots = roots[roots]
    return roots
