import math

import numpy as np
import pyarrow as pa
import pytest

from rateloom.llm import embedding_join, queries
from rateloom.llm.embedding_join import cluster_embeddings
from tests.helpers import read_table_as_pandas
from tests.llm.corpus import (
    reference_connected_components,
    to_sorted_tuples,
    with_conflicting_columns,
)


def make_vectors(spark, rows, element_type="double"):
    return with_conflicting_columns(
        spark.createDataFrame(
            list(rows), f"vec_id bigint, embedding array<{element_type}>"
        )
    )


def brute_force_similarity_join(
    ids: list[int], matrix: np.ndarray, threshold: float = 0.95
) -> list[tuple]:
    normalized = matrix / np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= threshold) & ~np.eye(len(ids), dtype=bool)
    roots = reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )
    return [
        (vec_id, degree, roots[vec_id])
        for vec_id, degree in zip(ids, adjacency.sum(axis=1).tolist())
    ]


def test_embedding_components_matches_brute_force(spark, small_dir):
    table = read_table_as_pandas(small_dir, "embeddings")
    expected = [
        (*row, row[0] == row[2])
        for row in brute_force_similarity_join(
            list(table.vec_id), np.stack(table.embedding)
        )
    ]
    assert to_sorted_tuples(
        queries.embedding_components(spark, small_dir)
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize(
    ("dimensions", "threshold", "slice_values"), [(6, 0.95, 900), (3, 0.998, 2**21)]
)
def test_finds_pairs_across_cells_and_in_skewed_cluster(
    spark, dimensions, threshold, slice_values
):
    rng = np.random.default_rng(5)
    random_vectors = rng.normal(size=(1_300, dimensions))
    dense_cluster = random_vectors[0] + rng.normal(scale=0.05, size=(650, dimensions))
    matrix = np.vstack(
        [
            random_vectors,
            dense_cluster,
            np.tile(random_vectors[1], (50, 1)),
            3 * random_vectors[:20],
        ]
    ).astype(np.float32)
    ids = rng.permutation(len(matrix)).tolist()
    actual = cluster_embeddings(
        make_vectors(spark, zip(ids, matrix.tolist()), "float"),
        threshold,
        12,
        slice_values,
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force_similarity_join(ids, matrix, threshold)
    )


def test_vector_far_from_cell_boundaries_is_not_replicated():
    batch = pa.record_batch(
        {"node": [1, 2], "copies": [1, 1], "embedding": [[1, 0, 0.1], [1, 0, 0.9]]}
    )
    ((*_, cells),) = embedding_join._route_to_cells(
        [batch], {3: (0, np.eye(3))}, radius=0.3
    )
    assert cells.to_pylist() == [[0], [0, 2]]


def test_pivot_count_increases_only_when_pruning_is_effective():
    def get_pivot_count(dimensions: int) -> int:
        points = np.random.default_rng(0).normal(size=(1_536, dimensions))
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        return embedding_join._choose_pivot_count(
            points[:1_024], points[1_024:], total=1e6, radius=0.2
        )

    assert get_pivot_count(256) == 16 and get_pivot_count(6) >= 64


def join_one_cell(matrix: np.ndarray) -> list[tuple]:
    """Self-join all rows in one cell and return ``(node, degree, root)`` for each row with a match.

    Each row appears twice in the cell: once as a member and once as a probe.
    """
    num_rows = len(matrix)
    cell = {
        "node": [*range(num_rows)] * 2,
        "copies": [1] * 2 * num_rows,
        "embedding": matrix.tolist() * 2,
    }
    cell |= {
        "at_home": [True] * 2 * num_rows,
        "is_member": [True] * num_rows + [False] * num_rows,
    }
    result = embedding_join._join_cell(pa.table(cell), 0.95).to_pydict()
    return list(zip(result["node"], result["links"], result["other"]))


@pytest.mark.parametrize("differing", [slice(0, 8), slice(56, 64), slice(0, 64)])
def test_sketch_filter_keeps_near_threshold_pairs_that_need_double_precision(differing):
    rng = np.random.default_rng(3)
    base, orthogonal = rng.normal(size=(600, 64)), np.zeros((600, 64))
    base_slice = base[:, differing]
    noise = rng.normal(size=base[:, differing].shape)
    orthogonal[:, differing] = (
        noise
        - base_slice
        * ((base_slice * noise).sum(axis=1) / (base_slice * base_slice).sum(axis=1))[
            :, None
        ]
    )
    base, orthogonal = (
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        for vectors in (base, orthogonal)
    )
    cosines = 0.95 + np.resize([1e-12, -1e-12], (600, 1))
    actual = join_one_cell(
        np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    )
    assert actual == [(node, 1, node % 600) for node in range(0, 1_200, 2)]


def test_sketch_filter_prunes_dissimilar_pairs_before_exact_comparison():
    points = np.random.default_rng(4).normal(size=(3_000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tiles = embedding_join._candidate_tile_pairs(
        points, np.arange(3_000) % 2 == 0, 0.95
    )
    assert (
        sum(len(probes) * len(members) for probes, members in tiles) < 1_500**2 / 1_000
    )
    assert (
        embedding_join._choose_sketch_width(points[:256], points[256:512], 0.95) <= 24
    )


def test_long_shuffled_chain_in_one_cell_forms_one_component():
    angles = np.random.default_rng(6).permutation(700) * 0.005
    phases = angles[:, None] * np.arange(1, 81)
    chain = np.hstack([np.cos(phases), np.sin(phases)])
    expected = brute_force_similarity_join(list(range(700)), chain)
    assert {(degree, root) for _, degree, root in expected} == {(1, 0), (2, 0)}
    assert join_one_cell(chain) == expected


def test_handles_invalid_extreme_and_mixed_dimension_vectors(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 0.0]] * 2
    valid = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, -0.0]),
        (22, [1e-300, 0.0]),
        (23, [-1.0, 0.0]),
    ]
    other_dims = [
        (30, [1.0, 0.0, 0.0]),
        (31, [1.0, 0.1, 0.0]),
        (40, [2.0]),
        (41, [5.0]),
    ]
    actual = cluster_embeddings(
        make_vectors(
            spark, [*enumerate(invalid), (None, [1.0, 0.0]), *valid, *other_dims]
        )
    )
    singletons = [(vec_id, 0, vec_id) for vec_id in (*range(len(invalid)), None, 23)]
    clustered = [(vec_id, 3, 20) for vec_id in (20, 20, 21, 22)] + [
        (30, 1, 30),
        (31, 1, 30),
        (40, 1, 40),
        (41, 1, 40),
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(singletons + clustered)


def test_handles_empty_table(spark):
    assert cluster_embeddings(make_vectors(spark, [])).collect() == []
