import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rateloom.llm.components import connected_components, spanning_edges
from rateloom.llm.tables import sample_by_key
from tests import helpers
from tests.llm.corpus import reference_connected_components, to_sorted_tuples


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(st.integers(-9, 20), st.integers(-9, 20))))
def test_spanning_edges_point_to_min_node_in_component(edges):
    nodes, roots = spanning_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    labels = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert dict(zip(nodes, roots)) == {
        node: root for node, root in labels.items() if node != root
    }


def test_connected_components_handles_long_path_and_star_across_partitions(spark):
    path = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((5_000, leaf) for leaf in range(1_000, 1_200)),
        (7_000, 7_000),
        (None, 1),
    ]
    edges_df = spark.createDataFrame(
        edges * 2, "node bigint, other bigint"
    ).repartition(5)
    with helpers.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = to_sorted_tuples(connected_components(edges_df))
    assert actual == to_sorted_tuples(
        [(node, 0) for node in range(1, 300)]
        + [(n, 1_000) for n in (*range(1_001, 1_200), 5_000)]
    )


def test_sample_by_key_has_exact_size_and_is_independent_of_partitioning(spark):
    sample = to_sorted_tuples(sample_by_key(spark.range(5_000), "id", 40))
    assert len(sample) == 40
    assert (
        to_sorted_tuples(sample_by_key(spark.range(5_000).repartition(3), "id", 40))
        == sample
    )
