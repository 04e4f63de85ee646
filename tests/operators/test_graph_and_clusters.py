import random

import numpy as np
import pytest

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.kmeans import fit_centroids, nearest_centroid
from tests.helpers import make_df

FEATURE_COLUMNS = ["x", "y"]
INITIAL_CENTROIDS = [(-1.0, -1.0), (-1.0, 1.0), (1.0, -1.0), (1.0, 1.0)]


def shuffled_chain(length):
    nodes = random.Random(6).sample(range(10 * length), length)
    return list(zip(nodes, nodes[1:]))


def sparse_graph():
    rng = random.Random(7)
    return [(rng.randrange(-200, 200), rng.randrange(-200, 200)) for _ in range(230)]


GRAPHS = {
    "nothing": [],
    "loops_and_repeats": [(1, 1), (2, 3), (3, 2), (2, 3), (4, None)],
    "ordered_chain": [(node, node + 1) for node in range(200)],
    "shuffled_chain": shuffled_chain(200),
    "largest_node_as_hub": [(999, node) for node in range(300)],
    "sparse": sparse_graph(),
}


@pytest.mark.parametrize("name", GRAPHS)
def test_connected_components_match_set_union_reference(spark, name):
    components: dict[int, set] = {}
    for a, b in (edge for edge in GRAPHS[name] if None not in edge):
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    actual_df = connected_components(
        make_df(spark, "a long, b long", GRAPHS[name]), "a", "b"
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected)


def cluster_points(spark, points, partitions=3):
    points_df = make_df(spark, "x double, y double", points).repartition(partitions)
    cluster_col = nearest_centroid(
        FEATURE_COLUMNS, fit_centroids(points_df, FEATURE_COLUMNS, INITIAL_CENTROIDS)
    )
    return {
        (x, y): cluster_id
        for x, y, cluster_id in points_df.select(
            *FEATURE_COLUMNS, cluster_col
        ).collect()
    }


def test_clusters_do_not_depend_on_partitioning(spark):
    points = np.random.default_rng(1).standard_t(4, size=(1500, 2)).tolist()
    assert cluster_points(spark, points, partitions=1) == cluster_points(
        spark, points[::-1], partitions=7
    )


def test_no_empty_clusters_with_enough_distinct_points(spark):
    assignments = cluster_points(
        spark, [(5.0, 5.0)] * 30 + [(6.0, 6.0), (7.0, 7.0), (9.0, 9.0)]
    )
    assert sorted(assignments.values()) == [0, 1, 2, 3]


@pytest.mark.parametrize("points", [[], [(0.0, 0.0)] * 3, [(0.1, 0.2), (0.1, 0.3)]])
def test_fewer_points_than_clusters(spark, points):
    assert len(set(cluster_points(spark, points).values())) == len(set(points))
