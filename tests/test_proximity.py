"""Tests that compare the distance joins with brute-force pairwise distances."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import make_df
from tests.comparing import to_sorted_tuples
from tractwise.operators.proximity import (
    find_nearest_within_radius,
    join_within_radius,
    sum_within_radius,
)

RADIUS_KM = 2


def great_circle_km(a, b) -> float:
    unit_vectors = [
        (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat))
        for lat, lon in (map(math.radians, a), map(math.radians, b))
    ]
    return 2 * 6371 * math.asin(min(1, math.dist(*unit_vectors) / 2))


def neighbours(points) -> list[list[int]]:
    """For each point, return the indices of the points within the radius, nearest first."""
    distances = [
        sorted((great_circle_km(a, b), j) for j, b in enumerate(points)) for a in points
    ]
    return [[j for km, j in row if km <= RADIUS_KM] for row in distances]


def top_k_neighbors(neighbor_lists, k: int) -> list[tuple]:
    return [
        (i, rank, j)
        for i, ids in enumerate(neighbor_lists)
        for rank, j in enumerate(ids[:k], 1)
    ]


def reachability_matrix(edges, num_points: int) -> np.ndarray:
    """Return a 0/1 matrix marking the pairs of points that are connected by a path."""
    reachable = np.eye(num_points)
    for a, b in edges:
        reachable[a, b] = reachable[b, a] = 1
    for _ in range(num_points.bit_length()):
        reachable = np.sign(reachable @ reachable)
    return reachable


def make_points_df(spark, points):
    rows = [(point_id, *point) for point_id, point in enumerate(points)]
    return make_df(spark, "id bigint, lat double, lon double", rows)


@pytest.fixture(scope="module")
def town():
    """Return 300 points clustered within a few dozen metres and 150 spread over kilometres."""
    rng = random.Random(0)
    stddevs = [0.0002] * 300 + [0.03] * 150
    return [(rng.gauss(40, stddev), rng.gauss(-75, stddev)) for stddev in stddevs]


def test_joins_are_exact_at_poles_antimeridian_and_origin(spark, many_blocks):
    rng = random.Random(0)
    points = [
        (sign * rng.uniform(89.95, 90), rng.uniform(-180, 180)) for sign in (1, -1) * 30
    ]
    points += [
        (rng.gauss(60, 0.02), sign * rng.uniform(179.9, 180)) for sign in (1, -1) * 30
    ]
    points += [(rng.gauss(0, 0.01), rng.gauss(0, 0.01)) for _ in range(80)]
    df = make_points_df(spark, points)
    expected = neighbours(points)

    pairs_df = join_within_radius(df, df, RADIUS_KM, {"id": F.min}).select(
        "id", "other_id"
    )
    assert to_sorted_tuples(pairs_df) == sorted(
        (i, j) for i, ids in enumerate(expected) for j in ids
    )
    nearest_df = find_nearest_within_radius(df, df, RADIUS_KM, 4, "id")
    assert to_sorted_tuples(
        nearest_df.select("id", "list_position", "other_id")
    ) == top_k_neighbors(expected, 4)


def test_sums_over_dense_clusters_are_exact(spark, town):
    points = town + [(90.0, lon) for lon in range(30)]
    df = make_points_df(spark, points)
    sums_df = sum_within_radius(df, df, RADIUS_KM, ["id"], crowd=20).select(
        "id", "other_id"
    )
    assert to_sorted_tuples(sums_df) == list(enumerate(map(sum, neighbours(points))))


def test_merging_dense_clusters_reduces_edges_and_preserves_connectivity(spark, town):
    df = make_points_df(spark, town)
    merged_df = join_within_radius(df, df, RADIUS_KM, {"id": F.min}, crowd=20)
    edges = to_sorted_tuples(merged_df.select("id", "other_id"))
    all_edges = [(i, j) for i, ids in enumerate(neighbours(town)) for j in ids]

    assert len(edges) < len(all_edges) / 4
    assert np.array_equal(
        reachability_matrix(edges, len(town)), reachability_matrix(all_edges, len(town))
    )
    assert not reachability_matrix(edges, len(town)).all()


def test_nearest_neighbors_in_and_around_dense_cluster_are_exact(spark, town):
    df = make_points_df(spark, town)
    nearest_df = find_nearest_within_radius(df, df, RADIUS_KM, 3, "id", crowd=20)
    expected = top_k_neighbors(neighbours(town), 3)
    assert (
        to_sorted_tuples(nearest_df.select("id", "list_position", "other_id"))
        == expected
    )


@pytest.mark.parametrize("crowd", [250, 512])
def test_distance_join_uses_sort_merge_join_even_for_small_inputs(
    spark, town, capsys, crowd
):
    df = make_points_df(spark, town)
    join_within_radius(df, df, RADIUS_KM, {"id": F.min}, crowd=crowd).explain()
    distance_joins = [
        line for line in capsys.readouterr().out.splitlines() if "ASIN" in line
    ]
    assert distance_joins and all("SortMergeJoin" in line for line in distance_joins)
