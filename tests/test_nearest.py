import math
import random

import numpy as np
import pytest

from blackspot.functions.geometry import COORDINATES_TYPE
from blackspot.operators import nearest
from blackspot.operators.nearest import distance_to_named_shape, nearest_shape
from blackspot.workspace import BROADCAST_LIMIT_SETTING
from tests.building import make_dataframe, make_square_ring
from tests.comparing import assert_same_rows


def make_irregular_ring(center_x: float, n_vertices: int) -> list:
    rng = random.Random(n_vertices)
    polar_coords = [
        (2 * math.pi * i / n_vertices, rng.uniform(0.9, 1.1)) for i in range(n_vertices)
    ]
    ring = [
        [center_x + radius * math.cos(angle), radius * math.sin(angle)]
        for angle, radius in polar_coords
    ]
    return ring + ring[:1]


SHAPES = {
    "ragged": [make_irregular_ring(0, 2000), make_square_ring(-0.1, -0.1, 0.2)],
    "plain": [make_irregular_ring(2.1, 5), make_square_ring(9, 9, 30)],
}


def brute_force_distance(rings: list, x: float, y: float) -> float:
    distances = []
    for ring in rings:
        vertices = np.array(ring) - (x, y)
        edge_starts = vertices[:-1]
        edge_vectors = np.diff(vertices, axis=0)
        projections = np.clip(
            -(edge_starts * edge_vectors).sum(axis=1)
            / (edge_vectors * edge_vectors).sum(axis=1),
            0,
            1,
        )
        distances.append(
            np.hypot(*(edge_starts + projections[:, None] * edge_vectors).T).min()
        )
    return float(min(distances))


@pytest.fixture(params=[2**27, 0], ids=["broadcast", "shuffled"])
def shapes(spark, settings, request):
    settings({BROADCAST_LIMIT_SETTING: request.param})
    rows = [(name, [rings]) for name, rings in SHAPES.items()]
    return make_dataframe(spark, rows, f"name string, coordinates {COORDINATES_TYPE}")


def make_random_points() -> list[tuple]:
    rng = random.Random(11)
    return [
        (rng.gauss(1, stddev), rng.gauss(0, stddev))
        for stddev in (0.3, 1, 40)
        for _ in range(150)
    ]


def test_distance_to_named_shape_matches_brute_force_at_any_range(spark, shapes):
    points = [
        (name, *point)
        for name in (*SHAPES, "unknown")
        for point in [(0.0, 0.0), *make_random_points()]
    ]
    expected = [
        (name, x, y, SHAPES.get(name) and brute_force_distance(SHAPES[name], x, y))
        for name, x, y in points
    ]
    points_df = make_dataframe(
        spark, points, "name string, start_lng double, start_lat double"
    )
    assert_same_rows(distance_to_named_shape(points_df, shapes, "name"), expected)


def test_nearest_shape_within_search_radius(spark, shapes):
    expected = []
    for point in make_random_points():
        distance, name = min(
            (brute_force_distance(rings, *point), name)
            for name, rings in SHAPES.items()
        )
        expected.append(
            (*point, name, distance) if distance <= 0.1 else (*point, None, None)
        )
    points_df = make_dataframe(
        spark, make_random_points(), "start_lng double, start_lat double"
    )
    assert_same_rows(nearest_shape(points_df, shapes, "name", reach=0.1), expected)


def test_prunes_candidate_pairs_for_scattered_points(spark, monkeypatch):
    pair_counts = []
    original_shortlist = nearest._shortlist
    monkeypatch.setattr(
        nearest,
        "_shortlist",
        lambda *args: pair_counts.append(args[0].count()) or original_shortlist(*args),
    )
    rng, n_edge_chunks = random.Random(2), 500
    boundary_df = make_dataframe(
        spark,
        [
            (
                "ragged",
                [[make_irregular_ring(0, n_edge_chunks * nearest.EDGES_PER_STRETCH)]],
            )
        ],
        f"name string, coordinates {COORDINATES_TYPE}",
    )
    points = [
        ("ragged", rng.uniform(-30, 30), rng.uniform(-12, 12)) for _ in range(20_000)
    ]
    distance_to_named_shape(
        make_dataframe(
            spark, points, "name string, start_lng double, start_lat double"
        ),
        boundary_df,
        "name",
    )
    assert sum(pair_counts) < len(points) * n_edge_chunks / 8
