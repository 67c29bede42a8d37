import math
import random
from fractions import Fraction
from itertools import pairwise, product

import pytest
from hypothesis import Phase, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from blackspot.functions.geometry import COORDINATES_TYPE
from blackspot.operators.containment import RegionIndex
from blackspot.operators.regions import county_index
from blackspot.queries.boundaries import boundary_release_impact
from blackspot.schema import COUNTY_SCHEMA
from blackspot.workspace import BROADCAST_LIMIT_SETTING
from tests.building import (
    COUNTIES,
    make_accident,
    feature,
    make_dataframe,
    make_square_ring,
    write_data_dir,
)
from tests.comparing import assert_same_rows, get_physical_plan

POINT_SCHEMA = "start_lng double, start_lat double"


def strictly_contains(rings: list, point: tuple) -> bool:
    """Return whether the point is strictly inside the polygon, ray casting over every edge in exact arithmetic."""
    x, y = map(Fraction, point)
    inside = False
    for start, end in (edge for ring in rings for edge in pairwise(ring)):
        if min(start[1], end[1]) <= point[1] <= max(start[1], end[1]):
            x1, y1, x2, y2 = map(Fraction, (*start, *end))
            if (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1) and min(x1, x2) <= x <= max(
                x1, x2
            ):
                return False
            inside ^= (y1 > y) != (y2 > y) and x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)
    return inside


def build_region_index(spark, shapes: list, **grid_options) -> RegionIndex:
    rows = [(shape_id, [rings]) for shape_id, rings in enumerate(shapes)]
    return RegionIndex.build(
        make_dataframe(spark, rows, f"shape int, coordinates {COORDINATES_TYPE}"),
        "shape",
        **grid_options,
    )


def assert_matches_brute_force(
    spark, shapes: list, points: list, **grid_options
) -> None:
    expected = [
        (*point, shape_id)
        for point in points
        for shape_id, rings in enumerate(shapes)
        if strictly_contains(rings, point)
    ]
    assert_same_rows(
        build_region_index(spark, shapes, **grid_options).join(
            make_dataframe(spark, points, POINT_SCHEMA)
        ),
        expected,
    )


@pytest.fixture(scope="module")
def counties(spark):
    return county_index(make_dataframe(spark, COUNTIES, COUNTY_SCHEMA))


def test_join_handles_boundaries_holes_and_invalid_coordinates(spark, counties):
    expected = {
        "interior": (-99.1, 30.9, "01001"),
        "level with the lake's shore": (-99.9, 30.25, "01001"),
        "exclave": (-99.6, 31.4, "02001"),
        "just east of a slanted border": (-98.5 + 1e-11, 30.5, "01005"),
        "just west of it": (-98.5 - 1e-11, 30.5, "01007"),
        "beyond longitude 180": (179.5, 52.5, "03001"),
        "between that county's halves": (0.0, 52.5, None),
        "lake": (-99.6, 30.4, None),
        "shore": (-99.5, 30.4, None),
        "level border": (-99.3, 31.0, None),
        "slanted border": (-98.5, 30.5, None),
        "corner": (-99.0, 31.0, None),
        "null": (None, 30.9, None),
        "NaN": (-99.1, math.nan, None),
        "infinite": (-math.inf, 30.9, None),
        "absurd": (-99.1, 1e300, None),
    }
    points_df = make_dataframe(
        spark,
        [(case, x, y) for case, (x, y, _) in expected.items()],
        f"name string, {POINT_SCHEMA}",
    )
    assert dict(counties.join(points_df, "left").select("name", "geoid").collect()) == {
        k: v[2] for k, v in expected.items()
    }
    assert {row.name for row in counties.join(points_df, "anti").collect()} == {
        k for k, v in expected.items() if not v[2]
    }


def test_point_matches_all_overlapping_shapes(spark):
    assert_matches_brute_force(
        spark,
        [[make_square_ring(0, 0, 2)], [make_square_ring(1, 1, 2)]],
        [(1.5, 1.5), (1.5, 1.5), (1.0, 1.5), (2.5, 2.5)],
    )


LATTICE = [step / 4 for step in range(-8, 9)]
RINGS = st.lists(
    st.tuples(st.sampled_from(LATTICE), st.sampled_from(LATTICE)),
    min_size=3,
    max_size=9,
).map(lambda r: r + r[:1])


@hypothesis_settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(
    st.lists(st.lists(RINGS, min_size=1, max_size=2), min_size=12, max_size=12),
    st.sampled_from([1, 2, 8]),
)
def test_arbitrary_rings_match_brute_force_across_grid_resolutions(
    spark, shapes, cells_per_degree
):
    """Cover vertices and points that coincide or lie on cell boundaries, and rings that may self-intersect."""
    coords = [step / 8 for step in range(-17, 18)]
    assert_matches_brute_force(
        spark,
        shapes,
        [(x, y) for x in coords for y in coords],
        cells_per_degree=cells_per_degree,
    )


@pytest.mark.parametrize("cells_per_degree", [1, 32])
def test_jagged_boundary_with_many_edges_per_cell_matches_brute_force(
    spark, cells_per_degree
):
    rng = random.Random(3)
    polar_coords = [
        (2 * math.pi * step / 1500, rng.uniform(0.7, 1.3)) for step in range(1500)
    ]
    ring = [
        (radius * math.cos(angle) - 0.3, radius * math.sin(angle) + 0.1)
        for angle, radius in polar_coords
    ]
    points = [(rng.uniform(-2, 2), rng.uniform(-2, 2)) for _ in range(400)]
    points_at_vertex_latitudes = [(rng.uniform(-2, 2), y) for _, y in ring[::10]]
    assert_matches_brute_force(
        spark,
        [[ring + ring[:1]]],
        points + points_at_vertex_latitudes + ring[::50],
        cells_per_degree=cells_per_degree,
    )


def test_grid_resolution_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        build_region_index(spark, [[make_square_ring(0, 0)]], cells_per_degree=10)


def test_out_of_range_shapes_and_points_match_brute_force(spark):
    triangle = [(170, 80), (900, 300), (175, 500), (170, 80)]
    shapes = [
        [make_square_ring(500_000, 4_000_000, 90_000)],
        [make_square_ring(800, 10)],
        [triangle],
        [make_square_ring(-1e9, -1e9, 1e9 - 89.5)],
    ]
    points = [
        (550_000.0, 4_050_000.0),
        (550_000.0, 4_150_000.0),
        (800.5, 10.5),
        (799.5, 10.5),
        (800.0, 10.5),
    ]
    points += product(
        (-2e9, -200.0, -90.0, 172.0, 180.0, 181.0, 400.0),
        (-1e8, -90.0, 82.0, 90.0, 91.0, 250.0),
    )
    assert_matches_brute_force(spark, shapes, points)


def test_release_impact_is_exact_with_out_of_range_features(spark, tmp_path):
    rings = [
        make_square_ring(-99.5, 30.5),
        make_square_ring(800, 30),
        make_square_ring(500_000, 4_000_000, 90_000),
    ]
    release_rows = [
        (n, "county", feature([ring], COUNTYFP=f"10{n}"))
        for n, ring in enumerate(rings)
    ]
    accidents = [
        make_accident(1),
        make_accident(2, severity=4),
        make_accident(3, start_lng=-99.9),
    ]
    impact_df = boundary_release_impact(
        spark,
        write_data_dir(tmp_path, accidents=accidents, boundary_features=release_rows),
    )
    assert_same_rows(impact_df, [("01001", "01100", 2, 1), ("01001", None, 1, 0)])


def test_shuffles_only_points_in_boundary_cells_above_broadcast_limit(spark, settings):
    settings({BROADCAST_LIMIT_SETTING: 200_000})
    ring = [
        (2 * math.cos(step * math.pi / 2500), 2 * math.sin(step * math.pi / 2500))
        for step in range(5000)
    ]
    rng, rings = random.Random(8), [ring + ring[:1]]
    points = [
        (rng.uniform(-2.2, 2.2), rng.uniform(-2.2, 2.2)) for _ in range(400)
    ] + ring[::500]
    joined_df = build_region_index(spark, [rings]).join(
        make_dataframe(spark, [*points, (None, 1.0)], POINT_SCHEMA), "left"
    )
    expected = [
        (*point, 0 if strictly_contains(rings, point) else None) for point in points
    ]
    assert_same_rows(joined_df, [*expected, (None, 1.0, None)])
    plan = get_physical_plan(joined_df).partition("Initial Plan")[0].splitlines()
    (shuffle_index,) = (
        i for i, line in enumerate(plan) if "hashpartitioning" in line and "_x" in line
    )
    assert "isnull(_covering" in "".join(
        plan[shuffle_index:]
    ) and "BroadcastHashJoin" in "".join(plan[shuffle_index : shuffle_index + 4])


def test_index_save_and_load_preserves_join_results(spark, counties, tmp_path):
    assert not RegionIndex.is_saved(spark, str(tmp_path))
    counties.save(str(tmp_path))
    points_df = make_dataframe(
        spark,
        [(-100.5 + step / 37, 29.9 + step / 83) for step in range(200)],
        POINT_SCHEMA,
    )
    assert_same_rows(
        RegionIndex.load(spark, str(tmp_path)).join(points_df, "left"),
        counties.join(points_df, "left"),
    )


def test_small_index_uses_broadcast_join_without_shuffle_or_python_udfs(
    spark, counties
):
    plan = get_physical_plan(
        counties.join(
            spark.range(10).selectExpr(
                "-99 - id / 10 AS start_lng", "30.9D AS start_lat"
            )
        )
    )
    assert "BroadcastHashJoin" in plan
    assert not any(
        keyword in plan
        for keyword in ("hashpartitioning", "NestedLoop", "Cartesian", "Python")
    )
    assert plan.count("aggregate(") == 1


def test_large_index_uses_sort_merge_join_and_splits_skewed_partition(spark, settings):
    settings(
        {
            BROADCAST_LIMIT_SETTING: 1000,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
            "spark.sql.shuffle.partitions": 32,
        }
    )
    points_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -99.1 + id / 1e7, -97.999 + id / 1e5) AS start_lng",
        "if(id % 3 = 0, 30.9D, 31.001 + id % 997 / 1e3) AS start_lat",
    )
    counts_df = (
        county_index(make_dataframe(spark, COUNTIES, COUNTY_SCHEMA))
        .join(points_df)
        .groupBy("geoid")
        .count()
    )
    assert dict(counts_df.collect()) == {"01001": 30_000, "02003": 60_000}
    assert "SortMergeJoin(skew=true)" in get_physical_plan(counts_df)
