import json
import re
from itertools import pairwise

import numpy as np
import pytest

from blackspot.operators import choropleth
from blackspot.operators.boundaries import county_shapes
from blackspot.plans import maps
from blackspot.plans.reports import write_county_report
from blackspot.queries.counties import county_risk
from blackspot.queries.maps import COUNTY_FIGURES_SQL
from blackspot.schema import COUNTY_SCHEMA
from blackspot.sources.tables import read_counties
from tests.building import COUNTIES, bbox_wkt_ring, make_dataframe
from tests.comparing import assert_matches_sql, read_csv_rows, read_json_lines


def parse_wkt_coordinates(wkt: str) -> list:
    pairs = re.sub(r"([-\d.]+) ([-\d.]+)", r"[\1, \2]", wkt.partition(" ")[2])
    return json.loads(pairs.replace("(", "[").replace(")", "]"))


def parse_wkt_polygons(wkt: str) -> list:
    return (
        parse_wkt_coordinates(wkt)
        if wkt.startswith("MULTI")
        else [parse_wkt_coordinates(wkt)]
    )


def make_county_counts(spark, counts: list[int]):
    return make_dataframe(
        spark,
        [(str(i), n, None) for i, n in enumerate(counts)],
        "geoid string, n_accidents bigint, high_risk_rate double",
    )


@pytest.mark.parametrize(
    ("counts", "breaks", "classes"),
    [
        (
            [1, 1, 1, 2, 5, 9, 40, 41, 300],
            [1, 9 / 7, 23 / 7, 51 / 7, 218 / 7, 286 / 7, 300],
            [1, 1, 1, 2, 3, 4, 5, 6, 6],
        ),
        ([1, 2, 3, 4, 5, 6, 7, 8], [1, 2, 3, 4, 5, 6, 7, 8], [1, 2, 3, 4, 5, 6, 7, 7]),
        ([5, 5, 0, 5], [5, 5, 5], [2, 2, None, 2]),
        ([0, 0], [], [None, None]),
    ],
)
def test_quantile_breaks_and_classes(spark, counts, breaks, classes):
    legend = (
        choropleth.quantile_breaks(make_county_counts(spark, counts))
        .orderBy("break_no")
        .collect()
    )
    assert [row.break_value for row in legend] == pytest.approx(breaks)
    classified = (
        choropleth.classify(make_county_counts(spark, counts))
        .filter("layer = 'count'")
        .orderBy("geoid")
        .collect()
    )
    assert [row.class_no for row in classified] == classes
    assert [row.fill_color == "#e1e0d9" for row in classified] == [
        n == 0 for n in counts
    ]


def distances_to_segment(
    points: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    projection = np.clip(
        (points - start) @ (end - start) / max((end - start) @ (end - start), 1e-300),
        0,
        1,
    )
    return np.hypot(*(points - start - np.outer(projection, end - start)).T)


def douglas_peucker_size(line: np.ndarray) -> int:
    distances = distances_to_segment(line, line[0], line[-1])
    farthest_index = distances.argmax()
    return (
        2
        if distances[farthest_index] <= 0.01
        else douglas_peucker_size(line[: farthest_index + 1])
        + douglas_peucker_size(line[farthest_index:])
        - 1
    )


def check_simplified(counties) -> tuple[int, int]:
    """Validate the simplified boundaries and return their vertex count and that of recursive Douglas-Peucker."""
    originals = {row.statefp + row.countyfp: row.wkt for row in counties.collect()}
    n_vertices = n_reference_vertices = 0
    for geoid, n_before, n_after, wkt in choropleth.simplify_boundaries(
        county_shapes(counties)
    ).collect():
        original = originals.pop(geoid)
        assert wkt.split()[0] == original.split()[0]
        assert list(map(len, parse_wkt_polygons(wkt))) == list(
            map(len, parse_wkt_polygons(original))
        )
        original_rings, simplified_rings = (
            sum(parse_wkt_polygons(text), []) for text in (original, wkt)
        )
        assert (n_before, n_after) == (
            sum(map(len, original_rings)),
            sum(map(len, simplified_rings)),
        )
        for ring, simplified_ring in zip(original_rings, simplified_rings):
            indices = [0]
            for vertex in simplified_ring[1:]:
                indices.append(ring.index(vertex, indices[-1] + 1))
            line = np.array(ring) - ring[0]
            x, y = line[indices].T
            assert (
                len(simplified_ring) >= 4
                and simplified_ring[0] == simplified_ring[-1] == ring[0]
                and abs(x[:-1] @ y[1:] - x[1:] @ y[:-1]) > 1e-13
            )
            assert all(
                distances_to_segment(line[a : b + 1], line[a], line[b]).max() <= 0.01
                for a, b in pairwise(indices)
            )
            n_reference_vertices += douglas_peucker_size(line)
        n_vertices += n_after
    assert not originals
    return n_vertices, n_reference_vertices


def test_simplified_counties_meet_tolerance_and_vertex_count_bounds(spark, sample_dir):
    n_vertices, n_reference_vertices = check_simplified(
        read_counties(spark, sample_dir)
    )
    assert n_vertices <= 1.05 * n_reference_vertices


def test_simplification_does_not_collapse_tiny_rings_slivers_or_spikes(spark):
    shapes = [
        f"MULTIPOLYGON (({bbox_wkt_ring(0, 0, 1, 1)}, {bbox_wkt_ring(0.5, 0.5, 0.500001, 0.500001)}), ({bbox_wkt_ring(2, 2, 2.001, 2.001)}))",
        "POLYGON ((0 0, 1 0.001, 2 0, 3 0.001, 4 0, 4 0, 2 -0.001, 0 0))",
        "POLYGON ((0 0, 1 0, 1 0.001, -1 0.001, -1 0, 0 0))",
        "POLYGON ((0 0, 1 0, 0 0.001, -1 0, 0 0))",
    ]
    check_simplified(
        make_dataframe(
            spark,
            [("01", f"{i:03}", "Odd", wkt) for i, wkt in enumerate(shapes)],
            COUNTY_SCHEMA,
        )
    )


@pytest.fixture(scope="module")
def report_dir(spark, awkward_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("reports"))
    write_county_report(county_risk(spark, awkward_dir), output_dir)
    return output_dir


def test_geojson_features_contain_properties_and_full_geometry(
    spark, awkward_dir, report_dir, tmp_path
):
    maps.export_geojson(spark, report_dir, awkward_dir, str(tmp_path))
    exported_df = maps.export_geojson(
        spark, report_dir, awkward_dir, str(tmp_path)
    ).table
    assert_matches_sql(
        exported_df.drop("feature_json"), COUNTY_FIGURES_SQL, awkward_dir
    )

    written_features = read_json_lines(tmp_path)
    wkt_by_geoid = {state + county: wkt for state, county, _, wkt in COUNTIES}
    assert len(written_features) == len(COUNTIES)
    for row in exported_df.collect():
        properties, wkt = row.asDict(), wkt_by_geoid[row.geoid]
        geometry = {
            "type": "MultiPolygon" if wkt.startswith("MULTI") else "Polygon",
            "coordinates": parse_wkt_coordinates(wkt),
        }
        feature = json.loads(properties.pop("feature_json"))
        assert feature == {
            "type": "Feature",
            "properties": properties,
            "geometry": geometry,
        }
        assert feature in written_features


def test_count_and_rate_layers_are_written_with_legend(
    spark, awkward_dir, report_dir, tmp_path
):
    classes, metrics = maps.map_layers(spark, report_dir, awkward_dir, str(tmp_path))
    for layer in ("count", "rate"):
        properties = [
            feature["properties"]
            for feature in read_json_lines(tmp_path / "features" / f"layer={layer}")
        ]
        expected = (
            classes.filter(classes.layer == layer)
            .select("geoid", "fill_color")
            .collect()
        )
        assert sorted(
            (county["geoid"], county["fill_color"]) for county in properties
        ) == sorted(expected)
        assert {
            "county_name",
            "poly_state",
            "n_accidents",
            "high_risk_rate",
            "avg_severity",
        } <= set(properties[0])
    header, *legend = read_csv_rows(tmp_path / "legend")
    assert header[:3] == ["layer", "break_no", "break_value"] and {
        row[0] for row in legend
    } == {"count", "rate"}
    n_rated = classes.filter("layer = 'rate' AND map_value IS NOT NULL").count()
    assert metrics == {"n_rated": n_rated, "n_insufficient": len(COUNTIES) - n_rated}
