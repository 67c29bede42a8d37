"""Tests for loading boundary releases in each supported format. The malformed features are synthetic."""

import json
import math
import re
import struct

import numpy as np
import pytest
from pyspark.sql.functions import col

from blackspot.functions.binary import read_little_endian_double
from blackspot.functions.datum import DATUMS, WGS84, Datum, parse_datum, to_wgs84
from blackspot.functions.geometry import COORDINATES_TYPE
from blackspot.operators.containment import RegionIndex
from blackspot.operators.regions import county_index
from blackspot.operators.releases import (
    find_candidate_edge_pairs,
    parse_features,
    validate_features,
)
from blackspot.plans import indexes
from blackspot.plans.maps import ingest_boundaries, load_boundaries
from blackspot.queries.boundaries import shapefile_reprojection
from blackspot.schema import RELEASE_SCHEMA
from blackspot.sources.tables import read_counties, read_states, read_table
from tests.building import feature, make_dataframe, make_square_ring, write_rows
from tests.comparing import assert_same_rows

SQUARE = [make_square_ring(0, 0)]
SQUARE_WKT = "POLYGON ((0 0, 1 0, 1 1, 0 1, 0 0))"
NAD83 = 'GEOGCS["GCS_North_American_1983",DATUM["D_North_American_1983",SPHEROID["GRS_1980",6378137,298.257222101]]]'


def test_reports_first_validation_error_per_feature(spark):
    valid = feature(SQUARE)
    bow_tie = [[[0, 0], [1, 1], [1, 0], [0, 1], [0, 0]]]
    # The hole's first vertex lies on the diagonal edge in decimal arithmetic, but is slightly off in floating point.
    polygon_with_touching_hole = [
        [[-99.1, 30.1], [-98.2, 30.4], [-99.1, 31], [-99.1, 30.1]],
        [[-98.8, 30.2], [-98.8, 30.4], [-98.9, 30.4], [-98.8, 30.2]],
    ]
    cases = [
        *(
            (text, "bad_json")
            for text in (
                valid[:-1],
                valid + "x",
                valid + "}",
                valid + valid,
                valid.replace('"', "'"),
                "",
                " ",
            )
        ),
        (feature([make_square_ring(math.nan, 0)]), "bad_json"),
        *(
            (valid + trailing, "bad_json")
            for trailing in (',"x":1', ',"end":true}', "]", ",1")
        ),
        *(
            (text, "missing_code")
            for text in (
                "null",
                "[1, 2]",
                "{}",
                '{"properties": 5}',
                feature(SQUARE, STATEFP=None),
            )
        ),
        (feature(None, COUNTYFP=None), "missing_code"),
        *(
            (text, "not_polygon")
            for text in (
                feature(None),
                feature([]),
                feature([[]], "MultiPolygon"),
                feature([0, 0], "Point"),
            )
        ),
        (
            '{"geometry": "none", "properties": {"STATEFP": "01", "COUNTYFP": "001"}}',
            "not_polygon",
        ),
        *(
            (feature([ring]), "bad_ring")
            for ring in (
                [],
                [[0, 0], [1, 1], [0, 0]],
                make_square_ring(0, 0)[:-1],
                [[0, 0], [1], [1, 1], [0, 0]],
            )
        ),
        (feature(bow_tie), "self_crossing"),
        (
            feature(
                [[make_square_ring(0, 0)], [make_square_ring(0.5, 0.5)]], "MultiPolygon"
            ),
            "self_crossing",
        ),
        (valid, "repeated_code"),
        (feature(polygon_with_touching_hole, COUNTYFP="003"), "ok"),
        (
            feature(
                [[[0, 0, 5], [1, 0, 5], [1, 0, 5], [1, 1, 5], [0, 0, 6]]],
                COUNTYFP="005",
            ),
            "ok",
        ),
        (
            feature(
                [[make_square_ring(0, 0)], [make_square_ring(1, 0)]],
                "MultiPolygon",
                COUNTYFP="007",
            ),
            "ok",
        ),
    ]
    release_df = make_dataframe(
        spark,
        [(feature_id, "county", text) for feature_id, (text, _) in enumerate(cases)],
        RELEASE_SCHEMA,
    )
    statuses = dict(
        validate_features(parse_features(release_df))
        .select("feature_id", "status")
        .collect()
    )
    assert [
        (text, statuses[feature_id]) for feature_id, (text, _) in enumerate(cases)
    ] == cases


def test_ingest_writes_both_tables_and_counts_rejected_features(spark, tmp_path):
    rows = [
        (1, "state", feature(SQUARE, STUSPS="SC", NAME="Southland")),
        (
            2,
            "county",
            feature(
                [[[[0, 0, 9], [1.2345678, 4.6e-05, 9], [10, 10.5, 9], [0, 0, 9]]]],
                "MultiPolygon",
                NAME="Peña",
            ),
        ),
        (3, "county", feature(None)),
    ]
    metrics = ingest_boundaries(
        make_dataframe(spark, rows, RELEASE_SCHEMA), str(tmp_path)
    ).figures
    assert metrics == {
        "state": {"written": 1, "left_out": 0},
        "county": {"written": 1, "left_out": 1},
    }
    assert_same_rows(
        read_states(spark, str(tmp_path)), [("01", "SC", "Southland", SQUARE_WKT)]
    )
    assert_same_rows(
        read_counties(spark, str(tmp_path)),
        [
            (
                "01",
                "001",
                "Peña",
                "MULTIPOLYGON (((0 0, 1.234568 0.000046, 10 10.5, 0 0)))",
            )
        ],
    )


def test_duplicate_county_is_loaded_once_and_still_matches_accidents(spark, tmp_path):
    raw_path = write_rows(
        tmp_path / "raw.parquet",
        [(n, "county", feature(SQUARE)) for n in (1, 2)],
        "boundary_features",
    )
    assert load_boundaries(spark, raw_path, str(tmp_path), "table").figures == {
        "county": {"written": 1, "left_out": 1}
    }
    centre_df = make_dataframe(
        spark, [(0.5, 0.5)], "start_lng double, start_lat double"
    )
    assert_same_rows(
        county_index(read_counties(spark, str(tmp_path))).join(centre_df),
        [(0.5, 0.5, "01001")],
    )


@pytest.mark.parametrize("kind", ["geojson", "geojson-lines"])
def test_loads_geojson_files(spark, tmp_path, kind):
    features = [
        feature(SQUARE, NAME="Lakeside"),
        feature(SQUARE, COUNTYFP=None, STUSPS="SC"),
    ]
    collection = json.dumps(
        {
            "type": "FeatureCollection",
            "features": [json.loads(text) for text in features],
        },
        indent=1,
    )
    (tmp_path / "release.json").write_text(
        collection if kind == "geojson" else "\n\n".join(features)
    )
    loaded_df = load_boundaries(
        spark, str(tmp_path / "release.json"), str(tmp_path / "boundaries"), kind
    ).table
    assert_same_rows(
        loaded_df.select("layer", "name", "wkt"),
        [("county", "Lakeside", SQUARE_WKT), ("state", None, SQUARE_WKT)],
    )


def write_shapefile(base_path, records: list[tuple[bytes, list]]) -> None:
    """Write .shp, .shx and .dbf files from (dBASE row, rings) records.

    Each dBASE row is a deletion flag followed by fields of 2, 3 and 8 bytes.
    """
    shp_body = shx_body = b""
    for record_number, (_, rings) in enumerate(records, 1):
        coords = [value for ring in rings for position in ring for value in position]
        ring_offsets = np.cumsum([0, *map(len, rings)])[:-1]
        content = struct.pack(
            f"<i32xii{len(rings)}i{len(coords)}d",
            5,
            len(rings),
            len(coords) // 2,
            *ring_offsets,
            *coords,
        )
        content = content if rings else struct.pack("<i", 0)
        shx_body += struct.pack(">ii", 50 + len(shp_body) // 2, len(content) // 2)
        shp_body += struct.pack(">ii", record_number, len(content) // 2) + content
    fields = b"".join(
        struct.pack("<11sc4xB15x", name, b"C", width)
        for name, width in ((b"STATEFP", 2), (b"COUNTYFP", 3), (b"NAME", 8))
    )
    dbf_bytes = (
        struct.pack("<B3xIHH20x", 3, len(records), 129, 14)
        + fields
        + b"\r"
        + b"".join(row.ljust(14) for row, _ in records)
    )
    base_path.with_suffix(".shp").write_bytes(struct.pack(">i96x", 9994) + shp_body)
    base_path.with_suffix(".shx").write_bytes(struct.pack(">i96x", 9994) + shx_body)
    base_path.with_suffix(".dbf").write_bytes(dbf_bytes)


def test_shapefile_holes_are_assigned_to_their_enclosing_polygons(spark, tmp_path):
    outer_shell = make_square_ring(0, 0, 9)[::-1]
    outer_hole = make_square_ring(1, 1, 7)
    inner_shell = make_square_ring(2, 2, 5)[::-1]
    inner_hole = make_square_ring(3, 3)
    records = [
        (" 01001Peña".encode(), [outer_shell, inner_shell, inner_hole, outer_hole]),
        (" 01003Doña".encode("latin-1"), [make_square_ring(20, 20)[::-1]]),
        (b"*01005Deleted", [outer_shell]),
        (b" 01007No shape", []),
    ]
    write_shapefile(tmp_path / "counties", records)
    with pytest.raises(ValueError, match="lacks its"):
        load_boundaries(spark, str(tmp_path), str(tmp_path / "boundaries"), "shapefile")

    (tmp_path / "counties.prj").write_text(NAD83)
    loaded_df, metrics = load_boundaries(
        spark, str(tmp_path), str(tmp_path / "boundaries"), "shapefile"
    )
    nested_wkt = (
        "MULTIPOLYGON (((0 0, 0 9, 9 9, 9 0, 0 0), (1 1, 8 1, 8 8, 1 8, 1 1)), "
        "((2 2, 2 7, 7 7, 7 2, 2 2), (3 3, 4 3, 4 4, 3 4, 3 3)))"
    )
    expected = [
        ("001", "Peña", nested_wkt),
        ("003", "Doña", "POLYGON ((20 20, 20 21, 21 21, 21 20, 20 20))"),
    ]
    assert_same_rows(loaded_df.select("countyfp", "name", "wkt"), expected)
    assert metrics == {"county": {"written": 2, "left_out": 1}}


def geocentric_datum_shift(lng: float, lat: float, datum: Datum) -> list[float]:
    """Compute the exact shift to WGS84: convert to geocentric coordinates, add the datum offset and convert back."""

    def get_radius_and_eccentricity_sq(
        ellipsoid: Datum, latitude: float
    ) -> tuple[float, float]:
        eccentricity_sq = (
            2 - 1 / ellipsoid.inverse_flattening
        ) / ellipsoid.inverse_flattening
        return (
            ellipsoid.semi_major_axis
            / math.sqrt(1 - eccentricity_sq * math.sin(latitude) ** 2),
            eccentricity_sq,
        )

    lng, lat = math.radians(lng), math.radians(lat)
    radius, eccentricity_sq = get_radius_and_eccentricity_sq(datum, lat)
    direction = [
        math.cos(lat) * math.cos(lng),
        math.cos(lat) * math.sin(lng),
        (1 - eccentricity_sq) * math.sin(lat),
    ]
    x, y, z = radius * np.array(direction) + datum.centre
    for _ in range(10):
        radius, eccentricity_sq = get_radius_and_eccentricity_sq(WGS84, lat)
        lat = math.atan2(z + eccentricity_sq * radius * math.sin(lat), math.hypot(x, y))
    return [math.degrees(math.atan2(y, x)), math.degrees(lat)]


@pytest.mark.parametrize("name", DATUMS)
def test_datum_shift_is_within_a_millimetre(spark, name):
    points = [[-122.4, 37.8], [-98.5, 39.2], [-66.1, 18.4], [-150.0, 70.0]]
    reprojected_df = make_dataframe(
        spark, [(point,) for point in points], "position array<double>"
    ).select(to_wgs84(col("position"), DATUMS[name]))
    for point, (actual,) in zip(points, reprojected_df.collect()):
        assert actual == pytest.approx(
            geocentric_datum_shift(*point, DATUMS[name]), abs=1e-9
        )


def test_rejects_projected_coordinates():
    assert parse_datum(NAD83) is DATUMS["North_American_1983"]
    with pytest.raises(ValueError, match="must be degrees"):
        parse_datum(f'PROJCS["Albers",{NAD83}]')


def test_doubles_are_decoded_exactly(spark):
    values = [
        0.0,
        -99.123456789,
        math.pi,
        5e-324,
        -2.2e-308,
        1.7976931348623157e308,
        -1.0,
    ]
    encoded_df = make_dataframe(
        spark, [(struct.pack("<3xd", value),) for value in values], "data binary"
    )
    assert [
        value
        for (value,) in encoded_df.select(
            read_little_endian_double(col("data"), 3)
        ).collect()
    ] == values


def test_reprojects_all_shapefile_vertices_from_their_source_datum(spark, sample_dir):
    expected = []
    for file in (
        read_table(spark, sample_dir, "boundary_shapefiles")
        .orderBy("shapefile_id")
        .collect()
    ):
        (n_records, header_size, row_size), offset = (
            struct.unpack_from("<4xIHH", file.dbf),
            100,
        )
        for record_index in range(n_records):
            content = file.shp[
                offset
                + 8 : offset
                + 8
                + 2 * struct.unpack_from(">4xi", file.shp, offset)[0]
            ]
            offset += 8 + len(content)
            if content[0] and file.dbf[header_size + record_index * row_size] != ord(
                "*"
            ):
                points = np.frombuffer(
                    content,
                    "<f8",
                    offset=44 + 4 * struct.unpack_from("<36xi", content)[0],
                )
                expected.append(
                    [
                        geocentric_datum_shift(*point, parse_datum(file.prj))
                        for point in points.reshape(-1, 2)
                    ]
                )
    actual = shapefile_reprojection(spark, sample_dir).orderBy("feature_id").collect()
    for row, points in zip(actual, expected, strict=True):
        reprojected = np.array(re.findall(r"[-\d.]+", row.wkt), float).reshape(-1, 2)
        assert (
            np.abs(np.sort(reprojected, axis=0) - np.sort(points, axis=0)).max() < 6e-7
        )


def test_outlier_vertex_does_not_inflate_candidate_edge_pairs(spark):
    ring = [
        [math.cos(step * math.pi / 2500), math.sin(step * math.pi / 2500)]
        for step in range(5000)
    ]
    ring[0] = [40_000.0, 0.0]
    shapes_df = make_dataframe(
        spark, [(1, [[ring + ring[:1]]])], f"shape int, coordinates {COORDINATES_TYPE}"
    )
    assert find_candidate_edge_pairs(shapes_df, "shape").count() < 10 * len(ring)


def test_jobs_reuse_saved_index_until_boundaries_change(spark, tmp_path, monkeypatch):
    def make_release_rows(ring: list) -> list[tuple]:
        return [
            (1, "county", feature([ring])),
            (2, "state", feature([ring], STUSPS="SC")),
        ]

    raw_path = write_rows(
        tmp_path / "raw.parquet",
        make_release_rows(make_square_ring(0, 0)),
        "boundary_features",
    )
    load_boundaries(spark, raw_path, str(tmp_path), "table")
    points_df = make_dataframe(
        spark, [(0.5, 0.5), (5.5, 0.5)], "start_lng double, start_lat double"
    )
    with monkeypatch.context() as patched:
        patched.setattr(RegionIndex, "build", lambda *_: pytest.fail("built again"))
        assert_same_rows(
            indexes.get_county_state_index(spark, str(tmp_path)).join(points_df),
            [(0.5, 0.5, "01001", "SC")],
        )
    ingest_boundaries(
        make_dataframe(
            spark, make_release_rows(make_square_ring(5, 0)), RELEASE_SCHEMA
        ),
        str(tmp_path),
    )
    assert_same_rows(
        indexes.county_index(spark, str(tmp_path)).join(points_df),
        [(5.5, 0.5, "01001")],
    )
