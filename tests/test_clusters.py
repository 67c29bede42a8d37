"""Test connected components and the operators built on them against brute-force references."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from blackspot.operators import incidents
from blackspot.operators.components import connected_components
from blackspot.operators.incidents import incident_groups
from blackspot.operators.tiles import density_tiles, hotspot_clusters
from tests.building import NOON, make_accident, make_dataframe
from tests.comparing import assert_same_rows, reference_connected_components

DEGREES_PER_METRE = math.degrees(1 / 6_371_000)


def label_by_min_node(components_df) -> dict:
    rows = components_df.collect()
    min_node_by_component = {
        component: node for node, component in sorted(rows, reverse=True)
    }
    assert len(rows) == len(dict(rows))
    return {node: min_node_by_component[component] for node, component in rows}


def test_components_of_chain_star_and_random_graphs_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(1)
    chain_edges = [(node, node + 1) for node in range(2000)]
    star_edges = [(5000, leaf) for leaf in range(5001, 7000)]
    random_edges = [
        (rng.randrange(10_000, 13_000), rng.randrange(13_000, 14_000))
        for _ in range(1500)
    ]
    edges = chain_edges + star_edges + random_edges + chain_edges[:10]
    actual = label_by_min_node(
        connected_components(make_dataframe(spark, edges, "a bigint, b bigint"))
    )
    assert actual == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_nodes_with_only_self_loops_have_no_component(spark):
    assert (
        connected_components(
            make_dataframe(spark, [("x", "x")], "a string, b string")
        ).collect()
        == []
    )


def report(
    report_id, north_m=0.0, east_m=0.0, seconds=0.0, lat=30.75, lng=-99.25
) -> dict:
    location = {
        "start_lat": lat + north_m * DEGREES_PER_METRE,
        "start_lng": lng + east_m * DEGREES_PER_METRE / math.cos(math.radians(lat)),
    }
    return make_accident(
        report_id, start_time=NOON + timedelta(seconds=seconds), **location
    )


def brute_force_incidents(reports: list[dict]) -> list[tuple]:
    ids = [row["id"] for row in reports]
    lat, lng = (
        np.radians([row[name] for row in reports])[:, None]
        for name in ("start_lat", "start_lng")
    )
    micros = np.array([row["start_time"] for row in reports], "datetime64[us]").astype(
        np.int64
    )[:, None]
    haversine = (
        np.sin((lat - lat.T) / 2) ** 2
        + np.cos(lat) * np.cos(lat.T) * np.sin((lng - lng.T) / 2) ** 2
    )
    adjacency = (2 * 6_371_000 * np.arcsin(np.sqrt(haversine)) <= 200) & (
        np.abs(micros - micros.T) <= 600_000_000
    )
    incident_by_report = reference_connected_components(
        ids, ((ids[a], ids[b]) for a, b in np.argwhere(np.triu(adjacency)))
    )
    incident_ids = list(incident_by_report.values())
    return [
        (report_id, incident_id, incident_ids.count(incident_id))
        for report_id, incident_id in incident_by_report.items()
    ]


def test_incident_grouping_respects_distance_and_time_thresholds(spark):
    reports = [
        *(report(1), report(1), report(2, seconds=600), report(3, seconds=1200.000001)),
        *(report(9, 5000), report(10, 5199.999), report(11, 5400.001)),
        *(report(20, lng=-179.9995), report(21, lng=179.9995)),
    ]
    actual = {
        row.id: (row.incident_id, row.n_reports)
        for row in incident_groups(make_dataframe(spark, reports)).collect()
    }
    assert actual == {
        **dict.fromkeys(["A-1", "A-2"], ("A-1", 2)),
        **dict.fromkeys(["A-9", "A-10"], ("A-10", 2)),
        **dict.fromkeys(["A-20", "A-21"], ("A-20", 2)),
        "A-3": ("A-3", 1),
        "A-11": ("A-11", 1),
    }


def test_incident_groups_match_brute_force_on_random_reports(spark):
    rng = random.Random(2)
    reports = [
        report(
            n,
            rng.uniform(0, 2500),
            rng.uniform(0, 2500),
            rng.uniform(0, 14_000),
            lat=71.5,
        )
        for n in range(1200)
    ]
    assert_same_rows(
        incident_groups(make_dataframe(spark, reports)), brute_force_incidents(reports)
    )


def test_dense_clusters_near_distance_threshold_match_brute_force(spark, monkeypatch):
    """Check parallel diagonal lines of reports about 200 m apart, where bounding boxes cannot decide connectivity."""
    monkeypatch.setattr(incidents, "FEW_REPORTS", 2)
    rng, reports = random.Random(4), []
    for pair_index, distance_m in enumerate([199.0, 199.99, 200.01, 201.0, 230.0]):
        for offset_m in (0, distance_m / math.sqrt(2)):
            for position_m in (rng.uniform(0, 60) for _ in range(70)):
                reports.append(
                    report(
                        len(reports),
                        position_m + offset_m,
                        position_m - offset_m,
                        pair_index * 7200 + rng.uniform(0, 60),
                    )
                )
    expected = brute_force_incidents(reports)
    assert {size for _, _, size in expected} == {70, 140}
    assert_same_rows(incident_groups(make_dataframe(spark, reports)), expected)


def test_separates_two_large_clusters_without_pairwise_comparison(spark):
    reports_df = spark.range(200_000).selectExpr(
        "format_string('A-%06d', id) AS id",
        "TIMESTAMP_NTZ '2022-06-01 12:00:00' + make_dt_interval(0, 0, 0, id % 1801) AS start_time",
        f"30.75 + (id % 2 * 320 + id % 10007 / 100) * {DEGREES_PER_METRE}D AS start_lat",
        f"-99.25 + id % 9973 / 100 * {DEGREES_PER_METRE}D AS start_lng",
    )
    counts_df = incident_groups(reports_df).groupBy("incident_id", "n_reports").count()
    assert_same_rows(
        counts_df, [("A-000000", 100_000, 100_000), ("A-000001", 100_000, 100_000)]
    )


def test_long_chain_of_adjacent_cells_forms_one_cluster(spark):
    def make_accident_in_cell(x, y):
        return make_accident(start_lng=(x + 0.5) / 32, start_lat=(y + 0.5) / 32)

    chain_rows = [
        make_accident_in_cell(-3200 + step, 1000 - step) for step in range(300)
    ]
    rows = 2 * [*chain_rows, make_accident_in_cell(-3200, 1002)] + [
        make_accident_in_cell(-3200, 1001)
    ]
    clusters_df = hotspot_clusters(make_dataframe(spark, rows)).select(
        "cell_x", "cell_y", "n_cells", "n_accidents"
    )
    assert_same_rows(clusters_df, [(-3200, 1000, 300, 600), (-3200, 1002, 1, 2)])


def test_tile_includes_its_western_edge(spark):
    rows = [make_accident(1, start_lng=-99.0), make_accident(2, start_lng=-99.000001)]
    tiles_df = (
        density_tiles(make_dataframe(spark, rows))
        .filter(col("cells_per_degree") <= 4)
        .select("cells_per_degree", "cell_x")
    )
    assert_same_rows(tiles_df, [(1, -99), (1, -100), (4, -396), (4, -397)])
    with pytest.raises(ValueError, match="divide"):
        density_tiles(make_dataframe(spark, rows), levels=(3, 4))
