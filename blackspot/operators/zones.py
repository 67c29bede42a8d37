"""Cluster accident locations into geographic zones with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, expr

from blackspot.operators.cleaning import deduplicate_accidents
from blackspot.operators.tiles import cell_columns
from blackspot.workspace import materialize, materialize_with_metric

Centre = tuple[float, float]

# The centres have converged once moving them to their zone means would reduce the cost by at most this fraction.
CONVERGENCE_TOLERANCE = 0.01
# A mean squared shift below this, in square degrees, is treated as floating-point error.
_COST_EPSILON = 1e-20


def cluster_accidents_into_zones(
    cleaned: DataFrame, n_zones: int = 50, cells_per_degree: int = 16, seed: int = 7
) -> DataFrame:
    """Cluster accidents and return each one with the number and centre of its nearest zone.

    K-means iterates over weighted grid cells, whose count is bounded by geographic area. The full dataset is
    rescanned only to check convergence and, if needed, refine the centres.
    """
    accidents, n_accidents = materialize_with_metric(
        deduplicate_accidents(cleaned, "start_lat", "start_lng"), count("*")
    )
    if not n_accidents:
        return assign_zones(accidents, [(0.0, 0.0)])
    centres = _cluster_cells(accidents, n_zones, cells_per_degree, seed)
    while (
        updated_centres := _refine_centres(assign_zones(accidents, centres))
    ) is not None:
        centres = updated_centres
    return assign_zones(accidents, centres)


def assign_zones(accidents: DataFrame, centres: list[Centre]) -> DataFrame:
    """Add ``zone_no``, ``centre_lat`` and ``centre_lng`` for the nearest (latitude, longitude) centre."""
    squared_distances = ", ".join(
        f"pow(_lat - ({lat}D), 2) + pow(_lng - ({lng}D), 2)" for lat, lng in centres
    )
    lats, lngs = (
        ", ".join(f"{value}D" for value in values) for values in zip(*centres)
    )
    return (
        # Non-nullable columns keep the generated code small enough for the JVM to compile it.
        accidents.selectExpr(
            "*", "coalesce(start_lat, 0) AS _lat", "coalesce(start_lng, 0) AS _lng"
        )
        .withColumn("_squares", expr(f"array({squared_distances})"))
        .withColumn(
            "zone_no", expr("int(array_position(_squares, array_min(_squares)))")
        )
        .drop("_lat", "_lng", "_squares")
        .selectExpr(
            "*",
            f"array({lats})[zone_no - 1] AS centre_lat",
            f"array({lngs})[zone_no - 1] AS centre_lng",
        )
    )


def _cluster_cells(
    accidents: DataFrame, n_zones: int, cells_per_degree: int, seed: int
) -> list[Centre]:
    cells = materialize(
        accidents.groupBy(*cell_columns(cells_per_degree)).agg(
            array(avg("start_lat"), avg("start_lng")).alias("mean"),
            count("*").alias("weight"),
        )
    )
    k_means = KMeans(k=n_zones, weightCol="weight", seed=seed, maxIter=15)
    model = k_means.fit(
        cells.select(array_to_vector(col("mean")).alias("features"), "weight")
    )
    return sorted((float(lat), float(lng)) for lat, lng in model.clusterCenters())


def _refine_centres(assignments: DataFrame) -> list[Centre] | None:
    """Return the zone means as updated centres, or None if the centres have converged."""
    zone_stats = (
        assignments.groupBy("centre_lat", "centre_lng")
        .agg(
            count("*").alias("n"),
            expr("avg(start_lat - centre_lat) AS north"),
            expr("avg(start_lng - centre_lng) AS east"),
            expr(
                "sum(pow(start_lat - centre_lat, 2) + pow(start_lng - centre_lng, 2)) AS cost"
            ),
        )
        .collect()
    )
    cost_reduction = sum(
        zone.n * (zone.north**2 + zone.east**2 - _COST_EPSILON) for zone in zone_stats
    )
    if cost_reduction <= CONVERGENCE_TOLERANCE * sum(zone.cost for zone in zone_stats):
        return None
    return sorted(
        (zone.centre_lat + zone.north, zone.centre_lng + zone.east)
        for zone in zone_stats
    )
