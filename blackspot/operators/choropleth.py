"""County choropleth maps: metrics, quantile classes, fill colours and GeoJSON features."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    rint,
    size,
    when,
    zeroifnull,
)

from blackspot.functions.geometry import (
    positions,
    to_geojson_feature,
    to_geojson_geometry,
    to_wkt,
)
from blackspot.functions.measures import MIN_ACCIDENTS_FOR_RATE, suppress_small_sample
from blackspot.functions.simplify import DISPLAY_TOLERANCE, simplify_coordinates

# A single-hue ramp from the lowest class to the highest, and grey for counties without data.
CLASS_COLORS = (
    "#cde2fb",
    "#9ec5f4",
    "#6da7ec",
    "#3987e5",
    "#256abf",
    "#184f95",
    "#0d366b",
)
NO_DATA_COLOR = "#e1e0d9"

# Values have at most 4 decimal places, and breaks are interpolated between two values in steps of 1 / _QUANTILE_STEPS.
# In fixed point both are integers, so a value exactly on a break is classified without rounding error.
_QUANTILE_STEPS = 2 * len(CLASS_COLORS)
_FIXED_POINT_SCALE = 10_000


def county_metrics(
    county_lookup: DataFrame,
    report: DataFrame,
    min_accidents: int = MIN_ACCIDENTS_FOR_RATE,
) -> DataFrame:
    """Left-join the report's metrics onto every county. The rate is null below ``min_accidents`` accidents."""
    metrics = report.select("geoid", "n_accidents", "high_risk_rate", "avg_severity")
    return county_lookup.join(metrics, "geoid", "left").select(
        "geoid",
        "county_name",
        "poly_state",
        zeroifnull("n_accidents").alias("n_accidents"),
        suppress_small_sample(
            col("high_risk_rate"), col("n_accidents"), min_accidents
        ).alias("high_risk_rate"),
        "avg_severity",
    )


def layer_values(metrics: DataFrame) -> DataFrame:
    """Unpivot the metrics to one ``map_value`` per county and layer. A count of 0 becomes null (no data)."""
    return metrics.selectExpr(
        "*",
        "stack(2, 'count', double(nullif(n_accidents, 0)), 'rate', high_risk_rate) AS (layer, map_value)",
    )


def _fixed_point_map_value() -> Column:
    return rint(col("map_value") * _FIXED_POINT_SCALE).cast("bigint")


def _layer_breaks(values: DataFrame) -> DataFrame:
    """Compute ``breaks`` for each layer that has values, scaled by ``_FIXED_POINT_SCALE * _QUANTILE_STEPS``.

    The window runs over distinct values: at most 10,001 rates, or the square root of twice the number
    of accidents for counts.
    """
    layer_window = Window.partitionBy("layer")
    histogram = (
        values.groupBy("layer", _fixed_point_map_value().alias("units"))
        .agg(
            count("map_value").alias("n"),
            count_if(isnull("map_value")).alias("n_no_data"),
        )
        .withColumns(
            {
                "so_far": F.sum("n").over(layer_window.orderBy("units")),
                "n_with_value": F.sum("n").over(layer_window),
            }
        )
    )

    def quantile(steps: int) -> Column:
        index, remainder = (
            f"((n_with_value - 1) * {steps} {operator} {_QUANTILE_STEPS})"
            for operator in ("div", "%")
        )
        lower, upper = (
            f"min(units) FILTER (WHERE so_far > {index} + {offset})"
            for offset in (0, f"sign({remainder})")
        )
        return expr(
            f"{lower} * ({_QUANTILE_STEPS} - {remainder}) + {upper} * {remainder}"
        )

    quantiles = array_distinct(array(*map(quantile, range(0, _QUANTILE_STEPS + 1, 2))))
    min_median_max = array(*map(quantile, (0, _QUANTILE_STEPS // 2, _QUANTILE_STEPS)))
    return (
        histogram.filter("n_with_value > 0")
        .groupBy("layer", "n_with_value")
        .agg(
            F.sum("n_no_data").alias("n_no_data"),
            when(size(quantiles) >= 3, quantiles)
            .otherwise(min_median_max)
            .alias("breaks"),
        )
    )


def quantile_breaks(metrics: DataFrame) -> DataFrame:
    """Return each layer's legend breaks: its distinct quantiles, or min, median and max if fewer than three remain."""
    return (
        _layer_breaks(layer_values(metrics))
        .select("*", posexplode("breaks"))
        .select(
            "layer",
            (col("pos") + 1).alias("break_no"),
            (col("col") / (_QUANTILE_STEPS * _FIXED_POINT_SCALE)).alias("break_value"),
            "n_with_value",
            "n_no_data",
        )
    )


def classify(metrics: DataFrame) -> DataFrame:
    """Add ``class_no`` and ``fill_color`` to :func:`layer_values`. Classes are [lower, upper); the last is closed."""
    values = layer_values(metrics)
    # Safe to broadcast: there is only one row per layer.
    breaks = broadcast(_layer_breaks(values).select("layer", "breaks"))
    lower_breaks = F.filter(
        F.slice("breaks", 1, size("breaks") - 1),
        lambda bound: bound <= _fixed_point_map_value() * _QUANTILE_STEPS,
    )
    return (
        values.join(breaks, "layer", "left")
        .withColumn("class_no", when(isnotnull("map_value"), size(lower_breaks)))
        .withColumn(
            "fill_color", lit([NO_DATA_COLOR, *CLASS_COLORS])[zeroifnull("class_no")]
        )
        .drop("breaks")
    )


def rate_coverage_summary(metrics: DataFrame) -> DataFrame:
    """Count the counties that have a rate and those with insufficient data."""
    return metrics.agg(
        count("high_risk_rate").alias("n_rated"),
        count_if(isnull("high_risk_rate")).alias("n_insufficient"),
    )


def simplify_boundaries(
    shapes: DataFrame, tolerance: float = DISPLAY_TOLERANCE
) -> DataFrame:
    """Return each county's simplified boundary as WKT, with vertex counts before and after simplification."""
    return shapes.withColumn(
        "thinned", simplify_coordinates(col("coordinates"), tolerance)
    ).select(
        "geoid",
        size(positions(col("coordinates"))).alias("n_positions_before"),
        size(positions(col("thinned"))).alias("n_positions_after"),
        to_wkt(col("thinned"), col("is_multi")).alias("wkt"),
    )


def with_geojson(
    df: DataFrame, shapes: DataFrame, tolerance: float | None = None
) -> DataFrame:
    """Add ``feature_json``: the county geometry, simplified if a tolerance is given, with the row as properties."""
    coordinates = (
        col("coordinates")
        if tolerance is None
        else simplify_coordinates(col("coordinates"), tolerance)
    )
    geometries = shapes.select(
        "geoid", to_geojson_geometry(coordinates, col("is_multi")).alias("geometry")
    )
    feature = to_geojson_feature(col("geometry"), *df.columns)
    return geometries.join(df, "geoid").select(
        *df.columns, feature.alias("feature_json")
    )
