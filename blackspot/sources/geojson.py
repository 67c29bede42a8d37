"""Read GeoJSON files as a raw boundary release."""

from pyspark.sql import DataFrame, SparkSession

from blackspot.sources.json_arrays import read_array_objects


def read_geojson(
    spark: SparkSession, path: str, one_per_line: bool = True
) -> DataFrame:
    """Read the distinct features under a path as ``feature_id``, ``layer`` and ``feature_json``.

    Each file holds either one Feature per line or a single FeatureCollection. Both formats are read in parallel.
    Features with a ``COUNTYFP`` property are classified as counties, and all others as states.
    """
    if one_per_line:
        features = spark.read.text(path).filter("trim(value) != ''")
    else:
        features = read_array_objects(spark, path, "features")
    return features.distinct().selectExpr(
        "xxhash64(value) AS feature_id",
        "if(get_json_object(value, '$.properties.COUNTYFP') IS NULL, 'state', 'county') AS layer",
        "value AS feature_json",
    )
