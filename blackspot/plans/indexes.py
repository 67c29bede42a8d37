"""County spatial indexes, persisted alongside the boundary tables for reuse across jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from blackspot.operators import regions
from blackspot.operators.containment import RegionIndex
from blackspot.sources.tables import read_counties, read_states

_COUNTY_INDEX = "indexes/county"
_COUNTY_STATE_INDEX = "indexes/county_state"


def save_indexes(spark: SparkSession, boundary_dir: str) -> None:
    counties = read_counties(spark, boundary_dir)
    states = read_states(spark, boundary_dir)
    fingerprint = _fingerprint_boundaries(counties, states)
    regions.county_index(counties).save(f"{boundary_dir}/{_COUNTY_INDEX}", fingerprint)
    regions.build_county_state_index(counties, states).save(
        f"{boundary_dir}/{_COUNTY_STATE_INDEX}", fingerprint
    )


def county_index(spark: SparkSession, boundary_dir: str) -> RegionIndex:
    """Load the index of all counties, or build it if the stored copy is missing or stale."""
    return _stored(spark, boundary_dir, _COUNTY_INDEX) or regions.county_index(
        read_counties(spark, boundary_dir)
    )


def get_county_state_index(spark: SparkSession, boundary_dir: str) -> RegionIndex:
    """Load the index of counties with a matching state row, or build it if the stored copy is missing or stale."""
    stored_index = _stored(spark, boundary_dir, _COUNTY_STATE_INDEX)
    return stored_index or regions.build_county_state_index(
        read_counties(spark, boundary_dir), read_states(spark, boundary_dir)
    )


def _stored(
    spark: SparkSession, boundary_dir: str, index_name: str
) -> RegionIndex | None:
    fingerprint = RegionIndex.saved_source(spark, f"{boundary_dir}/{index_name}")
    if fingerprint and fingerprint == _fingerprint_boundaries(
        read_counties(spark, boundary_dir), read_states(spark, boundary_dir)
    ):
        return RegionIndex.load(spark, f"{boundary_dir}/{index_name}")
    return None


def _fingerprint_boundaries(counties: DataFrame, states: DataFrame) -> str:
    """Return an order-independent hash of the rows in both tables."""
    return str(
        counties.union(states)
        .agg(F.sum(xxhash64("*").cast("decimal(38,0)")))
        .first()[0]
    )
