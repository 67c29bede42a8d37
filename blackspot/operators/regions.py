"""Risk metrics by county and state, with accidents assigned to regions by coordinates rather than labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    desc,
    expr,
    posexplode_outer,
    row_number,
)

from blackspot.functions.measures import (
    avg_severity,
    high_risk_rate,
    risk_count_aggs,
    sum_aggs,
)
from blackspot.operators.boundaries import (
    county_shapes,
    geoid,
    state_shapes,
    with_poly_state,
)
from blackspot.operators.containment import RegionIndex

POINT_COLUMNS = ("start_lng", "start_lat")
COUNTY_AGG_COLUMNS = ("n_accidents", "n_high_risk", "severity_sum")


def county_index(counties: DataFrame) -> RegionIndex:
    """Build a spatial index of counties, keyed by ``geoid``."""
    return RegionIndex.build(county_shapes(counties), "geoid")


def build_county_state_index(counties: DataFrame, states: DataFrame) -> RegionIndex:
    """Build a spatial index of counties with a matching state row, keyed by ``geoid`` and ``poly_state``."""
    return RegionIndex.build(
        with_poly_state(county_shapes(counties), states), "geoid", "poly_state"
    )


def aggregate_by_region(
    accidents: DataFrame, index: RegionIndex, *group_keys: str
) -> DataFrame:
    """Locate accidents and aggregate them by region and ``group_keys`` in a single pass.

    Unmatched accidents are grouped under null keys. An accident matching several regions counts toward
    ``n_accidents`` for each, but toward ``n_points`` only for the first.
    """
    located = index.locate(accidents.select("severity", *POINT_COLUMNS, *group_keys))
    return (
        located.select(
            "severity",
            *group_keys,
            posexplode_outer("regions").alias("match_no", "region"),
        )
        .groupBy(*(col(f"region.{key}").alias(key) for key in index.keys), *group_keys)
        .agg(
            *risk_count_aggs(),
            F.sum("severity").alias("severity_sum"),
            expr("count_if(match_no IS NULL OR match_no = 0) AS n_points"),
        )
    )


def _filter_known_states(counts: DataFrame, county_lookup: DataFrame) -> DataFrame:
    return counts.join(county_lookup.filter("poly_state IS NOT NULL"), "geoid")


def county_risk(counts: DataFrame, county_lookup: DataFrame) -> DataFrame:
    """Return count, high-risk rate and mean severity for each county with a known state and at least one accident."""
    return _filter_known_states(
        counts.groupBy("geoid").agg(*sum_aggs(*COUNTY_AGG_COLUMNS)), county_lookup
    ).select(
        "geoid",
        "poly_state",
        "county_name",
        "n_accidents",
        high_risk_rate(),
        avg_severity(),
    )


def state_mismatch(counts: DataFrame) -> DataFrame:
    """Count accidents per mismatched ``state`` and ``poly_state`` pair, given counts grouped by both."""
    return (
        counts.filter("state != poly_state")
        .groupBy(col("state").alias("labeled_state"), "poly_state")
        .agg(F.sum("n_accidents").alias("count"))
    )


def join_coverage(counts: DataFrame) -> DataFrame:
    """Summarize spatial join coverage in one row, given counts grouped by ``state`` and ``poly_state``."""
    state_pairs = counts.groupBy("state", "poly_state").agg(
        *sum_aggs("n_points", "n_accidents")
    )
    coverage = state_pairs.selectExpr(
        "n_points AS n_total",
        "if(poly_state IS NOT NULL, n_points, 0) AS n_joined",
        "if(poly_state IS NULL, n_points, 0) AS n_outside",
        "if(state != poly_state, n_accidents, 0) AS n_mismatch_records",
        "if(state != poly_state, 1, 0) AS n_mismatch_pairs",
    )
    return coverage.agg(*sum_aggs(*coverage.columns))


def state_risk(cleaned: DataFrame, states: DataFrame) -> DataFrame:
    """Return count, high-risk rate and mean severity for every state, based on the state polygons."""
    counts = aggregate_by_region(
        cleaned, RegionIndex.build(state_shapes(states), "statefp")
    )
    return (
        states.join(counts, "statefp", "left")
        .fillna(0, list(COUNTY_AGG_COLUMNS))
        .select(
            "statefp", "stusps", "name", "n_accidents", high_risk_rate(), avg_severity()
        )
    )


def aggregate_by_label_and_county(
    accidents: DataFrame,
    counties: DataFrame,
    states: DataFrame,
    index: RegionIndex | None = None,
) -> DataFrame:
    """Count accidents by known state label and county; ``is_own`` flags counties in the labeled state.

    Counties with the same name and state are merged. Builds a :func:`county_index` if ``index`` is omitted.
    """
    county_names = counties.select(geoid(), "statefp", col("name").alias("county"))
    state_labels = states.selectExpr("stusps AS state", "statefp AS own_statefp")
    return (
        aggregate_by_region(accidents, index or county_index(counties), "state")
        .join(county_names, "geoid")
        .join(state_labels, "state")
        .groupBy(
            "state", "statefp", "county", expr("statefp = own_statefp").alias("is_own")
        )
        .agg(*sum_aggs("n_accidents", "n_high_risk"))
    )


def in_state_county_risk(label_county_counts: DataFrame) -> DataFrame:
    """Return risk per county, counting only accidents whose state label matches the county's state."""
    return label_county_counts.filter("is_own").select(
        "state", "county", "n_accidents", high_risk_rate()
    )


def top_counties(label_county_counts: DataFrame, k: int = 10) -> DataFrame:
    """Return each state's top ``k`` in-state counties by accident count."""
    rank_no = row_number().over(
        Window.partitionBy("state").orderBy(desc("n_accidents"), "county")
    )
    return (
        in_state_county_risk(label_county_counts)
        .select(
            "state", rank_no.alias("rank_no"), "county", "n_accidents", "high_risk_rate"
        )
        .filter(col("rank_no") <= k)
    )


def out_of_state_summary(
    label_county_counts: DataFrame, states: DataFrame
) -> DataFrame:
    """For each state's label, count in-state and out-of-state counties with accidents, and out-of-state records."""
    return (
        states.selectExpr("stusps AS state")
        .join(label_county_counts, "state", "left")
        .groupBy("state")
        .agg(
            expr("count_if(is_own) AS n_in_counties"),
            expr("count_if(NOT is_own) AS n_out_counties"),
            expr("sum(if(NOT is_own, n_accidents, 0)) AS n_out_records"),
        )
    )


def with_true_state(accidents: DataFrame, index: RegionIndex) -> DataFrame:
    """Add ``geoid`` and ``poly_state`` using an index from :func:`build_county_state_index`.

    Uses the match with the smallest ``geoid``. Both columns are null for unmatched accidents.
    """
    located = index.locate(accidents).withColumn("region", array_min("regions"))
    return located.select(*accidents.columns, "region.geoid", "region.poly_state")


def repair_state_labels(cleaned: DataFrame, index: RegionIndex) -> DataFrame:
    """Derive ``state`` from coordinates that match a county. Adds ``labeled_state``, ``geoid`` and ``status``."""
    status_sql = """
        CASE WHEN geoid IS NULL THEN 'unlocated'
             WHEN state IS NULL THEN 'filled'
             WHEN state = poly_state THEN 'confirmed'
             ELSE 'corrected' END
    """
    repaired_columns = {
        "labeled_state": col("state"),
        "status": expr(status_sql),
        "state": coalesce("poly_state", "state"),
    }
    return (
        with_true_state(cleaned, index).withColumns(repaired_columns).drop("poly_state")
    )


def release_impact(
    cleaned: DataFrame, current_index: RegionIndex, proposed_index: RegionIndex
) -> DataFrame:
    """Count accidents that would be reassigned, by current and proposed county. Null means no matching county."""

    def min_geoid(regions_column: str) -> Column:
        return array_min(col(regions_column)["geoid"])

    points = cleaned.select("severity", *POINT_COLUMNS)
    located = proposed_index.locate(
        current_index.locate(points, into="old"), into="new"
    )
    return (
        located.groupBy(
            min_geoid("old").alias("old_geoid"), min_geoid("new").alias("new_geoid")
        )
        .agg(*risk_count_aggs())
        .filter("old_geoid IS DISTINCT FROM new_geoid")
    )
