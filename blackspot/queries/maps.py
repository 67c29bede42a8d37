"""Queries for county choropleth maps and their legends."""

from pyspark.sql import DataFrame, SparkSession

from blackspot.operators import choropleth
from blackspot.operators.boundaries import build_county_lookup
from blackspot.plans import chain, maps
from blackspot.plans.reports import write_county_report
from blackspot.queries import sql_parts as sql
from blackspot.queries.counties import county_risk
from blackspot.queries.inputs import unpack_temp_exports
from blackspot.sources.tables import read_counties, read_states
from blackspot.workspace import new_output_path


def _county_metrics_sql(source: str) -> str:
    return f"""
        SELECT geoid, d.county_name, d.poly_state, coalesce(r.n_accidents, 0) AS n_accidents,
               if(r.n_accidents >= 50, r.high_risk_rate, NULL) AS high_risk_rate, avg_severity
        FROM {sql.COUNTY_LOOKUP} d LEFT JOIN {sql.county_risk(source)} r USING (geoid)
    """


def _legend_sql(source: str) -> str:
    """Build the ``shown`` and ``legend`` CTEs. Values and breaks are scaled by 140,000 for exact integer arithmetic."""
    return f"""
        WITH shown AS MATERIALIZED (
            SELECT *, round(map_value * 10000)::BIGINT * 14 AS units
            FROM (SELECT *, unnest(['count', 'rate']) AS layer,
                         unnest([nullif(n_accidents, 0), high_risk_rate]) AS map_value
                  FROM ({_county_metrics_sql(source)}))),
        quantiles AS (
            SELECT *, list_sort(list_distinct([
                          (v[p // 7 + 1] * (7 - p % 7) + v[(p + 6) // 7 + 1] * (p % 7)) // 7
                      FOR p IN [(n - 1) * i FOR i IN range(8)]])) AS q
            FROM (SELECT layer, list(units ORDER BY units) AS v, count(*) AS n
                  FROM shown WHERE units IS NOT NULL GROUP BY layer)),
        legend AS (
            SELECT layer, n, if(len(q) >= 3, q, [v[1], (v[(n + 1) // 2] + v[n // 2 + 1]) // 2, v[n]]) AS breaks
            FROM quantiles)
    """


def _map_layers_sql(source: str) -> str:
    return f"""
        {_legend_sql(source)}
        SELECT layer, geoid, county_name, poly_state, n_accidents, avg_severity, map_value,
               if(units IS NULL, NULL, len([b FOR b IN breaks[1:-2] IF b <= units]))::INT AS class_no,
               coalesce(['#cde2fb', '#9ec5f4', '#6da7ec', '#3987e5', '#256abf', '#184f95', '#0d366b'][class_no],
                        '#e1e0d9') AS fill_color
        FROM shown LEFT JOIN legend USING (layer)
    """


def county_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every county with the metrics that can be displayed on a map."""
    county_lookup = build_county_lookup(
        read_counties(spark, data_dir), read_states(spark, data_dir)
    )
    return choropleth.county_metrics(county_lookup, county_risk(spark, data_dir))


COUNTY_FIGURES_SQL = _county_metrics_sql("accidents")


def quantile_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the legend's quantile breaks for the count and rate layers."""
    return choropleth.quantile_breaks(county_figures(spark, data_dir))


QUANTILE_BREAKS_SQL = f"""
    {_legend_sql("accidents")}
    SELECT layer, generate_subscripts(breaks, 1)::INT AS break_no, unnest(breaks) / 140000 AS break_value,
           n AS n_with_value, (SELECT count(*) FROM county_boundaries) - n AS n_no_data
    FROM legend
"""


def _write_temp_county_report(spark: SparkSession, data_dir: str) -> str:
    report_dir = new_output_path(spark, "reports")
    write_county_report(county_risk(spark, data_dir), report_dir)
    return report_dir


def map_layers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each county a class and fill colour on the count and rate layers."""
    return maps.map_layers(
        spark,
        _write_temp_county_report(spark, data_dir),
        data_dir,
        new_output_path(spark, "maps"),
    ).table


MAP_LAYERS_JOB_SQL = _map_layers_sql("accidents")


def geojson_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every county as a GeoJSON feature with its full-resolution geometry."""
    report_dir = _write_temp_county_report(spark, data_dir)
    return maps.export_geojson(
        spark, report_dir, data_dir, new_output_path(spark, "geojson")
    ).table


def csv_to_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from raw CSV files and return the map layers."""
    return chain.csv_to_map(
        spark,
        unpack_temp_exports(spark, data_dir),
        data_dir,
        new_output_path(spark, "csv-to-map"),
    ).table


CSV_TO_MAP_JOB_SQL = _map_layers_sql(sql.INGESTED)
