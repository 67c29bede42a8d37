"""Check physical plans and shared storage for scalability problems that small inputs wouldn't reveal."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from blackspot import workspace
from blackspot.queries import counties, maps, quality, report_steps, risk, row_steps
from tests.comparing import get_physical_plan

ONE_SCAN_QUERIES = [
    report_steps.cleaning_funnel,
    report_steps.dataset_overview,
    report_steps.severity_distribution,
    report_steps.top_states,
    report_steps.null_rates,
    risk.flag_contrast,
    risk.adjusted_flag_odds,
    risk.risk_cube,
    risk.feature_correlations,
    risk.daily_spikes,
    quality.feature_drift,
    quality.null_rates_by_state_year,
    counties.county_risk,
    counties.join_coverage,
    counties.unmatched_nearest_county,
    maps.quantile_breaks,
]


def find_accident_scans(df) -> list[str]:
    return [
        line
        for line in get_physical_plan(df).splitlines()
        if "FileScan" in line and "accidents.parquet" in line
    ]


@pytest.fixture(autouse=True)
def whole_plan_texts(settings):
    settings({"spark.sql.maxMetadataStringLength": 5000})


@pytest.mark.parametrize("query", ONE_SCAN_QUERIES)
def test_query_scans_accidents_once_without_python_udfs(spark, awkward_dir, query):
    result_df = query(spark, awkward_dir)
    (scan,) = find_accident_scans(result_df)
    assert "description" not in scan
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("NestedLoop", "Cartesian", "Python")
    )


def test_cleaning_filters_and_projection_are_pushed_down(spark, awkward_dir):
    (scan,) = find_accident_scans(counties.county_risk(spark, awkward_dir))
    assert (
        "GreaterThanOrEqual(start_lat,17.5)" in scan and "IsNotNull(severity)" in scan
    )
    assert scan.endswith(
        "struct<severity:int,start_time:timestamp_ntz,end_time:timestamp_ntz,start_lat:double,start_lng:double>"
    )


def test_feature_table_does_not_shuffle(spark, awkward_dir):
    assert "Exchange" not in get_physical_plan(
        row_steps.feature_table(spark, awkward_dir)
    )


def test_intermediate_tables_are_written_to_session_shared_folder(
    spark, settings, tmp_path
):
    workspace.get_shared_folder(spark)
    settings(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": False,
            workspace.SHARED_FOLDER_SETTING: tmp_path,
        }
    )
    materialized_df, total = workspace.materialize_with_metric(
        spark.range(10), F.sum("id")
    )
    assert total == 45 and all(
        str(tmp_path) in path for path in materialized_df.inputFiles()
    )


def test_scratch_space_deletes_temp_files_and_preserves_retained_results(spark):
    with workspace.scratch_space(spark) as retain:
        temp_df = workspace.prepare_join_lookup(spark.range(5), lit(8))
        retained_df = retain(temp_df.filter("id > 1"))
    assert retained_df.count() == 3 and not any(
        Path(urlparse(path).path).exists() for path in temp_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    unconfigured_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(unconfigured_spark)


def test_executor_memory_caps_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(workspace, "_is_local", lambda _: False)
    assert workspace.broadcast_limit(spark) == 2**30 // 8


@pytest.mark.parametrize(
    ("limit", "join"), [(800, "BroadcastHashJoin"), (799, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, settings, limit, join):
    settings({workspace.BROADCAST_LIMIT_SETTING: limit})
    assert join in get_physical_plan(
        spark.range(1000).join(
            workspace.prepare_join_lookup(spark.range(100), lit(8)), "id"
        )
    )
