"""Test that queries return zeros, nulls or no rows instead of failing when the accidents table is empty."""

import pytest

from blackspot.queries import counties, maps, models, quality, risk
from tests.building import COUNTIES
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    "query",
    [
        risk.flag_contrast,
        risk.approx_frequent_streets,
        quality.weather_outliers,
        maps.quantile_breaks,
        models.high_risk_forest,
        models.yearly_backtest,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    ("query", "n_keys", "expected"),
    [
        (risk.risk_reports_job, 0, [("overall", "all", 0, None, None)]),
        (risk.adjusted_flag_odds, 1, 13 * [(0, None, None)]),
        (risk.feature_correlations, 2, 36 * [(0, None)]),
        (
            quality.profile_job,
            2,
            [(0, None, None), (46, None, None), *18 * [(None, None, None)]],
        ),
        (quality.approx_column_cardinality, 1, 9 * [(0, 0)]),
        (counties.join_coverage, 0, [(0, 0, 0, 0, 0)]),
    ],
)
def test_empty_input_returns_zeros_and_nulls(spark, empty_dir, query, n_keys, expected):
    assert_same_rows(
        [row[n_keys:] for row in query(spark, empty_dir).collect()], expected
    )
