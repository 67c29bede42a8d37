"""Test statistics on small datasets against values calculated by hand from their definitions."""

import math
from datetime import date, timedelta
from itertools import count

import pytest

from blackspot.queries import evaluation, quality, risk
from tests.building import NOON, make_accident, write_data_dir
from tests.comparing import assert_same_rows

# (longitude, latitude) points inside selected test counties, plus one offshore.
PLACES = {
    "01001": (-99.25, 30.75),
    "01003": (-99.25, 31.75),
    "01007": (-98.9, 30.9),
    "01009": (-98.5, 31.5),
    "02003": (-97.5, 31.5),
    "99001": (-96.5, 30.5),
    "sea": (-90.0, 25.0),
}
_numbers = count()


def make_accidents_with_severities(
    severities: list[int], location: str = "01001", year: int = 2022, **overrides
) -> list[dict]:
    fields = (
        dict(
            zip(("start_lng", "start_lat"), PLACES[location]),
            start_time=NOON.replace(year=year),
        )
        | overrides
    )
    return [
        make_accident(next(_numbers), severity=severity, **fields)
        for severity in severities
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, *groups: list, table: str = "accidents"):
        return query(
            spark,
            write_data_dir(
                tmp_path, **{table: [row for group in groups for row in group]}
            ),
        )

    return run_query


def test_odds_ratios(run):
    # The strata are (2, 1, 1, 2) and (1, 1, 1, 1): pooled 9/4, adjusted (4/6 + 1/4) / (1/6 + 1/4).
    known_state_groups = (
        make_accidents_with_severities([3, 3, 2], junction="True"),
        make_accidents_with_severities([3, 2, 2]),
        make_accidents_with_severities([4], junction=None),
    )
    null_state_groups = make_accidents_with_severities(
        [3, 2], junction="True", state=None
    ), make_accidents_with_severities([3, 2], state=None)
    result_df = run(
        risk.adjusted_flag_odds, *known_state_groups, *null_state_groups
    ).filter("flag IN ('junction', 'stop')")
    assert_same_rows(result_df, [("junction", 10, 2.25, 2.2), ("stop", 11, None, None)])


def test_condition_patterns(run):
    # The overall high-risk rate is 50/200. The junction and stop pattern has 49 rows, one below minimum support.
    groups = (
        make_accidents_with_severities(
            [3] * 30 + [2] * 20, junction="True", weather_condition="Rain"
        ),
        make_accidents_with_severities(
            [3] * 10 + [2] * 39, junction="True", stop="True"
        ),
        make_accidents_with_severities([2], junction="True"),
        make_accidents_with_severities([3] * 10 + [2] * 90, weather_condition="Fair"),
    )
    assert_same_rows(
        run(risk.risk_condition_patterns, *groups),
        [
            ("junction", 1, 100, 0.4, 1.6, 1.6),
            ("weather=Clear", 1, 100, 0.1, 0.4, 0.4),
            ("weather=Rain", 1, 50, 0.6, 2.4, 2.4),
            ("weather=Unknown", 1, 50, 0.2, 0.8, 0.8),
            ("junction,weather=Rain", 2, 50, 0.6, 2.4, 1.0),
            ("junction,weather=Unknown", 2, 50, 0.2, 0.8, 0.5),
        ],
    )


def test_drift(run):
    yearly_groups = (
        make_accidents_with_severities([2, 2, 2, 3], year=2019),
        make_accidents_with_severities([2, 4], year=2020, state=None),
        make_accidents_with_severities([2]),
    )
    result_df = run(quality.feature_drift, *yearly_groups).filter(
        "feature IN ('severity', 'state', 'hour')"
    )
    assert_same_rows(
        result_df,
        [
            ("severity", 2020, 2, 4, 0.5),
            ("state", 2020, 2, 4, 1.0),
            ("hour", 2020, 2, 4, 0.0),
        ],
    )


def test_spikes(run):
    # 56 accidents set a baseline of 2 per day for exactly 28 days.
    severities_by_day = {0: [2] * 56, 28: [3, 2, 2, 2, 2], 29: [4] * 5, 60: [2] * 4}
    result_df = run(
        risk.daily_spikes,
        *(
            make_accidents_with_severities(
                severities, start_time=NOON + timedelta(days=day)
            )
            for day, severities in severities_by_day.items()
        ),
    )
    assert_same_rows(
        result_df.drop("state"),
        [
            (date(2022, 6, 1), 56, 0, 0.0, True),
            (date(2022, 6, 29), 5, 1, 2.0, False),
            (date(2022, 6, 30), 5, 5, 5 / 28, True),
            (date(2022, 7, 31), 4, 0, 0.0, False),
        ],
    )


def test_outliers(run):
    # Q1 and Q3 are the second and sixth of the eight finite readings, so the IQR outlier bounds are -20 and 50.
    readings = [-20.0, 10.0, 12.0, 14.0, 16.0, 20.0, 50.0, 50.1, math.inf, None]
    rows = [
        make_accident(n, temperature_f=reading) for n, reading in enumerate(readings)
    ]
    assert_same_rows(
        run(quality.weather_outliers, rows, rows[-3:]),
        [("A-7", "temperature_f", 50.1, 10.0, 20.0)],
    )


def make_prediction_log_rows(outcomes: list[tuple], state: str = "SC") -> list[tuple]:
    return [
        (f"A-{next(_numbers)}", "model", state, NOON, severity, score, None)
        for severity, score in outcomes
    ]


def test_calibration(run):
    log_rows = make_prediction_log_rows(
        [(3, 0.3), (2, 0.38), (4, 1.0), (2, 0.9), (None, 0.5), (2, math.nan)]
    )
    result_df = run(
        evaluation.score_calibration, log_rows, log_rows[:1], table="scoring_log"
    )
    assert_same_rows(
        result_df,
        [
            ("model", 2022, 3, 2, 0.34, 0.5, 0.3172),
            ("model", 2022, 9, 2, 0.95, 0.5, 0.405),
        ],
    )


def test_metrics_by_state(run):
    # Of 20 x 30 positive-negative pairs, 300 are concordant at score 0.9 and 200 at 0.5; 100 ties count as half each.
    log_rows = make_prediction_log_rows(
        [(3, 0.9)] * 10 + [(3, 0.5)] * 10 + [(2, 0.5)] * 10 + [(2, 0.1)] * 20
    )
    result_df = run(
        evaluation.metrics_by_state,
        log_rows,
        make_prediction_log_rows([(3, 0.9), (2, 0.1)], "EB"),
        table="scoring_log",
    )
    assert_same_rows(
        result_df,
        [("model", "SC", 50, 20, 550 / 600, 0.5), ("model", "EB", 2, 1, None, None)],
    )
