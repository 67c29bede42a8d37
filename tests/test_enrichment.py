"""Tests for accident enrichment: nearby accident history and weather imputation from same-station readings."""

import math
import random
from datetime import timedelta

import numpy as np

from blackspot.operators.history import nearby_history
from blackspot.operators.weather_gaps import fill_weather_gaps
from tests.building import NOON, make_accident, make_dataframe
from tests.comparing import assert_same_rows

ONE_MICROSECOND = timedelta(microseconds=1)
DEGREES_PER_METRE = math.degrees(1 / 6_371_000)


def test_history_is_limited_to_200_metres_and_365_days(spark):
    year_ago = NOON - timedelta(days=365)
    rows = [
        *[make_accident("asking")] * 2,
        make_accident("at the same time"),
        *[make_accident("a year ago", start_time=year_ago, severity=4)] * 2,
        make_accident("too long ago", start_time=year_ago - ONE_MICROSECOND),
        make_accident(
            "just near",
            start_time=NOON - 2 * ONE_MICROSECOND,
            start_lat=30.75 + 199.999 * DEGREES_PER_METRE,
        ),
        make_accident(
            "too far",
            start_time=NOON - ONE_MICROSECOND,
            start_lat=30.75 - 200.001 * DEGREES_PER_METRE,
        ),
    ]
    actual = {
        row.id: row[1:] for row in nearby_history(make_dataframe(spark, rows)).collect()
    }
    assert len(actual) == 6 and actual["A-too long ago"] == (0, 0, None, None)
    assert actual["A-asking"] == (2, 1, 0.5, NOON - 2 * ONE_MICROSECOND)


def test_history_matches_brute_force_when_hotspot_is_split_into_blocks(spark):
    rng = random.Random(6)
    rows = [
        make_accident(
            i,
            severity=rng.choice([2, 3]),
            start_time=NOON + timedelta(days=rng.randrange(900)),
            start_lat=52.5 + rng.gauss(0, i % 3 * 0.002),
            start_lng=-179.9 + rng.gauss(0, i % 3 * 0.002),
        )
        for i in range(2400)
    ]
    lat, lng = (
        np.radians([row[name] for row in rows]) for name in ("start_lat", "start_lng")
    )
    days, is_severe = np.array(
        [((row["start_time"] - NOON).days, row["severity"] == 3) for row in rows]
    ).T
    expected = []
    for row, row_lat, row_lng, day in zip(rows, lat, lng, days):
        haversine = (
            np.sin((lat - row_lat) / 2) ** 2
            + np.cos(lat) * np.cos(row_lat) * np.sin((lng - row_lng) / 2) ** 2
        )
        prior_mask = (
            (2 * 6_371_000 * np.arcsin(np.sqrt(haversine)) <= 200)
            & (days < day)
            & (days >= day - 365)
        )
        last_prior_time = (
            NOON + timedelta(days=int(days[prior_mask].max()))
            if prior_mask.any()
            else None
        )
        expected.append(
            (
                row["id"],
                int(prior_mask.sum()),
                int(is_severe[prior_mask].sum()),
                last_prior_time,
            )
        )
    assert_same_rows(
        nearby_history(make_dataframe(spark, rows), block_size=600).drop("prior_rate"),
        expected,
    )


def test_imputes_missing_weather_from_nearest_reading_at_same_station(spark):
    def make_reading(
        accident_id: str, station: str | None, offset_hours: float, **values
    ) -> dict:
        return make_accident(
            accident_id,
            airport_code=station,
            weather_timestamp=NOON + timedelta(hours=offset_hours),
            **values,
        )

    readings = [
        make_reading("b", "KAAA", -1, temperature_f=1.0),
        make_reading("a", "KAAA", -1, temperature_f=2.0, humidity_pct=math.inf),
        make_reading("0", "KAAA", 1, temperature_f=3.0),
        make_reading("far", "KAAA", 3, temperature_f=4.0, humidity_pct=5.0),
        make_reading("too far", "KAAA", -3 - 1e-9, pressure_in=6.0),
        make_reading("elsewhere", "kaaa", 0, temperature_f=7.0, pressure_in=7.0),
        make_reading("nowhere", None, 0, temperature_f=8.0),
    ]
    incomplete_rows = [
        make_accident(1, airport_code="KAAA", temperature_f=math.nan),
        make_accident(2, humidity_pct=999.0),
    ] * 2
    weather_columns = ("temperature_f", "humidity_pct", "pressure_in")
    filled_df = fill_weather_gaps(
        make_dataframe(spark, incomplete_rows),
        make_dataframe(spark, readings),
        weather_columns,
    )
    assert_same_rows(
        filled_df, [("A-1", 2.0, 5.0, None, 2, 1), ("A-2", None, 999.0, None, 0, 2)]
    )
