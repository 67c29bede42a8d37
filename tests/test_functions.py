import math
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from blackspot.functions import conditions, geometry, measures, parsing, times
from tests.building import make_dataframe


def evaluate(spark, function, cases: list, *types: str) -> list:
    """Return a column function's result for each case, in order. Multi-argument cases are tuples."""
    rows = [case if len(types) > 1 else (case,) for case in cases]
    inputs = make_dataframe(
        spark, rows, ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(types))
    ).coalesce(1)
    return [
        value
        for (value,) in inputs.select(function(*map(col, inputs.columns))).collect()
    ]


def assert_function_outputs(spark, function, expected: dict, *types: str) -> None:
    assert (
        dict(zip(expected, evaluate(spark, function, list(expected), *types)))
        == expected
    )


def test_parse_decimal(spark):
    valid_cases = {"3.5": 3.5, " -3.5 ": -3.5, "+.5": 0.5, "7.": 7.0, "1e3": 1000.0}
    invalid_cases = dict.fromkeys(
        ["N/A", "12,5", "3d", "2f", "0x10p0", "--", "1 2", " ", ".", "٣", None]
    )
    assert_function_outputs(
        spark, parsing.parse_decimal, valid_cases | invalid_cases, "string"
    )
    assert math.isnan(evaluate(spark, parsing.parse_decimal, [" NaN"], "string")[0])


def test_parse_integer_truncates_toward_zero(spark):
    expected = {
        "2": 2,
        " 2 ": 2,
        "2.7": 2,
        "-2.7": -2,
        "high": None,
        "NaN": None,
        "99999999999": None,
    }
    assert_function_outputs(spark, parsing.parse_integer, expected, "string")


def test_parse_wall_clock(spark):
    valid_cases = {
        "2016-02-08 05:46": datetime(2016, 2, 8, 5, 46),
        " 2016-02-08 05:46:01.123456789 ": datetime(2016, 2, 8, 5, 46, 1, 123456),
        "2022-03-13 02:30:00": datetime(2022, 3, 13, 2, 30),
    }
    invalid_cases = dict.fromkeys(
        ["2021-02-29 10:00", "2021-01-01 24:00", "2016", "now", "10:00", "", None]
    )
    assert_function_outputs(
        spark, parsing.parse_wall_clock, valid_cases | invalid_cases, "string"
    )


def test_flags_are_not_trimmed(spark):
    assert_function_outputs(
        spark,
        parsing.parse_flag,
        {"True": 1, "TRUE": 1, "False": 0, "1": 0, " true": 0, None: None},
        "string",
    )


def test_is_night_requires_exact_match(spark):
    assert_function_outputs(
        spark,
        conditions.is_night,
        {"Night": 1, "night": 0, "Day": 0, None: None},
        "string",
    )


def test_weather_group_uses_first_match(spark):
    expected = {
        "Snow and Thunder": "Thunderstorm",
        "Heavy T-Storm": "Thunderstorm",
        "Light Snow Shower": "Snow_Ice",
        "Light Freezing Fog": "Snow_Ice",
        "Out of Service": "Snow_Ice",
        "Light Rain / Windy": "Rain",
        "Haze": "Fog_Low_Vis",
        "Fair / Windy": "Windy_Dust",
        "CLEAR": "Clear",
        "Funnel Cloud": "Cloudy",
        "Volcanic Ash": "Other",
        " ": "Other",
        None: "Unknown",
    }
    assert_function_outputs(spark, conditions.weather_group, expected, "string")


def test_duration_truncates_inputs_to_seconds_and_ignores_dst(spark):
    expected = {
        (
            datetime(2022, 1, 1, 0, 0, 0, 900000),
            datetime(2022, 1, 1, 0, 0, 1, 100000),
        ): 1
        / 60,
        (
            datetime(2022, 1, 1, 0, 0, 0, 900000),
            datetime(2022, 1, 1, 0, 0, 0, 100000),
        ): 0.0,
        (datetime(1969, 12, 31, 23, 59, 59, 500000), datetime(1970, 1, 1)): 1 / 60,
        (datetime(2022, 3, 13, 1, 30), datetime(2022, 3, 13, 3, 30)): 120.0,
        (datetime(2022, 1, 1), None): None,
    }
    assert_function_outputs(
        spark, times.duration_minutes, expected, "timestamp_ntz", "timestamp_ntz"
    )


def test_hour_start_ignores_dst_gap(spark):
    assert_function_outputs(
        spark,
        times.hour_start,
        {datetime(2022, 3, 13, 2, 59, 59, 999999): datetime(2022, 3, 13, 2)},
        "timestamp_ntz",
    )


def test_rush_hours_and_weekends(spark):
    flags_by_time = {
        (6, 59): 0,
        (7, 0): 1,
        (9, 59): 1,
        (10, 0): 0,
        (15, 59): 0,
        (18, 59): 1,
        (19, 0): 0,
    }
    assert_function_outputs(
        spark,
        times.is_rush_hour,
        {
            datetime(2024, 1, 7, *hour_minute): flag
            for hour_minute, flag in flags_by_time.items()
        },
        "timestamp_ntz",
    )
    assert_function_outputs(
        spark,
        times.is_weekend,
        {datetime(2024, 1, day): int(day in (6, 7)) for day in range(5, 9)},
        "timestamp_ntz",
    )


def test_ratios_are_rounded_half_up_from_exact_value(spark):
    cases = [
        (total, count)
        for count in (7, 32, 160, 800)
        for total in range(-count, count + 1)
    ]
    cases.append((10**18 + 1, 3 * 10**17))
    expected = {
        (k, n): float((Decimal(k) / n).quantize(Decimal("0.0001"), ROUND_HALF_UP))
        for k, n in cases
    }
    assert_function_outputs(
        spark,
        lambda k, n: measures.rounded_ratio(k, n, 4),
        expected | {(0, 0): None},
        "bigint",
        "bigint",
    )


def test_plain_decimal_formatting(spark):
    expected = {
        100.0: "100",
        -0.5: "-0.5",
        4.6e-05: "0.000046",
        -1e-9: "0",
        0.0: "0",
        1.23456789: "1.234568",
    }
    assert_function_outputs(spark, geometry.plain_decimal, expected, "double")


def test_wkt_round_trip(spark):
    polygon = "POLYGON ((0 0, 4.5 0, 4 -4, 0 0), (1 -0.5, 2 -0.5, 2 -1, 1 -0.5))"
    multipolygon = "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((5 5, 9 5, 9 9, 5 5), (7 6, 8 6, 8 7, 7 6)))"
    compact_wkt = multipolygon.replace(", ", ",").replace(" (", "(")

    def round_trip(wkt):
        return geometry.to_wkt(
            geometry.wkt_coordinates(wkt), geometry.is_multipolygon(wkt)
        )

    assert_function_outputs(
        spark,
        round_trip,
        {polygon: polygon, multipolygon: multipolygon, compact_wkt: multipolygon},
        "string",
    )


def test_area_subtracts_holes_regardless_of_winding_order(spark):
    def compute_bbox_area(width_deg, south, north):
        return (
            6371**2
            * math.radians(width_deg)
            * (math.sin(math.radians(north)) - math.sin(math.radians(south)))
        )

    exterior_ring = "(0 30, 4 30, 4 34, 0 34, 0 30)"
    shapes = [
        f"POLYGON ({exterior_ring}, (1 31, 2 31, 2 32, 1 32, 1 31))",
        f"POLYGON ({exterior_ring}, (1 31, 1 32, 2 32, 2 31, 1 31))",
    ]
    areas = evaluate(
        spark,
        lambda wkt: geometry.area_km2(geometry.wkt_coordinates(wkt)),
        shapes,
        "string",
    )
    assert areas == pytest.approx(
        [compute_bbox_area(4, 30, 34) - compute_bbox_area(1, 31, 32)] * 2
    )
