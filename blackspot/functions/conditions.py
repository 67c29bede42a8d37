"""Categorise free-text weather and light conditions."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, when

# Substrings that identify each weather group. The first match wins, so "Snow Shower" is Snow_Ice.
WEATHER_KEYWORDS = {
    "Thunderstorm": ("thunder", "t-storm"),
    "Snow_Ice": ("snow", "sleet", "wintry", "ice", "hail", "freezing"),
    "Rain": ("rain", "drizzle", "shower", "precip"),
    "Fog_Low_Vis": ("fog", "mist", "haze", "smoke"),
    "Windy_Dust": ("windy", "dust", "sand", "squall", "tornado"),
    "Clear": ("fair", "clear"),
    "Cloudy": ("cloud", "overcast"),
}
UNREPORTED_WEATHER = "Unknown"
UNMATCHED_WEATHER = "Other"
WEATHER_GROUPS = (*WEATHER_KEYWORDS, UNREPORTED_WEATHER, UNMATCHED_WEATHER)


def _group_matches(condition: Column) -> dict[str, Column]:
    text = lower(condition)
    return {
        group: reduce(operator.or_, (text.contains(keyword) for keyword in keywords))
        for group, keywords in WEATHER_KEYWORDS.items()
    }


def weather_group(condition: Column) -> Column:
    """Return the first weather group with a keyword anywhere in the text."""
    matched_groups = [
        when(is_match, group) for group, is_match in _group_matches(condition).items()
    ]
    return coalesce(
        *matched_groups,
        when(condition.isNull(), UNREPORTED_WEATHER).otherwise(UNMATCHED_WEATHER)
    )


def count_matching_weather_groups(condition: Column) -> Column:
    """Count the weather groups that have a keyword in the text."""
    match_flags = (
        is_match.cast("int") for is_match in _group_matches(condition).values()
    )
    return coalesce(reduce(operator.add, match_flags), lit(0))


def is_night(sunrise_sunset: Column) -> Column:
    return (sunrise_sunset == "Night").cast("int")
