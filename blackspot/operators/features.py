"""Feature layer: numeric label, time, weather, road and location columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from blackspot.functions.conditions import is_night
from blackspot.functions.measures import is_high_risk
from blackspot.functions.parsing import parse_flag
from blackspot.functions.times import calendar_parts, is_rush_hour, is_weekend
from blackspot.schema import ACCIDENT_COLUMNS, FEATURE_COLUMNS, ROAD_FLAGS

# Source columns required for cleaning and feature derivation.
FEATURE_SOURCE_COLUMNS = (
    *(name for name in FEATURE_COLUMNS if name in ACCIDENT_COLUMNS),
    *("start_time", "end_time", "weather_condition", "sunrise_sunset"),
)


def derive_features(cleaned: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Derive features from cleaned accidents and return the ``keep`` columns followed by the feature columns."""
    start_time = col("start_time")
    derived_columns = {
        "high_risk": is_high_risk(col("severity")).cast("int"),
        **calendar_parts(start_time),
        "is_weekend": is_weekend(start_time),
        "is_rush_hour": is_rush_hour(start_time),
        "is_night": is_night(col("sunrise_sunset")),
        **{flag: parse_flag(col(flag)) for flag in ROAD_FLAGS},
    }
    return cleaned.withColumns(derived_columns).select(*keep, *FEATURE_COLUMNS)
