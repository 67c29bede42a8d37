"""Column names and types of the accident tables and the layers derived from them."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Road features near an accident, reported as the strings "True" or "False".
ROAD_FLAGS = (
    "amenity",
    "bump",
    "crossing",
    "give_way",
    "junction",
    "no_exit",
    "railway",
    "roundabout",
    "station",
    "stop",
    "traffic_calming",
    "traffic_signal",
    "turning_loop",
)

# Columns of an accident record, in the same order as the raw exports.
ACCIDENT_COLUMNS = (
    "id",
    "provider",
    "severity",
    "start_time",
    "end_time",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "distance_mi",
    "description",
    "street",
    "city",
    "county",
    "state",
    "zipcode",
    "country",
    "time_zone",
    "airport_code",
    "weather_timestamp",
    "temperature_f",
    "wind_chill_f",
    "humidity_pct",
    "pressure_in",
    "visibility_mi",
    "wind_direction",
    "wind_speed_mph",
    "precipitation_in",
    "weather_condition",
    *ROAD_FLAGS,
    "sunrise_sunset",
    "civil_twilight",
    "nautical_twilight",
    "astronomical_twilight",
)

# Wall-clock timestamps (TIMESTAMP_NTZ), never converted between time zones.
TIME_COLUMNS = ("start_time", "end_time", "weather_timestamp")

# Coordinates, distances and weather readings, stored as doubles.
MEASURE_COLUMNS = (
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "distance_mi",
    "temperature_f",
    "wind_chill_f",
    "humidity_pct",
    "pressure_in",
    "visibility_mi",
    "wind_speed_mph",
    "precipitation_in",
)

# Weather readings used by reports and models.
WEATHER_MEASURES = (
    "temperature_f",
    "humidity_pct",
    "pressure_in",
    "visibility_mi",
    "wind_speed_mph",
    "precipitation_in",
)

# Columns of the feature layer read by reports and models, in storage order.
FEATURE_COLUMNS = (
    "id",
    "severity",
    "high_risk",
    "hour",
    "day_of_week",
    "month",
    "year",
    "is_weekend",
    "is_rush_hour",
    "is_night",
    "duration_min",
    "distance_mi",
    "temperature_f",
    "humidity_pct",
    "pressure_in",
    "visibility_mi",
    "wind_speed_mph",
    "precipitation_in",
    "weather_group",
    "precip_missing",
    *ROAD_FLAGS,
    "start_lat",
    "start_lng",
    "county",
    "state",
)


def _column_type(name: str) -> DataType:
    if name == "severity":
        return IntegerType()
    if name in TIME_COLUMNS:
        return TimestampNTZType()
    return DoubleType() if name in MEASURE_COLUMNS else StringType()


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_TEXT = StringType()
_ACCIDENT_TYPES = {name: _column_type(name) for name in ACCIDENT_COLUMNS}

ACCIDENT_SCHEMA = _schema(**_ACCIDENT_TYPES)

# Live update feed: a full accident record with an update_id that increases with every revision.
UPDATE_SCHEMA = _schema(
    update_id=LongType(), received_at=TimestampNTZType(), **_ACCIDENT_TYPES
)

# Raw CSV exports archived line by line; line 1 of each file is its header.
CSV_LINE_SCHEMA = _schema(file_name=_TEXT, line_no=LongType(), line_text=_TEXT)

# A model's predictions for an accident, alongside the actual severity.
SCORING_LOG_SCHEMA = _schema(
    accident_id=_TEXT,
    model_name=_TEXT,
    state=_TEXT,
    start_time=TimestampNTZType(),
    severity=IntegerType(),
    risk_score=DoubleType(),
    predicted_severity=IntegerType(),
)

# Boundaries keyed by FIPS codes, stored as strings to preserve leading zeros; stusps is a state's postal code.
STATE_SCHEMA = _schema(statefp=_TEXT, stusps=_TEXT, name=_TEXT, wkt=_TEXT)
COUNTY_SCHEMA = _schema(statefp=_TEXT, countyfp=_TEXT, name=_TEXT, wkt=_TEXT)

# Raw boundary release: one GeoJSON Feature per row; layer is "state" or "county".
RELEASE_SCHEMA = _schema(feature_id=LongType(), layer=_TEXT, feature_json=_TEXT)

# Boundary shapefiles, one per row, with the full contents of each component file.
SHAPEFILE_SCHEMA = _schema(
    shapefile_id=LongType(),
    shp=BinaryType(),
    shx=BinaryType(),
    dbf=BinaryType(),
    prj=_TEXT,
)
