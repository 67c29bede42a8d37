"""Builders for small test tables. All records, including the malformed ones, are synthetic."""

import csv
import io
import json
import math
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blackspot.schema import ACCIDENT_COLUMNS, ACCIDENT_SCHEMA, ROAD_FLAGS
from blackspot.sources.tables import TABLE_SCHEMAS, table_path

NOON = datetime(2022, 6, 1, 12)

# State labels that are invalid as partition directory names, or that shouldn't each get their own partition.
UNEXPECTED_LABELS = [
    "x" * 10_000,
    "__HIVE_DEFAULT_PARTITION__",
    "_other",
    "sc",
    "..",
    *(f"stray {n}" for n in range(5000)),
]

CSV_HEADER = (
    "ID,Provider,Severity,Start_Time,End_Time,Start_Lat,Start_Lng,End_Lat,End_Lng,Distance(mi),Description,Street,"
    "City,County,State,Zipcode,Country,Time_Zone,Airport_Code,Weather_Timestamp,Temperature(F),Wind_Chill(F),"
    "Humidity(%),Pressure(in),Visibility(mi),Wind_Direction,Wind_Speed(mph),Precipitation(in),Weather_Condition,"
    "Amenity,Bump,Crossing,Give_Way,Junction,No_Exit,Railway,Roundabout,Station,Stop,Traffic_Calming,"
    "Traffic_Signal,Turning_Loop,Sunrise_Sunset,Civil_Twilight,Nautical_Twilight,Astronomical_Twilight"
)

_DEFAULT_READINGS = {
    "distance_mi": 1,
    "temperature_f": 60,
    "humidity_pct": 70,
    "pressure_in": 30,
    "wind_speed_mph": 8,
    "precipitation_in": 0.3,
}


def bbox_wkt_ring(west: float, south: float, east: float, north: float) -> str:
    return f"({west} {south}, {east} {south}, {east} {north}, {west} {north}, {west} {south})"


_LAKE = bbox_wkt_ring(-99.75, 30.25, -99.5, 30.5)
_EXCLAVE = bbox_wkt_ring(-99.75, 31.25, -99.5, 31.5)
_ANTIMERIDIAN_WKT = f"MULTIPOLYGON (({bbox_wkt_ring(-179.9, 52, -179, 53)}), ({bbox_wkt_ring(179, 52, 179.9, 53)}))"

STATES = [
    (
        "01",
        "SC",
        "Southland",
        f"POLYGON ({bbox_wkt_ring(-100, 30, -98, 32)}, {_LAKE}, {_EXCLAVE})",
    ),
    (
        "02",
        "EB",
        "Eastbank",
        f"MULTIPOLYGON (({bbox_wkt_ring(-98, 30, -97, 32)}), ({_EXCLAVE}))",
    ),
    ("03", "07", "Far Isles", _ANTIMERIDIAN_WKT),
]

# Covers a lake, an exclave, a diagonal border, duplicate names, the antimeridian, and a county with no matching state.
COUNTIES = [
    ("01", "001", "Lakeside", f"POLYGON ({bbox_wkt_ring(-100, 30, -99, 31)}, {_LAKE})"),
    (
        "01",
        "003",
        'Peña "Alta", Upper',
        f"POLYGON ({bbox_wkt_ring(-100, 31, -99, 32)}, {_EXCLAVE})",
    ),
    ("01", "005", "Twin", "POLYGON ((-99 30, -98 30, -98 31, -99 30))"),
    ("01", "007", "Twin", "POLYGON ((-99 30, -99 31, -98 31, -99 30))"),
    ("01", "009", " Quiet ", f"POLYGON ({bbox_wkt_ring(-99, 31, -98, 32)})"),
    (
        "02",
        "001",
        "Outpost",
        f"MULTIPOLYGON (({bbox_wkt_ring(-98, 30, -97, 31)}), ({_EXCLAVE}))",
    ),
    ("02", "003", "Northend", f"POLYGON ({bbox_wkt_ring(-98, 31, -97, 32)})"),
    ("03", "001", "Dateline", _ANTIMERIDIAN_WKT),
    ("99", "001", "Stateless", f"POLYGON ({bbox_wkt_ring(-97, 30, -96, 31)})"),
]


def make_accident(id_suffix: int | str = 1, **overrides) -> dict:
    """Build a valid 30-minute accident in Lakeside county, with optional field overrides."""
    start = overrides.get("start_time") or NOON
    record = dict.fromkeys(ACCIDENT_COLUMNS) | dict.fromkeys(ROAD_FLAGS, "False")
    record |= {
        "id": f"A-{id_suffix}",
        "severity": 2,
        "start_time": start,
        "end_time": start + timedelta(minutes=30),
    }
    return (
        record
        | {"start_lat": 30.75, "start_lng": -99.25, "state": "SC", "county": "Lakeside"}
        | overrides
    )


def update(update_id: int, id_suffix: int | str, **overrides) -> dict:
    return {
        "update_id": update_id,
        "received_at": NOON + timedelta(minutes=update_id % 7),
    } | make_accident(id_suffix, **overrides)


def csv_line(record: dict) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        "NaN" if value != value else value for value in record.values()
    )
    return buffer.getvalue()


def make_csv_archive(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate([CSV_HEADER, *lines], 1)
    ]


def feature(
    coordinates: list | None, geometry_type: str = "Polygon", **properties
) -> str:
    geometry = (
        None
        if coordinates is None
        else {"type": geometry_type, "coordinates": coordinates}
    )
    return json.dumps(
        {
            "type": "Feature",
            "properties": {"STATEFP": "01", "COUNTYFP": "001"} | properties,
            "geometry": geometry,
        }
    )


def make_square_ring(west: float, south: float, side: float = 1.0) -> list:
    return [
        [west, south],
        [west + side, south],
        [west + side, south + side],
        [west, south + side],
        [west, south],
    ]


def make_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession,
    rows: Iterable[dict | tuple],
    schema: str | StructType = ACCIDENT_SCHEMA,
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_rows(path: Path | str, rows: Iterable[dict | tuple], table_name: str) -> str:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, TABLE_SCHEMAS[table_name]), path)
    return str(path)


def write_data_dir(folder: Path, **tables: list) -> str:
    """Write a data directory, defaulting to the test boundaries and a header-only CSV. Other omitted tables are empty."""
    tables = {
        "state_boundaries": STATES,
        "county_boundaries": COUNTIES,
        "accident_csv": make_csv_archive({"a.csv": []}),
    } | tables
    for name in TABLE_SCHEMAS:
        write_rows(table_path(str(folder), name), tables.get(name, []), name)
    return str(folder)


def make_edge_case_accident(id_suffix: int, rng: random.Random) -> dict:
    """Build a random accident with edge-case values. About a third share one location and hour to simulate skew."""

    def sample_value(typical, *edge_cases):
        return typical if rng.random() < 0.9 else rng.choice([None, *edge_cases])

    in_hotspot = rng.random() < 1 / 3
    # The first two dates are New York DST transitions: the first skips an hour and the second repeats one.
    base_time = rng.choice(
        [
            datetime(2022, 3, 13),
            datetime(2021, 11, 7),
            datetime(2019, 12, 31, 22),
            datetime(1969, 12, 31, 22),
        ]
    )
    start = (
        NOON + timedelta(seconds=rng.randrange(3600))
        if in_hotspot
        else base_time + timedelta(minutes=rng.uniform(0, 600))
    )
    duration_seconds = sample_value(
        rng.uniform(0, 9000), 0, -0.5, -60, 86400, 86400.9, 86401
    )
    readings = {
        name: sample_value(
            round(rng.gauss(mean, mean / 10), 2),
            math.nan,
            math.inf,
            -math.inf,
            -mean,
            50 * mean,
            0.0,
        )
        for name, mean in _DEFAULT_READINGS.items()
    }
    return make_accident(
        id_suffix,
        severity=sample_value(rng.choice([1, 2, 2, 2, 3, 4]), 0, 9, -7),
        start_time=sample_value(start),
        end_time=(
            None
            if duration_seconds is None
            else start + timedelta(seconds=duration_seconds)
        ),
        start_lng=(
            -99.125
            if in_hotspot
            else sample_value(
                rng.randrange(-801, -766) / 8, math.nan, 99.5, -180.0, -179.5, math.inf
            )
        ),
        start_lat=(
            30.875
            if in_hotspot
            else sample_value(
                rng.randrange(239, 258) / 8, math.nan, 0.0, 17.5, 72.0, 52.5, -1e300
            )
        ),
        state=sample_value(
            rng.choice(["SC", "SC", "EB"]), "sc", "SC ", " ", "07", "a/b=c%41", "??"
        ),
        county=sample_value(rng.choice(["Lakeside", "Twin"]), "twin"),
        street=sample_value(
            rng.choice(["Main St", " MAIN ST ", "Peña Rd", "Pena Rd"]), "  "
        ),
        description=sample_value(
            "Lane shut",
            'Signs read "slow", then "stop"',
            "Ramps A\\B, shut\\",
            "#1 of 2",
            " ",
        ),
        weather_condition=sample_value(
            rng.choice(["Fair", "Light Snow Shower", "HEAVY T-STORM", "Haze"]),
            " ",
            "Out of Service",
        ),
        visibility_mi=sample_value(0.1),
        junction=sample_value(rng.choice(["True", "False"]), "TRUE", " true", "1"),
        stop=sample_value("True"),
        bump=None,
        sunrise_sunset=sample_value(rng.choice(["Day", "Night"]), "night"),
        **readings,
    )


def make_edge_case_tables() -> dict[str, list]:
    rng = random.Random(5)

    def add_duplicates(rows: list) -> list:
        return rows + rng.choices(rows, k=len(rows) // 10)

    id_suffixes = [
        rng.choice([7, rng.randrange(850, 1000), rng.randrange(850, 1000)])
        for _ in range(400)
    ]
    updates = [
        update(update_id, id_suffix) | make_edge_case_accident(id_suffix, rng)
        for update_id, id_suffix in enumerate(id_suffixes)
    ]
    lines = add_duplicates(
        [
            csv_line(make_edge_case_accident(id_suffix, rng))
            for id_suffix in range(2000, 2700)
        ]
    )
    # Parsing of infinite values is unspecified, so keep them out of the CSV files.
    lines = [line.replace("inf,", "1e400x,") for line in lines]
    malformed_lines = [
        "",
        "   ",
        "A-9,feed",
        ',"",,',
        csv_line(make_accident(8)) + ',surplus,"more, still"',
        csv_line(
            make_accident(7)
            | {
                "severity": "high",
                "start_time": "2022-02-30 10:00:00",
                "end_time": "soon",
                "pressure_in": "29,9",
            }
        ),
        csv_line(
            make_accident(6)
            | {
                "severity": " 2.7 ",
                "start_time": " 2022-06-01 12:00 ",
                "end_time": "2022-06-01 12:30:00.123456789",
            }
        ),
    ]
    scores = [
        (
            f"A-{id_suffix}",
            model,
            rng.choice(["SC", "SC", "EB", None]),
            rng.choice([NOON, datetime(2020, 1, 1), None]),
            *outcome,
        )
        for id_suffix in range(300)
        for model, outcome in {
            "smooth": (
                rng.choice([1, 2, 3, 4, 9, None]),
                rng.random(),
                rng.choice([1, 2, 3, 4, 0, None]),
            ),
            "coarse": (
                rng.choice([2, 3]),
                rng.choice([0.0, 0.07, 0.3, 0.5, 0.57, 0.7, 1.0, math.nan, None]),
                2,
            ),
            "never right": (2, rng.random(), 4),
            "always severe": (4, 0.5, None),
        }.items()
    ]
    boundary_features = [
        ("county", feature([make_square_ring(-100, 30)])),
        ("county", feature([make_square_ring(-100, 30)], NAME="Sent twice")),
        (
            "county",
            feature(
                [
                    [make_square_ring(-99.5, 30.5)],
                    [make_square_ring(-98, 30, 2), make_square_ring(-97.5, 30.5)],
                ],
                "MultiPolygon",
                COUNTYFP="000",
            ),
        ),
        (
            "county",
            feature(
                [[[-100, 31], [-99, 32], [-99, 31], [-100, 32], [-100, 31]]],
                COUNTYFP="003",
                NAME='Peña "Alta"',
            ),
        ),
        ("county", feature([make_square_ring(-99, 31)[:-1]], COUNTYFP="009")),
        ("county", feature([make_square_ring(-99, 31)], COUNTYFP="009")[:-5]),
        ("county", feature(None)),
        (
            "state",
            feature(
                [[[*position, 12.5] for position in make_square_ring(-100, 30, 2)]],
                STUSPS="SC",
            ),
        ),
        ("state", feature([make_square_ring(-98, 30)])),
        ("river", feature([make_square_ring(-98, 30)])),
    ]
    return {
        "accidents": add_duplicates(
            [make_edge_case_accident(id_suffix, rng) for id_suffix in range(900)]
        ),
        "accident_updates": add_duplicates(updates),
        "accident_csv": make_csv_archive(
            {
                "first.csv": lines[:600],
                "late + 50% fixed.csv": lines[600:] + malformed_lines,
                "bare.csv": [],
            }
        ),
        "scoring_log": add_duplicates(scores),
        "boundary_features": [
            (feature_id, *entry) for feature_id, entry in enumerate(boundary_features)
        ],
    }
