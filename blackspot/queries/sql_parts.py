"""DuckDB SQL fragments shared by the queries' ``*_SQL`` constants.

Each rule is implemented as simply as possible, without indexes and independently of the Spark code.
"""

FLAGS = (
    "amenity, bump, crossing, give_way, junction, no_exit, railway, roundabout, station, stop, "
    "traffic_calming, traffic_signal, turning_loop"
)

KEY_COLUMNS = (
    "severity, start_time, start_lat, start_lng, city, county, state, temperature_f, humidity_pct, visibility_mi, "
    "wind_speed_mph, precipitation_in, weather_condition, junction, traffic_signal, crossing"
)

DURATION_SECONDS = "date_diff('second', date_trunc('second', start_time), date_trunc('second', end_time))"
_HAS_POINT = "NOT isnan(start_lat) AND NOT isnan(start_lng)"
HAS_REQUIRED = f"severity IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL AND {_HAS_POINT}"
# Check NaN explicitly: DuckDB optimizes comparisons away based on file statistics, which exclude NaN.
IN_BBOX = (
    f"start_lat BETWEEN 17.5 AND 72 AND start_lng BETWEEN -180 AND -65 AND {_HAS_POINT}"
)
PLAUSIBLE_DURATION = f"{DURATION_SECONDS} BETWEEN 0 AND 86400"

# Regex for each weather group, in order of precedence.
WEATHER_PATTERNS = {
    "Thunderstorm": "thunder|t-storm",
    "Snow_Ice": "snow|sleet|wintry|ice|hail|freezing",
    "Rain": "rain|drizzle|shower|precip",
    "Fog_Low_Vis": "fog|mist|haze|smoke",
    "Windy_Dust": "windy|dust|sand|squall|tornado",
    "Clear": "fair|clear",
    "Cloudy": "cloud|overcast",
}
WEATHER_GROUP = (
    "CASE WHEN weather_condition IS NULL THEN 'Unknown' "
    + " ".join(
        f"WHEN regexp_matches(lower(weather_condition), '{p}') THEN '{g}'"
        for g, p in WEATHER_PATTERNS.items()
    )
    + " ELSE 'Other' END"
)


def round_ratio_half_up(total: str, count: str, scale: int) -> str:
    """Build SQL that rounds a ratio half up in integer arithmetic. Rounding a double would get some ties wrong."""
    unscaled = (
        f"({2 * 10**scale} * abs({total})::HUGEINT + {count}) // nullif(2 * {count}, 0)"
    )
    return f"((sign({total}) * ({unscaled}))::DOUBLE / {10**scale})"


N_HIGH_RISK = "count(*) FILTER (severity >= 3)"
HIGH_RISK_RATE = round_ratio_half_up(N_HIGH_RISK, "count(id)", 4)
AVG_SEVERITY = round_ratio_half_up("sum(severity)", "count(id)", 3)
AVG_DURATION = round_ratio_half_up(
    "sum(round(duration_min * 60)::BIGINT)", "(60 * count(id))", 1
)
RISK_METRICS = f"count(*) AS n_accidents, {HIGH_RISK_RATE} AS high_risk_rate, {AVG_DURATION} AS avg_duration_min"


def clean(source: str) -> str:
    return f"""(
        SELECT * REPLACE (coalesce(precipitation_in, 0) AS precipitation_in),
               {DURATION_SECONDS} / 60 AS duration_min,
               {WEATHER_GROUP} AS weather_group,
               (precipitation_in IS NULL)::INT AS precip_missing
        FROM {source} WHERE {HAS_REQUIRED} AND {IN_BBOX} AND {PLAUSIBLE_DURATION})"""


CALENDAR_PARTS = """hour(start_time)::INT AS hour, (dayofweek(start_time) + 1)::INT AS day_of_week,
    month(start_time)::INT AS month, year(start_time)::INT AS year"""
IS_WEEKEND = "(dayofweek(start_time) IN (0, 6))::INT AS is_weekend"
IS_RUSH_HOUR = "(hour(start_time) IN (7, 8, 9, 16, 17, 18))::INT AS is_rush_hour"
IS_NIGHT = "(sunrise_sunset = 'Night')::INT AS is_night"
NUMERIC_FLAGS = ", ".join(
    f"(lower({flag}) = 'true')::INT AS {flag}" for flag in FLAGS.split(", ")
)


def features(source: str, leading_columns: str = "id") -> str:
    return f"""(
        SELECT {leading_columns}, severity, (severity >= 3)::INT AS high_risk,
               {CALENDAR_PARTS}, {IS_WEEKEND}, {IS_RUSH_HOUR}, {IS_NIGHT},
               duration_min, distance_mi, temperature_f, humidity_pct, pressure_in, visibility_mi, wind_speed_mph,
               precipitation_in, weather_group, precip_missing, {NUMERIC_FLAGS}, start_lat, start_lng, county, state
        FROM {clean(source)})"""


CLEAN = clean("accidents")
CLEAN_DEDUPLICATED = clean("(SELECT DISTINCT * FROM accidents)")
FEATURES = features("accidents")
LATEST_UPDATES = """(
    SELECT * FROM accident_updates QUALIFY row_number() OVER (PARTITION BY id ORDER BY update_id DESC) = 1)"""

# The parsed fields of each CSV record, and the columns they map to.
CSV_FIELDS = """(
    SELECT *, [nullif(if(f[2] = '"', replace(f[3:-2], '""', '"'), f[2:]), '')
               FOR f IN regexp_extract_all(',' || line_text, ',(?:"(?:[^"]|"")*"|[^,]*)')] AS fields
    FROM accident_csv WHERE line_no > 1 AND trim(line_text) <> '')"""
CSV_COLUMNS = (
    "id, provider, severity, start_time, end_time, start_lat, start_lng, end_lat, end_lng, distance_mi, description, "
    "street, city, county, state, zipcode, country, time_zone, airport_code, weather_timestamp, temperature_f, "
    "wind_chill_f, humidity_pct, pressure_in, visibility_mi, wind_direction, wind_speed_mph, precipitation_in, "
    f"weather_condition, {FLAGS}, sunrise_sunset, civil_twilight, nautical_twilight, astronomical_twilight"
).split(", ")


def cast_field(name: str) -> str:
    field = f"fields[{CSV_COLUMNS.index(name) + 1}]"
    if name == "severity":
        return f"try_cast(trunc(try_cast({field} AS DOUBLE)) AS INT)"
    if name.endswith(("_time", "_timestamp")):
        return f"try_cast(trim({field}) AS TIMESTAMP)"
    if name.endswith(("_lat", "_lng", "_mi", "_f", "_pct", "_in", "_mph")):
        return f"try_cast({field} AS DOUBLE)"
    return field


TYPED_COLUMNS = ", ".join(f"{cast_field(name)} AS {name}" for name in CSV_COLUMNS)
INGESTED = f"(SELECT {TYPED_COLUMNS} FROM {CSV_FIELDS})"

COUNTIES = "(SELECT statefp || countyfp AS geoid, * FROM county_boundaries)"
COUNTY_LOOKUP = f"""(
    SELECT geoid, s.stusps AS poly_state, c.name AS county_name
    FROM {COUNTIES} c LEFT JOIN state_boundaries s USING (statefp))"""

WKT_COORDINATES = r"""[[[string_split(trim(pair), ' ')::DOUBLE[] FOR pair IN string_split(ring, ',')]
    FOR ring IN regexp_extract_all(polygon, '\(([^()]+)', 1)] FOR polygon IN string_split(wkt, ')),')]"""


def edges(geometries: str, keys: str) -> str:
    """Build a subquery that explodes each geometry's ``wkt`` into one row per edge."""
    return f"""(
        SELECT {keys}, polygon_no, ring_no, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
        FROM (SELECT {keys}, polygon_no, ring_no, unnest(ring[1:-2]) AS a, unnest(ring[2:]) AS b
              FROM (SELECT {keys}, polygon_no, unnest(polygon) AS ring, generate_subscripts(polygon, 1) AS ring_no
                    FROM (SELECT {keys}, unnest(nested) AS polygon, generate_subscripts(nested, 1) AS polygon_no
                          FROM (SELECT {keys}, {WKT_COORDINATES} AS nested FROM {geometries}))))
        WHERE a <> b)"""


def point_in_polygon(
    points: str, geometries: str = COUNTIES, key: str = "geoid"
) -> str:
    """Build a subquery that pairs each distinct start point with the key of every geometry strictly containing it."""
    return f"""(
        WITH outline AS MATERIALIZED (FROM {edges(geometries, key)}),
        box AS (
            SELECT {key}, min(x1) AS west, max(x1) AS east, min(y1) AS south, max(y1) AS north
            FROM outline GROUP BY ALL),
        candidate AS MATERIALIZED (
            SELECT {key}, x, y FROM (SELECT DISTINCT start_lng AS x, start_lat AS y FROM {points})
            JOIN box ON x BETWEEN west AND east AND y BETWEEN south AND north),
        level_edge AS (
            SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS side
            FROM candidate JOIN outline USING ({key}) WHERE y BETWEEN least(y1, y2) AND greatest(y1, y2))
        SELECT x AS start_lng, y AS start_lat, {key} FROM level_edge GROUP BY ALL
        HAVING count(*) FILTER ((y1 > y) <> (y2 > y) AND (side > 0) = (y2 > y1)) % 2 = 1
           AND NOT bool_or(side = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2)))"""


def join_counties(points: str, join_type: str = "JOIN") -> str:
    """Build a spatial join that adds the county ``geoid`` to the rows of ``points``."""
    return f"(SELECT p.*, geoid FROM {points} p {join_type} {point_in_polygon(points)} USING (start_lng, start_lat))"


def county_risk(source: str) -> str:
    return f"""(
        SELECT geoid, poly_state, county_name, count(*) AS n_accidents,
               {HIGH_RISK_RATE} AS high_risk_rate, {AVG_SEVERITY} AS avg_severity
        FROM {join_counties(clean(source))} JOIN {COUNTY_LOOKUP} USING (geoid)
        WHERE poly_state IS NOT NULL GROUP BY ALL)"""


COUNTY_COUNTS = f"""(
    SELECT geoid, count(id) AS n_accidents, {N_HIGH_RISK} AS n_high_risk
    FROM {COUNTIES} LEFT JOIN {join_counties(CLEAN)} USING (geoid) GROUP BY ALL)"""

ADJACENCY = f"""(
    WITH side AS MATERIALIZED (
        SELECT DISTINCT geoid, least([x1, y1], [x2, y2]) AS a, greatest([x1, y1], [x2, y2]) AS b
        FROM {edges(COUNTIES, "geoid")})
    SELECT l.geoid AS geoid_a, r.geoid AS geoid_b, sum(list_distance(a, b)) AS border_length
    FROM side l JOIN side r USING (a, b) WHERE l.geoid < r.geoid GROUP BY ALL)"""


def connected_components(nodes: str, graph_edges: str) -> str:
    """Label each ``node`` with the smallest node in its component. Edges ``a``, ``b`` must be listed both ways."""
    return f"""(
        WITH RECURSIVE reach (node, origin) AS (
            SELECT node, node FROM {nodes}
            UNION
            SELECT b, origin FROM reach JOIN {graph_edges} ON a = node WHERE origin < b)
        SELECT node, min(origin) AS component FROM reach GROUP BY ALL)"""
