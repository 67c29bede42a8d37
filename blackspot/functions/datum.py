"""Transform coordinates from a source geodetic datum to WGS 84, the datum of the accident data."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, atan2, cos, degrees, hypot, radians, sin, sqrt

from blackspot.functions.reshape import let_bind


@dataclass(frozen=True)
class Datum:
    """A reference ellipsoid and the offset of its centre from WGS 84. Lengths are in metres."""

    semi_major_axis: float
    inverse_flattening: float
    centre: tuple[float, float, float] = (0.0, 0.0, 0.0)

    @property
    def eccentricity_squared(self) -> float:
        return (2 - 1 / self.inverse_flattening) / self.inverse_flattening


WGS84 = Datum(6378137.0, 298.257223563)

# Published ellipsoids and mean centre offsets (NIMA TR8350.2), keyed by the names used in projection files.
DATUMS = {
    "WGS_1984": WGS84,
    "North_American_1983": Datum(6378137.0, 298.257222101),
    "North_American_1927": Datum(6378206.4, 294.9786982, (-8.0, 160.0, 176.0)),
}


def parse_datum(projection: str) -> Datum:
    """Parse the datum from ``.prj`` text, using its ``TOWGS84`` parameters or falling back to a lookup by name."""
    datum_match = re.match(r'\s*GEOGCS\["[^"]*",\s*DATUM\["(?:D_)?([^"]*)"', projection)
    spheroid_match = re.search(r'SPHEROID\["[^"]*",([^,]+),([^,\]]+)', projection)
    shift_match = re.search(r"TOWGS84\[(.*?)]", projection)
    if datum_match and spheroid_match and shift_match:
        dx, dy, dz, *rotation_and_scale = map(float, shift_match[1].split(","))
        if any(rotation_and_scale):
            raise ValueError(
                f"only shifts without rotation and scale are supported, not {shift_match[0]}"
            )
        return Datum(float(spheroid_match[1]), float(spheroid_match[2]), (dx, dy, dz))
    name = datum_match and datum_match[1].replace("_Datum", "")
    if name not in DATUMS:
        raise ValueError(
            f"coordinates must be degrees, with TOWGS84 or in {', '.join(DATUMS)}: {projection[:80]!r}"
        )
    return DATUMS[name]


def to_wgs84(position: Column, datum: Datum) -> Column:
    """Transform a sea-level ``[longitude, latitude]`` to WGS 84 via geocentric (ECEF) coordinates.

    The axes are rotated to the position's meridian, so longitudes near 180 never wrap around. The conversion back to
    geodetic coordinates uses Bowring's formula (1976), which is accurate to well under a millimetre near the surface.
    """
    dx, dy, dz = datum.centre

    def apply_datum_shift(lng: Column, lat: Column) -> Column:
        radius = datum.semi_major_axis / sqrt(
            1 - datum.eccentricity_squared * sin(lat) ** 2
        )
        x = radius * cos(lat) + dx * cos(lng) + dy * sin(lng)
        z = radius * (1 - datum.eccentricity_squared) * sin(lat) + dz
        return let_bind(x, dy * cos(lng) - dx * sin(lng), z, into=to_geodetic)

    def to_geodetic(x: Column, y: Column, z: Column) -> Column:
        axis_distance = hypot(x, y)
        axis_ratio = 1 - 1 / WGS84.inverse_flattening
        reduced_lat = atan2(z, axis_distance * axis_ratio)
        e2_a = WGS84.eccentricity_squared * WGS84.semi_major_axis
        lat = atan2(
            z + e2_a / axis_ratio * sin(reduced_lat) ** 3,
            axis_distance - e2_a * cos(reduced_lat) ** 3,
        )
        return array(position[0] + degrees(atan2(y, x)), degrees(lat))

    return let_bind(radians(position[0]), radians(position[1]), into=apply_datum_shift)
