"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

``timestampdiff``, ``date_trunc`` and ``unix_seconds`` convert through the session time zone and can be off by
an hour at daylight saving transitions. These expressions are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    dayofweek,
    expr,
    hour,
    make_dt_interval,
    month,
    rint,
    year,
)

MICROS_PER_MINUTE = 60_000_000

# Days are numbered from 1 (Sunday) to 7 (Saturday).
WEEKEND_DAYS = (1, 7)
# Morning and evening peak hours.
RUSH_HOURS = (7, 8, 9, 16, 17, 18)


def _to_epoch_units(time: Column, unit_seconds: str) -> Column:
    # Using year 1 as the epoch keeps the interval positive, so the integer division always rounds down.
    elapsed = time - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return call_function("div", elapsed, expr(f"INTERVAL '{unit_seconds}' SECOND"))


def to_epoch_micros(time: Column) -> Column:
    """Convert a timestamp to microseconds since 0001-01-01, for comparing and bucketing."""
    return _to_epoch_units(time, "0.000001")


def duration_minutes(start: Column, end: Column) -> Column:
    """Return the minutes from ``start`` to ``end``, after truncating both to whole seconds."""
    return (_to_epoch_units(end, "1") - _to_epoch_units(start, "1")) / 60.0


def minutes_to_seconds(minutes: Column) -> Column:
    """Convert :func:`duration_minutes` back to integer seconds. Unlike with doubles, their sum is order-independent."""
    return rint(minutes * 60).cast("bigint")


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return time.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=hour(time))


def calendar_parts(time: Column) -> dict[str, Column]:
    return {
        "hour": hour(time),
        "day_of_week": dayofweek(time),
        "month": month(time),
        "year": year(time),
    }


def is_weekend(time: Column) -> Column:
    return dayofweek(time).isin(*WEEKEND_DAYS).cast("int")


def is_rush_hour(time: Column, hours: tuple[int, ...] = RUSH_HOURS) -> Column:
    return hour(time).isin(*hours).cast("int")
