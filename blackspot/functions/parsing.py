"""Lenient parsers for string columns: malformed values become null and never fail a job.

Each parser validates the format first, because Spark's casts alone accept ``3d`` as a number and
``2016`` as a timestamp.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lower, upper, when

_DECIMAL_PATTERN = r"^(?:[-+.0-9eE\s]++|\s*NaN\s*)$"
_TIMESTAMP_NTZ_PATTERN = (
    r"^\s*\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?\s*$"
)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number or NaN as a double."""
    # Only letters make the cast accept invalid input, and checking for them is much cheaper than the regex.
    has_no_letters = lower(text) == upper(text)
    return when(has_no_letters | text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse a decimal number and truncate it toward zero, so ``2.7`` becomes 2."""
    return parse_decimal(text).try_cast("int")


def parse_wall_clock(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm[:ss[.fraction]]``, truncated to microseconds. A date without a time is midnight."""
    return when(text.rlike(_TIMESTAMP_NTZ_PATTERN), text.try_cast("timestamp_ntz"))


def parse_flag(text: Column) -> Column:
    """Return 1 for ``true`` (case-insensitive), 0 for any other string, and null for null."""
    return (lower(text) == "true").cast("int")
