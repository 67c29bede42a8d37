"""Parse raw text into typed accident records and detect malformed CSV lines."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    from_csv,
    regexp_replace,
    size,
    split,
    when,
)

from blackspot.functions.parsing import parse_decimal, parse_integer, parse_wall_clock
from blackspot.functions.reshape import pushdown_barrier
from blackspot.schema import ACCIDENT_COLUMNS, MEASURE_COLUMNS, TIME_COLUMNS
from blackspot.sources.exports import RAW_SCHEMA
from blackspot.sources.reports import CSV_DIALECT

PARSERS: dict[str, Callable[[Column], Column]] = {
    "severity": parse_integer,
    **dict.fromkeys(TIME_COLUMNS, parse_wall_clock),
    **dict.fromkeys(MEASURE_COLUMNS, parse_decimal),
}

# A quote opens a quoted field only at the start of a field.
_QUOTED_FIELD_PATTERN = r'"(?<![^,]")(?:[^"]++|"")*+"?'


def cast_records(raw_df: DataFrame) -> DataFrame:
    """Cast the severity, time and measure columns. Unparseable values become null; only measures are optional."""
    missing_columns = [
        name for name in ("severity", *TIME_COLUMNS) if name not in raw_df.columns
    ]
    if missing_columns:
        raise ValueError(f"the header lacks {', '.join(missing_columns)}")
    return raw_df.withColumns(
        {
            name: parse(col(name))
            for name, parse in PARSERS.items()
            if name in raw_df.columns
        }
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return CSV lines with the wrong field count or an unparseable value."""
    malformed = _validate_lines(lines).filter("reason IS NOT NULL")
    return malformed.select(
        "file_name", "line_no", "reason", "n_fields", "bad_columns", "line_text"
    )


def parse_valid_records(lines: DataFrame) -> DataFrame:
    """Parse valid lines into typed records with ``file_name`` and ``line_no``, skipping headers and blank lines."""
    return cast_records(
        _validate_lines(lines)
        .filter("reason IS NULL")
        .select("fields.*", "file_name", "line_no")
    )


def is_blank(line: Column) -> Column:
    return ~line.rlike(r"[^\x00-\x20]")


def _validate_lines(lines: DataFrame) -> DataFrame:
    text = col("line_text")
    unquoted = when(
        text.contains('"'), regexp_replace(text, _QUOTED_FIELD_PATTERN, "")
    ).otherwise(text)
    records = lines.filter((col("line_no") > 1) & ~is_blank(text)).withColumns(
        {
            "n_fields": size(split(unquoted, ",")),
            "fields": from_csv(text, RAW_SCHEMA, CSV_DIALECT),
        }
    )

    def get_name_if_unparseable(name: str) -> Column:
        field = col(f"fields.{name}")
        return when(field.isNotNull() & PARSERS[name](field).isNull(), name)

    unparseable_columns = concat_ws(
        ",",
        *(
            get_name_if_unparseable(name)
            for name in ACCIDENT_COLUMNS
            if name in PARSERS
        ),
    )
    field_count_matches = col("n_fields") == len(ACCIDENT_COLUMNS)
    validated = records.withColumn(
        "bad_columns", pushdown_barrier(when(field_count_matches, unparseable_columns))
    )
    return validated.withColumn(
        "reason",
        when(~field_count_matches, "field_count").when(
            col("bad_columns") != "", "bad_value"
        ),
    )
