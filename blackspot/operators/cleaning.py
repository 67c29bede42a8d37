"""Drop accidents with invalid locations or times, derive columns used downstream, and audit both steps."""

import operator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    inline,
    isnan,
    isnull,
    lit,
    map_filter,
    struct,
    when,
)

from blackspot.functions.conditions import WEATHER_GROUPS, weather_group
from blackspot.functions.documents import item_value, section_map
from blackspot.functions.times import duration_minutes
from blackspot.schema import MEASURE_COLUMNS


@dataclass(frozen=True)
class CleaningRules:
    """Validation rules for accident records. All ranges are inclusive."""

    required: tuple[str, ...] = (
        "severity",
        "start_time",
        "end_time",
        "start_lat",
        "start_lng",
    )
    # The US bounding box, including the non-contiguous states.
    lat_range: tuple[float, float] = (17.5, 72.0)
    lng_range: tuple[float, float] = (-180.0, -65.0)
    max_duration_min: float = 1440.0

    def has_required(self) -> Column:
        not_null_checks = [col(name).isNotNull() for name in self.required]
        not_nan_checks = [
            ~isnan(name) for name in self.required if name in MEASURE_COLUMNS
        ]
        return reduce(operator.and_, not_null_checks + not_nan_checks, lit(True))

    def in_box(self) -> Column:
        return col("start_lat").between(*self.lat_range) & col("start_lng").between(
            *self.lng_range
        )

    def has_plausible_duration(self) -> Column:
        # Timestamp arithmetic is expensive. The fast path needs one subtraction, enough unless within 1s of a limit.
        max_interval = f"INTERVAL '{int(self.max_duration_min * 60)}' SECOND"
        fast_check = expr(
            f"end_time >= start_time AND end_time - start_time <= {max_interval}"
        )
        return fast_check | _duration().between(0, self.max_duration_min)

    def checks(self) -> dict[str, Column]:
        """Return the rule predicates keyed by audit name, in the order they are applied."""
        return {
            "required_notnull": self.has_required(),
            "coord_bbox": self.in_box(),
            "duration_filter": self.has_plausible_duration(),
        }

    def first_broken(self) -> Column:
        """Return the name of the first rule a row fails, or null for a valid row."""
        return coalesce(
            *(
                when(~check.eqNullSafe(True), name)
                for name, check in self.checks().items()
            )
        )


DEFAULT_RULES = CleaningRules()


def _duration() -> Column:
    return duration_minutes(col("start_time"), col("end_time"))


def fill_with_indicator(
    df: DataFrame, column: str, indicator_col: str, fill_value: float = 0.0
) -> DataFrame:
    """Fill a column's nulls and flag them in a 0/1 indicator column, preserving existing flags. NaN isn't filled."""
    is_missing = isnull(column).cast("int")
    if indicator_col in df.columns:
        is_missing = greatest(is_missing, indicator_col)
    return df.withColumns(
        {indicator_col: is_missing, column: coalesce(column, lit(fill_value))}
    )


def filter_valid_accidents(
    accidents: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that satisfy every rule, unchanged."""
    return accidents.filter(reduce(operator.and_, rules.checks().values()))


def clean(accidents: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Keep the valid rows, add ``duration_min`` and ``weather_group``, and fill null precipitation."""
    derived_cols = {
        "duration_min": _duration(),
        "weather_group": weather_group(col("weather_condition")),
    }
    valid = filter_valid_accidents(accidents, rules)
    return fill_with_indicator(
        valid.withColumns(derived_cols), "precipitation_in", "precip_missing"
    )


def deduplicate_accidents(accidents: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``id`` and the given columns, and drop duplicates. Rows that share an id are copies of one report."""
    return accidents.select("id", *columns).distinct()


def cleaning_summary(
    accidents: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count the rows remaining after each rule and the valid rows per weather group, in one scan and aggregation."""
    checks = rules.checks()
    cumulative_checks = dict(zip(checks, accumulate(checks.values(), operator.and_)))
    check_results = accidents.select(
        *(passed.alias(name) for name, passed in cumulative_checks.items()),
        weather_group(col("weather_condition")).alias("weather_group"),
    )
    is_valid = col(list(checks)[-1])
    row_counts = {
        "input": F.count("*"),
        **{f"after_{name}": count_if(name) for name in checks},
        "output": count_if(is_valid),
        "dropped_total": F.count("*") - count_if(is_valid),
    }
    weather_counts = {
        group: count_if(is_valid & (col("weather_group") == group))
        for group in WEATHER_GROUPS
    }
    entries = [
        struct(
            lit(section).alias("section"),
            lit(item).alias("item"),
            count.alias("n_rows"),
        )
        for section, counts in (
            ("row_counts", row_counts),
            ("weather_group", weather_counts),
        )
        for item, count in counts.items()
    ]
    summary = check_results.agg(array(*entries).alias("entries")).select(
        inline("entries")
    )
    return summary.filter("section = 'row_counts' OR n_rows > 0")


def cleaning_document(summary: DataFrame) -> DataFrame:
    """Convert a cleaning summary to a single nested row."""
    n_rows = col("n_rows")
    row_counts = section_map("row_counts", n_rows, -n_rows)
    return summary.agg(
        map_filter(row_counts, lambda item, _: item != "dropped_total").alias(
            "row_counts"
        ),
        item_value("row_counts", "dropped_total", n_rows),
        section_map("weather_group", n_rows, -n_rows).alias(
            "weather_group_distribution"
        ),
    )
