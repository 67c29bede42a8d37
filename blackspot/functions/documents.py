"""Aggregate expressions that build one nested document from a small summary table of ``section`` and ``item`` rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    sort_array,
    struct,
    when,
)

# JSON keys can't be null.
NULL_ITEM = "(null)"


def item_value(section: str, item: str, value: Column) -> Column:
    """Return the value of one item in a section, aliased to the item's name."""
    return F.max(
        when((col("section") == section) & (col("item") == item), value)
    ).alias(item)


def section_map(section: str, value: Column, order: Column) -> Column:
    """Collect a section into a map from item to value, sorted by ``order``."""
    entry = struct(coalesce("item", lit(NULL_ITEM)).alias("item"), value.alias("value"))
    entries = collect_list(
        when(
            col("section") == section,
            struct(order.alias("order"), entry.alias("entry")),
        )
    )
    return map_from_entries(sort_array(entries)["entry"])
