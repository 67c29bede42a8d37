"""Helpers for unpivoting columns and avoiding repeated evaluation of expensive expressions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    explode,
    inline,
    lit,
    struct,
    transform,
)


def unpivot_fields(
    label_col: str, names: Iterable[str], **fields: Callable[[str], Column]
) -> Column:
    """Generate one row per name, with the name in ``label_col`` and each field computed for that name.

    Unlike ``unpivot``, this supports multiple value columns with arbitrary expressions.
    """
    rows = (
        struct(
            lit(name).alias(label_col),
            *(build_expr(name).alias(field) for field, build_expr in fields.items())
        )
        for name in names
    )
    return inline(array(*rows))


def create_literal_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a small DataFrame from literals embedded in the query plan, such as the models a comparison must list."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    )
    return spark.range(0, 1, numPartitions=1).select(inline(array(*structs)))


def pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression in a single-row generator to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expression, once per reference.
    It can't push a filter below a generator whose output the filter references.
    """
    return explode(array(value))


def let_bind(value: Column, *rest: Column, into: Callable[..., Column]) -> Column:
    """Return ``into(value, *rest)``, evaluating each value once no matter how often it is referenced."""

    def bind_first(first: Column) -> Column:
        return (
            let_bind(*rest, into=lambda *bound_rest: into(first, *bound_rest))
            if rest
            else into(first)
        )

    return transform(array(value), bind_first)[0]


def index_range(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``. Unlike with ``sequence``, the result can be empty."""
    return transform(array_repeat(lit(0), count.cast("int")), lambda _, index: index)
