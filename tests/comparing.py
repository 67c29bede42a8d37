"""Test helpers for order-independent row comparison, output files, query plans and reference implementations."""

import csv
import json
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from blackspot.sources.tables import TABLE_SCHEMAS, table_path


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(query))


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    actual = result_df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.column_names == expected.column_names
    assert [_normalize_type_name(dtype) for dtype in actual.schema.types] == [
        _normalize_type_name(dtype) for dtype in expected.schema.types
    ]
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, allowing floating-point error and treating NaNs as equal."""
    actual_rows, expected_rows = (
        sorted(
            (
                tuple(row)
                for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
            ),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}, wanted {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(expected_rows)


def _to_tuples(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _normalize_type_name(dtype: pa.DataType) -> str:
    return (
        f"list of {_normalize_type_name(dtype.value_type)}"
        if pa.types.is_list(dtype)
        else str(dtype)
    )


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [str(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]


def _values_match(a, b) -> bool:
    if a == b:
        return True
    if isinstance(a, tuple | list) and isinstance(b, tuple | list):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return False


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once the DataFrame has been collected, this is the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Return the number of rows written by each shuffle of an already collected DataFrame."""
    counts = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return counts


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC from ranks: the probability that a positive example scores above a negative one."""
    is_positive = labels.astype(bool)
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def read_single_output_file(output_dir: Path) -> str:
    """Return the contents of the single part file written by a sink."""
    (path,) = output_dir.glob("part-*")
    return path.read_text()


def read_csv_rows(output_dir: Path) -> list[list[str]]:
    return list(csv.reader(read_single_output_file(output_dir).splitlines()))


def read_json_lines(output_dir: Path) -> list[dict]:
    return [
        json.loads(line)
        for path in output_dir.glob("part-*")
        for line in path.read_text().splitlines()
    ]


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
