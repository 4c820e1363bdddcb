"""Helpers for order-insensitive result comparison, query plan inspection and DuckDB reference queries."""

import math
import os
import re

import duckdb

from tiltbook.schemas import TABLES
from tiltbook.sources.tables import table_path


def collect_rows(df):
    """Collect a DataFrame as a list of tuples, also converting structs to tuples."""
    return [_normalize_value(row) for row in df.toArrow().to_pylist()]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(plan):
    """Assert that the plan has no cross join, row-at-a-time Python UDF or unpartitioned window."""
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


def collect_plan_row_counts(df):
    """Execute a query and return the name and output row count of each node in its final plan, in pre-order."""

    def walk(node):
        metric = node.metrics().get("numOutputRows")
        yield node.nodeName(), metric.get().value() if metric.isDefined() else None
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        for child in (
            [node.plan()] if node.nodeName().endswith("QueryStage") else children
        ):
            yield from walk(child)

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan().executedPlan()))


def run_duckdb_query(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = table_path(data_dir, name)
            if os.path.exists(path):
                parquet_glob = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{parquet_glob}')"
                )
        result = connection.sql(sql)
        return result.columns, [_normalize_value(row) for row in result.fetchall()]


def fetch_duckdb_rows(data_dir, sql):
    return run_duckdb_query(data_dir, sql)[1]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, with a float tolerance of 1e-9 and NaN equal to NaN."""
    actual = sorted(
        actual if isinstance(actual, list) else collect_rows(actual), key=_sort_key
    )
    expected = sorted(map(_normalize_value, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _values_equal(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}; {len(actual)} and {len(expected)} rows"
    assert len(actual) == len(expected)


def assert_matches_sql(df, data_dir, sql):
    columns, expected = run_duckdb_query(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df, expected)
    return expected


def _normalize_value(value):
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, tuple):
        return tuple(map(_normalize_value, value))
    return list(map(_normalize_value, value)) if isinstance(value, list) else value


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, tuple | list) and isinstance(right, tuple | list):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return left == right
