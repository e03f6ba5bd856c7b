"""Helpers for comparing Spark results with DuckDB results or hand-written expected rows."""

from functools import cache

import duckdb
import pyarrow as pa
import pytest

from tarmac.statements import build_statement
from tests.support.builders import ALL_TABLES


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by_key(rows, key_column: str, value_column: str | None = None) -> dict:
    """Map each key to its row, or to ``value_column`` if given. Keys must be unique."""
    rows = rows if isinstance(rows, list) else collect_rows(rows)
    index = {
        row[key_column]: row[value_column] if value_column else row for row in rows
    }
    assert len(index) == len(rows)
    return index


def get_final_plan(df) -> str:
    """Execute the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("\n+- == Initial Plan ==")[0]


def get_shuffle_stats(df) -> list[tuple[list[str], int]]:
    """Return the columns and row count of each shuffle. Requires a non-adaptive plan."""
    df.collect()
    stats = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += map(node.children().apply, range(node.children().size()))
        if node.nodeName() == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            stats.append((list(node.schema().fieldNames()), records_written))
    return stats


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in ALL_TABLES:
            connection.sql(
                f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
            )
        return pa.table(connection.sql(sql)).to_pylist()


@cache
def stated(data_dir: str, name: str) -> list[dict]:
    """Run the named statement from the SQL library in DuckDB and return its rows."""
    return run_sql(data_dir, build_statement(name))


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, ignoring order and allowing a small floating-point tolerance."""

    def sort_key(row: dict) -> str:
        return str(
            sorted((k, str(v)) for k, v in row.items() if not isinstance(v, float))
        )

    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_rows(rows), key=sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == {
                name: (
                    pytest.approx(value, 1e-9, 1e-9)
                    if isinstance(value, float)
                    else value
                )
                for name, value in expected_row.items()
            }
    assert len(actual) == len(expected)
