"""Compare a Spark result with a SQL statement run by DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def run_duckdb_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return conn.sql(statement).to_arrow_table()


def _schema_string(table: pa.Table) -> str:
    return from_arrow_schema(table.schema, prefer_timestamp_ntz=True).simpleString()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    sort_indices = [
        pos for pos, dtype in enumerate(table.schema.types) if dtype != pa.float64()
    ]
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def _same_value(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = actual.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _schema_string(actual) == _schema_string(
        expected
    ), f"\n{_schema_string(actual)}\n{_schema_string(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_same_value, actual_row, expected_row)
        ), f"\n{actual_row}\n{expected_row}"
