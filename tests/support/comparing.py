"""Run the reference SQL statements in DuckDB and compare tables regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from spanwatch.plans import catalog
from spanwatch.schemas import INPUT_SCHEMAS

STATEMENTS = catalog.load_sql_statements()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables present in `data_dir`."""
    with duckdb.connect(config={"threads": 2}) as conn:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(files)).create_view(name)
        return pa.table(conn.sql(sql).arrow())


def run_catalog_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL statement from the query catalog."""
    return run_sql(STATEMENTS[name], data_dir)


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding errors."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _schema_string(actual) == _schema_string(
        expected
    ), f"{_schema_string(actual)} != {_schema_string(expected)}"
    actual_rows, expected_rows = (
        sorted(map(_normalise_value, t.to_pylist()), key=_row_sort_key)
        for t in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only `columns`."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_row_sort_key)


def _schema_string(table: pa.Table) -> str:
    return from_arrow_schema(table.schema, prefer_timestamp_ntz=True).simpleString()


def _normalise_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalise_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _row_sort_key(row: tuple) -> tuple:
    """Build a sort key with non-floats before floats, so rounding can't change row pairing."""

    def value_sort_key(value) -> tuple:
        if value is None or value != value:
            return (0, str(value))
        return (1, repr(value) if isinstance(value, tuple | list) else value)

    non_float_keys = [
        value_sort_key(value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    return (
        str([type(value) for value in row]),
        non_float_keys,
        [value_sort_key(value) for value in row],
    )


def _is_close(one, other) -> bool:
    if one == other:
        return True
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return False
