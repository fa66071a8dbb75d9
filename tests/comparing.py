"""Helpers for comparing results regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from gloomcast.queries import load_sql
from gloomcast.sources.tables import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_named_sql(name: str, data_dir: str) -> pa.Table:
    return run_sql(load_sql(name), data_dir)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected), key=lambda row: [(value is None, value) for value in row]
    )


def column(df: DataFrame, name: str, order_by: str | None = None) -> list:
    """Collect a column's values, sorted by ``order_by`` or, by default, by the column itself."""
    return [row[-1] for row in rows(df, order_by or name, name)]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and small floating-point errors."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows for {expected.num_rows}"
    sort_keys = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    for actual_row, expected_row in zip(
        _sorted_rows(actual, sort_keys), _sorted_rows(expected, sort_keys), strict=True
    ):
        mismatches = {
            name: value
            for name, value in expected_row.items()
            if _values_differ(actual_row[name], value)
        }
        assert not mismatches, f"expected {mismatches} in {actual_row}"


def _sorted_rows(table: pa.Table, sort_keys: list[str]) -> list[dict]:
    for position, field in enumerate(table.schema):
        if pa.types.is_timestamp(field.type):
            table = table.set_column(
                position, field.name, table[position].cast(pa.int64())
            )
    return sorted(
        table.to_pylist(), key=lambda row: [repr(row[key]) for key in sort_keys]
    )


def _values_differ(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return not math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    return actual != expected or type(actual) is not type(expected)


def get_data_file_mtimes(folder: object) -> dict[str, int]:
    """Map each data file under a local folder to its modification time in nanoseconds."""
    return {
        str(path): path.stat().st_mtime_ns for path in Path(str(folder)).rglob("part-*")
    }
