"""Helpers for comparing results row by row, with a tolerance for floating-point columns."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from debtlens.queries.cross_checks import build_statement
from debtlens.sources.tables import SCHEMAS, table_path

# Results rounded to six decimals may differ by 1e-6 when a value falls on a rounding tie.
RELATIVE_TOLERANCE = 1e-8
ABSOLUTE_TOLERANCE = 2e-6


def connect(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in `input_dir` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(input_dir, name)).create_view(name)
    return connection


def run_cross_check(name: str, input_dir: str) -> pa.Table:
    """Run the cross-check query `name` in DuckDB and return its result."""
    with connect(input_dir) as connection:
        return connection.sql(build_statement(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match. The non-float columns must form a unique key."""
    actual = _sort_by_exact_columns(actual)
    expected = _sort_by_exact_columns(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            matches = np.isclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=RELATIVE_TOLERANCE,
                atol=ABSOLUTE_TOLERANCE,
            )
            matches |= left.is_null().to_numpy() & right.is_null().to_numpy()
        elif left.equals(right):
            continue
        else:
            matches = np.array(
                [a == b for a, b in zip(left.to_pylist(), right.to_pylist())]
            )
        mismatches = np.flatnonzero(~matches)
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, first {left[mismatches[0]]} against {right[mismatches[0]]}"
            f" in {actual.slice(mismatches[0], 1).to_pylist()}"
        )


def _sort_by_exact_columns(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    table = pa.table(columns, names=table.column_names)
    sort_keys = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return table.sort_by([(name, "ascending") for name in sort_keys])
