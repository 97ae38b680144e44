"""Compare a DataFrame with DuckDB SQL over the same folder of tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"create view \"{path.stem}\" as from '{files}'")
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, order, types and rows match, ignoring row order. Only floats get a tolerance."""
    actual, expected = result_df.toArrow(), pa.table(connect(data_dir).sql(sql))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name].drop_null(),
                expected[name].drop_null(),
                rtol=1e-9,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            mismatches = (
                (a, b)
                for a, b in zip(actual.to_pylist(), expected.to_pylist(), strict=True)
                if a != b
            )
            actual_row, expected_row = next(mismatches)
            assert actual_row == expected_row


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    return sorted(
        (tuple(row) for row in df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
