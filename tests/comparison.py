"""Compare a Spark result with what DuckDB computes from the same files."""

import math
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa


@cache
def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the Parquet tables in `data_dir`.

    Tables are loaded rather than queried in place because Parquet statistics exclude NaN.
    """
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE TABLE {path.stem} AS FROM read_parquet('{files}')")
    return connection


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats to 9 digits."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    sorted_rows = (table.sort_by(sort_keys).to_pylist() for table in (actual, expected))
    for actual_row, expected_row in zip(*sorted_rows, strict=True):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row.values(), expected_row.values())
        ), (actual_row, expected_row)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
