"""Shared test helpers for locating sample data, building small tables and comparing rows with a tolerance."""

import contextlib
import io
import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def sample_folder(scale_factor: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def save_rows(path: Path, rows: Iterable[Sequence], schema: str) -> str:
    """Write rows to a single Parquet file, padding rows shorter than the schema with nulls."""
    struct = StructType.fromDDL(schema)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
        ),
        path,
    )
    return str(path)


def load_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def run_sql(query: str, folder: str) -> pa.Table:
    """Run a query in DuckDB, with every Parquet table in `folder` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(query))


def to_tuples(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as plain nested tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*[column.to_pylist() for column in table.columns])
    return [_to_nested_tuple(row) for row in table]


def _to_nested_tuple(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_nested_tuple, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _row_sort_key(row: tuple) -> tuple:
    non_float_reprs = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return (
        non_float_reprs,
        [value is None for value in row],
        [value for value in row if isinstance(value, float)],
    )


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs have the same rows in any order, comparing floats within `tolerance`."""
    actual = sorted(to_tuples(actual), key=_row_sort_key)
    expected = sorted(to_tuples(expected), key=_row_sort_key)
    for left, right in zip(actual, expected):
        assert left == right or _is_close(
            left, right, tolerance
        ), f"got {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame | pa.Table, query: str, folder: str) -> None:
    """Assert that columns and rows match the query output. Results with float32 columns use a looser tolerance."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(query, folder)
    assert actual.column_names == expected.column_names
    assert_same_rows(
        actual, expected, 1e-6 if pa.float32() in actual.schema.types else 1e-9
    )


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def delete_checkpoint_commit(output_dir: Path, batch_id: int) -> None:
    """Delete a batch's checkpoint commit to simulate a stream stopping after the write but before the commit."""
    for filename in (str(batch_id), f".{batch_id}.crc"):
        (output_dir / "checkpoint" / "commits" / filename).unlink()
