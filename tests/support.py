"""Helpers for locating test tables and comparing results."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tidemill import jobs

JOB_SQL = {path.stem: path for path in Path(jobs.__file__).parent.glob("*/sql/*.sql")}

_RELATIVE_TOLERANCE = 1e-9
_ABSOLUTE_TOLERANCE = 1e-9


def get_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_table_rows(data_dir: str, name: str) -> list[dict[str, Any]]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with every Parquet table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return pa.table(connection.sql(query))


def as_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*[column.to_pylist() for column in rows.columns], strict=True))
    return [tuple(row) for row in rows]


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable[tuple],
    expected: DataFrame | pa.Table | Iterable[tuple],
) -> None:
    """Assert that the rows are equal ignoring order, comparing floats within a tolerance.

    When a DataFrame or Arrow table is compared to an expected Arrow table, column names and types must also match.
    """
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert [(field.name, field.type) for field in actual.schema] == [
            (field.name, field.type) for field in expected.schema
        ]
    actual_sorted, expected_sorted = (
        sorted(as_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    mismatches = [
        pair
        for pair in zip(actual_sorted, expected_sorted, strict=False)
        if not all(map(_values_match, *pair))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual_sorted)}/{len(expected_sorted)} rows differ, first {mismatches[0]}"
    assert [len(row) for row in actual_sorted[:1]] == [
        len(row) for row in expected_sorted[:1]
    ]
    assert len(actual_sorted) == len(expected_sorted)


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        (math.isnan(value), round(value, 6))
        for value in row
        if isinstance(value, float)
    ]


def _values_match(found: Any, wanted: Any) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(
            found, wanted, rel_tol=_RELATIVE_TOLERANCE, abs_tol=_ABSOLUTE_TOLERANCE
        )
    return found == wanted


def expected_rows(job: str, data_dir: str) -> pa.Table:
    return run_sql(data_dir, JOB_SQL[job].read_text())


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
