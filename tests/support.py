"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from civiclake.algorithms.frames import create_local_dataframe
from civiclake.plans.sql import expand_subqueries
from civiclake.schema import LANDING_COLUMNS
from civiclake.sources import published
from civiclake.sources.extract import TABLES
from civiclake.storage import Journal

LANDING_DDL = ", ".join(f"{name} string" for name in LANDING_COLUMNS)
FILES_DDL = "file_name string, content string"
RUNS_DDL = "run_id bigint, start_text string, end_text string"
REPLIES_DDL = (
    "reply_id bigint, run_id bigint, load_month string, page_offset bigint, page_limit bigint, "
    "http_status int, body string"
)
HEADER = ",".join(LANDING_COLUMNS)


def landing(spark: SparkSession, *records: Mapping[str, object]) -> DataFrame:
    """Build a landing DataFrame with the given values as strings and all other columns null."""
    return create_local_dataframe(spark, map(texts, records), LANDING_DDL)


def make_updates_df(
    spark: SparkSession, *updates: tuple[int, str, Mapping[str, object]]
) -> DataFrame:
    """Build an update feed DataFrame from (update ID, ISO fetch timestamp, record) tuples."""
    rows = [
        (update_id, datetime.fromisoformat(fetched_at), *texts(record))
        for update_id, fetched_at, record in updates
    ]
    return create_local_dataframe(
        spark, rows, f"update_id bigint, fetched_at timestamp, {LANDING_DDL}"
    )


def texts(record: Mapping[str, object]) -> list[str | None]:
    assert set(record) <= set(LANDING_COLUMNS)
    return [
        None if record.get(name) is None else str(record[name])
        for name in LANDING_COLUMNS
    ]


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps as naive UTC."""
    table = _to_normalized_arrow(result)
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats are compared last, as they may have rounding errors."""

    def sort_key(row: tuple) -> list:
        values = sorted(row, key=lambda value: isinstance(value, float))
        return [(value is not None, type(value).__name__, value) for value in values]

    return sorted(rows, key=sort_key)


def run_sql(extract_dir: Path | str, query: str) -> pa.Table:
    """Run a query against an extract with DuckDB, expanding any `{{name}}` subqueries."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(extract_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(expand_subqueries(query)).to_arrow_table()


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = _to_normalized_arrow(actual)
    expected = _to_normalized_arrow(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After execution, this is the final adaptive plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def reference_connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using set unions."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return each file's modification time, for asserting that nothing was written."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config values."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stop_at_commit(number: int, after: bool = False) -> Iterator[None]:
    """Simulate a crash just before or after the n-th commit and assert that the block raises.

    A commit either writes a journal entry or points a published table at a new directory.
    """
    call_counter = count(1)

    def inject_failure(commit: Callable[..., None]) -> Callable[..., None]:
        def wrapper(*args: object) -> None:
            call_number = next(call_counter)
            if call_number < number or (call_number == number and after):
                commit(*args)
            if call_number >= number:
                raise InterruptedError("stopped for the test")

        return wrapper

    with (
        patch.object(Journal, "commit", inject_failure(Journal.commit)),
        patch.object(
            published, "point_table_at", inject_failure(published.point_table_at)
        ),
        pytest.raises(Exception, match="for the test"),
    ):
        yield


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10)
    return got == wanted


def _to_normalized_arrow(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.schema.names)
