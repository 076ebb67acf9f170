"""Helpers for building small tables and for comparing Spark results with DuckDB's."""

import csv
import io
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sluiceway.sources.filesystem import FileSystem
from sluiceway.sources.warehouse import CAR_COLUMNS, TABLE_SCHEMAS, get_table_path


def sample_dir(name: str) -> str:
    """Return the path of a sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def make_timestamp(seconds: float = 0, days: int = 0) -> datetime:
    """Return a timestamp at the given offset from 2024-01-20 00:00 UTC."""
    return datetime(2024, 1, 20, tzinfo=UTC) + timedelta(days=days, seconds=seconds)


def make_car(**overrides: str | None) -> tuple:
    """Build a valid used-car listing, with optional column overrides."""
    defaults = {
        "car_model_year": "2020",
        "mileage": "100",
        "price": "5000",
        "condition": "Used",
    }
    return tuple((defaults | overrides).get(name, "any") for name in CAR_COLUMNS.names)


def make_attempt(
    task_id: str,
    state: str,
    run: float = 0,
    started: float = 0,
    ended: float | None = None,
    logged: float = 0,
    **overrides,
) -> dict:
    """Build a first task attempt in the "hourly" DAG. Times are offsets in seconds, as in ``make_timestamp``."""
    offsets = {
        "execution_date": run,
        "started_at": started,
        "ended_at": ended,
        "logged_at": logged,
    }
    defaults = {
        "dag_id": "hourly",
        "task_id": task_id,
        "try_number": 1,
        "run_type": "scheduled",
        "state": state,
    }
    return (
        defaults
        | {
            name: make_timestamp(seconds)
            for name, seconds in offsets.items()
            if seconds is not None
        }
        | overrides
    )


def _to_arrow_table(rows: Iterable[Sequence | dict], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_parquet(
    path: Path | str, rows: Iterable[Sequence | dict], schema: StructType
) -> None:
    """Write rows as one Parquet file."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_tables(folder: Path, **rows: Iterable[Sequence | dict]) -> str:
    """Write every warehouse table under ``folder`` and return its path. Unspecified tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(get_table_path(str(folder), name), rows.get(name, []), schema)
    return str(folder)


def write_csv_file(path: Path, header: Sequence[str], rows: Iterable[Sequence]) -> str:
    """Write a CSV file with a header and CRLF line endings, as an external tool would."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *rows])
    return str(path)


def read_csv_rows(folder: Path, header: Sequence[str]) -> list[list[str]]:
    """Read a CSV directory's data rows without Spark, in file name order. Every file must start with ``header``."""
    contents = [path.read_bytes().decode() for path in sorted(folder.glob("*.csv"))]
    parsed_files = [
        list(csv.reader(io.StringIO(content, newline=""))) for content in contents
    ]
    assert parsed_files and all(rows[0] == list(header) for rows in parsed_files)
    return [row for rows in parsed_files for row in rows[1:]]


def _to_tuples(arrow_table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with exact values before floats, so floating-point error cannot change the order."""
    exact_values = [
        (value is not None, value)
        for value in row
        if not isinstance(value, float | None)
    ]
    rounded_floats = [
        f"{value + 0.0:.9g}" if value is not None else ""
        for value in row
        if isinstance(value, float | None)
    ]
    return [value is None for value in row], exact_values, rounded_floats


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples with UTC timestamps. Rows containing nulls sort last."""
    return sorted(_to_tuples(df.toArrow()), key=_sort_key)


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{get_table_path(data_dir, name)}')"
            )
        return connection.sql(sql).to_arrow_table()


def query_duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query and return its rows in the same order as ``collect_sorted_rows``."""
    return sorted(_to_tuples(query_duckdb(data_dir, sql)), key=_sort_key)


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that the DataFrame matches the query's column names, types and rows, and return its row count."""
    actual = df.toArrow()
    expected = query_duckdb(data_dir, sql)
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        *[sorted(_to_tuples(result), key=_sort_key) for result in (actual, expected)]
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    return actual.num_rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stopped_before(version_folder: str) -> Iterator[None]:
    """Simulate a job crash after a version's files are written but before the version is committed."""
    original_create_json = FileSystem.create_json

    def create_json_or_fail(fs: FileSystem, path: str, content: Any) -> None:
        if f"{version_folder}/" in path:
            raise InterruptedError("stopped on purpose")
        original_create_json(fs, path, content)

    with patch.object(FileSystem, "create_json", create_json_or_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


# Disable broadcast joins and partition coalescing so small tables get the same plans as large ones.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
