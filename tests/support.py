"""Test helpers for writing small input tables and comparing results."""

import json
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from math import isclose
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statloom.operators.long_groups import CHUNK_ROWS_SETTING
from statloom.sources.tables import TABLE_SCHEMAS

# Simulate large-scale execution on small tables: shuffle joins, many partitions and chunked groups.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
    CHUNK_ROWS_SETTING: "3",
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def to_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_input_tables(input_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to `input_dir` as Parquet. Omitted tables are written empty."""
    input_dir.mkdir(exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow_table(table_name, tables.get(table_name, [])),
            input_dir / f"{table_name}.parquet",
        )
    return str(input_dir)


def save(directory: Path, files: dict[str, str | bytes]) -> str:
    """Write the files with modification times one minute apart to simulate fetch order."""
    for minute, (name, content) in enumerate(files.items()):
        path = directory / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
        os.utime(path, (minute * 60, minute * 60))
    return str(directory)


def landed(input_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{input_dir}/{table_name}.parquet").to_pylist()


def run_sql(input_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_name in TABLE_SCHEMAS:
            connection.sql(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{input_dir}/{table_name}.parquet'"
            )
        return pa.table(connection.sql(sql).arrow())


def to_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two multisets of rows are equal, comparing floats within `tolerance`."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        matches = (
            _values_equal(left, right, tolerance)
            for left, right in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"found {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


@contextmanager
def override_spark_conf(
    spark: SparkSession, changed: Mapping[str, str]
) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_selected_jobs(
    request: pytest.FixtureRequest, run_job: Callable[[str], object]
) -> dict[str, Future]:
    """Concurrently run the jobs given by the `name` parameter of the selected tests that use this fixture.

    Exceptions are captured in each job's future.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_job, name)
            for name in sorted({test.callspec.params["name"] for test in tests})
        }


class Task(NamedTuple):
    scanned_rows: int
    shuffled_rows: int
    written_rows: int
    shuffled_bytes: int


@contextmanager
def record_tasks(spark: SparkSession) -> Iterator[list[Task]]:
    """Yield a list that is populated on exit with event log metrics for the tasks run inside the block."""
    (log_path,) = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob(
        "local-*"
    )
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    tasks: list[Task] = []
    listener_bus.waitUntilEmpty()
    with log_path.open("rb") as log_file:
        log_file.seek(log_path.stat().st_size)
        yield tasks
        listener_bus.waitUntilEmpty()
        for event in (
            json.loads(line)
            for line in log_file
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"')
        ):
            if metrics := event.get("Task Metrics"):
                tasks.append(
                    Task(
                        metrics["Input Metrics"]["Records Read"],
                        metrics["Shuffle Read Metrics"]["Total Records Read"],
                        metrics["Output Metrics"]["Records Written"],
                        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"],
                    )
                )


def _values_equal(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return isclose(left, right, rel_tol=tolerance, abs_tol=tolerance) or (
            left != left and right != right
        )
    return left == right


def _sort_key(row: tuple) -> list[str]:
    return [_format_sort_value(value) for value in row]


def _format_sort_value(value) -> str:
    if isinstance(value, datetime) and value.tzinfo:
        return str(value.astimezone(UTC))
    return f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
