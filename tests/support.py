"""Helpers for building small inputs and comparing results."""

import importlib
import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from trialweave.cli import BATCH_JOBS
from trialweave.operators import joins
from trialweave.session import session_settings
from trialweave.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def get_sample_tables_dir(scale_factor: str) -> str:
    """Return the sample tables directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write one Parquet file with a raw table's schema. Columns that a row omits are null."""
    fields = (field.split() for field in SCHEMAS[table_name].split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    rows = list(rows)
    assert all(set(row) <= set(schema.names) for row in rows)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(directory: Path, **tables: Iterable[Mapping]) -> str:
    """Write all raw tables and return their directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(directory / f"{name}.parquet", name, tables.pop(name, []))
    assert not tables
    return str(directory)


def write_file(
    path: Path, content: str | bytes, modified_at: datetime | None = None
) -> None:
    """Write a file and optionally set its modification time, interpreted as UTC."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    if modified_at is not None:
        epoch_seconds = modified_at.replace(tzinfo=timezone.utc).timestamp()
        os.utime(path, (epoch_seconds, epoch_seconds))


def get_reference_sql(job_name: str) -> str | None:
    """Return the reference SQL for a batch job, or None if it has none."""
    package = BATCH_JOBS[job_name].__module__.removesuffix(".jobs")
    return getattr(importlib.import_module(f"{package}.sql"), job_name.upper(), None)


def run_sql(sql: str, tables: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against a directory of raw tables."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{tables}/{name}.parquet").create_view(name)
    return connection.sql(sql)


def run_jobs_concurrently(
    request: pytest.FixtureRequest, run_job: Callable[[str], object]
) -> dict[str, Future]:
    """Run the selected tests' jobs concurrently, since a single small job leaves cores idle."""
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    job_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


def list_data_files(directory: Path) -> set[str]:
    """List the data files in an output directory. Spark generates new file names on every write."""
    return {str(path) for path in directory.rglob("part-*")}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. This is the final plan if ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the total number of shuffle records written for an already collected DataFrame."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        records_written = metric.get().value() if metric.isDefined() else 0
        return records_written + sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@contextmanager
def large_input_plans(spark: SparkSession) -> Iterator[None]:
    """Force large-input plans on small data: multiple partitions, no broadcasts, salted keys."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "4",
    }
    low_thresholds = mock.patch.multiple(joins, HOT_KEY_ROWS=3, MIN_SEARCHED_BYTES=0)
    with session_settings(spark, settings), low_thresholds:
        yield


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame as a multiset of tuples, optionally selecting ``columns`` first."""
    return to_multiset((df.select(*columns) if columns else df).collect())


def to_multiset(rows: Iterable[Iterable]) -> Counter:
    """Convert rows to a multiset of tuples."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def assert_matches_sql(df: DataFrame, sql: str, tables: str) -> None:
    """Assert that column names, types and rows match the SQL result, within float tolerance."""
    expected = run_sql(sql, tables)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))

    actual_rows = collect_multiset(df)
    expected_rows = to_multiset(expected.fetchall())
    assert expected_rows, "An empty result proves nothing"
    extra = sorted((actual_rows - expected_rows).elements(), key=_non_float_sort_key)
    missing = sorted((expected_rows - actual_rows).elements(), key=_non_float_sort_key)
    diff_message = (
        f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} lacking: {missing[:3]}"
    )
    assert len(extra) == len(missing), diff_message
    for actual_row, expected_row in zip(extra, missing):
        assert all(
            map(_values_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
