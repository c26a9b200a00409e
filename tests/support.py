"""Helpers for writing test tables and comparing Spark results with their SQL definitions."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.definitions import load_sql_definition, prepend_shared_views
from tillroll.sources.schemas import TABLES

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "bigint[]": "array<bigint>",
}


def job_name(job: Callable) -> str:
    """Return the job's name for use as a test ID."""
    return job.__name__


def create_arrow_table(table_name: str, rows: Sequence[Sequence]) -> pa.Table:
    """Build an Arrow table with a source table's schema; dates, times and prices may be strings."""
    schema = to_arrow_schema(TABLES[table_name].schema)
    columns = [
        pa.array([row[index] for row in rows]).cast(field.type)
        for index, field in enumerate(schema)
    ]
    return pa.table(columns, schema=schema)


def create_source_df(
    spark: SparkSession, table_name: str, rows: Sequence[Sequence]
) -> DataFrame:
    """Build a DataFrame from ``rows`` using a source table's schema."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), TABLES[table_name].schema
    )


def append_file(
    source_dir: Path | str, table_name: str, rows: Sequence[Sequence]
) -> None:
    """Atomically append one Parquet file to a table, simulating an upstream write."""
    table_dir = Path(source_dir) / table_name
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(create_arrow_table(table_name, rows), table_dir / ".arriving")
    (table_dir / ".arriving").rename(table_dir / f"part-{file_index:04}.parquet")


def write_tables(source_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write all source tables, leaving those missing from ``tables`` empty."""
    for name in TABLES:
        append_file(source_dir, name, tables.get(name, []))
    return str(source_dir)


def connect_duckdb(location: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``location``."""
    connection = duckdb.connect()
    for name in {
        path.name.removesuffix(".parquet") for path in Path(location).iterdir()
    }:
        files = [
            *Path(location).glob(f"{name}.parquet"),
            *Path(location).glob(f"{name}/*.parquet"),
        ]
        if files:
            connection.read_parquet(list(map(str, files))).create_view(name)
    return connection


def select(location: str, query: str) -> pd.DataFrame:
    """Run SQL over the source tables in ``location`` and the shared views."""
    return connect_duckdb(location).sql(prepend_shared_views(query)).df()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(df.collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Convert rows to tuples and sort them with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def assert_matches_definition(
    actual_df: DataFrame, job: Callable, location: str
) -> None:
    """Assert that the schema and rows match the job's SQL definition run on ``location``."""
    expected = connect_duckdb(location).sql(load_sql_definition(job))
    types = [str(dtype).lower() for dtype in expected.types]
    assert actual_df.dtypes == [
        (column, _SPARK_TYPE_NAMES.get(dtype, dtype))
        for column, dtype in zip(expected.columns, types, strict=True)
    ]
    expected_rows = [
        tuple(map(_comparable, row)) for row in sort_rows(expected.fetchall())
    ]
    assert collect_sorted_rows(actual_df) == expected_rows


def _comparable(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL configuration within a ``with`` block."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows read from files and caches."""
    return sum(stage.inputRecords() for stage in _run_and_get_stages(spark, action))


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle records written."""
    return sum(
        stage.shuffleWriteRecords() for stage in _run_and_get_stages(spark, action)
    )


def _run_and_get_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "measured")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    # Skipped stages may have been evicted from the status store.
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]
