"""Test helpers for building small inputs and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dawnpost import scratch
from dawnpost.sources.folders import HadoopDirectory
from dawnpost.sources.schemas import TABLE_SCHEMAS

# Minimal input tables: user 1, in the UTC time zone, with one calendar subscription.
ONE_USER = {
    "users": [(1, None, None, "Home")],
    "locations": [(1, "Home", 1, None, None, "UTC")],
    "subscriptions": [(1, "Main", 0)],
    "calendars": [(1, "c", "Main", 0)],
}

_SQL_TYPES = {"varchar": "string", "timestamp": "timestamp_ntz"}


@contextmanager
def settings(spark, changed: dict[str, str]):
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


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(path_end: str, after: int = 0):
    """Simulate a crash between the data write and its commit marker, after `after` table commits."""
    original_create = HadoopDirectory.create
    markers = []

    def create_or_crash(directory, name, content):
        if directory.path.endswith(path_end):
            markers.append(name)
            if len(markers) > after:
                raise SimulatedCrash(directory.path)
        original_create(directory, name, content)

    with patch.object(HadoopDirectory, "create", create_or_crash):
        yield


def get_query_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def staged_frames():
    """Yield a list that captures every DataFrame staged within the block."""
    original_stage, staged_dfs = scratch.stage, []

    def spy_stage(*args, **kwargs):
        staged_dfs.append(df := original_stage(*args, **kwargs))
        return df

    with patch.object(scratch, "stage", spy_stage):
        yield staged_dfs


def evaluate_column_function(spark, function, value_type: str, values: list) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = spark.createDataFrame(enumerate(values), f"n long, value {value_type}")
    return [row[0] for row in df.sort("n").select(function(col("value"))).collect()]


def create_arrow_table(name: str, rows) -> pa.Table:
    """Build an Arrow input table from dicts or tuples. Tuples may omit trailing values."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_input_df(spark, name: str, rows) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(name, rows).to_pylist(), TABLE_SCHEMAS[name]
    )


def write_tables(data_dir: Path, **tables) -> str:
    """Write the input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _normalize_value(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value * (1 + 1e-12):.9g}")
    return value


def assert_same_rows(actual, expected) -> None:
    actual = Counter(tuple(map(_normalize_value, row)) for row in actual)
    expected = Counter(tuple(map(_normalize_value, row)) for row in expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not extra and not missing
    ), f"extra {extra[:3]!r:.900}, missing {missing[:3]!r:.900}"


def assert_results_equal(result: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that the Spark and DuckDB results have the same columns, types and rows."""
    types = [
        _SQL_TYPES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, types))
    assert_same_rows(result.collect(), expected.fetchall())
