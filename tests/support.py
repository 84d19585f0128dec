"""Shared test helpers for building input tables and comparing results with reference SQL."""

import math
import os
from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tillflow.plans.catalog import QUERIES
from tillflow.schemas import INPUT_SCHEMAS

START_MS = 1_704_067_200_000


def data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def epoch_ms_at(seconds: float) -> int:
    """Convert an offset in seconds from 2024-01-01 UTC to epoch milliseconds."""
    return START_MS + round(seconds * 1000)


def timestamp_at(seconds: float) -> datetime:
    """Convert an offset in seconds from 2024-01-01 UTC to a timestamp with microsecond precision."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def make_input_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input schema. Omitted columns are null. Requires an active SparkSession."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table_name]))
    )


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame with the named input schema. Omitted columns are null."""
    return spark.createDataFrame(make_input_table(table_name, rows))


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame with any DDL schema via Arrow, avoiding the Python workers that a list would require."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_session_with_conf(
    spark: SparkSession, settings: dict[str, object]
) -> SparkSession:
    """Create a separate session with the given config overrides."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def append_input_files(input_dir: Path, **tables: Iterable[dict]) -> str:
    """Append one Parquet file to each named input table and return the input directory."""
    for name, rows in tables.items():
        (input_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        staging_path = input_dir / f"{uuid4().hex}.parquet"
        pq.write_table(make_input_table(name, rows), staging_path)
        staging_path.rename(input_dir / f"{name}.parquet" / staging_path.name)
    return str(input_dir)


def connect_duckdb(
    input_dir: str, tables: Iterable[str] = INPUT_SCHEMAS
) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the directory's input tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = Path(input_dir) / f"{name}.parquet"
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
    return connection


def queries_with_sql() -> dict[str, tuple[Callable[..., DataFrame], str]]:
    """Return ``(query, SQL)`` by name for catalog queries with a matching statement in a sibling ``*_sql`` module."""
    queries = {}
    for name, query in QUERIES.items():
        sql_module_name = f"{query.__module__}_sql"
        if find_spec(sql_module_name) and (
            statement := getattr(import_module(sql_module_name), name.upper(), None)
        ):
            queries[name] = (query, statement)
    return queries


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _values_equal(value: object) -> str:
    if isinstance(value, tuple):
        return f"({','.join(map(_values_equal, value))})"
    return "" if isinstance(value, float) else repr(value)


def _equal(left: object, right: object) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12)
    return left == right


def collect_sorted_rows(result: DataFrame | Iterable) -> list[tuple]:
    """Collect rows as nested tuples, sorted for comparison."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(map(_normalize_value, rows), key=_values_equal)


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicate counts, ignoring order."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    if not _equal(tuple(actual), tuple(expected)):
        extra = list(set(actual) - set(expected))[:3]
        missing = list(set(expected) - set(actual))[:3]
        raise AssertionError(
            f"{len(actual)} rows for {len(expected)}; unexpected {extra}; missing {missing}"
        )


def assert_matches_sql(df: DataFrame, statement: str, input_dir: str) -> int:
    """Assert that the DataFrame's schema and rows match the SQL result in DuckDB. Return the row count."""
    expected = connect_duckdb(input_dir).sql(statement).to_arrow_table()
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    assert_rows_equal(df, expected.to_pylist())
    return expected.num_rows


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
