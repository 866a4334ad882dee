"""Helpers for comparing Spark results with DuckDB and writing small test tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lapsebook.sources.schemas import SOURCES
from tests.definitions import render_definition

SCHEMAS = {
    **{source.name: source.raw_schema for source in SOURCES},
    **{source.feed: source.feed_schema for source in SOURCES},
    "raw_refunds": (
        "refund_id bigint, payment_id bigint, refund_ts string, refund_type string,"
        " amount_usd string"
    ),
    "export_lines": (
        "line_id bigint, source_name string, file_name string, line_no bigint, line_text string"
    ),
}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


@contextmanager
def session_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def write_rows(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write rows to a single Parquet file using the table's declared schema."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema([(name, ARROW_TYPES[sql_type]) for name, sql_type in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all tables to a data directory and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def run_definition(data_dir: str, name: str, **parameters: str) -> pd.DataFrame:
    """Run a SQL definition in DuckDB and return the result as a pandas DataFrame."""
    return connect_duckdb(data_dir).sql(render_definition(name, **parameters)).df()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that schema and rows match the SQL result, ignoring row order and float rounding."""
    connection = connect_duckdb(data_dir)
    connection.register("found", df.toArrow())
    connection.execute(f"CREATE TABLE expected AS {sql}")
    actual_schema, expected_schema = (
        [row[:2] for row in connection.sql(f"DESCRIBE {table_name}").fetchall()]
        for table_name in ("found", "expected")
    )
    assert actual_schema == expected_schema, (actual_schema, expected_schema)

    double_columns = [name for name, sql_type in actual_schema if sql_type == "DOUBLE"]
    exact_columns = [name for name, _ in actual_schema if name not in double_columns]
    keys = ", ".join(exact_columns)
    row_number_sql = f"row_number() OVER (PARTITION BY {keys} ORDER BY {', '.join(double_columns) or keys})"
    join_condition = " AND ".join(
        f"f.{name} IS NOT DISTINCT FROM e.{name}" for name in [*exact_columns, "place"]
    )
    mismatch_conditions = ["f.place IS NULL", "e.place IS NULL"] + [
        f"(f.{name} IS NULL) <> (e.{name} IS NULL)"
        f" OR abs(f.{name} - e.{name}) > 1e-8 + 1e-10 * abs(e.{name})"
        for name in double_columns
    ]
    mismatches = connection.sql(
        f"SELECT f::VARCHAR, e::VARCHAR FROM (SELECT *, {row_number_sql} AS place FROM found) f"
        f" FULL JOIN (SELECT *, {row_number_sql} AS place FROM expected) e ON {join_condition}"
        f" WHERE {' OR '.join(mismatch_conditions)} LIMIT 4"
    ).fetchall()
    assert not mismatches, mismatches


def assert_matches_definition(
    df: DataFrame, data_dir: str, name: str, **parameters: str
) -> None:
    assert_matches_sql(df, data_dir, render_definition(name, **parameters))


def collect_multiset(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, casting decimal columns to double."""
    decimal_columns = [
        name for name, sql_type in df.dtypes if sql_type.startswith("decimal")
    ]
    cast_df = df.withColumns(
        {name: df[name].cast("double") for name in decimal_columns}
    )
    return cast_df.toArrow().to_pandas()
