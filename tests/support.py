"""Test helpers for building small logs and comparing Spark results with DuckDB."""

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logtally.sources.records import RECORD_SCHEMA, create_small_df

START = datetime(2024, 3, 1, tzinfo=UTC)


def record(offset, value, key=None, partition=0, time=None, topic="topic") -> dict:
    """Build a log record. By default, consecutive offsets are timestamped one second apart."""
    return {
        "msg_key": key,
        "msg_value": value,
        "topic": topic,
        "partition_no": partition,
        "log_offset": offset,
        "msg_ts": time or START + timedelta(seconds=offset % 1_000_000),
    }


def make_transaction_payload(amount, time="2024-03-01T00:00:00Z") -> str:
    """Build a transaction's JSON payload in the format producers write."""
    return f'{{"name":"someone","amount":{amount},"time":"{time}"}}'


def create_records_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from log records."""
    return create_small_df(spark, list(records), RECORD_SCHEMA)


def write_rows(path: Path, rows: Sequence[dict], schema: str = RECORD_SCHEMA) -> None:
    """Atomically write rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema), temp_path)
    temp_path.rename(path)


def write_stream_file(
    source_dir: Path, *records: dict, schema: str = RECORD_SCHEMA
) -> None:
    """Write records to a new Parquet file in a streaming source directory."""
    write_rows(source_dir / f"{uuid4().hex}.parquet", records, schema)


def read_records(archive_dir: str, log_name: str) -> list[dict]:
    """Return the deduplicated records of an archived log."""
    rows = pq.read_table(f"{archive_dir}/{log_name}.parquet").to_pylist()
    return list({tuple(row.values()): row for row in rows}.values())


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all rows as tuples, sorted nulls first, with timestamps in UTC."""
    table = _sort_table((df.select(*columns) if columns else df).toArrow())
    return list(zip(*(column.to_pylist() for column in table.columns)))


def connect(archive_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each archive table registered as a view."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in Path(archive_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, archive_dir: Path | str) -> None:
    """Assert that a DataFrame's schema and rows match a DuckDB query over an archive."""
    with connect(archive_dir) as connection:
        expected = _sort_table(_cast_to_utc(connection.sql(sql).to_arrow_table()))
    actual = _sort_table(_cast_to_utc(df.toArrow()))
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in expected.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(expected_col.type):
            assert actual_col.to_pylist() == pytest.approx(
                expected_col.to_pylist(), rel=1e-9, abs=1e-6
            ), name
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def _cast_to_utc(table: pa.Table) -> pa.Table:
    utc_timestamp_type = pa.timestamp("us", "UTC")
    types = [
        utc_timestamp_type if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def _sort_table(table: pa.Table) -> pa.Table:
    sort_keys = [
        (field.name, "ascending")
        for field in table.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_nested(field.type)
    ]
    return table.sort_by(sort_keys, null_placement="at_start") if sort_keys else table
