"""Helpers for writing and reading small Parquet tables without Spark."""

import os
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.schemas import CORE_TABLES, INPUT_TABLES, SCHEMAS

START_TIME = datetime(2025, 7, 1, tzinfo=UTC)


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for ``scale``. Skip the test if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def hours_after_start(hours: float) -> datetime:
    """Return ``START_TIME`` plus the given number of hours."""
    return START_TIME + timedelta(hours=hours)


def make_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def append_table_file(
    folder: Path | str, table: str, rows: Iterable[dict | tuple]
) -> None:
    """Append one Parquet file to a table.

    Each row is a tuple in column order or a dict in which omitted columns are null.
    """
    schema = to_arrow_schema(SCHEMAS[table])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def write_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all core and input tables (empty unless rows are given) and return the folder path."""
    for table in (*CORE_TABLES, *INPUT_TABLES):
        append_table_file(folder, table, tables.get(table, []))
    return str(folder)


def read_table(folder: Path | str, table: str) -> list[dict]:
    """Read a Parquet table from a plain directory as a list of dicts."""
    return pq.read_table(Path(folder) / f"{table}.parquet").to_pylist()


def make_requests(*requests: tuple[str, dict]) -> list[dict]:
    """Build request rows from (type, arguments) pairs, one hour apart with IDs starting at 1."""
    return [
        {
            "request_id": request_id,
            "requested_at": hours_after_start(request_id),
            "request_type": request_type,
            **arguments,
        }
        for request_id, (request_type, arguments) in enumerate(requests, start=1)
    ]
