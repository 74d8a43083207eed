"""Helpers for comparing job output with expected rows or SQL query results."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
        return connection.sql(sql).to_arrow_table()


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def to_multiset(rows: DataFrame | pa.Table | Iterable[dict | tuple]) -> Counter:
    """Convert rows to a multiset of tuples, rounding floats to nine significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    tuples = (row.values() if isinstance(row, dict) else row for row in rows)
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in tuples
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows with the same counts, ignoring order."""
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    missing = list(expected_counts - actual_counts)
    unexpected = list(actual_counts - expected_counts)
    assert (
        not missing and not unexpected
    ), f"missing {missing[:5]}, surplus {unexpected[:5]}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


# Force large-input code paths on small tables: multiple partitions, shuffle joins and split groups.
LARGE_INPUT_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.tallyhouse.maxRowsPerGroup": "12",
}


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Execute ``df`` and return the input column names of each shuffle in its final plan."""
    df.collect()
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    exchange_ids = re.findall(
        r" Exchange \((\d+)\)", plan.partition("== Initial Plan ==")[0]
    )
    inputs_by_id = dict(re.findall(r"\((\d+)\) Exchange\nInput \[\d+\]: (.*)", plan))
    return [
        set(re.findall(r"(\w+)#\d", inputs_by_id[exchange_id]))
        for exchange_id in exchange_ids
    ]
