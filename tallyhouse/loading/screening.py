"""Validate and deduplicate CSV records, recording a reason for each rejection."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, expr, format_string, lit

from tallyhouse.functions.sql_text import any_null, case_when, quoted
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.quality.duplicates import repeated_values
from tallyhouse.quality.rules import NULLABLE_COLUMNS, UNIQUE_KEYS, get_value_rules
from tallyhouse.session import materialize, materialize_as_parquet
from tallyhouse.sources.csv_records import LINE_COLUMNS, parse_records
from tallyhouse.sources.schemas import CORE_TABLES, get_primary_key


def validate_records(lines: DataFrame, table: str, today: date) -> DataFrame:
    """Return the typed records of ``table`` with ``outcome`` and ``reason``, both null if valid.

    A record is 'malformed' if it cannot be parsed, and 'invalid' if it lacks a required value or
    violates a value rule. Validation is row by row, so it also works on streaming DataFrames.
    """
    required_cols = [
        name for name in CORE_TABLES[table].names if name not in NULLABLE_COLUMNS
    ]
    violations = {any_null(name): f"{name}: missing" for name in required_cols}
    violations |= {
        rule.broken: f"{rule.column}: {rule.name}"
        for rule in get_value_rules(table, today)
    }
    reason_sql = case_when(
        (condition, quoted(reason)) for condition, reason in violations.items()
    )
    outcome_cases = [
        ("malformed IS NOT NULL", "'malformed'"),
        ("reason IS NOT NULL", "'invalid'"),
    ]
    return (
        parse_records(lines, table)
        .withColumn("reason", coalesce("malformed", expr(reason_sql)))
        .withColumn("outcome", expr(case_when(outcome_cases)))
        .drop("malformed")
    )


@dataclass(frozen=True)
class Screening:
    """A delivery's validated records and the lines that duplicate an earlier valid record's key."""

    records: DataFrame
    repeats: DataFrame

    @classmethod
    def of(cls, lines: DataFrame, tables: Iterable[str], today: date) -> "Screening":
        """Parse and validate the lines of ``tables``, processing each line only once."""
        validated = union_by_name(
            _with_dedup_keys(validate_records(lines, table, today), table)
            for table in tables
        )
        records = materialize_as_parquet(validated, partition_by="entity")
        valid_records = records.filter(col("outcome").isNull())
        duplicates = union_by_name(
            _find_duplicates(valid_records, key) for key in ("row_id", "unique_key")
        )
        duplicate_lines = duplicates.groupBy("line_id").agg(
            F.min("first").alias("first")
        )
        return cls(records, materialize(duplicate_lines))

    def loaded(self, table: str) -> DataFrame:
        """Return the valid, deduplicated rows of ``table`` with their ``line_id``."""
        valid_records = self.records.filter(
            (col("entity") == table) & col("outcome").isNull()
        )
        deduplicated = valid_records.join(self.repeats, "line_id", "left_anti")
        return deduplicated.select(*CORE_TABLES[table].names, "line_id")

    def rejected(self) -> DataFrame:
        """Return the rejected lines with their ``outcome`` and ``reason``."""
        duplicate_labels = {
            "outcome": lit("duplicate"),
            "reason": format_string("repeats a key of line id %d", "first"),
        }
        bad_records = self.records.filter(col("outcome").isNotNull())
        duplicates = self.records.join(self.repeats, "line_id").withColumns(
            duplicate_labels
        )
        return union_by_name([bad_records, duplicates]).select(
            *LINE_COLUMNS, "outcome", "reason"
        )


def _with_dedup_keys(records: DataFrame, table: str) -> DataFrame:
    """Add common key columns so that one aggregation can find the duplicates in every table."""
    key_cols = UNIQUE_KEYS.get(table)
    unique_key = concat_ws(",", *key_cols) if key_cols else lit(None).cast("string")
    return records.withColumns(
        {"row_id": col(get_primary_key(table)), "unique_key": unique_key}
    )


def _find_duplicates(valid_records: DataFrame, key: str) -> DataFrame:
    keyed_records = valid_records.filter(col(key).isNotNull())
    duplicate_keys = repeated_values(
        keyed_records, ["entity", key], F.min("line_id").alias("first")
    )
    matches = lookup_join(keyed_records, duplicate_keys, ["entity", key], "inner")
    return matches.filter(col("line_id") > col("first")).select("line_id", "first")
