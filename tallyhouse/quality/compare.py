"""Compare flat result sets as multisets of rows, to validate a rewrite or a migration.

Row order, column order, column name case and formatting are ignored; duplicate counts must match.
Columns are aligned by sorting their lower-cased names. Text is trimmed, numbers and numeric text are
rounded to two decimal places, timestamps are truncated to their UTC date, and null equals only null.

Scan partitioning follows the config of the session that reads the data, so read large results in a
session from ``create_small_task_session``.
"""

from collections.abc import Mapping, Sequence
from itertools import chain, zip_longest
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat_ws,
    count_if,
    format_string,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tallyhouse.functions.dates import utc_day
from tallyhouse.functions.money import null_to_zero
from tallyhouse.operators.joins import union_by_name
from tallyhouse.session import create_small_task_session
from tallyhouse.sources.files import Folder
from tallyhouse.sources.store import create_empty_df

NUMERIC_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
WHITESPACE = " \t\r\n"
TIME_TYPES = (DateType, TimestampType, TimestampNTZType)


def _to_date(value: Column, dtype: DataType) -> Column:
    return utc_day(value) if isinstance(dtype, TimestampType) else value.cast("date")


def _normalize_number_or_text(value: Column, dtype: DataType) -> list[Column]:
    """Return ``[number, text]``: a ``decimal(18,2)`` if the value fits, else its canonical text."""
    text = (_to_date(value, dtype) if isinstance(dtype, TIME_TYPES) else value).cast(
        "string"
    )
    if isinstance(dtype, NumericType):
        number = value
    elif isinstance(dtype, StringType):
        text = btrim(text, lit(WHITESPACE))
        number = when(text.rlike(NUMERIC_PATTERN), text)
    else:
        number = lit(None)
    compact_decimal = number.try_cast("decimal(18,2)")
    wide_decimal = number.try_cast("decimal(38,2)")
    return [
        compact_decimal,
        when(compact_decimal.isNull(), coalesce(wide_decimal.cast("string"), text)),
    ]


def _normalize_column(column: StructField, peers: Sequence[DataType]) -> list[Column]:
    """Normalize a column for comparison with the types in ``peers``.

    Return either a single column or a number and text pair.
    """
    name, value = column.name, col(column.name)
    if all(isinstance(dtype, IntegralType) for dtype in peers):
        return [value.cast("bigint").alias(name)]
    if all(isinstance(dtype, TIME_TYPES) for dtype in peers):
        return [_to_date(value, column.dataType).alias(name)]
    number, text = _normalize_number_or_text(value, column.dataType)
    return [number.alias(name), text.alias(f"{name}_text")]


def _get_canonical_column_names(df: DataFrame) -> list[str]:
    """Return ``cell_<i>`` for each column, where i is its index in the sorted lower-cased names."""
    names = df.columns
    sorted_positions = sorted(
        range(len(names)), key=lambda position: names[position].lower()
    )
    return [
        f"cell_{sorted_positions.index(position)}" for position in range(len(names))
    ]


def _create_comparison_session(dfs: Sequence[DataFrame]) -> SparkSession:
    """Create a session that keeps tasks small even when nearly every grouping key is unique."""
    spark = dfs[0].sparkSession
    files = {unquote(path) for df in dfs for path in df.inputFiles()}
    return create_small_task_session(
        spark, sum(Folder(spark, path).size() for path in files)
    )


def _count_normalized_rows(dfs: Sequence[DataFrame]) -> DataFrame:
    """Return each distinct normalized row with ``count_<i>``, its frequency in ``dfs[i]``."""
    aligned_dfs = [df.toDF(*_get_canonical_column_names(df)) for df in dfs]
    aligned_dfs = [
        df.select([f"cell_{position}" for position in range(len(df.columns))])
        for df in aligned_dfs
    ]
    types_by_position = [
        [field.dataType for field in fields if field]
        for fields in zip_longest(*(df.schema for df in aligned_dfs))
    ]
    combined_df = union_by_name(
        df.select(
            lit(index).alias("result"),
            lit(len(df.columns)).alias("width"),
            *chain.from_iterable(map(_normalize_column, df.schema, types_by_position)),
        )
        for index, df in enumerate(aligned_dfs)
    )
    count_exprs = [
        count_if(col("result") == n).alias(f"count_{n}") for n in range(len(dfs))
    ]
    # A union runs in the session of its first DataFrame.
    combined_df = create_empty_df(
        _create_comparison_session(dfs), combined_df.schema
    ).union(combined_df)
    return combined_df.groupBy(combined_df.columns[1:]).agg(*count_exprs)


def diff_columns(expected: DataFrame, actual: DataFrame) -> tuple[list[str], list[str]]:
    """Return the missing and the unexpected column names of ``actual``, lower-cased and sorted."""
    expected_names, actual_names = (
        {name.lower() for name in df.columns} for df in (expected, actual)
    )
    return sorted(expected_names - actual_names), sorted(actual_names - expected_names)


def diff_rows(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the normalized rows whose counts differ between the two DataFrames, with both counts.

    The output uses the column names of ``expected``, or of ``actual`` if that has more columns.
    """
    widest_df = max(expected, actual, key=lambda df: len(df.columns))
    mismatched_df = _count_normalized_rows([expected, actual]).filter(
        col("count_0") != col("count_1")
    )
    value_exprs = [
        (
            f"coalesce(string({name}), {name}_text)"
            if f"{name}_text" in mismatched_df.columns
            else name
        )
        for name in _get_canonical_column_names(widest_df)
    ]
    names = [*widest_df.columns, "expected_count", "actual_count"]
    return mismatched_df.selectExpr(*value_exprs, "count_0", "count_1").toDF(*names)


def compare_results(
    expected: DataFrame, candidates: Mapping[str, DataFrame]
) -> DataFrame:
    """Return a verdict per candidate, with column and row differences and a readable ``message``.

    All candidates are compared in a single aggregation.
    """
    summaries = []
    for index, (name, candidate) in enumerate(candidates.items(), start=1):
        missing, unexpected = diff_columns(expected, candidate)
        count_diff = col(f"count_{index}") - col("count_0")
        summaries.append(
            struct(
                lit(name).alias("candidate"),
                lit(",".join(missing)).alias("missing_columns"),
                lit(",".join(unexpected)).alias("unexpected_columns"),
                null_to_zero(F.sum("count_0")).alias("expected_rows"),
                null_to_zero(F.sum(f"count_{index}")).alias("actual_rows"),
                null_to_zero(F.sum(when(count_diff < 0, -count_diff))).alias(
                    "missing_rows"
                ),
                null_to_zero(F.sum(when(count_diff > 0, count_diff))).alias(
                    "extra_rows"
                ),
            )
        )
    counts_df = _count_normalized_rows([expected, *candidates.values()])
    summary_df = counts_df.agg(array(*summaries).alias("summaries")).select(
        inline("summaries")
    )
    mismatch_message = _build_mismatch_message()
    return summary_df.select(
        "candidate",
        when(mismatch_message == "", "correct").otherwise("wrong").alias("verdict"),
        *summary_df.columns[1:],
        when(mismatch_message == "", "Same columns and rows.")
        .otherwise(mismatch_message)
        .alias("message"),
    )


def _build_mismatch_message() -> Column:
    checks = [
        ("missing_columns", "", "Missing columns: %s."),
        ("unexpected_columns", "", "Unexpected columns: %s."),
        ("missing_rows", 0, "%d expected row(s) are absent."),
        ("extra_rows", 0, "%d row(s) should not be there."),
    ]
    return concat_ws(
        " ",
        *[
            when(col(name) != expected, format_string(template, name))
            for name, expected, template in checks
        ],
    )
