"""Shared helpers for corpus operators: word splitting, document keys, staging and result joins."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    lit,
    regexp_extract_all,
    sort_array,
    transform,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import SQL_DEFAULTS, apply_defaults, new_scratch_path
from tallyhouse.sources.files import scratch_folder

Stage = Callable[[DataFrame], DataFrame]

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_TYPE = "struct<id: long, digest: long>"
MAX_DOC_ID = 2**63 - 1

# Keep Arrow batches small: processing a batch of texts uses many times its size in memory.
ARROW_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def configure_session(spark: SparkSession) -> None:
    """Enable skew handling and small Arrow batches without overriding user settings."""
    apply_defaults(spark, {**SQL_DEFAULTS, **ARROW_DEFAULTS})


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text"), lit(""))


def split_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Build a key that identifies and orders documents, even with duplicate or null ids."""
    return F.struct(
        coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID)).alias("id"),
        xxhash64(text_or_empty()).alias("digest"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return transform(array(value), lambda x: body(x))[0]


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column."""
    temp_col = temp_column_name()
    packed = rows.withColumn(temp_col, struct)
    fields = packed.schema[temp_col].dataType.names
    return packed.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_results(
    rows: DataFrame,
    key: Column,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``results``, matching its first column to ``key``, and add derived columns.

    ``build_columns`` receives the matched row as a struct, which is null if there is no match.
    """
    key_col = temp_column_name()
    match_col = temp_column_name()
    lookup = results.select(
        col(results.columns[0]).alias(key_col), F.struct("*").alias(match_col)
    )
    joined = lookup_join(rows.withColumn(key_col, key), lookup, key_col)
    return joined.withColumns(dict(build_columns(col(match_col)))).drop(
        key_col, match_col
    )


def staged(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet, to survive executor loss, and read them back.

    Upstream shuffle files are cleaned up immediately, so a multi-stage job only needs enough disk
    space for its largest stage.
    """
    spark = rows.sparkSession
    folder = folder or new_scratch_path(spark)
    applied_keys = apply_defaults(spark, SHUFFLE_CLEANUP_CONF)
    try:
        rows.write.parquet(folder)
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def scratch_stages(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like ``staged`` whose output is deleted when the context exits."""
    with scratch_folder(spark) as folder:
        yield lambda rows: staged(rows, f"{folder}/{uuid.uuid4().hex}")


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array per ``doc``.

    Input rows have the columns ``doc``, ``start`` and ``stop`` (exclusive).
    """
    window = Window.partitionBy("doc").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_span = coalesce(col("start") > prev_max_stop, lit(True))
    return (
        spans.withColumn("opening", when(starts_new_span, col("start")))
        .select("doc", F.max("opening").over(window).alias("start"), "stop")
        .groupBy("doc", "start")
        .agg(F.max("stop").alias("stop"))
        .groupBy("doc")
        .agg(sort_array(collect_list(F.struct("start", "stop"))).alias("spans"))
    )


def total(values: Column, func: Callable[[Column], Column]) -> Column:
    """Apply the integer-valued ``func`` to each array element and sum the results."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + func(x))


def total_span_length(spans: Column) -> Column:
    """Return the total length of an array of disjoint spans."""
    return total(spans, lambda span: span["stop"] - span["start"])
