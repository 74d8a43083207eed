"""Exact row numbers, ranks and running aggregates over groups of any size.

A window function processes each group in a single task, or the whole table if it is unpartitioned.
These operators use range partitioning instead, so a large group spans many tasks. Each task handles
its own partition, and one summary row per partition and group carries state across the boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
)

from tallyhouse.functions.money import null_to_zero
from tallyhouse.operators.joins import Keys, to_key_list, lookup_join
from tallyhouse.session import materialize

Order = Sequence[Column | str]

RANGE_COLUMN = "_range"
SLOT_COLUMN = "_slot"

# Maximum number of series values that one row explodes into without a shuffle.
SERIES_BLOCK_SIZE = 10_000


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` whose partial results can be merged with ``combine``."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a running sum of ``value``. An empty window frame sums to 0."""
    return RunningAggregate(
        value, F.sum, lambda prefix, local: null_to_zero(prefix) + null_to_zero(local)
    )


def running_min(value: Column | str) -> RunningAggregate:
    """Define a running minimum of ``value``, ignoring nulls."""
    return RunningAggregate(value, F.min, least)


def running_max(value: Column | str) -> RunningAggregate:
    """Define a running maximum of ``value``, ignoring nulls."""
    return RunningAggregate(value, F.max, greatest)


def with_row_number(
    df: DataFrame,
    order: Order,
    output_col: str,
    by: Keys = (),
    total: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per group, and the group size in column ``total`` if given.

    ``order`` must have no ties, and the ``by`` columns must not be null.
    """
    by = to_key_list(by)
    # Range boundaries are sampled, so materialize to make both reads see the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*by, *order)
        .sortWithinPartitions(*by, *order)
        .withColumns(
            {
                RANGE_COLUMN: spark_partition_id(),
                SLOT_COLUMN: monotonically_increasing_id(),
            }
        )
    )
    group_window = Window.partitionBy(*by).orderBy(RANGE_COLUMN)
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(RANGE_COLUMN, *by)
        .agg(count("*").alias("_rows"), F.max(SLOT_COLUMN).alias("_last_slot"))
        .select(
            RANGE_COLUMN,
            *by,
            (F.sum("_rows").over(group_window) - col("_last_slot")).alias("_shift"),
            F.sum("_rows").over(unbounded_window).alias("_total"),
        )
    )
    # Without groups there is only one offset per partition, so broadcasting is safe at any scale.
    joined = partitioned.join(
        offsets if by else broadcast(offsets), [RANGE_COLUMN, *by]
    )
    new_cols = [(col(SLOT_COLUMN) + col("_shift")).alias(output_col)]
    if total:
        new_cols.append(col("_total").alias(total))
    return joined.select(*df.columns, *new_cols)


def with_running(
    df: DataFrame,
    order: Order,
    aggregates: Mapping[str, RunningAggregate],
    by: Keys = (),
    include_current: bool = True,
) -> DataFrame:
    """Add a column for each running aggregate per group, optionally including the current row.

    ``order`` must have no ties, and the ``by`` columns must not be null.
    """
    by = to_key_list(by)
    partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumn(
            RANGE_COLUMN, spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*by).orderBy(RANGE_COLUMN)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    partial_aggs = partitioned.groupBy(RANGE_COLUMN, *by).agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
    )
    # Only one group can span each partition boundary, so this has at most one row per partition.
    prefix_aggs = partial_aggs.select(
        RANGE_COLUMN,
        *by,
        (row_number().over(group_window) > 1).alias("_continued"),
        *[
            agg.aggregate(name).over(preceding_window).alias(name)
            for name, agg in aggregates.items()
        ],
    ).filter("_continued")
    local_window = (
        Window.partitionBy(RANGE_COLUMN, *by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    return partitioned.join(broadcast(prefix_aggs), [RANGE_COLUMN, *by], "left").select(
        *df.columns,
        *[
            agg.combine(col(name), agg.aggregate(agg.value).over(local_window)).alias(
                name
            )
            for name, agg in aggregates.items()
        ],
    )


def with_ranks(
    df: DataFrame, value_col: str, by: Keys = (), descending: bool = False
) -> DataFrame:
    """Add SQL ``rank`` and ``dense_rank`` columns, ordered by the non-null ``value_col``.

    Ties are aggregated before sorting, so even a very frequent value is sorted as a single row.
    ``df`` is read twice; materialize it first if it is expensive.
    """
    keys = [*to_key_list(by), value_col]
    ranked_values = with_running(
        df.groupBy(keys).agg(count("*").alias("_ties")),
        [desc(value_col) if descending else asc(value_col)],
        {"_reached": running_sum("_ties"), "dense_rank": running_sum(lit(1))},
        by,
    )
    rank = (col("_reached") - col("_ties") + 1).alias("rank")
    return lookup_join(
        df, ranked_values.select(*keys, rank, "dense_rank"), keys, "inner"
    )


def top_n(df: DataFrame, order: Order, n: int, rank_col: str = "place") -> DataFrame:
    """Return the top ``n`` rows, numbered in ``rank_col``. Each task emits at most ``n`` rows."""
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.withColumn(rank_col, row_number().over(Window.orderBy(*order)))


def top_n_per_group(
    df: DataFrame, by: Keys, order: Order, n: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered in ``rank_col``.

    Spark applies the row number limit both before and after the shuffle, so even a skewed group
    shuffles at most ``n`` rows per task.
    """
    window = Window.partitionBy(*to_key_list(by)).orderBy(*order)
    return df.withColumn(rank_col, row_number().over(window)).filter(col(rank_col) <= n)


def get_page(df: DataFrame, order: Order, page: int, page_size: int) -> DataFrame:
    """Return the given 1-based page. Intended for early pages, which run as a top-k query."""
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size count from 1.")
    return df.orderBy(*order).offset((page - 1) * page_size).limit(page_size)


def explode_series(df: DataFrame, end: Column, output_col: str) -> DataFrame:
    """Explode each row into one row per integer from 1 through ``end``, stored in ``output_col``.

    Long series are first split into blocks, which are rebalanced across tasks.
    """
    block_start = col("_first")
    blocks = (
        df.withColumn("_last", end)
        .filter(col("_last") >= 1)
        .withColumn(
            "_first", explode(sequence(lit(1), "_last", lit(SERIES_BLOCK_SIZE)))
        )
        .hint("rebalance")
    )
    block_values = sequence(
        block_start, least(block_start + SERIES_BLOCK_SIZE - 1, "_last")
    )
    return blocks.select(*df.columns, explode(block_values).alias(output_col))
