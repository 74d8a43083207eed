"""Skew-aware joins that let Spark split hot keys across tasks."""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
)

from tallyhouse.functions.logic import integer_divide
from tallyhouse.functions.sql_text import quoted
from tallyhouse.session import get_bucket_key, materialize, get_max_rows_per_group

Keys = str | Sequence[str]

MAX_BROADCAST_ROWS = 100_000
MAX_GRID_CELLS = 100_000

# Keys within about one Parquet page of each other do not benefit from separate range predicates.
MAX_KEY_RANGES = 64
KEY_BLOCK_BITS = 14


def to_key_list(keys: Keys) -> list[str]:
    """Normalize one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Keys, how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to the per-key values in ``lookup_df``.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly
    from a shuffle. A side that was just grouped or joined by the same key does not, so the hot key
    would end up in one task. Wrapping its key in an identity expression forces a separate shuffle,
    which also lets Spark measure that side and broadcast it if it is small. This is skipped for the
    session's bucket key, which is known not to be skewed.
    """
    keys = to_key_list(keys)
    if keys != [get_bucket_key(df.sparkSession)]:
        lookup_df = lookup_df.withColumns({key: greatest(key, key) for key in keys})
    return df.join(lookup_df, keys, how)


def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys whose row count exceeds the limit for a single task."""
    key_counts = df.groupBy(key).count()
    return key_counts.filter(
        col("count") > get_max_rows_per_group(df.sparkSession)
    ).select(key)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if its row count is small enough."""
    df = materialize(df)
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def as_build_side(df: DataFrame) -> DataFrame:
    """Like ``broadcast_if_small``, but fall back to a shuffle hash join to avoid sorting."""
    df = materialize(df)
    return df.hint("broadcast" if df.count() <= MAX_BROADCAST_ROWS else "shuffle_hash")


def key_range_filter(batch_df: DataFrame, key: str) -> Column:
    """Build a predicate on ``key`` from a few ranges that cover all keys in ``batch_df``.

    Ids increase over time, so the predicate lets a large table scan skip most files and row groups.
    The ranges exclude wide gaps, so a single old id does not force a scan of all later history.
    """
    bounds = [F.min(key).alias("low"), F.max(key).alias("high")]
    min_key, max_key = batch_df.agg(*bounds).first()
    if min_key is None:
        return lit(False)
    block_bits = max(
        ((max_key - min_key) // MAX_KEY_RANGES).bit_length(), KEY_BLOCK_BITS
    )
    ranges = [(min_key, max_key)]
    if max_key - min_key >= 1 << KEY_BLOCK_BITS:
        blocks = (
            batch_df.filter(col(key).isNotNull())
            .groupBy(shiftright(key, block_bits))
            .agg(*bounds)
        )
        ranges = blocks.select("low", "high").collect()
    return expr(" OR ".join(f"{key} BETWEEN {low} AND {high}" for low, high in ranges))


def join_child_tables(
    parents: DataFrame | Sequence[DataFrame],
    key: str,
    children: Mapping[str, DataFrame],
    num_partitions: int | None = None,
) -> DataFrame:
    """Left join ``parents``, unique by ``key``, to ``children``, a map of id column name to table.

    Each parent yields the cross product of its children, so a few thousand rows can become
    billions. A parent with too many combinations for one task is salted using a grid with one axis
    per child table. Each child row is hashed to a salt on its own axis and replicated along the
    others, so each cell joins independently. If no parent needs salting, the joins use ``key``
    alone and tables bucketed by it are not shuffled.

    The parent columns may be split across several DataFrames, which are joined in the same shuffle
    as the children. Each parent must appear in all of them. A task then holds its partition of them
    in memory, so scale ``num_partitions`` with the input size.
    """
    first_part, *other_parts = [parents] if isinstance(parents, DataFrame) else parents
    salt_grids = broadcast_if_small(_build_salt_grids(key, children))
    if salt_grids.isEmpty():
        joined = _hash_join_parts(first_part, other_parts, [key], num_partitions)
        for child_df in children.values():
            joined = joined.join(child_df.hint("merge"), key, "left")
        return joined
    axis_sizes = {id_col: col(f"_{id_col}_places") for id_col in children}

    def salt_rows(
        df: DataFrame, axis_size: Column, stride: Column, salt: Column
    ) -> DataFrame:
        replica = col("_copy")
        num_replicas = integer_divide(col("_cells"), axis_size)
        cell = (
            integer_divide(replica, stride) * axis_size + salt
        ) * stride + replica % stride
        return (
            df.join(salt_grids, key, "left")
            .withColumn("_copy", explode_outer(sequence(lit(0), num_replicas - 1)))
            .withColumn("_cell", coalesce(cell, lit(0)))
        )

    one = lit(1)
    count_cols = [f"_{id_col}_rows" for id_col in children]
    first_part = salt_rows(first_part, one, one, lit(0)).select(
        *first_part.columns, "_cell", *count_cols
    )
    other_parts = [
        salt_rows(part, one, one, lit(0)).select(*part.columns, "_cell")
        for part in other_parts
    ]
    joined = _hash_join_parts(first_part, other_parts, [key, "_cell"], num_partitions)
    stride = one
    for (id_col, child_df), count_col in zip(children.items(), count_cols):
        salted = salt_rows(
            child_df,
            axis_sizes[id_col],
            stride,
            pmod(F.hash(id_col), axis_sizes[id_col]),
        )
        salted = salted.select(*child_df.columns, "_cell").hint("merge")
        # A cell can be empty even if the parent has children; keep nulls only if it has none.
        is_valid = col(id_col).isNotNull() | (coalesce(count_col, lit(0)) == 0)
        joined = joined.join(salted, [key, "_cell"], "left").filter(is_valid)
        stride *= axis_sizes[id_col]
    return joined.drop("_cell", *count_cols)


def _hash_join_parts(
    first_part: DataFrame,
    other_parts: Sequence[DataFrame],
    keys: list[str],
    num_partitions: int | None,
) -> DataFrame:
    """Join DataFrames unique by ``keys``. There is no skew, so use shuffle hash joins."""
    joined = (
        first_part.repartition(num_partitions, *keys)
        if other_parts and num_partitions
        else first_part
    )
    for part in other_parts:
        joined = joined.join(part.hint("shuffle_hash"), keys)
    return joined


def _build_salt_grids(key: str, children: Mapping[str, DataFrame]) -> DataFrame:
    """Compute per-table row counts and axis sizes, and the cell count, for high-fan-out keys."""
    # A union preserves the bucketing of its inputs only if the key is not qualified by a view name.
    unqualified_key = col(key).alias(key)
    child_keys = union_by_name(
        df.select(unqualified_key, lit(id_col).alias("table"))
        for id_col, df in children.items()
    )
    counts = {
        id_col: count_if(col("table") == id_col).alias(f"_{id_col}_rows")
        for id_col in children
    }
    sizes = {id_col: greatest(f"_{id_col}_rows", lit(1)) for id_col in children}
    num_tasks = math.prod(sizes.values(), start=lit(1.0)) / get_max_rows_per_group(
        child_keys.sparkSession
    )
    target_cells = least(num_tasks, lit(MAX_GRID_CELLS))
    grids = (
        child_keys.groupBy(key)
        .agg(*counts.values())
        .filter(num_tasks > 1)
        .withColumn("_cells", lit(1))
    )
    for id_col, size in sizes.items():
        axis_size = least(size, ceil(target_cells / col("_cells")))
        grids = grids.withColumns(
            {f"_{id_col}_places": axis_size, "_cells": col("_cells") * axis_size}
        )
    return grids


def skewed_left_join(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    parent_keys: DataFrame | None = None,
) -> DataFrame:
    """Left join ``parents`` to ``children`` that may be heavily skewed on ``key``.

    Spark cannot split a hot key on the nullable side of an outer join, so each key without children
    is padded with a null child row and an inner join is used instead. Pass ``parent_keys`` if
    ``parents`` has duplicate keys. It must list each parent key once and may contain extra keys.
    """
    keys = (parents if parent_keys is None else parent_keys).select(key)
    padded = union_by_name([children, anti_join(keys, children, key)])
    return lookup_join(padded, parents, key, "inner")


def semi_join(df: DataFrame, other: DataFrame, keys: Keys) -> DataFrame:
    """Return the rows whose key exists in ``other``, which may contain duplicate keys."""
    return lookup_join(
        df, other.select(to_key_list(keys)).distinct(), keys, "left_semi"
    )


def anti_join(df: DataFrame, other: DataFrame, keys: Keys) -> DataFrame:
    """Return the rows whose key does not exist in ``other``. Null keys never match."""
    return lookup_join(
        df, other.select(to_key_list(keys)).distinct(), keys, "left_anti"
    )


def bitmap_anti_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Anti join two large tables on an integer key that almost always has a match.

    Both sides are compressed to one bit per id, in 64-bit words, before the shuffle. Only words
    with an unmatched id are joined back, so neither table is sorted or held in task memory. If
    ``key`` is the bucket key, this falls back to ``anti_join``: bucketing scatters the ids of a
    word, and bucketed tables join without a shuffle anyway.
    """
    if key == get_bucket_key(df.sparkSession):
        return anti_join(df, other, key).select(df.columns)
    word_index = f"shiftright({key}, 6)"
    bit_mask = f"shiftleft(1L, int({key} & 63))"
    left_bits = df.selectExpr(
        f"{word_index} AS _word", f"{bit_mask} AS named", "0L AS known"
    )
    right_bits = other.selectExpr(
        f"{word_index} AS _word", "0L AS named", f"{bit_mask} AS known"
    )
    unmatched_mask = expr("bit_or(named) & ~bit_or(known) AS _unknown")
    unmatched_words = (
        left_bits.union(right_bits)
        .groupBy("_word")
        .agg(unmatched_mask)
        .filter("_unknown <> 0")
    )
    joined = df.withColumn("_word", expr(word_index)).join(
        as_build_side(unmatched_words), "_word", "left"
    )
    return joined.filter(f"{key} IS NULL OR (_unknown & {bit_mask}) <> 0").drop(
        "_word", "_unknown"
    )


def flag_matches(
    df: DataFrame, other: DataFrame, keys: Keys, flag_col: str, *, unique: bool = False
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's key exists in ``other``.

    Set ``unique`` to skip deduplication when ``other`` is known to have no duplicate keys.
    """
    flagged_keys = other.select(*to_key_list(keys), lit(True).alias(flag_col))
    if unique:
        joined = df.join(flagged_keys, to_key_list(keys), "left")
    else:
        joined = lookup_join(df, flagged_keys.distinct(), keys)
    return joined.withColumn(flag_col, col(flag_col).isNotNull())


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    if len(dfs) < 2:
        return dfs[0]
    # Each union reanalyzes its whole plan, so a balanced tree is much faster than a linear chain.
    middle = len(dfs) // 2
    return union_by_name(dfs[:middle]).unionByName(
        union_by_name(dfs[middle:]), allowMissingColumns=True
    )


def find_differing_rows(*versions: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence count differs between ``versions``."""
    tagged = union_by_name(
        df.withColumn("_version", lit(i)) for i, df in enumerate(versions)
    )
    counts = [count_if(col("_version") == i) for i in range(len(versions))]
    counts_match = (least(*counts) == greatest(*counts)).alias("_agreed")
    return (
        tagged.groupBy(versions[0].columns)
        .agg(counts_match)
        .filter("NOT _agreed")
        .drop("_agreed")
    )


def row_counts(
    dfs: Mapping[str, DataFrame], label_col: str, count_col: str
) -> DataFrame:
    """Return each DataFrame's name in ``label_col`` and its row count in ``count_col``."""
    spark = next(iter(dfs.values())).sparkSession
    labels = explode(lit(list(dfs))).alias(label_col)
    zero_counts = spark.range(1, numPartitions=1).select(
        labels, lit(0).alias(count_col)
    )
    labeled_dfs = [
        df.selectExpr(f"{quoted(name)} {label_col}", f"1 {count_col}")
        for name, df in dfs.items()
    ]
    return (
        union_by_name([zero_counts, *labeled_dfs])
        .groupBy(label_col)
        .agg(F.sum(count_col).alias(count_col))
    )
