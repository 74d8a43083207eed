"""Suffix array construction over many integer sequences, using only DataFrame operations.

Suffixes are sorted by prefix doubling (Manber and Myers, 1993), and resolved suffixes are excluded
from later passes (Dementiev et al., "Better External Memory Suffix Array Construction", 2008).

A sequence is a run of rows with consecutive positions ``at``, from ``first`` up to the exclusive
``end``. A suffix's ``rank`` lists the order-preserving ids of its first 1, 2, 4, ... symbols, up
to the first id that is unique or covers the whole suffix. Ranks therefore sort like their suffixes,
regardless of which pass resolved them, and are equal only for equal suffixes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_position,
    coalesce,
    col,
    concat,
    equal_null,
    expr,
    floor,
    lead,
    lit,
    monotonically_increasing_id,
    when,
    zip_with,
)

from tallyhouse.llm.corpus import Stage
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.operators.ordered import with_row_number


def assign_ordered_ids(keys: DataFrame, key_col: str) -> DataFrame:
    """Add ``name``, an id that increases with the unique ``key_col``. Materialize before reuse."""
    sorted_keys = keys.repartitionByRange(key_col).sortWithinPartitions(key_col)
    return sorted_keys.withColumn("name", monotonically_increasing_id())


def rank_suffixes(symbols: DataFrame, stage: Stage) -> DataFrame:
    """Replace ``symbol`` with the ``rank`` of the suffix starting at that position."""
    suffixes = symbols.withColumns({"rank": array("symbol"), "tied": lit(True)}).drop(
        "symbol"
    )
    resolved_dfs, prefix_length = [], 1
    while not suffixes.filter(_is_rank_unresolved(prefix_length)).isEmpty():
        is_long_sequence = col("end") - col("first") > prefix_length
        resolved_dfs.append(suffixes.filter(~is_long_sequence))
        suffixes = stage(
            _prefix_doubling_step(suffixes.filter(is_long_sequence), prefix_length)
        )
        prefix_length *= 2
    return stage(union_by_name([*resolved_dfs, suffixes]).drop("tied"))


def _is_rank_unresolved(prefix_length: int) -> Column:
    return col("tied") & (col("end") - col("at") > prefix_length)


def _prefix_doubling_step(suffixes: DataFrame, prefix_length: int) -> DataFrame:
    """Extend the unresolved ranks from ``prefix_length`` symbols to twice as many."""
    second_half = lead("rank", prefix_length).over(
        Window.partitionBy("first").orderBy("at")
    )
    combined_rank = concat(F.slice("rank", -1, 1), second_half)
    # Resolved suffixes get a unique join key that matches nothing, so they pass through the join.
    join_key = when(_is_rank_unresolved(prefix_length), combined_rank).otherwise(
        array("at")
    )
    keyed_suffixes = suffixes.withColumn("halves", join_key)
    prefix_ids = assign_ordered_ids(
        keyed_suffixes.filter(_is_rank_unresolved(prefix_length))
        .groupBy("halves")
        .count(),
        "halves",
    )
    updated_cols = {
        "rank": array_compact(array_append("rank", col("name"))),
        "tied": coalesce(col("count") > 1, lit(False)),
    }
    return (
        lookup_join(keyed_suffixes, prefix_ids, "halves")
        .withColumns(updated_cols)
        .select(suffixes.columns)
    )


def build_suffix_array(suffixes: DataFrame, stage: Stage) -> DataFrame:
    """Deduplicate the output of ``rank_suffixes`` by rank, taking the minimum of other columns.

    ``slot`` is a suffix's position in sorted order. ``lcp`` is the length of its longest common
    prefix with the suffix in the previous slot.
    """
    min_aggs = [F.min(name).alias(name) for name in suffixes.columns if name != "rank"]
    suffix_array = with_row_number(
        suffixes.groupBy("rank").agg(*min_aggs), ["rank"], "slot"
    )
    predecessors = suffix_array.select(
        (col("slot") + 1).alias("slot"), *_alias_as_other("rank", "at", "end")
    )
    adjacent_pairs = suffix_array.select("slot", "rank", "at", "end").join(
        predecessors, "slot"
    )
    common_prefix_pairs = adjacent_pairs.filter(col("rank")[0] == col("other_rank")[0])
    return suffix_array.join(
        _compute_lcp(common_prefix_pairs, suffixes, stage), "slot", "left"
    ).fillna({"lcp": 0})


def _alias_as_other(*names: str) -> list[Column]:
    return [col(name).alias(f"other_{name}") for name in names]


def _compute_lcp(pairs: DataFrame, suffixes: DataFrame, stage: Stage) -> DataFrame:
    """Return ``slot`` and the longest common prefix length ``lcp`` for pairs of unequal suffixes.

    Suffixes whose ranks match on n ids share at least 2^(n-1) symbols, but fewer than 2^n. Both are
    advanced by 2^(n-1) symbols and compared again, so each pass finds one bit of the length.
    """
    n_matching_ids = (
        array_position(zip_with("rank", "other_rank", equal_null), False) - 1
    )
    skip_length = floor(F.pow(2, n_matching_ids - 1))
    updated_cols = {name: col(name) + skip_length for name in ("lcp", "at", "other_at")}
    is_unresolved = expr("skip > 1 AND `at` < `end` AND other_at < other_end")
    pairs = pairs.withColumn("lcp", lit(0))
    resolved_dfs = []
    while True:
        pairs = stage(
            pairs.withColumns({**updated_cols, "skip": skip_length}).drop(
                "rank", "other_rank"
            )
        )
        resolved_dfs.append(pairs.filter(~is_unresolved).select("slot", "lcp"))
        if pairs.filter(is_unresolved).isEmpty():
            return union_by_name(resolved_dfs)
        candidate_suffixes = suffixes.filter(
            col("at") - col("first") >= 2 ** len(resolved_dfs)
        )
        pairs = (
            pairs.filter(is_unresolved)
            .join(candidate_suffixes.select("at", "rank"), "at")
            .join(candidate_suffixes.select(*_alias_as_other("at", "rank")), "other_at")
        )
