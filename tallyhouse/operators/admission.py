"""First-come, first-served allocation of limited budgets and unique keys.

Both problems are inherently sequential: a rejected claim consumes nothing, which affects what is
available to later claims. These operators resolve as much as possible with joins and running sums,
leaving only bounded remainders for a sequential scan within a task.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    coalesce,
    col,
    collect_list,
    element_at,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.money import null_to_zero
from tallyhouse.operators import walks
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import (
    Keys,
    broadcast_if_small,
    to_key_list,
    find_hot_keys,
    lookup_join,
    anti_join,
    union_by_name,
)
from tallyhouse.operators.ordered import running_sum, with_row_number, with_running
from tallyhouse.session import materialize, get_max_rows_per_group


def flag_taken(
    df: DataFrame,
    keys: Keys,
    order: Sequence[str],
    flag_col: str,
    among: Column | None = None,
) -> DataFrame:
    """Add ``flag_col``, true if an earlier row that satisfies ``among`` has the same non-null key."""
    sort_key = struct(*order)
    eligible = df if among is None else df.filter(among)
    first_per_key = eligible.groupBy(to_key_list(keys)).agg(
        F.min(sort_key).alias("_first")
    )
    is_taken = coalesce(sort_key > col("_first"), lit(False))
    return (
        lookup_join(df, first_per_key, keys)
        .withColumn(flag_col, is_taken)
        .drop("_first")
    )


def allocate_budget(
    claims: DataFrame,
    group: str,
    order: Sequence[str],
    amount_col: str,
    budget_col: str,
) -> DataFrame:
    """Add ``available``, the group's remaining budget just before each claim is processed.

    A claim is granted in full if its amount is at most ``available``, and otherwise consumes
    nothing. ``amount_col`` and ``budget_col`` must hold non-negative bigints, and the budget must be
    constant within a group. ``claims`` is read more than once; materialize it first if it is
    expensive.

    The algorithm predicts that claims of up to half the budget are granted and larger ones are
    rejected, which reduces ``available`` to a running sum. This holds until a *misprediction*: a
    small claim that does not fit or a large one that does. Both leave less than half the budget, so
    a group of any size has at most as many mispredictions as its budget has bits.
    """
    pending = claims.withColumn("_left", col(budget_col))
    results = []
    while not (hot_keys := find_hot_keys(pending, group)).isEmpty():
        hot_keys = broadcast_if_small(hot_keys)
        small_groups = pending.join(hot_keys, group, "left_anti")
        resolved, pending = _allocate_until_misprediction(
            pending.join(hot_keys, group, "semi"), group, order, amount_col
        )
        results += [
            _allocate_small_groups(small_groups, group, order, amount_col),
            resolved,
        ]
    results.append(_allocate_small_groups(pending, group, order, amount_col))
    return union_by_name(results).select(*claims.columns, "available")


def _allocate_small_groups(
    claims: DataFrame, group: str, order: Sequence[str], amount_col: str
) -> DataFrame:
    """Allocate bounded-size groups: find mispredictions with a fold, then derive the other claims."""

    def apply_claim(acc: Column, claim: Column) -> Column:
        fits_budget = claim["amount"] <= acc["left"]
        is_small = claim["amount"] <= shiftright(
            element_at(acc["marks"], -1)["budget"], 1
        )
        remaining = acc["left"] - when(fits_budget, claim["amount"]).otherwise(0)
        markers = array_append(acc["marks"], build_marker(claim["_turn"], remaining))
        return build_state(
            remaining, when(fits_budget == is_small, acc["marks"]).otherwise(markers)
        )

    def build_marker(row_num: Column, budget: Column) -> Column:
        return struct(row_num.alias("turn"), budget.alias("budget"))

    def build_state(remaining: Column, markers: Column) -> Column:
        return struct(remaining.alias("left"), markers.alias("marks"))

    amount = col(amount_col)
    row_num = col("_turn")
    initial_budget = col("_left")
    window = Window.partitionBy(group).orderBy(*order)
    numbered = claims.withColumn("_turn", row_number().over(window))
    sorted_claims = sort_array(collect_list(struct(row_num, amount.alias("amount"))))
    initial_state = build_state(
        initial_budget, array(build_marker(lit(0), initial_budget))
    )
    mispredictions = numbered.groupBy(group, initial_budget).agg(
        aggregate(sorted_claims, initial_state, apply_claim)["marks"].alias("_marks")
    )
    budget = element_at(
        F.filter("_marks", lambda marker: marker["turn"] < row_num), -1
    )["budget"]
    is_granted = (amount <= shiftright(budget, 1)) != array_contains(
        "_marks.turn", row_num
    )
    spent = F.sum(when(is_granted, amount)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    joined = numbered.join(mispredictions.drop("_left").hint("merge"), group)
    return joined.withColumn("available", initial_budget - null_to_zero(spent)).drop(
        "_turn", "_marks"
    )


def _allocate_until_misprediction(
    claims: DataFrame, group: str, order: Sequence[str], amount_col: str
) -> tuple[DataFrame, DataFrame]:
    """Allocate large groups through their next misprediction; return (resolved, pending) claims."""
    amount = col(amount_col)
    available = col("available")
    sort_key = struct(*order)
    is_small = amount <= shiftright("_left", 1)
    running_aggs = {"_spent": running_sum(when(is_small, amount))}
    predicted = materialize(
        with_running(claims, order, running_aggs, by=group, include_current=False)
        .withColumn("available", col("_left") - col("_spent"))
        .drop("_spent")
    )
    fits_budget = amount <= available
    remaining = when(fits_budget, available - amount).otherwise(available)
    mispredictions = (
        predicted.filter(is_small != fits_budget)
        .groupBy(group)
        .agg(
            F.min(sort_key).alias("_until"),
            min_by(remaining, sort_key).alias("_left_after"),
        )
    )
    joined = predicted.join(broadcast_if_small(mispredictions), group, "left")
    is_pending = coalesce(sort_key > col("_until"), lit(False))
    pending = (
        joined.filter(is_pending)
        .withColumn("_left", col("_left_after"))
        .select(claims.columns)
    )
    return joined.filter(~is_pending).select(predicted.columns), materialize(pending)


def grant_first_come_claims(
    claims: DataFrame, keys: Sequence[Keys], order: Sequence[str]
) -> DataFrame:
    """Return the claims that acquire all of their ``keys``; a rejected claim reserves none.

    Each pass grants every claim that is the earliest on all its keys and drops the claims that
    conflict with those. Passes alternate with a sequential scan of each remaining conflict group,
    run in parallel across groups, so that a long conflict chain does not need one pass per link.
    Keys must not be null.
    """
    keys = [to_key_list(key) for key in keys]
    pending, granted = claims, []
    while True:
        grant_fn = _resolve_conflicts if len(granted) % 2 else _earliest_on_all_keys
        granted.append(materialize(grant_fn(pending, keys, order)))
        for key in keys:
            pending = anti_join(pending, granted[-1], key)
        pending = materialize(pending)
        if pending.isEmpty():
            return union_by_name(granted)


def _earliest_on_all_keys(
    claims: DataFrame, keys: list[list[str]], order: Sequence[str]
) -> DataFrame:
    earliest = claims
    for key in keys:
        first_per_key = (
            claims.groupBy(key)
            .agg(F.min(struct(*order)).alias("first"))
            .select("first.*")
        )
        earliest = earliest.join(first_per_key, list(order), "left_semi")
    return earliest


def _resolve_conflicts(
    claims: DataFrame, keys: list[list[str]], order: Sequence[str]
) -> DataFrame:
    """Resolve each group of claims connected by shared keys, deferring rows over the size limit."""
    nodes = materialize(claims.withColumn("node", monotonically_increasing_id()))

    def build_conflict_edges(key: list[str]) -> DataFrame:
        min_node_per_key = nodes.groupBy(key).agg(F.min("node").alias("rival"))
        return lookup_join(nodes, min_node_per_key, key).select("node", "rival")

    roots = connected_components(union_by_name(map(build_conflict_edges, keys)))
    grouped = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    sorted_claims = (
        with_row_number(grouped, order, "place", by="root")
        .filter(col("place") <= get_max_rows_per_group(claims.sparkSession))
        .repartition("root")
        .sortWithinPartitions("root", "place")
    )
    scan_partition = partial(walks.grant_free_keys, group="root", keys=keys)
    return sorted_claims.mapInArrow(scan_partition, sorted_claims.schema).select(
        claims.columns
    )
