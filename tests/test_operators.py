"""Distributed operators match single-task or brute-force references, including on skewed keys."""

import random
from collections import Counter, defaultdict
from itertools import permutations, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dense_rank,
    desc,
    lit,
    ntile,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhouse.functions.logic import ntile_bucket
from tallyhouse.operators import ordered
from tallyhouse.operators.admission import grant_first_come_claims, allocate_budget
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.cooccurrence import top_cooccurring_items
from tallyhouse.operators.joins import (
    join_child_tables,
    key_range_filter,
    lookup_join,
    skewed_left_join,
)
from tallyhouse.plans.sales import get_paid_lines
from tallyhouse.sources.shop import Shop
from tests.support.results import assert_same_rows, get_final_plan, settings
from tests.support.tables import make_df

pytestmark = pytest.mark.usefixtures("as_if_large")

# Make AQE treat a partition of a few kilobytes as skewed.
SKEW_JOIN_SETTINGS = {
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with half its rows in group 0, many tied values and some nulls."""
    return spark.range(0, 4000, numPartitions=8).select(
        "id",
        when(col("id") % 2 == 0, 0).otherwise(col("id") % 401).alias("group"),
        (xxhash64("id") % 9).alias("value"),
        when(col("id") % 5 > 0, xxhash64("id", "id") % 1000).alias("sparse"),
    )


@pytest.mark.parametrize("by", [[], ["group"]])
def test_row_number_and_ntile_match_window_functions(skewed, by):
    order_by = [desc("value"), "id"]
    window = Window.partitionBy(*by).orderBy(*order_by)
    numbered_df = ordered.with_row_number(skewed, order_by, "n", by, total="total")
    assert_same_rows(
        numbered_df.select("id", "n", ntile_bucket(col("n"), col("total"), 7)),
        skewed.select("id", row_number().over(window), ntile(7).over(window)),
    )


@pytest.mark.parametrize("by", [[], ["group"]])
def test_ranks_match_window_functions(skewed, by):
    window = Window.partitionBy(*by).orderBy(desc("value"))
    assert_same_rows(
        ordered.with_ranks(skewed, "value", by, descending=True).select(
            "id", "rank", "dense_rank"
        ),
        skewed.select("id", F.rank().over(window), dense_rank().over(window)),
    )


@pytest.mark.parametrize(
    "by, include_current", [([], True), (["group"], True), (["group"], False)]
)
def test_running_aggregates_match_window_functions(skewed, by, include_current):
    window = Window.partitionBy(*by).orderBy("id")
    window = window.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    aggregates = {
        "total": ordered.running_sum("sparse"),
        "least": ordered.running_min("sparse"),
        "most": ordered.running_max("sparse"),
    }
    total = coalesce(F.sum("sparse").over(window), lit(0))
    assert_same_rows(
        ordered.with_running(skewed, ["id"], aggregates, by, include_current).select(
            "id", *aggregates
        ),
        skewed.select(
            "id", total, F.min("sparse").over(window), F.max("sparse").over(window)
        ),
    )


def test_explode_series_is_complete_across_block_boundaries(spark):
    lengths = [0, 1, ordered.SERIES_BLOCK_SIZE, 2 * ordered.SERIES_BLOCK_SIZE + 1]
    series_df = ordered.explode_series(
        make_df(spark, zip(lengths), "last long"), col("last"), "n"
    )
    assert_same_rows(
        series_df, [(last, n) for last in lengths for n in range(1, last + 1)]
    )


def test_lookup_join_splits_skewed_partition_unlike_plain_join(spark, skewed):
    counts_df = skewed.groupBy("group").count()
    with settings(spark, SKEW_JOIN_SETTINGS):
        assert "skew=true" not in get_final_plan(
            skewed.join(counts_df, "group", "left")
        )
        assert "skew=true" in get_final_plan(lookup_join(skewed, counts_df, "group"))


def test_skewed_left_join_matches_left_join_and_splits_skewed_partition(spark, skewed):
    parents_df = spark.range(-20, 380).toDF("group")
    assert_same_rows(
        skewed_left_join(parents_df, skewed, "group"),
        parents_df.join(skewed, "group", "left"),
    )
    with settings(spark, SKEW_JOIN_SETTINGS):
        assert "skew=true" in get_final_plan(
            skewed_left_join(parents_df, skewed, "group")
        )


def test_top_n_per_group_applies_limit_before_shuffle(skewed):
    plan = get_final_plan(ordered.top_n_per_group(skewed, "group", ["id"], 3))
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_allocate_budget_matches_sequential_allocation(spark):
    rng = random.Random(5)
    budgets = {1: 900, 2: 0, 3: 10**12, 4: 37, 5: 6}
    groups = rng.choices(list(budgets), weights=[40, 4, 4, 10, 1], k=500)
    claims = [
        (g, seq, rng.choice([0, 1, 2, 7, 40, 600]), budgets[g])
        for seq, g in enumerate(groups)
    ]
    remaining, expected = dict(budgets), []
    for group, seq, amount, _ in claims:
        expected.append((seq, remaining[group]))
        remaining[group] -= amount if amount <= remaining[group] else 0
    claims_df = make_df(
        spark, claims, "group long, turn long, amount long, budget long"
    )
    result = allocate_budget(claims_df, "group", ["turn"], "amount", "budget")
    assert_same_rows(result.select("turn", "available"), expected)


def test_conflict_chain_grants_alternating_claims(spark):
    chain = [(seq, seq // 2, (seq + 1) // 2) for seq in range(40)]
    granted_df = grant_first_come_claims(
        make_df(spark, chain, "turn long, a long, b long"), ["a", "b"], ["turn"]
    )
    assert_same_rows(granted_df.select("turn"), [(seq,) for seq in range(0, 40, 2)])


def test_many_long_conflict_chains_are_resolved_in_parallel(spark):
    chains = [
        (seq * 100 + chain, chain * 100 + seq // 2, chain * 100 + (seq + 1) // 2)
        for chain in range(60)
        for seq in range(14)
    ]
    granted_df = grant_first_come_claims(
        make_df(spark, chains, "turn long, a long, b long"), ["a", "b"], ["turn"]
    )
    assert_same_rows(
        granted_df.select("turn"), [row[:1] for row in chains if row[0] // 100 % 2 == 0]
    )


def test_high_fan_out_join_is_correct_and_distributed_across_tasks(spark):
    child_counts = {1: (30, 30, 30), 2: (1, 200, 0), 3: (2, 1, 1), 4: (0, 0, 0)}
    names, child_dfs, expected = "abc", {}, []
    for i, name in enumerate(names):
        rows = [
            (key, key * 1000 + n)
            for key, counts in child_counts.items()
            for n in range(counts[i])
        ]
        child_dfs[name] = make_df(spark, rows, f"key long, {name} long")
    for key, counts in child_counts.items():
        ids = [[key * 1000 + n for n in range(count)] or [None] for count in counts]
        expected += product([key], *ids)
    joined_df = join_child_tables(
        make_df(spark, [(key,) for key in child_counts], "key long"), "key", child_dfs
    )
    actual = joined_df.withColumn("task", spark_partition_id()).collect()
    assert_same_rows([row[:-1] for row in actual], expected)
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 3


def test_paid_lines_of_skewed_order_are_distributed_across_tasks(
    spark, skewed, tmp_path
):
    orders_df = spark.range(401).selectExpr("id AS order_id")
    shop = Shop(spark, str(tmp_path)).with_rows(
        order_headers=orders_df,
        payments=orders_df.withColumn("payment_status", lit("Completed")),
        order_items=skewed.selectExpr(
            "group AS order_id", "id AS quantity", "id AS total_price"
        ),
    )
    with settings(spark, SKEW_JOIN_SETTINGS):
        actual = get_paid_lines(shop).withColumn("task", spark_partition_id()).collect()
    assert len(actual) == 4000
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 4


def test_key_range_filter_skips_files_between_distant_keys(spark, tmp_path):
    spark.range(400_000, numPartitions=20).write.parquet(str(tmp_path / "history"))
    predicate = key_range_filter(
        make_df(spark, [(7,), (399_000,), (399_004,), (None,)], "id long"), "id"
    )
    filtered_df = spark.read.parquet(str(tmp_path / "history")).filter(predicate)
    assert len(filtered_df.collect()) == 6
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 40_000


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(7).sample(range(-50, 250), 300)
    edges = [*zip(chain, chain[1:]), *[(999, leaf) for leaf in range(500, 600)]]
    edges += [(700, 701), (701, 702), (702, 700), (701, 700), (800, 800)]
    expected = [(node, -50) for node in range(-49, 250)] + [(701, 700), (702, 700)]
    expected += [(node, 500) for node in [*range(501, 600), 999]]
    assert_same_rows(
        connected_components(make_df(spark, edges, "a long, b long")), expected
    )


@pytest.mark.parametrize("small_basket", [4, 1000])
def test_cooccurrences_match_brute_force_pair_counts(spark, small_basket):
    rng = random.Random(11)
    sizes = [70, 45, 45, 12, *rng.choices(range(1, 6), k=80)]
    basket_items = [
        (basket, rng.randrange(90))
        for basket, size in enumerate(sizes)
        for _ in range(size)
    ]
    pair_counts = defaultdict(Counter)
    for basket in range(len(sizes)):
        for item, other in permutations(
            {item for basket_id, item in basket_items if basket_id == basket}, 2
        ):
            pair_counts[item][other] += 1
    expected = [
        (item, other, counts[other], rank)
        for item, counts in pair_counts.items()
        for rank, other in enumerate(
            sorted(counts, key=lambda o: (-counts[o], o))[:3], start=1
        )
    ]
    baskets_df = make_df(spark, basket_items, "basket long, item long")
    assert_same_rows(top_cooccurring_items(baskets_df, 3, small_basket), expected)


def test_single_large_basket_avoids_self_join(spark):
    large_basket_df = spark.range(100_000).select(
        lit(1).alias("basket"), col("id").alias("item")
    )
    result = top_cooccurring_items(large_basket_df, 2)
    assert_same_rows(
        result.groupBy("other").count(), [(0, 99_999), (1, 99_999), (2, 2)]
    )
