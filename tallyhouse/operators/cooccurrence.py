"""Exact top-N item co-occurrence across baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from tallyhouse.operators.joins import (
    broadcast_if_small,
    flag_matches,
    find_hot_keys,
    lookup_join,
)
from tallyhouse.operators.ordered import top_n_per_group
from tallyhouse.session import materialize

# Maximum number of items a task holds as a single basket; also the tile size for larger baskets.
MAX_SMALL_BASKET_SIZE = 256

# Target number of pairs per task, so that more baskets produce more tasks instead of larger ones.
PAIRS_PER_TASK = 250_000


def top_cooccurring_items(
    basket_items: DataFrame,
    top_n: int,
    max_small_basket_size: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return the ``top_n`` items that share the most baskets with each item.

    ``basket_items`` has the columns ``basket`` and ``item``; duplicates are ignored. The result has
    ``item``, ``other``, ``shared`` (the basket count) and ``place`` (the rank by ``shared``
    descending, then by id). Pairs from small baskets are counted in the partition that ranks each
    item. Larger baskets are handled by ``_with_large_baskets``; none is truncated or skipped.
    """
    basket_items = materialize(basket_items.select("basket", "item").distinct())
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = broadcast_if_small(
        basket_sizes.filter(col("size") > max_small_basket_size)
    )
    if large_baskets.isEmpty():
        pair_counts = _count_small_basket_pairs(basket_items)
    else:
        pair_counts = _with_large_baskets(
            _explode_item_pairs(
                _explode_basket_items(
                    _collect_baskets(
                        basket_items.join(large_baskets, "basket", "left_anti")
                    )
                )
            ),
            materialize(basket_items.join(large_baskets, "basket")),
            top_n,
            max_small_basket_size,
        )
    return top_n_per_group(pair_counts, "item", [desc("shared"), "other"], top_n)


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    non_self_pairs = pairs.filter(col("item") != col("other"))
    return non_self_pairs.groupBy("item", "other").agg(F.sum("shared").alias("shared"))


def _collect_baskets(basket_items: DataFrame) -> DataFrame:
    baskets = basket_items.groupBy("basket").agg(collect_list("item").alias("items"))
    return baskets.filter(size("items") > 1).select("items")


def _explode_basket_items(baskets: DataFrame) -> DataFrame:
    items = baskets.select(explode("items").alias("item"), "items")
    return items.select("item", array_remove("items", col("item")).alias("others"))


def _explode_item_pairs(items: DataFrame) -> DataFrame:
    return items.select(
        "item", explode("others").alias("other"), lit(1).alias("shared")
    )


def _count_small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    """Count the ``shared`` baskets for each (``item``, ``other``) pair.

    Rows are repartitioned by item, so one task can generate, count and rank an item's pairs before
    the next shuffle. Hot items with too many pairs for one task are instead partially aggregated
    before the shuffle and partitioned by both ids.
    """
    baskets = materialize(_collect_baskets(basket_items))
    basket_size = size("items")
    num_pairs = (
        baskets.agg(F.sum(basket_size.cast("long") * (basket_size - 1))).first()[0] or 0
    )
    num_partitions = max(
        num_pairs // PAIRS_PER_TASK + 1,
        basket_items.sparkSession.sparkContext.defaultParallelism,
    )
    items = _explode_basket_items(baskets)
    hot_keys = broadcast_if_small(find_hot_keys(_explode_item_pairs(items), "item"))
    regular_items = items.join(hot_keys, "item", "left_anti").repartition(
        num_partitions, "item"
    )
    hot_items = items.join(hot_keys, "item", "left_semi")
    return _sum_pair_counts(_explode_item_pairs(regular_items)).union(
        _sum_pair_counts(_explode_item_pairs(hot_items))
    )


def _with_large_baskets(
    pair_counts: DataFrame, basket_items: DataFrame, top_n: int, tile_size: int
) -> DataFrame:
    """Extend ``pair_counts`` with the large-basket pairs that can affect an item's ``top_n``.

    Pairs are never fully expanded for an item's largest basket. Items that co-occur with it only
    there have a count of 1 and are ranked by id, so that basket's lowest ids are the only new
    candidates; other candidates need only a membership lookup. This keeps the cost of one huge
    basket linear. An item's remaining large baskets are split into tiles to spread the work across
    tasks.
    """
    largest_baskets = basket_items.groupBy("item").agg(
        F.max(struct("size", "basket"))["basket"].alias("basket")
    )
    tile_count = ceil(col("size") / tile_size)
    tiles = basket_items.groupBy(
        "basket", pmod(xxhash64("item"), tile_count).alias("tile")
    ).agg(collect_list("item").alias("others"))
    remaining_baskets = basket_items.join(
        largest_baskets, ["item", "basket"], "left_anti"
    ).withColumn("tile", explode(sequence(lit(0), tile_count - 1)))
    lowest_ids = (
        top_n_per_group(basket_items, "basket", ["item"], top_n + 1)
        .groupBy("basket")
        .agg(collect_list("item").alias("others"))
    )
    other_item = explode("others").alias("other")
    tiled_pairs = lookup_join(
        remaining_baskets, tiles, ["basket", "tile"], "inner"
    ).select("item", other_item, lit(1))
    lowest_id_pairs = lookup_join(
        largest_baskets, lowest_ids, "basket", "inner"
    ).select("item", other_item, lit(0))
    candidates = lookup_join(
        _sum_pair_counts(pair_counts.union(tiled_pairs).union(lowest_id_pairs)),
        largest_baskets,
        "item",
    )
    membership = basket_items.select("basket", col("item").alias("other"))
    flagged = flag_matches(
        candidates, membership, ["basket", "other"], "in_largest", unique=True
    )
    shared_count = col("shared") + col("in_largest").cast("int")
    return flagged.select("item", "other", shared_count.alias("shared"))
