"""Co-occurrence counting avoids shuffling every pair and handles hot keys, nulls and duplicates."""

from collections import Counter, defaultdict
from itertools import permutations

import pytest

from tallyhouse.operators.cooccurrence import top_cooccurring_items
from tallyhouse.session import MAX_ROWS_PER_GROUP_SETTING
from tests.support.results import assert_same_rows, settings, get_shuffled_columns
from tests.support.tables import make_df

COLUMNS = "basket long, item long"

# Item 0 is in every basket, and each other item is in three.
BASKET_ITEMS = [(n, item) for n in range(30) for item in (0, 1 + n % 10, 11 + n // 3)]


def reference_cooccurrences(members: list[tuple], top_n: int) -> list[tuple]:
    baskets = defaultdict(set)
    pair_counts = defaultdict(Counter)
    for basket, item in members:
        baskets[basket] |= {item} - {None}
    for items in baskets.values():
        for item, other in permutations(items, 2):
            pair_counts[item][other] += 1
    return [
        (item, other, counts[other], rank)
        for item, counts in pair_counts.items()
        for rank, other in enumerate(
            sorted(counts, key=lambda o: (-counts[o], o))[:top_n], 1
        )
    ]


@pytest.mark.parametrize("task_rows, shuffles_of_counts", [("1000", 0), ("12", 2)])
def test_pairs_are_shuffled_only_for_hot_items(spark, task_rows, shuffles_of_counts):
    with settings(spark, {MAX_ROWS_PER_GROUP_SETTING: task_rows}):
        result = top_cooccurring_items(make_df(spark, BASKET_ITEMS, COLUMNS), 2)
        shuffles = get_shuffled_columns(result)
    assert {"item", "others"} in shuffles
    assert sum("other" in columns for columns in shuffles) == shuffles_of_counts
    assert_same_rows(result, reference_cooccurrences(BASKET_ITEMS, 2))


@pytest.mark.parametrize("small_basket", [4, 100])
def test_ignores_null_and_duplicate_items_but_keeps_null_basket_key(
    spark, small_basket
):
    members = [
        *BASKET_ITEMS,
        *BASKET_ITEMS[:9],
        (1, None),
        (40, None),
        (41, 50),
        (None, None),
    ]
    members += [(basket, item) for basket in (None, 42) for item in range(8)]
    result = top_cooccurring_items(make_df(spark, members, COLUMNS), 3, small_basket)
    assert_same_rows(result, reference_cooccurrences(members, 3))


@pytest.mark.parametrize("members", [[], [(1, 1), (1, 1), (2, 2)]])
def test_returns_no_rows_when_no_basket_has_two_distinct_items(spark, members):
    assert top_cooccurring_items(make_df(spark, members, COLUMNS), 3).isEmpty()
