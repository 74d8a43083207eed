"""Test that source mixing matches its weights, uses Poisson sampling and is reproducible."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm.mixing import mix_sources, compute_source_rates
from tests.llm.support import collect_and_check_passthrough, with_conflicting_columns
from tests.support.results import records
from tests.support.tables import make_df

COLUMNS = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["web"] * 6400 + ["books"] * 1600 + [None] * 400 + ["rare"] * 4
    rows = [(doc_id, "text", source) for doc_id, source in enumerate(sources)]
    return with_conflicting_columns(make_df(spark, rows, COLUMNS))


def test_default_shares_are_proportional_to_sqrt_of_source_size(docs):
    shares = {
        row["source"]: row["share"] for row in records(compute_source_rates(docs))
    }
    sqrt_sizes = {"web": 80, "books": 40, None: 20, "rare": 2}
    assert shares == pytest.approx(
        {source: sqrt_size / 142 for source, sqrt_size in sqrt_sizes.items()}
    )


def test_mix_matches_weights_with_poisson_counts(docs):
    weights = {"web": 2, "books": 4, None: 1, "rare": 3, "absent": 5}
    rows = collect_and_check_passthrough(
        mix_sources(docs, compute_source_rates(docs, weights, scale=2.0))
    )
    source_counts = Counter(row["source"] for row in rows)
    assert source_counts == pytest.approx(
        {source: 1680 * weights[source] for source in source_counts}, rel=0.07
    )
    copies_per_doc = Counter(row["doc_id"] for row in rows)
    histogram = Counter(copies_per_doc[doc_id] for doc_id in range(6400, 8000))
    rate = 4.2
    for count in range(10):
        expected = 1600 * math.exp(-rate) * rate**count / math.factorial(count)
        assert abs(histogram[count] - expected) < 4 * math.sqrt(expected)
    copy_numbers = [row["copy"] for row in rows if row["doc_id"] == 8400]
    assert sorted(copy_numbers) == list(range(1, copies_per_doc[8400] + 1))


def test_order_is_shuffled_and_depends_only_on_the_seed(docs):
    def collect_mixed_ids(df, seed):
        return [
            row["doc_id"]
            for row in collect_and_check_passthrough(mix_sources(df, seed=seed))
        ]

    baseline_ids = collect_mixed_ids(docs, 1)
    assert (
        baseline_ids
        == collect_mixed_ids(docs.repartition(5), 1)
        != collect_mixed_ids(docs, 2)
    )
    n_ascending_pairs = sum(
        previous < current for previous, current in zip(baseline_ids, baseline_ids[1:])
    )
    assert n_ascending_pairs == pytest.approx(len(baseline_ids) / 2, rel=0.05)


def test_edge_case_rows(spark):
    rows = [
        (None, None, None),
        (1, "", "a"),
        *[(2, "b" * 500_000, "a")] * 2,
        (3, "c", "unnamed"),
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows, COLUMNS)).withColumn(
        "copy", lit("replaced")
    )
    rates_df = compute_source_rates(docs_df, {None: 1, "a": 3}, scale=8.0, size=lit(1))
    copy_counts = Counter(
        (row["doc_id"], row["copy"])
        for row in collect_and_check_passthrough(mix_sources(docs_df, rates_df))
    )
    assert {(doc_id, count) for (doc_id, _), count in copy_counts.items()} == {
        (None, 1),
        (1, 1),
        (2, 2),
    }


def test_empty_table_and_invalid_weights(spark):
    empty_df = make_df(spark, [], COLUMNS)
    assert collect_and_check_passthrough(mix_sources(empty_df)) == []
    with pytest.raises(ValueError):
        compute_source_rates(empty_df, {"web": -1})
