"""Estimates stay within their error bounds, and models match brute force or beat a baseline."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from tallyhouse.definitions import sql_definitions
from tallyhouse.models.forecast import revenue_forecast
from tallyhouse.models.recommendations import (
    PRIOR_PURCHASES,
    product_recommendations,
    recommend,
)
from tallyhouse.models.segments import customer_value_segments
from tallyhouse.sources.shop import Shop
from tests.support.results import assert_same_rows, to_multiset, records, run_sql
from tests.support.tables import make_df, write_tables

DEFINITIONS = sql_definitions()
AS_OF_DATE = date(2025, 6, 30)

PURCHASES_QUERY = """
SELECT DISTINCT customer_id, product_id, category_id, order_date
FROM order_items JOIN products USING (product_id) JOIN payments USING (order_id)
JOIN (SELECT * EXCLUDE (product_id) FROM order_headers) USING (order_id)
WHERE payment_status = 'Completed'
"""


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_forecast_matches_least_squares_fit(spark, folder):
    revenue_rows = to_multiset(run_sql(DEFINITIONS["daily_revenue_stream"], folder))
    revenue = {day: float(total) for day, _, total in revenue_rows}
    [(first_day,)] = to_multiset(
        run_sql("SELECT min(order_date) FROM order_headers", folder)
    )
    days = [
        first_day + timedelta(offset)
        for offset in range((AS_OF_DATE - first_day).days + 29)
    ]
    design_matrix = np.array(
        [[*np.eye(7)[day.weekday()], i] for i, day in enumerate(days)]
    )
    coefficients, *_ = np.linalg.lstsq(
        design_matrix[:-28], [revenue.get(day, 0) for day in days[:-28]]
    )
    expected = dict(zip(days[-28:], design_matrix[-28:] @ coefficients))
    assert dict(revenue_forecast(spark, folder).collect()) == pytest.approx(
        expected, rel=1e-9
    )


@pytest.mark.parametrize("history_days, rows", [(13, 0), (14, 28), (-3, 0)])
def test_forecast_requires_two_weeks_of_history(spark, tmp_path, history_days, rows):
    order = (1, AS_OF_DATE - timedelta(history_days - 1), 1, 1, 1, "Pending")
    input_dir = write_tables(tmp_path, order_headers=[order])
    assert len(revenue_forecast(spark, input_dir).collect()) == rows


def squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def best_reference_kmeans_cost(points, num_runs=10):
    rng, costs = np.random.default_rng(1), []
    for _ in range(num_runs):
        centroids = rng.choice(np.unique(points, axis=0), 4, replace=False)
        for _ in range(200):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def test_segment_cost_is_close_to_best_of_ten_reference_kmeans_runs(spark, folder):
    result = customer_value_segments(spark, folder)
    rfm_query = """SELECT customer_id, greatest(DATE '2025-06-30' - max(order_date), 0),
                       count(DISTINCT order_id), greatest(sum(total_price), 0)
                FROM customers JOIN order_headers USING (customer_id)
                LEFT JOIN order_items USING (order_id) GROUP BY ALL"""
    assert_same_rows(result.drop("segment"), run_sql(rfm_query, folder))

    rows = np.array(result.collect(), dtype=float)
    log_features = np.log1p(rows[:, 1:4])
    segments = rows[:, 4].astype(int) - 1
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])
    assert (
        squared_distances(points, centroids).argmin(axis=1) == segments
    ).mean() >= 0.99
    assert (
        (points - centroids[segments]) ** 2
    ).sum() <= 1.05 * best_reference_kmeans_cost(points)


@pytest.mark.parametrize(
    "spends, segments",
    [
        (["100.00", "100.01", "100.02", "100.02", "9000000"], [1, 2, 3, 3, 4]),
        (["5", "5"], [1, 1]),
    ],
)
def test_distinct_points_get_separate_segments_even_when_close(
    spark, tmp_path, spends, segments
):
    ids = range(len(spends))
    input_dir = write_tables(
        tmp_path,
        customers=[(n, "a", "b", "c", "d") for n in ids],
        order_headers=[(n, date(2025, 3, 1), n, 1, 1, "Pending") for n in ids],
        order_items=[(n, n, 1, 1, Decimal(1), Decimal(spends[n])) for n in ids],
    )
    result = customer_value_segments(spark, input_dir)
    assert_same_rows(result.select("customer_id", "segment"), zip(ids, segments))


def test_recommendations_match_brute_force_scoring(spark, awkward_dir, as_if_large):
    purchases = {row[:3] for row in to_multiset(run_sql(PURCHASES_QUERY, awkward_dir))}
    buyer_counts = Counter(row[1:] for row in purchases)
    category_counts = Counter(category for _, _, category in purchases)
    actual = defaultdict(list)
    for row in (
        product_recommendations(spark, awkward_dir, count=3).orderBy("place").collect()
    ):
        actual[row.customer_id].append(row)
    for customer in {row[0] for row in purchases}:
        customer_category_counts = Counter(
            category for buyer, _, category in purchases if buyer == customer
        )
        scores = {}
        for (product, category), count in buyer_counts.items():
            if (customer, product, category) not in purchases:
                prior = PRIOR_PURCHASES * category_counts[category] / len(purchases)
                affinity = (customer_category_counts[category] + prior) / (
                    customer_category_counts.total() + PRIOR_PURCHASES
                )
                scores[product] = affinity * count / category_counts[category]
        top_scores = sorted(scores.values(), reverse=True)[:3]
        assert [row.score for row in actual[customer]] == pytest.approx(top_scores)
        assert [scores[row.product_id] for row in actual[customer]] == pytest.approx(
            top_scores
        )


def test_recommendations_beat_popularity_baseline_on_holdout(spark, larger_sample_dir):
    purchases = to_multiset(run_sql(PURCHASES_QUERY, larger_sample_dir))
    train = {row[:2] for row in purchases if row[3] < date(2025, 1, 1)}
    customers = {customer for customer, _ in train}
    holdout = {row[:2] for row in purchases if row[0] in customers} - train
    popular_products = dict(Counter(product for _, product in train).most_common(8))
    train_df = make_df(spark, train, "customer_id long, product_id long")
    recommendations = records(
        recommend(train_df, Shop(spark, larger_sample_dir).products, 8)
    )
    hits = len(
        holdout & {(row["customer_id"], row["product_id"]) for row in recommendations}
    )
    assert len(recommendations) == 8 * len(customers)
    assert hits > 1.1 * sum(product in popular_products for _, product in holdout)
