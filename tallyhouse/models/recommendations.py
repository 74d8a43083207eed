"""Item-to-item and personalised product recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tallyhouse.functions.money import null_to_zero
from tallyhouse.operators.cooccurrence import top_cooccurring_items
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.operators.ordered import (
    top_n_per_group,
    with_row_number,
    explode_series,
)
from tallyhouse.plans.sales import get_paid_lines
from tallyhouse.session import materialize, materialize_as_parquet
from tallyhouse.sources.shop import Shop

# Smoothing weight: a customer's history outweighs the global prior above this many products bought.
PRIOR_PURCHASES = 20


def bought_together(spark: SparkSession, data_dir: str, count: int = 4) -> DataFrame:
    """Return each product's top ``count`` related products by number of shared paid orders."""
    baskets = get_paid_lines(Shop(spark, data_dir)).select("order_id", "product_id")
    return top_cooccurring_items(baskets.toDF("basket", "item"), count).select(
        col("item").alias("product_id"),
        col("other").alias("related_product_id"),
        "place",
        col("shared").alias("shared_orders"),
    )


def _rank_best_sellers(customer_products: DataFrame) -> DataFrame:
    """Compute each product's purchase share and rank, overall and within its category."""
    order_by = [desc("buyers"), "product_id"]
    ranked = customer_products.groupBy("product_id", "category_id").agg(
        F.count("*").alias("buyers")
    )
    ranked = with_row_number(ranked, order_by, "overall_place")
    ranked = with_row_number(ranked, order_by, "category_place", by="category_id")
    category_totals = customer_products.groupBy("category_id").agg(
        F.count("*").alias("category_buyers")
    )
    shares = {
        "overall_share": col("buyers")
        / customer_products.select(F.count("*")).scalar(),
        "category_share": col("buyers") / col("category_buyers"),
    }
    return materialize_as_parquet(
        lookup_join(ranked, category_totals, "category_id").withColumns(shares)
    )


def recommend(purchases: DataFrame, products: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` products that each customer in ``purchases`` has not bought yet.

    ``score`` is the probability that the customer picks the product's category, estimated from
    their purchases and smoothed towards the global prior, times the product's share of buyers
    within that category.

    Candidates are pruned to avoid scoring customers against the whole catalog. If a customer has
    bought n products from a ranked list, their top ``count`` new ones are in its first
    n + ``count``, so only that prefix is needed from the overall ranking and from the ranking of
    each category they have bought from.
    """
    catalog = products.select("product_id", "category_id")
    customer_products = materialize(
        purchases.select("customer_id", "product_id")
        .distinct()
        .join(catalog, "product_id")
    )
    ranked = _rank_best_sellers(customer_products)
    category_purchases = col("own")
    total_purchases = col("all_own")
    category_counts = materialize(
        customer_products.groupBy("customer_id", "category_id").agg(
            F.count("*").alias("own")
        )
    )
    customer_totals = category_counts.groupBy("customer_id").agg(
        F.sum("own").alias("all_own")
    )
    seen_category_candidates = (
        explode_series(
            lookup_join(category_counts, customer_totals, "customer_id"),
            category_purchases + count,
            "category_place",
        )
        .join(ranked, ["category_id", "category_place"])
        .join(
            customer_products.hint("merge"), ["customer_id", "product_id"], "left_anti"
        )
    )
    unseen_category_candidates = (
        explode_series(customer_totals, total_purchases + count, "overall_place")
        .join(ranked, "overall_place")
        .join(
            category_counts.hint("merge"), ["customer_id", "category_id"], "left_anti"
        )
    )
    weighted_shares = null_to_zero(category_purchases) * col(
        "category_share"
    ) + PRIOR_PURCHASES * col("overall_share")
    score = (weighted_shares / (total_purchases + PRIOR_PURCHASES)).alias("score")
    scored = union_by_name(
        [seen_category_candidates, unseen_category_candidates]
    ).select("customer_id", "product_id", score)
    top_products = top_n_per_group(
        scored, "customer_id", [desc("score"), "product_id"], count
    )
    return top_products.select("customer_id", "place", "product_id", "score")


def product_recommendations(
    spark: SparkSession, data_dir: str, count: int = 8
) -> DataFrame:
    """Return recommendations for every customer with a paid purchase; see ``recommend``.

    Customers without one get no rows and fall back to the shared ``featured_products`` list.
    """
    shop = Shop(spark, data_dir)
    return recommend(get_paid_lines(shop), shop.products, count)
