"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from tallyhouse.domain import BUSINESS_DATE
from tallyhouse.functions.money import from_cents
from tallyhouse.operators.kmeans import fit_clusters
from tallyhouse.plans.sales import get_order_sales
from tallyhouse.session import materialize
from tallyhouse.sources.shop import Shop

RFM_FEATURES = ("recency_days", "order_count", "spend")


def _compute_rfm_features(shop: Shop, today: date) -> DataFrame:
    last_order_date = F.max("order_date")
    return (
        get_order_sales(shop, "left")
        .groupBy("customer_id")
        .agg(
            greatest(datediff(lit(today), last_order_date), lit(0)).alias(
                "recency_days"
            ),
            count("*").alias("order_count"),
            from_cents(greatest(F.sum("cents"), lit(0))).alias("spend"),
        )
        .join(shop.customers.select("customer_id"), "customer_id")
    )


def customer_value_segments(
    spark: SparkSession, data_dir: str, segments: int = 4, today: date = BUSINESS_DATE
) -> DataFrame:
    """Cluster customers with at least one order into segments numbered from 1 by ascending spend.

    The features are heavily skewed, so they are log-transformed and standardised before k-means.
    """
    customers = materialize(_compute_rfm_features(Shop(spark, data_dir), today))
    log_features = {f"{name}_score": log1p(name) for name in RFM_FEATURES}
    stats = customers.agg(
        count("*").alias("customers"),
        *[
            array(avg(feature), stddev_pop(feature)).alias(name)
            for name, feature in log_features.items()
        ],
    ).first()
    if stats.customers == 0:
        return customers.withColumn("segment", lit(None).cast("int"))
    z_scores = {
        name: (feature - stats[name][0]) / (stats[name][1] or 1.0)
        for name, feature in log_features.items()
    }
    scaled = customers.withColumns(z_scores)
    model = fit_clusters(scaled, list(z_scores), segments)
    spend_index = RFM_FEATURES.index("spend")
    clusters_by_spend = sorted(
        model.means,
        key=lambda cluster_id: (model.means[cluster_id][spend_index], cluster_id),
    )
    segment = array_position(lit(clusters_by_spend), model.cluster).cast("int")
    return scaled.select(*customers.columns, segment.alias("segment"))
