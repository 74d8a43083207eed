"""Post-sale jobs: cancellations, returns, restocks and stock counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tallyhouse.changes import effects
from tallyhouse.changes.batch import RequestBatch, with_existence_flags
from tallyhouse.changes.rules import REQUEST_ORDER, is_type, evaluate_outcome, succeeded
from tallyhouse.functions.money import null_to_zero
from tallyhouse.operators.admission import flag_taken
from tallyhouse.operators.joins import flag_matches, lookup_join, semi_join
from tallyhouse.plans.bookkeeping import build_log_write, apply_stock_adjustments
from tallyhouse.session import materialize
from tallyhouse.sources.store import Write


def batch_cancellation(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Cancel orders, evaluating each request against the status set by earlier requests.

    'cancel_order' only marks the order as cancelled, regardless of its status. 'cancel_and_restock'
    is rejected for a cancelled or delivered order, and otherwise also adds each line item's
    quantity to every inventory row of its product.
    """
    request_types = ("cancel_order", "cancel_and_restock")
    batch = RequestBatch(spark, data_dir, store_dir, *request_types)
    shop = batch.shop
    outcome = evaluate_outcome(*request_types)
    requests_df = with_existence_flags(batch.pending(), shop, "order_id")
    provisional_df = materialize(requests_df.withColumn("outcome", outcome))
    effective_status = when(col("cancelled_before"), "Cancelled").otherwise(
        col("current_status")
    )
    evaluated_df = materialize(
        flag_taken(
            provisional_df, "order_id", REQUEST_ORDER, "cancelled_before", succeeded()
        )
        .withColumn("current_status", effective_status)
        .withColumn("outcome", outcome)
    )
    restocks_df = evaluated_df.filter(succeeded("cancel_and_restock"))
    items_df = shop.order_items.select("order_id", "product_id", "quantity").join(
        restocks_df.select("order_id", "request_id", "request_day"), "order_id"
    )
    restocked_items_df = materialize(semi_join(items_df, shop.inventory, "product_id"))
    units_returned_df = restocked_items_df.groupBy("request_id").agg(
        F.sum("quantity").alias("units_returned")
    )
    outcomes_df = evaluated_df.join(units_returned_df, "request_id", "left").fillna(
        {"units_returned": 0}
    )
    cancelled_df = semi_join(
        shop.order_headers, evaluated_df.filter(succeeded()), "order_id"
    )
    writes = [
        Write(
            "upsert",
            "order_headers",
            cancelled_df.withColumn("order_status", lit("Cancelled")),
        ),
        Write(
            "upsert",
            "inventory",
            apply_stock_adjustments(
                shop.inventory, restocked_items_df, col("quantity")
            ),
        ),
        build_log_write(shop, effects.cancellation_log(evaluated_df)),
    ]
    batch.publish(outcomes_df, writes)
    return batch.outcomes().select(
        "request_id", "order_id", "outcome", "units_returned"
    )


def _get_latest_returns(outcomes_df: DataFrame) -> DataFrame:
    latest_return = F.max(struct(*REQUEST_ORDER, "return_date")).alias("last_return")
    return outcomes_df.filter(succeeded()).groupBy("order_id").agg(latest_return)


def process_returns(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply each order's latest accepted return to all of its shipments.

    A return dated before any of the order's shipments is rejected. The result contains every
    shipment, with the id of the request that set its return date.
    """
    batch = RequestBatch(spark, data_dir, store_dir, "return_product")
    shop, requests_df = batch.shop, batch.pending()
    shipments_df = materialize(semi_join(shop.shippings, requests_df, "order_id"))
    last_shipped_df = shipments_df.groupBy("order_id").agg(
        F.max("shipping_date").alias("last_shipped")
    )
    enriched_df = lookup_join(requests_df, last_shipped_df, "order_id")
    outcomes_df = materialize(
        enriched_df.withColumn("outcome", evaluate_outcome("return_product"))
    )
    updates_df = lookup_join(
        shipments_df, _get_latest_returns(outcomes_df), "order_id", "inner"
    ).withColumns(
        {
            "return_date": col("last_return.return_date"),
            "delivery_status": lit("Delivered"),
        }
    )
    batch.publish(outcomes_df, [Write("upsert", "shippings", updates_df)])
    result_df = lookup_join(
        shop.shippings, _get_latest_returns(batch.outcomes()), "order_id"
    )
    return result_df.select(*shop.shippings.columns, "last_return.request_id")


def restock_and_set_stock(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply restocks and stock counts to every inventory row of their product, in request order.

    A stock count overwrites the previous level, so only the latest count and subsequent restocks
    matter. Returns every inventory row, with the number of requests applied to its product.
    """
    request_types = ("restock_product", "update_stock")
    batch = RequestBatch(spark, data_dir, store_dir, *request_types)
    shop = batch.shop
    sort_key = struct(*REQUEST_ORDER)
    requests_df = flag_matches(batch.pending(), shop.inventory, "product_id", "stocked")
    outcomes_df = materialize(
        requests_df.withColumn("outcome", evaluate_outcome(*request_types))
    )
    stock_counts_df = outcomes_df.filter(succeeded("update_stock"))
    latest_counts_df = stock_counts_df.groupBy("product_id").agg(
        F.max(sort_key).alias("last_count")
    )
    net_changes_df = (
        lookup_join(outcomes_df.filter(succeeded()), latest_counts_df, "product_id")
        .filter(col("last_count").isNull() | (sort_key >= col("last_count")))
        .groupBy("product_id")
        .agg(
            F.sum(when(is_type("update_stock"), col("quantity"))).alias("counted"),
            F.sum(when(is_type("restock_product"), col("quantity"))).alias("delivered"),
            F.max("request_day").alias("day"),
        )
    )
    update_exprs = {
        "stock": coalesce("counted", "stock") + null_to_zero("delivered"),
        "last_stock_date": col("day"),
    }
    updates_df = lookup_join(
        shop.inventory, net_changes_df, "product_id", "inner"
    ).withColumns(update_exprs)
    batch.publish(outcomes_df, [Write("upsert", "inventory", updates_df)])
    request_counts_df = (
        batch.outcomes().filter(succeeded()).groupBy("product_id").count()
    )
    return lookup_join(shop.inventory, request_counts_df, "product_id").select(
        "inventory_id",
        "product_id",
        "warehouse_id",
        "stock",
        "last_stock_date",
        null_to_zero("count").alias("requests_applied"),
    )
