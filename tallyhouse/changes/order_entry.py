"""Append orders, line items, payments and shipments with caller-supplied ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from tallyhouse.changes import effects
from tallyhouse.changes.batch import (
    RequestBatch,
    resolve_first_wins,
    with_existence_flags,
)
from tallyhouse.changes.rules import REQUEST_ORDER, evaluate_outcome, succeeded
from tallyhouse.functions.money import to_money
from tallyhouse.operators.admission import grant_first_come_claims, flag_taken
from tallyhouse.operators.joins import flag_matches, semi_join
from tallyhouse.plans.bookkeeping import (
    build_customer_counters_write,
    build_log_write,
    with_category_id,
)
from tallyhouse.session import materialize
from tallyhouse.sources.store import Write

LINE_KEY = ["order_id", "product_id"]


def append_orders(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append valid orders, log each insert and update the customer counters."""
    batch = RequestBatch(spark, data_dir, store_dir, "add_order")
    id_cols = ("order_id", "customer_id", "seller_id", "product_id")
    requests_df = with_existence_flags(batch.pending(), batch.shop, *id_cols)
    outcomes_df = materialize(
        resolve_first_wins(requests_df, "add_order", "order_id", "order_id_exists")
    )
    writes = [
        effects.append_rows(outcomes_df, "order_headers"),
        build_log_write(batch.shop, effects.insert_log(outcomes_df)),
        build_customer_counters_write(
            batch.shop, effects.new_rows(outcomes_df, "order_headers")
        ),
    ]
    batch.publish(outcomes_df, writes)
    return batch.outcomes().select(
        "request_id",
        "outcome",
        "order_id",
        col("on_date").alias("order_date"),
        col("new_status").alias("order_status"),
    )


def append_order_items(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append valid line items with their computed totals, and a ledger entry for each.

    Both ``order_item_id`` and (order_id, product_id) must be unique. A request that violates either
    constraint reserves neither key.
    """
    batch = RequestBatch(spark, data_dir, store_dir, "add_order_item")
    shop = batch.shop
    pending_df = batch.pending()
    outcome = evaluate_outcome("add_order_item")
    requests_df = with_existence_flags(pending_df, shop, "order_item_id", "order_id")
    existing_items_df = semi_join(shop.order_items, pending_df, LINE_KEY)
    provisional_df = materialize(
        flag_matches(
            with_category_id(requests_df, shop, "left"),
            existing_items_df,
            LINE_KEY,
            "line_exists",
        )
        .withColumn("product_id_exists", col("category_id").isNotNull())
        .withColumn("outcome", outcome)
    )
    unique_keys = {"order_item_id_exists": ["order_item_id"], "line_exists": LINE_KEY}
    candidates_df = provisional_df.filter(succeeded()).select(
        *REQUEST_ORDER, "order_item_id", *LINE_KEY
    )
    accepted_df = grant_first_come_claims(
        candidates_df, list(unique_keys.values()), REQUEST_ORDER
    )
    flagged_df = provisional_df
    sort_key = struct(*REQUEST_ORDER)
    for exists_col, key_cols in unique_keys.items():
        flagged_df = (
            flagged_df.join(
                accepted_df.select(*key_cols, sort_key.alias("taken_at")),
                key_cols,
                "left",
            )
            .withColumn(exists_col, col(exists_col) | (col("taken_at") < sort_key))
            .drop("taken_at")
        )
    total_price = when(succeeded(), to_money(col("quantity") * col("price")))
    outcomes_df = materialize(
        flagged_df.withColumn("outcome", outcome).withColumn("total_price", total_price)
    )
    writes = [
        effects.append_rows(outcomes_df, "order_items"),
        effects.append_ledger(outcomes_df),
    ]
    batch.publish(outcomes_df, writes)
    line_total = col("total_price").cast("decimal(12,2)")
    return batch.outcomes().select("request_id", "outcome", "order_item_id", line_total)


def record_payments(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append valid payments and mark a pending order as shipped on its first completed payment."""
    batch = RequestBatch(spark, data_dir, store_dir, "process_payment")
    orders_df = batch.shop.order_headers
    requests_df = with_existence_flags(
        batch.pending(), batch.shop, "payment_id", "order_id"
    )
    evaluated_df = resolve_first_wins(
        requests_df, "process_payment", "payment_id", "payment_id_exists"
    )
    is_completed = succeeded() & (col("new_status") == "Completed")
    ships_order = (
        is_completed & (col("current_status") == "Pending") & ~col("paid_before")
    )
    flagged_df = flag_taken(
        evaluated_df, "order_id", REQUEST_ORDER, "paid_before", is_completed
    )
    outcomes_df = materialize(flagged_df.withColumn("ships_order", ships_order))
    shipped_df = orders_df.join(
        outcomes_df.filter("ships_order"), "order_id", "left_semi"
    )
    writes = [
        effects.append_rows(outcomes_df, "payments"),
        Write(
            "upsert",
            "order_headers",
            shipped_df.withColumn("order_status", lit("Shipped")),
        ),
        build_log_write(batch.shop, effects.shipping_log(outcomes_df)),
    ]
    batch.publish(outcomes_df, writes)
    return batch.outcomes().select(
        "request_id",
        "outcome",
        "payment_id",
        col("on_date").alias("payment_date"),
        "payment_mode",
        col("new_status").alias("payment_status"),
        "ships_order",
    )


def append_shippings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append valid shipments; an order may have any number of them."""
    batch = RequestBatch(spark, data_dir, store_dir, "add_shipping")
    requests_df = with_existence_flags(
        batch.pending(), batch.shop, "shipping_id", "order_id"
    )
    evaluated_df = resolve_first_wins(
        requests_df, "add_shipping", "shipping_id", "shipping_id_exists"
    )
    outcomes_df = materialize(evaluated_df)
    batch.publish(outcomes_df, [effects.append_rows(outcomes_df, "shippings")])
    return batch.outcomes().select(
        "request_id",
        "outcome",
        "shipping_id",
        col("on_date").alias("shipping_date"),
        "return_date",
        col("new_status").alias("delivery_status"),
    )
