"""Checkout: convert purchase requests into orders without overselling stock."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, struct, when

from tallyhouse.changes import effects
from tallyhouse.changes.batch import (
    OUTCOMES_TABLE,
    RequestBatch,
    get_unprocessed_requests,
    with_existence_flags,
    assign_sequential_ids,
)
from tallyhouse.changes.rules import (
    ENTITY_ID_COLUMNS,
    REQUEST_ORDER,
    is_type,
    evaluate_outcome,
    succeeded,
)
from tallyhouse.functions.money import to_money, null_to_zero
from tallyhouse.operators.admission import allocate_budget
from tallyhouse.operators.joins import lookup_join, semi_join, union_by_name
from tallyhouse.operators.ordered import running_min, running_sum, with_running
from tallyhouse.plans.bookkeeping import (
    build_customer_counters_write,
    build_log_write,
    get_sellable_stock,
    build_stock_deduction_write,
)
from tallyhouse.session import materialize
from tallyhouse.sources.schemas import get_primary_key
from tallyhouse.sources.shop import Shop
from tallyhouse.sources.store import Write

CHECKOUT_TABLES = ("order_headers", "order_items", "payments", "shippings")
CHECKOUT_ARGUMENTS = ("request_type", *ENTITY_ID_COLUMNS, "quantity", "payment_mode")


def evaluate_checkouts(requests_df: DataFrame, shop: Shop) -> DataFrame:
    """Evaluate deduplicated 'place_order' requests in request order against the stock in ``shop``.

    Adds ``outcome``, ``eligible`` (passes every check except possibly stock level), ``available``
    (stock remaining before the request), and the product's ``price`` and ``category_id``.
    """
    outcome = evaluate_outcome("place_order")
    catalog_df = shop.products.select("product_id", "price", "category_id").join(
        get_sellable_stock(shop.inventory), "product_id", "left"
    )
    flagged_df = with_existence_flags(requests_df, shop, "customer_id", "seller_id")
    eligibility_inputs = {
        "product_id_exists": col("price").isNotNull(),
        "stocked": col("sellable").isNotNull(),
        "available": col("quantity"),
    }
    validated_df = materialize(
        lookup_join(flagged_df, catalog_df, "product_id")
        .withColumns(eligibility_inputs)
        .withColumn("eligible", outcome == "placed")
        .withColumn(
            "claim", null_to_zero(when(col("eligible"), col("quantity"))).cast("bigint")
        )
        .drop("available")
    )
    demand_df = validated_df.filter("stocked")
    allocated_df = allocate_budget(
        demand_df, "product_id", REQUEST_ORDER, "claim", "sellable"
    )
    return union_by_name(
        [allocated_df, validated_df.filter(~col("stocked"))]
    ).withColumn("outcome", outcome)


def build_checkout_writes(requests_df: DataFrame, shop: Shop) -> list[Write]:
    """Evaluate unprocessed 'place_order' requests and return the resulting table writes.

    Both batch and streaming checkout use this function, so they share one record of processed
    requests.
    """
    quantity = col("quantity")
    checkouts_df = requests_df.filter(is_type("place_order")).select(
        *REQUEST_ORDER, *CHECKOUT_ARGUMENTS
    )
    evaluated_df = evaluate_checkouts(
        get_unprocessed_requests(checkouts_df, shop), shop
    ).withColumns(
        {
            "total_price": when(succeeded(), to_money(quantity * col("price"))),
            "stock_left": when(succeeded(), col("available") - quantity),
            "ships_order": succeeded(),
        }
    )
    request_type_by_key = {
        get_primary_key(table): "place_order" for table in CHECKOUT_TABLES
    }
    outcomes_df = assign_sequential_ids(
        materialize(evaluated_df), shop, **request_type_by_key
    )
    return [
        *[effects.append_rows(outcomes_df, table) for table in CHECKOUT_TABLES],
        build_stock_deduction_write(shop, outcomes_df.filter(succeeded())),
        build_log_write(
            shop, effects.insert_log(outcomes_df), effects.shipping_log(outcomes_df)
        ),
        build_customer_counters_write(
            shop, effects.new_rows(outcomes_df, "order_headers")
        ),
        effects.append_ledger(outcomes_df),
        Write("append", OUTCOMES_TABLE, outcomes_df),
    ]


def batch_checkout(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Place orders against available stock, in request order.

    A rejected request reserves no stock, so later, smaller requests can still succeed. A successful
    request creates an order, a line item at the catalog price, a completed payment and a pending
    shipment, and deducts its quantity from every inventory row of the product. These tables, the
    order log, the customer counters and the category ledger are updated atomically. A
    ``stock_left`` that overflows an int is returned as null; ``request_outcomes`` stores the value.
    """
    batch = RequestBatch(spark, data_dir, store_dir, "place_order")
    batch.shop.commit(build_checkout_writes(batch.requests, batch.shop))
    stock_left = col("stock_left").try_cast("int").alias("stock_left")
    return batch.outcomes().select(
        "request_id", "outcome", "order_id", "total_price", stock_left
    )


def warehouse_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the units each inventory row supplies to each checkout that pooled stock can fill.

    For each product, running totals map inventory rows (in warehouse order) and accepted requests
    to consecutive intervals. Every interval end marks the end of one allocation, between the first
    inventory row and the first request that end at or after it. A single ordered pass over the
    endpoints finds both, which avoids joining each request to every inventory row of its product.
    """
    shop = Shop(spark, data_dir)
    requests_df = (
        shop.read("requests")
        .filter(is_type("place_order") & (col("quantity") >= 1))
        .select(*REQUEST_ORDER, "product_id", col("quantity").cast("bigint"))
        .distinct()
    )
    inventory_df = shop.inventory.filter(col("stock") > 0).drop("last_stock_date")
    total_stock_df = inventory_df.groupBy("product_id").agg(
        F.sum("stock").alias("pool")
    )
    demand_df = materialize(
        lookup_join(requests_df, total_stock_df, "product_id", "inner")
    )
    start_offset = col("pool") - col("available")
    request_intervals_df = (
        allocate_budget(demand_df, "product_id", REQUEST_ORDER, "quantity", "pool")
        .filter(col("quantity") <= col("available"))
        .withColumns({"start": start_offset, "end": start_offset + col("quantity")})
        .select(
            "product_id", "end", struct("end", "start", "request_id").alias("request")
        )
    )
    inventory_intervals_df = (
        with_running(
            semi_join(inventory_df, demand_df, "product_id"),
            ["warehouse_id", "inventory_id"],
            {"end": running_sum("stock")},
            by="product_id",
        )
        .withColumn("start", col("end") - col("stock"))
        .withColumn("row", struct("end", "start", "inventory_id", "warehouse_id"))
        .select("product_id", "end", "row")
    )
    allocations_df = with_running(
        request_intervals_df.join(
            inventory_intervals_df, ["product_id", "end"], "full"
        ),
        [desc("end")],
        {"taker": running_min("request"), "source": running_min("row")},
        by="product_id",
    )
    return allocations_df.filter(col("taker").isNotNull()).select(
        "taker.request_id",
        "source.inventory_id",
        "product_id",
        "source.warehouse_id",
        (col("end") - greatest("taker.start", "source.start"))
        .cast("int")
        .alias("units"),
        (col("source.end") - col("end")).try_cast("int").alias("stock_left"),
    )
