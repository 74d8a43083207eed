"""Derived table updates for writes to orders, line items, payments and inventory.

Loads, request batches and streams all maintain the order log, customer counters and category ledger
through these functions, so the same rules apply to every ingestion path.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from tallyhouse.functions.money import to_money
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.operators.ordered import with_row_number
from tallyhouse.sources.shop import Shop
from tallyhouse.sources.store import Write

# Each commit allocates log ids from a range of this size, above those of all earlier commits.
LOG_IDS_PER_COMMIT = 2**40


def build_order_log_rows(
    orders: DataFrame,
    action: str,
    old_status: Column | str | None,
    new_status: Column | str | None,
    changed_at: Column,
) -> DataFrame:
    """Build one log row per row of ``orders``. String statuses are literals, not column names."""
    return orders.select(
        "order_id",
        col("request_id" if "request_id" in orders.columns else "order_id").alias(
            "cause"
        ),
        lit(action).alias("action"),
        lit(old_status).cast("string").alias("old_status"),
        lit(new_status).cast("string").alias("new_status"),
        changed_at.alias("changed_at"),
    )


def build_shipped_on_payment_log(orders: DataFrame, changed_at: Column) -> DataFrame:
    """Build log rows for orders that move from Pending to Shipped on a completed payment."""
    return build_order_log_rows(orders, "UPDATE", "Pending", "Shipped", changed_at)


def build_log_write(shop: Shop, *log_dfs: DataFrame, mode: str = "append") -> Write:
    """Build the write of ``build_order_log_rows`` output for the next commit of ``shop``.

    Log ids increase by timestamp, then by originating request, with an INSERT before its UPDATE.
    """
    numbered = with_row_number(
        union_by_name(log_dfs), ["changed_at", "cause", "action"], "place"
    )
    log_id = shop.commits * LOG_IDS_PER_COMMIT + col("place")
    return Write(mode, "order_logs", numbered.withColumn("log_id", log_id))


def compute_order_counters(orders: DataFrame) -> DataFrame:
    """Compute ``total_orders`` and ``last_order_date`` per customer id."""
    return orders.groupBy("customer_id").agg(
        count("*").alias("total_orders"), F.max("order_date").alias("last_order_date")
    )


def add_to_totals(
    shop: Shop, table: str, increments: DataFrame, max_cols: Sequence[str] = ()
) -> Write:
    """Build an upsert that adds ``increments``, one row per key, to the totals in ``table``.

    Columns in ``max_cols`` take the maximum instead of the sum.
    """
    existing = shop.read(table)
    key, *measures = existing.columns
    totals = (
        existing.join(increments, key, "left_semi")
        .unionByName(increments)
        .groupBy(key)
        .agg(
            *[
                (F.max if name in max_cols else F.sum)(name).alias(name)
                for name in measures
            ]
        )
    )
    casts = {
        field.name: col(field.name).cast(field.dataType) for field in existing.schema
    }
    return Write("upsert", table, totals.withColumns(casts))


def build_customer_counters_write(shop: Shop, orders: DataFrame) -> Write:
    """Build an upsert that adds ``orders`` to the existing customer counters."""
    return add_to_totals(
        shop, "customer_counters", compute_order_counters(orders), ["last_order_date"]
    )


def with_category_id(
    line_items: DataFrame, shop: Shop, how: str = "inner"
) -> DataFrame:
    """Enrich each line item with its product's ``category_id``."""
    categories = shop.products.select("product_id", "category_id")
    return line_items.drop("category_id").join(categories, "product_id", how)


def build_ledger_entries(line_items: DataFrame, sale_date: Column) -> DataFrame:
    """Build ledger entries for line items with a nonzero quantity or total price.

    ``line_items`` must already have a ``category_id``.
    """
    nonzero_items = line_items.filter(
        (col("quantity") != 0) | (col("total_price") != 0)
    )
    return nonzero_items.withColumns(
        {"revenue": to_money("total_price"), "sale_date": sale_date}
    )


def get_sellable_stock(inventory: DataFrame) -> DataFrame:
    """Return the ``sellable`` units for each product in ``inventory``.

    A sale deducts from all of a product's rows, so this is their minimum stock, floored at zero.
    """
    min_stock = greatest(F.min("stock"), lit(0)).cast("bigint")
    return inventory.groupBy("product_id").agg(min_stock.alias("sellable"))


def apply_stock_adjustments(
    inventory: DataFrame, requests: DataFrame, units: Column
) -> DataFrame:
    """Add each request's ``units`` to its product's inventory rows and return the affected rows."""
    net_adjustments = requests.groupBy("product_id").agg(
        F.sum(units).alias("_units"), F.max("request_day").alias("_day")
    )
    updates = {"stock": col("stock") + col("_units"), "last_stock_date": col("_day")}
    adjusted = lookup_join(
        inventory, net_adjustments, "product_id", "inner"
    ).withColumns(updates)
    return adjusted.select(inventory.columns)


def build_stock_deduction_write(shop: Shop, sales: DataFrame) -> Write:
    """Build an upsert deducting each sale's ``quantity`` from all its product's inventory rows."""
    return Write(
        "upsert",
        "inventory",
        apply_stock_adjustments(shop.inventory, sales, -col("quantity")),
    )
