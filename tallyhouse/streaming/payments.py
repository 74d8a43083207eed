"""Streaming jobs over payments: marking paid orders as shipped and updating daily revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, when

from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans.bookkeeping import (
    add_to_totals,
    build_log_write,
    build_shipped_on_payment_log,
)
from tallyhouse.plans.sales import is_payment_completed, get_paid_sales, sum_revenue
from tallyhouse.session import materialize
from tallyhouse.sources.shop import Shop
from tallyhouse.sources.store import Write
from tallyhouse.streaming.changed_orders import ChangedOrdersStream
from tallyhouse.streaming.runner import Pace


def payment_ships_order_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain ``order_statuses``, transitioning pending orders to 'Shipped' once they are paid.

    Orders and payments arrive as two streams or are committed by other jobs. Whichever arrives
    second is joined to the other's stored row. Each transition is logged once in ``order_logs``.
    """
    shop = Shop.for_update(spark, data_dir, store_dir)
    status = col("order_status")
    should_ship = status.eqNullSafe("Pending") & col("first_paid_date").isNotNull()

    def build_writes(changed_orders: Shop) -> list[Write]:
        first_paid_date = F.min("payment_date").alias("first_paid_date")
        paid_df = (
            changed_orders.payments.filter(is_payment_completed())
            .groupBy("order_id")
            .agg(first_paid_date)
        )
        status_columns = {
            "moved": should_ship,
            "order_status": when(should_ship, "Shipped").otherwise(status),
        }
        current_df = materialize(
            changed_orders.order_headers.join(paid_df, "order_id", "left").withColumns(
                status_columns
            )
        )
        previous_df = changed_orders.read("order_statuses")
        newly_shipped_df = current_df.filter("moved").join(
            previous_df.filter("moved"), "order_id", "left_anti"
        )
        return [
            Write(
                "delete",
                "order_statuses",
                previous_df.join(current_df, "order_id", "left_anti"),
            ),
            Write("upsert", "order_statuses", current_df),
            build_log_write(
                shop,
                build_shipped_on_payment_log(newly_shipped_df, current_timestamp()),
            ),
        ]

    stream = ChangedOrdersStream("payment_ships_order", shop, data_dir, pace)
    stream.follow(["order_headers", "payments"], "order_statuses", build_writes)
    return shop.read("order_statuses")


def daily_revenue_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Update ``daily_revenue`` as payments arrive and other jobs commit orders and order items.

    ``counted_orders`` stores each order's contribution and ``counted_days`` stores the daily totals.
    When an order changes, its old contribution is retracted, the new one is added, and the affected
    days are copied to ``daily_revenue``. This avoids double counting after a manual refresh.
    """
    shop = Shop.for_update(spark, data_dir, store_dir)
    stream = ChangedOrdersStream("daily_revenue", shop, data_dir, pace)

    def build_writes(changed_orders: Shop) -> list[Write]:
        previous_df = changed_orders.read("counted_orders")
        current_df = materialize(
            get_paid_sales(changed_orders)
            .select(previous_df.columns)
            .dropna(subset="order_date")
        )
        retractions_df = previous_df.withColumns(
            {"cents": -col("cents"), "orders": lit(-1)}
        )
        daily_deltas_df = (
            union_by_name([current_df.withColumn("orders", lit(1)), retractions_df])
            .groupBy("order_date")
            .agg(F.sum("orders").alias("orders"), sum_revenue())
        )
        daily_totals_df = materialize(
            add_to_totals(shop, "counted_days", daily_deltas_df).rows
        )
        mode = "upsert" if stream.has_started() else "replace"
        return [
            Write(
                "delete",
                "counted_orders",
                previous_df.join(current_df, "order_id", "left_anti"),
            ),
            Write("upsert", "counted_orders", current_df),
            Write("upsert", "counted_days", daily_totals_df),
            Write("delete", "daily_revenue", daily_totals_df.filter("orders = 0")),
            Write(mode, "daily_revenue", daily_totals_df.filter("orders > 0")),
        ]

    stream.follow(["payments"], "counted_orders", build_writes)
    return shop.read("daily_revenue")
