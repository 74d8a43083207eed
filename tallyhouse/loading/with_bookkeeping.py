"""Backfill order history, applying triggers as if every row had just been inserted."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tallyhouse.domain import BUSINESS_DATE
from tallyhouse.operators.joins import semi_join
from tallyhouse.plans import bookkeeping
from tallyhouse.plans.sales import is_payment_completed
from tallyhouse.session import materialize
from tallyhouse.sources.shop import Shop
from tallyhouse.sources.store import Write


def load_with_triggers(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Load the orders in ``data_dir`` with triggers applied and return the order log.

    Logs every order as an insert, moves pending orders with a completed payment to 'Shipped', and
    populates the customer counters and category ledger. All four tables are overwritten from the
    source, so the load is idempotent.
    """
    source = Shop(spark, data_dir)
    target = Shop.for_update(spark, data_dir, store_dir)
    orders = source.order_headers
    status = col("order_status")
    completed_payments = source.payments.filter(is_payment_completed())
    paid_pending_orders = semi_join(
        orders.filter(status == "Pending"), completed_payments, "order_id"
    )
    status_updates = materialize(
        paid_pending_orders.select("order_id", lit("Shipped").alias("moved_to"))
    )
    updated_orders = orders.join(status_updates, "order_id", "left").withColumn(
        "order_status", coalesce("moved_to", status)
    )
    loaded_at = lit(f"{today}T00:00:00Z").cast("timestamp")
    order_log = bookkeeping.build_order_log_rows(
        orders, "INSERT", None, status, loaded_at
    ).unionByName(bookkeeping.build_shipped_on_payment_log(status_updates, loaded_at))
    order_lines = bookkeeping.with_category_id(source.order_items, source)
    target.commit(
        [
            Write("replace", "order_headers", updated_orders),
            bookkeeping.build_log_write(target, order_log, mode="replace"),
            Write(
                "replace",
                "customer_counters",
                bookkeeping.compute_order_counters(orders),
            ),
            Write(
                "replace",
                "category_ledger",
                bookkeeping.build_ledger_entries(order_lines, lit(today)),
            ),
        ]
    )
    return target.read("order_logs").drop("log_id", "changed_at")
