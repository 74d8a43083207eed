"""Streaming jobs that enforce stock constraints on inventory changes and checkouts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tallyhouse.changes.batch import OUTCOMES_TABLE
from tallyhouse.changes.checkout import build_checkout_writes
from tallyhouse.changes.rules import is_type, succeeded
from tallyhouse.functions.dates import utc_day
from tallyhouse.functions.money import null_to_zero
from tallyhouse.plans.feed import (
    CHANGE_ORDER_COLUMNS,
    filter_table_changes,
    is_delete,
    get_latest_changes,
    build_merge_writes,
)
from tallyhouse.session import materialize
from tallyhouse.sources.shop import Shop
from tallyhouse.sources.store import Write
from tallyhouse.streaming.runner import Pace, Stream

STOCK_COLUMNS = ("product_id", "warehouse_id", "stock")


def stock_guard_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = Pace(),
    strict: bool = False,
) -> DataFrame:
    """Apply streamed changes to ``inventory``, rejecting upserts with null or negative stock.

    Rejected changes go to ``stock_quarantine``, or fail the stream if ``strict`` is set.
    ``last_stock_writes`` tracks the time of each row's latest change, including deletes, so a
    late-arriving change never overwrites a newer one. Returns the inventory with each row's
    rejection count. Stock outside the feed's int range is stored exactly but returned as null.
    """
    shop = Shop.for_update(spark, data_dir, store_dir)
    stream = Stream("stock_guard", shop, data_dir, pace)
    is_invalid = ~is_delete() & (col("stock").isNull() | (col("stock") < 0))

    def build_batch_writes(batch_df: DataFrame) -> list[Write]:
        if strict and (invalid_row := batch_df.filter(is_invalid).first()):
            raise ValueError(
                f"Refusing stock {invalid_row.stock} for product {invalid_row.product_id}."
            )
        change_order = struct(*CHANGE_ORDER_COLUMNS)
        last_applied_df = shop.read("last_stock_writes").select(
            "inventory_id", change_order.alias("applied")
        )
        latest_changes_df = materialize(
            get_latest_changes(
                batch_df.filter(~is_invalid), "inventory_id", STOCK_COLUMNS
            )
            .join(last_applied_df, "inventory_id", "left")
            .filter(col("applied").isNull() | (change_order > col("applied")))
            .withColumn("last_stock_date", utc_day("changed_at"))
        )
        return [
            *build_merge_writes("inventory", latest_changes_df),
            Write("upsert", "last_stock_writes", latest_changes_df),
            Write("append", "stock_quarantine", batch_df.filter(is_invalid)),
        ]

    changes_df = (
        filter_table_changes(stream.read("row_changes"), "inventory")
        .filter(col("inventory_id").isNotNull())
        .select(*CHANGE_ORDER_COLUMNS, "change_type", "inventory_id", *STOCK_COLUMNS)
    )
    stream.run(stream.once(changes_df, "change_id"), build_batch_writes)
    rejection_counts_df = shop.read("stock_quarantine").groupBy("inventory_id").count()
    inventory_df = shop.inventory.withColumn("stock", col("stock").try_cast("int"))
    return inventory_df.join(rejection_counts_df, "inventory_id", "left").select(
        "inventory_id",
        *STOCK_COLUMNS,
        "last_stock_date",
        null_to_zero("count").alias("refused_changes"),
    )


def checkout_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Accept or reject checkout requests as they arrive, without overselling.

    Each micro-batch is processed in request order against the stock remaining after earlier
    batches. As in ``batch_checkout``, its orders, remaining stock and ``request_outcomes`` rows are
    committed together. A request already processed by either job is never reprocessed.
    """
    shop = Shop.for_update(spark, data_dir, store_dir)
    stream = Stream("checkout", shop, data_dir, pace)
    requests_df = stream.read("requests").filter(is_type("place_order"))
    stream.run(requests_df, lambda batch_df: build_checkout_writes(batch_df, shop))
    outcomes_df = (
        shop.read(OUTCOMES_TABLE)
        .filter(is_type("place_order"))
        .withColumn("placed", succeeded())
    )
    return outcomes_df.select(
        "request_id", "product_id", "quantity", "eligible", "placed"
    )
