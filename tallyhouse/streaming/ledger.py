"""Streaming job that builds the category sales ledger from order item changes."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import utc_day
from tallyhouse.functions.money import null_to_zero
from tallyhouse.plans.bookkeeping import build_ledger_entries, with_category_id
from tallyhouse.plans.feed import CHANGE_ORDER_COLUMNS, filter_table_changes
from tallyhouse.sources.shop import Shop
from tallyhouse.sources.store import Write
from tallyhouse.streaming.runner import Pace, Stream


def category_ledger_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append the quantity and revenue deltas of each order item change to ``category_ledger``.

    Changes with zero deltas produce no entry. Changes for unknown products go to
    ``ledger_quarantine``. Returns the change feed's entries, excluding those created by requests.
    """
    shop = Shop.for_update(spark, data_dir, store_dir)
    stream = Stream("category_ledger", shop, data_dir, pace)

    def build_writes(batch_df: DataFrame) -> list[Write]:
        entries_df = build_ledger_entries(
            with_category_id(batch_df, shop), utc_day("changed_at")
        )
        unmatched_df = batch_df.join(shop.products, "product_id", "left_anti")
        return [
            Write("append", "category_ledger", entries_df),
            Write("append", "ledger_quarantine", unmatched_df),
        ]

    deltas_df = filter_table_changes(stream.read("row_changes"), "order_items").select(
        *CHANGE_ORDER_COLUMNS,
        "order_item_id",
        "product_id",
        (null_to_zero("quantity").cast("bigint") - null_to_zero("old_quantity")).alias(
            "quantity"
        ),
        (null_to_zero("total_price") - null_to_zero("old_total_price")).alias(
            "total_price"
        ),
    )
    stream.run(stream.once(deltas_df, "change_id"), build_writes)
    return shop.read("category_ledger").filter("change_id IS NOT NULL")
