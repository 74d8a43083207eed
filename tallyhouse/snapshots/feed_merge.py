"""Merge the change data capture (CDC) feed into stored tables and refresh derived tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tallyhouse.functions.logic import first_match
from tallyhouse.plans.feed import is_delete, get_latest_row_images, build_merge_writes
from tallyhouse.plans.sales import daily_revenue, get_paid_sales
from tallyhouse.session import map_concurrently, materialize
from tallyhouse.sources.shop import Shop
from tallyhouse.sources.store import Write


def diff_snapshots(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return each changed key with its ``action`` and its ``old`` and ``new`` rows.

    The comparison is null-safe and uses the columns of ``old_df``.
    """
    row_struct = struct(*[name for name in old_df.columns if name != key])
    joined_df = old_df.select(key, row_struct.alias("old")).join(
        new_df.select(key, row_struct.alias("new")), key, "full"
    )
    before, after = col("old"), col("new")
    action = first_match(
        [(before.isNull(), "INSERT"), (after.isNull(), "DELETE")], "UPDATE"
    )
    return joined_df.filter(~before.eqNullSafe(after)).select(
        key, action.alias("action"), before, after
    )


def order_snapshot_diff(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge the latest change per order into ``order_headers`` and return the net changes.

    Only orders present in the feed are compared or written. The merge is idempotent: replaying the
    same feed returns no differences and leaves the table unchanged.
    """
    shop = Shop.for_update(spark, data_dir, store_dir)
    feed_df = Shop(spark, data_dir).read("row_changes")
    row_images_df = materialize(get_latest_row_images(feed_df, "order_headers"))
    before_df = shop.order_headers.join(row_images_df, "order_id", "left_semi")
    shop.commit(build_merge_writes("order_headers", row_images_df))
    return diff_snapshots(
        before_df, row_images_df.filter(~is_delete()), "order_id"
    ).select(
        "order_id",
        "action",
        col("old.order_status").alias("old_status"),
        col("new.order_status").alias("new_status"),
    )


def build_daily_revenue_write(shop: Shop) -> Write:
    """Build a write that overwrites ``daily_revenue`` with totals computed from ``shop``."""
    dated_sales_df = get_paid_sales(shop).filter(col("order_date").isNotNull())
    return Write("replace", "daily_revenue", daily_revenue(dated_sales_df))


def refresh_daily_revenue(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Recompute ``daily_revenue``. Readers see the previous version until the commit completes."""
    store = Shop.for_update(spark, data_dir, store_dir)
    store.commit([build_daily_revenue_write(Shop(spark, data_dir))])
    return store.read("daily_revenue")


def daily_revenue_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge the feed into order headers and items and refresh ``daily_revenue`` in one commit.

    If the revenue table does not exist yet, it is first initialized from the pre-merge tables.
    """
    shop = Shop.for_update(spark, data_dir, store_dir)
    if "daily_revenue" not in shop.written_tables():
        shop.commit([build_daily_revenue_write(shop)])
    feed_df = Shop(spark, data_dir).read("row_changes")
    merge_writes = map_concurrently(
        spark,
        lambda table: build_merge_writes(
            table, materialize(get_latest_row_images(feed_df, table))
        ),
        ["order_headers", "order_items"],
    )
    staged_writes = shop.stage_all(write for writes in merge_writes for write in writes)
    shop.publish(
        [
            *staged_writes,
            shop.stage(build_daily_revenue_write(shop.preview(staged_writes))),
        ]
    )
    return shop.read("daily_revenue")
