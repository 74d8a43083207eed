"""Daily sales snapshot table: one row per day, covering both paid and unpaid orders."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, current_timestamp, desc

from tallyhouse.domain import BUSINESS_DATE
from tallyhouse.functions.money import to_cents, null_to_zero, rounded_ratio
from tallyhouse.operators.joins import key_range_filter, semi_join
from tallyhouse.operators.ordered import top_n_per_group
from tallyhouse.plans.calendar import days_between, trading_days
from tallyhouse.plans.sales import sum_revenue
from tallyhouse.sources.shop import Shop
from tallyhouse.sources.store import Write

SNAPSHOT_TABLE = "daily_sales_snapshot"


def _get_daily_top_categories(shop: Shop, order_items_df: DataFrame) -> DataFrame:
    revenue_df = (
        order_items_df.join(shop.products, "product_id")
        .join(shop.categories, "category_id")
        .groupBy("order_date", col("category_name").alias("top_category"))
        .agg(sum_revenue())
    )
    top_categories_df = top_n_per_group(
        revenue_df, "order_date", [desc("revenue"), "top_category"], 1
    )
    return top_categories_df.select("order_date", "top_category")


def _count_new_customers(shop: Shop, order_history_df: DataFrame) -> DataFrame:
    return (
        order_history_df.groupBy("customer_id")
        .agg(F.min("order_date").alias("order_date"))
        .join(shop.customers.select("customer_id"), "customer_id")
        .groupBy("order_date")
        .agg(count("*").alias("new_customers"))
    )


def _build_snapshot_write(
    shop: Shop, dates_df: DataFrame, order_history_df: DataFrame
) -> Write:
    """Build an upsert with one snapshot row per date in ``dates_df``.

    ``order_history_df`` must include the first order of every customer who ordered on those dates.
    """
    orders_df = shop.order_headers.select("order_id", "order_date")
    order_items_df = shop.order_items.join(orders_df, "order_id").withColumn(
        "cents", to_cents("total_price")
    )
    daily_totals_df = order_items_df.groupBy("order_date").agg(
        countDistinct("order_id").alias("orders"),
        sum_revenue(),
        F.sum("quantity").alias("units"),
    )
    snapshot_df = (
        dates_df.join(daily_totals_df, "order_date", "left")
        .join(_count_new_customers(shop, order_history_df), "order_date", "left")
        .join(_get_daily_top_categories(shop, order_items_df), "order_date", "left")
        .select(
            col("order_date").alias("snapshot_date"),
            null_to_zero("orders").alias("total_orders"),
            null_to_zero("revenue").alias("total_revenue"),
            null_to_zero("units").alias("units_sold"),
            null_to_zero(rounded_ratio("revenue", "orders")).alias("avg_order_value"),
            null_to_zero("new_customers").alias("new_customers"),
            "top_category",
            current_timestamp().alias("captured_at"),
        )
    )
    return Write("upsert", SNAPSHOT_TABLE, snapshot_df)


def roll_up_days(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Upsert and return the snapshot for a date or date range, defaulting to yesterday.

    Dates with no sales are zero-filled. Rows outside the range are unchanged.
    """
    first_day = first_day or last_day or today - timedelta(days=1)
    last_day = last_day or first_day
    if last_day < first_day:
        raise ValueError(
            f"The range ends on {last_day}, before its start on {first_day}."
        )
    shop = Shop(spark, data_dir)
    store = Shop.for_update(spark, data_dir, store_dir)
    orders_df = shop.order_headers.filter(
        col("order_date").between(first_day, last_day)
    )
    dates_df = days_between(spark, first_day, last_day, "order_date")
    order_items_df = shop.order_items.filter(key_range_filter(orders_df, "order_id"))
    orders_to_date_df = shop.order_headers.filter(col("order_date") <= last_day)
    order_history_df = semi_join(orders_to_date_df, orders_df, "customer_id")
    filtered_shop = shop.with_rows(order_headers=orders_df, order_items=order_items_df)
    store.commit([_build_snapshot_write(filtered_shop, dates_df, order_history_df)])
    return store.read(SNAPSHOT_TABLE).filter(
        col("snapshot_date").between(first_day, last_day)
    )


def daily_sales_rollup(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill the snapshot from the first to the last order date and return the daily metrics."""
    shop = Shop(spark, data_dir)
    store = Shop.for_update(spark, data_dir, store_dir)
    dates_df = trading_days(shop.order_headers, "order_date")
    store.commit([_build_snapshot_write(shop, dates_df, shop.order_headers)])
    snapshot_dates_df = dates_df.withColumnRenamed("order_date", "snapshot_date")
    return (
        store.read(SNAPSHOT_TABLE)
        .join(snapshot_dates_df, "snapshot_date", "left_semi")
        .drop("captured_at")
    )
