"""Sales definitions and aggregations.

Payments carry no amount, and an order may have several completed ones. *Paid* sales count an
order's lines once per completed payment; ``count_once`` counts them once however often they were
paid. *Booked* sales also include each unpaid order once. Lines and payments are aggregated to one
row per order before joining, so repeated payments become a weight and never cause join fan-out.

A job that runs many reports materializes these aggregates once, with ``create_snapshot_with_sales``
or ``build_report_layout``, and the functions here then read them instead of the order lines.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    least,
    lit,
    row_number,
)

from tallyhouse.domain import DISPATCHED_STATUSES
from tallyhouse.functions.money import to_cents, from_cents, null_to_zero
from tallyhouse.operators.joins import lookup_join, semi_join, anti_join
from tallyhouse.plans.bookkeeping import compute_order_counters
from tallyhouse.sources.shop import Shop, create_snapshot
from tallyhouse.sources.store import Write

LINE_TOTALS_TABLE = "shared_line_totals"
ORDER_SALES_TABLE = "shared_order_sales"
PRODUCT_SALES_TABLE = "shared_product_sales"
PRODUCT_LINES_TABLE = "shared_product_lines"
CUSTOMER_SALES_TABLE = "shared_customer_sales"


def create_snapshot_with_sales(spark: SparkSession, data_dir: str) -> str:
    """Create a snapshot with precomputed sales per order and per product, and return its path."""
    shop = Shop(spark, create_snapshot(spark, data_dir))
    builders = {
        LINE_TOTALS_TABLE: line_totals,
        ORDER_SALES_TABLE: order_sales,
        PRODUCT_SALES_TABLE: product_sales,
    }
    for table, build_df in builders.items():
        shop.commit([Write("replace", table, build_df(shop))])
    return shop.root


def is_payment_completed() -> Column:
    """Return a condition that matches completed payments."""
    return col("payment_status") == "Completed"


def is_dispatched() -> Column:
    """Return a condition that matches dispatched orders."""
    return col("order_status").isin(*DISPATCHED_STATUSES)


def count_completed_payments(payments: DataFrame) -> DataFrame:
    """Count completed payments as ``times_paid`` for each ``order_id`` that has any."""
    return (
        payments.filter(is_payment_completed())
        .groupBy("order_id")
        .agg(count("*").alias("times_paid"))
    )


def aggregate_order_totals(lines: DataFrame) -> DataFrame:
    """Aggregate ``lines``, ``units`` and ``cents`` per order id, counting each line once."""
    return lines.groupBy("order_id").agg(
        count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(to_cents("total_price")).alias("cents"),
    )


def join_on_order_id(
    orders: DataFrame, per_order: DataFrame, how: str = "inner"
) -> DataFrame:
    """Sort-merge join two DataFrames that each cover most orders.

    Neither is worth broadcasting, however low Spark's size estimate for a narrow, compressed table.
    """
    return orders.join(per_order.hint("merge"), "order_id", how)


def _scale_totals(orders: DataFrame, weight: Column) -> DataFrame:
    total_columns = ("lines", "units", "cents")
    return orders.withColumns(
        {name: null_to_zero(name) * weight for name in total_columns}
    )


def line_totals(shop: Shop) -> DataFrame:
    """Return the per-order totals of all lines, using the precomputed table if available."""
    if LINE_TOTALS_TABLE in shop.written_tables():
        return shop.read(LINE_TOTALS_TABLE)
    return aggregate_order_totals(shop.order_items)


def order_sales(shop: Shop) -> DataFrame:
    """Return every order with its line totals and ``times_paid``, each null if it has none."""
    if ORDER_SALES_TABLE in shop.written_tables():
        return shop.read(ORDER_SALES_TABLE)
    return join_on_order_id(
        get_order_sales(shop, "left"), count_completed_payments(shop.payments), "left"
    )


def get_order_sales(shop: Shop, how: str = "inner") -> DataFrame:
    """Return paid and unpaid orders with line totals; a left join keeps orders without lines."""
    if ORDER_SALES_TABLE in shop.written_tables():
        orders = shop.read(ORDER_SALES_TABLE).drop("times_paid")
        return orders if how == "left" else orders.filter("lines IS NOT NULL")
    return join_on_order_id(shop.order_headers, line_totals(shop), how)


def get_paid_orders(shop: Shop, count_once: bool = False) -> DataFrame:
    """Return the orders that have a completed payment, with ``times_paid``."""
    if ORDER_SALES_TABLE in shop.written_tables():
        paid_orders = (
            shop.read(ORDER_SALES_TABLE)
            .filter("times_paid > 0")
            .drop("lines", "units", "cents")
        )
    else:
        paid_orders = join_on_order_id(
            shop.order_headers, count_completed_payments(shop.payments)
        )
    return (
        paid_orders.withColumn("times_paid", lit(1).cast("bigint"))
        if count_once
        else paid_orders
    )


def get_paid_sales(shop: Shop, count_once: bool = False) -> DataFrame:
    """Return one row per paid order with lines: its header and its paid lines, units and cents."""
    orders = order_sales(shop).filter("lines IS NOT NULL AND times_paid IS NOT NULL")
    return _scale_totals(orders, lit(1) if count_once else col("times_paid"))


def get_booked_sales(
    shop: Shop, count_once: bool = False, paid_only: bool = False
) -> DataFrame:
    """Return one row per order with its booked lines, units and cents.

    With ``paid_only`` an unpaid order keeps its row but has totals of 0.
    """
    weight = coalesce("times_paid", lit(0 if paid_only else 1))
    return _scale_totals(
        order_sales(shop), least(weight, lit(1)) if count_once else weight
    )


def filter_order_tables(shop: Shop, table: str, condition: Column) -> Shop:
    """Filter one order table by ``condition`` and restrict the others to the matching orders."""
    filtered_df = shop.read(table).filter(condition)
    other_tables = {"order_headers", "order_items", "payments"} - {table}
    related_dfs = {
        name: semi_join(shop.read(name), filtered_df, "order_id")
        for name in other_tables
    }
    return shop.with_rows(**related_dfs, **{table: filtered_df})


def get_paid_lines(
    shop: Shop, count_once: bool = False, with_product: bool = False
) -> DataFrame:
    """Return the lines of paid orders, with the order header and the paid ``units`` and ``cents``.

    ``with_product`` inner joins the products, dropping lines of unknown ones. That join runs first,
    so the result stays partitioned by order, as required for counting distinct orders.
    """
    lines = shop.order_items
    if with_product:
        lines = lookup_join(lines, shop.products, "product_id", "inner")
    paid_orders = get_paid_orders(shop, count_once).drop("product_id")
    return _with_paid_amounts(
        lookup_join(lines, paid_orders.hint("merge"), "order_id", "inner")
    )


def _with_paid_amounts(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {
            "units": col("quantity") * col("times_paid"),
            "cents": to_cents("total_price") * col("times_paid"),
        }
    )


def product_lines(shop: Shop) -> DataFrame:
    """Return all lines, clustered by product, with the product's ``category_id`` and ``cogs``.

    Lines of paid orders have ``order_date`` and ``times_paid``. ``first_in_order`` flags one line
    per order and product, so that a product's orders can be counted without a distinct count.
    """
    order_product_window = Window.partitionBy("order_id", "product_id").orderBy(
        "order_item_id"
    )
    lines = shop.order_items.withColumn(
        "first_in_order", row_number().over(order_product_window) == 1
    )
    paid_orders = get_paid_orders(shop).select("order_id", "order_date", "times_paid")
    costs = shop.products.select("product_id", "category_id", "cogs").hint("merge")
    return lookup_join(
        join_on_order_id(lines.drop("order_item_id"), paid_orders, "left"),
        costs,
        "product_id",
    )


def _read_shared_paid_lines(shop: Shop) -> DataFrame:
    return _with_paid_amounts(
        shop.read(PRODUCT_LINES_TABLE).filter("times_paid IS NOT NULL")
    )


def get_product_lines(shop: Shop) -> DataFrame:
    """Return all lines for grouping by product.

    The shared table is preferred, as it pre-aggregates to one row per product before the shuffle.
    """
    return shop.read(
        PRODUCT_LINES_TABLE
        if PRODUCT_LINES_TABLE in shop.written_tables()
        else "order_items"
    )


def get_paid_category_lines(shop: Shop, count_once: bool = False) -> DataFrame:
    """Return the paid lines that have a ``category_id``, with ``cogs`` and ``order_date``."""
    if PRODUCT_LINES_TABLE in shop.written_tables() and not count_once:
        lines = _read_shared_paid_lines(shop)
    else:
        lines = get_paid_lines(shop, count_once, with_product=True)
    return lines.filter("category_id IS NOT NULL")


def sum_revenue(name: str = "revenue") -> Column:
    """Sum ``cents`` as a money amount, defaulting to 0 if there are no values."""
    return from_cents(F.sum("cents")).alias(name)


def product_sales(shop: Shop, count_once: bool = False) -> DataFrame:
    """Return paid sales per product id: orders, lines, units, revenue and summed unit prices."""
    if PRODUCT_SALES_TABLE in shop.written_tables() and not count_once:
        return shop.read(PRODUCT_SALES_TABLE)
    unit_price_sum = from_cents(F.sum(to_cents("price_per_unit") * col("times_paid")))
    if PRODUCT_LINES_TABLE in shop.written_tables() and not count_once:
        lines = _read_shared_paid_lines(shop)
        order_count = count_if("first_in_order")
    else:
        lines = get_paid_lines(shop, count_once)
        order_count = countDistinct("order_id")
    return lines.groupBy("product_id").agg(
        order_count.alias("orders"),
        F.sum("times_paid").alias("lines"),
        F.sum("units").alias("units_sold"),
        sum_revenue(),
        unit_price_sum.alias("unit_price_sum"),
    )


def customer_sales(
    shop: Shop, count_once: bool = False, paid_only: bool = False
) -> DataFrame:
    """Return booked sales per customer id: order count, last order date, lines and revenue."""
    if CUSTOMER_SALES_TABLE in shop.written_tables() and not (count_once or paid_only):
        return shop.read(CUSTOMER_SALES_TABLE)
    return (
        get_booked_sales(shop, count_once, paid_only)
        .groupBy("customer_id")
        .agg(
            count("*").alias("total_orders"),
            F.max("order_date").alias("last_order_date"),
            F.sum("lines").alias("lines"),
            sum_revenue(),
        )
    )


def get_customer_order_counters(shop: Shop) -> DataFrame:
    """Return per-customer counters over all orders, using the precomputed table if available."""
    if CUSTOMER_SALES_TABLE in shop.written_tables():
        return shop.read(CUSTOMER_SALES_TABLE).drop("lines", "revenue")
    return compute_order_counters(shop.order_headers)


def aggregate_ordered_revenue_by_product(shop: Shop) -> DataFrame:
    """Return each ordered product with the ``revenue`` of all its lines, paid or not."""
    lines = get_product_lines(shop).withColumn("cents", to_cents("total_price"))
    return shop.products.join(
        lines.groupBy("product_id").agg(sum_revenue()), "product_id"
    )


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Aggregate ``orders`` and ``revenue`` per ``order_date``; expects one row per order."""
    return sales.groupBy("order_date").agg(count("*").alias("orders"), sum_revenue())


def filter_unpaid_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the orders without a completed payment."""
    return anti_join(orders, payments.filter(is_payment_completed()), "order_id")
