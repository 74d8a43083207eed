"""Reconcile incrementally maintained aggregates against a full recompute from the merged tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from tallyhouse.functions.money import to_cents, from_cents, to_money, null_to_zero
from tallyhouse.operators.joins import flag_matches, union_by_name
from tallyhouse.plans.feed import filter_table_changes, is_delete, get_latest_row_images
from tallyhouse.sources.schemas import get_primary_key
from tallyhouse.sources.shop import Shop

SIDES = ("booked", "actual")


def _build_reconciliation_entries(
    shop: Shop, table: str, increments: DataFrame
) -> DataFrame:
    """Union stored rows, latest row images and ``increments``, with ``booked``/``actual`` flags.

    A stored row with no entry in the change feed gets both flags, so the table is scanned once.
    """
    latest_images = get_latest_row_images(shop.read("row_changes"), table)
    stored_df = flag_matches(
        shop.read(table), latest_images, get_primary_key(table), "replaced", unique=True
    )
    return union_by_name(
        [
            stored_df.withColumns({"booked": lit(True), "actual": ~col("replaced")}),
            increments.withColumn("booked", lit(True)),
            latest_images.filter(~is_delete()).withColumn("actual", lit(True)),
        ]
    )


def _reconcile_ledger(shop: Shop) -> DataFrame:
    deltas = filter_table_changes(shop.read("row_changes"), "order_items").select(
        "change_id",
        "product_id",
        (null_to_zero("quantity").cast("bigint") - null_to_zero("old_quantity")).alias(
            "quantity"
        ),
        (null_to_zero("total_price") - null_to_zero("old_total_price")).alias(
            "total_price"
        ),
    )
    amounts = {"units": col("quantity"), "cents": to_cents("total_price")}
    sum_exprs = {
        f"{side}_{name}": F.sum(when(col(side), amount))
        for side in SIDES
        for name, amount in amounts.items()
    }
    product_totals = (
        _build_reconciliation_entries(shop, "order_items", deltas.distinct())
        .groupBy("product_id")
        .agg(*(total.alias(name) for name, total in sum_exprs.items()))
    )
    units = [
        to_money(null_to_zero(F.sum(f"{side}_units"))).alias(side) for side in SIDES
    ]
    revenue = [from_cents(F.sum(f"{side}_cents")).alias(side) for side in SIDES]
    measures = array(
        struct(lit("ledger_units").alias("measure"), *units),
        struct(lit("ledger_revenue").alias("measure"), *revenue),
    )
    return (
        shop.products.join(product_totals, "product_id", "left")
        .groupBy(col("category_id").alias("subject_id"))
        .agg(measures.alias("measures"))
        .select("subject_id", inline("measures"))
    )


def _reconcile_customer_counters(shop: Shop) -> DataFrame:
    inserts = filter_table_changes(shop.read("row_changes"), "order_headers").filter(
        "change_type = 'INSERT'"
    )
    return (
        _build_reconciliation_entries(
            shop, "order_headers", inserts.select("change_id", "customer_id").distinct()
        )
        .filter(col("customer_id").isNotNull())
        .groupBy(col("customer_id").alias("subject_id"))
        .agg(*(to_money(count_if(side)).alias(side) for side in SIDES))
        .withColumn("measure", lit("customer_orders"))
    )


def bookkeeping_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift in the category ledger and customer counters after applying the change feed.

    ``booked`` is the stored rows plus the increments that the ledger and counter streams derive
    from the feed. ``actual`` is recomputed from the tables with each row's latest change applied.
    Counters are never decremented, so a deleted order shows as drift.
    """
    shop = Shop(spark, data_dir)
    drift = to_money(col("booked") - col("actual")).alias("drift")
    return union_by_name(
        [_reconcile_ledger(shop), _reconcile_customer_counters(shop)]
    ).select("measure", "subject_id", *SIDES, drift)
