"""Physical table layout for a job that runs dozens of reports.

Most reports join or group the same tables by the same three keys. Writing copies bucketed by those
keys once lets Spark run these steps without a shuffle. Tables that map between keys, such as names
per order or line items per product, are also materialized once.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, countDistinct, lit, pmod

from tallyhouse.plans import sales
from tallyhouse.plans.names import SHARED_NAMES, names_per_order
from tallyhouse.session import (
    BUCKET_KEY_SETTING,
    SMALL_TASK_BYTES,
    apply_defaults,
    map_concurrently,
    get_max_rows_per_group,
    clone_session,
)
from tallyhouse.sources.schemas import get_primary_key
from tallyhouse.sources.shop import Shop, create_snapshot
from tallyhouse.sources.store import Staged, Write

BUCKET_KEYS = {
    "order_items": "order_id",
    "order_headers": "order_id",
    "payments": "order_id",
    "shippings": "order_id",
    "products": "product_id",
    "inventory": "product_id",
    "customers": "customer_id",
}

# Tables that need unique primary keys for the shared name and line item tables to be precomputed.
PARENT_TABLES = ("order_headers", "sellers", "customers", "products")

# Columns with too many distinct values to benefit from Parquet dictionary encoding.
HIGH_CARDINALITY_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "price_per_unit",
    "total_price",
)

# Bytes of input Parquet per bucket, so that the task count scales with the input size.
TARGET_BUCKET_BYTES = 3 * SMALL_TASK_BYTES

# Parquet v2 delta-encodes increasing ids. Files this compact understate the in-memory size of their
# rows, hence the low broadcast threshold.
LAYOUT_DEFAULTS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "9",
    "parquet.writer.version": "v2",
    **{
        f"parquet.enable.dictionary#{column}": "false"
        for column in HIGH_CARDINALITY_COLUMNS
    },
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.files.maxPartitionBytes": str(TARGET_BUCKET_BYTES),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(SMALL_TASK_BYTES),
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(
        TARGET_BUCKET_BYTES
    ),
}

# A function that builds a table, and its optional bucket key.
TableBuildSpec = tuple[Callable[[Shop], DataFrame], str | None]


def build_report_layout(spark: SparkSession, data_dir: str) -> Shop:
    """Create a snapshot with bucketed tables and precomputed sales and name tables.

    Only the returned shop's session has the bucket metadata; others read the same rows unbucketed.
    Spark cannot split a bucket, so a key that is skewed in any table is not used for bucketing.
    """
    shop = Shop(clone_session(spark), create_snapshot(spark, data_dir))
    buckets = _estimate_bucket_count(shop)
    apply_defaults(shop.spark, LAYOUT_DEFAULTS)
    # A join side aggregated into more partitions would make Spark shuffle the bucketed side too.
    shop.spark.conf.set("spark.sql.shuffle.partitions", buckets)

    balanced_flags = map_concurrently(
        spark, partial(_has_balanced_buckets, shop, buckets), BUCKET_KEYS
    )
    skewed_keys = {
        key
        for key, is_balanced in zip(BUCKET_KEYS.values(), balanced_flags)
        if not is_balanced
    }

    def write_tables(specs: Mapping[str, TableBuildSpec]) -> None:
        def stage_table(table: str) -> Staged:
            build_df, key = specs[table]
            if key is None or key in skewed_keys:
                return shop.stage(Write("replace", table, build_df(shop)))
            return shop.stage_in_buckets(table, build_df(shop), key, buckets)

        shop.publish(map_concurrently(spark, stage_table, specs))

    tables_to_bucket = {
        table: key for table, key in BUCKET_KEYS.items() if key not in skewed_keys
    }
    write_tables(
        {
            table: (partial(Shop.read, table=table), key)
            for table, key in tables_to_bucket.items()
        }
    )
    if "order_id" not in skewed_keys:
        shop.spark.conf.set(BUCKET_KEY_SETTING, "order_id")
    write_tables({sales.LINE_TOTALS_TABLE: (sales.line_totals, "order_id")})
    write_tables({sales.ORDER_SALES_TABLE: (sales.order_sales, "order_id")})
    derived_specs: dict[str, TableBuildSpec] = {
        sales.CUSTOMER_SALES_TABLE: (sales.customer_sales, "customer_id")
    }
    if all(map_concurrently(spark, partial(_has_unique_ids, shop), PARENT_TABLES)):
        for reference, table in SHARED_NAMES.items():
            derived_specs[table] = (
                partial(names_per_order, reference=reference),
                "order_id",
            )
        if "order_id" not in skewed_keys:
            derived_specs[sales.PRODUCT_LINES_TABLE] = (sales.product_lines, None)
    write_tables(derived_specs)
    write_tables({sales.PRODUCT_SALES_TABLE: (sales.product_sales, "product_id")})
    return shop


def _estimate_bucket_count(shop: Shop) -> int:
    """Estimate a bucket count that keeps buckets small and uses the available cores."""
    shuffle_partitions = int(shop.spark.conf.get("spark.sql.shuffle.partitions"))
    min_buckets = min(shuffle_partitions, shop.spark.sparkContext.defaultParallelism)
    return max(min_buckets, sum(map(shop.size, BUCKET_KEYS)) // TARGET_BUCKET_BYTES)


def _has_balanced_buckets(shop: Shop, buckets: int, table: str) -> bool:
    """Check that no bucket would hold much more than twice the average row count."""
    bucket_sizes = (
        shop.read(table).groupBy(pmod(F.hash(BUCKET_KEYS[table]), lit(buckets))).count()
    )
    max_size, total_rows = bucket_sizes.agg(F.max("count"), F.sum("count")).first()
    return (
        not total_rows
        or max_size <= 2 * total_rows / buckets + get_max_rows_per_group(shop.spark)
    )


def _has_unique_ids(shop: Shop, table: str) -> bool:
    """Check that the primary key is unique and non-null, so joins neither add nor drop rows."""
    return (
        shop.read(table)
        .agg(countDistinct(get_primary_key(table)) == count("*"))
        .first()[0]
    )
