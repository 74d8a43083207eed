"""Streaming ingestion of shipment CSV lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallyhouse.domain import BUSINESS_DATE
from tallyhouse.loading.screening import validate_records
from tallyhouse.operators.joins import key_range_filter
from tallyhouse.session import materialize
from tallyhouse.sources.schemas import CORE_TABLES
from tallyhouse.sources.shop import Shop
from tallyhouse.sources.store import Write
from tallyhouse.streaming.runner import Pace, Stream


def shippings_csv_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert valid shipment records from ``csv_lines`` and quarantine invalid ones.

    Records are deduplicated by id, keeping the lowest ``line_id`` regardless of arrival order.
    ``shipping_sources`` tracks that line for each shipment. Returns the shipments joined with
    their source ``line_id``.
    """
    shop = Shop.for_load(spark, store_dir)
    stream = Stream("shippings_csv", shop, data_dir, pace)
    key_column, *value_columns = CORE_TABLES["shippings"].names

    def build_batch_writes(batch_df: DataFrame) -> list[Write]:
        existing_df = shop.read_part(
            "shipping_sources", key_range_filter(batch_df, key_column)
        ).toDF(key_column, "held_line_id")
        upserts_df = materialize(
            batch_df.filter(col("outcome").isNull())
            .groupBy(key_column)
            .agg(F.min(struct("line_id", *value_columns)).alias("first"))
            .join(existing_df, key_column, "left")
            .filter("held_line_id IS NULL OR first.line_id < held_line_id")
            .select(key_column, "first.*")
        )
        return [
            Write("upsert", "shippings", upserts_df),
            Write("upsert", "shipping_sources", upserts_df),
            Write(
                "append", "csv_quarantine", batch_df.filter(col("outcome").isNotNull())
            ),
        ]

    stream.run(
        validate_records(stream.read("csv_lines"), "shippings", BUSINESS_DATE),
        build_batch_writes,
    )
    return shop.shippings.join(shop.read("shipping_sources"), key_column)
