"""Streaming jobs over order changes: the audit log, customer counters and daily activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, datediff, lit, struct, when

from tallyhouse.functions.dates import utc_day
from tallyhouse.operators.joins import key_range_filter, semi_join, union_by_name
from tallyhouse.operators.ordered import running_max, with_running
from tallyhouse.plans.bookkeeping import add_to_totals, build_customer_counters_write
from tallyhouse.plans.feed import CHANGE_ORDER_COLUMNS, filter_table_changes, is_delete
from tallyhouse.sources.schemas import CORE_TABLES
from tallyhouse.sources.shop import Shop
from tallyhouse.sources.store import Write
from tallyhouse.streaming.runner import Pace, Stream

# Allowed lateness in days after a day ends. Changes published later are counted separately.
DAYS_UNTIL_CLOSE = 1


def order_audit_log_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain ``order_change_log``, which records every order change with its old and new status.

    An out-of-order change can fall between two logged changes and alter the later one's old status.
    Each batch therefore rereads the log for the affected orders and upserts new or revised rows.
    """
    shop = Shop.for_update(spark, data_dir, store_dir)
    stream = Stream("order_audit_log", shop, data_dir, pace)

    def build_writes(batch_df: DataFrame) -> list[Write]:
        range_filter = key_range_filter(batch_df, "order_id")
        initial_status_df = shop.read_part("order_headers", range_filter).select(
            "order_id", "order_status"
        )
        existing_log_df = semi_join(
            shop.read_part("order_change_log", range_filter), batch_df, "order_id"
        )
        new_changes_df = batch_df.distinct().join(
            existing_log_df, "change_id", "left_anti"
        )
        history_df = with_running(
            union_by_name(
                [new_changes_df.withColumn("unseen", lit(True)), existing_log_df]
            ),
            CHANGE_ORDER_COLUMNS,
            {"previous": running_max(struct(*CHANGE_ORDER_COLUMNS, "new_status"))},
            by="order_id",
            include_current=False,
        )
        previous_status = (
            when(col("action") == "INSERT", None)
            .when(col("previous").isNull(), col("order_status"))
            .otherwise(col("previous.new_status"))
        )
        needs_update = col("previous").isNotNull() & ~previous_status.eqNullSafe(
            col("old_status")
        )
        upserts_df = history_df.join(initial_status_df, "order_id", "left").filter(
            col("unseen") | needs_update
        )
        return [
            Write(
                "upsert",
                "order_change_log",
                upserts_df.withColumn("old_status", previous_status),
            )
        ]

    changes_df = filter_table_changes(
        stream.read("row_changes"), "order_headers"
    ).select(
        *CHANGE_ORDER_COLUMNS,
        "order_id",
        col("change_type").alias("action"),
        when(~is_delete(), col("order_status")).alias("new_status"),
    )
    stream.run(changes_df.filter(col("order_id").isNotNull()), build_writes)
    return shop.read("order_change_log")


def customer_counters_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain ``customer_counters``: the inserted order count and latest order date per customer."""
    shop = Shop.for_update(spark, data_dir, store_dir)
    stream = Stream("customer_counters", shop, data_dir, pace)
    inserts_df = (
        filter_table_changes(stream.read("row_changes"), "order_headers")
        .filter((col("change_type") == "INSERT") & col("customer_id").isNotNull())
        .select("change_id", "customer_id", "order_date")
    )
    stream.run(
        stream.once(inserts_df, "change_id"),
        lambda batch_df: [build_customer_counters_write(shop, batch_df)],
    )
    return shop.read("customer_counters")


def daily_order_activity_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain ``daily_order_activity``: insert, update and delete counts per UTC day.

    A change published after the allowed lateness is counted as late and appended to
    ``late_order_changes``. Lateness is derived from the change's own timestamps rather than a
    watermark, so it does not depend on when the job runs.
    """
    shop = Shop.for_update(spark, data_dir, store_dir)
    stream = Stream("daily_order_activity", shop, data_dir, pace)
    is_late = (
        datediff(utc_day("published_at"), utc_day("changed_at")) > DAYS_UNTIL_CLOSE
    )
    counters = {"inserts": "INSERT", "updates": "UPDATE", "deletes": "DELETE"}

    def build_writes(batch_df: DataFrame) -> list[Write]:
        on_time_action = when(~is_late, col("change_type"))
        daily_counts_df = batch_df.groupBy(
            utc_day("changed_at").alias("activity_date")
        ).agg(
            *[
                count_if(on_time_action == action).alias(name)
                for name, action in counters.items()
            ],
            count_if(is_late).alias("late_changes"),
        )
        return [
            add_to_totals(shop, "daily_order_activity", daily_counts_df),
            Write("append", "late_order_changes", batch_df.filter(is_late)),
        ]

    changes_df = filter_table_changes(
        stream.read("row_changes"), "order_headers"
    ).select(
        *CHANGE_ORDER_COLUMNS,
        "published_at",
        "change_type",
        *CORE_TABLES["order_headers"].names,
    )
    stream.run(stream.once(changes_df, "change_id"), build_writes)
    return shop.read("daily_order_activity")
