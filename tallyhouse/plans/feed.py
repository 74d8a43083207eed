"""Change data capture (CDC) helpers for row images that may arrive out of order or duplicated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallyhouse.sources.schemas import CORE_TABLES
from tallyhouse.sources.store import Write

# Sort key that restores the original write order.
CHANGE_ORDER_COLUMNS = ("changed_at", "change_id")


def is_delete() -> Column:
    """Return a predicate that matches DELETE changes."""
    return col("change_type") == "DELETE"


def filter_table_changes(feed: DataFrame, table: str) -> DataFrame:
    """Filter the feed to the changes for ``table``."""
    return feed.filter(col("entity") == table)


def get_latest_changes(
    changes: DataFrame, key: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Return the timestamp, id, type and ``columns`` of the latest change for each non-null key.

    Uses an aggregate instead of a window, so hot keys are partially aggregated before the shuffle.
    """
    latest = F.max(struct(*CHANGE_ORDER_COLUMNS, "change_type", *columns)).alias("last")
    return (
        changes.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(latest)
        .select(key, "last.*")
    )


def get_latest_row_images(feed: DataFrame, table: str) -> DataFrame:
    """Return the latest change for each row of ``table``, with all of the table's columns."""
    key, *columns = CORE_TABLES[table].names
    return get_latest_changes(filter_table_changes(feed, table), key, columns)


def build_merge_writes(table: str, row_images: DataFrame) -> list[Write]:
    """Build the upsert and delete for ``table`` from ``row_images``, the latest change per key."""
    return [
        Write("upsert", table, row_images.filter(~is_delete())),
        Write("delete", table, row_images.filter(is_delete())),
    ]
