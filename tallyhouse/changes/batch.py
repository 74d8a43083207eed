"""Shared helpers for request jobs: reading pending requests, validating ids and committing."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.changes.rules import (
    REQUEST_ORDER,
    is_type,
    evaluate_outcome,
    succeeded,
    with_defaults,
)
from tallyhouse.functions.money import null_to_zero
from tallyhouse.operators.admission import flag_taken
from tallyhouse.operators.joins import key_range_filter, lookup_join, semi_join
from tallyhouse.operators.ordered import with_row_number
from tallyhouse.session import materialize
from tallyhouse.sources.schemas import TABLE_BY_PRIMARY_KEY
from tallyhouse.sources.shop import Shop
from tallyhouse.sources.store import Write

OUTCOMES_TABLE = "request_outcomes"


class RequestBatch:
    """Requests of the given types in ``data_dir``, and their target store."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        store_dir: str | None,
        *request_types: str,
    ) -> None:
        self.shop = Shop.for_update(spark, data_dir, store_dir)
        self._wanted = is_type(*request_types)
        self.requests = Shop(spark, data_dir).read("requests").filter(self._wanted)

    def pending(self) -> DataFrame:
        """Return unprocessed requests, deduplicated and with defaults applied."""
        return get_unprocessed_requests(self.requests, self.shop)

    def publish(self, outcomes_df: DataFrame, writes: Iterable[Write]) -> None:
        """Commit the request outcomes and their table writes atomically."""
        self.shop.commit([*writes, Write("append", OUTCOMES_TABLE, outcomes_df)])

    def outcomes(self) -> DataFrame:
        """Return the stored outcomes for this batch's request types, including earlier runs."""
        return self.shop.read(OUTCOMES_TABLE).filter(self._wanted)


def get_unprocessed_requests(requests_df: DataFrame, shop: Shop) -> DataFrame:
    """Return requests with no outcome in ``shop``, deduplicated and with defaults applied."""
    if OUTCOMES_TABLE in shop.written_tables():
        outcomes_df = shop.read(OUTCOMES_TABLE).filter(
            key_range_filter(requests_df, "request_id")
        )
        requests_df = requests_df.join(outcomes_df, "request_id", "left_anti")
    return materialize(with_defaults(requests_df.distinct()))


def _read_referenced_rows(shop: Shop, requests_df: DataFrame, key: str) -> DataFrame:
    """Read the table keyed by ``key``, keeping only referenced rows if it grows with order volume.

    An outer join from the requests would shuffle the whole table. A semi join against the requests
    lets Spark broadcast the keys of a small batch instead.
    """
    table_df = shop.read(TABLE_BY_PRIMARY_KEY[key])
    return (
        semi_join(table_df, requests_df, key)
        if "order_id" in table_df.columns
        else table_df
    )


def with_existence_flags(requests_df: DataFrame, shop: Shop, *keys: str) -> DataFrame:
    """Add a ``<key>_exists`` flag per key, true if the referenced row existed before the batch.

    For ``order_id`` this also adds the order's ``current_status``.
    """
    flagged_df = requests_df
    for key in keys:
        flag_col = f"{key}_exists"
        extra_exprs = ["order_status AS current_status"] if key == "order_id" else []
        lookup_df = _read_referenced_rows(shop, requests_df, key).selectExpr(
            key, f"true AS {flag_col}", *extra_exprs
        )
        flagged_df = lookup_join(flagged_df, lookup_df, key).withColumn(
            flag_col, col(flag_col).isNotNull()
        )
    return flagged_df


def resolve_first_wins(
    requests_df: DataFrame, request_type: str, key: str, exists_col: str
) -> DataFrame:
    """Add ``outcome``, resolving conflicts on the unique ``key`` in favor of the first request.

    On input, ``exists_col`` flags keys that are already stored. The first otherwise valid request
    reserves the key, and all later requests see it as existing.
    """
    outcome = evaluate_outcome(request_type)
    provisional_df = materialize(requests_df.withColumn("outcome", outcome))
    flagged_df = flag_taken(
        provisional_df, key, REQUEST_ORDER, "_lost", among=succeeded()
    )
    return flagged_df.withColumn(exists_col, col(exists_col) | col("_lost")).withColumn(
        "outcome", outcome
    )


def assign_sequential_ids(
    outcomes_df: DataFrame, shop: Shop, **request_type_by_key: str
) -> DataFrame:
    """Assign consecutive ids to successful requests, starting after the maximum stored id.

    Each keyword argument maps an id column to the request type that creates rows in its table.
    """
    numbered_df = with_row_number(
        outcomes_df, REQUEST_ORDER, "_turn", by=["request_type", "outcome"]
    )
    id_exprs = {}
    for key, request_type in request_type_by_key.items():
        max_id = (
            shop.read(TABLE_BY_PRIMARY_KEY[key])
            .select(null_to_zero(F.max(key)))
            .scalar()
        )
        id_exprs[key] = when(succeeded(request_type), max_id + col("_turn"))
    return materialize(numbered_df.withColumns(id_exprs))
