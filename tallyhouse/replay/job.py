"""The request log replay job.

A request's outcome depends only on earlier outcomes. The job therefore evaluates all requests
against the stored tables, re-evaluates those affected by the resulting decisions, and repeats until
nothing changes. This fixed point is identical to the result of sequential processing. The number of
passes equals the length of the longest chain of requests that change one another's outcomes,
regardless of the request count. The common long chains are resolved within a single pass: stock
contention, units that are sold and restocked, and names that are reused across products.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, max_by, struct, when

from tallyhouse.changes import effects
from tallyhouse.changes.batch import (
    OUTCOMES_TABLE,
    RequestBatch,
    get_unprocessed_requests,
)
from tallyhouse.changes.master_data import last_product_versions
from tallyhouse.changes.rules import (
    DELETE_KEY_BY_TYPE,
    REQUEST_ORDER,
    REQUEST_TYPES,
    SUCCESS_OUTCOMES,
    is_type,
    is_type_sql,
    evaluate_outcome,
    succeeded,
    succeeded_sql,
    get_types_with_key,
)
from tallyhouse.functions.logic import first_match
from tallyhouse.functions.money import to_money, null_to_zero
from tallyhouse.functions.sql_text import case_when, is_in, quoted
from tallyhouse.operators import walks
from tallyhouse.operators.joins import (
    MAX_BROADCAST_ROWS,
    as_build_side,
    find_hot_keys,
    lookup_join,
    union_by_name,
)
from tallyhouse.operators.ordered import with_row_number
from tallyhouse.plans.bookkeeping import build_customer_counters_write, build_log_write
from tallyhouse.replay import ids, links, stock, timeline
from tallyhouse.session import (
    apply_defaults,
    map_concurrently,
    materialize,
    get_max_rows_per_group,
    clone_session,
    materialize_as_parquet,
)
from tallyhouse.sources.schemas import LINK_COLUMN_BY_KEY, TABLE_BY_PRIMARY_KEY
from tallyhouse.sources.shop import Shop
from tallyhouse.sources.store import Write

# Columns computed for each request in a pass. The replay has converged when none of them changes.
DECISION_COLUMNS = (
    *ids.GENERATED_FOR,
    "product_link",
    "outcome",
    "ships_order",
    "old_name",
)
DECISION_CHANGED_CONDITION = " OR ".join(
    f"NOT {name} <=> before.{name}" for name in DECISION_COLUMNS
)

CATALOG_REQUEST_TYPES = (*timeline.NAMING_TYPES, "remove_product")

# The combined rules produce long expressions. Whole-stage codegen would fuse them into a method too
# large for the JVM to compile, and constraint propagation over them slows down every query plan.
REPLAY_SETTINGS = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.constraintPropagation.enabled": "false",
}


@dataclass(frozen=True)
class _Opening:
    """The initial stored state relevant to a slice of requests, loaded once for all passes."""

    keys: timeline.Opening
    stock: DataFrame
    lines: DataFrame
    hot_products: DataFrame | None

    @classmethod
    def of(cls, shop: Shop, requests: DataFrame, max_ids: dict[str, int]) -> "_Opening":
        def find_hot_products() -> DataFrame | None:
            hot_keys = materialize(find_hot_keys(requests, "product_id").dropna())
            return None if hot_keys.isEmpty() else broadcast(hot_keys)

        loaders = [
            lambda: timeline.opening_entries(shop, requests, max_ids),
            lambda: materialize_as_parquet(
                stock.opening_steps(shop, requests, max_ids["product_id"])
            ),
            lambda: materialize_as_parquet(
                stock.lines_to_restock(shop, requests, max_ids["order_id"])
            ),
            find_hot_products,
        ]
        return cls(*map_concurrently(shop.spark, lambda load: load(), loaders))


def _with_sql_columns(df: DataFrame, exprs: dict[str, str]) -> DataFrame:
    """Add or replace columns like ``withColumns``, using SQL expression strings."""
    columns = {name: name for name in df.columns} | exprs
    return df.selectExpr(*(f"{expr} AS {name}" for name, expr in columns.items()))


def _initialize_decisions(requests: DataFrame) -> DataFrame:
    """Null out the ids that do not apply to each request's type and assign an initial decision.

    Any initial decision converges to the same result. Well-formed requests are assumed to succeed,
    as most do, except for removals outside a session, whose rows tend to be in use.
    """
    id_exprs = {
        key: f"if({is_type_sql(*get_types_with_key(key))}, {key}, NULL)"
        for key in TABLE_BY_PRIMARY_KEY
    }
    placeholder_id_case = (is_type_sql("add_inventory"), ids.STAND_IN.format("turn"))
    initial_exprs = {
        **id_exprs,
        "inventory_id": case_when([placeholder_id_case], id_exprs["inventory_id"]),
        **{f"{key}_source": "bigint(NULL)" for key in LINK_COLUMN_BY_KEY},
        "undone_in": "bigint(NULL)",
        **dict.fromkeys(("old_name", "current_status"), "string(NULL)"),
        **dict.fromkeys(("ships_order", "sold_out"), "false"),
    }
    assumed_state = {
        **{f"{key}_exists": "true" for key in TABLE_BY_PRIMARY_KEY},
        **{
            f"{key}_exists": f"NOT {is_type_sql(name)}"
            for key, name in ids.CHOSEN_BY.items()
        },
        **dict.fromkeys(("name_taken", "line_exists"), "false"),
        "in_use": f"NOT (in_session OR {is_type_sql('remove_inventory')})",
        "stocked": "true",
        "available": "quantity",
        "last_shipped": "return_date",
    }
    provisional_df = _with_sql_columns(
        requests, initial_exprs | assumed_state
    ).withColumn("hope", evaluate_outcome(*REQUEST_TYPES))
    return _with_outcome(provisional_df.drop("in_session", *assumed_state))


def _with_outcome(provisional_df: DataFrame) -> DataFrame:
    """Derive the outcome from ``sold_out`` and ``hope``, the outcome assuming unlimited stock."""
    checkout = REQUEST_TYPES["place_order"]
    outcomes = [*checkout.refusals, checkout.success]
    reaches_stock_check = is_in(
        "hope", outcomes[outcomes.index("insufficient_stock") :]
    )
    is_placed = f"hope = {quoted(checkout.success)} AND NOT sold_out"
    decision_exprs = {
        "outcome": f"if(sold_out AND {reaches_stock_check}, 'insufficient_stock', hope)",
        "eligible": is_placed,
        "ships_order": f"if({is_type_sql('place_order')}, {is_placed}, ships_order)",
    }
    return _with_sql_columns(provisional_df, decision_exprs)


def _inherit_on_success(column: str, source_column: str, *request_types: str) -> str:
    """Return SQL that selects ``source_column`` for successful requests of the given types.

    Rejected requests of those types get null, and all other types keep ``column``.
    """
    cases = [
        (succeeded_sql(*request_types), source_column),
        (is_type_sql(*request_types), "NULL"),
    ]
    return case_when(cases, otherwise=column)


def _propagate_catalog_names(requests: DataFrame, request_count: int) -> DataFrame:
    """Propagate this pass's catalog decisions to later requests in the same range partition.

    This only speeds up convergence: later passes recheck every request whose state it corrects.
    """
    no_conflict_state = {
        "product_id_exists": "true",
        "name_taken": "false",
        "known": "product_id_exists",
    }
    is_valid = evaluate_outcome(*CATALOG_REQUEST_TYPES).isin(SUCCESS_OUTCOMES)
    sorted_df = (
        _with_sql_columns(requests, no_conflict_state)
        .withColumns({"is_valid": is_valid, "had_succeeded": succeeded()})
        .withColumn("product_id_exists", col("known"))
        .repartitionByRange(
            request_count // get_max_rows_per_group(requests.sparkSession) + 1, "turn"
        )
        .sortWithinPartitions("turn")
    )
    propagated_df = sorted_df.mapInArrow(
        walks.follow_names, sorted_df.schema.toNullable()
    )
    is_linked = F.expr("product_id_linked OR product_id_exists")
    return propagated_df.withColumn("product_id_linked", is_linked).selectExpr(
        *requests.columns
    )


def _with_point_in_time_state(
    decisions: DataFrame, initial_state: _Opening
) -> DataFrame:
    """Return the ``unsettled`` requests joined with the state as of their ``turn``."""
    state_df = timeline.facts_found(decisions, initial_state.keys)
    pending_requests = decisions.filter("unsettled").drop("current_status")
    is_catalog_request = f"{is_type_sql(*CATALOG_REQUEST_TYPES)} IS TRUE"

    def join_state(requests: DataFrame) -> DataFrame:
        return requests.join(state_df.hint("merge"), "turn", "left").fillna(False)

    catalog_requests = pending_requests.filter(is_catalog_request)
    if (catalog_count := catalog_requests.count()) < 2:
        return join_state(pending_requests)
    state_df = materialize_as_parquet(state_df)
    other_requests = join_state(pending_requests.filter(f"NOT ({is_catalog_request})"))
    return other_requests.union(
        _propagate_catalog_names(join_state(catalog_requests), catalog_count)
    )


def _resolve_provisional_outcomes(
    decisions: DataFrame, initial_state: _Opening
) -> DataFrame:
    """Recompute ``hope`` for the ``unsettled`` requests, given the effects of all requests."""
    enriched_df = _with_point_in_time_state(decisions, initial_state)
    # Evaluate a link to a rejected request as null, but keep its id: a later pass may accept it.
    rule_inputs = {key: f"if({key}_linked, {key}, NULL)" for key in LINK_COLUMN_BY_KEY}
    rule_inputs |= {f"{key}_named": key for key in LINK_COLUMN_BY_KEY}
    rule_inputs["name_taken"] = (
        "coalesce(name_holders, 0) > 0 AND NOT own_name <=> product_name"
    )
    rule_inputs["available"] = "quantity"
    evaluated_df = _with_sql_columns(enriched_df, rule_inputs).withColumn(
        "outcome", evaluate_outcome(*REQUEST_TYPES)
    )
    pays_pending_order = "new_status <=> 'Completed' AND current_status <=> 'Pending'"
    derived_exprs = {
        **{key: f"{key}_named" for key in LINK_COLUMN_BY_KEY},
        "hope": "outcome",
        "product_id": _inherit_on_success(
            "product_id_named", "stocked_id", "remove_inventory"
        ),
        # The link lets a removal resolve a new product's actual id once ids are assigned.
        "product_link": _inherit_on_success(
            "product_link", "stocked_link", "remove_inventory"
        ),
        "price": _inherit_on_success("price", "own_price", "place_order"),
        "category_id": _inherit_on_success(
            "category_id", "own_category", *effects.ADDED_BY["order_items"]
        ),
        "old_name": _inherit_on_success(
            "old_name", "own_name", "update_product", "remove_product"
        ),
        "ships_order": f"{succeeded_sql('process_payment')} AND {pays_pending_order}",
    }
    provisional_df = materialize_as_parquet(
        _with_sql_columns(evaluated_df, derived_exprs).selectExpr(*decisions.columns)
    )
    return provisional_df.union(decisions.filter("NOT unsettled")).drop("unsettled")


def _apply_stock_constraints(
    provisional_df: DataFrame, initial_state: _Opening
) -> DataFrame:
    """Compute running stock from the provisional outcomes and reject checkouts that exceed it."""
    movements = stock.stock_steps(
        provisional_df.withColumn("outcome", col("hope")), initial_state.lines
    )
    reversals = stock.undo_steps(provisional_df)
    flipped_df = (
        stock.stock_found(
            union_by_name([movements, reversals, initial_state.stock]),
            initial_state.hot_products,
        )
        .filter("sold_out <> coalesce(available < units, false)")
        .selectExpr("turn", "true AS turned")
    )
    flagged_df = provisional_df.join(as_build_side(flipped_df), "turn", "left")
    sold_out = F.expr("sold_out <> (turned IS NOT NULL)")
    return materialize_as_parquet(
        _with_outcome(flagged_df.withColumn("sold_out", sold_out).drop("turned"))
    )


def _find_affected_turns(decisions: DataFrame) -> DataFrame:
    """Return the turns whose input state may have changed in the last pass, flagged ``reached``."""
    changed_df = decisions.filter(DECISION_CHANGED_CONDITION)
    previous_df = _with_sql_columns(
        changed_df, {name: f"before.{name}" for name in DECISION_COLUMNS}
    )
    affected_turns = timeline.turns_affected(decisions, changed_df, previous_df)
    return as_build_side(affected_turns.selectExpr("turn", "true AS reached"))


def _resolve_until_converged(
    shop: Shop, requests: DataFrame, slice_size: int
) -> tuple[DataFrame, _Opening]:
    """Re-evaluate the requests until a pass changes no decision, then assign generated ids."""
    max_ids = ids.highest_ids(shop)
    has_links = LINK_COLUMN_BY_KEY["order_id"] in requests.columns
    if has_links:
        previously_added_ids = materialize(
            links.ids_added_before(shop.read(OUTCOMES_TABLE), requests)
        )
        requests = materialize_as_parquet(
            links.with_sources(requests, previously_added_ids)
        )
    initial_state = _Opening.of(shop, requests, max_ids)
    referenced_ids = ids.mentioned_ids(
        requests, timeline.stored_ids(initial_state.keys), max_ids
    )
    snapshot_exprs = {"before": f"struct({', '.join(DECISION_COLUMNS)})"}
    previous_id_mapping = None
    decisions = _with_sql_columns(requests, snapshot_exprs | {"unsettled": "true"})
    while True:
        if "unsettled" in decisions.columns:
            decisions = _resolve_provisional_outcomes(decisions, initial_state)
        decisions = _apply_stock_constraints(decisions, initial_state)
        if (
            previous_id_mapping is None
            or not decisions.filter(ids.SHIFTS_IDS).isEmpty()
        ):
            id_mapping = ids.mentioned_rows(
                decisions, referenced_ids, max_ids, slice_size
            )
            decisions = ids.with_real_ids(
                decisions, id_mapping, previous_id_mapping or id_mapping.limit(0)
            )
            previous_id_mapping = id_mapping
        if decisions.filter(DECISION_CHANGED_CONDITION).isEmpty():
            break
        affected_turns = _find_affected_turns(decisions)
        decisions = _with_sql_columns(decisions, snapshot_exprs)
        if not affected_turns.isEmpty():
            flagged_df = decisions.join(affected_turns, "turn", "left").fillna(
                False, "reached"
            )
            decisions = flagged_df.withColumnRenamed("reached", "unsettled")
            if affected_turns.count() > MAX_BROADCAST_ROWS:
                decisions = materialize_as_parquet(decisions)
    sale_exprs = {
        "price": _inherit_on_success("price", "price", "place_order"),
        "category_id": _inherit_on_success("category_id", "category_id", "place_order"),
    }
    decisions = ids.with_generated_ids(
        _with_sql_columns(decisions.drop("before"), sale_exprs), max_ids, slice_size
    )
    if has_links:
        decisions = links.with_linked_ids(decisions, previously_added_ids)
    return materialize_as_parquet(decisions), initial_state


def _build_master_data_writes(
    shop: Shop, decisions: DataFrame, movements: DataFrame
) -> list[Write]:
    """Build deletes for removed rows, and appends or upserts for the other new and changed rows."""
    deleted_keys = {
        key: decisions.filter(succeeded(name)).select(key)
        for name, key in DELETE_KEY_BY_TYPE.items()
    }

    def exclude_deleted(df: DataFrame) -> DataFrame:
        key = df.columns[0]
        return df.join(deleted_keys[key], key, "left_anti")

    return [
        *[
            Write("delete", TABLE_BY_PRIMARY_KEY[key], keys_df)
            for key, keys_df in deleted_keys.items()
        ],
        Write(
            "append",
            "customers",
            exclude_deleted(effects.new_rows(decisions, "customers")),
        ),
        Write(
            "append", "sellers", exclude_deleted(effects.new_rows(decisions, "sellers"))
        ),
        Write("upsert", "products", exclude_deleted(last_product_versions(decisions))),
        Write(
            "upsert",
            "inventory",
            exclude_deleted(stock.final_stock(shop, decisions, movements)),
        ),
    ]


def _build_order_write(shop: Shop, decisions: DataFrame) -> Write:
    """Build the upsert for new orders and status changes, using each order's latest status."""
    is_cancellation = succeeded("cancel_order", "cancel_and_restock")
    status = first_match(
        [(is_cancellation, "Cancelled"), (col("ships_order"), "Shipped")]
    )
    latest_statuses = (
        decisions.filter(status.isNotNull())
        .groupBy("order_id")
        .agg(max_by(status, "turn").alias("last_status"))
    )
    new_orders = effects.new_rows(decisions, "order_headers").join(
        latest_statuses, "order_id", "left"
    )
    orders = new_orders.unionByName(
        shop.order_headers.join(latest_statuses, "order_id")
    )
    current_status = coalesce("last_status", "order_status")
    return Write(
        "upsert", "order_headers", orders.withColumn("order_status", current_status)
    )


def _build_shipment_write(shop: Shop, decisions: DataFrame) -> Write:
    """Build the upsert for new and returned shipments. A return affects only earlier shipments."""
    latest_returns = (
        decisions.filter(succeeded("return_product"))
        .groupBy("order_id")
        .agg(F.max(struct("turn", "return_date")).alias("last_return"))
    )
    new_shipments = lookup_join(
        effects.new_rows(decisions, "shippings", "turn"), latest_returns, "order_id"
    )
    shipments = union_by_name(
        [
            new_shipments,
            lookup_join(shop.shippings, latest_returns, "order_id", "inner"),
        ]
    )
    is_returned = col("last_return.turn") > null_to_zero("turn")
    values_on_return = {
        "return_date": col("last_return.return_date"),
        "delivery_status": "Delivered",
    }
    updates = {
        name: when(is_returned, value).otherwise(col(name))
        for name, value in values_on_return.items()
    }
    return Write("upsert", "shippings", shipments.withColumns(updates))


def _apply_slice(batch: RequestBatch, requests: DataFrame, slice_size: int) -> None:
    shop = batch.shop
    converged_df, initial_state = _resolve_until_converged(shop, requests, slice_size)
    line_total = to_money(col("quantity") * col("price"))
    decisions = converged_df.withColumn(
        "total_price", when(succeeded(*effects.ADDED_BY["order_items"]), line_total)
    )
    movements = stock.with_totals(stock.stock_steps(decisions, initial_state.lines))
    log_builders = (effects.insert_log, effects.shipping_log, effects.cancellation_log)
    writes = [
        *_build_master_data_writes(shop, decisions, movements),
        _build_order_write(shop, decisions),
        _build_shipment_write(shop, decisions),
        effects.append_rows(decisions, "order_items"),
        effects.append_rows(decisions, "payments"),
        build_log_write(shop, *[build_log(decisions) for build_log in log_builders]),
        effects.append_ledger(decisions),
        build_customer_counters_write(
            shop, effects.new_rows(decisions, "order_headers")
        ),
    ]
    units_returned = when(
        is_type("cancel_order", "cancel_and_restock"), null_to_zero("units_returned")
    )
    outcomes_df = decisions.join(stock.units_returned(shop, movements), "turn", "left")
    batch.publish(outcomes_df.withColumn("units_returned", units_returned), writes)


def request_log_replay(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    slice_size: int | None = None,
    with_linked: bool = False,
) -> DataFrame:
    """Apply all unprocessed requests in time order, and return each one's outcome and related ids.

    ``with_linked`` merges the ``linked_requests`` table into the same sequence. The stored tables
    are read once and all effects are written in one commit. With ``slice_size`` the job commits
    after each slice of that many requests, and a restart resumes from the last commit; the result
    is the same. The id of a deleted row is never reused.
    """
    session = clone_session(spark)
    apply_defaults(session, REPLAY_SETTINGS)
    batch = RequestBatch(session, data_dir, store_dir)
    requests = batch.requests.selectExpr(
        "*", "false AS in_session", "bigint(NULL) AS product_link"
    )
    if with_linked:
        linked_requests = (
            Shop(session, data_dir)
            .read("linked_requests")
            .withColumns(links.own_links())
        )
        requests = union_by_name(
            [requests, linked_requests.withColumn("in_session", lit(True))]
        )
    numbered_requests = with_row_number(
        get_unprocessed_requests(requests, batch.shop), REQUEST_ORDER, "turn"
    )
    request_log = materialize_as_parquet(_initialize_decisions(numbered_requests))
    request_count = request_log.count()
    rows_per_slice = slice_size or max(request_count, 1)
    for start in range(1, request_count + 1, rows_per_slice):
        _apply_slice(
            batch,
            request_log.filter(col("turn").between(start, start + rows_per_slice - 1)),
            rows_per_slice,
        )
    return (
        RequestBatch(spark, data_dir, batch.shop.root)
        .outcomes()
        .select(
            "request_id",
            "requested_at",
            "request_type",
            "outcome",
            succeeded().alias("applied"),
            *ids.GENERATED_FOR,
            "total_price",
        )
    )
