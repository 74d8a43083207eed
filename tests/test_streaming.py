"""Tests that streams produce the same tables regardless of input order, batching or restarts."""

import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.changes.rules import ENTITY_ID_COLUMNS
from tallyhouse.definitions import sql_definitions
from tallyhouse.jobs import JOBS
from tallyhouse.loading.csv_load import load_csv_folder
from tallyhouse.session import clone_session
from tallyhouse.sources.schemas import CORE_TABLES, TABLE_BY_PRIMARY_KEY
from tallyhouse.sources.shop import Shop
from tallyhouse.streaming.changed_orders import ChangedOrdersStream
from tallyhouse.streaming.runner import Pace
from tests.support.line_by_line import classify_lines, get_loaded_rows
from tests.support.one_by_one import PAYMENT_MODES, SequentialReplayModel
from tests.support.results import assert_same_rows, get_final_plan, records, run_sql
from tests.support.running import (
    crash,
    get_selected_test_params,
    run_cases_concurrently,
)
from tests.support.tables import (
    append_table_file,
    hours_after_start,
    read_table,
    write_tables,
)

DEFINITIONS = sql_definitions()

STREAMED_TABLES = {
    "order_audit_log_stream": ["row_changes"],
    "customer_counters_stream": ["row_changes"],
    "daily_order_activity_stream": ["row_changes"],
    "category_ledger_stream": ["row_changes"],
    "stock_guard_stream": ["row_changes"],
    "payment_ships_order_stream": ["order_headers", "payments"],
    "daily_revenue_stream": ["payments"],
    "checkout_stream": ["requests"],
    "shippings_csv_stream": ["csv_lines"],
}

# Per stream: side output table, key column, and SQL for the keys that must appear exactly once.
SIDE_OUTPUTS = {
    "daily_order_activity_stream": (
        "late_order_changes",
        "change_id",
        """SELECT DISTINCT change_id FROM row_changes WHERE entity = 'order_headers'
           AND epoch_us(published_at) // 86400000000 - epoch_us(changed_at) // 86400000000 >= 2""",
    ),
    "category_ledger_stream": (
        "ledger_quarantine",
        "change_id",
        """SELECT DISTINCT change_id FROM row_changes ANTI JOIN products USING (product_id)
           WHERE entity = 'order_items'""",
    ),
    "stock_guard_stream": (
        "stock_quarantine",
        "change_id",
        """SELECT DISTINCT change_id FROM row_changes WHERE entity = 'inventory'
           AND inventory_id IS NOT NULL AND change_type <> 'DELETE' AND coalesce(stock, -1) < 0""",
    ),
    "payment_ships_order_stream": (
        "order_logs",
        "order_id",
        f"SELECT order_id FROM ({DEFINITIONS['payment_ships_order_stream']}) WHERE moved",
    ),
}


@pytest.fixture(scope="module")
def rough_runs(request, spark, awkward_dir, tmp_path_factory):
    """Return each stream's result and store after three shuffled input splits and two crashes."""

    def run_case(case):
        name, forget_after = case
        job = JOBS[name]
        config = Pace(files_per_batch=1, forget_after=forget_after, max_folders=2)
        streamed_tables = {
            table: read_table(awkward_dir, table) for table in STREAMED_TABLES[name]
        }
        for rows in streamed_tables.values():
            random.Random(3).shuffle(rows)
        static_tables = {table: read_table(awkward_dir, table) for table in CORE_TABLES}
        first_split = {table: rows[0::3] for table, rows in streamed_tables.items()}
        data_dir = write_tables(
            case_dirs[case] / "tables", **(static_tables | first_split)
        )
        store_dir = str(case_dirs[case] / "store")
        for after_publishing in (False, True):
            with crash(store_dir, commit=1, after_publishing=after_publishing):
                job(spark, data_dir, store_dir, config)
        for split_index in (1, 2):
            for table, rows in streamed_tables.items():
                append_table_file(data_dir, table, rows[split_index::3])
        return job(spark, data_dir, store_dir, config), Shop(spark, store_dir)

    cases = [
        (case["name"], case.get("forget_after"))
        for case in get_selected_test_params(request)
    ]
    case_dirs = {case: tmp_path_factory.mktemp("stream") for case in cases}
    return run_cases_concurrently(run_case, cases)


@pytest.mark.parametrize(
    "name, forget_after",
    [
        *[(name, None) for name in STREAMED_TABLES if name in DEFINITIONS],
        ("customer_counters_stream", "1 hour"),
    ],
)
def test_stream_handles_out_of_order_input_and_crashes(
    awkward_dir, rough_runs, name, forget_after
):
    result, shop = rough_runs[name, forget_after].result()
    assert_same_rows(result, run_sql(DEFINITIONS[name], awkward_dir))
    if name in SIDE_OUTPUTS:
        table, key, sql = SIDE_OUTPUTS[name]
        assert_same_rows(shop.read(table).select(key), run_sql(sql, awkward_dir))


@pytest.mark.parametrize("name", ["shippings_csv_stream"])
def test_shipment_stream_deduplicates_keeping_lowest_line_id(
    awkward_dir, rough_runs, name
):
    result, shop = rough_runs[name, None].result()
    lines = read_table(awkward_dir, "csv_lines")
    assert_same_rows(result, get_loaded_rows(lines, "shippings"))
    classified_lines = classify_lines(lines, "shippings")
    rejected_lines = [
        line[:2] for line in classified_lines if line[1] in ("malformed", "invalid")
    ]
    assert_same_rows(
        shop.read("csv_quarantine").select("line_id", "outcome"), rejected_lines
    )


@pytest.mark.parametrize("name", ["checkout_stream"])
def test_checkout_stream_places_in_stock_orders_without_overselling(
    awkward_dir, rough_runs, name
):
    result, shop = rough_runs[name, None].result()
    decisions = records(result)
    initial_state = SequentialReplayModel(awkward_dir, types=[])
    eligibility = {
        row["request_id"]: (row["quantity"] or 0) >= 1
        and row["payment_mode"] in (None, *PAYMENT_MODES)
        and all(
            initial_state.has(TABLE_BY_PRIMARY_KEY[key], row[key])
            for key in ENTITY_ID_COLUMNS
        )
        and bool(initial_state.rows("inventory", product_id=row["product_id"]))
        for row in read_table(awkward_dir, "requests")
        if row["request_type"] == "place_order"
    }
    assert_same_rows(
        [(row["request_id"], row["eligible"]) for row in decisions], eligibility.items()
    )

    units_sold = Counter()
    for row in decisions:
        if row["placed"]:
            assert row["eligible"]
            units_sold[row["product_id"]] += row["quantity"]
    for row in decisions:
        if row["eligible"]:
            stock = min(
                item["stock"]
                for item in initial_state.rows(
                    "inventory", product_id=row["product_id"]
                )
            )
            remaining_stock = max(stock, 0) - units_sold[row["product_id"]]
            assert remaining_stock >= 0 and (
                row["placed"] or row["quantity"] > remaining_stock
            )
    expected_inventory = [
        (r["inventory_id"], r["stock"] - units_sold[r["product_id"]])
        for r in initial_state.rows("inventory")
    ]
    assert units_sold
    assert_same_rows(shop.inventory.select("inventory_id", "stock"), expected_inventory)


def test_late_stock_update_does_not_restore_deleted_row(spark, tmp_path, store_dir):
    def make_change_event(hour, change_type, stock=None):
        metadata = {
            "change_id": hour,
            "changed_at": hours_after_start(hour),
            "published_at": hours_after_start(9),
        }
        return metadata | {
            "entity": "inventory",
            "change_type": change_type,
            "inventory_id": 1,
            "stock": stock,
        }

    inventory_rows = [(1, 1, 5, 1, date(2025, 6, 1))]
    data_dir = write_tables(
        tmp_path, inventory=inventory_rows, row_changes=[make_change_event(5, "DELETE")]
    )
    assert JOBS["stock_guard_stream"](spark, data_dir, store_dir).isEmpty()
    append_table_file(data_dir, "row_changes", [make_change_event(2, "UPDATE", 8)])
    assert JOBS["stock_guard_stream"](spark, data_dir, store_dir).isEmpty()

    append_table_file(data_dir, "row_changes", [make_change_event(6, "INSERT", -4)])
    with pytest.raises(StreamingQueryException, match="Refusing stock -4"):
        JOBS["stock_guard_stream"](spark, data_dir, store_dir, strict=True)


def test_stream_with_trigger_interval_ingests_new_files_while_running(
    spark, tmp_path, store_dir
):
    def make_insert_event(change_id):
        metadata = {
            "change_id": change_id,
            "changed_at": hours_after_start(0),
            "published_at": hours_after_start(0),
        }
        return metadata | {
            "entity": "order_headers",
            "change_type": "INSERT",
            "customer_id": 1,
        }

    def wait_for_commit(version):
        deadline = time.monotonic() + 120
        while Shop(spark, store_dir).version < version:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    data_dir = write_tables(tmp_path, row_changes=[make_insert_event(1)])
    session = clone_session(spark)
    with ThreadPoolExecutor(1) as pool:
        job = JOBS["customer_counters_stream"]
        config = Pace(interval="1 second")
        future = pool.submit(job, session, data_dir, store_dir, config)
        try:
            wait_for_commit(1)
            append_table_file(
                data_dir, "row_changes", [make_insert_event(1), make_insert_event(2)]
            )
            wait_for_commit(2)
        finally:
            for query in session.streams.active:
                query.processAllAvailable()
                query.stop()
    assert_same_rows(future.result(), [(1, 2, None)])


@pytest.mark.parametrize("name", ["checkout_stream", "shippings_csv_stream"])
def test_stream_with_empty_input_returns_no_rows(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).count() == 0


def test_large_batch_is_partitioned_and_not_broadcast(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyhouse.operators.joins.MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr("tallyhouse.session.SMALL_TASK_BYTES", 2048)
    id_pairs = [(i, i) for i in range(1000)]
    batch_stats = []
    data_dir = write_tables(tmp_path, order_items=id_pairs, payments=id_pairs[100:])

    def record_batch_stats(changed_orders):
        items_df = changed_orders.order_items
        batch_stats.append(
            (
                items_df.count(),
                get_final_plan(items_df),
                items_df.rdd.getNumPartitions(),
            )
        )
        return []

    session = clone_session(spark)
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    stream = ChangedOrdersStream(
        "sizes", Shop.for_update(session, data_dir, None), data_dir, Pace()
    )
    stream.follow(["payments"], "counted_orders", record_batch_stats)
    [(num_rows, plan, num_partitions)] = batch_stats
    assert num_rows == 900 and "Broadcast" not in plan and "Sort" not in plan
    assert num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions"))
