"""The request jobs leave the tables as handling each request in turn would, exactly once."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tallyhouse.changes import batch
from tallyhouse.changes.checkout import batch_checkout
from tallyhouse.changes.fulfilment import restock_and_set_stock
from tallyhouse.jobs import JOBS
from tallyhouse.replay.job import request_log_replay
from tallyhouse.session import map_concurrently, clone_session
from tallyhouse.sources.schemas import CORE_TABLES
from tallyhouse.sources.shop import Shop
from tests.support.awkward import MarketplaceGenerator
from tests.support.one_by_one import SequentialReplayModel
from tests.support.results import (
    LARGE_INPUT_SETTINGS,
    assert_same_rows,
    to_multiset,
    records,
    settings,
)
from tests.support.running import (
    crash,
    get_selected_test_params,
    run_cases_concurrently,
)
from tests.support.tables import (
    append_table_file,
    make_requests,
    get_sample_dir,
    write_tables,
)

DAY = date(2025, 6, 1)
FIVE = Decimal(5)

MINIMAL_SHOP_TABLES = {
    "categories": [(1, "Tea")],
    "sellers": [(1, "Leaf")],
    "customers": [(1, "Ana", "Ito", "North", "1 Elm")],
    "products": [(1, "Sencha", FIVE, FIVE, 1), (2, "Oolong", FIVE, FIVE, 1)],
    "inventory": [(1, 1, 5, 1, DAY), (2, 1, 9, 2, DAY)],
}


def make_order_request(quantity, product_id=1, customer_id=1):
    parties = {"customer_id": customer_id, "seller_id": 1, "product_id": product_id}
    return "place_order", {**parties, "quantity": quantity}


def make_product_request(name, product_id=None):
    cells = {"product_name": name, "price": FIVE, "cogs": FIVE, "category_id": 1}
    return "update_product" if product_id else "add_product", {
        **cells,
        "product_id": product_id,
    }


def outcomes(result):
    return [row.outcome for row in result.orderBy("request_id").collect()]


def assert_store_matches_model(spark, store_dir, model):
    shop = Shop(spark, store_dir)
    decisions = shop.read("request_outcomes")
    restocks = decisions.filter(col("outcome") == "cancelled")
    pairs = [
        (decisions.select("request_id", "outcome"), model.outcomes.items()),
        (restocks.select("request_id", "units_returned"), model.units_returned.items()),
        *[(shop.read(table), model.tables[table].values()) for table in CORE_TABLES],
        (shop.read("category_ledger"), model.ledger),
        (
            shop.read("customer_counters"),
            [(key, *row) for key, row in model.counters.items()],
        ),
    ]
    map_concurrently(spark, lambda pair: assert_same_rows(*pair), pairs)
    log = sorted(tuple(row.values()) for row in records(shop.read("order_logs")))
    assert [row[1:] for row in log] == model.order_logs
    assert len({row[0] for row in log}) == len(log)


@pytest.fixture(scope="module")
def job_stores(request, spark, awkward_dir, tmp_path_factory):
    """The store that each selected job has written from the awkward tables."""
    stores = tmp_path_factory.mktemp("jobs")

    def run(name):
        JOBS[name](spark, awkward_dir, str(stores / name))
        return str(stores / name)

    return run_cases_concurrently(
        run, [case["name"] for case in get_selected_test_params(request)]
    )


def test_stopped_checkout_changes_nothing_and_reruns_apply_it_once(
    spark, tmp_path, store_dir, monkeypatch
):
    folder = write_tables(
        tmp_path,
        **MINIMAL_SHOP_TABLES,
        requests=make_requests(make_order_request(2), make_order_request(1)),
    )
    stage = Shop.stage

    def fail_on_payments(shop, write):
        if write.table == "payments":
            raise OSError("disk lost")
        return stage(shop, write)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk lost"):
        patch.setattr(Shop, "stage", fail_on_payments)
        batch_checkout(spark, folder, store_dir)
    assert Shop(spark, store_dir).written_tables() == []

    first = to_multiset(batch_checkout(spark, folder, store_dir))
    assert to_multiset(batch_checkout(spark, folder, store_dir)) == first
    assert_store_matches_model(spark, store_dir, SequentialReplayModel(folder))


@pytest.mark.parametrize("order", [1, -1], ids=["batch first", "stream first"])
def test_batch_and_stream_take_each_checkout_once(spark, tmp_path, store_dir, order):
    requests = make_requests(
        make_order_request(2), make_order_request(2), make_order_request(2)
    )
    folder = write_tables(tmp_path, **MINIMAL_SHOP_TABLES, requests=requests[:1])
    for name in ["batch_checkout", "checkout_stream"][::order]:
        result = JOBS[name](spark, folder, store_dir)
        append_table_file(folder, "requests", requests)
    assert result.count() == 3
    assert_store_matches_model(spark, store_dir, SequentialReplayModel(folder))
    assert dict(Shop(spark, store_dir).inventory.dtypes)["stock"] == "bigint"


def a_chain_of_dependent_requests(spark, place, store_dir):
    story = [
        (make_product_request("Sencha"), "duplicate_name"),
        (make_product_request("Matcha", 1), "updated"),
        (make_product_request("Sencha"), "added"),
        (make_order_request(2, product_id=3), "no_inventory"),
        (("add_inventory", {"product_id": 3, "quantity": 2}), "added"),
        (make_order_request(2, product_id=3), "placed"),
        (make_order_request(1, product_id=3), "insufficient_stock"),
        (("cancel_and_restock", {"order_id": 1}), "cancelled"),
        (make_order_request(1, product_id=3), "placed"),
        (("remove_customer", {"customer_id": 1}), "in_use"),
        (("send_flowers", {}), "unknown_type"),
    ]
    requests, expected = zip(*story)
    folder = write_tables(
        place, **MINIMAL_SHOP_TABLES, requests=make_requests(*requests)
    )
    assert outcomes(request_log_replay(spark, folder, store_dir)) == list(expected)
    return folder


def tangled_requests_as_if_large(spark, place, store_dir):
    folder = write_tables(place, **MarketplaceGenerator(seed=2).tables())
    with settings(spark, LARGE_INPUT_SETTINGS):
        request_log_replay(spark, folder, store_dir)
    return folder


def a_crash_between_slices(spark, place, store_dir):
    folder = get_sample_dir("sf0.001")
    with crash(store_dir, commit=2):
        request_log_replay(spark, folder, store_dir, slice_size=350)
    assert Shop(spark, store_dir).read("request_outcomes").count() == 350
    request_log_replay(spark, folder, store_dir)
    return folder


@pytest.fixture(scope="module")
def replays(request, spark, tmp_path_factory):
    """The input folder and the store of each selected scenario, run in a session of its own."""
    places = tmp_path_factory.mktemp("replays")

    def run(scenario):
        place = places / scenario.__name__
        return scenario(clone_session(spark), place, str(place / "store")), str(
            place / "store"
        )

    return run_cases_concurrently(
        run, [case["scenario"] for case in get_selected_test_params(request)]
    )


@pytest.mark.parametrize(
    "scenario",
    [
        a_chain_of_dependent_requests,
        tangled_requests_as_if_large,
        a_crash_between_slices,
    ],
)
def test_replay_writes_what_single_requests_would(spark, replays, scenario):
    folder, store_dir = replays[scenario].result()
    assert_store_matches_model(spark, store_dir, SequentialReplayModel(folder))


def make_linked_requests() -> list[dict]:
    """Over 200 requests that name the rows which earlier ones added, by link or by its id."""
    story = []

    def call(kind, arguments, **links):
        story.append((kind, arguments | links))
        return len(story)

    for session in range(12):
        name = {"first_name": "Bo" if session % 5 else "", "last_name": "Ek"}
        buyer = call("add_customer", name)
        tea = call(*make_product_request(f"Tea {session % 11}"))
        shelf = call("add_inventory", {"quantity": 1}, product_link=tea)
        for cycle in range(7):
            order = call(
                *make_order_request(2 if cycle == session else 1),
                customer_link=buyer,
                product_link=tea,
            )
            ending = "cancel_order" if cycle == session - 3 else "cancel_and_restock"
            call(ending, {}, order_link=order)
        call("remove_inventory", {}, inventory_link=shelf)
        call("return_product", {"order_id": 3 * session})
        call(
            "cancel_order",
            {"order_id": 1},
            order_link=[tea, len(story) + 5, 9999][session % 3],
        )
    return make_requests(*story)


def test_replay_without_requests_returns_nothing(spark, empty_dir):
    assert request_log_replay(spark, empty_dir).count() == 0
