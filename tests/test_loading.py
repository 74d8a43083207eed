"""CSV loads account for every record and commit tables atomically."""

from collections import Counter
import gzip
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.definitions import sql_definitions
from tallyhouse.loading import csv_load
from tallyhouse.loading.screening import validate_records
from tallyhouse.loading.setup import store_setup_run
from tallyhouse.loading.with_bookkeeping import load_with_triggers
from tallyhouse.sources.csv_records import read_csv_folder
from tallyhouse.sources.schemas import CORE_TABLES
from tallyhouse.sources.shop import Shop
from tests.support.awkward import EDGE_CASE_CSV_FIELDS
from tests.support.line_by_line import classify_lines, get_loaded_rows
from tests.support.results import assert_same_rows, records, run_sql, settings
from tests.support.tables import read_table, write_tables

AS_OF_DATE = date(2025, 6, 30)

VALID_CSV_FILES = {
    "categories.csv": "id,name\n1,Tea\n",
    "sellers 2025.csv": 'id,name\r\n1,"Leaf, ""Bud"" & Co"\r\n',
    "Customers_north.csv": "id,first,last,state\n1,Zoë,Ito,North\n",
    "products.csv": "id,name,price,cost,category\n1,Sencha,4.995,2,1\n",
    "inventory.csv": "id,product,units,site,day\n1,1,7,3,2025-01-02\n",
    "orders.csv": "id,day,customer,status,product,seller\n1,2025-01-03,1,Pending,1,1\n",
    "order_items.csv": "id,order,product,units,price,total\n1,1,1,3,5.0,15.000000000000002\n",
    "payments.csv": "id,day,mode,status,order\n1,2025-01-04,PayPal,Completed,1\n",
    "shipping.csv": "id,order,status,sent,back\n1,9,In Transit,2025-01-05,",
    "notes.txt": "not a table\n",
}


def write_csv_files(csv_dir, files):
    csv_dir.mkdir()
    for name, text in files.items():
        (csv_dir / name).write_bytes(text.encode())
    return str(csv_dir)


def make_csv_line_rows(table, lines):
    return [
        (line_no, table, "file.csv", line_no, line)
        for line_no, line in enumerate(lines, start=2)
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_bulk_load_matches_line_by_line_reference(
    spark, request, tmp_path, store_dir, tables
):
    input_dir = request.getfixturevalue(tables)
    classified = {
        table: classify_lines(read_table(input_dir, "csv_lines"), table)
        for table in CORE_TABLES
    }
    loaded = {
        table: [row for _, outcome, row in classified[table] if outcome == "loaded"]
        for table in classified
    }
    order_ids = {row["order_id"] for row in loaded["order_headers"]}
    expected = []
    for table, lines in classified.items():
        counts = Counter(outcome for _, outcome, _ in lines)
        orphan_count = sum(
            "order_id" in row and row["order_id"] not in order_ids
            for row in loaded[table]
        )
        expected.append(
            (
                table,
                len(lines),
                *[counts[name] for name in csv_load.OUTCOMES],
                orphan_count,
            )
        )

    assert_same_rows(csv_load.csv_bulk_load(spark, input_dir, store_dir), expected)
    shop = Shop(spark, store_dir)
    for table, rows in loaded.items():
        assert_same_rows(shop.read(table), rows)
    rejected = [
        line[:2]
        for lines in classified.values()
        for line in lines
        if line[1] != "loaded"
    ]
    assert_same_rows(shop.read("csv_quarantine").select("line_id", "outcome"), rejected)
    expected_revenue = run_sql(
        sql_definitions()["daily_revenue_stream"], write_tables(tmp_path, **loaded)
    )
    assert_same_rows(shop.read("daily_revenue"), expected_revenue)
    assert shop.version == 1 and shop.read("order_logs").isEmpty()


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_strict_load_stops_at_first_failed_table(spark, request, store_dir, tables):
    input_dir = request.getfixturevalue(tables)
    expected, loaded_tables = [], []
    for step, table in enumerate(CORE_TABLES, start=1):
        classified = classify_lines(read_table(input_dir, "csv_lines"), table)
        rejected_ids = [
            line_id for line_id, outcome, _ in classified if outcome != "loaded"
        ]
        if len(loaded_tables) < step - 1:
            expected.append((table, step, "skipped", 0, None))
        elif rejected_ids:
            expected.append((table, step, "failed", 0, rejected_ids[0]))
        else:
            expected.append((table, step, "loaded", len(classified), None))
            loaded_tables.append(table)
    assert_same_rows(csv_load.csv_strict_load(spark, input_dir, store_dir), expected)
    assert Shop(spark, store_dir).written_tables() == sorted(loaded_tables)


def test_single_table_loads_share_a_store_and_its_quarantine(
    spark, awkward_dir, store_dir
):
    lines = read_table(awkward_dir, "csv_lines")
    loaders = {
        "customers": csv_load.load_customers_csv,
        "order_headers": csv_load.load_orders_csv,
        "order_items": csv_load.load_order_items_csv,
    }
    for table in [*loaders, "customers"]:
        assert_same_rows(
            loaders[table](spark, awkward_dir, store_dir), get_loaded_rows(lines, table)
        )
    rejected = [
        line[:2]
        for table in loaders
        for line in classify_lines(lines, table)
        if line[1] != "loaded"
    ]
    quarantine_df = (
        Shop(spark, store_dir).read("csv_quarantine").filter("reason IS NOT NULL")
    )
    assert_same_rows(quarantine_df.select("line_id", "outcome"), rejected)


@pytest.mark.parametrize(
    "table, fields",
    [("products", "1,Mug,2.5,1,3"), ("inventory", "1,2,3,4,2025-01-01")],
)
def test_validates_edge_case_values_in_every_column(spark, tmp_path, table, fields):
    valid_fields = fields.split(",")
    lines = [
        ",".join([*valid_fields[:i], value, *valid_fields[i + 1 :]])
        for i in range(5)
        for value in EDGE_CASE_CSV_FIELDS
    ]
    input_dir = write_tables(tmp_path, csv_lines=make_csv_line_rows(table, lines))
    validated = records(
        validate_records(Shop(spark, input_dir).read("csv_lines"), table, AS_OF_DATE)
    )
    classified = classify_lines(read_table(input_dir, "csv_lines"), table)
    for actual, (_, outcome, row) in zip(validated, classified, strict=True):
        assert actual["outcome"] == (
            outcome if outcome in ("malformed", "invalid") else None
        ), actual
        assert row is None or row.items() <= actual.items()


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    line = '1,"' + 'a,""b' * 50_000 + '"'
    input_dir = write_tables(tmp_path, csv_lines=make_csv_line_rows("sellers", [line]))
    actual = validate_records(
        Shop(spark, input_dir).read("csv_lines"), "sellers", AS_OF_DATE
    ).first()
    assert (actual.seller_name, actual.reason) == (
        'a,"b' * 50_000,
        "seller_name: too_long",
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        f"sellers_{n}.csv": "".join(f"{n}:{i}\n" for i in range(1, 401)) for n in (1, 2)
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines_df = read_csv_folder(spark, write_csv_files(tmp_path / "csv", files))
    expected = [
        ((n - 1) * 400 + i, "sellers", f"sellers_{n}.csv", i, f"{n}:{i}")
        for n in (1, 2)
        for i in range(1, 401)
    ]
    assert_same_rows(lines_df, expected)


def test_csv_folder_load_creates_tables_and_reload_overwrites_them(
    spark, tmp_path, store_dir
):
    csv_load.load_csv_folder(
        spark, write_csv_files(tmp_path / "first", VALID_CSV_FILES), store_dir
    )
    first_snapshot = Shop(spark, store_dir)
    assert_same_rows(first_snapshot.sellers, [(1, 'Leaf, "Bud" & Co')])
    assert_same_rows(first_snapshot.customers, [(1, "Zoë", "Ito", "North", "Unknown")])
    assert_same_rows(first_snapshot.products, [(1, "Sencha", 5, 2, 1)])
    assert_same_rows(
        first_snapshot.order_headers, [(1, date(2025, 1, 3), 1, 1, 1, "Pending")]
    )
    assert_same_rows(
        first_snapshot.shippings, [(1, 9, date(2025, 1, 5), None, "In Transit")]
    )
    assert_same_rows(
        first_snapshot.read("daily_revenue"), [(date(2025, 1, 3), 1, Decimal(15))]
    )

    reload_dir = write_csv_files(
        tmp_path / "second", {"sellers.csv": "id,name\n2,Stem\n"}
    )
    csv_load.load_csv_folder(spark, reload_dir, store_dir)
    assert_same_rows(Shop(spark, store_dir).sellers, [(2, "Stem")])
    assert_same_rows(Shop(spark, store_dir).products, first_snapshot.products)
    assert_same_rows(first_snapshot.sellers, [(1, 'Leaf, "Bud" & Co')])


def test_every_file_is_loaded_or_reported(spark, tmp_path, store_dir):
    renames = {"shipping.csv": "SHIPPING.CSV", "inventory.csv": "stock.csv"}
    files = {renames.get(name, name): text for name, text in VALID_CSV_FILES.items()}
    gzipped_payments = gzip.compress(files.pop("payments.csv").encode())
    csv_dir = write_csv_files(tmp_path / "csv", files)
    (tmp_path / "csv" / "payments.csv.gz").write_bytes(gzipped_payments)
    with pytest.raises(csv_load.LoadStopped, match="inventory stopped: no file"):
        csv_load.load_csv_folder(spark, csv_dir, store_dir, strict=True)
    csv_load.load_csv_folder(spark, csv_dir, store_dir)
    shop = Shop(spark, store_dir)
    assert shop.payments.count() == shop.shippings.count() == 1
    assert dict(shop.read("delivery_gaps").collect()) == {
        "notes.txt": "not read: not a CSV file",
        "stock.csv": "not read: named after no table",
        "inventory": "no file",
    }


def test_strict_load_error_identifies_failing_line(spark, tmp_path, store_dir):
    files = VALID_CSV_FILES | {
        "products.csv": "header\n1,Sencha,5,2,1\n2,Oolong,-1,2,1\n"
    }
    with pytest.raises(
        csv_load.LoadStopped, match="products.csv line 3: price: negative"
    ):
        csv_load.load_csv_folder(
            spark, write_csv_files(tmp_path / "csv", files), store_dir, strict=True
        )
    assert Shop(spark, store_dir).written_tables() == [
        "categories",
        "customers",
        "sellers",
    ]


def test_load_with_triggers_is_idempotent(spark, awkward_dir, store_dir):
    for _ in range(2):
        log_df = load_with_triggers(spark, awkward_dir, store_dir)
    shop = Shop(spark, store_dir)
    definitions = sql_definitions()
    statuses_query = f"SELECT order_id, order_status FROM ({definitions['payment_ships_order_stream']})"
    counters_query = (
        "SELECT customer_id, count(*), max(order_date) FROM order_headers GROUP BY ALL"
    )
    ledger_query = """SELECT category_id, product_id, quantity, total_price
                FROM order_items JOIN products USING (product_id)
                WHERE quantity <> 0 OR total_price <> 0"""
    for actual, query in [
        (log_df, definitions["load_with_triggers"]),
        (shop.order_headers.select("order_id", "order_status"), statuses_query),
        (shop.read("customer_counters"), counters_query),
        (shop.read("category_ledger").drop("change_id", "sale_date"), ledger_query),
    ]:
        assert_same_rows(actual, run_sql(query, awkward_dir))
