"""The report library needs few shuffles on bucketed tables and matches the SQL definitions."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse.definitions import sql_definitions
from tallyhouse.plans.layout import build_report_layout
from tallyhouse.reports.library import REPORTS, report_library_run
from tallyhouse.sources.shop import MAX_FILES_PER_TASK, Shop
from tests.support.results import assert_same_rows, run_sql
from tests.support.running import run_cases_concurrently

DEFINITIONS = sql_definitions()
DAY = date(2025, 3, 1)

# Synthetic shop data for these tests.
TABLES = {
    "categories": [(1, "Kitchen")],
    "sellers": [(1, "Leaf")],
    "customers": [(1, "Ana", "Ito", "North", "1 Elm")],
    "products": [(1, "Mug", Decimal(3), Decimal(1), 1)],
    "order_headers": [(i, DAY, 1, 1, 1, "Shipped") for i in range(20)],
    "order_items": [(i, i // 2, 1, 1, Decimal(3), Decimal(3)) for i in range(40)],
    "payments": [(i, i, DAY, "PayPal", "Completed") for i in range(15)],
    "shippings": [(i, i, DAY, None, "Delivered") for i in range(10)],
}

REPORTS_ON_SHARED_TABLES = """
    order_details order_list_pages recent_orders customer_order_history unpaid_orders orphan_rows
    top_products product_detail_stats top_products_by_line_value product_share_of_category
    category_sales_share category_margin_monthly never_ordered_products payment_summary
    customer_lifetime_value value_quartile_summary customer_list_pages states_with_orders
    customer_order_coverage category_status_rollup state_status_cube
""".split()


def assert_reports_equal_definitions(shop, input_dir, report_names):
    futures = run_cases_concurrently(
        lambda name: REPORTS[name](shop.spark, shop.root).toArrow(), report_names
    )
    for name, future in futures.items():
        assert_same_rows(future.result(), run_sql(DEFINITIONS[name], input_dir))


def test_reports_on_bucketed_tables_match_sql_definitions(spark, awkward_dir):
    shop = build_report_layout(spark, awkward_dir)
    assert {"shared_product_lines", "shared_seller_names"} <= set(shop.written_tables())
    assert_reports_equal_definitions(shop, awkward_dir, REPORTS_ON_SHARED_TABLES)


def test_high_bucket_count_writes_one_file_per_nonempty_bucket(spark, store_dir):
    df = spark.range(40, numPartitions=4).selectExpr("id % 2 AS key")
    staged = Shop(spark, store_dir).stage_in_buckets(
        "keys", df, "key", MAX_FILES_PER_TASK + 1
    )
    staged_dir = Path(staged.folder.removeprefix("file:"))
    assert spark.catalog.dropTempView(staged_dir.name)
    assert len(list(staged_dir.glob("*.parquet"))) == 2
