"""Job registry, keyed by name. Each job takes a session and a folder and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.changes import checkout, fulfilment, master_data, order_entry
from tallyhouse.loading import csv_load, setup, with_bookkeeping
from tallyhouse.models import forecast, recommendations, segments
from tallyhouse.quality import audit, duplicates, findings, profile, reconciliation
from tallyhouse.replay import audit_trail
from tallyhouse.replay.job import request_log_replay
from tallyhouse.reports import (
    adhoc,
    catalog,
    customers,
    dashboard,
    grading,
    library,
    orders,
    revenue,
)
from tallyhouse.search import documents, products
from tallyhouse.snapshots import daily_sales, feed_merge
from tallyhouse.streaming import ledger, payments, shipments, stock
from tallyhouse.streaming import orders as order_streams

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        *library.REPORTS.values(),
        library.report_library_run,
        adhoc.adhoc_sql_run,
        grading.grade_answers,
        grading.sql_answer_grading,
        profile.table_catalog,
        reconciliation.bookkeeping_reconciliation,
        dashboard.admin_dashboard,
        catalog.catalog_search_pages,
        catalog.catalog_page,
        customers.approx_value_quartiles,
        customers.export_result_csv,
        orders.orders_with_latest_change,
        revenue.approx_paying_customers,
        audit.declared_rule_violations,
        audit.load_verification,
        findings.audit_findings,
        duplicates.duplicate_customer_clusters,
        products.product_search_index,
        products.look_up_products,
        documents.document_search_ranked,
        csv_load.csv_bulk_load,
        csv_load.csv_strict_load,
        csv_load.load_customers_csv,
        csv_load.load_orders_csv,
        csv_load.load_order_items_csv,
        with_bookkeeping.load_with_triggers,
        setup.store_setup_run,
        daily_sales.daily_sales_rollup,
        daily_sales.roll_up_days,
        feed_merge.order_snapshot_diff,
        feed_merge.daily_revenue_refresh,
        feed_merge.refresh_daily_revenue,
        master_data.register_customers_and_sellers,
        master_data.add_products,
        master_data.add_inventory_rows,
        master_data.edit_products,
        master_data.guarded_deletes,
        order_entry.append_orders,
        order_entry.append_order_items,
        order_entry.record_payments,
        order_entry.append_shippings,
        checkout.batch_checkout,
        checkout.warehouse_allocation,
        fulfilment.batch_cancellation,
        fulfilment.process_returns,
        fulfilment.restock_and_set_stock,
        request_log_replay,
        audit_trail.order_audit_trail,
        audit_trail.orders_with_trail,
        order_streams.order_audit_log_stream,
        order_streams.customer_counters_stream,
        order_streams.daily_order_activity_stream,
        payments.payment_ships_order_stream,
        payments.daily_revenue_stream,
        ledger.category_ledger_stream,
        stock.stock_guard_stream,
        stock.checkout_stream,
        shipments.shippings_csv_stream,
        segments.customer_value_segments,
        forecast.revenue_forecast,
        recommendations.bought_together,
        recommendations.product_recommendations,
    )
}

# Jobs that return a report even on failure, mapped to the predicate that selects the failure rows.
FAILURE_CONDITIONS = {"csv_strict_load": "outcome = 'failed'"}
