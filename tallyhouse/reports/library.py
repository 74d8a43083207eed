"""Registry of named reports and the job that runs them all after a load."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.joins import row_counts
from tallyhouse.plans.layout import build_report_layout
from tallyhouse.plans.sales import create_snapshot_with_sales
from tallyhouse.quality import audit, duplicates, findings
from tallyhouse.reports import (
    catalog,
    customers,
    dashboard,
    orders,
    pricing,
    product_sales,
    revenue,
    sellers,
    stock,
    summaries,
)
from tallyhouse.search.products import product_text_search
from tallyhouse.session import map_concurrently
from tallyhouse.sources.shop import Shop
from tallyhouse.sources.store import Staged, Write

logger = logging.getLogger(__name__)

Report = Callable[[SparkSession, str], DataFrame]

# All reports that depend only on the nine core tables, keyed by function name.
REPORTS: dict[str, Report] = {
    report.__name__: report
    for report in (
        orders.order_details,
        orders.order_list_pages,
        orders.recent_orders,
        orders.customer_order_history,
        orders.customer_first_last_order,
        orders.order_date_parts,
        orders.order_fulfilment_board,
        orders.unpaid_orders,
        orders.shipments_not_returned,
        revenue.revenue_daily,
        revenue.revenue_weekly,
        revenue.revenue_monthly_growth,
        revenue.revenue_trend,
        revenue.revenue_calendar,
        revenue.revenue_double_count,
        product_sales.top_products,
        product_sales.featured_products,
        product_sales.product_detail_stats,
        product_sales.top_products_by_line_value,
        product_sales.product_share_of_category,
        product_sales.category_sales_share,
        product_sales.category_revenue_thresholds,
        product_sales.category_margin_monthly,
        customers.customer_lifetime_value,
        customers.value_quartile_summary,
        customers.customers_active_this_year,
        customers.states_with_orders,
        customers.customer_list_pages,
        sellers.seller_performance,
        sellers.seller_revenue,
        sellers.seller_display_names,
        stock.inventory_status,
        stock.reorder_list,
        stock.category_stock_listing,
        stock.category_warehouse_matrix,
        pricing.top_priced_products,
        pricing.mid_price_name_match,
        pricing.price_bands,
        pricing.category_price_ranks,
        pricing.priciest_per_category,
        pricing.same_price_groups,
        catalog.category_directory,
        catalog.related_products,
        catalog.never_ordered_products,
        catalog.product_name_parts,
        catalog.name_directory,
        product_text_search,
        summaries.order_status_breakdown,
        summaries.monthly_status_crosstab,
        summaries.category_status_rollup,
        summaries.state_status_cube,
        summaries.order_line_kpis,
        summaries.payment_summary,
        dashboard.headline_figures,
        audit.data_quality_audit,
        findings.orphan_rows,
        findings.customer_order_coverage,
        findings.line_total_mismatches,
        findings.below_cost_products,
        findings.shipped_unpaid_orders,
        duplicates.duplicate_customers,
        duplicates.duplicate_names,
    )
}


class ReportsFailed(Exception):
    """One or more reports failed. ``errors`` maps each failed report's name to its exception."""

    def __init__(self, errors: Mapping[str, Exception]) -> None:
        super().__init__(f"{len(errors)} report(s) failed: {', '.join(errors)}")
        self.errors = dict(errors)


def _prepare_shared_tables(spark: SparkSession, data_dir: str) -> Shop:
    """Prepare a run's input tables. An unreadable table fails only the reports that use it."""
    try:
        return build_report_layout(spark, data_dir)
    except Exception:
        logger.exception(
            "The tables could not be laid out, so the reports read them as they are"
        )
        return Shop(spark, create_snapshot_with_sales(spark, data_dir))


def report_library_run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    reports: Mapping[str, Report] = REPORTS,
) -> DataFrame:
    """Run all reports, write each to a table of the same name, and return their row counts.

    A failing report does not stop the others: successful results are published before
    ``ReportsFailed`` is raised. Reports named in ``REPORTS`` run in the session that has the
    bucketing metadata. Others run in ``spark``, since they may need its views and functions.
    """
    store = Shop.for_update(spark, data_dir, store_dir)
    shared_tables = _prepare_shared_tables(spark, data_dir)

    def stage_report(name: str) -> Staged | Exception:
        session = shared_tables.spark if name in REPORTS else spark
        try:
            return store.stage(
                Write("replace", name, reports[name](session, shared_tables.root))
            )
        except Exception as error:
            logger.exception("Report %s failed", name)
            return error

    results = dict(zip(reports, map_concurrently(spark, stage_report, reports)))
    store.publish(result for result in results.values() if isinstance(result, Staged))
    if errors := {
        name: error for name, error in results.items() if isinstance(error, Exception)
    }:
        raise ReportsFailed(errors)
    return row_counts(
        {name: store.read(name) for name in reports}, "report", "row_total"
    )
