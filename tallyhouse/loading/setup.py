"""End-to-end store setup from a CSV delivery: load, standard reports, audit and summary."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallyhouse.domain import BUSINESS_DATE
from tallyhouse.functions.money import null_to_zero
from tallyhouse.loading.csv_load import csv_bulk_load, load_csv_folder
from tallyhouse.operators.joins import row_counts, union_by_name
from tallyhouse.quality.audit import data_quality_audit
from tallyhouse.reports.library import REPORTS, report_library_run
from tallyhouse.session import materialize, new_scratch_path
from tallyhouse.sources.schemas import CORE_TABLES
from tallyhouse.sources.shop import Shop

# Reports built for every store, each mapped to the column summed for its control total.
STANDARD_REPORTS = {
    "order_details": "total_price",
    "top_products": "revenue",
    "revenue_daily": "revenue",
    "revenue_monthly_growth": "revenue",
    "customer_lifetime_value": "lifetime_value",
    "inventory_status": "stock",
    "seller_performance": "revenue",
    "category_sales_share": "revenue",
    "payment_summary": "volume",
}


class SetupFailed(Exception):
    """Raised when a setup step fails. The message names the step."""


@contextmanager
def _step(name: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise SetupFailed(f"The {name} step failed: {error}") from error


def store_setup_run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    from_files: bool = False,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Load a delivery, build the standard reports, run the audit and return a summary.

    Reads the ``csv_lines`` table in ``data_dir`` or, with ``from_files``, the CSV files there. The
    summary has one row per table, report and check; a failed check does not abort the run. Each
    step overwrites its output, so rerunning after a failure is idempotent.
    """
    store_dir = store_dir or new_scratch_path(spark)
    load_fn: Callable[..., DataFrame] = load_csv_folder if from_files else csv_bulk_load
    with _step("load"):
        load_fn(spark, data_dir, store_dir, today=today)
    with _step("report"):
        reports = {name: REPORTS[name] for name in STANDARD_REPORTS}
        report_library_run(spark, store_dir, store_dir, reports)
    with _step("audit"):
        audit = materialize(data_quality_audit(spark, store_dir, today))
    shop = Shop(spark, store_dir)
    table_counts = row_counts(
        {table: shop.read(table) for table in CORE_TABLES}, "label", "row_total"
    )
    sections = [
        table_counts.select(_section("table"), "*"),
        audit.selectExpr(
            "'audit' AS section", "check_name AS label", "violations AS row_total"
        ),
    ]
    for name, column in STANDARD_REPORTS.items():
        control_total = (
            null_to_zero(F.sum(column)).cast("decimal(32,2)").alias("control_total")
        )
        metrics = shop.read(name).agg(count("*").alias("row_total"), control_total)
        sections.append(
            metrics.select(_section("report"), lit(name).alias("label"), "*")
        )
    return union_by_name(sections)


def _section(name: str) -> Column:
    return lit(name).alias("section")
