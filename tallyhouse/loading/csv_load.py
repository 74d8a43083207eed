"""Load a CSV delivery in permissive mode, in strict mode, or one table at a time.

A load is a raw snapshot: it does not update statuses or write to the order log. Orphan rows are
loaded and counted.
"""

import logging
from collections.abc import Mapping
from datetime import date
from types import MappingProxyType

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    col,
    count_if,
    inline,
    lit,
    posexplode,
    when,
)

from tallyhouse.domain import BUSINESS_DATE
from tallyhouse.loading.screening import Screening
from tallyhouse.operators.joins import union_by_name
from tallyhouse.quality.audit import ORDER_CHILDREN
from tallyhouse.quality.rules import find_orphan_rows
from tallyhouse.snapshots.feed_merge import build_daily_revenue_write
from tallyhouse.sources.csv_records import NO_FILE, delivery_gaps, read_csv_folder
from tallyhouse.sources.schemas import CORE_TABLES
from tallyhouse.sources.shop import Shop
from tallyhouse.sources.store import Write

logger = logging.getLogger(__name__)

LOAD_ORDER = list(CORE_TABLES)
OUTCOMES = ("loaded", "malformed", "invalid", "duplicate")
NO_GAPS: Mapping[str, str] = MappingProxyType({})


class LoadStopped(Exception):
    """Raised when a strict load hits a bad ``record``. ``report`` shows which tables were loaded."""

    def __init__(self, record: Row, report: DataFrame) -> None:
        location = (
            f" at {record.file_name} line {record.line_no}" if record.file_name else ""
        )
        super().__init__(f"Load of {record.entity} stopped{location}: {record.reason}")
        self.record, self.report = record, report


def _load_steps(spark: SparkSession) -> DataFrame:
    steps = spark.range(1, numPartitions=1).select(posexplode(lit(LOAD_ORDER)))
    return steps.select(col("col").alias("entity"), (col("pos") + 1).alias("load_step"))


def _label_outcome(df: DataFrame, table: str, outcome: str) -> DataFrame:
    return df.select(lit(table).alias("entity"), lit(outcome).alias("outcome"))


def _build_gaps_write(spark: SparkSession, gaps: Mapping[str, str]) -> Write:
    names, problems = (
        lit(list(values)).cast("array<string>") for values in (gaps, gaps.values())
    )
    gap_rows = spark.range(1, numPartitions=1).select(
        inline(arrays_zip(names, problems))
    )
    return Write("replace", "delivery_gaps", gap_rows.toDF("name", "problem"))


def load_lines(
    lines: DataFrame,
    store_dir: str | None,
    today: date = BUSINESS_DATE,
    gaps: Mapping[str, str] = NO_GAPS,
) -> DataFrame:
    """Overwrite the nine core tables with the valid records in ``lines`` and return outcome counts.

    The tables, the quarantined records and the daily revenue table are published together. Loaded
    and orphan counts come from the published data. A table whose file is marked as missing in
    ``gaps`` keeps its existing rows.
    """
    shop = Shop.for_load(lines.sparkSession, store_dir)
    screening = Screening.of(lines, LOAD_ORDER, today)
    delivered_tables = [table for table in LOAD_ORDER if gaps.get(table) != NO_FILE]
    writes = [
        Write("replace", table, screening.loaded(table)) for table in delivered_tables
    ]
    writes.append(Write("replace", "csv_quarantine", screening.rejected()))
    staged = shop.stage_all([*writes, _build_gaps_write(shop.spark, gaps)])
    shop.publish([*staged, shop.stage(build_daily_revenue_write(shop.preview(staged)))])

    report_inputs = [_load_steps(shop.spark), shop.read("csv_quarantine")]
    report_inputs += [
        _label_outcome(shop.read(table), table, "loaded") for table in delivered_tables
    ]
    report_inputs += [
        _label_outcome(find_orphan_rows(shop, table, "order_id"), table, "orphans")
        for table in ORDER_CHILDREN
    ]
    outcome = col("outcome")
    return (
        union_by_name(report_inputs)
        .groupBy("entity")
        .agg(
            count_if(outcome.isin(*OUTCOMES)).alias("records"),
            *[count_if(outcome == name).alias(name) for name in (*OUTCOMES, "orphans")],
        )
    )


def load_lines_strictly(
    lines: DataFrame,
    store_dir: str | None,
    today: date = BUSINESS_DATE,
    gaps: Mapping[str, str] = NO_GAPS,
) -> DataFrame:
    """Load tables in dependency order, stopping at the first with a bad record or missing file.

    Earlier tables are published in full and the rest are left unchanged. Raises
    ``LoadStopped`` if a table fails; otherwise returns a report of the nine load steps.
    """
    shop = Shop.for_load(lines.sparkSession, store_dir)
    screening = Screening.of(lines, LOAD_ORDER, today)
    step = array_position(lit(LOAD_ORDER), col("entity"))
    bad_record = screening.rejected().drop("raw_line").orderBy(step, "line_id").first()
    valid_tables = (
        LOAD_ORDER[: LOAD_ORDER.index(bad_record.entity)] if bad_record else LOAD_ORDER
    )
    if missing_table := next(
        (table for table in valid_tables if gaps.get(table) == NO_FILE), None
    ):
        bad_record = Row(
            entity=missing_table, file_name=None, line_id=None, reason=NO_FILE
        )
        valid_tables = valid_tables[: valid_tables.index(missing_table)]
    if valid_tables:
        shop.commit(
            Write("replace", table, screening.loaded(table)) for table in valid_tables
        )

    loaded = [
        _label_outcome(shop.read(table), table, "loaded") for table in valid_tables
    ]
    step = F.max("load_step")
    failed_step = len(valid_tables) + 1
    outcome = when(step < failed_step, "loaded").when(step == failed_step, "failed")
    bad_line_id = lit(bad_record.line_id if bad_record else None).cast("bigint")
    report = (
        union_by_name([_load_steps(shop.spark), *loaded])
        .groupBy("entity")
        .agg(
            step.alias("load_step"),
            outcome.otherwise("skipped").alias("outcome"),
            count_if(col("load_step").isNull()).alias("rows_loaded"),
            when(step == failed_step, bad_line_id).alias("first_bad_line_id"),
        )
    )
    if bad_record:
        raise LoadStopped(bad_record, report)
    return report


def load_table(
    lines: DataFrame, table: str, store_dir: str | None, today: date = BUSINESS_DATE
) -> DataFrame:
    """Overwrite one table and its quarantined records; return the loaded rows with ``line_id``."""
    shop = Shop.for_load(lines.sparkSession, store_dir)
    screening = Screening.of(lines, [table], today)
    other_table_rejects = shop.read("csv_quarantine").filter(col("entity") != table)
    quarantine = other_table_rejects.unionByName(screening.rejected())
    loaded = screening.loaded(table)
    shop.commit(
        [
            Write("replace", table, loaded),
            Write("replace", "csv_quarantine", quarantine),
        ]
    )
    return loaded


def load_csv_folder(
    spark: SparkSession,
    csv_dir: str,
    store_dir: str,
    strict: bool = False,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Load a directory of CSV files into the store and return the load report.

    Logs a warning for each skipped directory entry and each table without a file. A permissive
    load also records them in the ``delivery_gaps`` table.
    """
    gaps = delivery_gaps(spark, csv_dir)
    for name, problem in gaps.items():
        logger.warning("%s: %s", name, problem)
    load_fn = load_lines_strictly if strict else load_lines
    return load_fn(read_csv_folder(spark, csv_dir), store_dir, today, gaps)


def _read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Shop(spark, data_dir).read("csv_lines")


def csv_bulk_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Load the delivery in the ``csv_lines`` table, quarantining bad records."""
    return load_lines(_read_csv_lines(spark, data_dir), store_dir, today)


def csv_strict_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Load ``csv_lines`` in strict mode and return the per-step report, even if a step fails."""
    try:
        return load_lines_strictly(_read_csv_lines(spark, data_dir), store_dir, today)
    except LoadStopped as error:
        logger.error("%s", error)
        return error.report


def load_customers_csv(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load customers from ``csv_lines``. The files have no address, so it defaults to 'Unknown'."""
    return load_table(_read_csv_lines(spark, data_dir), "customers", store_dir)


def load_orders_csv(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Load orders from ``csv_lines``, rejecting future dates and unknown statuses."""
    return load_table(
        _read_csv_lines(spark, data_dir), "order_headers", store_dir, today
    )


def load_order_items_csv(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load order items from ``csv_lines``, rounding amounts to cents to remove float noise."""
    return load_table(_read_csv_lines(spark, data_dir), "order_items", store_dir)
