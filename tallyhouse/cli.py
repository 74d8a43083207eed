"""The command line: ``python -m tallyhouse <command>``.

The exit status is 0 on success, 1 if the data failed a check and 2 if the command was wrong.
"""

import argparse
import inspect
import re
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from tallyhouse.domain import BUSINESS_DATE, ENUM_SORT_ORDER
from tallyhouse.functions.logic import enum_sort_keys
from tallyhouse.jobs import FAILURE_CONDITIONS, JOBS
from tallyhouse.loading.csv_load import LoadStopped, load_csv_folder
from tallyhouse.loading.setup import SetupFailed
from tallyhouse.quality.audit import AuditSummary, SchemaMismatch, data_quality_audit
from tallyhouse.quality.compare import compare_results, diff_rows
from tallyhouse.quality.findings import audit_findings
from tallyhouse.reports.adhoc import StatementRefused, run_read_only_query, time_limit
from tallyhouse.reports.library import ReportsFailed
from tallyhouse.session import build_session, create_small_task_session
from tallyhouse.sources.csv_export import export_csv
from tallyhouse.sources.files import Folder
from tallyhouse.sources.shop import Shop
from tallyhouse.streaming.runner import Pace

Command = Callable[[SparkSession, argparse.Namespace], int]

SORT_TERM = re.compile(r"\s*(\w+)(?:\s+(asc|desc))?\s*", re.IGNORECASE)


def _apply_order_by(rows: DataFrame, order_by: str) -> DataFrame:
    """Plain columns sort with nulls last and statuses in declared order; all else as in SQL."""
    terms = [SORT_TERM.fullmatch(term) for term in order_by.split(",")]
    if not all(term and term[1] in rows.columns for term in terms):
        return rows.sparkSession.sql(
            "SELECT * FROM {rows} ORDER BY " + order_by, rows=rows
        )
    order = []
    for name, direction in (term.groups("asc") for term in terms):
        descending = direction.lower() == "desc"
        if name in ENUM_SORT_ORDER:
            order += enum_sort_keys(name, ENUM_SORT_ORDER[name], descending)
        else:
            order.append(desc_nulls_last(name) if descending else asc_nulls_last(name))
    return rows.orderBy(order)


def _write_output(rows: DataFrame, options: argparse.Namespace) -> int:
    if options.where:
        rows = rows.filter(options.where)
    if options.order_by:
        rows = _apply_order_by(rows, options.order_by)
    if options.csv:
        print(export_csv(rows, options.csv))
    elif options.parquet:
        rows.write.parquet(options.parquet)
    else:
        rows.show(options.show, truncate=False)
    return 0


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run one job by name."""
    job = JOBS[options.job]
    wanted = list(inspect.signature(job).parameters)[2:]
    arguments = {name: value for name, value in vars(options).items() if name in wanted}
    if "pace" in wanted:
        arguments["pace"] = Pace(
            options.interval, options.files_per_batch, options.forget_after
        )
    result = job(spark, options.folder, **arguments)
    _write_output(result, options)
    return int(
        options.job in FAILURE_CONDITIONS
        and not result.filter(FAILURE_CONDITIONS[options.job]).isEmpty()
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> int:
    """Turn a folder of CSV files into a folder of tables."""
    report = load_csv_folder(
        spark, options.csv_dir, options.folder, options.strict, options.today
    )
    report.orderBy("load_step" if options.strict else "entity").show(truncate=False)
    return 0


def _audit(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the integrity checks and show the findings; only the checks can fail."""
    summary = AuditSummary.of(data_quality_audit(spark, options.folder, options.today))
    audit_findings(spark, options.folder).orderBy("finding", "place").show(
        50, truncate=False
    )
    print(summary)
    return 1 if summary.failed else 0


def _sql(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a read-only statement over the tables and the named reports."""
    with time_limit(spark, options.timeout):
        return _write_output(
            run_read_only_query(spark, options.folder, options.statement), options
        )


def _compare(spark: SparkSession, options: argparse.Namespace) -> int:
    """Check that two read-only statements give the same result, and show where they do not."""
    session = create_small_task_session(spark, Folder(spark, options.folder).size())
    expected = run_read_only_query(session, options.folder, options.expected)
    actual = run_read_only_query(session, options.folder, options.actual)
    result = compare_results(expected, {"actual": actual}).first()
    print(f"{result.verdict}: {result.message}")
    if result.missing_rows or result.extra_rows:
        _write_output(diff_rows(expected, actual), options)
    return 0 if result.verdict == "correct" else 1


def _compact(spark: SparkSession, options: argparse.Namespace) -> int:
    """Rewrite each table that appends and upserts have spread over several folders."""
    print("Compacted:", ", ".join(Shop(spark, options.folder).compact()) or "nothing")
    return 0


def _unused(spark: SparkSession, options: argparse.Namespace) -> int:
    """List a store's folders that its current version does not use."""
    for folder in Shop(spark, options.folder).unused_folders():
        print(folder)
    return 0


def _get_help_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("%", "%%")


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    output = parser.add_argument_group("output")
    output.add_argument(
        "--where", metavar="CONDITION", help="keep only the rows that satisfy this"
    )
    output.add_argument("--order-by", metavar="COLUMNS", help="sort, with nulls last")
    target = output.add_mutually_exclusive_group()
    target.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="print this many rows"
    )
    target.add_argument("--csv", metavar="FOLDER", help="export all rows as CSV")
    target.add_argument(
        "--parquet", metavar="NEW_FOLDER", help="write all rows as Parquet"
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Offer each of the job's own parameters as an option of its annotated type."""
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        kind = next(iter(typing.get_args(parameter.annotation)), parameter.annotation)
        if kind is Pace:
            parser.add_argument(
                "--interval", help='keep running, with a batch every "1 minute"'
            )
            parser.add_argument("--files-per-batch", type=int)
            parser.add_argument(
                "--forget-after", help='remember ids for only "30 days"'
            )
            continue
        required = parameter.default is parameter.empty
        settings = {"default": argparse.SUPPRESS, "required": required}
        if kind is bool:
            settings["action"] = "store_true"
        else:
            settings["type"] = date.fromisoformat if kind is date else kind
            settings["nargs"] = (
                "+" if typing.get_origin(parameter.annotation) is Sequence else None
            )
        parser.add_argument("--" + name.replace("_", "-"), **settings)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Command, *positionals: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"), help=_get_help_summary(action)
        )
        added.set_defaults(action=action)
        for name in positionals:
            added.add_argument(name)
        return added

    jobs = command(_run).add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        job_parser = jobs.add_parser(
            name, help=_get_help_summary(job), description=inspect.getdoc(job)
        )
        job_parser.add_argument("folder", help="the folder of the tables")
        _add_job_options(job_parser, job)
        _add_output_options(job_parser)

    load = command(_load, "csv_dir", "folder")
    audit = command(_audit, "folder")
    load.add_argument(
        "--strict", action="store_true", help="stop at the first bad record"
    )
    for dated in (load, audit):
        dated.add_argument("--today", type=date.fromisoformat, default=BUSINESS_DATE)
    sql = command(_sql, "folder", "statement")
    sql.add_argument(
        "--timeout", type=float, metavar="SECONDS", help="cancel the query after this"
    )
    _add_output_options(sql)
    _add_output_options(command(_compare, "folder", "expected", "actual"))
    command(_compact, "folder")
    command(_unused, "folder")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = build_parser().parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        return options.action(spark, options)
    except (
        LoadStopped,
        ReportsFailed,
        SchemaMismatch,
        SetupFailed,
        TimeoutError,
    ) as failure:
        print(failure, file=sys.stderr)
        return 1
    except (StatementRefused, FileNotFoundError) as mistake:
        print(mistake, file=sys.stderr)
        return 2
