"""Read-only ad hoc SQL queries over the tables and named reports."""

import re
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, map_from_arrays

from tallyhouse.reports.library import REPORTS
from tallyhouse.session import materialize, clone_session
from tallyhouse.sources.csv_export import export_csv
from tallyhouse.sources.schemas import CORE_TABLES, DERIVED_TABLES
from tallyhouse.sources.shop import Shop

# Plan nodes and SQL syntax that would let a query run shell commands or call Java code.
UNSAFE_PLAN_NODES = (
    "plans.logical.ScriptTransformation",
    "expressions.CallMethodViaReflection",
)
UNSAFE_SQL_PATTERN = re.compile(
    r"\b(?:(?:try_)?reflect|java_method)\s*\(|\busing\s*''", re.IGNORECASE
)
UNSAFE_QUERY_MESSAGE = "A query may not run scripts or call Java methods."

COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
COMMENT_OR_QUOTED_PATTERN = re.compile(
    rf"""({COMMENT_PATTERN})|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`""", re.DOTALL
)
READ_STATEMENT_PATTERN = re.compile(r"\s*(?:select|with|explain|show)\b", re.IGNORECASE)
WRITE_STATEMENT_PATTERN = re.compile(
    r"(?:\A|;)\s*(?:alter|create|delete|drop|grant|insert|merge|revoke|set|truncate|update)\b",
    re.IGNORECASE,
)
SHOW_TABLES_PATTERN = re.compile(r"\s*show\s+tables\s*;?\s*", re.IGNORECASE)
LEADING_EXPLAIN_PATTERN = re.compile(
    rf"(?:\s|{COMMENT_PATTERN})*+explain\s+(?:(extended|cost|formatted)\s+)?",
    re.IGNORECASE | re.DOTALL,
)
TRAILING_SEMICOLON_PATTERN = re.compile(r";\s*(--[^\n'\"]*\s*)*\Z")

# Match table references and CTE names in a parsed plan's tree string.
UNRESOLVED_RELATION_PATTERN = re.compile(r"'UnresolvedRelation \[(\w+)\]")
CTE_NAMES_PATTERN = re.compile(r"\bCTE \[([^\]]*)\]")

STATE_VALUE_QUERY = """
WITH pending AS (
    SELECT customer_id, count(*) AS orders
    FROM order_headers
    WHERE order_status = 'Pending'
    GROUP BY customer_id
)
SELECT state, count(*) AS top_quartile_customers, coalesce(sum(orders), 0) AS pending_orders
FROM customer_lifetime_value LEFT JOIN pending USING (customer_id)
WHERE value_quartile = 4
GROUP BY state
"""


class StatementRefused(ValueError):
    """The statement is not a single read-only query."""


class MalformedStatementError(StatementRefused):
    """The statement is not a write, but is not a valid query either."""


def _validate_query(spark: SparkSession, statement: str) -> str:
    """Validate that ``statement`` is a single query and return it in parentheses. Reads no data.

    Spark's parser is authoritative: SQL that parses as a statement but not as a query is a
    command. On a syntax error, a regex only distinguishes attempted writes from typos.
    """
    query = TRAILING_SEMICOLON_PATTERN.sub("", statement)
    parser = _get_sql_parser(spark)
    if UNSAFE_SQL_PATTERN.search(_normalize_statement(query)):
        raise StatementRefused(UNSAFE_QUERY_MESSAGE)
    try:
        parser.parsePlan(query)
    except ParseException as error:
        error_cls = (
            StatementRefused
            if WRITE_STATEMENT_PATTERN.search(_normalize_statement(query))
            else MalformedStatementError
        )
        raise error_cls(f"Only a single read-only query can be run. {error}") from error
    try:
        parser.parsePlan(f"({query}\n)")
    except ParseException as error:
        error_cls = (
            MalformedStatementError
            if _normalize_statement(query).split()[0] == "show"
            else StatementRefused
        )
        raise error_cls("Only queries, EXPLAIN and SHOW TABLES can be run.") from error
    return f"({query}\n)"


def _get_sql_parser(spark: SparkSession):
    return spark._jsparkSession.sessionState().sqlParser()


def _normalize_statement(statement: str) -> str:
    """Lowercase ``statement``, strip comments and replace quoted text with empty literals."""
    return COMMENT_OR_QUOTED_PATTERN.sub(
        lambda match: " " if match[1] else "''", statement
    ).lower()


def _get_queryable_relations(shop: Shop) -> dict[str, str]:
    """Map each queryable relation name to its kind, "table" or "report"."""
    tables = dict.fromkeys(
        [*CORE_TABLES, *DERIVED_TABLES, *shop.written_tables()], "table"
    )
    return tables | dict.fromkeys(REPORTS, "report")


def _resolve_query(shop: Shop, query: str) -> DataFrame:
    """Analyze ``query``, registering temp views for only the tables and reports it references.

    A name that matches a CTE is registered only if Spark still reports it as unresolved.
    """
    session = shop.spark
    unregistered = _get_queryable_relations(shop)
    plan_tree = _get_sql_parser(session).parsePlan(query).treeString()
    cte_names = {
        name
        for names in CTE_NAMES_PATTERN.findall(plan_tree)
        for name in names.lower().split(", ")
    }
    required = {
        name.lower() for name in UNRESOLVED_RELATION_PATTERN.findall(plan_tree)
    } - cte_names
    while True:
        for name in required & unregistered.keys():
            is_report = unregistered.pop(name) == "report"
            df = REPORTS[name](session, shop.root) if is_report else shop.read(name)
            df.createTempView(name)
        try:
            return session.sql(query)
        except AnalysisException as error:
            missing_relation = (error.getMessageParameters() or {}).get(
                "relationName", ""
            )
            required = {missing_relation.strip("`").lower()}
            if required.isdisjoint(unregistered):
                raise


def run_read_only_query(
    spark: SparkSession, data_dir: str, statement: str
) -> DataFrame:
    """Run a single query, EXPLAIN or SHOW TABLES statement and return its result.

    Any other statement raises ``StatementRefused`` before a table is read. The query runs in
    an isolated session that contains only the tables and reports it references.
    """
    if not READ_STATEMENT_PATTERN.match(_normalize_statement(statement)):
        raise StatementRefused(
            "A statement must start with SELECT, WITH, EXPLAIN or SHOW."
        )
    session = clone_session(spark)
    session.conf.set("spark.sql.runSQLOnFiles", "false")
    if SHOW_TABLES_PATTERN.fullmatch(_normalize_statement(statement)):
        relations = _get_queryable_relations(Shop(session, data_dir))
        relation_map = map_from_arrays(
            lit(list(relations)), lit(list(relations.values()))
        )
        return session.range(1, numPartitions=1).select(
            explode(relation_map).alias("name", "kind")
        )
    explain_match = LEADING_EXPLAIN_PATTERN.match(statement)
    query = _validate_query(
        session, statement[explain_match.end() :] if explain_match else statement
    )
    result_df = _resolve_query(Shop(session, data_dir), query)
    plan_json = result_df._jdf.queryExecution().analyzed().toJSON()
    if any(
        f'"class":"org.apache.spark.sql.catalyst.{node}"' in plan_json
        for node in UNSAFE_PLAN_NODES
    ):
        raise StatementRefused(UNSAFE_QUERY_MESSAGE)
    return (
        session.sql(f"EXPLAIN {explain_match[1] or ''} {query}")
        if explain_match
        else result_df
    )


@contextmanager
def time_limit(spark: SparkSession, seconds: float | None) -> Iterator[None]:
    """Cancel Spark jobs started in this block after ``seconds`` and raise ``TimeoutError``."""
    sc = spark.sparkContext
    job_tag = f"time-limit-{uuid.uuid4().hex}"
    finished = threading.Event()
    timed_out = threading.Event()

    def cancel_on_timeout() -> None:
        wait_seconds = seconds
        while not finished.wait(wait_seconds):
            timed_out.set()
            sc.cancelJobsWithTag(job_tag)
            wait_seconds = 0.1

    sc.addJobTag(job_tag)
    threading.Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    except Exception as error:
        if timed_out.is_set():
            raise TimeoutError(
                f"The query was cancelled after {seconds} seconds."
            ) from error
        raise
    finally:
        finished.set()
        sc.removeJobTag(job_tag)


def adhoc_sql_run(
    spark: SparkSession,
    data_dir: str,
    statement: str = STATE_VALUE_QUERY,
    export_dir: str | None = None,
    timeout: float | None = None,
) -> DataFrame:
    """Return the result of a read-only ``statement``, exporting it as CSV if ``export_dir`` is set.

    The statement is executed once. ``timeout``, in seconds, covers both the query and the export.
    The default statement joins a report to a table to count top-quartile customers' pending orders.
    """
    with time_limit(spark, timeout):
        result_df = run_read_only_query(spark, data_dir, statement)
        if export_dir or timeout is not None:
            result_df = materialize(result_df)
        if export_dir:
            export_csv(result_df, export_dir)
    return result_df
