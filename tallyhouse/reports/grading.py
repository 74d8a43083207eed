"""Grade SQL submissions by comparing their results with a reference solution."""

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators.joins import union_by_name
from tallyhouse.quality.compare import compare_results
from tallyhouse.reports.adhoc import (
    MalformedStatementError,
    StatementRefused,
    run_read_only_query,
    time_limit,
)
from tallyhouse.session import materialize
from tallyhouse.sources.shop import create_snapshot

ROW_COUNT_COLUMNS = ("expected_rows", "actual_rows", "missing_rows", "extra_rows")

# Built-in exercise: find the products that were never ordered.
NEVER_ORDERED_QUERY = (
    "SELECT product_id FROM products EXCEPT SELECT product_id FROM order_items"
)
SAMPLE_ANSWERS = (
    "select product_id as PRODUCT_ID from products "
    "where product_id not in (select product_id from order_items) and 'drop' <> '' -- delete",
    "SELECT product_id FROM products EXCEPT SELECT product_id FROM order_headers",
    "SELECT product_id FROM order_items",
    "WITH p AS (SELECT * FROM products) INSERT INTO products SELECT * FROM p",
    "SELECT 1) UNION ALL (SELECT 2",
)


def grade_answers(
    spark: SparkSession,
    data_dir: str,
    solution: str,
    submissions: Sequence[str],
    timeout: float | None = 10,
) -> DataFrame:
    """Return a ``verdict`` and ``message`` for each submission, numbered from 1.

    The verdict is 'refused' if the submission is not read-only, and 'error' if it fails or exceeds
    ``timeout`` seconds. Otherwise ``compare_results`` marks its full result 'correct' or 'wrong'.
    Only a failure in the reference solution fails the job.
    """
    snapshot_dir = create_snapshot(spark, data_dir)

    def run_statement(statement: str) -> DataFrame:
        with time_limit(spark, timeout):
            return materialize(run_read_only_query(spark, snapshot_dir, statement))

    def build_failure_result(verdict: str, error: Exception) -> DataFrame:
        verdict_cols = {
            "verdict": lit(verdict),
            "message": lit(" ".join(str(error).split("\n")[:2])),
        }
        count_cols = dict.fromkeys(ROW_COUNT_COLUMNS, lit(None).cast("bigint"))
        return spark.range(1, numPartitions=1).withColumns(verdict_cols | count_cols)

    def grade(statement: str) -> DataFrame:
        try:
            return compare_results(expected_df, {"answer": run_statement(statement)})
        except (
            MalformedStatementError,
            TimeoutError,
            PySparkException,
            Py4JJavaError,
        ) as error:
            return build_failure_result("error", error)
        except StatementRefused as rejection:
            return build_failure_result("refused", rejection)

    expected_df = run_statement(solution)
    return union_by_name(
        grade(statement).select(
            lit(answer_no).alias("answer_no"), "verdict", *ROW_COUNT_COLUMNS, "message"
        )
        for answer_no, statement in enumerate(submissions, start=1)
    )


def sql_answer_grading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade the five sample answers to the never-ordered products exercise, with no timeout."""
    graded_df = grade_answers(
        spark, data_dir, NEVER_ORDERED_QUERY, SAMPLE_ANSWERS, timeout=None
    )
    return graded_df.drop("message")
