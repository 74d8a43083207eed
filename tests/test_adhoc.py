"""Test that ad hoc SQL has read-only access to the tables."""

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.reports.adhoc import (
    StatementRefused,
    adhoc_sql_run,
    run_read_only_query,
    time_limit,
)
from tallyhouse.reports.grading import grade_answers
from tallyhouse.reports.library import REPORTS
from tests.support.results import assert_same_rows

LONG_RUNNING_QUERY = "SELECT max(xxhash64(id)) FROM range(1000000000000)"


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT count(*) FROM sellers;",
        "/* drop table sellers */ select count(*) from SELLERS where 'a;' <> 'DELETE' -- update",
        "WITH named AS (SELECT * FROM seller_display_names) SELECT count(*) FROM named; -- done",
        """WITH RECURSIVE n(i) AS (SELECT 1 UNION ALL SELECT i + 1 FROM n WHERE i < 9)
           SELECT max(i) FROM n""",
    ],
)
def test_runs_read_only_queries(spark, awkward_dir, statement):
    assert_same_rows(run_read_only_query(spark, awkward_dir, statement), [(9,)])
    assert not spark.catalog.tableExists("sellers")


def test_preserves_row_order_and_supports_explain(spark, awkward_dir):
    statement = "SELECT seller_id FROM sellers ORDER BY 1 DESC"
    rows = run_read_only_query(spark, awkward_dir, statement).collect()
    assert [row.seller_id for row in rows] == list(range(9, 0, -1))
    assert (
        "Physical Plan"
        in run_read_only_query(spark, awkward_dir, f"explain {statement}").first()[0]
    )


@pytest.mark.parametrize(
    "statement",
    [
        "",
        "DROP VIEW sellers",
        "SET spark.sql.ansi.enabled = false",
        "CREATE TABLE copy USING parquet LOCATION '{target}' AS SELECT * FROM sellers",
        "WITH s AS (SELECT 1 AS a) INSERT OVERWRITE DIRECTORY '{target}' USING csv SELECT * FROM s",
        "FROM sellers INSERT OVERWRITE DIRECTORY '{target}' USING csv SELECT *",
        "SELECT 1; DROP VIEW sellers",
        "SELECT 1) INSERT OVERWRITE DIRECTORY '{target}' USING csv (SELECT 1",
        "EXECUTE IMMEDIATE 'DROP VIEW sellers'",
        "EXPLAIN DROP VIEW sellers",
        "SELECT TRANSFORM(seller_id) USING 'touch {target}' FROM sellers",
        "SELECT (SELECT max(reflect('java.lang.System', 'lineSeparator')))",
        "SELECT try_reflect('java.lang.System', 'lineSeparator')",
    ],
)
def test_rejects_unsafe_or_invalid_statements(spark, awkward_dir, tmp_path, statement):
    with pytest.raises((StatementRefused, AnalysisException)):
        run_read_only_query(
            spark, awkward_dir, statement.format(target=tmp_path / "target")
        )
    assert not (tmp_path / "target").exists()


def test_files_cannot_be_read_by_path(spark, awkward_dir):
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        run_read_only_query(
            spark,
            awkward_dir,
            f"SELECT * FROM parquet.`{awkward_dir}/requests.parquet`",
        )


def test_query_is_cancelled_on_timeout(spark, awkward_dir):
    long_running_df = run_read_only_query(spark, awkward_dir, LONG_RUNNING_QUERY)
    with pytest.raises(TimeoutError), time_limit(spark, 0.5):
        long_running_df.collect()
    assert spark.range(3).count() == 3


def test_export_enforces_timeout(spark, awkward_dir, tmp_path):
    with pytest.raises(TimeoutError):
        adhoc_sql_run(
            spark,
            awkward_dir,
            LONG_RUNNING_QUERY,
            str(tmp_path / "export"),
            timeout=0.5,
        )
    assert not (tmp_path / "export").exists()


def test_grading_continues_after_failed_submissions(spark, awkward_dir):
    expected_verdicts = {
        LONG_RUNNING_QUERY: "error",
        "SELECT 1 / (seller_id - 1) FROM sellers": "error",
        "SELECT * FROM nowhere": "error",
        "SELECT 1; DROP TABLE sellers": "refused",
        "VALUES (1)": "refused",
        "SELECT '1.001' AS N": "correct",
        "SELECT 2 AS n": "wrong",
    }
    graded_df = grade_answers(
        spark, awkward_dir, "SELECT 1 AS n", list(expected_verdicts), timeout=5
    )
    rows = graded_df.orderBy("answer_no").collect()
    assert [row.verdict for row in rows] == list(expected_verdicts.values())
    assert all(row.message.strip() for row in rows)
    with pytest.raises(AnalysisException):
        grade_answers(spark, awkward_dir, "SELECT * FROM nowhere", ["SELECT 1"])
