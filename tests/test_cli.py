"""The CLI forwards options and reports failures through its exit code."""

import pytest

from tallyhouse.cli import main
from tallyhouse.sources.shop import Shop
from tests.support.tables import write_tables

pytestmark = pytest.mark.usefixtures("spark")


def test_audit_fails_on_violations_but_not_on_findings(awkward_dir, tmp_path, capsys):
    assert main(["audit", awkward_dir]) == 1
    assert "FAIL negative_price" in capsys.readouterr().out

    findings_only_dir = write_tables(tmp_path, sellers=[(1, "Twin"), (2, "Twin")])
    assert main(["audit", findings_only_dir]) == 0
    stdout = capsys.readouterr().out
    assert "duplicate_seller_name" in stdout and "11 passed, 0 failed" in stdout


def test_job_parameters_are_exposed_as_options(spark, awkward_dir, store_dir, tmp_path):
    date_args = ["--first-day", "2025-06-28", "--last-day", "2025-06-30"]
    output_args = [
        "--where",
        "day(snapshot_date) > 28",
        "--parquet",
        str(tmp_path / "out"),
    ]
    assert (
        main(
            [
                "run",
                "roll_up_days",
                awkward_dir,
                "--store-dir",
                store_dir,
                *date_args,
                *output_args,
            ]
        )
        == 0
    )
    assert Shop(spark, store_dir).read("daily_sales_snapshot").count() == 3
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


def test_order_by_sorts_printed_rows(awkward_dir, capsys):
    options = [
        "--queries",
        "license",
        "42",
        "--count",
        "1",
        "--order-by",
        "query_text DESC",
    ]
    assert main(["run", "document_search_ranked", awkward_dir, *options]) == 0
    stdout = capsys.readouterr().out
    assert 0 < stdout.index("|license") < stdout.index("\n|42")


def test_strict_load_reports_malformed_record(tmp_path, store_dir, capsys):
    (tmp_path / "categories.csv").write_text("id,name\none,Tea\n")
    assert main(["load", str(tmp_path), store_dir, "--strict"]) == 1
    assert "categories.csv line 2: category_id: wrong form" in capsys.readouterr().err


def test_sql_and_compare(awkward_dir, capsys):
    assert main(["sql", awkward_dir, "DELETE FROM sellers"]) == 2
    ids_query = "SELECT seller_id FROM sellers"
    assert (
        main(
            [
                "compare",
                awkward_dir,
                ids_query,
                "SELECT id AS seller_id FROM range(1, 10)",
            ]
        )
        == 0
    )
    assert (
        main(["compare", awkward_dir, ids_query, f"{ids_query} WHERE seller_id > 2"])
        == 1
    )
    assert "2 expected row(s) are absent" in capsys.readouterr().out


def test_strict_load_job_prints_its_report_and_fails(awkward_dir, capsys):
    assert main(["run", "csv_strict_load", awkward_dir]) == 1
    assert "failed" in capsys.readouterr().out


def test_statuses_sort_in_declared_order_with_nulls_last(awkward_dir, capsys):
    query = (
        "SELECT explode(array(NULL, 'Lost', 'Cancelled', 'Shipped')) AS order_status"
    )
    assert main(["sql", awkward_dir, query, "--order-by", "order_status"]) == 0
    cells = [line.strip("| ") for line in capsys.readouterr().out.splitlines()]
    assert cells[3:7] == ["Shipped", "Cancelled", "Lost", "NULL"]
