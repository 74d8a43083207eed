"""Tests for schema checks, audit summaries and result set comparison."""

from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tallyhouse.quality.compare import compare_results, diff_rows
from tallyhouse.session import clone_session
from tests.support.results import assert_same_rows
from tests.support.tables import hours_after_start, make_df, write_tables

DAY = date(2025, 7, 1)


def test_comparison_ignores_formatting_but_detects_data_mismatches(spark):
    mug_row = ("Mug", Decimal("19.90"), DAY)
    null_name_row = (None, Decimal(0), DAY)
    schema = "name string, price decimal(10,2), day date"
    expected = make_df(spark, [mug_row, null_name_row], schema)
    float_rows = [
        (" Mug\t", 19.899999999, hours_after_start(23.5)),
        (None, -0.0, hours_after_start(0)),
    ]
    string_rows = [("Mug", " 19.9", "2025-07-01"), (None, "-0.001", "2025-07-01")]
    cases = {
        "reordered": (
            make_df(spark, [null_name_row, mug_row], schema).select(
                "DAY", "Price", "name"
            ),
            "",
            "",
            0,
            0,
        ),
        "floats": (
            make_df(spark, float_rows, "name string, price double, day timestamp"),
            "",
            "",
            0,
            0,
        ),
        "text": (
            make_df(spark, string_rows, "name string, price string, day string"),
            "",
            "",
            0,
            0,
        ),
        "other case": (
            make_df(spark, [("mug", *mug_row[1:]), null_name_row], schema),
            "",
            "",
            1,
            1,
        ),
        "empty for null": (
            make_df(spark, [mug_row, ("", *null_name_row[1:])], schema),
            "",
            "",
            1,
            1,
        ),
        "repeated": (
            make_df(spark, [mug_row, mug_row, null_name_row], schema),
            "",
            "",
            0,
            1,
        ),
        "no rows": (expected.limit(0), "", "", 2, 0),
        "renamed": (expected.toDF("name", "total", "day"), "price", "total", 0, 0),
        "wider": (
            expected.selectExpr("*", "CAST(NULL AS INT) AS Zone"),
            "",
            "zone",
            2,
            2,
        ),
    }
    results = compare_results(
        expected, {name: case[0] for name, case in cases.items()}
    ).collect()
    assert len(results) == len(cases)
    for row in results:
        mismatches = (
            row.missing_columns,
            row.unexpected_columns,
            row.missing_rows,
            row.extra_rows,
        )
        assert mismatches == cases[row.candidate][1:], row.candidate
        assert row.verdict == ("wrong" if any(mismatches) else "correct")
    messages = {row.candidate: row.message for row in results}
    assert messages["renamed"] == "Missing columns: price. Unexpected columns: total."


def test_numbers_overflowing_compact_encoding_compare_by_value(spark):
    expected = make_df(spark, [(2**62,), (2**62 + 1,)], "id long")
    actual = make_df(spark, [(f" {2**62}.001",), (str(2**62),)], "id string")
    assert_same_rows(
        diff_rows(expected, actual), [(f"{2**62}.00", 1, 2), (f"{2**62 + 1}.00", 1, 0)]
    )


def test_two_empty_results_are_equal(spark):
    result = compare_results(spark.range(0), {"empty": spark.range(0)}).first()
    assert (result.verdict, result.expected_rows, result.actual_rows) == (
        "correct",
        0,
        0,
    )


def test_diff_rows_counts_duplicates_and_distinguishes_infinity_from_null(spark):
    expected = make_df(
        spark, [(1, float("inf")), (2, None), (2, None), (3, 1e300)], "z int, a double"
    )
    actual = make_df(spark, [(1, None), (2, None), (3, 1e300)], "Z long, A double")
    diff_df = diff_rows(expected, actual)
    assert diff_df.columns == ["z", "a", "expected_count", "actual_count"]
    assert_same_rows(diff_df, [(1, "Infinity", 1, 0), (1, None, 0, 1), (2, None, 2, 1)])


KNOWN_ORDER_IDS = [-(2**63), -65, -1, 0, 63, 64, 64]
UNKNOWN_ORDER_IDS = [-64, 1, 1, 127, 2**63 - 1, None]


def write_payments_with_orphans(data_dir) -> str:
    return write_tables(
        data_dir,
        order_headers=[{"order_id": order_id} for order_id in KNOWN_ORDER_IDS],
        payments=list(enumerate(UNKNOWN_ORDER_IDS + KNOWN_ORDER_IDS)),
    )


def test_diff_partition_count_scales_with_input_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyhouse.session.SMALL_TASK_BYTES", 4096)
    session = clone_session(spark)
    partition_counts = []
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    for num_rows in (1000, 4000):
        path = tmp_path / f"{num_rows} ids, 100%.parquet"
        pq.write_table(pa.table({"id": range(num_rows)}), path)
        expected = session.read.parquet(str(path))
        diff_df = diff_rows(expected, expected.filter("id > 0"))
        assert_same_rows(diff_df, [(0, 1, 0)])
        partition_counts.append(diff_df.rdd.getNumPartitions())
    assert partition_counts[1] >= 2 * partition_counts[0]
