"""Tests for partial refresh, idempotency and failure recovery of derived tables."""

from datetime import date

import pytest

from tallyhouse.definitions import sql_definitions
from tallyhouse.snapshots.daily_sales import daily_sales_rollup, roll_up_days
from tallyhouse.snapshots.feed_merge import daily_revenue_refresh, order_snapshot_diff
from tallyhouse.sources.shop import Shop
from tests.support.results import assert_same_rows, to_multiset, records, run_sql

DEFINITIONS = sql_definitions()


def test_partial_rollup_leaves_other_dates_unchanged(spark, awkward_dir, store_dir):
    def get_capture_times():
        snapshot_df = Shop(spark, store_dir).read("daily_sales_snapshot")
        return {
            row["snapshot_date"]: row["captured_at"] for row in records(snapshot_df)
        }

    daily_sales_rollup(spark, awkward_dir, store_dir)
    initial_times = get_capture_times()
    assert_same_rows(
        roll_up_days(spark, awkward_dir, store_dir).select("snapshot_date"),
        [(date(2025, 6, 29),)],
    )
    roll_up_days(spark, awkward_dir, store_dir, date(2025, 6, 30), date(2025, 7, 1))
    rewritten_dates = {
        day for day, ts in get_capture_times().items() if ts != initial_times[day]
    }
    assert rewritten_dates == {date(2025, 6, 29), date(2025, 6, 30), date(2025, 7, 1)}
    snapshot_df = (
        Shop(spark, store_dir).read("daily_sales_snapshot").drop("captured_at")
    )
    assert_same_rows(
        snapshot_df, run_sql(DEFINITIONS["daily_sales_rollup"], awkward_dir)
    )


def test_full_rollup_excludes_dates_outside_order_range(spark, awkward_dir, store_dir):
    roll_up_days(spark, awkward_dir, store_dir, date(1999, 1, 1))
    expected = run_sql(DEFINITIONS["daily_sales_rollup"], awkward_dir)
    assert_same_rows(daily_sales_rollup(spark, awkward_dir, store_dir), expected)


def test_day_without_sales_is_zero_filled(spark, empty_dir):
    rollup_df = roll_up_days(spark, empty_dir, first_day=date(2020, 2, 29)).drop(
        "captured_at"
    )
    assert_same_rows(rollup_df, [(date(2020, 2, 29), 0, 0, 0, 0, 0, None)])


def test_failed_refresh_preserves_previous_revenue_and_orders(
    spark, awkward_dir, store_dir, monkeypatch
):
    original_stage = Shop.stage

    def fail_on_refresh(shop, write):
        if write.table == "daily_revenue" and shop.version == 1:
            raise OSError("disk lost")
        return original_stage(shop, write)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk lost"):
        patch.setattr(Shop, "stage", fail_on_refresh)
        daily_revenue_refresh(spark, awkward_dir, store_dir)
    reader = Shop(spark, store_dir)
    assert reader.written_tables() == ["daily_revenue"]

    refreshed_df = daily_revenue_refresh(spark, awkward_dir, store_dir)
    assert_same_rows(
        refreshed_df, run_sql(DEFINITIONS["daily_revenue_refresh"], awkward_dir)
    )
    previous_revenue = run_sql(DEFINITIONS["daily_revenue_stream"], awkward_dir)
    assert_same_rows(reader.read("daily_revenue"), previous_revenue)


def test_change_feed_merge_is_idempotent(spark, awkward_dir, store_dir):
    first_diff_df = order_snapshot_diff(spark, awkward_dir, store_dir)
    merged = to_multiset(Shop(spark, store_dir).order_headers)
    original = to_multiset(Shop(spark, awkward_dir).order_headers)
    changed_keys = {row[:1] for row in (merged - original) + (original - merged)}
    assert_same_rows(first_diff_df.select("order_id"), changed_keys)
    assert order_snapshot_diff(spark, awkward_dir, store_dir).isEmpty()
    assert to_multiset(Shop(spark, store_dir).order_headers) == merged
