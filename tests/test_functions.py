"""Edge-case tests for column expressions."""

from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col

from tallyhouse.functions.dates import age, utc_day, week_start
from tallyhouse.functions.money import rounded_ratio
from tallyhouse.functions.text import contains_text, tokenize_query, tokens
from tests.support.results import assert_same_rows
from tests.support.tables import hours_after_start, make_df


def test_ratio_is_rounded_once_half_away_from_zero(spark):
    cases = [
        ("0.01", "2", "0.01"),
        ("-0.01", "2", "-0.01"),
        ("0.01", "-2", "-0.01"),
        ("2", "3", "0.67"),
        ("49999999999999999.99", "10000000000000000000", "0.00"),
        ("999999999999999999.99", "0.01", "99999999999999999999"),
        ("1", "0", None),
    ]
    rows = [tuple(value and Decimal(value) for value in case) for case in cases]
    df = make_df(spark, rows, "a decimal(22,2), b decimal(22,2)")
    assert_same_rows(df.select("a", "b", rounded_ratio("a", "b")), rows)


def test_age_borrows_days_from_the_earlier_month(spark):
    cases = [
        (date(2025, 1, 31), 0, 4, 30),
        (date(2024, 2, 29), 1, 4, 1),
        (date(2023, 12, 31), 1, 5, 30),
        (date(2025, 6, 30), 0, 0, 0),
        (date(2026, 8, 1), -1, -1, -1),
    ]
    df = make_df(spark, cases, "day date")
    assert_same_rows(df.select("day", *age(col("day"), date(2025, 6, 30))), cases)


def test_utc_day_and_week_start_ignore_session_time_zone(spark):
    df = make_df(
        spark,
        [
            (hours_after_start(-0.001),),
            (hours_after_start(0),),
            (hours_after_start(23.999),),
            (hours_after_start(-25),),
        ],
        "moment timestamp",
    )
    monday = date(2025, 6, 30)
    tuesday = date(2025, 7, 1)
    assert_same_rows(
        df.select(utc_day("moment"), week_start(utc_day("moment"))),
        [
            (monday, monday),
            *[(tuesday, monday)] * 2,
            (date(2025, 6, 29), date(2025, 6, 23)),
        ],
    )


def test_contains_text_matches_literally_and_ignores_ascii_case_only(spark):
    df = make_df(
        spark, [("A.b (É) 5%",), ("axb (É) 5%",), ("a.b (é) 5%",)], "name string"
    )
    assert_same_rows(df.filter(contains_text("name", "a.B (É) 5%")), [("A.b (É) 5%",)])


def test_queries_and_texts_are_tokenized_identically(spark):
    texts = ["x_PRODUCT_9", "Été, naïve—½ Ⅷ ٣", "étude 東京タワー", "__", "🙂a🙂"]
    tokenized_df = make_df(spark, [(text,) for text in texts], "text string").select(
        "text", tokens("text")
    )
    for text, text_tokens in tokenized_df.collect():
        assert sorted(set(text_tokens)) == tokenize_query(text)
    assert tokenize_query(texts[0]) == ["9", "product", "x"]
