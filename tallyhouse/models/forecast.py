"""Revenue forecasting with a linear trend and day-of-week seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    lit,
    regr_sxx,
    regr_sxy,
    try_divide,
)

from tallyhouse.domain import BUSINESS_DATE
from tallyhouse.functions.money import null_to_zero
from tallyhouse.plans.calendar import days_between, trading_days
from tallyhouse.plans.sales import daily_revenue, get_paid_sales
from tallyhouse.sources.shop import Shop

# Separating the trend from day-of-week seasonality requires at least two observations per weekday.
MIN_HISTORY_DAYS = 14


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    days_ahead: int = 28,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Forecast daily paid revenue after ``today``; return no rows if the history is too short.

    The model has one intercept per weekday and a shared slope, fitted by least squares on every day
    up to today. The slope is the pooled within-weekday covariance divided by the pooled variance.
    Each weekday's regression line passes through that weekday's mean.
    """
    shop = Shop(spark, data_dir)
    day_offset = datediff("order_date", lit(today))
    revenue = null_to_zero("revenue").cast("double")
    weekday = F.weekday("order_date").alias("weekday")
    weekday_stats = (
        trading_days(shop.order_headers, "order_date", last_day=today)
        .join(daily_revenue(get_paid_sales(shop)), "order_date", "left")
        .groupBy(weekday)
        .agg(
            count("*").alias("days"),
            avg(day_offset).alias("mean_day"),
            avg(revenue).alias("mean_revenue"),
            regr_sxy(revenue, day_offset).alias("covariation"),
            regr_sxx(revenue, day_offset).alias("variation"),
        )
    )
    global_window = Window.partitionBy()
    slope = try_divide(
        F.sum("covariation").over(global_window), F.sum("variation").over(global_window)
    )
    model = weekday_stats.withColumns(
        {"slope": slope, "history": F.sum("days").over(global_window)}
    )
    forecast_dates = days_between(
        spark, today + timedelta(1), today + timedelta(days_ahead), "order_date"
    )
    prediction = col("mean_revenue") + col("slope") * (day_offset - col("mean_day"))
    return (
        forecast_dates.select("order_date", weekday)
        .join(model.filter(col("history") >= MIN_HISTORY_DAYS), "weekday")
        .select(
            col("order_date").alias("forecast_date"),
            prediction.alias("predicted_revenue"),
        )
    )
