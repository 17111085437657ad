"""Forecast daily orders to provide an expected volume for validating new loads.

The forecast is a recent level plus a trend, multiplied by a weekday seasonality factor. It is
fitted on daily sales, so every window contains at most one row per day.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    datediff,
    explode,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    nvl,
    percentile,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from assaymill.functions.literals import moment
from assaymill.models.gold import build_date_dimension
from assaymill.models.silver import CHANNELS
from assaymill.models.tables import Tables

# Half-life of the exponential weights used to fit seasonality and trend on the full history.
HALF_LIFE_DAYS = 365
# Number of days before the cutoff used to estimate the level.
LEVEL_DAYS = 56
# The trend is the median growth between weeks this far apart, which is robust to seasonal peaks.
TREND_LAG_DAYS = 91
# When fitting seasonality, cap spikes such as promotions at this quantile of their weekday.
SPIKE_QUANTILE = 0.95
# Pseudocount of orders per weekday, which keeps seasonality nearly flat for low-volume channels.
PATTERN_PRIOR = 10


def forecast_by_channel(
    series: DataFrame, cutoff: date, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Add ``forecast_orders``, fitted on a gapless daily ``order_count`` before ``cutoff``."""
    by_channel = Window.partitionBy("order_channel")
    by_weekday = Window.partitionBy("order_channel", weekday("order_date"))
    by_date = by_channel.orderBy("order_date")
    offset = datediff("order_date", moment(cutoff))
    weight = F.pow(lit(2.0), offset / half_life_days)

    def weighted_mean(column: str, window: WindowSpec) -> Column:
        total_weight = F.sum(when(isnotnull(column), weight)).over(window)
        return try_divide(F.sum(col(column) * weight).over(window), total_weight)

    has_launched = F.sum("order_count").over(by_date) > 0
    train_orders = when((offset < 0) & has_launched, col("order_count"))
    spike_cap = percentile("known", SPIKE_QUANTILE).over(by_weekday)
    capped = when(isnotnull("known"), least("known", spike_cap))
    prior = try_divide(lit(7 * PATTERN_PRIOR), count("usual").over(by_channel))
    seasonal = (weighted_mean("usual", by_weekday) + prior) / (
        weighted_mean("usual", by_channel) + prior
    )
    growth = (col("week") - lag("week", TREND_LAG_DAYS).over(by_date)) / TREND_LAG_DAYS

    def recent_mean(value: Column) -> Column:
        is_recent = isnotnull("known") & (offset >= -LEVEL_DAYS)
        return avg(when(is_recent, value)).over(by_channel)

    level = recent_mean(col("known")) / recent_mean(col("pattern"))
    slope = percentile("growth", 0.5, ceil(1000 * weight)).over(by_channel)
    trend = zeroifnull(slope) * (offset - recent_mean(offset))
    forecast = greatest((level + trend) * col("pattern"), lit(0.0))
    return (
        series.withColumn("known", train_orders)
        .withColumns(
            {"usual": capped, "week": avg("known").over(by_date.rowsBetween(-6, 0))}
        )
        .withColumns(
            {"pattern": nvl(seasonal, lit(1.0)), "growth": when(offset < 0, growth)}
        )
        .select(*series.columns, forecast.alias("forecast_orders"))
    )


def forecast_daily_orders(
    spark: SparkSession,
    folder: str,
    test_days: int = 28,
    horizon_days: int = 28,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast orders per channel from today on, with a backtest on the days before today.

    The test days are held out of training, so ``actual_orders`` gives the out-of-sample error.
    """
    tables = Tables.open(spark, folder).keep("fct_daily_sales")
    cutoff = tables.today - timedelta(test_days)
    (first_sale_date,) = tables.fct_daily_sales.agg(F.min("order_date")).first()
    start = min(first_sale_date or cutoff, cutoff)
    end = tables.today + timedelta(horizon_days - 1)
    grid = build_date_dimension(spark, start, end, tables.today).select(
        col("date_key").alias("order_date"),
        explode(lit(list(CHANNELS))).alias("order_channel"),
    )
    sales = tables.fct_daily_sales.select(*grid.columns, "order_count")
    series = grid.join(sales, grid.columns, "left").fillna({"order_count": 0})
    actual = when(col("order_date") < moment(tables.today), col("order_count"))
    return (
        forecast_by_channel(series, cutoff, half_life_days)
        .filter(col("order_date") >= moment(cutoff))
        .select(*grid.columns, actual.alias("actual_orders"), "forecast_orders")
    )
