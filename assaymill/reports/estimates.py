"""Approximate reports built on mergeable sketches, whose size does not grow with the data.

Distinct counts use theta sketches. A sketch retains the smallest hashes, so unlike a HyperLogLog
estimate, the result does not depend on the order in which rows and partial sketches are merged.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trim,
    trunc,
    unix_date,
    when,
    xxhash64,
)

from assaymill.functions.money import money_total
from assaymill.models.tables import Tables
from assaymill.operators.stack import union_with_label
from assaymill.sources.feeds import FEED_COLUMNS, open_source

# Sketches keep 2**14 hashes: exact up to that many values, then with a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_active_customers(
    spark: SparkSession, folder: str, window_days: int = 30
) -> DataFrame:
    """Estimate distinct buyers over a rolling window, per channel and across ``all`` channels.

    Daily distinct counts are not additive, but daily sketches can be merged. The fact table is
    scanned once, and all later steps operate on one row per day and channel.
    """
    merged_sketch = theta_union_agg("buyers", SKETCH_BITS)
    daily_df = (
        Tables.open(spark, folder)
        .fct_order_items.groupBy("order_date", "order_channel")
        .agg(
            count("*").alias("lines"),
            theta_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"),
        )
        .withColumn("order_channel", expr("explode(array(order_channel, 'all'))"))
        .groupBy("order_date", "order_channel")
        .agg(F.sum("lines").alias("lines"), merged_sketch.alias("buyers"))
    )
    rolling_window = (
        Window.partitionBy("order_channel")
        .orderBy(unix_date("order_date"))
        .rangeBetween(1 - window_days, 0)
    )
    return daily_df.select(
        "order_date",
        "order_channel",
        F.sum("lines").over(rolling_window).alias(f"line_count_{window_days}d"),
        theta_sketch_estimate(merged_sketch.over(rolling_window)).alias(
            f"active_customers_{window_days}d"
        ),
    )


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate order value quantiles by month and channel, to show skew that the average hides."""
    group_cols = ["order_month", "order_channel"]
    orders_df = (
        Tables.open(spark, folder)
        .fct_order_items.withColumn("order_month", trunc("order_date", "month"))
        .groupBy(*group_cols, "order_id")
        .agg(money_total("line_amount").alias("value"))
    )
    summary_df = orders_df.groupBy(*group_cols).agg(
        count("*").alias("order_count"),
        percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "values"
        ),
        F.max("value").alias("max_value"),
    )
    quantile_cols = [
        col("values")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return summary_df.select(*group_cols, "order_count", *quantile_cols, "max_value")


def profile_text(rows: DataFrame, columns: list[str], group_col: str) -> DataFrame:
    """Profile string columns per group in one scan.

    Reports row, null and blank counts, maximum length and an approximate distinct count.
    """

    def profile_column(name: str) -> Column:
        # Sketches ignore empty strings, so hash the values first to include them.
        sketch = theta_sketch_agg(when(isnotnull(name), xxhash64(name)), SKETCH_BITS)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            count_if(trim(name) == "").alias("blank_count"),
            F.max(length(name)).alias("max_length"),
            theta_sketch_estimate(sketch).alias("distinct_estimate"),
        )

    profiles_df = rows.groupBy(group_col).agg(
        array(*map(profile_column, columns)).alias("profiles")
    )
    return profiles_df.select(group_col, inline("profiles"))


def approx_feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a lightweight profile of every feed column per load, to detect source data drift."""
    read_feed = open_source(spark, folder)
    profiles_by_feed = {
        feed: profile_text(read_feed(feed), list(columns), "load_id")
        for feed, columns in FEED_COLUMNS.items()
    }
    return union_with_label("feed", profiles_by_feed)
