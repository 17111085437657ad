"""Detect days on which a source degrades without crossing any fixed threshold.

Each metric is modelled as an amount proportional to an exposure: rejections to the number of
validated rows, and volume and revenue to the weekday weight. The baseline proportion is a rolling
median of the preceding days, so it tracks growth and seasonality but is robust to past incidents.
All windows run over daily totals and contain at most one row per day.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    greatest,
    lit,
    percentile,
    sequence,
    sqrt,
    try_divide,
    weekday,
    when,
)

from assaymill.functions.literals import moment
from assaymill.models.tables import Tables
from assaymill.operators.gate import FAILURE_REASON_COLUMN
from assaymill.operators.stack import combine_totals_by_key
from assaymill.sources.scratch import materialize

BASELINE_DAYS = 14
MIN_BASELINE_DAYS = 7
# The median absolute deviation of a normal distribution, in standard deviations.
MAD_SCALE_FACTOR = 0.6745


def _count_undated_orders(orders: DataFrame) -> DataFrame:
    """Count ``undated`` orders per load date, with the count expected for its volume (``usual``).

    The expected share is the median of the preceding loads, or of the following loads for the
    first one. Dates without undated orders are omitted.
    """
    loads = orders.groupBy(col("_loaded_at").cast("date").alias("order_date")).agg(
        count("*").alias("delivered"), count_if(~col("is_dated")).alias("undated")
    )
    share = percentile(expr("undated / delivered"), 0.5)
    window = Window.orderBy("order_date")
    baseline = coalesce(
        share.over(window.rowsBetween(-BASELINE_DAYS, -1)),
        share.over(window.rowsBetween(1, BASELINE_DAYS)),
    )
    counts = loads.select(
        "order_date", "undated", (baseline * col("delivered")).alias("usual")
    )
    return counts.filter("undated > 0")


def compute_daily_metrics(tables: Tables) -> DataFrame:
    """Return one row per day and metric with its ``amount`` and, for rates, the ``judged`` count.

    All orders and lines are counted. An order whose timestamp is unparseable or too far in the
    future is counted as ``undated`` on its load date. Only days before today are ``finished``.
    """
    max_valid_date = date_add(
        moment(tables.today), tables.settings.future_tolerance_days
    )
    is_dated = (col("order_date") <= max_valid_date).eqNullSafe(True)
    orders = tables.labelled_orders.withColumn("is_dated", is_dated)

    def flag_rejections(labelled_df: DataFrame, entity: str) -> DataFrame:
        rejected_expr = f"int({FAILURE_REASON_COLUMN} IS NOT NULL) AS rejected_{entity}"
        return labelled_df.selectExpr("order_date", f"1 AS {entity}", rejected_expr)

    metric_dfs = [
        flag_rejections(orders.filter("is_dated"), "orders"),
        _count_undated_orders(orders),
        flag_rejections(tables.labelled_lines, "lines"),
        tables.fct_order_items.selectExpr("order_date", "line_amount AS revenue"),
    ]
    daily_totals = materialize(combine_totals_by_key(metric_dfs, ["order_date"]))
    # Fill date gaps: a day without data is a complete outage and must be scored too.
    is_finished = col("order_date") < moment(tables.today)
    all_dates = explode(sequence(F.min("order_date"), moment(tables.today)))
    date_spine = daily_totals.select(all_dates.alias("order_date")).filter(is_finished)
    filled_totals = combine_totals_by_key([date_spine, daily_totals], ["order_date"])
    return filled_totals.withColumn("finished", is_finished).selectExpr(
        "order_date",
        "finished",
        "stack(4,"
        " 'order_count', double(orders), NULL, 0L, 0D,"
        " 'revenue', double(revenue), NULL, 0L, 0D,"
        " 'order_rejection_rate', double(rejected_orders + undated), orders + undated,"
        " undated, usual,"
        " 'line_rejection_rate', double(rejected_lines), lines, 0L, 0D"
        ") AS (metric, amount, judged, undated, usual)",
    )


def flag_anomalies(metrics: DataFrame, threshold: float) -> DataFrame:
    """Compute robust z-scores for ``compute_daily_metrics`` and flag those beyond ``threshold``.

    Volumes are flagged in both directions and rejection rates only when they rise. The score is
    null for days with insufficient history, rates with no rows and volumes of incomplete days.
    """
    metric_window = Window.partitionBy("metric")
    weekday_window = Window.partitionBy("metric", weekday("order_date"))
    centred_week_window = metric_window.orderBy("order_date").rowsBetween(-3, 3)
    baseline_window = metric_window.orderBy("order_date").rowsBetween(
        -BASELINE_DAYS, -1
    )

    def median(value: Column | str) -> Column:
        return percentile(value, 0.5)

    def stabilize_variance(column: str) -> Column:
        # The Anscombe transform makes the variance of counts roughly independent of their mean.
        return 2 * sqrt(col(column) + 3 / 8)

    full_day_amount = expr("if(finished, amount, NULL)")
    weight = try_divide(full_day_amount, avg(full_day_amount).over(centred_week_window))
    exposure = coalesce(
        "judged", when(col("finished"), median("weight").over(weekday_window))
    )
    # Undated rows scale with load size rather than daily sales, so they have their own baseline.
    dated_exposure = expr("exposure - undated")
    rate = try_divide(expr("amount - undated"), dated_exposure)
    has_baseline = (count(rate).over(baseline_window) >= MIN_BASELINE_DAYS) & expr(
        "exposure > 0"
    )
    expected = when(
        has_baseline, median(rate).over(baseline_window) * dated_exposure + col("usual")
    )
    median_abs_residual = median(expr("if(normal > 0, abs(miss), NULL)")).over(
        metric_window
    )
    score = col("miss") / greatest(median_abs_residual / MAD_SCALE_FACTOR, lit(1.0))
    return (
        metrics.withColumn("weight", weight)
        .withColumn("exposure", exposure)
        .withColumn("normal", expected)
        .withColumn("miss", stabilize_variance("amount") - stabilize_variance("normal"))
        .withColumn("score", score)
        .selectExpr(
            "order_date",
            "metric",
            "try_divide(amount, coalesce(judged, 1)) AS observed",
            "try_divide(normal, coalesce(judged, 1)) AS expected",
            "score",
            f"(if(judged IS NULL, abs(score), score) > {threshold}) IS TRUE AS is_anomaly",
        )
    )


def detect_feed_anomalies(
    spark: SparkSession, folder: str, threshold: float = 4.0
) -> DataFrame:
    """Compare daily volume, revenue and rejection rates with their baselines and flag anomalies."""
    tables = Tables.open(spark, folder).keep(
        "labelled_orders", "labelled_catalog", "dim_products"
    )
    return flag_anomalies(compute_daily_metrics(tables), threshold)
