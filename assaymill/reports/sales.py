"""Sales reports built on the star schema. Monetary amounts and distinct counts are exact."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    row_number,
    trunc,
    zeroifnull,
)

from assaymill.functions.money import (
    MONEY_TYPE,
    line_amount,
    money_total,
    percentage,
    ratio,
)
from assaymill.models.gold import aggregate_order_totals
from assaymill.models.silver import CHANNELS
from assaymill.models.tables import Tables
from assaymill.operators.joins import lookup_join
from assaymill.sources.scratch import materialize


def price_restatement_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare booked revenue with revenue restated at current prices, by month and category."""
    tables = Tables.open(spark, folder)
    current_prices = tables.dim_products.filter("is_current").selectExpr(
        "product_id", "unit_price AS current_price"
    )
    monthly_sales = tables.fct_order_items.groupBy(
        trunc("order_date", "month").alias("order_month"),
        "product_category",
        "product_id",
        "unit_price",
    ).agg(
        count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("line_amount").alias("booked"),
    )
    # Products removed from the catalog can remain in a merged fact table; use their booked price.
    restated_price = coalesce("current_price", "unit_price")
    return (
        monthly_sales.join(current_prices, "product_id", "left")
        .groupBy("order_month", "product_category")
        .agg(
            F.sum("lines").alias("line_count"),
            expr("sum(if(unit_price != current_price, lines, 0)) AS repriced_lines"),
            money_total("booked").alias("booked_revenue"),
            money_total(line_amount("units", restated_price)).alias("restated_revenue"),
        )
        .withColumn(
            "difference", expr("restated_revenue - booked_revenue").cast(MONEY_TYPE)
        )
    )


def star_sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly sales by current customer country and product category at order time."""
    tables = Tables.open(spark, folder)
    # The fact table stores the product version's category, so no dim_products join is needed.
    sales = aggregate_order_totals(
        tables.fct_order_items, "order_date", "product_category"
    )
    sales = sales.withColumnsRenamed(
        {"order_date": "date_key", "product_category": "category"}
    )
    dates = tables.dim_dates.select(
        "date_key", "calendar_year", "calendar_month", "is_weekend"
    )
    countries = tables.dim_customers.select("customer_id", "country_code")
    enriched = lookup_join(
        lookup_join(sales, countries, ["customer_id"]), dates, ["date_key"]
    )
    return enriched.groupBy(
        "calendar_year", "calendar_month", "country_code", "category"
    ).agg(
        count_distinct("order_id").alias("order_count"),
        count_distinct("customer_id").alias("customer_count"),
        F.sum("quantity").alias("units_sold"),
        money_total("line_amount").alias("revenue"),
        money_total("line_amount", where="is_weekend").alias("weekend_revenue"),
    )


def daily_sales_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return zero-filled daily sales per channel with rolling 7-day and month-to-date revenue."""
    tables = Tables.open(spark, folder).keep("fct_daily_sales")
    daily_sales = tables.fct_daily_sales.withColumnRenamed("order_date", "date_key")
    min_date, max_date = (
        daily_sales.agg(agg_fn("date_key")).scalar() for agg_fn in (F.min, F.max)
    )
    date_spine = tables.dim_dates.filter(
        col("date_key").between(min_date, max_date)
    ).select(
        "date_key", explode(lit(list(CHANNELS))).alias("order_channel"), "is_weekend"
    )
    zero_filled = date_spine.join(
        daily_sales, ["date_key", "order_channel"], "left"
    ).select(
        *date_spine.columns,
        zeroifnull("order_count").alias("order_count"),
        zeroifnull("gross_revenue").alias("gross_revenue"),
    )
    # Each window partition has at most one row per calendar day.
    rolling_7d = (
        Window.partitionBy("order_channel").orderBy("date_key").rowsBetween(-6, 0)
    )
    mtd = Window.partitionBy("order_channel", trunc("date_key", "month")).orderBy(
        "date_key"
    )
    return zero_filled.withColumns(
        {
            "revenue_7d": F.sum("gross_revenue").over(rolling_7d).cast(MONEY_TYPE),
            "revenue_month_to_date": F.sum("gross_revenue").over(mtd).cast(MONEY_TYPE),
        }
    )


def promo_code_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders and revenue by promo code and channel, separating entered from applied."""
    promo_lines = Tables.open(spark, folder).fct_order_items.filter(
        "promo_code IS NOT NULL"
    )
    orders = aggregate_order_totals(
        promo_lines, "promo_code", "order_channel", "promo_applied"
    )
    promo_metrics = orders.groupBy("promo_code", "order_channel").agg(
        count_distinct("order_id").alias("entered_orders"),
        expr("count(DISTINCT order_id) FILTER (WHERE promo_applied) AS applied_orders"),
        expr(
            "count(DISTINCT customer_id) FILTER (WHERE promo_applied) AS applied_customers"
        ),
        money_total("line_amount", where="promo_applied").alias("promo_revenue"),
    )
    return promo_metrics.withColumn(
        "avg_order_value", ratio("promo_revenue", "applied_orders")
    )


def top_products_by_category(
    spark: SparkSession, folder: str, top: int = 10
) -> DataFrame:
    """Return the top products by revenue per category and quarter, across all price versions."""
    tables = Tables.open(spark, folder)
    keys = ["quarter_start", "product_category"]
    sales = materialize(
        tables.fct_order_items.withColumn(
            "quarter_start", trunc("order_date", "quarter")
        )
        .groupBy(*keys, "product_id")
        .agg(
            F.sum("quantity").alias("units_sold"),
            money_total("line_amount").alias("revenue"),
        )
    )
    # Aggregate totals separately: a window sum would shuffle a whole category to one partition,
    # whereas a rank filter on its own is also pushed down before the shuffle.
    category_totals = sales.groupBy(*keys).agg(F.sum("revenue").alias("league_revenue"))
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(desc("revenue"), "product_id")
    )
    product_names = tables.dim_products.filter("is_current").select(
        "product_id", "product_name"
    )
    return (
        sales.withColumn("sales_rank", rank)
        .filter(col("sales_rank") <= top)
        .join(category_totals, keys)
        .join(product_names, "product_id", "left")
        .select(
            *keys,
            "sales_rank",
            "product_id",
            "product_name",
            "units_sold",
            "revenue",
            percentage("revenue", "league_revenue").alias("share_pct"),
        )
    )


def customer_cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate active customers and revenue by signup cohort and months since signup."""
    tables = Tables.open(spark, folder)
    customer_cohorts = tables.dim_customers.select(
        "customer_id", trunc("signup_date", "month").alias("cohort_month")
    )
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    # Pre-aggregate by customer and month so the walk-in account does not skew the join.
    monthly_spend = tables.fct_order_items.groupBy(
        "customer_id", trunc("order_date", "month").alias("order_month")
    ).agg(
        count_distinct("order_id").alias("orders"), F.sum("line_amount").alias("amount")
    )
    month_offset = expr(
        "12 * (year(order_month) - year(cohort_month)) + month(order_month) - month(cohort_month)"
    )
    return (
        monthly_spend.join(customer_cohorts, "customer_id")
        .groupBy("cohort_month", month_offset.alias("month_offset"))
        .agg(
            count("*").alias("active_customers"),
            F.sum("orders").alias("order_count"),
            money_total("amount").alias("revenue"),
        )
        .join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month",
            "month_offset",
            "cohort_size",
            "active_customers",
            "order_count",
            "revenue",
            percentage("active_customers", "cohort_size").alias("active_pct"),
        )
    )
