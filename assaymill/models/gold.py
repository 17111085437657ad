"""Gold layer: the star schema that dashboards read."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_count,
    bool_or,
    coalesce,
    col,
    concat,
    count_distinct,
    date_add,
    datediff,
    greatest,
    lit,
    nullif,
    zeroifnull,
)

from assaymill.functions.keys import surrogate_key
from assaymill.functions.literals import moment
from assaymill.functions.money import line_amount, money_total, ratio
from assaymill.models import silver
from assaymill.models.snapshot import as_history
from assaymill.operators.bitmaps import build_bitmap, is_bitmap_compatible
from assaymill.operators.gate import accepted, label_failures
from assaymill.operators.history import to_validity_intervals
from assaymill.operators.intervals import join_as_of
from assaymill.operators.joins import is_scan
from assaymill.operators.slices import Slices, slice_by_day
from assaymill.operators.stack import union_by_name

FACT_COLUMNS = (
    "order_item_key",
    "order_id",
    "line_number",
    "customer_key",
    "product_key",
    "customer_id",
    "product_id",
    "order_date",
    "order_ts",
    "order_channel",
    "order_device",
    "promo_applied",
    "promo_code",
    "product_category",
    "quantity",
    "unit_price",
    "line_amount",
)
# The grain of daily sales, and the source column of each distinct count.
DAILY_SALES_KEY = ("order_date", "order_channel")
DISTINCT_COUNTS = {"order_count": "order_id", "customer_count": "customer_id"}


def build_customer_dimension(silver_customers: DataFrame, today: date) -> DataFrame:
    """Build the customer dimension as SCD Type 1, since no customer attribute affects pricing."""
    return silver_customers.select(
        surrogate_key("customer_id").alias("customer_key"),
        "customer_id",
        "first_name",
        "last_name",
        concat("first_name", lit(" "), "last_name").alias("full_name"),
        "email",
        "has_valid_email",
        "country_code",
        "signup_date",
        datediff(moment(today), "signup_date").alias("days_since_signup"),
    )


def _version_key() -> Column:
    return surrogate_key("product_id", "valid_from")


def build_product_dimension(products_snapshot: DataFrame) -> DataFrame:
    """Build the SCD Type 2 product dimension: at most one version per product per extract."""
    first_valid_from = F.min("valid_from").over(Window.partitionBy("product_id"))
    intervals = to_validity_intervals(
        as_history(products_snapshot), col("valid_from") == first_valid_from
    )
    return intervals.select(_version_key().alias("product_key"), "*")


def build_date_dimension(
    spark: SparkSession, start_date: date, end_date: date, today: date
) -> DataFrame:
    """Build the date dimension: one row per day from ``start_date`` to ``end_date`` inclusive."""
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    spine = offsets.select(
        date_add(moment(start_date), col("id").cast("int")).alias("date_key")
    )
    return spine.selectExpr(
        "date_key",
        "year(date_key) AS calendar_year",
        "quarter(date_key) AS calendar_quarter",
        "month(date_key) AS calendar_month",
        "monthname(date_key) AS month_name",
        "weekofyear(date_key) AS week_of_year",
        "dayofmonth(date_key) AS day_of_month",
        "weekday(date_key) + 1 AS day_of_week_iso",
        "dayname(date_key) AS day_name",
        "weekday(date_key) >= 5 AS is_weekend",
        "trunc(date_key, 'month') AS first_day_of_month",
        "last_day(date_key) AS last_day_of_month",
    ).withColumn("is_current_day", col("date_key") == moment(today))


def _join_versions_at_order_time(
    lines: DataFrame,
    dim_products: DataFrame,
    max_versions: int | None,
    slices: Slices | None = None,
) -> DataFrame:
    versions = dim_products.drop("product_name", "is_current")
    pruned_lines = lines.drop(*silver.LOAD_COLUMNS, "order_date")
    matched = join_as_of(
        pruned_lines, versions, "product_id", "order_ts", max_versions, slices
    )
    return matched.withColumn("order_date", col("order_ts").cast("date"))


def derived_columns() -> dict[str, Column]:
    """Return the surrogate key and line amount expressions, derived from other fact columns.

    The customer key is computed rather than looked up: it depends only on the ID, and order
    validation already guarantees that the customer exists in the dimension.
    """
    return {
        "order_item_key": surrogate_key("order_id", "line_number"),
        "customer_key": surrogate_key("customer_id"),
        "line_amount": line_amount("quantity", "unit_price"),
    }


def _as_fact(matched_lines: DataFrame) -> DataFrame:
    new_columns = {**derived_columns(), "product_category": col("category")}
    return matched_lines.withColumns(new_columns).selectExpr(*FACT_COLUMNS)


def build_fact_from_lines(
    labelled_lines: DataFrame, dim_products: DataFrame, max_versions: int | None = None
) -> DataFrame:
    """Build the fact table from accepted lines, priced at the product version as of order time.

    Lines are keyed by position, since a product may repeat in an order. Pass ``max_versions``,
    an upper bound on the versions per product, to avoid computing it.
    """
    lines = accepted(labelled_lines)
    return _as_fact(_join_versions_at_order_time(lines, dim_products, max_versions))


def _with_sellability(dim_products: DataFrame, catalog: DataFrame | None) -> DataFrame:
    if catalog is None:
        in_catalog = bool_or("is_current").over(Window.partitionBy("product_id"))
        return dim_products.withColumn("product_known", in_catalog)
    sellable = dim_products.join(catalog, "product_id", "left_semi")
    return sellable.withColumn("product_known", lit(True))


def build_fact_from_orders(
    labelled_orders: DataFrame,
    dim_products: DataFrame,
    max_versions: int | None = None,
    catalog: DataFrame | None = None,
) -> DataFrame:
    """Build the fact table directly from orders, validating and pricing lines in a single join.

    Sellable products are those in ``catalog``, or by default those with a current version.
    """
    versions = _with_sellability(dim_products, catalog)
    lines = silver.get_accepted_order_lines(labelled_orders)
    matched = _join_versions_at_order_time(lines, versions, max_versions)
    return _as_fact(accepted(label_failures(matched, silver.LINE_REJECTION_RULES)))


def build_range_partitioned_fact(
    labelled_orders: DataFrame,
    dim_products: DataFrame,
    max_versions: int | None = None,
    catalog: DataFrame | None = None,
) -> DataFrame:
    """Like ``build_fact_from_orders``, but range-partitioned and sorted by date for writing.

    Orders are shuffled and sorted once, before their lines are exploded, and prices are joined into
    those partitions. The join carries a product key only if it cannot be derived from its version.
    """
    orders = accepted(labelled_orders).select(*silver.ORDER_HEADER_COLUMNS, "items")
    line_count = greatest(array_size("items"), lit(1))
    slices = slice_by_day(orders, "order_date", line_count, spread_by="order_id")
    repartitioned = slices.deal(silver.pack_items(slices.rows.drop("order_date")))
    sorted_orders = repartitioned.sortWithinPartitions(
        col("order_ts").cast("date"), "order_id"
    )
    lines = silver.explode_lines(silver.unpack_items(sorted_orders))
    line_slices = replace(slices, rows=silver.explode_lines(slices.rows))

    versions = _with_sellability(dim_products, catalog)
    versions = versions.withColumn("product_key", nullif("product_key", _version_key()))
    matched = _join_versions_at_order_time(lines, versions, max_versions, line_slices)
    matched = matched.withColumn("product_key", coalesce("product_key", _version_key()))
    return _as_fact(accepted(label_failures(matched, silver.LINE_REJECTION_RULES)))


def aggregate_order_totals(
    fct_order_items: DataFrame, *group_columns: str
) -> DataFrame:
    """Aggregate ``lines``, ``quantity`` and ``line_amount`` by order and ``group_columns``.

    Spark expands its input for each distinct count, so compute those from this result, not lines.
    """
    return fct_order_items.groupBy("order_id", "customer_id", *group_columns).agg(
        F.count("*").alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("line_amount").alias("line_amount"),
    )


def _sales_aggregates(line_count: Column) -> list[Column]:
    return [
        F.sum(line_count).alias("line_count"),
        F.sum("quantity").alias("units_sold"),
        money_total("line_amount").alias("gross_revenue"),
        money_total("line_amount", where="promo_applied").alias("promo_revenue"),
    ]


def _as_daily_sales(totals: DataFrame) -> DataFrame:
    return totals.select(
        *DAILY_SALES_KEY,
        "order_count",
        "line_count",
        "customer_count",
        "units_sold",
        "gross_revenue",
        "promo_revenue",
        ratio("gross_revenue", "order_count").alias("avg_order_value"),
    )


def _count_distinct_per_day(lines: DataFrame, key: str, alias: str) -> DataFrame:
    """Count distinct IDs per day and channel. Order IDs tend to be dense, so prefer a bitmap."""
    if key == "order_id" and is_bitmap_compatible(lines, key):
        ids = build_bitmap(lines, key, *DAILY_SALES_KEY)
        count = zeroifnull(F.sum(bit_count("_bits")))
    else:
        ids = lines.select(*DAILY_SALES_KEY, key).distinct()
        count = F.count(key)
    return ids.groupBy(*DAILY_SALES_KEY).agg(count.alias(alias))


def aggregate_daily_sales(fct_order_items: DataFrame) -> DataFrame:
    """Aggregate orders, lines, customers, units and revenue per day and channel.

    A stored fact table is scanned once for the sums and once per distinct count, so only the IDs
    are shuffled. Any other input is evaluated once and pre-aggregated to order level.
    """
    if not is_scan(fct_order_items):
        return aggregate_daily_sales_from_orders(
            aggregate_order_totals(fct_order_items, *DAILY_SALES_KEY, "promo_applied")
        )
    aggregates = [
        fct_order_items.groupBy(*DAILY_SALES_KEY).agg(*_sales_aggregates(lit(1)))
    ]
    for alias, key in DISTINCT_COUNTS.items():
        aggregates.append(_count_distinct_per_day(fct_order_items, key, alias))
    unioned = union_by_name(aggregates)
    measures = [
        F.max(name).alias(name)
        for name in unioned.columns
        if name not in DAILY_SALES_KEY
    ]
    return _as_daily_sales(unioned.groupBy(*DAILY_SALES_KEY).agg(*measures))


def aggregate_daily_sales_from_orders(order_totals: DataFrame) -> DataFrame:
    """Compute daily sales from ``aggregate_order_totals`` grouped by day, channel and promotion."""
    counts = [
        count_distinct(key).alias(alias) for alias, key in DISTINCT_COUNTS.items()
    ]
    return _as_daily_sales(
        order_totals.groupBy(*DAILY_SALES_KEY).agg(
            *counts, *_sales_aggregates(col("lines"))
        )
    )
