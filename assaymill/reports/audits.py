"""Audit reports that reconcile ingested rows and measure the impact of rejected records."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    map_entries,
    sha2,
    struct,
    transform,
    try_variant_get,
    unhex,
    when,
    zeroifnull,
)

from assaymill.functions.documents import json_type, get_object_entries, parse_document
from assaymill.functions.money import line_amount, money_total, total
from assaymill.functions.text import trim_and_lower, is_missing, is_valid_email
from assaymill.models import bronze, silver
from assaymill.models.tables import Tables
from assaymill.operators.gate import (
    FAILURE_REASON_COLUMN,
    label_failures,
    filter_rejected,
)
from assaymill.operators.joins import lookup_join
from assaymill.operators.merge import is_before_lookback
from assaymill.operators.sieve import filter_possible_matches, find_duplicate_values
from assaymill.operators.stack import (
    union_by_name,
    union_with_label,
    combine_totals_by_key,
)
from assaymill.session import repartition_small_scan
from assaymill.settings import DEFAULTS, Settings
from assaymill.sources.feeds import Feeds, open_source
from assaymill.sources.scratch import materialize


def row_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per feed and load as accepted, rejected, superseded or dropped for a null key.

    Rows in the last two categories appear in neither silver nor the quarantine table.
    """
    tables = Tables.open(spark, folder)

    def build_outcome_counts(
        ingested_df: DataFrame, deduplicated_df: DataFrame, key: str
    ) -> DataFrame:
        # Count every ingested row as dropped, then subtract one for each row left after deduplication.
        def build_dropped_exprs(delta: int) -> list[str]:
            return [
                f"if({key} IS NULL, 0, {delta}) AS superseded",
                f"if({key} IS NULL, {delta}, 0) AS keyless_dropped",
            ]

        status_exprs = [
            f"int({FAILURE_REASON_COLUMN} IS NULL) AS accepted",
            f"int({FAILURE_REASON_COLUMN} IS NOT NULL) AS rejected",
        ]
        return union_by_name(
            [
                deduplicated_df.selectExpr(
                    "_batch_id AS batch_id",
                    "0 AS arrived",
                    *status_exprs,
                    *build_dropped_exprs(-1),
                ),
                ingested_df.selectExpr(
                    "_batch_id AS batch_id", "1 AS arrived", *build_dropped_exprs(1)
                ),
            ]
        )

    outcomes_by_feed = {
        "raw_customers": build_outcome_counts(
            tables.bronze_customers, tables.labelled_customers, "customer_id"
        ),
        "raw_products": build_outcome_counts(
            tables.bronze_products, tables.labelled_products, "product_id"
        ),
        "raw_orders": build_outcome_counts(
            tables.order_arrivals, tables.labelled_orders, "order_id"
        ),
    }
    counts_df = combine_totals_by_key(
        [union_with_label("feed", outcomes_by_feed)], ["feed", "batch_id"]
    )
    return counts_df.join(tables.feeds.run_log(), "batch_id").select(
        "feed", "load_id", *counts_df.columns[2:]
    )


def order_replay_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each order received more than once as a retry, a correction or a conflict.

    Rows conflict if they share a timestamp but differ in payload or customer. Duplicates are first
    identified from the ID column alone. Their rows are then aggregated by version, timestamp and
    order in turn, so the rows of a retry storm are never collected in one place.
    """
    raw_orders_df = open_source(spark, folder)("raw_orders")
    orders_df = bronze.cast_orders(raw_orders_df).filter("order_id IS NOT NULL")
    candidates_df = filter_possible_matches(
        orders_df, find_duplicate_values(orders_df, "order_id"), "order_id"
    )
    versions_df = candidates_df.groupBy(
        "order_id", "order_ts", unhex(sha2("payload_text", 256))
    ).agg(
        count("*").alias("arrivals"),
        F.min("customer_id").alias("least_customer"),
        F.max("customer_id").alias("greatest_customer"),
        count("customer_id").alias("named_customers"),
    )
    timestamp_stats_df = versions_df.groupBy("order_id", "order_ts").agg(
        F.sum("arrivals").alias("arrivals"),
        count("*").alias("versions"),
        expr(
            "count(*) > 1 OR min(least_customer) != max(greatest_customer)"
            " OR sum(named_customers) NOT IN (0, sum(arrivals)) AS conflicts"
        ),
    )
    loads_df = candidates_df.select("order_id", "load_id").distinct()
    grouped_by_order = union_by_name([timestamp_stats_df, loads_df]).groupBy("order_id")
    return grouped_by_order.agg(
        F.sum("arrivals").alias("arrivals"),
        F.sum("versions").alias("versions"),
        count("load_id").alias("load_count"),
        F.min("order_ts").alias("first_ts"),
        F.max("order_ts").alias("last_ts"),
        when(bool_or("conflicts"), "conflict")
        .when(F.sum("versions") > 1, "correction")
        .otherwise("retry")
        .alias("replay_kind"),
    ).filter("arrivals > 1")


def lookback_miss_audit(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the order rows the bronze lookback skips per load, and the days needed to cover them.

    ``plain_mark`` is the high watermark of order timestamps in earlier loads. ``guarded_mark``,
    which the scheduled job uses, ignores orders dated after the start of their own load.
    """
    feeds = Feeds.open(spark, folder)
    timestamps_df = bronze.cast_orders(feeds["raw_orders"]).select(
        "load_id", "order_ts"
    )
    is_not_future = col("order_ts") <= bronze.load_start_time(feeds.runs)
    load_bounds_df = timestamps_df.groupBy("load_id").agg(
        F.min("order_ts").alias("earliest"),
        F.max("order_ts").alias("latest"),
        F.max(when(is_not_future, col("order_ts"))).alias("latest_credible"),
    )
    # An unpartitioned window is safe here because there is only one row per run.
    prior_runs_window = Window.orderBy("started_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks_df = materialize(
        feeds.run_log()
        .join(load_bounds_df, "load_id", "left")
        .select(
            "load_id",
            "earliest",
            F.max("latest").over(prior_runs_window).alias("plain_mark"),
            F.max("latest_credible").over(prior_runs_window).alias("guarded_mark"),
        )
    )

    def is_too_late(watermark_col: str) -> Column:
        return is_before_lookback(
            "order_ts", col(watermark_col), settings.bronze_lookback_days
        )

    is_skipped_for_null_ts = expr("order_ts IS NULL AND plain_mark IS NOT NULL")
    skip_flags_df = lookup_join(timestamps_df, watermarks_df, ["load_id"]).select(
        "load_id",
        lit(1).alias("arrived"),
        (is_too_late("plain_mark") | is_skipped_for_null_ts)
        .cast("int")
        .alias("plain_skipped"),
        is_too_late("guarded_mark").cast("int").alias("guarded_skipped"),
    )
    counts_df = combine_totals_by_key(
        [watermarks_df.select("load_id"), skip_flags_df], ["load_id"]
    )
    lag_seconds_expr = "CAST(guarded_mark - earliest AS decimal(20,6))"
    return counts_df.join(watermarks_df, "load_id").selectExpr(
        "load_id",
        "arrived",
        "plain_mark",
        "guarded_mark",
        "plain_skipped",
        "guarded_skipped",
        f"int(greatest(ceil({lag_seconds_expr} / 86400), 0)) AS days_needed",
    )


def quarantine_revenue_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the revenue missing due to rejected orders, by failure reason and channel.

    Lines are valued at current prices, because a rejected order's timestamp is unreliable.
    """
    tables = Tables.open(spark, folder)
    rejected_orders_df = filter_rejected(tables.labelled_orders).selectExpr(
        f"{FAILURE_REASON_COLUMN} AS order_reason", "order_channel", "items"
    )
    prices_df = tables.silver_products.select("product_id", "unit_price")
    lines_df = silver.explode_lines(rejected_orders_df, keep_empty=True)
    priced_df = lookup_join(lines_df, prices_df, ["product_id"], "left")
    labelled_df = label_failures(
        priced_df.withColumn("product_known", isnotnull("unit_price")),
        silver.LINE_REJECTION_RULES,
    )
    valid_quantity = when(isnull(FAILURE_REASON_COLUMN), col("quantity"))
    return labelled_df.groupBy(
        col("order_reason").alias(FAILURE_REASON_COLUMN), "order_channel"
    ).agg(
        count_if(expr("coalesce(line_number, 0) = 0")).alias("order_count"),
        count("line_number").alias("line_count"),
        count(valid_quantity).alias("priceable_lines"),
        total(valid_quantity).alias("held_units"),
        money_total(line_amount(valid_quantity, "unit_price")).alias("held_revenue"),
    )


def quarantine_root_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the missing or rejected customers and products behind quarantined orders and lines."""
    tables = Tables.open(spark, folder).keep("labelled_orders", "labelled_catalog")

    def summarize_rejections(
        child_df: DataFrame, reason: str, join_key: str, causes_df: DataFrame
    ) -> DataFrame:
        rejections_df = (
            child_df.filter(col(FAILURE_REASON_COLUMN) == reason)
            .groupBy(join_key)
            .agg(
                count("*").alias("blocked_rows"),
                count_distinct("order_id").alias("blocked_orders"),
                F.min("order_ts").alias("first_order_ts"),
                F.max("order_ts").alias("last_order_ts"),
            )
        )
        return rejections_df.join(causes_df, join_key, "left").selectExpr(
            f"{join_key} AS parent_id",
            f"if({join_key} IS NULL, 'no_key', coalesce(cause, 'never_sent')) AS root_cause",
            *rejections_df.columns[1:],
        )

    customer_causes_df = tables.labelled_customers.selectExpr(
        "customer_id", f"{FAILURE_REASON_COLUMN} AS cause"
    )
    # Accepted products cause no rejections, so an unmatched product that was ingested but not
    # rejected must have been removed from the catalog.
    product_causes_df = (
        tables.bronze_products.select("product_id")
        .distinct()
        .join(filter_rejected(tables.labelled_catalog), "product_id", "left")
        .selectExpr(
            "product_id",
            f"coalesce({FAILURE_REASON_COLUMN}, 'removed_from_catalog') AS cause",
        )
    )
    orders_df = tables.labelled_orders
    lines_df = tables.labelled_lines
    causes_by_entity = {
        "customer": summarize_rejections(
            orders_df, "unknown_customer", "customer_id", customer_causes_df
        ),
        "product": summarize_rejections(
            lines_df, "unknown_or_unpriced_product", "product_id", product_causes_df
        ),
    }
    return union_with_label("parent_entity", causes_by_entity)


def payload_key_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect schema drift by listing the JSON payload fields and types in each load.

    New, renamed and retyped fields are flagged ``is_new``. A renamed field raises no error in the
    pipeline; it silently results in missing order lines.
    """
    feeds = Feeds.open(spark, folder)

    def describe_fields(scope: str, entries: Column) -> Column:
        field_metadata = transform(
            entries,
            lambda entry: struct(
                lit(scope).alias("scope"),
                entry.key.alias("field_name"),
                json_type(entry.value).alias("json_type"),
            ),
        )
        return coalesce(field_metadata, array())

    items = try_variant_get("document", "$.items", "array<map<string,variant>>")
    item_entries = flatten(
        transform(array_compact(items), lambda item: map_entries(item))
    )
    observed_fields = concat(
        describe_fields("root", get_object_entries("document", "$")),
        describe_fields("promo", get_object_entries("document", "$.promo")),
        array_distinct(describe_fields("item", item_entries)),
    )
    counts_df = (
        repartition_small_scan(feeds["raw_orders"])
        .select("load_id", parse_document("payload").alias("document"))
        .select("load_id", inline(observed_fields))
        .groupBy("load_id", "scope", "field_name", "json_type")
        .agg(count("*").alias("payload_count"))
    )
    load_start = bronze.load_start_time(feeds.runs)
    first_seen = F.min(load_start).over(
        Window.partitionBy("scope", "field_name", "json_type")
    )
    return counts_df.withColumn("is_new", load_start == first_seen)


def email_repair_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers without a valid email, with their last valid address and total spend."""
    tables = Tables.open(spark, folder)
    versions_df = tables.bronze_customers
    raw_emails_df = silver.get_latest_customers(versions_df).selectExpr(
        "customer_id", "email AS raw_email"
    )
    last_valid_emails_df = silver.get_latest_customers(
        versions_df.filter(is_valid_email("email"))
    ).select("customer_id", trim_and_lower("email").alias("last_valid_email"))
    purchases_df = tables.fct_order_items.groupBy("customer_id").agg(
        count_distinct("order_id").alias("order_count"),
        money_total("line_amount").alias("revenue"),
    )
    return (
        tables.dim_customers.filter("NOT has_valid_email")
        .join(raw_emails_df, "customer_id")
        .join(last_valid_emails_df, "customer_id", "left")
        .join(purchases_df, "customer_id", "left")
        .select(
            "customer_id",
            "full_name",
            "country_code",
            "raw_email",
            when(is_missing("raw_email"), "missing")
            .otherwise("malformed")
            .alias("problem"),
            "last_valid_email",
            zeroifnull("order_count").alias("order_count"),
            zeroifnull("revenue").alias("revenue"),
        )
    )
