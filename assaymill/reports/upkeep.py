"""Operational reports on data repairs, quarantine backlog, late data and catalog changes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    get,
    greatest,
    lit,
    struct,
    when,
)

from assaymill.functions.countries import UNKNOWN_COUNTRY
from assaymill.functions.documents import text_at
from assaymill.functions.keys import key_text
from assaymill.functions.literals import TIMESTAMP_TYPE, lookup_literal, moment
from assaymill.functions.money import money_total, percentage
from assaymill.functions.text import trim_and_lower
from assaymill.models import silver, snapshot
from assaymill.models.bronze import ORDER_VERSION_KEY, with_payload
from assaymill.models.spans import SPAN_COLUMNS, VerdictSpans, run_start_times, steps
from assaymill.models.tables import Tables
from assaymill.operators.dedupe import keep_greatest
from assaymill.operators.gate import FAILURE_REASON_COLUMN, accepted, filter_rejected
from assaymill.operators.stack import union_with_label


def _count_repairs(labelled_df: DataFrame, **repairs: str) -> DataFrame:
    """Count the accepted rows matching each named SQL condition in a single scan."""
    counts = [
        count_if(expr(condition)).alias(name) for name, condition in repairs.items()
    ]
    totals = accepted(labelled_df).agg(count("*").alias("accepted_rows"), *counts)
    return totals.unpivot("accepted_rows", list(repairs), "repair", "repaired_rows")


def silent_repair_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the accepted records modified by each repair rule.

    Rejections are visible in quarantine but repairs are not recorded, so a source could lose all
    its countries or promo codes without affecting any rejection rate.
    """
    tables = Tables.open(spark, folder)

    def with_raw_values(df: DataFrame, *columns: Column | str) -> DataFrame:
        return df.withColumn("sent", struct(*columns))

    latest_customers = silver.get_latest_customers(tables.bronze_customers)
    customers = with_raw_values(
        latest_customers, "first_name", "last_name", "email", "country"
    )
    products = with_raw_values(tables.latest_extract, "product_name", "category")
    orders = with_raw_values(
        with_payload(tables.newest_order_versions),
        silver.raw_channel().alias("channel"),
        trim_and_lower(silver.raw_channel()).alias("folded_channel"),
        text_at("payload", "payload_text", "$.device").alias("device"),
        text_at("payload", "payload_text", "$.promo.code").alias("promo_code"),
        silver.raw_promo_flag().alias("promo_applied"),
    )
    repair_counts = {
        "customer": _count_repairs(
            silver.label_customers(customers, also=["sent"]),
            name_tidied="first_name != sent.first_name OR last_name != sent.last_name",
            email_tidied="email != sent.email",
            email_blanked="email IS NULL AND sent.email IS NOT NULL",
            country_conformed=f"country_code NOT IN (sent.country, '{UNKNOWN_COUNTRY}')",
            country_unknown=f"country_code = '{UNKNOWN_COUNTRY}'",
        ),
        "product": _count_repairs(
            silver.label_products(products, also=["sent"]),
            name_tidied="product_name != sent.product_name",
            category_tidied="category = trim(sent.category) AND category != sent.category",
            category_defaulted="category IS DISTINCT FROM trim(sent.category)",
        ),
        "order": _count_repairs(
            tables.label_orders(silver.unpack_orders(orders), also=["sent"]),
            channel_tidied="order_channel = sent.folded_channel AND order_channel != sent.channel",
            channel_unknown="order_channel IS DISTINCT FROM sent.folded_channel",
            device_tidied="order_device != sent.device",
            promo_code_tidied="promo_code IS DISTINCT FROM sent.promo_code",
            promo_flag_cleared="sent.promo_applied AND NOT promo_applied",
        ),
    }
    return union_with_label("entity", repair_counts).select(
        "entity",
        "repair",
        "repaired_rows",
        "accepted_rows",
        percentage("repaired_rows", "accepted_rows").alias("repaired_pct"),
    )


def quarantine_aging(
    spark: SparkSession, folder: str, overdue_days: int = 30
) -> DataFrame:
    """Summarize the quarantine backlog by entity and failure reason, with new and overdue counts.

    A record's age is measured from the first of the consecutive runs, ending with the latest, that
    rejected it for any reason. It is new if that is the latest run, regardless of when it arrived.
    """
    tables = Tables.open(spark, folder)
    spans = VerdictSpans.of(tables)
    latest_run = len(tables.runs) - 1
    spans_by_entity = {
        "customer": spans.customers,
        "product": spans.products,
        "order": spans.orders,
        "order_item": spans.judge_lines(spans.lines()),
    }
    rejected_spans = {
        entity: filter_rejected(spans_by_entity[entity]).select(
            key_text(*keys).alias("key"), *SPAN_COLUMNS, FAILURE_REASON_COLUMN
        )
        for entity, (_, keys) in silver.ENTITIES.items()
    }
    current_reason = F.max(
        when(col("run") > latest_run, col(FAILURE_REASON_COLUMN))
    ).alias(FAILURE_REASON_COLUMN)
    quarantine_status = (
        steps(union_with_label("entity", rejected_spans))
        .groupBy("entity", "key", "run")
        .agg(F.sum("step").alias("step"), current_reason)
        .groupBy("entity", "key")
        .agg(F.max(when(col("step") > 0, col("run"))).alias("since"), current_reason)
    )
    age = datediff(
        moment(tables.today), get(run_start_times(tables), "since").cast("date")
    )
    backlog = filter_rejected(quarantine_status).groupBy(
        "entity", FAILURE_REASON_COLUMN
    )
    return backlog.agg(
        count("*").alias("record_count"),
        count_if(col("since") == latest_run).alias("new_count"),
        count_if(age > overdue_days).alias("overdue_count"),
        F.max(age).alias("oldest_age_days"),
    )


def late_revenue_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue by days late, to help size lookback windows and schedule full refreshes.

    ``days_late`` is the number of days from the order date to the run just before the one that
    first loaded the order's latest version. Redelivering that version does not increase it.
    ``covered_pct`` is the cumulative percentage of revenue that is at most that late.
    """
    tables = Tables.open(spark, folder)
    versions = tables.order_arrivals.groupBy(*ORDER_VERSION_KEY).agg(
        F.min("_loaded_at").alias("first_loaded_at"),
        F.max("_loaded_at").alias("_loaded_at"),
    )
    latest = keep_greatest(
        versions, ["order_id"], ["order_ts", "_loaded_at", "payload_text"]
    )
    run_starts = [run.started_at for run in tables.runs]
    previous_run_start = lookup_literal(
        "first_loaded_at",
        dict(zip(run_starts[1:], run_starts)),
        TIMESTAMP_TYPE,
        TIMESTAMP_TYPE,
    )
    days_late = greatest(
        datediff(previous_run_start.cast("date"), "order_date"), lit(0)
    )
    order_totals = tables.fct_order_items.groupBy("order_id").agg(
        F.max("order_date").alias("order_date"), F.sum("line_amount").alias("value")
    )
    profile = (
        latest.join(order_totals, "order_id")
        .groupBy(days_late.alias("days_late"))
        .agg(count("*").alias("order_count"), money_total("value").alias("revenue"))
    )
    # These unpartitioned windows only process one row per days_late value.
    cumulative_revenue = F.sum("revenue").over(Window.orderBy("days_late"))
    total_revenue = F.sum("revenue").over(Window.partitionBy())
    return profile.withColumn(
        "covered_pct", percentage(cumulative_revenue, total_revenue)
    )


def catalog_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product changes in each catalog extract, to help identify faulty extracts."""
    return snapshot.changes(Tables.open(spark, folder).products_snapshot)
