"""Streaming jobs for the order feed. ``tables`` supplies the run log, customers and prices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    isnull,
)
from pyspark.sql.streaming import DataStreamWriter

from assaymill.functions.literals import constant, days, moment
from assaymill.models import bronze, gold, silver
from assaymill.models.incremental import merge_order_versions
from assaymill.models.tables import Tables
from assaymill.operators.changelog import read_current, record_changes
from assaymill.operators.gate import accepted, filter_rejected
from assaymill.sources.scratch import materialize
from assaymill.sources.store import TableStore
from assaymill.streaming.batches import (
    OutputUpdater,
    upsert_latest,
    make_keyed_updater,
    for_each_batch,
)

ACCEPTED_ORDERS = "silver_orders"
QUARANTINED_ORDERS = "order_quarantine"
FEED_MONITOR = "order_feed_monitor"


def ingest_orders(
    stream: DataFrame, tables: Tables, store: TableStore
) -> DataStreamWriter:
    """Merge orders into ``bronze_orders``, deduplicating replayed rows however late they arrive."""

    def process_batch(batch_df: DataFrame) -> None:
        versions_df = bronze.orders(batch_df, tables.runs, tables.settings)
        merge_order_versions(store, versions_df, tables.settings, any_order=True)

    return for_each_batch(stream, store, "ingest_orders", process_batch)


def _build_order_stream_writer(
    stream: DataFrame,
    tables: Tables,
    store: TableStore,
    name: str,
    update_outputs: OutputUpdater,
) -> DataStreamWriter:
    """Build a writer that upserts the latest version of each order and updates derived outputs.

    Each version is validated only once, on arrival.
    """
    tables.keep("labelled_customers")

    def process_batch(batch_df: DataFrame) -> None:
        incoming_df = bronze.add_audit_columns(
            bronze.cast_orders(batch_df), tables.runs, tables.settings
        )
        labelled_df = tables.label_orders(
            silver.unpack_latest_orders(incoming_df), also=["payload_text"]
        )
        upsert_latest(
            store,
            name,
            labelled_df,
            "order_id",
            silver.ORDER_RANK_COLUMNS,
            update_outputs,
        )

    return for_each_batch(stream, store, name, process_batch)


def gate_orders(
    stream: DataFrame, tables: Tables, store: TableStore
) -> DataStreamWriter:
    """Route each order to silver or quarantine, moving it if a correction changes its validity."""
    outputs = {
        ACCEPTED_ORDERS: lambda orders_df: accepted(orders_df).select(
            *silver.ORDER_COLUMNS
        ),
        QUARANTINED_ORDERS: lambda orders_df: filter_rejected(orders_df).drop("items"),
    }
    update_outputs = make_keyed_updater(store, "order_id", outputs)
    return _build_order_stream_writer(
        stream, tables, store, "gated_order_versions", update_outputs
    )


def track_daily_sales(
    stream: DataFrame, tables: Tables, store: TableStore
) -> DataStreamWriter:
    """Incrementally update ``fct_daily_sales``, retracting the old totals of corrected orders.

    Per-order totals are stored, and only the dates affected by a batch are re-aggregated.
    """
    tables.keep("labelled_customers", "dim_products")
    group_columns = ["order_date", "order_channel"]

    def compute_order_totals(orders_df: DataFrame) -> DataFrame:
        fact_df = gold.build_fact_from_orders(
            orders_df, tables.dim_products, len(tables.runs)
        )
        return materialize(
            gold.aggregate_order_totals(fact_df, *group_columns, "promo_applied")
        )

    def update_outputs(superseded_df: DataFrame, updates_df: DataFrame) -> None:
        retracted_df = accepted(superseded_df)
        record_changes(
            store,
            "sold_orders",
            ["order_date", "order_id"],
            retracted_df,
            compute_order_totals(updates_df),
        )
        (affected_dates,) = (
            retracted_df.unionByName(accepted(updates_df))
            .agg(collect_set("order_date"))
            .first()
        )
        is_affected = array_contains(
            constant(affected_dates, "array<date>"), col("order_date")
        )
        if affected_dates:
            is_affected &= col("order_date") >= moment(min(affected_dates))
        sold_orders_df = read_current(store, "sold_orders").filter(is_affected)
        sales_df = materialize(gold.aggregate_daily_sales_from_orders(sold_orders_df))
        record_changes(
            store,
            "fct_daily_sales",
            group_columns,
            retracted_df.select(group_columns).distinct(),
            sales_df,
        )

    return _build_order_stream_writer(
        stream, tables, store, "sold_order_versions", update_outputs
    )


def count_defects(raw_orders: DataFrame, tables: Tables) -> DataFrame:
    """Count source data quality defects per load and order date, for batch or streaming input."""
    orders_df = bronze.with_payload(bronze.cast_orders(raw_orders))
    future_cutoff = bronze.load_start_time(tables.runs) + days(
        tables.settings.future_tolerance_days
    )
    return orders_df.groupBy(
        "load_id", col("order_ts").cast("date").alias("order_date")
    ).agg(
        count("*").alias("arrived"),
        count_if(isnull("order_id")).alias("missing_order_ids"),
        count_if(isnull("customer_id")).alias("missing_customer_ids"),
        count_if(isnull("payload")).alias("malformed_payloads"),
        count_if(col("order_ts") > future_cutoff).alias("future_times"),
    )


def monitor_feed(
    stream: DataFrame, tables: Tables, store: TableStore
) -> DataStreamWriter:
    """Publish running defect counts after each batch. The state is one row per load and day."""
    counts_df = count_defects(stream, tables)
    writer = for_each_batch(
        counts_df,
        store,
        FEED_MONITOR,
        lambda totals_df: store.replace(FEED_MONITOR, totals_df),
    )
    return writer.outputMode("complete")
