"""Streaming results must match the batch jobs regardless of micro-batch boundaries or failures."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from assaymill import Tables
from assaymill.definitions import get_sql_definition, inline_dependencies
from assaymill.models.bronze import to_variant_free_orders
from assaymill.operators.changelog import changelog_table_name, read_current
from assaymill.plans.queries import FaultInjectingStore
from assaymill.sources.feeds import SOURCE_SCHEMAS
from assaymill.streaming import masters, orders
from assaymill.streaming.batches import run_available_now, read_feed_stream
from tests.shop import (
    EDGE_CASE_SHOP,
    FIRST,
    LAST,
    SECOND,
    THIRD,
    make_order_payload,
    customer,
    order,
)
from tests.support import arrow_table, assert_matches_sql, to_multiset


@pytest.fixture
def deliver(spark, awkward_shop, store, tmp_path):
    """Write one file of rows to the inbox, then restart the job and process all available input."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    tables = Tables.open(spark, awkward_shop)

    def deliver_rows(job, feed, rows, fail_before=None):
        file_name = f"{len(list(inbox.iterdir()))}.parquet"
        pq.write_table(arrow_table(rows, SOURCE_SCHEMAS[feed]), inbox / file_name)
        stream_df = read_feed_stream(spark, feed, str(inbox))
        if fail_before:
            with pytest.raises(StreamingQueryException, match="stopped before"):
                run_available_now(
                    job(
                        stream_df,
                        tables,
                        FaultInjectingStore(spark, store.location, fail_before),
                    )
                )
        run_available_now(job(stream_df, tables, store))

    return deliver_rows


def make_shuffled_batches(feed: str) -> list[list[tuple]]:
    rows = random.Random(2).sample(EDGE_CASE_SHOP[feed], len(EDGE_CASE_SHOP[feed]))
    return [rows[start::3] for start in range(3)]


def deliver_with_faults(deliver, job, feed, fail_before):
    """Deliver rows out of order, fail one batch midway, and replay another at the end."""
    first_batch, second_batch, third_batch = make_shuffled_batches(feed)
    deliver(job, feed, first_batch)
    deliver(job, feed, second_batch, fail_before)
    deliver(job, feed, third_batch + first_batch)


def test_bronze_deduplicates_replays_in_any_order(deliver, store, awkward_shop):
    deliver_with_faults(deliver, orders.ingest_orders, "raw_orders", "bronze_orders")
    first_load_rows = [row for row in EDGE_CASE_SHOP["raw_orders"] if row[-1] == FIRST]
    deliver(orders.ingest_orders, "raw_orders", first_load_rows)
    bronze_df = to_variant_free_orders(store.read("bronze_orders"))
    assert_matches_sql(bronze_df, awkward_shop, get_sql_definition("bronze_orders"))


def test_stale_rows_do_not_overwrite_or_restore_customers(deliver, store, awkward_shop):
    deliver_with_faults(
        deliver,
        masters.track_customers,
        "raw_customers",
        changelog_table_name("customer_versions"),
    )
    first_load_rows = [
        row for row in EDGE_CASE_SHOP["raw_customers"] if row[-1] == FIRST
    ]
    deliver(masters.track_customers, "raw_customers", first_load_rows)
    dimension_df = read_current(store, "dim_customers")
    assert_matches_sql(dimension_df, awkward_shop, get_sql_definition("dim_customers"))
    quarantine_df = read_current(store, masters.QUARANTINED_CUSTOMERS)
    rejected_df = quarantine_df.select("customer_id", "dq_failure_reason")
    assert to_multiset(rejected_df) == to_multiset(
        [(None, "missing_customer_id"), (3, "unparseable_signup_date")]
    )


@pytest.mark.parametrize(
    ("job", "feed", "row", "tables_written"),
    [
        (masters.track_customers, "raw_customers", customer, 2),
        (orders.ingest_orders, "raw_orders", order, 1),
        (orders.gate_orders, "raw_orders", order, 2),
        (orders.track_daily_sales, "raw_orders", order, 2),
    ],
)
def test_batch_writes_are_incremental_and_idempotent(
    deliver, store, job, feed, row, tables_written
):
    def deliver_and_count_stored_rows(row_count, timestamp):
        deliver(job, feed, [row(LAST, str(key), timestamp) for key in range(row_count)])
        files = Path(store.location).rglob("*.parquet")
        return sum(pq.read_metadata(file).num_rows for file in files)

    count_before = deliver_and_count_stored_rows(2000, "2024-01-05 08:00:00")
    count_after = deliver_and_count_stored_rows(40, "2024-01-05 09:00:00")
    assert count_after - count_before == 40 * tables_written + (
        job is orders.track_daily_sales
    )
    assert deliver_and_count_stored_rows(40, "2024-01-05 09:00:00") == count_after


def test_each_order_is_either_accepted_or_quarantined(deliver, store, awkward_shop):
    deliver_with_faults(
        deliver,
        orders.gate_orders,
        "raw_orders",
        changelog_table_name(orders.QUARANTINED_ORDERS),
    )
    accepted_df = read_current(store, orders.ACCEPTED_ORDERS)
    assert_matches_sql(accepted_df, awkward_shop, get_sql_definition("silver_orders"))
    assert_matches_sql(
        read_current(store, orders.QUARANTINED_ORDERS).select(
            "order_id", "dq_failure_reason"
        ),
        awkward_shop,
        inline_dependencies(
            "SELECT order_id, dq_failure_reason FROM int_orders_cleaned"
            " WHERE dq_failure_reason IS NOT NULL"
        ),
    )


def test_daily_sales_match_sql_definition(deliver, store, awkward_shop):
    deliver_with_faults(
        deliver,
        orders.track_daily_sales,
        "raw_orders",
        changelog_table_name("sold_order_versions"),
    )
    sales_df = read_current(store, "fct_daily_sales")
    assert_matches_sql(sales_df, awkward_shop, get_sql_definition("fct_daily_sales"))


def test_correction_retracts_order_from_old_date_even_if_rejected(deliver, store):
    def deliver_and_read_sales(row):
        deliver(orders.track_daily_sales, "raw_orders", [row])
        sales_df = read_current(store, "fct_daily_sales")
        return to_multiset(sales_df.selectExpr("string(order_date)", "units_sold"))

    assert deliver_and_read_sales(order(LAST, "1", "2024-01-05")) == to_multiset(
        [("2024-01-05", 1)]
    )
    assert deliver_and_read_sales(
        order(LAST, "1", "2024-02-05", make_order_payload((1, 7)))
    ) == to_multiset([("2024-02-05", 7)])
    assert deliver_and_read_sales(
        order(LAST, "1", "2024-03-05", customer_id="404")
    ) == to_multiset([])


@pytest.mark.parametrize(
    "batches", [[{FIRST}, {SECOND, THIRD}], [{FIRST, SECOND}, {THIRD}]]
)
def test_product_history_is_independent_of_batch_boundaries(
    deliver, store, awkward_shop, batches
):
    first_batch, second_batch = (
        [r for r in EDGE_CASE_SHOP["raw_products"] if r[-1] in b] for b in batches
    )
    deliver(masters.track_catalog, "raw_products", first_batch)
    deliver(
        masters.track_catalog,
        "raw_products",
        second_batch,
        fail_before="products_snapshot",
    )
    deliver(masters.track_catalog, "raw_products", second_batch)
    snapshot_df = store.read("products_snapshot")
    assert_matches_sql(
        snapshot_df, awkward_shop, get_sql_definition("products_snapshot")
    )


def test_monitor_counts_rows_exactly_once_after_failure(
    spark, deliver, store, awkward_shop
):
    first_batch, second_batch, third_batch = make_shuffled_batches("raw_orders")
    deliver(orders.monitor_feed, "raw_orders", first_batch)
    assert store.read(orders.FEED_MONITOR).selectExpr("sum(arrived)").first() == (
        len(first_batch),
    )
    deliver(
        orders.monitor_feed, "raw_orders", second_batch, fail_before=orders.FEED_MONITOR
    )
    deliver(orders.monitor_feed, "raw_orders", third_batch)

    tables = Tables.open(spark, awkward_shop)
    counts_df = store.read(orders.FEED_MONITOR)
    assert to_multiset(counts_df) == to_multiset(
        orders.count_defects(tables.feeds["raw_orders"], tables)
    )
    assert counts_df.drop("load_id").groupBy().sum().first() == (31, 2, 2, 4, 4)
