"""Test business rules on the edge-case dataset, with expected results derived by hand, not by SQL."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from assaymill import Settings, Tables
from assaymill.operators.history import BEGINNING_OF_TIME, END_OF_TIME
from tests.shop import EDGE_CASE_SHOP
from tests.support import to_multiset, write_sources

SECOND_START = datetime(2024, 3, 10, 2, 30)
THIRD_START = datetime(2024, 3, 31, 2)


@pytest.fixture(scope="module")
def tables(spark, awkward_shop):
    return Tables.open(spark, awkward_shop).keep("labelled_orders", "dim_products")


def test_rejected_records_are_quarantined_with_first_failure_reason(tables):
    quarantine_df = tables.silver_quarantine.select(
        "entity", "record_key", "dq_failure_reason"
    )
    assert to_multiset(quarantine_df) == to_multiset(
        [
            ("customer", "<null key>", "missing_customer_id"),
            ("customer", "3", "unparseable_signup_date"),
            ("product", "<null key>", "missing_product_id"),
            ("product", "4", "missing_unit_price"),
            ("product", "5", "non_positive_unit_price"),
            ("product", "6", "missing_product_name"),
            ("order", "<null key>", "missing_order_id"),
            ("order", "12", "future_dated_order"),
            ("order", "18", "future_dated_order"),
            ("order", "20", "unknown_customer"),
            ("order", "21", "unknown_customer"),
            ("order", "26", "malformed_json_payload"),
            ("order", "27", "malformed_json_payload"),
            ("order", "28", "unparseable_order_ts"),
            ("order_item", "10-3", "unknown_or_unpriced_product"),
            ("order_item", "17-1", "unknown_or_unpriced_product"),
            ("order_item", "22-0", "missing_product_id"),
            ("order_item", "22-1", "missing_quantity"),
            ("order_item", "22-2", "non_positive_quantity"),
            ("order_item", "22-3", "non_positive_quantity"),
            ("order_item", "22-4", "unknown_or_unpriced_product"),
            *[
                ("order_item", f"24-{line_number}", "missing_product_id")
                for line_number in range(3)
            ],
        ]
    )


def test_customers_are_cleaned_rather_than_rejected(tables):
    customers_df = tables.dim_customers.select(
        "customer_id", "full_name", "email", "country_code"
    )
    assert to_multiset(customers_df) == to_multiset(
        [
            (1, "Mary-Jane O'neil", "ada@shop.example", "US"),
            (2, "Ada Quill", None, "XX"),
            (4, None, None, "US"),
            (5, " Quill", None, "US"),
        ]
    )


def test_product_history_tracks_changes_and_deletes_but_ignores_source_timestamp(
    tables,
):
    products_df = tables.dim_products.select(
        "product_id", "unit_price", "valid_from", "valid_to"
    )
    assert to_multiset(products_df.filter("product_id <= 3")) == to_multiset(
        [
            (1, Decimal("10.00"), BEGINNING_OF_TIME, THIRD_START),
            (1, Decimal("12.51"), THIRD_START, END_OF_TIME),
            (2, Decimal("1.00"), BEGINNING_OF_TIME, SECOND_START),
            (2, Decimal("1.00"), THIRD_START, END_OF_TIME),
            (3, Decimal("10.00"), BEGINNING_OF_TIME, THIRD_START),
        ]
    )


def test_line_items_are_priced_as_of_order_time(tables):
    line_items_df = tables.fct_order_items.filter("order_id IN (10, 15, 16)")
    assert to_multiset(
        line_items_df.select("order_id", "line_number", "line_amount")
    ) == to_multiset(
        [
            (10, 0, Decimal("20.00")),
            (10, 1, Decimal("1.00")),
            (10, 2, Decimal("30.00")),
            # Line 0 is excluded: it was ordered exactly when its product was removed from the catalog.
            (15, 1, Decimal("30.00")),
            (15, 2, Decimal("1010.00")),
            # Ordered exactly when the price changed, so the new price applies.
            (16, 0, Decimal("12.51")),
        ]
    )


def test_duplicated_and_reordered_feed_rows_do_not_change_output(
    spark, tables, tmp_path
):
    duplicated_feeds = {
        name: rows[::-1] * 3 for name, rows in EDGE_CASE_SHOP.items() if "raw" in name
    }
    source_dir = write_sources(tmp_path, EDGE_CASE_SHOP | duplicated_feeds)
    assert to_multiset(Tables.open(spark, source_dir).fct_order_items) == to_multiset(
        tables.fct_order_items
    )


def test_run_time_and_calendar_range_are_configurable(spark, awkward_shop):
    settings = Settings(
        run_time=datetime(2029, 12, 31),
        calendar_start=date(2029, 12, 30),
        calendar_end=date(2029, 12, 31),
    )
    future_tables = Tables.open(spark, awkward_shop, settings)
    assert future_tables.silver_orders.filter("order_id = 12").count() == 1
    dates_df = future_tables.dim_dates.select(
        "day_name", "week_of_year", "is_weekend", "is_current_day"
    )
    assert to_multiset(dates_df) == to_multiset(
        [("Sun", 52, True, False), ("Mon", 1, False, True)]
    )


def test_load_missing_from_run_log_raises(spark, tmp_path):
    source_dir = write_sources(
        tmp_path, EDGE_CASE_SHOP | {"load_runs": EDGE_CASE_SHOP["load_runs"][1:]}
    )
    with pytest.raises(SparkRuntimeException, match="the run log has no load 1"):
        Tables.open(spark, source_dir).bronze_customers.collect()
