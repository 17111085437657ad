"""Test the shuffle and write volume of warehouse steps. All test data is synthetic."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.readwriter import DataFrameWriter

from assaymill import Settings, Tables
from assaymill.definitions import get_sql_definition
from assaymill.models.bronze import to_variant_free_orders
from assaymill.operators.changelog import read_current
from assaymill.operators.merge import merge_into
from assaymill.plans.build import build_models
from assaymill.quality.violations import find_duplicate_keys
from assaymill.reports.audits import order_replay_audit
from assaymill.sources.scratch import materialize
from assaymill.sources.store import Layout
from assaymill.streaming.batches import upsert_latest, make_keyed_updater
from tests.shop import EDGE_CASE_SHOP, LAST, order
from tests.support import (
    assert_matches_sql,
    to_multiset,
    count_shuffled_values,
    write_sources,
)

PLAIN_ORDERS = 1000


@pytest.fixture(scope="module")
def busy_shop(tmp_path_factory) -> str:
    """Write the edge-case dataset plus many orders that have no duplicates."""
    unique_orders = [
        order(LAST, str(10_000 + n), "2024-01-05") for n in range(PLAIN_ORDERS)
    ]
    sources = EDGE_CASE_SHOP | {
        "raw_orders": [*EDGE_CASE_SHOP["raw_orders"], *unique_orders]
    }
    return write_sources(tmp_path_factory.mktemp("busy"), sources)


@pytest.fixture
def moved(monkeypatch, no_broadcasts) -> Counter:
    """Count shuffled values per column across all Parquet writes in a test."""
    original_write = DataFrameWriter.parquet
    shuffle_counts = Counter()

    def measure_and_write(writer, path):
        shuffle_counts.update(count_shuffled_values(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", measure_and_write)
    return shuffle_counts


def test_stored_and_scratch_tables_compress_hex_keys(spark, store):
    keys_df = spark.range(0, 20_000, 1, 1).selectExpr("md5(string(id)) AS key")
    for written_df in (store.replace("t", keys_df), materialize(keys_df)):
        size_bytes = sum(
            Path(urlparse(file).path).stat().st_size for file in written_df.inputFiles()
        )
        assert size_bytes < 20_000 * 24


def test_shuffle_file_cleanup_is_enabled_only_during_build(spark, awkward_shop, store):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    observed_values = []

    def record_config():
        observed_values.append(spark.conf.get(config_key))
        return spark.range(1)

    tables = Tables.open(spark, awkward_shop)
    build_models(
        tables, store, ["dim_dates"], {"dim_dates": record_config}, lambda model: []
    )
    assert observed_values == ["true"] and spark.conf.get(config_key) == "false"


def test_merge_shuffles_only_rows_with_matching_keys(spark, store, moved):
    layout = Layout("one", lit("all"), rebalance=False)

    def merge_range(start, end, revision_expr):
        updates_df = spark.range(start, end).selectExpr(
            "id", f"{revision_expr} AS revision", "-id AS body"
        )
        return merge_into(store, "t", updates_df, ["id"], layout, ["revision"])

    merge_range(0, 1000, "5")
    merged_df = merge_range(990, 2000, "if(id < 995, 4, 6)")
    assert to_multiset(merged_df) == to_multiset(
        [(n, 5 if n < 995 else 6, -n) for n in range(2000)]
    )
    assert moved["body"] < 50


def test_daily_sales_from_stored_fact_shuffles_each_order_id_once(
    spark, busy_shop, store
):
    tables = Tables.open(spark, busy_shop)
    tables.save("fct_order_items", store)
    shuffle_counts = count_shuffled_values(tables.fct_daily_sales)
    assert (
        shuffle_counts["order_id"] < 1.1 * PLAIN_ORDERS
        and shuffle_counts["customer_id"] < 100
    )
    assert_matches_sql(
        tables.fct_daily_sales, busy_shop, get_sql_definition("fct_daily_sales")
    )


def test_deduplication_does_not_shuffle_unique_orders(spark, busy_shop, no_broadcasts):
    tables = Tables.open(spark, busy_shop)
    assert count_shuffled_values(tables.current_orders)["payload_text"] < 100
    assert_matches_sql(
        tables.silver_orders, busy_shop, get_sql_definition("silver_orders")
    )


def test_saving_bronze_and_current_orders_shuffles_each_payload_at_most_once(
    spark, busy_shop, store, moved
):
    tables = Tables.open(spark, busy_shop)
    bronze_df = tables.save("bronze_orders", store)
    tables.save("current_orders", store)
    assert moved["payload_text"] < 1.2 * PLAIN_ORDERS
    assert moved["_record_hash"] < 100 and not moved["items"] and not moved["payload"]
    assert_matches_sql(
        to_variant_free_orders(bronze_df),
        busy_shop,
        get_sql_definition("bronze_orders"),
    )
    assert_matches_sql(
        tables.silver_orders, busy_shop, get_sql_definition("silver_orders")
    )


def test_fact_does_not_shuffle_derived_columns(spark, busy_shop, store, moved):
    fact_df = Tables.open(spark, busy_shop).save("fct_order_items", store)
    assert not moved.keys() & {"line_amount", "_part", "order_item_key", "customer_key"}
    assert_matches_sql(fact_df, busy_shop, get_sql_definition("fct_order_items"))


def test_replay_audit_compares_only_replayed_orders(spark, busy_shop, no_broadcasts):
    audit_df = order_replay_audit(spark, busy_shop)
    assert count_shuffled_values(audit_df)["order_ts"] < 100
    assert_matches_sql(audit_df, busy_shop, get_sql_definition("order_replay_audit"))


def test_micro_batch_upsert_shuffles_only_versions_with_matching_keys(
    spark, store, moved
):
    update_downstream = make_keyed_updater(
        store, "id", {"fives": lambda df: df.filter("revision = 5")}
    )
    for start, end, revision_expr in (
        (0, 2000, "5"),
        (1980, 4000, "if(id < 1990, 4, 6)"),
    ):
        ids_df = spark.range(start, end, 2).union(spark.range(-start - 1, -start))
        batch_df = ids_df.selectExpr(
            "id", f"{revision_expr} AS revision", "-id AS body"
        )
        upsert_latest(store, "t", batch_df, "id", ["revision"], update_downstream)
    assert moved["body"] < 100
    assert to_multiset(read_current(store, "fives")) == to_multiset(
        [(n, 5, -n) for n in (-1, *range(0, 1990, 2))]
    )
    assert read_current(store, "t").count() == 2002


def test_uniqueness_check_on_string_keys_shuffles_only_candidate_duplicates(
    spark, store, no_broadcasts
):
    keys_df = store.replace(
        "t", spark.range(1002).selectExpr("string(nullif(id % 1000, 0)) AS key")
    )
    duplicates_df = find_duplicate_keys(keys_df, ["key"])
    assert count_shuffled_values(duplicates_df)["key"] < 10
    assert to_multiset(duplicates_df) == to_multiset([("1", 2)])


@pytest.mark.parametrize("grain", ["month", "day"])
def test_bronze_orders_are_repartitioned_only_for_daily_grain(
    spark, busy_shop, store, moved, grain
):
    tables = Tables.open(spark, busy_shop, Settings(partition_grain=grain))
    bronze_df = tables.save("bronze_orders", store)
    assert (moved["payload_text"] > 100) == (grain == "day")
    assert_matches_sql(
        to_variant_free_orders(bronze_df),
        busy_shop,
        get_sql_definition("bronze_orders"),
    )
