"""Tests for publishing tables under stable catalog names and reading them from another session."""

import pytest

from assaymill import Feeds, Settings, TableStore, Target, Warehouse
from assaymill.definitions import get_sql_definition
from tests.shop import (
    EDGE_CASE_SHOP,
    LAST,
    make_order_payload,
    customer,
    order,
    product,
)
from tests.support import (
    assert_matches_sql,
    to_multiset,
    count_partitions_read,
    count_shuffled_values,
    write_sources,
)


@pytest.mark.parametrize(("grain", "in_january"), [("month", 1), ("day", 4)])
def test_published_tables_reflect_later_runs_and_prune_partitions(
    spark, awkward_shop, store, grain, in_january
):
    feeds = Feeds.open(spark, awkward_shop)
    reader = spark.newSession()
    warehouse = Warehouse(store, Settings(partition_grain=grain))
    warehouse.apply_load(feeds, feeds.runs[0])
    for _ in range(2):
        warehouse.publish()
        fact_df = reader.table("gold.fct_order_items")
        assert to_multiset(fact_df) == to_multiset(store.read("fct_order_items"))
    assert count_partitions_read(fact_df.filter("order_date = DATE '2024-01-15'")) == 1
    assert (
        count_partitions_read(fact_df.filter("order_date > DATE '2023-06-30'"))
        == in_january
    )
    assert count_partitions_read(fact_df.select("order_id")) == in_january + 1

    sandbox = Warehouse(TableStore(spark))
    sandbox.build(feeds, "dim_dates", checks=None)
    sandbox.publish(Target("dev", grain))
    warehouse.catch_up(feeds)
    fact_df = reader.table("gold.fct_order_items")
    assert_matches_sql(fact_df, awkward_shop, get_sql_definition("scheduled_fact"))
    assert to_multiset(reader.table("silver.silver_orders")) == to_multiset(
        warehouse.tables().silver_orders
    )
    assert len(reader.catalog.listTables("stored_versions")) == 14
    assert [table.name for table in reader.catalog.listTables(f"{grain}_gold")] == [
        "dim_dates"
    ]


def test_targets_cannot_share_tables_or_schemas(spark, store):
    Warehouse(store).publish(Target("dev", "mine"))
    with pytest.raises(ValueError, match="is published as"):
        Warehouse(store).publish()
    with pytest.raises(ValueError, match="does not belong"):
        Warehouse(TableStore(spark)).publish(Target("trial", "mine"))
    with pytest.raises(ValueError, match="need names"):
        Target("dev")


@pytest.mark.parametrize(
    ("sandbox", "limit"), [("roomy", "10m"), ("tight", "1"), ("off", "-1")]
)
def test_readers_shuffle_orders_and_lines_only_when_broadcast_is_disabled(
    spark, tmp_path, sandbox, limit
):
    # Synthetic IDs covering the bigint bounds, with gaps on both sides of 0.
    ids = [-(2**63), 2**63 - 1, *range(-70, 70)]
    sources = {
        "load_runs": EDGE_CASE_SHOP["load_runs"],
        "raw_customers": [customer(LAST, str(n)) for n in ids if n % 3],
        "raw_products": [product(LAST, str(n)) for n in ids if n % 5],
        "raw_orders": [
            order(LAST, str(n), "2024-01-05", make_order_payload((n, 1)), str(n))
            for n in ids
        ]
        + [order(LAST, "100", "2024-01-05", customer_id=None)],
    }
    source_dir = write_sources(tmp_path, sources)
    writer = spark.newSession()
    warehouse = Warehouse(TableStore(writer))
    warehouse.build(Feeds.open(writer, source_dir), "silver_order_items", checks=None)
    writer.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    warehouse.publish(Target("dev", sandbox))

    for model in ("silver_orders", "silver_order_items"):
        df = spark.newSession().table(f"{sandbox}_silver.{model}")
        assert ("order_id" in count_shuffled_values(df)) == (sandbox == "off")
        assert_matches_sql(df, source_dir, get_sql_definition(model))
