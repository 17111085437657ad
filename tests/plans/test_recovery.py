"""Tests that warehouse jobs recover from lost shuffle output."""

from assaymill import Feeds, Warehouse
from assaymill.definitions import get_sql_definition
from assaymill.models import queries
from tests.outages import losing_shuffles
from tests.support import assert_matches_sql


def test_build_recovers_without_missing_or_duplicate_rows(
    spark, data_dir, store, no_broadcasts
):
    source_dir = data_dir / "sf0.001"
    warehouse = Warehouse(store)
    with losing_shuffles(spark, every=5):
        warehouse.build(Feeds.open(spark, str(source_dir)), checks=None)
    for table in (
        "silver_quarantine",
        "products_snapshot",
        "fct_order_items",
        "fct_daily_sales",
    ):
        assert_matches_sql(
            warehouse.tables()[table], source_dir, get_sql_definition(table)
        )


def test_merges_recover_without_missing_or_duplicate_rows(spark, data_dir):
    source_dir = data_dir / "sf0.001"
    with losing_shuffles(spark):
        merged_df = queries.bronze_orders_incremental(spark, str(source_dir))
    assert_matches_sql(
        merged_df, source_dir, get_sql_definition("bronze_orders_incremental")
    )
