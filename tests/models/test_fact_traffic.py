"""Test shuffle behavior when writing the fact table. All test data is synthetic."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.readwriter import DataFrameWriter

from assaymill import Tables
from assaymill.definitions import get_sql_definition
from assaymill.operators import intervals, joins
from assaymill.plans.warehouse import Warehouse
from assaymill.sources.feeds import Feeds
from tests.shop import EDGE_CASE_SHOP, LAST, make_order_payload, order
from tests.support import assert_matches_sql, count_shuffled_values, write_sources


@pytest.fixture
def moved(monkeypatch, no_broadcasts) -> set[str]:
    """Record the columns shuffled while writing the fact table."""
    original_write = DataFrameWriter.parquet
    shuffled_columns = set()

    def measure_and_write(writer, path):
        if "/fct_order_items/" in path:
            shuffled_columns.update(count_shuffled_values(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", measure_and_write)
    return shuffled_columns


def test_build_shuffles_orders_but_not_line_items(spark, awkward_shop, store, moved):
    Warehouse(store).build(
        Feeds.open(spark, awkward_shop), "fct_order_items", checks=None
    )
    assert "items" in moved and "quantity" not in moved
    assert_matches_sql(
        store.read("fct_order_items"),
        awkward_shop,
        get_sql_definition("fct_order_items"),
    )


def test_saving_fact_shuffles_orders_but_not_line_items(
    spark, awkward_shop, store, moved
):
    fact_df = Tables.open(spark, awkward_shop).save("fct_order_items", store)
    assert "items" in moved and "quantity" not in moved
    assert_matches_sql(fact_df, awkward_shop, get_sql_definition("fct_order_items"))


@pytest.fixture(scope="module")
def unordered_shop(tmp_path_factory) -> str:
    """Write the edge-case dataset plus orders whose dates are unordered by ID or product."""
    extra_orders = [
        order(
            LAST,
            str(10_000 + n),
            f"2024-01-{1 + n * 11 % 28:02d}",
            make_order_payload((n % 4, 1), (1, 2)),
        )
        for n in range(200)
    ]
    sources = EDGE_CASE_SHOP | {
        "raw_orders": [*EDGE_CASE_SHOP["raw_orders"], *extra_orders]
    }
    return write_sources(tmp_path_factory.mktemp("unordered"), sources)


def get_sorted_columns(plan) -> set[str]:
    if plan.nodeName() == "AdaptiveSparkPlan":
        return get_sorted_columns(plan.executedPlan())
    node_columns = (
        set(plan.schema().fieldNames()) if plan.nodeName() == "Sort" else set()
    )
    children = plan.children()
    return node_columns.union(
        *(get_sorted_columns(children.apply(n)) for n in range(children.size()))
    )


@pytest.mark.parametrize("method", ["hash", "merge", "grid"])
def test_files_are_sorted_by_date_and_hash_join_avoids_sorting_line_items(
    spark, unordered_shop, store, no_broadcasts, monkeypatch, method
):
    original_write = DataFrameWriter.parquet
    sorted_columns = set()

    def record_sorts_and_write(writer, path):
        sorted_columns.update(
            get_sorted_columns(writer._df._jdf.queryExecution().executedPlan())
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_sorts_and_write)
    if method == "merge":
        monkeypatch.setattr(joins, "HASHED_BYTES_PER_TASK", 0)
    if method == "grid":
        monkeypatch.setattr(intervals, "FEW_WINDOWS", 1)
    fact_df = Tables.open(spark, unordered_shop).save("fct_order_items", store)

    assert ("quantity" in sorted_columns) == (method != "hash")
    for file in fact_df.inputFiles():
        order_dates = (
            pq.ParquetFile(urlparse(file).path)
            .read(["order_date"])["order_date"]
            .to_pylist()
        )
        assert order_dates == sorted(order_dates)
    assert_matches_sql(fact_df, unordered_shop, get_sql_definition("fct_order_items"))
