"""Tests for sort and shuffle behavior when merging a batch into bronze. All data is synthetic."""

from collections import Counter

from pyspark.sql.readwriter import DataFrameWriter

from assaymill import Tables
from assaymill.models import bronze
from assaymill.models.incremental import merge_order_versions
from assaymill.sources.feeds import SOURCE_SCHEMAS
from tests.shop import LAST, order
from tests.support import create_df, count_shuffled_values

CONCURRENT_WRITERS_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def merge_two_batches(tables, store):
    for order_ids in (range(1000), range(990, 2000)):
        rows = [order(LAST, str(key), f"2024-0{1 + key % 2}-05") for key in order_ids]
        batch_df = create_df(store.spark, rows, SOURCE_SCHEMAS["raw_orders"])
        versions_df = bronze.orders(batch_df, tables.runs, tables.settings)
        merge_order_versions(store, versions_df, tables.settings, any_order=True)
    assert store.read("bronze_orders").count() == 2000


def test_merge_avoids_shuffling_batch_to_deduplicate_and_sorting_on_write(
    spark, awkward_shop, store, no_broadcasts, monkeypatch
):
    original_write = DataFrameWriter.parquet
    shuffle_counts = Counter()
    sorted_writes = []

    def measure_and_write(writer, path):
        shuffle_counts.update(count_shuffled_values(writer._df))
        if "/bronze_orders/" in path:
            plan = writer._df._jdf.queryExecution().optimizedPlan().toString()
            sorted_writes.append(
                "Sort [_part" in plan
                or spark.conf.get(CONCURRENT_WRITERS_CONFIG_KEY) == "0"
            )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", measure_and_write)
    merge_two_batches(Tables.open(spark, awkward_shop), store)
    assert shuffle_counts["_record_hash"] < 100
    assert (
        sorted_writes == [False, False]
        and spark.conf.get(CONCURRENT_WRITERS_CONFIG_KEY) == "0"
    )
