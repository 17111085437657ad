"""End-to-end warehouse jobs that read the feeds in a folder and return a result table.

They write to ``location``, which defaults to a new folder under ``spark.checkpoint.dir`` that
exists for the lifetime of the process.
"""

from collections.abc import Collection
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaymill.functions.literals import inline_table, moment
from assaymill.models import snapshot
from assaymill.models.lineage import MODELS
from assaymill.plans.catalog import Target
from assaymill.plans.warehouse import Warehouse
from assaymill.quality.checks import ERROR, WARN
from assaymill.settings import DEFAULTS, Settings
from assaymill.sources.feeds import FEED_COLUMNS, Feeds
from assaymill.sources.store import TableStore, TableVersion


def build_warehouse_incremental(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the scheduled job for each unfinished load and return the daily sales table."""
    warehouse = Warehouse(TableStore(spark, location), settings)
    warehouse.catch_up(Feeds.open(spark, folder))
    return warehouse.store.read("fct_daily_sales")


class InjectedFailure(RuntimeError):
    """Raised deliberately to test failure recovery."""


class FaultInjectingStore(TableStore):
    """A store for recovery testing that fails after writing ``table`` but before publishing it."""

    def __init__(self, spark: SparkSession, location: str, table: str):
        super().__init__(spark, location)
        self.table = table

    def publish(self, version: TableVersion) -> None:
        if version.table == self.table:
            raise InjectedFailure(f"stopped before publishing {self.table}")
        super().publish(version)


def resume_interrupted_build(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fail the last load before it publishes ``fct_order_items``, restart and return that table."""
    feeds = Feeds.open(spark, folder)
    store = TableStore(spark, location)
    Warehouse(store, settings).catch_up(feeds.delivered_by(feeds.runs[:-1]))
    with suppress(InjectedFailure):
        Warehouse(
            FaultInjectingStore(spark, store.location, "fct_order_items"), settings
        ).catch_up(feeds)

    restarted = Warehouse(TableStore(spark, store.location), settings)
    restarted.catch_up(feeds)
    return restarted.store.read("fct_order_items")


def rebuild_from_bronze(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    future_tolerance_days: int = 0,
) -> DataFrame:
    """Build, rebuild from bronze with a stricter future tolerance and return the reconciliation."""
    store = TableStore(spark, location)
    Warehouse(store).build(Feeds.open(spark, folder), checks=None)
    strict_settings = replace(DEFAULTS, future_tolerance_days=future_tolerance_days)
    return (
        Warehouse(store, strict_settings)
        .rebuild("silver")
        .tables.dq_layer_reconciliation
    )
