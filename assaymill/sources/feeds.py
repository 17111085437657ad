"""Schemas and readers for the shop's raw feeds and their run log."""

from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from assaymill.functions.literals import inline_table
from assaymill.sources.files import Folder
from assaymill.sources.store import TableStore

Source = Callable[[str], DataFrame]

RUN_LOG = "load_runs"

# The string columns of each feed, in file order, with their declared lengths.
FEED_COLUMNS = {
    "raw_customers": {
        "customer_id": 50,
        "first_name": 200,
        "last_name": 200,
        "email": 320,
        "country": 100,
        "signup_date": 50,
        "updated_at": 50,
    },
    "raw_products": {
        "product_id": 50,
        "product_name": 200,
        "category": 100,
        "unit_price": 50,
        "updated_at": 50,
    },
    "raw_orders": {
        "order_id": 50,
        "customer_id": 50,
        "order_ts": 50,
        "payload": 16_777_216,
    },
}


def text_schema(feed: str) -> str:
    """Return a feed's DDL schema. All columns are strings, so no row is rejected on read."""
    return ", ".join(f"{column} string" for column in FEED_COLUMNS[feed])


SOURCE_SCHEMAS = {
    **{feed: f"{text_schema(feed)}, load_id bigint" for feed in FEED_COLUMNS},
    RUN_LOG: "load_id bigint, started_at timestamp_ntz, batch_id string",
    "raw_orders_wide": f"{text_schema('raw_orders')}, store_code string",
    "legacy_product_versions": (
        "version_id bigint, product_id string, product_name string, category string, "
        "unit_price decimal(10,2), valid_from timestamp_ntz, valid_to timestamp_ntz"
    ),
}


@dataclass(frozen=True, order=True)
class Run:
    """A single ingestion run, also called a load. Runs are ordered by start time."""

    started_at: datetime
    load_id: int
    batch_id: str


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or directory) with its declared schema.

    Feeds support schema evolution: extra columns found in any file are appended after the declared
    columns and are null for files that lack them.
    """
    path, schema = f"{folder}/{name}.parquet", StructType.fromDDL(SOURCE_SCHEMAS[name])
    if name in FEED_COLUMNS:
        merged_schema = spark.read.parquet(path, mergeSchema=True).schema
        schema = StructType(
            [*schema, *(f for f in merged_schema if f.name not in schema.names)]
        )
    return spark.read.schema(schema).parquet(path)


def open_source(spark: SparkSession, folder: str) -> Source:
    """Return a memoized reader for the landing tables or Parquet files in ``folder``, by name."""
    store = TableStore(spark, folder)

    @cache
    def read_table(name: str) -> DataFrame:
        return (
            store.read(name) if store.exists(name) else read_source(spark, folder, name)
        )

    return read_table


def list_runs(run_log: DataFrame) -> tuple[Run, ...]:
    """Collect the logged runs, oldest first. The log has one row per run at any data volume."""
    rows = run_log.select("started_at", "load_id", "batch_id").collect()
    return tuple(sorted(Run(*row) for row in rows))


@dataclass(frozen=True)
class Feeds:
    """Source tables by name, together with the runs that ingested them, oldest first."""

    spark: SparkSession
    source: Source
    runs: tuple[Run, ...]
    folder: str | None = None

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Feeds":
        """Open the feeds and their run log, ``load_runs``, in ``folder``."""
        source = open_source(spark, folder)
        return cls(
            spark, source, list_runs(source(RUN_LOG)), Folder(spark, folder).address()
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self.source(name)

    def run_log(self) -> DataFrame:
        """Return the runs as a DataFrame."""
        rows = [asdict(run) for run in self.runs]
        return inline_table(self.spark, rows, SOURCE_SCHEMAS[RUN_LOG])

    def runs_delivering(self, feed: str) -> list[Run]:
        """Return the runs that ingested at least one row of ``feed``, oldest first."""
        load_ids = {
            load_id for (load_id,) in self[feed].select("load_id").distinct().collect()
        }
        return [run for run in self.runs if run.load_id in load_ids]

    def with_tables(self, **tables: DataFrame) -> "Feeds":
        """Return a copy with the given source tables overridden."""
        return replace(
            self, source=lambda name: tables[name] if name in tables else self[name]
        )

    def delivered_by(self, runs: Collection[Run]) -> "Feeds":
        """Return a copy with the feeds filtered to rows ingested by ``runs``."""
        load_filter = col("load_id").isin([run.load_id for run in runs])

        def read_filtered(name: str) -> DataFrame:
            return (
                self[name].filter(load_filter) if name in FEED_COLUMNS else self[name]
            )

        return replace(self, source=read_filtered, runs=tuple(sorted(runs)))

    def as_of(self, last_run: Run) -> "Feeds":
        """Return a point-in-time view of the feeds, up to and including ``last_run``."""
        return self.delivered_by([run for run in self.runs if run <= last_run])
