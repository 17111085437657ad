"""All warehouse tables as lazily evaluated DataFrames, with their dependencies."""

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assaymill.functions.literals import moment
from assaymill.models import bronze, gold, health, silver, snapshot, views
from assaymill.models.layouts import get_table_layout, range_partitioned_fact_layout
from assaymill.models.lineage import MODELS, stored_name
from assaymill.operators.gate import accepted
from assaymill.session import run_in_parallel
from assaymill.settings import DEFAULTS, Settings
from assaymill.sources.feeds import Feeds, Run, list_runs, open_source
from assaymill.sources.scratch import materialize
from assaymill.sources.store import TableStore

# Table that tracks the warehouse's loads and whether each has ``finished``. Its metadata
# records the location of the feeds.
LOAD_PROGRESS = "load_progress"


class Tables:
    """The warehouse as of the feeds' latest run, with one attribute per table.

    Each table is derived from its upstream tables on first access, so a query is a single Spark
    plan over the feeds. Once a table is pinned to materialized data with ``pin``, ``save`` or
    ``keep``, every table derived afterwards reads that data. Pin upstream tables first.

    Catalog extracts whose load time is in ``withdrawn`` stay in bronze but are excluded downstream.
    """

    def __init__(
        self,
        feeds: Feeds,
        settings: Settings = DEFAULTS,
        withdrawn: Collection[datetime] = (),
    ):
        if not feeds.runs:
            raise ValueError("the run log is empty, so there is nothing to load")
        self.feeds = feeds
        self.settings = settings
        self.withdrawn = withdrawn
        self.spark = feeds.spark
        self.runs = feeds.runs
        self.now = settings.run_time or self.runs[-1].started_at
        self.today = self.now.date()
        self.pinned: set[str] = set()

    @classmethod
    def from_store(
        cls,
        store: TableStore,
        settings: Settings = DEFAULTS,
        rederive: Sequence[str] = (),
    ) -> "Tables":
        """Load a stored warehouse, recomputing models that are missing or in ``rederive``."""
        runs = list_runs(store.read(LOAD_PROGRESS))
        feeds_path = store.notes(LOAD_PROGRESS).get("feeds") or store.location
        feeds = Feeds(
            store.spark, open_source(store.spark, feeds_path), runs, feeds_path
        )
        tables = cls(
            feeds, settings, snapshot.get_recorded_extract_times(store, "withdrawn")
        )
        tables.pin_stored(store, [model for model in MODELS if model not in rederive])
        return tables

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, settings: Settings = DEFAULTS
    ) -> "Tables":
        """Open a directory that contains either a built warehouse or only the feeds."""
        store = TableStore(spark, path)
        if store.exists(LOAD_PROGRESS):
            return cls.from_store(store, settings)
        return cls(Feeds.open(spark, path), settings)

    def as_of(self, run: Run) -> "Tables":
        """Return the warehouse that a full build at an earlier run would have produced."""
        return Tables(
            self.feeds.as_of(run), replace(self.settings, run_time=None), self.withdrawn
        )

    def delivery(self, run: Run) -> "Tables":
        """Return the tables derived from a single run's batch."""
        return Tables(self.feeds.delivered_by([run]), self.settings)

    def fork(self) -> "Tables":
        """Return a copy that shares the pinned tables but derives all others independently."""
        forked = Tables(self.feeds, self.settings, self.withdrawn)
        for name in tuple(self.pinned):
            forked.pin(name, self[name])
        return forked

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def pin(self, name: str, df: DataFrame) -> DataFrame:
        """Use ``df`` for all subsequent reads of the table ``name``."""
        setattr(self, name, df)
        self.pinned.add(name)
        return df

    def pin_stored(self, store: TableStore, models: Sequence[str]) -> None:
        """Pin each of ``models`` that exists in the store."""
        for name in map(stored_name, models):
            if store.exists(name):
                self.pin(name, views.read_relation(store, name))

    def save(self, name: str, store: TableStore) -> DataFrame:
        """Overwrite the stored table or view ``name`` and pin it.

        Views read from stored tables, so any missing dependencies are saved first.
        """
        for dependency in views.VALIDATION_INPUTS.get(name, ()):
            if not store.exists(dependency) and not self[dependency].isEmpty():
                self.save(dependency, store)
        if name == views.LINES:
            return self.pin(name, views.publish_lines(store))
        if name == views.ORDERS:
            self.save(views.CURRENT_ORDERS, store)
            return self.pin(name, self.publish_orders(store))
        if name == "fct_order_items" and self.pinned.isdisjoint({name, views.LINES}):
            fact_df = gold.build_range_partitioned_fact(
                self.labelled_orders, self.dim_products, len(self.runs)
            )
            return self.pin(
                name,
                store.replace(
                    name, fact_df, range_partitioned_fact_layout(self.settings)
                ),
            )
        return self.pin(
            name, store.replace(name, self[name], get_table_layout(name, self.settings))
        )

    def publish_orders(self, store: TableStore) -> DataFrame:
        """Publish and return the orders view, validated with this run's date and tolerance."""
        return views.publish_orders(
            store, self.today, self.settings.future_tolerance_days
        )

    def keep(self, *names: str) -> "Tables":
        """Materialize and pin independent tables in parallel, for a query that reuses them."""

        def materialize_and_pin(name: str) -> None:
            self.pin(name, materialize(self[name]))

        unpinned = [name for name in names if name not in self.pinned]
        run_in_parallel(
            self.spark, [partial(materialize_and_pin, name) for name in unpinned]
        )
        return self

    def continue_orders(self, existing_df: DataFrame) -> None:
        """Upsert the latest batch into the previous run's orders, unpacking only the new ones."""
        self.pin(
            "current_orders",
            silver.upsert_latest_orders(existing_df, self.delivered_orders),
        )

    def publish_view(self, name: str) -> DataFrame:
        """Register a table as a temporary view of the same name."""
        self[name].createOrReplaceTempView(name)
        return self[name]

    def label_orders(self, orders_df: DataFrame, also: Sequence[str] = ()) -> DataFrame:
        """Label unpacked orders using this warehouse's customers, run date and tolerance."""
        tolerance = self.settings.future_tolerance_days
        return silver.label_orders(
            orders_df, self.silver_customers, self.today, tolerance, also
        )

    @cached_property
    def bronze_customers(self) -> DataFrame:
        return bronze.customers(self.feeds["raw_customers"], self.runs, self.settings)

    @cached_property
    def bronze_products(self) -> DataFrame:
        return bronze.products(self.feeds["raw_products"], self.runs, self.settings)

    @cached_property
    def bronze_orders(self) -> DataFrame:
        return bronze.orders(self.feeds["raw_orders"], self.runs, self.settings)

    @cached_property
    def order_arrivals(self) -> DataFrame:
        """All order feed rows, including replays, with types cast and audit columns added."""
        typed_df = bronze.cast_orders(self.feeds["raw_orders"])
        return bronze.add_audit_columns(typed_df, self.runs, self.settings)

    @cached_property
    def delivered_orders(self) -> DataFrame:
        """The order rows from the latest load."""
        latest_run = self.runs[-1]
        if "bronze_orders" in self.pinned:
            return self.bronze_orders.filter(
                col("_loaded_at") == moment(latest_run.started_at)
            )
        return self.delivery(latest_run).order_arrivals

    @cached_property
    def order_versions(self) -> DataFrame:
        """The input rows for selecting the latest version of each order.

        That deduplication also removes replays, so unless bronze is already materialized, reading
        ``order_arrivals`` directly avoids a shuffle of all payloads.
        """
        return (
            self.bronze_orders
            if "bronze_orders" in self.pinned
            else self.order_arrivals
        )

    @cached_property
    def extracts(self) -> DataFrame:
        """The bronze rows of all catalog extracts, excluding withdrawn ones."""
        if not self.withdrawn:
            return self.bronze_products
        return self.bronze_products.filter(
            ~col("_loaded_at").isin(*map(moment, self.withdrawn))
        )

    @cached_property
    def extract_times(self) -> list[datetime]:
        """The load timestamps of the catalog extracts, oldest first and at most one per run."""
        rows = self.extracts.select("_loaded_at").distinct().collect()
        return sorted(loaded_at for (loaded_at,) in rows)

    @cached_property
    def labelled_customers(self) -> DataFrame:
        return silver.label_customers(
            silver.get_latest_customers(self.bronze_customers)
        )

    @cached_property
    def labelled_products(self) -> DataFrame:
        """The labelled rows of every catalog extract."""
        return silver.label_products(self.extracts)

    @cached_property
    def latest_extract(self) -> DataFrame:
        """The bronze rows of the latest catalog extract."""
        latest_time = max(self.extract_times, default=self.runs[-1].started_at)
        if "bronze_products" in self.pinned or not self.extract_times:
            return self.extracts.filter(col("_loaded_at") == moment(latest_time))
        # The feed has load IDs rather than timestamps, and only a load ID filter prunes files.
        (run,) = (run for run in self.runs if run.started_at == latest_time)
        return self.delivery(run).bronze_products

    @cached_property
    def labelled_catalog(self) -> DataFrame:
        return silver.label_products(self.latest_extract)

    @cached_property
    def newest_order_versions(self) -> DataFrame:
        return silver.get_latest_orders(self.order_versions)

    @cached_property
    def current_orders(self) -> DataFrame:
        return silver.unpack_latest_orders(self.order_versions).selectExpr(
            *silver.UNPACKED_COLUMNS
        )

    @cached_property
    def labelled_orders(self) -> DataFrame:
        return self.label_orders(self.current_orders)

    @cached_property
    def labelled_lines(self) -> DataFrame:
        return silver.label_lines(self.labelled_orders, self.silver_products)

    @cached_property
    def silver_customers(self) -> DataFrame:
        return accepted(self.labelled_customers).selectExpr(*silver.CUSTOMER_COLUMNS)

    @cached_property
    def silver_products(self) -> DataFrame:
        return accepted(self.labelled_catalog).selectExpr(*silver.PRODUCT_COLUMNS)

    @cached_property
    def silver_orders(self) -> DataFrame:
        return accepted(self.labelled_orders).selectExpr(*silver.ORDER_COLUMNS)

    @cached_property
    def silver_order_items(self) -> DataFrame:
        return accepted(self.labelled_lines).selectExpr(*silver.LINE_COLUMNS)

    @cached_property
    def silver_quarantine(self) -> DataFrame:
        return silver.build_quarantine(
            {
                "customer": self.labelled_customers,
                "product": self.labelled_catalog,
                "order": self.labelled_orders,
                "order_item": self.labelled_lines,
            }
        )

    @cached_property
    def products_snapshot(self) -> DataFrame:
        return snapshot.build_from_extracts(self.labelled_products, self.extract_times)

    @cached_property
    def inherited_history(self) -> DataFrame:
        """The product history from a legacy warehouse, kept separate from the snapshot."""
        return snapshot.inherited_history(self.feeds["legacy_product_versions"])

    @cached_property
    def lines_at_inherited_prices(self) -> DataFrame:
        return snapshot.price_by_inherited_history(
            self.silver_order_items, self.inherited_history
        )

    @cached_property
    def dim_customers(self) -> DataFrame:
        return gold.build_customer_dimension(self.silver_customers, self.today)

    @cached_property
    def dim_products(self) -> DataFrame:
        return gold.build_product_dimension(self.products_snapshot)

    @cached_property
    def dim_dates(self) -> DataFrame:
        start_date = self.settings.calendar_start
        end_date = self.settings.calendar_end
        return gold.build_date_dimension(self.spark, start_date, end_date, self.today)

    @cached_property
    def fct_order_items(self) -> DataFrame:
        if "labelled_lines" in self.pinned:
            return gold.build_fact_from_lines(
                self.labelled_lines, self.dim_products, len(self.runs)
            )
        return gold.build_fact_from_orders(
            self.labelled_orders, self.dim_products, len(self.runs)
        )

    @cached_property
    def fct_daily_sales(self) -> DataFrame:
        return gold.aggregate_daily_sales(self.fct_order_items)

    @cached_property
    def dq_layer_reconciliation(self) -> DataFrame:
        counted_tables = {name: self[name] for name in health.COUNTED_TABLES}
        return health.build_layer_reconciliation(
            counted_tables, self.silver_quarantine, self.now
        )
