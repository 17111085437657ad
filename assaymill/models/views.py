"""Labelled orders and order lines, kept as views rather than materialized tables.

A single new customer or deleted product can change validation results anywhere in the history, so
materializing them would mean rewriting all orders and lines on every load. A view records only its
validation date and input table versions. Its rows do not change until it is republished.
"""

from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from assaymill.functions.literals import create_empty_df
from assaymill.models import silver
from assaymill.models.layouts import filter_partitions_since
from assaymill.operators.gate import accepted
from assaymill.sources.store import TableStore

ORDERS = "labelled_orders"
LINES = "labelled_lines"
CURRENT_ORDERS = "current_orders"
VALIDATION_INPUTS = {
    ORDERS: ("labelled_customers",),
    LINES: (ORDERS, "labelled_catalog"),
}
# The views' input tables, each with the schema of the empty DataFrame used until it is first built.
FALLBACK_INPUT_SCHEMAS = {
    CURRENT_ORDERS: silver.UNPACKED_SCHEMA,
    "labelled_customers": "customer_id bigint, dq_failure_reason string",
    "labelled_catalog": "product_id bigint, dq_failure_reason string",
}


@dataclass(frozen=True)
class GateView:
    """A view's validation parameters: the date, the tolerance and each input table's version."""

    today: str = date.min.isoformat()
    tolerance_days: int = 0
    current_orders: int = 0
    labelled_customers: int = 0
    labelled_catalog: int = 0

    @classmethod
    def published(cls, store: TableStore, name: str) -> "GateView":
        """Load the view ``name`` as last published, or an empty view if never published."""
        return cls(**store.notes(name))

    def read_input(
        self, store: TableStore, table: str, since: date | None = None
    ) -> DataFrame:
        """Read an input table at the version recorded in this view."""
        if not (version_number := getattr(self, table)):
            return create_empty_df(store.spark, FALLBACK_INPUT_SCHEMAS[table])
        version = store.version(table, version_number)
        return store.read_version(
            version, filter_partitions_since(version.folders, since)
        )

    def orders(self, store: TableStore, since: date | None = None) -> DataFrame:
        """Return the labelled orders, pruning partitions that end before ``since``, if given."""
        return silver.label_orders(
            self.read_input(store, CURRENT_ORDERS, since),
            accepted(self.read_input(store, "labelled_customers")),
            date.fromisoformat(self.today),
            self.tolerance_days,
        )

    def catalog(self, store: TableStore) -> DataFrame:
        """Return the valid products that order lines may reference."""
        return accepted(self.read_input(store, "labelled_catalog"))

    def lines(self, store: TableStore) -> DataFrame:
        """Return the labelled order lines."""
        return silver.label_lines(self.orders(store), self.catalog(store))


def publish_orders(store: TableStore, today: date, tolerance_days: int) -> DataFrame:
    """Publish and return a view of the stored orders, validated against the stored customers."""
    input_versions = map(store.latest_number, (CURRENT_ORDERS, "labelled_customers"))
    view = GateView(today.isoformat(), tolerance_days, *input_versions)
    store.publish_empty(ORDERS, **asdict(view))
    return view.orders(store)


def publish_lines(store: TableStore) -> DataFrame:
    """Publish and return the lines of the orders view, validated against the stored catalog."""
    catalog_version = store.latest_number("labelled_catalog")
    view = replace(GateView.published(store, ORDERS), labelled_catalog=catalog_version)
    store.publish_empty(LINES, **asdict(view))
    return view.lines(store)


def read_relation(store: TableStore, name: str) -> DataFrame:
    """Read a stored table or one of the two views."""
    if name not in (ORDERS, LINES):
        return store.read(name)
    view = GateView.published(store, name)
    return view.orders(store) if name == ORDERS else view.lines(store)
