"""Jobs that build part of the warehouse and return its stored data quality report.

A report has one row per check, with its table, kind, subject, failure count and status.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from assaymill.models.lineage import MODELS, select
from assaymill.plans.warehouse import CheckFilter, Warehouse, every_check
from assaymill.quality.checks import ASSERTION, Check
from assaymill.quality.failures import list_failures
from assaymill.quality.runner import REPORT_TABLE
from assaymill.settings import DEFAULTS, Settings
from assaymill.sources.feeds import Feeds
from assaymill.sources.store import TableStore


def spans_tables(check: Check) -> bool:
    """Return whether a check is a cross-table assertion."""
    return check.kind == ASSERTION


def _build_check_report(
    spark: SparkSession,
    folder: str,
    location: str | None,
    settings: Settings,
    models: Sequence[str],
    check_filter: CheckFilter | None = None,
) -> DataFrame:
    """Build ``models`` and report the selected checks, by default their single-table checks."""

    def default_filter(check: Check) -> bool:
        return check.model in models and not spans_tables(check)

    # Writing bronze orders stores every payload twice, so persist bronze only when it is checked.
    ephemeral_models = select(["bronze"]).difference(models)
    warehouse = Warehouse(TableStore(spark, location), settings)
    feeds = Feeds.open(spark, folder)
    warehouse.build(
        feeds, *models, unstored=ephemeral_models, checks=check_filter or default_filter
    )
    return warehouse.store.read(REPORT_TABLE)


def check_suite_report(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the warehouse, run all checks and report each as pass, warn or error."""
    return _build_check_report(
        spark, folder, location, settings, tuple(MODELS), every_check
    )


def store_check_failures(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run all checks, persist their failing rows and return the stored failures."""
    store = TableStore(spark, location)
    warehouse = Warehouse(store, replace(settings, keep_failures=("*",)))
    results_by_model = warehouse.build(Feeds.open(spark, folder)).verdicts
    return list_failures(store, chain.from_iterable(results_by_model.values()))


def checks_bronze(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check the bronze tables: source defects are warnings and an invalid merge key is an error."""
    models = ("bronze_customers", "bronze_products", "bronze_orders")
    return _build_check_report(spark, folder, location, settings, models)


def checks_silver_masters(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check the constraints on the silver customers and products."""
    return _build_check_report(
        spark, folder, location, settings, ("silver_customers", "silver_products")
    )


def checks_silver_orders(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check the constraints on the silver orders and order lines."""
    return _build_check_report(
        spark, folder, location, settings, ("silver_orders", "silver_order_items")
    )


def checks_dimensions(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check keys, completeness and ranges of the product history and the three dimensions."""
    models = ("products_snapshot", "dim_customers", "dim_products", "dim_dates")
    return _build_check_report(spark, folder, location, settings, models)


def checks_facts(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check grain, foreign keys and measures of the order-line fact and daily sales."""
    return _build_check_report(
        spark, folder, location, settings, ("fct_order_items", "fct_daily_sales")
    )


def checks_health(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check the quarantine and layer reconciliation tables, warning on high rejection rates."""
    models = ("silver_quarantine", "dq_layer_reconciliation")
    return _build_check_report(spark, folder, location, settings, models)


def checks_cross_table(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Assert that totals reconcile, no line is lost or duplicated and rejections are in tolerance."""
    return _build_check_report(
        spark, folder, location, settings, ("silver", "gold"), spans_tables
    )
