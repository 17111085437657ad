"""Jobs that each build a single warehouse table directly from the source feeds in a folder.

Jobs that persist their table write it to ``location`` and return the stored rows. The default
location is a new folder under ``spark.checkpoint.dir``, which lasts until the process exits.
"""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, isnotnull, lit

from assaymill.functions.countries import country_code, normalize_country_text
from assaymill.functions.literals import moment
from assaymill.models import bronze, silver, snapshot
from assaymill.models.incremental import (
    merge_current_orders,
    merge_order_versions,
    merge_recent_lines,
    merge_recent_orders,
)
from assaymill.models.layouts import filter_partitions_since
from assaymill.models.tables import Tables
from assaymill.models.views import CURRENT_ORDERS
from assaymill.operators.gate import FAILURE_REASON_COLUMN
from assaymill.operators.history import to_validity_intervals, extend_history
from assaymill.operators.intervals import (
    find_coverage_gaps,
    join_as_of,
    find_overlapping_pairs,
)
from assaymill.operators.stack import combine_totals_by_key
from assaymill.quality.checks import Expect, Relations
from assaymill.quality.runner import enforce_checks
from assaymill.session import run_in_parallel
from assaymill.settings import DEFAULTS, Settings
from assaymill.sources.feeds import Feeds, open_source
from assaymill.sources.scratch import materialize, scratch_scope
from assaymill.sources.store import TableStore


def bronze_customers(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write every row of the customer feed with types cast and audit columns added."""
    return Tables.open(spark, folder).save(
        "bronze_customers", TableStore(spark, location)
    )


def bronze_products(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write every row of all catalog extracts with types cast and audit columns added."""
    return Tables.open(spark, folder).save(
        "bronze_products", TableStore(spark, location)
    )


def bronze_orders(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write all order versions, deduplicated and with their JSON payloads parsed."""
    stored = Tables.open(spark, folder).save(
        "bronze_orders", TableStore(spark, location)
    )
    return bronze.to_variant_free_orders(stored)


def bronze_orders_incremental(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge each order batch into the bronze table, skipping rows before the lookback window."""
    feeds = Feeds.open(spark, folder)
    store = TableStore(spark, location)
    for run in feeds.runs:
        batch = bronze.orders(feeds.delivered_by([run])["raw_orders"], [run], settings)
        merge_recent_orders(store, batch, settings)
    return bronze.to_variant_free_orders(store.read("bronze_orders"))


def bronze_orders_new_column(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Merge redelivered orders into the bronze table, evolving its schema to add ``store_code``."""
    tables = Tables.open(spark, folder)
    store = TableStore(spark, location)
    tables.save("bronze_orders", store)

    latest_run = tables.runs[-1]
    rerun = replace(latest_run, batch_id=f"{latest_run.batch_id}-redelivery")
    redelivery = tables.feeds["raw_orders_wide"].withColumn(
        "load_id", lit(rerun.load_id)
    )
    versions = bronze.orders(redelivery, [rerun], tables.settings)
    return merge_order_versions(store, versions, tables.settings).select(
        "order_id",
        "customer_id",
        "order_ts",
        "payload_text",
        "store_code",
        (col("_batch_id") == rerun.batch_id).alias("redelivered"),
    )


def int_customers_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each customer, cleaned, with any rejection reason."""
    return Tables.open(spark, folder).labelled_customers


def int_products_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest row per product and extract, cleaned, with any rejection reason."""
    return Tables.open(spark, folder).labelled_products


def int_orders_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each order, unpacked, with any rejection reason."""
    orders = Tables.open(spark, folder).labelled_orders
    return orders.selectExpr(
        *silver.ORDER_COLUMNS, *silver.LOAD_COLUMNS, FAILURE_REASON_COLUMN
    )


def int_order_items_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines of accepted orders, with a rejection reason if a line cannot be priced."""
    lines = Tables.open(spark, folder).labelled_lines
    return lines.selectExpr(
        *silver.LINE_COLUMNS, *silver.LOAD_COLUMNS, FAILURE_REASON_COLUMN
    )


def normalize_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return each country spelling with its code and row count, to reveal gaps in the mapping."""
    spellings = open_source(spark, folder)("raw_customers").groupBy(
        normalize_country_text("country").alias("spelling")
    )
    return spellings.agg(count("*").alias("row_count")).select(
        "spelling", country_code("spelling").alias("country_code"), "row_count"
    )


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a view with one cleaned, current row per accepted customer."""
    return Tables.open(spark, folder).publish_view("silver_customers")


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the accepted products of the latest catalog extract as a view."""
    return Tables.open(spark, folder).publish_view("silver_products")


def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the accepted order headers as a view. Each references a known customer."""
    return Tables.open(spark, folder).publish_view("silver_orders")


def silver_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the accepted order lines as a view. Each has a price in the current catalog."""
    return Tables.open(spark, folder).publish_view("silver_order_items")


def silver_quarantine(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write every rejected record with its rejection reason and the run that loaded it."""
    tables = Tables.open(spark, folder).keep("labelled_orders")
    return tables.save("silver_quarantine", TableStore(spark, location))


def products_snapshot(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Apply unprocessed catalog extracts to the stored product history."""
    tables = Tables.open(spark, folder)
    store = TableStore(spark, location)
    return snapshot.extend_stored_history(
        store, tables.labelled_products, tables.extract_times
    )


def snapshot_onto_history(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write the legacy history extended with the current catalog. Existing defects remain."""
    tables = Tables.open(spark, folder)
    catalog = tables.silver_products.withColumns(
        {"valid_from": moment(tables.now), "valid_to": lit(None).cast("timestamp_ntz")}
    )
    extended_history = extend_history(
        tables.inherited_history,
        catalog,
        "product_id",
        snapshot.TRACKED_COLUMNS,
        tables.now,
    ).selectExpr(
        "product_id",
        "version_id AS legacy_version_id",
        *snapshot.TRACKED_COLUMNS,
        "valid_from",
        "valid_to",
        "action",
    )
    return TableStore(spark, location).replace(
        "continued_product_history", extended_history
    )


def repair_inherited_history(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Resolve overlaps in the legacy history so that price joins do not duplicate order lines.

    Overlapping versions are ranked by latest start, then highest id. The repaired history is
    written after passing an overlap check. Versions that never take effect go to a separate table.
    """
    history = snapshot.inherited_history(
        open_source(spark, folder)("legacy_product_versions")
    )
    resolved = materialize(snapshot.resolve_inherited_overlaps(history))
    store = TableStore(spark, location)
    table_name = "repaired_product_history"
    is_effective = isnotnull("valid_from")

    def find_overlaps(tables: Relations) -> DataFrame:
        return find_overlapping_pairs(
            to_validity_intervals(tables[table_name]), "product_id", "version_id"
        )

    overlap_check = Expect(table_name).assertion("no_overlap", find_overlaps)
    repaired = store.replace(
        table_name, enforce_checks(resolved.filter(is_effective), [overlap_check])
    )
    return repaired.union(
        store.replace("discarded_product_versions", resolved.filter(~is_effective))
    )


def join_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Price order lines from the legacy history. ``match_count`` shows fan-out from overlaps."""
    return Tables.open(spark, folder).lines_at_inherited_prices.select(
        "order_id",
        "line_number",
        "version_id",
        "product_id",
        "order_ts",
        "quantity",
        "unit_price",
        "line_amount",
        count("*")
        .over(Window.partitionBy("order_id", "line_number"))
        .alias("match_count"),
    )


def product_history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return coverage gaps in the legacy history, with unmatched line and unit counts per gap."""
    tables = Tables.open(spark, folder)
    gaps = materialize(
        find_coverage_gaps(
            to_validity_intervals(tables.inherited_history), "product_id"
        )
    )
    lines_in_gaps = join_as_of(
        tables.silver_order_items, gaps, "product_id", "order_ts"
    ).selectExpr(*gaps.columns, "1L AS lost_lines", "quantity AS lost_units")
    return combine_totals_by_key(
        [gaps, lines_in_gaps], gaps.columns
    ).withColumnsRenamed({"valid_from": "gap_from", "valid_to": "gap_to"})


def dim_customers(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write the SCD Type 1 customer dimension."""
    return Tables.open(spark, folder).save("dim_customers", TableStore(spark, location))


def dim_products(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 product dimension, backdated to cover orders before the first run."""
    return Tables.open(spark, folder).save("dim_products", TableStore(spark, location))


def dim_dates(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the date dimension for the configured date range."""
    return Tables.open(spark, folder, settings).save(
        "dim_dates", TableStore(spark, location)
    )


def fct_order_items(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write the order-line fact table, clustered by date and priced as of order time."""
    # Clustering scans its input before sorting, so materialize it to avoid parsing the JSON twice.
    tables = Tables.open(spark, folder).keep("labelled_orders", "dim_products")
    return tables.save("fct_order_items", TableStore(spark, location))


def fct_order_items_incremental(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update the fact table for each run by merging the lines within the lookback window."""
    feeds = Feeds.open(spark, folder)
    store = TableStore(spark, location)

    def build_lines_since(tables: Tables, start_date: date | None) -> DataFrame:
        recent_partitions = filter_partitions_since(
            store.partitions(CURRENT_ORDERS), start_date
        )
        tables.pin(CURRENT_ORDERS, store.read(CURRENT_ORDERS, recent_partitions))
        return tables.fct_order_items

    for run in feeds.runs:
        tables = Tables(feeds.as_of(run), settings)
        merge_orders = partial(
            merge_current_orders, store, tables.delivered_orders, settings
        )
        materialize_master_data = partial(
            tables.keep, "labelled_customers", "dim_products"
        )
        with scratch_scope(spark):
            run_in_parallel(spark, [merge_orders, materialize_master_data])
            merge_recent_lines(store, partial(build_lines_since, tables), settings)
    return store.read("fct_order_items")


def fct_daily_sales(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write daily sales by channel."""
    return Tables.open(spark, folder).save(
        "fct_daily_sales", TableStore(spark, location)
    )


def dq_layer_reconciliation(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write the reconciliation table: row counts per layer, with rejection counts and rates."""
    tables = Tables.open(spark, folder).keep(
        "labelled_orders", "labelled_catalog", "dim_products"
    )
    return tables.save("dq_layer_reconciliation", TableStore(spark, location))
