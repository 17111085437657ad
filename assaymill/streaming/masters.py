"""Streaming jobs for customers and the catalog. ``tables`` supplies the run log and settings."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from assaymill.models import bronze, gold, silver, snapshot
from assaymill.models.tables import Tables
from assaymill.operators.gate import accepted, filter_rejected
from assaymill.sources.store import TableStore
from assaymill.streaming.batches import (
    upsert_latest,
    make_keyed_updater,
    for_each_batch,
)

QUARANTINED_CUSTOMERS = "customer_quarantine"


def track_customers(
    stream: DataFrame, tables: Tables, store: TableStore
) -> DataStreamWriter:
    """Apply the customer change feed to ``dim_customers`` and the quarantine table.

    Rejected versions are stored too, so an older valid row that arrives late cannot restore a
    customer whose latest row was rejected.
    """

    def build_dimension(latest_df: DataFrame) -> DataFrame:
        return gold.build_customer_dimension(
            accepted(silver.label_customers(latest_df)), tables.today
        )

    outputs = {
        "dim_customers": build_dimension,
        QUARANTINED_CUSTOMERS: lambda latest_df: filter_rejected(
            silver.label_customers(latest_df)
        ),
    }
    update_outputs = make_keyed_updater(store, "customer_id", outputs)

    def process_batch(batch_df: DataFrame) -> None:
        latest_df = silver.get_latest_customers(
            bronze.customers(batch_df, tables.runs, tables.settings)
        )
        rank_columns = silver.CUSTOMER_RANK_COLUMNS
        upsert_latest(
            store,
            "customer_versions",
            latest_df,
            "customer_id",
            rank_columns,
            update_outputs,
        )

    return for_each_batch(stream, store, "track_customers", process_batch)


def track_catalog(
    stream: DataFrame, tables: Tables, store: TableStore
) -> DataStreamWriter:
    """Apply each catalog extract to ``products_snapshot``, effective at the extract's load time.

    A product missing from an extract is treated as deleted. Extracts must therefore arrive complete
    and in order: move each into place as one directory, and do not limit the files per batch.
    """

    def process_batch(batch_df: DataFrame) -> None:
        batch_tables = Tables(
            tables.feeds.with_tables(raw_products=batch_df), tables.settings
        )
        snapshot.extend_stored_history(
            store, batch_tables.labelled_products, batch_tables.extract_times
        )

    return for_each_batch(stream, store, "track_catalog", process_batch)
