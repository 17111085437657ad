"""Bronze layer: typed feeds with audit columns. No validation runs here; invalid rows are kept."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from assaymill.functions.documents import parse_document
from assaymill.functions.keys import record_hash
from assaymill.functions.literals import TIMESTAMP_TYPE, lookup_literal
from assaymill.functions.parsing import to_day, to_price, to_time, to_whole_number
from assaymill.operators.dedupe import keep_greatest
from assaymill.operators.sieve import apply_to_matches, find_duplicate_values
from assaymill.settings import Settings
from assaymill.sources.feeds import FEED_COLUMNS, Run

# Deduplication key: order rows that match on these columns are replays of the same version.
ORDER_VERSION_KEY = ("order_id", "order_ts", "payload_text")
# Among replays of a version, the row that ranks highest on these columns is kept.
REPLAY_RANK_COLUMNS = ("_loaded_at", "customer_id")


def load_start_time(runs: Sequence[Run]) -> Column:
    """Look up each row's run start time. A ``load_id`` missing from the run log fails the job."""
    started_at = lookup_literal(
        "load_id",
        {run.load_id: run.started_at for run in runs},
        "bigint",
        TIMESTAMP_TYPE,
    )
    unknown_load_error = expr(
        "raise_error(concat('the run log has no load ', load_id))"
    )
    return coalesce(started_at, unknown_load_error)


def add_audit_columns(
    df: DataFrame, runs: Sequence[Run], settings: Settings
) -> DataFrame:
    """Replace ``load_id`` with the audit columns that trace a row to its feed and run."""
    batch_ids = {run.load_id: run.batch_id for run in runs}
    return df.withColumns(
        {
            "_source_system": lit(settings.source_system),
            "_loaded_at": load_start_time(runs),
            "_batch_id": lookup_literal("load_id", batch_ids, "bigint", "string"),
        }
    ).drop("load_id")


def cast_customers(raw: DataFrame) -> DataFrame:
    """Cast the ID, signup date and update timestamp of raw customer rows."""
    return raw.withColumns(
        {
            "customer_id": to_whole_number("customer_id"),
            "signup_date": to_day("signup_date"),
            "updated_at": to_time("updated_at"),
        }
    ).withColumnRenamed("updated_at", "source_updated_at")


def cast_products(raw: DataFrame) -> DataFrame:
    """Cast the ID, price and update timestamp of raw catalog rows."""
    return raw.withColumns(
        {
            "product_id": to_whole_number("product_id"),
            "unit_price": to_price("unit_price"),
            "updated_at": to_time("updated_at"),
        }
    ).withColumnRenamed("updated_at", "source_updated_at")


def cast_orders(raw: DataFrame) -> DataFrame:
    """Cast the IDs and timestamp of raw order rows. Extra feed columns pass through."""
    return raw.withColumns(
        {
            "order_id": to_whole_number("order_id"),
            "customer_id": to_whole_number("customer_id"),
            "order_ts": to_time("order_ts"),
        }
    ).withColumnRenamed("payload", "payload_text")


def with_payload(orders: DataFrame) -> DataFrame:
    """Parse ``payload_text`` into ``payload`` (null if malformed), unless that column exists."""
    if "payload" in orders.columns:
        return orders
    return orders.withColumn("payload", parse_document("payload_text"))


def customers(raw: DataFrame, runs: Sequence[Run], settings: Settings) -> DataFrame:
    """Build bronze customers, keeping every ingested row."""
    row_hash = record_hash("customer_id", "source_updated_at")
    return add_audit_columns(
        cast_customers(raw).withColumn("_record_hash", row_hash), runs, settings
    )


def products(raw: DataFrame, runs: Sequence[Run], settings: Settings) -> DataFrame:
    """Build bronze products, keeping every row of every catalog extract."""
    row_hash = record_hash("product_id", "source_updated_at")
    return add_audit_columns(
        cast_products(raw).withColumn("_record_hash", row_hash), runs, settings
    )


def orders(raw: DataFrame, runs: Sequence[Run], settings: Settings) -> DataFrame:
    """Build bronze orders: one row per order version, with both the raw and the parsed payload.

    Columns added by schema drift are kept and act as final tiebreakers when deduplicating replays.
    """
    extra_columns = [
        name
        for name in raw.columns
        if name not in (*FEED_COLUMNS["raw_orders"], "load_id")
    ]
    typed = cast_orders(raw).withColumn("_record_hash", record_hash(*ORDER_VERSION_KEY))
    ingested = add_audit_columns(typed, runs, settings)
    # The hash already covers order_ts, but keying on it lets time filters push below the shuffle.
    deduplicate = partial(
        keep_greatest,
        keys=["order_ts", "_record_hash"],
        rank=[*REPLAY_RANK_COLUMNS, *extra_columns],
    )
    versions = apply_to_matches(
        ingested, find_duplicate_values(ingested, "order_id"), "order_id", deduplicate
    )
    return with_payload(versions)


def to_variant_free_orders(bronze_orders: DataFrame) -> DataFrame:
    """Project bronze orders for tools without VARIANT, replacing the payload with ``payload_ok``."""
    return bronze_orders.selectExpr(
        "order_id",
        "customer_id",
        "order_ts",
        "payload_text",
        "payload IS NOT NULL AS payload_ok",
        "_record_hash",
        "_source_system",
        "_loaded_at",
        "_batch_id",
    )
