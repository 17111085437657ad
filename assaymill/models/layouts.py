"""Partition layouts for incrementally updated tables."""

from collections.abc import Iterable
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, substring, translate, when

from assaymill.functions.documents import parse_document
from assaymill.functions.keys import record_hash
from assaymill.models.bronze import ORDER_VERSION_KEY
from assaymill.models.gold import derived_columns
from assaymill.settings import Settings
from assaymill.sources.store import Layout

# The partition for orders with a missing or implausible timestamp.
UNDATED_PARTITION = "undated"

_PERIOD_LENGTH = {
    "year": len("yyyy"),
    "month": len("yyyy-MM"),
    "day": len("yyyy-MM-dd"),
}


def period(time_column: str, settings: Settings) -> Column:
    """Return each row's year, month or day partition name. Names sort chronologically."""
    partition_name = substring(
        col(time_column).cast("string"), 1, _PERIOD_LENGTH[settings.partition_grain]
    )
    return coalesce(partition_name, lit(UNDATED_PARTITION))


def filter_partitions_since(
    partitions: Iterable[str], start_date: date | None
) -> list[str]:
    """Return the partitions that may hold rows on or after ``start_date``, or all if it is None."""
    return [
        name
        for name in partitions
        if not start_date
        or name == UNDATED_PARTITION
        or name >= str(start_date)[: len(name)]
    ]


def get_load_partition_name(loaded_at: datetime) -> str:
    """Return the partition name that ``layout_by_load`` assigns to the rows of one load."""
    return f"{loaded_at:%Y%m%d%H%M%S}" + f"{loaded_at:%f}".rstrip("0")


def layout_by_load() -> Layout:
    """Return a layout with one partition per load, so each run writes only its own batch."""
    partition_name = translate(col("_loaded_at").cast("string"), "-: .", "")
    return Layout("load time", partition_name, rebalance=False)


def layout_by_period(
    time_column: str, settings: Settings, credible: str = "true"
) -> Layout:
    """Return a layout partitioned by ``time_column``.

    Rows failing the ``credible`` predicate share the undated partition, so bad timestamps cannot
    create hundreds of partitions.
    """
    dated_partition = when(expr(credible), period(time_column, settings))
    grain = settings.partition_grain
    return Layout(
        f"{grain} of {time_column}",
        dated_partition.otherwise(UNDATED_PARTITION),
        coarse=grain != "day",
    )


def get_table_layout(table: str, settings: Settings) -> Layout | None:
    """Return the layout of a stored table, or None if the table is always fully overwritten."""
    match table:
        case "bronze_customers" | "bronze_products":
            return layout_by_load()
        case "current_orders":
            return layout_by_period(
                "order_ts", settings, credible="order_ts <= _loaded_at"
            )
        case "bronze_orders":
            derived = {
                "_record_hash": record_hash(*ORDER_VERSION_KEY),
                "payload": parse_document("payload_text"),
            }
            return replace(
                get_table_layout("current_orders", settings), derived=derived
            )
        case "fct_order_items":
            return replace(
                layout_by_period("order_date", settings),
                cluster_by=("order_date", "order_id"),
                derived=derived_columns(),
                period=("order_date", settings.partition_grain),
            )
    return None


def range_partitioned_fact_layout(settings: Settings) -> Layout:
    """Return the layout for ``build_range_partitioned_fact`` rows, which need no shuffle or sort."""
    return replace(get_table_layout("fct_order_items", settings), in_ranges=True)
