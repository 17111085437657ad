"""Incremental merges for tables that are too large to rebuild on every run."""

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from assaymill.models import bronze, silver
from assaymill.models.layouts import UNDATED_PARTITION, get_table_layout, period
from assaymill.models.views import CURRENT_ORDERS
from assaymill.operators.merge import merge_into, filter_within_lookback
from assaymill.settings import Settings
from assaymill.sources.store import TableStore


def get_high_water_mark(
    store: TableStore, table: str, time_column: str
) -> datetime | date | None:
    """Return the maximum of ``time_column``, reading only the table's latest dated partition.

    Orders dated after their load time are in the undated partition, so clock skew at the source
    cannot advance the high-water mark and cause subsequent valid orders to be skipped.
    """
    dated_partitions = [
        name for name in store.partitions(table) if name != UNDATED_PARTITION
    ]
    return (
        store.read(table, dated_partitions[-1:]).agg(F.max(time_column)).first()[0]
        if dated_partitions
        else None
    )


def merge_order_versions(
    store: TableStore, versions: DataFrame, settings: Settings, any_order: bool = False
) -> DataFrame:
    """Upsert bronze order rows on their record hash and return the stored table.

    Incoming rows replace matches. For out-of-order loads, ``any_order`` keeps the later load's row.
    """
    # The hash already covers order_id, but data skipping needs an ID range to filter on.
    return merge_into(
        store,
        "bronze_orders",
        versions,
        ["order_id", "_record_hash"],
        get_table_layout("bronze_orders", settings),
        rank=bronze.REPLAY_RANK_COLUMNS if any_order else None,
        homes=[period("order_ts", settings), lit(UNDATED_PARTITION)],
    )


def merge_recent_orders(
    store: TableStore, batch: DataFrame, settings: Settings
) -> DataFrame:
    """Merge the bronze order rows of one load that fall within the lookback window."""
    high_water_mark = get_high_water_mark(store, "bronze_orders", "order_ts")
    recent = filter_within_lookback(
        batch, "order_ts", high_water_mark, settings.bronze_lookback_days
    )
    return merge_order_versions(store, recent, settings)


def merge_current_orders(
    store: TableStore, delivered: DataFrame, settings: Settings
) -> DataFrame:
    """Unpack the order rows of one complete load and upsert the latest version of each order.

    Versions from different loads never tie on load time, so the payload text, which is the
    tiebreaker within a load, does not need to be stored.
    """
    latest_orders = silver.unpack_latest_orders(delivered).selectExpr(
        *silver.UNPACKED_COLUMNS
    )
    layout = get_table_layout(CURRENT_ORDERS, settings)
    rank_columns = ["order_ts", "_loaded_at"]
    return merge_into(
        store, CURRENT_ORDERS, latest_orders, ["order_id"], layout, rank_columns
    )


def merge_recent_lines(
    store: TableStore,
    get_lines_since: Callable[[date | None], DataFrame],
    settings: Settings,
) -> DataFrame:
    """Upsert the fact lines within the lookback window and return the stored fact table.

    ``get_lines_since`` must return at least all lines on or after a date, and may skip older orders.
    Rows are never deleted: a line removed by a correction remains until the next full refresh.
    """
    high_water_mark = get_high_water_mark(store, "fct_order_items", "order_date")
    lookback_days = settings.fact_lookback_days
    candidates = get_lines_since(
        high_water_mark
        and date.fromordinal(max(high_water_mark.toordinal() - lookback_days, 1))
    )
    recent = filter_within_lookback(
        candidates, "order_date", high_water_mark, lookback_days, keep_timeless=False
    )
    # Merge on the two numeric columns behind the surrogate key, as they are much cheaper to search.
    layout = get_table_layout("fct_order_items", settings)
    return merge_into(store, "fct_order_items", recent, silver.LINE_KEY, layout)
