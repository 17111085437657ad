"""SCD Type 2 product history built from catalog extracts.

A change takes effect at its extract's load time. The feed's own ``updated_at`` is ignored because
it misses some edits and can also change when the data has not.
"""

from collections.abc import Iterable, Sequence
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    min_by,
    regexp_replace,
    struct,
)

from assaymill.functions.keys import surrogate_key
from assaymill.functions.literals import moment
from assaymill.functions.money import line_amount, percentage
from assaymill.functions.parsing import to_whole_number
from assaymill.operators.gate import FAILURE_REASON_COLUMN, accepted
from assaymill.operators.history import (
    to_validity_intervals,
    extend_history,
    build_versions_from_extracts,
)
from assaymill.operators.intervals import join_as_of
from assaymill.operators.precedence import resolve_effective_periods
from assaymill.sources.scratch import materialize
from assaymill.sources.store import Layout, TableStore

SNAPSHOT_TABLE = "products_snapshot"
TRACKED_COLUMNS = ("product_name", "category", "unit_price")
OPEN_PARTITION = "open"


def _build_product_versions(
    labelled_products: DataFrame, extract_times: Sequence[datetime]
) -> DataFrame:
    extracts = accepted(labelled_products)
    return build_versions_from_extracts(
        extracts, "product_id", TRACKED_COLUMNS, "_loaded_at", extract_times
    )


def _as_snapshot(history: DataFrame) -> DataFrame:
    return history.select(
        "product_id",
        *TRACKED_COLUMNS,
        surrogate_key("product_id", "valid_from").alias("scd_id"),
        col("valid_from").alias("scd_valid_from"),
        col("valid_to").alias("scd_valid_to"),
    )


def as_history(snapshot: DataFrame) -> DataFrame:
    """Return the snapshot with the column names that the history operators expect."""
    return snapshot.selectExpr(
        "product_id",
        *TRACKED_COLUMNS,
        "scd_valid_from AS valid_from",
        "scd_valid_to AS valid_to",
    )


def build_from_extracts(
    labelled_products: DataFrame, extract_times: Sequence[datetime]
) -> DataFrame:
    """Build the full product history from the extracts loaded at ``extract_times``."""
    return _as_snapshot(_build_product_versions(labelled_products, extract_times))


def get_recorded_extract_times(
    store: TableStore, state: Literal["applied", "withdrawn"]
) -> list[datetime]:
    """Return the load times of the applied or withdrawn extracts from the snapshot metadata."""
    return [
        datetime.fromisoformat(time)
        for time in store.notes(SNAPSHOT_TABLE).get(state, ())
    ]


def save(
    store: TableStore,
    versions: DataFrame,
    applied: Iterable[datetime],
    withdrawn: Iterable[datetime] = (),
    overwrite_partitions: Sequence[str] | None = None,
) -> DataFrame:
    """Write the versions and record the applied and withdrawn extracts in the same commit.

    Closed versions are partitioned by end time so that later extracts do not rewrite them.
    """
    closed_at = regexp_replace(col("scd_valid_to").cast("string"), r"\D", "")
    layout = Layout("closing time", coalesce(closed_at, lit(OPEN_PARTITION)))
    metadata = {
        "applied": sorted(map(str, applied)),
        "withdrawn": sorted(map(str, withdrawn)),
    }
    return store.replace(
        SNAPSHOT_TABLE, versions, layout, overwrite_partitions, notes=metadata
    )


def extend_stored_history(
    store: TableStore, labelled_products: DataFrame, extract_times: Sequence[datetime]
) -> DataFrame:
    """Apply the extracts loaded at ``extract_times`` and return the full stored history.

    Extracts that are already applied or withdrawn are skipped. A pending extract older than the
    last applied one raises ``ValueError``, since the history can only be extended forward in time.
    """
    if not store.exists(SNAPSHOT_TABLE):
        return save(
            store, build_from_extracts(labelled_products, extract_times), extract_times
        )

    applied = get_recorded_extract_times(store, "applied")
    withdrawn = get_recorded_extract_times(store, "withdrawn")
    pending = sorted(set(extract_times).difference(applied, withdrawn))
    if not pending:
        return store.read(SNAPSHOT_TABLE)
    if applied and pending[0] < applied[-1]:
        raise ValueError(
            f"the extract of {pending[0]} came after that of {applied[-1]} was applied"
        )

    is_pending = col("_loaded_at").isin(*map(moment, pending))
    new_versions = _build_product_versions(
        labelled_products.filter(is_pending), pending
    )
    open_versions = as_history(store.read(SNAPSHOT_TABLE, [OPEN_PARTITION]))
    extended_history = extend_history(
        open_versions, new_versions, "product_id", TRACKED_COLUMNS, pending[0]
    )
    return save(
        store,
        _as_snapshot(extended_history),
        applied + pending,
        withdrawn,
        [OPEN_PARTITION],
    )


def find_high_rejection_extracts(
    labelled_products: DataFrame, max_pct: float
) -> list[datetime]:
    """Return the load times of the extracts whose rejection rate exceeds ``max_pct`` percent."""
    rate = percentage(count(FAILURE_REASON_COLUMN), count("*")).alias("rate")
    rates = labelled_products.groupBy("_loaded_at").agg(rate)
    return sorted(time for time, _ in rates.filter(col("rate") > max_pct).collect())


def changes(snapshot: DataFrame) -> DataFrame:
    """Return a change log with one row per new, changed, removed or returned product per extract."""
    product_window = Window.partitionBy("product_id").orderBy("valid_from")
    versions = as_history(snapshot).select(
        "*",
        struct(*TRACKED_COLUMNS).alias("version"),
        lag(struct(*TRACKED_COLUMNS)).over(product_window).alias("previous"),
        lag("valid_to").over(product_window).alias("previous_end"),
        lead("valid_from").over(product_window).alias("next_start"),
    )
    start_event = (
        "valid_from, CASE WHEN previous_end = valid_from THEN 'changed'"
        " WHEN previous_end IS NULL THEN 'new' ELSE 'returned' END,"
        " if(previous_end = valid_from, previous, NULL), version"
    )
    removal_event = "nullif(valid_to, next_start), 'removed', version, NULL"
    events = versions.selectExpr(
        "product_id",
        f"stack(2, {start_event}, {removal_event}) AS (changed_at, change_kind, old, new)",
    )
    differences = ", ".join(
        f"if(old.{name} != new.{name}, '{name}', NULL)" for name in TRACKED_COLUMNS
    )
    return events.filter("changed_at IS NOT NULL").selectExpr(
        "product_id",
        "changed_at",
        "change_kind",
        f"nullif(concat_ws('+', {differences}), '') AS changed_columns",
        "old.unit_price AS old_price",
        "new.unit_price AS new_price",
    )


def inherited_history(legacy_product_versions: DataFrame) -> DataFrame:
    """Return the product history from the legacy warehouse, with product ids cast to integers."""
    return legacy_product_versions.withColumn(
        "product_id", to_whole_number("product_id")
    )


def price_by_inherited_history(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Price order lines with a point-in-time join, returning one row per matching legacy version.

    Unlike in the snapshot, a product may have any number of versions here, and they may overlap.
    """
    earliest_versions = (
        history.groupBy("product_id")
        .agg(
            min_by("version_id", struct("valid_from", "version_id")).alias("version_id")
        )
        .select("version_id", lit(True).alias("is_earliest"))
    )
    intervals = to_validity_intervals(
        history.join(earliest_versions, "version_id", "left"), col("is_earliest")
    )
    prices = intervals.select(
        "product_id", "version_id", "unit_price", "valid_from", "valid_to"
    )
    matched = join_as_of(lines, materialize(prices), "product_id", "order_ts")
    return matched.withColumn("line_amount", line_amount("quantity", "unit_price"))


def resolve_inherited_overlaps(history: DataFrame) -> DataFrame:
    """Trim each product's overlapping legacy versions, giving precedence to the latest start.

    ``action`` is ``kept`` or ``trimmed``. A version that never takes effect has null validity
    bounds, and its action gives the reason: ``unreadable_id``, ``empty_window`` or ``superseded``.
    """
    effective_periods = resolve_effective_periods(history, "product_id", "version_id")
    effective_periods = effective_periods.selectExpr(
        "version_id", "valid_from AS won_from", "valid_to AS won_to"
    )
    return history.join(effective_periods, "version_id", "left").selectExpr(
        "version_id",
        "product_id",
        *TRACKED_COLUMNS,
        "won_from AS valid_from",
        "won_to AS valid_to",
        "CASE WHEN won_from = valid_from AND won_to <=> valid_to THEN 'kept'"
        " WHEN won_from IS NOT NULL THEN 'trimmed' WHEN product_id IS NULL THEN 'unreadable_id'"
        " WHEN valid_to <= valid_from THEN 'empty_window' ELSE 'superseded' END AS action",
    )
