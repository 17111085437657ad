"""Incremental loading: lookback filters and upserts with low write amplification."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, equal_null, isnull, lit, struct

from assaymill.functions.literals import days, moment
from assaymill.operators.dedupe import rank_sort_key
from assaymill.operators.sieve import apply_to_matches, filter_possible_matches
from assaymill.operators.stack import union_by_name
from assaymill.session import fits_broadcast
from assaymill.sources.scratch import materialize, scratch_scope
from assaymill.sources.store import Layout, TableStore

# A partition with this many folders is compacted into one folder on its next write.
MAX_FOLDERS_PER_PARTITION = 8


def is_before_lookback(time_col: str, watermark: Column, lookback_days: int) -> Column:
    """Check if a time is over ``lookback_days`` before ``watermark``; null if either is null."""
    return col(time_col) < watermark - days(lookback_days)


def filter_within_lookback(
    rows: DataFrame,
    time_col: str,
    watermark: datetime | date | None,
    lookback_days: int,
    keep_timeless: bool = True,
) -> DataFrame:
    """Keep rows at most ``lookback_days`` behind ``watermark``, or all rows if it is None.

    Rows with a null time are kept by default, so they are quarantined rather than silently dropped.
    """
    if watermark is None:
        return rows
    is_recent = ~is_before_lookback(time_col, moment(watermark), lookback_days)
    return rows.filter(is_recent | isnull(time_col) if keep_timeless else is_recent)


def match_keys(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Semi or anti join ``rows`` to the keys of ``others`` using null-safe equality."""
    other_keys = others.select(*[col(key).alias(f"_other_{key}") for key in keys])
    return rows.join(
        other_keys, [equal_null(key, f"_other_{key}") for key in keys], how
    )


def anti_join(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``others``, shuffling only possible matches."""
    drop_matches = partial(match_keys, others=others, keys=keys, how="left_anti")
    if fits_broadcast(others.select(*keys)):
        return drop_matches(rows)
    return apply_to_matches(rows, others, keys[0], drop_matches)


def upsert(
    existing: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    matched_keys: DataFrame | None = None,
) -> DataFrame:
    """Replace existing rows whose key is in ``updates`` and insert the rest, without deletes.

    Keys must be unique on each side and are compared null-safely. Columns missing from one side
    are filled with nulls. Pass ``matched_keys``, the keys present on both sides, to avoid
    searching for them.
    """
    return union_by_name(
        [
            anti_join(
                existing, updates if matched_keys is None else matched_keys, keys
            ),
            updates,
        ]
    )


def _select_key_and_rank(
    rows: DataFrame, keys: Sequence[str], rank: Sequence[str], *extra_cols: Column
) -> DataFrame:
    return rows.select(
        struct(*keys).alias("_rival"),
        rank_sort_key(rank).alias("_standing"),
        *extra_cols,
    )


def filter_superseding_updates(
    updates: DataFrame, existing: DataFrame, keys: Sequence[str], rank: Sequence[str]
) -> DataFrame:
    """Keep updates that have a new key or are strictly greater than the existing row by ``rank``."""
    is_stale = (struct(*keys) == col("_rival")) & (
        rank_sort_key(rank) <= col("_standing")
    )
    existing_ranks = _select_key_and_rank(existing, keys, rank)

    def drop_stale(rows: DataFrame) -> DataFrame:
        return rows.join(existing_ranks, is_stale, "left_anti")

    if fits_broadcast(existing_ranks):
        return drop_stale(updates)
    return apply_to_matches(updates, existing, keys[0], drop_stale)


def _stage_updates(
    updates: DataFrame, keys: Sequence[str], layout: Layout
) -> DataFrame:
    """Materialize updates without the derived columns that the layout recomputes on write."""
    derived = {
        name: value for name, value in layout.derived.items() if name not in keys
    }
    staged = materialize(updates.drop(*derived)).withColumns(derived)
    return staged.select(*(f"`{name}`" for name in updates.columns))


def merge_into(
    store: TableStore,
    table: str,
    updates: DataFrame,
    keys: Sequence[str],
    layout: Layout,
    rank: Sequence[str] | None = None,
    homes: Sequence[Column] | None = None,
) -> DataFrame:
    """Idempotently merge ``updates``, one row per key, into a table and return the table.

    New keys are appended to their partitions. A partition is rewritten only if one of its rows is
    replaced or it is due for compaction.

    Args:
        keys: Merge keys. The search for existing rows skips files outside the updates' range of
            the first key.
        rank: If given, an update that is not greater than the existing row by these columns is
            dropped, so the order in which updates arrive does not matter.
        homes: Expressions over an update's columns that give every partition that may contain
            its existing row. If omitted, all partitions are searched.
    """
    version = store.current(table)
    if version is None:
        return store.replace(table, updates, layout)

    with scratch_scope(store.spark):
        updates = _stage_updates(updates, keys, layout)
        min_key, max_key, target_partitions, *search_partitions = updates.agg(
            F.min(keys[0]),
            F.max(keys[0]),
            *map(collect_set, [layout.partition, *(homes or ())]),
        ).first()
        existing = store.read_version(
            version, set().union(*search_partitions) if homes else None
        )
        candidate_rows = existing.filter(
            col(keys[0]).between(min_key, max_key) | isnull(keys[0])
        )
        candidate_rows = filter_possible_matches(candidate_rows, updates, keys[0])
        existing_ranks = _select_key_and_rank(
            candidate_rows, keys, rank or (), layout.partition.alias("_at")
        )
        is_stale = rank_sort_key(rank) <= col("_standing") if rank else lit(False)
        candidate_updates = filter_possible_matches(updates, candidate_rows, keys[0])
        joined = candidate_updates.join(existing_ranks, struct(*keys) == col("_rival"))
        matches = materialize(joined.select(*keys, "_at", is_stale.alias("_holds")))
        has_stale_updates, changed_partitions = matches.selectExpr(
            "bool_or(_holds)", "collect_set(_at) FILTER (WHERE NOT _holds)"
        ).first()
        if has_stale_updates:
            updates = anti_join(updates, matches.filter("_holds"), keys)

        to_compact = [
            name
            for name in target_partitions
            if len(version.folders.get(name, ())) >= MAX_FOLDERS_PER_PARTITION
        ]
        to_rewrite = {*changed_partitions, *to_compact}
        if to_rewrite:
            replaced_keys = matches.filter("NOT _holds")
            updates = upsert(
                store.read_version(version, to_rewrite), updates, keys, replaced_keys
            )
        return store.replace(table, updates, layout, to_rewrite, adding=True)
