"""Merge-on-read keyed tables for frequent small updates, each costing only the rows it changes.

Changes are appended to a changelog, and readers keep the latest entry per key. Every 8th append
compacts the last 8, every 64th the last 64, and so on. Both the number of rewrites per row and the
number of log segments therefore grow only logarithmically.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from assaymill.operators.dedupe import keep_greatest
from assaymill.operators.merge import match_keys
from assaymill.operators.sieve import filter_possible_matches
from assaymill.operators.stack import union_by_name
from assaymill.sources.store import TableStore, single_partition_layout

FOLD = 8


def changelog_table_name(table: str) -> str:
    """Return the name of the table that stores a keyed table's changelog."""
    return f"{table}__changes"


def read_current(
    store: TableStore, table: str, among: DataFrame | None = None
) -> DataFrame:
    """Read the current rows of a keyed table, optionally restricted to the keys in ``among``.

    Filters on the key are pushed down to the scan.
    """
    changes_df = store.read(changelog_table_name(table))
    keys = store.notes(changelog_table_name(table))["keys"]
    if among is not None:
        changes_df = match_keys(
            filter_possible_matches(changes_df, among, keys[0]),
            among,
            keys,
            "left_semi",
        )
    latest_df = keep_greatest(changes_df, keys, ["_sequence"])
    return latest_df.filter("_present").drop("_sequence", "_present")


def record_changes(
    store: TableStore, table: str, keys: Sequence[str], old: DataFrame, new: DataFrame
) -> None:
    """Upsert ``new`` and delete keys found only in ``old``, atomically and idempotently.

    Both inputs must have at most one row per key. Unless the log is compacted, only keys are
    shuffled. This requires reading ``new`` twice, so it should be materialized.
    """
    log_table = changelog_table_name(table)
    version, compaction_span = store.latest_number(log_table) + 1, 1
    while version % (compaction_span * FOLD) == 0:
        compaction_span *= FOLD
    to_compact = [
        name
        for name in store.partitions(log_table)
        if int(name) > version - compaction_span
    ]

    deleted_df = match_keys(old.select(*keys), new, keys, "left_anti")
    upserts_and_deletes = [
        new.withColumn("_present", lit(True)),
        deleted_df.withColumn("_present", lit(False)),
    ]
    changes_df = union_by_name(upserts_and_deletes).withColumn(
        "_sequence", lit(version).cast("long")
    )
    if to_compact:
        changes_df = keep_greatest(
            union_by_name([changes_df, store.read(log_table, to_compact)]),
            keys,
            ["_sequence"],
        )
    if compaction_span == version:
        changes_df = changes_df.filter("_present")
    store.replace(
        log_table,
        changes_df,
        single_partition_layout(str(version)),
        to_compact,
        notes={"keys": list(keys)},
    )
