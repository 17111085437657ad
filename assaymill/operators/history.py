"""SCD Type 2 history: one row per version, valid from ``valid_from`` until ``valid_to``.

A null ``valid_to`` means that the version is still open.
"""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lag, lit, max_by, struct, when

from assaymill.functions.literals import TIMESTAMP_TYPE, lookup_literal, moment
from assaymill.operators.joins import lookup_join
from assaymill.operators.stack import union_by_name

# Sentinel timestamps for unbounded intervals, so that range joins need no null checks.
BEGINNING_OF_TIME = datetime(1900, 1, 1)
END_OF_TIME = datetime(9999, 12, 31)


def build_versions_from_extracts(
    extracts_df: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    time_col: str,
    extract_times: Sequence[datetime],
) -> DataFrame:
    """Build SCD Type 2 versions from any number of full extracts in a single pass.

    ``extracts_df`` must have at most one row per key and ``time_col``, which bounds the window
    sizes. ``extract_times`` lists all extracts in order, including those with no valid rows. A
    version stays open while consecutive extracts contain its key with unchanged ``tracked_cols``.
    """
    records_df = extracts_df.select(
        key,
        struct(*tracked_cols).alias("_values"),
        col(time_col).alias("valid_from"),
        lookup_literal(
            time_col, dict(pairwise(extract_times)), TIMESTAMP_TYPE, TIMESTAMP_TYPE
        ).alias("_next_extract"),
    )
    key_window = Window.partitionBy(key).orderBy("valid_from")
    is_same_version = (lag("_next_extract").over(key_window) == col("valid_from")) & (
        lag("_values").over(key_window) == col("_values")
    )
    version_start = when(is_same_version, None).otherwise(col("valid_from"))
    return (
        records_df.withColumn("_opens_at", version_start)
        .withColumn("_opened_at", F.max("_opens_at").over(key_window))
        .groupBy(
            key,
            *[col("_values")[name].alias(name) for name in tracked_cols],
            "_opened_at"
        )
        .agg(max_by("_next_extract", "valid_from").alias("valid_to"))
        .withColumnRenamed("_opened_at", "valid_from")
    )


def extend_history(
    history_df: DataFrame,
    updates_df: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    cutoff: datetime,
) -> DataFrame:
    """Merge ``updates_df``, which holds all versions from ``cutoff`` onwards, into a history.

    An open version whose key and values are unchanged at ``cutoff`` takes the ``valid_to`` of the
    matching update. Any other open version is closed at ``cutoff``, which handles both changes and
    deletes. Closed versions never change. Adds an ``action`` column with the value ``kept``,
    ``closed`` or ``opened``.
    """
    signature = struct(key, *tracked_cols)
    successors_df = updates_df.filter(col("valid_from") == moment(cutoff)).select(
        signature.alias("_signature"), struct("valid_to").alias("_successor")
    )
    current_df = history_df.filter("valid_to IS NULL").withColumn(
        "_signature", signature
    )
    valid_to = when(isnull("_successor"), moment(cutoff)).otherwise(
        col("_successor.valid_to")
    )
    reconciled_df = (
        lookup_join(current_df, successors_df, ["_signature"], "left")
        .withColumn("valid_to", valid_to)
        .withColumn("action", when(isnull("valid_to"), "kept").otherwise("closed"))
    )
    current_keys_df = current_df.select(
        "_signature", moment(cutoff).alias("valid_from")
    ).distinct()
    inserts_df = (
        updates_df.withColumn("_signature", signature)
        .join(current_keys_df, ["_signature", "valid_from"], "left_anti")
        .withColumn("action", lit("opened"))
    )
    already_closed_df = history_df.filter("valid_to IS NOT NULL").withColumn(
        "action", lit("kept")
    )
    return union_by_name([already_closed_df, reconciled_df, inserts_df]).drop(
        "_signature", "_successor"
    )


def to_validity_intervals(
    history_df: DataFrame, backdate: Column | None = None
) -> DataFrame:
    """Prepare a history for as-of joins: open versions get ``END_OF_TIME`` and ``is_current``.

    Versions matching ``backdate``, usually the earliest per key, start at ``BEGINNING_OF_TIME`` so
    that they also cover events from before the key was first seen.
    """
    valid_from = col("valid_from")
    if backdate is not None:
        valid_from = when(backdate, moment(BEGINNING_OF_TIME)).otherwise(valid_from)
    return history_df.withColumns(
        {
            "valid_from": valid_from,
            "valid_to": coalesce("valid_to", moment(END_OF_TIME)),
            "is_current": isnull("valid_to"),
        }
    )
