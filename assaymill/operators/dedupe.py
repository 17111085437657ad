"""Deduplication to one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_first,
    desc_nulls_last,
    isnull,
    lit,
    struct,
)

from assaymill.functions.reuse import reusable


@reusable
def _descending_window(
    keys: tuple[str, ...], rank: tuple[str, ...], nulls_win: bool
) -> WindowSpec:
    descending = desc_nulls_first if nulls_win else desc_nulls_last
    return Window.partitionBy(*keys).orderBy(*map(descending, rank))


def rank_sort_key(rank: Sequence[str]) -> Column:
    """Build a sort key that matches the ordering of ``keep_greatest``, with nulls highest."""
    fields = (field for name in rank for field in (isnull(name), col(name)))
    return struct(*(field.alias(f"_{index}") for index, field in enumerate(fields)))


def keep_greatest(
    rows: DataFrame, keys: Sequence[str], rank: Sequence[str], nulls_win: bool = True
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the highest row by the ``rank`` columns, compared in order.

    Null keys form one group. Skewed keys are safe: filtering directly on row number 1 makes Spark
    apply the window group limit before the shuffle too, so each input task emits at most one row
    per key.
    """
    row_number = F.row_number().over(
        _descending_window(tuple(keys), tuple(rank), nulls_win)
    )
    return (
        rows.withColumn("_position", row_number)
        .filter("_position = 1")
        .drop("_position")
    )


def greatest_over_time(
    rows: DataFrame,
    keys: Sequence[str],
    rank: Sequence[str],
    step_col: str,
    num_steps: int,
) -> DataFrame:
    """Return every row that ``keep_greatest`` would keep at some step of an incremental load.

    ``step_col`` holds each row's arrival step, from 0 to ``num_steps - 1``. A returned row ranks
    first for its key from that step until the added ``superseded_in`` (exclusive). Each step is
    deduplicated to one row per key first, so no window holds more than ``num_steps`` rows.
    """
    candidates_df = keep_greatest(rows, [*keys, step_col], rank)
    rank_window = _descending_window(tuple(keys), tuple(rank), nulls_win=True)
    preceding_window = rank_window.rowsBetween(Window.unboundedPreceding, -1)
    superseded_in = coalesce(F.min(step_col).over(preceding_window), lit(num_steps))
    return candidates_df.withColumn("superseded_in", superseded_in).filter(
        col(step_col) < col("superseded_in")
    )
