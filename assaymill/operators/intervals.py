"""Operators on validity intervals ``[valid_from, valid_to)`` with non-null bounds.

All of them avoid quadratic comparisons within a key, so a key may have any number of intervals
and events.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from assaymill.operators.bitmaps import build_bitmap, explode_bitmap
from assaymill.operators.joins import (
    fits_hash_join,
    lookup_join,
    materialize_for_size_estimate,
)
from assaymill.operators.slices import SLICE, Slices
from assaymill.session import fits_broadcast
from assaymill.sources.scratch import materialize

# Up to this many intervals per key, checking an event against each is cheaper than time binning.
FEW_WINDOWS = 48

# Time bins are 2**shift microseconds wide. Each level is 16 times coarser than the one below,
# and a single bin at the coarsest level covers the entire calendar range.
BITS_PER_LEVEL = 4
COARSEST_SHIFT = 60


def _to_epoch_microseconds(time_col: str) -> Column:
    elapsed = col(time_col) - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return (elapsed.cast("decimal(20,6)") * 1_000_000).cast("bigint")


def _cell(microseconds: Column) -> Column:
    return call_function("shiftright", microseconds, col("_shift"))


def _join_by_time_bins(
    events_df: DataFrame, intervals_df: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Join events to candidate intervals by key and time bin, without duplicate pairs.

    Each interval is binned at the finest level whose bins are at least as wide as it is, so it
    spans about two bins, and a bin holds few intervals unless they overlap. Each event probes its
    own bin at every level its key uses. Keys with few intervals use only the coarsest level.
    """
    first_us = _to_epoch_microseconds("valid_from")
    last_us = _to_epoch_microseconds("valid_to") - 1
    level = ceil(log2(last_us - first_us + 1) / BITS_PER_LEVEL)
    shift = least(level * BITS_PER_LEVEL, lit(COARSEST_SHIFT)).cast("int")
    hot_keys_df = materialize(
        intervals_df.groupBy(key)
        .agg(count("*").alias("_windows"), collect_set(shift).alias("_shifts"))
        .filter(col("_windows") > FEW_WINDOWS)
        .drop("_windows")
    )
    binned_df = (
        lookup_join(intervals_df, hot_keys_df, [key], "left")
        .withColumn("_shift", when(isnull("_shifts"), COARSEST_SHIFT).otherwise(shift))
        .withColumn("_cell", explode(sequence(_cell(first_us), _cell(last_us))))
        .drop("_shifts")
    )
    probes_df = (
        lookup_join(events_df, hot_keys_df, [key], "left")
        .withColumn("_shift", explode(coalesce("_shifts", lit([COARSEST_SHIFT]))))
        .withColumn("_cell", _cell(_to_epoch_microseconds(time_col)))
        .drop("_shifts")
    )
    return lookup_join(
        probes_df, materialize(binned_df), [key, "_shift", "_cell"]
    ).drop("_shift", "_cell")


def _join_within_slices(
    events_df: DataFrame,
    intervals_df: DataFrame,
    key: str,
    time_col: str,
    slices: Slices,
) -> DataFrame:
    """Join without shuffling events by replicating intervals to slices that match by key and date."""
    intervals_df = materialize_for_size_estimate(intervals_df)
    if fits_broadcast(intervals_df):
        return lookup_join(events_df, intervals_df, [key])
    slice_bitmap_df = build_bitmap(
        slices.rows.select(key, col(SLICE).cast("bigint")), SLICE, key
    ).drop("_rows")
    replicated_df = (
        explode_bitmap(
            lookup_join(slice_bitmap_df, intervals_df, [key], hashed=True), SLICE
        )
        .withColumn(SLICE, col(SLICE).cast("int"))
        .join(broadcast(slices.spans), SLICE)
        .filter("date(valid_from) <= _last_day AND _first_day <= date(valid_to)")
        .drop("_first_day", "_last_day")
    )
    if fits_hash_join(intervals_df, slices.count):
        return events_df.join(
            slices.deal(replicated_df).hint("shuffle_hash"), [SLICE, key]
        )
    return events_df.join(
        slices.deal(replicated_df), [SLICE, key]
    ).sortWithinPartitions(time_col)


def join_as_of(
    events_df: DataFrame,
    intervals_df: DataFrame,
    key: str,
    time_col: str,
    max_per_key: int | None = None,
    slices: Slices | None = None,
) -> DataFrame:
    """Join each event to every interval of its key where ``valid_from <= time_col < valid_to``.

    Events in a gap are dropped, and events in overlapping intervals produce multiple rows. The
    maximum number of intervals per key determines the join strategy but never affects the result.
    It is computed unless ``max_per_key`` gives an upper bound of at most ``FEW_WINDOWS``.

    Events partitioned into ``slices`` by the date of ``time_col`` keep that partitioning, and stay
    sorted by date if the input was.
    """
    intervals_df = intervals_df.filter(isnotnull(key) & expr("valid_from < valid_to"))
    if max_per_key is None or max_per_key > FEW_WINDOWS:
        max_per_key = (
            intervals_df.groupBy(key).count().agg(F.max("count")).first()[0] or 0
        )
    if max_per_key > FEW_WINDOWS:
        candidates_df = _join_by_time_bins(events_df, intervals_df, key, time_col)
        candidates_df = (
            slices.deal(candidates_df).sortWithinPartitions(time_col)
            if slices
            else candidates_df
        )
    elif slices:
        candidates_df = _join_within_slices(
            events_df, intervals_df, key, time_col, slices
        )
    else:
        candidates_df = lookup_join(events_df, intervals_df, [key], hashed=True)
    return candidates_df.filter(
        f"valid_from <= `{time_col}` AND `{time_col}` < valid_to"
    )


def find_overlapping_pairs(intervals_df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Find pairs of intervals with the same key where each starts strictly before the other ends.

    Each pair is returned once, with the key and both sides' ``id_col``, ``valid_from`` and
    ``valid_to`` prefixed ``a_`` and ``b_``; side a has the smaller ID. In any overlapping pair one
    interval contains the start of the other, so an as-of join on the start times finds all pairs.
    """
    interval = struct(id_col, "valid_from", "valid_to")
    starts_df = intervals_df.select(
        key, col("valid_from").alias("_start"), interval.alias("_inner")
    )
    outer_df = intervals_df.select(
        key, "valid_from", "valid_to", interval.alias("_outer")
    )
    pairs_df = (
        join_as_of(starts_df, outer_df, key, "_start")
        .filter("valid_from < _inner.valid_to")
        .filter(f"valid_from < _start OR _outer.`{id_col}` < _inner.`{id_col}`")
    )
    a = least("_outer", "_inner")
    b = greatest("_outer", "_inner")
    return pairs_df.select(
        key,
        a[id_col].alias(f"a_{id_col}"),
        b[id_col].alias(f"b_{id_col}"),
        a.valid_from.alias("a_valid_from"),
        a.valid_to.alias("a_valid_to"),
        b.valid_from.alias("b_valid_from"),
        b.valid_to.alias("b_valid_to"),
    )


def find_coverage_gaps(intervals_df: DataFrame, key: str) -> DataFrame:
    """Return the maximal uncovered periods between each key's intervals, as intervals.

    A gap ends where an interval starts after the maximum ``valid_to`` of all earlier ones. That
    running maximum is computed within evenly sized range partitions and then propagated across
    them, so a skewed key is never collected in a single task.
    """
    partitioned_df = materialize(
        intervals_df.filter(isnotnull(key) & expr("valid_from < valid_to"))
        .groupBy(key, "valid_from")
        .agg(F.max("valid_to").alias("valid_to"))
        .repartitionByRange(key, "valid_from")
        .withColumn("_block", spark_partition_id())
    )

    def max_preceding_end(partition_cols: list[str], order_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.max("valid_to").over(window.rowsBetween(Window.unboundedPreceding, -1))

    prefix_max_df = (
        partitioned_df.groupBy(key, "_block")
        .agg(F.max("valid_to").alias("valid_to"))
        .select(key, "_block", max_preceding_end([key], "_block").alias("_carried"))
        .filter("_carried IS NOT NULL")
    )
    return (
        partitioned_df.join(prefix_max_df, [key, "_block"], "left")
        .withColumn(
            "_reach",
            greatest("_carried", max_preceding_end([key, "_block"], "valid_from")),
        )
        .filter("_reach < valid_from")
        .select(
            key, col("_reach").alias("valid_from"), col("valid_from").alias("valid_to")
        )
    )
