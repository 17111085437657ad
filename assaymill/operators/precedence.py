"""Resolve overlapping validity windows: at each instant, the latest to start is effective.

The starts and ends of all windows are numbered in order, which makes a window a range of points.
As in a segment tree, a range is decomposed into at most two aligned cells per level, and a point
looks up its own cell at each level. So n windows cost O(n log n) however much they overlap, and no
key has to be processed in a single task.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from assaymill.functions.literals import constant
from assaymill.operators.joins import lookup_join
from assaymill.sources.scratch import materialize

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
ROW_BITS = 33


def add_row_number(rows: DataFrame, order_col: str, output_col: str) -> DataFrame:
    """Add a global 0-based row number by ``order_col``, collecting one count per partition."""
    sorted_rows = rows.repartitionByRange(order_col).sortWithinPartitions(order_col)
    with_ids = materialize(
        sorted_rows.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, ROW_BITS)
    row_counts = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    offset = constant(list(offsets), "array<bigint>")[partition_id]
    return with_ids.withColumn(output_col, offset + col(output_col) % (1 << ROW_BITS))


def _max_priority_per_cell(ranges: DataFrame, max_level: int) -> DataFrame:
    """Return the highest priority (``claim``) per cell over the ranges ``[low, high)``."""
    return (
        ranges.selectExpr("*", f"explode(sequence(0, {max_level})) AS level")
        .selectExpr(
            "claim",
            "level",
            "-shiftright(-low, level) AS low",
            "shiftright(high, level) AS high",
        )
        .filter("low < high")
        # Emit only the boundary cells; interior cells pair up and are covered one level higher.
        .selectExpr(
            "claim",
            "level",
            "explode(array(if(low % 2 = 1, low, NULL), if(high % 2 = 1, high - 1, NULL))) AS cell",
        )
        .filter("cell IS NOT NULL")
        .groupBy("level", "cell")
        .agg(F.max("claim").alias("claim"))
    )


def resolve_effective_periods(windows: DataFrame, key: str, id_col: str) -> DataFrame:
    """Return each window's maximal effective periods as ``id_col``, ``valid_from``, ``valid_to``.

    A null ``valid_to`` is open-ended. If windows start together, the greater ``id_col`` wins.
    Windows with a null key or without a positive duration are never effective.
    """

    def to_instant(time_col: str) -> Column:
        return struct(
            col(key), isnull(time_col).alias("endless"), col(time_col).alias("time")
        )

    has_duration = expr("valid_to IS NULL OR valid_from < valid_to")
    ranges = windows.filter(isnotnull(key) & has_duration).select(
        id_col,
        to_instant("valid_from").alias("start"),
        to_instant("valid_to").alias("end"),
    )
    instants = ranges.selectExpr("explode(array(start, end)) AS instant").distinct()
    points = add_row_number(instants, "instant", "point")
    for instant_col, bound_col in (("start", "low"), ("end", "high")):
        point_lookup = points.selectExpr(
            f"instant AS {instant_col}", f"point AS {bound_col}"
        )
        ranges = lookup_join(ranges, point_lookup, [instant_col])
    ranges = materialize(
        ranges.select("low", "high", struct("low", id_col).alias("claim"))
    )

    max_level = (ranges.selectExpr("max(high - low)").first()[0] or 1).bit_length() - 1
    probes = points.selectExpr("point", f"explode(sequence(0, {max_level})) AS level")
    probes = probes.withColumn("cell", expr("shiftright(point, level)"))
    # Also emit each point's priority at the next point to detect where the effective window changes.
    transitions = (
        lookup_join(
            probes, _max_priority_per_cell(ranges, max_level), ["level", "cell"]
        )
        .selectExpr(
            "stack(2, point, claim, NULL, point + 1, NULL, claim) AS (point, here, before)"
        )
        .groupBy("point")
        .agg(F.max("here").alias("here"), F.max("before").alias("before"))
        .filter("here IS DISTINCT FROM before")
        .join(points, "point")
        .select("point", col("here")[id_col].alias(id_col), "instant.time")
    )
    transitions = add_row_number(transitions, "point", "turn")
    period_ends = transitions.selectExpr("turn - 1 AS turn", "time AS valid_to")
    periods = transitions.filter(isnotnull(id_col)).join(period_ends, "turn")
    return periods.select(id_col, col("time").alias("valid_from"), "valid_to")
