"""Range-partition rows by day into numbered slices small enough for one task to sort in memory.

Unlike Spark's sample-based range partitioning, the slice ID is a column. Another table can be
co-partitioned by it, and the two can then be joined without a further shuffle.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, expr, isnotnull, sequence

from assaymill.operators.joins import is_narrow_plan
from assaymill.sources.scratch import materialize

SLICE = "_slice"

# Bounds on the target slice weight. It goes below the maximum only to give every core a slice.
MOST_WEIGHT, LEAST_WEIGHT = 750_000, 10_000


@dataclass(frozen=True)
class Slices:
    """Rows that have been assigned a slice ID but not yet repartitioned.

    Attributes:
        rows: The rows with their ``SLICE`` column. They are cheap to read again.
        count: The number of slices.
        spans: The ``_first_day`` and ``_last_day`` of each slice.
    """

    rows: DataFrame
    count: int
    spans: DataFrame

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition any DataFrame that has a ``SLICE`` column into one partition per slice."""
        # Spark does not treat a single partition as co-partitioned and would reshuffle it for a join.
        return rows.repartitionById(max(self.count, 2), SLICE)


def slice_by_day(rows: DataFrame, day: str, weight: Column, spread_by: str) -> Slices:
    """Split rows with a non-null ``day`` into consecutive ranges of about equal total ``weight``.

    Weights must be positive. A day that spans several slices is distributed by a hash of
    ``spread_by``. The running total and the broadcast table have only one row per day.
    """
    rows = rows if is_narrow_plan(rows) else materialize(rows)
    daily_weights = (
        rows.filter(isnotnull(day)).groupBy(day).agg(F.sum(weight).alias("_weight"))
    )
    running_totals = materialize(
        daily_weights.withColumn("_end", F.sum("_weight").over(Window.orderBy(day)))
    )
    total_weight = running_totals.agg(F.max("_end")).first()[0] or 1
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    slice_weight = min(MOST_WEIGHT, max(LEAST_WEIGHT, ceil(total_weight / num_cores)))

    def slice_id_at(offset_from_end: str) -> Column:
        return expr(f"int((_end - 1 - ({offset_from_end})) div {slice_weight})")

    slice_id = slice_id_at(f"pmod(xxhash64(`{spread_by}`), _weight)")
    sliced = (
        rows.join(broadcast(running_totals), day)
        .withColumn(SLICE, slice_id)
        .drop("_weight", "_end")
    )
    day_slices = running_totals.withColumn(
        SLICE, explode(sequence(slice_id_at("_weight - 1"), slice_id_at("0")))
    )
    bounds = F.min(day).alias("_first_day"), F.max(day).alias("_last_day")
    return Slices(
        sliced,
        ceil(total_weight / slice_weight),
        day_slices.groupBy(SLICE).agg(*bounds),
    )
