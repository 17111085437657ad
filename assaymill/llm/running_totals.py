"""Compute running totals over skewed groups, where one group may contain most of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from assaymill.sources.scratch import materialize


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def exclusive_running_total(
    amount: Column, partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Sum ``amount`` over the preceding rows of a window partition, excluding the current row."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, 0)) - amount


def with_exclusive_running_total(
    df: DataFrame,
    subtotals_df: DataFrame,
    group_by: str,
    order_by: Sequence[str],
    amount: Column,
) -> DataFrame:
    """Add a ``before`` column with the sum of ``amount`` over the preceding rows in each group.

    Each group is ordered by its sub-partition (``lane``) and then by ``order_by``. Sub-partitions
    are sorted independently, so only a group's rows in ``subtotals_df`` (``group_by``, ``lane``,
    ``total``) need to be processed by a single task.
    """
    offset = exclusive_running_total(col("total"), [group_by], ["lane"])
    offsets_df = subtotals_df.select(group_by, "lane", offset.alias("lane_start"))
    running_total = col("lane_start") + exclusive_running_total(
        amount, [group_by, "lane"], order_by
    )
    # Sub-partitions are evenly sized, so if this join needs a shuffle, the window can reuse it.
    joined_df = df.join(materialize(offsets_df), [group_by, "lane"])
    return joined_df.withColumn("before", running_total).drop("lane_start")
