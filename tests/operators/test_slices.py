from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from assaymill.operators import intervals, slices
from assaymill.operators.slices import SLICE, slice_by_day
from tests.support import to_multiset


@pytest.fixture
def sliced(spark, monkeypatch):
    """Slice 20 days of events by date, with half of the events skewed to a single day."""
    monkeypatch.setattr(slices, "MOST_WEIGHT", 100)
    offset_expr = "make_dt_interval(0, int(if(id % 2 = 0, 240, id % 480)))"
    events_df = spark.range(1000).selectExpr(
        "id",
        "id % 7 AS key",
        f"TIMESTAMP_NTZ '2024-03-01' + {offset_expr} AS at",
        "date(at) AS day",
    )
    return slice_by_day(events_df, "day", lit(1), "id")


def test_slices_cover_consecutive_date_ranges_and_split_skewed_day(sliced):
    by_partition = sliced.deal(sliced.rows).groupBy(spark_partition_id())
    partition_stats = sorted(
        by_partition.agg(F.min("day"), F.max("day"), count("*")).collect()
    )
    assert (
        len(partition_stats) == 10 and max(stats[3] for stats in partition_stats) < 150
    )
    assert sum(stats[3] for stats in partition_stats) == 1000 and partition_stats[0][
        1
    ] == date(2024, 3, 1)
    assert all(earlier[2] <= later[1] for earlier, later in pairwise(partition_stats))


@pytest.mark.parametrize("few", [1, intervals.FEW_WINDOWS])
def test_sliced_as_of_join_matches_range_join_and_preserves_partitioning(
    spark, sliced, no_broadcasts, monkeypatch, few
):
    windows_df = spark.range(60).selectExpr(
        "id % 6 AS key",
        "TIMESTAMP_NTZ '2024-03-01' + make_dt_interval(0, int(id * 8)) AS valid_from",
        "valid_from + make_dt_interval(0, int(30 + id % 5 * 10)) AS valid_to",
    )
    expected_df = sliced.rows.join(windows_df, "key").filter(
        "valid_from <= at AND at < valid_to"
    )
    monkeypatch.setattr(intervals, "FEW_WINDOWS", few)
    joined_df = intervals.join_as_of(
        sliced.deal(sliced.rows), windows_df, "key", "at", slices=sliced
    )
    actual_df = joined_df.select("id", "valid_from", spark_partition_id())
    assert to_multiset(actual_df) == to_multiset(
        expected_df.select("id", "valid_from", SLICE)
    )
