import pytest
from pyspark.sql.functions import col, spark_partition_id

from assaymill.llm.repeats import MIN_RUN, get_max_count, repeat_rows
from tests.support import to_multiset, create_df, get_executed_plan

SCHEMA = "name string, times bigint"


@pytest.mark.parametrize("most", [0, 3 * MIN_RUN, 10**12])
def test_each_copy_gets_unique_index_regardless_of_max_count(spark, most):
    counts = [None, -2, 0, 1, 3, MIN_RUN, MIN_RUN + 1, 3 * MIN_RUN]
    df = create_df(spark, [(str(count), count) for count in counts], SCHEMA)
    expected = [
        (str(count), count, index) for count in counts for index in range(count or 0)
    ]
    assert to_multiset(repeat_rows(df, col("times"), most, "name")) == to_multiset(
        expected
    )


def test_large_repeat_count_is_balanced_across_partitions(spark):
    df = create_df(spark, [("flood", 4_000_000), ("single", 1)], SCHEMA)
    repeated_df = repeat_rows(df, col("times"), get_max_count(df, "times"), "name")
    partition_sizes = [
        row["count"]
        for row in repeated_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 4_000_001
        and max(partition_sizes) < 1.25 * 4_000_000 / 8
    )


def test_small_repeat_count_avoids_shuffle(spark):
    df = create_df(spark, [("a", 3)], SCHEMA)
    assert "Exchange" not in get_executed_plan(repeat_rows(df, col("times"), 3, "name"))
    assert get_max_count(df.limit(0), "times") == 0
