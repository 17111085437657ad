import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from assaymill.operators.joins import flag_matches, lookup_join, salted_join
from tests.support import (
    to_multiset,
    create_df,
    get_executed_plan,
    count_shuffled_values,
)

ROWS = 30_000
SKEWED_KEY = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 5000 END"


def skewed_rows(spark):
    """Return a DataFrame split equally between identical rows, null keys and evenly distributed keys."""
    return spark.range(ROWS).selectExpr(
        f"{SKEWED_KEY} AS key", "if(id % 3 = 0, 0, id) AS value"
    )


def without_broadcasts(spark, adaptive: bool):
    """Create a session with thresholds low enough to treat the test tables as large and skewed."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.enabled", adaptive)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    return session


def lookup(spark):
    return spark.range(8000).selectExpr("nullif(id div 2, 0) AS key", "id AS found")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = skewed_rows(spark)
    salted_df = salted_join(df, lookup(spark), ["key"], how, ["value"])
    assert to_multiset(salted_df) == to_multiset(df.join(lookup(spark), "key", how))


def test_small_lookup_is_broadcast_without_shuffle(spark):
    plan = get_executed_plan(lookup_join(skewed_rows(spark), lookup(spark), ["key"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(("salt_by", "adaptive"), [(["id"], False), ([], True)])
def test_join_above_broadcast_threshold_balances_hot_and_null_keys_without_materializing(
    spark, salt_by, adaptive
):
    session = without_broadcasts(spark, adaptive)
    df = session.range(0, ROWS, 1, 16).selectExpr(f"{SKEWED_KEY} AS key", "id")
    joined_df = lookup_join(
        df, session.range(5000).toDF("key"), ["key"], "left", salt_by
    )
    partition_stats = (
        joined_df.groupBy(spark_partition_id()).agg(count("*"), F.sum("id")).collect()
    )
    assert "SortMergeJoin" in get_executed_plan(
        joined_df
    ) and f"Range (0, {ROWS}" in get_executed_plan(joined_df)
    assert max(stats[1] for stats in partition_stats) < ROWS / 10


def test_null_key_matches_no_parent(spark):
    df = create_df(spark, [(1,), (2,), (None,)], "id bigint")
    flagged_df = flag_matches(
        df, create_df(spark, [(1,), (None,)], "id bigint"), "id", "known"
    )
    assert to_multiset(flagged_df) == to_multiset(
        [(1, True), (2, False), (None, False)]
    )


def test_skew_join_applies_even_when_grouping_by_join_key(spark):
    session = without_broadcasts(spark, adaptive=True)
    df = session.range(0, ROWS, 1, 16).selectExpr(f"{SKEWED_KEY} AS key", "id")
    totals_df = (
        lookup_join(df, session.range(5000).toDF("key"), ["key"])
        .groupBy("key")
        .sum("id")
    )
    assert len(
        totals_df.collect()
    ) == 5000 and "SortMergeJoin(skew=true)" in get_executed_plan(totals_df)


@pytest.mark.parametrize(("spacing", "shuffled"), [(1, False), (10**12, True)])
def test_large_parent_key_set_is_broadcast_as_bitmap_unless_sparse(
    spark, spacing, shuffled
):
    session = without_broadcasts(spark, adaptive=True)
    keys = [None, -(2**63), 2**63 - 1, *(n * spacing for n in range(-1500, 1500))]
    parent_keys = {key for index, key in enumerate(keys) if index % 7 != 6}
    df = create_df(session, enumerate(keys), "number int, id bigint")
    parents_df = create_df(session, [(key,) for key in parent_keys], "id bigint")
    flagged_df = flag_matches(df, parents_df, "id", "known")
    assert ("number" in count_shuffled_values(flagged_df)) == shuffled
    expected = [
        (key, n, key is not None and key in parent_keys) for n, key in enumerate(keys)
    ]
    assert to_multiset(flagged_df) == to_multiset(expected)


def test_dense_bitmap_may_exceed_low_broadcast_threshold(spark):
    session = without_broadcasts(spark, adaptive=True)
    df = session.range(0, ROWS, 100).selectExpr("id", "-id AS body")
    flagged_df = flag_matches(df, session.range(0, ROWS, 3), "id", "known")
    assert "body" not in count_shuffled_values(flagged_df)
    assert to_multiset(flagged_df) == to_multiset(
        [(key, -key, key % 3 == 0) for key in range(0, ROWS, 100)]
    )


def test_sparse_parent_keys_use_skew_aware_hash_join_without_sort(spark):
    session = without_broadcasts(spark, adaptive=True)
    df = session.range(0, ROWS, 1, 16).selectExpr(f"({SKEWED_KEY}) * 1000 AS key", "id")
    flagged_df = flag_matches(
        df, session.range(0, 5_000_000, 1000).toDF("key"), "key", "known"
    )
    assert sum(row.known for row in flagged_df.collect()) == ROWS * 2 // 3
    assert "ShuffledHashJoin(skew=true)" in get_executed_plan(
        flagged_df
    ) and "Sort" not in get_executed_plan(flagged_df)
