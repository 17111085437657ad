import random
import re

from assaymill.operators.dedupe import greatest_over_time, keep_greatest
from tests.support import to_multiset, create_df, get_executed_plan

SCHEMA = "id bigint, time int, name string"


def test_nulls_rank_highest_by_default_and_null_keys_form_one_group(spark):
    df = create_df(
        spark, [(1, 5, "a"), (1, None, "b"), (None, 1, "c"), (None, 2, "d")], SCHEMA
    )
    assert to_multiset(keep_greatest(df, ["id"], ["time"])) == to_multiset(
        [(1, None, "b"), (None, 2, "d")]
    )
    nulls_last_df = keep_greatest(df, ["id"], ["time"], nulls_win=False)
    assert to_multiset(nulls_last_df) == to_multiset([(1, 5, "a"), (None, 2, "d")])


def test_later_columns_break_ties_in_code_point_order(spark):
    df = create_df(
        spark, [(1, 1, name) for name in ("Z", "a", "～", "🎁", "🎁")], SCHEMA
    )
    assert to_multiset(keep_greatest(df, ["id"], ["time", "name"])) == to_multiset(
        [(1, 1, "🎁")]
    )


def test_hot_key_is_partially_deduplicated_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).selectExpr("id % 2 AS key", "id")
    plan = get_executed_plan(keep_greatest(df, ["key"], ["id"]))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_greatest_over_time_matches_full_recompute_at_each_step(spark):
    rng, num_steps = random.Random(1), 6
    rows = [
        (rng.randrange(40), rng.randrange(9), rng.randrange(num_steps))
        for _ in range(200)
    ]
    versions_df = create_df(spark, rows, "id int, time int, step int")
    spans = greatest_over_time(
        versions_df, ["id"], ["time", "step"], "step", num_steps
    ).collect()
    for step in range(num_steps):
        expected_by_key = {row[0]: row for row in sorted(rows) if row[2] <= step}
        actual = [span[:3] for span in spans if span.step <= step < span.superseded_in]
        assert to_multiset(actual) == to_multiset(expected_by_key.values())
