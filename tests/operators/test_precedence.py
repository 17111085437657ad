import random
from datetime import datetime, timedelta
from itertools import groupby, pairwise

from assaymill.operators.precedence import resolve_effective_periods
from tests.support import to_multiset, create_df

SCHEMA = "id bigint, key bigint, valid_from timestamp_ntz, valid_to timestamp_ntz"


def hour(offset):
    return None if offset is None else datetime(2024, 1, 1) + timedelta(hours=offset)


def collect_effective_periods(spark, windows):
    windows_df = create_df(
        spark,
        [(n, key, hour(start), hour(end)) for n, key, start, end in windows],
        SCHEMA,
    )
    return to_multiset(resolve_effective_periods(windows_df, "key", "id"))


def test_outer_window_resumes_after_nested_window_ends(spark):
    windows = [
        (1, 7, 0, None),
        (2, 7, 3, 5),
        (3, 7, 3, 4),
        (4, 7, 9, 9),
        (5, None, 0, 1),
    ]
    expected = [(1, 0, 3), (3, 3, 4), (2, 4, 5), (1, 5, None)]
    assert collect_effective_periods(spark, windows) == to_multiset(
        (n, hour(start), hour(end)) for n, start, end in expected
    )
    assert collect_effective_periods(spark, []) == to_multiset([])


def test_heavily_overlapping_windows_match_hourly_brute_force_reference(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    rng, windows, expected = random.Random(0), [], []
    for window_id in range(900):
        start = rng.randrange(500)
        length = rng.choice([-1, 1, 1, 2, 3, 5, 60, 300, None])
        windows.append(
            (window_id, rng.choice([0, 0, 0, 1, 2]), start, length and start + length)
        )
    for key in range(3):

        def get_effective_window(as_of):
            started_windows = [
                (a, n, b)
                for n, window_key, a, b in windows
                if window_key == key and a <= as_of
            ]
            return max(
                ((a, n) for a, n, b in started_windows if b is None or as_of < b),
                default=None,
            )

        transitions = [
            (window, next(hours))
            for window, hours in groupby(range(900), get_effective_window)
        ] + [(None, None)]
        expected += [
            (window[1], hour(a), hour(b))
            for (window, a), (_, b) in pairwise(transitions)
            if window
        ]
    assert collect_effective_periods(session, windows) == to_multiset(expected)
