import random
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from assaymill.operators.history import BEGINNING_OF_TIME, END_OF_TIME
from assaymill.operators.intervals import (
    FEW_WINDOWS,
    find_coverage_gaps,
    join_as_of,
    find_overlapping_pairs,
)
from tests.support import to_multiset, create_df

WINDOW_SCHEMA = (
    "key bigint, id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz"
)
ORIGIN = datetime(2024, 3, 9)
UNITS = [timedelta(microseconds=1), timedelta(hours=1), timedelta(days=40)]


def make_edge_case_windows(num_hot_key_windows: int) -> list[tuple]:
    """Generate overlapping, adjacent, duplicate, empty and reversed windows of widely varying lengths."""
    rng = random.Random(num_hot_key_windows)
    spans = [(2, BEGINNING_OF_TIME, ORIGIN), (1, ORIGIN + 150 * UNITS[2], END_OF_TIME)]
    for key in [1] * num_hot_key_windows + [2, 3, 4, None] * 6:
        unit = rng.choice(UNITS)
        start = ORIGIN + rng.randrange(-20, 200) * unit
        spans += [(key, start, start + rng.randrange(-2, 9) * unit)] * rng.choice(
            [1, 1, 1, 2]
        )
    rng.shuffle(spans)
    return [
        (key, window_id, start, end)
        for window_id, (key, start, end) in enumerate(spans)
    ]


@pytest.fixture(params=[FEW_WINDOWS // 3, FEW_WINDOWS * 6], ids=["few", "crowded"])
def windows(request):
    return make_edge_case_windows(request.param)


def test_as_of_join_matches_brute_force_reference(spark, windows):
    events = [
        (key, boundary + offset * UNITS[0])
        for key, _, start, end in windows
        for boundary in (start, end)
        for offset in (-1, 0)
    ] + [(9, ORIGIN), (1, None)]
    expected = [
        (key, event_time, window_id)
        for key, event_time in events
        for window_key, window_id, start, end in windows
        if key is not None
        and key == window_key
        and event_time
        and start <= event_time < end
    ]
    joined_df = join_as_of(
        create_df(spark, events, "key bigint, at timestamp_ntz"),
        create_df(spark, windows, WINDOW_SCHEMA),
        "key",
        "at",
    )
    assert to_multiset(joined_df.select("key", "at", "id")) == to_multiset(expected)


def test_overlapping_pairs_match_brute_force_reference(spark, windows):
    expected = [
        (a[0], a[1], b[1], *a[2:], *b[2:])
        for a, b in combinations(windows, 2)
        if a[0] is not None and a[0] == b[0] and a[2] < b[3] and b[2] < a[3]
    ]
    assert expected
    assert to_multiset(
        find_overlapping_pairs(create_df(spark, windows, WINDOW_SCHEMA), "key", "id")
    ) == to_multiset(expected)


def test_coverage_gaps_match_sweep_line_reference_when_key_spans_partitions(
    spark, windows
):
    expected, max_end_by_key = [], {}
    valid_windows = [
        (key, start, end) for key, _, start, end in windows if key and start < end
    ]
    for key, start, end in sorted(valid_windows):
        if max_end_by_key.get(key, start) < start:
            expected.append((key, max_end_by_key[key], start))
        max_end_by_key[key] = max(end, max_end_by_key.get(key, end))

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert to_multiset(
        find_coverage_gaps(create_df(session, windows, WINDOW_SCHEMA), "key")
    ) == to_multiset(expected)


def test_as_of_join_avoids_quadratic_comparisons_on_hot_key(spark):
    """A pairwise join would require 90 billion comparisons."""
    num_rows = 300_000
    timestamp_expr = "TIMESTAMP_NTZ '2024-01-01' + INTERVAL 1 MINUTE * ({})".format
    df = spark.range(num_rows).selectExpr("id", "id div 1000000 AS key")
    windows_df = df.selectExpr(
        "*",
        timestamp_expr("id") + " AS valid_from",
        timestamp_expr("id + 1") + " AS valid_to",
    )
    events_df = df.selectExpr(
        "key", "id AS wanted", timestamp_expr("id + 0.5") + " AS at"
    )
    joined_df = join_as_of(events_df, windows_df, "key", "at")
    assert joined_df.selectExpr("count(*)", "count_if(id = wanted)").first() == (
        num_rows,
        num_rows,
    )
