import random
from datetime import datetime

import pytest

from assaymill.operators.history import extend_history, build_versions_from_extracts
from tests.support import to_multiset, create_df

TIMES = [datetime(2024, month, 1) for month in range(1, 8)]
EMPTY_EXTRACT = TIMES[4]


def make_snapshot_rows() -> list[tuple]:
    rng = random.Random(5)
    return [
        (key, rng.choice(["a", "a", "b", None]), extract_time)
        for extract_time in TIMES
        for key in range(60)
        if extract_time != EMPTY_EXTRACT and rng.random() < 0.8
    ]


def compute_expected_history(rows: list[tuple]) -> list[tuple]:
    closed_versions, open_versions = [], {}
    for extract_time in TIMES:
        snapshot = {
            (key, value) for key, value, row_time in rows if row_time == extract_time
        }
        closed_versions += [
            (*expired, open_versions.pop(expired), extract_time)
            for expired in open_versions.keys() - snapshot
        ]
        open_versions = dict.fromkeys(snapshot, extract_time) | open_versions
    return closed_versions + [
        (*version, valid_from, None) for version, valid_from in open_versions.items()
    ]


def versions(spark, extract_times):
    rows = [row for row in make_snapshot_rows() if row[2] in extract_times]
    extracts_df = create_df(spark, rows, "key int, value string, taken timestamp_ntz")
    return build_versions_from_extracts(
        extracts_df, "key", ["value"], "taken", extract_times
    )


def test_single_pass_history_matches_applying_extracts_sequentially(spark):
    assert to_multiset(versions(spark, TIMES)) == to_multiset(
        compute_expected_history(make_snapshot_rows())
    )


@pytest.mark.parametrize("split", [0, 2, 4, 6])
def test_history_can_be_extended_incrementally_from_any_extract(spark, split):
    history_df = versions(spark, TIMES[:split])
    updates_df = versions(spark, TIMES[split:])
    extended_df = extend_history(history_df, updates_df, "key", ["value"], TIMES[split])
    assert to_multiset(extended_df.drop("action")) == to_multiset(
        compute_expected_history(make_snapshot_rows())
    )


def test_reapplying_latest_extract_is_idempotent(spark):
    history_df = versions(spark, TIMES)
    replayed_df = versions(spark, TIMES[-1:])
    extended_df = extend_history(history_df, replayed_df, "key", ["value"], TIMES[-1])
    assert to_multiset(extended_df) == to_multiset(
        (*version, "kept") for version in compute_expected_history(make_snapshot_rows())
    )
