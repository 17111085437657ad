from datetime import datetime

import pytest
from pyspark.sql.functions import col

from assaymill.operators.merge import (
    MAX_FOLDERS_PER_PARTITION,
    merge_into,
    upsert,
    filter_within_lookback,
)
from assaymill.sources.store import Layout
from tests.support import to_multiset, create_df

SCHEMA = "id bigint, month string, revision int"


@pytest.fixture
def merge(spark, store):
    def merge_rows(rows, schema=SCHEMA, **options):
        layout = Layout("month", col("month"))
        merge_into(
            store, "t", create_df(spark, rows, schema), ["id"], layout, **options
        )
        return to_multiset(store.read("t"))

    return merge_rows


def test_upsert_replaces_matches_including_null_keys_and_deletes_nothing(spark):
    target_df = create_df(spark, [(1, "a", 1), (2, "a", 1), (None, "a", 1)], SCHEMA)
    updates_df = create_df(spark, [(2, "b", 2), (3, "b", 2), (None, "b", 2)], SCHEMA)
    merged_df = upsert(target_df, updates_df, ["id"])
    assert to_multiset(merged_df) == to_multiset(
        [(1, "a", 1), (2, "b", 2), (3, "b", 2), (None, "b", 2)]
    )
    assert to_multiset(upsert(merged_df, updates_df, ["id"])) == to_multiset(merged_df)


def test_merge_rewrites_only_affected_partitions(store, merge):
    merge([(1, "jan", 1), (2, "feb", 1), (3, "mar", 1)])
    folders_before = store.current("t").folders
    assert merge([(2, "mar", 2)]) == to_multiset(
        [(1, "jan", 1), (2, "mar", 2), (3, "mar", 1)]
    )
    folders_after = store.current("t").folders
    assert folders_after.keys() == {"jan", "mar"}
    assert (
        folders_after["jan"] == folders_before["jan"]
        and folders_after["mar"] != folders_before["mar"]
    )

    merge([])
    assert store.current("t").folders == folders_after


def test_schema_evolution_reads_new_column_as_null_even_in_untouched_partitions(merge):
    merge([(1, "jan", 1), (2, "feb", 1)])
    evolved_rows = merge([(3, "feb", 1, "new")], f"{SCHEMA}, extra string")
    assert evolved_rows == to_multiset(
        [(1, "jan", 1, None), (2, "feb", 1, None), (3, "feb", 1, "new")]
    )
    assert merge([(4, "feb", 1)]) == evolved_rows + to_multiset([(4, "feb", 1, None)])


def test_merge_with_rank_ignores_stale_updates(merge):
    merge([(1, "jan", 5), (2, "jan", 5)])
    merged_rows = merge([(1, "feb", 4), (2, "feb", 6)], rank=["revision"])
    assert merged_rows == to_multiset([(1, "jan", 5), (2, "feb", 6)])


def test_inserts_and_stale_updates_rewrite_nothing_until_partition_needs_compaction(
    store, merge
):
    merge([(None, "jan", 5), (1, "jan", None)])
    (initial_folder,) = store.current("t").folders["jan"]
    merge([(None, "jan", 5), (1, "jan", 9)], rank=["revision"])
    assert store.current("t").folders == {"jan": [initial_folder]}
    for key in range(2, MAX_FOLDERS_PER_PARTITION + 1):
        merge([(key, "jan", 1)])
        assert store.current("t").folders["jan"][0] == initial_folder
    assert len(merge([(99, "jan", 1)])) == MAX_FOLDERS_PER_PARTITION + 2
    assert len(store.current("t").folders["jan"]) == 1


def test_lookback_includes_boundary_and_null_timestamps(spark):
    watermark = datetime(2024, 3, 10, 12)
    cutoff = datetime(2024, 3, 9, 12)
    df = create_df(
        spark,
        [(cutoff,), (datetime(2024, 3, 9, 11, 59, 59),), (None,)],
        "t timestamp_ntz",
    )
    assert to_multiset(filter_within_lookback(df, "t", watermark, 1)) == to_multiset(
        [(cutoff,), (None,)]
    )
    assert to_multiset(
        filter_within_lookback(df, "t", watermark, 1, keep_timeless=False)
    ) == to_multiset([(cutoff,)])
    assert filter_within_lookback(df, "t", None, 1).count() == 3
