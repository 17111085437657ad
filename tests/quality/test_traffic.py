"""Tests for the shuffle volume of quality checks on large tables. All rows are synthetic."""

from datetime import datetime
from hashlib import md5

from assaymill import Settings
from assaymill.quality.assertions import find_orders_without_lines
from assaymill.quality.suite import checks_for
from assaymill.quality.violations import find_missing_parent_keys, find_duplicate_keys
from tests.support import (
    to_multiset,
    create_df,
    get_executed_plan,
    count_shuffled_values,
)

IDS = [None, -(2**63), 2**63 - 1, *range(-1000, 1000)]


def stored(store, name, rows, schema):
    return store.replace(name, create_df(store.spark, rows, schema).coalesce(1))


def test_uniqueness_check_compares_only_ids_in_candidate_blocks(store, no_broadcasts):
    duplicate_keys = [(None, 0), (-1, None), (2**63 - 1, 0)]
    keys = (
        [(key, line) for key in IDS for line in (0, None)]
        + duplicate_keys
        + duplicate_keys[:1]
    )
    duplicates_df = find_duplicate_keys(
        stored(store, "t", keys, "id bigint, line int"), ["id", "line"]
    )
    assert max(count_shuffled_values(duplicates_df).values()) < 400
    assert to_multiset(duplicates_df) == to_multiset(
        [(None, 0, 3), (-1, None, 2), (2**63 - 1, 0, 2)]
    )


def test_integer_keys_join_to_parent_keys_as_bitmaps(store, no_broadcasts):
    orphan_keys = [-(2**63), -1, 63, 64]
    child_df = stored(store, "rows", zip(IDS + orphan_keys), "id bigint")
    parent_df = stored(store, "parents", zip(set(IDS) - set(orphan_keys)), "key bigint")
    missing_df = find_missing_parent_keys(child_df, "id", parent_df, "key")
    assert max(count_shuffled_values(missing_df).values()) < 200
    assert to_multiset(missing_df) == to_multiset([(key, 2) for key in orphan_keys])


def test_hashed_keys_join_to_parent_keys_as_binary_without_collisions(
    store, no_broadcasts
):
    parent_keys = ["6a" * 16, "é"]
    orphan_keys = ["6A" * 16, "j" * 16, "6a" * 16 + "\n", "0f" * 16, "", "è"]
    child_df = stored(
        store, "rows", zip([None, *parent_keys, *orphan_keys]), "key string"
    )
    missing_df = find_missing_parent_keys(
        child_df, "key", stored(store, "p", zip(parent_keys), "key string"), "key"
    )
    assert "unhex" in get_executed_plan(missing_df)
    assert to_multiset(missing_df) == to_multiset([(key, 1) for key in orphan_keys])


def test_find_orders_without_lines_shuffles_only_unmatched_orders(store, no_broadcasts):
    schema = (
        "order_id bigint, order_date date, order_channel string, payload_item_count int"
    )
    orders_df = stored(
        store, "orders", [(key, None, "web", 1) for key in [*IDS, -7]], schema
    )
    lines_df = stored(store, "lines", zip(set(IDS) - {-7}), "order_id bigint")
    unmatched_df = find_orders_without_lines(orders_df, lines_df)
    assert max(count_shuffled_values(unmatched_df).values()) < 200
    assert to_multiset(unmatched_df) == to_multiset(
        [(key, None, "web", 1) for key in (None, -7, -7)]
    )


def test_customer_key_check_shuffles_only_candidates_and_finds_all_orphans(
    store, no_broadcasts
):
    def hash_key(customer_id):
        return md5(str(customer_id).encode()).hexdigest()

    store.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    schema = "customer_id bigint, customer_key string"
    valid_rows = [(n, hash_key(n)) for n in IDS[1:]]
    parent_rows = [
        *valid_rows,
        valid_rows[5],
        (2000, "renamed"),
        (None, hash_key(2001)),
        (2002, None),
    ]
    matched_rows = [
        (1, hash_key(2)),
        (None, hash_key(3)),
        (2000, "renamed"),
        (2001, hash_key(2001)),
        (4, None),
    ]
    orphan_rows = [
        (5, "wrong"),
        (2000, hash_key(2000)),
        (2002, hash_key(2002)),
        (3000, hash_key(3000)),
        (None, ""),
    ]
    tables = {
        "dim_customers": stored(store, "parents", parent_rows, schema),
        "fct_order_items": stored(
            store, "rows", valid_rows + matched_rows + 2 * orphan_rows, schema
        ),
    }
    checks = checks_for("fct_order_items", datetime(2024, 1, 1), Settings())
    check_lookup = {(check.kind, check.subject): check for check in checks}
    missing_df = check_lookup["relationship", "customer_key"].failing_rows(tables)
    assert 0 < count_shuffled_values(missing_df)["count"] < 20
    assert to_multiset(missing_df) == to_multiset([(key, 2) for _, key in orphan_rows])
