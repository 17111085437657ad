import random

from assaymill.operators import changelog
from assaymill.operators.changelog import (
    changelog_table_name,
    read_current,
    record_changes,
)
from tests.support import create_df

SCHEMA = "id bigint, value int"


def test_random_changes_match_dict_reference_across_log_compactions(
    spark, store, monkeypatch
):
    monkeypatch.setattr(changelog, "FOLD", 2)
    rng, expected = random.Random(0), {}
    for batch_number in range(1, 13):
        deletes = [(key, None) for key in rng.sample([None, *range(9)], 4)]
        upserts = [(key, batch_number) for key in rng.sample([None, *range(9)], 3)]
        record_changes(
            store,
            "t",
            ["id"],
            create_df(spark, deletes, SCHEMA),
            create_df(spark, upserts, SCHEMA),
        )
        expected = {
            key: expected[key] for key in expected.keys() - dict(deletes)
        } | dict(upserts)
        assert dict(read_current(store, "t").collect()) == expected
        assert (
            len(store.partitions(changelog_table_name("t"))) == batch_number.bit_count()
        )
