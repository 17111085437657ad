import pytest
from pyspark.sql.functions import expr

from assaymill.sources.store import Layout, TableStore
from tests.support import to_multiset


def parity_layout(scheme="parity"):
    return Layout(scheme, expr("string(id % 2)"))


def test_self_referencing_replace_does_not_affect_existing_readers(spark, store):
    previous_df = store.replace("t", spark.range(2))
    store.replace("t", store.read("t").selectExpr("id + 10 AS id"))
    assert to_multiset(TableStore(spark, store.location).read("t")) == to_multiset(
        [(10,), (11,)]
    )
    assert to_multiset(previous_df) == to_multiset([(0,), (1,)])


def test_unpublished_and_failed_writes_are_not_visible(spark, store):
    store.replace("t", spark.range(2))
    store.stage("t", spark.range(5))
    store.stage("other", spark.range(5))
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('made to fail')) AS id"
    )
    with pytest.raises(Exception, match="made to fail"):
        store.replace("t", failing_df)
    assert store.read("t").count() == 2
    assert store.tables() == ["t"]
    assert len(store.superseded_folders("t")) == 2
    with pytest.raises(LookupError):
        store.read("other")


def test_publish_rejects_stale_staged_version(spark, store):
    stale_version = store.stage("t", spark.range(1))
    store.replace("t", spark.range(2))
    with pytest.raises(FileExistsError):
        store.publish(stale_version)
    assert store.read("t").count() == 2


def test_empty_partitioned_table_preserves_schema(spark, store):
    empty_df = store.replace("t", spark.range(0), parity_layout())
    assert empty_df.dtypes == [("id", "bigint")] and empty_df.isEmpty()


def test_partition_overwrite_rejects_rows_in_other_partitions_and_layout_changes(
    spark, store
):
    store.replace("t", spark.range(4), parity_layout())
    with pytest.raises(ValueError, match="partitions that stay"):
        store.replace("t", spark.range(2), parity_layout(), replacing=["0"])
    with pytest.raises(ValueError, match="laid out by parity"):
        store.replace(
            "t", spark.range(1), parity_layout("something else"), replacing=["0"]
        )
    assert store.read("t").count() == 4


def test_append_preserves_earlier_folders_and_versions(spark):
    store = TableStore.temporary(spark)
    store.append("t", spark.range(2))
    assert store.append("t", spark.range(3)).count() == 5
    assert store.read_version(store.version("t", 1)).count() == 2
    assert store.superseded_folders("t") == []
