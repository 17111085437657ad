"""Test order item serialization for shuffles. All test data is synthetic."""

from assaymill import Tables
from assaymill.models import gold, silver
from assaymill.sources.scratch import materialize


def test_pack_and_unpack_items_round_trip(spark):
    item_lists = [
        None,
        [],
        [(None, None)],
        [(0, 0)],
        [(10, 1)],
        [(-(2**63), 2**63 - 1), (2**63 - 1, -1), (None, 3), (7, None)],
        [(n % 10, 1) for n in range(500)],
    ]
    schema = "id int, items array<struct<product_id:bigint,quantity:bigint>>"
    orders_df = spark.createDataFrame(list(enumerate(item_lists)), schema)
    unpacked_df = silver.unpack_items(materialize(silver.pack_items(orders_df)))
    assert unpacked_df.dtypes == orders_df.dtypes
    assert dict(unpacked_df.collect()) == dict(enumerate(item_lists))


def test_fact_shuffles_items_as_binary(spark, awkward_shop):
    tables = Tables.open(spark, awkward_shop)
    fact_df = gold.build_range_partitioned_fact(
        tables.labelled_orders, tables.dim_products
    )
    plan = fact_df._jdf.queryExecution().sparkPlan()
    while plan.nodeName() != "Exchange":
        plan = plan.children().head()
    assert plan.schema().apply("items").dataType().simpleString() == "binary"
