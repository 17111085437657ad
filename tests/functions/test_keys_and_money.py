from decimal import Decimal
from hashlib import md5
from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException

from assaymill.functions.keys import record_hash, surrogate_key
from assaymill.functions.money import line_amount, percentage, ratio, total
from tests.support import create_df


def test_surrogate_key_is_md5_of_concatenated_columns(spark):
    (key,) = (
        create_df(spark, [(71, 0)], "a bigint, b int")
        .select(surrogate_key("a", "b"))
        .first()
    )
    assert key == md5(b"71-0").hexdigest()


def test_record_hash_avoids_null_and_delimiter_collisions(spark):
    pairs = list(
        product([None, "", "-", "--", "1:", "1:-", "0:", "a", "a1:a"], repeat=2)
    )
    rows = (
        create_df(spark, pairs * 2, "a string, b string")
        .select(record_hash("a", "b"))
        .collect()
    )
    assert len({row_hash for (row_hash,) in rows} - {None}) == len(pairs)


def test_ratios_round_half_up_exactly_once(spark):
    df = spark.sql("VALUES (2.01, 2), (10049999.99, 10000000), (1, 0) AS t(a, b)")
    quotients = [quotient for (quotient,) in df.select(ratio("a", "b")).collect()]
    assert quotients == [Decimal("1.01"), Decimal("1.00"), None]
    assert spark.sql("SELECT 1 a, 14 b").select(percentage("a", "b")).first() == (
        Decimal("7.14"),
    )


def test_line_amount_raises_on_overflow(spark):
    schema = "quantity bigint, price decimal(10,2)"
    price = Decimal("9.99")
    amount = line_amount("quantity", "price")
    assert create_df(spark, [(None, price)], schema).select(amount).first() == (None,)
    with pytest.raises(SparkRuntimeException, match="does not fit"):
        create_df(spark, [(10**18, price)], schema).select(amount).collect()


def test_total_is_zero_when_no_rows_match(spark):
    df = create_df(spark, [(5, False), (7, None)], "n bigint, wanted boolean")
    assert df.agg(total("n"), total("n", where="wanted")).first() == (12, 0)
