"""Convert Python values to Spark literals that are independent of the time zone."""

import json
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    expr,
    from_json,
    inline,
    lit,
    map_from_arrays,
    try_element_at,
)
from pyspark.sql.types import StructType

TIMESTAMP_TYPE = "timestamp_ntz"


def moment(value: datetime | date) -> Column:
    """Build a TIMESTAMP_NTZ or DATE literal. ``lit`` would read a datetime as local time."""
    keyword = "TIMESTAMP_NTZ" if isinstance(value, datetime) else "DATE"
    return expr(f"{keyword} '{value.isoformat()}'")


def days(count: int) -> Column:
    """Build an interval literal of ``count`` 24-hour days."""
    return expr(f"INTERVAL '{count:d}' DAY")


def constant(value: Mapping | Sequence, data_type: str) -> Column:
    """Build a nested value of the given type that the optimizer constant-folds into a literal."""
    return from_json(
        lit(json.dumps(value, default=str)), data_type, {"mode": "FAILFAST"}
    )


def lookup_literal(
    key: Column | str, mapping: Mapping, key_type: str, value_type: str
) -> Column:
    """Look up ``key`` in a small, static ``mapping``; null if there is no match."""
    keys = constant(list(mapping), f"array<{key_type}>")
    values = constant(list(mapping.values()), f"array<{value_type}>")
    return try_element_at(map_from_arrays(keys, values), key)


def inline_table(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of labels or check results, without Python workers."""
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(inline(constant(rows, f"array<struct<{schema}>>")))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.read.schema(schema).parquet().limit(0)
