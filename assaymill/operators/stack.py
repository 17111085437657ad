"""Union helpers, also used to compare tables without a join."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from assaymill.functions.money import total


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_label(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Like ``union_by_name``, with a leading ``label_col`` that names each row's source table."""
    return union_by_name(
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def combine_totals_by_key(
    tables: Iterable[DataFrame], keys: Sequence[str] = ()
) -> DataFrame:
    """Sum the non-key columns of all tables per key; a table without the key contributes 0.

    This is equivalent to a full outer join of the tables' totals, in one pre-aggregated shuffle.
    Without keys it returns exactly one row.
    """
    combined = union_by_name(tables)
    sums = [total(name).alias(name) for name in combined.columns if name not in keys]
    return combined.groupBy(*keys).agg(*sums)
