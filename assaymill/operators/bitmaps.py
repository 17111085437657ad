"""Exact bitmaps of integer IDs, stored as one 64-bit word per block of 64 consecutive values.

Comparing or counting bitmaps shuffles one row per block instead of one row per ID. Sparse IDs each
occupy their own block, which saves nothing but still gives correct results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, count, explode_outer, expr, shiftright

from assaymill.operators.sieve import filter_possible_matches
from assaymill.operators.stack import union_by_name


def is_bitmap_compatible(df: DataFrame, key: str) -> bool:
    """Return whether the ``key`` column is a bigint, as bitmaps require."""
    return dict(df.dtypes).get(key) == "bigint"


def block_index(key: str) -> Column:
    """Return the index of an ID's block, or null for a null ID."""
    return shiftright(key, 6)


def bit_mask(key: str) -> Column:
    """Return the mask for an ID's bit within its block, or null for a null ID."""
    return expr(f"shiftleft(1L, int(`{key}` & 63))")


def build_bitmap(df: DataFrame, key: str, *group_cols: str) -> DataFrame:
    """Aggregate IDs into a ``_bits`` word and a ``_rows`` count per group and ``_block``."""
    grouped = df.groupBy(*group_cols, block_index(key).alias("_block"))
    return grouped.agg(bit_or(bit_mask(key)).alias("_bits"), count("*").alias("_rows"))


def explode_bitmap(bitmap_df: DataFrame, key: str) -> DataFrame:
    """Explode a bitmap into one row per ID, in column ``key``. An empty word yields one null ID."""
    bit_positions = expr("filter(sequence(0, 63), place -> getbit(_bits, place) = 1)")
    ids_df = bitmap_df.withColumn(key, explode_outer(bit_positions))
    return ids_df.withColumn(key, expr(f"shiftleft(_block, 6) | `{key}`")).drop(
        "_block", "_bits"
    )


def find_unmatched_ids(df: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Return the distinct ``key`` values in ``df`` but not in ``others``. Nulls never match."""
    combined_df = union_by_name(
        side_df.select(block_index(key).alias("_block"), bit_mask(key).alias(mask_col))
        for mask_col, side_df in {"_own": df, "_other": others}.items()
    )
    unmatched_df = combined_df.groupBy("_block").agg(
        expr("bit_or(_own) & ~zeroifnull(bit_or(_other)) _bits")
    )
    return explode_bitmap(unmatched_df.filter("_bits != 0 OR _block IS NULL"), key)


def prefilter_by_blocks(df: DataFrame, blocks_df: DataFrame, key: str) -> DataFrame:
    """Keep all rows whose ``key`` falls in a ``_block`` of ``blocks_df``.

    The result may include other whole blocks as false positives.
    """
    indexed_df = df.withColumn("_block", block_index(key))
    return filter_possible_matches(indexed_df, blocks_df, "_block").drop("_block")
