"""Bloom filter pruning to avoid shuffling rows that cannot match.

The Bloom filter is stored as a table of 64-bit words. Its size is bounded, so it can be broadcast
regardless of the number of keys. It has no false negatives, and the exact step that follows
handles false positives: a saturated filter prunes less but does not change the result.

The input is read more than once, so it should be materialized or cheap to derive from stored data.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, coalesce, col, count, expr, lit

from assaymill.session import fits_broadcast

SIEVE_WORDS = 1 << 19

Step = Callable[[DataFrame], DataFrame]


def _bloom_position(key: str, data_type: str) -> tuple[Column, Column]:
    """Return a key's word index and three-bit mask. Null is hashed like any other key."""
    hash_expr = f"xxhash64(try_cast(`{key}` AS {data_type}))"
    bits = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {offset}) & 63))"
        for offset in (40, 46, 52)
    )
    return expr(f"{hash_expr} & {SIEVE_WORDS - 1}"), expr(" | ".join(bits))


def _build_bloom_filter(others: DataFrame, word: Column, bits: Column) -> DataFrame:
    return broadcast(
        others.groupBy(word.alias("_word")).agg(bit_or(bits).alias("_bits"))
    )


def _split_by_bloom_filter(
    rows: DataFrame, others: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may be in ``others`` and those whose key is definitely not."""
    word, bits = _bloom_position(key, dict(rows.dtypes)[key])
    probed = rows.join(
        _build_bloom_filter(others, word, bits), word == col("_word"), "left"
    )
    might_match = coalesce("_bits", lit(0)).bitwiseAND(bits) == bits
    return probed.filter(might_match).drop("_word", "_bits"), probed.filter(
        ~might_match
    ).drop("_word", "_bits")


def filter_possible_matches(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Return all rows whose ``key`` occurs in ``others``, possibly with false positives.

    If ``others`` is empty at runtime, adaptive query execution skips reading ``rows``.
    """
    if fits_broadcast(rows):
        return rows
    word, bits = _bloom_position(key, dict(rows.dtypes)[key])
    might_match = (word == col("_word")) & (col("_bits").bitwiseAND(bits) == bits)
    return rows.join(_build_bloom_filter(others, word, bits), might_match, "left_semi")


def apply_to_matches(
    rows: DataFrame, others: DataFrame, key: str, transform: Step
) -> DataFrame:
    """Apply ``transform``, which must leave a row unchanged unless its ``key`` is in ``others``."""
    if fits_broadcast(rows):
        return transform(rows)
    candidates, unmatched = _split_by_bloom_filter(rows, others, key)
    return transform(candidates).unionByName(unmatched)


def find_duplicate_values(rows: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur in more than one row, including null."""
    return (
        rows.groupBy(key).agg(count("*").alias("_rows")).filter("_rows > 1").select(key)
    )
