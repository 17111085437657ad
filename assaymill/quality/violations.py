"""Find rows and values that violate a data quality rule. An empty result means the rule passes."""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    shiftrightunsigned,
    xxhash64,
)

from assaymill.functions.keys import packed_key, surrogate_key, unpacked_key
from assaymill.functions.literals import days, moment
from assaymill.functions.money import MONEY_TYPE
from assaymill.functions.text import is_valid_email
from assaymill.operators.bitmaps import (
    find_unmatched_ids,
    build_bitmap,
    is_bitmap_compatible,
    prefilter_by_blocks,
)
from assaymill.operators.joins import (
    flag_matches_by_bitmap,
    is_scan,
    lookup_join,
    is_bitmap_candidate,
)
from assaymill.operators.merge import match_keys
from assaymill.operators.sieve import filter_possible_matches, find_duplicate_values
from assaymill.operators.stack import combine_totals_by_key
from assaymill.session import fits_broadcast
from assaymill.sources.scratch import materialize

Number = int | float | Decimal

# With a billion distinct keys, about 0.1% collide at this hash width and need a full comparison.
SHORT_HASH_BITS = 40


def is_out_of_range(
    value: Column, min_value: Number, max_value: Number, inclusive: bool = True
) -> Column:
    """Return whether ``value`` is outside the bounds, or null if it is null."""
    if inclusive:
        return (value < min_value) | (value > max_value)
    return (value <= min_value) | (value >= max_value)


def is_in_future(column: str, now: datetime, tolerance_days: int = 0) -> Column:
    """Return whether ``column`` is later than ``now`` plus the tolerance. Dates cast to midnight."""
    return col(column).cast("timestamp_ntz") > moment(now) + days(tolerance_days)


def is_malformed_email(column: str) -> Column:
    """Return whether an email is non-null but invalid. Missing emails are a separate violation."""
    return isnotnull(column) & ~is_valid_email(column)


def count_failing_values(
    df: DataFrame, column: str, failure_condition: Column
) -> DataFrame:
    """Count the ``occurrences`` of each ``failing_value`` in rows matching ``failure_condition``."""
    grouped = df.filter(failure_condition).groupBy(col(column).alias("failing_value"))
    return grouped.agg(count("*").alias("occurrences"))


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its number of ``occurrences``.

    Null single-column keys are ignored; composite keys use null-safe equality. When ``df`` is a
    table scan, string keys are prefiltered by hash, and only those with a duplicate hash are
    compared in full. Keys that start with a bitmap-eligible ID are compared only in bitmap blocks
    with more rows than distinct IDs.
    """
    candidates_df = df.filter(isnotnull(key_cols[0])) if len(key_cols) == 1 else df
    if all(dtype == "string" for _, dtype in df.select(*key_cols).dtypes) and is_scan(
        df
    ):
        short_hash = shiftrightunsigned(xxhash64(*key_cols), 64 - SHORT_HASH_BITS)
        hashed_df = candidates_df.withColumn("_hash", short_hash)
        candidates_df = filter_possible_matches(
            hashed_df, find_duplicate_values(hashed_df, "_hash"), "_hash"
        )
    elif is_bitmap_candidate(df, key_cols[0]):
        candidate_blocks_df = build_bitmap(candidates_df, *key_cols).filter(
            "_rows > coalesce(bit_count(_bits), 1)"
        )
        candidates_df = prefilter_by_blocks(
            candidates_df, candidate_blocks_df, key_cols[0]
        )
    return (
        candidates_df.groupBy(*key_cols)
        .agg(count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )


def find_duplicate_key_rows(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the full rows for the keys reported by ``find_duplicate_keys``."""
    return match_keys(
        df, materialize(find_duplicate_keys(df, key_cols)), key_cols, "left_semi"
    )


def find_orphan_candidates(
    child_df: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    parent_key: str,
    natural_id: str,
) -> DataFrame:
    """Return a superset of the child rows whose ``foreign_key`` matches no ``parent_key``.

    If a child and a parent share a ``natural_id`` and both hold the surrogate key derived from it,
    their keys must match. An ID bitmap filters out those rows without shuffling the hashed keys.
    """
    has_string_keys = (
        child_df.select(foreign_key).dtypes[0][1]
        == parent_df.select(parent_key).dtypes[0][1]
        == "string"
    )
    if not (
        has_string_keys
        and is_bitmap_compatible(parent_df, natural_id)
        and is_bitmap_candidate(child_df, natural_id)
    ):
        return child_df
    expected_key = surrogate_key(natural_id)
    flagged_df = flag_matches_by_bitmap(
        child_df,
        parent_df.filter(col(parent_key) == expected_key),
        natural_id,
        "_known",
    )
    if flagged_df is None:
        return child_df
    return flagged_df.filter(
        ~(col("_known") & col(foreign_key).eqNullSafe(expected_key))
    ).drop("_known")


def find_missing_parent_keys(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return each unmatched non-null foreign key as ``failing_value``, with its ``occurrences``.

    Aggregating before the join avoids skew from hot keys. Large ID sets are compared as bitmaps,
    and hashed keys are packed to half their size when the parent is too large to broadcast.
    """
    value_col = "failing_value"
    child_keys_df = child_df.select(col(foreign_key).alias(value_col))
    parent_keys_df = parent_df.select(col(parent_key).alias(value_col))

    def count_occurrences(keys_df: DataFrame) -> DataFrame:
        return count_failing_values(keys_df, value_col, isnotnull(value_col))

    if is_bitmap_compatible(parent_keys_df, value_col) and is_bitmap_candidate(
        child_df, foreign_key
    ):
        unmatched_ids_df = find_unmatched_ids(child_keys_df, parent_keys_df, value_col)
        return count_occurrences(
            filter_possible_matches(child_keys_df, unmatched_ids_df, value_col)
        ).join(unmatched_ids_df, value_col, "left_semi")
    if child_keys_df.dtypes == parent_keys_df.dtypes == [
        (value_col, "string")
    ] and not fits_broadcast(parent_keys_df):
        packed_value = packed_key(value_col).alias(value_col)
        counts_df = (
            child_keys_df.filter(isnotnull(value_col)).groupBy(packed_value).count()
        )
        unmatched_df = counts_df.join(
            parent_keys_df.select(packed_value), value_col, "anti"
        )
        return unmatched_df.select(
            unpacked_key(value_col).alias(value_col), col("count").alias("occurrences")
        )
    return count_occurrences(child_keys_df).join(parent_keys_df, value_col, "anti")


def find_orphans(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return the full child rows whose non-null ``foreign_key`` matches no ``parent_key``."""
    parent_keys_df = parent_df.select(col(parent_key).alias(foreign_key)).distinct()
    return lookup_join(
        child_df.filter(isnotnull(foreign_key)),
        parent_keys_df,
        [foreign_key],
        "left_anti",
    )


def compare_totals(
    model_df: DataFrame,
    measure: str,
    upstream_df: DataFrame,
    upstream_measure: str,
    tolerance: Number,
) -> DataFrame:
    """Return one row comparing the model and upstream totals, to detect silent join fan-out.

    The measures are SQL expressions, and an empty table totals 0.
    """
    totals_df = combine_totals_by_key(
        [
            model_df.selectExpr(f"{measure} AS model_total"),
            upstream_df.selectExpr(f"{upstream_measure} AS upstream_total"),
        ]
    )
    difference = expr("abs(model_total - upstream_total)")
    return totals_df.select(
        col("model_total").cast(MONEY_TYPE),
        col("upstream_total").cast(MONEY_TYPE),
        difference.cast(MONEY_TYPE).alias("difference"),
        (difference <= tolerance).alias("passed"),
    )
