"""Skew-tolerant joins between a large DataFrame and a lookup table."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from assaymill.operators.bitmaps import (
    bit_mask,
    build_bitmap,
    block_index,
    is_bitmap_compatible,
)
from assaymill.operators.sieve import SIEVE_WORDS
from assaymill.session import fits_broadcast, scanned_bytes, shuffle_partitions
from assaymill.sources.scratch import materialize

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

# Hot keys are split into salt buckets of at most 1/SLICES_PER_PARTITION of an average shuffle
# partition.
SLICES_PER_PARTITION = 4
MIN_SLICE_ROWS = 100

# Size of one bitmap word plus its block index.
BYTES_PER_WORD = 16
# A bitmap averaging this many IDs per word is much smaller than the rows it represents.
DENSE_IDS_PER_WORD = 4

# Maximum stored bytes of a lookup table that a task may load into a hash table, which cannot spill.
HASHED_BYTES_PER_TASK = 16 << 20


def is_scan(df: DataFrame) -> bool:
    """Return whether the plan is a table scan followed by at most filters and projections."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def is_narrow_plan(df: DataFrame) -> bool:
    """Return whether the plan is a scan with at most narrow transformations and broadcast joins."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter", "Generate") or (
        plan.nodeName() == "Join" and "broadcast" in plan.hint().rightHint().toString()
    ):
        plan = plan.children().head()
    return plan.nodeName() == "LogicalRelation"


def is_bitmap_candidate(rows: DataFrame, key: str) -> bool:
    """Return whether ``rows`` has a bigint key, is too large to broadcast and is cheap to rescan."""
    return (
        is_bitmap_compatible(rows, key)
        and not fits_broadcast(rows)
        and is_narrow_plan(rows)
    )


def materialize_for_size_estimate(lookup_df: DataFrame) -> DataFrame:
    """Materialize a lookup to get its actual size, unless it is broadcastable or a plain scan."""
    return (
        lookup_df
        if fits_broadcast(lookup_df) or is_scan(lookup_df)
        else materialize(lookup_df)
    )


def fits_hash_join(lookup_df: DataFrame, num_tasks: int) -> bool:
    """Return whether each task's share of a materialized lookup fits in a hash table."""
    return scanned_bytes(lookup_df) <= num_tasks * HASHED_BYTES_PER_TASK


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: JoinType = "inner",
    salt_by: Sequence[str] = (),
    hashed: bool = False,
) -> DataFrame:
    """Equi-join ``rows``, which may be skewed, to a lookup table with few rows per key.

    The lookup is broadcast only if it is within the session's broadcast threshold. An estimate
    above the threshold may be pessimistic, so it is checked against the materialized size.

    Larger lookups use a shuffle join, which never replicates ``rows``. If ``rows`` is cheap to
    rescan, pass columns that distinguish its rows as ``salt_by`` to salt the hot keys. Otherwise
    adaptive query execution splits the skewed partitions, which is possible because the
    materialized lookup is a plain scan.

    Set ``hashed`` for a lookup with narrow rows. If each task's share of it is small, a shuffle
    hash join is used, so ``rows`` is not sorted for the join and never spills.
    """
    lookup_df = materialize_for_size_estimate(lookup_df)
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), list(keys), how)
    if salt_by:
        return salted_join(rows, lookup_df, keys, how, salt_by)
    if hashed and fits_hash_join(lookup_df, shuffle_partitions(rows.sparkSession)):
        lookup_df = lookup_df.hint("shuffle_hash")
    return _splittable_join(rows, lookup_df, keys, how)


def _splittable_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: JoinType
) -> DataFrame:
    """Shuffle join on temporary copies of the join keys so that skewed partitions can be split.

    Spark does not split a skewed partition if a downstream step on the same key could reuse the
    join's partitioning. Dropping the copied columns prevents that reuse.
    """
    key_aliases = {key: f"_join_{key}" for key in keys}
    aliased_df = rows.withColumns(
        {alias: col(key) for key, alias in key_aliases.items()}
    )
    joined_df = aliased_df.join(
        lookup_df.withColumnsRenamed(key_aliases), list(key_aliases.values()), how
    )
    non_key_cols = joined_df.drop(*keys, *key_aliases.values()).columns
    return joined_df.select(*(f"`{name}`" for name in (*keys, *non_key_cols)))


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: JoinType,
    salt_by: Sequence[str],
) -> DataFrame:
    """Shuffle join with salting, spreading each hot key over as many tasks as it needs.

    Only the lookup rows of hot keys are replicated. A hot key fills more than one salt bucket, so
    there are fewer hot keys than buckets. The broadcast list of hot keys is therefore bounded by
    the number of shuffle partitions, not by the data volume.

    Keys are counted first, in a scan of only the key columns. The salt is a deterministic hash of
    the ``salt_by`` columns, so it is stable across task retries.
    """
    keys = list(keys)
    num_partitions = shuffle_partitions(rows.sparkSession)
    rows_per_bucket = max(
        MIN_SLICE_ROWS, rows.count() // (SLICES_PER_PARTITION * num_partitions) + 1
    )
    hot_keys_df = broadcast(
        rows.groupBy(*keys)
        .agg(ceil(count("*") / rows_per_bucket).alias("_slices"))
        .filter("_slices > 1")
    )

    num_buckets = coalesce("_slices", lit(1))
    # Null keys never match, so their rows can go to any partition.
    has_null_key = array_contains(array(*map(isnull, keys)), True)
    salted_df = (
        rows.withColumn("_salt", xxhash64(*salt_by))
        .join(hot_keys_df, keys, "left")
        .withColumn(
            "_slice",
            when(has_null_key, col("_salt")).otherwise(pmod("_salt", num_buckets)),
        )
        .drop("_salt", "_slices")
    )
    replicated_df = (
        lookup_df.join(hot_keys_df, keys, "left")
        .withColumn("_slice", explode(sequence(lit(0), num_buckets - 1)))
        .drop("_slices")
    )
    return salted_df.join(replicated_df, [*keys, "_slice"], how).drop("_slice")


def fits_as_bitmap(lookup_df: DataFrame, key: str) -> bool:
    """Return whether an exact bitmap of the table's IDs is small enough to broadcast.

    Each word covers 64 consecutive IDs, and only non-empty words are stored. Unless broadcasting
    is disabled, a dense bitmap may have up to ``SIEVE_WORDS`` words regardless of the threshold.
    """
    threshold = lookup_df.sparkSession._jconf.autoBroadcastJoinThreshold()
    if threshold < 0:
        return False
    num_words, num_ids = (
        build_bitmap(lookup_df, key).agg(count("*"), F.sum("_rows")).first()
    )
    return num_words * BYTES_PER_WORD <= threshold or num_words <= min(
        SIEVE_WORDS, num_ids // DENSE_IDS_PER_WORD
    )


def flag_matches_by_bitmap(
    rows: DataFrame, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame | None:
    """Flag matching IDs using an exact bitmap, or return None if it is too large to broadcast."""
    if not fits_as_bitmap(lookup_df, key):
        return None
    bitmap_df = build_bitmap(lookup_df, key).drop("_rows")
    joined_df = rows.join(
        broadcast(bitmap_df), block_index(key) == col("_block"), "left"
    )
    is_match = coalesce(col("_bits").bitwiseAND(bit_mask(key)) != 0, lit(False))
    non_key_cols = (f"`{name}`" for name in rows.columns if name != key)
    return joined_df.select(key, *non_key_cols, is_match.alias(flag_col))


def flag_matches(
    rows: DataFrame, parents: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a non-null boolean ``flag_col`` for whether each row's key exists in ``parents``.

    The key must be unique in ``parents``. Integer keys that are too numerous to broadcast as rows
    are broadcast as a bitmap, if that fits.
    """
    lookup_df = parents.select(key, lit(True).alias(flag_col))
    is_bigint_key = all(
        is_bitmap_compatible(side_df, key) for side_df in (rows, parents)
    )
    if is_bigint_key and not fits_broadcast(lookup_df):
        lookup_df = lookup_df if is_scan(lookup_df) else materialize(lookup_df)
        flagged_df = (
            None
            if fits_broadcast(lookup_df)
            else flag_matches_by_bitmap(rows, lookup_df, key, flag_col)
        )
        if flagged_df is not None:
            return flagged_df
    return lookup_join(rows, lookup_df, [key], "left", hashed=True).withColumn(
        flag_col, isnotnull(flag_col)
    )
