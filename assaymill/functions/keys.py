"""Deterministic keys that are stable across runs and clusters."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    md5,
    octet_length,
    substr,
    unhex,
    when,
)

from assaymill.functions.reuse import reusable

DIGEST_BYTES = 16


@reusable
def key_text(*columns: str) -> Column:
    """Concatenate natural key columns with hyphens; null if any column is null."""
    parts = [col(name).cast("string") for name in columns]
    return concat(*[token for part in parts for token in (lit("-"), part)][1:])


@reusable
def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hex digest of a non-null natural key."""
    return md5(key_text(*columns))


@reusable
def packed_key(column: str) -> Column:
    """Losslessly encode a string key as binary. An MD5 hex digest takes 16 bytes."""
    is_digest = col(column).rlike(r"\A[0-9a-f]{32}\z")
    padded = concat(lit(bytes(DIGEST_BYTES + 1)), col(column).cast("binary"))
    return when(is_digest, unhex(column)).otherwise(padded)


@reusable
def unpacked_key(column: str) -> Column:
    """Decode the output of ``packed_key`` back into the original string."""
    text = substr(column, lit(DIGEST_BYTES + 2)).cast("string")
    return when(length(column) == DIGEST_BYTES, lower(F.hex(column))).otherwise(text)


@reusable
def record_hash(*columns: str) -> Column:
    """Hash the columns for null-safe row comparison. The result is never null.

    Values are length-prefixed, so no string can be mistaken for a null or a separator.
    """
    values = [col(name).cast("string") for name in columns]
    parts = [
        coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
        for value in values
    ]
    return md5(concat(*parts))
