"""Text column expressions shared by several operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    regexp_count,
    regexp_extract_all,
    struct,
    translate,
    xxhash64,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize ``text`` into the matches of ``pattern``, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """Return the number of matches of ``pattern`` as a long."""
    return regexp_count(text, lit(pattern)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, so results do not depend on the Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def row_key(*columns: str) -> Column:
    """Build a non-null join key from ``doc_id`` and a hash of ``columns``.

    The key joins results back to the correct row even when IDs are null or duplicated.
    """
    id_text = coalesce(col("doc_id").cast("string"), lit(""))
    content_hash = xxhash64(*columns, *map(isnull, columns))
    return concat_ws(":", id_text, F.hex(content_hash))


def to_keyed_rows(documents: DataFrame, *columns: str) -> DataFrame:
    """Return each document as a join ``key`` and a ``row`` struct, avoiding name collisions."""
    return documents.select(row_key(*columns).alias("key"), struct("*").alias("row"))
