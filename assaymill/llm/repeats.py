"""Replicate rows, handling skew where one row needs more copies than a single task can write."""

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, when

from assaymill.llm.running_totals import get_shuffle_partitions

# Minimum chunk size. Up to this many copies of a row never justify a shuffle.
MIN_RUN = 1024


def get_max_count(counts_df: DataFrame, column: str) -> int:
    """Return the maximum of a count column, or 0 if it has no values."""
    return counts_df.agg(F.max(column)).first()[0] or 0


def repeat_rows(
    rows: DataFrame, n_copies: Column, max_copies: int, key: str
) -> DataFrame:
    """Repeat each row ``n_copies`` times, numbering the copies from 0 in ``repeat``.

    Copies are generated in chunks. If a row needs several chunks, they are repartitioned across
    all tasks by ``key`` and chunk offset. This limits a task's copies of a row to roughly its even
    share or the square root of ``max_copies``, the maximum of ``n_copies``. Other rows are not
    shuffled, and rows whose ``n_copies`` is null or below one are dropped. ``max_copies`` only
    affects performance, never the result.
    """
    chunk_size = max(MIN_RUN, isqrt(max_copies))
    chunk_starts = sequence(lit(0).cast("long"), n_copies - 1, lit(chunk_size))
    chunks_df = rows.withColumn("run_start", explode(when(n_copies > 0, chunk_starts)))
    if max_copies > chunk_size:
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        repartitioned_df = chunks_df.filter(n_copies > chunk_size).repartition(
            num_partitions, key, "run_start"
        )
        chunks_df = chunks_df.filter(n_copies <= chunk_size).unionByName(
            repartitioned_df
        )
    chunk_end = least(col("run_start") + chunk_size, n_copies) - 1
    return chunks_df.withColumn(
        "repeat", explode(sequence("run_start", chunk_end))
    ).drop("run_start")
