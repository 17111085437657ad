"""Pack sequences into token-budget batches, using length buckets that minimise padding."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    posexplode,
    size,
    xxhash64,
)

from assaymill.functions.reuse import evaluate_once
from assaymill.llm.hashing import iter_text_slices
from assaymill.llm.repeats import get_max_count, repeat_rows
from assaymill.llm.running_totals import (
    get_shuffle_partitions,
    with_exclusive_running_total,
)
from assaymill.llm.text import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    count_matches,
    text_or_empty,
    words,
)
from assaymill.sources.scratch import materialize

MAX_LENGTH = 2048


def split_word_sequences(
    documents: DataFrame, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Split texts into ``(doc_id, piece, n_tokens, text)`` rows of at most ``max_length`` words.

    Concatenating a document's chunks in order restores its text. A text that is null or has no
    words produces no rows.
    """
    chunks = words(
        text_or_empty(),
        rf"\G{WHITESPACE_PATTERN}*+(?:{WORD_PATTERN}+{WHITESPACE_PATTERN}*+){{1,{max_length}}}+",
    )
    chunks_df = documents.select("doc_id", posexplode(chunks).alias("piece", "text"))
    n_tokens = count_matches(col("text"), WORD_PATTERN)
    return chunks_df.select("doc_id", "piece", n_tokens.alias("n_tokens"), "text")


def split_token_sequences(
    documents: DataFrame, tokenizer_file: str, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Tokenize and split texts into materialized ``(doc_id, piece, n_tokens, token_ids)`` rows.

    ``tokenizer_file`` is a vocabulary in the JSON format of the ``tokenizers`` package, which
    must be installed. The file is read on the driver. A null or empty text produces no rows.
    """
    from tokenizers import Tokenizer

    texts_df = documents.select("doc_id", text_or_empty().alias("text"))
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(
        Tokenizer.from_file(tokenizer_file)
    )

    @arrow_udf("array<array<int>>")
    def encode(batch: pa.Array) -> pa.Array:
        tokenizer = broadcast_tokenizer.value
        tokenizer.encode_special_tokens = True

        def iter_token_chunks() -> Iterator[list[np.ndarray]]:
            for text_slice in iter_text_slices(batch):
                for encoding in tokenizer.encode_batch(
                    batch[text_slice].tolist(), add_special_tokens=False
                ):
                    ids = np.array(encoding.ids, np.int32)
                    yield [
                        ids[start : start + max_length]
                        for start in range(0, len(ids), max_length)
                    ]

        return pa.array(iter_token_chunks(), pa.list_(pa.list_(pa.int32())))

    chunks_df = texts_df.select(
        "doc_id", posexplode(encode("text")).alias("piece", "token_ids")
    )
    n_tokens = size("token_ids").cast("long")
    return materialize(
        chunks_df.select("doc_id", "piece", n_tokens.alias("n_tokens"), "token_ids")
    )


def optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return up to ``buckets`` padded lengths that minimise total padding, in ascending order.

    ``histogram`` maps each length to its sequence count. Uses dynamic programming: the optimal
    split of the j shortest lengths into k buckets is the optimal split of the first i into k - 1
    buckets, for some i, plus one bucket for the rest.
    """
    lengths = sorted(histogram)
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    costs = cum_counts * np.array([0, *lengths])
    splits = [np.zeros(len(cum_counts), int)]
    for _ in range(1, buckets):
        next_costs = costs.copy()
        split = np.zeros(len(cum_counts), int)
        for end, length in enumerate(lengths, start=1):
            candidate_costs = (
                costs[:end] + (cum_counts[end] - cum_counts[:end]) * length
            )
            split[end] = candidate_costs.argmin()
            next_costs[end] = candidate_costs[split[end]]
        costs = next_costs
        splits.append(split)

    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = splits.pop()[end]
    return boundaries[::-1]


def _bucket_index(boundaries: list[int]) -> Column:
    """Return the first bucket that fits ``n_tokens``, or -1 (never batched) if there are no tokens."""
    lower_bounds = lit([0, *boundaries]).cast("array<long>")
    exceeded_bounds = evaluate_once(
        col("n_tokens"), lambda length: F.filter(lower_bounds, lambda low: low < length)
    )
    return coalesce(array_size(exceeded_bounds), lit(0)) - 1


def _value_for_bucket(values: list[int]) -> Column:
    """Look up the value for the row's ``bucket``."""
    return lit(values).cast("array<long>")[col("bucket")]


def _assign_shuffle_order(
    distinct_df: DataFrame, max_copies: int, seed: int
) -> DataFrame:
    """Expand sequences into ``copies`` rows, each with a sort hash ``draw`` and a salt ``lane``."""
    num_partitions = get_shuffle_partitions(distinct_df.sparkSession)
    return (
        repeat_rows(distinct_df, col("copies"), max_copies, "digest")
        .withColumn("draw", xxhash64("digest", "repeat", lit(seed)))
        .withColumn("lane", pmod("draw", lit(num_partitions)))
    )


def pack_sequences(
    sequences: DataFrame, token_budget: int = 65_536, buckets: int = 16, seed: int = 0
) -> DataFrame:
    """Assign each sequence to a batch whose padded size is within ``token_budget``.

    Sequences are ordered within their bucket by a seeded hash, and only the last batch of a
    bucket can have free slots. Duplicate rows, such as the epochs of a document, are ordered
    independently. This costs an extra shuffle of the distinct sequences, which is skipped if the
    input has no duplicates. Only the histogram is collected to the driver: at most one row for
    each length up to the budget.

    Args:
        sequences: Rows with ``doc_id``, ``piece``, ``n_tokens`` and either ``text`` or
            ``token_ids``, e.g. from ``split_word_sequences`` or ``split_token_sequences``. Rows
            without tokens are dropped. Duplicate rows each get a slot, and ids may be null.
        token_budget: Maximum tokens per batch, including padding. A longer sequence is an error.
        buckets: Maximum number of length buckets.
        seed: Seed for the order within buckets.

    Returns:
        ``batch_id`` and ``slot`` (both consecutive from 0), ``bucket``, ``padded_length`` and
        ``padding``, followed by the input columns listed above.
    """
    content_columns = [
        name for name in ("text", "token_ids") if name in sequences.columns
    ]
    columns = ["doc_id", "piece", "n_tokens", *content_columns]
    hashed_df = sequences.select(*columns, xxhash64(*columns).alias("digest"))
    copies = F.count("*").alias("copies")
    copy_counts_df = materialize(
        hashed_df.groupBy("doc_id", "piece", "n_tokens", "digest").agg(copies)
    )
    max_copies = get_max_count(copy_counts_df, "copies")
    if max_copies > 1:
        distinct_df = hashed_df.groupBy(*columns, "digest").agg(copies)
    else:
        distinct_df = hashed_df.withColumn("copies", lit(1))

    counts_df = (
        _assign_shuffle_order(copy_counts_df.filter("n_tokens > 0"), max_copies, seed)
        .groupBy("n_tokens", "lane")
        .count()
    )
    counts_df = materialize(counts_df)
    if not counts_df.filter(col("n_tokens") > token_budget).isEmpty():
        raise ValueError(
            f"some sequences are longer than the budget of {token_budget} tokens"
        )
    histogram = dict(counts_df.groupBy("n_tokens").sum("count").collect())
    boundaries = optimal_boundaries(histogram, buckets)
    capacities = [token_budget // length for length in boundaries]
    batch_offsets = [0]
    for low, high, capacity in zip([0, *boundaries], boundaries, capacities):
        n_sequences = sum(
            count for length, count in histogram.items() if low < length <= high
        )
        batch_offsets.append(
            batch_offsets[-1] + (n_sequences + capacity - 1) // capacity
        )

    bucket = _bucket_index(boundaries)
    totals_df = counts_df.groupBy(bucket.alias("bucket"), "lane").agg(
        F.sum("count").alias("total")
    )
    ranked_df = with_exclusive_running_total(
        _assign_shuffle_order(distinct_df, max_copies, seed).withColumn(
            "bucket", bucket
        ),
        totals_df,
        "bucket",
        ["draw"],
        lit(1),
    ).withColumn("capacity", _value_for_bucket(capacities))
    return ranked_df.select(
        (_value_for_bucket(batch_offsets) + expr("before div capacity")).alias(
            "batch_id"
        ),
        (col("before") % col("capacity")).alias("slot"),
        "bucket",
        _value_for_bucket(boundaries).alias("padded_length"),
        (_value_for_bucket(boundaries) - col("n_tokens")).alias("padding"),
        *columns,
    )
