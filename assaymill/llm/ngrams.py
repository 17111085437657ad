"""Exact, sharded counting of the word n-grams in a corpus.

A word's id is a 63-bit hash, stored as a negative number. Frequent words in the *lexicon* are
encoded by rank instead, which takes a quarter of the bytes. A single boundary token terminates each
text and pads its start. N-grams are stored as the columns of a matrix with one row per position.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from assaymill.llm.hashing import (
    combine_hashes,
    positions_within_runs,
    iter_text_slices,
    hash_words,
)
from assaymill.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    ShardBatches,
    address,
    shuffle_and_map_shards,
)

BOUNDARY = np.iinfo(np.int64).min
SLICE_BYTES = 4 << 20


def word_column_names(order: int) -> list[str]:
    """Return an n-gram table's word columns, named by distance from the predicted word."""
    return [f"w{distance}" for distance in reversed(range(order))]


def as_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Reinterpret the bits of a table's 64-bit columns as the rows of an int64 matrix."""
    columns = [column.to_numpy().view(np.int64) for column in table.columns]
    return np.array(columns, np.int64).reshape(table.num_columns, table.num_rows)


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash for each n-gram or context."""
    return combine_hashes(ngrams, ngrams.shape[1])


def encode_word_ids(word_hashes: np.ndarray, lexicon: pd.Index) -> np.ndarray:
    """Replace the hashes of words in the lexicon with their ranks."""
    ranks = lexicon.get_indexer(word_hashes)
    return np.where(ranks < 0, word_hashes, ranks)


def extract_ngrams(
    texts: pa.Array, order: int, lexicon: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each token, and the token count of each text."""
    words = hash_words(texts)
    word_hashes = words.values.view(np.int64) | BOUNDARY
    padded_ids = encode_word_ids(
        np.insert(word_hashes, np.repeat(words.bounds, order), BOUNDARY), lexicon
    )
    token_counts = words.sizes + 1
    text_offsets = words.bounds[:-1] + order * np.arange(len(token_counts)) + 1
    starts = np.repeat(text_offsets, token_counts) + positions_within_runs(token_counts)
    return (
        np.stack([padded_ids[shift:][starts] for shift in range(order)]),
        token_counts,
    )


@dataclass(frozen=True)
class Sharding:
    """Hash-partitions n-grams by context, or by full n-gram for ``hot`` contexts to avoid skew."""

    shards: int
    hot: pd.Index

    def of_contexts(self, contexts: np.ndarray) -> np.ndarray:
        """Return the shard of each context. Only valid for contexts that are not hot."""
        return hash_ngrams(contexts) % np.uint64(self.shards)

    def of_ngrams(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the shard of each n-gram."""
        keys = hash_ngrams(ngrams[:-1])
        is_hot = self.hot.get_indexer(keys) >= 0
        keys[is_hot] = hash_ngrams(ngrams[:, is_hot])
        return keys % np.uint64(self.shards)


def _sum_ngram_counts(records: np.ndarray) -> np.ndarray:
    """Sum the counts (the last row) per distinct n-gram, and sort the result by n-gram."""
    codes = np.zeros(records.shape[1], np.int64)
    for word_ids in records[:-1]:
        ranks, distinct = pd.factorize(word_ids, sort=True)
        codes = pd.factorize(codes, sort=True)[0] * len(distinct) + ranks
    sort_indices = np.argsort(codes)
    group_starts = np.flatnonzero(np.diff(codes[sort_indices], prepend=-1))
    counts = np.add.reduceat(records[-1][sort_indices], group_starts)
    return np.vstack([records[:-1].take(sort_indices[group_starts], axis=1), counts])


def count_ngrams(
    texts: DataFrame, order: int, lexicon: pd.Index, sharding: Sharding
) -> DataFrame:
    """Return one row per distinct n-gram in ``text``, with its word ids, ``count`` and ``shard``.

    Counts are pre-aggregated per slice of texts, so frequent n-grams do not skew the shuffle.
    """
    columns = [*word_column_names(order), "count", "shard"]

    def count_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"], SLICE_BYTES):
                ngrams, _ = extract_ngrams(batch["text"][text_slice], order, lexicon)
                ngram_counts = _sum_ngram_counts(
                    np.vstack([ngrams, np.ones_like(ngrams[0])])
                )
                yield from address(
                    0, ngram_counts, sharding.of_ngrams(ngram_counts[:-1])
                )

    def merge_counts(shard_batches: ShardBatches) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for _, records in shard_batches:
            partial_counts.append(records)
            if sum(part.size for part in partial_counts) > 4 * partial_counts[0].size:
                partial_counts = [_sum_ngram_counts(np.hstack(partial_counts))]
        ngram_counts = _sum_ngram_counts(np.hstack(partial_counts))
        shard_ids = np.full(
            ngram_counts.shape[1],
            sharding.of_ngrams(ngram_counts[:-1, :1])[0],
            np.int64,
        )
        yield from pa.table([*ngram_counts, shard_ids], columns).to_batches(1 << 16)

    shuffle_blocks = texts.select("text").mapInArrow(count_slices, SHUFFLE_BLOCK_SCHEMA)
    return shuffle_and_map_shards(
        shuffle_blocks, merge_counts, ", ".join(f"{name} long" for name in columns)
    )
