"""Score texts with a backoff model that is too large to broadcast.

Each token becomes an n-gram query against the model's highest order. Frequent n-grams are
resolved map-side from a size-bounded broadcast, so no n-gram in the model causes shard skew. The
remaining queries are shuffled to the shard that holds their n-gram. On a miss, the shard adds the
context's backoff weight and queries the next lower order in the same way.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif

from assaymill.llm.hashing import iter_text_slices
from assaymill.llm.katz import HOT_KEY_FRACTION, MAX_BROADCAST, BackoffModel, NgramLevel
from assaymill.llm.ngrams import (
    SLICE_BYTES,
    Sharding,
    as_matrix,
    hash_ngrams,
    extract_ngrams,
    word_column_names,
)
from assaymill.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    ShardBatches,
    address,
    shuffle_and_map_shards,
    coalesce_matrices,
)
from assaymill.llm.running_totals import get_shuffle_partitions
from assaymill.llm.text import text_or_empty

# Shuffle block types, in the order in which a shard must receive them.
NGRAMS, CONTEXTS, QUESTIONS, SUMS = range(4)
NO_ID = -(2**63)

Batches = Iterator[pa.RecordBatch]


class NgramLookup:
    """In-memory index of model table records, keyed by their first ``key_width`` fields."""

    def __init__(self, records: np.ndarray, key_width: int):
        self._index = pd.Index(hash_ngrams(records[:key_width]))
        self._values = np.pad(records[key_width:], ((0, 0), (0, 1)))

    def find(self, words: np.ndarray) -> np.ndarray:
        """Return the value fields for each column of ``words``, or zeros for a missing key."""
        return self._values.take(self._index.get_indexer(hash_ngrams(words)), axis=1)


@dataclass(frozen=True)
class Scorer:
    """Scoring state for one n-gram order, sent to every task. Backs off to ``lower``."""

    order: int
    discounts: np.ndarray
    sharding: Sharding
    frequent_ngrams: NgramLookup
    frequent_contexts: NgramLookup
    hot_contexts: np.ndarray
    lower: "Scorer | None"

    def ask(self, doc_ids: np.ndarray, ngrams: np.ndarray) -> Batches:
        """Score frequent n-grams locally and route the remaining queries to their shards."""
        (counts,) = self.frequent_ngrams.find(ngrams)
        found = counts > 0
        totals, _ = self.frequent_contexts.find(
            ngrams[:-1].compress(found, axis=1)
        ).view(float)
        yield from self.credit(
            doc_ids[found], log_prob=self._log_probs(counts[found], totals)
        )
        queries = np.vstack([ngrams, doc_ids]).compress(~found, axis=1)
        yield from address(QUESTIONS, queries, self.sharding.of_ngrams(queries[:-1]))

    def answer(self, arrivals: ShardBatches) -> Batches:
        """Load one shard of this order's tables into memory and score its queries as a stream."""
        tables = {
            NGRAMS: [np.empty((self.order + 1, 0), np.int64)],
            CONTEXTS: [self.hot_contexts],
        }
        for block_type, records in arrivals:
            if block_type == SUMS:
                yield from self.credit(records[0], *records[1:].view(float))
            elif block_type == QUESTIONS:
                if tables:
                    ngram_lookup = NgramLookup(
                        np.hstack(tables.pop(NGRAMS)), self.order
                    )
                    context_lookup = NgramLookup(
                        np.hstack(tables.pop(CONTEXTS)), self.order - 1
                    )
                yield from self._evaluate(
                    ngram_lookup, context_lookup, records[-1], records[:-1]
                )
            else:
                tables[block_type].append(records)

    def credit(
        self, doc_ids: np.ndarray, n_tokens=0.0, n_unknown=0.0, log_prob=0.0
    ) -> Batches:
        """Pre-aggregate metrics by document and route the partial sums for final aggregation."""
        partial_sums = _sum_by_document(doc_ids, n_tokens, n_unknown, log_prob)
        return address(SUMS, partial_sums, self.sharding.of_contexts(partial_sums[:1]))

    def _evaluate(
        self,
        ngram_lookup: NgramLookup,
        context_lookup: NgramLookup,
        doc_ids: np.ndarray,
        ngrams: np.ndarray,
    ) -> Batches:
        (counts,) = ngram_lookup.find(ngrams)
        totals, log_terms = context_lookup.find(ngrams[:-1]).view(float)
        found = counts > 0
        log_terms[found] = self._log_probs(counts[found], totals[found])
        yield from self.credit(
            doc_ids, n_unknown=0.0 if self.lower else ~found, log_prob=log_terms
        )
        if self.lower:
            yield from self.lower.ask(
                doc_ids[~found], ngrams[1:].compress(~found, axis=1)
            )

    def _log_probs(self, counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
        return np.log10(
            (counts - self.discounts.take(counts - 1, mode="clip")) / totals
        )


def _sum_by_document(doc_ids: np.ndarray, *metrics: np.ndarray | float) -> np.ndarray:
    """Return one record per document: its ID and its metric sums, bit-cast to int64."""
    group_indices, unique_ids = pd.factorize(doc_ids, sort=True)
    sums = [
        np.bincount(group_indices, np.broadcast_to(metric, len(group_indices)))
        for metric in metrics
    ]
    return np.vstack([unique_ids, np.array(sums, float).view(np.int64)])


def _select_level_tables(level: NgramLevel, order: int) -> tuple[DataFrame, DataFrame]:
    word_cols = word_column_names(order)
    contexts_df = level.contexts.select(*word_cols[:-1], "total", "log_backoff")
    return level.ngrams.select(*word_cols, "count"), contexts_df


def _build_scorer(
    model: BackoffModel, order: int, num_shards: int, max_broadcast: int
) -> Scorer:
    level = model.levels[order - 1]
    ngrams, contexts = _select_level_tables(level, order)
    hot_threshold = HOT_KEY_FRACTION * model.train_tokens / num_shards
    broadcast_threshold = min(hot_threshold, model.train_tokens / max_broadcast)
    ngrams = as_matrix(
        ngrams.where(col("count") > max(broadcast_threshold, 1)).toArrow()
    )
    contexts = as_matrix(contexts.where(col("total") > broadcast_threshold).toArrow())
    hot_contexts = contexts.compress(contexts[-2].view(float) > hot_threshold, axis=1)
    return Scorer(
        order,
        np.array(level.discounts),
        Sharding(num_shards, pd.Index(hash_ngrams(hot_contexts[:-2]))),
        NgramLookup(ngrams, order),
        NgramLookup(contexts, order - 1),
        hot_contexts,
        (
            _build_scorer(model, order - 1, num_shards, max_broadcast)
            if order > 1
            else None
        ),
    )


def _route_ngrams(sharding: Sharding, batches: Batches) -> Batches:
    for records in coalesce_matrices(map(as_matrix, batches)):
        yield from address(NGRAMS, records, sharding.of_ngrams(records[:-1]))


def _route_contexts(sharding: Sharding, batches: Batches) -> Batches:
    for records in coalesce_matrices(map(as_matrix, batches)):
        records = records.compress(
            sharding.hot.get_indexer(hash_ngrams(records[:-2])) < 0, axis=1
        )
        yield from address(CONTEXTS, records, sharding.of_contexts(records[:-2]))


def _aggregate_document_scores(arrivals: ShardBatches) -> Batches:
    for _, records in arrivals:
        sums = _sum_by_document(records[0], *records[1:].view(float))
        yield pa.record_batch(
            [sums[0], *sums[1:].view(float)], ["id", "tokens", "unknown", "log"]
        )


def score_texts(
    documents: DataFrame, model: BackoffModel, max_broadcast: int = MAX_BROADCAST
) -> DataFrame:
    """Compute the log probability of each document's words and end token under ``model``.

    ``max_broadcast`` bounds the rows broadcast from each table. It does not affect the result.

    Returns:
        One row per ``doc_id``, which must be an integer, with ``n_tokens``, ``n_unknown``
        (out-of-vocabulary tokens) and ``log_prob`` (base 10). A null text is scored as just the
        end token. Rows with the same ID, including a null ID, are aggregated as one document.
    """
    num_shards = get_shuffle_partitions(documents.sparkSession)
    top_scorer = _build_scorer(model, len(model.levels), num_shards, max_broadcast)
    lexicon = model.lexicon

    def emit_queries(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], SLICE_BYTES):
                doc_ids = batch["id"][row_slice].to_numpy()
                ngrams, token_counts = extract_ngrams(
                    batch["text"][row_slice], top_scorer.order, lexicon
                )
                yield from top_scorer.credit(doc_ids, n_tokens=token_counts)
                yield from top_scorer.ask(np.repeat(doc_ids, token_counts), ngrams)

    id_col = coalesce(col("doc_id").cast("long"), lit(NO_ID)).alias("id")
    blocks_df = documents.select(id_col, text_or_empty().alias("text")).mapInArrow(
        emit_queries, SHUFFLE_BLOCK_SCHEMA
    )
    scorer = top_scorer
    while scorer:
        ngrams_df, contexts_df = _select_level_tables(
            model.levels[scorer.order - 1], scorer.order
        )
        blocks_df = blocks_df.union(
            ngrams_df.mapInArrow(
                partial(_route_ngrams, scorer.sharding), SHUFFLE_BLOCK_SCHEMA
            )
        )
        blocks_df = blocks_df.union(
            contexts_df.mapInArrow(
                partial(_route_contexts, scorer.sharding), SHUFFLE_BLOCK_SCHEMA
            )
        )
        blocks_df = shuffle_and_map_shards(
            blocks_df, scorer.answer, SHUFFLE_BLOCK_SCHEMA
        )
        scorer = scorer.lower
    sums_df = shuffle_and_map_shards(
        blocks_df,
        _aggregate_document_scores,
        "id long, tokens double, unknown double, log double",
    )
    return sums_df.groupBy(nullif(col("id"), lit(NO_ID)).alias("doc_id")).agg(
        F.sum("tokens").cast("long").alias("n_tokens"),
        F.sum("unknown").cast("long").alias("n_unknown"),
        F.sum("log").alias("log_prob"),
    )
