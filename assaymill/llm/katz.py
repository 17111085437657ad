"""Fit an unpruned Katz backoff language model (Katz, 1987) of any order.

For a word w following a context h, where h' is h without its first word::

    P(w | h) = (count(h w) - discount) / total(h)    if h w was seen
             = backoff(h) * P(w | h')                otherwise

Discounts follow Good-Turing, and each backoff weight normalises P(w | h) to sum to exactly one.
The probability mass discounted from unigrams is split evenly among out-of-vocabulary (OOV) words,
which are assumed to be as numerous as known words. Assigning the full mass to each OOV word would
make gibberish score better than prose.

A model is stored as a set of tables: ``lexicon``, ``discounts`` and, for each order k,
``ngrams_k`` (partitioned by shard) and ``contexts_k``.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    element_at,
    expr,
    least,
    lit,
    log10,
)

from assaymill.llm.ngrams import (
    BOUNDARY,
    Sharding,
    as_matrix,
    count_ngrams,
    hash_ngrams,
    word_column_names,
    encode_word_ids,
)
from assaymill.llm.running_totals import get_shuffle_partitions
from assaymill.llm.text import text_or_empty
from assaymill.operators.joins import lookup_join
from assaymill.sources.scratch import freeing_shuffles, materialize, scratch_scope
from assaymill.sources.store import Layout, TableStore

# Only entries above 1/n of all tokens are collected or broadcast, which gives fewer than n rows.
MAX_LEXICON = 1 << 23
MAX_BROADCAST = 1 << 21
# A context is a hot key if it alone would fill more than this fraction of an average shard.
HOT_KEY_FRACTION = 0.25


@dataclass(frozen=True)
class NgramLevel:
    """Model tables and discounts for a single n-gram order.

    Attributes:
        ngrams: N-gram word columns and ``count``.
        contexts: Context word columns, ``total`` and ``log_backoff``.
        discounts: Amounts subtracted from counts 1, 2, ...; the last applies to all higher counts.
    """

    ngrams: DataFrame
    contexts: DataFrame
    discounts: tuple[float, ...]


@dataclass(frozen=True)
class BackoffModel:
    """A fitted model: its lexicon, levels from unigrams upwards and training token count."""

    lexicon: pd.Index
    levels: tuple[NgramLevel, ...]
    train_tokens: int

    @classmethod
    def load(cls, store: TableStore) -> "BackoffModel":
        """Load the model that ``fit_katz`` wrote to ``store``."""
        levels = tuple(
            NgramLevel(
                store.read(f"ngrams_{order}"),
                store.read(f"contexts_{order}"),
                tuple(discounts),
            )
            for order, discounts in sorted(store.read("discounts").collect())
        )
        words = store.read("lexicon").toArrow().sort_by("rank")["word"]
        return cls(pd.Index(words.to_numpy()), levels, _count_tokens(levels[0].ngrams))

    def additive_unigrams(self, pseudo_count: float) -> "BackoffModel":
        """Build a unigram baseline with additive smoothing over known words and one OOV token."""
        unigrams_df = self.levels[0].ngrams
        total = self.train_tokens + pseudo_count * (F.count("*") + 1)
        empty_context_df = unigrams_df.agg(
            total.alias("total"), log10(pseudo_count / total).alias("log_backoff")
        )
        level = NgramLevel(unigrams_df, materialize(empty_context_df), (-pseudo_count,))
        return BackoffModel(self.lexicon, (level,), self.train_tokens)


def good_turing_discounts(
    count_of_counts: Mapping[int, int], cutoff: int
) -> tuple[float, ...]:
    """Return the discounts for counts 1 to ``cutoff``, followed by 0 for higher, reliable counts.

    ``count_of_counts[r]`` is the number of n-grams seen r times. A count is not discounted if
    these statistics are too sparse or noisy to give a discount ratio between 0 and 1.
    """
    n = [count_of_counts.get(count, 0) for count in range(cutoff + 2)]
    cutoff_correction = (cutoff + 1) * n[cutoff + 1] / n[1] if n[1] else 1.0

    def compute_discount(count: int) -> float:
        if not n[count] or cutoff_correction >= 1:
            return 0.0
        ratio = (
            (count + 1) * n[count + 1] / (count * n[count]) - cutoff_correction
        ) / (1 - cutoff_correction)
        return count * (1 - ratio) if 0 < ratio < 1 - 1e-6 else 0.0

    return (*map(compute_discount, range(1, cutoff + 1)), 0.0)


def _count_tokens(words: DataFrame) -> int:
    return words.agg(F.sum("count")).first()[0] or 0


def _apply_discount(count_col: str, discounts: tuple[float, ...]) -> Column:
    discount_index = least(col(count_col), lit(len(discounts))).cast("int")
    return col(count_col) - element_at(lit(list(discounts)), discount_index)


def _with_lower_order_counts(
    ngrams_df: DataFrame, lower_level: NgramLevel, order: int, num_tokens: int
) -> DataFrame:
    """Add ``shorter``, the count of each n-gram's suffix (all but its first word).

    Frequent suffixes are broadcast to avoid hot keys in the shuffle join of the remaining rows.
    """
    suffix_cols = word_column_names(order - 1)
    counts_df = lower_level.ngrams.select(*suffix_cols, col("count").alias("shorter"))
    frequent_df = broadcast(
        counts_df.where(col("shorter") > num_tokens / MAX_BROADCAST)
    )
    broadcast_joined_df = ngrams_df.join(frequent_df, suffix_cols, "left")
    shuffle_joined_df = (
        broadcast_joined_df.where("shorter IS NULL")
        .drop("shorter")
        .join(counts_df, suffix_cols)
    )
    return broadcast_joined_df.where("shorter IS NOT NULL").unionByName(
        shuffle_joined_df
    )


def _compute_context_backoffs(
    ngrams_df: DataFrame,
    discounts: tuple[float, ...],
    levels: list[NgramLevel],
    num_tokens: int,
) -> DataFrame:
    """Compute ``total`` and ``log_backoff`` per context for the next order above ``levels``."""
    context_cols = word_column_names(len(levels) + 1)[:-1]
    observed_count = coalesce(F.sum("count"), lit(0)).cast("double")
    total_discount = coalesce(
        F.sum(col("count") - _apply_discount("count", discounts)), lit(0.0)
    )
    # Reserve one count if a context has no discount, or unseen words would get zero probability.
    reserved_count = (total_discount == 0).cast("double")
    agg_exprs = [
        (observed_count + reserved_count).alias("total"),
        ((total_discount + reserved_count) / (observed_count + reserved_count)).alias(
            "spare"
        ),
    ]
    if not levels:
        stats_df = ngrams_df.agg(
            *agg_exprs, expr("greatest(count(*), 1) AS unknown_words")
        )
        return stats_df.selectExpr(
            "total", "log10(spare / unknown_words) AS log_backoff"
        )

    lower_level = levels[-1]
    covered_count = F.sum(_apply_discount("shorter", lower_level.discounts)).alias(
        "covered"
    )
    joined_df = _with_lower_order_counts(
        ngrams_df, lower_level, len(levels) + 1, num_tokens
    )
    stats_df = joined_df.groupBy(*context_cols).agg(*agg_exprs, covered_count)
    lower_totals_df = lower_level.contexts.select(
        *context_cols[1:], col("total").alias("shorter_total")
    )
    if context_cols[1:]:
        stats_df = lookup_join(stats_df, lower_totals_df, context_cols[1:])
    else:
        stats_df = stats_df.withColumn("shorter_total", lower_totals_df.scalar())
    log_backoff = expr(
        "log10(spare * shorter_total / (shorter_total - covered)) AS log_backoff"
    )
    return stats_df.select(*context_cols, "total", log_backoff)


def _count_words(
    texts_df: DataFrame, num_shards: int
) -> tuple[DataFrame, pd.Index, int]:
    """Return the unigram counts, the lexicon of frequent words and the total token count."""
    unigram_sharding = Sharding(
        num_shards, pd.Index(hash_ngrams(np.empty((0, 1), np.int64)))
    )
    counts_df = materialize(
        count_ngrams(texts_df, 1, pd.Index([], np.int64), unigram_sharding)
    )
    num_tokens = _count_tokens(counts_df)
    frequent_words = (
        counts_df.where(col("count") > num_tokens / MAX_LEXICON)
        .select("w0", "count")
        .toArrow()
    )
    ranked_words = frequent_words.sort_by(
        [("count", "descending"), ("w0", "ascending")]
    )
    lexicon = pd.Index(ranked_words["w0"].to_numpy())

    @arrow_udf("long")
    def encode_words(words: pa.Array) -> pa.Array:
        return pa.array(encode_word_ids(words.to_numpy(), lexicon))

    return counts_df.withColumn("w0", encode_words("w0")), lexicon, num_tokens


def _find_hot_contexts(
    lower_level: NgramLevel, order: int, lexicon: pd.Index, threshold: float
) -> pd.Index:
    """Find contexts to spread across shards: frequent lower-order n-grams and start padding."""
    hot_contexts = (
        lower_level.ngrams.where(col("count") > threshold)
        .select(word_column_names(order - 1))
        .toArrow()
    )
    padding = encode_word_ids(np.full(order - 1, BOUNDARY), lexicon)[:, None]
    return pd.Index(hash_ngrams(np.hstack([as_matrix(hot_contexts), padding]))).unique()


def fit_katz(
    documents: DataFrame,
    order: int = 2,
    cutoff: int = 5,
    store: TableStore | None = None,
) -> BackoffModel:
    """Count all n-grams of ``documents.text`` up to ``order`` and store the model.

    Counts above ``cutoff`` are not discounted. Rows are not deduplicated, and a null text
    contributes only its end token. A model fitted on empty input gives every text probability one.
    To persist a model, pass a dedicated ``store``; it can be loaded once the fit has finished.
    """
    spark = documents.sparkSession
    num_shards = get_shuffle_partitions(documents.sparkSession)
    store = store or TableStore.temporary(spark)
    if store.exists("discounts"):
        raise FileExistsError(f"{store.location} already holds a model")
    texts_df = documents.select(text_or_empty().alias("text"))
    shard_layout = Layout("shard", col("shard"), rebalance=False)
    levels: list[NgramLevel] = []
    with scratch_scope(spark), freeing_shuffles(spark):
        counts_df, lexicon, num_tokens = _count_words(texts_df, num_shards)
        for length in range(1, order + 1):
            if levels:
                hot_contexts = _find_hot_contexts(
                    levels[-1],
                    length,
                    lexicon,
                    HOT_KEY_FRACTION * num_tokens / num_shards,
                )
                counts_df = count_ngrams(
                    texts_df, length, lexicon, Sharding(num_shards, hot_contexts)
                )
            ngrams_df = store.replace(f"ngrams_{length}", counts_df, shard_layout)
            count_of_counts_df = (
                ngrams_df.where(col("count") <= cutoff + 1)
                .groupBy("count")
                .agg(F.count("*"))
            )
            discounts = good_turing_discounts(
                dict(count_of_counts_df.collect()), cutoff
            )
            contexts_df = _compute_context_backoffs(
                ngrams_df, discounts, levels, num_tokens
            )
            levels.append(
                NgramLevel(
                    ngrams_df,
                    store.replace(f"contexts_{length}", contexts_df),
                    discounts,
                )
            )

    lexicon_table = pa.table(
        {"rank": np.arange(len(lexicon)), "word": lexicon.to_numpy()}
    )
    store.replace("lexicon", spark.createDataFrame(lexicon_table))
    discounts_table = pa.table(
        {
            "order": range(1, order + 1),
            "discounts": [level.discounts for level in levels],
        }
    )
    store.replace("discounts", spark.createDataFrame(discounts_table))
    return BackoffModel(lexicon, tuple(levels), num_tokens)
