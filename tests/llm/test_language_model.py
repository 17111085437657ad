import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from assaymill.llm import katz
from assaymill.llm.backoff_scoring import score_texts
from assaymill.llm.katz import BackoffModel, fit_katz, good_turing_discounts
from assaymill.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    lower,
    documents_from_texts,
    sample_rows,
    split_words,
)


def ngrams(text, order) -> list[tuple]:
    padded = [None] * (order - 1) + split_words(lower(text)) + [None]
    return list(zip(*(padded[shift:] for shift in range(order))))


def build_reference_katz_model(texts, order):
    """Return an n-gram probability function using textbook Katz backoff over in-memory counts."""
    counts_by_context = defaultdict(dict)
    discounts = {}
    for length in range(1, order + 1):
        counts = Counter(ngram for text in texts for ngram in ngrams(text, length))
        discounts[length - 1] = good_turing_discounts(Counter(counts.values()), 5)
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count

    @cache
    def discounted_probs(context):
        counts = counts_by_context[context]
        discounted = {
            word: n - discounts[len(context)][min(n, 6) - 1]
            for word, n in counts.items()
        }
        total = sum(counts.values()) + (discounted == counts)
        return {word: mass / total for word, mass in discounted.items()}

    @cache
    def backoff_weight(context):
        lower_order_mass = (
            sum(probability((*context[1:], w)) for w in discounted_probs(context))
            if context
            else 0
        )
        return (1 - sum(discounted_probs(context).values())) / (1 - lower_order_mass)

    def probability(ngram):
        if not ngram:
            return 1 / len(counts_by_context[()])
        return discounted_probs(ngram[:-1]).get(ngram[-1]) or backoff_weight(
            ngram[:-1]
        ) * probability(ngram[1:])

    return probability


def log_probability(probability, text, order) -> float:
    return sum(math.log10(probability(ngram)) for ngram in ngrams(text, order))


def zipf_texts(seed, count) -> list[str]:
    rng = random.Random(seed)
    words = [f"w{rank}" for rank in range(3000)]
    weights = [1 / rank for rank in range(1, 3001)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randrange(60))) for _ in range(count)
    ]


def test_total_discounted_mass_equals_singleton_count():
    count_of_counts = {1: 1000, 2: 300, 3: 140, 4: 80, 5: 50, 6: 34}
    discounts = good_turing_discounts(count_of_counts, 5)
    assert (
        discounts[0] == pytest.approx(1 - (0.6 - 0.204) / (1 - 0.204))
        and discounts[-1] == 0
    )
    assert sum(
        d * count_of_counts[r] for r, d in enumerate(discounts, 1)
    ) == pytest.approx(1000)
    assert (
        good_turing_discounts({}, 2)
        == good_turing_discounts({1: 1, 3: 9}, 2)
        == (0, 0, 0)
    )


def test_reference_probabilities_sum_to_one_for_each_context():
    texts = zipf_texts(1, 100)
    probability = build_reference_katz_model(texts, 3)
    known_words = {None, *split_words(" ".join(texts))}
    vocabulary = known_words | {f"unknown {word}" for word in known_words}
    for context in [
        (),
        (None, None),
        ("w0",),
        ("w0", "w1"),
        ("w900", "w0"),
        ("new", "words"),
    ]:
        assert sum(
            probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "bound"), [(1, 50), (2, 1 << 21), (3, 200), (4, 1)])
def test_scores_match_reference_regardless_of_broadcast_limit(
    spark, store, monkeypatch, order, bound
):
    monkeypatch.setattr(katz, "MAX_LEXICON", bound)
    monkeypatch.setattr(katz, "MAX_BROADCAST", bound)
    train_texts = zipf_texts(1, 300) + ["always the same phrase"] * 150
    test_texts = [
        *train_texts[:20],
        *zipf_texts(2, 40),
        "always the other phrase",
        None,
    ]
    fit_katz(documents_from_texts(spark, train_texts), order, store=store)
    scored_df = score_texts(
        documents_from_texts(spark, test_texts), BackoffModel.load(store), bound
    )
    probability = build_reference_katz_model(train_texts, order)
    expected = {
        n: log_probability(probability, text, order)
        for n, text in enumerate(test_texts)
    }
    assert dict(scored_df.select("doc_id", "log_prob").collect()) == pytest.approx(
        expected, rel=1e-9
    )
    assert len(store.partitions(f"ngrams_{order}")) == 8
    with pytest.raises(FileExistsError):
        fit_katz(documents_from_texts(spark, train_texts), store=store)


def test_frequent_word_does_not_skew_shards(spark):
    texts = [" ".join(f"the w{100 * n + k}" for k in range(100)) for n in range(40)]
    shard_counts = (
        fit_katz(documents_from_texts(spark, texts))
        .levels[1]
        .ngrams.groupBy("shard")
        .count()
        .collect()
    )
    assert max(row["count"] for row in shard_counts) < 1.3 * 8000 / len(shard_counts)


def test_edge_case_scores_are_summed_by_doc_id(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    texts = [row[1] for row in EDGE_CASE_ROWS]
    probability = build_reference_katz_model(texts, 2)
    token_counts = Counter()
    log_probs = Counter()
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        token_counts[doc_id] += len(split_words(text)) + 1
        log_probs[doc_id] += log_probability(probability, text, 2)
    scored_rows = score_texts(docs_df, fit_katz(docs_df)).collect()
    assert {row.doc_id: row.n_tokens for row in scored_rows} == token_counts
    assert {row.doc_id: row.log_prob for row in scored_rows} == pytest.approx(
        dict(log_probs)
    )


def test_ranks_unseen_prose_above_shuffled_words_above_gibberish(spark, data_dir):
    texts = [row[1] for row in sample_rows(data_dir / "sf0.01")]
    words = split_words(" ".join(texts[:20]))
    variants = [
        words,
        random.Random(0).sample(words, len(words)),
        [f"?{word}" for word in words],
    ]
    model = fit_katz(documents_from_texts(spark, texts[20:]))
    prose, shuffled, gibberish = sorted(
        score_texts(
            documents_from_texts(spark, map(" ".join, variants)), model
        ).collect()
    )
    assert prose.log_prob > shuffled.log_prob > gibberish.log_prob


def test_empty_model_treats_all_tokens_as_out_of_vocabulary(spark):
    scored_df = score_texts(
        documents_from_texts(spark, ["two words"]),
        fit_katz(documents_from_texts(spark, [])),
    )
    assert scored_df.collect() == [(0, 3, 3, 0.0)]


def test_sample_corpus_is_scored_by_models_fit_on_training_split(spark, data_dir):
    texts = {row[0]: row[1] for row in sample_rows(data_dir / "sf0.001")}
    train_texts = [
        text for doc_id, text in texts.items() if zlib.crc32(b"%d" % doc_id) % 10
    ]
    counts = Counter(ngram for text in train_texts for ngram in ngrams(text, 1))
    total = counts.total() + 0.1 * (len(counts) + 1)
    probability = build_reference_katz_model(train_texts, 2)
    scored_rows = language_model_scores(spark, str(data_dir / "sf0.001")).collect()
    assert len(scored_rows) == len(texts)
    for row in scored_rows:
        text, tokens = texts[row.doc_id], ngrams(texts[row.doc_id], 1)
        assert row[2:5] == (
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        unigram_log_prob = log_probability(
            lambda token: (counts[token] + 0.1) / total, text, 1
        )
        assert row[5:] == pytest.approx(
            (unigram_log_prob, log_probability(probability, text, 2)), rel=1e-9
        )
