import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assaymill.llm.packing import (
    optimal_boundaries,
    pack_sequences,
    split_token_sequences,
    split_word_sequences,
)
from assaymill.llm.queries import packed_batches
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    document,
    documents,
    documents_from_texts,
    generate_text,
    sample_rows,
    split_words,
)
from tests.support import to_multiset


def padding(histogram, boundaries) -> int:
    padded_lengths = {
        size: min(b for b in boundaries if b >= size) for size in histogram
    }
    return sum(
        count * (padded_lengths[size] - size) for size, count in histogram.items()
    )


def assert_well_packed(rows, token_budget):
    batches = defaultdict(list)
    boundaries = sorted({row.padded_length for row in rows})
    for row in rows:
        batches[row.batch_id].append(row)
        assert row.padded_length == min(b for b in boundaries if b >= row.n_tokens)
        assert row.padded_length == boundaries[row.bucket] == row.n_tokens + row.padding
    assert sorted(batches) == list(range(len(batches)))
    partial_batch_lengths = []
    for batch in batches.values():
        (length,) = {row.padded_length for row in batch}
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        assert len(batch) * length <= token_budget
        partial_batch_lengths += [length] * (len(batch) < token_budget // length)
    assert len(partial_batch_lengths) == len(set(partial_batch_lengths))


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 99), max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimise_padding(histogram, n_buckets):
    boundaries = optimal_boundaries(histogram, n_buckets)
    lengths = sorted(histogram)
    candidates = combinations(lengths, min(n_buckets - 1, len(lengths)))
    assert len(boundaries) <= n_buckets and boundaries == sorted(set(boundaries))
    min_padding = min(
        padding(histogram, [*candidate, *lengths[-1:]]) for candidate in candidates
    )
    assert padding(histogram, boundaries) == min_padding


def test_packs_each_edge_case_word_once_regardless_of_partitioning(
    spark, no_broadcasts
):
    def pack_and_collect(docs_df):
        return pack_sequences(
            split_word_sequences(docs_df, 64), token_budget=200, buckets=3
        ).collect()

    rows = pack_and_collect(documents(spark, EDGE_CASE_ROWS))
    assert_well_packed(rows, 200)
    expected = [
        (row[0], start // 64, *words[start : start + 64])
        for row in EDGE_CASE_ROWS
        for words in [split_words(row[1])]
        for start in range(0, len(words), 64)
    ]
    assert to_multiset(
        (row.doc_id, row.piece, *split_words(row.text)) for row in rows
    ) == to_multiset(expected)
    assert to_multiset(rows) == to_multiset(
        pack_and_collect(documents(spark, EDGE_CASE_ROWS[::-1]).repartition(5))
    )


def test_document_copies_are_spread_across_batches(spark):
    repeated_df = documents(
        spark, [document(n, generate_text(n, 10)) for n in range(400)] * 3
    )
    rows = pack_sequences(split_word_sequences(repeated_df), token_budget=100).collect()
    assert_well_packed(rows, 100)
    assert (
        len(rows) == 1200 and len({(row.doc_id, row.batch_id) for row in rows}) > 1170
    )


def test_heavily_duplicated_row_is_spread_evenly_across_batches(spark, no_broadcasts):
    corpus = [document(n, "two words") for n in range(5000)] + [
        document(-1, "the flood")
    ] * 5000
    rows = pack_sequences(
        split_word_sequences(documents(spark, corpus)), token_budget=2000
    ).collect()
    assert_well_packed(rows, 2000)
    duplicate_counts = Counter(row.batch_id for row in rows if row.doc_id == -1)
    assert (
        duplicate_counts.total() == 5000
        and len(duplicate_counts) == 10
        and max(duplicate_counts.values()) < 570
    )


def test_rejects_sequence_longer_than_token_budget(spark):
    with pytest.raises(ValueError, match="longer than the budget"):
        pack_sequences(
            split_word_sequences(documents_from_texts(spark, ["a b c"])), token_budget=2
        )


def test_packed_token_ids_decode_to_original_texts(spark):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [generate_text(1, 300, "fr"), "🎁 <|endoftext|>", "", None]
    rows = pack_sequences(
        split_token_sequences(documents_from_texts(spark, texts), tokenizer_path, 50),
        120,
    ).collect()
    assert_well_packed(rows, 120)
    for doc_id, text in enumerate(texts):
        chunks = sorted(
            (row.piece, row.token_ids) for row in rows if row.doc_id == doc_id
        )
        token_ids = [token for _, chunk in chunks for token in chunk]
        assert tokenizers.Tokenizer.from_file(tokenizer_path).decode(token_ids) == (
            text or ""
        )


def test_sample_corpus_can_be_reconstructed_from_batches(spark, data_dir):
    rows = packed_batches(spark, str(data_dir / "sf0.01")).collect()
    texts = defaultdict(str)
    assert_well_packed(rows, 65_536)
    for row in sorted(rows, key=lambda row: row.piece):
        texts[row.doc_id] += row.text
    assert texts == {
        row[0]: row[1]
        for row in sample_rows(data_dir / "sf0.01")
        if split_words(row[1])
    }
    assert sum(row.padding for row in rows) < 0.15 * sum(row.n_tokens for row in rows)
