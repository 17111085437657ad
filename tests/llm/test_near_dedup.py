import random
from itertools import combinations

import duckdb
import numpy as np
import pytest

from assaymill.definitions import get_sql_definition
from assaymill.llm import repeats
from assaymill.llm.low_bits import corrected_similarity, matching_field_fraction
from assaymill.llm.near_dedup import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
    compute_minhash_signatures,
)
from assaymill.llm.queries import near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    edit,
    jaccard,
    documents_from_texts,
    generate_text,
    shingles_of,
)
from tests.support import to_multiset


def brute_force_deduplicate(texts) -> list[tuple]:
    shingles = list(map(shingles_of, texts))
    components = np.arange(len(texts))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            components[components == max(components[[a, b]])] = min(components[[a, b]])
    return [
        (n, len(shingles[n]), component, n == component)
        for n, component in enumerate(components.tolist())
    ]


def make_near_duplicate_corpus() -> list[str]:
    """Build a shuffled corpus for testing near-duplicate detection.

    Includes a large cluster with outliers, a chain of successive edits, texts that share a
    passage, exact duplicates and pairs near the similarity threshold.
    """
    base = generate_text("base", 150)
    passage = generate_text("passage", 60)
    texts = [edit(base, n % 8, n) for n in range(200)] + [base.replace(" ", "\t ")] * 50
    texts += [f"{passage} {generate_text(n, 3 + n % 20)}" for n in range(80)]
    texts.append(generate_text("chain", 120))
    for step in range(40):
        texts.append(edit(texts[-1], 3, step))
    for length in (12, 11, 10, 9, 8, 7, 4):
        texts.append(" ".join(f"b{index}" for index in range(length)))
    texts += ["a b c d e f g h", "A b c d e f g", "b0 b1 b2 B3", "", None]
    return random.Random(0).sample(texts, len(texts))


@pytest.mark.parametrize("sizes", [(4, 3), MinHashConfig.block_sizes])
def test_components_match_brute_force_regardless_of_block_sizes(
    spark, sizes, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(repeats, "MIN_RUN", 8)
    texts = make_near_duplicate_corpus()
    components_df = find_near_duplicates(
        documents_from_texts(spark, texts), MinHashConfig(block_sizes=sizes)
    )
    assert to_multiset(components_df.drop("key")) == to_multiset(
        brute_force_deduplicate(texts)
    )


@pytest.mark.parametrize("bits", [1, 4])
def test_corrected_similarity_is_unbiased(spark, bits):
    texts = [
        text
        for n in range(150)
        for text in (generate_text(n, 100), edit(generate_text(n, 100), n % 15, n))
    ]
    signatures_df = compute_minhash_signatures(
        documents_from_texts(spark, texts), MinHashConfig(hashes=256, bits=bits)
    )
    packed = np.array(
        [row.signature for row in signatures_df.orderBy("doc_id").collect()]
    )
    estimates = corrected_similarity(
        matching_field_fraction(packed[::2], packed[1::2], bits), bits
    )
    errors = estimates - list(map(jaccard, texts[::2], texts[1::2]))
    assert (
        packed.shape[1] == 4 * bits
        and abs(errors.mean()) < 0.015
        and errors.std() < 0.06
    )


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    components_df = find_near_duplicates(docs_df).select(
        "doc_id", "component_id", "kept"
    )
    expected = [
        (row[0], 7 if row[0] == 8 else row[0], row[0] != 8) for row in EDGE_CASE_ROWS
    ]
    assert to_multiset(components_df) == to_multiset(expected)
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(
        docs_df.filter("NOT doc_id <=> 8").distinct()
    )


def test_sample_corpus_matches_sql_definition(spark, data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/sf0.01/documents.parquet").create_view(
            "documents"
        )
        expected = conn.sql(get_sql_definition("near_duplicates")).fetchall()
    assert to_multiset(near_duplicates(spark, f"{data_dir}/sf0.01")) == to_multiset(
        expected
    )
