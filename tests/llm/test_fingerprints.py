import numpy as np
import pytest
from pyspark.sql.functions import col

from assaymill.llm.fingerprints import (
    EMPTY_BIN,
    FingerprintConfig,
    densify,
    fingerprint,
    fingerprint_documents,
    estimate_jaccard,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    edit,
    jaccard,
    generate_text,
    shingles_of,
)
from tests.support import create_df, get_executed_plan


def compute_similarities(spark, pairs, config=FingerprintConfig()) -> np.ndarray:
    fingerprints_df = create_df(spark, pairs, "a string, b string").select(
        fingerprint(col("a"), config).alias("a"),
        fingerprint(col("b"), config).alias("b"),
    )
    return np.ravel(
        fingerprints_df.select(estimate_jaccard(col("a"), col("b"), config)).collect()
    )


def test_densify_fills_empty_bins_uniformly_and_independently_per_row():
    minima = np.full((700, 256), EMPTY_BIN)
    minima[1:, [3, 4, 200, 255]] = 10, 11, 12, 13
    dense = densify(minima)
    assert (dense[0] == EMPTY_BIN).all() and (dense[1:] == densify(minima[1:2])).all()
    values, counts = np.unique(dense[1], return_counts=True)
    assert (
        values.tolist() == [10, 11, 12, 13] and counts.min() > 40 and dense[1, 4] == 11
    )


@pytest.mark.parametrize(("n_words", "changes"), [(14, 1), (100, 5), (2000, 60)])
@pytest.mark.parametrize("bits", [1, 4])
def test_jaccard_estimate_is_unbiased(spark, n_words, changes, bits):
    pairs = [
        (text, edit(text, changes, n))
        for n in range(120)
        for text in [generate_text(n, n_words)]
    ]
    errors = compute_similarities(spark, pairs, FingerprintConfig(bits=bits)) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.02 and errors.std() < 0.08


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    similarities = compute_similarities(
        spark, [(f"a{n}", f"b{n}") for n in range(200)] + [("", "word")]
    )
    assert similarities.min() == 0 and similarities.max() < 0.1
    assert compute_similarities(
        spark, [("Same  text", "same text"), (None, " ")]
    ).tolist() == [1, 1]


def test_edge_case_fingerprints_match_iff_shingle_sets_match(spark):
    fingerprints_df = fingerprint_documents(documents(spark, EDGE_CASE_ROWS))
    rows = fingerprints_df.collect()
    pairs = {(frozenset(shingles_of(row.text)), row.fingerprint) for row in rows}
    assert len(pairs) == len(dict(pairs)) == len({row.fingerprint for row in rows})
    assert [len(row.fingerprint) for row in rows] == [256] * len(EDGE_CASE_ROWS)
    assert "Exchange" not in get_executed_plan(fingerprints_df)
