import re
from collections import Counter

import numpy as np
import pytest

from assaymill.llm.mcd import chi_square_quantile, fit_mcd
from assaymill.llm.quality_rules import (
    COUNT_COLUMNS,
    drop_low_quality,
    evaluate_quality,
)
from assaymill.llm.queries import quality_outliers
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    document,
    documents,
    generate_text,
    sample_rows,
    split_words,
)
from tests.support import to_multiset, create_df


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def make_symbol_heavy_text(seed) -> str:
    return generate_text(seed, 120).replace(" ", " | ")


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 5) == pytest.approx(12.8325, abs=1e-3)
    assert chi_square_quantile(0.5, 2) == pytest.approx(2 * np.log(2))


def test_mcd_fits_each_cohort_despite_20_percent_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[1.0, 0.8], [0.8, 1.0]])
    inliers = rng.multivariate_normal([0, 0], covariance, 8000)
    sample = np.vstack([inliers, rng.normal([4, -4], 0.3, (2000, 2))])
    rows = [(cohort, a + 10 * cohort, b) for cohort in (0, 1) for a, b in sample]
    points_df = create_df(spark, rows, "cohort int, a double, b double")
    fits = fit_mcd(
        points_df.selectExpr("cohort", "array(a, b) AS x"), [0.01, 0.01]
    ).collect()
    assert len(fits) == 2
    for fit in fits:
        a, b, c = fit.inverse
        assert fit.center == pytest.approx([10 * fit.cohort, 0], abs=0.1)
        estimate = np.linalg.inv([[a, b], [b, c]])
        assert estimate / estimate[0, 0] == pytest.approx(covariance, abs=0.05)
        assert fit.log_det == pytest.approx(np.log(np.linalg.det(estimate)))


def test_outlier_detection_is_per_cohort_and_unaffected_by_duplicates(spark, native):
    rows = [document(n, generate_text(n, 100 + n)) for n in range(60)]
    rows += [
        document(100 + n, make_symbol_heavy_text(n), source="tables") for n in range(30)
    ]
    rows += [document(200 + n, make_symbol_heavy_text("flood")) for n in range(100)]
    rows += [
        document(300, generate_text(300, 100), source="tables"),
        document(301, generate_text(1, 99).upper()),
    ]
    rows += [
        document(400, generate_text(400, 100), source="rare"),
        document(401, make_symbol_heavy_text(1), "xx"),
    ]
    passed_df = evaluate_quality(documents(spark, rows)).filter("kept").select("doc_id")
    assert {row.doc_id for row in passed_df.collect()} == {
        *range(60),
        *range(100, 130),
        400,
    }


def test_computes_metrics_for_each_edge_case_row(spark, no_broadcasts):
    quality_df = evaluate_quality(documents(spark, EDGE_CASE_ROWS))
    expected = [(row[0], *compute_expected_metrics(row[1])) for row in EDGE_CASE_ROWS]
    assert to_multiset(
        quality_df.select("doc_id", *COUNT_COLUMNS, "base_failed")
    ) == to_multiset(expected)
    assert quality_df.filter("kept IS DISTINCT FROM (NOT base_failed)").isEmpty()


def test_drop_low_quality_preserves_columns(spark):
    docs_df = documents(
        spark, [document(1, generate_text(1, 80)), document(1, "short")]
    )
    assert to_multiset(drop_low_quality(docs_df)) == to_multiset(
        docs_df.filter("text != 'short'")
    )


def test_sample_corpus_matches_reference_metrics_and_quality_labels(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    quality_df = quality_outliers(spark, str(dataset_dir))
    expected = [
        (row[0], *compute_expected_metrics(row[1])) for row in sample_rows(dataset_dir)
    ]
    assert to_multiset(
        quality_df.select("doc_id", *COUNT_COLUMNS, "base_failed")
    ) == to_multiset(expected)
    labelled_df = quality_df.join(
        spark.read.parquet(str(dataset_dir / "labels.parquet")), "doc_id"
    )
    assert labelled_df.filter("NOT base_failed AND int(kept) != quality").isEmpty()
