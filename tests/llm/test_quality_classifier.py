from itertools import combinations

import numpy as np
import pytest

from assaymill.llm.hashing import RaggedArray
from assaymill.llm.quality_classifier import (
    FactorisationMachine,
    TrainingConfig,
    fit_quality_classifier,
    score_quality,
)
from assaymill.llm.queries import quality_scores
from tests.llm.corpus import EDGE_CASE_ROWS, document, documents
from tests.support import to_multiset, create_df

LABELS = "doc_id bigint, label int"
SLOTS = RaggedArray(np.array([0, 2, 3, 3, 1, 4]), np.array([0, 4, 6]))
VALUES = np.array([1.0, 0.5, -2.0, 0.3, 0.7, 1.5])
PARAMETERS = np.random.default_rng(0).normal(0, 0.5, (5, 4))


def test_linear_time_forward_pass_matches_pairwise_sum():
    terms = PARAMETERS[SLOTS.values[:4]] * VALUES[:4, None]
    logit = terms[:, 0].sum() + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
    probabilities, _ = FactorisationMachine(PARAMETERS).forward(SLOTS, VALUES)
    assert probabilities[0] == pytest.approx(1 / (1 + np.exp(-logit)))


def test_gradient_matches_finite_differences():
    def loss(parameters):
        first_prob, second_prob = FactorisationMachine(parameters).forward(
            SLOTS, VALUES
        )[0]
        return -(np.log(first_prob) + np.log(1 - second_prob)) / 2

    deltas = 1e-6 * np.eye(PARAMETERS.size).reshape(-1, *PARAMETERS.shape)
    expected = [
        (loss(PARAMETERS + delta) - loss(PARAMETERS - delta)) / 2e-6 for delta in deltas
    ]
    gradient = FactorisationMachine(PARAMETERS).gradient(
        SLOTS, VALUES, np.array([1, 0])
    )
    assert gradient.ravel() == pytest.approx(expected, abs=1e-6)


def test_learns_nonlinear_interaction_between_word_and_metadata(spark):
    rows = [
        document(n, ("tea", "ink")[n % 2], source="ab"[n // 2 % 2]) for n in range(2000)
    ]
    labels = [(n, int(n % 2 == n // 2 % 2)) for n in range(2000)]
    docs_df = documents(spark, rows)
    model = fit_quality_classifier(
        docs_df, create_df(spark, labels[4:], LABELS), ["source"]
    )
    scores = dict(score_quality(docs_df.filter("doc_id < 4"), model).collect())
    assert scores == pytest.approx(dict(labels[:4]), abs=0.2)


def test_edge_case_scores_are_independent_of_partitioning(spark):
    labels_df = create_df(
        spark, [(1, 0), (9, 1), (9, 1), (6, None), (None, 1), (404, 0), (12, 0)], LABELS
    )

    def fit_and_score(docs_df):
        model = fit_quality_classifier(
            docs_df, labels_df, ["lang"], TrainingConfig(merges=1, steps=20)
        )
        return score_quality(docs_df, model).collect()

    scored_rows = fit_and_score(documents(spark, EDGE_CASE_ROWS))
    assert to_multiset(scored_rows) == to_multiset(
        fit_and_score(documents(spark, EDGE_CASE_ROWS[::-1]).repartition(3))
    )
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert dict(scored_rows)[1] == dict(scored_rows)[2] < 0.5 < dict(scored_rows)[9]


def test_saved_model_preserves_scores(spark, store):
    parameters = np.random.default_rng(1).normal(0, 0.1, (300, 4)).astype(np.float32)
    model = FactorisationMachine(parameters, ("lang",))
    docs_df = documents(spark, EDGE_CASE_ROWS[:9])
    model.save(store)
    loaded = FactorisationMachine.load(store)
    assert loaded.metadata == ("lang",)
    assert to_multiset(score_quality(docs_df, loaded)) == to_multiset(
        score_quality(docs_df, model)
    )


def test_scores_are_one_half_without_training_examples(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS[:5])
    model = fit_quality_classifier(docs_df, create_df(spark, [], LABELS))
    assert {row.score for row in score_quality(docs_df, model).collect()} == {0.5}


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    labels_df = spark.read.parquet(str(data_dir / "sf0.01" / "labels.parquet"))
    scored_df = quality_scores(spark, str(data_dir / "sf0.01"))
    held_out_rows = scored_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert (
        len(held_out_rows) > 50
        and np.mean([row.predicted == row.quality for row in held_out_rows]) > 0.97
    )
