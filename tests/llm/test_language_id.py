import numpy as np
import pyarrow as pa
import pytest

from assaymill.llm.language_id import (
    BETWEEN_FAMILIES,
    LanguageModel,
    fit_language_model,
    fit_svm,
    identify_languages,
    extract_ngram_features,
)
from assaymill.llm.queries import language_predictions
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    document,
    documents,
    generate_text,
    sample_rows,
)
from tests.support import to_multiset


def make_multilingual_documents(seeds, n_words) -> list[tuple]:
    rows = [
        (generate_text(seed, n_words, lang), lang)
        for seed in seeds
        for lang in SYLLABLES
    ]
    return [document(doc_id, *row) for doc_id, row in enumerate(rows)]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_multilingual_documents(range(80), 30) + EDGE_CASE_ROWS[:6]
    return fit_language_model(documents(spark, rows), max_examples=50)


def test_pairwise_svms_compare_only_families_or_languages_in_same_family(model):
    assert {
        name: (clf.classes, len(clf.weights)) for name, clf in model.contests.items()
    } == {
        BETWEEN_FAMILIES: (("germanic", "only xx", "romance"), 3),
        "germanic": (("de", "en", "nl"), 3),
        "romance": (("es", "fr"), 1),
        "only xx": (("xx",), 0),
    }


def test_identifies_unseen_texts_regardless_of_input_labels(spark, model):
    rows = make_multilingual_documents(range(100, 130), 15)
    mislabelled_df = documents(spark, [document(row[0], row[1], "xx") for row in rows])
    predictions_df = identify_languages(mislabelled_df, model).select(
        "doc_id", "lang_pred"
    )
    assert to_multiset(predictions_df) == to_multiset((row[0], row[2]) for row in rows)


def test_saved_model_preserves_predictions_and_can_be_overwritten(spark, model, store):
    docs_df = documents(spark, make_multilingual_documents(range(100, 103), 15))
    model.save(store)
    loaded = LanguageModel.load(store)
    assert to_multiset(identify_languages(docs_df, loaded)) == to_multiset(
        identify_languages(docs_df, model)
    )
    LanguageModel(5, {}).save(store)
    assert LanguageModel.load(store) == LanguageModel(5, {})


def test_svm_solver_minimises_squared_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(60, 5))
    features /= np.linalg.norm(features, axis=1, keepdims=True)
    labels = np.sign(features[:, 0] + rng.normal(0, 0.3, 60))
    examples = pa.table(
        {"side": labels, "slots": [np.arange(5)] * 60, "values": list(features)}
    )
    weights = fit_svm(
        examples.append_column("turn", [rng.random(60)]), 5, 2.0, tolerance=1e-9
    )
    losses = np.maximum(1 - labels * (features @ weights), 0)
    assert weights == pytest.approx(2 * 2.0 * (losses * labels) @ features, abs=1e-6)


def test_ngram_features_cover_full_text_and_ignore_adjacent_rows():
    batch_features = extract_ngram_features(
        pa.array(["Abc", "", "a" * 50_000 + "z"]), 13
    )
    assert (batch_features[0] == extract_ngram_features(pa.array(["abc"]), 13)[0]).all()
    assert (
        batch_features[2] != extract_ngram_features(pa.array(["a" * 50_001]), 13)[0]
    ).any()


def test_returns_one_prediction_per_edge_case_row(spark, model):
    rows = [*EDGE_CASE_ROWS, document(20, "12 + 3 = 🎁")]
    predictions = identify_languages(documents(spark, rows), model).collect()
    undetermined = [
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    ]
    assert to_multiset(undetermined) == to_multiset(
        (doc_id, 0) for doc_id in (1, 2, 3, 20, None)
    )
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )


@pytest.mark.parametrize(
    ("training", "expected"), [([], "und"), ([document(1, "a", "de")], "de")]
)
def test_handles_training_data_with_zero_or_one_language(spark, training, expected):
    fitted_model = fit_language_model(documents(spark, training))
    assert (
        identify_languages(documents(spark, EDGE_CASE_ROWS[3:4]), fitted_model).first()[
            1
        ]
        == expected
    )


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    true_labels = {row[0]: row[2] for row in sample_rows(data_dir / "sf0.01")}
    held_out_rows = (
        language_predictions(spark, str(data_dir / "sf0.01"))
        .filter("held_out")
        .collect()
    )
    assert len(held_out_rows) > 200
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out_rows])
        > 0.98
    )
