"""Hierarchical language identification: predict the family, then the language within it.

Both stages use voting among one-vs-one linear support vector machines (SVMs) over hashed byte
n-grams. An SVM for two related languages is trained on only those two, so it learns the features
that distinguish them. The number of SVMs grows with family size, not the total language count.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from assaymill.llm.hashing import to_list_array, map_texts, encode_utf8
from assaymill.llm.text import text_or_empty
from assaymill.sources.scratch import materialize
from assaymill.sources.store import TableStore

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
NGRAM_BYTES = (1, 2, 3, 4)
# Key of the classifier that predicts the family. All other classifiers are keyed by family name.
BETWEEN_FAMILIES = ""

# ISO 639-1 codes by family. Any other label is treated as its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "austronesian": ("id", "jv", "ms", "tl"),
}


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Multiclass classifier over sorted ``classes``, with one row of ``weights`` per class pair."""

    classes: tuple[str, ...]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Predict each row's class and confidence. The minimum margin sets it and breaks ties."""
        num_classes = len(self.classes)
        margins = np.full((len(features), num_classes, num_classes), np.inf)
        first, second = np.triu_indices(num_classes, 1)
        margins[:, first, second] = np.einsum("nf,pf->np", features, self.weights)
        margins[:, second, first] = -margins[:, first, second]
        confidence = (1 + np.tanh(2 * margins.min(axis=2))) / 2
        predicted = ((margins > 0).sum(axis=2) + confidence / 2).argmax(axis=1)
        return (
            np.array(self.classes, object)[predicted],
            confidence[np.arange(len(predicted)), predicted],
        )


@dataclass(frozen=True)
class LanguageModel:
    """The top-level and per-family classifiers. Empty if there was no usable training data."""

    feature_bits: int
    contests: Mapping[str, OneVsOneClassifier]

    def save(self, store: TableStore, table: str = "language_contests") -> None:
        """Save the model as a new version of ``table``, with one row per classifier."""
        rows = [
            (name, clf.classes, clf.weights.tolist())
            for name, clf in self.contests.items()
        ]
        schema = "contest string, classes array<string>, weights array<array<float>>"
        metadata = {"feature_bits": self.feature_bits}
        store.replace(table, store.spark.createDataFrame(rows, schema), notes=metadata)

    @classmethod
    def load(
        cls, store: TableStore, table: str = "language_contests"
    ) -> "LanguageModel":
        """Load the latest saved model to classify new texts without retraining."""
        rows = store.read(table).collect()
        bits = store.notes(table)["feature_bits"]
        classifiers = {
            row.contest: OneVsOneClassifier(
                tuple(row.classes), np.float32(row.weights).reshape(-1, 1 << bits)
            )
            for row in rows
        }
        return cls(bits, classifiers)


def extract_ngram_features(texts: pa.Array, bits: int) -> np.ndarray:
    """Return a unit vector per text: the square roots of its hashed n-gram relative frequencies."""
    pad_length = max(NGRAM_BYTES) - 1
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts).cast(pa.string()), " " * pad_length, ""
    )
    data, offsets = encode_utf8(padded)
    windows = np.ndarray(len(data) - pad_length, "<u4", data, strides=(1,)).copy()
    buckets = np.empty((len(NGRAM_BYTES), len(windows)), np.uint32)
    for row, size in enumerate(NGRAM_BYTES):
        ngrams = windows & np.uint32(256**size - 1)
        buckets[row] = ngrams * np.uint32(0x9E3779B1) >> np.uint32(32 - bits)
    frequencies = np.empty((len(texts), 1 << bits), np.float32)
    for row, (start, end) in enumerate(pairwise(offsets)):
        text_buckets = buckets[:, start : end - pad_length].ravel()
        frequencies[row] = np.bincount(text_buckets, minlength=1 << bits) / len(
            text_buckets
        )
    return np.sqrt(frequencies)


def _extract_sparse_features(bits: int, rows: pa.RecordBatch) -> list:
    features = extract_ngram_features(rows["text"], bits)
    row_indices, feature_indices = np.nonzero(features)
    offsets = np.searchsorted(row_indices, np.arange(len(rows) + 1))
    return [
        to_list_array(feature_indices.astype(np.int32), offsets),
        to_list_array(features[row_indices, feature_indices], offsets),
    ]


def fit_svm(
    examples: pa.Table, num_features: int, cost: float, tolerance: float = 0.05
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss and return its weights.

    Each example is a sparse unit vector (``slots``, ``values``) with a label of +1 or -1 in
    ``side``. The solver is dual coordinate descent (Hsieh et al., 2008). Examples are sorted by
    ``turn``, then shuffled on each epoch.
    """
    indices, values = (
        [vector.values.to_numpy() for vector in examples[name]]
        for name in ("slots", "values")
    )
    labels = examples["side"].to_numpy()
    sorted_rows = np.lexsort((labels, examples["turn"].to_numpy()))
    weights = np.zeros(num_features)
    duals = np.zeros(len(examples))
    diag = 1 / (2 * cost)
    rng, max_step = np.random.default_rng(0), np.inf
    while max_step > tolerance:
        max_step = 0.0
        for row in rng.permutation(sorted_rows):
            gradient = (
                labels[row] * (weights[indices[row]] @ values[row])
                - 1
                + diag * duals[row]
            )
            step = max(-duals[row], -gradient / (1 + diag))
            if step:
                duals[row] += step
                weights[indices[row]] += step * labels[row] * values[row]
                max_step = max(max_step, abs(step))
    return weights


def _sample_per_language(labelled_df: DataFrame, max_examples: int) -> DataFrame:
    """Sample slightly more than ``max_examples`` distinct texts per language, or all if fewer."""
    df = labelled_df.select(col("lang").cast("string"), text_or_empty().alias("text"))
    df = df.filter(isnotnull("lang") & col("text").rlike(LETTER_PATTERN))
    df = df.withColumn("draw", shiftrightunsigned(xxhash64("text"), 11) / 2**53)
    sample_rate = least(
        lit(1.0), (1.25 * max_examples + 20) / approx_count_distinct("draw")
    )
    rates_df = df.groupBy("lang").agg(sample_rate.alias("rate"))
    sampled_df = df.join(broadcast(rates_df), "lang").filter("draw < rate")
    return sampled_df.selectExpr("lang", "draw / rate AS turn", "text").distinct()


def fit_language_model(
    labelled_df: DataFrame,
    families: Mapping[str, tuple[str, ...]] = FAMILIES,
    max_examples: int = 2000,
    feature_bits: int = 13,
    cost: float = 10.0,
) -> LanguageModel:
    """Fit a model on rows with ``text`` and ``lang``. Each SVM is trained in its own task.

    Args:
        labelled_df: Training data. Rows with no language or no letters are ignored, and texts
            are deduplicated within each language.
        families: Mapping from family name to language codes.
        max_examples: Maximum number of texts per class for each SVM, sampled by text hash.
            The size of all collected or broadcast data is bounded by the number of labels.
        feature_bits: N-grams are hashed into 2 ** feature_bits buckets.
        cost: The SVM parameter C, which trades off training error against regularisation.
    """
    vectorise = partial(_extract_sparse_features, feature_bits)
    sampled_df = _sample_per_language(labelled_df, max_examples)
    examples_df = materialize(
        map_texts(sampled_df, vectorise, "slots array<int>, values array<float>")
    )
    family_by_lang = {
        code: family for family, codes in families.items() for code in codes
    }
    languages = [row.lang for row in examples_df.select("lang").distinct().collect()]
    # For each classifier, map its language codes to class labels.
    label_maps = {
        BETWEEN_FAMILIES: {
            code: family_by_lang.get(code, f"only {code}") for code in languages
        }
    }
    for code, family in label_maps[BETWEEN_FAMILIES].items():
        label_maps.setdefault(family, {})[code] = code
    classes = {
        name: tuple(sorted(set(label_map.values())))
        for name, label_map in label_maps.items()
        if label_map
    }

    assignments = [
        {
            "lang": code,
            "contest": name,
            "pair": pair_index,
            "side": 1 - 2 * pair.index(label),
        }
        for name in classes
        for pair_index, pair in enumerate(combinations(classes[name], 2))
        for code, label in label_maps[name].items()
        if label in pair
    ]
    weights = {name: [] for name in classes}
    if assignments:
        assignments_df = labelled_df.sparkSession.createDataFrame(
            pa.Table.from_pylist(assignments)
        )
        for row in sorted(
            _train_pairwise_svms(
                examples_df, assignments_df, max_examples, 1 << feature_bits, cost
            ).collect()
        ):
            weights[row.contest].append(row.weights)
    classifiers = {
        name: OneVsOneClassifier(
            classes[name], np.float32(weights[name]).reshape(-1, 1 << feature_bits)
        )
        for name in classes
    }
    return LanguageModel(feature_bits, classifiers)


def _train_pairwise_svms(
    examples_df: DataFrame,
    assignments_df: DataFrame,
    max_examples: int,
    num_features: int,
    cost: float,
) -> DataFrame:
    """Train an SVM for each class pair and return one ``(contest, pair, weights)`` row per SVM."""

    def train(rows: pa.Table) -> pa.Table:
        weights = fit_svm(rows, num_features, cost)
        return rows.select(["contest", "pair"])[:1].append_column(
            "weights", pa.array([weights])
        )

    class_keys = ["contest", "pair", "side"]
    sort_key = struct("turn", "lang")
    assigned_df = examples_df.join(broadcast(assignments_df), "lang")
    row_num = row_number().over(Window.partitionBy(*class_keys).orderBy(sort_key))
    ranked_df = assigned_df.select(
        *class_keys, sort_key.alias("refused"), row_num.alias("place")
    )
    cutoffs_df = ranked_df.filter(col("place") == max_examples + 1).drop("place")
    return (
        assigned_df.join(broadcast(cutoffs_df), class_keys, "left")
        .filter(isnull("refused") | (sort_key < col("refused")))
        .groupBy("contest", "pair")
        .applyInArrow(train, "contest string, pair long, weights array<double>")
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score, family)`` per input row, predicted from its text alone.

    Null texts and texts with no letters get ``und``, a score of 0 and a null family, as do all
    texts if the model is empty. Exact ties resolve to the first label in sorted order.
    """
    classifiers = model.contests

    def predict(rows: pa.RecordBatch) -> list:
        languages = np.full(len(rows), UNDETERMINED, object)
        families = np.full(len(rows), None)
        scores = np.zeros(len(rows))
        if classifiers:
            features = extract_ngram_features(rows["text"], model.feature_bits)
            has_letter = rows["has_letter"].to_numpy(zero_copy_only=False)
            family_classifier = classifiers[BETWEEN_FAMILIES]
            families[has_letter], scores[has_letter] = family_classifier.decide(
                features[has_letter]
            )
            for family in set(families[has_letter]):
                in_family = families == family
                languages[in_family], confidence = classifiers[family].decide(
                    features[in_family]
                )
                scores[in_family] *= confidence
        return [
            pa.array(languages, pa.string()),
            scores,
            pa.array(families, pa.string()),
        ]

    texts_df = documents.select(
        "doc_id",
        text_or_empty().rlike(LETTER_PATTERN).alias("has_letter"),
        text_or_empty().alias("text"),
    )
    predictions_df = map_texts(
        texts_df, predict, "lang_pred string, score double, family string"
    )
    return predictions_df.drop("has_letter")
