"""A quality classifier: a factorisation machine (Rendle, 2010) over words, structure and metadata.

Every feature has a weight and a short factor vector, and two features interact by the dot product
of their factors. The sum over all pairs equals half the difference between the squared sum and the
sum of squares, so scoring a document takes time linear in its number of features.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from assaymill.llm.hashing import (
    RaggedArray,
    to_list_array,
    sizes_to_offsets,
    distinct,
    map_texts,
    encode_utf8,
    hash_words,
)
from assaymill.llm.text import text_or_empty
from assaymill.sources.scratch import materialize
from assaymill.sources.store import TableStore

# Character classes whose frequencies are features. On overlap, the later class takes precedence.
CHARACTER_CLASSES = (ascii_uppercase, digits, punctuation, ".,;:", "!?", "\n")
# Slots reserved before the hashed features: a bias, the character classes and four word statistics.
FIXED_SLOTS = 1 + len(CHARACTER_CLASSES) + 4


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Attributes:
        max_examples: Maximum number of labelled rows to train on, sampled by id hash.
        feature_bits: Words and metadata are hashed to 2 ** feature_bits slots.
        rank: Dimension of the factor vectors.
        shards: Number of parallel tasks, each training on one partition of the examples.
        merges: Number of model averaging rounds.
        steps: Gradient steps per task in each round.
        batch_size: Examples per step.
        learning_rate: AdaGrad step size for weights; factors use a tenth of it.
        prior: Precision of the normal prior (L2 penalty) on hashed weights and on factors.
    """

    max_examples: int = 16_000
    feature_bits: int = 15
    rank: int = 8
    shards: int = 4
    merges: int = 3
    steps: int = 100
    batch_size: int = 64
    learning_rate: float = 0.5
    prior: float = 10.0


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with one row of ``parameters`` per feature slot: its weight, then its factors."""

    parameters: np.ndarray
    metadata: tuple[str, ...] = ()

    def save(self, store: TableStore, table: str = "quality_parameters") -> None:
        """Save the model as a new table version with one row per feature slot."""
        slots = np.arange(len(self.parameters))
        rows = pa.table({"slot": slots, "parameters": to_list_array(self.parameters)})
        store.replace(
            table, store.spark.createDataFrame(rows), notes={"metadata": self.metadata}
        )

    @classmethod
    def load(
        cls, store: TableStore, table: str = "quality_parameters"
    ) -> "FactorisationMachine":
        """Load the latest saved model to score new texts without retraining."""
        rows = store.read(table).toArrow().sort_by("slot")
        return cls(
            np.stack(rows["parameters"].to_numpy()),
            tuple(store.notes(table)["metadata"]),
        )

    @cached_property
    def _squared_norms(self) -> np.ndarray:
        return np.square(self.parameters[:, 1:]).sum(axis=1)

    def forward(
        self, slots: RaggedArray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's probability and its sum of factors weighted by feature value."""
        sums = slots.sums(self.parameters.take(slots.values, axis=0) * values[:, None])
        squares = slots.sums(self._squared_norms[slots.values] * np.square(values))
        logits = sums[:, 0] + (np.square(sums[:, 1:]).sum(axis=1) - squares) / 2
        return (1 + np.tanh(logits.astype(float) / 2)) / 2, sums[:, 1:]

    def gradient(
        self, slots: RaggedArray, values: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean logistic loss over a batch of documents."""
        probabilities, factor_sums = self.forward(slots, values)
        weighted_errors = (
            np.repeat((probabilities - labels) / len(labels), slots.sizes) * values
        )
        sum_by_slot = partial(np.bincount, slots.values, minlength=len(self.parameters))
        factor_terms = (
            sum_by_slot(weighted_errors * np.repeat(sums, slots.sizes))
            for sums in factor_sums.T
        )
        gradient = np.column_stack([sum_by_slot(weighted_errors), *factor_terms])
        gradient[:, 1:] -= (
            sum_by_slot(weighted_errors * values)[:, None] * self.parameters[:, 1:]
        )
        return gradient.astype(self.parameters.dtype)


def _extract_structural_features(
    texts: pa.Array, words: RaggedArray, vocabulary_sizes: np.ndarray
) -> np.ndarray:
    """Compute the feature values for the ``FIXED_SLOTS``, normalised to roughly unit scale."""
    byte_classes = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES, start=1):
        byte_classes[list(characters.encode())] = class_id
    text_bytes = encode_utf8(texts)
    n_classes = len(CHARACTER_CLASSES) + 1
    match_positions = np.flatnonzero(byte_classes[text_bytes.values])
    row_offsets = (
        RaggedArray(
            match_positions, np.searchsorted(match_positions, text_bytes.bounds)
        ).owners
        * n_classes
    )
    counts = np.bincount(
        row_offsets + byte_classes[text_bytes.values[match_positions]],
        minlength=len(texts) * n_classes,
    )
    class_ratios = (
        counts.reshape(-1, n_classes)[:, 1:] / np.maximum(text_bytes.sizes, 1)[:, None]
    )

    adjacent_repeats = np.zeros(len(words.values) + 1, np.int32)
    adjacent_repeats[1:-1] = words.values[1:] == words.values[:-1]
    adjacent_repeats[words.bounds] = 0
    n_words = np.maximum(words.sizes, 1)
    return np.column_stack(
        [
            np.ones(len(texts)),
            4 * np.sqrt(class_ratios),
            np.log1p(words.sizes) / 2 - 3,
            np.log1p(text_bytes.sizes / n_words) - 2,
            2 * vocabulary_sizes / n_words - 1,
            3 * words.sums(adjacent_repeats[:-1]) / n_words,
        ]
    )


def extract_document_features(
    batch: pa.RecordBatch, hashed_slots: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return feature slots and values for each row's structure, ``metadata`` hashes and words."""
    words = hash_words(batch["text"])
    word_slots = (words.values % np.uint64(hashed_slots)).astype(np.int32) + FIXED_SLOTS
    bag_of_words, counts = distinct(RaggedArray(word_slots, words.bounds))
    word_values = np.sqrt(
        counts / np.repeat(words.sizes, bag_of_words.sizes), dtype=np.float32
    )

    metadata = batch["metadata"].flatten().to_numpy().reshape(len(batch), -1)
    fixed_slots = np.tile(np.arange(FIXED_SLOTS), (len(batch), 1))
    slots = np.hstack([fixed_slots, metadata % hashed_slots + FIXED_SLOTS])
    values = np.hstack(
        [
            _extract_structural_features(batch["text"], words, bag_of_words.sizes),
            np.ones(metadata.shape),
        ]
    )
    insert_positions = np.repeat(bag_of_words.bounds[:-1], slots.shape[1])
    return (
        RaggedArray(
            np.insert(bag_of_words.values, insert_positions, slots.ravel()),
            sizes_to_offsets(bag_of_words.sizes + slots.shape[1]),
        ),
        np.insert(word_values, insert_positions, values.ravel()),
    )


def _input_columns(metadata: Sequence[str]) -> list[Column]:
    hashes = (xxhash64(lit(name), col(name).cast("string")) for name in metadata)
    return [
        col("doc_id"),
        array(*hashes).cast("array<long>").alias("metadata"),
        text_or_empty().alias("text"),
    ]


def _run_adagrad(
    start: np.ndarray,
    training: TrainingConfig,
    n_examples: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run AdaGrad on one shard. The state holds parameters and accumulated squared gradients."""
    if not (shard_batches := list(batches)):
        return
    shard = pa.Table.from_batches(shard_batches).sort_by("draw").combine_chunks()
    parameters, accumulator = state = start.copy()
    weight_decay = np.full_like(parameters, training.prior / n_examples)
    weight_decay[:FIXED_SLOTS, 0] /= 100
    learning_rates = np.float32([1, *[0.1] * training.rank]) * training.learning_rate
    rng = np.random.default_rng(accumulator[0].view(np.uint32))
    for _ in range(training.steps):
        batch = shard.take(rng.integers(len(shard), size=training.batch_size))
        slots = batch["slots"].combine_chunks()
        values = batch["values"].combine_chunks()
        gradient = weight_decay * parameters + FactorisationMachine(
            parameters
        ).gradient(
            RaggedArray(
                slots.values.to_numpy().astype(np.intp), slots.offsets.to_numpy()
            ),
            values.values.to_numpy(),
            batch["label"].to_numpy(),
        )
        accumulator += np.square(gradient)
        parameters -= learning_rates * gradient / np.sqrt(accumulator)
    yield pa.record_batch({"rows": [len(shard)], "state": [state.tobytes()]})


def _build_training_examples(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str],
    training: TrainingConfig,
) -> DataFrame:
    """Sample at most ``max_examples`` labelled documents and materialize their features."""
    valid_labels_df = labels.select("doc_id", col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    valid_labels_df = materialize(
        valid_labels_df.distinct().join(
            documents.select("doc_id"), "doc_id", "left_semi"
        )
    )
    sample_key = shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53
    sampled_labels_df = (
        valid_labels_df.filter(
            sample_key * valid_labels_df.count() < 1.1 * training.max_examples + 50
        )
        .orderBy(sample_key, "label")
        .limit(training.max_examples)
    )
    examples_df = documents.select(_input_columns(metadata)).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    # Deduplicate to one text per sampled (doc_id, label), since document ids may repeat.
    examples_df = examples_df.groupBy("doc_id", "label").agg(
        F.min(struct("text", "metadata")).alias("first")
    )

    def vectorise(batch: pa.RecordBatch) -> list:
        slots, values = extract_document_features(batch, 1 << training.feature_bits)
        return [
            to_list_array(slots.values, slots.bounds),
            to_list_array(values, slots.bounds),
        ]

    examples_df = examples_df.select(
        "label", xxhash64("doc_id", "label").alias("draw"), "first.*"
    )
    return materialize(
        map_texts(examples_df, vectorise, "slots array<int>, values array<float>")
    )


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    training: TrainingConfig = TrainingConfig(),
) -> FactorisationMachine:
    """Train on ``labels.label`` (0 or 1, joined on ``doc_id``) using iterative parameter mixing.

    ``metadata`` lists categorical columns of ``documents``; null is treated as its own category.
    Null labels and labels with no matching document are ignored, and duplicates count once.
    If there are no training examples, every score is 0.5.
    """
    examples_df = _build_training_examples(documents, labels, metadata, training)
    n_examples = examples_df.count()
    state = np.zeros(
        (2, FIXED_SLOTS + (1 << training.feature_bits), 1 + training.rank), np.float32
    )
    if n_examples:
        state[0, :, 1:] = np.random.default_rng(0).normal(
            0, 0.05, state[0, :, 1:].shape
        )
        state[1] = 0.01
        shard_id = pmod("draw", lit(training.shards)).cast("int")
        sharded_df = examples_df.repartitionById(training.shards, shard_id)
        for _ in range(training.merges):
            train_shard = partial(_run_adagrad, state, training, n_examples)
            shard_states_df = sharded_df.mapInArrow(
                train_shard, "rows long, state binary"
            )
            state = sum(
                np.frombuffer(row.state, np.float32).reshape(state.shape)
                * (row.rows / n_examples)
                for row in shard_states_df.collect()
            )
    return FactorisationMachine(state[0], tuple(metadata))


def score_quality(documents: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Return the probability of label 1 as ``(doc_id, score)`` for every row, even null texts."""

    def score_batch(batch: pa.RecordBatch) -> list:
        return [
            model.forward(
                *extract_document_features(batch, len(model.parameters) - FIXED_SLOTS)
            )[0]
        ]

    scored_df = map_texts(
        documents.select(_input_columns(model.metadata)), score_batch, "score double"
    )
    return scored_df.drop("metadata")
