"""Run the corpus operators with their production settings on the tables in a folder.

The folder contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``)
and, for the quality classifier, ``labels.parquet`` (``doc_id``, ``quality``).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    floor,
    length,
    lit,
    log2,
    sha2,
    size,
    transform,
)

from assaymill.llm.backoff_scoring import score_texts
from assaymill.llm.katz import fit_katz
from assaymill.llm.language_id import fit_language_model, identify_languages
from assaymill.llm.licenses import scan_licenses
from assaymill.llm.mixing import plan_mix, cyclic_weights
from assaymill.llm.near_dedup import find_near_duplicates
from assaymill.llm.packing import pack_sequences, split_word_sequences
from assaymill.llm.quality_classifier import fit_quality_classifier, score_quality
from assaymill.llm.quality_rules import evaluate_quality
from assaymill.llm.secrets import BASE_RULES, find_secrets
from assaymill.session import repartition_small_scan

SOURCE_WEIGHTS = cyclic_weights((1, 2, 3))
MIN_GOOD_SCORE = 0.3
BASELINE_PSEUDO_COUNT = 0.1


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table from ``folder``."""
    return repartition_small_scan(spark.read.parquet(f"{folder}/documents.parquet"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check if the id string's CRC-32 modulo ``n_folds`` is ``fold``. A null id is in no fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def quality_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute document statistics and flag outliers within each language and source."""
    return evaluate_quality(read_documents(spark, folder)).drop("key")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    documents = read_documents(spark, folder)
    held_out = in_fold(2, 4)
    predictions_df = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, excluding the 20% ``held_out`` split from training.

    The size class is the only metadata feature, so no language or source is explicitly favoured.
    """
    n_chars = coalesce("n_chars", length("text"))
    documents = read_documents(spark, folder).select(
        "doc_id", "text", floor(log2(n_chars)).alias("size_class")
    )
    held_out = in_fold(0, 5)
    labels = spark.read.parquet(f"{folder}/labels.parquet").selectExpr(
        "doc_id", "quality AS label"
    )
    model = fit_quality_classifier(documents, labels.filter(~held_out), ["size_class"])
    predicted = (col("score") >= MIN_GOOD_SCORE).cast("int").alias("predicted")
    scored_df = score_quality(documents, model)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each text's log probability under Katz bigrams and additively smoothed unigrams.

    Both models are trained on all documents except the 10% ``held_out`` split.
    """
    documents = read_documents(spark, folder)
    held_out = in_fold(0, 10)
    model = fit_katz(documents.filter(~held_out))
    katz_df = score_texts(documents, model)
    baseline_df = score_texts(documents, model.additive_unigrams(BASELINE_PSEUDO_COUNT))
    baseline_df = baseline_df.selectExpr("doc_id AS base_id", "log_prob AS base_score")
    return katz_df.join(baseline_df, expr("doc_id <=> base_id")).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        (col("n_tokens") - col("n_unknown")).alias("n_known"),
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        col("log_prob").alias("score"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    return find_near_duplicates(read_documents(spark, folder)).drop("key")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with a summary of base rule matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_documents(spark, folder)).select(
        "path.doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def packed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Split the corpus into word sequences and pack them into length-bucketed batches."""
    return pack_sequences(split_word_sequences(read_documents(spark, folder)))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each document's licences by name (the baseline) or by notice text."""
    return scan_licenses(read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.start").alias("first_word"),
        array_max("places.start").alias("last_word"),
        array_join("phrase_labels", ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the same size as the corpus."""
    return plan_mix(read_documents(spark, folder), SOURCE_WEIGHTS).drop("key")
