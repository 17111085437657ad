"""From raw documents to training batches: filter, deduplicate, redact, mix and pack.

    spark-submit corpus_pipeline.py <folder with documents.parquet> <output folder>

Every stage takes what its predecessor kept. All but the last return the columns of the documents
and no others, and an empty input gives an empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from assaymill.llm.mixing import mix_documents
from assaymill.llm.near_dedup import drop_near_duplicates
from assaymill.llm.packing import pack_sequences, split_word_sequences
from assaymill.llm.quality_rules import drop_low_quality
from assaymill.llm.queries import SOURCE_WEIGHTS, read_documents
from assaymill.llm.secrets import redact_secrets
from assaymill.session import start_session
from assaymill.sources.scratch import (
    freeing_shuffles,
    new_scratch_location,
    scratch_scope,
)

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null, short or repetitive text, and outliers per language and source."""
    return drop_low_quality(docs.select(*COLUMNS))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the lowest ID per group. Documents with no words are kept."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder. No rows are dropped, and clean rows are unchanged."""
    return redact_secrets(docs.select(*COLUMNS), length_column="n_chars")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the target source weights."""
    return mix_documents(docs.select(*COLUMNS), SOURCE_WEIGHTS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document copy into sequences and pack them into batches within a token budget."""
    return pack_sequences(split_word_sequences(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents in ``sf_dir``, and return the packed sequences.

    Each stage's output is written to shared storage and read back, so losing an executor only
    reruns its active tasks. A stage's scratch tables and shuffle files are cleaned up when it ends.
    """
    scratch_path = new_scratch_location(spark)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope(spark), freeing_shuffles(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_path}/{name}")
        docs = spark.read.parquet(f"{scratch_path}/{name}")
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(start_session(), sys.argv[1]).write.parquet(sys.argv[2])
