"""Suggest categories from product names using a decision list classifier.

Most words in a name are uninformative brands and adjectives whose combined noise outweighs the
signal, so only the most predictive word is used (Yarowsky, 1994). The model is a table with one
rule per word and scoring is a join, so the vocabulary does not have to fit on one machine.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    explode,
    greatest,
    isnotnull,
    lit,
    lower,
    max_by,
    nullif,
    pmod,
    regexp_extract_all,
    struct,
    xxhash64,
)

from assaymill.models.silver import DEFAULT_CATEGORY
from assaymill.models.tables import Tables
from assaymill.operators.joins import lookup_join
from assaymill.sources.scratch import materialize

# One in this many labelled products is held out of training to measure accuracy.
HOLDOUT_MODULUS = 5
# Pseudocount of counterexamples added to each word, which lowers the confidence of rare words.
CONFIDENCE_SMOOTHING = 1


def _explode_words(products: DataFrame, *columns: str) -> DataFrame:
    words = regexp_extract_all(lower("product_name"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return products.select(*columns, explode(array_distinct(words)).alias("word"))


def _learn_category_rules(examples: DataFrame, *group_cols: str) -> DataFrame:
    """Return the most frequent category and its confidence for each group of examples."""
    counts = examples.groupBy(*group_cols, "known_category").count()
    rule = struct(
        (F.max("count") / (F.sum("count") + CONFIDENCE_SMOOTHING)).alias("confidence"),
        max_by("known_category", struct("count", "known_category")).alias(
            "suggested_category"
        ),
    )
    return counts.groupBy(*group_cols).agg(rule.alias("rule"))


def suggest_categories(products: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``suggested_category`` and ``confidence``, learned from ``train_df.known_category``.

    Confidence is the category's smoothed share of the products containing the most predictive
    word. Falls back to the majority class if no word has a higher confidence.
    """
    rules = _learn_category_rules(_explode_words(train_df, "known_category"), "word")
    fallback_rule = _learn_category_rules(train_df).scalar()
    best_rules = (
        lookup_join(
            _explode_words(products, "product_id"), materialize(rules), ["word"]
        )
        .groupBy("product_id")
        .agg(F.max("rule").alias("rule"))
    )
    return (
        products.join(best_rules, "product_id", "left")
        .withColumn("rule", greatest("rule", fallback_rule))
        .select(*products.columns, "rule.suggested_category", "rule.confidence")
    )


def suggest_product_category(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a category for every product. Use the ``held_out`` rows to evaluate accuracy."""
    label = nullif(lower("category"), lit(DEFAULT_CATEGORY.lower()))
    in_holdout_bucket = pmod(xxhash64("product_id"), lit(HOLDOUT_MODULUS)) == 0
    products = materialize(
        Tables.open(spark, folder).silver_products.select(
            "product_id",
            "product_name",
            label.alias("known_category"),
            (isnotnull(label) & in_holdout_bucket).alias("held_out"),
        )
    )
    train_df = products.filter("known_category IS NOT NULL AND NOT held_out")
    return suggest_categories(products, train_df).drop("product_name")
