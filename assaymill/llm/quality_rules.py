"""Filter out documents whose statistics are outliers for their language and source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    element_at,
    explode,
    expr,
    get,
    least,
    length,
    lit,
    max_by,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from assaymill.functions.reuse import evaluate_once
from assaymill.llm.mcd import chi_square_quantile, fit_mcd, squared_mahalanobis_distance
from assaymill.llm.text import (
    WORD_PATTERN,
    count_matches,
    to_keyed_rows,
    row_key,
    text_or_empty,
    words,
)
from assaymill.operators.joins import lookup_join
from assaymill.sources.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maps each feature expression to the floor on its standard deviation.
# Log and square root transforms make the features roughly normal for typical prose.
FEATURES = {
    "ln(word_chars / n_words)": 0.06,
    "sqrt(n_symbols / n_words)": 0.06,
    "sqrt(n_capitals / word_chars)": 0.06,
    "sqrt(n_dup_lines / n_lines)": 0.2,
    "sqrt(n_repeat_words / n_words)": 0.2,
}


def repeated_words(tokens: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in ``tokens``.

    Sorting the trigrams by their 64-bit hashes makes duplicates adjacent, so a text of n words
    takes O(n log n) time.
    """

    def build_ngram(start: Column) -> Column:
        ngram_hash = xxhash64(
            *(tokens[start + offset] for offset in range(WINDOW_WORDS))
        )
        return struct(ngram_hash.alias("content"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.content == get(sorted_ngrams, i - 1).content) | (
                ngram.content == get(sorted_ngrams, i + 1).content
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(new_word_counts, lit(0), lambda total, count: total + count)

    ngrams = transform(sequence(lit(0), size(tokens) - WINDOW_WORDS), build_ngram)
    count = evaluate_once(
        evaluate_once(sort_array(ngrams), find_duplicate_starts), count_covered_words
    )
    return when(size(tokens) > WINDOW_WORDS, count).otherwise(0).cast("long")


def _compute_document_stats(documents: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute one row of statistics per document, with its cohort ids from coarsest to finest."""
    group_columns = [col(name).cast("string") for name in by]
    cohorts = [
        xxhash64(to_json(array(lit(""), *group_columns[:n])))
        for n in range(len(by) + 1)
    ]
    parsed_df = documents.select(
        "doc_id",
        row_key("text", *by).alias("key"),
        array(*cohorts).alias("cohorts"),
        text_or_empty().alias("text"),
        words(text_or_empty()).alias("words"),
        F.filter(
            split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines"),
    )
    return parsed_df.select(
        "doc_id",
        "key",
        "cohorts",
        size("words").cast("long").alias("n_words"),
        length(concat_ws("", "words")).cast("long").alias("word_chars"),
        count_matches(col("text"), SYMBOL_PATTERN).alias("n_symbols"),
        count_matches(col("text"), r"\p{Lu}").alias("n_capitals"),
        size("lines").cast("long").alias("n_lines"),
        (size("lines") - size(array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        evaluate_once(col("words"), repeated_words).alias("n_repeat_words"),
    )


def evaluate_quality(
    documents: DataFrame,
    by: Sequence[str] = ("lang", "source"),
    support: float = 0.6,
    confidence: float = 0.99999,
    min_cohort: int = 20,
) -> DataFrame:
    """Compute each document's statistics and flag whether it is typical prose for its cohort.

    A document fails the base rules if it has under 50 words, or if over half of its words are in
    repeated trigrams. The rest are vectorised using ``FEATURES`` and rejected if their squared
    Mahalanobis distance from their cohort's MCD estimate exceeds the chi-square quantile.

    Args:
        documents: Rows with ``doc_id``, ``text`` and the ``by`` columns.
        by: Columns that define a cohort. Null is treated as its own category.
        support: Fraction of each cohort assumed to be inliers.
        confidence: Fraction of a normally distributed cohort that would be kept.
        min_cohort: Minimum number of distinct feature vectors. A smaller cohort falls back to
            its parent by dropping the last ``by`` column, and so on up to the whole corpus.

    Returns:
        One row per input row, including duplicates and null ids: ``doc_id``, ``COUNT_COLUMNS``,
        ``base_failed``, ``kept``, the squared ``distance`` (null if the base rules failed, as they
        do for a null or empty text) and the row's ``key``. Feature vectors are deduplicated
        before fitting, so heavily duplicated documents cannot dominate an estimate.
    """
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    stats_df = materialize(_compute_document_stats(documents, by)).withColumns(
        {
            "base_failed": base_failed,
            "x": when(~base_failed, array(*map(expr, FEATURES))),
        }
    )
    features_df = materialize(
        stats_df.filter(~base_failed).select("cohorts", "x").distinct()
    )
    cohort_mapping_df = materialize(_resolve_reference_cohorts(features_df, min_cohort))
    members_df = features_df.select(explode("cohorts").alias("cohort"), "x")
    reference_cohorts_df = materialize(cohort_mapping_df.select("cohort").distinct())
    members_df = lookup_join(
        members_df, reference_cohorts_df, ["cohort"], "left_semi", salt_by=["x"]
    )
    estimates_df = lookup_join(
        cohort_mapping_df,
        fit_mcd(members_df, list(FEATURES.values()), support),
        ["cohort"],
    )

    threshold = chi_square_quantile(confidence, len(FEATURES))
    stats_df = stats_df.withColumn("narrowest", element_at("cohorts", -1))
    return (
        lookup_join(stats_df, estimates_df, ["narrowest"], "left", salt_by=["key"])
        .withColumn("distance", squared_mahalanobis_distance(len(FEATURES)))
        .withColumn("kept", ~col("base_failed") & (col("distance") <= threshold))
        .select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "distance", "key")
    )


def _resolve_reference_cohorts(features_df: DataFrame, min_cohort: int) -> DataFrame:
    """Map each ``narrowest`` cohort to the finest enclosing ``cohort`` that is large enough."""
    sizes_df = materialize(features_df.groupBy("cohorts").count())
    levels_df = sizes_df.select(
        element_at("cohorts", -1).alias("narrowest"),
        posexplode("cohorts").alias("level", "cohort"),
        "count",
    )
    totals_df = levels_df.groupBy("cohort").agg(F.sum("count").alias("total"))
    return (
        lookup_join(levels_df, totals_df, ["cohort"])
        .filter((col("total") >= min_cohort) | (col("level") == 0))
        .groupBy("narrowest")
        .agg(max_by("cohort", "level").alias("cohort"))
    )


def drop_low_quality(
    documents: DataFrame, by: Sequence[str] = ("lang", "source"), **options: float
) -> DataFrame:
    """Return the rows of ``documents`` that pass ``evaluate_quality``, with all their columns."""
    rejected_df = (
        evaluate_quality(documents, by, **options).filter("NOT kept").select("key")
    )
    keyed_df = to_keyed_rows(documents, "text", *by)
    return lookup_join(keyed_df, rejected_df.distinct(), ["key"], "left_anti").select(
        "row.*"
    )
