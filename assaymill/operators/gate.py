"""Data quality gate: label rows with a failure reason, then split into accepted and rejected."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, lit, when

from assaymill.functions.keys import key_text

FAILURE_REASON_COLUMN = "dq_failure_reason"
NULL_KEY = "<null key>"


def label_failures(
    df: DataFrame, failure_conditions: Mapping[str, Column | str]
) -> DataFrame:
    """Add the first matching failure reason, or null. Conditions are Columns or SQL strings."""
    reasons = [
        when(expr(condition) if isinstance(condition, str) else condition, reason)
        for reason, condition in failure_conditions.items()
    ]
    return df.withColumn(FAILURE_REASON_COLUMN, coalesce(*reasons))


def accepted(labelled_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the failure reason column."""
    return labelled_df.filter(isnull(FAILURE_REASON_COLUMN)).drop(FAILURE_REASON_COLUMN)


def filter_rejected(labelled_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their failure reason."""
    return labelled_df.filter(isnotnull(FAILURE_REASON_COLUMN))


def build_quarantine_entries(
    labelled_df: DataFrame, entity: str, model: str, keys: Sequence[str]
) -> DataFrame:
    """Project rejected rows onto the shared quarantine schema. Requires the audit columns."""
    return filter_rejected(labelled_df).select(
        lit(entity).alias("entity"),
        lit(model).alias("rejected_by_model"),
        coalesce(key_text(*keys), lit(NULL_KEY)).alias("record_key"),
        FAILURE_REASON_COLUMN,
        col("_batch_id").alias("rejected_in_batch_id"),
        col("_loaded_at").alias("rejected_at"),
    )
