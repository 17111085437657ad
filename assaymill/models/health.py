"""Pipeline health table: row counts and rejection rates across all layers."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from assaymill.functions.literals import inline_table, lookup_literal, moment
from assaymill.functions.money import percentage
from assaymill.models.lineage import MODELS
from assaymill.operators.stack import union_by_name, combine_totals_by_key

# Maps each quarantine entity to the silver table its records were rejected from.
SILVER_TABLE_BY_ENTITY = {
    "customer": "silver_customers",
    "product": "silver_products",
    "order": "silver_orders",
    "order_item": "silver_order_items",
}

COUNTED_TABLES = (
    "bronze_customers",
    "bronze_products",
    "bronze_orders",
    *SILVER_TABLE_BY_ENTITY.values(),
    "dim_customers",
    "dim_products",
    "fct_order_items",
    "fct_daily_sales",
)


def with_rejection_rate(counts: DataFrame) -> DataFrame:
    """Add ``rejected_pct`` from ``row_count`` and ``rejected_row_count``; null if both are 0."""
    total_count = expr("row_count + rejected_row_count")
    return counts.withColumn(
        "rejected_pct", percentage("rejected_row_count", total_count)
    )


def build_layer_reconciliation(
    tables: Mapping[str, DataFrame], quarantine: DataFrame, measured_at: datetime
) -> DataFrame:
    """Return the row counts and rejection rate for each of ``tables``, including empty ones."""
    name_rows = [{"model_name": name} for name in tables]
    model_names = inline_table(quarantine.sparkSession, name_rows, "model_name string")
    table_rows = union_by_name(
        df.selectExpr(f"'{name}' AS model_name", "1L AS row_count")
        for name, df in tables.items()
    )
    rejected_rows = quarantine.select(
        lookup_literal("entity", SILVER_TABLE_BY_ENTITY, "string", "string").alias(
            "model_name"
        ),
        expr("1L AS rejected_row_count"),
    )
    counts = with_rejection_rate(
        combine_totals_by_key([model_names, table_rows, rejected_rows], ["model_name"])
    )
    layer_by_model = {name: MODELS[name].layer for name in tables}
    layer = lookup_literal("model_name", layer_by_model, "string", "string")
    return counts.select(
        layer.alias("layer"), "*", moment(measured_at).alias("measured_at")
    )
