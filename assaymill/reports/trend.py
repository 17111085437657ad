"""Rejection rates as of each past run, for detecting declining source data quality.

Each validation result adds 1 to its count in the run where its span starts and subtracts 1 in the
run where it ends. Per-run counts are cumulative sums of these deltas, over one row per run.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lag, signum

from assaymill.functions.literals import constant, inline_table
from assaymill.functions.money import PERCENT_TYPE
from assaymill.models.health import SILVER_TABLE_BY_ENTITY, with_rejection_rate
from assaymill.models.spans import SPAN_COLUMNS, VerdictSpans, run_start_times, steps
from assaymill.models.tables import Tables
from assaymill.operators.gate import FAILURE_REASON_COLUMN
from assaymill.operators.stack import union_with_label, combine_totals_by_key
from assaymill.sources.store import TableStore

COUNT_COLUMNS = ("row_count", "rejected_row_count")


def _count_changes(spans: DataFrame, records: str = "1L") -> DataFrame:
    return steps(spans).selectExpr(
        "run",
        f"if({FAILURE_REASON_COLUMN} IS NULL, step * {records}, 0) AS row_count",
        f"if({FAILURE_REASON_COLUMN} IS NULL, 0, step * {records}) AS rejected_row_count",
    )


def rejection_trend(tables: Tables) -> DataFrame:
    """Return accepted/rejected counts, rejection rate and rate change per run and silver table."""
    spans = VerdictSpans.of(tables)
    # Pre-aggregate lines that must have the same validation result before the catalog join.
    grouped_lines = (
        spans.lines()
        .groupBy(
            *SPAN_COLUMNS,
            "product_id",
            signum("quantity").cast("int").alias("quantity"),
        )
        .agg(count("*").alias("records"))
    )
    deltas_by_model = {
        "silver_customers": _count_changes(spans.customers),
        "silver_products": _count_changes(spans.products),
        "silver_orders": _count_changes(spans.orders),
        "silver_order_items": _count_changes(
            spans.judge_lines(grouped_lines), "records"
        ),
    }
    run_model_pairs = [
        {"run": run_index, "model_name": model}
        for run_index in range(len(tables.runs))
        for model in SILVER_TABLE_BY_ENTITY.values()
    ]
    net_deltas = combine_totals_by_key(
        [
            inline_table(tables.spark, run_model_pairs, "run int, model_name string"),
            union_with_label("model_name", deltas_by_model).filter(
                col("run") < len(tables.runs)
            ),
        ],
        ["run", "model_name"],
    )
    run_window = Window.partitionBy("model_name").orderBy("run")
    counts = net_deltas.withColumns(
        {name: F.sum(name).over(run_window) for name in COUNT_COLUMNS}
    )
    previous_pct = lag("rejected_pct").over(run_window)
    load_ids = constant([run.load_id for run in tables.runs], "array<bigint>")
    return with_rejection_rate(counts).select(
        get(load_ids, "run").alias("load_id"),
        "model_name",
        get(run_start_times(tables), "run").alias("measured_at"),
        *COUNT_COLUMNS,
        "rejected_pct",
        (col("rejected_pct") - previous_pct).cast(PERCENT_TYPE).alias("pct_change"),
    )


def health_trend(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Overwrite ``health_trend`` with the rejection trend, so no run is duplicated."""
    trend = rejection_trend(Tables.open(spark, folder))
    return TableStore(spark, location).replace("health_trend", trend)
