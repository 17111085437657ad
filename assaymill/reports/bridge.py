"""Revenue bridge that attributes changes between the previous and latest runs to their causes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, trunc

from assaymill.functions.keys import record_hash
from assaymill.functions.literals import moment
from assaymill.functions.money import money_total
from assaymill.models import silver
from assaymill.models.tables import Tables
from assaymill.operators.dedupe import greatest_over_time
from assaymill.operators.gate import FAILURE_REASON_COLUMN
from assaymill.operators.stack import union_by_name, combine_totals_by_key
from assaymill.sources.scratch import materialize

# An order line is unchanged if these columns match in both runs.
LINE_COLUMNS = ("order_id", "line_number", "order_date", "line_amount")
# Compare an order's previous (side -1) and current (side +1) rows and pick the first matching cause.
CHANGE_CAUSE_SQL = (
    "CASE WHEN min(side) = 1 THEN 'new_order'"
    " WHEN min(version) != max(version) THEN 'corrected_order'"
    " WHEN bool_or(accepted) != bool_and(accepted) THEN 'order_gate' ELSE 'catalog' END"
)


def revenue_change_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order lines and revenue added and removed in the latest run, by month and cause.

    The causes are a new order, a corrected order, a changed validation result for the same order,
    and a catalog change. Added minus removed revenue equals the month's net change exactly.
    """
    current_tables = Tables.open(spark, folder)
    is_latest_run = col("_loaded_at") == moment(current_tables.runs[-1].started_at)
    arrivals_df = current_tables.order_arrivals.withColumn(
        "step", is_latest_run.cast("int")
    )
    # Deduplicate for both runs together so that a version they share is unpacked only once.
    versions_df = greatest_over_time(
        arrivals_df, ["order_id"], silver.ORDER_RANK_COLUMNS, "step", 2
    )
    version_hash = record_hash("order_ts", "payload_text", "customer_id").alias(
        "version"
    )
    unpacked_df = silver.unpack_orders(versions_df)
    versions_df = materialize(
        unpacked_df.select(
            *silver.UNPACKED_COLUMNS, version_hash, "step", "superseded_in"
        )
    )

    runs_by_side = {1: (current_tables.runs[-1], "superseded_in = 2")}
    if len(current_tables.runs) > 1:
        runs_by_side[-1] = (current_tables.runs[-2], "step = 0")
    order_dfs, line_dfs = [], []
    for side, (run, version_filter) in runs_by_side.items():
        tables = current_tables.as_of(run).keep("labelled_customers", "dim_products")
        labelled_df = tables.label_orders(
            versions_df.filter(version_filter), also=["version"]
        )
        tables.pin("labelled_orders", labelled_df)
        accepted_expr = f"{FAILURE_REASON_COLUMN} IS NULL AS accepted"
        order_dfs.append(
            labelled_df.selectExpr(
                "order_id", "version", accepted_expr, f"{side} AS side"
            )
        )
        line_dfs.append(
            tables.fct_order_items.selectExpr(*LINE_COLUMNS, f"{side} AS side")
        )

    causes_df = (
        union_by_name(order_dfs)
        .groupBy("order_id")
        .agg(expr(CHANGE_CAUSE_SQL).alias("cause"))
    )
    changed_lines_df = (
        combine_totals_by_key(line_dfs, LINE_COLUMNS)
        .filter("side != 0")
        .join(causes_df, "order_id")
    )
    is_added = col("side") > 0
    is_removed = col("side") < 0
    return changed_lines_df.groupBy(
        trunc("order_date", "month").alias("order_month"), "cause"
    ).agg(
        count_if(is_added).alias("added_lines"),
        count_if(is_removed).alias("removed_lines"),
        money_total("line_amount", is_added).alias("added_revenue"),
        money_total("line_amount", is_removed).alias("removed_revenue"),
    )
