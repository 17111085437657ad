"""Cross-table reconciliation checks that catch errors row-level validation cannot detect."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from assaymill.functions.money import MONEY_TYPE
from assaymill.operators.bitmaps import find_unmatched_ids
from assaymill.operators.joins import is_bitmap_candidate
from assaymill.operators.merge import match_keys
from assaymill.operators.sieve import filter_possible_matches
from assaymill.operators.stack import combine_totals_by_key
from assaymill.quality.violations import Number


def find_unreconciled_sales(
    daily_sales_df: DataFrame,
    fact_df: DataFrame,
    tolerance: Number,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return revenue or unit mismatches between daily sales and the fact table, overall by default."""
    totals_df = combine_totals_by_key(
        [
            daily_sales_df.selectExpr(
                *group_cols,
                "gross_revenue AS aggregate_revenue",
                "units_sold AS aggregate_units",
            ),
            fact_df.selectExpr(
                *group_cols, "line_amount AS fact_revenue", "quantity AS fact_units"
            ),
        ],
        group_cols,
    )
    revenue_mismatch = expr("abs(aggregate_revenue - fact_revenue)") > tolerance
    return totals_df.filter(
        revenue_mismatch | expr("aggregate_units != fact_units")
    ).select(
        *group_cols,
        col("aggregate_revenue").cast(MONEY_TYPE),
        col("fact_revenue").cast(MONEY_TYPE),
        "aggregate_units",
        "fact_units",
    )


def find_line_count_mismatches(
    fact_df: DataFrame, lines_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Find where the price history join dropped or duplicated silver lines, overall by default."""
    counts_df = combine_totals_by_key(
        [
            fact_df.selectExpr(*group_cols, "1L AS fact_row_count"),
            lines_df.selectExpr(*group_cols, "1L AS silver_row_count"),
        ],
        group_cols,
    )
    difference = expr("fact_row_count - silver_row_count")
    return counts_df.withColumn("difference", difference).filter("difference != 0")


def count_lines_per_order(orders_df: DataFrame, **line_tables: DataFrame) -> DataFrame:
    """Return each order's ``expected_line_count`` and its row count in each named line table."""
    expected_df = orders_df.selectExpr(
        "order_id", "payload_item_count AS expected_line_count", "1 AS n"
    )
    actual_dfs = [
        df.selectExpr("order_id", f"1L AS {name}") for name, df in line_tables.items()
    ]
    return (
        combine_totals_by_key([expected_df, *actual_dfs], ["order_id"])
        .filter("n > 0")
        .drop("n")
    )


def find_incompletely_flattened_orders(
    orders_df: DataFrame, labelled_lines_df: DataFrame
) -> DataFrame:
    """Return orders whose item array did not explode to one line per item, before the quality gate."""
    counts_df = count_lines_per_order(orders_df, actual_line_count=labelled_lines_df)
    return counts_df.filter("expected_line_count != actual_line_count")


def find_orders_without_lines(orders_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return accepted orders that have no valid order lines."""
    if all(is_bitmap_candidate(df, "order_id") for df in (orders_df, lines_df)):
        unmatched_ids_df = find_unmatched_ids(orders_df, lines_df, "order_id")
        candidates_df = filter_possible_matches(orders_df, unmatched_ids_df, "order_id")
        empty_orders_df = match_keys(
            candidates_df, unmatched_ids_df, ["order_id"], "left_semi"
        )
    else:
        empty_orders_df = orders_df.join(
            lines_df.select("order_id").distinct(), "order_id", "anti"
        )
    return empty_orders_df.selectExpr(
        "order_id",
        "order_date",
        "order_channel",
        "payload_item_count AS lines_in_payload",
    )


def find_excessive_rejection_rates(health_df: DataFrame, max_pct: Number) -> DataFrame:
    """Return health metric rows whose rejection rate is strictly greater than ``max_pct``."""
    return health_df.filter(col("rejected_pct") > max_pct)
