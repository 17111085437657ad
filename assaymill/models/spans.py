"""Validation status of every record as of each past run, without duplicating records per run.

Runs are numbered from 0. A *span* is a labelled row that applies from ``first_run`` (inclusive) to
``end_run`` (exclusive). Each version is read once, and its span is split only at runs where its
status can change, so the cost scales with the number of changes rather than the number of runs.
"""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    inline_outer,
    size,
    sort_array,
    when,
)

from assaymill.functions.literals import constant, lookup_literal
from assaymill.functions.reuse import evaluate_once
from assaymill.models import silver
from assaymill.models.tables import Tables
from assaymill.operators.dedupe import greatest_over_time
from assaymill.operators.gate import FAILURE_REASON_COLUMN, accepted, label_failures
from assaymill.operators.joins import lookup_join
from assaymill.session import run_in_parallel
from assaymill.sources.scratch import materialize

SPAN_COLUMNS = ("first_run", "end_run")


def run_start_times(tables: Tables) -> Column:
    """Return the start times of all runs as an array literal."""
    return constant([run.started_at for run in tables.runs], "array<timestamp_ntz>")


def steps(spans: DataFrame) -> DataFrame:
    """Return two rows per span: ``step`` is +1 in the ``run`` where it starts, -1 where it ends."""
    return spans.selectExpr("*", "stack(2, first_run, 1, end_run, -1) AS (run, step)")


def switches(spans: DataFrame, *keys: str) -> DataFrame:
    """Return the runs in which a key enters (``step`` +1) or leaves (-1) the union of its spans."""
    net_steps = steps(spans).groupBy(*keys, "run").agg(F.sum("step").alias("step"))
    return net_steps.filter("step != 0")


def _with_parent_status_changes(
    df: DataFrame, parent_spans: DataFrame, join_key: str
) -> DataFrame:
    """Add ``switches``, the distinct runs in which the parent record's accepted status changed."""
    change_runs = collect_list("run").alias("switches")
    changes_by_parent = (
        switches(accepted(parent_spans), join_key).groupBy(join_key).agg(change_runs)
    )
    joined = lookup_join(df, changes_by_parent, [join_key], "left")
    return joined.withColumn("switches", coalesce("switches", array()))


def _parent_is_accepted() -> Column:
    return expr("size(filter(switches, run -> run <= first_run)) % 2 = 1")


def _split_spans(spans: DataFrame, runs: Column) -> DataFrame:
    """Split each span at the ``runs`` that fall strictly inside it."""
    interior_runs = F.filter(
        runs, lambda run: (col("first_run") < run) & (run < col("end_run"))
    )

    def build_intervals(split_points: Column) -> Column:
        starts = array_prepend(split_points, col(SPAN_COLUMNS[0]))
        ends = array_append(split_points, col(SPAN_COLUMNS[1]))
        return arrays_zip(starts, ends)

    intervals = inline_outer(
        evaluate_once(sort_array(array_distinct(interior_runs)), build_intervals)
    )
    return spans.select(
        *spans.drop(*SPAN_COLUMNS).columns, intervals.alias(*SPAN_COLUMNS)
    )


def _with_first_run(tables: Tables, df: DataFrame) -> DataFrame:
    position = array_position(run_start_times(tables), col("_loaded_at"))
    return df.withColumn("first_run", position.cast("int") - 1)


def _latest_version_spans(
    tables: Tables, df: DataFrame, key: str, rank: tuple[str, ...]
) -> DataFrame:
    """Return the span, if any, during which each version was the latest for its key."""
    numbered = _with_first_run(tables, df)
    spans = greatest_over_time(numbered, [key], rank, "first_run", len(tables.runs))
    return spans.withColumnRenamed("superseded_in", "end_run")


def _customer_spans(tables: Tables) -> DataFrame:
    spans = _latest_version_spans(
        tables, tables.bronze_customers, "customer_id", silver.CUSTOMER_RANK_COLUMNS
    )
    return label_failures(spans, silver.CUSTOMER_REJECTION_RULES).select(
        "customer_id", *SPAN_COLUMNS, FAILURE_REASON_COLUMN
    )


def _product_spans(tables: Tables) -> DataFrame:
    """Return product spans, each lasting from its own extract until the next one."""
    extract_times = set(tables.extract_times)
    extract_runs = [
        index
        for index, run in enumerate(tables.runs)
        if run.started_at in extract_times
    ]
    end_run = lookup_literal(
        "first_run", dict(pairwise([*extract_runs, len(tables.runs)])), "int", "int"
    )
    spans = _with_first_run(tables, tables.labelled_products).withColumn(
        "end_run", end_run
    )
    return spans.select("product_id", *SPAN_COLUMNS, FAILURE_REASON_COLUMN)


def _order_version_spans(tables: Tables) -> DataFrame:
    spans = _latest_version_spans(
        tables, tables.order_arrivals, "order_id", silver.ORDER_RANK_COLUMNS
    )
    validation_columns = (
        "order_id",
        "customer_id",
        "order_ts",
        "order_date",
        "payload_ok",
    )
    return silver.unpack_orders(spans).select(
        *validation_columns, "items", *SPAN_COLUMNS
    )


def _order_spans(
    tables: Tables, versions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Revalidate each order when its customer's status changes or it stops being future-dated."""
    tolerance_days = tables.settings.future_tolerance_days
    cutoff_dates = [
        run.started_at.date() + timedelta(tolerance_days) for run in tables.runs
    ]
    cutoff_array = constant(cutoff_dates, "array<date>")
    future_dated_run_count = size(
        F.filter(cutoff_array, lambda cutoff: cutoff < col("order_date"))
    )
    first_eligible_run = when(
        get(cutoff_array, "first_run") < col("order_date"), future_dated_run_count
    )
    joined = _with_parent_status_changes(versions, customers, "customer_id")
    spans = _split_spans(joined, array_append("switches", first_eligible_run))
    run_date = get(run_start_times(tables), "first_run").cast("date")
    flagged = spans.withColumn("customer_known", _parent_is_accepted())
    return silver.label_order_failures(flagged, run_date, tolerance_days).select(
        "order_id", "items", *SPAN_COLUMNS, FAILURE_REASON_COLUMN
    )


@dataclass(frozen=True)
class VerdictSpans:
    """Validation spans for all customers, products and orders. A record's spans never overlap."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame

    @classmethod
    def of(cls, tables: Tables) -> "VerdictSpans":
        """Build validation spans from all feed rows, with no lookback limit."""

        def materialize_spans(builder) -> DataFrame:
            return materialize(builder(tables))

        jobs = [
            partial(materialize_spans, builder)
            for builder in (_customer_spans, _product_spans, _order_version_spans)
        ]
        customers, products, versions = run_in_parallel(tables.spark, jobs)
        return cls(customers, products, _order_spans(tables, versions, customers))

    def lines(self) -> DataFrame:
        """Return unvalidated order lines for the spans in which their order was accepted."""
        return silver.explode_lines(accepted(self.orders))

    def judge_lines(self, lines: DataFrame) -> DataFrame:
        """Split and validate line spans, individual or grouped, against each run's catalog."""
        spans = _split_spans(
            _with_parent_status_changes(lines, self.products, "product_id"),
            col("switches"),
        )
        flagged = spans.withColumn("product_known", _parent_is_accepted())
        return label_failures(flagged, silver.LINE_REJECTION_RULES).drop(
            "switches", "product_known"
        )
