"""Test the query plan and file layout properties that affect performance at scale."""

import re
from datetime import date, timedelta
from itertools import pairwise
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.readwriter import DataFrameWriter

from assaymill import Tables
from assaymill.models.queries import fct_daily_sales, fct_order_items
from assaymill.models.spans import VerdictSpans
from assaymill.reports.sales import star_sales_by_month
from tests.shop import EDGE_CASE_SHOP, THIRD, run
from tests.support import count_partitions_read, get_executed_plan, write_sources

# Each payload is parsed to a variant once, and reparsed only if its items contain a fractional number.
ONCE_AND_FOR_FRACTIONS = ["payload_text", "regexp_replace"]


def get_parse_json_inputs(plan: str) -> list[str]:
    return sorted(re.findall(r"parseJson\((\w+)", plan))


def test_daily_sales_scans_shuffles_and_parses_each_payload_once(spark, awkward_shop):
    plan = get_executed_plan(Tables.open(spark, awkward_shop).fct_daily_sales)
    assert plan.count("FileScan parquet [order_id") == 1
    assert plan.count("Exchange hashpartitioning(order_id") == 1
    assert get_parse_json_inputs(plan) == ONCE_AND_FOR_FRACTIONS


def test_filter_on_payload_field_does_not_reparse_json(spark, awkward_shop):
    promo_items_df = Tables.open(spark, awkward_shop).fct_order_items.filter(
        "promo_code IS NOT NULL"
    )
    assert (
        get_parse_json_inputs(get_executed_plan(promo_items_df))
        == ONCE_AND_FOR_FRACTIONS
    )


def test_silver_products_pushes_down_latest_load_filter(spark, awkward_shop):
    assert f"EqualTo(load_id,{THIRD})" in get_executed_plan(
        Tables.open(spark, awkward_shop).silver_products
    )


def test_fact_files_are_range_partitioned_by_date(spark, data_dir, tmp_path):
    fact_df = fct_order_items(spark, str(data_dir / "sf0.01"), str(tmp_path))
    files = [pq.ParquetFile(urlparse(file).path) for file in fact_df.inputFiles()]
    dates_per_file = sorted(
        file.read(["order_date"])["order_date"].to_pylist() for file in files
    )
    assert len(dates_per_file) > 1 and all(
        dates == sorted(dates) for dates in dates_per_file
    )
    assert all(earlier[-1] <= later[0] for earlier, later in pairwise(dates_per_file))
    assert count_partitions_read(fact_df.filter("order_date = DATE '2025-03-03'")) == 1


@pytest.mark.parametrize(
    "query", [fct_order_items, fct_daily_sales, star_sales_by_month]
)
def test_line_items_are_not_written_to_scratch_when_broadcast_is_disabled(
    spark, awkward_shop, store, no_broadcasts, monkeypatch, query
):
    original_write = DataFrameWriter.parquet
    scratch_columns = []

    def write_and_record_scratch_columns(writer, path):
        original_write(writer, path)
        if not path.startswith(store.location):
            scratch_columns.extend(spark.read.parquet(path).columns)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_scratch_columns)
    output_kwargs = {} if query is star_sales_by_month else {"location": store.location}
    assert query(spark, awkward_shop, **output_kwargs).count()
    assert scratch_columns and "quantity" not in scratch_columns


def test_noop_runs_add_no_verdict_spans(spark, tmp_path):
    def count_line_spans(num_noop_runs):
        noop_runs = [
            run(100 + n, str(date(2025, 1, 1) + timedelta(n)))
            for n in range(num_noop_runs)
        ]
        sources = EDGE_CASE_SHOP | {
            "load_runs": EDGE_CASE_SHOP["load_runs"] + noop_runs
        }
        spans = VerdictSpans.of(
            Tables.open(spark, write_sources(tmp_path / str(num_noop_runs), sources))
        )
        return spans.judge_lines(spans.lines()).count()

    assert count_line_spans(365) == count_line_spans(1)
