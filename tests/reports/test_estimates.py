from collections import defaultdict

import pytest

from assaymill.definitions import get_sql_definition
from assaymill.reports import estimates
from tests.support import to_multiset, run_sql


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_dir, awkward_shop):
    return str(data_dir / "sf0.01") if request.param == "sample" else awkward_shop


@pytest.mark.parametrize(
    "report, exact",
    [
        (estimates.approx_active_customers, "exact_active_customers"),
        (estimates.approx_feed_profile, "exact_feed_profile"),
    ],
)
def test_distinct_counts_are_within_tolerance_and_other_columns_match(
    spark, folder, report, exact
):
    columns, expected_rows = run_sql(folder, get_sql_definition(exact))
    exact_counts = {row[:-1]: row[-1] for row in expected_rows}
    result_df = report(spark, folder)
    actual_rows = result_df.collect()
    assert result_df.columns == columns
    assert to_multiset(row[:-1] for row in actual_rows) == to_multiset(
        exact_counts.keys()
    )
    for row in actual_rows:
        assert row[-1] == pytest.approx(exact_counts[row[:-1]], rel=0.05, abs=2)


def test_estimate_above_sketch_size_is_accurate_and_independent_of_partitioning(spark):
    def estimate_distinct(num_partitions):
        df = (
            spark.range(400_000)
            .repartition(num_partitions)
            .selectExpr("string(id) v", "0 load")
        )
        return estimates.profile_text(df, ["v"], "load").first().distinct_estimate

    assert (
        estimate_distinct(1)
        == estimate_distinct(3)
        == estimate_distinct(40)
        == pytest.approx(400_000, rel=0.03)
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    values_by_group = defaultdict(list)
    for month, channel, _, value in run_sql(folder, get_sql_definition("order_values"))[
        1
    ]:
        values_by_group[month, channel].append(value)

    actual_rows = estimates.approx_order_value_quantiles(spark, folder).collect()
    assert to_multiset(row[:2] for row in actual_rows) == to_multiset(
        values_by_group.keys()
    )
    for row in actual_rows:
        values = values_by_group[row[:2]]
        assert (row.order_count, row.max_value) == (len(values), max(values))
        assert min(values) <= row.p50 <= row.p90 <= row.p99 <= max(values)
        for name, q in estimates.QUANTILES.items():
            assert (
                sum(value < row[name] for value in values)
                <= (q + 0.005) * len(values) + 1
            )
            assert (
                sum(value <= row[name] for value in values)
                >= (q - 0.005) * len(values) - 1
            )
