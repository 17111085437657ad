from datetime import date, timedelta

import pytest

from assaymill.definitions import get_sql_definition
from assaymill.learning.forecast import forecast_by_channel, forecast_daily_orders
from tests.shop import customer, order, product, run
from tests.support import create_df, run_sql, write_sources

CUTOFF = date(2025, 1, 6)


def run_forecast(spark, get_order_count) -> dict:
    """Return the four-week forecast starting at the cutoff, keyed by days since the cutoff."""
    rows = [
        (CUTOFF + timedelta(day), "web", get_order_count(day))
        for day in range(-400, 28)
    ]
    series_df = create_df(
        spark, rows, "order_date date, order_channel string, order_count bigint"
    )
    result = forecast_by_channel(series_df, CUTOFF).collect()
    forecast_by_day = {
        (row.order_date - CUTOFF).days: row.forecast_orders for row in result
    }
    return {day: orders for day, orders in forecast_by_day.items() if day >= 0}


def test_learns_trend_and_seasonality_despite_outlier_without_leakage(spark):
    def get_baseline_count(day):
        return round((1000 + day) * (2 if day % 7 == 5 else 1))

    def get_observed_count(day):
        return 0 if day >= 0 else 50_000 if day == -200 else get_baseline_count(day)

    expected = {day: get_baseline_count(day) for day in range(28)}
    assert run_forecast(spark, get_observed_count) == pytest.approx(expected, rel=0.02)


def test_forecasts_zero_without_history_and_mean_with_short_history(spark):
    assert set(run_forecast(spark, lambda day: 9 * (day >= 0)).values()) == {0.0}
    expected = dict.fromkeys(range(28), 9.0)
    assert run_forecast(spark, lambda day: 9 * (day >= -3)) == pytest.approx(expected)


@pytest.mark.parametrize(
    "size, allowance", [("sf0.001", 1.5), ("sf0.01", 1.5), ("sf0.1", 1.0)]
)
def test_backtest_error_is_within_tolerance_of_recent_mean_baseline(
    spark, data_dir, size, allowance
):
    sales = {
        row[:2]: row[2]
        for row in run_sql(data_dir / size, get_sql_definition("fct_daily_sales"))[1]
    }
    result = forecast_daily_orders(spark, str(data_dir / size)).collect()
    backtest_rows = [row for row in result if row.actual_orders is not None]
    cutoff = min(row.order_date for row in result)

    def compute_recent_mean(channel):
        return (
            sum(sales.get((cutoff - timedelta(n), channel), 0) for n in range(1, 29))
            / 28
        )

    assert (len(result), len(backtest_rows)) == (224, 112)
    assert all(row.actual_orders == sales.get(row[:2], 0) for row in backtest_rows)
    assert all(row.forecast_orders >= 0 for row in result)
    forecast_error = sum(
        abs(row.actual_orders - row.forecast_orders) for row in backtest_rows
    )
    baseline_error = sum(
        abs(row.actual_orders - compute_recent_mean(row.order_channel))
        for row in backtest_rows
    )
    assert forecast_error < allowance * baseline_error


def test_three_year_old_seasonality_has_reduced_effect(spark, tmp_path):
    days = [
        day
        for day in range(-1200, 0)
        for _ in range(9 if day < -800 and day % 7 == 0 else 1)
    ]
    sources = {
        "load_runs": [run(1, str(CUTOFF + timedelta(28)))],
        "raw_customers": [customer(1, "1")],
        "raw_products": [product(1, "1")],
        "raw_orders": [
            order(1, str(n), str(CUTOFF + timedelta(d))) for n, d in enumerate(days)
        ],
    }
    result_df = forecast_daily_orders(spark, write_sources(tmp_path, sources))
    peak, off_peak = (
        result_df.filter("order_channel = 'web'").orderBy("order_date").take(2)
    )
    assert 1.5 < peak.forecast_orders / off_peak.forecast_orders < 2.5
