from datetime import date, timedelta

import numpy as np
import pytest

from assaymill import Tables
from assaymill.learning.anomalies import compute_daily_metrics, detect_feed_anomalies
from tests.shop import make_order_payload, customer, order, product, run
from tests.support import write_sources

START, DAYS = date(2024, 1, 1), 120
OUTAGE = 40
BROKEN_PAYLOADS = 70
RENAMED_FIELD = 100


def make_orders_with_anomalies() -> list[tuple]:
    """Generate orders with anomalies whose rejection rates stay below the fixed error threshold."""
    rng, rows = np.random.default_rng(4), []
    for day in set(range(DAYS)) - {OUTAGE}:
        for _ in range(rng.poisson((300 + 2 * day) * (1.6 if day % 7 >= 5 else 1))):
            payload = make_order_payload((1, int(rng.integers(1, 4))))
            if rng.random() < (0.15 if day == RENAMED_FIELD else 0.03):
                payload = payload.replace("qty", "quantity")
            if rng.random() < (0.12 if day == BROKEN_PAYLOADS else 0.02):
                payload = payload[:-1]
            rows.append(order(1, str(len(rows)), str(START + timedelta(day)), payload))
    return rows


def test_flags_incidents_but_not_growth_or_weekends(spark, tmp_path):
    sources = {
        "load_runs": [run(1, str(START + timedelta(DAYS)))],
        "raw_customers": [customer(1, "1")],
        "raw_products": [product(1, "1")],
        "raw_orders": make_orders_with_anomalies(),
    }
    scored = detect_feed_anomalies(spark, write_sources(tmp_path, sources)).collect()
    assert len(scored) == 4 * DAYS
    assert {
        ((row.order_date - START).days, row.metric) for row in scored if row.is_anomaly
    } == {
        (OUTAGE, "order_count"),
        (OUTAGE, "revenue"),
        (BROKEN_PAYLOADS, "order_rejection_rate"),
        (RENAMED_FIELD, "line_rejection_rate"),
    }


def test_no_anomalies_when_data_is_too_sparse_for_baseline(spark, awkward_shop):
    assert detect_feed_anomalies(spark, awkward_shop).filter("is_anomaly").isEmpty()


def test_rejection_rate_counts_all_orders_regardless_of_date(spark, awkward_shop):
    tables = Tables.open(spark, awkward_shop)
    rates_df = compute_daily_metrics(tables).filter("metric = 'order_rejection_rate'")
    expected_df = tables.labelled_orders.selectExpr(
        "count(dq_failure_reason)", "count(*)"
    )
    assert (
        rates_df.selectExpr("sum(amount)", "sum(judged)").first() == expected_df.first()
    )


@pytest.mark.parametrize("broken_time", ["yesterday", "2099-01-01"])
def test_flags_invalid_timestamp_spikes_but_not_baseline_rate(
    spark, tmp_path, broken_time
):
    rows = [
        (day // 10, str(START + timedelta(day)))
        for day in range(60)
        for _ in range(100)
    ]
    rows += [
        (load, broken_time)
        for load in range(6)
        for _ in range(120 if load in (2, 5) else 20)
    ]
    sources = {
        "load_runs": [
            run(load, str(START + timedelta(10 * load + 10))) for load in range(6)
        ],
        "raw_customers": [customer(0, "1")],
        "raw_products": [product(0, "1")],
        "raw_orders": [
            order(load, str(order_id), ts) for order_id, (load, ts) in enumerate(rows)
        ],
    }
    anomalies_df = detect_feed_anomalies(
        spark, write_sources(tmp_path, sources)
    ).filter("is_anomaly")
    assert {
        ((row.order_date - START).days, row.metric) for row in anomalies_df.collect()
    } == {
        (30, "order_rejection_rate"),
        (60, "order_rejection_rate"),
    }
