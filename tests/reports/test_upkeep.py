"""Tests for the maintenance reports, using datasets small enough to verify by hand."""

from datetime import date

import pytest

from assaymill.reports.bridge import revenue_change_bridge
from assaymill.reports.upkeep import (
    late_revenue_profile,
    quarantine_aging,
    silent_repair_audit,
)
from tests.shop import make_order_payload, customer, order, product, run
from tests.support import to_multiset, write_sources


@pytest.fixture
def shop(tmp_path):
    def write_with_defaults(**extra_rows):
        defaults = {
            "load_runs": [
                run(1, "2024-01-10"),
                run(2, "2024-02-10"),
                run(3, "2024-03-01"),
            ],
            "raw_customers": [customer(1, "1")],
            "raw_products": [product(load_id, "1") for load_id in (1, 2, 3)],
        }
        merged = {
            name: defaults.get(name, []) + rows for name, rows in extra_rows.items()
        }
        return write_sources(tmp_path, defaults | merged)

    return write_with_defaults


def test_replayed_order_is_not_counted_as_late(spark, shop):
    orders = [order(1, "1", "2024-01-05"), order(3, "1", "2024-01-05")]
    profile_df = late_revenue_profile(
        spark, shop(raw_orders=[*orders, order(3, "2", "2024-02-06")])
    )
    assert to_multiset(profile_df) == to_multiset([(0, 1, 10, 50), (4, 1, 10, 100)])


def test_quarantine_age_counts_only_consecutive_rejections(spark, shop):
    always_rejected = [product(load_id, "2", "0") for load_id in (1, 2, 3)]
    rejected_again = [product(1, "3", None), product(2, "3"), product(3, "3", None)]
    orders = [
        order(1, "1", "2024-01-05", make_order_payload((3, 1))),
        order(2, "2", "2024-02-01", "{"),
    ]
    source_dir = shop(raw_products=always_rejected + rejected_again, raw_orders=orders)
    assert to_multiset(quarantine_aging(spark, source_dir)) == to_multiset(
        [
            ("product", "non_positive_unit_price", 1, 0, 1, 51),
            ("product", "missing_unit_price", 1, 1, 0, 0),
            ("order", "malformed_json_payload", 1, 0, 0, 20),
            ("order_item", "unknown_or_unpriced_product", 1, 1, 0, 0),
        ]
    )


def test_repair_audit_reports_one_row_per_rule(spark, shop):
    source_dir = shop(
        raw_customers=[
            customer(1, "2", first_name="ada", email=" A@shop.example", country="usa"),
            customer(1, "3", email="none", country="Atlantis"),
        ],
        raw_products=[
            product(3, "2", name=" Mug", category="Bar "),
            product(3, "3", category=""),
        ],
        raw_orders=[
            order(
                1,
                "1",
                "2024-01-05",
                make_order_payload(channel="WEB", device="iOS", promo={"code": " X"}),
            ),
            order(
                1,
                "2",
                "2024-01-05",
                make_order_payload(channel="fax", promo={"applied": True}),
            ),
        ],
    )
    assert [
        row.repaired_rows for row in silent_repair_audit(spark, source_dir).collect()
    ] == [1] * 13


def test_revenue_bridge_attributes_each_change_to_its_cause(spark, shop):
    source_dir = shop(
        raw_customers=[customer(3, "2")],
        raw_products=[product(2, "2", "7")],
        raw_orders=[
            *(order(1, "1", "2024-01-05"), order(3, "1", "2024-01-05")),
            *(
                order(1, "2", "2024-01-05"),
                order(3, "2", "2024-02-05", make_order_payload((1, 2))),
            ),
            order(3, "3", "2024-02-20", make_order_payload((1, 3))),
            order(1, "4", "2024-01-05", make_order_payload((1, 4)), customer_id="2"),
            order(1, "5", "2024-01-05", make_order_payload((1, 1), (2, 1))),
        ],
    )
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    assert to_multiset(revenue_change_bridge(spark, source_dir)) == to_multiset(
        [
            (january, "corrected_order", 0, 1, 0, 10),
            (february, "corrected_order", 1, 0, 20, 0),
            (february, "new_order", 1, 0, 30, 0),
            (january, "order_gate", 1, 0, 40, 0),
            (january, "catalog", 0, 1, 0, 7),
        ]
    )
