"""Source feed rows for tests. All names, addresses and malformed values are synthetic."""

import json
from datetime import datetime
from decimal import Decimal


def run(load_id, started_at):
    return (load_id, datetime.fromisoformat(started_at), f"batch-{load_id}")


def customer(
    load_id,
    customer_id,
    updated_at="2024-01-01 00:00:00",
    first_name="Ada",
    last_name="Quill",
    email="ada@shop.example",
    country="US",
    signup_date="2023-05-05",
):
    return (
        customer_id,
        first_name,
        last_name,
        email,
        country,
        signup_date,
        updated_at,
        load_id,
    )


def product(
    load_id,
    product_id,
    price="10.00",
    name="Tin Mug",
    category="Kitchen",
    updated_at="2024-01-01",
):
    return (product_id, name, category, price, updated_at, load_id)


def make_order_payload(*lines, channel="web", **extra_fields):
    items = [
        {"product_id": product_id, "qty": quantity} for product_id, quantity in lines
    ]
    return json.dumps({"channel": channel, "items": items, **extra_fields})


def order(
    load_id, order_id, order_ts, payload=make_order_payload((1, 1)), customer_id="1"
):
    return (order_id, customer_id, order_ts, payload, load_id)


def legacy_version(
    version_id, product_id, valid_from, valid_to, price="10.00", category="Kitchen"
):
    validity_window = [
        ts and datetime.fromisoformat(ts) for ts in (valid_from, valid_to)
    ]
    return (
        version_id,
        product_id,
        "Tin Mug",
        category,
        Decimal(price),
        *validity_window,
    )


# Load IDs are not in chronological order, the last load has no product catalog, and the
# timestamps fall around a daylight saving time transition.
FIRST, SECOND, THIRD, LAST = 7, 3, 9, 1

EDGE_CASE_SHOP = {
    "load_runs": [
        run(LAST, "2024-04-02 02:00:00"),
        run(SECOND, "2024-03-10 02:30:00"),
        run(FIRST, "2024-02-01 02:00:00"),
        run(THIRD, "2024-03-31 02:00:00"),
    ],
    "raw_customers": [
        customer(
            FIRST, "1", first_name=" mary-jane ", last_name="o'NEIL", country=" usa "
        ),
        customer(
            FIRST, "1", first_name=" mary-jane ", last_name="o'NEIL", country=" usa "
        ),
        customer(
            THIRD,
            "001",
            "2023-01-01 00:00:00",
            first_name="Older",
            email="old@shop.example",
        ),
        customer(FIRST, "2", email=" OLD@shop.example "),
        customer(
            SECOND, "+2", "2024-03-01 00:00:00", email="no address", country="Atlantis"
        ),
        customer(FIRST, "3"),
        customer(THIRD, "3.0", "2024-03-20T10:00:00Z", signup_date="2023-02-29"),
        customer(LAST, "4", last_name=None, email=None, signup_date="12/31/2030"),
        customer(
            SECOND,
            "5",
            "2024-03-01 00:00:00",
            first_name="Dated",
            email="five@shop.example",
        ),
        customer(FIRST, "5", "unknown", first_name="", email="five@shop.example\n"),
        customer(FIRST, None),
        customer(SECOND, "n/a", country=None),
    ],
    "raw_products": [
        product(FIRST, "1"),
        product(SECOND, "1", "10.0", updated_at="2024-03-01 00:00:00"),
        product(THIRD, "1", "12.505"),
        product(FIRST, "2", "1.00", category=" "),
        product(THIRD, "2", "1.00", category=None),
        product(FIRST, "3", name="Clay Pot", category="Garden"),
        product(SECOND, "3", name="Clay Pot", category="Garden"),
        product(SECOND, "4", "5"),
        product(THIRD, "4", "5"),
        product(THIRD, "4", "$5", updated_at="2024-03-30 00:00:00"),
        product(THIRD, "5", "0"),
        product(THIRD, "6", "-1", name="  "),
        product(THIRD, "7", "20000", name=" Gold Pot ", category="garden"),
        product(THIRD, None),
        product(THIRD, ""),
    ],
    "raw_orders": [
        order(
            FIRST,
            "10",
            "2024-01-15 10:00:00",
            make_order_payload((1, 2), (2, 1), (1, "3"), (3, 1)),
        ),
        order(
            SECOND,
            "10",
            "2024-01-15 10:00:00",
            make_order_payload((1, 2), (2, 1), (1, "3"), (3, 1)),
        ),
        order(
            FIRST,
            "11",
            "2024-01-31 23:00:00",
            make_order_payload((1, 1), (2, 5), channel=" APP "),
        ),
        order(
            SECOND,
            "11",
            "2024-03-09 08:00:00",
            make_order_payload((1, 4), channel="app"),
            "2",
        ),
        order(FIRST, "12", "2030-01-01 00:00:00"),
        order(
            SECOND,
            "13",
            "2024-01-30 23:00:00",
            make_order_payload((1, 1), channel="kiosk", device=" TILL"),
        ),
        order(SECOND, "14", "2024-01-30 22:59:59"),
        order(
            THIRD,
            "15",
            "2024-03-10 02:30:00",
            make_order_payload((2, 1), (1, 2.5), (1, 101)),
        ),
        order(
            THIRD,
            "16",
            "2024-03-31T02:00:00+05:00",
            make_order_payload((1, 1), promo={"applied": True}),
        ),
        order(
            LAST,
            "17",
            "2024-04-03 23:59:59",
            make_order_payload((1, 1), (9, 1), promo={"code": " X "}),
        ),
        order(LAST, "18", "2024-04-04", customer_id="404"),
        order(
            THIRD,
            "19",
            "2024-03-30",
            make_order_payload((7, 1), promo={"applied": "true", "code": 44}),
            "4",
        ),
        order(FIRST, "20", "2024-01-20 00:00:00", customer_id="3"),
        order(LAST, "21", "2024-04-01 12:00:00", customer_id=None),
        order(
            LAST,
            "22",
            "2024-04-01",
            make_order_payload((None, 1), (1, "two"), (1, 0.4), (9, -2), (4, 1)),
        ),
        order(LAST, "23", "2024-04-01", '{"items": {"product_id": 1, "qty": 1}}'),
        order(
            LAST,
            "24",
            "2024-04-01",
            '{"items": [7, null, {"sku": 1}], "Channel": "web"}',
        ),
        order(LAST, "25", "2024-04-01", "null"),
        order(LAST, "26", "2024-04-01", make_order_payload((1, 1)) + "]"),
        order(LAST, "27", "2024-04-01", None, "404"),
        order(FIRST, "28", "2024-01-10 00:00:00"),
        order(LAST, "28", "soon", '{"cut'),
        order(THIRD, "29", "2024-03-29 00:00:00", customer_id="1"),
        order(THIRD, "29", "2024-03-29 00:00:00", customer_id="2"),
        order(
            THIRD, "30", "2024-03-29 00:00:00", make_order_payload((1, 1), (1, 2)), "1"
        ),
        order(
            LAST,
            "30",
            "2024-03-30 09:00:00",
            make_order_payload((1, 2), channel="store"),
            "5",
        ),
        order(FIRST, "31", "2022-12-31 00:00:00"),
        order(FIRST, "32", "2024-03-01 00:00:00"),
        order(SECOND, "32", "2024-03-01 00:00:00", customer_id="2"),
        order(FIRST, None, "2024-01-02 00:00:00"),
        order(LAST, "#REF", None, None, None),
    ],
    "raw_orders_wide": [
        ("12", "2", "2030-01-01", make_order_payload((1, 1)), "S1"),
        ("12", "2", "2030-01-01", make_order_payload((1, 1)), "S2"),
        ("40", "1", "2024-04-02 01:00:00", make_order_payload((1, 1)), None),
        (None, None, None, None, "S3"),
    ],
    "legacy_product_versions": [
        legacy_version(5, "1", "2024-01-20", "2024-01-30 23:00:00"),
        legacy_version(4, "1", "2024-03-01", None, "12.51"),
        legacy_version(3, "01", "2024-03-01", None, "12.51"),
        legacy_version(2, "1", "2024-03-20", "2024-03-15"),
        legacy_version(1, "1", "2024-03-29", None, "9.00"),
        legacy_version(6, "2", "2024-01-01", None, "1.00", category=None),
        legacy_version(7, "2", "2024-01-01", "2024-01-01"),
        legacy_version(8, "lost", "2024-01-01", None),
        legacy_version(9, "lost", "2024-01-01", None),
    ],
}
