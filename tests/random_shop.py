"""Synthetic feeds with low-cardinality values, so ties, replays and edge cases are common."""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

ORIGIN = datetime(2024, 2, 24)


def random_shop(seed: int, num_loads: int = 4) -> dict:
    rng = random.Random(seed)

    def random_time(max_days=24) -> datetime:
        return ORIGIN + timedelta(hours=12 * rng.randrange(2 * max_days))

    def maybe_corrupt(value, *bad_values):
        return rng.choice([None, "", *bad_values]) if rng.random() < 0.08 else value

    def random_id(cardinality):
        return maybe_corrupt(
            rng.choice(["{}", "{}", " 0{}", "{}.0"]).format(rng.randrange(cardinality)),
            "x",
        )

    def make_payload():
        def make_line_item():
            product_id = maybe_corrupt(rng.randrange(13))
            quantity = maybe_corrupt(rng.randint(1, 3), 0, 200)
            return {"product_id": product_id, "qty": quantity}

        payload = {
            "channel": maybe_corrupt(rng.choice(["web", " App", "kiosk"]), 7),
            "promo": {
                "applied": rng.choice([True, False]),
                "code": rng.choice(["A", " ", None]),
            },
            "items": maybe_corrupt(
                [maybe_corrupt(make_line_item(), 5) for _ in range(rng.randrange(4))],
                {},
            ),
        }
        return maybe_corrupt(json.dumps(payload), "{", "[]")

    def make_customer():
        names = maybe_corrupt(rng.choice(["ada", "Bo-bo "])), maybe_corrupt("QUILL")
        email = maybe_corrupt(
            f"{rng.choice('aA')}{rng.randrange(40)}@shop.example", "bounced"
        )
        country = rng.choice(["us", "Ghana", "Mu"])
        signup_date = str(random_time(12).date())
        return (
            random_id(14),
            *names,
            email,
            maybe_corrupt(country),
            maybe_corrupt(signup_date),
            maybe_corrupt(str(random_time(2))),
        )

    def make_product():
        price = maybe_corrupt(rng.choice(["1.00", "1", "1.0", "2.35"]), "0", "-1")
        return (
            random_id(12),
            maybe_corrupt("Tin Mug"),
            maybe_corrupt("Kitchen", "kitchen"),
            price,
            str(random_time(1)),
        )

    def make_order(load_time: datetime):
        order_ts = load_time + timedelta(hours=12 * rng.randint(-16, 3))
        return (
            random_id(90),
            random_id(15),
            maybe_corrupt(str(order_ts), "2031-01-01"),
            make_payload(),
        )

    def make_legacy_version(version_id):
        valid_from = random_time()
        valid_to = rng.choice(
            [None, *[valid_from + timedelta(days) for days in (-1, 0, 1, 2, 2, 5)]]
        )
        return (
            version_id,
            random_id(12) or "",
            "Tin Mug",
            maybe_corrupt("Kitchen"),
            Decimal(1),
            valid_from,
            valid_to,
        )

    start_times = sorted(
        ORIGIN + timedelta(day) for day in rng.sample(range(6, 20), num_loads)
    )
    load_ids = rng.sample(range(-5, 50), num_loads)
    sources = {"raw_customers": [], "raw_products": [], "raw_orders": []}
    for load_id, start in zip(load_ids, start_times):
        replays = [row[:-1] for row in sources["raw_orders"] if rng.random() < 0.15]
        batch = {
            "raw_customers": [make_customer() for _ in range(15)],
            "raw_products": [make_product() for _ in range(25)],
            "raw_orders": [make_order(start) for _ in range(50)]
            + [
                (row[0], rng.choice([row[1], random_id(15)]), *row[2:])
                for row in replays * 2
            ],
        }
        for feed, rows in batch.items():
            if rng.random() < 0.8:
                sources[feed] += [(*row, load_id) for row in rows]
    return sources | {
        "load_runs": [
            (n, start, f"it's \\{n}") for n, start in zip(load_ids, start_times)
        ],
        "raw_orders_wide": [
            (*row[:-1], maybe_corrupt("S1", "S2"))
            for row in sources["raw_orders"][::5] * 2
        ],
        "legacy_product_versions": [
            make_legacy_version(n) for n in rng.sample(range(999), 50)
        ],
    }
