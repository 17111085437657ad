"""Tests for parsing strings into typed values. The malformed inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from assaymill.functions.parsing import to_day, to_price, to_time, to_whole_number
from tests.support import evaluate

UNPARSEABLE_VALUES = [None, "", " ", "n/a", "NaN", "Infinity"]

WHOLE_NUMBERS = {
    **dict.fromkeys(
        ["42", " 42 ", "00042", "+42", "42.0", "42.", "41.5", "4.2e1", "420E-1"], 42
    ),
    **dict.fromkeys(["0.4", "-0", "0e100", "1e-999999999"], 0),
    "-2.5": -3,
    ".5": 1,
    "0" * 40 + "7": 7,
    "9223372036854775807": 2**63 - 1,
    "-9223372036854775808.4": -(2**63),
    **dict.fromkeys(["9223372036854775807.5", "1e19", "1e2147483647", "1e99999999999"]),
    **dict.fromkeys(
        ["\t42", "42\n", "4 2", "4,2", "12-44", "0x2A", "42d", "42L", "٤٢", ".", "e5"]
    ),
}
PRICES = {
    " 4.5 ": Decimal("4.50"),
    "1.005": Decimal("1.01"),
    "-1.005": Decimal("-1.01"),
    "0.005": Decimal("0.01"),
    "0.0049": Decimal("0.00"),
    "99999999.994": Decimal("99999999.99"),
    **dict.fromkeys(["99999999.995", "100000000", "$4.50", "4,50"]),
}
DAYS = {
    **dict.fromkeys(["2024-02-29", " 2024-02-29 ", "02/29/2024"], date(2024, 2, 29)),
    "1500-01-01": date(1500, 1, 1),
    **dict.fromkeys(
        ["2023-02-29", "29/02/2024", "2024-2-9", "2024", "2024-05", "0000-01-01"]
    ),
    **dict.fromkeys(["2024-05-06?", "2024-05-06 00:00:00", "2024-05-06\n"]),
}
TIMES = {
    **dict.fromkeys(
        ["2024-03-10 02:30:00", " 2024-03-10T02:30:00Z ", "2024-03-10T02:30:00-05:00"],
        datetime(2024, 3, 10, 2, 30),
    ),
    "2024-03-10": datetime(2024, 3, 10),
    "2024-03-10 02:30:00.9999999+02:00": datetime(2024, 3, 10, 2, 30, 0, 999999),
    **dict.fromkeys(
        ["2024-03-10 24:00:00", "2024-03-10 23:59:60", "2024-13-01 00:00:00"]
    ),
    **dict.fromkeys(
        ["2024-03-10 02:30", "2024-03-10Z", "2024-03-10 02:30:00 approx", "now"]
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "read, cases",
    [
        (to_whole_number, WHOLE_NUMBERS),
        (to_price, PRICES),
        (to_day, DAYS),
        (to_time, TIMES),
    ],
)
def test_parses_valid_values_and_returns_null_otherwise(spark, read, cases, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    expected = cases | dict.fromkeys(UNPARSEABLE_VALUES)
    assert evaluate(session, read("text"), expected) == expected
