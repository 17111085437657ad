from datetime import datetime

import pytest

from assaymill.sources.feeds import FEED_COLUMNS
from assaymill.sources.landing import land_feeds, log_new_loads, read_csv_feed
from tests.support import to_multiset, deliver_csv

# Synthetic strings that CSV readers tend to drop or alter.
EDGE_CASE_TEXTS = [
    *(
        " padded ",
        "\ttab\t",
        " ",
        "007",
        "NULL",
        "\\N",
        "#comment",
        "order_id",
        "größe 🎁",
    ),
    *(
        '"',
        '""',
        '"quoted"',
        ' "a" ',
        'say "hi", twice',
        "\\",
        'ends\\"',
        "a,b",
        ",",
        "\x00nul",
    ),
    *(
        "line\nbreak",
        "line\r\nbreak",
        "line\rbreak",
        "\n",
        "end\n\n",
        '{"cut',
        "long " * 50_000,
    ),
    None,
]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_landing_preserves_values_and_is_idempotent(store, tmp_path, line_end):
    rows_by_feed = {
        feed: [(text,) * len(columns) for text in EDGE_CASE_TEXTS] * 2
        for feed, columns in FEED_COLUMNS.items()
    }
    for feed, rows in rows_by_feed.items():
        deliver_csv(tmp_path, feed, 4, rows, line_end=line_end)
    land_feeds(store, str(tmp_path))
    for feed, landed_df in land_feeds(store, str(tmp_path)).items():
        assert to_multiset(landed_df) == to_multiset(
            (*row, 4) for row in rows_by_feed[feed]
        )


def test_rejects_csv_with_mismatched_header(spark, tmp_path):
    swapped_header = ["customer_id", "order_id", "order_ts", "payload"]
    deliver_csv(
        tmp_path, "raw_orders", 1, [("1", "2", "3", "4")], header=swapped_header
    )
    with pytest.raises(Exception, match="header"):
        read_csv_feed(spark, str(tmp_path), "raw_orders").collect()


def test_logs_new_loads_in_order_without_changing_existing_runs(store, tmp_path):
    now = datetime(2024, 5, 1, 8)
    for feed in FEED_COLUMNS:
        deliver_csv(tmp_path, feed, 9, [("1",) * len(FEED_COLUMNS[feed])])
    land_feeds(store, str(tmp_path))
    (first_run,) = log_new_loads(store, now).runs

    deliver_csv(tmp_path, "raw_orders", 10, [("1",) * 4])
    land_feeds(store, str(tmp_path))
    existing_run, second_run = log_new_loads(store, now).runs
    assert existing_run == first_run and first_run.started_at == now
    assert (second_run.load_id, second_run.started_at) == (10, now.replace(second=1))


def test_lands_files_with_different_line_endings(store, tmp_path):
    for feed, columns in FEED_COLUMNS.items():
        for load_id, line_end in enumerate(["\n", "\r\n", "\n"]):
            deliver_csv(
                tmp_path, feed, load_id, [("a\r\nb",) * len(columns)], line_end=line_end
            )
    landed_df = land_feeds(store, str(tmp_path))["raw_orders"]
    assert to_multiset(landed_df) == to_multiset(
        ("a\r\nb",) * 4 + (load_id,) for load_id in range(3)
    )
