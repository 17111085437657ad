from datetime import datetime

import pytest

from assaymill import Expect
from assaymill.quality.runner import (
    QualityError,
    enforce_checks,
    get_failure_store,
    run_checks,
)
from tests.support import to_multiset, create_df

NOW = datetime(2024, 3, 9, 12)


@pytest.fixture(scope="module")
def tables(spark):
    # The email addresses are synthetic.
    rows = [
        (1, -5, " a", "a@shop.example", NOW),
        (1, -5, " a", "broken", datetime(2024, 3, 10, 12)),
        (2, -1, "b ", "broken", datetime(2024, 3, 10, 12, 0, 1)),
        (3, 0, "ccc", None, None),
        (None, None, None, None, None),
        (None, None, None, None, None),
    ]
    schema = "id int, n int, text string, email string, at timestamp_ntz"
    return {
        "t": create_df(spark, rows, schema),
        "parent": create_df(spark, [(2,), (2,), (None,)], "k int"),
    }


def expected_failures() -> dict:
    expect = Expect("t")
    return {
        expect.not_null("id"): 2,
        expect.valid_email("email"): 2,
        expect.not_in_future("at", NOW): 2,
        expect.not_in_future("at", NOW, tolerance_days=1): 1,
        expect.range("n", -1, 0): 2,
        expect.range("n", -5, 0, inclusive=False): 3,
        expect.length("text", 1, 2): 1,
        expect.forbidden("n", [-5]): 2,
        expect.rule("sum", "id + n > 0"): 2,
        expect.accepted("n", [0]): 2,
        expect.trimmed("text"): 2,
        expect.not_negative("n"): 2,
        expect.not_negative("id"): 0,
        expect.positive("n"): 3,
        expect.unique("id"): 1,
        expect.unique("id", "n"): 2,
        expect.relationship("id", "parent", "k"): 3,
        expect.row_count(6, 6): 0,
        expect.row_count(7, 9): 1,
        expect.filled_share("email", 0.5): 0,
        expect.filled_share("email", 0.51): 1,
        expect.assertion("own", lambda tables: tables["parent"].dropna()): 2,
    }


def test_shared_scan_matches_individual_check_results(spark, tables):
    expected = expected_failures()
    batched_results = run_checks(spark, tables, list(expected))
    individual_results = [run_checks(spark, tables, [check])[0] for check in expected]
    assert [result.failures for result in batched_results] == list(expected.values())
    assert individual_results == batched_results


def test_empty_table_fails_only_row_count_checks(spark, tables):
    empty_tables = {name: df.filter("false") for name, df in tables.items()}
    results = run_checks(spark, empty_tables, list(expected_failures()))
    assert {result.check_kind for result in results if result.status != "pass"} == {
        "row_count"
    }


@pytest.mark.parametrize(
    "expect, grades",
    [
        (Expect("t"), ["pass", "error", "error", "error"]),
        (Expect("t").warning(), ["pass", "warn", "warn", "warn"]),
        (Expect("t").warning(error_above=25), ["pass", "warn", "warn", "error"]),
        (Expect("t", warn_above=1, error_above=25), ["pass", "pass", "warn", "error"]),
    ],
)
def test_severity_and_thresholds_determine_status(expect, grades):
    assert [
        expect.unique("id").grade(failures) for failures in (0, 1, 25, 26)
    ] == grades


def test_invalid_check_reports_error_without_blocking_other_checks(spark, tables):
    warn = Expect("t").warning()
    results = run_checks(
        spark, tables, [warn.not_null("no_such_column"), warn.not_null("id")]
    )
    assert [(result.failures, result.status) for result in results] == [
        (None, "error"),
        (2, "warn"),
    ]


def test_failing_rows_are_stored_only_when_enabled_and_overwritten_each_run(
    spark, tables, store
):
    checks = [Expect("t").stored().forbidden("id", [3]), Expect("t").not_null("id")]
    run_checks(spark, tables, checks, store)
    assert store.tables() == []
    assert get_failure_store(store).tables() == [checks[0].failures_table]
    failures_df = get_failure_store(store).read(checks[0].failures_table)
    assert to_multiset(failures_df) == to_multiset([(3, 0, "ccc", None, None)])

    run_checks(spark, {"t": tables["t"].filter("id = 1")}, checks, store)
    assert get_failure_store(store).read(checks[0].failures_table).isEmpty()


def test_enforce_checks_allows_warnings_and_raises_on_errors(tables):
    assert (
        enforce_checks(tables["t"], [Expect("t").warning().unique("id")]) is tables["t"]
    )
    with pytest.raises(QualityError) as exc_info:
        enforce_checks(
            tables["t"], [Expect("t").unique("id"), Expect("t").row_count(0, 9)]
        )
    assert [result.check_kind for result in exc_info.value.verdicts] == ["unique"]
