from assaymill.plans.check_reports import check_suite_report, store_check_failures
from assaymill.quality.runner import get_failure_store


def test_three_checks_store_failing_rows_by_default(spark, awkward_shop, store):
    check_suite_report(spark, awkward_shop, store.location)
    subjects = [name.split("__")[-1] for name in get_failure_store(store).tables()]
    assert sorted(subjects) == [
        "flatten_complete",
        "orders_have_lines",
        "quarantine_rate",
    ]
