"""Run data quality checks and assign statuses. Only one count per check reaches the driver."""

import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from assaymill.functions.literals import inline_table
from assaymill.functions.money import total
from assaymill.quality.checks import ERROR, PASS, WARN, Check, Relations
from assaymill.session import run_in_parallel
from assaymill.sources.store import TableStore

REPORT_TABLE = "check_report"
REPORT_SCHEMA = "model_name string, check_kind string, subject string, failures bigint, status string"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Verdict:
    """The outcome of one check. ``failures`` is None if the check itself could not be run."""

    model_name: str
    check_kind: str
    subject: str
    failures: int | None
    status: str


class QualityError(RuntimeError):
    """Raised by ``enforce_checks`` when an error-level check fails."""

    def __init__(self, results: Sequence[Verdict]):
        super().__init__(f"{len(results)} checks failed: {list(results)}")
        self.verdicts = results


def get_failure_store(store: TableStore) -> TableStore:
    """Return a separate store under ``store`` for failing rows, with one table per check."""
    return TableStore(store.spark, f"{store.location}/dq_failures")


def _store_failures(
    tables: Relations, check: Check, store: TableStore | None, failure_count: int
) -> int:
    """Overwrite the check's failures table, if enabled. A passing check needs no extra scan."""
    if store and check.store_failures:
        if failure_count:
            failing_df = (check.offending_rows or check.failing_rows)(tables)
            get_failure_store(store).replace(check.failures_table, failing_df)
        else:
            get_failure_store(store).publish_empty(
                check.failures_table, tables[check.model].schema
            )
    return failure_count


def _count_check_failures(
    tables: Relations, check: Check, store: TableStore | None
) -> int:
    failing_df = check.failing_rows(tables)
    if store and check.store_failures and not check.offending_rows:
        return (
            get_failure_store(store).replace(check.failures_table, failing_df).count()
        )
    failure_count = (
        failing_df.agg(total(check.weight)).first()[0]
        if check.weight
        else failing_df.count()
    )
    return _store_failures(tables, check, store, failure_count)


def _count_batched_failures(
    tables: Relations, checks: Sequence[Check], store: TableStore | None
) -> list[int]:
    counts = tables[checks[0].model].agg(*[check.tally for check in checks]).first()
    return [
        (
            _count_check_failures(tables, check, store)
            if check.tally_overcounts and count > 1
            else _store_failures(tables, check, store, count)
        )
        for check, count in zip(checks, counts)
    ]


def _try_count_failures(
    tables: Relations, checks: Sequence[Check], store: TableStore | None
) -> dict[Check, int | None]:
    """Count failures for one check or a batch of checks on the same table.

    A check that raises is logged and mapped to None, so the remaining checks still run.
    """
    try:
        if len(checks) > 1:
            return dict(zip(checks, _count_batched_failures(tables, checks, store)))
        return {checks[0]: _count_check_failures(tables, checks[0], store)}
    except Exception:
        if len(checks) > 1:
            return {
                check: _try_count_failures(tables, [check], store)[check]
                for check in checks
            }
        (check,) = checks
        _log.exception(
            "check %s %s of %s could not be run", check.kind, check.subject, check.model
        )
        return {check: None}


def run_checks(
    spark: SparkSession,
    tables: Relations,
    checks: Sequence[Check],
    store: TableStore | None = None,
) -> list[Verdict]:
    """Run ``checks`` and return their results, writing failing rows to ``store`` where enabled.

    Row-level checks on the same table share a single scan. Checks that need their own shuffle
    run as separate, parallel jobs.
    """
    batches = defaultdict(list)
    for check in checks:
        batches[check if check.tally is None else check.model].append(check)

    jobs = [
        partial(_try_count_failures, tables, batch, store) for batch in batches.values()
    ]
    counts = {
        check: n
        for batch_counts in run_in_parallel(spark, jobs)
        for check, n in batch_counts.items()
    }
    return [
        Verdict(
            check.model,
            check.kind,
            check.subject,
            counts[check],
            check.grade(counts[check]),
        )
        for check in checks
    ]


def worst_status(results: Iterable[Verdict]) -> str:
    """Return the most severe status in ``results``: error, then warn, otherwise pass."""
    statuses = {result.status for result in results}
    return next((status for status in (ERROR, WARN) if status in statuses), PASS)


def enforce_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Validate and return ``df``, raising ``QualityError`` if an error-level check fails."""
    results = run_checks(df.sparkSession, {check.model: df for check in checks}, checks)
    if errors := [result for result in results if result.status == ERROR]:
        raise QualityError(errors)
    return df


def store_report(store: TableStore, results: Iterable[Verdict]) -> DataFrame:
    """Overwrite the stored check report and return it."""
    report_df = inline_table(
        store.spark, [asdict(result) for result in results], REPORT_SCHEMA
    )
    return store.replace(REPORT_TABLE, report_df)
