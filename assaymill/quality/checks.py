"""Declarative data quality checks. Only ``not_null`` treats a null value as a violation."""

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from fnmatch import fnmatchcase
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, try_divide, when

from assaymill.functions.text import is_padded
from assaymill.quality import violations
from assaymill.quality.violations import Number

PASS, WARN, ERROR = "pass", "warn", "error"
WHOLE_TABLE = "*"
ASSERTION = "assertion"
# Check types that count one failure per distinct value rather than per row.
VALUE_KINDS = ("unique", "accepted", "trimmed", "not_negative", "positive")


def failures_table(model: str, kind: str, subject: str) -> str:
    """Return the name of the table that stores a check's failing rows."""
    return re.sub(r"\W", "_", f"{model}__{kind}__{subject}")


class Relations(Protocol):
    """A lookup of DataFrames by table name, such as a dict or ``Tables``."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True, eq=False)
class Check:
    """A data quality rule for a single table.

    Attributes:
        failing_rows: Query that returns one row per failure.
        offending_rows: Query for the full records behind the failures, if it differs.
        weight: Column of ``failing_rows`` holding the number of failures each row represents.
        tally: Aggregate expression that counts failures, so that all such checks on a table
            can share one scan.
        tally_overcounts: Whether ``tally`` counts rows while the check counts distinct values.
            As an upper bound it can still confirm a pass, so only failing checks need their
            own query.
        warn_above: Failure count above which the check warns.
        error_above: Failure count above which the check errors, or None to only warn.
        store_failures: Whether to save the failing rows to a table for investigation.
    """

    model: str
    kind: str
    subject: str
    failing_rows: Callable[[Relations], DataFrame]
    offending_rows: Callable[[Relations], DataFrame] | None = None
    weight: str | None = None
    tally: Column | None = None
    tally_overcounts: bool = False
    warn_above: int = 0
    error_above: int | None = 0
    store_failures: bool = False

    @property
    def failures_table(self) -> str:
        """The name of the table that stores the failing rows."""
        return failures_table(self.model, self.kind, self.subject)

    def kept_if_named(self, patterns: Iterable[str]) -> "Check":
        """Return this check, with ``store_failures`` set if a glob matches ``table.kind.subject``."""
        qualified_name = f"{self.model}.{self.kind}.{self.subject}"
        is_match = any(fnmatchcase(qualified_name, pattern) for pattern in patterns)
        return replace(self, store_failures=True) if is_match else self

    def grade(self, failure_count: int | None) -> str:
        """Map a failure count to pass, warn or error. None (the check could not run) is an error."""
        if failure_count is None or (
            self.error_above is not None and failure_count > self.error_above
        ):
            return ERROR
        return WARN if failure_count > self.warn_above else PASS


@dataclass(frozen=True)
class Expect:
    """Builder for checks on one table, e.g. ``Expect("orders").warning().not_null("id")``."""

    model: str
    warn_above: int = 0
    error_above: int | None = 0
    store_failures: bool = False

    def warning(self, error_above: int | None = None) -> "Expect":
        """Return a builder whose checks only warn, unless failures exceed ``error_above``."""
        return replace(self, error_above=error_above)

    def stored(self) -> "Expect":
        """Return a builder whose checks store their failing rows."""
        return replace(self, store_failures=True)

    def not_null(self, column: str) -> Check:
        """Report one failure per row where the column is null."""
        return self._per_row("not_null", column, isnull(column))

    def valid_email(self, column: str) -> Check:
        """Report one failure per row with a malformed email address."""
        return self._per_row(
            "valid_email", column, violations.is_malformed_email(column)
        )

    def not_in_future(
        self, column: str, now: datetime, tolerance_days: int = 0
    ) -> Check:
        """Report one failure per row dated more than ``tolerance_days`` after ``now``."""
        is_future = violations.is_in_future(column, now, tolerance_days)
        return self._per_row("not_in_future", column, is_future)

    def range(
        self, column: str, min_value: Number, max_value: Number, inclusive: bool = True
    ) -> Check:
        """Report one failure per row with a value outside the bounds."""
        out_of_range = violations.is_out_of_range(
            col(column), min_value, max_value, inclusive
        )
        return self._per_row("range", column, out_of_range)

    def length(self, column: str, min_length: int, max_length: int) -> Check:
        """Report one failure per row whose string length is outside the inclusive bounds."""
        out_of_range = violations.is_out_of_range(
            F.length(column), min_length, max_length
        )
        return self._per_row("length", column, out_of_range)

    def forbidden(self, column: str, values: Sequence) -> Check:
        """Report one failure per row whose value is in ``values``."""
        return self._per_row("forbidden", column, col(column).isin(*values))

    def rule(self, subject: str, condition: Column | str) -> Check:
        """Report one failure per row where ``condition``, a Column or SQL expression, is false."""
        return self._per_row(
            "rule",
            subject,
            ~(expr(condition) if isinstance(condition, str) else condition),
        )

    def accepted(self, column: str, values: Sequence) -> Check:
        """Report one failure per distinct value not in ``values``."""
        return self._per_value("accepted", column, ~col(column).isin(*values))

    def trimmed(self, column: str) -> Check:
        """Report one failure per distinct string with a leading or trailing space."""
        return self._per_value("trimmed", column, is_padded(column))

    def not_negative(self, column: str) -> Check:
        """Report one failure per distinct negative value."""
        return self._per_value("not_negative", column, col(column) < 0)

    def positive(self, column: str) -> Check:
        """Report one failure per distinct value that is zero or negative."""
        return self._per_value("positive", column, col(column) <= 0)

    def unique(self, *columns: str) -> Check:
        """Report one failure per duplicated single-column or composite key."""
        return self._check(
            "unique",
            "+".join(columns),
            lambda tables: violations.find_duplicate_keys(tables[self.model], columns),
            offending_rows=lambda tables: violations.find_duplicate_key_rows(
                tables[self.model], columns
            ),
        )

    def relationship(
        self,
        column: str,
        parent_table: str,
        parent_key: str | None = None,
        natural_id: str | None = None,
    ) -> Check:
        """Report one failure per row whose foreign key matches no ``parent_key`` in ``parent_table``.

        For a surrogate key, pass the ``natural_id`` that both tables derive it from. This avoids
        shuffling valid keys and does not affect the result.
        """

        def find_failing_rows(tables: Relations) -> DataFrame:
            child_df = tables[self.model]
            parent_df = tables[parent_table]
            if natural_id:
                child_df = violations.find_orphan_candidates(
                    child_df, column, parent_df, parent_key or column, natural_id
                )
            return violations.find_missing_parent_keys(
                child_df, column, parent_df, parent_key or column
            )

        return self._check(
            "relationship",
            column,
            find_failing_rows,
            offending_rows=lambda tables: violations.find_orphans(
                tables[self.model], column, tables[parent_table], parent_key or column
            ),
            weight="occurrences",
        )

    def row_count(self, min_rows: int, max_rows: int) -> Check:
        """Report one failure if the row count is outside the inclusive bounds."""
        row_count = count("*")
        out_of_range = violations.is_out_of_range(row_count, min_rows, max_rows)
        return self._whole_table("row_count", WHOLE_TABLE, row_count, out_of_range)

    def filled_share(self, column: str, min_ratio: float) -> Check:
        """Report one failure if the non-null ratio is below ``min_ratio``. Empty tables pass."""
        non_null_ratio = try_divide(count(column), count("*"))
        return self._whole_table(
            "filled_share", column, non_null_ratio, non_null_ratio < min_ratio
        )

    def assertion(
        self, subject: str, failing_rows: Callable[[Relations], DataFrame]
    ) -> Check:
        """Define a custom check from a query over any tables. Each returned row is one failure."""
        return self._check(ASSERTION, subject, failing_rows)

    def _per_row(self, kind: str, subject: str, is_invalid: Column) -> Check:
        return self._check(
            kind,
            subject,
            lambda tables: tables[self.model].filter(is_invalid),
            tally=count_if(is_invalid),
        )

    def _per_value(self, kind: str, column: str, is_invalid: Column) -> Check:
        return self._check(
            kind,
            column,
            lambda tables: violations.count_failing_values(
                tables[self.model], column, is_invalid
            ),
            offending_rows=lambda tables: tables[self.model].filter(is_invalid),
            tally=count_if(is_invalid),
            tally_overcounts=True,
        )

    def _whole_table(
        self, kind: str, subject: str, metric: Column, is_invalid: Column
    ) -> Check:
        def find_failing_rows(tables: Relations) -> DataFrame:
            metric_df = tables[self.model].agg(
                metric.alias(kind), is_invalid.alias("fails")
            )
            return metric_df.filter("fails").drop("fails")

        return self._check(
            kind, subject, find_failing_rows, tally=when(is_invalid, 1).otherwise(0)
        )

    def _check(
        self,
        kind: str,
        subject: str,
        failing_rows: Callable[[Relations], DataFrame],
        **kwargs,
    ) -> Check:
        return Check(
            self.model,
            kind,
            subject,
            failing_rows,
            warn_above=self.warn_above,
            error_above=self.error_above,
            store_failures=self.store_failures,
            **kwargs,
        )
