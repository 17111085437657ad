"""Configurable business rules and thresholds for a pipeline run."""

from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal
from typing import Literal, get_args

Grain = Literal["year", "month", "day"]


@dataclass(frozen=True)
class Settings:
    """Pipeline settings that can be tuned without code changes.

    Attributes:
        source_system: Source identifier added to every bronze row for lineage.
        run_time: Timestamp used as the current time. Defaults to the start of the latest load.
        future_tolerance_days: Maximum number of days an order may be dated in the future.
        bronze_lookback_days: Maximum number of days an incoming order may lag stored bronze data.
        fact_lookback_days: Number of days of the fact table that a scheduled run re-merges.
        calendar_start: First day of the date dimension.
        calendar_end: Last day of the date dimension.
        warn_rejected_pct: Rejection rate above which a warning is reported.
        error_rejected_pct: Rejection rate above which an error is reported.
        max_orders_without_lines: Number of accepted orders with no valid line item above which an
            error is reported.
        min_orders: Accepted order count below which an error is reported.
        max_orders: Accepted order count above which an error is reported.
        min_filled_share: Minimum fraction of rows in which a column must be populated.
        money_tolerance: Maximum difference allowed when reconciling two monetary totals.
        partition_grain: Partition granularity of the order tables. A correction rewrites the
            partition of the row it replaces, so large warehouses should use "day".
        keep_failures: Checks whose failing rows are persisted, as ``table.kind.subject`` patterns
            with ``*`` as a wildcard. ``*`` alone matches every check.
    """

    source_system: str = "ops_seed_extract"
    run_time: datetime | None = None
    future_tolerance_days: int = 1
    bronze_lookback_days: int = 1
    fact_lookback_days: int = 3
    calendar_start: date = date(2023, 1, 1)
    calendar_end: date = date(2026, 12, 31)
    warn_rejected_pct: float = 10
    error_rejected_pct: float = 20
    max_orders_without_lines: int = 25
    min_orders: int = 100
    max_orders: int = 100_000
    min_filled_share: float = 0.75
    money_tolerance: Decimal = Decimal("0.01")
    partition_grain: Grain = "month"
    keep_failures: tuple[str, ...] = (
        "*.flatten_complete",
        "*.orders_have_lines",
        "*.quarantine_rate",
    )

    def __post_init__(self) -> None:
        if self.partition_grain not in get_args(Grain):
            raise ValueError(f"partition_grain must be one of {get_args(Grain)}")
        if self.run_time and self.run_time.tzinfo:
            raise ValueError(
                "run_time must have no time zone, like the times in the feeds"
            )


DEFAULTS = Settings()
