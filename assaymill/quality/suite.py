"""Data quality checks for the warehouse tables.

Source data defects only produce warnings in bronze, because they must be fixed upstream. From
silver onward, violating a table's data contract is an error.
"""

from collections.abc import Callable
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame

from assaymill.functions.countries import COUNTRY_SPELLINGS, UNKNOWN_COUNTRY
from assaymill.models import silver
from assaymill.operators.intervals import find_overlapping_pairs
from assaymill.quality import assertions
from assaymill.quality.checks import Check, Expect, Relations
from assaymill.quality.violations import compare_totals
from assaymill.settings import Settings

# Inclusive bounds. Values outside them are more likely data entry errors than real sales.
PLAUSIBLE_PRICE_RANGE = (Decimal("0.01"), 10_000)
PLAUSIBLE_QUANTITY_RANGE = (1, 100)


def _bronze_customers(expect: Expect, now: datetime, settings: Settings) -> list[Check]:
    warn = expect.warning()
    return [
        *map(warn.not_null, ("customer_id", "signup_date")),
        warn.valid_email("email"),
    ]


def _bronze_products(expect: Expect, now: datetime, settings: Settings) -> list[Check]:
    warn = expect.warning()
    return [
        *map(warn.not_null, ("product_id", "unit_price")),
        warn.not_negative("unit_price"),
    ]


def _bronze_orders(expect: Expect, now: datetime, settings: Settings) -> list[Check]:
    warn = expect.warning()
    return [
        *map(warn.not_null, ("order_id", "order_ts", "payload")),
        warn.not_in_future("order_ts", now, settings.future_tolerance_days),
        expect.not_null("_record_hash"),
        expect.unique("_record_hash"),
    ]


def _silver_customers(expect: Expect, now: datetime, settings: Settings) -> list[Check]:
    return [
        *map(
            expect.not_null,
            ("customer_id", "has_valid_email", "country_code", "signup_date"),
        ),
        expect.unique("customer_id"),
        *map(expect.trimmed, ("first_name", "last_name")),
        expect.valid_email("email"),
        expect.filled_share("email", settings.min_filled_share),
        expect.accepted("country_code", [*COUNTRY_SPELLINGS, UNKNOWN_COUNTRY]),
        expect.warning().forbidden("country_code", [UNKNOWN_COUNTRY]),
        expect.not_in_future("signup_date", now),
    ]


def _silver_products(expect: Expect, now: datetime, settings: Settings) -> list[Check]:
    return [
        *map(expect.not_null, ("product_id", "product_name", "category", "unit_price")),
        expect.unique("product_id"),
        *map(expect.trimmed, ("product_name", "category")),
        expect.positive("unit_price"),
        expect.range("unit_price", *PLAUSIBLE_PRICE_RANGE),
    ]


def _silver_orders(expect: Expect, now: datetime, settings: Settings) -> list[Check]:
    nullable_cols = ("order_device", "promo_code")
    return [
        *[
            expect.not_null(name)
            for name in silver.ORDER_COLUMNS
            if name not in nullable_cols
        ],
        expect.unique("order_id"),
        expect.rule("promo_applied", "NOT promo_applied OR promo_code IS NOT NULL"),
        expect.row_count(settings.min_orders, settings.max_orders),
        expect.relationship("customer_id", "silver_customers"),
        expect.not_in_future("order_ts", now, settings.future_tolerance_days),
        expect.accepted("order_channel", silver.CHANNELS),
        expect.warning().forbidden("order_channel", [silver.OTHER_CHANNEL]),
        expect.not_negative("payload_item_count"),
    ]


def _silver_order_items(
    expect: Expect, now: datetime, settings: Settings
) -> list[Check]:
    def find_incomplete_orders(tables: Relations) -> DataFrame:
        return assertions.find_incompletely_flattened_orders(
            tables["silver_orders"], tables["labelled_lines"]
        )

    def find_empty_orders(tables: Relations) -> DataFrame:
        return assertions.find_orders_without_lines(
            tables["silver_orders"], tables[expect.model]
        )

    # Line validation normally leaves a few orders empty; a spike indicates a missing catalog load.
    warn = expect.warning(error_above=settings.max_orders_without_lines)
    return [
        *map(expect.not_null, ("order_id", "line_number", "product_id", "quantity")),
        expect.unique("order_id", "line_number"),
        expect.relationship("order_id", "silver_orders"),
        expect.relationship("product_id", "silver_products"),
        expect.positive("quantity"),
        expect.range("quantity", *PLAUSIBLE_QUANTITY_RANGE),
        expect.assertion("flatten_complete", find_incomplete_orders),
        warn.assertion("orders_have_lines", find_empty_orders),
    ]


def _silver_quarantine(
    expect: Expect, now: datetime, settings: Settings
) -> list[Check]:
    required_cols = (
        "entity",
        "record_key",
        "dq_failure_reason",
        "rejected_in_batch_id",
    )
    rejection_rules = (
        silver.CUSTOMER_REJECTION_RULES
        | silver.PRODUCT_REJECTION_RULES
        | silver.ORDER_REJECTION_RULES
        | silver.LINE_REJECTION_RULES
    )
    return [
        *map(expect.not_null, required_cols),
        expect.accepted("entity", list(silver.ENTITIES)),
        expect.accepted("dq_failure_reason", list(rejection_rules)),
    ]


def _products_snapshot(
    expect: Expect, now: datetime, settings: Settings
) -> list[Check]:
    return [
        *map(expect.not_null, ("scd_id", "product_id", "unit_price", "scd_valid_from")),
        expect.unique("scd_id"),
        expect.positive("unit_price"),
    ]


def _dim_customers(expect: Expect, now: datetime, settings: Settings) -> list[Check]:
    return [
        *map(
            expect.not_null,
            ("customer_key", "customer_id", "full_name", "country_code"),
        ),
        *map(expect.unique, ("customer_key", "customer_id")),
        expect.trimmed("full_name"),
        expect.length("country_code", 2, 2),
        expect.not_negative("days_since_signup"),
    ]


def _dim_products(expect: Expect, now: datetime, settings: Settings) -> list[Check]:
    def find_overlapping_versions(tables: Relations) -> DataFrame:
        return find_overlapping_pairs(tables[expect.model], "product_id", "product_key")

    required_cols = (
        "product_key",
        "product_id",
        "unit_price",
        "valid_from",
        "valid_to",
        "is_current",
    )
    return [
        *map(expect.not_null, required_cols),
        expect.unique("product_key"),
        expect.unique("product_id", "valid_from"),
        expect.positive("unit_price"),
        expect.assertion("no_overlap", find_overlapping_versions),
    ]


def _dim_dates(expect: Expect, now: datetime, settings: Settings) -> list[Check]:
    start_date = settings.calendar_start
    end_date = settings.calendar_end
    day_count = (end_date - start_date).days + 1
    return [
        *map(expect.not_null, ("date_key", "is_weekend")),
        expect.unique("date_key"),
        expect.row_count(day_count, day_count),
        expect.range("calendar_year", start_date.year, end_date.year),
        expect.range("calendar_month", 1, 12),
    ]


def _fct_order_items(expect: Expect, now: datetime, settings: Settings) -> list[Check]:
    def find_count_mismatches(tables: Relations) -> DataFrame:
        return assertions.find_line_count_mismatches(
            tables[expect.model], tables["silver_order_items"]
        )

    return [
        *map(
            expect.not_null,
            ("order_item_key", "customer_key", "product_key", "order_date"),
        ),
        *map(expect.not_null, ("quantity", "unit_price", "line_amount")),
        expect.unique("order_item_key"),
        expect.unique("order_id", "line_number"),
        expect.rule("line_amount", "line_amount = quantity * unit_price"),
        expect.relationship("customer_key", "dim_customers", natural_id="customer_id"),
        expect.relationship("product_key", "dim_products"),
        expect.relationship("order_date", "dim_dates", "date_key"),
        expect.accepted("order_channel", silver.CHANNELS),
        *map(expect.positive, ("quantity", "unit_price")),
        expect.not_negative("line_amount"),
        expect.assertion("line_counts_match", find_count_mismatches),
    ]


def _fct_daily_sales(expect: Expect, now: datetime, settings: Settings) -> list[Check]:
    tolerance = settings.money_tolerance

    def find_revenue_mismatch(tables: Relations) -> DataFrame:
        daily_df = tables[expect.model]
        fact_df = tables["fct_order_items"]
        totals_df = compare_totals(
            daily_df, "gross_revenue", fact_df, "line_amount", tolerance
        )
        return totals_df.filter("NOT passed")

    def find_daily_mismatches(tables: Relations) -> DataFrame:
        daily_df = tables[expect.model]
        fact_df = tables["fct_order_items"]
        return assertions.find_unreconciled_sales(daily_df, fact_df, tolerance)

    measure_cols = ("units_sold", "gross_revenue", "promo_revenue", "avg_order_value")
    return [
        *map(
            expect.not_null,
            ("order_date", "order_channel", "order_count", *measure_cols),
        ),
        expect.unique("order_date", "order_channel"),
        expect.relationship("order_date", "dim_dates", "date_key"),
        expect.positive("order_count"),
        *map(expect.not_negative, measure_cols),
        expect.assertion("sum_matches", find_revenue_mismatch),
        expect.assertion("daily_reconciles", find_daily_mismatches),
    ]


def _dq_layer_reconciliation(
    expect: Expect, now: datetime, settings: Settings
) -> list[Check]:
    def find_excessive_rejections(tables: Relations) -> DataFrame:
        return assertions.find_excessive_rejection_rates(
            tables[expect.model], settings.error_rejected_pct
        )

    count_cols = ("row_count", "rejected_row_count")
    return [
        *map(expect.not_null, ("layer", "model_name", *count_cols)),
        expect.unique("layer", "model_name"),
        expect.accepted("layer", ["bronze", "silver", "gold"]),
        *map(expect.not_negative, count_cols),
        expect.range("rejected_pct", 0, 100),
        expect.warning().rule(
            "rejected_pct", f"rejected_pct <= {settings.warn_rejected_pct}"
        ),
        expect.assertion("quarantine_rate", find_excessive_rejections),
    ]


_SUITE: dict[str, Callable[[Expect, datetime, Settings], list[Check]]] = {
    "bronze_customers": _bronze_customers,
    "bronze_products": _bronze_products,
    "bronze_orders": _bronze_orders,
    "silver_customers": _silver_customers,
    "silver_products": _silver_products,
    "silver_orders": _silver_orders,
    "silver_order_items": _silver_order_items,
    "silver_quarantine": _silver_quarantine,
    "products_snapshot": _products_snapshot,
    "dim_customers": _dim_customers,
    "dim_products": _dim_products,
    "dim_dates": _dim_dates,
    "fct_order_items": _fct_order_items,
    "fct_daily_sales": _fct_daily_sales,
    "dq_layer_reconciliation": _dq_layer_reconciliation,
}


def checks_for(model: str, now: datetime, settings: Settings) -> list[Check]:
    """Return the checks for a warehouse table. They read only that table and its upstream tables."""
    return _SUITE[model](Expect(model), now, settings)
