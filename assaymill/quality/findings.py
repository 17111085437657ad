"""Diagnostic queries for investigating and fixing data quality issues.

The check suite only counts failures. These queries list them, mostly before the quality gate
filters them out.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    struct,
    try_divide,
    when,
)

from assaymill.functions.countries import UNKNOWN_COUNTRY
from assaymill.functions.literals import inline_table
from assaymill.functions.parsing import to_day, to_price, to_time, to_whole_number
from assaymill.functions.text import is_missing, is_padded, is_valid_email
from assaymill.models import silver, snapshot
from assaymill.models.tables import Tables
from assaymill.operators.history import to_validity_intervals
from assaymill.operators.intervals import find_overlapping_pairs
from assaymill.operators.stack import union_with_label, combine_totals_by_key
from assaymill.quality import assertions, violations
from assaymill.quality.checks import ERROR, WARN, Expect
from assaymill.quality.suite import PLAUSIBLE_PRICE_RANGE, PLAUSIBLE_QUANTITY_RANGE
from assaymill.reports.trend import rejection_trend
from assaymill.settings import DEFAULTS, Settings
from assaymill.sources.feeds import FEED_COLUMNS, open_source
from assaymill.sources.scratch import materialize
from assaymill.sources.store import TableStore

# Wide enough to hold either a price or a 64-bit quantity.
MEASURE_TYPE = "decimal(21,2)"

# The required columns of each feed, mapped to their parsers.
REQUIRED_COLUMN_PARSERS = {
    "raw_customers": {"customer_id": to_whole_number, "signup_date": to_day},
    "raw_products": {"product_id": to_whole_number, "unit_price": to_price},
    "raw_orders": {"order_id": to_whole_number, "order_ts": to_time},
}
FREE_TEXT_COLUMNS = {
    "raw_customers": ("first_name", "last_name", "email", "country"),
    "raw_products": ("product_name", "category"),
}


def _count_invalid_values(
    rows: DataFrame, predicates: Mapping[str, Column], value_col: str
) -> DataFrame:
    """Count the values flagged as invalid by each string column's predicate, in a single scan."""
    structs = [
        struct(
            lit(name).alias("column_name"),
            col(name).alias(value_col),
            is_invalid.alias("offends"),
        )
        for name, is_invalid in predicates.items()
    ]
    invalid_df = rows.select(inline(array(*structs))).filter("offends")
    return invalid_df.groupBy("column_name", value_col).agg(
        count("*").alias("occurrences")
    )


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw values of required columns that parse to null, whether missing or malformed."""
    read_feed = open_source(spark, folder)

    def count_null_values(feed: str) -> DataFrame:
        predicates = {
            name: isnull(parse(name))
            for name, parse in REQUIRED_COLUMN_PARSERS[feed].items()
        }
        return _count_invalid_values(read_feed(feed), predicates, "raw_value")

    problem = when(is_missing("raw_value"), "missing").otherwise("unreadable")
    return union_with_label(
        "feed", {feed: count_null_values(feed) for feed in REQUIRED_COLUMN_PARSERS}
    ).select(
        "feed", "column_name", "raw_value", problem.alias("problem"), "occurrences"
    )


def check_trimmed(spark: SparkSession, folder: str) -> DataFrame:
    """Return free-text values with leading or trailing spaces, which break grouping."""
    read_feed = open_source(spark, folder)

    def count_untrimmed_values(feed: str) -> DataFrame:
        predicates = {name: is_padded(name) for name in FREE_TEXT_COLUMNS[feed]}
        return _count_invalid_values(read_feed(feed), predicates, "failing_value")

    return union_with_label(
        "feed", {feed: count_untrimmed_values(feed) for feed in FREE_TEXT_COLUMNS}
    )


def check_text_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each landing column against its declared length, which storage does not enforce."""
    read_feed = open_source(spark, folder)

    def build_length_stats(name: str, max_length: int) -> Column:
        length = F.length(name)
        return struct(
            lit(name).alias("column_name"),
            lit(max_length).alias("length_limit"),
            count_if(length < 1).alias("too_short"),
            count_if(length > max_length).alias("too_long"),
            F.max(length).alias("longest"),
        )

    def profile_lengths(feed: str) -> DataFrame:
        column_stats = array(
            *[build_length_stats(*spec) for spec in FEED_COLUMNS[feed].items()]
        )
        return (
            read_feed(feed).agg(column_stats.alias("columns")).select(inline("columns"))
        )

    stats_df = union_with_label(
        "feed", {feed: profile_lengths(feed) for feed in FEED_COLUMNS}
    )
    return stats_df.withColumn("passed", expr("too_short = 0 AND too_long = 0"))


def check_not_null_proportion(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report completeness of optional fields per load, failing only below ``min_filled_share``."""
    tables = Tables.open(spark, folder, settings)
    check_specs = {
        "customer_email": ("raw_customers", is_valid_email("email")),
        "product_price": ("raw_products", isnotnull(to_price("unit_price"))),
        "order_time": ("raw_orders", isnotnull(to_time("order_ts"))),
    }
    indicator_dfs = {
        name: tables.feeds[feed].select(
            "load_id",
            lit(1).alias("row_count"),
            is_populated.cast("int").alias("filled_count"),
        )
        for name, (feed, is_populated) in check_specs.items()
    }
    expected_keys = [
        {"load_id": run.load_id, "check_name": name}
        for run in tables.runs
        for name in check_specs
    ]
    counts_df = combine_totals_by_key(
        [
            inline_table(spark, expected_keys, "load_id bigint, check_name string"),
            union_with_label("check_name", indicator_dfs),
        ],
        ["load_id", "check_name"],
    )
    fill_rate = try_divide("filled_count", "row_count")
    passed = isnull(fill_rate) | (fill_rate >= settings.min_filled_share)
    return counts_df.withColumns({"filled_share": fill_rate, "passed": passed})


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate single-column and composite keys in bronze."""
    tables = Tables.open(spark, folder)

    def find_duplicates(model: str, *columns: str) -> DataFrame:
        aliases = dict(zip(columns, ("key_id", "key_time")))
        return violations.find_duplicate_keys(
            tables[model], columns
        ).withColumnsRenamed(aliases)

    failures = {
        "customer": find_duplicates("bronze_customers", "customer_id"),
        "order": find_duplicates("bronze_orders", "order_id"),
        "customer_version": find_duplicates(
            "bronze_customers", "customer_id", "source_updated_at"
        ),
        "product_in_extract": find_duplicates(
            "bronze_products", "product_id", "_loaded_at"
        ),
    }
    return union_with_label("check_name", failures).select(
        "check_name", "key_id", "key_time", "occurrences"
    )


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders and lines that reference an unknown customer, product or calendar date."""
    tables = Tables.open(spark, folder)
    lines_df = tables.labelled_lines
    order_exprs = (
        "order_id",
        "int(NULL) AS line_number",
        "customer_id",
        "date(order_ts) AS order_date",
    )
    orders_df = materialize(tables.bronze_orders.selectExpr(*order_exprs))

    def find_orphans(
        child_df: DataFrame, column: str, parent_table: str, parent_key: str
    ) -> DataFrame:
        keys_df = child_df.select("order_id", "line_number", column)
        return violations.find_orphans(
            keys_df, column, tables[parent_table], parent_key
        ).selectExpr("order_id", "line_number", f"string({column}) AS failing_value")

    failures = {
        "order_customer": find_orphans(
            orders_df, "customer_id", "bronze_customers", "customer_id"
        ),
        "order_calendar": find_orphans(
            orders_df, "order_date", "dim_dates", "date_key"
        ),
        "line_product": find_orphans(
            lines_df, "product_id", "bronze_products", "product_id"
        ),
    }
    return union_with_label("check_name", failures)


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return values outside the accepted set, revealing new sales channels and unmapped countries."""
    tables = Tables.open(spark, folder)
    value = col("failing_value")

    def count_violations(
        model: str, column: Column | str, is_invalid: Column
    ) -> DataFrame:
        # Filtering on the count rather than the value keeps Spark from computing the value twice.
        grouped = tables[model].select(column).toDF("failing_value").groupBy(value)
        return grouped.agg(count_if(is_invalid).alias("occurrences")).filter(
            "occurrences > 0"
        )

    is_unknown_channel = ~value.isin(*silver.KNOWN_CHANNELS)
    failures = {
        "raw_channel": count_violations(
            "bronze_orders", silver.raw_channel(), is_unknown_channel
        ),
        "conformed_channel": count_violations(
            "silver_orders", "order_channel", is_unknown_channel
        ),
        "country": count_violations(
            "silver_customers", "country_code", value == UNKNOWN_COUNTRY
        ),
    }
    return union_with_label("check_name", failures)


def check_expression(spark: SparkSession, folder: str) -> DataFrame:
    """Return cross-column rule violations: a promo flag without a code or an empty validity interval."""
    tables = Tables.open(spark, folder)

    def find_violations(
        model: str, condition: Column | str, id_col: str, time_col: str
    ) -> DataFrame:
        invalid_df = Expect(model).rule(id_col, condition).failing_rows(tables)
        return invalid_df.selectExpr(
            f"{id_col} AS record_id", f"{time_col} AS record_time"
        )

    promo_has_code = ~silver.raw_promo_flag() | isnotnull(silver.raw_promo_code())
    failures = {
        "promo_has_code": find_violations(
            "bronze_orders", promo_has_code, "order_id", "order_ts"
        ),
        "window_is_positive": find_violations(
            "inherited_history", "valid_from < valid_to", "version_id", "valid_from"
        ),
    }
    return union_with_label("check_name", failures)


def check_value_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return prices and quantities outside their plausible ranges, including rejected rows."""
    tables = Tables.open(spark, folder)

    def find_out_of_range(
        model: str, column: str, bounds: tuple, id_col: str, line_expr: str
    ) -> DataFrame:
        invalid_df = Expect(model).range(column, *bounds).failing_rows(tables)
        return invalid_df.selectExpr(
            f"{id_col} AS record_id",
            f"int({line_expr}) AS line_number",
            "_loaded_at",
            f"CAST({column} AS {MEASURE_TYPE}) AS failing_value",
            f"if({column} < {bounds[0]}, 'below', 'above') AS side",
        )

    prices_df = find_out_of_range(
        "bronze_products", "unit_price", PLAUSIBLE_PRICE_RANGE, "product_id", "NULL"
    )
    quantities_df = find_out_of_range(
        "labelled_lines",
        "quantity",
        PLAUSIBLE_QUANTITY_RANGE,
        "order_id",
        "line_number",
    )
    return union_with_label(
        "check_name", {"unit_price": prices_df, "quantity": quantities_df}
    )


def check_not_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Return incoming negative prices and non-positive quantities, with occurrence counts."""
    tables = Tables.open(spark, folder)
    checks = (
        Expect("bronze_products").not_negative("unit_price"),
        Expect("labelled_lines").positive("quantity"),
    )
    failures = {check.subject: check.failing_rows(tables) for check in checks}
    return union_with_label("check_name", failures).withColumn(
        "failing_value", col("failing_value").cast(MEASURE_TYPE)
    )


def check_valid_email(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer rows, across all versions, whose email is present but malformed."""
    email_check = Expect("bronze_customers").valid_email("email")
    invalid_df = email_check.failing_rows(Tables.open(spark, folder))
    return invalid_df.selectExpr("customer_id", "_batch_id", "email AS failing_value")


def check_not_in_future(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return timestamps later than the run time, a sign of clock skew or dropped time zones."""
    tables = Tables.open(spark, folder, settings)
    check_specs = {
        "bronze_orders": ("order_id", "order_ts", settings.future_tolerance_days),
        "silver_orders": ("order_id", "order_ts", settings.future_tolerance_days),
        "bronze_customers": ("customer_id", "signup_date", 0),
    }
    failures = {
        model: tables[model]
        .filter(violations.is_in_future(time_col, tables.now, tolerance_days))
        .selectExpr(
            f"{id_col} AS record_id",
            f"CAST({time_col} AS timestamp_ntz) AS failing_value",
        )
        for model, (id_col, time_col, tolerance_days) in check_specs.items()
    }
    return union_with_label("model_name", failures)


def check_sum_matches(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile revenue and units against upstream totals, returning both passes and failures."""
    tables = Tables.open(spark, folder, settings).keep("labelled_lines", "dim_products")
    fact_df = tables.fct_order_items
    lines_df = tables.silver_order_items
    check_specs = {
        "fact_vs_daily": (
            fact_df,
            "line_amount",
            tables.fct_daily_sales,
            "gross_revenue",
        ),
        "fact_vs_silver": (fact_df, "quantity", lines_df, "quantity"),
        "legacy_vs_silver": (
            tables.lines_at_inherited_prices,
            "quantity",
            lines_df,
            "quantity",
        ),
    }
    comparisons = {
        name: violations.compare_totals(*spec, settings.money_tolerance)
        for name, spec in check_specs.items()
    }
    return union_with_label("check_name", comparisons)


def check_daily_reconciles(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return dates and channels where the prior run's daily sales differ from the current fact table."""
    tables = Tables.open(spark, folder, settings)
    if len(tables.runs) > 1:
        previous_tables = tables.as_of(tables.runs[-2]).keep(
            "labelled_orders", "dim_products"
        )
        tables.continue_orders(previous_tables.labelled_orders)
        previous_sales_df = previous_tables.fct_daily_sales
    else:
        previous_sales_df = tables.fct_daily_sales.filter("false")
    return assertions.find_unreconciled_sales(
        previous_sales_df,
        tables.fct_order_items,
        settings.money_tolerance,
        ["order_date", "order_channel"],
    )


def check_line_counts_match(spark: SparkSession, folder: str) -> DataFrame:
    """Return products whose history join drops or duplicates silver lines in the fact table."""
    tables = Tables.open(spark, folder).keep("labelled_lines", "dim_products")
    return assertions.find_line_count_mismatches(
        tables.fct_order_items, tables.silver_order_items, ["product_id"]
    )


def check_flatten_complete(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Store accepted orders with an item missing from both the fact and quarantine tables."""
    tables = Tables.open(spark, folder).keep(
        "labelled_orders", "labelled_catalog", "dim_products"
    )
    # Line keys have the form "<order_id>-<line_number>", and order_id may be negative.
    order_id = regexp_extract("record_key", r"\A(-?\d+)-", 1).try_cast("bigint")
    quarantined_df = tables.silver_quarantine.filter("entity = 'order_item'")
    counts_df = assertions.count_lines_per_order(
        tables.silver_orders,
        actual_line_count=tables.labelled_lines,
        fact_line_count=tables.fct_order_items,
        quarantined_line_count=quarantined_df.select(order_id.alias("order_id")),
    )
    mismatches_df = counts_df.filter(
        "expected_line_count != actual_line_count"
        " OR expected_line_count != fact_line_count + quarantined_line_count"
    )
    return TableStore(spark, location).replace(
        "failures__unaccounted_items", mismatches_df
    )


def check_no_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of legacy product versions that overlap and would double-count revenue."""
    history_df = snapshot.inherited_history(
        open_source(spark, folder)("legacy_product_versions")
    )
    return find_overlapping_pairs(
        to_validity_intervals(history_df), "product_id", "version_id"
    )


def check_orders_have_lines(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store accepted orders with no valid lines, as errors above the count threshold, else warnings."""
    tables = Tables.open(spark, folder, settings).keep(
        "labelled_orders", "labelled_catalog"
    )
    empty_orders_df = materialize(
        assertions.find_orders_without_lines(
            tables.silver_orders, tables.silver_order_items
        )
    )
    status = (
        ERROR if empty_orders_df.count() > settings.max_orders_without_lines else WARN
    )
    failures_df = empty_orders_df.withColumn("status", lit(status))
    return TableStore(spark, location).replace(
        "failures__orders_without_lines", failures_df
    )


def check_quarantine_rate(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store the runs in which a rejection rate exceeded the warning or error threshold."""
    trend_df = rejection_trend(Tables.open(spark, folder, settings))
    status = when(col("rejected_pct") > settings.error_rejected_pct, ERROR).otherwise(
        WARN
    )
    failures_df = assertions.find_excessive_rejection_rates(
        trend_df, settings.warn_rejected_pct
    ).select(
        "load_id",
        "model_name",
        "row_count",
        "rejected_row_count",
        "rejected_pct",
        status.alias("status"),
    )
    return TableStore(spark, location).replace("failures__rejection_rates", failures_df)
