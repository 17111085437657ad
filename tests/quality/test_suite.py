"""Verify that every check can fail, since most pass on any correctly built warehouse."""

from pyspark.sql.functions import expr

from assaymill import Tables
from assaymill.models.lineage import MODELS
from assaymill.quality.runner import run_checks
from assaymill.quality.suite import checks_for
from assaymill.settings import DEFAULTS

# Synthetic values for each data type that violate every rule on columns of that type.
BAD_NUMBERS = ["-7", "500"]
BAD_VALUES = {
    "string": ["' bad '", "'XX'", "'other'"],
    "boolean": ["true"],
    "date": ["DATE '2999-01-01'"],
    "timestamp_ntz": ["TIMESTAMP_NTZ '2999-01-01'", "TIMESTAMP_NTZ '2999-02-01'"],
    "variant": ["NULL"],
}
# Column overrides that produce orphaned keys, overlapping validity windows and mismatched totals.
SPECIAL_VALUES = {
    "silver_orders": {"promo_code": "NULL", "customer_id": "1", "order_id": "1"},
    "silver_products": {"product_id": "2"},
    "dim_products": {"product_id": "1", "valid_from": "TIMESTAMP_NTZ '2000-01-01'"},
    "dim_dates": {"date_key": "DATE '2000-01-01'"},
    "fct_order_items": {"customer_key": "'lost'", "product_key": "'lost'"},
}


def make_invalid_rows(spark, table_name, template_df, size):
    def make_invalid_column(column, data_type):
        override = SPECIAL_VALUES.get(table_name, {}).get(column)
        values = [override] * 2 if override else BAD_VALUES.get(data_type, BAD_NUMBERS)
        return expr(
            f"CAST(get(array({', '.join(values)}), int(id % 6)) AS {data_type})"
        )

    return spark.range(size, numPartitions=1).select(
        *[
            make_invalid_column(column, data_type).alias(column)
            for column, data_type in template_df.dtypes
        ]
    )


def test_every_check_in_suite_can_fail(spark, awkward_shop):
    valid_tables = Tables.open(spark, awkward_shop)
    invalid_tables = {
        name: make_invalid_rows(spark, name, valid_tables[name], size=6 * i)
        for i, name in enumerate([*MODELS, "labelled_lines"], start=2)
    }
    checks = [
        check
        for model in MODELS
        for check in checks_for(model, valid_tables.now, valid_tables.settings)
    ]
    results = run_checks(spark, invalid_tables, checks)

    assert (
        len(
            {
                (result.model_name, result.check_kind, result.subject)
                for result in results
            }
        )
        == 141
    )
    assert [result for result in results if not result.failures] == []
    assert sum(check.error_above != 0 for check in checks) == 14
    assert (
        sum(
            check.kept_if_named(DEFAULTS.keep_failures).store_failures
            for check in checks
        )
        == 3
    )
