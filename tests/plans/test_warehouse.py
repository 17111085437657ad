"""Integration tests for the warehouse across multiple runs, using files on disk."""

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from assaymill import Expect, Feeds, Settings, Tables, TableStore, Warehouse
from assaymill.definitions import get_sql_definition
from assaymill.models import snapshot
from assaymill.models.lineage import MODELS, stored_name
from assaymill.plans.check_reports import spans_tables
from assaymill.plans.queries import InjectedFailure, FaultInjectingStore
from assaymill.quality.findings import check_flatten_complete
from assaymill.reports.sales import star_sales_by_month
from assaymill.reports.trend import health_trend
from assaymill.sources.feeds import SOURCE_SCHEMAS
from tests.shop import make_order_payload, customer, order, product, run
from tests.support import arrow_table, assert_matches_sql, to_multiset, write_sources

SMALL_SHOP_SETTINGS = Settings(min_orders=1)

# Source data with no quality issues. The second load raises a price, corrects order 2 to fewer
# lines on a later date, and delivers late-arriving order 4 outside the lookback window.
CLEAN_SHOP = {
    "load_runs": [run(1, "2024-02-01"), run(2, "2024-03-01")],
    "raw_customers": [customer(1, "1")],
    "raw_products": [product(1, "1", "10.00"), product(2, "1", "20.00")],
    "raw_orders": [
        order(1, "1", "2023-12-10"),
        order(1, "2", "2024-01-31", make_order_payload((1, 1), (1, 2))),
        order(2, "2", "2024-02-02", make_order_payload((1, 3))),
        order(2, "3", "2024-03-01"),
        order(2, "4", "2024-01-05"),
    ],
}
FULL_FACT = to_multiset([(1, 0, 10), (2, 0, 30), (3, 0, 20), (4, 0, 10)])
MERGED_FACT = to_multiset([(1, 0, 10), (2, 0, 30), (2, 1, 20), (3, 0, 20)])


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    return Feeds.open(spark, write_sources(tmp_path_factory.mktemp("tidy"), CLEAN_SHOP))


def read_line_amounts(store):
    return to_multiset(
        store.read("fct_order_items").select("order_id", "line_number", "line_amount")
    )


def versions(store) -> dict:
    return {model: store.current(stored_name(model)) for model in MODELS}


def get_rewritten_models(versions_before: dict, store) -> set[str]:
    return {
        model
        for model, version in versions(store).items()
        if version != versions_before[model]
    }


def test_clean_data_passes_quality_gate_and_is_published_as_views(spark, feeds, store):
    warehouse = Warehouse(store, SMALL_SHOP_SETTINGS)
    result = warehouse.build(feeds, gated=True)
    assert {result.status(model) for model in MODELS} == {"pass"}
    assert read_line_amounts(store) == FULL_FACT
    assert store.read("check_report").count() == 141
    assert warehouse.catch_up(feeds) == []

    reader = spark.newSession()
    Warehouse(TableStore(reader, store.location)).publish_views()
    assert reader.sql("SELECT sum(quantity) FROM silver_order_items").first() == (6,)

    assert {
        check_result.model_name for check_result in warehouse.check("dim_dates")
    } == {"dim_dates"}
    assert (
        len(warehouse.check(checks=spans_tables))
        == store.read("check_report").count()
        == 7
    )


def test_quality_gate_skips_models_downstream_of_failed_table(feeds, store):
    custom_checks = [
        Expect("dim_products").range("unit_price", 0, 15),
        Expect("silver_customers").warning().forbidden("country_code", ["US"]),
    ]
    warehouse = Warehouse(store, SMALL_SHOP_SETTINGS, custom_checks)
    first_result, second_result = warehouse.catch_up(feeds, gated=True)

    assert (
        not first_result.skipped and first_result.status("silver_customers") == "warn"
    )
    assert second_result.status("dim_products") == "error"
    assert second_result.skipped == [
        "fct_order_items",
        "fct_daily_sales",
        "dq_layer_reconciliation",
    ]
    assert read_line_amounts(store) == to_multiset([(1, 0, 10), (2, 0, 10), (2, 1, 20)])
    assert warehouse.finished_runs() == feeds.runs[:1]


@pytest.mark.parametrize("grain", ["month", "day"])
def test_scheduled_runs_merge_incrementally_and_full_refresh_fixes_drift(
    feeds, store, grain
):
    warehouse = Warehouse(store, Settings(partition_grain=grain))
    first_run, second_run = feeds.runs
    with pytest.raises(ValueError, match="must be applied before"):
        warehouse.apply_load(feeds, second_run)

    warehouse.apply_load(feeds, first_run)
    versions_before = versions(store)
    for _ in range(2):
        warehouse.apply_load(feeds, second_run)
        assert read_line_amounts(store) == MERGED_FACT
        assert store.read("bronze_orders").count() == 4
        assert (
            store.read("bronze_products").count()
            == store.read("products_snapshot").count()
            == 2
        )
    for table in ("bronze_orders", "fct_order_items"):
        oldest = min(versions_before[table].folders)
        assert (
            store.current(table).folders[oldest]
            == versions_before[table].folders[oldest]
        )
    with pytest.raises(ValueError, match="older than"):
        warehouse.apply_load(feeds, first_run)

    versions_before = versions(store)
    warehouse.apply_load(feeds, second_run, full_refresh=True)
    assert read_line_amounts(store) == FULL_FACT
    assert "products_snapshot" not in get_rewritten_models(versions_before, store)


def test_repeatedly_interrupted_run_resumes_to_same_result(spark, feeds, store):
    Warehouse(store).apply_load(feeds, feeds.runs[0])
    previous_fact = read_line_amounts(store)

    def inject_failure_before(table):
        with pytest.raises(InjectedFailure):
            Warehouse(FaultInjectingStore(spark, store.location, table)).catch_up(feeds)

    for table in (
        "bronze_orders",
        "current_orders",
        "labelled_orders",
        "fct_order_items",
    ):
        inject_failure_before(table)
        assert read_line_amounts(store) == previous_fact
    for table in ("fct_daily_sales", "load_progress"):
        inject_failure_before(table)

    assert len(Warehouse(store).catch_up(feeds)) == 1
    assert read_line_amounts(store) == MERGED_FACT
    assert store.read("products_snapshot").count() == 2
    assert store.read("fct_daily_sales").selectExpr("sum(gross_revenue)").first() == (
        80,
    )


def test_check_reading_unbuilt_table_does_not_affect_build(feeds, store):
    def find_negative_quantities(tables):
        return tables["fct_order_items"].filter("quantity < 0")

    early_check = Expect("dim_dates").assertion("reads_ahead", find_negative_quantities)
    Warehouse(store, SMALL_SHOP_SETTINGS, [early_check]).catch_up(
        feeds, checks=lambda check: check is early_check
    )
    assert read_line_amounts(store) == MERGED_FACT
    assert Warehouse(store).tables().labelled_orders.count() == 3


def test_saving_view_persists_its_dependencies(feeds, store):
    assert to_multiset(Tables(feeds).save("labelled_lines", store)) == to_multiset(
        Tables(feeds).labelled_lines
    )


def test_rejects_check_on_unknown_table(store):
    with pytest.raises(ValueError, match="no such tables"):
        Warehouse(store, custom_checks=[Expect("dim_custmers").not_null("email")])


def test_schema_evolution_adds_new_order_column_to_bronze(spark, store, tmp_path):
    source_dir = tmp_path / "feeds"
    (source_dir / "raw_orders.parquet").mkdir(parents=True)
    for name, rows in (
        CLEAN_SHOP | {"raw_orders": CLEAN_SHOP["raw_orders"][:2]}
    ).items():
        file = (
            "raw_orders.parquet/1.parquet"
            if name == "raw_orders"
            else f"{name}.parquet"
        )
        pq.write_table(arrow_table(rows, SOURCE_SCHEMAS[name]), source_dir / file)
    warehouse = Warehouse(store)
    feeds = Feeds.open(spark, str(source_dir))
    warehouse.apply_load(feeds, feeds.runs[0])
    schema = f"{SOURCE_SCHEMAS['raw_orders']}, till string"
    evolved_table = arrow_table([(*order(2, "3", "2024-03-01"), "T1")], schema)
    pq.write_table(evolved_table, source_dir / "raw_orders.parquet/2.parquet")
    warehouse.catch_up(Feeds.open(spark, str(source_dir)))
    tills_df = store.read("bronze_orders").select("order_id", "till")
    assert to_multiset(tills_df) == to_multiset([(1, None), (2, None), (3, "T1")])


def test_catalog_only_load_reprices_only_later_orders(feeds, store):
    warehouse = Warehouse(store)
    old_catalog_df = feeds["raw_products"].filter("load_id = 1")
    warehouse.build(feeds.with_tables(raw_products=old_catalog_df), checks=None)
    assert (3, 0, 10) in read_line_amounts(store)

    versions_before = versions(store)
    warehouse.apply_catalog(feeds, feeds.runs[1])
    assert read_line_amounts(store) == FULL_FACT
    unchanged_models = {
        "bronze_customers",
        "silver_customers",
        "dim_customers",
        "bronze_orders",
    }
    assert not unchanged_models & get_rewritten_models(versions_before, store)


def test_rebuild_applies_changed_rule_from_stored_bronze(feeds, store):
    Warehouse(store).build(feeds, checks=None)
    versions_before = versions(store)
    Warehouse(store, Settings(future_tolerance_days=-1)).rebuild("silver")

    assert read_line_amounts(store) == FULL_FACT - to_multiset([(3, 0, 20)])
    metrics = (
        store.read("dq_layer_reconciliation")
        .filter("model_name = 'silver_orders'")
        .first()
    )
    assert (metrics.row_count, metrics.rejected_pct) == (3, Decimal("25.00"))
    layers = {
        MODELS[model].layer for model in get_rewritten_models(versions_before, store)
    }
    assert layers == {"silver", "gold"}


def make_price_history_feeds(spark, source_dir, second_price="20.00") -> Feeds:
    sources = {
        "load_runs": [run(1, "2024-01-01"), run(2, "2024-02-01"), run(3, "2024-03-01")],
        "raw_customers": [customer(1, "1")],
        "raw_products": [
            product(1, "1"),
            product(2, "1", second_price),
            product(3, "1", "30.00"),
        ],
        "raw_orders": [order(3, "1", "2024-02-15")],
    }
    return Feeds.open(spark, write_sources(source_dir, sources))


def test_out_of_order_catalog_load_also_applies_pending_catalogs(
    spark, store, tmp_path
):
    feeds = make_price_history_feeds(spark, tmp_path / "feeds")
    warehouse = Warehouse(store)
    warehouse.apply_load(feeds, feeds.runs[0])
    warehouse.apply_catalog(feeds, feeds.runs[2])
    warehouse.catch_up(feeds)
    assert read_line_amounts(store) == to_multiset([(1, 0, 20)])


def test_snapshot_raises_on_previously_skipped_extract(spark, store, tmp_path):
    tables = Tables(make_price_history_feeds(spark, tmp_path / "feeds"))
    partial_tables = Tables(tables.feeds.delivered_by(tables.runs[::2]))
    snapshot.extend_stored_history(
        store, partial_tables.labelled_products, partial_tables.extract_times
    )
    with pytest.raises(ValueError, match="2024-02-01.* came after"):
        snapshot.extend_stored_history(
            store, tables.labelled_products, tables.extract_times
        )


def test_withdrawn_extract_stays_in_bronze_and_is_not_reapplied(spark, store, tmp_path):
    feeds = make_price_history_feeds(spark, tmp_path / "feeds", None)
    warehouse = Warehouse(store)
    warehouse.build(feeds, checks=None)
    versions_before = versions(store)
    assert warehouse.withdraw_bad_extracts(100) == [] and read_line_amounts(
        store
    ) == to_multiset([])

    with pytest.raises(InjectedFailure):
        Warehouse(
            FaultInjectingStore(spark, store.location, "fct_order_items")
        ).withdraw_bad_extracts()
    warehouse.withdraw_bad_extracts()
    assert read_line_amounts(store) == to_multiset([(1, 0, 10)])
    assert not any(
        model.startswith("bronze")
        for model in get_rewritten_models(versions_before, store)
    )
    gap_df = store.read_version(versions_before["products_snapshot"]).selectExpr(
        "month(max(scd_valid_to))"
    )
    assert gap_df.first() == (2,)

    versions_before = versions(store)
    assert warehouse.withdraw_bad_extracts() == [] and not get_rewritten_models(
        versions_before, store
    )
    warehouse.apply_load(feeds, feeds.runs[-1], full_refresh=True)
    assert (
        read_line_amounts(store) == to_multiset([(1, 0, 10)])
        and store.read("bronze_products").count() == 3
    )


@pytest.mark.parametrize("days_of_history", [100, 1000])
def test_small_load_does_not_rewrite_old_orders_or_lines(
    spark, store, tmp_path, days_of_history
):
    days = [date(2024, 1, 20) - timedelta(offset) for offset in range(days_of_history)]
    old_orders = [
        order(1, str(n), str(day), make_order_payload((1, 1), (2, 1)))
        for n, day in enumerate(days)
    ]
    # The second catalog drops product 2, changing the validation result for half of all old lines.
    sources = CLEAN_SHOP | {
        "raw_products": [*CLEAN_SHOP["raw_products"], product(1, "2")],
        "raw_orders": [
            *old_orders,
            *(
                order(1, "-1", "2024-01-31", make_order_payload((2, 1))),
                order(1, "-2", "never"),
            ),
            *(order(2, "-3", "2024-02-28"), order(2, "-4", "never")),
        ],
    }
    feeds = Feeds.open(spark, write_sources(tmp_path / "feeds", sources))
    warehouse = Warehouse(store)

    def count_rows_on_disk() -> list[int]:
        tables = (
            "bronze_orders",
            "current_orders",
            "fct_order_items",
            "labelled_[ol]*",
        )
        files_per_table = (
            Path(store.location).glob(f"{table}/**/*.parquet") for table in tables
        )
        return [
            sum(pq.read_metadata(file).num_rows for file in files)
            for files in files_per_table
        ]

    warehouse.apply_load(feeds, feeds.runs[0])
    counts_before = count_rows_on_disk()
    tables = warehouse.apply_load(feeds, feeds.runs[1]).tables
    assert [
        after - before for after, before in zip(count_rows_on_disk(), counts_before)
    ] == [2, 2, 1, 0]
    assert tables.silver_order_items.count() == days_of_history + 1


def test_partial_run_updates_selected_models_and_catch_up_completes_load(feeds, store):
    warehouse = Warehouse(store)
    warehouse.apply_load(feeds, feeds.runs[0])
    versions_before = versions(store)
    lines_before = to_multiset(warehouse.tables().silver_order_items)
    header_models = {"bronze_orders", "silver_orders"}
    warehouse.apply_load(
        feeds, feeds.runs[1], selection=header_models, dependants=False
    )
    assert get_rewritten_models(versions_before, store) == header_models
    assert to_multiset(warehouse.tables().silver_order_items) == lines_before

    for _ in range(2):
        warehouse.apply_load(feeds, feeds.runs[1], selection=["bronze_orders"])
        assert read_line_amounts(store) == MERGED_FACT - to_multiset(
            [(3, 0, 20)]
        ) + to_multiset([(3, 0, 10)])
    assert len(get_rewritten_models(versions_before, store)) == 7
    assert (
        len(warehouse.catch_up(feeds)) == 1 and read_line_amounts(store) == MERGED_FACT
    )


def test_reports_read_stored_quarantine_and_locate_source_feeds(spark, store, tmp_path):
    sources = CLEAN_SHOP | {
        "raw_orders": [
            order(1, "-7", "2024-01-05", make_order_payload((1, 1), (404, 1)))
        ]
    }
    source_dir = write_sources(tmp_path / "feeds", sources)
    Warehouse(store).build(Feeds.open(spark, source_dir), checks=None)
    assert_matches_sql(
        health_trend(spark, store.location),
        source_dir,
        get_sql_definition("health_trend"),
    )
    assert check_flatten_complete(spark, store.location).isEmpty()
    store.replace("silver_quarantine", store.read("silver_quarantine").filter("false"))
    assert to_multiset(check_flatten_complete(spark, store.location)) == to_multiset(
        [(-7, 2, 2, 1, 0)]
    )
