"""Entry points for scheduled and ad hoc warehouse jobs."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from assaymill.functions.literals import inline_table, create_empty_df
from assaymill.models import gold, snapshot, views
from assaymill.models.incremental import (
    merge_current_orders,
    merge_recent_lines,
    merge_recent_orders,
)
from assaymill.models.layouts import (
    layout_by_load,
    get_load_partition_name,
    range_partitioned_fact_layout,
)
from assaymill.models.lineage import (
    MODELS,
    select,
    stored_name,
    select_with_downstream,
    select_with_upstream,
)
from assaymill.models.tables import LOAD_PROGRESS, Tables
from assaymill.plans.build import BuildResult, Writer, build_models
from assaymill.plans.catalog import CatalogPublisher, Target
from assaymill.quality.checks import Check
from assaymill.quality.runner import Verdict, run_checks, store_report
from assaymill.quality.suite import checks_for
from assaymill.settings import DEFAULTS, Settings
from assaymill.sources.feeds import Feeds, Run, list_runs
from assaymill.sources.scratch import scratch_scope
from assaymill.sources.store import TableStore

CheckFilter = Callable[[Check], bool]

# Metadata tables that record the warehouse's publish target and completed extract withdrawals.
PUBLICATION = "publication"
WITHDRAWALS = "withdrawn_extracts"


def every_check(check: Check) -> bool:
    """Check filter that selects all checks."""
    return True


class Warehouse:
    """The retail warehouse, backed by a table store.

    Every job step is idempotent and commits atomically, so a job interrupted at any point can
    safely be rerun.

    Args:
        custom_checks: User-defined checks, run alongside the built-in checks for their table.
    """

    def __init__(
        self,
        store: TableStore,
        settings: Settings = DEFAULTS,
        custom_checks: Sequence[Check] = (),
    ):
        if unknown_models := sorted(
            {check.model for check in custom_checks} - MODELS.keys()
        ):
            raise ValueError(
                f"checks on {unknown_models} would never run: there are no such tables"
            )
        self.store = store
        self.settings = settings
        self.custom_checks = custom_checks

    def tables(self) -> Tables:
        """Return the stored tables."""
        return Tables.from_store(self.store, self.settings)

    def stored_models(self) -> list[str]:
        """List the stored models: all of them, unless the first build was partial or interrupted."""
        return [model for model in MODELS if self.store.exists(stored_name(model))]

    def publish_views(self) -> None:
        """Register each stored table as a SQL view of the same name in this session."""
        tables = self.tables()
        for model in self.stored_models():
            tables.publish_view(model)

    def publish(self, target: Target = Target()) -> None:
        """Register the tables as persistent catalog entries, refreshed by every later run.

        A warehouse is bound to one target, so runs for one target never modify another's data.
        """
        if (stored_target := self.store.notes(PUBLICATION)) and stored_target != asdict(
            target
        ):
            raise ValueError(
                f"this warehouse is published as {Target(**stored_target)}"
            )
        CatalogPublisher(self.store, target).publish()
        if not stored_target:
            self.store.publish_empty(PUBLICATION, **asdict(target))

    def finished_runs(self) -> tuple[Run, ...]:
        """Return the fully applied loads, oldest first."""
        if not self.store.exists(LOAD_PROGRESS):
            return ()
        return list_runs(self.store.read(LOAD_PROGRESS).filter("finished"))

    def build(
        self,
        feeds: Feeds,
        *targets: str,
        unstored: Collection[str] = (),
        checks: CheckFilter | None = every_check,
        gated: bool = False,
    ) -> BuildResult:
        """Build from all feed rows. Existing product history is extended; the rest is overwritten.

        Args:
            targets: Tables or layers to build, with their upstream dependencies. Defaults to all.
            unstored: Bronze tables to compute as intermediates, without storing or checking them.
            checks: Filter selecting the checks to run, or None to skip checks.
            gated: Whether to skip tables downstream of one that fails an error-level check.
        """
        ephemeral_models = select(unstored) & select(["bronze"])
        models = [
            name
            for name in select_with_upstream(*(targets or MODELS))
            if name not in ephemeral_models
        ]
        result = self._write(self._over(feeds), models, {}, checks, gated)
        self._record_progress(result)
        return result

    def apply_load(
        self,
        feeds: Feeds,
        run: Run,
        full_refresh: bool = False,
        checks: CheckFilter | None = None,
        gated: bool = False,
        selection: Collection[str] = (),
        dependants: bool = True,
    ) -> BuildResult:
        """Run a scheduled load: ingest it into bronze, merge recent fact lines, rebuild the rest.

        Loads must be applied in order, and the latest can be rerun. A ``full_refresh`` rebuilds
        bronze and the fact table from all feed rows up to this load, which backfills lines that
        fell outside the lookback windows and removes stale ones.

        A ``selection`` limits the run to those tables or layers and, by default, their
        ``dependants``. Other tables are read in their current state, or as empty if never built,
        and the load stays unfinished until a run without a selection completes it.
        """
        tables = self._over(feeds.as_of(run))
        self._require_turn(run, after=() if full_refresh else tables.runs[:-1])
        selected_models = (
            select_with_downstream(*selection) if dependants else select(selection)
        )
        models = [
            model for model in MODELS if model in selected_models or not selection
        ]
        self._hold(tables, [model for model in MODELS if model not in models])
        writers = {}
        if not full_refresh:
            batch_tables = tables.delivery(run)
            writers = {
                "bronze_customers": partial(
                    self._add_load, "bronze_customers", batch_tables
                ),
                "bronze_products": partial(
                    self._add_load, "bronze_products", batch_tables
                ),
                "bronze_orders": partial(self._merge_orders, batch_tables),
                "silver_orders": partial(self._advance_orders, tables),
                "fct_order_items": partial(self._merge_lines, tables),
            }
        result = self._write(tables, models, writers, checks, gated)
        self._record_progress(result)
        return result

    def catch_up(
        self, feeds: Feeds, checks: CheckFilter | None = None, gated: bool = False
    ) -> list[BuildResult]:
        """Apply all unfinished loads in order, stopping if the quality gate blocks one."""
        finished_runs, results = self.finished_runs(), []
        for run in feeds.runs:
            if run not in finished_runs:
                results.append(self.apply_load(feeds, run, checks=checks, gated=gated))
                if results[-1].skipped:
                    break
        return results

    def apply_catalog(
        self, feeds: Feeds, run: Run, checks: CheckFilter | None = None
    ) -> BuildResult:
        """Apply only a load's product catalog extract and refresh the downstream tables.

        Changed products get a new version, and older orders keep their historical prices. Pending
        extracts from earlier loads are applied first, so that no version is lost.
        """
        models = select_with_downstream("bronze_products")
        tables = Tables.from_store(self.store, self.settings, rederive=models)
        partitions = self.store.partitions("bronze_products")
        pending_runs = [
            r
            for r in feeds.runs
            if get_load_partition_name(r.started_at) not in partitions
        ]
        runs_to_apply = {run, *(r for r in pending_runs if r < run)}
        batch_tables = Tables(feeds.delivered_by(runs_to_apply), self.settings)
        writers = {
            "bronze_products": partial(self._add_load, "bronze_products", batch_tables),
            "fct_order_items": partial(self._merge_lines, tables),
        }
        return self._write(tables, models, writers, checks)

    def withdraw_bad_extracts(
        self, max_rejected_pct: float | None = None
    ) -> list[datetime]:
        """Roll back applied catalog extracts over the rejection threshold; return their load times.

        The threshold defaults to ``settings.error_rejected_pct``. The extracts stay in bronze but
        are excluded from later runs, and tables downstream of the catalog are rebuilt without them.
        The old product history remains readable as the previous version of its table.
        """
        threshold = (
            self.settings.error_rejected_pct
            if max_rejected_pct is None
            else max_rejected_pct
        )
        tables = self.tables()
        applied_times = set(snapshot.get_recorded_extract_times(self.store, "applied"))
        if missing_times := sorted(applied_times.difference(tables.extract_times)):
            raise ValueError(
                f"bronze lacks the extract of {missing_times[0]}, so history would be lost"
            )
        bad_extract_times = snapshot.find_high_rejection_extracts(
            tables.labelled_products, threshold
        )
        withdrawn_times = sorted({*tables.withdrawn, *bad_extract_times})
        if bad_extract_times:
            corrected = Tables(tables.feeds, self.settings, withdrawn_times)
            corrected.pin_stored(self.store, ["bronze_products"])
            snapshot.save(
                self.store,
                corrected.products_snapshot,
                corrected.extract_times,
                withdrawn_times,
            )

        # The withdrawals table is written last, so an interrupted withdrawal is resumed here.
        completed_count = (
            self.store.read(WITHDRAWALS).count()
            if self.store.exists(WITHDRAWALS)
            else 0
        )
        if completed_count < len(withdrawn_times):
            self.rebuild("silver_products")
            rows = [{"loaded_at": ts} for ts in withdrawn_times]
            schema = "loaded_at timestamp_ntz"
            self.store.replace(
                WITHDRAWALS, inline_table(self.store.spark, rows, schema)
            )
        return bad_extract_times

    def rebuild(
        self, *selection: str, checks: CheckFilter | None = None, gated: bool = False
    ) -> BuildResult:
        """Rebuild tables or layers, and everything downstream, from the stored upstream tables.

        Use this to reprocess existing data after a rule change. The product snapshot is a
        historical record and is left unchanged.
        """
        models = [
            name
            for name in select_with_downstream(*selection)
            if name != snapshot.SNAPSHOT_TABLE
        ]
        tables = Tables.from_store(self.store, self.settings, rederive=models)
        return self._write(tables, models, {}, checks, gated)

    def check(
        self, *selection: str, checks: CheckFilter = every_check
    ) -> list[Verdict]:
        """Run checks on stored tables or layers (all by default) and save the report."""
        tables = self.tables()
        selected_models = select(selection or self.stored_models())
        models = [model for model in MODELS if model in selected_models]
        selected_checks = [
            check
            for model in models
            for check in self._checks_of(tables, checks, model)
        ]
        with scratch_scope(self.store.spark):
            results = run_checks(self.store.spark, tables, selected_checks, self.store)
        store_report(self.store, results)
        return results

    def remember_feeds(self, folder: str) -> None:
        """Record the current feed location for reports that read raw rows, as every load does."""
        self.store.replace(
            LOAD_PROGRESS, self.store.read(LOAD_PROGRESS), notes={"feeds": folder}
        )

    def _over(self, feeds: Feeds) -> Tables:
        return Tables(
            feeds,
            self.settings,
            snapshot.get_recorded_extract_times(self.store, "withdrawn"),
        )

    def _hold(self, tables: Tables, models: Sequence[str]) -> None:
        tables.pin_stored(self.store, models)
        missing_tables = [
            name for name in map(stored_name, models) if name not in tables.pinned
        ]
        schema_source = tables.fork()
        for name in missing_tables:
            tables.pin(
                name,
                schema_source.pin(
                    name, create_empty_df(self.store.spark, schema_source[name].schema)
                ),
            )

    def _require_turn(self, run: Run, after: Sequence[Run]) -> None:
        finished_runs = self.finished_runs()
        if finished_runs and finished_runs[-1] > run:
            raise ValueError(
                f"load {run.load_id} is older than load {finished_runs[-1].load_id}"
            )
        if pending_load_ids := [r.load_id for r in after if r not in finished_runs]:
            raise ValueError(
                f"loads {pending_load_ids} must be applied before load {run.load_id}"
            )

    def _write(
        self,
        tables: Tables,
        models: Sequence[str],
        writers: Mapping[str, Writer],
        checks: CheckFilter | None = None,
        gated: bool = False,
    ) -> BuildResult:
        writers = {
            snapshot.SNAPSHOT_TABLE: partial(self._extend_history, tables),
            "fct_order_items": partial(self._replace_lines, tables),
            **writers,
        }
        get_checks = partial(
            self._checks_of, tables, checks or (every_check if gated else None)
        )
        try:
            return build_models(tables, self.store, models, writers, get_checks, gated)
        finally:
            if stored_target := self.store.notes(PUBLICATION):
                CatalogPublisher(self.store, Target(**stored_target)).publish()

    def _checks_of(
        self, tables: Tables, check_filter: CheckFilter | None, model: str
    ) -> list[Check]:
        if check_filter is None:
            return []
        custom_checks = [check for check in self.custom_checks if check.model == model]
        selected_checks = filter(
            check_filter, checks_for(model, tables.now, self.settings) + custom_checks
        )
        return [
            check.kept_if_named(self.settings.keep_failures)
            for check in selected_checks
        ]

    def _add_load(self, table_name: str, batch_tables: Tables) -> DataFrame:
        partitions = [
            get_load_partition_name(run.started_at) for run in batch_tables.runs
        ]
        return self.store.replace(
            table_name, batch_tables[table_name], layout_by_load(), replacing=partitions
        )

    def _merge_orders(self, batch_tables: Tables) -> DataFrame:
        return merge_recent_orders(
            self.store, batch_tables.bronze_orders, self.settings
        )

    def _advance_orders(self, tables: Tables) -> DataFrame:
        """Merge only the latest load's orders, then republish the view to revalidate all orders."""
        merge_current_orders(self.store, tables.delivered_orders, self.settings)
        return tables.publish_orders(self.store)

    def _price_lines(self, tables: Tables, since: date | None) -> DataFrame:
        """Build fact rows from the published lines, skipping periods that end before ``since``."""
        view = views.GateView.published(self.store, views.LINES)
        orders_df = view.orders(self.store, since)
        catalog = view.catalog(self.store)
        return gold.build_fact_from_orders(
            orders_df, tables.dim_products, len(tables.runs), catalog
        )

    def _replace_lines(self, tables: Tables) -> DataFrame:
        view = views.GateView.published(self.store, views.LINES)
        orders_df = view.orders(self.store)
        catalog = view.catalog(self.store)
        fact_df = gold.build_range_partitioned_fact(
            orders_df, tables.dim_products, len(tables.runs), catalog
        )
        return self.store.replace(
            "fct_order_items", fact_df, range_partitioned_fact_layout(self.settings)
        )

    def _merge_lines(self, tables: Tables) -> DataFrame:
        return merge_recent_lines(
            self.store, partial(self._price_lines, tables), self.settings
        )

    def _extend_history(self, tables: Tables) -> DataFrame:
        return snapshot.extend_stored_history(
            self.store, tables.labelled_products, tables.extract_times
        )

    def _record_progress(self, result: BuildResult) -> None:
        feeds = result.tables.feeds
        finished_runs = (
            feeds.runs if len(result.built) == len(MODELS) else self.finished_runs()
        )
        is_finished = col("load_id").isin([run.load_id for run in finished_runs])
        progress_df = feeds.run_log().withColumn("finished", is_finished)
        self.store.replace(LOAD_PROGRESS, progress_df, notes={"feeds": feeds.folder})
