"""Write warehouse tables, each as soon as its inputs are stored, and run their quality checks."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from assaymill.models.lineage import MODELS, stored_name, select_with_upstream
from assaymill.models.tables import Tables
from assaymill.quality.checks import ERROR, Check
from assaymill.quality.runner import Verdict, run_checks, store_report, worst_status
from assaymill.session import submit
from assaymill.sources.scratch import freeing_shuffles, scratch_scope
from assaymill.sources.store import TableStore

SKIPPED = "skipped"

# Writes one table with custom logic, such as a merge, and returns the stored table.
Writer = Callable[[], DataFrame]


@dataclass(frozen=True)
class BuildResult:
    """The tables after a build and the check results for each (None for a skipped table)."""

    tables: Tables
    verdicts: Mapping[str, list[Verdict] | None]

    def status(self, model: str) -> str:
        """Return the worst status of a table's checks, or ``skipped``."""
        results = self.verdicts[model]
        return SKIPPED if results is None else worst_status(results)

    @property
    def built(self) -> list[str]:
        """The tables that were written."""
        return [
            model for model, results in self.verdicts.items() if results is not None
        ]

    @property
    def skipped(self) -> list[str]:
        """The tables left unchanged because the quality gate blocked them."""
        return [model for model, results in self.verdicts.items() if results is None]


def build_models(
    tables: Tables,
    store: TableStore,
    models: Sequence[str],
    writers: Mapping[str, Writer],
    get_checks: Callable[[str], Sequence[Check]],
    gated: bool = False,
) -> BuildResult:
    """Write ``models``, given in build order, publish them as views and run their checks.

    A table without a writer is fully overwritten. If ``gated``, models downstream of a failed
    error-level check are skipped; otherwise checks run concurrently and do not block the build.
    """
    write_futures: dict[str, Future[bool]] = {}
    check_futures: dict[str, Future[list[Verdict] | None]] = {}

    def passes_quality_gate(model: str) -> bool:
        results = check_futures[model].result()
        return results is not None and worst_status(results) != ERROR

    def write_model(model: str) -> bool:
        for upstream in select_with_upstream(*MODELS[model].inputs):
            if upstream in models:
                write_futures[upstream].result()
        if gated and not all(
            passes_quality_gate(dep) for dep in MODELS[model].needs if dep in models
        ):
            return False
        if model in writers:
            tables.pin(stored_name(model), writers[model]())
        else:
            tables.save(stored_name(model), store)
        tables.publish_view(model)
        return True

    def check_model(model: str) -> list[Verdict] | None:
        if not write_futures[model].result():
            return None
        # Fork because a check may read a table that is not built yet and must not pin its inputs early.
        return run_checks(store.spark, tables.fork(), get_checks(model), store)

    with (
        scratch_scope(store.spark),
        freeing_shuffles(store.spark),
        ThreadPoolExecutor(2 * len(MODELS)) as pool,
    ):
        for model in models:
            write_futures[model] = submit(
                pool, store.spark, partial(write_model, model)
            )
            check_futures[model] = submit(
                pool, store.spark, partial(check_model, model)
            )
        results_by_model = {model: check_futures[model].result() for model in models}

    if report := [
        result for results in results_by_model.values() for result in results or ()
    ]:
        store_report(store, report)
    return BuildResult(tables, results_by_model)
