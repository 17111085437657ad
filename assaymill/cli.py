"""The warehouse jobs on the command line.

The exit status is 1 if a check reports an error, and 2 if the command could not be run.
"""

import argparse
import inspect
import sys
from collections.abc import Callable, Iterable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime
from decimal import Decimal
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from assaymill.learning import anomalies, categories, forecast, segments
from assaymill.models.lineage import MODELS
from assaymill.plans.build import BuildResult
from assaymill.plans.catalog import PRODUCTION, Target
from assaymill.plans.check_reports import spans_tables
from assaymill.plans.warehouse import Warehouse, every_check
from assaymill.quality import findings
from assaymill.quality.checks import ERROR, PASS
from assaymill.quality.runner import Verdict, worst_status
from assaymill.reports import (
    audits,
    bridge,
    duplicates,
    estimates,
    sales,
    trend,
    upkeep,
)
from assaymill.session import start_session
from assaymill.settings import Settings
from assaymill.sources.feeds import Feeds
from assaymill.sources.landing import land_feeds, log_new_loads
from assaymill.sources.store import MissingTable, TableStore

REPORT_MODULES = (
    *(findings, audits, bridge, duplicates, estimates, sales, trend, upkeep),
    *(anomalies, categories, forecast, segments),
)
SETTING_PARSERS = {
    int: int,
    float: float,
    Decimal: Decimal,
    date: date.fromisoformat,
    datetime | None: datetime.fromisoformat,
    tuple[str, ...]: lambda text: tuple(text.split(",")),
}


def discover_reports() -> dict[str, Callable[..., DataFrame]]:
    """The functions of a session and a folder that the ``report`` command can run, by name."""
    return {
        name: function
        for module in REPORT_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def setting(text: str) -> tuple[str, object]:
    """Read ``name=value`` as one of the settings."""
    name, _, value = text.partition("=")
    types = {field.name: field.type for field in fields(Settings)}
    if name not in types:
        raise argparse.ArgumentTypeError(f"{name} is not one of {', '.join(types)}")
    try:
        typed = SETTING_PARSERS.get(types[name], str)(value)
        Settings(**{name: typed})
    except (ValueError, ArithmeticError) as error:
        raise argparse.ArgumentTypeError(f"{value!r} is no value for {name}") from error
    return name, typed


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="assaymill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    selectable = [*dict.fromkeys(model.layer for model in MODELS.values()), *MODELS]
    selection = {"choices": selectable, "metavar": "TABLE_OR_LAYER"}

    def command(
        run: Callable, feeds: bool = False, gate: bool = False
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        sub.add_argument("location", help="the warehouse's folder")
        sub.add_argument(
            "--set", type=setting, action="append", default=[], metavar="NAME=VALUE"
        )
        if feeds:
            sub.add_argument(
                "--feeds", help="a folder of Parquet feeds, if they are not landed"
            )
        if gate:
            sub.add_argument(
                "--gated", action="store_true", help="build nothing on failed tables"
            )
        return sub

    command(land).add_argument("inbox", help="holds <feed>/load_id=<n>/*.csv")
    command(build, feeds=True, gate=True).add_argument(
        "--select", nargs="+", **selection
    )
    loading = command(load, feeds=True, gate=True)
    loading.add_argument("--full-refresh", action="store_true")
    loading.add_argument("--select", nargs="+", default=(), **selection)
    loading.add_argument(
        "--only", action="store_true", help="leave the dependants as they are"
    )
    command(reprice, feeds=True)
    command(withdraw).add_argument("--max-rejected-pct", type=float)
    publishing = command(publish)
    publishing.add_argument("--target", default=PRODUCTION)
    publishing.add_argument(
        "--sandbox", default="", help="prefixes the schemas of other targets"
    )
    command(rebuild, gate=True).add_argument("select", nargs="+", **selection)
    checking = command(check)
    checking.add_argument("--select", nargs="+", **selection)
    checking.add_argument("--cross-table", action="store_true")
    reporting = command(report, feeds=True)
    reporting.add_argument(
        "name", choices=sorted(discover_reports()), metavar="NAME", help="%(choices)s"
    )
    reporting.add_argument("--output", help="a new folder for all rows as Parquet")
    return parser


def _open_feeds(warehouse: Warehouse, options: argparse.Namespace) -> Feeds:
    return Feeds.open(warehouse.store.spark, options.feeds or options.location)


def _show_failures(verdicts: Sequence[Verdict]) -> int:
    for each in verdicts:
        if each.status != PASS:
            print(
                f"  {each.status}: {each.model_name} {each.check_kind} {each.subject}",
                end=" ",
            )
            print(f"({'not run' if each.failures is None else each.failures})")
    return int(worst_status(verdicts) == ERROR)


def _show_results(results: Iterable[BuildResult]) -> int:
    exit_status = 0
    for result in results:
        print(f"as of load {result.tables.runs[-1].load_id}")
        for model, verdicts in result.verdicts.items():
            print(f"{model}: {result.status(model)}")
            exit_status |= _show_failures(verdicts or ())
    return exit_status


def land(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Replace the landing tables with the CSV files in a folder, and log their new loads."""
    land_feeds(warehouse.store, options.inbox)
    now = warehouse.settings.run_time or datetime.now(UTC).replace(tzinfo=None)
    print(
        "landed loads:",
        *(run.load_id for run in log_new_loads(warehouse.store, now).runs),
    )
    return 0


def build(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Build and check the warehouse from all feed rows."""
    feeds = _open_feeds(warehouse, options)
    return _show_results(
        [warehouse.build(feeds, *options.select or (), gated=options.gated)]
    )


def load(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Apply and check every load that has not finished: the job to schedule."""
    feeds = _open_feeds(warehouse, options)
    checking = {"checks": every_check, "gated": options.gated}
    selecting = {"selection": options.select, "dependants": not options.only}
    if options.full_refresh:
        results = [
            warehouse.apply_load(feeds, feeds.runs[-1], True, **checking, **selecting)
        ]
    elif options.select:
        waiting = sorted(set(feeds.runs).difference(warehouse.finished_runs()))
        results = [
            warehouse.apply_load(feeds, run, **checking, **selecting)
            for run in waiting[:1]
        ]
    else:
        results = warehouse.catch_up(feeds, **checking)
    if not results:
        print("all loads have finished already")
    return _show_results(results)


def reprice(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Apply the waiting catalog extracts alone."""
    feeds = _open_feeds(warehouse, options)
    latest = max(feeds.runs_delivering("raw_products") or feeds.runs)
    return _show_results([warehouse.apply_catalog(feeds, latest, checks=every_check)])


def withdraw(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Undo the applied catalog extracts in which too many rows were rejected."""
    print(
        "withdrawn:",
        *warehouse.withdraw_bad_extracts(options.max_rejected_pct) or ["none"],
    )
    return 0


def publish(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Give the tables lasting names in the catalog, which later runs keep up to date."""
    warehouse.publish(Target(options.target, options.sandbox))
    return 0


def rebuild(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Rebuild tables and their dependants from what is stored upstream."""
    result = warehouse.rebuild(*options.select, checks=every_check, gated=options.gated)
    return _show_results([result])


def check(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Check the stored tables."""
    wanted = spans_tables if options.cross_table else every_check
    verdicts = warehouse.check(*options.select or (), checks=wanted)
    print(
        f"{sum(each.status == PASS for each in verdicts)} of {len(verdicts)} checks passed"
    )
    return _show_failures(verdicts)


def report(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Run a report on a warehouse or a folder of feeds; show its first rows or write all."""
    function = discover_reports()[options.name]
    if "settings" in inspect.signature(function).parameters:
        function = partial(function, settings=warehouse.settings)
    elif options.set:
        raise ValueError(f"{options.name} takes no settings")
    if options.feeds:
        warehouse.remember_feeds(_open_feeds(warehouse, options).folder)
    rows = function(warehouse.store.spark, options.location)
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(truncate=60)
    return 0


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    store = TableStore(spark or start_session(), options.location)
    try:
        return options.run(Warehouse(store, Settings(**dict(options.set))), options)
    except (AnalysisException, MissingTable, ValueError) as error:
        print(f"assaymill: {error}", file=sys.stderr)
        return 2
