"""Spark pipelines that turn raw retail feeds into a validated star schema."""

from assaymill.models.tables import Tables
from assaymill.plans.catalog import Target
from assaymill.plans.warehouse import Warehouse
from assaymill.quality.checks import Expect
from assaymill.session import start_session
from assaymill.settings import Settings
from assaymill.sources.feeds import Feeds
from assaymill.sources.store import TableStore

__all__ = [
    "Expect",
    "Feeds",
    "Settings",
    "TableStore",
    "Tables",
    "Target",
    "Warehouse",
    "start_session",
]
