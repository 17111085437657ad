"""Ingest CSV loads into string-typed landing tables without dropping or modifying rows."""

from datetime import datetime, timedelta
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assaymill.operators.stack import union_by_name
from assaymill.session import run_in_parallel
from assaymill.sources.feeds import (
    FEED_COLUMNS,
    RUN_LOG,
    SOURCE_SCHEMAS,
    Feeds,
    Run,
    list_runs,
)
from assaymill.sources.files import Folder
from assaymill.sources.store import Layout, TableStore

# UTF-8 files with a header row. Quoted fields may contain commas, line breaks and doubled quotes.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv_feed(spark: SparkSession, input_dir: str, feed: str) -> DataFrame:
    """Read ``<input_dir>/<feed>/load_id=<n>/*.csv`` as strings, with empty fields as null.

    Each load may use LF or CRLF line endings. The read fails if a file's header does not match the
    declared columns or has a different line ending from the rest of its load. Multiline CSV is not
    splittable, so each file is read by one task; deliver large loads as many files.
    """
    folder = f"{input_dir}/{feed}"
    load_dirs = [
        name for name in Folder(spark, folder).names() if name.startswith("load_id=")
    ]
    load_paths = [f"{folder}/{name}" for name in load_dirs] or [folder]

    # With auto-detected line endings, the parser would also normalize them inside quoted fields.
    def detect_line_sep(path: str) -> str:
        header = spark.read.text(path, lineSep="\n").first()
        return "\r\n" if header and header.value.endswith("\r") else "\n"

    def read_loads(line_sep: str) -> DataFrame:
        paths = [path for path, sep in zip(load_paths, line_seps) if sep == line_sep]
        reader = spark.read.schema(SOURCE_SCHEMAS[feed]).options(
            basePath=folder, **CSV_DIALECT
        )
        return reader.csv(paths, enforceSchema=False, lineSep=line_sep)

    line_seps = run_in_parallel(
        spark, [partial(detect_line_sep, path) for path in load_paths]
    )
    return union_by_name(map(read_loads, sorted(set(line_seps))))


def land_feeds(store: TableStore, input_dir: str) -> dict[str, DataFrame]:
    """Overwrite the three landing tables from ``input_dir`` and return them by name."""
    load_layout = Layout("load id", col("load_id").cast("string"), rebalance=False)

    def ingest_feed(feed: str) -> DataFrame:
        return store.replace(
            feed, read_csv_feed(store.spark, input_dir, feed), load_layout
        )

    tables = run_in_parallel(
        store.spark, [partial(ingest_feed, feed) for feed in FEED_COLUMNS]
    )
    return dict(zip(FEED_COLUMNS, tables))


def log_new_loads(store: TableStore, now: datetime) -> Feeds:
    """Add a run for each landed load missing from the run log, and return the landed feeds.

    Runs are ordered by start time, so each new run starts at ``now`` or one second after the
    previous run, whichever is later.
    """
    runs = list(list_runs(store.read(RUN_LOG))) if store.exists(RUN_LOG) else []
    landed_load_ids = {
        int(load_id) for feed in FEED_COLUMNS for load_id in store.partitions(feed)
    }
    for load_id in sorted(landed_load_ids - {run.load_id for run in runs}):
        earliest_start = (
            runs[-1].started_at + timedelta(seconds=1) if runs else datetime.min
        )
        runs.append(
            Run(max(now.replace(microsecond=0), earliest_start), load_id, str(uuid4()))
        )
    feeds = Feeds(store.spark, store.read, tuple(runs))
    store.replace(RUN_LOG, feeds.run_log())
    return feeds
