"""Versioned Parquet tables with atomic updates.

Overwriting a Parquet directory deletes the old rows before the new ones are complete, and Spark
cannot overwrite a table from a query on itself. Every change is therefore written to a new
directory, and a small manifest file then lists the directories that make up the table::

    <location>/<table>/_write=<id>/[_part=<partition>/]*.parquet
    <location>/<table>/published/00000007.json

Readers use the latest manifest and never see partial writes. Unchanged partitions keep their
directories, so the cost of a change depends only on the rows written. This module never deletes
data.
"""

import json
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import asdict, dataclass, field
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from assaymill.session import fits_broadcast
from assaymill.sources.files import Folder
from assaymill.sources.scratch import (
    WRITE_OPTIONS,
    new_temp_location,
    new_scratch_location,
)

WRITE, PARTITION = "_write", "_part"

# A task with more output partitions than this limit falls back to sorting its remaining rows.
MAX_CONCURRENT_WRITERS = 40
CONCURRENT_WRITERS_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"

_unsorted_writes: Counter[SparkSession] = Counter()
_unsorted_writes_lock = Lock()


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers until the session's last unsorted write finishes."""
    with _unsorted_writes_lock:
        owns_config = (
            spark in _unsorted_writes
            or spark.conf.get(CONCURRENT_WRITERS_CONFIG_KEY, None) is None
        )
        if owns_config:
            spark.conf.set(CONCURRENT_WRITERS_CONFIG_KEY, MAX_CONCURRENT_WRITERS)
            _unsorted_writes[spark] += 1
    try:
        yield
    finally:
        with _unsorted_writes_lock:
            if owns_config:
                _unsorted_writes[spark] -= 1
                if not _unsorted_writes[spark]:
                    del _unsorted_writes[spark]
                    spark.conf.unset(CONCURRENT_WRITERS_CONFIG_KEY)


class MissingTable(LookupError):
    """Raised when reading a table that has no published version."""


@dataclass(frozen=True)
class Layout:
    """Partitioning and clustering options for a table's files.

    Attributes:
        scheme: Identifies the partitioning scheme. A table cannot mix schemes.
        partition: Expression for each row's partition value. Must be non-null and contain only
            letters, digits and hyphens.
        cluster_by: Columns to sort the rows by across files. End with a high-cardinality column
            so that a high-volume day is spread over many files.
        rebalance: Whether to rebalance rows into evenly sized files. Ignored with ``cluster_by``.
        derived: Columns that are cheaper to compute after the shuffle than to include in it,
            such as hashed keys.
        period: The date column and grain (year, month or day) of a date-partitioned table.
            Enables partition pruning for readers that filter on a date.
        coarse: Whether there are few enough partitions that each task of a large input writes
            reasonably sized files. If so, only small inputs are rebalanced and only clustered
            inputs are sorted.
        in_ranges: Whether the input is already range-partitioned and sorted by the first
            ``cluster_by`` column.
    """

    scheme: str
    partition: Column
    cluster_by: tuple[str, ...] = ()
    rebalance: bool = True
    derived: Mapping[str, Column] = field(default_factory=dict)
    period: tuple[str, str] | None = None
    coarse: bool = False
    in_ranges: bool = False

    @property
    def is_sorted(self) -> bool:
        """Whether each task sorts its rows instead of keeping one file open per partition."""
        return not self.in_ranges and (bool(self.cluster_by) or not self.coarse)

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Add the partition column and distribute the rows for writing."""
        skip_rebalance = self.cluster_by or (
            self.coarse and not fits_broadcast(rows.drop(*self.derived))
        )
        if self.cluster_by and not self.in_ranges:
            rows = rows.repartitionByRange(*self.cluster_by)
        rows = rows.withColumn(PARTITION, self.partition)
        if self.rebalance and not skip_rebalance:
            rows = rows.hint("rebalance", PARTITION)
        if self.is_sorted:
            rows = rows.sortWithinPartitions(PARTITION, *self.cluster_by)
        return rows.withColumns(dict(self.derived))


def single_partition_layout(name: str) -> Layout:
    """Return a layout that writes all rows to partition ``name``, for appending batches."""
    return Layout("batch", lit(name), rebalance=False)


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one version of a table.

    Attributes:
        folders: The data directories of each partition, relative to the table root.
        notes: Writer-defined metadata, committed atomically with this version's rows.
    """

    table: str
    number: int
    schema: dict
    scheme: str | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    period: Sequence[str] | None = None
    notes: dict = field(default_factory=dict)

    @property
    def first_day(self) -> str | None:
        """SQL expression for a row's partition start date, or None if not date-partitioned."""
        if not self.period:
            return None
        column, grain = self.period
        return column if grain == "day" else f"trunc({column}, '{grain}')"


class TableStore:
    """Manages the versioned tables at one location.

    If no location is given, the tables last only as long as the process. Each table supports one
    writer at a time and any number of readers.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = (location or new_temp_location(spark, "warehouse")).rstrip("/")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "TableStore":
        """Create a store that is cleaned up with the current ``scratch_scope``, if there is one."""
        return cls(spark, new_scratch_location(spark))

    def tables(self) -> list[str]:
        """Return the names of all published tables."""
        return [name for name in self._folder().names() if self.exists(name)]

    def exists(self, table: str) -> bool:
        """Return whether any version of the table has been published."""
        return self.latest_number(table) > 0

    def latest_number(self, table: str) -> int:
        """Return the latest published version number, or 0 if there is none."""
        manifests = [
            n for n in self._folder(table, "published").names() if n.endswith(".json")
        ]
        return int(manifests[-1].removesuffix(".json")) if manifests else 0

    def version(self, table: str, number: int) -> TableVersion:
        """Load a published version. Older versions stay readable until their data is deleted."""
        text = self._folder(table, "published").read_text(f"{number:08d}.json")
        return TableVersion(**json.loads(text))

    def current(self, table: str) -> TableVersion | None:
        """Return the latest published version, if there is one."""
        number = self.latest_number(table)
        return self.version(table, number) if number else None

    def notes(self, table: str) -> dict:
        """Return the latest version's notes, or an empty dict if the table does not exist."""
        version = self.current(table)
        return version.notes if version else {}

    def partitions(self, table: str) -> list[str]:
        """Return the sorted partition names, or an empty list if the table does not exist."""
        version = self.current(table)
        return sorted(version.folders) if version else []

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest published version of a table, optionally limited to ``partitions``."""
        version = self.current(table)
        if version is None:
            raise MissingTable(
                f"no table {table} has been published at {self.location}"
            )
        return self.read_version(version, partitions)

    def read_version(
        self, version: TableVersion, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a staged or published version. Columns missing from a file are read as null."""
        root = f"{self.location}/{version.table}"
        schema = StructType.fromJson(version.schema)
        paths = [
            f"{root}/{folder}"
            for name, folders in version.folders.items()
            if partitions is None or name in partitions
            for folder in folders
        ]
        if not (paths and version.first_day):
            return self.spark.read.schema(schema).parquet(*paths)
        # This filter is always true. It lets Spark infer partition filters from date predicates.
        reader = self.spark.read.schema(schema.add(PARTITION, "date")).option(
            "basePath", root
        )
        df = reader.parquet(*paths).filter(f"{PARTITION} = {version.first_day}")
        return df.drop(WRITE, PARTITION)

    def stage(
        self,
        table: str,
        rows: DataFrame,
        layout: Layout | None = None,
        replacing: Collection[str] | None = None,
        adding: bool = False,
        notes: Mapping | None = None,
    ) -> TableVersion:
        """Write the table's next version without publishing it.

        By default, ``rows`` overwrite the whole table. With ``replacing``, only the listed
        partitions are overwritten; any left empty are dropped, and new partitions may be added.
        Appending to other existing partitions requires ``adding``.
        """
        previous = self.current(table)
        scheme, period = (layout.scheme, layout.period) if layout else (None, None)
        is_partial = previous is not None and replacing is not None
        if is_partial and previous.scheme != scheme:
            raise ValueError(
                f"{table} is laid out by {previous.scheme}, not {scheme}: rebuild it"
            )
        folders = self._write(table, rows, layout)
        fields = rows.schema.fields
        if is_partial:
            retained = {
                name: paths
                for name, paths in previous.folders.items()
                if name not in replacing
            }
            if not adding and (conflicts := sorted(retained.keys() & folders.keys())):
                raise ValueError(
                    f"rows of {table} fall in partitions that stay: {conflicts}"
                )
            folders = {
                name: retained.get(name, []) + folders.get(name, [])
                for name in retained | folders
            }
            stored_schema = StructType.fromJson(previous.schema)
            fields = stored_schema.fields + [
                f for f in fields if f.name not in stored_schema.names
            ]
        number = previous.number + 1 if previous else 1
        schema = StructType(fields).jsonValue()
        return TableVersion(
            table, number, schema, scheme, folders, period, dict(notes or {})
        )

    def publish(self, version: TableVersion) -> None:
        """Commit a staged version. Fails if another was published since it was staged."""
        manifest_dir = self._folder(version.table, "published")
        manifest_dir.add_text(f"{version.number:08d}.json", json.dumps(asdict(version)))

    def replace(
        self,
        table: str,
        rows: DataFrame,
        layout: Layout | None = None,
        replacing: Collection[str] | None = None,
        adding: bool = False,
        notes: Mapping | None = None,
    ) -> DataFrame:
        """Stage and publish ``rows``, and return the whole table as stored."""
        version = self.stage(table, rows, layout, replacing, adding, notes)
        self.publish(version)
        return self.read_version(version)

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` as a new partition, and return the whole table as stored."""
        return self.replace(
            table, rows, single_partition_layout(uuid4().hex), replacing=()
        )

    def publish_empty(
        self, table: str, schema: StructType | None = None, **notes: object
    ) -> None:
        """Publish an empty version without running a Spark job."""
        schema_json = (schema or StructType()).jsonValue()
        self.publish(
            TableVersion(table, self.latest_number(table) + 1, schema_json, notes=notes)
        )

    def superseded_folders(self, table: str) -> list[str]:
        """List data directories not referenced by the current version, for retention cleanup."""
        version = self.current(table)
        partitions = version.folders.values() if version else ()
        referenced = {
            folder.split("/")[0] for folders in partitions for folder in folders
        }
        write_dirs = [
            name for name in self._folder(table).names() if name.startswith(WRITE)
        ]
        return [
            f"{self.location}/{table}/{name}"
            for name in write_dirs
            if name not in referenced
        ]

    def _write(
        self, table: str, rows: DataFrame, layout: Layout | None
    ) -> dict[str, list[str]]:
        write_dir = f"{WRITE}=w{uuid4().hex}"
        target = self._folder(table, write_dir)
        if layout is None:
            rows.write.options(**WRITE_OPTIONS).parquet(target.path)
            return {"all": [write_dir]}
        writer = layout.arrange(rows).write.options(**WRITE_OPTIONS)
        with (
            nullcontext()
            if layout.is_sorted
            else _enable_concurrent_writers(rows.sparkSession)
        ):
            writer.partitionBy(PARTITION).parquet(target.path)
        prefix = f"{PARTITION}="
        partition_dirs = [entry for entry in target.names() if entry.startswith(prefix)]
        return {
            entry.removeprefix(prefix): [f"{write_dir}/{entry}"]
            for entry in partition_dirs
        }

    def _folder(self, *parts: str) -> Folder:
        return Folder(self.spark, "/".join((self.location, *parts)))
