"""Intermediate results in the shared folder that the cluster names in ``spark.checkpoint.dir``.

They are written as Parquet rather than cached, so they survive the loss of any executor, later
scans read only the columns they need, and their true size is known when a join is planned.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from assaymill.sources.files import TemporaryFolder

WRITE_OPTIONS = {
    # Output is only read after the write returns, so no _SUCCESS marker is needed.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    # Hex keys make up most of the fact table, and Spark's default codec cannot compress them.
    "compression": "zstd",
}

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It may be unset only in local mode, which falls back to a path under the SQL warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/assaymill-scratch"


def new_temp_location(spark: SparkSession, subdir: str) -> str:
    """Return a unique path for output with no explicit location, deleted at process exit."""
    return f"{TemporaryFolder(spark, get_shared_folder(spark)).path}/{subdir}"


def new_scratch_location(spark: SparkSession) -> str:
    """Return a unique path, deleted when the current ``scratch_scope`` or the process exits."""
    scratch_folder = _scope.get() or TemporaryFolder(spark, get_shared_folder(spark))
    return f"{scratch_folder.path}/{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch and read it back, computing it once and truncating its lineage."""
    spark = df.sparkSession
    path = new_scratch_location(spark)
    df.write.options(**WRITE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each action in the block completes.

    Otherwise they remain until garbage collection, even though written results no longer need them.
    """
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, True)
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block when the block exits, rather than at process exit."""
    scratch_folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scope.set(scratch_folder)
    try:
        yield
    finally:
        _scope.reset(token)
        scratch_folder.remove()
