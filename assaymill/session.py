"""SparkSession setup, size estimation and concurrent job execution."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CONCURRENT_JOBS = 8
SMALL_SCAN_BYTES_PER_CORE = 32 << 20

RECOMMENDED_CONFIG = {
    # A build plans a few hundred stages and repeats them for every load. Cache the generated code
    # and avoid the overhead of call-site capture, verbose plans and per-session class loaders.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    # Tables span multiple directories; listing a few hundred does not justify a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # JSON parsing costs far more per byte than AQE assumes when coalescing small partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def start_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended config. The library also works with any session."""
    builder = SparkSession.builder.appName("assaymill")
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_CONFIG, **(config or {})}).getOrCreate()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. For a scan, this is the total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def scanned_bytes(df: DataFrame) -> int:
    """Return the size of the largest file-based table that ``df`` reads, or 0 if there is none."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    relations = (
        node.relation() for node in nodes if node.nodeName() == "LogicalRelation"
    )
    file_rels = (
        rel for rel in relations if rel.getClass().getSimpleName() == "HadoopFsRelation"
    )
    return max((rel.sizeInBytes() for rel in file_rels), default=0)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimated_bytes(df) <= num_cores * SMALL_SCAN_BYTES_PER_CORE
    return (
        df.repartition(num_cores)
        if is_small and 2 * len(df.inputFiles()) <= num_cores
        else df
    )


def submit(
    pool: ThreadPoolExecutor, spark: SparkSession, job: Callable[[], T]
) -> Future[T]:
    """Submit ``job`` to a thread that inherits the caller's job group, tags and scratch scope."""
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(job))


def run_in_parallel(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [submit(pool, spark, job) for job in jobs]
        return [future.result() for future in futures]
