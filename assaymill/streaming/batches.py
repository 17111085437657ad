"""Helpers for streaming feed files into stored tables with exactly-once semantics.

Spark replays unfinished micro-batches from the checkpoint. Batch processing is idempotent, so a
stream can safely stop at any point.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull
from pyspark.sql.streaming import DataStreamWriter

from assaymill.operators.changelog import (
    changelog_table_name,
    read_current,
    record_changes,
)
from assaymill.operators.merge import match_keys, filter_superseding_updates
from assaymill.operators.sieve import filter_possible_matches
from assaymill.session import run_in_parallel
from assaymill.sources.feeds import SOURCE_SCHEMAS
from assaymill.sources.scratch import materialize, scratch_scope
from assaymill.sources.store import TableStore

# Callback that updates a stream's outputs, given a batch's superseded rows and its upserted rows.
OutputUpdater = Callable[[DataFrame, DataFrame], object]


def read_feed_stream(
    spark: SparkSession, feed: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files in ``folder`` as a stream, using the feed's schema."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[feed]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def for_each_batch(
    stream: DataFrame,
    store: TableStore,
    name: str,
    process_batch: Callable[[DataFrame], object],
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` per micro-batch and checkpoints in the store."""

    def process_batch_in_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            process_batch(batch_df)

    checkpoint_path = f"{store.location}/_progress/{name}"
    return stream.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(process_batch_in_scope)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process everything that has arrived since the stream last ran, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def upsert_latest(
    store: TableStore,
    table: str,
    incoming_df: DataFrame,
    key: str,
    rank: Sequence[str],
    update_outputs: OutputUpdater,
) -> None:
    """Upsert the latest record per key into ``table``, passing the changes to ``update_outputs``.

    Only rows with a new key or a higher ``rank`` than the stored version are written, so a batch
    writes at most its own rows and a redelivered batch writes nothing. The table is written last,
    so that a batch replayed after a failure passes the same changes to ``update_outputs``.
    """
    updates_df = materialize(incoming_df)
    superseded_df = updates_df.limit(0)
    if store.exists(changelog_table_name(table)):
        min_key, max_key = updates_df.agg(F.min(key), F.max(key)).first()
        key_filter = col(key).between(min_key, max_key) | isnull(key)
        stored_keys_df = (
            store.read(changelog_table_name(table)).filter(key_filter).select(key)
        )
        matched_keys_df = materialize(
            match_keys(stored_keys_df, updates_df, [key], "left_semi")
        )
        current_df = materialize(
            read_current(store, table, among=matched_keys_df).filter(key_filter)
        )
        updates_df = filter_superseding_updates(updates_df, current_df, [key], rank)
        if updates_df.isEmpty():
            return
        superseded_df = match_keys(
            current_df,
            filter_possible_matches(updates_df, matched_keys_df, key),
            [key],
            "left_semi",
        )
    update_outputs(superseded_df, updates_df)
    record_changes(store, table, [key], updates_df.limit(0), updates_df)


def make_keyed_updater(
    store: TableStore, key: str, outputs: Mapping[str, Callable[[DataFrame], DataFrame]]
) -> OutputUpdater:
    """Return a callback that updates the tables in ``outputs`` in parallel.

    Each transform must produce at most one row per input record and preserve its key.
    """

    def update_outputs(superseded_df: DataFrame, updates_df: DataFrame) -> None:
        tasks = [
            partial(
                record_changes,
                store,
                table,
                [key],
                transform(superseded_df),
                transform(updates_df),
            )
            for table, transform in outputs.items()
        ]
        run_in_parallel(store.spark, tasks)

    return update_outputs
