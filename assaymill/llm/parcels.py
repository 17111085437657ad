"""Shuffle large numbers of narrow records, such as one per token, in compressed blocks.

A token stored as a Spark row takes about five times the bytes of its text. To avoid this overhead,
each task packs its records for a shard into one block (the ``parcel`` column), and Spark shuffles
``(shard, kind, parcel)`` rows. Records are the columns of an int64 matrix with one row per field.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from assaymill.llm.running_totals import get_shuffle_partitions

SHUFFLE_BLOCK_SCHEMA = "shard long, kind long, fields long, records long, parcel binary"
RECORDS_PER_BATCH = 1 << 18

# The (kind, matrix) pairs of one shard, in ascending order of kind.
ShardBatches = Iterator[tuple[int, np.ndarray]]


def address(
    kind: int, records: np.ndarray, shard_ids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Partition ``records`` by ``shard_ids`` and serialize one compressed block per shard."""
    if not len(shard_ids):
        return
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max())), kind="stable"
    )
    shard_ids = shard_ids[order].astype(np.int64)
    offsets = np.append(np.flatnonzero(np.diff(shard_ids, prepend=-1)), len(shard_ids))
    # Group bytes by significance so that the zero high bytes of small values compress well.
    byte_planes = (
        records.take(order, axis=1)
        .view(np.uint8)
        .reshape(len(records), -1, 8)
        .swapaxes(1, 2)
    )
    yield pa.record_batch(
        {
            "shard": shard_ids[offsets[:-1]],
            "kind": np.full(len(offsets) - 1, kind),
            "fields": np.full(len(offsets) - 1, len(records)),
            "records": np.diff(offsets),
            "parcel": [
                pa.compress(
                    np.ascontiguousarray(byte_planes[:, :, start:end]),
                    "zstd",
                    asbytes=True,
                )
                for start, end in pairwise(offsets)
            ],
        }
    )


def coalesce_matrices(matrices: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate consecutive matrices into batches of about ``RECORDS_PER_BATCH`` records."""
    buffer, n_records = [], 0
    for matrix in matrices:
        buffer.append(matrix)
        n_records += matrix.shape[-1]
        if n_records >= RECORDS_PER_BATCH:
            yield np.concatenate(buffer, axis=-1)
            buffer, n_records = [], 0
    if buffer:
        yield np.concatenate(buffer, axis=-1)


def _decode_byte_planes(row: dict) -> np.ndarray:
    data = pa.decompress(row["parcel"], 8 * row["fields"] * row["records"], "zstd")
    return np.frombuffer(data, np.uint8).reshape(row["fields"], 8, -1)


def _deserialize_blocks(rows: Iterator[dict]) -> ShardBatches:
    for kind, kind_rows in groupby(rows, itemgetter("kind")):
        for byte_planes in coalesce_matrices(map(_decode_byte_planes, kind_rows)):
            yield kind, np.stack(byte_planes.swapaxes(0, 1), axis=2).view(np.int64)[
                ..., 0
            ]


def shuffle_and_map_shards(
    blocks_df: DataFrame,
    process_shard: Callable[[ShardBatches], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Shuffle blocks by shard and stream each shard through ``process_shard`` in batches."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, shard_rows in groupby(rows, itemgetter("shard")):
            yield from process_shard(_deserialize_blocks(shard_rows))

    num_partitions = get_shuffle_partitions(blocks_df.sparkSession)
    repartitioned_df = blocks_df.repartitionById(
        num_partitions, blocks_df["shard"].cast("int")
    )
    return repartitioned_df.sortWithinPartitions("shard", "kind").mapInArrow(
        process_partition, schema
    )
