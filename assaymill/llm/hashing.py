"""Executor-side helpers that compute 64-bit word and shingle hashes from Arrow text batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
# Each row counts as at least this many bytes, which also caps the number of rows per slice.
MIN_ROW_BYTES = 1 << 10
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class RaggedArray(NamedTuple):
    """Flattened variable-length rows, one per text. Row i is values[bounds[i]:bounds[i + 1]]."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Return the per-row sums of an array aligned with ``self.values``."""
        non_empty = self.sizes > 0
        totals = np.add.reduceat(values, self.bounds[:-1][non_empty])
        result = np.zeros((len(non_empty), *values.shape[1:]), totals.dtype)
        result[non_empty] = totals
        return result


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given consecutive run sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine_hashes(columns: Iterable[np.ndarray], num_rows: int) -> np.ndarray:
    """Combine 64-bit columns into one hash per row. The result depends on column order."""
    hashes = np.full(num_rows, GOLDEN_RATIO)
    for column in columns:
        hashes = splitmix64(hashes + column.view(np.uint64))
    return hashes


def encode_utf8(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_words(texts: pa.Array) -> RaggedArray:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each word."""
    data, offsets = encode_utf8(pc.ascii_lower(texts))
    in_word = np.pad((data != 0x20) & ((data < 0x09) | (data > 0x0D)), 1)
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)

    # Words are read eight bytes at a time; the bytes past a word's end are shifted out.
    windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    lengths = ends - starts
    chunk_counts = (lengths + 7) >> 3
    positions = np.repeat(starts, chunk_counts) + 8 * positions_within_runs(
        chunk_counts
    )
    remaining = np.repeat(ends, chunk_counts) - positions
    chunks = windows[positions] << (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
    chunk_hashes = splitmix64(
        splitmix64(chunks) + remaining.view(np.uint64) * GOLDEN_RATIO
    )
    return RaggedArray(
        RaggedArray(chunks, sizes_to_offsets(chunk_counts)).sums(chunk_hashes),
        np.searchsorted(starts, offsets),
    )


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return the sorted, distinct hashes of each text's shingles of ``shingle_size`` words.

    A shorter text produces a single shingle, and a text with no words produces none.
    """
    words = hash_words(texts)
    # Zero-pad each text so shingles do not cross text boundaries.
    padded = np.insert(words.values, np.repeat(words.bounds[1:], shingle_size), 0)
    num_windows = max(len(padded) - shingle_size, 0)
    hashes = combine_hashes(
        (padded[shift:][:num_windows] for shift in range(shingle_size)), num_windows
    )
    counts = np.maximum(words.sizes - shingle_size + 1, words.sizes > 0)
    starts = words.bounds[:-1] + shingle_size * np.arange(len(counts))
    shingles = hashes[np.repeat(starts, counts) + positions_within_runs(counts)]
    return distinct(RaggedArray(shingles, sizes_to_offsets(counts)))[0]


def distinct(ragged: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return the sorted, distinct values of each row and their counts within that row."""
    values = ragged.values.copy()
    for start, end in pairwise(ragged.bounds):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[ragged.bounds] = True
    first_indices = np.flatnonzero(is_first)
    return RaggedArray(
        values[first_indices[:-1]], np.searchsorted(first_indices, ragged.bounds)
    ), np.diff(first_indices)


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch into row slices of about ``target_bytes`` each to bound working memory."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    slice_ids = (
        sizes_to_offsets(np.maximum(lengths, MIN_ROW_BYTES))[:-1] // target_bytes
    )
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def to_list_array(
    values: np.ndarray, offsets: np.ndarray | None = None
) -> pa.ListArray:
    """Build an Arrow list array from the rows of a matrix, or from flat values and offsets."""
    if offsets is None:
        offsets = np.arange(len(values) + 1) * values.shape[1]
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.ravel())


def map_texts(
    df: DataFrame, transform: Callable[[pa.RecordBatch], Sequence], output_ddl: str
) -> DataFrame:
    """Replace ``text`` with the ``output_ddl`` columns that ``transform`` computes per slice."""
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(output_ddl)])
    column_names = schema.names

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[row_slice] for row_slice in iter_text_slices(batch["text"])
            ):
                yield pa.record_batch(
                    [*chunk.drop_columns("text").columns, *transform(chunk)],
                    column_names,
                )

    return df.mapInArrow(transform_batches, schema)
