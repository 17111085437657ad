"""Document fingerprinting with one-permutation MinHash.

Each shingle is hashed once into one of a fixed number of bins, and each bin keeps its minimum
hash (Li, Owen and Zhang, 2012). Empty bins are filled by optimal densification (Shrivastava,
2017), and only the low bits of each bin are stored. Fingerprinting needs no shuffle, and a
fingerprint depends only on its text, so fingerprints are comparable across runs.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    col,
    conv,
    greatest,
    lit,
    sequence,
    shiftright,
    substring,
    when,
)

from assaymill.llm.hashing import (
    GOLDEN_RATIO,
    RaggedArray,
    splitmix64,
    build_shingle_sets,
    iter_text_slices,
)
from assaymill.llm.low_bits import corrected_similarity, field_lsb_mask, pack_low_bits
from assaymill.llm.text import text_or_empty

EMPTY_BIN = np.iinfo(np.uint64).max
PROBE_BATCH_SIZE = 1 << 16
# Eight hexadecimal digits are compared at a time, since they always fit a signed long.
DIGITS = 8


@dataclass(frozen=True)
class FingerprintConfig:
    """Fingerprint parameters. The defaults give 128 bytes and a standard error of at most 0.034.

    Attributes:
        bins: Number of MinHash bins per fingerprint.
        bits: Number of low bits stored per bin. Must divide 32.
        shingle_words: Number of words per shingle.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5


def compute_bin_minima(shingle_sets: RaggedArray, num_bins: int) -> np.ndarray:
    """Return the minimum hash per text and bin, or ``EMPTY_BIN`` if the bin is empty."""
    minima = np.full(len(shingle_sets.sizes) * num_bins, EMPTY_BIN)
    bin_indices = (shingle_sets.values >> np.uint64(32)) * np.uint64(
        num_bins
    ) >> np.uint64(32)
    np.minimum.at(
        minima,
        shingle_sets.owners * num_bins + bin_indices.view(np.int64),
        shingle_sets.values,
    )
    return minima.reshape(-1, num_bins)


def densify(minima: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in its random probe sequence.

    All texts use the same probe sequences, so densified bins have the same collision probability
    as other bins. Rows with only empty bins are left unchanged.
    """
    num_bins = minima.shape[1]
    filled = minima != EMPTY_BIN
    dense = minima.copy()
    rows, columns = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    num_attempts = 0
    while len(rows):
        attempts = np.arange(
            num_attempts,
            num_attempts + np.clip(PROBE_BATCH_SIZE // len(rows), 1, num_bins),
        )
        seeds = (np.arange(1, num_bins + 1)[:, None] + attempts * num_bins).view(
            np.uint64
        )
        probed_bins = (splitmix64(seeds * GOLDEN_RATIO) % np.uint64(num_bins)).view(
            np.int64
        )[columns]
        hits = filled[rows[:, None], probed_bins]
        found = hits.any(axis=1)
        source_bins = probed_bins[found, hits[found].argmax(axis=1)]
        dense[rows[found], columns[found]] = minima[rows[found], source_bins]
        rows = rows[~found]
        columns = columns[~found]
        num_attempts = num_attempts + len(attempts)
    return dense


def fingerprint(
    text: Column, config: FingerprintConfig = FingerprintConfig()
) -> Column:
    """Return a text's hex-encoded fingerprint. Nulls and texts with no words share one value."""

    def fingerprint_slice(texts: pa.Array) -> list[str]:
        minima = densify(
            compute_bin_minima(
                build_shingle_sets(texts, config.shingle_words), config.bins
            )
        )
        # Salt by bin index so bins densified from the same minimum get independent low bits.
        salted = splitmix64(
            minima + np.arange(config.bins, dtype=np.uint64) * GOLDEN_RATIO
        )
        return [
            row.tobytes().hex()
            for row in pack_low_bits(salted, config.bits).astype(">i8")
        ]

    @arrow_udf("string")
    def one_permutation_minhash(texts: pa.Array) -> pa.Array:
        fingerprints = [
            fp
            for row_slice in iter_text_slices(texts)
            for fp in fingerprint_slice(texts[row_slice])
        ]
        return pa.array(fingerprints, pa.string())

    return one_permutation_minhash(text)


def estimate_jaccard(
    left: Column, right: Column, config: FingerprintConfig = FingerprintConfig()
) -> Column:
    """Estimate Jaccard similarity in [0, 1] from two fingerprints; null if either is null."""

    def count_mismatched_bins(position: Column) -> Column:
        left_chunk, right_chunk = (
            conv(substring(fp, position, DIGITS), 16, 10).cast("long")
            for fp in (left, right)
        )
        diff_bits = left_chunk.bitwiseXOR(right_chunk)
        shifted = (shiftright(diff_bits, shift) for shift in range(config.bits))
        folded = reduce(lambda acc, x: acc.bitwiseOR(x), shifted)
        return bit_count(folded.bitwiseAND(field_lsb_mask(config.bits)))

    positions = sequence(lit(1), lit(config.bins * config.bits // 4), lit(DIGITS))
    mismatches = aggregate(
        positions, lit(0), lambda acc, pos: acc + count_mismatched_bins(pos)
    )
    estimate = corrected_similarity(1 - mismatches / config.bins, config.bits)
    return when(left.isNotNull() & right.isNotNull(), greatest(estimate, lit(0.0)))


def fingerprint_documents(
    documents: DataFrame, config: FingerprintConfig = FingerprintConfig()
) -> DataFrame:
    """Return ``(doc_id, text, fingerprint)`` per row, regardless of ID. Null text becomes ''."""
    texts_df = documents.select("doc_id", text_or_empty().alias("text"))
    return texts_df.withColumn("fingerprint", fingerprint(col("text"), config))
