"""Near-duplicate detection with b-bit MinHash (Li and Koenig, 2010).

Texts with identical shingle sets are deduplicated into one *node*. Nodes that match in a band of
their MinHash values share an LSH *bucket* and are candidates. Candidate pairs are filtered by the
similarity estimated from their packed signatures, and linked only after an exact Jaccard check.

Candidate pairs are never materialized. Nodes with overlapping buckets form a *neighbourhood*, which
is partitioned into *blocks* of bounded size. A task compares a *tile* of one or two blocks:

1. Each block is compared internally and with its neighbourhood's most central node. This resolves
   typical clusters, and connects most of a very large one, with a single shuffle of their texts.
2. Two blocks are compared only if they still have candidates not yet compared or connected.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnotnull,
    max_by,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from assaymill.llm.hashing import (
    GOLDEN_RATIO,
    to_list_array,
    combine_hashes,
    map_texts,
    splitmix64,
    build_shingle_sets,
)
from assaymill.llm.low_bits import (
    corrected_similarity,
    pack_low_bits,
    matching_field_fraction,
)
from assaymill.llm.repeats import get_max_count, repeat_rows
from assaymill.llm.text import to_keyed_rows, row_key, text_or_empty
from assaymill.operators.components import connected_components
from assaymill.operators.joins import lookup_join
from assaymill.sources.scratch import materialize

# When sizing blocks, a text counts as one member per this many shingles, rounded up.
SHINGLES_PER_MEMBER = 10_000


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate is about 1 in 300,000 for a pair exactly at the
    threshold, and about 1 in 200 million at a similarity of 0.8.

    Attributes:
        min_percent: Minimum Jaccard similarity for linking two texts, in percent.
        shingle_words: Words per shingle.
        hashes: MinHash values per signature.
        bits: Low bits kept from each MinHash value; must divide 64.
        bands: LSH bands, and therefore buckets, per text.
        band_rows: MinHash values per band.
        margin: How many standard errors an estimate may fall below the threshold and still get an
            exact comparison.
        block_sizes: Average texts per block in steps 1 and 2. Affects performance, never the
            result: small blocks balance the load, and large ones need fewer block comparisons.
    """

    min_percent: int = 75
    shingle_words: int = 5
    hashes: int = 240
    bits: int = 4
    bands: int = 48
    band_rows: int = 5
    margin: float = 5.0
    block_sizes: tuple[int, int] = (48, 128)

    def __post_init__(self) -> None:
        if self.bands * self.band_rows > self.hashes:
            raise ValueError("the bands need more minima than a signature has")

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity at which a candidate pair gets an exact comparison."""
        threshold = self.min_percent / 100
        collision_prob = 2.0**-self.bits
        match_rate = collision_prob + (1 - collision_prob) * threshold
        std_error = math.sqrt(match_rate * (1 - match_rate) / self.hashes) / (
            1 - collision_prob
        )
        return threshold - self.margin * std_error


def _compute_signature_batch(settings: MinHashConfig, rows: pa.RecordBatch) -> list:
    shingles = build_shingle_sets(rows["text"], settings.shingle_words)
    values = shingles.values.astype(np.uint32)
    non_empty = shingles.sizes > 0
    starts = shingles.bounds[:-1][non_empty]
    # Multiplying by an odd number permutes the 32-bit integers.
    seeds = splitmix64(
        np.arange(1, settings.hashes + 1, dtype=np.uint64) * GOLDEN_RATIO
    )
    minhashes = np.zeros((len(rows), settings.hashes), np.uint64)
    minhashes[non_empty] = np.column_stack(
        [
            np.minimum.reduceat(values * factor, starts)
            for factor in seeds.astype(np.uint32) | 1
        ]
    )
    bands = minhashes[:, : settings.bands * settings.band_rows].reshape(
        -1, settings.band_rows
    )
    buckets = combine_hashes(bands.T, len(bands)).reshape(len(rows), -1)
    return [
        shingles.sizes,
        shingles.sums(shingles.values).view(np.int64),
        shingles.sums(splitmix64(shingles.values)).view(np.int64),
        to_list_array(buckets.view(np.int64)),
        to_list_array(pack_low_bits(splitmix64(minhashes), settings.bits)),
    ]


def compute_minhash_signatures(
    documents: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Compute each document's shingle count, 128-bit set digest, LSH buckets and signature."""
    texts = documents.select(
        "doc_id", row_key("text").alias("key"), text_or_empty().alias("text")
    )
    schema = "n_shingles long, digest_a long, digest_b long, buckets array<long>, signature array<long>"
    return map_texts(texts, partial(_compute_signature_batch, settings), schema)


def _merge_tile_components(settings: MinHashConfig, tile: pa.Table) -> np.ndarray:
    """Merge the ``group`` labels of verified near duplicates in a tile, keeping the smallest.

    Rows that are already connected are skipped, so n near duplicates take about n comparisons.
    """
    buckets, signatures = (
        tile[name].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        for name in ("buckets", "signature")
    )
    shingles = build_shingle_sets(tile["text"].combine_chunks(), settings.shingle_words)
    sets = np.split(shingles.values, shingles.bounds[1:-1])
    groups = tile["group"].to_numpy().copy()
    for row in range(1, len(tile)):
        candidates = np.flatnonzero(groups[:row] != groups[row])
        candidates = candidates[(buckets[candidates] == buckets[row]).any(axis=1)]
        match_rate = matching_field_fraction(
            signatures[candidates], signatures[row], settings.bits
        )
        estimates = corrected_similarity(match_rate, settings.bits)
        num_to_verify = np.count_nonzero(estimates >= settings.least_estimate)
        for other in candidates[np.argsort(-estimates)[:num_to_verify]]:
            if groups[other] == groups[row]:
                continue
            overlap = len(np.intersect1d(sets[row], sets[other], assume_unique=True))
            if 100 * overlap >= settings.min_percent * (
                len(sets[row]) + len(sets[other]) - overlap
            ):
                min_group, max_group = sorted((groups[row], groups[other]))
                groups[groups == max_group] = min_group
    return groups


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``(bucket, node, crowd)`` rows for buckets whose size, ``crowd``, is at least two."""
    memberships = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = (
        memberships.groupBy("bucket").agg(count("*").alias("crowd")).filter("crowd > 1")
    )
    return lookup_join(memberships, bucket_sizes, ["bucket"])


def _assign_neighbourhoods(memberships: DataFrame) -> DataFrame:
    """Use the largest bucket within two hops of each node as its neighbourhood id."""
    largest_bucket = F.max(struct("crowd", "bucket")).over(Window.partitionBy("node"))
    largest_adjacent = memberships.select("bucket", largest_bucket.alias("largest"))
    largest_adjacent = largest_adjacent.groupBy("bucket").agg(
        F.max("largest").alias("largest")
    )
    return (
        lookup_join(memberships, largest_adjacent, ["bucket"])
        .groupBy("node")
        .agg(
            F.max("largest").bucket.alias("neighbourhood"),
            F.sum("crowd").alias("centrality"),
        )
    )


def _slices(block_size: int) -> Column:
    """Return an aggregate expression for the number of blocks a group of nodes needs."""
    weighted_count = F.sum(ceil(col("n_shingles") / SHINGLES_PER_MEMBER))
    return ceil(weighted_count / block_size).alias("slices")


def _node_slice_index() -> Column:
    return pmod(xxhash64("node"), col("slices"))


def _cluster_within_blocks(candidates: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Cluster each block (step 1). Nodes connected to the central node use its id as ``group``."""
    centre = F.max(struct("centrality", "node")).node.alias("centre")
    block_plans = candidates.groupBy("neighbourhood").agg(
        _slices(settings.block_sizes[0]), centre
    )
    block_plans = materialize(block_plans)
    with_plans = lookup_join(candidates, block_plans, ["neighbourhood"])
    is_centre = col("node") == col("centre")
    num_replicas = when(is_centre, col("slices")).otherwise(1)
    replicated_nodes = (
        repeat_rows(
            with_plans, num_replicas, get_max_count(block_plans, "slices"), "node"
        )
        .withColumn(
            "slice", when(is_centre, col("repeat")).otherwise(_node_slice_index())
        )
        .withColumn("group", col("node"))
        .withColumn("first_block", xxhash64("neighbourhood", "slice"))
        .withColumn("at_home", col("slice") == _node_slice_index())
    )

    def cluster_tile(tile: pa.Table) -> pa.Table:
        groups = _merge_tile_components(settings, tile)
        centres = tile["centre"].to_numpy()
        in_centre_group = groups == groups[tile["node"].to_numpy() == centres]
        return (
            tile.select(["node", "n_shingles", "neighbourhood", "first_block"])
            .append_column("central", pa.array(in_centre_group))
            .append_column(
                "group", pa.array(np.where(in_centre_group, centres, groups))
            )
            .filter(tile["at_home"])
        )

    schema = (
        "node long, n_shingles long, neighbourhood long, first_block long,"
        " central boolean, group long"
    )
    return replicated_nodes.groupBy("neighbourhood", "slice").applyInArrow(
        cluster_tile, schema
    )


def _reassign_blocks(clustered_nodes: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Assign new blocks that separate each neighbourhood's central group from its other nodes."""
    partition_cols = ["neighbourhood", "central"]
    block_plans = clustered_nodes.groupBy(*partition_cols).agg(
        _slices(settings.block_sizes[1])
    )
    with_plans = lookup_join(clustered_nodes, block_plans, partition_cols)
    block_id = xxhash64(*partition_cols, _node_slice_index())
    return with_plans.select("node", "group", "first_block", block_id.alias("block"))


def _find_pending_tiles(memberships: DataFrame, node_blocks: DataFrame) -> DataFrame:
    """Return the block pairs still to compare, with their unresolved ``open_buckets``."""

    def unique_or_null(name: str) -> Column:
        return when(F.min(name) == F.max(name), F.min(name)).alias(name)

    bucket_blocks = materialize(
        memberships.join(node_blocks, "node")
        .groupBy("bucket", "block")
        .agg(
            count("*").alias("n"),
            unique_or_null("group"),
            unique_or_null("first_block"),
        )
    )
    # Entries in a bucket's dominant group are already connected, so the self-join never pairs them.
    dominant_group = max_by("group", when(isnotnull("group"), col("n"))).alias("leader")
    bucket_blocks = lookup_join(
        bucket_blocks, bucket_blocks.groupBy("bucket").agg(dominant_group), ["bucket"]
    )
    bucket_blocks = materialize(
        bucket_blocks.withColumn("leads", expr("(group = leader) IS TRUE"))
    )
    block_pairs = (
        bucket_blocks.filter("NOT leads")
        .alias("a")
        .join(bucket_blocks.alias("b"), "bucket")
        .filter("b.leads OR a.block <= b.block")
        .filter("(a.group = b.group OR a.first_block = b.first_block) IS NOT TRUE")
    )
    tile = expr("array_distinct(sort_array(array(a.block, b.block))) AS tile")
    return block_pairs.groupBy(tile).agg(collect_set("bucket").alias("open_buckets"))


def _link_across_blocks(
    texts: DataFrame, tiles: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Compare block pairs (step 2), returning ``(group, joined)`` edges between step 1 groups."""

    def find_edges(tile: pa.Table) -> pa.Table:
        edges = np.unique(
            [tile["group"].to_numpy(), _merge_tile_components(settings, tile)], axis=1
        )
        return pa.table(list(edges[:, edges[0] != edges[1]]), ["group", "joined"])

    return (
        texts.join(tiles.withColumn("block", explode("tile")), "block")
        .filter(arrays_overlap("buckets", "open_buckets"))
        .select("tile", "group", "buckets", "signature", "text")
        .groupBy("tile")
        .applyInArrow(find_edges, "group long, joined long")
    )


def _group_nodes(
    documents: DataFrame, nodes: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Return ``(node, group)`` rows for nodes with candidates; connected nodes share a group."""
    memberships = materialize(_find_shared_buckets(nodes))
    candidate_nodes = nodes.select("node", "key", "n_shingles", "buckets", "signature")
    candidate_nodes = candidate_nodes.join(_assign_neighbourhoods(memberships), "node")
    texts = documents.select(
        row_key("text").alias("key"), text_or_empty().alias("text")
    )
    candidates = materialize(
        texts.dropDuplicates(["key"]).join(candidate_nodes, "key").drop("key")
    )

    node_blocks = materialize(
        _reassign_blocks(
            materialize(_cluster_within_blocks(candidates, settings)), settings
        )
    )
    tiles = materialize(_find_pending_tiles(memberships, node_blocks))
    edges = _link_across_blocks(candidates.join(node_blocks, "node"), tiles, settings)
    components = connected_components(edges, "group", "joined").withColumnRenamed(
        "node", "group"
    )
    with_components = lookup_join(node_blocks, components, ["group"], "left")
    return with_components.select("node", coalesce("component", "group").alias("group"))


def find_near_duplicates(
    documents: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Group documents into connected components by the Jaccard similarity of their word shingles.

    Returns:
        One row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its
        group), ``kept`` (whether that equals ``doc_id``) and the row's ``key``. Text that is null
        or has no words is never linked. Duplicate rows get identical results. A row with a null id
        is kept only if no row in its group has an id.
    """
    signatures = materialize(compute_minhash_signatures(documents, settings))
    digest_cols = ["digest_a", "digest_b", "n_shingles"]
    # Node ids are nondeterministic, but stable once materialized.
    nodes = materialize(
        signatures.filter("n_shingles > 0")
        .groupBy(*digest_cols)
        .agg(
            F.min("doc_id").alias("first_id"),
            *(any_value(name).alias(name) for name in ("key", "buckets", "signature")),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    node_groups = materialize(
        nodes.select("node", "first_id", *digest_cols)
        .join(_group_nodes(documents, nodes, settings), "node", "left")
        .select("first_id", *digest_cols, coalesce("group", "node").alias("group"))
    )
    min_ids = node_groups.groupBy("group").agg(F.min("first_id").alias("least_id"))
    component_lookup = lookup_join(node_groups, min_ids, ["group"]).select(
        *digest_cols, "least_id"
    )
    component_id = coalesce("least_id", "doc_id")
    return lookup_join(signatures, component_lookup, digest_cols, "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
        "key",
    )


def drop_near_duplicates(
    documents: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all their columns.

    Rows with the same id and text are deduplicated.
    """
    retained_keys = (
        find_near_duplicates(documents, settings).filter("kept").select("key")
    )
    unique_docs = to_keyed_rows(documents, "text").dropDuplicates(["key"])
    return unique_docs.join(retained_keys.distinct(), "key", "left_semi").select(
        "row.*"
    )
