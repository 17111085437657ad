"""Mixing sources to target weights by weighted sampling (Efraimidis and Spirakis, 2006)."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    row_number,
    shiftrightunsigned,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from assaymill.llm.repeats import get_max_count, repeat_rows
from assaymill.llm.running_totals import (
    get_shuffle_partitions,
    exclusive_running_total,
    with_exclusive_running_total,
)
from assaymill.llm.text import (
    WORD_PATTERN,
    count_matches,
    to_keyed_rows,
    row_key,
    text_or_empty,
)
from assaymill.operators.joins import lookup_join
from assaymill.sources.scratch import materialize

# Maps the source name column to a weight column, in a table with one row per source.
SourceWeights = Callable[[Column], Column]

MIN_QUALITY = 0.01
# Characters rare in prose: all but lowercase or caseless letters, whitespace, commas and periods.
NOISE_PATTERN = r"[^\p{Ll}\p{Lo}\p{M}\s,.]"


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> SourceWeights:
    """Assign weights by source name. A key of None matches the null source."""

    def get_weight(source: Column) -> Column:
        cases = (
            when(source.eqNullSafe(name), weight) for name, weight in weights.items()
        )
        return coalesce(*cases, lit(default))

    return get_weight


def cyclic_weights(weights: Sequence[float]) -> SourceWeights:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""

    def get_weight(source: Column) -> Column:
        source_index = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return lit(list(map(float, weights)))[source_index % len(weights)]

    return get_weight


def score_prose_quality(text: Column) -> Column:
    """Compute a cheap quality score: near 1 for prose, near 0 for all caps, markup and tables."""
    return F.pow(1 - try_divide(count_matches(text, NOISE_PATTERN), length(text)), 8)


def compute_source_targets(
    source_sizes: DataFrame,
    weights: SourceWeights,
    budget_share: float,
    max_epochs: int,
) -> DataFrame:
    """Add a ``target`` word count to ``source_sizes``, which has one row per source.

    Uses water-filling: a target is the source's weight times a common level, limited to its cap.
    Sources are ordered by the level at which they reach their cap. Each gives a candidate level by
    treating the earlier sources as capped and splitting the remaining budget by weight. The true
    level is the highest candidate, so the excess is redistributed without iterating.
    """
    weighted_sources = source_sizes.withColumns(
        {
            "weight": greatest(weights(col("source")).cast("double"), lit(0.0)),
            "cap": col("source_size") * max_epochs,
        }
    ).withColumn("fills_at", expr("coalesce(try_divide(cap, weight), double('inf'))"))
    global_window = Window.partitionBy()
    order_cols = ["fills_at", "source"]
    budget = F.sum("source_size").over(global_window) * float(budget_share)
    remaining_budget = budget - exclusive_running_total(col("cap"), [], order_cols)
    remaining_weight = F.sum("weight").over(global_window) - exclusive_running_total(
        col("weight"), [], order_cols
    )
    level = when(col("weight") > 0, try_divide(remaining_budget, remaining_weight))
    allocation = col("weight") * coalesce(F.max("level").over(global_window), lit(0.0))
    with_level = weighted_sources.withColumn("level", level)
    return with_level.select(
        *source_sizes.columns, least(allocation, col("cap")).alias("target")
    )


def plan_mix(
    documents: DataFrame,
    weights: SourceWeights,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to sample so that sources meet their word targets.

    Each source is first repeated for as many full epochs as fit its target. To fill the remainder,
    its documents are sorted by exponential keys divided by their quality, and sampled once more
    while their midpoint in the running word count is within the target. A source therefore misses
    its target by at most half a document.

    Args:
        documents: Rows with ``doc_id``, ``text`` and ``source``. Null is treated as its own source.
        weights: Relative source weights. Null and negative weights are treated as 0.
        budget_share: The word budget of the mix, as a fraction of the corpus word count.
        max_epochs: Maximum copies per document. Any budget a source cannot fill within this limit
            is redistributed to the others by weight.
        quality: Each document's sampling weight; defaults to ``score_prose_quality``. Values that
            are null, NaN or below ``MIN_QUALITY`` are treated as ``MIN_QUALITY``.
        seed: Sampling seed. Keys are hashes, so reruns and task retries are deterministic.

    Returns:
        One row per input row: ``doc_id``, ``size`` (0 for null text), ``source_size``,
        ``target``, ``taken``, ``copies``, ``source`` and the row's ``key``. Duplicate rows count
        separately, share a sampling key and are sampled consecutively. Ids may be null.
    """
    quality = (
        score_prose_quality(text_or_empty()) if quality is None else quality
    ).cast("double")
    source = col("source").cast("string")
    doc_stats = documents.select(
        "doc_id",
        row_key("text", "source").alias("key"),
        source.alias("source"),
        to_json(array(source)).alias("pool"),
        count_matches(text_or_empty(), WORD_PATTERN).alias("size"),
        greatest(nanvl(quality, lit(0.0)), lit(MIN_QUALITY)).alias("quality"),
    )
    uniform = (shiftrightunsigned(xxhash64("key", lit(seed)), 12) + 0.5) / 2**52
    # The log of the sampling key has a density of at most 1/e for any quality values, so
    # equal-width buckets (lanes) stay smaller than a shuffle partition even for the largest source.
    log_key = log(-log(uniform)) - log("quality")
    bucket = floor(col("log_key") * get_shuffle_partitions(documents.sparkSession))
    bucketed_docs = materialize(
        doc_stats.groupBy("doc_id", "key", "source", "pool", "size")
        .agg(count("*").alias("rows"), F.max("quality").alias("quality"))
        .withColumns({"log_key": log_key, "words": col("size") * col("rows")})
        .withColumn("lane", bucket)
    )

    bucket_totals = materialize(
        bucketed_docs.groupBy("source", "pool", "lane").agg(
            F.sum("words").alias("total")
        )
    )
    source_sizes = bucket_totals.groupBy("source", "pool").agg(
        F.sum("total").alias("source_size")
    )
    targets = materialize(
        compute_source_targets(source_sizes, weights, budget_share, max_epochs).drop(
            "source"
        )
    )
    with_offsets = with_exclusive_running_total(
        bucketed_docs, bucket_totals, "pool", ["log_key", "key"], col("words")
    )
    expanded_docs = repeat_rows(
        lookup_join(with_offsets, targets, ["pool"]),
        col("rows"),
        get_max_count(bucketed_docs, "rows"),
        "key",
    )

    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    midpoint = col("before") + (col("repeat") + 0.5) * col("size")
    copies = epochs + (epochs * col("source_size") + midpoint < col("target")).cast(
        "long"
    )
    return expanded_docs.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.alias("copies"),
        "source",
        "key",
    )


def mix_documents(documents: DataFrame, weights: SourceWeights, **options) -> DataFrame:
    """Return each row of ``documents``, with all columns, as many times as ``plan_mix`` samples it.

    Rows with the same id, text and source are treated as duplicates; one represents them all.
    """
    plan = plan_mix(documents, weights, **options).filter("copies > 0")
    copy_counts = materialize(plan.groupBy("key").agg(F.sum("copies").alias("copies")))
    sampled_docs = (
        to_keyed_rows(documents, "text", "source")
        .dropDuplicates(["key"])
        .join(copy_counts, "key")
    )
    repeated_docs = repeat_rows(
        sampled_docs, col("copies"), get_max_count(copy_counts, "copies"), "key"
    )
    return repeated_docs.select("row.*")
