"""Licence notice detection using an exact set-containment join of text blocks with templates.

A block matches a template if it contains a given fraction of the template's distinct tokens. The
join uses the prefix, length and positional filters of Xiao et al. (2008). With tokens ordered by
ascending frequency across all blocks, a match must share a token within a short prefix of both
sides, have enough tokens, and have enough of them left after the first shared one. None of the
filters produces false negatives.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    explode,
    expr,
    flatten,
    get,
    inline,
    inline_outer,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from assaymill.functions.reuse import evaluate_once
from assaymill.llm.notices import PHRASES, TEMPLATES
from assaymill.llm.text import lower_ascii, row_key, text_or_empty, words
from assaymill.operators.joins import lookup_join
from assaymill.sources.scratch import materialize

# A token in lowercased text: a run of digits, lowercase letters and non-ASCII characters.
TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A block ends with a line that ends a sentence, or at a blank line, so wrapped notices stay intact.
BLOCK_END_PATTERN = r"[.!?\n][\x20\t\r]*+\n"


def _distinct_labels(labels: Column) -> Column:
    return array_sort(array_distinct(labels))


def _find_phrase_positions(tokens: Column, phrases: Mapping[str, str]) -> Column:
    """Return ``(start, label)`` for each occurrence of a phrase as consecutive tokens."""

    def find_occurrences(phrase: list[str], label: str) -> Column:
        def matches_at(start: Column) -> Column:
            is_match = get(tokens, start) == phrase[0]
            for offset, word in enumerate(phrase[1:], start=1):
                is_match &= get(tokens, start + offset) == word
            return is_match

        positions = sequence(lit(0), size(tokens) - 1)
        starts = when(
            array_contains(tokens, phrase[-1]), F.filter(positions, matches_at)
        )
        return transform(
            starts.otherwise(array()),
            lambda start: struct(
                start.cast("long").alias("start"), lit(label).alias("label")
            ),
        )

    return concat(
        *(find_occurrences(phrase.split(), label) for phrase, label in phrases.items())
    )


def _build_template_token_sets(
    documents: DataFrame, templates: Sequence[tuple[str, str]], min_percent: int
) -> DataFrame:
    """Return ``(template, label, tokens, needed)`` rows; ``needed`` is the minimum overlap."""
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    template_array = array(*(lit(list(template)) for template in templates))
    template_rows = documents.sparkSession.range(0, 1, 1, 1).select(
        posexplode(template_array)
    )
    tokens = array_distinct(words(lower_ascii(col("col")[1]), TOKEN_PATTERN))
    template_sets = template_rows.select(
        col("pos").alias("template"),
        col("col")[0].alias("label"),
        tokens.alias("tokens"),
    )
    min_overlap = expr(f"int((size(tokens) * {min_percent} + 99) div 100)")
    return template_sets.withColumn("needed", min_overlap).filter("needed > 0")


def _parse_documents(
    documents: DataFrame, template_sets: DataFrame, phrases: Mapping[str, str]
) -> DataFrame:
    """Tokenize the texts in one scan, materializing only block tokens found in some template."""
    vocabulary = sorted(
        {token for row in template_sets.collect() for token in row.tokens}
    )
    blocks = transform(
        split(lower_ascii(text_or_empty()), BLOCK_END_PATTERN),
        lambda b: words(b, TOKEN_PATTERN),
    )

    def summarise(token_blocks: Column) -> Column:
        filtered_blocks = transform(
            token_blocks,
            lambda block: array_distinct(F.filter(block, lambda w: w.isin(vocabulary))),
        )
        return evaluate_once(
            flatten(token_blocks),
            lambda tokens: struct(
                size(tokens).cast("long").alias("n_words"),
                _find_phrase_positions(tokens, phrases).alias("places"),
                filtered_blocks.alias("blocks"),
            ),
        )

    summary = inline_outer(transform(array(blocks), summarise))
    return materialize(
        documents.select("doc_id", row_key("text").alias("key"), summary)
    )


def _tokens_to_ranks(
    token_sets: DataFrame, token_ranks: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Replace each row's ``tokens`` with their sorted ``ranks``, deduplicating identical rows."""
    return (
        token_sets.select(*key_cols, explode("tokens").alias("token"))
        .join(broadcast(token_ranks), "token")
        .groupBy(*key_cols)
        .agg(sort_array(collect_set("rank")).alias("ranks"))
    )


def _rank_tokens_by_frequency(blocks: DataFrame, template_sets: DataFrame) -> DataFrame:
    """Rank template tokens by the number of blocks that contain them, rarest first."""
    token_sets = blocks.select("tokens").unionByName(template_sets.select("tokens"))
    counts = (
        token_sets.select(explode("tokens").alias("token")).groupBy("token").count()
    )
    sorted_tokens = sort_array(collect_list(struct("count", "token")))["token"].alias(
        "tokens"
    )
    return materialize(
        counts.agg(sorted_tokens).select(posexplode("tokens").alias("rank", "token"))
    )


def _join_blocks_to_templates(parsed: DataFrame, template_sets: DataFrame) -> DataFrame:
    """Return all block matches. Broadcast and collected data is bounded by the templates' size."""
    blocks = parsed.select(
        "doc_id", "key", posexplode("blocks").alias("block", "tokens")
    )
    token_ranks = _rank_tokens_by_frequency(blocks, template_sets)
    prefix_index = materialize(
        _tokens_to_ranks(template_sets, token_ranks, ["template", "label", "needed"])
        .selectExpr(
            "*", "posexplode(slice(ranks, 1, size(ranks) - needed + 1)) AS (i, rank)"
        )
        .withColumnRenamed("ranks", "wanted")
        .join(broadcast(token_ranks), "rank")
    )
    prefix_tokens, min_overlap = prefix_index.agg(
        collect_set("token"), F.min("needed")
    ).first()

    # Most blocks contain no token from any template's prefix, so filter them out before ranking.
    candidate_blocks = blocks.filter(
        exists("tokens", lambda token: token.isin(prefix_tokens))
    )
    candidate_blocks = candidate_blocks.filter(size("tokens") >= min_overlap)
    prefix = F.slice("ranks", 1, size("ranks") - min_overlap + 1)
    candidate_pairs = (
        _tokens_to_ranks(candidate_blocks, token_ranks, ["doc_id", "key", "block"])
        .select("*", posexplode(prefix).alias("j", "rank"))
        .join(broadcast(prefix_index), "rank")
        .filter("size(ranks) >= needed")
        .filter("least(size(wanted) - i, size(ranks) - j) >= needed")
        .filter("NOT arrays_overlap(slice(wanted, 1, i), slice(ranks, 1, j))")
    )
    return (
        candidate_pairs.withColumn("shared", array_intersect("wanted", "ranks"))
        .filter("size(shared) >= needed")
        .withColumn("containment", size("shared") / size("wanted"))
        .select("doc_id", "key", "block", "template", "label", "containment", "shared")
    )


def match_templates(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_percent: int = 90,
) -> DataFrame:
    """Find blocks containing at least ``min_percent`` of a ``(label, text)`` template's tokens.

    Returns ``doc_id``, the zero-based ``block`` and ``template`` indices, the template's ``label``
    and the ``containment``. Matches from duplicate rows are returned once. Templates with no
    tokens never match.
    """
    template_sets = _build_template_token_sets(documents, templates, min_percent)
    return _join_blocks_to_templates(
        _parse_documents(documents, template_sets, PHRASES), template_sets
    ).drop("key", "shared")


def _drop_subsumed_matches(matches: Column) -> Column:
    """Drop matches whose shared tokens are all covered by a stronger match in the same block.

    For example, "CC BY-NC 4.0" contains all of "CC BY 4.0", but states only the first licence.
    """

    def match_strength(match: Column) -> Column:
        return struct(
            size(match["shared"]).alias("words"), match["containment"].alias("share")
        )

    def is_subsumed(match: Column) -> Column:
        return exists(
            matches,
            lambda other: (match_strength(other) > match_strength(match))
            & (size(array_except(match["shared"], other["shared"])) == 0),
        )

    return F.filter(matches, lambda match: ~is_subsumed(match))


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_percent: int = 90,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Label each document with the licences that it names or whose notices it contains.

    Returns:
        One row per input row, including duplicates and null ids: ``doc_id``, ``n_words``,
        ``places`` (the ``(start, label)`` of each phrase occurrence, with zero-based token
        offsets), the sorted ``phrase_labels``, the sorted ``labels`` of phrases and matched
        templates, and ``score`` (the highest containment of any match, or 0). Null or empty text
        yields empty arrays.
    """
    template_sets = _build_template_token_sets(documents, templates, min_percent)
    parsed = _parse_documents(documents, template_sets, phrases)
    template_matches = (
        _join_blocks_to_templates(parsed, template_sets)
        .groupBy("key", "block")
        .agg(collect_list(struct("label", "containment", "shared")).alias("matches"))
        .select("key", inline(_drop_subsumed_matches(col("matches"))))
        .groupBy("key")
        .agg(collect_set("label").alias("matched"), F.max("containment").alias("best"))
    )
    phrase_labels = col("places.label")
    return lookup_join(parsed, template_matches, ["key"], "left").select(
        "doc_id",
        "n_words",
        array_sort("places").alias("places"),
        _distinct_labels(phrase_labels).alias("phrase_labels"),
        _distinct_labels(concat(phrase_labels, coalesce("matched", array()))).alias(
            "labels"
        ),
        coalesce("best", lit(0.0)).alias("score"),
    )
