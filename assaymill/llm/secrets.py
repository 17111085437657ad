"""Incremental secret detection across all versions of a text corpus.

A *blob* is a distinct text, identified by its SHA-256. The *ledger* is a stored table that records
which rule versions have been run on each blob, along with their findings. A scan applies only the
missing rule versions to each blob, then joins the findings back to all paths.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    element_at,
    flatten,
    inline,
    inline_outer,
    lit,
    regexp_extract_all,
    rlike,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from assaymill.functions.reuse import evaluate_once
from assaymill.llm.running_totals import exclusive_running_total
from assaymill.llm.text import text_or_empty
from assaymill.operators.joins import lookup_join
from assaymill.session import fits_broadcast
from assaymill.sources.scratch import materialize
from assaymill.sources.store import TableStore

LEDGER_TABLE = "secret_ledger"
PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    Attributes:
        kind: The label reported in findings.
        pattern: A Java regular expression that must not match the empty string. Its leftmost,
            non-overlapping matches are the candidates, and a finding spans the whole match.
        group: The capture group that contains the secret itself.
        min_length: Minimum length of that group. Shorter candidates are dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An ID hashed from the rule's fields, so an edited rule is rerun on every blob."""
        return f"{self.kind}@{sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# The base rules plus the publicly documented formats of other common credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"AIza[\w-]{35}"),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"Bearer [\w.~+/-]{20,}=*"),
    SecretRule("url_login", r"://[^\s:/@]{1,100}+:[^\s/@]{3,100}+@"),
)


def _blob_hash() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("blob")


def _find_candidate_matches(rule: SecretRule) -> Column:
    """Return the length of each match and its preceding gap; null if not pending or no match."""
    pattern = lit(rule.pattern)
    segments = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )
    candidates = transform(
        segments,
        lambda segment, i: struct(
            lit(rule.version).alias("rule"),
            i.alias("number"),
            F.length(segment["gap"]).alias("gap"),
            F.length(segment["match"]).alias("length"),
            (F.length(segment["secret"]) >= rule.min_length).alias("passes"),
        ),
    )
    return when(
        array_contains("rules", rule.version) & rlike("text", pattern), candidates
    )


def _scan_blobs(pending_blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each ``(blob, text, rules)`` row with the rule versions it lists."""
    candidates = flatten(array_compact(array(*map(_find_candidate_matches, rules))))
    segment_length = col("gap") + col("length")
    with_offsets = pending_blobs.select(
        "blob", "rules", inline_outer(candidates)
    ).withColumn(
        "start",
        exclusive_running_total(segment_length, ["blob", "rule"], ["number"])
        + col("gap"),
    )
    finding = struct("rule", "start", (col("start") + col("length")).alias("end"))
    return with_offsets.groupBy("blob", "rules").agg(
        collect_list(when(col("passes"), finding)).alias("findings")
    )


def update_ledger(
    versions: DataFrame, store: TableStore, rules: Sequence[SecretRule] = RULES
) -> None:
    """Scan the (blob, rule version) pairs that are missing from the ledger in ``store``.

    Appends one ``(blob, rules, findings)`` row per scanned blob, including those with no findings.
    The append is atomic, so an interrupted scan can safely be rerun.
    """
    rule_versions = lit([rule.version for rule in rules])
    unscanned = (
        versions.select(_blob_hash()).distinct().withColumn("rules", rule_versions)
    )
    if store.exists(LEDGER_TABLE):
        applied_rules = flatten(collect_list("rules")).alias("run")
        scanned = store.read(LEDGER_TABLE).groupBy("blob").agg(applied_rules)
        missing_rules = array_except("rules", coalesce("run", array())).alias("rules")
        unscanned = (
            unscanned.join(scanned, "blob", "left")
            .select("blob", missing_rules)
            .filter("size(rules) > 0")
        )
    unscanned = materialize(unscanned)
    if store.exists(LEDGER_TABLE) and unscanned.isEmpty():
        return

    # Both branches shuffle the texts once, after each task has deduplicated its blobs locally.
    texts = versions.select(_blob_hash(), text_or_empty().alias("text"))
    if fits_broadcast(unscanned):
        pending_blobs = texts.join(broadcast(unscanned), "blob").dropDuplicates(
            ["blob"]
        )
    else:
        pending_blobs = texts.dropDuplicates(["blob"]).join(unscanned, "blob")
    store.append(LEDGER_TABLE, _scan_blobs(pending_blobs, rules))


def _with_spans(
    df: DataFrame, store: TableStore, rules: Sequence[SecretRule]
) -> DataFrame:
    """Add ``spans``, the ledger's findings for each row's ``blob`` under the current rules."""
    rank = array_position(lit([rule.version for rule in rules]), col("rule")).cast(
        "int"
    )
    kinds = lit([rule.kind for rule in rules])
    spans = transform(
        sort_array(collect_list(struct("start", "rank", "end"))),
        lambda span: struct(
            element_at(kinds, span["rank"]).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    findings = (
        store.read(LEDGER_TABLE)
        .select("blob", inline("findings"))
        .withColumn("rank", rank)
    )
    spans_by_blob = (
        findings.filter("rank > 0").groupBy("blob").agg(spans.alias("spans"))
    )
    joined = lookup_join(df, spans_by_blob, ["blob"], "left")
    return joined.withColumn("spans", coalesce("spans", array()))


def find_secrets(
    versions: DataFrame,
    path_columns: Sequence[str] = ("doc_id",),
    store: TableStore | None = None,
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Update the ledger and return the secrets found at each path.

    Args:
        versions: One row per historical version of a text, including ``path_columns``.
        path_columns: The columns that locate a version, such as repository, file and commit.
        store: Persists the ledger between runs. If omitted, every blob is scanned.
        rules: Rules to apply. Findings of other rule versions stay in the ledger, unreported.

    Returns:
        One row per input row, including duplicates and null paths, with ``path`` (a struct),
        ``blob`` and ``spans``. Spans are ``(kind, start, end)`` in code points, end exclusive,
        ordered by start and then by rule. The list is empty if the text is null or has no secrets.
    """
    store = store or TableStore.temporary(versions.sparkSession)
    update_ledger(versions, store, rules)
    blob_paths = versions.select(struct(*path_columns).alias("path"), _blob_hash())
    return _with_spans(blob_paths, store, rules).select("path", "blob", "spans")


def redact(text: Column, spans: Column, placeholder: str = PLACEHOLDER) -> Column:
    """Replace each group of overlapping or adjacent ``spans`` in ``text`` with one placeholder."""
    # With starts and ends sorted independently, a gap is exactly an end before the next start.
    gap_starts = array_prepend(sort_array(spans["end"]), lit(0).cast("long"))
    gap_ends = array_append(sort_array(spans["start"]), F.length(text).cast("long"))
    gaps = F.filter(
        arrays_zip(gap_starts.alias("low"), gap_ends.alias("high")),
        lambda gap, i: (gap["low"] < gap["high"]) | (i == 0) | (i == size(spans)),
    )

    def build_redacted_text(characters: Column) -> Column:
        def extract_gap_text(gap: Column) -> Column:
            gap_chars = transform(
                sequence(gap["low"], gap["high"] - 1), lambda i: characters[i]
            )
            return when(gap["low"] < gap["high"], array_join(gap_chars, "")).otherwise(
                ""
            )

        return array_join(transform(gaps, extract_gap_text), placeholder)

    return when(
        size(spans) > 0, evaluate_once(split(text, ""), build_redacted_text)
    ).otherwise(text)


def redact_secrets(
    documents: DataFrame,
    store: TableStore | None = None,
    rules: Sequence[SecretRule] = RULES,
    length_column: str | None = None,
) -> DataFrame:
    """Redact secrets in ``text``, preserving all rows and columns of ``documents``.

    Updates ``length_column``, if given, for redacted rows. Null and clean texts are unchanged.
    """
    store = store or TableStore.temporary(documents.sparkSession)
    update_ledger(documents, store, rules)
    df = _with_spans(
        documents.select(struct("*").alias("row"), _blob_hash()), store, rules
    )
    df = df.withColumn("redacted", redact(col("row.text"), col("spans")))
    redacted_row = col("row").withField("text", col("redacted"))
    if length_column:
        length = when(size("spans") > 0, F.length("redacted"))
        redacted_row = redacted_row.withField(
            length_column, length.otherwise(col("row")[length_column])
        )
    return df.select(redacted_row.alias("row")).select("row.*")
