"""All credentials in this module are fake test values."""

import re
from hashlib import sha256

import pytest

from assaymill.llm.queries import secret_findings
from assaymill.llm.secrets import (
    BASE_RULES,
    LEDGER_TABLE,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    document,
    documents,
    documents_from_texts,
    sample_rows,
)
from tests.support import to_multiset, create_df

SECRET_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "EXAMPLE0" * 2


def base_spans(text) -> list[tuple]:
    text = text or ""
    matches = [
        ("assign", m)
        for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(((kind, *m.span()) for kind, m in matches), key=lambda span: span[1])


def spans_by_path(findings_df) -> list[tuple]:
    return [(*row.path, *map(tuple, row.spans)) for row in findings_df.collect()]


def test_base_rule_spans_match_python_regex_reference(spark, native, no_broadcasts):
    texts = [
        f"🎁é Token = '{HEX}' and {ACCESS}{ACCESS} {HEX[:31]} {ACCESS[:15]} {ACCESS[:16]}",
        "token=secret: hidden-by-the-short-match, APIKEY:12345678 api_key=1234567",
        "toKen=12345678 paſsword=12345678 token\t=12345678",
        f'passwd":"{HEX}\n' * 5000,
    ]
    rows = EDGE_CASE_ROWS + [document(20, text) for text in texts]
    findings_df = find_secrets(documents(spark, rows), rules=BASE_RULES)
    assert to_multiset(spans_by_path(findings_df)) == to_multiset(
        (row[0], *base_spans(row[1])) for row in rows
    )


def test_extended_rules_detect_additional_secret_kinds(spark):
    samples = {
        "private_key": "-----BEGIN EC PRIVATE KEY-----\nbWFkZSB1cA==\n-----END EC PRIVATE KEY-----",
        "github": "ghp_" + "X" * 36,
        "slack": "xoxb-made-up-for-tests",
        "stripe": "sk_live_" + "X" * 16,
        "google": "AIza" + "X" * 35,
        "jwt": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
        "bearer": "Bearer " + "X" * 20,
        "url_login": "://nobody:made-up@",
    }
    findings_df = find_secrets(
        documents_from_texts(spark, [f"see {text} here" for text in samples.values()])
    )
    expected = [
        (n, (kind, 4, 4 + len(text))) for n, (kind, text) in enumerate(samples.items())
    ]
    assert sorted(spans_by_path(findings_df)) == expected


def test_incremental_scan_processes_only_new_blob_rule_pairs(spark, store):
    def scan(rows, rules):
        existing_partitions = set(store.partitions(LEDGER_TABLE))
        versions_df = create_df(spark, rows, "file string, commit int, text string")
        findings = spans_by_path(
            find_secrets(versions_df, ["file", "commit"], store, rules)
        )
        new_ledger_rows = store.read(
            LEDGER_TABLE, set(store.partitions(LEDGER_TABLE)) - existing_partitions
        ).collect()
        return sorted(findings), sorted(len(row.rules) for row in new_ledger_rows)

    pin_rule = SecretRule("pin", r"pin \d{4}")
    access_rule = BASE_RULES[1]
    history = [("a", 1, ACCESS), ("a", 2, "clean"), ("copy", 2, ACCESS)]
    expected = [("a", 1, ("access", 0, 20)), ("a", 2), ("copy", 2, ("access", 0, 20))]
    assert scan(history, [access_rule, pin_rule]) == (expected, [2, 2])
    assert scan(history, [access_rule, pin_rule]) == (expected, [])

    history += [("d", 3, "pin 123456"), ("e", 3, ACCESS)]
    cached_finding = ("e", 3, ("access", 0, 20))
    assert scan(history, [access_rule, pin_rule]) == (
        [*expected, ("d", 3, ("pin", 0, 8)), cached_finding],
        [2],
    )
    edited_rule = SecretRule("pin", r"pin \d+")
    assert scan(history, [access_rule, edited_rule]) == (
        [*expected, ("d", 3, ("pin", 0, 10)), cached_finding],
        [1, 1, 1],
    )


@pytest.mark.parametrize("length_column", [None, "n_chars"])
def test_redaction_merges_overlapping_spans_and_preserves_other_data(
    spark, length_column
):
    redactions = {
        f"🎁 token={HEX}.x, é {ACCESS}": "🎁 [REDACTED], é [REDACTED]",
        f"{HEX}{ACCESS} end": "[REDACTED] end",
        f"{HEX} " * 5000: "[REDACTED] " * 5000,
    }
    input_rows = [document(20, text) for text in redactions]
    expected_rows = [
        (*document(20, redacted)[:-1], len(redacted if length_column else original))
        for original, redacted in redactions.items()
    ]
    result_df = redact_secrets(
        documents(spark, EDGE_CASE_ROWS + input_rows), length_column=length_column
    )
    assert to_multiset(result_df) == to_multiset(
        documents(spark, EDGE_CASE_ROWS + expected_rows)
    )


def test_sample_corpus_findings_match_python_regex_reference(spark, data_dir):
    def summarize_findings(doc_id, text, *_):
        spans = base_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == rule.kind for span in spans) for rule in BASE_RULES)
        return (
            doc_id,
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    expected = [summarize_findings(*row) for row in sample_rows(data_dir / "sf0.01")]
    assert to_multiset(secret_findings(spark, str(data_dir / "sf0.01"))) == to_multiset(
        expected
    )
