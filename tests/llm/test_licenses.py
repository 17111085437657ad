import random
import re

import pytest

from assaymill.llm.licenses import match_templates, scan_licenses
from assaymill.llm.notices import PHRASES
from assaymill.llm.queries import license_labels
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    document,
    documents,
    lower,
    documents_from_texts,
    sample_rows,
)
from tests.support import to_multiset


def tokenize(text) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def find_phrase_positions(text) -> list[tuple]:
    tokens = tokenize(text)
    return sorted(
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(tokens))
        if tokens[start : start + len(phrase.split())] == phrase.split()
    )


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_template_matching_agrees_with_brute_force(spark, percent, native):
    rng = random.Random(percent)

    def generate_phrase(min_words, max_words):
        weights = [1 / rank for rank in range(1, 31)]
        ranks = rng.choices(range(30), weights, k=rng.randint(min_words, max_words))
        return " ".join(f"t{rank}" for rank in ranks)

    templates = [(f"label{n % 7}", generate_phrase(4, 20)) for n in range(25)] + [
        ("wordless", "!")
    ]
    blocks = [[generate_phrase(1, 40) for _ in range(4)] for _ in range(100)]
    expected = [
        (
            doc_id,
            block_index,
            template_id,
            label,
            len(template_tokens & set(block.split())) / len(template_tokens),
        )
        for doc_id, doc_blocks in enumerate(blocks)
        for block_index, block in enumerate(doc_blocks)
        for template_id, (label, text) in enumerate(templates)
        if (template_tokens := set(tokenize(text)))
        and 100 * len(template_tokens & set(block.split()))
        >= percent * len(template_tokens)
    ]
    matches_df = match_templates(
        documents_from_texts(spark, map(".\n".join, blocks)), templates, percent
    )
    assert expected and to_multiset(matches_df) == to_multiset(expected)


def test_classifies_notices_across_line_wraps_but_ignores_scattered_words(spark):
    expected = {
        "Licensed under CC BY 4.0.": ["cc-by"],
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
        "# All rights\n# reserved; released under the MIT license": [
            "all-rights-reserved",
            "mit",
        ],
        "All of us.\nHave rights.\r\nSeats are\n\nreserved.": [],
        "Redistribution and use in source or binary form, with or without\n"
        "modification, are permitted provided that the following conditions are met:": [
            "bsd"
        ],
    }
    results = (
        scan_licenses(documents_from_texts(spark, expected)).orderBy("doc_id").collect()
    )
    assert [row.labels for row in results] == list(expected.values())
    assert [row.score for row in results] == [1, 1, 1, 0, 18 / 19]


def test_finds_phrase_positions_in_edge_case_rows(spark, no_broadcasts):
    texts = [
        "MIT.\nLicense_mit license MİT license; general-public-LICENSE",
        "license mit",
    ]
    rows = EDGE_CASE_ROWS + [
        document(None, text) for text in [*texts, "apache license " * 9000] * 2
    ]
    results = scan_licenses(documents(spark, rows)).collect()
    assert to_multiset(
        (row.doc_id, row.n_words, *map(tuple, row.places)) for row in results
    ) == to_multiset(
        (row[0], len(tokenize(row[1])), *find_phrase_positions(row[1])) for row in rows
    )


def test_sample_corpus_matches_reference_search(spark, data_dir):
    def build_expected_row(doc_id, text, *_):
        matches = find_phrase_positions(text)
        phrase_labels = {label for _, label in matches}
        template_labels = set(
            re.findall("cc-by-nc|all-rights-reserved", "-".join(tokenize(text)))
        )
        position_range = (matches[0][0], matches[-1][0]) if matches else (None, None)
        labels = (
            ",".join(sorted(label_set))
            for label_set in (phrase_labels, phrase_labels | template_labels)
        )
        return (doc_id, len(tokenize(text)), len(matches), *position_range, *labels)

    expected = [build_expected_row(*row) for row in sample_rows(data_dir / "sf0.01")]
    assert to_multiset(
        license_labels(spark, str(data_dir / "sf0.01")).drop("score")
    ) == to_multiset(expected)
