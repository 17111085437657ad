"""Small test corpora and pure-Python reference text functions. All texts here are synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import create_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = {
    "en": "th ing er the wh ou ea sh ly ed".split(),
    "de": "sch ung keit ein ü tz ch ge ver ß".split(),
    "nl": "ij aa sch oe en ge lijk ui van heid".split(),
    "fr": "eau é que oi ment è ou aux ç le".split(),
    "es": "ción ñ os ado ll rr que ía ez as".split(),
    "xx": "ку ша ро ни ль да же мо ть вы".split(),
}
# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = "key row words kept score size spans blob lane bucket node group label piece x".split()


def generate_text(seed, n_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    lines = (" ".join(words[start : start + 12]) for start in range(0, n_words, 12))
    return "\n".join(f"{line[0].upper()}{line[1:]}." for line in lines)


def document(doc_id, text, lang="en", source="web") -> tuple:
    return (doc_id, text, lang, source, None if text is None else len(text))


# Nulls in every column, empty and very long texts, unusual whitespace, ties and duplicate rows.
EDGE_CASE_ROWS = [
    document(1, None),
    document(2, ""),
    document(3, " \t\r\n\x0b\x0c"),
    document(4, "One"),
    document(5, "ÄB c d \x00 İK 🎁🎁\x85\nsame\n \nsame\n\nsame\r\n#*|", None, None),
    document(6, generate_text(6, 90), None),
    document(7, generate_text(7, 90), "de", None),
    document(8, generate_text(7, 90), "de", ""),
    *[document(9, generate_text(9, 70))] * 3,
    document(None, generate_text(10, 80)),
    document(None, None, None, None),
    document(-(2**62), generate_text(11, 60_000)),
    document(2**62 + 1, "again and again " * 20_000),
    document(12, "x" * 100_000),
]


def documents(spark, rows):
    """Create a documents DataFrame with extra columns that collide with internal column names."""
    return create_df(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("other"))
    )


def documents_from_texts(spark, texts):
    return documents(
        spark, [document(doc_id, text) for doc_id, text in enumerate(texts)]
    )


def sample_rows(dataset_dir) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(dataset_dir / "documents.parquet").to_pylist()
    ]


def lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles_of(text: str | None, width: int = 5) -> set[tuple]:
    words = split_words(lower(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def jaccard(left: str, right: str) -> float:
    left_shingles = shingles_of(left)
    right_shingles = shingles_of(right)
    return len(left_shingles & right_shingles) / len(left_shingles | right_shingles)


def edit(text: str, n_edits: int, seed) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)
