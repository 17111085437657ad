"""Clean and validate free-text fields. Trimming removes only spaces, not tabs or line breaks."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    endswith,
    isnull,
    lit,
    lower,
    nullif,
    split,
    startswith,
    substr,
    substring,
    transform,
    trim,
    upper,
    when,
)

from assaymill.functions.literals import lookup_literal
from assaymill.functions.reuse import reusable

# Accepted email address format.
EMAIL_PATTERN = r"\A[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}\z"

# A word starts after ASCII whitespace or punctuation other than apostrophe, backtick and "=".
WORD_START_PATTERN = r"(?<=[\s\p{Punct}&&[^'`=]])"


@reusable
def title_case(text: Column | str) -> Column:
    """Trim and capitalise each word. Unlike ``initcap``, this gives ``Mary-Jane``."""
    words = split(trim(text), WORD_START_PATTERN)
    capitalised = transform(
        words,
        lambda word: concat(upper(substring(word, 1, 1)), lower(substr(word, lit(2)))),
    )
    return array_join(capitalised, "")


def trim_and_lower(text: Column | str) -> Column:
    """Trim and lower-case the text."""
    return lower(trim(text))


@reusable
def is_valid_email(text: Column | str) -> Column:
    """Return whether the trimmed text is a single valid email address; false for null input."""
    return coalesce(trim(text).rlike(EMAIL_PATTERN), lit(False))


@reusable
def repaired_email(text: Column | str) -> Column:
    """Return the trimmed, lower-cased email address, or null if it is invalid."""
    return when(is_valid_email(text), trim_and_lower(text))


def blank_as_null(text: Column | str) -> Column:
    """Return the trimmed text, or null if it is blank."""
    return nullif(trim(text), lit(""))


@reusable
def default_if_blank(text: Column | str, default: str) -> Column:
    """Return the trimmed text, or ``default`` if it is null or blank."""
    return coalesce(blank_as_null(text), lit(default))


def is_missing(text: Column | str) -> Column:
    """Return whether the text is null, empty or only spaces."""
    return isnull(blank_as_null(text))


@reusable
def is_padded(text: Column | str) -> Column:
    """Return whether the text has a leading or trailing space."""
    space = lit(" ")
    return startswith(text, space) | endswith(text, space)


def normalize_to_allowed(
    text: Column | str, allowed: Sequence[str], fallback: str
) -> Column:
    """Return the trimmed, lower-cased text if it is allowed, else ``fallback``; never null."""
    matched = lookup_literal(
        trim_and_lower(text), dict(zip(allowed, allowed)), "string", "string"
    )
    return coalesce(matched, lit(fallback))
