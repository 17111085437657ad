"""Parse and query JSON documents that have no guaranteed schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    create_map,
    get_json_object,
    lit,
    map_entries,
    regexp_replace,
    replace,
    schema_of_variant,
    substring,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zeroifnull,
)

from assaymill.functions.reuse import reusable

# In well-formed JSON, captures the text up to the next number outside a string, then that number.
NEXT_JSON_NUMBER_PATTERN = (
    r"""\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([-\d][-+.\deE]*+)"""
)


@reusable
def parse_document(text: Column | str) -> Column:
    """Parse text into a variant, or return null unless it is exactly one well-formed JSON value.

    ``try_parse_json`` ignores anything after the first value. To detect trailing content, the text
    is wrapped in an array with its hash appended as a sentinel. The sentinel is the second element
    only if the text is a single value.

    Spark's parser also rejects nesting deeper than 999 and numbers of over 1,000 digits.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(","), sentinel, lit("]"))
    return when(get_json_object(wrapped, "$[1]") == sentinel, try_parse_json(text))


def quote_json_numbers(source: Column | str, marker: Column | None = None) -> Column:
    """Quote each number in well-formed JSON, with an optional ``marker`` on both sides of it.

    Spark's JSON readers parse fractions and exponents as floating point, which loses precision.
    """
    marker = lit("") if marker is None else marker
    replacement = concat(lit('$1"'), marker, lit("$2"), marker, lit('"'))
    return regexp_replace(source, lit(NEXT_JSON_NUMBER_PATTERN), replacement)


@reusable
def scalar_at(document: Column | str, path: str) -> Column:
    """Extract the field at a case-sensitive path as a string; null if missing or JSON null."""
    return try_variant_get(document, path, "string")


@reusable
def text_at(document: Column | str, source: Column | str, path: str) -> Column:
    """Extract a field for display: like ``scalar_at``, but render non-strings as compact JSON.

    A variant sorts keys and drops trailing zeros, so the occasional number, array or object is
    extracted from the raw ``source`` text instead, preserving the original number formatting.
    """
    value = scalar_at(document, path)
    marker = concat(lit("#"), F.hex(xxhash64(source)))
    raw_value = get_json_object(quote_json_numbers(source, marker), path)
    for delimiter in (concat(lit('"'), marker), concat(marker, lit('"')), marker):
        raw_value = replace(raw_value, delimiter)
    return when(value.rlike(r"\A(?:[-\d\[{]|Infinity)"), raw_value).otherwise(value)


@reusable
def length_at(document: Column | str, path: str) -> Column:
    """Return the length of the array at ``path``, or 0 if it is not an array."""
    return zeroifnull(array_size(try_variant_get(document, path, "array<struct<>>")))


def get_object_entries(document: Column | str, path: str) -> Column:
    """Return the ``(key, value)`` entries of the object at ``path``, or null for other types."""
    return map_entries(try_variant_get(document, path, "map<string,variant>"))


def json_type(value: Column | str) -> Column:
    """Return the JSON type of a variant: object, array, string, number, boolean or null."""
    names = {
        "OBJ": "object",
        "ARR": "array",
        "STR": "string",
        "BOO": "boolean",
        "VOI": "null",
    }
    map_args = [lit(text) for pair in names.items() for text in pair]
    type_prefix = substring(schema_of_variant(value), 1, 3)
    return coalesce(try_element_at(create_map(*map_args), type_prefix), lit("number"))
