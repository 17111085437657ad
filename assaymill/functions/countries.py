"""Normalize free-text country names to ISO 3166 codes."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, trim, upper

from assaymill.functions.literals import lookup_literal
from assaymill.functions.reuse import reusable

UNKNOWN_COUNTRY = "XX"

# Supported markets, with the upper-case aliases accepted in addition to the ISO code.
COUNTRY_SPELLINGS = {
    "US": ("USA", "U.S.", "U.S.A.", "UNITED STATES", "UNITED STATES OF AMERICA"),
    "CA": ("CAN", "CANADA"),
    "BR": ("BRA", "BRAZIL", "BRASIL"),
    "KR": ("SOUTH KOREA", "KOREA, REPUBLIC OF", "REPUBLIC OF KOREA"),
    "IT": ("ITA", "ITALY", "ITALIA"),
    "FR": ("FRA", "FRANCE"),
    "DE": ("DEU", "GERMANY", "DEUTSCHLAND"),
    "ES": ("ESP", "SPAIN", "ESPANA"),
    "PL": ("POL", "POLAND", "POLSKA"),
    "GH": ("GHA", "GHANA"),
    "NG": ("NGA", "NIGERIA"),
}


def normalize_country_text(text: Column | str) -> Column:
    """Trim and upper-case a country name for use as a lookup key."""
    return upper(trim(text))


@reusable
def country_code(text: Column | str) -> Column:
    """Map a free-text country to its ISO code, or ``XX`` if it is unknown or null."""
    code_by_alias = {
        alias: code
        for code, aliases in COUNTRY_SPELLINGS.items()
        for alias in (code, *aliases)
    }
    matched_code = lookup_literal(
        normalize_country_text(text), code_by_alias, "string", "string"
    )
    return coalesce(matched_code, lit(UNKNOWN_COUNTRY))
