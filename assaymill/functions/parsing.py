"""Parse feed strings into typed values, returning null for malformed input.

Spark's casts are too permissive (a bare year is a date, tabs count as padding), so each parser
validates the format first. Only leading and trailing spaces are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract, regexp_replace, trim, when

from assaymill.functions.reuse import reusable

# Accepted formats for numbers, dates and timestamps in a feed.
DIGITS_PATTERN = r"\A\d{1,18}\z"
NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
US_DATE_PATTERN = r"\A(\d{2})/(\d{2})/(\d{4})\z"
TIMESTAMP_PATTERN = (
    rf"\A({ISO_DATE_PATTERN}(?:\z|[ T]\d\d:\d\d:\d\d(?:\.\d++)?))(?:Z|[+-]\d\d:\d\d)?\z"
)


def to_decimal(text: Column | str, precision: int, scale: int) -> Column:
    """Parse a decimal with optional sign, fraction and exponent, rounding half away from zero."""
    number = trim(text)
    target_type = f"decimal({precision},{scale})"
    # An extreme exponent such as 1e-999999999 makes even try_cast throw, so parse as a double
    # first to handle underflow and overflow.
    magnitude = when(number.rlike(NUMBER_PATTERN), F.abs(number.try_cast("double")))
    bounded = when(magnitude < 10.0 ** -(scale + 1), "0").when(magnitude < 1e38, number)
    return bounded.try_cast(target_type)


@reusable
def to_whole_number(text: Column | str) -> Column:
    """Parse an ID or quantity as a bigint: ``42``, ``+42`` and ``41.5`` all return 42."""
    number = trim(text)
    return when(number.rlike(DIGITS_PATTERN), number.try_cast("bigint")).otherwise(
        to_decimal(text, 19, 0).try_cast("bigint")
    )


@reusable
def to_price(text: Column | str) -> Column:
    """Parse a price with at most eight integer digits, rounded to the cent."""
    return to_decimal(text, 10, 2)


@reusable
def to_day(text: Column | str) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` or ``MM/dd/yyyy`` format."""
    iso_date = regexp_replace(trim(text), US_DATE_PATTERN, "$3-$1-$2")
    return when(iso_date.rlike(rf"\A{ISO_DATE_PATTERN}\z"), iso_date.try_cast("date"))


@reusable
def to_time(text: Column | str) -> Column:
    """Parse a date with an optional time as ``timestamp_ntz``, discarding any UTC offset."""
    local_time = regexp_extract(trim(text), TIMESTAMP_PATTERN, 1)
    return local_time.try_cast("timestamp_ntz")
