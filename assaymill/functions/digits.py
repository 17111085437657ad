"""Encode integer arrays at four bits per digit to reduce row size in shuffles and sorts.

Spark uses eight bytes per number regardless of magnitude. This encoding stores each decimal digit
as a hex digit and uses the spare hex letters for separators, minus signs and nulls.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    length,
    lit,
    replace,
    split,
    unhex,
)

SEPARATOR, MINUS, NULL = "A", "B", "C"


def pack_integers(numbers: Column) -> Column:
    """Encode an array of nullable integers as binary. A null array returns null."""
    # unhex left-pads an odd number of digits, so prepend a dummy element to absorb the padding.
    tokens = array_prepend(numbers.cast("array<string>"), "0")
    return unhex(replace(array_join(tokens, SEPARATOR, NULL), lit("-"), lit(MINUS)))


def unpack_integers(packed: Column | str) -> Column:
    """Decode the output of ``pack_integers`` back into an array."""
    tokens = split(replace(F.hex(packed), lit(MINUS), lit("-")), SEPARATOR)
    return F.slice(tokens, 2, length(packed)).try_cast("array<bigint>")
