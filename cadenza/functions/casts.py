"""Lenient number reading for text columns.

Delivered CSV fields hold numbers as text, with junk mixed in.  The catalogue
reads an integer the way a non-ANSI cast of older Spark releases did: spaces
trimmed, a trailing fraction dropped ('57.7' is 57, '.5' is 0), anything else
that is not a sign and digits within the type's range is NULL.  The same
expression holds whatever the session's ANSI setting is, because it only uses
``try_cast`` on text already known to be a signed integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters of a signed integer, and of a number in decimal or exponent notation.
INTEGER_CHARS = "0123456789+-"
NUMBER_CHARS = "0123456789+-.eE"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_integer(c: Column | str, dtype: str = "int") -> Column:
    """Read text as an integer of ``dtype`` ('int' or 'bigint'); NULL when unreadable.

    Only character translation and ``try_cast`` are used (no regular
    expressions): text made of digits and signs is cast as it is; text with
    one dot is cast from the part before the dot, provided the part after it
    is digits only, and an empty or sign-only part before the dot reads as 0.
    """
    text = F.trim(_as_column(c))
    leftover = F.translate(text, INTEGER_CHARS, "")
    head = F.substring_index(text, ".", 1)
    fraction = F.substring_index(text, ".", -1)
    fraction_ok = F.translate(fraction, "0123456789", "") == ""
    from_fraction = F.when(head.isin("", "+", "-"), F.lit(0).cast(dtype)).otherwise(head.try_cast(dtype))
    return F.when(leftover == "", text.try_cast(dtype)).when((leftover == ".") & fraction_ok, from_fraction)


def lenient_double(c: Column | str) -> Column:
    """Read text as a double when it is a decimal number ('n/a', '' and NULL give NULL)."""
    text = F.trim(_as_column(c))
    return F.when(F.translate(text, NUMBER_CHARS, "") == "", text.try_cast("double"))
