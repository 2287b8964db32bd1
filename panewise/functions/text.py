"""Text cleaning and strict number parsing for log fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from field edges: every code point from 0 to 32
# (space, tab, CR, LF and the other control characters).
EDGE_CHARACTERS = "".join(chr(code) for code in range(33))
# An optional sign followed by ASCII digits only.
_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def strip_control(col: Column) -> Column:
    """Remove leading and trailing characters of code 32 or below."""
    return F.btrim(col, F.lit(EDGE_CHARACTERS))


def is_strict_integer(col: Column) -> Column:
    """True when the text is an optional sign and ASCII digits (no spaces)."""
    return F.coalesce(col.rlike(_INTEGER_TEXT), F.lit(False))


def strict_long(col: Column) -> Column:
    """Parse ``[+-]digits`` into BIGINT; NULL for other text or overflow."""
    return F.when(is_strict_integer(col), col.try_cast("bigint"))


def strict_int(col: Column) -> Column:
    """Parse ``[+-]digits`` into INT; NULL for other text or overflow."""
    return F.when(is_strict_integer(col), col.try_cast("int"))
