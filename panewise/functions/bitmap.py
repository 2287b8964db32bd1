"""The one-hash visitor bitmap: slot of a user id.

A user id is written in canonical decimal; starting from ``h = 0`` every
character updates ``h = (h * 71 + code) mod 2^bits``.  Reducing modulo the
power-of-two size at every step gives the same slot as masking a wrapped
64-bit hash at the end, without overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Multiplier of the polynomial string hash and the default bitmap width.
HASH_MULTIPLIER = 71
DEFAULT_BITS = 29


def canonical_decimal(user_id: Column) -> Column:
    """Decimal text of a BIGINT: no leading zeros, '-' only when negative."""
    return user_id.cast("string")


def bitmap_slot(user_id: Column, bits: int = DEFAULT_BITS) -> Column:
    """Slot (0 .. 2^bits - 1) of a BIGINT user id; evaluated per row in the JVM."""
    if not 1 <= bits <= 40:
        raise ValueError("bitmap width must be between 1 and 40 bits")
    size = 1 << bits
    chars = F.split(canonical_decimal(user_id), "")
    return F.aggregate(
        chars,
        F.lit(0).cast("bigint"),
        lambda h, c: F.pmod(h * F.lit(HASH_MULTIPLIER) + F.ascii(c).cast("bigint"),
                            F.lit(size).cast("bigint")),
    )
