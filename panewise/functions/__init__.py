"""Column expressions used by the jobs; all run inside the JVM."""

from panewise.functions.text import strip_control, strict_long, strict_int, is_strict_integer
from panewise.functions.time import (
    as_instant, epoch_micros, epoch_floor, utc_day, utc_text, from_epoch_micros,
)
from panewise.functions.bitmap import bitmap_slot, canonical_decimal

__all__ = [
    "strip_control", "strict_long", "strict_int", "is_strict_integer",
    "as_instant", "epoch_micros", "epoch_floor", "utc_day", "utc_text", "from_epoch_micros",
    "bitmap_slot", "canonical_decimal",
]
