"""One row per record key.

Re-landed log stretches repeat rows exactly, ``seq`` included.  Keeping one
row per ``seq`` is then a plain ``distinct`` over the columns a job needs: a
hash aggregation with a partial (map-side) phase and one shuffle.  Callers
project first, so only the needed columns cross the shuffle.  Keys are
near-unique, so the shuffle is evenly spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def one_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per key; rows sharing a key must be copies in every column."""
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} are not selected")
    return df.distinct()
