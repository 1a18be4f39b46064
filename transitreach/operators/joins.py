"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side is broadcast only when it has at most this many rows; key lists of
# stations or landings stay far below it at any city size.
BROADCAST_MAX_ROWS = 2_000_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when a bounded count proves it small, else ``df`` unchanged.

    The count reads at most ``max_rows + 1`` rows. Beyond the bound the join
    falls back to a shuffle join, which adaptive execution may still turn
    into a broadcast at run time.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
