"""Join helpers: broadcast a small side only after checking its size.

A side is broadcast only when it holds at most ``max_rows`` rows. The side is cached while it
is counted, so the join reads the counted rows instead of computing them again. A side over
the limit is joined by shuffle; adaptive execution then splits a key that holds a large
share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold: a million narrow rows is tens of MB per executor.
BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``small`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged."""
    kept = small.persist()
    if kept.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(kept)
    kept.unpersist()
    return small
