"""Join helpers: broadcast only what has a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in bytes of its rows as text, that a job broadcasts after measuring it.
BROADCAST_MAX_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its rows take at most ``max_bytes``.

    The size is a small job over a side that is already aggregated or a
    lookup. Beyond the bound the plain DataFrame is returned and Spark picks
    a shuffle join, with adaptive execution splitting skewed partitions.
    """
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))).cast("long"))).first()[0]
    if (size or 0) <= max_bytes:
        return F.broadcast(df)
    return df
