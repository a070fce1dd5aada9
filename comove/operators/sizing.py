"""Size checks that decide when a join side may be broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The most bytes that are sent to every executor instead of being shuffled.
BROADCAST_BYTES = 64 << 20
#: What a value takes in memory besides the characters of a string.
_VALUE_BYTES = 16


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Whether the rows of ``df``, which has only strings and numbers, take at most ``max_bytes``."""
    text = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in df.dtypes if kind == "string"]
    row = sum(text, F.lit(_VALUE_BYTES * len(df.columns)).cast("long"))
    return (df.agg(F.sum(row)).first()[0] or 0) <= max_bytes


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``df``, to be broadcast if it is small enough; otherwise the join shuffles."""
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df
