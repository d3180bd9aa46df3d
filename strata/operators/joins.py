"""Join helper: broadcast only what has been measured to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ceiling for a broadcast side, in bytes of its rows as text.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def row_bytes(df: DataFrame) -> int:
    """Bytes of all rows of ``df`` as JSON text, added up in its tasks.

    File sizes don't tell this: repetitive columns can be a thousand times smaller on disk.
    """
    whole = F.octet_length(F.to_json(F.struct(*[f"`{c}`" for c in df.columns])))
    return df.agg(F.sum(whole.cast("long"))).first()[0] or 0


def broadcast_if_small(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its rows are within ``limit_bytes``, else for a shuffle join.

    The second mark keeps Spark from broadcasting a large side whose files are small.
    """
    return F.broadcast(df) if row_bytes(df) <= limit_bytes else df.hint("merge")
