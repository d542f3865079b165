"""Broadcast hints for dimension tables whose size is known to be small.

Spark overrates the size of a table that was cut, joined or aggregated, and would then
shuffle the big side of a join for want of a small one.  So the size is taken from the
stored table that a dimension comes from: the bytes to scan, as the optimizer counts them.
No job runs for it.  A bigger table, or one of unknown size, gets no hint, and Spark
chooses the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of stored data up to which a table is broadcast.
BROADCAST_BYTES = 16 << 20


def stored_bytes(df: DataFrame) -> int:
    """The optimizer's estimate of the size of ``df``; for a stored table the size of its files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def bounded_broadcast(df: DataFrame, size_of: DataFrame | None = None) -> DataFrame:
    """Broadcast ``df`` if it, or the table ``size_of`` that it derives from, has at most ``BROADCAST_BYTES``."""
    return F.broadcast(df) if stored_bytes(df if size_of is None else size_of) <= BROADCAST_BYTES else df
