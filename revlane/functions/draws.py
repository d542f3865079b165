"""Reproducible uniform draws keyed by data, independent of partitioning.

``draw(seed, purpose, k1, ...) = (h + 0.5) / 2**32 * 100`` where ``h`` is the
unsigned integer of the first 8 hex digits of the MD5 of the UTF-8 text
``seed|purpose|k1|...``.  Integers are written in decimal, dates as
``yyyy-MM-dd`` and NULL as ``\\N``.  The draw lies strictly between 0 and 100,
the same inputs always give the same draw and different purposes give
independent draws.  Because it is a pure expression of the row, it is safe in
joins and filters and survives task retries and repartitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TOKEN = "\\N"
TWO_POW_32 = 4294967296.0


def _key_text(key) -> Column:
    if isinstance(key, Column):
        col = key
    elif isinstance(key, str):
        col = F.col(key)
    elif isinstance(key, dt.date):
        col = F.lit(key.isoformat())
    else:
        col = F.lit(key)
    return F.coalesce(col.cast("string"), F.lit(NULL_TOKEN))


def keyed_uniform(seed, purpose: str, *keys) -> Column:
    """Uniform draw on (0, 100) from a seed, a purpose and key columns."""
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(purpose), *[_key_text(k) for k in keys])
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(TWO_POW_32) * F.lit(100.0)
