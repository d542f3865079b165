"""Cut overlapping ranges into disjoint ranges owned by one winner each.

Price tiers, win-back bands and probability bands may overlap.  Resolving
the overlap once, on the small range table, turns every later lookup into a
join that matches at most one range per row: no fan-out and no aggregation
after the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def resolve_ranges(
    ranges: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    payload_cols: list[str],
) -> DataFrame:
    """Disjoint ``(lo, hi]`` pieces of the ranges in ``ranges``, each with its winning row.

    ``ranges`` has columns ``lo`` and ``hi`` (a range covers ``lo < x <= hi``),
    the grouping columns, the ordering columns and the payload.  Within a
    group, the cut points are all ``lo`` and ``hi`` values; each piece between
    two neighbouring cut points is owned by the covering range that sorts
    first by ``order_cols`` (ascending).  Pieces covered by no range are left out.
    Returns ``group_cols, lo, hi, payload_cols``.
    """
    g = [F.col(c) for c in group_cols]
    r = ranges.where(F.col("lo") < F.col("hi"))
    cuts = r.select(*g, F.col("lo").alias("p")).union(r.select(*g, F.col("hi").alias("p"))).distinct()
    w = Window.partitionBy(*g).orderBy("p") if group_cols else Window.orderBy("p")
    pieces = cuts.withColumn("p_next", F.lead("p").over(w)).where(F.col("p_next").isNotNull())
    cond = (F.col("r.lo") <= F.col("c.p")) & (F.col("r.hi") >= F.col("c.p_next"))
    for c in group_cols:
        cond = cond & (F.col(f"r.{c}").eqNullSafe(F.col(f"c.{c}")))
    cand = pieces.alias("c").join(r.alias("r"), cond, "inner")
    key = [F.col(f"c.{c}").alias(c) for c in group_cols]
    cand = cand.select(
        *key,
        F.col("c.p").alias("lo"),
        F.col("c.p_next").alias("hi"),
        *[F.col(f"r.{c}").alias(c) for c in order_cols if c not in payload_cols],
        *[F.col(f"r.{c}").alias(c) for c in payload_cols],
    )
    pick = Window.partitionBy(*[F.col(c) for c in group_cols], F.col("lo")).orderBy(
        *[F.col(c).asc() for c in order_cols]
    )
    return (
        cand.withColumn("_rn", F.row_number().over(pick))
        .where(F.col("_rn") == 1)
        .select(*group_cols, "lo", "hi", *payload_cols)
    )


def join_ranges(df: DataFrame, ranges: DataFrame, value: Column, payload: dict[str, str], by: dict[str, str] | None = None) -> DataFrame:
    """Add to each row the payload of the range ``(lo, hi]`` that holds ``value``; NULL if none does.

    ``payload`` and ``by`` map columns of ``ranges`` to their new names and to the columns of
    ``df`` that they must equal.  The span of all ranges is cut into as many bins as there are
    ranges, and each range is listed in the bins that it touches: for disjoint ranges that makes two
    rows per range on average.  So the join has an equality key, and is a hash or merge join
    whatever the number of ranges.
    """
    by = by or {}
    span = ranges.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    low, width = float(span.lo or 0), max(float(span.hi or 0) - float(span.lo or 0), 1e-9) / max(span.n, 1)

    def bin_of(x: Column) -> Column:
        return F.floor((x.cast("double") - low) / width).cast("long")

    listed = ranges.select(
        F.explode(F.sequence(bin_of(F.col("lo")), bin_of(F.col("hi")))).alias("_of_bin"),
        F.col("lo").alias("_lo"),
        F.col("hi").alias("_hi"),
        *(F.col(c).alias(f"_by_{c}") for c in by),
        *(F.col(c).alias(name) for c, name in payload.items()),
    )
    held = (F.col("_bin") == F.col("_of_bin")) & (F.col("_value") > F.col("_lo")) & (F.col("_value") <= F.col("_hi"))
    for c, own in by.items():
        held = held & (F.col(own) == F.col(f"_by_{c}"))
    joined = df.withColumn("_value", value).withColumn("_bin", bin_of(F.col("_value"))).join(listed, held, "left")
    return joined.drop("_value", "_bin", "_of_bin", "_lo", "_hi", *(f"_by_{c}" for c in by))
