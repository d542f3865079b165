"""Mix sources to target weights by Pareto order sampling.

Each source gets a target in words.  A target of 1.4 times a source's size takes every
document once for certain and 0.4 of the source once more.  Who gets the extra copy is drawn
in Pareto order: each document's random odds are divided by its inclusion odds, and
documents are taken in ascending order until the target is met.  A draw depends only on the
document, so reruns agree.  The order is never sorted as a whole: word counts per source and
slice of the order show where a source's cut falls, and only that slice is sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlane.llm.texts import unit_hash, written

#: Slices of the sampling order in which a source's words are counted.
SLICES = 1 << 16


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...], share: float, most: float
) -> DataFrame:
    """Target words per source, from rows of (source, size).

    Sources in code-point order (null last) get the repeating ``weights`` and share
    ``share`` times all words.  No target exceeds ``most`` times its source's size; what is
    cut off goes to the others by weight.  Ordered by size for weight, sources reach their
    limit one after the other, so running totals give the final level in one pass.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    ranked = (
        totals.withColumn("weight", weight)
        .withColumn("limit", F.lit(float(most)) * F.col("source_size"))
        .withColumn("ratio", F.col("limit") / F.col("weight"))
        .withColumn("level", level)
    )
    first_below = F.min(F.when(F.col("ratio") >= F.col("level"), F.struct("ratio", "level"))).over(everything)
    return ranked.select(
        "source",
        "source_size",
        F.least("limit", F.coalesce(F.col("weight") * first_below["level"], "limit")).alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: str = "mix",
) -> DataFrame:
    """How often the mix takes each document.

    Adds ``size`` (words between white space; 0 for a null text), ``source_size``,
    ``target`` and ``copies`` to every row of ``docs`` (columns of these names are replaced).
    Each source's taken words differ from its target by half a document at most.  Odds of an extra
    copy rise with the square root of a document's length against its source's mean, within
    a factor of two, since short documents are more often fragments.  A null source is a
    source of its own; rows that repeat an id and a size share one draw, and one decision.
    Without rows the result is empty; documents without words are never taken.
    """
    names = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    row = F.struct(*(F.col(f"`{c}`") for c in names)).alias("row")
    all_rows = docs.select(
        row,
        F.col(f"`{id}`").alias("id"),
        F.col(f"`{source}`").alias("source"),
        F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint").alias("size"),
    )
    sizes = written(all_rows.select("id", "source", "size"))
    counts = written(sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")))
    targets = source_targets(counts, weights, share, most).join(
        counts.select(F.col("source").alias("own"), "docs"), F.col("source").eqNullSafe(F.col("own"))
    ).drop("own")
    # A hair is added before rounding down, so that a target of exactly two copies stays two.
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(ratio + 1e-9)
    targets = written(
        targets.withColumn("whole", whole)
        .withColumn("part", F.greatest(ratio - F.col("whole"), F.lit(0.0)))
        .withColumn("mean_size", F.col("source_size") / F.col("docs"))
        .drop("docs")
        .withColumnRenamed("source", "of")
    )

    def placed(rows: DataFrame, about: DataFrame) -> DataFrame:
        """Join each row to its source and give its place in the sampling order, from 0 to 1."""
        draw = unit_hash("id", "size", seed=seed)
        longer = F.least(F.greatest(F.sqrt(F.col("size") / F.col("mean_size")), F.lit(0.5)), F.lit(2.0))
        odds = F.col("part") / (1 - F.col("part")) * longer
        rank = draw / (1 - draw) / odds
        return rows.join(about, F.col("source").eqNullSafe(F.col("of"))).withColumn(
            "place", F.when((F.col("part") > 0) & (F.col("size") > 0), rank / (1 + rank))
        )

    wanted = F.col("part") * F.col("source_size")
    slice_of = F.floor(F.col("place") * SLICES)
    ordered = placed(sizes, targets).where("place IS NOT NULL").withColumn("slice", slice_of)
    by_slice = ordered.groupBy("of", "slice").agg(
        F.sum("size").alias("words"), F.first("part").alias("part"), F.first("source_size").alias("source_size")
    )
    upto = F.sum("words").over(Window.partitionBy("of").orderBy("slice"))
    cut_slice = (
        by_slice.withColumn("before", upto - F.col("words"))
        .where((F.col("before") < wanted) & (F.col("before") + F.col("words") >= wanted))
        .groupBy(F.col("of").alias("cut_of"))
        .agg(F.min(F.struct("slice", "before")).alias("cut"))
    )
    targets_cut = written(
        targets.join(cut_slice, F.col("of").eqNullSafe(F.col("cut_of")), "left").drop("cut_of")
    )
    # Inside the slice of the cut: take documents while at least half of each still fits.
    inside = placed(sizes, targets_cut).where(F.floor(F.col("place") * SLICES) == F.col("cut.slice"))
    running = F.sum("size").over(Window.partitionBy("of").orderBy("place", "id", "size").rowsBetween(Window.unboundedPreceding, 0))
    last = (
        inside.withColumn("end", F.col("cut.before") + running)
        .where(F.col("end") - F.col("size") / 2 <= wanted)
        .groupBy(F.col("of").alias("last_of"))
        .agg(F.max("place").alias("last"))
    )
    final = written(
        targets_cut.join(last, F.col("of").eqNullSafe(F.col("last_of")), "left")
        .withColumn("last", F.coalesce("last", F.col("cut.slice") / SLICES - 1e-12, F.lit(2.0)))
        .drop("last_of", "cut")
    )
    extra = F.when(F.col("place") <= F.col("last"), 1).otherwise(0)
    return placed(all_rows, final).select(
        *(F.col("row")[c].alias(c) for c in names),
        "size",
        "source_size",
        "target",
        F.when(F.col("size") > 0, F.col("whole") + extra).otherwise(0).cast("int").alias("copies"),
    )
