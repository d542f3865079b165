"""Reproducible sampling and weighted assignment on keyed tables.

Every random choice is a :func:`revlane.functions.draws.keyed_uniform` draw,
a pure function of the seed, a purpose and the row's keys: results do not
depend on partitioning, task retries or row order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlane.functions.draws import keyed_uniform
from revlane.operators.bands import join_ranges, resolve_ranges

TOLERANCE = 1e-6


def with_draw(df: DataFrame, seed, purpose: str, keys: list, out: str = "u") -> DataFrame:
    """Add a uniform (0, 100) draw keyed by ``keys``."""
    return df.withColumn(out, keyed_uniform(seed, purpose, *keys))


def bernoulli_sample(df: DataFrame, prob, keys: list, seed, purpose: str = "sample") -> DataFrame:
    """Keep each row when its draw is at most its probability (points, column or constant).

    A NULL probability never keeps a row.
    """
    p = prob if isinstance(prob, Column) else (F.col(prob) if isinstance(prob, str) else F.lit(float(prob)))
    return df.where(keyed_uniform(seed, purpose, *keys) <= p)


def change_type(u: Column, quantity: Column, up: float, down: float) -> Column:
    """Upsell if ``u <= up``; else downsell if quantity is not 1 and ``u >= 100 - down``; else flat."""
    return (
        F.when(u <= F.lit(up), "up")
        .when((quantity != 1) & (u >= F.lit(100.0 - down)), "down")
        .otherwise("flat")
    )


def assign_change_type(due: DataFrame, as_of, seed=42, up: float = 12.5, down: float = 10.0) -> DataFrame:
    """Label each due term up, down or flat from one independent draw."""
    from revlane.functions.dates import to_date

    keys = [F.lit(to_date(as_of)), "account_id", "product_id", "end_date"]
    d = with_draw(due, seed, "updown", keys)
    return d.select(
        "account_id", "product_id", "end_date", "u", change_type(F.col("u"), F.col("active_quantity"), up, down).alias("change_type")
    )


def curve_bands(curve: DataFrame, value: str, running: str, by: tuple = (), descending: bool = False) -> DataFrame:
    """Bands ``(lower_prob, upper_prob]`` of one weight curve, per group ``by``.

    Rows are ordered by ``value`` (descending when asked); ``upper_prob`` is
    the row's running total and ``lower_prob`` the previous row's, 0 for the
    first row of a group.  Returns ``*by, value, lower_prob, upper_prob``.
    """
    order = F.col(value).desc() if descending else F.col(value).asc()
    w = (Window.partitionBy(*by) if by else Window.partitionBy()).orderBy(order)
    return curve.select(
        *by,
        F.col(value).alias("value"),
        F.coalesce(F.lag(running).over(w), F.lit(0.0)).alias("lower_prob"),
        F.col(running).alias("upper_prob"),
    )


def cdf_bands(qty_curves: DataFrame, day_curves: DataFrame) -> DataFrame:
    """Weight curves as probability bands ``(lower_prob, upper_prob]`` on the 0-100 scale.

    Quantity curves ascend by quantity within (curve, product type); day curves
    descend from day 60 to day 1.  ``upper_prob`` is the row's running total as
    given and ``lower_prob`` the previous row's (0 for the first).  Faulty
    curves are not corrected.
    """
    q = curve_bands(qty_curves, "quantity", "running_total", ("curve", "ptype_id")).select(
        F.lit("qty_curves").alias("source"), "curve", "ptype_id", "value", "lower_prob", "upper_prob"
    )
    d = curve_bands(day_curves, "days", "running_total", ("curve",), descending=True).select(
        F.lit("day_curves").alias("source"), "curve", F.lit(None).cast("int").alias("ptype_id"), "value", "lower_prob", "upper_prob"
    )
    return q.unionByName(d)


def owned_bands(bands: DataFrame) -> DataFrame:
    """Disjoint bands per (source, curve, type); where bands overlap the smallest value wins."""
    return resolve_ranges(
        bands.select(
            "source", "curve", "ptype_id", "value",
            F.col("lower_prob").alias("lo"), F.col("upper_prob").alias("hi"),
        ),
        group_cols=["source", "curve", "ptype_id"],
        order_cols=["value"],
        payload_cols=["value"],
    )


def weighted_assign(
    df: DataFrame,
    bands: DataFrame,
    draw: Column,
    source: str,
    curve: str,
    out: str,
    ptype_col: str | None = None,
) -> DataFrame:
    """Give each row the value of the band holding its draw (``lower < u <= upper``); NULL if none.

    ``bands`` is :func:`cdf_bands` output.  The bands are made disjoint first, so the join
    matches at most one band per row.  With ``ptype_col`` the bands of the row's type are used.
    """
    owned = owned_bands(bands.where((F.col("source") == source) & (F.col("curve") == curve)))
    return join_ranges(df, owned, draw, {"value": out}, {"ptype_id": ptype_col} if ptype_col else None)


def sample_one_per_group(candidates: DataFrame, groups: DataFrame, group_col: str, member_col: str, draw: Column) -> DataFrame:
    """One member per group: the smallest draw, ties broken by the lower member id.

    Draw and id are joined into one number, whose plain minimum picks the member: candidates
    are made once, and neither sorted nor shuffled.  Groups without candidates get a NULL member.
    """
    # Draws are more than 1e-8 apart; ids from the lowest on fill the last twenty digits.
    ranked = F.floor(draw * F.lit(1e9)).cast("decimal(12,0)") * F.lit(Decimal(10**20))
    place = ranked + F.col(member_col).cast("decimal(20,0)") + F.lit(Decimal(2**63))
    drawn = candidates.select(group_col, member_col, place.cast("decimal(38,0)").alias("_place"))
    picked = drawn.groupBy(group_col).agg(F.min_by(member_col, "_place").alias(member_col))
    return groups.select(group_col).join(picked, group_col, "left")


def assign_foreign_keys(customers: DataFrame, countries: DataFrame, seed=42, n_types: int = 4) -> DataFrame:
    """Give each customer a uniformly chosen existing country and a customer type.

    Countries are numbered 0..n-1 by ascending id (a bounded dimension), and
    each customer takes the country at ``floor(u1 * n / 100)``.
    """
    n = countries.count()
    numbered = countries.select(
        "country_id", (F.row_number().over(Window.orderBy("country_id")) - 1).alias("_pos")
    )
    c = customers.withColumn(
        "_pos", F.floor(keyed_uniform(seed, "country", "customer_id") * F.lit(n) / F.lit(100.0))
    ).withColumn(
        "cust_type_id",
        (F.floor(keyed_uniform(seed, "cust_type", "customer_id") * F.lit(n_types) / F.lit(100.0)) + 1).cast("int"),
    )
    return c.drop("country_id").join(numbered, "_pos", "left").select(
        "customer_id", "customer_name", "country_id", "cust_type_id"
    )


def validate_curve(curve: DataFrame, weight: str, running: str, order: str, by: tuple = (), descending: bool = False) -> DataFrame:
    """Per group ``by``: points, total weight, whether it totals 100 and matches its running totals.

    The running totals are checked against the cumulative sum of weights in
    ``order`` (descending when asked), within ``TOLERANCE``.
    """
    o = F.col(order).desc() if descending else F.col(order).asc()
    w = (Window.partitionBy(*by) if by else Window.partitionBy()).orderBy(o).rowsBetween(Window.unboundedPreceding, 0)
    rows = curve.select(*by, F.col(weight).alias("_w"), F.col(running).alias("_r"), F.sum(weight).over(w).alias("_cum"))
    agg = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("points"),
        F.sum("_w").alias("total_weight"),
        F.max(F.abs(F.col("_r") - F.col("_cum"))).alias("_gap"),
    )
    return agg.select(
        *by,
        "points",
        "total_weight",
        (F.abs(F.col("total_weight") - F.lit(100.0)) <= F.lit(TOLERANCE)).alias("totals_100"),
        (F.col("_gap") <= F.lit(TOLERANCE)).alias("running_ok"),
    )


def validate_curves(qty_curves: DataFrame, day_curves: DataFrame) -> DataFrame:
    """Per curve: points, total weight, whether it totals 100 and matches its running totals."""
    q = validate_curve(qty_curves, "weight", "running_total", "quantity", ("curve", "ptype_id")).select(
        F.lit("qty_curves").alias("source"), "curve", "ptype_id", "points", "total_weight", "totals_100", "running_ok"
    )
    d = validate_curve(day_curves, "weight", "running_total", "days", ("curve",), descending=True).select(
        F.lit("day_curves").alias("source"), "curve", F.lit(None).cast("int").alias("ptype_id"),
        "points", "total_weight", "totals_100", "running_ok",
    )
    return q.unionByName(d)
