"""Eligibility cohorts and their scores at a date: renewals, add-ons, win-backs, new logos.

All cohorts are deterministic.  Existence checks (a successor already booked,
a future contract pending) are joins to distinct key sets, written as
``left_anti`` or as a left join to keys flagged true, never as a fan-out.
Small curve and band tables are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlane.functions.dates import calendar_months_between, days_between, to_date
from revlane.functions.dims import bounded_broadcast
from revlane.operators.bands import join_ranges, resolve_ranges
from revlane.operators.terms import TERM_KEYS, booked_by

PAIR_KEYS = ["account_id", "product_id"]


def renewals_due(contracts: DataFrame, as_of, horizon_days: int = 59) -> DataFrame:
    """Terms ending in ``[as_of, as_of + horizon_days]`` with seats, days to expiry and eligibility.

    ``eligible_for_renewal`` is false when a contract of the same account and
    product (booked by ``as_of``) starts on the term's end date; there is
    exactly one row per term however many such contracts exist.
    """
    as_of = to_date(as_of)
    window_end = F.date_add(F.lit(as_of), horizon_days)
    in_window = (F.col("end_date") >= F.lit(as_of)) & (F.col("end_date") <= window_end)
    due = booked_by(contracts, as_of, in_window).groupBy(*TERM_KEYS).agg(F.sum("quantity").alias("active_quantity"))
    successors = (
        contracts.where(F.col("contract_date") <= F.lit(as_of))
        .where((F.col("start_date") >= F.lit(as_of)) & (F.col("start_date") <= window_end))
        .select("account_id", "product_id", F.col("start_date").alias("end_date"))
        .distinct()
        .withColumn("renewed_already", F.lit(True))
    )
    return due.join(successors, TERM_KEYS, "left").select(
        *TERM_KEYS,
        "active_quantity",
        (days_between("end_date", F.lit(as_of)) + 1).cast("int").alias("days_to_expiry"),
        F.col("renewed_already").isNull().alias("eligible_for_renewal"),
    )


def renewal_factor(quantity, base: float, top: float):
    """Seat-count factor: ``base`` up to 10 seats, ``top`` above 25, linear from 9 in between.

    The linear part reaches ``top`` at 24 seats and exceeds it at 25; that is kept.
    """
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return (
        F.when(q <= 10, F.lit(base))
        .when(q > 25, F.lit(top))
        .otherwise((q - 9) / F.lit(15.0) * F.lit(top - base) + F.lit(base))
    )


def renewal_propensity(due: DataFrame, day_curves: DataFrame, base: float = 0.99, top: float = 0.9995) -> DataFrame:
    """Daily renewal score (points) for each due term: curve weight at its days to expiry times the factor."""
    curve = day_curves.where(F.col("curve") == "renewal").select(
        F.col("days").alias("days_to_expiry"), F.col("weight").alias("w")
    ).dropDuplicates(["days_to_expiry"])
    j = due.join(bounded_broadcast(curve), "days_to_expiry", "left")
    score = F.when(~F.col("eligible_for_renewal"), F.lit(0.0)).otherwise(
        F.col("w") * renewal_factor("active_quantity", base, top)
    )
    return j.select(
        *TERM_KEYS, "active_quantity", "days_to_expiry", "eligible_for_renewal", score.alias("act_renewal_prob")
    )


def active_subscriptions(contracts: DataFrame, as_of) -> DataFrame:
    """Seats in force per term on ``as_of``: ``start_date < as_of <= end_date``."""
    as_of = to_date(as_of)
    live = (F.col("start_date") < F.lit(as_of)) & (F.col("end_date") >= F.lit(as_of))
    return booked_by(contracts, as_of, live).groupBy(*TERM_KEYS).agg(F.sum("quantity").alias("active_quantity"))


def addon_eligible(contracts: DataFrame, as_of) -> DataFrame:
    """Active terms still running after ``as_of`` with no renewal or add-on booked to start on or after it."""
    as_of = to_date(as_of)
    active = active_subscriptions(contracts, as_of).where(F.col("end_date") > F.lit(as_of))
    pending = (
        contracts.where((F.col("contract_date") <= F.lit(as_of)) & (F.col("start_date") >= F.lit(as_of)))
        .select(*PAIR_KEYS)
        .distinct()
    )
    return active.join(pending, PAIR_KEYS, "left_anti")


def lapsed_subscriptions(contracts: DataFrame, as_of, *of_last: str) -> DataFrame:
    """Account-products whose last contract ended before ``as_of``, with days since expiry.

    ``of_last`` names columns to take from the contract, or the term, that ended last.
    """
    as_of = to_date(as_of)
    last = (
        contracts.where(F.col("contract_date") <= F.lit(as_of))
        .groupBy(*PAIR_KEYS)
        .agg(F.max("end_date").alias("last_end"), *(F.max_by(c, "end_date").alias(c) for c in of_last))
    )
    return last.where(F.col("last_end") < F.lit(as_of)).select(
        *PAIR_KEYS, "last_end", days_between(F.lit(as_of), "last_end").cast("int").alias("days_since_exp"), *of_last
    )


def winback_propensity(lapsed: DataFrame, bands: DataFrame, base: float = 0.01) -> DataFrame:
    """Win-back score from the band of days since expiry; where bands overlap the smaller ``min_days`` wins.

    The bands are first cut into disjoint day ranges, each owned by one band,
    so the join matches at most one range per row and needs no aggregation afterwards.
    Further columns of ``lapsed`` are kept.
    """
    owned = resolve_ranges(
        bands.select(
            (F.col("min_days") - 1).cast("double").alias("lo"),
            F.col("max_days").cast("double").alias("hi"),
            F.col("min_days").alias("rank"),
            F.col("recap_prob"),
        ),
        group_cols=[],
        order_cols=["rank"],
        payload_cols=["recap_prob"],
    )
    j = join_ranges(lapsed, owned, F.col("days_since_exp"), {"recap_prob": "recap_prob"})
    return j.select(
        *lapsed.columns,
        (F.col("recap_prob").cast("double") * F.lit(base)).alias("act_recap_prob"),
    )


def launched_products(products: DataFrame, as_of) -> DataFrame:
    """Products on sale at ``as_of`` with their age in calendar months since launch."""
    as_of = to_date(as_of)
    return products.where(F.col("intro_date") <= F.lit(as_of)).select(
        "product_id",
        "ptype_id",
        "intro_date",
        calendar_months_between(F.lit(as_of), "intro_date").cast("int").alias("months_since_launch"),
    )


def acquisition_rate(launched: DataFrame, logo_curve: DataFrame, as_of, cap: int = 12) -> DataFrame:
    """Daily chance (points) of winning a new customer per launched product.

    ``new_logos_per_month`` is looked up by product type and age capped at
    ``cap``; age 0 has no curve value, so its rate is NULL.
    """
    as_of = to_date(as_of)
    curve = logo_curve.select(
        "ptype_id", F.col("months_since_launch").alias("age"), "new_logos_per_month"
    ).dropDuplicates(["ptype_id", "age"])
    days_in_month = F.dayofmonth(F.last_day(F.lit(as_of)))
    j = launched.withColumn("age", F.least(F.col("months_since_launch"), F.lit(cap))).join(
        bounded_broadcast(curve), ["ptype_id", "age"], "left"
    )
    return j.select(
        "product_id",
        "ptype_id",
        "months_since_launch",
        "new_logos_per_month",
        (F.col("new_logos_per_month").cast("double") / days_in_month * F.lit(100.0)).alias("prob"),
    )


def whitespace_pairs(customers: DataFrame, launched: DataFrame, contracts: DataFrame, as_of) -> DataFrame:
    """Every customer and launched product never under contract together by ``as_of``.

    The launched product ids are gathered into one array row (a dimension's
    ids).  Each customer's sold products are gathered too, joined by customer,
    and only the difference is exploded, so no sold pair is ever shuffled.
    """
    as_of = to_date(as_of)
    offer = launched.agg(F.collect_set("product_id").alias("offered"))
    sold = (
        contracts.where(F.col("contract_date") <= F.lit(as_of))
        .groupBy(F.col("account_id").alias("customer_id"))
        .agg(F.collect_set("product_id").alias("sold"))
    )
    left = F.array_except("offered", F.coalesce("sold", F.array().cast("array<int>")))
    pairs = customers.select("customer_id").join(sold, "customer_id", "left").join(F.broadcast(offer))
    return pairs.select("customer_id", F.explode(left).alias("product_id"))
