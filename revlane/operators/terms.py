"""Subscription terms and what happened at their end.

A term is the set of contracts of one account and product that end on the
same date (add-ons end with their parent, so they merge into it).  Terms are
aggregates keyed by (account, product, end date): however hot an account is,
a term has one row per distinct end date, so windows over an account-product's
terms stay bounded by the number of calendar days covered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlane.functions.dates import to_date
from revlane.operators.revenue import distinct_contracts

TERM_KEYS = ["account_id", "product_id", "end_date"]

__all__ = ["distinct_contracts", "booked_by", "subscription_terms", "successor_quantities", "renewal_outcomes",
           "renewal_rate_by_month", "renewal_price_effect", "renewal_calendar", "renewal_chains", "renewal_cohort_curve"]


def booked_by(contracts: DataFrame, as_of, only: Column | None = None) -> DataFrame:
    """Contracts booked on or before ``as_of``, one row per contract id.

    Rows sharing an id are copies, so a condition ``only`` on the contracts is
    applied before copies are removed: the scan can skip by it, and only the
    rows it leaves are shuffled.
    """
    rows = contracts.where(F.col("contract_date") <= F.lit(to_date(as_of)))
    return distinct_contracts(rows if only is None else rows.where(only))


def subscription_terms(contracts: DataFrame) -> DataFrame:
    """One row per (account, product, end date) with quantities and amounts summed.

    ``contracts`` should hold one row per contract id.
    """
    return contracts.groupBy(*TERM_KEYS).agg(
        F.sum("quantity").alias("quantity"),
        F.sum("contract_amount").alias("amount"),
        F.min("start_date").alias("first_start"),
        F.max("contract_date").alias("last_booked"),
        F.count(F.lit(1)).alias("contracts"),
    )


def successor_quantities(contracts: DataFrame) -> DataFrame:
    """Quantity starting on each date per account and product: ``account_id, product_id, end_date, next_quantity``.

    Keyed by the start date renamed ``end_date`` so that it joins a term ending then.
    """
    return contracts.groupBy("account_id", "product_id", F.col("start_date").alias("end_date")).agg(
        F.sum("quantity").alias("next_quantity")
    )


def renewal_outcomes(contracts: DataFrame, as_of) -> DataFrame:
    """Whether each ended term was renewed, and whether the renewal grew, shrank or stayed flat."""
    today = F.lit(to_date(as_of))
    terms = subscription_terms(booked_by(contracts, as_of, F.col("end_date") <= today))
    succ = successor_quantities(booked_by(contracts, as_of, F.col("start_date") <= today))
    j = terms.join(succ, TERM_KEYS, "left")
    renewed = F.col("next_quantity").isNotNull()
    outcome = (
        F.when(~renewed, "lost")
        .when(F.col("next_quantity") > F.col("quantity"), "up")
        .when(F.col("next_quantity") < F.col("quantity"), "down")
        .otherwise("flat")
    )
    return j.select(
        *TERM_KEYS, "quantity", renewed.alias("renewed"), "next_quantity", outcome.alias("outcome")
    )


def renewal_rate_by_month(outcomes: DataFrame) -> DataFrame:
    """Share of terms renewed by the month they ended, with up, down and flat counts."""
    agg = outcomes.groupBy(F.last_day("end_date").alias("month_end")).agg(
        F.count(F.lit(1)).alias("ending"),
        F.count(F.when(F.col("renewed"), 1)).alias("renewed"),
        F.count(F.when(F.col("outcome") == "up", 1)).alias("up"),
        F.count(F.when(F.col("outcome") == "down", 1)).alias("down"),
        F.count(F.when(F.col("outcome") == "flat", 1)).alias("flat"),
    )
    return agg.withColumn("renewal_rate", F.col("renewed").cast("double") / F.col("ending"))


def renewal_price_effect(contracts: DataFrame, as_of) -> DataFrame:
    """Whether renewals grew by seats or by price, per product and month in which the terms ended.

    ``value_before`` and ``value_after`` are the yearly values of the ended terms and of what renewed
    them; ``value_resized`` is that of the new seats at the old price.  So ``seat_index`` times
    ``price_index`` is the whole growth.  Renewals with an unknown amount or without seats are
    left out.  ``contracts`` holds each order once.
    """
    today = F.lit(to_date(as_of))
    used = contracts.where((F.col("contract_date") <= today) & (F.col("end_date") > F.col("start_date")) & (F.year("end_date") < 9999))
    yearly = F.col("contract_amount").cast("double") * 365 / F.datediff("end_date", "start_date")

    def side(rows: DataFrame, end: str, name: str) -> DataFrame:
        sums = rows.groupBy("account_id", "product_id", F.col(end).alias("end_date")).agg(
            F.sum("quantity").alias(f"seats_{name}"), F.sum(yearly).alias(f"value_{name}"), F.count_if(yearly.isNull()).alias("unknown")
        )
        return sums.where((F.col(f"seats_{name}") >= 1) & (F.col("unknown") == 0)).drop("unknown")

    renewals = side(used.where(F.col("end_date") <= today), "end_date", "before").join(
        side(used.where(F.col("start_date") <= today), "start_date", "after"), TERM_KEYS
    )
    resized = F.col("value_before") * F.col("seats_after") / F.col("seats_before")
    sums = renewals.groupBy("product_id", F.last_day("end_date").alias("month_end")).agg(
        F.count(F.lit(1)).alias("renewals"),
        F.sum("value_before").alias("value_before"),
        F.sum(resized).alias("value_resized"),
        F.sum("value_after").alias("value_after"),
    )
    return sums.select(
        "*",
        F.try_divide("value_resized", "value_before").alias("seat_index"),
        F.try_divide("value_after", "value_resized").alias("price_index"),
    )


def renewal_calendar(contracts: DataFrame, as_of, months: int = 12) -> DataFrame:
    """Terms coming up for renewal per month of the next ``months`` months, and how many already renewed."""
    as_of = to_date(as_of)
    horizon = F.add_months(F.lit(as_of), months)
    due = subscription_terms(
        booked_by(contracts, as_of, (F.col("end_date") > F.lit(as_of)) & (F.col("end_date") <= horizon))
    )
    starts = (
        contracts.where(F.col("contract_date") <= F.lit(as_of))
        .where((F.col("start_date") > F.lit(as_of)) & (F.col("start_date") <= horizon))
        .select("account_id", "product_id", F.col("start_date").alias("end_date"))
        .distinct()
        .withColumn("has_successor", F.lit(True))
    )
    j = due.join(starts, TERM_KEYS, "left")
    agg = j.groupBy(F.last_day("end_date").alias("month_end")).agg(
        F.count(F.lit(1)).alias("terms"),
        F.sum("quantity").alias("quantity"),
        (F.sum("amount").cast("double") / F.lit(12.0)).alias("monthly_arr_at_stake"),
        F.count(F.when(F.col("has_successor"), 1)).alias("renewed"),
    )
    return agg


def renewal_chains(terms: DataFrame) -> DataFrame:
    """Root and depth of each term's renewal chain, by pointer doubling.

    A term's predecessor is the term of the same account and product ending on
    its first start.  Each round joins every term with its current ancestor's
    ancestor, doubling the distance covered, so a chain of length ``n`` needs
    about ``log2(n)`` rounds; every round is a join of unique keys.  The loop
    runs until no pointer moves; terms end after they start, so chains cannot
    form a cycle.  The state is checkpointed each round to keep the lineage short.
    """
    t = terms.where(F.col("first_start") < F.col("end_date")).select(*TERM_KEYS, "first_start")
    keys = t.select(*TERM_KEYS)
    parent = t.join(
        keys.withColumnRenamed("end_date", "first_start").withColumn("has_parent", F.lit(True)),
        ["account_id", "product_id", "first_start"],
        "left",
    )
    state = parent.select(
        *TERM_KEYS,
        F.when(F.col("has_parent"), F.col("first_start")).otherwise(F.col("end_date")).alias("anc"),
        F.when(F.col("has_parent"), F.lit(1)).otherwise(F.lit(0)).alias("depth"),
        F.coalesce(F.col("has_parent"), F.lit(False)).alias("open"),
    ).checkpoint()
    while not state.where("open").isEmpty():
        hop = state.select(
            "account_id",
            "product_id",
            F.col("end_date").alias("anc"),
            F.col("anc").alias("anc2"),
            F.col("depth").alias("depth2"),
            F.col("open").alias("open2"),
        )
        j = state.join(hop, ["account_id", "product_id", "anc"], "left")
        state = j.select(
            *TERM_KEYS,
            F.when(F.col("open"), F.col("anc2")).otherwise(F.col("anc")).alias("anc"),
            F.when(F.col("open"), F.col("depth") + F.col("depth2")).otherwise(F.col("depth")).alias("depth"),
            F.when(F.col("open"), F.col("open2")).otherwise(F.lit(False)).alias("open"),
        ).checkpoint()
    return state.select(*TERM_KEYS, F.col("anc").alias("root_end_date"), F.col("depth").cast("int").alias("depth"))


def renewal_cohort_curve(contracts: DataFrame, as_of, renewals: int = 3) -> DataFrame:
    """Share of each booking month's new subscriptions that renewed at least once, twice, ... ``renewals`` times.

    A new subscription is the first term of a renewal chain; its cohort is the
    month of its earliest booking.  Renewals run for a year, so a subscription
    counts for ``terms`` renewals only if its first term ended at least
    ``terms - 1`` years before ``as_of``.
    """
    as_of = to_date(as_of)
    used = booked_by(contracts, as_of)
    depths = renewal_chains(subscription_terms(used)).groupBy(
        "account_id", "product_id", F.col("root_end_date").alias("end_date")
    ).agg(F.max("depth").alias("renewed"))
    booked = used.groupBy(*TERM_KEYS).agg(F.last_day(F.min("contract_date")).alias("cohort_month"))
    each = depths.join(booked, TERM_KEYS).select(
        "cohort_month", "end_date", "renewed", F.explode(F.sequence(F.lit(1), F.lit(renewals))).alias("terms")
    )
    old_enough = F.col("end_date") <= F.add_months(F.lit(as_of), -12 * (F.col("terms") - 1))
    return each.where(old_enough).groupBy("cohort_month", "terms").agg(
        F.count(F.lit(1)).alias("subscriptions"), F.count(F.when(F.col("renewed") >= F.col("terms"), 1)).alias("renewed")
    ).withColumn("share", F.col("renewed").cast("double") / F.col("subscriptions"))
