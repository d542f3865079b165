"""Recurring-revenue projection for the next twelve month ends.

For each future month end ``m`` after ``as_of``:

* ``contracted_arr`` - monthly revenue of contracts booked by ``as_of`` and
  active at ``m`` (the snapshot rule: ``start_date <= m < end_date``);
* ``expected_renewal_arr`` - for terms ending after ``as_of`` and on or before
  ``m`` without a renewal already booked, the term's monthly revenue times its
  chance to renew over the 60 days before expiry, ``1 - prod(1 - w_d * f / 100)``
  from the renewal day curve ``w_d`` and the seat factor ``f``; a renewal is
  assumed to carry the same amount for twelve months;
* ``expected_expansion_arr`` - for terms in force at ``as_of``, the chance of at
  least one add-on by ``m`` at the daily add-on rate, times the expected added
  seats of the add-on quantity curve, times the term's monthly revenue per seat;
* ``expected_winback_arr`` - for lapsed account-products, the chance of a
  return by ``m`` at the daily win-back rate of their band of days since
  expiry, times the monthly revenue of their last term.

All parts are sums over rows expanded to at most twelve future months,
grouped by month end with map-side partial aggregation.  Only the win-back part needs
contracts that have ended; the others read those that end after ``as_of``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlane.functions.dates import days_between, month_ends_before, to_date
from revlane.functions.dims import bounded_broadcast
from revlane.operators import cohorts
from revlane.operators.revenue import brought_together
from revlane.operators.terms import TERM_KEYS, booked_by, subscription_terms

HORIZON = 12


def _future_months(first_col, last_col) -> F.Column:
    """Month ends from ``first_col`` to ``last_col`` (month ends), empty when reversed."""
    return F.when(
        first_col <= last_col,
        F.sequence(F.trunc(first_col, "MM"), F.trunc(last_col, "MM"), F.expr("INTERVAL 1 MONTH")),
    ).otherwise(F.array().cast("array<date>"))


def renewal_chance(day_curves: DataFrame, base: float = 0.99, top: float = 0.9995) -> DataFrame:
    """Chance to renew over the whole due window per seat count ``q_key`` (10..26 stand for all)."""
    curve = day_curves.where(F.col("curve") == "renewal").select("days", "weight").dropDuplicates(["days"])
    factor = cohorts.renewal_factor(F.col("q_key"), base, top)
    daily = F.least(F.greatest(F.col("weight") * factor / F.lit(100.0), F.lit(0.0)), F.lit(0.999999))
    return (
        curve.select("weight", F.explode(F.sequence(F.lit(10), F.lit(26))).alias("q_key"))
        .groupBy("q_key")
        .agg((F.lit(1.0) - F.exp(F.sum(F.log1p(-daily)))).alias("p_renew"))
    )


def arr_projection(
    contracts: DataFrame,
    day_curves: DataFrame,
    winback_bands: DataFrame,
    qty_curves: DataFrame,
    as_of,
    horizon: int = HORIZON,
    addon_daily_prob: float = 0.05,
    base_recap_prob: float = 0.01,
) -> DataFrame:
    """Projected monthly recurring revenue per future month end, by source."""
    as_of = to_date(as_of)
    first_m = F.last_day(F.add_months(F.lit(as_of), 1))
    last_m = F.last_day(F.add_months(F.lit(as_of), horizon))
    used = booked_by(contracts, as_of, F.col("end_date") > F.lit(as_of))

    live = used.select(
        "contract_amount",
        F.explode(
            _future_months(F.greatest(F.last_day("start_date"), first_m), F.least(month_ends_before("end_date"), last_m))
        ).alias("m"),
    )
    contracted = live.groupBy(F.last_day("m").alias("month_end")).agg(
        (F.sum("contract_amount").cast("double") / 12).alias("contracted_arr")
    )

    terms = subscription_terms(used)
    booked_ahead = (F.col("contract_date") <= F.lit(as_of)) & (F.col("start_date") > F.lit(as_of))
    starts = contracts.where(booked_ahead).select("account_id", "product_id", F.col("start_date").alias("end_date")).distinct()
    chance = bounded_broadcast(renewal_chance(day_curves), size_of=day_curves)
    mean_added = qty_curves.where(F.col("curve") == "addon").agg(
        (F.sum(F.col("quantity") * F.col("weight")) / F.sum("weight")).alias("mean_added")
    ).first()["mean_added"] or 0.0
    p_day = addon_daily_prob / 100.0
    ahead = (
        terms.join(starts.withColumn("renewed", F.lit(True)), TERM_KEYS, "left")
        .withColumn("q_key", F.least(F.greatest(F.col("quantity"), F.lit(10)), F.lit(26)))
        .join(chance, "q_key", "left")
        .select(
            "end_date",
            F.when(F.col("renewed").isNull(), F.col("amount").cast("double") / 12 * F.coalesce(F.col("p_renew"), F.lit(0.0))).alias("renewal"),
            F.when(
                F.col("first_start") <= F.lit(as_of),
                F.col("amount").cast("double") / 12 / F.greatest(F.col("quantity"), F.lit(1)) * F.lit(mean_added),
            ).alias("per_addon"),
            F.explode(_future_months(first_m, last_m)).alias("m"),
        )
        .withColumn("month_end", F.last_day("m"))
    )
    renewed_then = F.col("month_end").between(F.last_day("end_date"), F.last_day(F.add_months("end_date", 11)))
    addon_by_then = F.lit(1.0) - F.pow(F.lit(1.0 - p_day), days_between("month_end", F.lit(as_of)))
    grown = ahead.groupBy("month_end").agg(
        F.sum(F.when(renewed_then, F.col("renewal"))).alias("expected_renewal_arr"),
        F.sum(F.when(F.col("month_end") < F.col("end_date"), F.col("per_addon") * addon_by_then)).alias("expected_expansion_arr"),
    )

    # All terms of an account and product are in one task, so the last one is found there with its amount.
    subscribed = booked_by(contracts.dropna(subset=cohorts.PAIR_KEYS), as_of)
    all_terms = subscription_terms(brought_together(subscribed, *cohorts.PAIR_KEYS)).withColumnRenamed("last_booked", "contract_date")
    wb = cohorts.winback_propensity(cohorts.lapsed_subscriptions(all_terms, as_of, "amount"), winback_bands, base_recap_prob)
    wb_rows = wb.select(
        (F.col("amount").cast("double") / 12).alias("value"),
        (F.coalesce(F.col("act_recap_prob"), F.lit(0.0)) / 100.0).alias("p"),
        F.explode(_future_months(first_m, last_m)).alias("m"),
    ).select(
        F.last_day("m").alias("month_end"),
        (F.col("value") * (F.lit(1.0) - F.pow(F.lit(1.0) - F.col("p"), days_between(F.last_day("m"), F.lit(as_of))))).alias("v"),
    )
    winbacks = wb_rows.groupBy("month_end").agg(F.sum("v").alias("expected_winback_arr"))

    months = contracted.sparkSession.range(1, horizon + 1).select(
        F.last_day(F.add_months(F.lit(as_of), F.col("id").cast("int"))).alias("month_end")
    )
    parts = ["contracted_arr", "expected_renewal_arr", "expected_expansion_arr", "expected_winback_arr"]
    out = (
        months.join(contracted, "month_end", "left")
        .join(grown, "month_end", "left")
        .join(winbacks, "month_end", "left")
        .fillna(0.0, parts)
    )
    return out.withColumn("projected_arr", sum((F.col(c) for c in parts[1:]), F.col(parts[0])))
