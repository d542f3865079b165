"""Campaign jobs against their own building blocks: selection, sizing and pricing line up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from revlane.functions.draws import keyed_uniform
from revlane.operators import cohorts, sampling
from revlane.plans import subscriptions
from revlane.sources.tables import Tables

AS_OF = dt.date(2026, 6, 30)


def test_renewal_campaign_selection_and_resize(spark, sf001):
    t = Tables(spark, sf001)
    got = subscriptions.renewal_campaign(spark, sf001)
    keys = [F.lit(AS_OF), "account_id", "product_id", "end_date"]
    scored = cohorts.renewal_propensity(cohorts.renewals_due(t.contracts, AS_OF), t.day_curves)
    kept = scored.where(keyed_uniform(42, "renew", *keys) <= F.col("act_renewal_prob"))
    assert got.count() == kept.count()
    types = sampling.assign_change_type(cohorts.renewals_due(t.contracts, AS_OF), AS_OF, 42)
    joined = got.join(
        types.select("account_id", "product_id", F.col("end_date").alias("start_date"), F.col("change_type").alias("want")),
        ["account_id", "product_id", "start_date"],
    ).join(kept.select("account_id", "product_id", F.col("end_date").alias("start_date"), "active_quantity"), ["account_id", "product_id", "start_date"])
    assert joined.count() == got.count()
    assert joined.where(F.col("change_type") != F.col("want")).count() == 0
    flat = joined.where(F.col("change_type") == "flat")
    assert flat.where(F.col("quantity") != F.col("active_quantity")).count() == 0
    assert got.where(F.col("end_date") != F.add_months("start_date", 12)).count() == 0
    assert got.where(F.col("contract_date") != F.lit(AS_OF)).count() == 0


def test_addon_and_winback_selection_counts(spark, sf001):
    t = Tables(spark, sf001)
    add = subscriptions.addon_campaign(spark, sf001)
    eligible = cohorts.addon_eligible(t.contracts, AS_OF)
    keys = [F.lit(AS_OF), "account_id", "product_id", "end_date"]
    assert add.count() == eligible.where(keyed_uniform(42, "addon", *keys) <= F.lit(0.05)).count()
    assert add.where(F.col("start_date") != F.lit(AS_OF)).count() == 0
    win = subscriptions.winback_campaign(spark, sf001)
    scored = cohorts.winback_propensity(cohorts.lapsed_subscriptions(t.contracts, AS_OF), t.winback_bands)
    wkeys = [F.lit(AS_OF), "account_id", "product_id"]
    assert win.count() == scored.where(keyed_uniform(42, "winback", *wkeys) <= F.col("act_recap_prob")).count()


def test_new_logo_campaign_one_row_per_kept_product(spark, sf001):
    t = Tables(spark, sf001)
    got = subscriptions.new_logo_campaign(spark, sf001)
    assert got.count() == got.select("product_id").distinct().count()
    rate = cohorts.acquisition_rate(cohorts.launched_products(t.products, AS_OF), t.logo_curve, AS_OF)
    prospects = subscriptions.sample_one_per_group(spark, sf001).where(F.col("customer_id").isNotNull())
    kept = rate.where(F.col("prob").isNotNull()).join(prospects, "product_id").where(
        keyed_uniform(42, "newlogo", F.lit(AS_OF), "product_id") <= F.col("prob")
    )
    assert got.count() == kept.count()
    pairs = got.join(kept.select("product_id", F.col("customer_id").alias("account_id")), ["product_id", "account_id"])
    assert pairs.count() == got.count()
