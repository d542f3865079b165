"""A day's orders from the cohorts: select by score, size from weight curves, price.

Each campaign chains cohort -> reproducible Bernoulli selection -> inverse-CDF
sizing -> pricing, with every draw keyed by the booking date and the row's
keys, so the same inputs always give the same orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlane.functions.dates import days_between, to_date
from revlane.functions.dims import bounded_broadcast
from revlane.functions.draws import keyed_uniform
from revlane.operators import cohorts, pricing, sampling

ADDON_DAILY_PROB = 0.05
BASE_RECAP_PROB = 0.01
RENEWAL_UPSELL_PROB = 12.5
RENEWAL_DOWNSELL_PROB = 10.0

OUTPUT = ["account_id", "product_id", "contract_date", "contract_amount", "quantity", "start_date", "end_date"]


def _ptypes(df: DataFrame, products: DataFrame) -> DataFrame:
    return df.join(bounded_broadcast(products.select("product_id", "ptype_id")), "product_id", "left")


def renewal_campaign(
    contracts: DataFrame,
    day_curves: DataFrame,
    qty_curves: DataFrame,
    products: DataFrame,
    prices: DataFrame,
    as_of,
    seed=42,
    up: float = RENEWAL_UPSELL_PROB,
    down: float = RENEWAL_DOWNSELL_PROB,
) -> DataFrame:
    """Renewals booked on ``as_of``: due terms kept by their score, resized up or down, priced."""
    as_of = to_date(as_of)
    keys = [F.lit(as_of), "account_id", "product_id", "end_date"]
    scored = cohorts.renewal_propensity(cohorts.renewals_due(contracts, as_of), day_curves)
    kept = scored.where(keyed_uniform(seed, "renew", *keys) <= F.col("act_renewal_prob"))
    kept = kept.withColumn(
        "change_type",
        sampling.change_type(keyed_uniform(seed, "updown", *keys), F.col("active_quantity"), up, down),
    )
    kept = _ptypes(kept, products)
    bands = sampling.cdf_bands(qty_curves, day_curves)
    kept = sampling.weighted_assign(kept, bands, keyed_uniform(seed, "upsize", *keys), "qty_curves", "upsell", "_up", "ptype_id")
    kept = sampling.weighted_assign(kept, bands, keyed_uniform(seed, "downsize", *keys), "qty_curves", "downsell", "_down", "ptype_id")
    size = F.when(F.col("change_type") == "up", F.col("_up")).when(F.col("change_type") == "down", F.col("_down"))
    kept = kept.withColumn(
        "quantity", pricing.resized_quantity(F.col("active_quantity"), F.col("change_type"), size.cast("long"))
    ).withColumn("contract_date", F.lit(as_of))
    priced = pricing.with_unit_price(kept, prices, "contract_date", "quantity")
    return priced.select(
        "account_id",
        "product_id",
        "contract_date",
        (F.col("quantity") * F.col("unit_price")).alias("contract_amount"),
        "quantity",
        F.col("end_date").alias("start_date"),
        F.add_months("end_date", 12).alias("end_date"),
        "change_type",
    )


def addon_campaign(
    contracts: DataFrame,
    day_curves: DataFrame,
    qty_curves: DataFrame,
    products: DataFrame,
    prices: DataFrame,
    as_of,
    seed=42,
    daily_prob: float = ADDON_DAILY_PROB,
) -> DataFrame:
    """Add-ons booked on ``as_of`` from eligible terms, sized from the add-on curve, prorated."""
    as_of = to_date(as_of)
    keys = [F.lit(as_of), "account_id", "product_id", "end_date"]
    eligible = cohorts.addon_eligible(contracts, as_of)
    kept = eligible.where(keyed_uniform(seed, "addon", *keys) <= F.lit(daily_prob))
    kept = _ptypes(kept, products)
    bands = sampling.cdf_bands(qty_curves, day_curves)
    kept = sampling.weighted_assign(kept, bands, keyed_uniform(seed, "addsize", *keys), "qty_curves", "addon", "_size", "ptype_id")
    kept = kept.withColumn("quantity", F.col("_size").cast("long")).withColumn("contract_date", F.lit(as_of))
    priced = pricing.with_unit_price(
        kept, prices, "contract_date", F.col("active_quantity") + F.col("quantity")
    )
    return priced.select(
        "account_id",
        "product_id",
        "contract_date",
        pricing.prorated_amount(F.col("unit_price"), F.col("quantity"), days_between("end_date", "contract_date")).alias(
            "contract_amount"
        ),
        "quantity",
        F.col("contract_date").alias("start_date"),
        "end_date",
    )


def _price_term(kept: DataFrame, prices: DataFrame, as_of) -> DataFrame:
    kept = kept.withColumn("contract_date", F.lit(as_of))
    priced = pricing.with_unit_price(kept, prices, "contract_date", "quantity")
    start = F.date_add(F.col("contract_date"), F.col("lead"))
    return priced.select(
        "account_id",
        "product_id",
        "contract_date",
        (F.col("quantity") * F.col("unit_price")).alias("contract_amount"),
        "quantity",
        start.alias("start_date"),
        F.add_months(start, 12).alias("end_date"),
    )


def winback_campaign(
    contracts: DataFrame,
    bands_table: DataFrame,
    day_curves: DataFrame,
    qty_curves: DataFrame,
    products: DataFrame,
    prices: DataFrame,
    as_of,
    seed=42,
    base: float = BASE_RECAP_PROB,
) -> DataFrame:
    """Win-back orders booked on ``as_of`` from lapsed account-products."""
    as_of = to_date(as_of)
    keys = [F.lit(as_of), "account_id", "product_id"]
    scored = cohorts.winback_propensity(cohorts.lapsed_subscriptions(contracts, as_of), bands_table, base)
    kept = scored.where(keyed_uniform(seed, "winback", *keys) <= F.col("act_recap_prob"))
    kept = _ptypes(kept, products)
    bands = sampling.cdf_bands(qty_curves, day_curves)
    kept = sampling.weighted_assign(kept, bands, keyed_uniform(seed, "wbsize", *keys), "qty_curves", "winback", "_size", "ptype_id")
    kept = sampling.weighted_assign(kept, bands, keyed_uniform(seed, "wblead", *keys), "day_curves", "lead_time", "lead")
    kept = kept.withColumn("quantity", F.col("_size").cast("long"))
    return _price_term(kept, prices, as_of)


def new_logo_campaign(
    customers: DataFrame,
    products: DataFrame,
    contracts: DataFrame,
    logo_curve: DataFrame,
    day_curves: DataFrame,
    qty_curves: DataFrame,
    prices: DataFrame,
    as_of,
    seed=42,
) -> DataFrame:
    """One prospect per launched product, bought today with the acquisition rate, sized and priced."""
    as_of = to_date(as_of)
    launched = cohorts.launched_products(products, as_of)
    rate = cohorts.acquisition_rate(launched, logo_curve, as_of).where(F.col("prob").isNotNull())
    prospects = prospect_per_product(customers, launched, contracts, as_of, seed).where(
        F.col("customer_id").isNotNull()
    )
    keys = [F.lit(as_of), "product_id"]
    j = rate.join(prospects, "product_id")
    kept = j.where(keyed_uniform(seed, "newlogo", *keys) <= F.col("prob"))
    bands = sampling.cdf_bands(qty_curves, day_curves)
    kept = sampling.weighted_assign(kept, bands, keyed_uniform(seed, "newsize", *keys), "qty_curves", "new", "_size", "ptype_id")
    kept = sampling.weighted_assign(kept, bands, keyed_uniform(seed, "newlead", *keys), "day_curves", "lead_time", "lead")
    kept = kept.withColumn("quantity", F.col("_size").cast("long")).withColumn("account_id", F.col("customer_id"))
    return _price_term(kept, prices, as_of)


def prospect_per_product(customers: DataFrame, launched: DataFrame, contracts: DataFrame, as_of, seed=42) -> DataFrame:
    """For each launched product, the never-sold customer with the smallest draw (ties: lower id)."""
    as_of = to_date(as_of)
    pairs = cohorts.whitespace_pairs(customers, launched, contracts, as_of)
    draw = keyed_uniform(seed, "prospect", F.lit(as_of), "product_id", "customer_id")
    return sampling.sample_one_per_group(pairs, launched, "product_id", "customer_id", draw)


def renewal_expectation(scored: DataFrame) -> DataFrame:
    """Expected renewals and seats booked today per product from daily renewal scores."""
    p = F.col("act_renewal_prob") / F.lit(100.0)
    return scored.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("due_terms"),
        F.count(F.when(F.col("eligible_for_renewal"), 1)).alias("eligible_terms"),
        F.coalesce(F.sum(p), F.lit(0.0)).alias("expected_renewals"),
        F.coalesce(F.sum(p * F.col("active_quantity")), F.lit(0.0)).alias("expected_seats"),
    )
