"""Subscription-term, cohort, campaign and curve-fitting jobs over a folder of stored tables.

Each job takes ``(spark, folder)`` and returns a DataFrame.  Dates default to
the reporting date ``AS_OF``; cohort jobs read only contracts booked by then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from revlane.operators import campaigns, cohorts, fitting, sampling, terms
from revlane.operators.ledger import ledger_dedupe
from revlane.sources.tables import Tables

AS_OF = dt.date(2026, 6, 30)
SEED = 42


def subscription_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Contracts grouped into terms: same account and product ending on the same date."""
    c = Tables(spark, folder).contracts
    return terms.subscription_terms(terms.distinct_contracts(c))


def renewal_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each ended term renewed, and whether it grew, shrank or stayed flat."""
    return terms.renewal_outcomes(Tables(spark, folder).contracts, AS_OF)


def renewal_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Share of terms renewed by the month they ended."""
    return terms.renewal_rate_by_month(terms.renewal_outcomes(Tables(spark, folder).contracts, AS_OF))


def renewal_price_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Whether renewals grew through more seats or through higher prices, per product and month."""
    return terms.renewal_price_effect(ledger_dedupe(Tables(spark, folder).contracts), AS_OF)


def renewal_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Terms coming up for renewal in each of the next twelve months."""
    return terms.renewal_calendar(Tables(spark, folder).contracts, AS_OF)


def renewal_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Root and depth of each term's chain of renewals."""
    c = Tables(spark, folder).contracts
    return terms.renewal_chains(terms.subscription_terms(terms.distinct_contracts(c)))


def renewal_cohort_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each booking month's new subscriptions that renewed at least once, twice and three times."""
    return terms.renewal_cohort_curve(Tables(spark, folder).contracts, AS_OF)


def renewals_due(spark: SparkSession, folder: str) -> DataFrame:
    """Terms ending within the next 60 days, with seats and renewal eligibility."""
    return cohorts.renewals_due(Tables(spark, folder).contracts, AS_OF)


def renewal_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Daily renewal score of each due term."""
    t = Tables(spark, folder)
    return cohorts.renewal_propensity(cohorts.renewals_due(t.contracts, AS_OF), t.day_curves)


def renewal_expectation(spark: SparkSession, folder: str) -> DataFrame:
    """Expected renewals and seats booked today per product."""
    t = Tables(spark, folder)
    return campaigns.renewal_expectation(
        cohorts.renewal_propensity(cohorts.renewals_due(t.contracts, AS_OF), t.day_curves)
    )


def active_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Seats in force per term on the reporting date."""
    return cohorts.active_subscriptions(Tables(spark, folder).contracts, AS_OF)


def addon_eligible(spark: SparkSession, folder: str) -> DataFrame:
    """Active terms that can take an add-on today."""
    return cohorts.addon_eligible(Tables(spark, folder).contracts, AS_OF)


def lapsed_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Account-products whose last contract has ended: the win-back pool."""
    return cohorts.lapsed_subscriptions(Tables(spark, folder).contracts, AS_OF)


def winback_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Win-back score of each lapsed account-product."""
    t = Tables(spark, folder)
    return cohorts.winback_propensity(cohorts.lapsed_subscriptions(t.contracts, AS_OF), t.winback_bands)


def launched_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products on sale at the reporting date with their age in months."""
    return cohorts.launched_products(Tables(spark, folder).products, AS_OF)


def acquisition_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Daily chance of a new customer for each launched product."""
    t = Tables(spark, folder)
    return cohorts.acquisition_rate(cohorts.launched_products(t.products, AS_OF), t.logo_curve, AS_OF)


def whitespace_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Customer and launched-product pairs never under contract together."""
    t = Tables(spark, folder)
    return cohorts.whitespace_pairs(t.customers, cohorts.launched_products(t.products, AS_OF), t.contracts, AS_OF)


def sample_one_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """One reproducible random prospect per launched product."""
    t = Tables(spark, folder)
    return campaigns.prospect_per_product(
        t.customers, cohorts.launched_products(t.products, AS_OF), t.contracts, AS_OF, SEED
    )


def assign_change_type(spark: SparkSession, folder: str) -> DataFrame:
    """Upsell, downsell or flat label of each due term from one draw."""
    return sampling.assign_change_type(cohorts.renewals_due(Tables(spark, folder).contracts, AS_OF), AS_OF, SEED)


def renewal_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Renewals booked on the reporting date: selected, resized and priced."""
    t = Tables(spark, folder)
    return campaigns.renewal_campaign(t.contracts, t.day_curves, t.qty_curves, t.products, t.price_book, AS_OF, SEED)


def addon_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Add-ons booked on the reporting date from eligible terms."""
    t = Tables(spark, folder)
    return campaigns.addon_campaign(t.contracts, t.day_curves, t.qty_curves, t.products, t.price_book, AS_OF, SEED)


def winback_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Win-back orders booked on the reporting date."""
    t = Tables(spark, folder)
    return campaigns.winback_campaign(
        t.contracts, t.winback_bands, t.day_curves, t.qty_curves, t.products, t.price_book, AS_OF, SEED
    )


def new_logo_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """New-customer orders booked on the reporting date, one prospect per product."""
    t = Tables(spark, folder)
    return campaigns.new_logo_campaign(
        t.customers, t.products, t.contracts, t.logo_curve, t.day_curves, t.qty_curves, t.price_book, AS_OF, SEED
    )


def fit_quantity_curve(spark: SparkSession, folder: str) -> DataFrame:
    """New-order quantity weights per product type, refit from first orders."""
    t = Tables(spark, folder)
    return fitting.fit_quantity_curve(t.contracts, t.products, AS_OF)


def fit_lead_time_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Booking-to-start lead-time weights, refit from booked contracts."""
    return fitting.fit_lead_time_curve(Tables(spark, folder).contracts, AS_OF)


def fit_renewal_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of renewing by days to expiry, refit from when past terms were renewed."""
    return fitting.fit_renewal_curve(Tables(spark, folder).contracts, AS_OF)


def fit_change_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Upsell and downsell size weights per product type, refit from renewals."""
    t = Tables(spark, folder)
    return fitting.fit_change_curves(terms.renewal_outcomes(t.contracts, AS_OF), t.products)


def fit_acquisition_curve(spark: SparkSession, folder: str) -> DataFrame:
    """New customers per product-month by product type and age."""
    t = Tables(spark, folder)
    return fitting.fit_acquisition_curve(t.contracts, t.products, AS_OF)


def fit_winback_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Daily win-back rates per band of days since expiry, refit from lapses and returns."""
    t = Tables(spark, folder)
    return fitting.fit_winback_rates(t.contracts, t.winback_bands, AS_OF)




TRAIN_BEFORE = dt.date(2025, 7, 1)


def renewal_model(spark: SparkSession, folder: str) -> DataFrame:
    """Chance to renew of each term ending in the last year, learned from earlier terms."""
    from revlane.operators import models

    t = Tables(spark, folder)
    return models.renewal_model(t.contracts, t.customers, t.products, None, AS_OF, TRAIN_BEFORE, TRAIN_BEFORE)


def addon_model(spark: SparkSession, folder: str) -> DataFrame:
    """Chance to take an add-on of each term ending in the last year, learned from earlier terms."""
    from revlane.operators import models

    t = Tables(spark, folder)
    return models.addon_model(t.contracts, t.customers, t.products, None, AS_OF, TRAIN_BEFORE, TRAIN_BEFORE)


def arr_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Projected monthly recurring revenue for the next twelve month ends, by source."""
    from revlane.operators import projection

    t = Tables(spark, folder)
    return projection.arr_projection(t.contracts, t.day_curves, t.winback_bands, t.qty_curves, AS_OF)


# Plain-SQL statements of the same results, for checking against DuckDB over the same tables.

_USED = "used AS (SELECT DISTINCT * FROM contracts WHERE contract_date <= DATE '2026-06-30')"

SUBSCRIPTION_TERMS_SQL = """
WITH dc AS (SELECT DISTINCT * FROM contracts)
SELECT account_id, product_id, end_date, sum(quantity) AS quantity, sum(contract_amount) AS amount,
       min(start_date) AS first_start, max(contract_date) AS last_booked, count(*) AS contracts
FROM dc GROUP BY 1, 2, 3
"""

RENEWAL_COHORT_CURVE_SQL = f"""
WITH RECURSIVE {_USED},
t AS (SELECT account_id, product_id, end_date, min(start_date) AS first_start, min(contract_date) AS booked
      FROM used GROUP BY 1, 2, 3 HAVING min(start_date) < end_date),
chain AS (
  SELECT account_id, product_id, end_date, end_date AS root, booked, 0 AS depth FROM t
  WHERE NOT EXISTS (SELECT 1 FROM t p WHERE p.account_id = t.account_id AND p.product_id = t.product_id AND p.end_date = t.first_start)
  UNION ALL
  SELECT t.account_id, t.product_id, t.end_date, c.root, c.booked, c.depth + 1
  FROM chain c JOIN t ON t.account_id = c.account_id AND t.product_id = c.product_id AND t.first_start = c.end_date),
subs AS (SELECT root, CAST(last_day(booked) AS DATE) AS cohort_month, max(depth) AS renewals
         FROM chain GROUP BY account_id, product_id, root, booked)
SELECT cohort_month, k.terms, count(*) AS subscriptions, count(*) FILTER (WHERE renewals >= k.terms) AS renewed,
       count(*) FILTER (WHERE renewals >= k.terms) / count(*) AS share
FROM subs JOIN (VALUES (1, DATE '2026-06-30'), (2, DATE '2025-06-30'), (3, DATE '2024-06-30')) k(terms, latest) ON root <= k.latest
GROUP BY 1, 2
"""

RENEWAL_OUTCOMES_SQL = f"""
WITH {_USED},
terms AS (SELECT account_id, product_id, end_date, sum(quantity) AS quantity FROM used
          WHERE end_date <= DATE '2026-06-30' GROUP BY 1, 2, 3),
succ AS (SELECT account_id, product_id, start_date AS end_date, sum(quantity) AS next_quantity FROM used GROUP BY 1, 2, 3)
SELECT t.account_id, t.product_id, t.end_date, t.quantity, s.next_quantity IS NOT NULL AS renewed, s.next_quantity,
       CASE WHEN s.next_quantity IS NULL THEN 'lost' WHEN s.next_quantity > t.quantity THEN 'up'
            WHEN s.next_quantity < t.quantity THEN 'down' ELSE 'flat' END AS outcome
FROM terms t LEFT JOIN succ s USING (account_id, product_id, end_date)
"""

RENEWAL_RATE_BY_MONTH_SQL = f"""
WITH o AS ({RENEWAL_OUTCOMES_SQL})
SELECT CAST(last_day(end_date) AS DATE) AS month_end, count(*) AS ending, count(*) FILTER (WHERE renewed) AS renewed,
       count(*) FILTER (WHERE outcome = 'up') AS up, count(*) FILTER (WHERE outcome = 'down') AS down,
       count(*) FILTER (WHERE outcome = 'flat') AS flat,
       CAST(count(*) FILTER (WHERE renewed) AS DOUBLE) / count(*) AS renewal_rate
FROM o GROUP BY 1
"""

RENEWAL_PRICE_EFFECT_SQL = """
WITH used AS (
    SELECT DISTINCT * EXCLUDE (contract_id), CAST(contract_amount AS DOUBLE) * 365 / (end_date - start_date) AS yearly
    FROM contracts WHERE contract_date <= DATE '2026-06-30' AND end_date > start_date AND end_date < DATE '9999-12-31'),
t AS (SELECT account_id, product_id, end_date, sum(quantity) AS seats, sum(yearly) AS v, count(*) - count(yearly) AS unknown
      FROM used WHERE end_date <= DATE '2026-06-30' GROUP BY ALL),
s AS (SELECT account_id, product_id, start_date AS end_date, sum(quantity) AS seats, sum(yearly) AS v, count(*) - count(yearly) AS unknown
      FROM used GROUP BY ALL),
g AS (SELECT product_id, CAST(last_day(end_date) AS DATE) AS month_end, count(*) AS renewals, sum(t.v) AS value_before,
             sum(t.v * s.seats / t.seats) AS value_resized, sum(s.v) AS value_after
      FROM t JOIN s USING (account_id, product_id, end_date)
      WHERE t.unknown = 0 AND s.unknown = 0 AND t.seats >= 1 AND s.seats >= 1 GROUP BY ALL)
SELECT *, value_resized / nullif(value_before, 0) AS seat_index, value_after / nullif(value_resized, 0) AS price_index FROM g
"""

RENEWAL_CALENDAR_SQL = f"""
WITH {_USED},
terms AS (SELECT account_id, product_id, end_date, sum(quantity) AS quantity, sum(contract_amount) AS amount FROM used
          WHERE end_date > DATE '2026-06-30' AND end_date <= DATE '2027-06-30' GROUP BY 1, 2, 3)
SELECT CAST(last_day(end_date) AS DATE) AS month_end, count(*) AS terms, sum(quantity) AS quantity,
       CAST(sum(amount) AS DOUBLE) / 12 AS monthly_arr_at_stake,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM used u WHERE u.account_id = t.account_id
                        AND u.product_id = t.product_id AND u.start_date = t.end_date)) AS renewed
FROM terms t GROUP BY 1
"""

RENEWALS_DUE_SQL = f"""
WITH {_USED},
due AS (SELECT account_id, product_id, end_date, sum(quantity) AS active_quantity FROM used
        WHERE end_date >= DATE '2026-06-30' AND end_date <= DATE '2026-06-30' + INTERVAL 59 DAY GROUP BY 1, 2, 3)
SELECT d.account_id, d.product_id, d.end_date, d.active_quantity,
       CAST(d.end_date - DATE '2026-06-30' + 1 AS INTEGER) AS days_to_expiry,
       NOT EXISTS (SELECT 1 FROM used u WHERE u.account_id = d.account_id AND u.product_id = d.product_id
                   AND u.start_date = d.end_date) AS eligible_for_renewal
FROM due d
"""

RENEWAL_PROPENSITY_SQL = f"""
WITH due AS ({RENEWALS_DUE_SQL}),
w AS (SELECT DISTINCT days, weight FROM day_curves WHERE curve = 'renewal')
SELECT d.*, CASE WHEN NOT eligible_for_renewal THEN 0.0
    ELSE w.weight * CASE WHEN active_quantity <= 10 THEN 0.99 WHEN active_quantity > 25 THEN 0.9995
                         ELSE (active_quantity - 9) / 15.0 * (0.9995 - 0.99) + 0.99 END END AS act_renewal_prob
FROM due d LEFT JOIN w ON w.days = d.days_to_expiry
"""

RENEWAL_EXPECTATION_SQL = f"""
WITH p AS ({RENEWAL_PROPENSITY_SQL})
SELECT product_id, count(*) AS due_terms, count(*) FILTER (WHERE eligible_for_renewal) AS eligible_terms,
       coalesce(sum(act_renewal_prob / 100), 0) AS expected_renewals,
       coalesce(sum(act_renewal_prob / 100 * active_quantity), 0) AS expected_seats
FROM p GROUP BY 1
"""

ACTIVE_SUBSCRIPTIONS_SQL = f"""
WITH {_USED}
SELECT account_id, product_id, end_date, sum(quantity) AS active_quantity FROM used
WHERE start_date < DATE '2026-06-30' AND end_date >= DATE '2026-06-30' GROUP BY 1, 2, 3
"""

ADDON_ELIGIBLE_SQL = f"""
WITH a AS ({ACTIVE_SUBSCRIPTIONS_SQL})
SELECT * FROM a WHERE end_date > DATE '2026-06-30' AND NOT EXISTS (
    SELECT 1 FROM contracts c WHERE c.account_id = a.account_id AND c.product_id = a.product_id
      AND c.contract_date <= DATE '2026-06-30' AND c.start_date >= DATE '2026-06-30')
"""

LAPSED_SUBSCRIPTIONS_SQL = """
SELECT account_id, product_id, max(end_date) AS last_end, CAST(DATE '2026-06-30' - max(end_date) AS INTEGER) AS days_since_exp
FROM contracts WHERE contract_date <= DATE '2026-06-30' GROUP BY 1, 2 HAVING max(end_date) < DATE '2026-06-30'
"""

WINBACK_PROPENSITY_SQL = f"""
WITH l AS ({LAPSED_SUBSCRIPTIONS_SQL}),
m AS (SELECT l.*, b.recap_prob, row_number() OVER (PARTITION BY l.account_id, l.product_id ORDER BY b.min_days) AS rk
      FROM l LEFT JOIN winback_bands b ON l.days_since_exp BETWEEN b.min_days AND b.max_days)
SELECT account_id, product_id, last_end, days_since_exp, recap_prob * 0.01 AS act_recap_prob FROM m WHERE rk = 1
"""

LAUNCHED_PRODUCTS_SQL = """
SELECT product_id, ptype_id, intro_date,
       CAST(12 * (2026 - year(intro_date)) + 6 - month(intro_date) AS INTEGER) AS months_since_launch
FROM products WHERE intro_date <= DATE '2026-06-30'
"""

ACQUISITION_RATE_SQL = f"""
WITH l AS ({LAUNCHED_PRODUCTS_SQL}), c AS (SELECT DISTINCT * FROM logo_curve)
SELECT l.product_id, l.ptype_id, l.months_since_launch, c.new_logos_per_month,
       c.new_logos_per_month / 30.0 * 100 AS prob
FROM l LEFT JOIN c ON c.ptype_id = l.ptype_id AND c.months_since_launch = least(l.months_since_launch, 12)
"""

WHITESPACE_PAIRS_SQL = f"""
WITH l AS ({LAUNCHED_PRODUCTS_SQL})
SELECT cu.customer_id, l.product_id FROM customers cu CROSS JOIN l
WHERE NOT EXISTS (SELECT 1 FROM contracts c WHERE c.contract_date <= DATE '2026-06-30'
                  AND c.account_id = cu.customer_id AND c.product_id = l.product_id)
"""

DRAW_SQL = "((CAST(('0x' || substr(md5({text}), 1, 8)) AS UBIGINT) + 0.5) / 4294967296.0 * 100)"

SAMPLE_ONE_PER_GROUP_SQL = f"""
WITH w AS ({WHITESPACE_PAIRS_SQL}), l AS ({LAUNCHED_PRODUCTS_SQL}),
d AS (SELECT product_id, customer_id,
             {DRAW_SQL.format(text="'42|prospect|2026-06-30|' || product_id || '|' || customer_id")} AS u FROM w),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY u, customer_id) AS rk FROM d)
SELECT l.product_id, r.customer_id FROM l LEFT JOIN r ON r.product_id = l.product_id AND r.rk = 1
"""

ASSIGN_CHANGE_TYPE_SQL = f"""
WITH d AS ({RENEWALS_DUE_SQL}),
u AS (SELECT account_id, product_id, end_date, active_quantity,
             {DRAW_SQL.format(text="'42|updown|2026-06-30|' || account_id || '|' || product_id || '|' || strftime(end_date, '%Y-%m-%d')")} AS u
      FROM d)
SELECT account_id, product_id, end_date, u,
       CASE WHEN u <= 12.5 THEN 'up' WHEN active_quantity <> 1 AND u >= 90.0 THEN 'down' ELSE 'flat' END AS change_type
FROM u
"""

_FIRSTS = f"""
{_USED},
firsts AS (SELECT * FROM (SELECT u.*, row_number() OVER (PARTITION BY account_id, product_id
                                                        ORDER BY start_date, contract_id) AS rk FROM used u) WHERE rk = 1)
"""

FIT_QUANTITY_CURVE_SQL = f"""
WITH {_FIRSTS},
c AS (SELECT p.ptype_id, f.quantity, count(*) AS orders FROM firsts f JOIN products p USING (product_id) GROUP BY 1, 2),
w AS (SELECT ptype_id, quantity, orders, 100.0 * orders / sum(orders) OVER (PARTITION BY ptype_id) AS weight FROM c)
SELECT *, sum(weight) OVER (PARTITION BY ptype_id ORDER BY quantity) AS running_total FROM w
"""

FIT_LEAD_TIME_CURVE_SQL = f"""
WITH {_USED},
c AS (SELECT CAST(start_date - contract_date AS INTEGER) AS days, count(*) AS contracts FROM used
      WHERE start_date - contract_date BETWEEN 1 AND 60 GROUP BY 1),
w AS (SELECT days, contracts, 100.0 * contracts / sum(contracts) OVER () AS weight FROM c)
SELECT *, sum(weight) OVER (ORDER BY days DESC) AS running_total FROM w
"""

FIT_RENEWAL_CURVE_SQL = f"""
WITH {_USED},
ended AS (SELECT DISTINCT account_id, product_id, end_date FROM used WHERE end_date <= DATE '2026-06-30'),
r AS (SELECT e.end_date - min(u.contract_date) + 1 AS ahead
      FROM ended e LEFT JOIN used u ON u.account_id = e.account_id AND u.product_id = e.product_id AND u.start_date = e.end_date
      GROUP BY e.account_id, e.product_id, e.end_date),
d AS (SELECT CAST(days AS INTEGER) AS days,
             (SELECT count(*) FROM r WHERE ahead IS NULL OR ahead <= days) AS at_risk,
             (SELECT count(*) FROM r WHERE ahead = days) AS renewals
      FROM range(1, 61) t(days)),
w AS (SELECT *, 100.0 * renewals / nullif(sum(renewals) OVER (), 0) AS weight FROM d)
SELECT days, at_risk, renewals, weight, sum(weight) OVER (ORDER BY days DESC) AS running_total,
       100.0 * renewals / nullif(at_risk, 0) AS daily_rate
FROM w
"""

FIT_CHANGE_CURVES_SQL = f"""
WITH o AS ({RENEWAL_OUTCOMES_SQL}),
c AS (SELECT CASE WHEN outcome = 'up' THEN 'upsell' ELSE 'downsell' END AS curve, p.ptype_id,
             abs(next_quantity - quantity) AS size, count(*) AS terms
      FROM o JOIN products p USING (product_id) WHERE outcome IN ('up', 'down') GROUP BY 1, 2, 3),
w AS (SELECT curve, ptype_id, size, terms, 100.0 * terms / sum(terms) OVER (PARTITION BY curve, ptype_id) AS weight FROM c)
SELECT *, sum(weight) OVER (PARTITION BY curve, ptype_id ORDER BY size) AS running_total FROM w
"""

FIT_ACQUISITION_CURVE_SQL = f"""
WITH {_FIRSTS},
prods AS (SELECT product_id, ptype_id, intro_date,
                 12 * (2026 - year(intro_date)) + 6 - month(intro_date) AS msl
          FROM products WHERE intro_date <= DATE '2026-06-30'),
exposure AS (SELECT ptype_id, least(k, 12) AS age, count(*) AS product_months
             FROM prods, range(1, 100000) AS t(k) WHERE k <= msl GROUP BY 1, 2),
orders AS (SELECT p.ptype_id,
                  least(12 * (year(f.contract_date) - year(p.intro_date)) + month(f.contract_date) - month(p.intro_date), 12) AS age,
                  count(*) AS first_orders
           FROM firsts f JOIN prods p USING (product_id) GROUP BY 1, 2)
SELECT e.ptype_id, CAST(e.age AS INTEGER) AS age, coalesce(o.first_orders, 0) AS first_orders, e.product_months,
       coalesce(o.first_orders, 0) / e.product_months AS new_logos_per_month
FROM exposure e LEFT JOIN orders o ON o.ptype_id = e.ptype_id AND o.age = e.age
"""
