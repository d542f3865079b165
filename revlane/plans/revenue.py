"""Recurring-revenue jobs over a folder of stored tables.

Each job takes ``(spark, folder)``, reads the tables it needs from ``folder``
and returns a DataFrame.  The SQL constants state the same results in plain
logical form (an interval join to a month spine, ``LAG`` by row) for
checking against DuckDB over the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlane.operators import recognition
from revlane.operators import revenue as rv
from revlane.operators import revenue_reports as rr
from revlane.sources.sinks import publish
from revlane.sources.tables import Tables

AS_OF = dt.date(2026, 6, 30)
THROUGH = rv.THROUGH


def month_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Month ends reported on, from the first start month to the month after the last end."""
    return rv.month_spine(Tables(spark, folder).contracts, THROUGH)


def arr_monthly_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly recurring revenue per account, product and month end."""
    return rv.arr_monthly_snapshot(Tables(spark, folder).contracts, THROUGH)


def arr_bop_eop(spark: SparkSession, folder: str) -> DataFrame:
    """Beginning and end-of-period revenue per account, product and month end."""
    return rv.arr_bop_eop(rv.series_state(Tables(spark, folder).contracts, THROUGH))


def account_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per account and month end, summed over the account's products."""
    return rv.account_month_totals(rv.series_state(Tables(spark, folder).contracts, THROUGH))


def arr_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """The customer bridge: each account-month labelled new, lost, upsell, downsell, no change."""
    return rv.arr_bridge(Tables(spark, folder).contracts, THROUGH)


def arr_bridge_dense(spark: SparkSession, folder: str) -> DataFrame:
    """The customer bridge with inactive months filled by zero."""
    return rv.arr_bridge_dense(Tables(spark, folder).contracts, THROUGH)


def product_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Bridge labels per account, product and month, inactive months filled."""
    return rv.product_bridge(Tables(spark, folder).contracts, THROUGH)


def bridge_waterfall(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts and balances per month end and bridge category of the filled bridge."""
    return rr.bridge_waterfall(rv.dense_bridge_exact(Tables(spark, folder).contracts, THROUGH))


def net_revenue_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Net and gross revenue retention against accounts paying twelve months earlier."""
    return rr.net_revenue_retention(rv.dense_bridge_exact(Tables(spark, folder).contracts, THROUGH))


def logo_churn_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts paying at the start of each month, won, lost and the lost share."""
    return rr.logo_churn_by_month(rv.dense_bridge_exact(Tables(spark, folder).contracts, THROUGH))


def cohort_retention_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts by first paying month and how many still pay each month after."""
    return rr.cohort_retention_matrix(rv.dense_bridge_exact(Tables(spark, folder).contracts, THROUGH))


def account_revenue_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per paying account: first and last paying month, peak, months paid, revenue at the date."""
    return rr.account_revenue_profile(rv.dense_bridge_exact(Tables(spark, folder).contracts, THROUGH), AS_OF)


def top_accounts_by_arr(spark: SparkSession, folder: str) -> DataFrame:
    """The ten accounts with the highest recurring revenue at each month end."""
    state = rv.series_state(Tables(spark, folder).contracts, THROUGH)
    return rr.top_accounts_by_arr(rv.account_totals_exact(state), 10)


def approx_active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of accounts with an active contract at each month end."""
    return rr.approx_active_accounts(Tables(spark, folder).contracts, THROUGH)


def approx_arr_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of account revenue per month end."""
    state = rv.series_state(Tables(spark, folder).contracts, THROUGH)
    return rr.approx_arr_percentiles(rv.account_totals_exact(state))


def arr_by_product_family(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, paying accounts and subscriptions per product family, type and month end."""
    t = Tables(spark, folder)
    return rr.arr_by_product_family(rv.series_state(t.contracts, THROUGH), t.products)


def arr_by_region_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and paying accounts per region and month end."""
    t = Tables(spark, folder)
    return rr.arr_by_region_month(rv.series_state(t.contracts, THROUGH), rr.account_regions(t.customers, t.countries))


def arr_by_customer_type(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, accounts and paying accounts per customer type and month end."""
    t = Tables(spark, folder)
    return rr.arr_by_customer_type(rv.series_state(t.contracts, THROUGH), t.customers)


def cross_sell_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each time a paying account starts a new product while paying for another."""
    return rr.cross_sell_events(rv.series_state(Tables(spark, folder).contracts, THROUGH))


def revenue_recognition(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue earned and still deferred per account, product and month end, spread over the days of each term."""
    return recognition.revenue_recognition(Tables(spark, folder).contracts, THROUGH)


def revenue_views_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and publish the snapshot, the BOP/EOP table and the customer bridge.

    The running state of each account's products is worked out and written once; it is much
    smaller than its months, and all three tables are made from it.  A rerun replaces them.
    """
    state = publish(rv.series_state(Tables(spark, folder).contracts, THROUGH), "arr_series_state")
    snapshot = rv.state_snapshot(state)
    publish(
        snapshot.select(*rv.SERIES_KEYS, "month_end", rv.monthly(F.col(rv.EXACT)).alias("monthly_arr_local")),
        "arr_monthly_snapshot",
    )
    publish(rv.arr_bop_eop(state), "arr_bop_eop_calc")
    bridge = rv.report_bridge(rv.label_exact(rv.account_totals_exact(rv.brought_together(state, "account_id"))))
    return publish(bridge, "arr_bridge_categorization")


_SPINE_SQL = """
bounds AS (
    SELECT CAST(date_trunc('month', min(start_date)) AS DATE) AS lo, max(end_date) AS hi FROM contracts
),
spine AS (
    SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS month_end
    FROM bounds, unnest(generate_series(CAST(lo AS TIMESTAMP),
                                        CAST(hi AS TIMESTAMP) + INTERVAL 1 MONTH - INTERVAL 1 DAY,
                                        INTERVAL 1 MONTH)) AS t(m)
    WHERE last_day(CAST(m AS DATE)) <= DATE '2029-12-31'
),
dc AS (SELECT DISTINCT * FROM contracts),
snap AS (
    SELECT c.account_id, c.product_id, s.month_end, sum(c.contract_amount) AS amt
    FROM dc c JOIN spine s ON c.start_date <= s.month_end AND c.end_date > s.month_end
    GROUP BY 1, 2, 3
),
bal AS (
    SELECT account_id, product_id, month_end, amt AS eop,
           LAG(amt, 1, 0) OVER (PARTITION BY account_id, product_id ORDER BY month_end) AS bop
    FROM snap
),
tot AS (
    SELECT account_id, month_end, sum(eop) AS eop, sum(bop) AS bop FROM bal GROUP BY 1, 2
)
"""

MONTH_SPINE_SQL = "WITH" + _SPINE_SQL + "SELECT month_end FROM spine"

ARR_MONTHLY_SNAPSHOT_SQL = (
    "WITH" + _SPINE_SQL
    + "SELECT account_id, product_id, month_end, CAST(amt AS DOUBLE) / 12 AS monthly_arr_local FROM snap"
)

ARR_BOP_EOP_SQL = (
    "WITH" + _SPINE_SQL
    + """SELECT account_id, product_id, month_end, CAST(eop AS DOUBLE) / 12 AS arr_local_eop,
       CAST(bop AS DOUBLE) / 12 AS arr_local_bop, CAST(eop - bop AS DOUBLE) / 12 AS arr_local_chg FROM bal"""
)

ACCOUNT_MONTH_TOTALS_SQL = (
    "WITH" + _SPINE_SQL
    + """SELECT account_id, month_end, CAST(eop AS DOUBLE) / 12 AS cust_local_eop,
       CAST(bop AS DOUBLE) / 12 AS cust_local_bop FROM tot"""
)

_LABEL_SQL = """
    CASE WHEN bop <= 0 AND eop > 0 THEN 'New Customer'
         WHEN bop > 0 AND eop <= 0 THEN 'Lost Customer'
         WHEN bop > 0 AND eop > 0 AND eop > bop THEN 'Upsell'
         WHEN bop > 0 AND eop > 0 AND eop < bop THEN 'Downsell'
         WHEN eop = bop THEN 'No Change'
         ELSE 'Undefined' END
"""

ARR_BRIDGE_SQL = (
    "WITH" + _SPINE_SQL
    + "SELECT account_id, month_end, CAST(eop AS DOUBLE) / 12 AS cust_local_eop, CAST(bop AS DOUBLE) / 12 AS cust_local_bop,"
    + " CAST(eop - bop AS DOUBLE) / 12 AS cust_local_chg, " + _LABEL_SQL + " AS bridge_category FROM tot"
)

_DENSE_SQL = _SPINE_SQL + """,
ranges AS (
    SELECT account_id, product_id, min(month_end) AS first_me, max(month_end) AS last_me FROM snap GROUP BY 1, 2
),
grid AS (
    SELECT r.account_id, r.product_id, s.month_end
    FROM ranges r JOIN spine s ON s.month_end >= r.first_me
        AND s.month_end <= least(CAST(last_day(r.last_me + INTERVAL 1 MONTH) AS DATE), DATE '2029-12-31')
),
full_grid AS (
    SELECT g.account_id, g.product_id, g.month_end,
           CASE WHEN s.month_end IS NULL THEN 0 ELSE s.amt END AS v
    FROM grid g LEFT JOIN snap s USING (account_id, product_id, month_end)
),
dbal AS (
    SELECT account_id, product_id, month_end, v AS eop,
           LAG(v, 1, 0) OVER (PARTITION BY account_id, product_id ORDER BY month_end) AS bop
    FROM full_grid
),
dtot AS (
    SELECT account_id, month_end, sum(eop) AS eop, sum(bop) AS bop FROM dbal GROUP BY 1, 2
)
"""

ARR_BRIDGE_DENSE_SQL = (
    "WITH" + _DENSE_SQL
    + "SELECT account_id, month_end, CAST(eop AS DOUBLE) / 12 AS cust_local_eop, CAST(bop AS DOUBLE) / 12 AS cust_local_bop,"
    + " CAST(eop - bop AS DOUBLE) / 12 AS cust_local_chg, " + _LABEL_SQL + " AS bridge_category FROM dtot"
)

PRODUCT_BRIDGE_SQL = (
    "WITH" + _DENSE_SQL
    + "SELECT account_id, product_id, month_end, CAST(eop AS DOUBLE) / 12 AS arr_local_eop, CAST(bop AS DOUBLE) / 12 AS arr_local_bop,"
    + " CAST(eop - bop AS DOUBLE) / 12 AS arr_local_chg, " + _LABEL_SQL + " AS product_category FROM dbal"
)

BRIDGE_WATERFALL_SQL = (
    "WITH" + _DENSE_SQL + ", lab AS (SELECT *, " + _LABEL_SQL + " AS bridge_category FROM dtot) "
    + """SELECT month_end, bridge_category, count(*) AS accounts, CAST(sum(bop) AS DOUBLE) / 12 AS bop_total,
       CAST(sum(eop) AS DOUBLE) / 12 AS eop_total, CAST(sum(eop - bop) AS DOUBLE) / 12 AS chg_total
       FROM lab GROUP BY 1, 2"""
)

LOGO_CHURN_BY_MONTH_SQL = (
    "WITH" + _DENSE_SQL + ", lab AS (SELECT *, " + _LABEL_SQL + " AS bridge_category FROM dtot) "
    + """SELECT month_end, count(*) FILTER (WHERE bop > 0) AS active_bop,
       count(*) FILTER (WHERE bridge_category = 'New Customer') AS new_accounts,
       count(*) FILTER (WHERE bridge_category = 'Lost Customer') AS lost_accounts,
       CASE WHEN count(*) FILTER (WHERE bop > 0) > 0 THEN
         CAST(count(*) FILTER (WHERE bridge_category = 'Lost Customer') AS DOUBLE) / count(*) FILTER (WHERE bop > 0) END AS churn_rate
       FROM lab GROUP BY 1"""
)

NET_REVENUE_RETENTION_SQL = (
    "WITH" + _DENSE_SQL
    + """, months AS (SELECT DISTINCT month_end FROM dtot),
    pairs AS (
        SELECT m.month_end, b.account_id, b.eop AS base, coalesce(c.eop, 0) AS e
        FROM months m
        JOIN dtot b ON b.month_end = CAST(last_day(m.month_end - INTERVAL 12 MONTH) AS DATE) AND b.eop > 0
        LEFT JOIN dtot c ON c.account_id = b.account_id AND c.month_end = m.month_end
    )
    SELECT month_end, count(*) AS base_accounts, CAST(sum(base) AS DOUBLE) / 12 AS base_eop,
           CAST(sum(e) AS DOUBLE) / 12 AS current_eop,
           CAST(sum(e) AS DOUBLE) / CAST(sum(base) AS DOUBLE) AS nrr,
           CAST(sum(least(e, base)) AS DOUBLE) / CAST(sum(base) AS DOUBLE) AS grr
    FROM pairs GROUP BY 1"""
)

COHORT_RETENTION_MATRIX_SQL = (
    "WITH" + _DENSE_SQL
    + """, paying AS (SELECT account_id, month_end, eop FROM dtot WHERE eop > 0),
    coh AS (SELECT account_id, min(month_end) AS cohort_month FROM paying GROUP BY 1)
    SELECT c.cohort_month,
           CAST((year(p.month_end) - year(c.cohort_month)) * 12 + month(p.month_end) - month(c.cohort_month) AS INTEGER) AS age,
           count(*) AS active_accounts, CAST(sum(p.eop) AS DOUBLE) / 12 AS eop_total
    FROM paying p JOIN coh c USING (account_id) GROUP BY 1, 2"""
)

ACCOUNT_REVENUE_PROFILE_SQL = (
    "WITH" + _DENSE_SQL
    + """SELECT account_id, min(month_end) FILTER (WHERE eop > 0) AS first_month,
           max(month_end) FILTER (WHERE eop > 0) AS last_month,
           CAST(max(eop) FILTER (WHERE eop > 0) AS DOUBLE) / 12 AS peak_eop,
           count(*) FILTER (WHERE eop > 0) AS active_months,
           coalesce(CAST(max(eop) FILTER (WHERE month_end = DATE '2026-06-30') AS DOUBLE) / 12, 0) AS eop_as_of
    FROM dtot GROUP BY 1 HAVING count(*) FILTER (WHERE eop > 0) > 0"""
)

TOP_ACCOUNTS_BY_ARR_SQL = (
    "WITH" + _SPINE_SQL
    + """, r AS (SELECT month_end, account_id, eop,
                 row_number() OVER (PARTITION BY month_end ORDER BY eop DESC, account_id) AS rk
                 FROM tot WHERE eop IS NOT NULL)
    SELECT month_end, CAST(rk AS INTEGER) AS rank, account_id, CAST(eop AS DOUBLE) / 12 AS cust_local_eop FROM r WHERE rk <= 10"""
)

ARR_BY_PRODUCT_FAMILY_SQL = (
    "WITH" + _SPINE_SQL
    + """SELECT s.month_end, p.pfamily_id, p.ptype_id, count(DISTINCT s.account_id) AS accounts,
           count(*) AS subscriptions, CAST(sum(s.amt) AS DOUBLE) / 12 AS monthly_arr_local
    FROM snap s LEFT JOIN products p USING (product_id) GROUP BY 1, 2, 3"""
)

ARR_BY_REGION_MONTH_SQL = (
    "WITH" + _SPINE_SQL
    + """SELECT s.month_end, co.region_id, count(DISTINCT s.account_id) AS accounts,
           CAST(sum(s.amt) AS DOUBLE) / 12 AS monthly_arr_local
    FROM snap s LEFT JOIN customers cu ON cu.customer_id = s.account_id
    LEFT JOIN countries co ON co.country_id = cu.country_id GROUP BY 1, 2"""
)

ARR_BY_CUSTOMER_TYPE_SQL = (
    "WITH" + _SPINE_SQL
    + """, acc AS (SELECT month_end, account_id, sum(amt) AS amt FROM snap GROUP BY 1, 2)
    SELECT a.month_end, cu.cust_type_id, count(*) AS accounts, count(*) FILTER (WHERE a.amt > 0) AS paying_accounts,
           CAST(sum(a.amt) AS DOUBLE) / 12 AS monthly_arr_local
    FROM acc a LEFT JOIN customers cu ON cu.customer_id = a.account_id GROUP BY 1, 2"""
)

CROSS_SELL_EVENTS_SQL = (
    "WITH" + _SPINE_SQL
    + """, firsts AS (SELECT account_id, product_id, min(month_end) AS first_month FROM snap GROUP BY 1, 2)
    SELECT f.account_id, f.product_id, f.first_month AS month_end, count(*) AS products_before
    FROM firsts f JOIN snap s ON s.account_id = f.account_id AND s.product_id <> f.product_id
        AND s.month_end = CAST(last_day(f.first_month - INTERVAL 1 MONTH) AS DATE)
    GROUP BY 1, 2, 3"""
)


def quick_ratio_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue gained (new, upsell) over revenue lost (churn, downsell) per month."""
    return rr.quick_ratio_by_month(rv.dense_bridge_exact(Tables(spark, folder).contracts, THROUGH))


QUICK_RATIO_BY_MONTH_SQL = (
    "WITH" + _DENSE_SQL + ", lab AS (SELECT *, " + _LABEL_SQL + " AS bridge_category FROM dtot), "
    + """g AS (SELECT month_end,
           coalesce(sum(eop - bop) FILTER (WHERE bridge_category IN ('New Customer', 'Upsell')), 0) AS gained,
           coalesce(sum(bop - eop) FILTER (WHERE bridge_category IN ('Lost Customer', 'Downsell')), 0) AS lost
    FROM lab GROUP BY 1)
    SELECT month_end, CAST(gained AS DOUBLE) / 12 AS gained_arr, CAST(lost AS DOUBLE) / 12 AS lost_arr,
           CASE WHEN lost > 0 THEN CAST(gained AS DOUBLE) / CAST(lost AS DOUBLE) END AS quick_ratio FROM g"""
)

REVENUE_RECOGNITION_SQL = """
WITH used AS (
    SELECT DISTINCT *, CAST(contract_amount * 100 AS HUGEINT) AS cents, CAST(end_date - start_date AS HUGEINT) AS term
    FROM contracts
    WHERE contract_amount IS NOT NULL AND end_date > start_date AND end_date < DATE '9999-12-31'
),
months AS (
    SELECT used.*, CAST(last_day(m) AS DATE) AS month_end, CAST(m AS DATE) AS first_day
    FROM used, generate_series(date_trunc('month', start_date), CAST(least(end_date - 1, DATE '2029-12-31') AS TIMESTAMP), INTERVAL 1 MONTH) AS s(m)
),
days AS (
    SELECT *, greatest(first_day - start_date, 0) AS before, least(month_end - start_date + 1, term) AS up_to FROM months
),
earned AS (
    SELECT *, sign(cents) * ((2 * abs(cents) * up_to + term) // (2 * term)) AS now,
           sign(cents) * ((2 * abs(cents) * before + term) // (2 * term)) AS earlier
    FROM days
)
SELECT account_id, product_id, month_end, CAST(sum(now - earlier) AS DECIMAL(28, 0)) * 0.01 AS recognized,
       CAST(sum(cents - now) AS DECIMAL(28, 0)) * 0.01 AS deferred
FROM earned GROUP BY ALL
"""
