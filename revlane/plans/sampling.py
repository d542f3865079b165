"""Sampling and weighted-assignment jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlane.functions.draws import keyed_uniform
from revlane.operators import pricing, sampling
from revlane.operators.revenue import distinct_contracts
from revlane.sources.tables import Tables

SEED = 42


def keyed_uniform_draw(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible audit draw for every contract id."""
    ids = Tables(spark, folder).contracts.select("contract_id").distinct()
    return ids.select("contract_id", keyed_uniform(SEED, "audit", "contract_id").alias("u"))


def bernoulli_sample(spark: SparkSession, folder: str, p: float = 1.0) -> DataFrame:
    """A reproducible one-percent audit sample of contracts.

    The draw depends on the contract id only, so copies of a contract share
    it: the filter runs before the de-duplication and shrinks the shuffle.
    """
    c = Tables(spark, folder).contracts
    return distinct_contracts(sampling.bernoulli_sample(c, p, ["contract_id"], SEED, "sample"))


def cdf_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Every weight curve as probability bands for inverse-CDF assignment."""
    t = Tables(spark, folder)
    return sampling.cdf_bands(t.qty_curves, t.day_curves)


def validate_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each weight curve totals 100 and matches its running totals."""
    t = Tables(spark, folder)
    return sampling.validate_curves(t.qty_curves, t.day_curves)


def weighted_assign(spark: SparkSession, folder: str) -> DataFrame:
    """A lead time for each new or win-back request, drawn from the lead-time curve."""
    t = Tables(spark, folder)
    r = pricing.unique_requests(t.order_requests, ["new", "winback"]).select("request_id")
    u = keyed_uniform(SEED, "lead", "request_id")
    bands = sampling.cdf_bands(t.qty_curves, t.day_curves)
    out = sampling.weighted_assign(r.withColumn("u", u), bands, F.col("u"), "day_curves", "lead_time", "assigned_days")
    return out.select("request_id", "u", F.col("assigned_days").cast("int").alias("assigned_days"))


def assign_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in customers with a uniformly chosen existing country and customer type."""
    t = Tables(spark, folder)
    return sampling.assign_foreign_keys(t.customers, t.countries, SEED)


# Plain-SQL statements of the same results, for checking against DuckDB over the same tables.

_DRAW = "((CAST(('0x' || substr(md5({text}), 1, 8)) AS UBIGINT) + 0.5) / 4294967296.0 * 100)"

KEYED_UNIFORM_DRAW_SQL = (
    "SELECT contract_id, " + _DRAW.format(text="'42|audit|' || contract_id") + " AS u "
    "FROM (SELECT DISTINCT contract_id FROM contracts)"
)

BERNOULLI_SAMPLE_SQL = (
    "SELECT * FROM (SELECT DISTINCT * FROM contracts) WHERE "
    + _DRAW.format(text="'42|sample|' || contract_id")
    + " <= 1.0"
)

CDF_BANDS_SQL = """
SELECT 'qty_curves' AS source, curve, ptype_id, quantity AS value,
       coalesce(lag(running_total) OVER (PARTITION BY curve, ptype_id ORDER BY quantity), 0) AS lower_prob,
       running_total AS upper_prob FROM qty_curves
UNION ALL
SELECT 'day_curves', curve, CAST(NULL AS INTEGER), days,
       coalesce(lag(running_total) OVER (PARTITION BY curve ORDER BY days DESC), 0), running_total FROM day_curves
"""

VALIDATE_CURVES_SQL = """
WITH q AS (SELECT 'qty_curves' AS source, curve, ptype_id, weight, running_total,
                  sum(weight) OVER (PARTITION BY curve, ptype_id ORDER BY quantity ROWS UNBOUNDED PRECEDING) AS cum
           FROM qty_curves
           UNION ALL
           SELECT 'day_curves', curve, CAST(NULL AS INTEGER), weight, running_total,
                  sum(weight) OVER (PARTITION BY curve ORDER BY days DESC ROWS UNBOUNDED PRECEDING) FROM day_curves)
SELECT source, curve, ptype_id, count(*) AS points, sum(weight) AS total_weight,
       abs(sum(weight) - 100) <= 1e-6 AS totals_100, max(abs(running_total - cum)) <= 1e-6 AS running_ok
FROM q GROUP BY 1, 2, 3
"""

WEIGHTED_ASSIGN_SQL = (
    "WITH r AS (SELECT DISTINCT request_id FROM order_requests WHERE lower(trim(request_kind)) IN ('new', 'winback')), "
    "b AS (SELECT days AS value, coalesce(lag(running_total) OVER (ORDER BY days DESC), 0) AS lo, running_total AS hi "
    "FROM day_curves WHERE curve = 'lead_time'), "
    "u AS (SELECT request_id, " + _DRAW.format(text="'42|lead|' || request_id") + " AS u FROM r) "
    "SELECT u.request_id, u.u, CAST(min(b.value) AS INTEGER) AS assigned_days FROM u LEFT JOIN b ON u.u > b.lo AND u.u <= b.hi "
    "GROUP BY 1, 2"
)

ASSIGN_FOREIGN_KEYS_SQL = (
    "WITH n AS (SELECT country_id, row_number() OVER (ORDER BY country_id) - 1 AS pos FROM countries), "
    "c AS (SELECT customer_id, customer_name, "
    "floor(" + _DRAW.format(text="'42|country|' || customer_id") + " * (SELECT count(*) FROM countries) / 100) AS pos, "
    "CAST(floor(" + _DRAW.format(text="'42|cust_type|' || customer_id") + " * 4 / 100) + 1 AS INTEGER) AS cust_type_id "
    "FROM customers) "
    "SELECT c.customer_id, c.customer_name, n.country_id, c.cust_type_id FROM c LEFT JOIN n USING (pos)"
)
