"""Invariants and frequencies: balances roll forward, re-runs change nothing, draws hit their rates."""

from __future__ import annotations

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from revlane.functions.draws import keyed_uniform
from revlane.operators import sampling
from revlane.operators.bands import join_ranges
from revlane.plans import ledger as ledger_jobs
from revlane.plans import revenue, sampling as sampling_jobs
from revlane.sources.tables import Tables


def test_filled_series_roll_forward(spark, sf001):
    pb = revenue.product_bridge(spark, sf001)
    w = Window.partitionBy("account_id", "product_id").orderBy("month_end")
    prev = pb.withColumn("prev_eop", F.lag("arr_local_eop").over(w)).withColumn("prev_m", F.lag("month_end").over(w))
    inner = prev.where(F.col("prev_m").isNotNull())
    assert inner.where(F.last_day(F.add_months("prev_m", 1)) != F.col("month_end")).count() == 0
    bad = inner.where(~F.col("arr_local_bop").eqNullSafe(F.col("prev_eop")))
    assert bad.count() == 0


def test_booking_a_day_twice_gives_the_same_rows(spark, sf001):
    first = sorted(map(tuple, ledger_jobs.order_booking_day(spark, sf001, ledger="rerun_check").collect()))
    second = sorted(map(tuple, ledger_jobs.order_booking_day(spark, sf001, ledger="rerun_check").collect()))
    assert first == second and len(first) > 0
    ids = [r[1] for r in first]
    assert sorted(ids) == list(range(min(ids), min(ids) + len(ids)))


def _within_binomial(k: int, n: int, p: float, sigmas: float = 4.0) -> bool:
    return abs(k - n * p) <= sigmas * math.sqrt(n * p * (1 - p)) + 1


def test_sample_and_change_type_rates(spark, sf001):
    ids = Tables(spark, sf001).contracts.select("contract_id").distinct()
    n = ids.count()
    k = sampling_jobs.bernoulli_sample(spark, sf001).count()
    assert _within_binomial(k, n, 0.01)
    draws = ids.select(keyed_uniform(42, "updown", "contract_id").alias("u"), F.lit(2).alias("q"))
    labels = draws.select(sampling.change_type(F.col("u"), F.col("q"), 12.5, 10.0).alias("t")).groupBy("t").count()
    got = {r["t"]: r["count"] for r in labels.collect()}
    assert _within_binomial(got["up"], n, 0.125) and _within_binomial(got["down"], n, 0.10)


def test_lead_time_assignment_follows_curve(spark, sf001):
    t = Tables(spark, sf001)
    ids = t.contracts.select(F.col("contract_id").alias("request_id")).distinct()
    n = ids.count()
    bands = sampling.cdf_bands(t.qty_curves, t.day_curves)
    out = sampling.weighted_assign(ids, bands, keyed_uniform(42, "lead", "request_id"), "day_curves", "lead_time", "days")
    counts = {r["days"]: r["count"] for r in out.groupBy("days").count().collect()}
    weights = {r["days"]: r["weight"] / 100.0 for r in t.day_curves.where(F.col("curve") == "lead_time").collect()}
    for d, p in weights.items():
        assert _within_binomial(counts.get(d, 0), n, p)


def test_foreign_keys_are_spread_evenly(spark, sf001):
    out = sampling_jobs.assign_foreign_keys(spark, sf001)
    n = out.count()
    countries = Tables(spark, sf001).countries.count()
    per = out.groupBy("country_id").count().collect()
    assert all(_within_binomial(r["count"], n, 1.0 / countries, 5.0) for r in per)
    types = {r["cust_type_id"] for r in out.select("cust_type_id").distinct().collect()}
    assert types <= {1, 2, 3, 4}


def test_backfill_ids_increase_day_by_day(spark, sf0001):
    rows = ledger_jobs.order_booking_backfill(spark, sf0001, ledger="order_check")
    per_day = rows.groupBy("contract_date").agg(F.min("contract_id").alias("lo"), F.max("contract_id").alias("hi")).orderBy("contract_date").collect()
    for a, b in zip(per_day, per_day[1:]):
        assert a["hi"] < b["lo"]
    ids = sorted(r["contract_id"] for r in rows.select("contract_id").collect())
    assert ids == list(range(ids[0], ids[0] + len(ids)))
    base = Tables(spark, sf0001).contracts.agg(F.max("contract_id")).first()[0]
    assert ids[0] == base + 1


def test_values_find_their_range_without_a_nested_loop(spark):
    # Made-up disjoint ranges: narrow, far apart, touching, and one very wide.
    spans = [("a", -5.0, -1.0, 1), ("a", 0.0, 0.5, 2), ("a", 0.5, 3.0, 3), ("a", 100.0, 1e9, 4), ("b", 0.0, 50.0, 5)]
    ranges = spark.createDataFrame(spans, "kind string, lo double, hi double, v int")
    points = [-5.0, -4.9, -1.0, 0.0, 0.1, 0.5, 3.0, 3.1, 100.0, 101.0, 1e9, 2e9, None]
    rows = spark.createDataFrame([(k, x) for k in "ab" for x in points], "k string, x double")
    found = join_ranges(rows, ranges, F.col("x"), {"v": "value"}, {"kind": "k"})
    assert {(r.k, r.x): r.value for r in found.collect()} == {
        (k, x): next((v for kind, lo, hi, v in spans if kind == k and x is not None and lo < x <= hi), None) for k in "ab" for x in points
    }
    assert "NestedLoop" not in found._jdf.queryExecution().executedPlan().toString()
    assert join_ranges(rows, ranges.limit(0), F.col("x"), {"v": "value"}).where("value IS NULL").count() == len(points) * 2
