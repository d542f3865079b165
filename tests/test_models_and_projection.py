"""Learned scores on held-out terms, and the projection against the snapshot it extends."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from revlane.operators import projection, revenue, terms
from revlane.plans import subscriptions
from revlane.sources.schemas import CONTRACTS
from revlane.sources.tables import Tables

KEYS = ["account_id", "product_id", "end_date"]


def _auc(scored, labels):
    j = scored.join(labels, KEYS)
    assert j.count() == scored.count()
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(j)


def test_renewal_model_ranks_held_out_terms(spark, sf001):
    scored = subscriptions.renewal_model(spark, sf001)
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert scored.agg(F.min("end_date")).first()[0] >= dt.date(2025, 7, 1)
    outcomes = terms.renewal_outcomes(Tables(spark, sf001).contracts, "2026-06-30")
    labels = outcomes.select(*KEYS, F.col("renewed").cast("double").alias("label"))
    assert _auc(scored, labels) >= 0.65
    # Features are worked out once: neither training nor scoring goes back to the ledger.
    assert not any("contracts.parquet" in file for file in scored.inputFiles())


def test_addon_model_ranks_held_out_terms(spark, sf001):
    scored = subscriptions.addon_model(spark, sf001)
    used = terms.booked_by(Tables(spark, sf001).contracts, "2026-06-30")
    labels = used.groupBy(*KEYS).agg((F.countDistinct("start_date") > 1).cast("double").alias("label"))
    assert _auc(scored, labels) >= 0.66


def test_projection_contracted_part_matches_snapshot(spark, sf001):
    t = Tables(spark, sf001)
    out = {r["month_end"]: r for r in subscriptions.arr_projection(spark, sf001).collect()}
    assert len(out) == 12
    booked = t.contracts.where(F.col("contract_date") <= F.lit(dt.date(2026, 6, 30)))
    snap = revenue.arr_monthly_snapshot(booked).groupBy("month_end").agg(F.sum("monthly_arr_local").alias("v"))
    want = {r["month_end"]: r["v"] for r in snap.collect()}
    for m, r in out.items():
        assert abs(r["contracted_arr"] - want.get(m, 0.0)) <= 1e-6 * max(1.0, abs(want.get(m, 0.0)))
        assert r["projected_arr"] >= r["contracted_arr"]
    chance = {r["q_key"]: r["p_renew"] for r in projection.renewal_chance(t.day_curves).collect()}
    assert all(0.0 <= p <= 1.0 for p in chance.values())


def test_projection_reads_ended_contracts_once(spark, sf001):
    plan = subscriptions.arr_projection(spark, sf001)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    filters = [above for above, line in zip(plan, plan[1:]) if "Relation [account_id" in line]
    assert len([f for f in filters if "> 2026-06-30" not in f]) == 1


def test_projection_expects_the_last_term_of_a_lapsed_product_back(spark, sf001):
    day = dt.date.fromisoformat
    rows = [  # made up for the test
        (account, number, day(start), Decimal(amount), 1, 5, day(start), day(end))
        for account, number, amount, start, end in [
            (1, 1, "1200.00", "2023-01-01", "2024-01-01"),
            (1, 2, "2400.00", "2024-01-01", "2025-01-01"),
            (1, 2, "2400.00", "2024-01-01", "2025-01-01"),
            (None, 3, "9600.00", "2024-01-01", "2025-01-01"),
        ]
    ]
    t = Tables(spark, sf001)
    bands = spark.createDataFrame([(1, 4000, 100)], "min_days int, max_days int, recap_prob int")
    out = projection.arr_projection(
        spark.createDataFrame(rows, CONTRACTS), t.day_curves, bands, t.qty_curves, "2026-06-30", base_recap_prob=0.01
    )
    first = out.orderBy("month_end").first()
    assert abs(first["expected_winback_arr"] - 200 * (1 - 0.99**31)) < 1e-9
    assert first["projected_arr"] == first["expected_winback_arr"]


def test_winback_rates_are_rates(spark, sf001):
    rows = subscriptions.fit_winback_rates(spark, sf001).collect()
    bands = Tables(spark, sf001).winback_bands.count()
    assert len(rows) == bands
    for r in rows:
        assert r["returns"] <= r["lapses_at_risk"]
        if r["daily_rate"] is not None:
            assert 0.0 <= r["daily_rate"] <= 100.0
