"""Hand-worked cases on small rows built here: boundaries, NULLs and the documented edge rules."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from revlane.functions.draws import keyed_uniform
from revlane.operators import cohorts, ledger, pricing, revenue, sampling
from revlane.sources.schemas import CONTRACTS, DAY_CURVES, ORDER_REQUESTS, PRICE_BOOK, PRODUCTS, WINBACK_BANDS


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def contracts_df(spark, rows):
    """Rows: (account, product, amount, start, end[, contract_date]) with ids assigned in order."""
    out = []
    for i, r in enumerate(rows):
        acc, prod, amt, start, end = r[:5]
        booked = r[5] if len(r) > 5 else start
        out.append(
            (acc, 10002 + i, d(booked), None if amt is None else Decimal(str(amt)).quantize(Decimal("0.01")), prod, 1, d(start), d(end))
        )
    return spark.createDataFrame(out, CONTRACTS)


@pytest.fixture(scope="module")
def bridge_case(spark):
    rows = [
        (1, 1, 1200, "2024-01-15", "2024-04-15"),
        (1, 1, 600, "2024-02-10", "2024-04-15"),
        (1, 1, 960, "2024-06-01", "2024-07-01"),
        (2, 1, 2400, "2024-01-31", "2024-03-31"),
        (2, 2, 1200, "2024-01-01", "2024-02-01"),
        (3, 1, None, "2024-01-01", "2024-02-01"),
        (4, 1, 1200, "2024-01-05", "2024-01-20"),
        (5, 1, 1200, "2024-01-01", "2024-02-01"),
        (5, 1, 0, "2024-02-01", "2024-03-01"),
    ]
    return contracts_df(spark, rows)


def as_map(df, label_col="bridge_category"):
    return {
        (r["account_id"], r["month_end"].isoformat()[5:]): (r["cust_local_bop"], r["cust_local_eop"], r[label_col])
        for r in df.collect()
    }


def test_sparse_bridge_labels(bridge_case):
    got = as_map(revenue.arr_bridge(bridge_case))
    assert got[(1, "01-31")] == (0.0, 100.0, "New Customer")
    assert got[(1, "02-29")] == (100.0, 150.0, "Upsell")
    assert got[(1, "03-31")] == (150.0, 150.0, "No Change")
    assert (1, "04-30") not in got
    assert got[(1, "06-30")] == (150.0, 80.0, "Downsell")
    assert got[(2, "01-31")] == (0.0, 300.0, "New Customer")
    assert got[(2, "02-29")] == (200.0, 200.0, "No Change")
    assert got[(3, "01-31")] == (0.0, None, "Undefined")
    assert got[(5, "02-29")] == (100.0, 0.0, "Lost Customer")
    assert not any(k[0] == 4 for k in got)
    assert len(got) == 9


def test_dense_bridge_fills_inactive_months(bridge_case):
    got = as_map(revenue.arr_bridge_dense(bridge_case))
    assert got[(1, "04-30")] == (150.0, 0.0, "Lost Customer")
    assert got[(1, "05-31")] == (0.0, 0.0, "No Change")
    assert got[(1, "06-30")] == (0.0, 80.0, "New Customer")
    assert got[(1, "07-31")] == (80.0, 0.0, "Lost Customer")
    assert got[(2, "02-29")] == (300.0, 200.0, "Downsell")
    assert got[(2, "03-31")] == (200.0, 0.0, "Lost Customer")
    assert got[(3, "02-29")] == (None, 0.0, "Undefined")
    assert got[(5, "03-31")] == (0.0, 0.0, "No Change")


def test_month_spine_runs_to_month_after_last_end(bridge_case):
    ends = [r["month_end"].isoformat() for r in revenue.month_spine(bridge_case).orderBy("month_end").collect()]
    assert ends == ["2024-01-31", "2024-02-29", "2024-03-31", "2024-04-30", "2024-05-31", "2024-06-30", "2024-07-31"]


def test_reversed_and_evergreen_terms(spark):
    c = contracts_df(spark, [(7, 1, 120, "2024-03-10", "2024-03-01"), (8, 1, 120, "2029-11-15", "9999-12-31")])
    snap = revenue.arr_monthly_snapshot(c).collect()
    assert [r["account_id"] for r in snap] == [8, 8]
    assert {r["month_end"] for r in snap} == {d("2029-11-30"), d("2029-12-31")}


@pytest.fixture(scope="module")
def prices(spark):
    tiers = [(1, 4, 1000), (5, 9, 950), (10, 14, 925), (15, 19, 900), (20, 9999, 850)]
    rows = [(1, d("2025-01-01"), lo, hi, Decimal(p)) for lo, hi, p in tiers]
    rows.append((2, d("2025-01-01"), 1, 10, Decimal(500)))
    rows.append((2, d("2025-01-01"), 5, 20, Decimal(400)))
    rows.append((2, d("2025-03-01"), 1, 9999, Decimal(300)))
    return spark.createDataFrame(rows, PRICE_BOOK)


def test_tier_price_edges(spark, prices):
    df = spark.createDataFrame(
        [(1, q, d("2025-02-07")) for q in (4, 5, 20, 10000, 0)] + [(2, 7, d("2025-02-07")), (2, 7, d("2025-03-01")), (3, 1, d("2025-02-07"))],
        "product_id int, q long, day date",
    )
    got = {(r["product_id"], r["q"], r["day"]): r["unit_price"] for r in pricing.with_unit_price(df, prices, "day", "q").collect()}
    assert got[(1, 4, d("2025-02-07"))] == Decimal("1000.00")
    assert got[(1, 5, d("2025-02-07"))] == Decimal("950.00")
    assert got[(1, 20, d("2025-02-07"))] == Decimal("850.00")
    assert got[(1, 10000, d("2025-02-07"))] is None
    assert got[(1, 0, d("2025-02-07"))] is None
    assert got[(2, 7, d("2025-02-07"))] == Decimal("400.00")  # overlapping tiers: lowest price
    assert got[(2, 7, d("2025-03-01"))] == Decimal("300.00")  # next version from its date
    assert got[(3, 1, d("2025-02-07"))] is None


def requests_df(spark, rows):
    base = {f.name: None for f in ORDER_REQUESTS.fields}
    out = []
    for i, r in enumerate(rows):
        rec = dict(base)
        rec.update(request_id=i + 1, account_id=1, product_id=1, received_at=dt.datetime(2025, 2, 7, 12, tzinfo=dt.timezone.utc))
        rec.update(r)
        out.append(tuple(rec[f.name] for f in ORDER_REQUESTS.fields))
    return spark.createDataFrame(out, ORDER_REQUESTS)


def test_request_pricing_examples(spark, prices):
    at = dt.datetime(2025, 2, 7, 9, tzinfo=dt.timezone.utc)
    reqs = requests_df(
        spark,
        [
            dict(request_kind=" Renewal ", requested_at=at, active_quantity=8, change_type="up", change_qty=3, end_date=d("2025-03-01")),
            dict(request_kind="renewal", requested_at=at, active_quantity=3, change_type="down", change_qty=5, end_date=d("2025-03-01")),
            dict(request_kind="renewal", requested_at=at, active_quantity=3, change_type=None, change_qty=5, end_date=d("2025-03-01")),
            dict(request_kind="ADDON", requested_at=at, active_quantity=4, quantity=2, end_date=d("2025-05-18")),
            dict(request_kind="new", requested_at=at, quantity=5, days_to_start=3),
        ],
    )
    got = {r["request_id"]: r for r in pricing.priced_requests(reqs, prices).collect()}
    assert (got[1]["quantity"], got[1]["contract_amount"]) == (11, Decimal("10175.00"))
    assert (got[1]["start_date"], got[1]["end_date"]) == (d("2025-03-01"), d("2026-03-01"))
    assert (got[2]["quantity"], got[2]["contract_amount"]) == (1, Decimal("1000.00"))
    assert got[3]["quantity"] is None and got[3]["contract_amount"] is None
    assert (got[4]["quantity"], got[4]["contract_amount"]) == (2, Decimal("520.55"))
    assert (got[5]["contract_amount"], got[5]["start_date"], got[5]["end_date"]) == (Decimal("4750.00"), d("2025-02-10"), d("2026-02-10"))


def test_renewal_window_and_factor(spark):
    as_of = "2025-02-07"
    c = contracts_df(
        spark,
        [
            (1, 1, 100, "2024-02-07", "2025-02-07", "2024-01-01"),
            (2, 1, 100, "2024-02-07", "2025-04-07", "2024-01-01"),
            (3, 1, 100, "2024-02-07", "2025-04-08", "2024-01-01"),
            (1, 1, 100, "2025-02-07", "2026-02-07", "2025-01-20"),
            (1, 1, 100, "2025-02-07", "2026-02-07", "2025-01-21"),
        ],
    )
    due = {r["account_id"]: r for r in cohorts.renewals_due(c, as_of).collect()}
    assert due[1]["days_to_expiry"] == 1 and due[1]["eligible_for_renewal"] is False
    assert due[2]["days_to_expiry"] == 60 and due[2]["eligible_for_renewal"] is True
    assert 3 not in due
    assert len(due) == 2
    q = spark.createDataFrame([(x,) for x in (10, 11, 25, 26)], "q long")
    vals = [round(r["v"] * 57.5, 5) for r in q.select(cohorts.renewal_factor("q", 0.99, 0.9995).alias("v")).orderBy("q").collect()]
    assert vals == [56.925, 56.99783, 57.50767, 57.47125]


def test_active_addon_and_lapsed_edges(spark):
    as_of = "2025-02-07"
    c = contracts_df(
        spark,
        [
            (1, 1, 100, "2025-02-07", "2026-02-07", "2025-01-01"),
            (2, 1, 100, "2024-02-07", "2025-02-07", "2024-01-01"),
            (3, 1, 100, "2024-02-06", "2025-02-06", "2024-01-01"),
        ],
    )
    active = {r["account_id"] for r in cohorts.active_subscriptions(c, as_of).collect()}
    addon = {r["account_id"] for r in cohorts.addon_eligible(c, as_of).collect()}
    assert active == {2} and addon == set()
    lapsed = {r["account_id"]: r["days_since_exp"] for r in cohorts.lapsed_subscriptions(c, as_of).collect()}
    assert lapsed == {3: 1}


def test_winback_overlap_smaller_min_wins(spark):
    bands = spark.createDataFrame([(366, 1000, 15), (1000, 5000, 10)], WINBACK_BANDS)
    lapsed = spark.createDataFrame([(1, 1, d("2020-01-01"), 1000), (2, 1, d("2020-01-01"), 6000)], "account_id long, product_id int, last_end date, days_since_exp int")
    got = {r["account_id"]: r["act_recap_prob"] for r in cohorts.winback_propensity(lapsed, bands, 0.01).collect()}
    assert got[1] == pytest.approx(0.15) and got[2] is None


def test_launch_age_and_acquisition_rate(spark):
    products = spark.createDataFrame([(1, "p", 1, 1, d("2025-01-28")), (2, "q", 1, 1, d("2025-02-20"))], PRODUCTS)
    launched = cohorts.launched_products(products, "2025-02-07")
    assert [(r["product_id"], r["months_since_launch"]) for r in launched.collect()] == [(1, 1)]
    curve = spark.createDataFrame([(1, 1, 3)], "ptype_id int, months_since_launch int, new_logos_per_month int")
    prob = cohorts.acquisition_rate(launched, curve, "2025-02-07").first()["prob"]
    assert round(prob, 5) == 10.71429


def test_change_type_and_band_edges(spark):
    df = spark.createDataFrame([(2, 12.5), (2, 50.0), (2, 90.0), (1, 95.0)], "q long, u double")
    got = [r["t"] for r in df.select(sampling.change_type(F.col("u"), F.col("q"), 12.5, 10.0).alias("t")).collect()]
    assert got == ["up", "flat", "down", "flat"]
    curve = spark.createDataFrame([("lead_time", 3, 50.0, 50.0), ("lead_time", 2, 35.0, 85.0), ("lead_time", 1, 15.0, 100.0)], DAY_CURVES)
    bands = sampling.cdf_bands(curve.limit(0).select(F.lit("x").alias("curve"), F.lit(1).alias("ptype_id"), F.lit(1).alias("quantity"), F.lit(1.0).alias("weight"), F.lit(1.0).alias("running_total")), curve)
    draws = spark.createDataFrame([(0.0,), (50.0,), (50.01,), (100.0,)], "u double")
    out = sampling.weighted_assign(draws, bands, F.col("u"), "day_curves", "lead_time", "v").orderBy("u").collect()
    assert [r["v"] for r in out] == [None, 3, 2, 1]


def test_draw_matches_md5_rule(spark):
    df = spark.createDataFrame([(10002, d("2025-02-07")), (None, d("2025-02-07"))], "k long, day date")
    got = [r["u"] for r in df.select(keyed_uniform(42, "audit", "day", "k").alias("u")).collect()]
    for key, u in zip(["10002", "\\N"], got):
        h = int(hashlib.md5(f"42|audit|2025-02-07|{key}".encode()).hexdigest()[:8], 16)
        assert u == (h + 0.5) / 2**32 * 100


def test_consolidate_and_ids_on_empty_ledger(spark):
    order = (1, d("2025-02-07"), Decimal("10.00"), 1, 2, d("2025-02-08"), d("2026-02-08"))
    other = (2, d("2025-02-07"), None, 1, 2, d("2025-02-08"), d("2026-02-08"))
    third = (3, d("2025-02-07"), Decimal("5.00"), 1, 2, d("2025-02-08"), d("2026-02-08"))
    schema = "account_id long, contract_date date, contract_amount decimal(18,2), product_id int, quantity long, start_date date, end_date date"
    batch = ledger.consolidate_orders(spark.createDataFrame([order, order, other], schema), spark.createDataFrame([third], schema))
    empty = spark.createDataFrame([], CONTRACTS)
    base = ledger.next_contract_id_base(empty)
    ids = sorted(r["contract_id"] for r in ledger.assign_contract_ids(batch, base).collect())
    assert ids == [10002, 10003, 10004]


def test_ids_gap_free_and_independent_of_partitioning(spark):
    schema = "account_id long, contract_date date, contract_amount decimal(18,2), product_id int, quantity long, start_date date, end_date date"
    rows = [(i, d("2025-02-07"), Decimal(i % 7), i % 5, i % 3, d("2025-02-08"), d("2026-02-08")) for i in range(500)]
    batch = spark.createDataFrame(rows, schema)
    a = {r["account_id"]: r["contract_id"] for r in ledger.assign_contract_ids(batch, 100).collect()}
    b = {r["account_id"]: r["contract_id"] for r in ledger.assign_contract_ids(batch.repartition(7), 100).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(101, 601))
