"""Sketch reports against exact counts; the jobs that publish tables, run twice."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from revlane.operators import revenue as rv
from revlane.plans import ledger, revenue
from revlane.sources import landing
from revlane.sources.tables import Tables
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_approximate_account_counts_are_close(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    exact = rv.active_month_ends(Tables(spark, folder).contracts).groupBy("month_end").agg(F.countDistinct("account_id"))
    want = dict(map(tuple, exact.collect()))
    got = dict(map(tuple, revenue.approx_active_accounts(spark, folder).collect()))
    assert got.keys() == want.keys()
    assert all(abs(got[m] - n) <= 0.05 * n for m, n in want.items())


def test_approximate_percentiles_are_values_near_their_rank(spark, sf001):
    values = defaultdict(list)
    for row in revenue.account_month_totals(spark, sf001).where("cust_local_eop > 0").collect():
        values[row.month_end].append(row.cust_local_eop)
    got = revenue.approx_arr_percentiles(spark, sf001).collect()
    assert {r.month_end for r in got} == set(values)
    for r in got:
        month = values[r.month_end]
        for value, rank in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            assert value in month
            below, up_to = (sum(v < value for v in month), sum(v <= value for v in month))
            assert below / len(month) - 0.01 <= rank <= up_to / len(month) + 0.01


def test_revenue_views_are_replaced_by_a_rerun(spark, sf0001):
    for _ in range(2):
        assert_same_rows(revenue.revenue_views_refresh(spark, sf0001), sf0001, revenue.ARR_BRIDGE_SQL)


def test_quarantine_lists_every_line_that_does_not_load(spark, sf0001):
    first = ledger.ledger_file_quarantine(spark, sf0001).count()
    rows = ledger.ledger_file_quarantine(spark, sf0001)
    assert rows.count() == first > 0
    lines = landing.parsed_lines(Tables(spark, sf0001).landing_files)
    bad = lines.where(~F.col("valid")).select("file_path", "received_at", "line_no", "line")
    assert rows.drop("reason").exceptAll(bad).count() == bad.exceptAll(rows.drop("reason")).count() == 0
