"""Revenue jobs against plain-SQL statements of the same results (interval join, LAG by row)."""

from __future__ import annotations

import pytest

from revlane.plans import revenue as jobs
from tests.oracle import assert_same_rows

CASES = [
    (jobs.month_spine, jobs.MONTH_SPINE_SQL),
    (jobs.arr_monthly_snapshot, jobs.ARR_MONTHLY_SNAPSHOT_SQL),
    (jobs.arr_bop_eop, jobs.ARR_BOP_EOP_SQL),
    (jobs.account_month_totals, jobs.ACCOUNT_MONTH_TOTALS_SQL),
    (jobs.arr_bridge, jobs.ARR_BRIDGE_SQL),
    (jobs.arr_bridge_dense, jobs.ARR_BRIDGE_DENSE_SQL),
    (jobs.product_bridge, jobs.PRODUCT_BRIDGE_SQL),
    (jobs.bridge_waterfall, jobs.BRIDGE_WATERFALL_SQL),
    (jobs.logo_churn_by_month, jobs.LOGO_CHURN_BY_MONTH_SQL),
    (jobs.net_revenue_retention, jobs.NET_REVENUE_RETENTION_SQL),
    (jobs.cohort_retention_matrix, jobs.COHORT_RETENTION_MATRIX_SQL),
    (jobs.account_revenue_profile, jobs.ACCOUNT_REVENUE_PROFILE_SQL),
    (jobs.top_accounts_by_arr, jobs.TOP_ACCOUNTS_BY_ARR_SQL),
    (jobs.arr_by_product_family, jobs.ARR_BY_PRODUCT_FAMILY_SQL),
    (jobs.arr_by_region_month, jobs.ARR_BY_REGION_MONTH_SQL),
    (jobs.arr_by_customer_type, jobs.ARR_BY_CUSTOMER_TYPE_SQL),
    (jobs.cross_sell_events, jobs.CROSS_SELL_EVENTS_SQL),
    (jobs.quick_ratio_by_month, jobs.QUICK_RATIO_BY_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_revenue_job_matches_sql(spark, request, folder_name, job, sql):
    folder = request.getfixturevalue(folder_name)
    n = assert_same_rows(job(spark, folder), folder, sql)
    assert n > 0


@pytest.mark.parametrize("job", [jobs.account_month_totals, jobs.arr_bridge, jobs.arr_bridge_dense, jobs.revenue_recognition])
def test_months_are_filled_in_after_the_last_shuffle(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()  # the last step comes first
    assert "Generate explode(sequence(" in plan.partition("Exchange hashpartitioning")[0]


@pytest.mark.parametrize("job", [jobs.account_month_totals, jobs.arr_bridge_dense, jobs.revenue_recognition])
def test_copies_are_removed_before_an_account_meets_in_one_task(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()  # the last step comes first
    assert "keys=[block" in plan.partition("Exchange hashpartitioning(account_id")[2]
