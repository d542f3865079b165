"""Reports built on the snapshot and the bridges: waterfall, retention, cohorts, rankings.

Every report aggregates exact balances (whole cents) and divides by 12 last.
Inputs are the exact frames of :mod:`revlane.operators.revenue`
(the state of each account-product series, or ``eop``/``bop``/``bridge_category`` for bridges).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlane.functions.dates import calendar_months_between, to_date
from revlane.functions.dims import bounded_broadcast
from revlane.operators.revenue import (
    THROUGH,
    active_month_ends,
    month_ends_before,
    monthly,
    span_rows,
    state_changes,
    total_spans,
)


def approx_active_accounts(contracts: DataFrame, through=THROUGH, lg_registers: int = 14) -> DataFrame:
    """Approximate distinct accounts with an active contract per month end (HyperLogLog).

    Contracts active at the same month ends share one sketch of their accounts, and
    only these sketches are repeated for each month end and merged.  Copies of a contract
    do not change a distinct count.  2^14 registers give an error of about 1%.
    """
    spans = contracts.groupBy(
        F.last_day("start_date").alias("start_date"),
        F.date_add(month_ends_before("end_date"), 1).alias("end_date"),
    ).agg(F.hll_sketch_agg("account_id", lg_registers).alias("sketch"))
    return active_month_ends(spans, through, keep=("sketch",)).groupBy("month_end").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_accounts")
    )


def approx_arr_percentiles(totals_exact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of paying accounts' revenue per month end."""
    eop = monthly(F.col("eop"))
    q = F.percentile_approx(eop, [0.5, 0.9, 0.99], accuracy)
    return (
        totals_exact.where(F.col("eop") > 0)
        .groupBy("month_end")
        .agg(q.alias("q"))
        .select("month_end", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def bridge_waterfall(bridge: DataFrame) -> DataFrame:
    """Accounts and balance totals per month end and bridge category."""
    return bridge.groupBy("month_end", "bridge_category").agg(
        F.count(F.lit(1)).alias("accounts"),
        monthly(F.sum("bop")).alias("bop_total"),
        monthly(F.sum("eop")).alias("eop_total"),
        monthly(F.sum(F.col("eop") - F.col("bop"))).alias("chg_total"),
    )


def logo_churn_by_month(bridge: DataFrame) -> DataFrame:
    """Accounts paying at the start of each month, won, lost, and the lost share."""
    agg = bridge.groupBy("month_end").agg(
        F.count(F.when(F.col("bop") > 0, 1)).alias("active_bop"),
        F.count(F.when(F.col("bridge_category") == "New Customer", 1)).alias("new_accounts"),
        F.count(F.when(F.col("bridge_category") == "Lost Customer", 1)).alias("lost_accounts"),
    )
    return agg.withColumn(
        "churn_rate",
        F.when(F.col("active_bop") > 0, F.col("lost_accounts").cast("double") / F.col("active_bop")),
    )


def net_revenue_retention(bridge: DataFrame) -> DataFrame:
    """Net and gross revenue retention against the accounts paying twelve months earlier.

    Each bridge row is emitted twice: as the current balance at its month
    end and, when positive, as a base balance twelve months later.  One
    aggregate per (account, month end) pairs them, and one per month end sums
    them, so the bridge is read once and never joined with itself.  Only
    month ends present in the bridge are reported.
    """
    shifted = F.last_day(F.add_months("month_end", 12))
    rows = bridge.select(
        "account_id",
        F.explode(
            F.array(
                F.struct(F.col("month_end").alias("m"), F.col("eop").alias("cur"), F.lit(None).cast("long").alias("base"), F.lit(1).alias("present")),
                F.struct(shifted.alias("m"), F.lit(None).cast("long").alias("cur"), F.when(F.col("eop") > 0, F.col("eop")).alias("base"), F.lit(0).alias("present")),
            )
        ).alias("r"),
    ).select("account_id", "r.*")
    per_account = rows.groupBy("account_id", "m").agg(
        F.max("cur").alias("cur"), F.max("base").alias("base"), F.max("present").alias("present")
    )
    e = F.coalesce(F.col("cur"), F.lit(0))
    has_base = F.col("base").isNotNull()
    agg = per_account.groupBy(F.col("m").alias("month_end")).agg(
        F.count(F.when(has_base, 1)).alias("base_accounts"),
        F.sum("base").alias("base_sum"),
        F.sum(F.when(has_base, e)).alias("cur_sum"),
        F.sum(F.when(has_base, F.least(e, F.col("base")))).alias("kept_sum"),
        F.max("present").alias("present"),
    )
    return agg.where((F.col("present") == 1) & (F.col("base_accounts") > 0)).select(
        "month_end",
        "base_accounts",
        monthly(F.col("base_sum")).alias("base_eop"),
        monthly(F.col("cur_sum")).alias("current_eop"),
        (F.col("cur_sum").cast("double") / F.col("base_sum").cast("double")).alias("nrr"),
        (F.col("kept_sum").cast("double") / F.col("base_sum").cast("double")).alias("grr"),
    )


def cohort_retention_matrix(bridge: DataFrame) -> DataFrame:
    """Accounts by first paying month, and how many still pay (and how much) each month after."""
    paying = bridge.where(F.col("eop") > 0).select("account_id", "month_end", "eop")
    w = Window.partitionBy("account_id")
    aged = paying.withColumn("cohort_month", F.min("month_end").over(w)).withColumn(
        "age", calendar_months_between("month_end", "cohort_month").cast("int")
    )
    return aged.groupBy("cohort_month", "age").agg(
        F.count(F.lit(1)).alias("active_accounts"), monthly(F.sum("eop")).alias("eop_total")
    )


def top_accounts_by_arr(totals_exact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the highest revenue per month end (ties: lower account first).

    ``row_number() <= k`` over month end is planned with a partial
    ``WindowGroupLimit`` before the shuffle, so each task ships at most ``k``
    rows per month end.
    """
    w = Window.partitionBy("month_end").orderBy(F.col("eop").desc(), F.col("account_id").asc())
    ranked = totals_exact.where(F.col("eop").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "month_end", F.col("rank").cast("int").alias("rank"), "account_id", monthly(F.col("eop")).alias("cust_local_eop")
    )


def account_revenue_profile(bridge: DataFrame, as_of) -> DataFrame:
    """First and last paying month, peak, months paid and revenue at ``as_of`` per paying account."""
    as_of_end = F.last_day(F.lit(to_date(as_of)))
    paying = F.col("eop") > 0
    agg = bridge.groupBy("account_id").agg(
        F.min(F.when(paying, F.col("month_end"))).alias("first_month"),
        F.max(F.when(paying, F.col("month_end"))).alias("last_month"),
        F.max(F.when(paying, F.col("eop"))).alias("peak"),
        F.count(F.when(paying, 1)).alias("active_months"),
        F.max(F.when(F.col("month_end") == as_of_end, F.col("eop"))).alias("at_as_of"),
    )
    return agg.where(F.col("active_months") > 0).select(
        "account_id",
        "first_month",
        "last_month",
        monthly(F.col("peak")).alias("peak_eop"),
        "active_months",
        F.coalesce(monthly(F.col("at_as_of")), F.lit(0.0)).alias("eop_as_of"),
    )


def arr_by_product_family(state: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, paying accounts and subscriptions per product family, type and month end.

    Two-level aggregation: first per account within a group (so distinct
    accounts become a plain count), then per group.  A product missing from
    ``products`` forms a NULL group of its own.
    """
    group = ["pfamily_id", "ptype_id"]
    fam = products.select("product_id", *group)
    changes = state_changes(state).join(bounded_broadcast(fam, size_of=products), "product_id", "left")
    agg = span_rows(total_spans(changes, ("account_id", *group))).groupBy("month_end", *group).agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("n").alias("subscriptions"), F.sum("eop").alias("amt")
    )
    return agg.select("month_end", *group, "accounts", "subscriptions", monthly(F.col("amt")).alias("monthly_arr_local"))


def account_regions(customers: DataFrame, countries: DataFrame) -> DataFrame:
    """``account_id, region_id`` through the customer's country (NULL when unknown)."""
    geo = countries.select("country_id", "region_id")
    return customers.select(F.col("customer_id").alias("account_id"), "country_id").join(
        bounded_broadcast(geo, size_of=countries), "country_id", "left"
    ).select("account_id", "region_id")


def arr_by_region_month(state: DataFrame, regions: DataFrame) -> DataFrame:
    """Revenue and paying accounts per region and month end.

    The spans of an account's revenue meet its region before they are expanded
    to month ends, so the join carries one row per change of an account.
    """
    s = span_rows(total_spans(state_changes(state)).join(regions, "account_id", "left"))
    agg = s.groupBy("month_end", "region_id").agg(F.count(F.lit(1)).alias("accounts"), F.sum("eop").alias("amt"))
    return agg.select("month_end", "region_id", "accounts", monthly(F.col("amt")).alias("monthly_arr_local"))


def arr_by_customer_type(state: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, accounts and paying accounts per customer type and month end.

    Accounts that are missing from ``customers``, or have no type there, form
    a NULL group.  As for regions, accounts meet the customers before their
    revenue is expanded to month ends.
    """
    types = customers.select(F.col("customer_id").alias("account_id"), "cust_type_id")
    s = span_rows(total_spans(state_changes(state)).join(types, "account_id", "left"))
    agg = s.groupBy("month_end", "cust_type_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.count(F.when(F.col("eop") > 0, 1)).alias("paying_accounts"), F.sum("eop").alias("amt")
    )
    return agg.select(
        "month_end", "cust_type_id", "accounts", "paying_accounts", monthly(F.col("amt")).alias("monthly_arr_local")
    )


def cross_sell_events(state: DataFrame) -> DataFrame:
    """A paying account starting a product it never had while holding another product.

    One window per account counts the products it held up to the month before, from
    the months in which a product became active or inactive.
    """
    turned = F.col("active").cast("int") - F.col("prev_active").cast("int")
    rows = state.select(
        "account_id",
        "product_id",
        "month_end",
        turned.alias("turned"),
        (F.col("active") & F.col("prev_active_v").isNull()).alias("first"),
        (F.year("month_end") * 12 + F.month("month_end")).alias("month"),
    ).where("turned <> 0")
    earlier = Window.partitionBy("account_id").orderBy("month").rangeBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("products_before", F.sum("turned").over(earlier))
        .where("first AND products_before > 0")
        .select("account_id", "product_id", "month_end", "products_before")
    )


def quick_ratio_by_month(bridge: DataFrame) -> DataFrame:
    """Growth efficiency per month: revenue gained over revenue lost.

    From the filled bridge: ``gained`` sums the change of New Customer and
    Upsell rows, ``lost`` sums the (positive) loss of Lost Customer and
    Downsell rows; ``quick_ratio = gained / lost``, NULL when nothing was lost.
    """
    chg = F.col("eop") - F.col("bop")
    cat = F.col("bridge_category")
    agg = bridge.groupBy("month_end").agg(
        F.sum(F.when(cat.isin("New Customer", "Upsell"), chg)).alias("gained"),
        F.sum(F.when(cat.isin("Lost Customer", "Downsell"), -chg)).alias("lost"),
    )
    gained, lost = F.coalesce(F.col("gained"), F.lit(0)), F.coalesce(F.col("lost"), F.lit(0))
    return agg.select(
        "month_end",
        monthly(gained).alias("gained_arr"),
        monthly(lost).alias("lost_arr"),
        F.when(lost > 0, gained.cast("double") / lost.cast("double")).alias("quick_ratio"),
    )
