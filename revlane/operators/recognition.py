"""Revenue earned day by day over the terms of contracts, and what is still deferred.

Amounts are whole cents.  What a contract has earned by a month end is rounded as a running
total, and a month's revenue is the difference of two such totals, so the months of a
contract add up to exactly its amount.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlane.functions.dates import to_date
from revlane.operators.revenue import SERIES_KEYS, THROUGH, series_contracts, to_cents

#: End date of contracts without an end.
EVERGREEN = dt.date(9999, 12, 31)


def earned_by(cents: Column, days: Column, term: Column) -> Column:
    """``cents * days / term``, rounded with halves away from zero, for 0 <= days <= term.

    Whole cents per day and the remainder are spread apart, so no product outgrows 64 bits.
    """
    size = F.abs(cents)
    rest = size % term
    per_day = F.call_function("div", size, term)
    half_up = F.call_function("div", 2 * rest * days + term, 2 * term)
    return F.when(cents < 0, -1).otherwise(1) * (per_day * days + half_up)


def revenue_recognition(contracts: DataFrame, through=THROUGH) -> DataFrame:
    """Earned and deferred revenue per account, product and month end, up to ``through``.

    Returns ``account_id, product_id, month_end, recognized, deferred``.  A contract counts
    from the month of its start through the month of its last day.  Contracts without an
    amount, without an end, or that end on or before their start are left out.

    Each contract is spread over its months and summed inside the task that holds its account and
    product, so months are never shuffled.  The number of tasks grows with the ledger.
    """
    through = to_date(through)
    used = series_contracts(
        contracts.where("contract_amount IS NOT NULL AND end_date > start_date")
        .where(F.col("end_date") < F.lit(EVERGREEN))
        .select("contract_id", *SERIES_KEYS, "contract_amount", "start_date", "end_date")
    )
    last = F.least(F.date_add("end_date", -1), F.lit(through))
    months = F.sequence(F.trunc("start_date", "MM"), F.trunc(last, "MM"), F.expr("INTERVAL 1 MONTH"))
    spread = used.where(F.col("start_date") <= F.lit(through)).select(
        *SERIES_KEYS,
        to_cents(F.col("contract_amount")).alias("cents"),
        F.datediff("end_date", "start_date").cast("long").alias("term"),
        "start_date",
        F.explode(months).alias("month"),
    )
    # Days of the term before the month, and up to its end.
    before = F.greatest(F.datediff("month", "start_date"), F.lit(0)).cast("long")
    up_to = F.least(F.datediff(F.add_months("month", 1), "start_date").cast("long"), F.col("term"))
    earned = spread.select(
        *SERIES_KEYS,
        F.last_day("month").alias("month_end"),
        "cents",
        earned_by(F.col("cents"), up_to, F.col("term")).alias("earned"),
        earned_by(F.col("cents"), before, F.col("term")).alias("earlier"),
    )
    sums = earned.groupBy(*SERIES_KEYS, "month_end").agg(
        F.sum(F.col("earned") - F.col("earlier")).alias("recognized"), F.sum(F.col("cents") - F.col("earned")).alias("deferred")
    )
    money = [(F.col(c).cast("decimal(26,0)") / 100).cast("decimal(28,2)").alias(c) for c in ("recognized", "deferred")]
    return sums.select(*SERIES_KEYS, "month_end", *money)
