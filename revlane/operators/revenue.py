"""Monthly recurring revenue: snapshot, beginning/end balances and the bridge.

Amounts stay exact through every sum and comparison: they are carried as
whole cents in 64-bit integers (``decimal(18,2)`` amounts scaled by 100),
which sum and sort much faster than wide decimals; a balance is divided by 12
only when it is reported, as the double of the exact sum over 12.

Plan shape.  Contracts meet by blocks of their ids, where copies (same
``contract_id``) are removed and contracts of a series (account and product) that
are active in the same months are summed.  A second shuffle brings these sums
together by account, so one account may hold a large part of the ledger and still
fit in a task.  Each sum then becomes two change events (its amount added
at the month end of its start, removed after its last active month end,
``start_date <= month_end < end_date``), summed per month end.  One window per
series turns the events into running states, each holding for a span of month
ends; snapshot rows, balances and the filled series are expanded from those
spans, so no interval join to a month spine runs.

Totals over an account's products come from the changes between states, in the
same tasks, and only the account's own spans are expanded to month ends.
Expanded rows are never shuffled or sorted for a sum.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlane.functions.dates import month_ends_before, to_date
from revlane.functions.dims import stored_bytes

THROUGH = dt.date(2029, 12, 31)

SERIES_KEYS = ["account_id", "product_id"]
EXACT = "arr_amount"
#: Stored rows per task, and the most tasks; a size beyond them is Spark's guess for a table that is not stored.
BYTES_PER_TASK, MOST_TASKS = 4 << 20, 1 << 13
#: Contract ids per block: all copies of a contract are in its block, and no account can fill one.
BLOCK, CONTRACTS_PER_BLOCK = "block", 1 << 15


def monthly(cents: Column) -> Column:
    """Report an exact sum of whole-term amounts given in cents: one twelfth, as double.

    Written as ``(cents / 100) / 12`` so the result equals casting the exact
    decimal sum to double and dividing by 12.
    """
    return cents.cast("double") / F.lit(100.0) / F.lit(12.0)


def to_cents(amount: Column) -> Column:
    """A ``decimal(18,2)`` amount as exact whole cents."""
    return (amount * F.lit(100)).cast("long")


def distinct_contracts(contracts: DataFrame) -> DataFrame:
    """One row per ``contract_id`` (rows sharing an id are copies)."""
    return contracts.dropDuplicates(["contract_id"])


def _tasks_for(rows: DataFrame) -> list[int]:
    """A task for each ``BYTES_PER_TASK`` of a big table, so that a task's share does not grow with it; else Spark's choice."""
    tasks = stored_bytes(rows) // BYTES_PER_TASK
    return [tasks] if rows.sparkSession.sparkContext.defaultParallelism < tasks <= MOST_TASKS else []


def brought_together(rows: DataFrame, *keys: str) -> DataFrame:
    """All rows with equal ``keys`` in one task, for sums and windows that then need no further shuffle."""
    return rows.repartition(*_tasks_for(rows), *keys)


def neighbours_together(rows: DataFrame, key: str) -> DataFrame:
    """As :func:`brought_together`, each task having a range of ``key``, so that tables cut by such ranges get few files."""
    return rows.repartitionByRange(*_tasks_for(rows), key)


def block_contracts(contracts: DataFrame) -> DataFrame:
    """One row per ``contract_id``, with all rows of a ``block`` of ids in one task."""
    block = F.floor(F.col("contract_id") / CONTRACTS_PER_BLOCK).alias(BLOCK)
    return brought_together(contracts.select("*", block), BLOCK).dropDuplicates([BLOCK, "contract_id"])


def series_contracts(contracts: DataFrame) -> DataFrame:
    """One row per ``contract_id``, with all rows of an account and product in one task.

    Copies are removed before, by blocks of ids: a task that gets a very large series need not remember its ids.
    """
    return brought_together(block_contracts(contracts).drop(BLOCK), *SERIES_KEYS)


def month_spine(contracts: DataFrame, through=THROUGH) -> DataFrame:
    """Month ends from the month of the first start to the first month on or after the last end.

    The last month is the first whose first day is on or after ``max(end_date)``;
    month ends after ``through`` are dropped.
    """
    through = to_date(through)
    bounds = contracts.agg(
        F.trunc(F.min("start_date"), "MM").alias("first_month"),
        F.max("end_date").alias("last_end"),
    )
    last_month = F.when(F.dayofmonth("last_end") == 1, F.col("last_end")).otherwise(
        F.add_months(F.trunc("last_end", "MM"), 1)
    )
    stop = F.least(last_month, F.lit(through.replace(day=1)))
    return (
        bounds.where(F.col("first_month") <= stop)
        .select(F.explode(F.sequence(F.col("first_month"), stop, F.expr("INTERVAL 1 MONTH"))).alias("m"))
        .select(F.last_day("m").alias("month_end"))
        .where(F.col("month_end") <= F.lit(through))
    )


def active_month_ends(contracts: DataFrame, through=THROUGH, keep=("account_id", "product_id", "contract_amount")) -> DataFrame:
    """Expand each contract to the month ends it is active at, up to ``through``.

    A contract is active at month end ``m`` when ``start_date <= m < end_date``:
    from the month end of its start to the last month end before its end.
    Contracts spanning no month end, or ending on or before their start, give
    no rows (they are filtered before ``sequence``, which rejects a reversed range).
    """
    through = to_date(through)
    first = F.last_day("start_date")
    last = F.least(month_ends_before("end_date"), F.lit(through))
    return (
        contracts.where(first <= last)
        .select(
            *keep,
            F.explode(
                F.sequence(F.trunc("start_date", "MM"), F.trunc(last, "MM"), F.expr("INTERVAL 1 MONTH"))
            ).alias("m"),
        )
        .withColumn("month_end", F.last_day("m"))
        .drop("m")
    )


def _active_months(through: dt.date) -> tuple[Column, Column]:
    """First and last month end at which a contract is active."""
    return F.last_day("start_date"), F.least(month_ends_before("end_date"), F.lit(through))


def active_spans(contracts: DataFrame, through=THROUGH) -> DataFrame:
    """Each contract's first and last active month end (``first_m``, ``last_m``) and what it adds to a sum.

    ``amt`` is its amount in cents, ``known`` counts contracts with an amount, ``n`` all of them.
    """
    first, last = _active_months(to_date(through))
    return contracts.where(first <= last).select(
        "contract_id",
        *SERIES_KEYS,
        first.alias("first_m"),
        last.alias("last_m"),
        F.coalesce(to_cents(F.col("contract_amount")), F.lit(0).cast("long")).alias("amt"),
        F.col("contract_amount").isNotNull().cast("long").alias("known"),
        F.lit(1).cast("long").alias("n"),
    )


def span_events(spans: DataFrame) -> DataFrame:
    """The :func:`change_events` of :func:`active_spans` or sums of them."""
    ev = F.explode(
        F.array(
            F.struct(F.col("first_m").alias("m"), F.col("amt").alias("d_amt"), F.col("known").alias("d_known"), F.col("n").alias("d_n")),
            F.struct(
                F.last_day(F.add_months("last_m", 1)).alias("m"),
                (-F.col("amt")).alias("d_amt"),
                (-F.col("known")).alias("d_known"),
                (-F.col("n")).alias("d_n"),
            ),
        )
    )
    return (
        spans.select(*SERIES_KEYS, ev.alias("e"))
        .groupBy(*SERIES_KEYS, F.col("e.m").alias("month_end"))
        .agg(F.sum("e.d_amt").alias("d_amt"), F.sum("e.d_known").alias("d_known"), F.sum("e.d_n").alias("d_n"))
    )


def change_events(contracts: DataFrame, through=THROUGH) -> DataFrame:
    """How each (account, product) series changes at a month end: ``d_amt`` (cents), ``d_known``, ``d_n``.

    A contract adds its amount at the month end of its start and removes it after its last
    active month end.  ``d_known`` counts contracts with an amount, ``d_n`` all of them.
    Sums over parts of a ledger add up to those over the whole.
    ``contracts`` holds one row per contract id.
    """
    return span_events(active_spans(contracts, through))


def block_spans(contracts: DataFrame, through=THROUGH) -> DataFrame:
    """Sums of the :func:`active_spans` of a series that cover the same months, per block of contract ids.

    ``contracts`` may hold copies.  A large account has few rows here.
    """
    sums = [F.sum(c).alias(c) for c in ("amt", "known", "n")]
    once = block_contracts(active_spans(contracts, through))
    return once.groupBy(BLOCK, *SERIES_KEYS, "first_m", "last_m").agg(*sums).drop(BLOCK)


def series_state(contracts: DataFrame, through=THROUGH) -> DataFrame:
    """Running state of each (account, product) series, for a ledger that may hold copies.

    All states of an account are in one task.
    """
    return running_state(span_events(brought_together(block_spans(contracts, through), "account_id")))


def running_state(events: DataFrame) -> DataFrame:
    """Running state of each (account, product) series at each month end where it changes.

    Running totals of :func:`change_events` come from one window per series, which
    holds at most one row per month end whatever the skew of the ledger.

    Returns ``account_id, product_id, month_end, v, active, next_m, prev_m,
    prev_v, prev_active, prev_active_v``: the state holds from ``month_end`` up to the month before
    ``next_m`` (which is NULL for the last, inactive one); ``v`` is the summed amount (NULL when no active amount is
    known), ``active`` whether any contract is active; ``prev_v`` is the
    previous state's amount (0 when inactive), ``prev_active`` whether that
    state was active (false when there is none) and ``prev_active_v`` the
    amount of the last active state before this one, as a struct (NULL when
    there is none).
    """
    w = Window.partitionBy(*SERIES_KEYS).orderBy("month_end")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    state = events.select(
        *SERIES_KEYS,
        "month_end",
        F.sum("d_amt").over(running).alias("amt"),
        F.sum("d_known").over(running).alias("known"),
        F.sum("d_n").over(running).alias("n"),
        F.lead("month_end").over(w).alias("next_m"),
    )
    active = F.col("n") > 0
    v = F.when(active & (F.col("known") > 0), F.col("amt")).when(~active, F.lit(0).cast("long"))
    state = state.select(*SERIES_KEYS, "month_end", "next_m", active.alias("active"), v.alias("v"))
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return state.select(
        "*",
        F.lag("v").over(w).alias("prev_v"),
        F.lag("month_end").over(w).alias("prev_m"),
        F.coalesce(F.lag("active").over(w), F.lit(False)).alias("prev_active"),
        F.last(F.when(F.col("active"), F.struct(F.col("v").alias("v"))), ignorenulls=True).over(before).alias("prev_active_v"),
    )


def _span_months(end_col: Column) -> Column:
    """Offsets 0..k of the month ends from ``month_end`` up to ``end_col`` (a month end)."""
    k = (F.year(end_col) - F.year("month_end")) * 12 + F.month(end_col) - F.month("month_end")
    return F.explode(F.sequence(F.lit(0), k))


def snapshot_exact(contracts: DataFrame, through=THROUGH) -> DataFrame:
    """``account_id, product_id, month_end, arr_amount``: exact sums of whole-term amounts, in cents.

    NULL amounts are skipped; the sum is NULL when all are NULL.  Each active
    state of :func:`series_state` is expanded to the month ends it holds for.
    """
    return state_snapshot(series_state(contracts, through))


def state_snapshot(state: DataFrame) -> DataFrame:
    """The rows of :func:`snapshot_exact` from the series state."""
    return state.where("active").select(
        *SERIES_KEYS, "month_end", F.col("v").alias(EXACT), _span_months(F.last_day(F.add_months("next_m", -1))).alias("k")
    ).select(*SERIES_KEYS, F.last_day(F.add_months("month_end", F.col("k"))).alias("month_end"), EXACT)


def state_balances(state: DataFrame) -> DataFrame:
    """Exact EOP and BOP per snapshot row, straight from the series state.

    BOP is the previous snapshot row's amount (0 for the first, NULL kept):
    inside a state's span it is the state's own amount; on its first month
    it is the amount of the last active state before it.  No window runs
    over the expanded rows.
    """
    state = state.where("active")
    first_bop = F.when(F.col("prev_active_v").isNull(), F.lit(0).cast("long")).otherwise(F.col("prev_active_v.v"))
    rows = state.select(
        *SERIES_KEYS,
        "month_end",
        "v",
        first_bop.alias("bop0"),
        _span_months(F.last_day(F.add_months("next_m", -1))).alias("k"),
    )
    return rows.select(
        *SERIES_KEYS,
        F.last_day(F.add_months("month_end", F.col("k"))).alias("month_end"),
        F.col("v").alias("eop"),
        F.when(F.col("k") == 0, F.col("bop0")).otherwise(F.col("v")).alias("bop"),
    )


def dense_exact(contracts: DataFrame, through=THROUGH) -> DataFrame:
    """Exact EOP and BOP of every month of the completed series, straight from the series state.

    A series runs from its first active month end through the month end after
    its last, not after ``through``; inactive months have amount 0.  BOP is
    the previous month's amount (0 for the first month).
    """
    through = to_date(through)
    state = series_state(contracts, through)
    span_end = F.when(F.col("next_m").isNull(), F.col("month_end")).otherwise(F.last_day(F.add_months("next_m", -1)))
    first_bop = F.when(F.col("prev_m").isNull(), F.lit(0).cast("long")).otherwise(F.col("prev_v"))
    rows = state.select(*SERIES_KEYS, "month_end", "v", first_bop.alias("bop0"), _span_months(span_end).alias("k"))
    out = rows.select(
        *SERIES_KEYS,
        F.last_day(F.add_months("month_end", F.col("k"))).alias("month_end"),
        F.col("v").alias("eop"),
        F.when(F.col("k") == 0, F.col("bop0")).otherwise(F.col("v")).alias("bop"),
    )
    return out.where(F.col("month_end") <= F.lit(through))


def arr_monthly_snapshot(contracts: DataFrame, through=THROUGH, scaled: bool = True) -> DataFrame:
    """Monthly recurring revenue per account, product and month end.

    ``monthly_arr_local`` is one twelfth of the summed amounts of the contracts
    active at the month end, whatever the term length.  With ``scaled=False``
    the exact undivided decimal sum is returned as ``arr_amount``.
    """
    snap = snapshot_exact(contracts, through)
    if not scaled:
        return snap.withColumn(EXACT, (F.col(EXACT).cast(T.DecimalType(38, 0)) / F.lit(100)).cast(T.DecimalType(38, 2)))
    return snap.select(*SERIES_KEYS, "month_end", monthly(F.col(EXACT)).alias("monthly_arr_local"))


def arr_bop_eop(state: DataFrame) -> DataFrame:
    """Beginning and end-of-period revenue per account, product and month end, from the series state."""
    return _report_balances(state_balances(state), SERIES_KEYS + ["month_end"], "arr_local")


def state_changes(state: DataFrame, dense: bool = False) -> DataFrame:
    """What each series adds to the sums over several series, and from which month end on.

    Returns the series keys, ``month_end`` and two kinds of changes.  ``d_n`` (rows),
    ``d_known`` (rows with an amount) and ``d_eop`` (cents) hold from that month end on.
    ``p_known`` and ``p_bop`` hold at that month end alone: by how much the beginning balance
    differs from the end balance there; in later months of a state the two are equal.
    With ``dense`` a series has rows in its inactive months too, as in :func:`dense_exact`.
    They are in the tasks of their states; those of an account should be in one.
    """
    def number(flag: Column) -> Column:
        return flag.cast("long")

    zero = F.lit(0).cast("long")
    v, prev_v = F.coalesce("v", zero), F.coalesce("prev_v", zero)
    there, before = (F.lit(True), F.col("prev_m").isNotNull()) if dense else (F.col("active"), F.col("prev_active"))
    known, prev_known = there & F.col("v").isNotNull(), before & F.col("prev_v").isNotNull()
    if dense:
        bop = F.when(F.col("prev_m").isNull(), zero).otherwise(F.col("prev_v"))
    else:
        bop = F.when(F.col("prev_active_v").isNull(), zero).otherwise(F.col("prev_active_v.v"))
    change = F.struct(
        F.col("month_end"),
        (number(there) - number(before)).alias("d_n"),
        (number(known) - number(prev_known)).alias("d_known"),
        (v - prev_v).alias("d_eop"),
        F.when(there, number(bop.isNotNull()) - number(known)).otherwise(zero).alias("p_known"),
        F.when(there, F.coalesce(bop, zero) - v).otherwise(zero).alias("p_bop"),
    )
    if dense:  # the last state is inactive and holds for one month
        end = F.struct(
            F.last_day(F.add_months("month_end", 1)).alias("month_end"),
            F.lit(-1).cast("long").alias("d_n"), F.lit(-1).cast("long").alias("d_known"),
            zero.alias("d_eop"), zero.alias("p_known"), zero.alias("p_bop"),
        )
        change = F.explode(F.when(F.col("next_m").isNull(), F.array(change, end)).otherwise(F.array(change)))
    rows = state.select(*SERIES_KEYS, change.alias("c")).select(*SERIES_KEYS, "c.*")
    return rows.where("d_n <> 0 OR d_known <> 0 OR d_eop <> 0 OR p_known <> 0 OR p_bop <> 0")


def total_spans(changes: DataFrame, keys=("account_id",)) -> DataFrame:
    """Sums over all series with equal ``keys``, as spans of months in which they stay the same.

    ``keys`` include ``account_id``.  Returns them with ``month_end`` and ``months`` (first month end
    and length of the span), ``n`` (rows summed), ``eop``, and ``bop`` at the first month end; an
    amount is NULL when all summed ones are.
    """
    d = ["d_n", "d_known", "d_eop", "p_known", "p_bop"]
    sums = changes.groupBy(*keys, "month_end").agg(*(F.sum(c).alias(c) for c in d))
    w = Window.partitionBy(*keys).orderBy("month_end")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    state = sums.select(
        *keys, "month_end", "p_known", "p_bop", F.lead("month_end").over(w).alias("next_m"),
        *(F.sum(f"d_{c}").over(running).alias(c) for c in ("n", "known", "eop")),
    ).where("n > 0")
    return state.select(
        *keys,
        "month_end",
        ((F.year("next_m") - F.year("month_end")) * 12 + F.month("next_m") - F.month("month_end")).alias("months"),
        "n",
        F.when(F.col("known") > 0, F.col("eop")).alias("eop"),
        F.when(F.col("known") + F.col("p_known") > 0, F.col("eop") + F.col("p_bop")).alias("bop"),
    )


def span_rows(spans: DataFrame) -> DataFrame:
    """One row per month end of each of the :func:`total_spans`; after its first month a span begins as it ends."""
    others = [c for c in spans.columns if c not in ("month_end", "months", "bop")]
    rows = spans.select("*", F.explode(F.sequence(F.lit(0), F.col("months") - 1)).alias("k"))
    return rows.select(
        *others,
        F.last_day(F.add_months("month_end", F.col("k"))).alias("month_end"),
        F.when(F.col("k") == 0, F.col("bop")).otherwise(F.col("eop")).alias("bop"),
    )


def account_totals_exact(state: DataFrame) -> DataFrame:
    """Exact EOP and BOP summed over an account's products per month end, from the series state."""
    return span_rows(total_spans(state_changes(state))).select("account_id", "month_end", "eop", "bop")


def dense_totals_exact(state: DataFrame, through=THROUGH) -> DataFrame:
    """As :func:`account_totals_exact`, over series whose inactive months are filled by zero."""
    totals = span_rows(total_spans(state_changes(state, dense=True)))
    return totals.where(F.col("month_end") <= F.lit(to_date(through))).select("account_id", "month_end", "eop", "bop")


def account_month_totals(state: DataFrame) -> DataFrame:
    """``account_id, month_end, cust_local_eop, cust_local_bop`` from the series state."""
    t = account_totals_exact(state)
    return t.select(
        "account_id",
        "month_end",
        monthly(F.col("eop")).alias("cust_local_eop"),
        monthly(F.col("bop")).alias("cust_local_bop"),
    )


def bridge_label(eop: Column, bop: Column) -> Column:
    """Bridge category of a movement from ``bop`` to ``eop``; the first match wins."""
    return (
        F.when((bop <= 0) & (eop > 0), "New Customer")
        .when((bop > 0) & (eop <= 0), "Lost Customer")
        .when((bop > 0) & (eop > 0) & (eop > bop), "Upsell")
        .when((bop > 0) & (eop > 0) & (eop < bop), "Downsell")
        .when(eop == bop, "No Change")
        .otherwise("Undefined")
    )


def label_exact(totals: DataFrame, label_col: str = "bridge_category") -> DataFrame:
    return totals.withColumn(label_col, bridge_label(F.col("eop"), F.col("bop")))


def _report_balances(df: DataFrame, keys: list[str], prefix: str, label_col: str | None = None) -> DataFrame:
    cols = [
        *keys,
        monthly(F.col("eop")).alias(f"{prefix}_eop"),
        monthly(F.col("bop")).alias(f"{prefix}_bop"),
        monthly(F.col("eop") - F.col("bop")).alias(f"{prefix}_chg"),
    ]
    if label_col:
        cols.append(label_col)
    return df.select(*cols)


def report_bridge(labelled: DataFrame) -> DataFrame:
    """Customer bridge columns from exact labelled totals."""
    return _report_balances(labelled, ["account_id", "month_end"], "cust_local", "bridge_category")


def bridge_exact(contracts: DataFrame, through=THROUGH) -> DataFrame:
    """Exact customer bridge (``eop``, ``bop`` decimals and the label)."""
    return label_exact(account_totals_exact(series_state(contracts, through)))


def arr_bridge(contracts: DataFrame, through=THROUGH) -> DataFrame:
    """Label each account-month's movement as the sparse bridge does.

    Months without an active contract have no row, so expiry alone never
    yields ``Lost Customer`` here; ``arr_bridge_dense`` fills those months.
    """
    return report_bridge(bridge_exact(contracts, through))


def bridge_from_events(events: DataFrame) -> DataFrame:
    """The customer bridge from stored :func:`change_events`, as :func:`arr_bridge` reports it for their ledger.

    Each task has a range of accounts.
    """
    return report_bridge(label_exact(account_totals_exact(running_state(neighbours_together(events, "account_id")))))


def dense_bridge_exact(contracts: DataFrame, through=THROUGH) -> DataFrame:
    return label_exact(dense_totals_exact(series_state(contracts, through), through))


def arr_bridge_dense(contracts: DataFrame, through=THROUGH) -> DataFrame:
    """Customer bridge with inactive months filled by zero.

    Revenue stopping yields ``Lost Customer`` the month after; a later return
    is ``New Customer``.
    """
    return report_bridge(dense_bridge_exact(contracts, through))


def product_bridge(contracts: DataFrame, through=THROUGH) -> DataFrame:
    """Bridge labels per account, product and month over the completed series."""
    labelled = label_exact(dense_exact(contracts, through), "product_category")
    return _report_balances(labelled, SERIES_KEYS + ["month_end"], "arr_local", "product_category")
