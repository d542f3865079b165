"""Ledger upkeep: merging order batches, numbering contracts, cleaning and checking the ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlane.functions.dates import to_date
from revlane.functions.dims import bounded_broadcast
from revlane.sources.schemas import LEDGER_COLUMNS, ORDER_COLUMNS

FIRST_CONTRACT_ID = 10002


def consolidate_orders(*batches: DataFrame) -> DataFrame:
    """Align order batches to the seven ledger columns and merge identical orders.

    Amounts are cast to ``decimal(18,2)``; rows equal in all seven columns
    (NULLs equal) become one.
    """
    aligned = [
        b.select(
            F.col("account_id").cast("long"),
            F.col("contract_date").cast("date"),
            F.col("contract_amount").cast("decimal(18,2)"),
            F.col("product_id").cast("int"),
            F.col("quantity").cast("long"),
            F.col("start_date").cast("date"),
            F.col("end_date").cast("date"),
        )
        for b in batches
    ]
    out = aligned[0]
    for b in aligned[1:]:
        out = out.unionByName(b)
    return out.distinct()


def next_contract_id_base(ledger: DataFrame, exclude_dates: list | None = None) -> int:
    """Highest contract id in the ledger outside ``exclude_dates``, or 10001 for an empty ledger."""
    rows = ledger
    if exclude_dates:
        rows = rows.where(~F.col("contract_date").isin([to_date(d) for d in exclude_dates]))
    top = rows.agg(F.max("contract_id").alias("m")).first()["m"]
    return int(top) if top is not None else FIRST_CONTRACT_ID - 1


def _order_key() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in ORDER_COLUMNS]


def assign_contract_ids(
    batch: DataFrame, base: int, order_first: list[str] | None = None, buckets: int | None = None
) -> DataFrame:
    """Number the batch rows ``base + 1 .. base + n`` without gaps, in parallel.

    Rows are ordered by ``order_first`` (so that, for example, every id of a
    day exceeds every id of earlier days), then by a hash of their content.
    Ranges of the hash form ``buckets`` buckets, by default as many as the
    session's shuffle partitions.  The small table of per-bucket counts is
    turned into offsets with a running sum and broadcast; each bucket is
    numbered on its own.  Ids are a function of the data alone: neither a
    retried task nor another number of buckets changes them.
    """
    order_first = order_first or []
    buckets = buckets or int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The upper 32 bits of the hash, from 0 on, cut into ranges of equal width.
    place = F.shiftright("_hash", 32) + F.lit(1 << 31)
    b = batch.withColumn("_hash", F.xxhash64(*ORDER_COLUMNS)).withColumn(
        "_bucket", F.shiftright(place * F.lit(buckets), 32)
    )
    part = [*order_first, "_bucket"]
    counts = b.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(*part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*part, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + F.lit(int(base))).alias("_offset"))
    within = Window.partitionBy(*part).orderBy("_hash", *_order_key())
    numbered = b.join(F.broadcast(offsets), part).withColumn(
        "contract_id", (F.col("_offset") + F.row_number().over(within)).cast("long")
    )
    return numbered.select(*LEDGER_COLUMNS)


def ledger_dedupe(contracts: DataFrame) -> DataFrame:
    """Drop exact copies and orders appended twice, keeping the lowest contract id.

    Copies share an id and all columns, so one aggregate over the seven
    non-id columns (NULLs grouping together) does both steps; partial
    aggregation keeps a large copy group from reaching one task whole.
    """
    return contracts.groupBy(*ORDER_COLUMNS).agg(F.min("contract_id").alias("contract_id")).select(*LEDGER_COLUMNS)


RULES = [
    "repeated_contract_id",
    "replayed_order",
    "null_amount",
    "zero_amount",
    "negative_amount",
    "end_not_after_start",
    "evergreen_end",
    "booked_after_start",
    "unknown_account",
    "unknown_product",
    "quantity_over_9999",
]


def ledger_validation(contracts: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Rows breaking each data-quality rule; always one row per rule.

    Account membership is checked on the per-account counts of distinct
    contracts, so the join to the customer dimension has one row per account
    however skewed the ledger is.
    """
    from revlane.operators.revenue import distinct_contracts

    total = contracts.count()
    d = distinct_contracts(contracts)
    prod_ids = products.select("product_id").distinct().withColumn("_known", F.lit(True))
    flagged = d.join(bounded_broadcast(prod_ids, size_of=products), "product_id", "left")
    amt = F.col("contract_amount")
    per_account = flagged.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("ids"),
        F.count(F.when(amt.isNull(), 1)).alias("null_amount"),
        F.count(F.when(amt == 0, 1)).alias("zero_amount"),
        F.count(F.when(amt < 0, 1)).alias("negative_amount"),
        F.count(F.when(F.col("end_date") <= F.col("start_date"), 1)).alias("end_not_after_start"),
        F.count(F.when(F.col("end_date") == F.lit("9999-12-31").cast("date"), 1)).alias("evergreen_end"),
        F.count(F.when(F.col("contract_date") > F.col("start_date"), 1)).alias("booked_after_start"),
        F.count(F.when(F.col("_known").isNull(), 1)).alias("unknown_product"),
        F.count(F.when(F.col("quantity") > 9999, 1)).alias("quantity_over_9999"),
    )
    known_acc = customers.select(F.col("customer_id").alias("account_id")).distinct().withColumn("_acc", F.lit(True))
    acc = per_account.join(known_acc, "account_id", "left")
    sums = acc.agg(
        F.sum("ids").alias("ids"),
        *[F.sum(c).alias(c) for c in RULES[2:8]],
        F.sum(F.when(F.col("_acc").isNull(), F.col("ids")).otherwise(0)).alias("unknown_account"),
        F.sum("unknown_product").alias("unknown_product"),
        F.sum("quantity_over_9999").alias("quantity_over_9999"),
    )
    groups = ledger_dedupe(contracts).count()
    n, g = F.lit(total).cast("long"), F.lit(groups).cast("long")
    stacked = sums.select(
        F.explode(
            F.array(
                F.struct(F.lit("repeated_contract_id").alias("rule"), (n - F.coalesce(F.col("ids"), F.lit(0))).alias("failing")),
                F.struct(F.lit("replayed_order").alias("rule"), (F.coalesce(F.col("ids"), F.lit(0)) - g).alias("failing")),
                *[F.struct(F.lit(r).alias("rule"), F.col(r).alias("failing")) for r in RULES[2:]],
            )
        ).alias("r")
    ).select("r.rule", F.coalesce(F.col("r.failing"), F.lit(0)).cast("long").alias("failing"))
    return stacked


def orphan_references(contracts: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Contracts whose account or product the dimension tables do not know.

    Unknown accounts are found on distinct account ids first (a small set),
    then flagged on the contracts; the product dimension is broadcast.
    """
    from revlane.operators.revenue import distinct_contracts

    d = distinct_contracts(contracts.select("contract_id", "account_id", "product_id"))
    accounts = d.select("account_id").distinct()
    missing_acc = accounts.join(
        customers.select(F.col("customer_id").alias("account_id")), "account_id", "left_anti"
    ).withColumn("missing_account", F.lit(True))
    prod_ids = products.select("product_id").distinct().withColumn("_known", F.lit(True))
    j = d.join(missing_acc, "account_id", "left").join(bounded_broadcast(prod_ids, size_of=products), "product_id", "left")
    out = j.select(
        "contract_id",
        "account_id",
        "product_id",
        F.coalesce(F.col("missing_account"), F.lit(False)).alias("missing_account"),
        F.col("_known").isNull().alias("missing_product"),
    )
    return out.where(F.col("missing_account") | F.col("missing_product"))


def heavy_accounts(contracts: DataFrame, share: float = 0.01) -> DataFrame:
    """Accounts holding at least ``share`` of all ledger rows (copies included), with their row counts.

    A grouped count with map-side partial aggregation: each task sends at
    most one row per account, so the hot accounts being looked for cannot
    overload the shuffle.
    """
    total = contracts.count()
    per = contracts.groupBy("account_id").agg(F.count(F.lit(1)).alias("rows_estimate"))
    return per.where(F.col("rows_estimate") >= F.lit(total * share))
