"""Effective-dated, quantity-tiered pricing of contracts and order requests.

A price version of a product holds from its ``eff_date`` until the next
version's.  Within a version a tier covers ``min_qty <= q <= max_qty``; one
unit price applies to all units.  Where tiers of a version overlap the lowest
price applies, and repeated tier rows count once.

The price book is resolved once into disjoint rows
``(product_id, valid_from, valid_to, lo, hi, unit_price)``; looking up a price
is then a broadcast hash join on product with a range residual that matches at
most one row, so pricing never fans out or shuffles the priced side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlane.functions.dates import days_between, to_date, utc_date
from revlane.functions.dims import bounded_broadcast
from revlane.operators.bands import resolve_ranges

FAR_FUTURE = "9999-12-31"


def normalize_kind(col: str = "request_kind") -> Column:
    """Request kind compared after trimming white space and lower-casing."""
    return F.lower(F.trim(F.col(col)))


def active_pricing(prices: DataFrame, as_of) -> DataFrame:
    """Effective date of the price version in force on ``as_of`` per product."""
    return (
        prices.where(F.col("eff_date") <= F.lit(to_date(as_of)))
        .groupBy(F.col("prod_id").alias("product_id"))
        .agg(F.max("eff_date").alias("price_date"))
    )


def resolved_price_book(prices: DataFrame) -> DataFrame:
    """Disjoint price rows: ``product_id, valid_from, valid_to, lo, hi, unit_price``.

    A row prices quantities ``lo < q <= hi`` for dates ``valid_from <= d < valid_to``.
    """
    versions = prices.select("prod_id", "eff_date").distinct()
    w = Window.partitionBy("prod_id").orderBy("eff_date")
    versions = versions.withColumn(
        "valid_to", F.coalesce(F.lead("eff_date").over(w), F.lit(FAR_FUTURE).cast("date"))
    )
    tiers = prices.select(
        "prod_id",
        "eff_date",
        (F.greatest(F.col("min_qty"), F.lit(1)) - 1).cast("double").alias("lo"),
        F.col("max_qty").cast("double").alias("hi"),
        "unit_price",
    )
    owned = resolve_ranges(tiers, ["prod_id", "eff_date"], ["unit_price"], ["unit_price"])
    return owned.join(versions, ["prod_id", "eff_date"]).select(
        F.col("prod_id").alias("product_id"),
        F.col("eff_date").alias("valid_from"),
        "valid_to",
        "lo",
        "hi",
        "unit_price",
    )


def with_unit_price(
    df: DataFrame,
    prices: DataFrame,
    date_col: str | Column,
    qty_col: str | Column,
    product_col: str = "product_id",
    out: str = "unit_price",
) -> DataFrame:
    """Add the tier unit price of ``qty_col`` in the version in force on ``date_col``.

    NULL when the product has no version by then, no tier covers the quantity
    or the quantity is below 1.  ``prices`` is the price book; it is resolved
    with :func:`resolved_price_book` and broadcast after a size check.
    """
    book = resolved_price_book(prices)
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    q = F.col(qty_col) if isinstance(qty_col, str) else qty_col
    tmp = df.withColumn("_pd", d).withColumn("_pq", q)
    b = bounded_broadcast(book, size_of=prices).select(
        F.col("product_id").alias("_bp"), "valid_from", "valid_to", "lo", "hi", F.col("unit_price").alias(out)
    )
    cond = (
        (F.col(product_col) == F.col("_bp"))
        & (F.col("_pd") >= F.col("valid_from"))
        & (F.col("_pd") < F.col("valid_to"))
        & (F.col("_pq") > F.col("lo"))
        & (F.col("_pq") <= F.col("hi"))
        & (F.col("_pq") >= 1)
    )
    return tmp.join(b, cond, "left").drop("_pd", "_pq", "_bp", "valid_from", "valid_to", "lo", "hi")


def ledger_list_price(contracts: DataFrame, prices: DataFrame) -> DataFrame:
    """List price of every booked contract on its booking date: ``contract_id, unit_price, list_amount``."""
    from revlane.operators.revenue import distinct_contracts

    c = distinct_contracts(contracts.select("contract_id", "product_id", "quantity", "contract_date"))
    priced = with_unit_price(c, prices, "contract_date", "quantity")
    return priced.select(
        "contract_id", "unit_price", (F.col("unit_price") * F.col("quantity")).alias("list_amount")
    )


def price_realization(contracts: DataFrame, prices: DataFrame) -> DataFrame:
    """Booked amount over list amount of one-year contracts, per product and booking year."""
    from revlane.operators.revenue import distinct_contracts

    c = distinct_contracts(contracts).where(
        (F.col("end_date") == F.add_months("start_date", 12)) & F.col("contract_amount").isNotNull()
    )
    priced = with_unit_price(c, prices, "contract_date", "quantity").withColumn(
        "list_amount", F.col("unit_price") * F.col("quantity")
    )
    agg = (
        priced.where(F.col("list_amount").isNotNull())
        .groupBy("product_id", F.year("contract_date").alias("booking_year"))
        .agg(
            F.count(F.lit(1)).alias("contracts"),
            F.sum("contract_amount").alias("amount_total"),
            F.sum("list_amount").alias("list_total"),
        )
    )
    return agg.withColumn(
        "realization",
        F.when(F.col("list_total") != 0, F.col("amount_total").cast("double") / F.col("list_total").cast("double")),
    ).withColumn("list_total", F.col("list_total").cast("decimal(38,2)"))


def price_book_audit(prices: DataFrame, top_qty: int = 9999) -> DataFrame:
    """Per price version: distinct tiers, repeated rows, quantities 1..``top_qty`` uncovered or overlapped.

    Coverage is counted with a sweep over the tier edges (``+1`` where a tier
    starts, ``-1`` after it ends) instead of enumerating quantities.
    """
    key = ["prod_id", "eff_date"]
    stats = prices.groupBy(*key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("unit_price").alias("lowest_price"),
        F.max("unit_price").alias("highest_price"),
    )
    tiers = prices.distinct()
    n_tiers = tiers.groupBy(*key).agg(F.count(F.lit(1)).alias("tiers"))
    lo = F.greatest(F.col("min_qty"), F.lit(1)).cast("long")
    hi = F.least(F.col("max_qty"), F.lit(top_qty)).cast("long")
    clipped = tiers.select(*key, lo.alias("a"), (hi + 1).alias("b")).where(F.col("a") < F.col("b"))
    bounds = stats.select(*key)
    events = (
        clipped.select(*key, F.col("a").alias("p"), F.lit(1).alias("d"))
        .union(clipped.select(*key, F.col("b").alias("p"), F.lit(-1).alias("d")))
        .union(bounds.select(*key, F.lit(1).cast("long").alias("p"), F.lit(0).alias("d")))
        .union(bounds.select(*key, F.lit(top_qty + 1).cast("long").alias("p"), F.lit(0).alias("d")))
        .groupBy(*key, "p")
        .agg(F.sum("d").alias("d"))
    )
    w = Window.partitionBy(*key).orderBy("p")
    seg = events.withColumn("cover", F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "p_next", F.lead("p").over(w)
    ).where(F.col("p_next").isNotNull() & (F.col("p") <= top_qty))
    length = F.col("p_next") - F.col("p")
    cov = seg.groupBy(*key).agg(
        F.sum(F.when(F.col("cover") == 0, length).otherwise(0)).alias("uncovered"),
        F.sum(F.when(F.col("cover") > 1, length).otherwise(0)).alias("overlapped"),
    )
    return (
        stats.join(n_tiers, key)
        .join(cov, key, "left")
        .select(
            *key,
            "tiers",
            (F.col("rows") - F.col("tiers")).alias("repeated_rows"),
            F.coalesce("uncovered", F.lit(top_qty)).cast("long").alias("uncovered"),
            F.coalesce("overlapped", F.lit(0)).cast("long").alias("overlapped"),
            "lowest_price",
            "highest_price",
        )
    )


def unique_requests(requests: DataFrame, kinds: list[str]) -> DataFrame:
    """Requests of the given kinds (trimmed, lower-cased), one row per request id, with booking date ``D``."""
    return (
        requests.withColumn("request_kind", normalize_kind())
        .where(F.col("request_kind").isin(kinds))
        .dropDuplicates(["request_id"])
        .withColumn("booking_date", utc_date("requested_at"))
    )


def resized_quantity(q: Column, change_type: Column, delta: Column) -> Column:
    """Seat count after an upsell (``q + d``), downsell (``q - d``, or 1 when ``d >= q``) or flat change.

    A NULL quantity gives NULL; a NULL change gives NULL except for flat;
    any other change type gives NULL.  Written as ``when`` because
    ``greatest`` would skip NULLs.
    """
    return (
        F.when(q.isNull(), F.lit(None))
        .when(change_type == "flat", q)
        .when(delta.isNull(), F.lit(None))
        .when(change_type == "up", q + delta)
        .when(change_type == "down", F.when(delta >= q, F.lit(1)).otherwise(q - delta))
        .cast("long")
    )


def resize_quantity(requests: DataFrame) -> DataFrame:
    """New seat count of each renewal request: ``request_id, new_quantity``."""
    r = unique_requests(requests, ["renewal"])
    return r.select("request_id", resized_quantity(F.col("active_quantity"), F.col("change_type"), F.col("change_qty")).alias("new_quantity"))


ORDER_OUTPUT = ["account_id", "contract_date", "contract_amount", "product_id", "quantity", "start_date", "end_date"]
REQUEST_KINDS = ["renewal", "addon", "new", "winback"]


def prorated_amount(unit_price: Column, quantity: Column, days: Column) -> Column:
    """``round(unit_price * quantity * days / 365, 2)``, half up, as ``decimal(38,2)``."""
    return F.round(unit_price * quantity * days / F.lit(365), 2).cast("decimal(38,2)")


def priced_requests(requests: DataFrame, prices: DataFrame, kinds: list[str] = REQUEST_KINDS) -> DataFrame:
    """Price order requests by kind as of their booking date ``D`` (UTC date of ``requested_at``).

    * renewal: the resized quantity, from the old end date for twelve months,
      at the tier price of the new quantity;
    * addon: the added seats from ``D`` to the parent's end, the tier chosen by
      active plus added seats, amount prorated by days over 365;
    * new, winback: the requested seats from ``D + days_to_start`` for twelve
      months at the tier price.

    All kinds are priced in one pass: one de-duplication of the requests and
    one broadcast lookup in the resolved price book.  Returns ``request_id,
    request_kind`` and the seven order columns.
    """
    r = unique_requests(requests, kinds)
    kind = F.col("request_kind")
    renewal, addon = kind == "renewal", kind == "addon"
    qty = F.when(
        renewal, resized_quantity(F.col("active_quantity"), F.col("change_type"), F.col("change_qty"))
    ).otherwise(F.col("quantity"))
    tier_qty = F.when(addon, F.col("active_quantity") + F.col("quantity")).otherwise(qty)
    start = (
        F.when(renewal, F.col("end_date"))
        .when(addon, F.col("booking_date"))
        .otherwise(F.date_add(F.col("booking_date"), F.col("days_to_start")))
    )
    end = F.when(addon, F.col("end_date")).otherwise(F.add_months(start, 12))
    r = r.select(
        "request_id", "request_kind", "account_id", "product_id", "booking_date",
        qty.alias("_q"), tier_qty.alias("_tq"), start.alias("_start"), end.alias("_end"),
    )
    priced = with_unit_price(r, prices, "booking_date", "_tq")
    amount = F.when(
        F.col("request_kind") == "addon",
        prorated_amount(F.col("unit_price"), F.col("_q"), days_between("_end", "booking_date")),
    ).otherwise((F.col("_q") * F.col("unit_price")).cast("decimal(38,2)"))
    return priced.select(
        "request_id",
        "request_kind",
        "account_id",
        F.col("booking_date").alias("contract_date"),
        amount.alias("contract_amount"),
        "product_id",
        F.col("_q").alias("quantity"),
        F.col("_start").alias("start_date"),
        F.col("_end").alias("end_date"),
    )


def _of_kinds(requests: DataFrame, prices: DataFrame, kinds: list[str]) -> DataFrame:
    return priced_requests(requests, prices, kinds).drop("request_kind")


def price_renewals(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Renewal requests as priced one-year contracts starting on the old end date."""
    return _of_kinds(requests, prices, ["renewal"])


def price_addons(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Add-on requests as prorated contracts from the booking date to the parent's end.

    The tier is chosen by active plus added seats; the ledger row carries the
    added seats only.
    """
    return _of_kinds(requests, prices, ["addon"])


def price_term_orders(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """New and win-back requests as priced one-year contracts starting after their lead time."""
    return _of_kinds(requests, prices, ["new", "winback"])


def repair_amounts(contracts: DataFrame, prices: DataFrame) -> DataFrame:
    """Price the contracts without an amount from the price book; ``amount_source`` tells which are new.

    The price is that of the booking date.  An add-on (a contract ending with others of its account and
    product that started earlier) is priced in the tier of all their seats, for its days over 365.
    Any other contract is priced in the tier of its own seats, for its whole years, or its days over 365.
    Contracts without a price, an end or a positive term stay ``open``.

    Only the terms of unpriced contracts are looked at; a term has one row per start date.
    """
    from revlane.operators.revenue import distinct_contracts

    ledger = distinct_contracts(contracts)
    unpriced = ledger.where("contract_amount IS NULL")
    term = ["account_id", "product_id", "end_date"]
    seats = (
        contracts.join(unpriced.select(*term).distinct(), term, "left_semi")
        .select(*ORDER_OUTPUT)
        .distinct()
        .groupBy(*term, "start_date")
        .agg(F.sum("quantity").alias("seats"))
    )
    before = F.sum("seats").over(Window.partitionBy(*term).orderBy("start_date").rowsBetween(Window.unboundedPreceding, -1))
    known = unpriced.join(seats.select(*term, "start_date", before.alias("before")), [*term, "start_date"], "left")
    priced = with_unit_price(known, prices, "contract_date", F.col("quantity") + F.coalesce("before", F.lit(0)))
    years = F.year("end_date") - F.year("start_date")
    whole = F.col("before").isNull() & (F.add_months("start_date", years * 12) == F.col("end_date"))
    days = F.when(whole, years * 365).otherwise(F.datediff("end_date", "start_date"))
    spans = (F.col("end_date") > F.col("start_date")) & (F.year("end_date") < 9999)
    amount = F.when(spans, prorated_amount(F.col("unit_price"), F.col("quantity"), days)).cast("decimal(18,2)")
    columns = contracts.columns
    repaired = priced.withColumn("contract_amount", amount).select(
        *columns, F.when(F.col("contract_amount").isNull(), "open").otherwise("repaired").alias("amount_source")
    )
    return ledger.where("contract_amount IS NOT NULL").select(*columns, F.lit("booked").alias("amount_source")).unionByName(repaired)
