"""Ledger upkeep jobs: checks, cleaning, copies, booking order requests, loading booking files.

Jobs that change the ledger work on the stored ledger table of
:mod:`revlane.sources.ledger_store` (loaded from the folder's ``contracts``
on first use) and return the rows they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlane.functions.dates import to_date, utc_date
from revlane.operators import history
from revlane.operators import ledger as lg
from revlane.operators import pricing
from revlane.sources import csv_files, landing
from revlane.sources import ledger_store as store
from revlane.sources.schemas import LEDGER_COLUMNS, ORDER_COLUMNS
from revlane.sources.sinks import publish, read_csv_strings, run_marker, table_location, write_csv
from revlane.sources.tables import Tables
from revlane.session import lake_path, scoped

BOOKING_DAY = dt.date(2026, 7, 1)


def heavy_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts holding at least one percent of all ledger rows."""
    return lg.heavy_accounts(Tables(spark, folder).contracts, 0.01)


def ledger_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking each data-quality rule of the ledger."""
    t = Tables(spark, folder)
    return lg.ledger_validation(t.contracts, t.customers, t.products)


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Contracts pointing at unknown accounts or products."""
    t = Tables(spark, folder)
    return lg.orphan_references(t.contracts, t.customers, t.products)


def ledger_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger without exact copies and replayed orders, written as a table."""
    return publish(lg.ledger_dedupe(Tables(spark, folder).contracts), "contracts_clean")


def ledger_copy(spark: SparkSession, folder: str) -> DataFrame:
    """A full copy of the ledger under another table name, replacing any earlier copy."""
    return publish(Tables(spark, folder).contracts, "contracts_copy")


def customer_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the customer list as UTF-8 CSV with a header and read it back as text."""
    customers = Tables(spark, folder).customers
    path = table_location(spark, "customer_csv")
    write_csv(customers, path)
    return read_csv_strings(spark, path, customers.columns)


def _day_requests(requests: DataFrame, day: dt.date) -> DataFrame:
    """Requests of one UTC day, by a plain time range that the Parquet scan can skip by."""
    start, end = (F.lit(f"{d.isoformat()}T00:00:00Z").cast("timestamp") for d in (day, day + dt.timedelta(days=1)))
    return requests.where((F.col("requested_at") >= start) & (F.col("requested_at") < end))


def priced_orders(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """All order requests priced by kind as of their own booking date, as ledger-shaped orders."""
    return lg.consolidate_orders(pricing.priced_requests(requests, prices))


def consolidate_orders(spark: SparkSession, folder: str, day=BOOKING_DAY) -> DataFrame:
    """A day's priced renewal, add-on, new and win-back orders, identical orders merged."""
    day = to_date(day)
    t = Tables(spark, folder)
    orders = priced_orders(_day_requests(t.order_requests, day), t.price_book)
    return orders.where(F.col("contract_date") == F.lit(day))


def assign_contract_ids(spark: SparkSession, folder: str, day=BOOKING_DAY) -> DataFrame:
    """A day's orders numbered after the highest contract id booked on other dates."""
    day = to_date(day)
    t = Tables(spark, folder)
    batch = consolidate_orders(spark, folder, day)
    base = lg.next_contract_id_base(t.contracts, [day])
    return lg.assign_contract_ids(batch, base)


def write_run_marker(spark: SparkSession, day: dt.date, ledger: str) -> None:
    """Record when the ledger was last booked and up to which booking date."""
    publish(run_marker(spark, day), f"last_gen_{ledger}")


def order_digests(orders: DataFrame) -> dict[dt.date, tuple[int, int]]:
    """Number and digest of the distinct orders per booking date (one row per calendar day)."""
    per_day = orders.groupBy("contract_date").agg(
        F.count(F.lit(1)).alias("orders"), F.bit_xor(F.xxhash64(*ORDER_COLUMNS)).alias("digest")
    )
    return {r["contract_date"]: (r["orders"], r["digest"]) for r in per_day.collect()}


def _book_day(spark: SparkSession, folder: str, day: dt.date, ledger: str) -> DataFrame:
    """Price, number, stage and write one day's orders into the named ledger; return the whole ledger."""
    contracts = Tables(spark, folder).contracts
    base = store.next_id_base(spark, contracts, [day], ledger)
    numbered = lg.assign_contract_ids(consolidate_orders(spark, folder, day), base)
    staged = store.stage(numbered, f"{ledger}/{day.isoformat()}")
    store.replace_day(staged, day, *order_digests(staged).get(day, (0, 0)), base + 1, ledger)
    write_run_marker(spark, day, ledger)
    return store.read_ledger(spark, contracts, ledger)


def append_contracts(spark: SparkSession, folder: str, day=BOOKING_DAY, ledger: str = "appended") -> DataFrame:
    """Write a numbered batch into the ledger, replacing its booking date; return the whole ledger."""
    return _book_day(spark, folder, to_date(day), scoped(ledger, folder))


def order_booking_day(spark: SparkSession, folder: str, day=BOOKING_DAY, ledger: str = "booked_day") -> DataFrame:
    """Book one day's order requests into the ledger and return that day's ledger rows.

    Requests are de-duplicated by id, priced by kind as of the day, identical
    orders merged, numbered after the highest id of other dates, staged and
    written over the day's rows; the run marker records the day.  A rerun
    replaces the day by what its requests give now, be it nothing.
    """
    day = to_date(day)
    return _book_day(spark, folder, day, scoped(ledger, folder)).where(F.col("contract_date") == F.lit(day))


def first_stale_day(days: list, booked: dict, first_id: int, changed) -> int:
    """Position of the first of ``days`` to book: not booked yet, changed, or numbered from another id.

    ``booked`` maps a day to its booking record.  Ids run on from day to day,
    so from this day on all have to be booked.
    """
    for i, day in enumerate(days):
        record = booked.get(day)
        if record is None or record["first_id"] != first_id or changed(day, record):
            return i
        first_id += record["orders"]
    return len(days)


def book_days(spark: SparkSession, orders: DataFrame, days: list, first_id: int, ledger: str) -> None:
    """Book ``days`` of the staged ``orders`` in date order, numbered from ``first_id`` without gaps.

    All days are numbered in one distributed pass, each day's ids after those
    of the days before.  Then each day is written over its place in the
    ledger, earliest first, so a stopped run resumes at the first unbooked day.
    """
    if not days:
        return
    found = order_digests(orders)
    batch = orders.where(F.col("contract_date").isin(days))
    numbered = store.stage(
        lg.assign_contract_ids(batch, first_id - 1, order_first=["contract_date"]), f"{ledger}/numbered"
    )
    for day in days:
        count, digest = found.get(day, (0, 0))
        store.replace_day(numbered.where(F.col("contract_date") == F.lit(day)), day, count, digest, first_id, ledger)
        first_id += count
    write_run_marker(spark, days[-1], ledger)


def order_booking_backfill(spark: SparkSession, folder: str, ledger: str = "backfill") -> DataFrame:
    """Book every day of the request stream in date order; return all rows added over the run.

    All requests are priced in one distributed job and staged.  Days whose
    orders and ids are as they were booked stay; from the first other day on
    each day is numbered and written.  So a stopped run resumes where it
    stopped, and requests that came in late are booked by running it again.
    """
    ledger = scoped(ledger, folder)
    t = Tables(spark, folder)
    orders = store.stage(priced_orders(t.order_requests, t.price_book), f"{ledger}/orders")
    found = order_digests(orders)
    booked = {r["contract_date"]: r for r in store.bookings(spark, ledger).collect()}
    days = sorted(found.keys() | booked.keys())
    first_id = lg.next_contract_id_base(t.contracts) + 1
    start = first_stale_day(
        days, booked, first_id, lambda day, record: (record["orders"], record["digest"]) != found.get(day, (0, 0))
    )
    first_id += sum(booked[d]["orders"] for d in days[:start])
    book_days(spark, orders, days[start:], first_id, ledger)
    return store.read_ledger(spark, t.contracts, ledger).where(F.col("contract_date").isin(days))


def late_request_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Per booking day: requests, requests received after the day ended, and the longest delay."""
    r = Tables(spark, folder).order_requests.dropDuplicates(["request_id"])
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("requested_at")) / F.lit(1_000_000))
    return r.groupBy(utc_date("requested_at").alias("booking_day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(utc_date("received_at") > utc_date("requested_at"), 1)).alias("late"),
        F.max(delay).cast("long").alias("max_delay_seconds"),
    )


def typed_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid line of the booking exports as a typed ledger row with its origin."""
    return landing.typed_csv_load(Tables(spark, folder).landing_files)


def ledger_file_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every invalid line of the booking exports, written as a table for repair."""
    q = publish(landing.quarantine(Tables(spark, folder).landing_files), "ledger_file_quarantine")
    return q.select("file_path", "received_at", "line_no", "line", "reason")


def ledger_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Merge valid booking-export rows into the ledger by contract id, latest delivery winning.

    Every line is parsed once (the parsed lines are kept for both uses);
    invalid lines are quarantined as a table and the merged ledger is
    written as a table.  The merge is a pure function of the ledger and the
    files, so loading the same files again, or after a stop, gives the same table.
    """
    t = Tables(spark, folder)
    parsed = landing.parsed_lines(t.landing_files).persist()
    publish(parsed.where(~F.col("valid")).select("file_path", "received_at", "line_no", "line", "reason"), "ledger_file_quarantine")
    valid = parsed.where("valid").select("file_path", "received_at", "line_no", *LEDGER_COLUMNS)
    merged = publish(landing.merge_into_ledger(t.contracts, valid).select(*LEDGER_COLUMNS), "contracts_merged")
    parsed.unpersist()
    return merged


def contract_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each contract as booking exports restated it, with the time it held."""
    t = Tables(spark, folder)
    return history.contract_history(t.contracts, landing.typed_csv_load(t.landing_files))


def csv_folder_upload(spark: SparkSession, folder: str) -> DataFrame:
    """Upload each delivered CSV file as an all-string table named after the file; report per delivery."""
    report = csv_files.upload_csv_deliveries(Tables(spark, folder).landing_files, lake_path(spark, "uploads"))
    return publish(report, "upload_report")


# Plain-SQL statements of the same results, for checking against DuckDB over the same tables.

HEAVY_ACCOUNTS_SQL = """
SELECT account_id, count(*) AS rows_estimate FROM contracts GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM contracts)
"""

LEDGER_DEDUPE_SQL = """
SELECT account_id, min(contract_id) AS contract_id, contract_date, contract_amount, product_id, quantity, start_date, end_date
FROM contracts GROUP BY ALL
"""

LEDGER_COPY_SQL = "SELECT * FROM contracts"

ORPHAN_REFERENCES_SQL = """
WITH dc AS (SELECT DISTINCT contract_id, account_id, product_id FROM contracts)
SELECT contract_id, account_id, product_id,
       account_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) AS missing_account,
       product_id NOT IN (SELECT product_id FROM products) AS missing_product
FROM dc
WHERE account_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
   OR product_id NOT IN (SELECT product_id FROM products)
"""

LEDGER_VALIDATION_SQL = """
WITH dc AS (SELECT DISTINCT * FROM contracts),
g AS (SELECT count(*) AS n FROM (SELECT DISTINCT account_id, contract_date, contract_amount, product_id, quantity,
                                 start_date, end_date FROM contracts))
SELECT * FROM (VALUES
  ('repeated_contract_id', (SELECT count(*) FROM contracts) - (SELECT count(*) FROM dc)),
  ('replayed_order', (SELECT count(*) FROM dc) - (SELECT n FROM g)),
  ('null_amount', (SELECT count(*) FROM dc WHERE contract_amount IS NULL)),
  ('zero_amount', (SELECT count(*) FROM dc WHERE contract_amount = 0)),
  ('negative_amount', (SELECT count(*) FROM dc WHERE contract_amount < 0)),
  ('end_not_after_start', (SELECT count(*) FROM dc WHERE end_date <= start_date)),
  ('evergreen_end', (SELECT count(*) FROM dc WHERE end_date = DATE '9999-12-31')),
  ('booked_after_start', (SELECT count(*) FROM dc WHERE contract_date > start_date)),
  ('unknown_account', (SELECT count(*) FROM dc WHERE account_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL))),
  ('unknown_product', (SELECT count(*) FROM dc WHERE product_id NOT IN (SELECT product_id FROM products))),
  ('quantity_over_9999', (SELECT count(*) FROM dc WHERE quantity > 9999))
) AS t(rule, failing)
"""

LATE_REQUEST_MONITOR_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM order_requests)
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS booking_day, count(*) AS requests,
       count(*) FILTER (WHERE CAST(timezone('UTC', received_at) AS DATE) > CAST(timezone('UTC', requested_at) AS DATE)) AS late,
       max(floor(epoch_us(received_at - requested_at) / 1000000))::BIGINT AS max_delay_seconds
FROM r GROUP BY 1
"""

