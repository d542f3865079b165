"""Booking-export parsing, CSV round trips and streaming jobs, on rows built here.

The CSV bodies below are made up for these tests; they mimic the quirks of
real exports (byte-order mark, CRLF, quoted amounts, broken lines).
"""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
from decimal import Decimal
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from revlane.operators import revenue, terms
from revlane.plans import ledger as ledger_jobs
from revlane.plans import subscriptions
from revlane.session import lake_path
from revlane.sources import landing, versions
from revlane.sources.schemas import CONTRACTS, LANDING_FILES
from revlane.sources.sinks import read_csv_strings, write_csv
from revlane.sources.tables import read_table
from revlane.streaming import ledger_files, requests

UTC = dt.timezone.utc

HEADER = "account_id,contract_id,contract_date,contract_amount,product_id,quantity,start_date,end_date"
BODY_A = (
    "\ufeff" + HEADER.upper() + "\r\n"
    '1,100,1/5/2026,"2,612.50",3,5,1/7/2026,1/7/2027\r\n'
    "\r\n"
    "2,101,2026-01-05,10.00,3,5,1/7/2026,1/7/2027\r\n"
    "3,102,1/5/2026,N/A,3,5,1/7/2026,1/7/2027\r\n"
    "4,103,1/5/2026,,3,ten,1/7/2026,1/7/2027\r\n"
    "5,104,1/5/2026,7.00,3,5,1/7/2026\r\n"
    "6,105,2/30/2026,7.00,3,5,1/7/2026,1/7/2027\r\n"
    "7,106,1/6/2026,,3,2,1/7/2026,1/7/2027,extra\r\n"
    "8,107,1/6/2026,,3,2,1/7/2026,1/7/2027"
)
BODY_B = (
    ' "account_id" , contract_id ,contract_date,contract_amount,product_id,quantity,start_date,end_date\n'
    "1,100,1/5/2026,99.00,3,5,1/7/2026,1/7/2027\n"
)


def files_df(spark, rows):
    return spark.createDataFrame(rows, LANDING_FILES)


@pytest.fixture(scope="module")
def deliveries(spark):
    return files_df(
        spark,
        [
            ("landing/bookings/src0001/bookings_20260105.csv", dt.datetime(2026, 1, 6, tzinfo=UTC), BODY_A),
            ("landing/bookings/src0001/bookings_20260105.csv", dt.datetime(2026, 1, 9, tzinfo=UTC), BODY_B),
        ],
    )


def test_valid_lines_are_typed(deliveries):
    rows = {(r["received_at"].day, r["line_no"]): r for r in landing.typed_csv_load(deliveries).collect()}
    assert sorted(rows) == [(6, 2), (6, 10), (9, 2)]
    first = rows[(6, 2)]
    assert first["contract_amount"] == Decimal("2612.50") and first["contract_date"] == dt.date(2026, 1, 5)
    assert rows[(6, 10)]["contract_amount"] is None


def test_invalid_lines_are_quarantined(deliveries):
    bad = {r["line_no"]: r["line"] for r in landing.quarantine(deliveries).collect()}
    assert sorted(bad) == [4, 5, 6, 7, 8, 9]
    assert bad[9].endswith(",extra")
    assert not any(line.endswith("\r") for line in bad.values())


def test_merge_latest_delivery_wins(spark, deliveries):
    ledger = spark.createDataFrame(
        [(1, 100, dt.date(2026, 1, 5), Decimal("1.00"), 3, 5, dt.date(2026, 1, 7), dt.date(2027, 1, 7))] * 2
        + [(9, 200, dt.date(2025, 1, 5), None, 3, 1, dt.date(2025, 1, 7), dt.date(2026, 1, 7))],
        CONTRACTS,
    )
    merged = {r["contract_id"]: r for r in landing.merge_into_ledger(ledger, landing.typed_csv_load(deliveries)).collect()}
    assert sorted(merged) == [100, 107, 200]
    assert merged[100]["contract_amount"] == Decimal("99.00")
    assert merged[200]["account_id"] == 9


def test_customer_csv_round_trip(spark):
    # Made-up names with the awkward characters a customer list carries.
    rows = [(1, "  Acme, Inc.\t", 5, 1), (2, 'Say "hi"', None, 2), (3, None, 7, None), (4, "Zoë ", 8, 3), (5, "", 1, 1)]
    df = spark.createDataFrame(rows, "customer_id long, customer_name string, country_id int, cust_type_id int")
    path = tempfile.mkdtemp(prefix="run-csv-") + "/customers"
    write_csv(df, path)
    write_csv(df, path)
    back = {r["customer_id"]: r for r in read_csv_strings(spark, path, df.columns).collect()}
    assert len(back) == 5
    assert back["1"]["customer_name"] == "  Acme, Inc.\t"
    assert back["2"]["customer_name"] == 'Say "hi"' and back["2"]["country_id"] is None
    assert back["3"]["customer_name"] is None and back["3"]["cust_type_id"] is None
    assert back["4"]["customer_name"] == "Zoë "
    assert back["5"]["customer_name"] == ""


def _split_table(src: str, dst_dir: str, parts: int) -> None:
    table = pq.read_table(src)
    os.makedirs(dst_dir, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(dst_dir, f"part-{i:03d}.parquet"))


@pytest.fixture(scope="module")
def streamed_folder(sf0001):
    """A copy of the small tables with the request and landing tables split into several files."""
    folder = tempfile.mkdtemp(prefix="run-stream-")
    for name in ("contracts", "price_book"):
        os.symlink(os.path.join(sf0001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    _split_table(os.path.join(sf0001, "order_requests.parquet"), os.path.join(folder, "order_requests.parquet"), 3)
    _split_table(os.path.join(sf0001, "landing_files.parquet"), os.path.join(folder, "landing_files.parquet"), 3)
    return folder


def test_request_streams_match_batch(spark, streamed_folder, sf0001):
    deduped = requests.request_dedupe_stream(spark, streamed_folder, max_files=1)
    again = requests.request_dedupe_stream(spark, streamed_folder, max_files=1)
    batch = spark.read.parquet(os.path.join(sf0001, "order_requests.parquet")).dropDuplicates(["request_id"])
    assert deduped.count() == again.count() == batch.count()
    priced = requests.request_pricing_stream(spark, streamed_folder, max_files=1)
    from revlane.operators.pricing import priced_requests
    from revlane.sources.tables import read_table

    want = priced_requests(read_table(spark, sf0001, "order_requests"), read_table(spark, sf0001, "price_book"))
    assert sorted(map(tuple, priced.collect())) == sorted(map(tuple, want.select(priced.columns).collect()))
    hourly = requests.requests_per_hour_stream(spark, streamed_folder, max_files=1)
    assert hourly.agg(F.sum("requests")).first()[0] == batch.count()


def test_file_stream_matches_batch_load(spark, streamed_folder, sf0001):
    streamed = ledger_files.ledger_file_stream(spark, streamed_folder, max_files=1)
    loaded = ledger_jobs.ledger_file_load(spark, sf0001)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, loaded.collect()))
    bridge = ledger_files.revenue_stream_refresh(spark, streamed_folder, max_files=1)
    want = revenue.arr_bridge(loaded)
    assert sorted(map(tuple, bridge.collect())) == sorted(map(tuple, want.select(bridge.columns).collect()))


def test_renewal_chains_match_walk(spark, sf001):
    chains = {(r[0], r[1], r[2]): (r[3], r[4]) for r in subscriptions.renewal_chains(spark, sf001).collect()}
    t = terms.subscription_terms(terms.distinct_contracts(spark.read.parquet(os.path.join(sf001, "contracts.parquet"))))
    rows = [(r["account_id"], r["product_id"], r["end_date"], r["first_start"]) for r in t.collect() if r["first_start"] < r["end_date"]]
    ends = {(a, p, e): s for a, p, e, s in rows}
    for (a, p, e), s in ends.items():
        depth, cur = 0, (a, p, e)
        while (a, p, ends[cur]) in ends:
            cur = (a, p, ends[cur])
            depth += 1
        assert chains[(a, p, e)] == (cur[2], depth)
    assert len(chains) == len(ends)


def test_csv_folder_ingest_and_typed_load(spark):
    folder = tempfile.mkdtemp(prefix="run-csvdir-")
    # Made-up files: a good one with a BOM and quoted commas, one with an extra field.
    with open(os.path.join(folder, "dim_country.csv"), "w", encoding="utf-8") as f:
        f.write('\ufeffcountry_name, country_id ,"intro"\n"Bonaire, Sint Eustatius",1,1/5/2024\nZoë,2,12/31/2023\n\n')
    with open(os.path.join(folder, "broken.csv"), "w", encoding="utf-8") as f:
        f.write("a,b\n1,2\n3,4,5\n")
    target = tempfile.mkdtemp(prefix="run-upload-") + "/tables"
    from revlane.sources import csv_files

    report = {r["table_name"]: (r["success"], r["rows"]) for r in csv_files.ingest_csv_dir(spark, folder, target).collect()}
    assert report == {"DIM_COUNTRY": (True, 2), "BROKEN": (False, 0)}
    table = spark.read.parquet(target + "/uploaded_table=DIM_COUNTRY")
    assert sorted(table.columns) == ["COUNTRY_ID", "COUNTRY_NAME", "INTRO"]
    assert {r["COUNTRY_NAME"] for r in table.collect()} == {"Bonaire, Sint Eustatius", "Zoë"}
    typed = csv_files.load_csv(spark, os.path.join(folder, "dim_country.csv"), column_types={"intro": "date"})
    rows = {r[0].strip() if r[0] else r[0]: r for r in typed.collect()}
    assert rows["Zoë"]["intro"] == dt.date(2023, 12, 31)


def test_csv_files_are_read_in_splits(spark):
    # Made-up files: one of many splits, one without data, one with an empty header line.
    folder = tempfile.mkdtemp(prefix="run-splits-")
    lines = [f'{n},"value, {n}"\r\n' for n in range(5000)]
    for name, text in {"big": "\ufeffn,v\r\n" + "".join(lines), "bare": "n,v", "odd": "\n1"}.items():
        with open(f"{folder}/{name}.csv", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    target = tempfile.mkdtemp(prefix="run-upload-") + "/tables"
    from revlane.sources import csv_files

    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for name in before:
            spark.conf.set(name, "4096")
        assert csv_files.read_csv_lines(spark, folder).where("is_header").count() == 3
        report = {r["table_name"]: (r["success"], r["rows"]) for r in csv_files.ingest_csv_dir(spark, folder, target).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert report["BIG"] == (True, 5000) and report["BARE"] == (True, 0)
    rows = spark.read.parquet(f"{target}/uploaded_table=BIG").collect()
    assert {(r["N"], r["V"]) for r in rows} == {(str(n), f"value, {n}") for n in range(5000)}


def test_uploaded_tables_have_only_their_own_columns(spark):
    # Made-up files: two headers, a repeated header name, and a table that is delivered again, empty.
    day = [dt.datetime(2026, 1, d, tzinfo=UTC) for d in (1, 2)]
    rows = [("in/a.csv", day[0], "x,y\n1,2\n3"), ("in/b.csv", day[0], "p,q\n5,6"), ("in/twice.csv", day[0], "p,P\n1,2")]
    rows += [("in/c.csv", day[0], "x,y\n1,2"), ("in/c.csv", day[1], "z")]
    target = tempfile.mkdtemp(prefix="run-upload-") + "/tables"
    from revlane.sources import csv_files

    report = csv_files.upload_csv_deliveries(files_df(spark, rows), target).collect()
    assert sorted((r["table_name"], r["success"], r["rows"]) for r in report) == [
        ("A", True, 2), ("B", True, 1), ("C", True, 0), ("C", True, 1), ("TWICE", False, 0)
    ]
    tables = {name: spark.read.parquet(f"{target}/uploaded_table={name}") for name in "ABC"}
    assert {name: t.columns for name, t in tables.items()} == {"A": ["X", "Y"], "B": ["P", "Q"], "C": ["Z"]}
    assert sorted(map(tuple, tables["A"].collect())) == [("1", "2"), ("3", None)]
    assert tables["C"].count() == 0
    assert not os.path.exists(f"{target}/uploaded_table=TWICE")


def test_bridge_follows_a_contract_to_another_account(spark):
    # A made-up ledger of one contract, and a delivery that books it on account 77.
    folder = tempfile.mkdtemp(prefix="run-bridge-")
    ledger = [(1, 100, dt.date(2026, 1, 5), Decimal("12.00"), 3, 5, dt.date(2026, 1, 7), dt.date(2027, 1, 7))]
    spark.createDataFrame(ledger, CONTRACTS).write.parquet(folder + "/contracts.parquet")
    body = HEADER + "\n77,100,1/5/2026,12.00,3,5,1/7/2026,1/7/2027\n"
    moved = files_df(spark, [("in/bookings.csv", dt.datetime(2026, 1, 6, tzinfo=UTC), body)])
    moved.write.parquet(folder + "/landing_files.parquet")
    bridge = ledger_files.revenue_stream_refresh(spark, folder)
    expected = revenue.arr_bridge(ledger_files.ledger_file_stream(spark, folder))
    assert {r["account_id"] for r in bridge.collect()} == {77}
    assert sorted(map(str, bridge.select(expected.columns).collect())) == sorted(map(str, expected.collect()))


@pytest.fixture
def small_parts(monkeypatch):
    """Parts of a few contracts and accounts, so that small tables have many."""
    monkeypatch.setattr(ledger_files, "CONTRACTS_PER_PART", 500)
    monkeypatch.setattr(ledger_files, "ACCOUNTS_PER_PART", 4)


def _tables(spark, job):
    return {name: lake_path(spark, "streams", job, name) for name in ("ledger", "events", "bridge")}


def test_the_bridge_is_right_after_every_delivery_and_leaves_other_parts_alone(spark, sf0001, small_parts):
    job = f"deliveries-{uuid4().hex}"
    paths = _tables(spark, job)
    contracts = read_table(spark, sf0001, "contracts")
    files = read_table(spark, sf0001, "landing_files").orderBy("received_at", "file_path").limit(4).collect()
    ledger_files.start_ledger(spark, job, contracts)
    ledger_files.start_bridge(spark, job)
    for n, delivery in enumerate(files):
        delivered = spark.createDataFrame([delivery], LANDING_FILES)
        loaded = ledger_files.merge_delivery(spark, job, delivered, n)
        ledger_files.refresh_bridge(spark, job, loaded, n)
        merged = landing.merge_into_ledger(contracts, landing.typed_csv_load(spark.createDataFrame(files[: n + 1], LANDING_FILES)))
        ledger = versions.read(spark, paths["ledger"], ledger_files.LEDGER).select(merged.columns)
        assert sorted(map(str, ledger.collect())) == sorted(map(str, merged.collect()))
        bridge = versions.read(spark, paths["bridge"], ledger_files.BRIDGE)
        assert sorted(map(str, bridge.collect())) == sorted(map(str, revenue.arr_bridge(merged).select(bridge.columns).collect()))
        accounts = {r[0] // 4 for r in ledger_files.changed_events(spark, job, loaded, n).select("account_id").collect()}
        moved = {p for p, version in versions.places(spark, paths["bridge"], n + 1).items() if version == n + 1}
        assert moved <= accounts
    assert len(versions.places(spark, paths["bridge"], len(files))) > len(moved)


def test_a_stopped_delivery_is_taken_up_where_it_stopped(spark, sf0001, small_parts, monkeypatch):
    job = f"stopped-{uuid4().hex}"
    paths = _tables(spark, job)
    contracts = read_table(spark, sf0001, "contracts")
    delivery = read_table(spark, sf0001, "landing_files").limit(2)
    ledger_files.start_ledger(spark, job, contracts)
    ledger_files.start_bridge(spark, job)
    write = versions.write
    for stop in range(3):  # at the ledger, the events, and the bridge

        def stopping(rows, path, version, replaced=None):
            if path == list(paths.values())[stop]:
                # The rows are there, but not the list that makes them a version.
                rows.write.mode("overwrite").partitionBy("part").parquet(f"{path}/data/version={version}")
                raise InterruptedError
            write(rows, path, version, replaced)

        monkeypatch.setattr(versions, "write", stopping)
        with pytest.raises(InterruptedError):
            ledger_files.refresh_bridge(spark, job, ledger_files.merge_delivery(spark, job, delivery, 0), 0)
        assert [versions.latest(spark, p) for p in paths.values()] == [1] * stop + [0] * (3 - stop)
    monkeypatch.setattr(versions, "write", write)
    ledger_files.refresh_bridge(spark, job, ledger_files.merge_delivery(spark, job, delivery, 0), 0)
    merged = landing.merge_into_ledger(contracts, landing.typed_csv_load(delivery))
    bridge = versions.read(spark, paths["bridge"], ledger_files.BRIDGE)
    assert sorted(map(str, bridge.collect())) == sorted(map(str, revenue.arr_bridge(merged).select(bridge.columns).collect()))


def test_a_longer_ledger_is_merged_in_more_tasks(spark, sf0001, monkeypatch):
    written = []
    monkeypatch.setattr(revenue, "BYTES_PER_TASK", 1000)
    monkeypatch.setattr(versions, "write", lambda rows, *_: written.append(rows))
    ledger_files.start_ledger(spark, f"tasks-{uuid4().hex}", read_table(spark, sf0001, "contracts"))
    plan = written[0]._jdf.queryExecution().executedPlan().toString()
    tasks = re.findall(r"Exchange rangepartitioning\(contract_id.*, (\d+)\)", plan)
    assert plan.count("Exchange ") == len(tasks) == 1 and int(tasks[0]) > spark.sparkContext.defaultParallelism


def test_stored_events_make_a_bridge_in_one_shuffle(spark):
    events = spark.range(9).selectExpr(
        "id AS account_id", "1 AS product_id", "date'2026-01-31' AS month_end", "id AS d_amt", "id AS d_known", "id AS d_n"
    )
    plan = revenue.bridge_from_events(events)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
