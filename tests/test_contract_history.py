"""Versions of contracts, earned revenue and the renewal curve on small ledgers.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from revlane.operators import history, pricing, recognition
from revlane.plans import ledger as jobs
from revlane.plans import revenue
from revlane.sources.schemas import CONTRACTS, LEDGER_COLUMNS

D = dt.date
LOADED = "account_id long, contract_id long, contract_date date, contract_amount decimal(18,2), product_id int, quantity long, start_date date, end_date date, received_at timestamp, file_path string, line_no int"


def contract(number, amount, start=D(2026, 1, 1), end=D(2027, 1, 1), booked=D(2026, 1, 1), account=1):
    return (account, number, booked, None if amount is None else Decimal(amount), 3, 5, start, end)


def line(number, amount, day, path="a.csv", no=2):
    return (*contract(number, amount), dt.datetime(2026, 2, day, tzinfo=dt.timezone.utc), path, no)


def test_versions(spark):
    ledger = [contract(1, "10")] * 2 + [contract(2, "20"), contract(3, None)]
    lines = [
        line(1, "11", 2),
        line(1, "10", 4),
        line(1, "10", 5),  # delivered again unchanged
        line(3, None, 2),  # restates the ledger's row
        line(4, "1", 3, "a.csv", 9),
        line(4, "2", 3, "b.csv", 2),
        line(4, "3", 3, "b.csv", 3),  # wins within its delivery
        line(4, None, 6),
    ]
    rows = history.contract_history(spark.createDataFrame(ledger, CONTRACTS), spark.createDataFrame(lines, LOADED)).collect()
    found = sorted((r.contract_id, r.version, r.contract_amount, r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day) for r in rows)
    amount = Decimal
    assert found == [
        (1, 1, amount(10), None, 2),
        (1, 2, amount(11), 2, 4),
        (1, 3, amount(10), 4, None),
        (2, 1, amount(20), None, None),
        (3, 1, None, None, None),
        (4, 1, amount(3), 3, 6),
        (4, 2, None, 6, None),
    ]


def test_open_versions_are_the_loaded_ledger(spark, sf001, odd):
    for folder in (sf001, odd):
        versions = jobs.contract_history(spark, folder).cache()
        latest = versions.where("valid_to IS NULL").select(*LEDGER_COLUMNS)
        loaded = jobs.ledger_file_load(spark, folder).select(*LEDGER_COLUMNS)
        assert latest.count() == loaded.count()
        assert latest.exceptAll(loaded).isEmpty()
        steps = versions.groupBy("contract_id").agg(F.count("*").alias("n"), F.max("version").alias("last"), F.min("version").alias("first"))
        assert steps.where("n <> last OR first <> 1").isEmpty()


def test_earned_revenue_adds_up_to_the_amount(spark, sf001):
    contracts = spark.read.parquet(f"{sf001}/contracts.parquet").where("end_date > start_date AND end_date <= '2029-12-31'")
    total = contracts.dropDuplicates(["contract_id"]).groupBy("account_id", "product_id").agg(F.sum("contract_amount").alias("amount"))
    earned = recognition.revenue_recognition(contracts).groupBy("account_id", "product_id").agg(F.sum("recognized").alias("earned"))
    assert total.where("amount IS NOT NULL").join(earned, ["account_id", "product_id"], "full").where("NOT amount <=> earned").isEmpty()


def test_earned_revenue_by_hand(spark):
    rows = [
        contract(1, "100.00", D(2026, 1, 31), D(2026, 3, 2), account=1),  # 30 days: 1, 28, 1
        contract(2, "-0.01", D(2026, 1, 31), D(2026, 2, 2), account=2),  # half a cent is rounded away from zero
        contract(3, "9999999999999999.99", D(2029, 12, 31), D(2030, 1, 2), account=3),  # the rest is never reported
        contract(4, "5.00", D(2026, 5, 5), D(2026, 5, 6), account=4),
        contract(5, "5.00", D(2026, 5, 5), D(2026, 5, 5), account=5),
        contract(6, "5.00", D(2026, 5, 5), D(9999, 12, 31), account=6),
    ]
    found = recognition.revenue_recognition(spark.createDataFrame(rows, CONTRACTS)).orderBy("account_id", "month_end").collect()
    assert [(r.account_id, r.month_end.month, str(r.recognized), str(r.deferred)) for r in found] == [
        (1, 1, "3.33", "96.67"),
        (1, 2, "93.34", "3.33"),
        (1, 3, "3.33", "0.00"),
        (2, 1, "-0.01", "0.00"),
        (2, 2, "0.00", "0.00"),
        (3, 12, "5000000000000000.00", "4999999999999999.99"),
        (4, 5, "5.00", "0.00"),
    ]


def test_recognition_reports_nothing_for_an_empty_ledger(spark):
    assert revenue.recognition.revenue_recognition(spark.createDataFrame([], CONTRACTS)).collect() == []


def test_repairing_twice_changes_no_amount(spark, sf0001):
    prices = spark.read.parquet(f"{sf0001}/price_book.parquet")
    once = pricing.repair_amounts(spark.read.parquet(f"{sf0001}/contracts.parquet"), prices)
    assert once.where("amount_source = 'repaired'").count() > 0
    twice = pricing.repair_amounts(once.drop("amount_source"), prices)
    assert sorted(map(str, twice.drop("amount_source").collect())) == sorted(map(str, once.drop("amount_source").collect()))
    assert twice.where("amount_source = 'repaired'").isEmpty()
