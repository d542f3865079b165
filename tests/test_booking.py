"""Booking runs again safely: late requests, grown ledgers, empty days, stopped streams.

The requests are the stored ones, delivered here in parts.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from revlane.plans import ledger as jobs
from revlane.session import scoped
from revlane.sources.sinks import table_location
from revlane.streaming import booking

DAY = dt.date(2026, 7, 1)


@pytest.fixture
def source(sf0001):
    """A folder of its own with the ledger, the price book and one file per delivery of requests."""
    folder = tempfile.mkdtemp(prefix="run-booking-")
    for name in ("contracts", "price_book"):
        os.mkdir(f"{folder}/{name}.parquet")
        shutil.copyfile(f"{sf0001}/{name}.parquet", f"{folder}/{name}.parquet/part-0.parquet")
    os.mkdir(f"{folder}/order_requests.parquet")
    requests = pq.read_table(f"{sf0001}/order_requests.parquet")
    day = pc.cast(pc.floor_temporal(requests["requested_at"], unit="day"), pa.date32())
    return folder, requests.filter(pc.less(day, dt.date(2026, 7, 5)))


def deliver(folder, table, part):
    pq.write_table(table, f"{folder}/order_requests.parquet/part-{part}.parquet")


def grow(folder, contract_id):
    """Add a contract with the given id to the ledger, as another job might."""
    contracts = pq.read_table(f"{folder}/contracts.parquet/part-0.parquet").slice(0, 1)
    at = contracts.schema.get_field_index("contract_id")
    more = contracts.set_column(at, contracts.schema.field(at), pa.array([contract_id], contracts.schema.field(at).type))
    pq.write_table(more, f"{folder}/contracts.parquet/part-{contract_id}.parquet")


def orders(rows):
    """Rows without their ids, sorted; the ids must be distinct and without gaps."""
    found = [r.asDict() for r in rows.collect()]
    ids = sorted(r.pop("contract_id") for r in found)
    assert ids == list(range(ids[0], ids[0] + len(ids))) if ids else True
    return sorted((tuple(map(str, r.values())) for r in found)), (ids[0] if ids else None)


def expected(spark, folder):
    return orders(jobs.order_booking_backfill(spark, folder, ledger=f"fresh_{os.urandom(4).hex()}"))


def test_late_requests_are_booked_by_the_next_backfill(spark, source):
    folder, requests = source
    deliver(folder, requests.slice(5), 0)
    before, _ = orders(jobs.order_booking_backfill(spark, folder))
    deliver(folder, requests.slice(0, 5), 1)
    after = orders(jobs.order_booking_backfill(spark, folder))
    assert len(after[0]) > len(before)
    assert after == expected(spark, folder)
    assert orders(jobs.order_booking_backfill(spark, folder)) == after


def test_ids_follow_a_ledger_that_has_grown(spark, source):
    folder, requests = source
    deliver(folder, requests, 0)
    jobs.order_booking_day(spark, folder, DAY)
    jobs.order_booking_backfill(spark, folder)
    grow(folder, 900_000)
    assert orders(jobs.order_booking_day(spark, folder, DAY))[1] == 900_001
    assert orders(jobs.order_booking_backfill(spark, folder))[1] == 900_001


def test_a_day_without_orders_is_booked_and_emptied(spark, source):
    folder, requests = source
    deliver(folder, requests.slice(0, 0), 0)
    assert jobs.order_booking_day(spark, folder, DAY).count() == 0
    deliver(folder, requests, 0)
    assert jobs.order_booking_day(spark, folder, DAY).count() > 0
    base = jobs.Tables(spark, folder).contracts.count()
    assert jobs.append_contracts(spark, folder, DAY).count() > base
    deliver(folder, requests.slice(0, 0), 0)
    assert jobs.order_booking_day(spark, folder, DAY).count() == 0
    assert jobs.append_contracts(spark, folder, DAY).count() == base


def test_a_stream_stopped_while_booking_loses_nothing(spark, source, monkeypatch):
    folder, requests = source
    deliver(folder, requests.slice(7), 0)
    first = orders(booking.booking_stream(spark, folder))
    assert first == expected(spark, folder)
    deliver(folder, requests.slice(0, 7), 1)

    def stop(*_):
        raise RuntimeError("stopped while booking")

    with monkeypatch.context() as patch:
        patch.setattr(booking, "log_orders", stop)
        with pytest.raises(Exception, match="stopped while booking"):
            booking.booking_stream(spark, folder)
    second = orders(booking.booking_stream(spark, folder))
    assert second == expected(spark, folder) and len(second[0]) > len(first[0])


def test_late_requests_take_the_next_free_ids(spark, source, monkeypatch):
    folder, requests = source
    deliver(folder, requests.slice(7), 0)
    first = {tuple(r) for r in booking.booking_stream(spark, folder).collect()}
    deliver(folder, requests.slice(0, 7), 1)

    def stop(*_):
        raise RuntimeError("stopped after the orders")

    with monkeypatch.context() as patch:  # the orders are in the log, but the step is not finished
        patch.setattr(jobs, "write_run_marker", stop)
        with pytest.raises(Exception, match="stopped after the orders"):
            booking.booking_stream(spark, folder)
    second = booking.booking_stream(spark, folder)
    rows = {tuple(r) for r in second.collect()}
    assert first < rows
    ids = {r[1] for r in rows - first}
    assert min(ids) == max(r[1] for r in first) + 1
    assert orders(second) == expected(spark, folder)
    assert {tuple(r) for r in booking.booking_stream(spark, folder).collect()} == rows


def test_the_run_marker_names_the_last_booked_day(spark, source):
    folder, requests = source
    deliver(folder, requests, 0)
    name = f"marked_{os.urandom(4).hex()}"
    jobs.order_booking_day(spark, folder, DAY, ledger=name)
    marker = spark.read.parquet(table_location(spark, f"last_gen_{scoped(name, folder)}")).collect()
    assert [row.last_gen_date for row in marker] == [DAY]
    assert marker[0].last_run_date == marker[0].last_run_datetime.date()


def test_ids_do_not_depend_on_the_number_of_buckets(spark, source):
    folder, requests = source
    deliver(folder, requests, 0)
    batch = jobs.consolidate_orders(spark, folder, DAY)
    few, many = (jobs.lg.assign_contract_ids(batch, 10, buckets=n).collect() for n in (2, 50))
    assert sorted(map(str, few)) == sorted(map(str, many))
