"""Book order requests into the ledger day by day as the request stream delivers them.

Each micro-batch (``foreachBatch``) is a step:

1. its requests are kept, by booking day;
2. a booking day closes once the latest arrival seen is ``LATENESS_DAYS`` past its end;
3. the days that close now, and closed days that this batch brings late requests for, are
   priced; what the log does not hold yet is a new order and takes the next free id.

The log of booked orders only grows, by one folder per step.  So a late request never
changes the id of another order, and ids have no gaps.  A step reads only the logs of steps before it: executed
again after a stop, it gives the same orders the same ids and replaces what the stopped attempt left.

When the stream has delivered everything (the ``availableNow`` run ends), one more step
closes the remaining days.  A request that arrives twice is counted once, when its day is priced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlane.functions.dates import MICROS_PER_DAY, utc_date
from revlane.operators.ledger import assign_contract_ids, next_contract_id_base
from revlane.plans import ledger as jobs
from revlane.session import lake_path, scoped
from revlane.sources import ledger_store as store
from revlane.sources.schemas import CONTRACTS, LEDGER_COLUMNS, ORDER_COLUMNS, ORDER_REQUESTS
from revlane.sources.tables import read_table
from revlane.streaming.requests import read_stream, run_to_end, stream_paths

LATENESS_DAYS = 6
EPOCH = dt.date(1970, 1, 1)

_STEP = T.StructField("step", T.LongType())
_DAY = T.StructField("booking_day", T.DateType())
#: Tables of the stream, each with a folder per step: requests, booked orders, and what is known of each day.
TABLES = {
    "received_requests": T.StructType([*ORDER_REQUESTS.fields, _STEP, _DAY]),
    "booked_orders": T.StructType([*CONTRACTS.fields, _STEP]),
    "days": T.StructType([_DAY, T.StructField("latest", T.LongType()), T.StructField("booked", T.BooleanType()), _STEP]),
}


def _path(spark: SparkSession, ledger: str, table: str, step: int | None = None) -> str:
    return lake_path(spark, "streams", ledger, table, *([] if step is None else [f"step={step}"]))


def _read(spark: SparkSession, ledger: str, table: str) -> DataFrame:
    path = _path(spark, ledger, table)
    if not store.exists(spark, path):
        return spark.createDataFrame([], TABLES[table])
    return spark.read.schema(TABLES[table]).parquet(path)


def _closed(day: dt.date, latest_micros: int) -> bool:
    """A day closes once the latest arrival is ``LATENESS_DAYS`` past the day's end (UTC)."""
    end = ((day - EPOCH).days + 1 + LATENESS_DAYS) * MICROS_PER_DAY
    return end <= latest_micros


def log_orders(spark: SparkSession, prices: DataFrame, last_id: int, ledger: str, step: int, days: list[dt.date]) -> None:
    """Give the orders of ``days`` that are not in the log yet the next free ids, and add them to it."""
    requests = _read(spark, ledger, "received_requests").where(F.col("booking_day").isin(days) & (F.col("step") <= step))
    before = _read(spark, ledger, "booked_orders").where(F.col("step") < step)
    orders = jobs.priced_orders(requests.drop("step", "booking_day"), prices).select(*ORDER_COLUMNS)
    new = store.stage(orders.subtract(before.where(F.col("contract_date").isin(days)).select(*ORDER_COLUMNS)), f"{ledger}/orders")
    highest = before.agg(F.max("contract_id")).first()[0]
    numbered = assign_contract_ids(new, max(last_id, highest or 0), order_first=["contract_date"])
    numbered.write.mode("overwrite").parquet(_path(spark, ledger, "booked_orders", step))
    jobs.write_run_marker(spark, max(days), ledger)


def book_step(spark: SparkSession, prices: DataFrame, last_id: int, ledger: str, step: int, ended: bool) -> None:
    """Book the days that close at ``step`` (all, if the stream has ended) or get late requests there."""
    known: dict[dt.date, tuple[int, bool]] = {}
    for row in _read(spark, ledger, "days").where(F.col("step") < step).collect():  # a few rows per calendar day
        latest, booked = known.get(row["booking_day"], (0, False))
        known[row["booking_day"]] = max(latest, row["latest"]), booked or row["booked"]
    fed = {
        row["booking_day"]: row["latest"]
        for row in _read(spark, ledger, "received_requests")
        .where(F.col("step") == step)
        .groupBy("booking_day")
        .agg(F.max(F.unix_micros("received_at")).alias("latest"))
        .collect()
    }
    latest = max([*fed.values(), *(seen for seen, _ in known.values())], default=0)
    booked = {day for day, (_, done) in known.items() if done}
    days = sorted(d for d in known.keys() | fed.keys() if (d in fed or d not in booked) and (ended or d in booked or _closed(d, latest)))
    if days:
        log_orders(spark, prices, last_id, ledger, step, days)
    rows = [(day, fed.get(day, 0), day in booked or day in days) for day in sorted({*fed, *days})]
    spark.createDataFrame(rows, T.StructType(TABLES["days"].fields[:3])).coalesce(1).write.mode("overwrite").parquet(
        _path(spark, ledger, "days", step)
    )


def booking_stream(spark: SparkSession, folder: str, max_files: int | None = None, ledger: str = "booking_stream") -> DataFrame:
    """Book the request stream into the ledger day by day; return every row booked by the run."""
    ledger = scoped(ledger, folder)
    prices = read_table(spark, folder, "price_book")
    last_id = next_contract_id_base(read_table(spark, folder, "contracts"))
    checkpoint, _ = stream_paths(spark, ledger)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Odd steps are those at the end of a run.
        step = 2 * batch_id
        requests = batch.dropDuplicates(["request_id"]).withColumn("booking_day", utc_date("requested_at"))
        requests.write.mode("overwrite").partitionBy("booking_day").parquet(_path(spark, ledger, "received_requests", step))
        book_step(spark, prices, last_id, ledger, step, ended=False)

    query = (
        read_stream(spark, folder, "order_requests", max_files)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    last = _read(spark, ledger, "days").agg(F.max("step")).first()[0]
    if last is not None and last % 2 == 0:
        book_step(spark, prices, last_id, ledger, last + 1, ended=True)
    return _read(spark, ledger, "booked_orders").select(*LEDGER_COLUMNS)
