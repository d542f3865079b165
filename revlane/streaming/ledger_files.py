"""Keep the ledger, and the revenue bridge, current as booking exports land.

Each micro-batch of landing files (``foreachBatch``) is parsed once.  Invalid lines go to the
quarantine table under the batch's number.  Valid lines are merged into the stored ledger: of
all versions of a contract the one from the latest ``received_at`` is kept, then the greater
``file_path``, then the later line, whatever the order of arrival.

The ledger is cut by ranges of contract ids.  Exports restate recent contracts, and ids are given in
booking order, so a delivery rewrites a few parts, however long the ledger is.  Reading it merges nothing.

The revenue refresh also keeps the change events behind the bridge, summed per account,
product and month.  A delivery takes away what its contracts added before and adds what they
add now; only the parts with its accounts are summed and reported anew.

Batch ``n`` turns version ``n`` of each table into version ``n + 1``
(:mod:`revlane.sources.versions`).  A batch that is executed again after a stop finds version ``n``
as it was, and repeats only the tables that had not switched yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlane.operators import revenue as rv
from revlane.session import lake_path, scoped
from revlane.sources import landing, versions
from revlane.sources import ledger_store as store
from revlane.sources.schemas import CONTRACTS, LEDGER_COLUMNS
from revlane.sources.tables import read_table
from revlane.streaming.requests import read_stream, run_to_end, stream_paths

#: Contract ids and account ids per part: some ten megabytes of rows each.
CONTRACTS_PER_PART, ACCOUNTS_PER_PART = 1 << 17, 1 << 10

#: Where a contract's values come from; all NULL for those of the first ledger.
PRIORITY = ["received_at", "file_path", "line_no"]
LEDGER = T.StructType(
    [
        *CONTRACTS.fields,
        T.StructField("received_at", T.TimestampType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
    ]
)
CHANGES = ["d_amt", "d_known", "d_n"]
EVENTS = "account_id long, product_id int, month_end date, d_amt long, d_known long, d_n long"
BRIDGE = (
    "account_id long, month_end date, cust_local_eop double, cust_local_bop double, cust_local_chg double, bridge_category string"
)


def _path(spark: SparkSession, job: str, table: str) -> str:
    return lake_path(spark, "streams", job, table)


def _part(column: str, size: int) -> F.Column:
    return F.floor(F.col(column) / size).cast("long").alias(versions.PART)


def _parts_of(rows: DataFrame, column: str, size: int) -> list[int]:
    """Numbers of the parts that ``rows`` belong to."""
    return [row[0] for row in rows.select(_part(column, size)).distinct().collect()]


def start_ledger(spark: SparkSession, job: str, contracts: DataFrame) -> None:
    """Store the first version of the ledger, if there is none yet."""
    path = _path(spark, job, "ledger")
    if versions.latest(spark, path) is None:
        rows = rv.distinct_contracts(rv.neighbours_together(contracts.select(*LEDGER_COLUMNS), "contract_id"))
        empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in LEDGER if f.name in PRIORITY]
        versions.write(rows.select("*", *empty, _part("contract_id", CONTRACTS_PER_PART)), path, 0)


def merge_delivery(spark: SparkSession, job: str, files: DataFrame, batch_id: int) -> DataFrame:
    """Quarantine a micro-batch's invalid lines and merge the valid ones into the ledger; return the valid lines."""
    parsed = store.stage(landing.parsed_lines(files), f"{job}/parsed")
    parsed.where(~F.col("valid")).select("file_path", "received_at", "line_no", "line", "reason").withColumn(
        "batch_id", F.lit(batch_id)
    ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
        _path(spark, job, "quarantine")
    )
    loaded = parsed.where("valid").select(*LEDGER.names)
    path = _path(spark, job, "ledger")
    if versions.latest(spark, path) <= batch_id:
        parts = _parts_of(loaded, "contract_id", CONTRACTS_PER_PART)
        rows = rv.neighbours_together(versions.read(spark, path, LEDGER, batch_id, parts).unionByName(loaded), "contract_id")
        newest = Window.partitionBy("contract_id").orderBy(*(F.col(c).desc_nulls_last() for c in PRIORITY))
        kept = rows.withColumn("_n", F.row_number().over(newest)).where("_n = 1").drop("_n")
        versions.write(kept.select("*", _part("contract_id", CONTRACTS_PER_PART)), path, batch_id + 1, parts)
    return loaded


def _run(spark: SparkSession, folder: str, job: str, max_files: int | None, on_batch) -> None:
    checkpoint, _ = stream_paths(spark, job)
    query = (
        read_stream(spark, folder, "landing_files", max_files)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def ledger_file_stream(spark: SparkSession, folder: str, max_files: int | None = None, job: str = "ledger_files") -> DataFrame:
    """Merge booking exports into the ledger as they land; return the current ledger."""
    job = scoped(job, folder)
    start_ledger(spark, job, read_table(spark, folder, "contracts"))
    _run(spark, folder, job, max_files, lambda files, batch_id: merge_delivery(spark, job, files, batch_id))
    return versions.read(spark, _path(spark, job, "ledger"), LEDGER).select(*LEDGER_COLUMNS)


def start_bridge(spark: SparkSession, job: str, version: int = 0) -> None:
    """Store the change events of the ledger's ``version`` and the bridge they make, if there are none yet."""
    events, bridge = _path(spark, job, "events"), _path(spark, job, "bridge")
    if versions.latest(spark, events) is None:
        ledger = versions.read(spark, _path(spark, job, "ledger"), LEDGER, version)
        rows = rv.span_events(rv.neighbours_together(rv.block_spans(ledger), "account_id"))
        versions.write(rows.select("*", _part("account_id", ACCOUNTS_PER_PART)), events, version)
    if versions.latest(spark, bridge) is None:
        version = versions.latest(spark, events)
        rows = rv.bridge_from_events(versions.read(spark, events, EVENTS, version))
        versions.write(rows.select("*", _part("account_id", ACCOUNTS_PER_PART)), bridge, version)


def changed_events(spark: SparkSession, job: str, loaded: DataFrame, batch_id: int) -> DataFrame:
    """What a merged delivery adds to the ledger's change events, and takes away from them."""
    path = _path(spark, job, "ledger")
    parts, ids = _parts_of(loaded, "contract_id", CONTRACTS_PER_PART), loaded.select("contract_id").distinct()
    now, before = (
        rv.change_events(versions.read(spark, path, LEDGER, version, parts).join(ids, "contract_id", "left_semi"))
        for version in (batch_id + 1, batch_id)
    )
    gone = before.select(*rv.SERIES_KEYS, "month_end", *((-F.col(c)).alias(c) for c in CHANGES))
    return _summed(now.unionByName(gone))


def _summed(events: DataFrame) -> DataFrame:
    sums = events.groupBy(*rv.SERIES_KEYS, "month_end").agg(*(F.sum(c).alias(c) for c in CHANGES))
    return sums.where(" OR ".join(f"{c} <> 0" for c in CHANGES))


def refresh_bridge(spark: SparkSession, job: str, loaded: DataFrame, batch_id: int) -> None:
    """Bring the change events and the bridge to the ledger's version after a delivery."""
    events, bridge = _path(spark, job, "events"), _path(spark, job, "bridge")
    if min(versions.latest(spark, events), versions.latest(spark, bridge)) > batch_id:
        return
    changes = store.stage(changed_events(spark, job, loaded, batch_id), f"{job}/changes")
    parts = _parts_of(changes, "account_id", ACCOUNTS_PER_PART)
    if versions.latest(spark, events) <= batch_id:
        rows = versions.read(spark, events, EVENTS, batch_id, parts).unionByName(changes)
        rows = _summed(rv.neighbours_together(rows, "account_id"))
        versions.write(rows.select("*", _part("account_id", ACCOUNTS_PER_PART)), events, batch_id + 1, parts)
    if versions.latest(spark, bridge) <= batch_id:
        rows = rv.bridge_from_events(versions.read(spark, events, EVENTS, batch_id + 1, parts))
        versions.write(rows.select("*", _part("account_id", ACCOUNTS_PER_PART)), bridge, batch_id + 1, parts)


def revenue_stream_refresh(
    spark: SparkSession, folder: str, max_files: int | None = None, job: str = "revenue_refresh"
) -> DataFrame:
    """Keep the published customer bridge current while booking exports land; return the bridge.

    It is first made from the ledger as it is after the first delivery.
    """
    job = scoped(job, folder)
    start_ledger(spark, job, read_table(spark, folder, "contracts"))

    def on_batch(files: DataFrame, batch_id: int) -> None:
        loaded = merge_delivery(spark, job, files, batch_id)
        start_bridge(spark, job, batch_id + 1)
        refresh_bridge(spark, job, loaded, batch_id)

    _run(spark, folder, job, max_files, on_batch)
    start_bridge(spark, job)  # for a ledger without any delivery
    return versions.read(spark, _path(spark, job, "bridge"), BRIDGE)
