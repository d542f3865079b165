"""Structured Streaming jobs over the order-request stream.

The request table is read as a file stream (new Parquet files in the folder
arrive as new micro-batches).  Each job keeps its state and progress in a
checkpoint folder under the lake, so a restarted query resumes where it
stopped: requests already passed on, priced or counted are not repeated.
Runs use the ``availableNow`` trigger, which processes everything that has
arrived and stops; the same query runs continuously with a processing-time
trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlane.functions.dates import MICROS_PER_HOUR, utc_hour_start
from revlane.operators.pricing import normalize_kind, priced_requests
from revlane.session import lake_path, scoped
from revlane.sources.schemas import ORDER_REQUESTS, TABLES
from revlane.sources.tables import read_table


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``folder``: a ``name.parquet`` folder of files, or one such file.

    Files added later to the folder arrive as new micro-batches;
    ``max_files`` bounds the files per micro-batch.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def stream_paths(spark: SparkSession, job: str) -> tuple[str, str]:
    """Checkpoint and output folders of a streaming job."""
    return lake_path(spark, "streams", job, "checkpoint"), lake_path(spark, "streams", job, "output")


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def dedupe_requests(stream: DataFrame) -> DataFrame:
    """Pass each request id on once.

    Without a watermark the seen ids stay in the state store, so a repeat
    is dropped whatever its delay; the state is keyed by request id and
    spread over the state-store partitions.
    """
    return stream.dropDuplicates(["request_id"])


def request_dedupe_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Order requests passed on exactly once each; returns everything passed on so far."""
    checkpoint, out = stream_paths(spark, scoped("request_dedupe", folder))
    q = (
        dedupe_requests(read_stream(spark, folder, "order_requests", max_files))
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", out)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return spark.read.schema(ORDER_REQUESTS).parquet(out)


def request_pricing_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Each order request priced once, by kind, as of its own booking date.

    The price book is a static side broadcast into the stream; the
    de-duplication by request id is the only state.
    """
    prices = read_table(spark, folder, "price_book")
    checkpoint, out = stream_paths(spark, scoped("request_pricing", folder))
    q = (
        priced_requests(read_stream(spark, folder, "order_requests", max_files), prices)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", out)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return spark.read.parquet(out)


def requests_per_hour_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Requests per UTC hour of request time and kind, with how many arrived after the hour.

    No watermark is set, so a late arrival still updates its hour; each
    micro-batch publishes the complete table of counts (one row per hour
    and kind, a small state).
    """
    checkpoint, out = stream_paths(spark, scoped("requests_per_hour", folder))
    s = dedupe_requests(read_stream(spark, folder, "order_requests", max_files))
    window_start = utc_hour_start("requested_at")
    late = F.unix_micros("received_at") >= F.unix_micros(window_start) + F.lit(MICROS_PER_HOUR)
    counts = s.groupBy(window_start.alias("window_start"), normalize_kind().alias("request_kind")).agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(late, 1)).alias("late_requests")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    q = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return spark.read.parquet(out)
