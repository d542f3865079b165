"""Table sinks: publish a result as a table, write CSV, write the run marker.

Published tables live under the lake folder (see :mod:`revlane.session`).
A publish writes with ``mode("overwrite")`` into the table's own folder and
returns the table read back, so later steps start from the written data and
not from the lineage that produced it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlane.functions.dates import to_date
from revlane.session import lake_path


def table_location(spark: SparkSession, name: str) -> str:
    return lake_path(spark, "tables", name)


def publish(df: DataFrame, name: str, kind: str = "table", partition_by: list[str] | None = None) -> DataFrame:
    """Create or replace a view or a table named ``name`` from ``df``.

    ``kind='view'`` registers a temporary view over the lazy plan;
    ``kind='table'`` writes Parquet to the lake (replacing an earlier version),
    registers a view of the written data and returns it.
    """
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind != "table":
        raise ValueError(f"kind must be 'view' or 'table', not {kind!r}")
    path = table_location(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    written = spark.read.parquet(path)
    written.createOrReplaceTempView(name)
    return written


def run_marker(spark: SparkSession, as_of) -> DataFrame:
    """One row: wall-clock time and date of the run, and the date it processed."""
    return spark.range(1).select(
        F.current_timestamp().alias("last_run_datetime"),
        F.current_date().alias("last_run_date"),
        F.lit(to_date(as_of)).alias("last_gen_date"),
    )


CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
}


#: A Unicode noncharacter, which no text in interchange holds.
NULL_MARKER = "\ufdd0"


def write_csv(df: DataFrame, path: str) -> None:
    """UTF-8 CSV with a header, replacing earlier output.

    Values are written exactly: surrounding white space is kept, quotes are
    doubled, an empty string is written quoted and NULL as an empty field, so
    the file reads back to the same values with :func:`read_csv_strings`.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_strings(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV written by :func:`write_csv` back as all-string columns."""
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    # An unquoted empty field is read as the marker, and only the marker as NULL, so "" stays a string.
    opts = CSV_OPTIONS | {"emptyValue": "", "nullValue": NULL_MARKER}
    return spark.read.schema(schema).options(**opts).option("multiLine", "true").csv(path)


def today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()
