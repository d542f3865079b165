"""CSV files as tables: typed loads of reference data and all-string uploads of delivered files."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlane.session import checkpoint_dir, lake_path
from revlane.sources import landing

US_DATE_FORMAT = "M/d/yyyy"
#: Names the folder of each uploaded table.
TABLE_FOLDER = "uploaded_table"


def load_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    column_types: dict[str, str] | None = None,
) -> DataFrame:
    """Typed load of CSV files with a header and ``M/d/yyyy`` dates.

    With ``schema`` the columns are read with those types; otherwise types
    are inferred and ``column_types`` overrides some of them.  A byte-order
    mark is ignored, quoted fields may hold commas, and a malformed line
    fails the load instead of turning into NULLs.
    """
    reader = (
        spark.read.option("header", "true")
        .option("dateFormat", US_DATE_FORMAT)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
    )
    if schema is not None:
        return reader.schema(schema).csv(path)
    df = reader.option("inferSchema", "true").csv(path)
    for name, dtype in (column_types or {}).items():
        if dtype == "date" and not isinstance(df.schema[name].dataType, T.DateType):
            df = df.withColumn(name, F.to_date(F.col(name).cast("string"), US_DATE_FORMAT))
        elif dtype == "date":
            continue
        else:
            df = df.withColumn(name, F.col(name).cast(dtype))
    return df


def read_csv_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Every line of the ``*.csv`` files of a folder: ``file_path, received_at, is_header, line``.

    ``received_at`` is the file's modification time.  Big files are read in splits, by many
    tasks.  The lines are stored in the order read, so that the first one of each file's first split can be told.
    """
    raw = spark.read.option("pathGlobFilter", "*.csv").option("lineSep", "\n").text(directory)
    lines = raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        (F.col("_metadata.file_block_start") == 0).alias("starts"),
        F.monotonically_increasing_id().alias("place"),
        F.regexp_replace("value", "^\ufeff|\r$", "").alias("line"),
    )
    path = lake_path(spark, "staging", f"lines-{uuid4().hex}")
    lines.write.parquet(path)
    stored = spark.read.schema(lines.schema).parquet(path)
    first = stored.where("starts").groupBy("file_path").agg(F.min("place").alias("first"))
    return stored.join(first, "file_path").select("file_path", "received_at", (F.col("place") == F.col("first")).alias("is_header"), "line")


def _empty_table(spark: SparkSession, columns: list[str], path: str) -> None:
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def upload_csv_deliveries(files: DataFrame, target: str) -> DataFrame:
    """:func:`upload_csv_lines` for files that are rows of ``file_path, received_at, body``."""
    lines = landing.file_lines(files).select("file_path", "received_at", (F.col("line_no") == 1).alias("is_header"), "line")
    return upload_csv_lines(lines, target)


def upload_csv_lines(lines: DataFrame, target: str) -> DataFrame:
    """Write each delivered CSV file as an all-string table under ``target``; report per delivery.

    A table is named by the upper-cased file name without folder and
    extension; its columns are the header's names (byte-order mark,
    surrounding spaces and quotes removed, upper-cased).  A delivery fails
    when a data line has more fields than its header, or when its header
    cannot name the columns of a table (a name comes twice, or is the one kept
    for the folders, ``UPLOADED_TABLE``).  A failed delivery writes nothing and
    does not stop the others.  Shorter lines load with NULLs; blank lines are
    not rows.  For each name the latest successful delivery (by
    ``received_at``, then ``file_path``) is the table's content.

    All files are parsed in one distributed pass; then files with the same
    header are written together, one folder per table
    (``target/uploaded_table=<NAME>``).

    Returns ``file_path, received_at, table_name, success, rows``.
    """
    spark = lines.sparkSession
    checkpoint_dir(spark)
    key = ["file_path", "received_at", "table_name"]
    lines = landing.named_lines(lines)
    header = lines.where("is_header").select(*key, F.col("fields").alias("columns"))
    data = lines.where(~F.col("is_header"))
    per_file = data.groupBy(*key).agg(
        F.count(F.lit(1)).alias("data_rows"), F.max(F.size("fields")).alias("max_fields")
    )
    nameable = (F.size(F.array_distinct("columns")) == F.size("columns")) & ~F.array_contains("columns", TABLE_FOLDER.upper())
    report = (
        header.join(per_file, key, "left")
        .withColumn("success", nameable & (F.coalesce("max_fields", F.lit(0)) <= F.size("columns")))
        .withColumn("rows", F.when(F.col("success"), F.coalesce("data_rows", F.lit(0))).otherwise(0).cast("long"))
        .select(*key, "success", "rows", "columns", F.md5(F.to_json("columns")).alias("shape"))
        .checkpoint()
    )
    latest = Window.partitionBy("table_name").orderBy(F.desc("received_at"), F.desc("file_path"))
    chosen = (
        report.where("success").withColumn("_n", F.row_number().over(latest)).where("_n = 1").drop("_n", "success").checkpoint()
    )
    parsed = lake_path(spark, "staging", f"uploads-{uuid4().hex}")
    rows = data.join(chosen.select(*key, "shape"), key).select("table_name", "fields", "shape")
    rows.write.partitionBy("shape").parquet(parsed)
    for group in chosen.groupBy("shape").agg(F.first("columns").alias("columns"), F.sum("rows").alias("n")).toLocalIterator():
        columns, same = group["columns"], F.col("shape") == group["shape"]
        if group["n"]:
            named = [F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(columns)]
            part = spark.read.schema("table_name string, fields array<string>, shape string").parquet(parsed).where(same)
            part.select(F.col("table_name").alias(TABLE_FOLDER), *named).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy(TABLE_FOLDER).parquet(target)
        for table in chosen.where(same & (F.col("rows") == 0)).select("table_name").toLocalIterator():
            folder = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName(table["table_name"])
            _empty_table(spark, columns, f"{target}/{TABLE_FOLDER}={folder}")
    return report.select("file_path", "received_at", "table_name", "success", "rows")


def ingest_csv_dir(spark: SparkSession, directory: str, target: str) -> DataFrame:
    """Upload every ``*.csv`` file of ``directory`` as an all-string table under ``target``.

    Returns one row per file: ``table_name, success, rows``.
    """
    report = upload_csv_lines(read_csv_lines(spark, directory), target)
    return report.select("table_name", "success", "rows")
