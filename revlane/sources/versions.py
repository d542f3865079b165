"""Tables that change by parts and switch to their next version in one step.

A table is cut into numbered parts.  A new version writes the parts that change
(``data/version=<n>/part=<p>``) and then a list of where each part's rows are
(``parts/version=<n>``).  Until that list is complete readers see the version before, so a
job may stop at any point, and writing the same version again replaces what the stopped
attempt left.  Reading is a plain scan of the listed folders.

Earlier versions stay readable; their folders can be deleted when nobody needs them.
One job at a time may write a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PART = "part"
_PLACES = "part long, version long"


def _names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []


def _numbers(names: list[str], key: str) -> list[int]:
    return [int(name.partition("=")[2]) for name in names if name.startswith(f"{key}=")]


def latest(spark: SparkSession, path: str) -> int | None:
    """The newest complete version."""
    for version in sorted(_numbers(_names(spark, f"{path}/parts"), "version"), reverse=True):
        if "_SUCCESS" in _names(spark, f"{path}/parts/version={version}"):
            return version
    return None


def places(spark: SparkSession, path: str, version: int) -> dict[int, int]:
    """For each part, the version that wrote it last (a few bytes for a folder of rows)."""
    rows = spark.read.schema(_PLACES).parquet(f"{path}/parts/version={version}").collect()
    return {row["part"]: row["version"] for row in rows}


def read(
    spark: SparkSession, path: str, schema: T.StructType | str, version: int | None = None, parts: list[int] | None = None
) -> DataFrame:
    """The table at a version (by default the newest), or some of its parts."""
    known = places(spark, path, latest(spark, path) if version is None else version)
    wanted = known.keys() if parts is None else known.keys() & set(parts)
    folders = [f"{path}/data/version={known[p]}/{PART}={p}" for p in sorted(wanted)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def write(rows: DataFrame, path: str, version: int, replaced: list[int] | None = None) -> None:
    """Write ``version``: ``rows`` (with their ``part``) take the place of the parts ``replaced``.

    The other parts stay as they were in the version before; without ``replaced`` there are none.
    A replaced part that gets no rows is gone.  Each task writes a file for every part it has rows of,
    so the rows of a part should be in few tasks.
    """
    spark = rows.sparkSession
    data = f"{path}/data/version={version}"
    rows.write.mode("overwrite").partitionBy(PART).parquet(data)
    known = {} if replaced is None else places(spark, path, version - 1)
    known = {p: v for p, v in known.items() if p not in set(replaced or ())}
    known |= dict.fromkeys(_numbers(_names(spark, data), PART), version)
    spark.createDataFrame(list(known.items()), _PLACES).coalesce(1).write.mode("overwrite").parquet(
        f"{path}/parts/version={version}"
    )
