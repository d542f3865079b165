"""Shared text helpers: whole texts through Arrow in bounded slices, ASCII-case-folded words, hashes."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlane.session import checkpoint_dir

#: Text handled at a time inside a task; a longer single text is a slice of its own.
SLICE_BYTES = 4 << 20

_UPPER = {c: c + 32 for c in range(0x41, 0x5B)}
_FOLD = bytes(_UPPER.get(c, c) for c in range(256))
#: ASCII letters folded to lower case; every other ASCII character but digits becomes a space.
_FOLD_ALNUM = bytes(
    _UPPER.get(c, c) if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)
)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, so that their tasks can import it."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        _shipped.add(context.applicationId)
        root = Path(__file__).resolve().parents[1]
        archive = Path(tempfile.mkdtemp(prefix="revlane-")) / "revlane-package.zip"
        with zipfile.ZipFile(archive, "w") as out:
            for path in sorted(root.rglob("*.py")):
                out.write(path, path.relative_to(root.parent))
        context.addPyFile(str(archive))


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one corpus table of ``folder`` as it is stored."""
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    This cuts the lineage, outlives lost executors, and tells Spark the table's true size.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/corpus-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def alnum_words(text: str | None) -> list[bytes]:
    """Words of ASCII letters (lower-cased), digits and all non-ASCII characters, as UTF-8."""
    return (text or "").encode().translate(_FOLD_ALNUM).split()


def spaced_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, ASCII letters lower-cased, as UTF-8."""
    return (text or "").encode().translate(_FOLD).split()


def folded(text: str | None) -> bytes:
    return (text or "").encode().translate(_FOLD)


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``SLICE_BYTES`` of text."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    parts = np.cumsum(lengths, dtype=np.int64) // SLICE_BYTES
    edges = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    text: str,
    columns: dict[str, tuple[str, pa.DataType]],
    prepare: Callable[[], Callable[[list], dict]],
    keep_text: bool = False,
) -> DataFrame:
    """Replace the column ``text`` by columns computed from it; other columns pass through.

    With ``keep_text`` it passes through too, so that a caller who needs it sends no second copy along.

    ``columns`` gives each new column's Spark and Arrow type.  ``prepare`` runs once per
    task and returns the function from a list of texts to a dict of column values.
    """
    keep = [c for c in df.columns if keep_text or c != text]
    schema = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name in keep]
        + [f"`{name}` {kind}" for name, (kind, _) in columns.items()]
    )

    def run(batches):
        work = prepare()
        for batch in batches:
            for part in slices(batch, text):
                made = work(part.column(text).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in keep]
                    + [pa.array(made[name], type=kind) for name, (_, kind) in columns.items()],
                    names=[*keep, *columns],
                )

    return df.mapInArrow(run, schema)


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that near values give unrelated results."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def unit_hash(*columns, seed: str) -> F.Column:
    """Reproducible uniform draw strictly between 0 and 1 for the given values."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return (bits.cast("double") + 0.5) / float(1 << 53)
