"""Document fingerprints: bottom-k sketches of word shingles, in built-in functions only.

A fingerprint is the ``K`` smallest distinct hashes of a text's five-word shingles.  From two
of them follow the resemblance and containment of the texts, and from one the number of
distinct shingles.  Fingerprints of parts merge into the fingerprint of the whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K = 64
SHINGLE = 5


def with_fingerprint(df: DataFrame, text: str, name: str, k: int = K) -> DataFrame:
    """Add the sketch of column ``text`` as an array of 64-bit values; empty for a text without words.

    Words stand between white space.  Fewer than five words make one shingle.
    """
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), "")
    hashed = df.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
    starts = F.sequence(F.lit(0), F.greatest(F.size("_words") - SHINGLE, F.lit(0)))
    shingles = F.transform(starts, lambda i: F.xxhash64(*(F.get("_words", i + n) for n in range(SHINGLE))))
    sketch = F.slice(F.sort_array(F.array_distinct(shingles)), 1, k)
    empty = F.expr("CAST(array() AS array<bigint>)")
    return hashed.withColumn(name, F.when(F.size("_words") > 0, sketch).otherwise(empty)).drop("_words")


def merged(a: Column, b: Column, k: int = K) -> Column:
    """Sketch of two parts together (shingles across their border are not in it)."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def merge_parts(parts: DataFrame, key: str, sketch: str, k: int = K) -> DataFrame:
    """One sketch per ``key`` from the sketches of its parts, however many these are."""
    values = parts.select(key, F.explode(sketch).alias("value")).distinct()
    place = F.row_number().over(Window.partitionBy(key).orderBy("value"))
    smallest = values.withColumn("place", place).where(F.col("place") <= k)
    return smallest.groupBy(key).agg(F.sort_array(F.collect_list("value")).alias(sketch))


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of shingles that two texts have in common, 0 to 1; two empty texts are alike."""
    both = merged(a, b, k)
    shared = F.size(F.array_intersect(F.array_intersect(both, a), b))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    reach = (F.element_at(a, k).cast("double") + float(1 << 63)) / float(1 << 64)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / reach)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the first text's shingles that stand in the second, 0 to 1."""
    together = distinct_shingles(merged(a, b, k), k)
    estimate = resemblance(a, b, k) * together / distinct_shingles(a, k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(estimate, F.lit(1.0)))


def as_text(a: Column) -> Column:
    return F.lower(F.array_join(F.transform(a, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def fingerprint_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", k: int = K) -> DataFrame:
    """``id``, ``sketch`` (for merging and comparing), ``fingerprint`` (the same as text) and ``n_distinct`` shingles.

    A null or empty text has an empty fingerprint; equal texts have equal ones.  Repeated rows
    each get theirs; other columns are ignored.
    """
    rows = docs.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    return with_fingerprint(rows, "text", "sketch", k).select(
        F.col("id").alias(id), "sketch", as_text(F.col("sketch")).alias("fingerprint"), distinct_shingles(F.col("sketch"), k).alias("n_distinct")
    )
