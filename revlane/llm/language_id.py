"""Identify the language of texts by the nearest of several centroids per language.

A text becomes a vector of hashed character n-grams (one to three letters, with word edges),
weighted by TF-IDF and scaled to length one.  Each language has a few centroids, found by
clustering its texts, so that unlike kinds of text in one language do not blur into one
average.  The language of the centroid with the highest cosine wins; a text far from all
centroids is rejected.  How far is learned from labelled texts that no centroid was built
from: by the number of distinct n-grams, since short texts are less like any centroid.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlane.llm.texts import map_texts, slices, unit_hash

UNKNOWN = "und"
#: Hash buckets for n-grams.
WIDTH = 1 << 13
#: One entry of a vector that is passed between tasks.
ENTRY = np.dtype([("bucket", np.uint16), ("weight", np.float32)])
#: Characters turned into n-grams at a time.
CHUNK = 1 << 20
#: Texts from which on a language lends a fifth of them to learn the least cosines.
LENDING = 50
#: Times that all texts are assigned to centroids, which then move to the middle of their texts.
PASSES = 2
#: Vectors are summed as whole multiples of 1/SCALE, so that sums do not depend on the order of texts.
SCALE = 1 << 24
#: Cosines of one text size from which its least cosine can be learned, and the least cosine if no size has as many.
LEAST_COSINES, LEAST_SIMILARITY = 50, 0.05


@cache
def _letters() -> np.ndarray:
    """For each code point, itself if it is a letter, else 0."""
    points = np.arange(0x110000, dtype=np.uint32)
    is_letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)
    return np.where(is_letter, points, 0).astype(np.uint32)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the text's hashed n-grams, or None without any letter."""
    total = None
    for at in range(0, len(text or ""), CHUNK):
        codes = np.frombuffer(text[at : at + CHUNK].lower().encode("utf-32-le", "replace"), dtype=np.uint32)
        codes = np.concatenate(([0], _letters()[codes], [0])).astype(np.uint32)
        codes = codes[(codes != 0) | np.append(True, codes[:-1] != 0)]
        if not codes.any():
            continue
        one = codes * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ (one[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + one[1:]
        three = (two[:-1] ^ (two[:-1] >> np.uint32(13))) * np.uint32(0xC2B2AE3D) + one[2:]
        grams = np.concatenate((one[codes != 0], two, three))
        counts = np.bincount((grams ^ (grams >> np.uint32(16))) & np.uint32(WIDTH - 1), minlength=WIDTH)
        total = counts if total is None else total + counts
    return total


def vectors(texts: list, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """TF-IDF vectors of length one (zero without letters), and which texts have letters."""
    out = np.zeros((len(texts), WIDTH), dtype=np.float32)
    some = np.zeros(len(texts), dtype=bool)
    for i, text in enumerate(texts):
        counts = ngram_counts(text)
        if counts is not None:
            weights = np.log1p(counts) * idf
            out[i] = weights / max(np.linalg.norm(weights), 1e-12)
            some[i] = True
    return out, some


def _packed_vectors(rows: DataFrame, idf: np.ndarray) -> DataFrame:
    """Replace ``text`` by the entries of its ``vector`` that are not 0; null without letters."""

    def pack(text) -> bytes | None:
        (x,), (some,) = vectors([text], idf)
        filled = np.flatnonzero(x)
        entries = np.empty(len(filled), dtype=ENTRY)
        entries["bucket"], entries["weight"] = filled, x[filled]
        return entries.tobytes() if some else None

    return map_texts(rows, "text", {"vector": ("binary", pa.binary())}, lambda: lambda texts: {"vector": list(map(pack, texts))})


@dataclass(frozen=True)
class LanguageModel:
    """Languages and vectors of all centroids, the weight of each n-gram bucket, and the least
    cosine of a text in a known language with 1, 2, 4, ... distinct n-grams."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    least: np.ndarray

    def least_cosines(self, x: np.ndarray) -> np.ndarray:
        """The cosine that each vector must reach to count as a known language."""
        return np.interp(_sizes(x), np.arange(len(self.least)), self.least)


def _text_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each n-gram bucket occurs, and the number of texts, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]):
        total, rows = np.zeros(WIDTH, dtype=np.int64), 0
        for batch in batches:
            for part in slices(batch, "text"):
                for text in part.column("text").to_pylist():
                    counts = ngram_counts(text)
                    if counts is not None:
                        total += counts > 0
                        rows += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(-1, WIDTH), pa.int32()), pa.array([rows, *total.tolist()], pa.int64())], names=["bucket", "n"]
        )

    found = texts.select("text").mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = {r.bucket: r.n for r in found.collect()}  # one row per bucket
    return np.array([counts.get(b, 0) for b in range(WIDTH)]), counts.get(-1, 0)


def _cluster(x: np.ndarray, k: int) -> np.ndarray:
    """Centroids of length one: k-means by cosine, begun with texts far from each other."""
    chosen = [x.mean(axis=0)]
    for _ in range(min(k, len(x)) - 1):
        nearest = np.max([x @ (c / np.linalg.norm(c)) for c in chosen], axis=0)
        chosen.append(x[np.argsort(nearest, kind="stable")[len(x) // 20]])
    centers = np.array([c / np.linalg.norm(c) for c in chosen])
    for _ in range(10):
        label = (x @ centers.T).argmax(axis=1)
        sums = np.array([x[label == i].sum(axis=0) if (label == i).any() else centers[i] for i in range(len(centers))])
        centers = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centers.astype(np.float32)


def _centered(rows: DataFrame, languages: list[str], centroids: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Each centroid moved to the middle of the texts in its language that are nearest to it, over all rows."""
    own = {name: np.flatnonzero(np.array(languages) == name) for name in set(languages)}

    def add(batches: Iterator[pa.RecordBatch]):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                texts, names = part.column("text").to_pylist(), part.column("language").to_pylist()
                for text, name in zip(texts, names):
                    (x,), (some,) = vectors([text], idf)
                    if some and name in own:
                        nearest = int(own[name][(centroids[own[name]] @ x).argmax()])
                        total = sums.setdefault(nearest, np.zeros(WIDTH, dtype=np.int64))
                        total += np.rint(x * SCALE).astype(np.int64)
        for centroid, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(WIDTH, centroid, dtype=np.int32)), pa.array(np.arange(WIDTH, dtype=np.int32)), pa.array(total)],
                names=["centroid", "bucket", "total"],
            )

    found = rows.select("text", "language").mapInArrow(add, "centroid int, bucket int, total bigint")
    sums = found.groupBy("centroid", "bucket").agg(F.sum("total").alias("total")).toArrow()  # one row per entry of a centroid
    centers = np.zeros(centroids.shape)
    centers[sums["centroid"].to_numpy(), sums["bucket"].to_numpy()] = sums["total"].to_numpy()
    length = np.linalg.norm(centers, axis=1, keepdims=True)
    return np.where(length > 0, centers / np.maximum(length, 1), centroids).astype(np.float32)


def _sizes(x: np.ndarray) -> np.ndarray:
    """Binary logarithm of the number of distinct n-grams."""
    return np.log2(np.maximum(np.count_nonzero(x, axis=1), 1))


def _learn_least(held: DataFrame, languages: list[str], centroids: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """The least cosine for each power of two of distinct n-grams, from texts unknown to the centroids.

    Each text is also looked at in beginnings of 1, 2, 4, ... characters.  To the other
    languages' centroids it is a text in an unknown language.  The bound lies midway (by ratio)
    between the highest of these cosines and the lowest ones with the own language; where the
    two overlap, as in very short texts, it leaves nearly all texts of the own language in.
    """
    names = np.array(languages)

    def compare(batches: Iterator[pa.RecordBatch]):
        for part in (part for batch in batches for part in slices(batch, "text")):
            found = [np.zeros((0, 3))]
            for text, language in zip(part.column("text").to_pylist(), part.column("language").to_pylist()):
                x, some = vectors([text[: 1 << i] for i in range(len(text).bit_length())] + [text], idf)
                x, own = x[some], names == language
                if len(x) and own.any():
                    cosine = x @ centroids.T
                    other = cosine[:, ~own].max(axis=1) if not own.all() else np.full(len(x), np.nan)
                    found.append(np.column_stack((np.rint(_sizes(x)), cosine[:, own].max(axis=1), other)))
            size, own, other = np.concatenate(found).round(4).T  # few distinct values keep the percentiles' tables small
            yield pa.RecordBatch.from_arrays(
                [pa.array(size.astype(np.int32)), pa.array(own, pa.float64()), pa.array(other, pa.float64(), from_pandas=True)],
                names=["size", "own", "other"],
            )

    cosines = held.select("text", "language").mapInArrow(compare, "size int, own double, other double")
    found = cosines.groupBy("size").agg(
        F.count("*").alias("n"), F.percentile("own", F.lit(0.01)).alias("own"), F.percentile("other", F.lit(0.99)).alias("other")
    )
    rows = sorted((r for r in found.collect() if r.n >= LEAST_COSINES), key=lambda r: r["size"])  # one row per size
    if not rows:
        return np.array([LEAST_SIMILARITY])
    between = [r.own if r.other is None else min(r.own, np.sqrt(max(r.own, 0) * max(r.other, 0))) for r in rows]
    return np.interp(np.arange(WIDTH.bit_length()), [r["size"] for r in rows], between)


def fit_languages(
    labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id", sample: int = 1500, clusters: int = 4
) -> LanguageModel:
    """Learn centroids, and how near to them a text must be, from labelled texts.

    N-gram weights come from all rows, centroids from four fifths of them, and the least cosines
    from the others.  Clustering starts from about ``sample`` texts per language, drawn by ``key``.
    Rows with a null language, or without any letter, teach nothing.
    """
    rows = labelled.select(
        F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"), F.col(f"`{language}`").alias("language")
    ).where("language IS NOT NULL AND text IS NOT NULL")
    frequency, n = _text_frequencies(rows)
    idf = np.log((1 + n) / (1 + frequency)) + 0.1
    sizes = {r.language: r["count"] for r in rows.groupBy("language").count().collect()}
    first, most = F.lit(0.0), F.lit(1.0)  # shares of a language's texts
    for name, size in sizes.items():
        own, lent = F.col("language") == name, 0.2 if size >= LENDING else 0.0
        first, most = F.when(own, min(1 - lent, sample / size)).otherwise(first), F.when(own, 1 - lent).otherwise(most)

    def centroids(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        x = np.zeros((len(frame), WIDTH), dtype=np.float32)
        for row, packed in zip(x, frame.sort_values("key", kind="stable")["vector"]):
            pairs = np.frombuffer(packed, dtype=ENTRY)
            row[pairs["bucket"]] = pairs["weight"]
        found = _cluster(x, clusters)
        return pd.DataFrame({"language": [key[0]] * len(found), "centroid": [c.tolist() for c in found]})

    draw = unit_hash("key", seed="language")
    drawn = _packed_vectors(rows.where(draw < first), idf).where("vector IS NOT NULL")
    found = drawn.groupBy("language").applyInPandas(centroids, "language string, centroid array<float>").collect()
    found.sort(key=lambda r: (r.language, r.centroid))
    languages = [r.language for r in found]
    centers = np.array([r.centroid for r in found], dtype=np.float32).reshape(-1, WIDTH)
    for _ in range(PASSES if languages else 0):
        centers = _centered(rows.where(draw < most), languages, centers, idf)
    least = _learn_least(rows.where(draw >= most), languages, centers, idf)
    return LanguageModel(languages, centers, idf.astype(np.float32), least)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text", least_similarity: float | None = None
) -> DataFrame:
    """Predict each text's language.

    Replaces ``text`` by ``lang_pred`` (``und`` for a null text or one without letters, or if
    the model knows no language), ``score`` (cosine with the nearest centroid, 0 to 1) and
    ``rejected``: no language, or a cosine below ``least_similarity`` (by default, what the
    model learned for texts of that size).  Rows are judged one by one; columns of the new
    names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = {"lang_pred": ("string", pa.string()), "score": ("double", pa.float64()), "rejected": ("boolean", pa.bool_())}

    def prepare():
        known = shared.value

        def work(texts):
            made = {name: [] for name in columns}
            for at in range(0, len(texts), 256):
                x, some = vectors(texts[at : at + 256], known.idf)
                some &= bool(known.languages)
                cosine = x @ known.centroids.T if known.languages else np.zeros((len(x), 1))
                best, score = cosine.argmax(axis=1), np.clip(cosine.max(axis=1), 0, 1)
                made["lang_pred"] += [known.languages[b] if s else UNKNOWN for b, s in zip(best, some)]
                made["score"] += np.where(some, score, 0.0).tolist()
                least = known.least_cosines(x) if least_similarity is None else least_similarity
                made["rejected"] += (~some | (score < least)).tolist()
            return made

        return work

    return map_texts(docs.drop(*columns), text, columns, prepare)
