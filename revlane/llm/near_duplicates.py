"""Find near-duplicate texts by an inverted join over MinHash signatures.

Two texts are linked when the sets of their five-word shingles have a Jaccard similarity of
0.75 or more; linked texts form groups.  The steps:

1. Texts with equal sets are one class; only one text per class goes on.
2. Each text gets a signature of ``COORDINATES`` minima.  Linked texts agree in about three
   quarters of them, and practically always in ``MATCHES`` or more.
3. Texts are posted under (coordinate, value) pairs.  Two texts that agree in ``MATCHES``
   coordinates share one of the first ``COORDINATES - MATCHES + 1`` pairs in any fixed
   order, so only these are posted, rare pairs first: passages that many texts share are
   skipped unless they make up most of a text.
4. In a short list, agreeing coordinates are counted for each two texts, and pairs with
   enough are compared by their full sets.
5. Texts in a list too long for pairs are a crowd: many copies of one text, or little else
   than a common passage.  They meet again under a few coordinates with their full sets, and
   each crowd is searched for its groups outright, giving one link per text and not all pairs.
6. Links are joined into connected components by repeated star contraction.

A link at the very threshold is missed by steps 2 and 3 with a chance of about one in ten
thousand, more similar ones far less; no links are made up, as full sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlane.llm.texts import folded, map_texts, mix64, written

#: Words per shingle.
SHINGLE = 5
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: Bytes hashed at a time.
CHUNK = 1 << 19

COORDINATES = 48
MATCHES = 25
#: Texts in a posting list from which on they count as a crowd.
CROWD = 16
#: Coordinates under which a crowd meets.  Linked texts miss each other in all with a chance of 0.25 ** 8.
MEETINGS = 8
#: Shingles of a crowd that one task holds.
BLOCK_SHINGLES = 4_000_000
#: Bits of the filter that tells which texts are compared by their full sets.
FILTER_BITS = 1 << 24
#: Buckets in which (coordinate, value) pairs are counted to order them by frequency.
BUCKETS = 1 << 16


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, CHUNK), _powers(_BACK, CHUNK)


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word between white space, ASCII letters lower-cased.

    A word's bytes are summed up as a polynomial, taken from running sums over the text.
    The sum of a word that goes on in the next chunk is carried there and scrambled when whole.
    """
    data = np.frombuffer(folded(text), dtype=np.uint8)
    out, at, open_sum, open_len = [], 0, np.zeros(1, dtype=np.uint64), 0
    while at < len(data):
        part = data[at : at + CHUNK]
        space = _SPACES[part]
        sums = np.concatenate(([np.uint64(0)], np.cumsum((part.astype(np.uint64) + np.uint64(1)) * _UP[: len(part)], dtype=np.uint64)))
        edge = np.flatnonzero(np.diff(np.concatenate(([True], space, [True])).astype(np.int8)))
        starts, ends = edge[::2], edge[1::2]
        words, lengths = (sums[ends] - sums[starts]) * _DOWN[starts], ends - starts
        if open_len:
            if len(starts) and starts[0] == 0:
                words[:1] = open_sum + words[:1] * np.uint64(pow(int(_BASE), open_len, 1 << 64))
                lengths[0] += open_len
            else:
                words = np.concatenate((open_sum, words))
        open_len = 0
        if len(ends) and ends[-1] == len(part) and at + CHUNK < len(data):
            open_sum, open_len, words = words[-1:], int(lengths[-1]), words[:-1]
        out.append(mix64(words))
        at += CHUNK
    if open_len:
        out.append(mix64(open_sum))
    return np.concatenate(out) if out else np.zeros(0, dtype=np.uint64)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles; of fewer words, all of them are one shingle."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(SHINGLE, len(words))
    total = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for i in range(width):
        total = mix64(total + words[i : i + len(total)] + _BASE)
    return np.unique(total)


def _coordinate_keys() -> tuple[np.ndarray, np.ndarray]:
    draws = mix64(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64) * _BASE)
    return draws[:COORDINATES, None] | np.uint64(1), draws[COORDINATES:, None]


_FACTOR, _SHIFT = _coordinate_keys()


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of ``COORDINATES`` hash functions."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 1 << 14):
        part = shingles[None, at : at + (1 << 14)]
        least = np.minimum(least, mix64(part * _FACTOR + _SHIFT).min(axis=1))
    return least


def _pairs_of(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit value for each (coordinate, value) pair."""
    return mix64(signatures + np.arange(COORDINATES, dtype=np.uint64)[None, :] * _BASE)


def _signatures(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("signature").to_pylist()), dtype=np.uint64).reshape(-1, COORDINATES)


def sign_texts(rows: DataFrame) -> DataFrame:
    """(id, text) to (id, n_shingles, set_id, signature); without words the last two are null."""

    def prepare():
        def work(texts):
            made = {"n_shingles": [], "set_id": [], "signature": []}
            for text in texts:
                shingles = shingle_set(text)
                some = len(shingles) > 0
                sums = [len(shingles), shingles.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix64(shingles))] if some else []
                made["n_shingles"].append(len(shingles))
                made["set_id"].append(np.array(sums, dtype=np.uint64).tobytes() if some else None)
                made["signature"].append(signature(shingles).tobytes() if some else None)
            return made

        return work

    columns = {"n_shingles": ("bigint", pa.int64()), "set_id": ("binary", pa.binary()), "signature": ("binary", pa.binary())}
    return map_texts(rows, "text", columns, prepare)


def _pair_frequencies(texts: DataFrame) -> np.ndarray:
    """How many texts have a (coordinate, value) pair in each of ``BUCKETS`` buckets."""

    def count(batches: Iterator[pa.RecordBatch]):
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                total += np.bincount((_pairs_of(_signatures(batch)) % np.uint64(BUCKETS)).astype(np.int64).ravel(), minlength=BUCKETS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    out = np.zeros(BUCKETS, dtype=np.int64)
    counted = texts.select("signature").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in counted.collect():  # at most BUCKETS rows
        out[row.bucket] = row.n
    return out


def _post(texts: DataFrame) -> DataFrame:
    """Post each text under its rarest (coordinate, value) pairs, with one byte per coordinate."""
    frequencies = texts.sparkSession.sparkContext.broadcast(_pair_frequencies(texts))
    posted = COORDINATES - MATCHES + 1

    def run(batches: Iterator[pa.RecordBatch]):
        # Only the order of magnitude counts, so that equally rare pairs stay in random order.
        common = np.log2(frequencies.value / max(frequencies.value.mean(), 1) + 1).astype(np.uint64) << np.uint64(56)
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                signatures = _signatures(part)
                pairs = _pairs_of(signatures)
                order = common[(pairs % np.uint64(BUCKETS)).astype(np.int64)] + (mix64(pairs) >> np.uint64(8))
                first = np.take_along_axis(pairs, np.argsort(order, axis=1)[:, :posted], axis=1)
                short = np.repeat((signatures & np.uint64(255)).astype(np.uint8), posted, axis=0)
                ids = np.repeat(part.column("node").to_numpy(zero_copy_only=False), posted)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(first.ravel().view(np.int64)), pa.array(ids), pa.array([r.tobytes() for r in short], pa.binary())],
                    names=["pair", "node", "short"],
                )

    return texts.select("node", "signature").mapInArrow(run, "pair bigint, node bigint, short binary")


def _match_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From postings sorted by pair: (a, b) for texts that agree enough, (a, null) for a crowd's texts."""

    def matched(pair, node, short):
        _, start, size = np.unique(pair, return_index=True, return_counts=True)
        crowded = np.repeat(size, size) > CROWD
        a, b = [node[crowded]], [np.full(crowded.sum(), -1)]
        for apart in range(1, min(CROWD, max(size, default=0))):
            same = np.flatnonzero((pair[:-apart] == pair[apart:]) & ~crowded[apart:])
            same = same[(short[same] == short[same + apart]).sum(axis=1) >= MATCHES]
            a.append(np.minimum(node[same], node[same + apart]))
            b.append(np.maximum(node[same], node[same + apart]))
        a, b = np.concatenate(a), np.concatenate(b)
        in_crowd = np.arange(len(a)) < crowded.sum()
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b, mask=in_crowd)], names=["a", "b"])

    kept = None
    for batch in batches:
        if not batch.num_rows:
            continue
        pair, node = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("pair", "node"))
        short = np.frombuffer(b"".join(batch.column("short").to_pylist()), dtype=np.uint8).reshape(-1, COORDINATES)
        if kept is not None:
            pair, node, short = (np.concatenate(x) for x in zip(kept, (pair, node, short)))
        # The last list may go on in the next batch; of a crowd, enough rows are kept to know it again.
        last = np.searchsorted(pair, pair[-1])
        kept = tuple(x[last:][: CROWD + 1] for x in (pair, node, short))
        done = len(pair) if len(pair) - last > CROWD else last
        if done:
            yield matched(pair[:done], node[:done], short[:done])
    if kept is not None:
        yield matched(*kept)


def _sets_of(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Shingle sets (64-bit values as binary) of the texts whose id is in ``nodes``, with its other columns.

    Most texts are not in ``nodes``.  They are left out by a bitmap of ids modulo
    ``FILTER_BITS`` before the join, so that their text is not shuffled.
    """
    place = F.pmod("node", F.lit(FILTER_BITS))
    words = nodes.groupBy(F.floor(place / 64).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, CAST(pmod(node, {FILTER_BITS}) % 64 AS int))")).alias("bits")
    )
    found = words.toPandas()  # at most FILTER_BITS / 64 rows
    bitmap = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    bitmap[found["word"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.int64)
    shared = rows.sparkSession.sparkContext.broadcast(bitmap)

    def likely(batches: Iterator[pa.RecordBatch]):
        bits = shared.value.view(np.uint64)
        for batch in batches:
            at = np.mod(batch.column("node").to_numpy(zero_copy_only=False), FILTER_BITS)
            known = (bits[at // 64] >> (at % 64).astype(np.uint64)) & np.uint64(1)
            yield batch.filter(pa.array(known.astype(bool)))

    def prepare():
        return lambda texts: {"shingles": [shingle_set(t).tobytes() for t in texts]}

    some = rows.mapInArrow(likely, rows.schema).join(nodes, "node")
    return map_texts(some, "text", {"shingles": ("binary", pa.binary())}, prepare)


def _confirm(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= round(100 * similarity) * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    x = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(run, "a bigint, b bigint")


def link_crowd(nodes: np.ndarray, sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Links that join each text to its group, for texts held in memory.

    Groups are grown one text at a time; a text is compared only with those in no group yet.
    """
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate(([0], np.cumsum(sizes)))
    mark = np.zeros(codes.max() + 1, dtype=np.int32)
    links, left = [], np.arange(len(sets))
    left_codes, growing = codes, []
    while len(left):
        if not growing:
            growing, left, left_codes = [left[0]], left[1:], left_codes[sizes[left[0]] :]
            continue
        one = growing.pop()
        own = codes[starts[one] : starts[one + 1]]
        mark[own] = 1
        both = np.add.reduceat(mark[left_codes], np.concatenate(([0], np.cumsum(sizes[left])[:-1])))
        mark[own] = 0
        near = 100 * both >= round(100 * similarity) * (sizes[one] + sizes[left] - both)
        if near.any():
            links += [(int(nodes[one]), int(nodes[i])) for i in left[near]]
            growing += left[near].tolist()
            left_codes = left_codes[np.repeat(~near, sizes[left])]
            left = left[~near]
    return links


def _crowd_links(crowd: DataFrame, similarity: float) -> DataFrame:
    """Links among crowded texts (node, shingles), which meet under ``MEETINGS`` coordinates."""

    def meet(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            found = [signature(np.frombuffer(s, np.uint64))[:MEETINGS] for s in batch.column("shingles").to_pylist()]
            keys = [(mix64(s + np.arange(MEETINGS, dtype=np.uint64) * _BASE)).view(np.int64).tolist() for s in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array([len(s) // 8 for s in batch.column("shingles").to_pylist()], pa.int64()),
                 pa.array(keys, pa.list_(pa.int64()))], names=["node", "n", "keys"],
            )

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop_duplicates("node").sort_values("node")
        links = link_crowd(frame["node"].to_numpy(), [np.frombuffer(s, np.uint64) for s in frame["shingles"]], similarity)
        return pd.DataFrame([(min(x), max(x)) for x in links], columns=["a", "b"], dtype="int64")

    posted = written(crowd.mapInArrow(meet, "node bigint, n bigint, keys array<bigint>").select("node", "n", F.explode("keys").alias("pair")))
    blocks = F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int")
    lists = posted.groupBy("pair").agg(F.count("*").alias("texts"), blocks.alias("blocks")).where("texts > 1")
    # A crowd too large for one task is cut into blocks, and each two blocks meet.
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    meetings = (
        posted.join(lists, "pair")
        .select("pair", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("pair", "node", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )
    return meetings.join(crowd, "node").groupBy("pair", "i", "j").applyInPandas(search, "a bigint, b bigint")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is its smallest node.

    Each round links every node's larger neighbours, then its smaller ones, to the smallest
    it knows; rounds go on until nothing changes.  Ends are shared out by partial minima,
    so a node with very many links is no burden to one task.
    """

    def state(edges):
        row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return tuple(row)

    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, state(edges)
    while now != before:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        joined = large.join(least, "a")
        small = joined.select("b", "least").union(least.select("a", "least")).toDF("a", "b").where("a <> b").distinct()
        edges = written(small)
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def group_near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", similarity: float = 0.75
) -> DataFrame:
    """One row (``id``, ``n_shingles``, ``component_id``, ``kept``) per row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links, ``kept`` whether that
    is the row's own.  A null text, or one without words, has an empty set and is linked with
    nothing.  Rows that repeat an id count as one document: they get the same component.
    Rows with a null id cannot be named, so they are linked with nothing and kept.
    """
    rows = docs.select(F.col(f"`{id}`").cast("bigint").alias("id"), F.col(f"`{text}`").alias("text"))
    signed = written(sign_texts(rows))
    classes = signed.where("id IS NOT NULL AND set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("id").alias("node"), F.first("signature").alias("signature"), F.count("*").alias("members")
    )
    classes = written(classes)
    lists = _post(classes).repartition("pair").sortWithinPartitions("pair", "node")
    matches = written(lists.mapInArrow(_match_lists, "a bigint, b bigint").distinct())
    pairs = matches.where("b IS NOT NULL")
    ends = F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").isNull().alias("crowded")), F.struct(F.col("b").alias("node"), F.lit(False).alias("crowded"))))
    nodes = (
        matches.select(ends.alias("end"))
        .where("end.node IS NOT NULL")
        .groupBy("end.node")
        .agg(F.max("end.crowded").alias("crowded"), F.min("end.crowded").alias("only_crowded"))
    )
    # A repeated id may stand for several texts; their sets are all compared.
    texts = rows.where("id IS NOT NULL").withColumnRenamed("id", "node")
    sets = written(_sets_of(texts, written(nodes)))
    copies = (
        signed.where("id IS NOT NULL AND set_id IS NOT NULL")
        .join(classes.where("members > 1").select("set_id", "node"), "set_id")
        .select(F.col("node").alias("a"), F.col("id").alias("b"))
    )
    links = (
        _confirm(pairs, sets.where("NOT only_crowded"), similarity)
        .union(_crowd_links(sets.where("crowded").select("node", "shingles"), similarity))
        .union(copies)
    )
    found = connected_components(links)
    component = F.coalesce("component", "id")
    return signed.join(found, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(id),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
