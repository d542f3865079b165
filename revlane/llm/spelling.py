"""Group the spelling variants of a corpus's words: which rare word is a slip of which common one.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
Such an edit changes the counts of at most two letters, so the squared distance between the
words' letter counts is at most two.  The distances between all words of two blocks are one
matrix product; only the pairs that pass are compared letter by letter.

Words are blocked by length and by how many of their letters fall into each of six classes.
One edit moves a word to a neighbouring block at most, so only neighbours are multiplied.
Big blocks are cut, and the words they are compared with pass by as a stream, so the memory a task needs stays fixed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlane.llm.texts import folded, slices, written

#: Letters of words: ASCII and Latin-1.
LETTERS = "a-zA-ZÀ-ÿ"
MIN_LETTERS, MIN_COUNT = 6, 5
#: A common word must be this many times as frequent to be the form of a rare one.
DOMINANCE = 5
CLASSES, SLOTS = 6, 32
#: Words that are held at a time, and words compared with them at a time.
BLOCK_WORDS, STREAM_WORDS = 4096, 2048
#: What a word does in a block: it is held there, or passes by, from the same cell or from another.
HELD, SAME_CELL, OTHER_CELL = range(3)
#: Distinct words that a task counts before it passes its counts on.
COUNTED_WORDS = 200_000

#: Changes of the class counts by one edit: none, one letter more, one letter exchanged; each pair of words is met once.
_MORE = np.eye(CLASSES, dtype=np.int64)
CHANGES = np.array(
    [np.zeros(CLASSES, np.int64), *_MORE, *(_MORE[i] - _MORE[j] for i in range(CLASSES) for j in range(i))]
)
#: Class counts are packed into one number, ten bits each; a count that wraps round only makes unlike words neighbours.
_SHIFTS = np.int64(1) << np.arange(0, 10 * CLASSES, 10, dtype=np.int64)


def letter_counts(words: list[str], slots: int) -> np.ndarray:
    """One row per word: how many of its letters have each code point modulo ``slots``."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    places = np.repeat(np.arange(len(words)) * slots, lengths) + letters % slots
    return np.bincount(places, minlength=len(words) * slots).reshape(len(words), slots)


def one_edit(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def count_words(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """``word, n``: how often each word of at least ``min_letters`` letters stands in the texts, A-Z lower-cased."""
    runs = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def run(batches: Iterator[pa.RecordBatch]):
        counts: Counter = Counter()

        def packed():
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for part in slices(batch, "text"):
                for value in part.column("text").to_pylist():
                    counts.update(runs.findall(folded(value).decode()))
                if len(counts) > COUNTED_WORDS:
                    yield packed()
                    counts.clear()
        if counts:
            yield packed()

    found = docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(run, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _cells(words: DataFrame) -> DataFrame:
    """Add each word's own cell, and the cells it is compared with."""

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            classes = letter_counts(batch.column("word").to_pylist(), CLASSES).astype(np.int64)
            own = (classes % 1024) @ _SHIFTS
            met = ((classes[:, None, :] - CHANGES[None]) % 1024) @ _SHIFTS
            lists = pa.ListArray.from_arrays(np.arange(0, met.size + 1, len(CHANGES), dtype=np.int32), met.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own), lists], names=["word", "n", "cell", "meets"])

    return words.select("word", "n").mapInArrow(run, "word string, n bigint, cell bigint, meets array<bigint>")


def _products(counts: np.ndarray, held: bool) -> np.ndarray:
    """Letter counts as factors: held @ passing.T is minus the squared distance."""
    norms, ones = (counts**2).sum(1, keepdims=True), np.ones((len(counts), 1))
    parts = (2 * counts, -norms, -ones) if held else (counts, ones, norms)
    return np.hstack(parts).astype(np.float32)


def _halves(words: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words' beginnings and ends; one edit of a word of ``length`` letters leaves one of them as it is."""
    half = length // 2
    return tuple(np.fromiter((hash(part) for part in parts), np.int64, len(words)) for parts in ((w[:half] for w in words), (w[-half:] for w in words)))


class _Held:
    """A block of words of one cell, ready to be compared."""

    def __init__(self, rows: list[tuple[str, int]]) -> None:
        self.rows = rows
        words = [word for word, _ in rows]
        self.length = len(words[0])
        self.factors = _products(letter_counts(words, SLOTS), True)
        self.halves = _halves(words, self.length)

    def near(self, others: list[tuple[str, int]]) -> Iterator[tuple[tuple[str, int], tuple[str, int]]]:
        """Pairs of a held word and one of ``others`` that are one edit apart."""
        for start in range(0, len(others), STREAM_WORDS):
            some = others[start : start + STREAM_WORDS]
            words = [word for word, _ in some]
            closeness = self.factors @ _products(letter_counts(words, SLOTS), False).T
            i, j = np.divmod(np.flatnonzero(closeness > -2.5), len(some))
            (mine_first, mine_last), (first, last) = self.halves, _halves(words, self.length)
            likely = np.flatnonzero((mine_first[i] == first[j]) | (mine_last[i] == last[j]))
            for a, b in zip(i[likely].tolist(), j[likely].tolist()):
                if one_edit(self.rows[a][0], words[b]):
                    yield self.rows[a], some[b]


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of near words, both ways round: ``word, near, near_n``, for distinct rows of ``word, n``."""
    placed = written(_cells(words))
    blocks = placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_WORDS).cast("int").alias("blocks"))
    # Each word is held in one block of its own cell, and passes by all blocks of the cells it is compared with.
    held = placed.join(blocks, "cell").select(
        "cell", F.pmod(F.hash("word"), "blocks").alias("block"), F.lit(HELD).alias("role"), "word", "n"
    )
    passing = (
        placed.select("word", "n", F.posexplode("meets").alias("change", "cell"))
        .join(blocks, "cell")
        .select(
            "cell",
            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
            F.when(F.col("change") == 0, SAME_CELL).otherwise(OTHER_CELL).alias("role"),
            "word",
            "n",
        )
    )
    keys = ["cell", "block"]
    ordered = held.unionByName(passing).repartition(*keys).sortWithinPartitions(*keys, "role")

    def run(batches: Iterator[pa.RecordBatch]):
        of, mine, block = None, [], None
        for batch in batches:
            places = np.stack([batch.column(c).to_numpy() for c in (*keys, "role")])
            rows = list(zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()))
            edges = [0, *(np.flatnonzero((places[:, 1:] != places[:, :-1]).any(0)) + 1).tolist(), len(rows)]
            pairs = []
            for start, end in zip(edges, edges[1:]):
                *key, role = places[:, start].tolist()
                if role == HELD:
                    mine, of, block = (mine if key == of else []) + rows[start:end], key, None
                    continue
                if key != of:  # no word fell into this block
                    continue
                block = block or _Held(mine)
                for (a, n), (b, m) in block.near(rows[start:end]):
                    pairs.append((a, b, m))
                    if role == OTHER_CELL:  # words of the same cell pass each other both ways round
                        pairs.append((b, a, n))
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*pairs)], names=["word", "near", "near_n"])

    return ordered.mapInArrow(run, "word string, near string, near_n bigint")


def group_spellings(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """The common word that each word is a spelling variant of, for distinct rows of ``word, n``.

    Returns ``word``, ``form`` (its most frequent near word, if that is ``dominance`` times as
    frequent; of equally frequent ones the first by code points; else null), ``root`` (where the
    forms lead in the end; the word itself if it has none), ``n``, ``n_near`` and ``form_n``.  An empty
    table gives an empty result.
    """
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_pairs(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.n") >= dominance * F.col("n")
    found = written(
        words.join(near, "word", "left").select(
            "word",
            F.when(common, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(common, -F.col("best.n")).alias("form_n"),
        )
    )
    # Each form is more frequent than its word, so forms never lead back; each round doubles the steps taken.
    leads = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = leads.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(leads.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        leads = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return found.join(leads, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(
    docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, dominance: int = DOMINANCE
) -> DataFrame:
    """:func:`group_spellings` for the words of a corpus that have ``min_letters`` letters and stand ``min_count`` times.

    A null or empty text has no words; repeated rows count each time; other columns are ignored.
    """
    return group_spellings(written(count_words(docs, text, min_letters).where(F.col("n") >= min_count)), dominance)
