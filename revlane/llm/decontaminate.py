"""Find benchmark passages in a corpus with one Aho-Corasick automaton.

Texts are normalised to words (ASCII letters lower-cased; words are runs of letters, digits
and non-ASCII characters).  A benchmark item is looked for by its windows of consecutive
words.  Windows overlap, so the automaton holds only every item's blocks of half a window,
laid end to end: each window contains one of them whole.  Where a block is found, the few
windows around it are looked up.  So the automaton grows with the words of the benchmark, not
with its windows, and each document is scanned once, whatever the benchmark's size.  Places
that match are mapped back to character offsets of the original text.
"""

from __future__ import annotations

import re
from functools import cached_property
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlane.llm.texts import alnum_words, folded, map_texts

WORD_BYTES = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Second characters that a word's code can have.  The automaton tries a node's branches one by
#: one, so codes of two characters keep the branches at its root few.
BRANCHES = 256


class _Codes(dict):
    """Two characters for each benchmark word, of which the first is never a second one; the same for all other words."""

    def __missing__(self, word: bytes) -> str:
        return "\0\0"

    def add(self, word: bytes) -> str:
        if word not in self:
            high, low = divmod(len(self), BRANCHES)
            self[word] = chr(0x10000 + high) + chr(1 + low)
        return self[word]


class Scanner:
    """Looks for the windows of benchmark items; each worker builds its automaton once, at the first use."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.items = items
        self.window = window

    @cached_property
    def _tables(self) -> tuple[_Codes, dict[str, frozenset[str] | set[str]], ahocorasick.Automaton]:
        """Codes of words, the items of each window, and the automaton.

        The automaton's values say where windows may stand around a match: words from their
        start to the end of the match, and their length.
        """
        codes, owners, places = _Codes(), {}, {}
        width, block = self.window, (self.window + 1) // 2
        around = tuple((block + i, width) for i in range(width - block + 1))
        for item, text in self.items:
            words = alnum_words(text)
            code, n, own = "".join(map(codes.add, words)), len(words), frozenset([item])
            for at in range(max(1, n - width + 1)) if n else ():
                window = code[2 * at : 2 * (at + width)]
                known = owners.setdefault(window, own)
                if isinstance(known, set):
                    known.add(item)
                elif known is not own:
                    owners[window] = {*known, item}
            if 0 < n < width:
                places.setdefault(code, set()).add((n, n))
            for at in range(0, n - block + 1, block) if n >= width else ():
                places.setdefault(code[2 * at : 2 * (at + block)], set()).update(around)
        automaton = ahocorasick.Automaton()
        for code, where in places.items():
            automaton.add_word(code, tuple(where))
        automaton.make_automaton()
        return codes, owners, automaton

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], list[str]]:
        """Merged word ranges inside any window's occurrence, and the sorted items they come from."""
        codes, owners, automaton = self._tables
        ranges: set[tuple[int, int]] = set()
        items: set[str] = set()
        if codes:
            text = "".join(map(codes.__getitem__, words))
            for last, places in automaton.iter(text):
                for back, width in places:
                    start = (last + 1) // 2 - back
                    place = (start, start + width)
                    if start < 0 or place[1] > len(words) or place in ranges:
                        continue
                    found = owners.get(text[2 * start : 2 * place[1]])
                    if found:
                        ranges.add(place)
                        items |= found
        return merged(ranges), sorted(items)


def merged(ranges: set[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def character_spans(text: str, ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Offsets in characters of the original text for ranges of its words."""
    if not ranges:
        return []
    data = folded(text)
    places = [m.span() for m in WORD_BYTES.finditer(data)]
    edges = [(places[a][0], places[b - 1][1]) for a, b in ranges]
    cuts = [0, *(x for edge in edges for x in edge)]
    at = list(accumulate(len(data[a:b].decode()) for a, b in zip(cuts, cuts[1:])))
    return list(zip(at[::2], at[1::2]))


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = 13,
    share: float = 0.05,
) -> DataFrame:
    """Mark the documents that contain passages of ``items``.

    Adds to each row of ``docs``: ``n_words``, ``n_hit`` (words inside any window's
    occurrence), ``items`` (sorted ids of the items found), ``spans`` (where they stand, in
    characters) and ``contaminated`` (some word is hit, and at least ``share`` of all).
    Columns of these names are replaced.  A null or empty text has no words and is clean;
    an item without words or id is never found; with no items every document is clean.  Rows are judged one
    by one, so repeated ids and rows stay as they are.

    Every worker holds the whole benchmark, at about 400 bytes a word.
    """
    made = ("n_words", "n_hit", "items", "spans", "contaminated")
    names = [c for c in docs.columns if c not in made]
    known = items.select(F.col(f"`{item}`").cast("string").alias("item"), F.col(f"`{item_text}`").alias("text")).dropna()
    scanner = docs.sparkSession.sparkContext.broadcast(Scanner([tuple(r) for r in known.toLocalIterator()], window))

    def prepare():
        def work(texts):
            found = {"n_words": [], "n_hit": [], "items": [], "spans": []}
            for value in texts:
                words = alnum_words(value)
                ranges, owners = scanner.value.scan(words)
                found["n_words"].append(len(words))
                found["n_hit"].append(sum(b - a for a, b in ranges))
                found["items"].append(owners)
                found["spans"].append([{"start": a, "end": b} for a, b in character_spans(value, ranges)])
            return found

        return work

    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    columns = {
        "n_words": ("bigint", pa.int64()),
        "n_hit": ("bigint", pa.int64()),
        "items": ("array<string>", pa.list_(pa.string())),
        "spans": ("array<struct<start:bigint,end:bigint>>", pa.list_(span)),
    }
    # Texts are most of a batch's size, so only one copy of them goes through the tasks.
    row = F.struct(F.lit(0).alias(made[0]), *(F.col(f"`{c}`") for c in names if c != text)).alias("row")
    found = map_texts(docs.select(row, F.col(f"`{text}`").alias("text")), "text", columns, prepare, keep_text=True)
    return found.select(
        *((F.col("text") if c == text else F.col("row")[c]).alias(c) for c in names),
        *columns,
        ((F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(share) * F.col("n_words"))).alias("contaminated"),
    )
