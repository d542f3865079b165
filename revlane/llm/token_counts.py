"""Exact token counts at every prefix of a text, for a byte-level BPE vocabulary.

Byte-pair encoding has a local test: a token sequence is the encoding of its bytes exactly
when each two neighbours are the encoding of their own concatenation.  So the last token of
every prefix of a word follows from the last tokens of shorter prefixes, and one pass over
the word (dynamic programming) gives the token count of each prefix.  Words are split off
first, as the vocabulary's own pre-tokenizer does, so their counts add up over a text.  With
the counts at hand, "how many tokens are the first n characters" and "how much text fits
into a budget" need no further encoding.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from revlane.llm.texts import map_texts

#: The split pattern that belongs to byte-level BPE vocabularies of this family.
PIECES = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: Distinct words and token pairs kept per Python worker before the memory is emptied, and their letters in all.
MEMORY, MEMORY_LETTERS = 400_000, 8_000_000


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class _Made(dict):
    """Values made on first use and kept, for at most ``MEMORY`` keys of ``MEMORY_LETTERS`` letters."""

    def __init__(self, make, size=len):
        self.make, self.size, self.letters = make, size, 0

    def __missing__(self, key):
        value = self.make(key)
        self.letters += self.size(key)
        if len(self) >= MEMORY or self.letters > MEMORY_LETTERS:
            self.clear()
            self.letters = self.size(key)
        self[key] = value
        return value


class PrefixCounts:
    """Token counts of prefixes, for the vocabulary in the text of a ``tokenizer.json`` file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        splitter = spec["pre_tokenizer"]
        if splitter["type"] != "ByteLevel" or splitter["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("a byte-level BPE vocabulary without normalizer is needed")
        letters = _byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.tokens = [as_bytes(t) for t in spec["model"]["vocab"]]
        self.ids = {t: i for i, t in enumerate(self.tokens)}
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self._read_merges((as_bytes(a), as_bytes(b)) for a, b in merges)
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        # The text read so far matters only by its longest ending that begins some token.
        # Such endings are numbered; ``steps`` leads from one to the next by a byte, and
        # ``endings`` lists the tokens that end there with their lengths, longest first.
        self.openings = {t[:n] for t in self.tokens for n in range(len(t) + 1)}
        self.states, self.numbers = [b""], {b"": 0}
        self.endings: list[tuple[tuple[int, int], ...]] = [()]
        self.steps: dict[int, int] = {}
        self.pairs = _Made(self._stands, lambda pair: 1)
        self.words = _Made(self._count)
        self.spaced = _Made(self._count_spaced)

    def _read_merges(self, merges: Iterable[tuple[bytes, bytes]]) -> None:
        """Note the rank of each merge, and how each token's two ends grow to the whole token.

        ``tails`` and ``heads`` list the parts that stand at a token's end and at its beginning
        while it is put together, each with the rank of the merge that takes the part up.
        """
        size, never = len(self.tokens), len(self.tokens)
        self.ranks: dict[int, int] = {}
        self.tails = {i: [(i, never)] for i, token in enumerate(self.tokens) if len(token) == 1}
        self.heads = dict(self.tails)
        for rank, (a, b) in enumerate(merges):
            left, right, whole = self.ids[a], self.ids[b], self.ids[a + b]
            if whole in self.tails or left not in self.tails or right not in self.tails:
                raise ValueError("each token must come from one merge, of tokens that were made before it")
            self.ranks[left * size + right] = rank
            self.tails[whole] = [*self.tails[right][:-1], (right, rank), (whole, never)]
            self.heads[whole] = [*self.heads[left][:-1], (left, rank), (whole, never)]

    def _stands(self, pair: int) -> bool:
        """Whether the encoding of two neighbour tokens' bytes is these two tokens.

        It is, unless parts of the two that meet at their border merge with each other
        before either is taken up by its own token.  Of equal merges the left one comes first.
        """
        size = len(self.tokens)
        left, right = divmod(pair, size)
        tails, heads = iter(self.tails[left]), iter(self.heads[right])
        (tail, tail_until), (head, head_until) = next(tails), next(heads)
        while True:
            rank = self.ranks.get(tail * size + head, size)
            if rank < tail_until and rank <= head_until:
                return False
            if tail_until == head_until == size:
                return True
            if tail_until <= head_until:
                tail, tail_until = next(tails)
            else:
                head, head_until = next(heads)

    def _step(self, key: int) -> int:
        state = self.states[key >> 8] + bytes([key & 255])
        while state not in self.openings:
            state = state[1:]
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            ends = (state[i:] for i in range(len(state)))
            self.endings.append(tuple((self.ids[t], len(t)) for t in ends if t in self.ids))
        self.steps[key] = self.numbers[state]
        return self.steps[key]

    def _count(self, word: str) -> tuple[int, ...]:
        """Token count after each character of one pre-tokenizer word."""
        data = word.encode()
        last, count, state = [0], [0], 0
        steps, endings, pairs, size = self.steps, self.endings, self.pairs, len(self.tokens)
        for end, byte in enumerate(data, 1):
            key = state << 8 | byte
            state = steps[key] if key in steps else self._step(key)
            for token, length in endings[state]:
                start = end - length
                if not start or pairs[last[start] * size + token]:
                    break
            last.append(token)
            count.append(count[start] + 1)
        if len(data) == len(word):
            return tuple(count[1:])
        return tuple(count[end] for end in accumulate(len(c.encode()) for c in word))

    def _count_spaced(self, part: str) -> int:
        """Token count of a space and the part after it; -1 if white space at its ends may join other words."""
        if not part or part[0].isspace() or part[-1].isspace():
            return -1
        return sum(self.words[w][-1] for w in PIECES.findall(" " + part))

    def split(self, text: str) -> list[str]:
        """The words of a text; a special token's string is a word of its own."""
        if self.special is None or not self.special.search(text):
            return PIECES.findall(text)
        parts = self.special.split(text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else PIECES.findall(part))]

    def totals(self, words: list[str]) -> list[int]:
        """Token count after each word."""
        special = self.special and self.special.fullmatch
        return list(accumulate(
            1 if w[0] == "<" and special and special(w) else self.words[w][-1] for w in words
        ))

    def _inside(self, words: list[str], totals: list[int], k: int) -> list[int]:
        """Token counts of the text prefixes that end inside (or with) word ``k``.

        A prefix is split into words without what follows it.  That matters in three places:
        after a run of white space, in contractions such as 're, and in special tokens.
        """
        word, before = words[k], totals[k - 1] if k else 0
        if word[0] == "<" and self.special and self.special.fullmatch(word):
            start = max(0, k - 1)
            if k and self.special.fullmatch(words[k - 1]):
                start = k
            head, base = "".join(words[start:k]), totals[start - 1] if start else 0
            return [
                base + sum(self.words[w][-1] for w in PIECES.findall(head + word[:n]))
                for n in range(1, len(word))
            ] + [totals[k]]
        counts = [before + n for n in self.words[word]]
        if k and word[0].isspace() and words[k - 1].isspace():
            counts[0] = (totals[k - 2] if k > 1 else 0) + self.words[words[k - 1] + word[0]][-1]
        if len(word) == 3 and word in ("'re", "'ve", "'ll"):
            counts[1] = before + 2
        return counts

    def prefixes(self, text: str | None) -> list[int]:
        """Token count of the first 0, 1, 2, ... characters, up to the whole text."""
        words = self.split(text or "")
        totals = self.totals(words)
        return [0, *(n for k in range(len(words)) for n in self._inside(words, totals, k))]

    def measure(self, text: str, budget: int) -> tuple[int, int]:
        """Token count of a text, and the length of its longest prefix within ``budget`` tokens."""
        words = self.split(text)
        totals = self.totals(words)
        if not totals or totals[-1] <= budget:
            return (totals[-1] if totals else 0), len(text)
        return totals[-1], self._fitting(words, totals, budget)

    def measure_all(self, texts: list[str], budget: int) -> Iterator[tuple[int, int]]:
        """``measure`` for many texts, looking at each distinct part between spaces once.

        A single space always begins a new word, so the counts of such parts add up.  Only
        the part where the budget ends is looked at by character.  Texts where other white
        space touches a space, or with special tokens, are measured word by word.
        """
        parts = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        coded = parts.values.dictionary_encode()
        counts = np.array([self.spaced[part] for part in coded.dictionary.to_pylist()], dtype=np.int64)
        counts = counts[coded.indices.to_numpy()]
        ends = parts.offsets.to_numpy()
        for text, start, end in zip(texts, ends, ends[1:]):
            own = counts[start:end]
            if own.min() < 0 or self.special and self.special.search(text):
                yield self.measure(text, budget)
                continue
            first = text[: text.find(" ")] if len(own) > 1 else text
            totals = own.cumsum() + (self.totals(PIECES.findall(first))[-1] - own[0])
            total = int(totals[-1])
            if total <= budget:
                yield total, len(text)
                continue
            k = int(totals.searchsorted(budget, "right"))
            before = text.split(" ", k + 2)[: k + 2]
            length = sum(map(len, before[:k])) + k - 1 if k else 0
            words = PIECES.findall(" " * (k > 0) + " ".join(before[k:]))
            left = budget - int(totals[k - 1]) if k else budget
            yield total, length + self._fitting(words, self.totals(words), left)

    def _fitting(self, words: list[str], totals: list[int], budget: int) -> int:
        k = min(bisect_left(totals, budget + 1) + 1, len(words) - 1)
        length = sum(map(len, words[:k]))
        while k >= 0:
            counts = self._inside(words, totals, k)
            for n in range(len(counts), 0, -1):
                if counts[n - 1] <= budget:
                    return length + n
            k -= 1
            length -= len(words[k])
        return 0


@lru_cache(maxsize=1)
def _worker_counts(tokenizer_json: str) -> PrefixCounts:
    """The counter of this Python worker: its tables and known words serve all tasks that run there."""
    return PrefixCounts(tokenizer_json)


def count_tokens(
    docs: DataFrame, tokenizer_json: str, budget: int, text: str = "text", prefixes: bool = False
) -> DataFrame:
    """Token counts of whole texts, and how much of each text fits into a token budget.

    Replaces ``text`` by ``n_bytes`` (UTF-8), ``n_tokens`` and ``fit_chars`` (characters in the
    longest prefix of at most ``budget`` tokens); with ``prefixes`` also ``prefix_tokens``, the
    count at every prefix from 0 characters to all.  Counts are those of the vocabulary's own
    library without added tokens.  A null text counts as empty: no bytes, no tokens.  Rows are
    handled one by one, so repeated ids and extra columns pass through.
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    columns = {
        "n_bytes": ("bigint", pa.int64()),
        "n_tokens": ("bigint", pa.int64()),
        "fit_chars": ("bigint", pa.int64()),
    } | ({"prefix_tokens": ("array<int>", pa.list_(pa.int32()))} if prefixes else {})
    docs = docs.drop(*columns)

    def prepare():
        counter = _worker_counts(source.value)

        def work(texts):
            made = {name: [] for name in columns}
            texts = [value or "" for value in texts]
            for value, (tokens, fit) in zip(texts, counter.measure_all(texts, budget)):
                made["n_bytes"].append(len(value.encode()))
                made["n_tokens"].append(tokens)
                made["fit_chars"].append(fit)
                if prefixes:
                    made["prefix_tokens"].append(counter.prefixes(value))
            return made

        return work

    return map_texts(docs, text, columns, prepare)
