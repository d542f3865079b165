"""Find license notices by matching marked-up templates.

A template is the wording of a notice with two kinds of marks: ``[words]`` may be left out,
and ``{3}`` stands for up to three words of any kind.  Everything else must stand in the text
word by word.  Templates are compiled into automata over words, which run from each place
where a template's first word occurs.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame

from revlane.llm.license_texts import LICENSE_TEXTS
from revlane.llm.texts import alnum_words, map_texts

#: Phrases that name a license, and the label each gives.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Notices that grant a license, by the license's usual short identifier.
TEMPLATES = {
    "notice:mit": [
        "under [the terms of] the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software "
        "[and associated documentation files] {6} to deal in {6} without restriction",
    ],
    "notice:apache-2.0": [
        "licensed under [the terms of] the apache license version 2 [0]",
    ],
    "notice:gpl-3.0": [
        "under [the terms of] the gnu general public license [as published by the free software foundation either] "
        "version 3 [or any later version]",
    ],
    "notice:gpl-2.0": [
        "under [the terms of] the gnu general public license [as published by the free software foundation either] "
        "version 2 [or any later version]",
    ],
    "notice:bsd": [
        "redistribution and use in source and binary forms with or without modification are permitted "
        "provided that the following conditions are met",
    ],
    "notice:cc-by": ["under [a] [the] [creative commons] cc by 4 0", "under {2} creative commons attribution"],
    "notice:cc-by-nc": ["under [a] [the] [creative commons] cc by nc {1} 4 0"],
}

_MARK = re.compile(r"\[([^\[\]]+)\]|\{(\d+)\}|([^\s\[\]{}]+)")


class Template:
    """A token automaton: from each state, the next word leads on, or a region is skipped."""

    def __init__(self, markup: str):
        self.arcs: list[bytes | None] = []  # the word that leads to the next state; None: any
        self.skips: dict[int, list[int]] = {}
        for optional, free, word in _MARK.findall(markup):
            start = len(self.arcs)
            if free:
                self.arcs += [None] * int(free)
                for state in range(start, len(self.arcs)):
                    self.skips.setdefault(state, []).append(len(self.arcs))
            else:
                self.arcs += alnum_words(optional or word)
                if optional:
                    self.skips.setdefault(start, []).append(len(self.arcs))
        if not self.arcs or 0 in self.skips or _MARK.sub("", markup).strip():
            raise ValueError(f"a template must begin with a fixed word and have plain marks: {markup!r}")
        self.first = self.arcs[0]

    def _closed(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for after in self.skips.get(todo.pop(), ()):
                if after not in states:
                    states.add(after)
                    todo.append(after)
        return states

    def accepts(self, words: list[bytes], start: int) -> bool:
        """Whether the template's wording stands in ``words`` from ``start`` on."""
        states = {0}
        for at in range(start, len(words)):
            moved = {s + 1 for s in states if self.arcs[s] in (None, words[at])}
            states = self._closed(moved)
            if len(self.arcs) in states:
                return True
            if not states:
                return False
        return False


def places(words: list[bytes], word: bytes) -> list[int]:
    """Every place of a word."""
    found, at = [], -1
    for _ in range(words.count(word)):
        at = words.index(word, at + 1)
        found.append(at)
    return found


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """License mentions and notices in whole texts.

    Replaces ``text`` by ``n_words``; ``n_base`` (places where a license is named),
    ``first_word`` and ``last_word`` (smallest and largest start of these, in words from 0,
    null without any); ``base_labels``; ``labels`` (those and the notices found), both distinct,
    sorted and comma-joined; and ``score``: 1 where a notice or a whole license text stands, 0.5 where a license is
    only named, else 0.  A null or empty text has no words and no labels.  Rows are judged
    one by one; columns of the new names are replaced.
    """
    columns = {
        "n_words": ("bigint", pa.int64()),
        "n_base": ("bigint", pa.int64()),
        "first_word": ("bigint", pa.int64()),
        "last_word": ("bigint", pa.int64()),
        "base_labels": ("string", pa.string()),
        "labels": ("string", pa.string()),
        "score": ("double", pa.float64()),
    }

    def prepare():
        phrases = [(Template(p), label) for p, label in PHRASES.items()]
        notices = [(Template(t), label) for label, ts in TEMPLATES.items() for t in ts]
        notices += [(Template(t), label) for label, t in LICENSE_TEXTS.items()]
        first_words = {t.first for t, _ in phrases + notices}

        def work(texts):
            made = {name: [] for name in columns}
            for value in texts:
                words = alnum_words(value)
                at = {w: places(words, w) for w in first_words}
                base = [(i, label) for t, label in phrases for i in at[t.first] if t.accepts(words, i)]
                found = {label for t, label in notices if any(t.accepts(words, i) for i in at[t.first])}
                named = {label for _, label in base}
                made["n_words"].append(len(words))
                made["n_base"].append(len(base))
                made["first_word"].append(min(base)[0] if base else None)
                made["last_word"].append(max(base)[0] if base else None)
                made["base_labels"].append(",".join(sorted(named)))
                made["labels"].append(",".join(sorted(named | found)))
                made["score"].append(1.0 if found else 0.5 if base else 0.0)
            return made

        return work

    return map_texts(docs.drop(*columns), text, columns, prepare)
