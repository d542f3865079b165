"""Spelling variants against brute force.  All words are made up for the test."""

from __future__ import annotations

import random

import pytest

from revlane.llm import spelling
from revlane.llm.texts import ship_package


@pytest.fixture(autouse=True)
def shipped(spark):
    ship_package(spark)


def edits(a: str, b: str) -> int:
    """Number of letters to insert, delete or replace."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def brute_groups(counts: dict[str, int]) -> set[tuple]:
    near = {a: [b for b in counts if edits(a, b) == 1] for a in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    found = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        found.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return found


@pytest.mark.parametrize("block", [3, 4096])
def test_groups_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    random.seed(block)
    words = {"".join(random.choices("abé", k=random.randint(1, 6))) for _ in range(220)}
    counts = {word: random.choice([1, 1, 5, 5, 25, 125]) for word in words} | {"z" * 1030: 9, "z" * 1029: 50, "z" * 6: 1}
    got = spelling.group_spellings(spark.createDataFrame(list(counts.items()), "word string, n bigint"))
    assert {tuple(row) for row in got.collect()} == brute_groups(counts)


def test_one_edit():
    random.seed(1)
    for _ in range(3000):
        a, b = ("".join(random.choices("ab", k=random.randint(0, 6))) for _ in range(2))
        assert spelling.one_edit(a, b) == (edits(a, b) == 1), (a, b)


def test_words_of_odd_texts(spark):
    texts = [(None, 1), ("", 1), ("Été ÉTÉétéx abcdef1ABCDEF abcde", 1), ("abcdef " * 700_000, 1), ("abcdef", 1), ("abcdef", 1)]
    docs = spark.createDataFrame(texts, "text string, word int")
    # Only A-Z are lower-cased.
    assert {tuple(r) for r in spelling.count_words(docs).collect()} == {("abcdef", 700_004), ("ÉtÉétéx", 1)}
    assert {tuple(r) for r in spelling.spelling_variants(docs).collect()} == {("abcdef", None, "abcdef", 700_004, 0, None)}
    assert spelling.spelling_variants(docs.limit(0)).collect() == []
