"""Structure repair against a plain search.  All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from revlane.llm import structure_repair as repair
from revlane.llm.texts import ship_package


def sound(roles: str) -> bool:
    """Whether the initials are an optional system turn and pairs, or nothing."""
    pairs = roles.removeprefix("s")
    return not roles or (bool(pairs) and pairs == "ua" * (len(pairs) // 2))


def plain_search(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """Cheapest edits of (initial, fault) turns, by cheapest way first, over what is kept so far."""
    ways = {"": (0, "")}
    for place in range(len(turns) + 1):
        todo = list(ways)
        for roles in todo:  # up to four inserted turns at each place
            if len(roles) < len(turns) + 4:
                for role in "ua":
                    new = (ways[roles][0] + 2, ways[roles][1] + "I")
                    if sound(f"{roles}{role}") or sound(f"{roles}{role}a"):
                        if roles + role not in ways or new < ways[roles + role]:
                            ways[roles + role] = new
                            todo.append(roles + role)
        if place == len(turns):
            break
        initial, fault = turns[place]
        after: dict[str, tuple[int, str]] = {}
        for roles, (cost, edits) in ways.items():
            options = [(roles, cost + 3, "D")]
            if fault in (0, 3):
                cut = fault == 3
                options += [(roles + initial, cost + cut, "K"), *((roles + role, cost + 2 + cut, "R") for role in "ua")]
            for new, total, letter in options:
                if sound(new) or sound(new + "a") or sound(new + "ua"):
                    after[new] = min(after.get(new, (99, "")), (total, edits + letter))
        ways = after
    return min(way for roles, way in ways.items() if sound(roles))


def test_cheapest_edits_match_a_plain_search():
    random.seed(5)
    for _ in range(400):
        turns = [(random.choice("suuaax"), random.choice([0, 0, 0, 1, 2, 3])) for _ in range(random.randint(0, 7))]
        codes = bytes("suax".index(initial) + 4 * fault for initial, fault in turns)
        assert repair.cheapest_edits(codes) == plain_search(turns), turns


def test_windows_do_not_change_the_edits(monkeypatch):
    random.seed(6)
    codes = [bytes(random.choice([0, 1, 2, 1, 2, 3]) + 4 * random.choice([0, 0, 0, 1, 3]) for _ in range(90)) for _ in range(30)]
    expected = [repair.cheapest_edits(c) for c in codes]
    for window in (1, 7, 1000):
        monkeypatch.setattr(repair, "WINDOW", window)
        assert [repair.cheapest_edits(c) for c in codes] == expected


@pytest.fixture
def audit(spark):
    ship_package(spark)

    def run(rows):
        turns = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string, audit int")
        audits = repair.audit_conversations(turns)
        repaired = repair.repaired_turns(turns, audits)
        lines: dict = {}
        for row in sorted(repaired.collect(), key=lambda r: r.place):
            lines.setdefault(row.conversation, []).append(f"{row.role}:{row.text}")
        digests = {r.conversation: r.sha256 for r in repair.conversation_digests(repaired).collect()}
        assert digests == {c: hashlib.sha256("\n".join(t).encode()).hexdigest() for c, t in lines.items()}
        return {r.conversation: tuple(r)[1:] for r in audits.collect()}, lines

    return run


def test_faults_edits_and_repaired_turns(audit):
    found, lines = audit(
        [
            ("a", 1, "system", "Be kind.", 0),
            ("a", 2, "user", "Hello", 0),
            ("a", 4, "user", "Well?", 0),
            ("a", 5, "assistant", "Yes.", 0),
            ("b", 1, "assistant", " \t", 0),
            ("c", 1, "user", "Hi!", 0),
            ("c", 1, "user", "Hi!", 0),
            ("c", 9, "user", "Hi!", 0),
            ("c", 9, "assistant", "Hi! ", 0),
        ]
    )
    # gaps, blank, duplicate, truncated, illegal, cost, edits
    assert found["a"] == (1, 0, 0, 1, 1, 3, "KDKK")
    assert found["b"] == (0, 1, 0, 0, 0, 3, "D")
    assert found["c"] == (7, 0, 2, 0, 1, 6, "KDKD")
    assert "b" not in lines
    assert lines["a"] == ["system:Be kind.", "user:Well?", "assistant:Yes."]
    assert lines["c"] == ["user:Hi!", "assistant:Hi! "]


def test_odd_rows(audit):
    long = "word " * 300_000 + "."
    rows = [(None, None, None, None, None), (None, 3, "user", "Hm?", 1), (None, 4, "assistant", long, 1), ("x", None, "user", "No turn?", 1)]
    found, lines = audit(rows)
    assert found[None] == (0, 1, 0, 0, 1, 3, "DKK")
    assert found["x"] == (0, 0, 0, 0, 0, 2, "KI")
    assert lines["x"] == ["user:No turn?", "assistant:"]
    assert audit([]) == ({}, {})
