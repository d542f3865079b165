"""Find the faults in the structure of conversations and the cheapest edits that mend them.

A sound conversation is empty, or an optional system turn and then pairs of a user's and an
assistant's turn.  Each turn can be kept, given another role or deleted, and empty turns can
be put in anywhere; each edit has a whole-number cost.

The edits of a conversation are a shortest path through a lattice: a node is a number of
turns taken in, and the role of the last turn left standing.  The path is found by the
auction algorithm.  Every node has a price, at most the price of a next node plus the cost of
the arc to it.  A path grows from the origin along arcs that meet this bound exactly (tight
arcs); where no arc does, the last node's price is raised and the path steps back.  At the
end each tight path to the goal is a cheapest one, and the alphabetically first is read off.

Long conversations are solved a window of turns at a time, from the last to the first: the
prices found at the start of one window are those at the end of the window before it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, CUT = 0, 2, 3, 2, 1
#: What a turn can be, besides in order; the first that fits counts.
FAULTS = ("blank", "duplicate", "truncated")
INITIALS = "sua"
#: States of a conversation: nothing yet, or the role of its last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that an inserted or renamed turn gets after each state.
NEXT = (USER, USER, ASSISTANT, USER)
#: Least costs from each state to a sound end.
ENDINGS = (0, 2 * INSERT, INSERT, 0)
WINDOW = 32
#: White space, as ASCII counts it.
SPACE = " \t\n\x0b\x0c\r"


def _arcs(code: int) -> list[list[tuple[str, int, int, int]]]:
    """Arcs from each state at a turn, by letter: (letter, turns taken in, next state, cost)."""
    role, fault = code % 4, code // 4
    extra = CUT if fault == 3 else 0
    out = []
    for state in range(4):
        arcs = [("D", 1, state, DELETE), ("I", 0, NEXT[state], INSERT)]
        if fault in (0, 3):
            if role < 3 and (role + 1 == NEXT[state] or (role == 0 and state == START)):
                arcs.append(("K", 1, role + 1, KEEP + extra))
            arcs.append(("R", 1, NEXT[state], REROLE + extra))
        out.append(arcs)
    return out


#: A turn's code is its role (3: none of the known ones) plus four times its fault (0: none).
ARCS = [_arcs(code) for code in range(16)]
#: The least that a turn costs whatever is done with it.
LEAST = [min(cost for arcs in ARCS[code] for _, taken, _, cost in arcs if taken) for code in range(16)]


def _auction(arcs: list[list[tuple[int, int]]], prices: list[int], origin: int, goal: int) -> None:
    """Raise ``prices`` until a tight path leads from ``origin`` to a node from ``goal`` on."""
    path = [origin]
    while (node := path[-1]) < goal:
        least, best = min([(cost + prices[after], after) for cost, after in arcs[node]])
        if prices[node] < least:
            prices[node] = least
            if len(path) > 1:
                path.pop()
        else:
            path.append(best)


def _window(codes: bytes, ends: tuple[int, ...]) -> tuple[tuple[int, ...], str]:
    """Prices at the start of some turns, given those at their end, and the first letter to take at each node."""
    goal = 4 * len(codes)
    steps = [
        [(letter, 4 * (i + taken) + after, cost) for letter, taken, after, cost in arcs]
        for i, code in enumerate(codes)
        for arcs in ARCS[code]
    ]
    # What every way through costs at least is a fair price to start from.
    prices, floor = list(ends), min(ends)
    for code in reversed(codes):
        floor += LEAST[code]
        prices[:0] = [floor] * 4
    arcs = [[(cost, after) for _, after, cost in node] for node in steps]
    for state in range(4):
        _auction(arcs, prices, state, goal)
    # A tight arc counts only if tight arcs lead on from it to the end.
    letters = [""] * goal + ["."] * 4
    for level in range(goal - 4, -1, -4):
        for _ in range(3):  # inserted turns lead to states of the same level
            for node in range(level, level + 4):
                tight = [letter for letter, after, cost in steps[node] if letters[after] and prices[node] == cost + prices[after]]
                letters[node] = tight[0] if tight else ""
    return tuple(prices[:4]), "".join(letter or " " for letter in letters[:goal])


_known_window = lru_cache(maxsize=20_000)(_window)


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Least cost, and letters of the edits (Delete, Insert, Keep, Rerole), for turns given by their codes."""
    ends, letters = ENDINGS, []
    for start in range((len(codes) - 1) // WINDOW * WINDOW, -1, -WINDOW):
        ends, first = _known_window(codes[start : start + WINDOW], ends)
        letters.append(first)
    cost, state, edits = ends[START], START, []
    for n, window in enumerate(reversed(letters)):
        node = 0
        while node < len(window):
            letter = window[node + state]
            edits.append(letter)
            if letter in "IR":
                state = NEXT[state]
            elif letter == "K":
                state = codes[n * WINDOW + node // 4] % 4 + 1
            node += 0 if letter == "I" else 4
    return cost, "".join(edits) + "I" * (ENDINGS[state] // INSERT)


def _ordered(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns by their plain names; rows that share a number follow by role and text."""
    words = [F.coalesce(F.col(f"`{c}`"), F.lit(" ")) for c in (role, text)]
    named = turns.select(
        F.col(f"`{conversation}`").alias("conversation"), F.col(f"`{turn}`").cast("bigint").alias("turn"), words[0].alias("role"), words[1].alias("text")
    )
    return named.withColumn("digest", F.unhex(F.md5("text")))


def _stream(batches: Iterator[pa.RecordBatch], columns: list[str]) -> tuple[pa.DataType | None, Iterator[tuple]]:
    """The Arrow type of the conversations' ids, and the rows of all batches one by one."""
    first = next(batches, None)
    if first is None:
        return None, iter(())
    rows = (row for batch in chain([first], batches) for row in zip(*(batch.column(c).to_pylist() for c in columns)))
    return first.schema.field("conversation").type, rows


def _packed(rows: Iterator[tuple], fields: dict[str, pa.DataType], size: Callable[[tuple], int]) -> Iterator[pa.RecordBatch]:
    """Rows as batches of about four million characters."""
    made, held = [], 0
    for row in rows:
        made.append(row)
        held += size(row) + 64
        if held > 1 << 22:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), fields.values())], names=list(fields))
            made, held = [], 0
    if made:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), fields.values())], names=list(fields))


def audit_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Faults of each conversation, and the cheapest edits that make it sound.

    Returns ``conversation``, ``gaps`` (turn numbers missing between the first and the last),
    the number of ``blank``, ``duplicate`` (role and text seen earlier) and ``truncated``
    turns (no closing mark at the end), ``illegal`` (neighbours whose roles cannot follow
    each other), ``cost`` and ``audit``, the letters of the edits in order.  Blank and
    duplicate turns are always deleted; a truncated turn that stays costs one more.

    Turns go by number, those without one first.  A null role or text is one space.  Rows with a null conversation id
    form one conversation.  An empty table gives an empty result; other columns are ignored.

    Texts stay where they are: only a few bytes of each turn are moved.  The turns of one
    conversation pass through one task as one byte each, like the edits that it returns.
    """
    rows = _ordered(turns, conversation, turn, role, text)
    last = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    earlier = F.row_number().over(Window.partitionBy("conversation", "role", "digest").orderBy("turn")) > 1
    judged = rows.select("conversation", "turn", "role", "digest", last.alias("last")).select("*", earlier.alias("seen"))
    fault = F.when(F.col("last") == "", 1).when(F.col("seen"), 2).when(~F.col("last").isin(*".!?"), 3).otherwise(0)
    initial = F.substring("role", 1, 1)
    known = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    coded = judged.select("conversation", "turn", "role", "digest", (known + 4 * fault).cast("int").alias("code"))
    ordered = coded.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "digest")
    kind = rows.schema["conversation"].dataType.simpleString()
    counts = ["gaps", *FAULTS, "illegal", "cost"]

    def judge(stream: Iterator[tuple]):
        for key, group in groupby(stream, lambda row: row[0]):
            codes, first, last, distinct = bytearray(), None, None, 0
            for _, number, code in group:
                codes.append(code)
                if number is not None and number != last:
                    first = number if first is None else first
                    last, distinct = number, distinct + 1
            gaps = last - first + 1 - distinct if distinct else 0
            faults = [sum(codes.count(4 * fault + role) for role in range(4)) for fault in (1, 2, 3)]
            roles = bytes(code % 4 for code in codes)
            fine = sum(pair in ((0, 1), (1, 2), (2, 1)) for pair in zip(roles, roles[1:]))
            cost, edits = cheapest_edits(bytes(codes))
            yield key, gaps, *faults, len(codes) - 1 - fine, cost, edits

    def run(batches: Iterator[pa.RecordBatch]):
        of, stream = _stream(batches, ["conversation", "turn", "code"])
        fields = {"conversation": of, **dict.fromkeys(counts, pa.int64()), "audit": pa.string()}
        yield from _packed(judge(stream), fields, lambda row: len(row[-1]))

    columns = ", ".join(f"{c} bigint" for c in counts)
    return ordered.mapInArrow(run, f"conversation {kind}, {columns}, audit string")


def repaired_turns(
    turns: DataFrame, audits: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Carry out the edits of :func:`audit_conversations`: ``conversation, place, role, text``.

    Texts are moved once.  The rows of a conversation lie together, in order, in one
    partition, and pass through it as a stream, so a conversation may be longer than a task's memory.
    """
    rows = _ordered(turns, conversation, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    heads = audits.select("conversation", "audit")
    both = heads.unionByName(rows, allowMissingColumns=True)
    order = ["conversation", F.col("audit").isNull(), "turn", "role", "digest"]
    ordered = both.repartition("conversation").sortWithinPartitions(*order).select("conversation", "role", "text", "audit")
    names = ("", "system", "user", "assistant")

    def edited(stream):
        for key, group in groupby(stream, lambda row: row[0]):
            edits, state, place = next(group)[3], START, 0
            for letter in edits:
                role, text = (None, "") if letter == "I" else next(group)[1:3]
                if letter == "D":
                    continue
                state = INITIALS.index(role[0]) + 1 if letter == "K" else NEXT[state]
                yield key, place, role if letter == "K" else names[state], text
                place += 1

    def run(batches: Iterator[pa.RecordBatch]):
        of, stream = _stream(batches, ["conversation", "role", "text", "audit"])
        fields = {"conversation": of, "place": pa.int64(), "role": pa.string(), "text": pa.string()}
        yield from _packed(edited(stream), fields, lambda row: len(row[3]))

    kind = rows.schema["conversation"].dataType.simpleString()
    return ordered.mapInArrow(run, f"conversation {kind}, place bigint, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, for the rows of :func:`repaired_turns` as they come.

    A conversation with no turns left has no row.
    """
    kind = repaired.schema["conversation"].dataType.simpleString()

    def digests(stream: Iterator[tuple]):
        for key, group in groupby(stream, lambda row: row[0]):
            total, mark = sha256(), ""
            for _, role, text in group:
                total.update(f"{mark}{role}:{text}".encode())
                mark = "\n"
            yield key, total.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]):
        of, stream = _stream(batches, ["conversation", "role", "text"])
        yield from _packed(digests(stream), {"conversation": of, "sha256": pa.string()}, lambda row: 64)

    return repaired.mapInArrow(run, f"conversation {kind}, sha256 string")
