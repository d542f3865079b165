"""Repair the roles of conversations at minimum cost, then render them as training text.

A legal conversation is: an optional system turn, then user and assistant turns in
alternation, ending with the assistant.  Real logs break this.  A turn can be kept, given
another role, or merged into the turn before it, and empty turns can be put in; each has a
cost.  Dynamic programming over the automaton of legal turns finds the cheapest repair.

The costs of a run of turns form a small matrix (from each state to each state), and the
matrices of neighbour runs combine.  So a very long conversation is repaired in parts of
bounded length, by many tasks, at the same total cost as in one piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlane.llm.texts import written

#: States of the automaton: the role of the last turn, or the start.
STATES = ("start", "system", "user", "assistant")
NEXT = {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
FINAL = "assistant"
ROLES = {"human": "user", "bot": "assistant", "model": "assistant", "gpt": "assistant", "ai": "assistant"}

KEEP, MERGE, INSERT, RELABEL, NAME = 0.0, 0.5, 1.0, 1.5, 0.25
#: Turns that are repaired together.
PART_TURNS = 256
TURN = "<|{role}|>\n{text}\n<|end|>\n"


def _insertions() -> dict[tuple[str, str], tuple[str, ...]]:
    """The fewest empty turns that lead from one state to another."""
    found: dict[tuple[str, str], tuple[str, ...]] = {(s, s): () for s in STATES}
    todo = list(found)
    for start, state in todo:
        for role in NEXT[state]:
            if (start, role) not in found:
                found[start, role] = (*found[start, state], role)
                todo.append((start, role))
    return found


INSERTIONS = _insertions()


def moves(role: str | None) -> list[tuple[int, int, float, str, tuple[str, ...]]]:
    """Ways to take in a turn: (from state, to state, cost, action, empty turns before it)."""
    out = []
    for (start, state), empty in INSERTIONS.items():
        for after in NEXT[state]:
            change = KEEP if after == role else NAME if role is None else RELABEL
            action = "keep" if after == role else f"relabel:{after}"
            out.append((start, after, INSERT * len(empty) + change, action, empty))
        if not empty and start != "start" and role in (start, None):
            out.append((start, start, MERGE, "merge", ()))
    return [(STATES.index(a), STATES.index(b), cost, action, empty) for a, b, cost, action, empty in out]


MOVES = {role: moves(role) for role in (None, *STATES[1:])}
ENDINGS = [INSERT * len(INSERTIONS[s, FINAL]) if (s, FINAL) in INSERTIONS else float("inf") for s in STATES]


def known_role(role: str | None) -> str | None:
    role = (role or "").strip().lower()
    role = ROLES.get(role, role)
    return role if role in STATES[1:] else None


def path(roles: list[str | None], start: int, end: int | None) -> tuple[list[float], list[tuple[str, tuple[str, ...]]]]:
    """Least costs from ``start`` to each state, and the steps of the cheapest way to ``end``."""
    costs = [float("inf")] * len(STATES)
    costs[start] = 0.0
    steps = []
    for role in roles:
        best: list[tuple] = [(float("inf"), 0, "", ())] * len(STATES)
        for a, b, cost, action, empty in MOVES[role]:
            if costs[a] + cost < best[b][0]:
                best[b] = (costs[a] + cost, a, action, empty)
        steps.append(best)
        costs = [b[0] for b in best]
    taken = []
    if end is not None:
        for best in reversed(steps):
            _, before, action, empty = best[end]
            taken.append((action, empty))
            end = before
    return costs, taken[::-1]


def plan_parts(matrices: list[list[float]]) -> list[tuple[int, int]]:
    """States at the ends of each part, for the least total cost, from the parts' matrices."""
    size = len(STATES)
    costs, back = [0.0] + [float("inf")] * (size - 1), []
    for m in matrices:
        best = [min((costs[a] + m[a * size + b], a) for a in range(size)) for b in range(size)]
        back.append([a for _, a in best])
        costs = [c for c, _ in best]
    end = min(range(size), key=lambda s: costs[s] + ENDINGS[s])
    out = []
    for before in reversed(back):
        out.append((before[end], end))
        end = before[end]
    return out[::-1]


def render(turns: list[dict], start: int, end: int, last: bool, template: str) -> tuple[str, float, list[str]]:
    """Text, cost and repairs of one part."""
    costs, steps = path([known_role(t["role"]) for t in turns], start, end)
    # A merged turn of the next part belongs to this part's last turn, so the last turn is closed by what follows it.
    open_mark, close_mark = template.split("{text}")
    out, repairs, role = [], [], STATES[start]

    def begin(new: str) -> None:
        nonlocal role
        if role != "start":
            out.append(close_mark)
        out.append(open_mark.format(role=new))
        role = new

    for turn, (action, empty) in zip(turns, steps):
        for new in empty:
            begin(new)
            repairs.append(f"insert:{new}")
        if action == "merge":
            out.append("\n")
        else:
            begin(action.partition(":")[2] or known_role(turn["role"]))
        out.append(turn["text"] or "")
        if action != "keep":
            repairs.append(action)
    cost = costs[end]
    if last:
        for new in INSERTIONS[STATES[end], FINAL]:
            begin(new)
            repairs.append(f"insert:{new}")
        out.append(close_mark)
        cost += ENDINGS[end]
    return "".join(out), cost, repairs


def _placed(rows: DataFrame) -> DataFrame:
    """Add each turn's ``place`` in its conversation, from 0, to rows of (conversation, turn).

    Turns are put in order over all tasks, so a conversation of any length is shared out.
    Each task counts its own turns; those of a conversation that began in an earlier task
    are then moved on by the number of turns there.
    """
    # The start of a text is enough to share rows out, and keeps the samples for it small.
    keys = ["conversation", "turn.late", "turn.turn", "turn.role", F.substring("turn.text", 1, 64)]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions("conversation", "turn")

    def count(batches: Iterator[pa.RecordBatch]):
        last, place = object(), 0
        for batch in batches:
            places = []
            for conversation in batch.column("conversation").to_pylist():
                place = place + 1 if conversation == last else 0
                last = conversation
                places.append(place)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.int64())], names=[*batch.schema.names, "own"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    counted = written(ordered.mapInArrow(count, f"{kinds}, own bigint").withColumn("task", F.spark_partition_id()))
    sizes = counted.groupBy("conversation", "task").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("conversation").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    # At most one row per task: only its first conversation can have begun earlier.
    begun = sizes.select(F.col("conversation").alias("of"), F.col("task").alias("at"), before.alias("before")).where("before > 0")
    here = (F.col("task") == F.col("at")) & F.col("conversation").eqNullSafe(F.col("of"))
    return counted.join(F.broadcast(begun), here, "left").select(
        "conversation", "turn", (F.col("own") + F.coalesce("before", F.lit(0))).alias("place")
    )


def format_conversations(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    template: str = TURN,
) -> DataFrame:
    """Render each conversation with legal roles.

    Returns ``conversation``, ``part``, ``n_parts``, ``n_turns``, ``text``, ``cost`` and
    ``repairs`` (in order).  A conversation is one row unless it has more than
    ``PART_TURNS`` turns; its text is then the parts' texts joined in order, without anything between.  Turns go by number, then
    role and text; turns without a number come last.  Exactly repeated rows count once.  A null or unknown
    role fits any place at a small cost; a null text is an empty turn.  Rows with a null
    conversation id form one conversation.  Other columns are ignored.
    """
    rows = turns.select(
        F.col(f"`{conversation}`").alias("conversation"),
        F.struct(
            F.col(f"`{turn}`").isNull().alias("late"),
            F.col(f"`{turn}`").alias("turn"),
            F.col(f"`{role}`").alias("role"),
            F.col(f"`{text}`").alias("text"),
        ).alias("turn"),
    )
    part = F.floor(F.col("place") / PART_TURNS).cast("bigint").alias("part")
    packed = written(_placed(rows.distinct()).groupBy("conversation", part).agg(F.sort_array(F.collect_list("turn")).alias("turns")))

    def cost_of(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            roles = [[known_role(t["role"]) for t in turns] for turns in batch.column("turns").to_pylist()]
            costs = [[c for start in range(len(STATES)) for c in path(r, start, None)[0]] for r in roles]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conversation"), batch.column("part"), pa.array(costs, pa.list_(pa.float64()))],
                names=["conversation", "part", "costs"],
            )

    kind = packed.schema["conversation"].dataType.simpleString()
    costs = packed.mapInArrow(cost_of, f"conversation {kind}, part bigint, costs array<double>")
    # One short row per part, so even a conversation of a billion turns fits here.
    listed = costs.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("part", "costs"))).alias("parts"))

    def plan(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            ends = [
                [{"part": p["part"], "start": a, "end": b} for p, (a, b) in zip(parts, plan_parts([p["costs"] for p in parts]))]
                for parts in batch.column("parts").to_pylist()
            ]
            where = pa.list_(pa.struct([("part", pa.int64()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("conversation"), pa.array(ends, where)], names=["conversation", "ends"])

    planned = listed.mapInArrow(plan, f"conversation {kind}, ends array<struct<part:bigint,start:int,end:int>>")
    places = planned.select(F.col("conversation").alias("of"), F.size("ends").alias("n_parts"), F.posexplode("ends").alias("place", "ends"))
    joined = packed.join(
        places, F.col("conversation").eqNullSafe(F.col("of")) & (F.col("part") == F.col("ends.part"))
    ).select("conversation", "place", "n_parts", "ends.start", "ends.end", "turns")

    def write(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            made = [
                render(r["turns"], r["start"], r["end"], r["place"] == r["n_parts"] - 1, template)
                for r in batch.select(["place", "n_parts", "start", "end", "turns"]).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in ("conversation", "place", "n_parts")),
                    pa.array([len(t) for t in batch.column("turns").to_pylist()], pa.int64()),
                    pa.array([m[0] for m in made], pa.string()),
                    pa.array([m[1] for m in made], pa.float64()),
                    pa.array([m[2] for m in made], pa.list_(pa.string())),
                ],
                names=[conversation, "part", "n_parts", "n_turns", "text", "cost", "repairs"],
            )

    return joined.mapInArrow(
        write, f"`{conversation}` {kind}, part int, n_parts int, n_turns bigint, text string, cost double, repairs array<string>"
    )
