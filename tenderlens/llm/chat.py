"""Turn logged conversations into legal chats at the least cost, and render them.

A legal chat has at most one system turn, first, and then user and assistant in
turn, the user first. Dynamic programming over that automaton decides for each
logged turn whether to keep it, join it to the turn before, give it another role or
put an empty turn in between. Long conversations are cut into segments: each
yields its cheapest cost between any two states, these are chained per
conversation, and then all segments are repaired independently.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.session import checkpoint_dir

SEGMENT_TURNS = 512
MERGE, RELABEL, INSERT = 1.0, 2.0, 1.5

ROLES = ("", "system", "user", "assistant")  # states: the role of the last turn, none at the start
_NEXT = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
_NEVER = 1e18


def _moves(role: int) -> list[tuple[int, int, float, int, bool]]:
    """Ways to place a turn of ``role`` (0: unknown): state before and after,
    cost, role of an empty turn put first (0: none), and whether the turn joins
    the one before."""
    found = []
    for before in range(4):
        for after in (1, 2, 3):
            relabel = RELABEL if after != role else 0.0
            if after == before:
                found.append((before, after, MERGE + relabel, 0, True))
            if after in _NEXT[before]:
                found.append((before, after, relabel, 0, False))
            found += [(before, after, INSERT + relabel, between, False) for between in _NEXT[before] if after in _NEXT[between]]
    return sorted(found, key=lambda move: move[2])


_MOVES = [_moves(role) for role in range(4)]


def _role(name: str | None) -> int:
    name = (name or "").strip().lower()
    return ROLES.index(name) if name in ROLES else 0


def cheapest(roles: list, start: int) -> tuple[list[float], list[list]]:
    """Least cost to reach each state from ``start``, and the move into each
    state after each turn."""
    costs, steps = [0.0 if state == start else _NEVER for state in range(4)], []
    for role in roles:
        reached, step = [_NEVER] * 4, [None] * 4
        for move in _MOVES[_role(role)]:
            cost = costs[move[0]] + move[2]
            if cost < reached[move[1]]:
                reached[move[1]], step[move[1]] = cost, move
        costs = reached
        steps.append(step)
    return costs, steps


def repair(turns: list[dict], start: int, end: int, closes: bool) -> tuple[str, int, int, int]:
    """Rendered text of one segment between two states, and how many turns were
    joined, relabelled and inserted. Texts of all segments read on end to end."""
    _, steps = cheapest([t["role"] for t in turns], start)
    path, state = [], end
    for step in reversed(steps):
        path.append(step[state])
        state = step[state][0]
    parts, joined, relabelled, inserted = [], 0, 0, 0
    for turn, (before, after, _, between, joins) in zip(turns, reversed(path)):
        if joins:
            parts.append("\n")
        else:
            parts.append("<|end|>\n" if before else "")
            parts.append(f"<|{ROLES[between]}|>\n<|end|>\n" if between else "")
            parts.append(f"<|{ROLES[after]}|>\n")
        parts.append(turn["text"] or "")
        joined, inserted, relabelled = joined + joins, inserted + (between > 0), relabelled + (after != _role(turn["role"]))
    return "".join(parts) + ("<|end|>\n" if closes else ""), joined, relabelled, inserted


def format_chats(turns: DataFrame, segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """``conv_id``, ``part``, ``text`` and the numbers of ``joined``,
    ``relabelled`` and ``inserted`` turns.

    Conversations of up to ``segment_turns`` turn numbers are one part; longer
    ones continue in the next part. Repeated rows count once; turns with the same
    number follow each other by role and text; turns without a number come last.
    Rows with a NULL ``conv_id`` belong to no conversation and are left out; an
    unknown role takes any place at the price of a relabelling; a NULL text is
    empty. Other columns are not read.
    """
    checkpoint_dir(turns.sparkSession)

    @F.arrow_udf("array<double>")
    def between_states(roles: pa.Array) -> pa.Array:
        return pa.array([sum((cheapest(r, start)[0] for start in range(4)), []) for r in roles.to_pylist()], pa.list_(pa.float64()))

    @F.arrow_udf("array<int>")
    def through(costs: pa.Array) -> pa.Array:
        chains = []
        for segments in costs.to_pylist():
            reached, steps = [0.0, _NEVER, _NEVER, _NEVER], []
            for cost in segments:
                best = [min((reached[a] + cost[4 * a + b], a) for a in range(4)) for b in range(4)]
                reached, step = [c for c, _ in best], [a for _, a in best]
                steps.append(step)
            states = [min(range(4), key=lambda s: reached[s])]
            for step in reversed(steps):
                states.append(step[states[-1]])
            chains.append(states[::-1])
        return pa.array(chains, pa.list_(pa.int32()))

    @F.arrow_udf("text string, joined int, relabelled int, inserted int")
    def rendered(turns: pa.Array, start: pa.Array, end: pa.Array, closes: pa.Array) -> pa.Array:
        rows = [repair(*r) for r in zip(*(c.to_pylist() for c in (turns, start, end, closes)))]
        return pa.array([dict(zip(("text", "joined", "relabelled", "inserted"), r)) for r in rows],
                        pa.struct([("text", pa.string()), ("joined", pa.int32()), ("relabelled", pa.int32()), ("inserted", pa.int32())]))

    unnumbered = F.lit(1 << 53) + F.pmod(F.xxhash64("role", "text"), F.lit(1 << 20))
    segments = (turns.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()
                .withColumn("part", F.coalesce(F.floor(F.col("turn") / segment_turns), unnumbered))
                .groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")).checkpoint())
    chain = (segments.select("conv_id", F.struct("part", between_states(F.col("turns.role")).alias("costs")).alias("segment"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("segment")).alias("segments"))
             .select("conv_id", "segments.part", through(F.col("segments.costs")).alias("states")))
    ends = (chain.select("conv_id", F.col("part").alias("parts"), "states", F.posexplode("part").alias("at", "part"))
            .select("conv_id", "part", F.get("states", F.col("at")).alias("start"), F.get("states", F.col("at") + 1).alias("end"),
                    (F.col("at") == F.size("parts") - 1).alias("closes"), F.col("at").alias("place")))
    return (segments.join(ends, ["conv_id", "part"])
            .select("conv_id", F.col("place").alias("part"), rendered("turns", "start", "end", "closes").alias("chat"))
            .select("conv_id", "part", "chat.*"))


def rendered_chats(spark, folder: str) -> DataFrame:
    """Every conversation in ``folder`` as a legal chat."""
    return format_chats(spark.read.parquet(f"{folder}/conversations.parquet"))
