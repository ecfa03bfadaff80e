"""Repair of the structure of conversations at the least cost.

A repaired conversation is an optional system turn, then pairs of a user and an
assistant turn.  Turns may be kept, given another role, deleted or inserted; the
cheapest edits are found by dynamic programming over the roles that may follow,
from the last turn back.  Every node's arc on a cheapest path is then chosen by
its letter, so that the least audit wins, and the paths are read off by
following pointers of 1, 2, 4 and so on steps for all conversations at once.

Conversations are cut into pieces of bounded size.  A piece within a longer
conversation is solved for every role it may begin and end with, and the pieces
are joined afterwards, so one conversation may hold any share of all turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.llm.written import written

PIECE_BITS = 12  # pieces of up to 4,096 turns
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
ROLES = {"s": 0, "u": 1, "a": 2}
# What has been said before a turn: nothing, the system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# State after the next turn by its role initial, and after a user or assistant turn put there by an edit.
AFTER_KEPT = np.array([[SYSTEM, USER, -1, -1], [-1, USER, -1, -1], [-1, -1, ASSISTANT, -1], [-1, USER, -1, -1]])
AFTER_EDIT = np.array([USER, USER, ASSISTANT, USER])
LETTERS = np.array([b"D", b"I", b"K", b"R"])  # in ASCII order
FAR = 1 << 40
PIECE = "conv string, piece long, first int, last int, cost long, audit string, rows long, illegal long, opens int, closes int"


def turns(conversations: DataFrame) -> DataFrame:
    """Turns in order, with what the repair needs to know of each; ``place`` orders all turns of the table."""
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    said = F.rtrim(F.translate(text, "\t\n\x0b\f\r", "     "))
    rows = conversations.select(
        F.to_json(F.struct("conv_id")).alias("conv"), "turn", F.xxhash64(role, text).alias("same"),
        F.coalesce(*[F.when(F.left(role, F.lit(1)) == i, n) for i, n in ROLES.items()], F.lit(3)).alias("initial"),
        (said == "").alias("blank"), (~F.right(said, F.lit(1)).isin(".", "!", "?")).alias("truncated"),
    )
    order = ["conv", "turn", "same"]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    rows = written(placed, "turns")
    repeated = rows.groupBy("conv", "same").agg(F.min("place").alias("earliest"), F.count("*").alias("n")).where("n > 1")
    spans = rows.groupBy("conv").agg((F.shiftright(F.min("place"), PIECE_BITS) == F.shiftright(F.max("place"), PIECE_BITS)).alias("whole"))
    seen = F.coalesce(F.col("place") > F.col("earliest"), F.lit(False))
    return rows.join(repeated.drop("n"), ["conv", "same"], "left").join(spans, "conv").select(
        "conv", "turn", "place", "whole", "initial", F.shiftright("place", PIECE_BITS).alias("piece"), "blank",
        (~F.col("blank") & seen).alias("duplicate"), (~F.col("blank") & ~seen & F.col("truncated")).alias("truncated"),
    )


def cheapest(initial: np.ndarray, faulty: np.ndarray, cut: np.ndarray, ends: np.ndarray, goals: np.ndarray) -> tuple[np.ndarray, ...]:
    """Costs and least arcs of the nodes (turn, state) of many conversations, laid one behind another.

    Conversation i ends before the node row ``ends[i]``, which holds no turn; ``goals``
    marks the states it may end in.  Returns each node's cost to a goal, its
    arc's letter and the node that the arc leads to.
    """
    cost = np.full((len(initial), 4), FAR)
    arc, target = np.zeros((len(initial), 4), np.int64), np.tile(np.arange(len(initial))[:, None] * 4 + np.arange(4), 1)
    cost[ends] = np.where(goals, 0, FAR)
    lengths = np.diff(ends, prepend=-1) - 1
    inserted = AFTER_EDIT
    for step in range(int(lengths.max(initial=0)) + 1):
        at = (ends - step)[lengths >= step]
        options = np.full((4, len(at), 4), FAR)  # by letter: D, I, K, R
        leads = np.zeros((4, len(at), 4), np.int64)
        if step:
            after, extra = cost[at + 1], TRUNCATED * cut[at][:, None]
            kept = AFTER_KEPT[:, initial[at]].T
            good = ~faulty[at][:, None]
            options[0], leads[0] = after + DELETE, (at[:, None] + 1) * 4 + np.arange(4)
            options[2] = np.where(good & (kept >= 0), np.take_along_axis(after, np.maximum(kept, 0), 1) + extra, FAR)
            leads[2] = (at[:, None] + 1) * 4 + np.maximum(kept, 0)
            options[3] = np.where(good, after[:, AFTER_EDIT] + REROLE + extra, FAR)
            leads[3] = (at[:, None] + 1) * 4 + AFTER_EDIT
            best = options.min(axis=0)
        else:
            best = cost[at]
        plain = best
        for _ in range(2):  # two inserted turns lead from any state back to a pair's end
            best = np.minimum(best, best[:, inserted] + INSERT)
        options[1], leads[1] = best[:, inserted] + INSERT, at[:, None] * 4 + inserted
        choice = (options == best).argmax(axis=0)
        here = (plain <= best) & (step == 0)
        cost[at] = np.minimum(best, FAR)
        arc[at] = np.where(here, -1, choice)
        target[at] = np.where(here, at[:, None] * 4 + np.arange(4), np.take_along_axis(leads, choice[None], 0)[0])
    return cost, arc, target.reshape(-1)


def audits(starts: np.ndarray, arc: np.ndarray, target: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Letters along the path from each start node, and the node where it ends, by doubled pointers."""
    path, jump, letters = starts[:, None], target, arc.reshape(-1)
    while (letters[path[:, -1]] >= 0).any():
        path, jump = np.concatenate([path, jump[path]], axis=1), jump[jump]
    codes = letters[path]
    text = np.where(codes >= 0, LETTERS[codes], b"")
    return [b"".join(row).decode() for row in text.tolist()], path[:, -1]


def solve_pieces(rows: pd.DataFrame) -> pd.DataFrame:
    """Cheapest edits of the conversation pieces in ``rows``, by the states before and after each piece."""
    rows = rows.sort_values("place")
    out = []
    for whole, part in rows.groupby("whole"):
        first = np.flatnonzero((part["conv"] != part["conv"].shift()).to_numpy())
        sizes = np.diff([*first, len(part)])
        ends = np.cumsum(sizes + 1) - 1
        place = np.arange(len(part)) + np.repeat(np.arange(len(first)), sizes)
        initial, faulty, cut = (np.zeros(len(part) + len(first), t) for t in (np.int64, bool, np.int64))
        initial[place] = part["initial"]
        faulty[place], cut[place] = part["blank"] | part["duplicate"], part["truncated"]
        said = part["initial"].to_numpy()
        legal = np.isin(said[:-1] * 4 + said[1:], (1, 6, 9))  # system-user, user-assistant, assistant-user
        within = np.ones(len(part), bool)
        within[first] = False
        illegal = np.add.reduceat(within & ~np.concatenate([[True], legal]), first)
        facts = {"conv": part["conv"].to_numpy()[first], "piece": part["piece"].to_numpy()[first], "rows": sizes,
                 "illegal": illegal, "opens": said[first], "closes": said[np.cumsum(sizes) - 1]}
        goals = [np.array([True, False, False, True])] if whole else np.eye(4, dtype=bool)
        for last, goal in enumerate(goals):
            cost, arc, target = cheapest(initial, faulty, cut, ends, np.tile(goal, (len(ends), 1)))
            for state in (START,) if whole else range(4):
                node = (ends - sizes) * 4 + state
                reached = cost.reshape(-1)[node] < FAR
                text, _ = audits(node[reached], arc, target)
                found = pd.DataFrame(facts)[reached]
                out.append(found.assign(first=state, last=-1 if whole else last, cost=cost.reshape(-1)[node][reached], audit=text))
    return pd.concat(out)[[c.split()[0] for c in PIECE.split(", ")]]


def join_pieces(pieces: pd.DataFrame) -> pd.DataFrame:
    """The cheapest edits of one conversation from those of its pieces, least audit first."""
    best = {START: (0, ""), ASSISTANT: (0, "")}
    for _, piece in sorted(pieces.groupby("piece"), reverse=True):
        options: dict[int, tuple[int, str]] = {}
        for r in piece.itertuples():
            if r.last in best:
                found = (r.cost + best[r.last][0], r.audit + best[r.last][1])
                options[r.first] = min(found, options.get(r.first, found))
        best = options
    once = pieces.drop_duplicates("piece").sort_values("piece")
    seams = zip(once["closes"][:-1], once["opens"][1:])
    illegal = int(once["illegal"].sum()) + sum((a, b) not in ((0, 1), (1, 2), (2, 1)) for a, b in seams)
    return pd.DataFrame({"conv": [pieces["conv"].iloc[0]], "illegal": [illegal], "cost": [best[START][0]], "audit": [best[START][1]]})


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation.

    Returns ``conv`` (the id as JSON), ``gaps`` in the turn numbers, ``blank``,
    ``duplicate`` and ``truncated`` turns, ``illegal`` successions of roles,
    ``cost`` and ``audit`` (a letter per edit: K keep, R other role, D delete,
    I insert).  Nulls read as one space; turns without a number come first, equal
    turn numbers in an order fixed by their content. An empty table gives an empty
    result.
    """
    rows = written(turns(conversations), "judged-turns")
    solved = written(rows.groupBy("piece").applyInPandas(solve_pieces, PIECE), "pieces")
    joined = solved.where("last >= 0").groupBy("conv").applyInPandas(join_pieces, "conv string, illegal long, cost long, audit string")
    paths = solved.where("last < 0").select("conv", "illegal", "cost", "audit").unionByName(joined)
    faults = [F.count_if(c).alias(c) for c in ("blank", "duplicate", "truncated")]
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    return rows.groupBy("conv").agg(gaps, *faults).join(paths, "conv")


def repaired_turns(turn_stream: Iterator[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """Role and text of the repaired turns: ``audit`` applied to the turns in order."""
    state = START
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(turn_stream)
        if letter == "D":
            continue
        if letter == "K":
            state = int(AFTER_KEPT[state, ROLES[role[0]]])
        else:
            state = int(AFTER_EDIT[state])
            role = "user" if state == USER else "assistant"
        yield role, text


def repair_digests(conversations: DataFrame, audited: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, its turns as ``role:text`` lines.

    A conversation's turns stream through one task in order, as its checksum
    demands; only its audit is held in memory.
    """
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    said = conversations.select(F.to_json(F.struct("conv_id")).alias("conv"), F.lit(1).alias("kind"), "turn", role, text)
    said = said.withColumn("same", F.xxhash64("role", "text"))
    plan = audited.select("conv", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                          F.col("audit").alias("text"), F.lit(0).cast("long").alias("same"))
    order = ["conv", "kind", "turn", "same"]
    stream = said.unionByName(plan).repartition("conv").sortWithinPartitions(*order).select("conv", "kind", "role", "text")

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (r for b in batches for r in b.itertuples(index=False, name=None))
        waiting, done = next(rows, None), []
        while waiting:
            conv, audit = waiting[0], waiting[3]
            waiting = None

            def own() -> Iterator[tuple[str, str]]:
                nonlocal waiting
                for row in rows:
                    if row[1] == 0:
                        waiting = row
                        return
                    yield row[2], row[3]

            total, line_end = hashlib.sha256(), ""
            turns_left = own()
            for role, text in repaired_turns(turns_left, audit):
                total.update(f"{line_end}{role}:{text}".encode("utf-8", "surrogatepass"))
                line_end = "\n"
            for _ in turns_left:  # reads on to the next conversation
                pass
            done.append((conv, total.hexdigest()))
            if len(done) == 10_000:
                yield pd.DataFrame(done, columns=["conv", "repaired_sha256"])
                done = []
        yield pd.DataFrame(done, columns=["conv", "repaired_sha256"])

    return stream.mapInPandas(digest, "conv string, repaired_sha256 string")


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and checksum of the repaired form of every conversation, by ``conv_id``."""
    kind = conversations.schema["conv_id"].dataType.simpleString()
    audited = written(audit_conversations(conversations), "audits")
    found = audited.join(repair_digests(conversations, audited), "conv")
    return found.select(F.from_json("conv", f"conv_id {kind}")["conv_id"].alias("conv_id"), *[c for c in found.columns if c != "conv"])
