"""Repair of damaged conversations with the fewest edits.

A sound conversation has no messages, or an optional system message followed by
pairs of a user's and an assistant's message.  Blank and repeated messages must
go; others may be kept, deleted or given another role, and empty messages may be
put between them.  A depth-first branch-and-bound search over an explicit stack
finds the cheapest edits, and among equally cheap ones the first in ASCII order
of their initials (Delete, Insert, Keep, Rerole).

Rows are sorted by conversation and turn over the whole cluster, so one long
conversation spreads over many tasks.  It is cut into fragments of bounded size;
a search gives each fragment's cheapest edits between any two states of the
grammar, and one more search over the fragments picks a way through them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.session import fresh_dir, materialize

DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 2, 1, 5, 5
#: What the messages so far end with; nothing yet counts as a state too.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
#: The role that an inserted or changed message takes after each state.
NEXT = (USER, USER, ASSISTANT, USER)
#: Before which states a kept message of each role may come.
KEEPS = {SYSTEM: (START,), USER: (START, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
#: States are never left for one of an earlier phase.
PHASE = (0, 1, 2, 2)
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
#: Messages, and bytes of text, in one fragment at most (one longer message stands alone).
FRAGMENT_ROWS, FRAGMENT_BYTES = 128, 1 << 22

#: For each state, what can follow: (initials of the edits, cost, next state).
Step = tuple[tuple[tuple[str, int, int], ...], ...]

END: Step = ((("", 0, START),), (), (("I", INSERT_COST, ASSISTANT),), (("", 0, ASSISTANT),))


@lru_cache
def row_step(code: int) -> Step:
    """The edits open to one message; ``code`` is 4 times its role's state plus its fault.

    More than one message inserted at a place never pays: without such a pair the
    rest is still sound, or one deletion makes it so.
    """
    role, fault = divmod(code, 4)
    step = []
    for state in range(4):
        moves = [("D", DELETE_COST, state)]
        if fault not in (BLANK, DUPLICATE):
            cost = TRUNCATED_COST if fault == TRUNCATED else 0
            for initials, extra, at in (("", 0, state), ("I", INSERT_COST, NEXT[state])):
                if at in KEEPS.get(role, ()):
                    moves.append((initials + "K", cost + extra, role))
                moves.append((initials + "R", cost + extra + REROLE_COST, NEXT[at]))
        step.append(tuple(moves))
    return tuple(step)


def suffix_bounds(steps: list[Step]) -> list[list[float]]:
    """Least cost of ``steps[i:]`` when a user's (0) or an assistant's (1) message is due.

    A lower bound, because here system messages may stand between any pairs.
    """
    bounds = [[0.0, 0.0]]
    for step in reversed(steps):
        after = bounds[-1]
        bounds.append([
            min((cost + after[to == USER] for s in states for _, cost, to in step[s]), default=np.inf)
            for states in ((START, SYSTEM, ASSISTANT), (USER,))
        ])
    return bounds[::-1]


def search(steps: list[Step], bounds: list[list[float]], entry: int, exits: tuple[int, ...]) -> tuple[int, str, int] | None:
    """The least (cost, initials) that leads through all ``steps`` from ``entry`` to one of ``exits``.

    Prefixes are dropped where their cost plus the suffix bound can't beat the best
    whole way found so far, or where a better prefix reached the same place.
    """
    best: tuple[float, str] = (np.inf, "")
    end = None
    phase = max(PHASE[s] for s in exits)
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, entry, 0, "")]
    while stack:
        i, state, cost, audit = stack.pop()
        if (cost + bounds[i][state == USER], audit[: len(best[1])]) > best or reached.get((i, state), (cost, audit)) < (cost, audit):
            continue
        if i == len(steps):
            if state in exits and (cost, audit) < best:
                best, end = (cost, audit), state
            continue
        branches = []
        for initials, extra, to in steps[i][state]:
            label = (cost + extra, audit + initials)
            if PHASE[to] <= phase and label < reached.get((i + 1, to), (np.inf, "")):
                reached[i + 1, to] = label
                branches.append((label[0] + bounds[i + 1][to == USER], label[1], label[0], to))
        # The most promising branch is looked at first.
        stack += [(i + 1, to, total, initials) for _, initials, total, to in sorted(branches, reverse=True)]
    return None if end is None else (int(best[0]), best[1], end)


def through(steps: list[Step]) -> Step:
    """``steps`` as one: the cheapest edits from every state to every other."""
    bounds = suffix_bounds(steps)
    ways = ([search(steps, bounds, entry, (to,)) for to in range(4) if PHASE[to] >= PHASE[entry]] for entry in range(4))
    return tuple(tuple((w[1], w[0], w[2]) for w in found if w) for found in ways)


def ranked(step: Step) -> Step:
    """``step`` with one character in place of each way's initials, in the same order.

    Of two ways from one state, neither's initials begin the other's, so this order
    decides however the ways go on.
    """
    return tuple(tuple((chr(65 + i), cost, to) for i, (_, cost, to) in enumerate(sorted(ways))) for ways in step)


def cheapest(steps: list[Step]) -> tuple[int, str]:
    """Cost and initials of the cheapest repair; steps of one character each may be any number."""
    if len(steps) <= FRAGMENT_ROWS:
        all_steps = [*steps, END]
        return search(all_steps, suffix_bounds(all_steps), START, (START, ASSISTANT))[:2]
    groups = [through(steps[i : i + FRAGMENT_ROWS]) for i in range(0, len(steps), FRAGMENT_ROWS)]
    cost, choice = cheapest([ranked(g) for g in groups])
    state, out = START, []
    for group, c in zip(groups, choice):
        initials, _, state = sorted(group[state])[ord(c) - 65]
        out.append(initials)
    return cost, "".join(out) + choice[len(groups) :]


@lru_cache(1 << 14)
def repair_whole(codes: bytes) -> tuple[int, str]:
    """Cost and initials of the cheapest repair of a conversation of at most ``FRAGMENT_ROWS`` messages."""
    return cheapest([row_step(c) for c in codes])


@lru_cache(1 << 14)
def ways_through(codes: bytes) -> Step:
    return through([row_step(c) for c in codes])


def messages_after(codes: bytes, audit: str, state: int) -> list[tuple[int, str | None]]:
    """What the edits leave, from ``state`` on: each message's row (-1: inserted) and its new role, if any."""
    out, row = [], 0
    for edit in audit:
        if edit == "K":
            state = codes[row] // 4
            out.append((row, None))
        elif edit in "IR":
            state = NEXT[state]
            out.append((-1 if edit == "I" else row, ROLES[state]))
        row += edit != "I"
    return out


def illegal_pairs(roles: np.ndarray) -> np.ndarray:
    """Whether each role and the one after it may not stand side by side."""
    a, b = roles[:-1], roles[1:]
    return ~(((a == SYSTEM) & (b == USER)) | ((a == USER) & (b == ASSISTANT)) | ((a == ASSISTANT) & (b == USER)))


PLAN = pa.list_(pa.struct([("row", pa.int32()), ("role", pa.string())]))
WAYS = pa.list_(pa.struct([("entry", pa.int32()), ("audit", pa.string()), ("cost", pa.int64()), ("exit", pa.int32())]))
COUNTS = ("blank", "duplicate", "truncated", "illegal")
SOLVED = "part int, number long, audit string, cost long, plan array<struct<row:int,role:string>>, illegal long"


def cut_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fragments of sorted messages (conversation, role, text, code, digest), with the repair of whole conversations.

    The first and the last conversation may go on in other partitions, so they
    get the ways through their fragments instead, like those of several fragments.
    """
    part, number = TaskContext.get().partitionId(), 0
    held, begun, last = None, True, None
    for batch in chain(batches, [None]):
        rows = held
        if batch is not None:
            if not batch.num_rows:
                continue
            digests = batch.column(4).to_numpy(zero_copy_only=False)
            codes = batch.column(3).to_numpy(zero_copy_only=False).astype(np.uint8)
            seen = np.concatenate(([digests[0] == last], digests[1:] == digests[:-1]))
            codes = np.where(seen & (codes % 4 != BLANK), codes // 4 * 4 + DUPLICATE, codes)
            last = digests[-1]
            rows = pa.table([*batch.columns[:3], pa.array(codes, pa.uint8())], names=["conversation", "role", "text", "code"])
            rows = pa.concat_tables([held, rows]).combine_chunks() if held is not None else rows
        if rows is None:
            continue
        conversation, role, text, code = (c.combine_chunks() for c in rows.columns)
        sizes = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False), dtype=np.int64)
        ends = pc.run_end_encode(conversation).run_ends.to_numpy()
        bounds, whole, at = [0], [], 0
        for end in ends.tolist():
            while True:
                long = int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + FRAGMENT_BYTES, side="right"))
                stop = min(end, at + FRAGMENT_ROWS, max(at + 1, long))
                if stop == end:
                    break
                bounds.append(stop)
                whole.append(False)
                at, begun = stop, True
            if end < len(code) or batch is None:
                bounds.append(end)
                whole.append(not begun and end < len(code))
                at, begun = end, False
        held = rows.slice(at) if batch is not None else None
        if not whole:
            continue
        raw = code.to_numpy(zero_copy_only=False)
        signs = [raw[i:j].tobytes() for i, j in zip(bounds, bounds[1:])]
        repairs = [repair_whole(c) if w else (None, None) for c, w in zip(signs, whole)]
        plans = [messages_after(c, audit, START) if w else None for c, w, (_, audit) in zip(signs, whole, repairs)]
        ways = [
            None if w else [(entry, initials, cost, to) for entry, found in enumerate(ways_through(c)) for initials, cost, to in found]
            for c, w in zip(signs, whole)
        ]
        wrong = np.concatenate(([False], illegal_pairs(raw // 4)))
        wrong[bounds[:-1]] = False
        counted = [raw % 4 == BLANK, raw % 4 == DUPLICATE, raw % 4 == TRUNCATED, wrong]
        messages = pa.StructArray.from_arrays([role, text], ["role", "text"])
        yield pa.RecordBatch.from_arrays(
            [
                conversation.take(pa.array(bounds[:-1])),
                pa.array(np.full(len(whole), part, np.int32)),
                pa.array(np.arange(number, number + len(whole))),
                pa.array(whole),
                pa.array(signs, pa.binary()),
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), messages),
                pa.array([r[1] for r in repairs], pa.string()),
                pa.array([r[0] for r in repairs], pa.int64()),
                pa.array(plans, PLAN),
                pa.array(ways, WAYS),
                *[pa.array(np.add.reduceat(c[: bounds[-1]].astype(np.int64), bounds[:-1])) for c in counted],
            ],
            ["conversation", "part", "number", "whole", "codes", "messages", "audit", "cost", "plan", "ways", *COUNTS],
        )
        number += len(whole)


def join_fragments(fragments: pa.Table) -> pa.Table:
    """The cheapest repair of one conversation, fragment by fragment."""
    rows = fragments.sort_by([("part", "ascending"), ("number", "ascending")]).to_pylist()
    steps = [tuple(tuple((w["audit"], w["cost"], w["exit"]) for w in r["ways"] if w["entry"] == e) for e in range(4)) for r in rows]
    choice, state, before, out = cheapest([ranked(s) for s in steps])[1], START, None, []
    for i, (row, step) in enumerate(zip(rows, steps)):
        entry = state
        audit, cost, state = sorted(step[entry])[ord(choice[i]) - 65]
        if i == len(rows) - 1 and len(choice) > len(rows):
            audit, cost = audit + "I", cost + INSERT_COST
        codes = row["codes"]
        wrong = before is not None and bool(illegal_pairs(np.array([before, codes[0] // 4]))[0])
        before = codes[-1] // 4
        out.append((row["part"], row["number"], audit, cost, messages_after(codes, audit, entry), row["illegal"] + wrong))
    kinds = [pa.int32(), pa.int64(), pa.string(), pa.int64(), PLAN, pa.int64()]
    names = ["part", "number", "audit", "cost", "plan", "illegal"]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)


def message_codes(role: Column, text: Column, repeated: Column) -> Column:
    """4 times the role's state (0: no known role) plus the message's first fault."""
    initial = F.left(role, F.lit(1))
    state = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    # The last character that is no white space.
    ending = F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = F.when(ending == "", BLANK).when(repeated, DUPLICATE).when(~ending.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    return (state * 4 + fault).cast("int")


def repair_conversations(
    rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The cheapest repair of every conversation, one row per fragment of at most ``FRAGMENT_ROWS`` messages.

    Columns: ``conversation``, ``part`` and ``number`` (their order is that of the
    fragments), ``whole`` (the conversation has no other fragment), ``messages`` (role
    and text of what is left), ``audit`` and ``cost`` of the edits, and how many
    messages were ``blank``, ``duplicate`` or ``truncated`` and how many neighbours
    ``illegal``.  Costs and counts of a conversation's fragments add up.

    Messages are taken by turn, null turns first, equal turns by role and text.  A null
    role or text is read as empty; a role counts by its first letter, and one that
    starts with none of s, u and a can't be kept.  Rows with a null conversation form one
    of their own.  Other columns are ignored, and an empty table gives no rows.
    """
    rows = rows.select(
        F.col(conversation).alias("conversation"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
    )
    rows = rows.withColumn("digest", F.md5(F.to_json(F.struct("conversation", "role", "text"))))
    place = F.coalesce("turn", F.lit(-(1 << 63)))
    # Where equal messages stand at several turns; equal ones of one turn are met side by side.
    first = materialize(
        rows.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("last > first").select("digest", "first"),
        fresh_dir(rows.sparkSession, "repeated-messages"),
    )
    repeated = F.coalesce(place > F.col("first"), F.lit(False))
    coded = rows.join(first, "digest", "left").withColumn("code", message_codes(F.col("role"), F.col("text"), repeated))
    order = ["conversation", F.asc_nulls_first("turn"), "role", "text"]
    kind = rows.schema["conversation"].dataType.simpleString()
    schema = (
        f"conversation {kind}, part int, number long, whole boolean, codes binary, messages array<struct<role:string,text:string>>, "
        "audit string, cost long, plan array<struct<row:int,role:string>>, "
        "ways array<struct<entry:int,audit:string,cost:long,exit:int>>, " + ", ".join(f"{c} long" for c in COUNTS)
    )
    fragments = materialize(
        coded.repartitionByRange(*order).sortWithinPartitions(*order).select("conversation", "role", "text", "code", "digest").mapInArrow(cut_fragments, schema),
        fresh_dir(rows.sparkSession, "conversation-fragments"),
    )
    split = fragments.where("not whole").select("conversation", "part", "number", "codes", "ways", "illegal")
    joined = split.groupBy("conversation").applyInArrow(join_fragments, SOLVED)
    joined = joined.select("part", "number", *[F.col(c).alias(f"own_{c}") for c in ("audit", "cost", "plan", "illegal")])

    def left(message: Column) -> Column:
        old = F.get("messages", message["row"])
        return F.struct(F.coalesce(message["role"], old["role"]).alias("role"), F.coalesce(old["text"], F.lit("")).alias("text"))

    return fragments.join(joined, ["part", "number"], "left").select(
        "conversation", "part", "number", "whole",
        F.transform(F.coalesce("own_plan", "plan"), left).alias("messages"),
        *[F.coalesce(f"own_{c}", c).alias(c) for c in ("audit", "cost")],
        *COUNTS[:3], F.coalesce("own_illegal", "illegal").alias("illegal"),
    )


def hash_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's text, whose pieces (conversation, text) come in order; null adds nothing."""
    digest, owner, begun = None, None, False
    for batch in batches:
        done = []
        for conversation, text in zip(batch.column(0), batch.column(1).to_pylist()):
            if digest is None or not conversation.equals(owner):
                if digest is not None:
                    done.append((owner.as_py(), digest.hexdigest()))
                digest, owner, begun = hashlib.sha256(), conversation, False
            if text is not None:
                digest.update(("\n" * begun + text).encode("utf-8", "surrogatepass"))
                begun = True
        if done:
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], batch.schema.types[0]), pa.array([d[1] for d in done])], ["conversation", "sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([owner.as_py()], owner.type), pa.array([digest.hexdigest()])], ["conversation", "sha256"])


def repaired_digests(repaired: DataFrame) -> DataFrame:
    """``conversation`` and ``sha256`` of its ``role:text`` lines.

    A digest takes its text in order, so a long conversation's fragments stream through one task.
    """
    lines = F.transform("messages", lambda m: F.concat(m["role"], F.lit(":"), m["text"]))
    text = F.when(F.size("messages") > 0, F.array_join(lines, "\n"))
    whole = repaired.where("whole").select("conversation", F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256).alias("sha256"))
    kind = repaired.schema["conversation"].dataType.simpleString()
    split = repaired.where("not whole").select("conversation", "part", "number", text.alias("text")).repartition("conversation")
    split = split.sortWithinPartitions("conversation", "part", "number").select("conversation", "text")
    return whole.union(split.mapInArrow(hash_in_order, f"conversation {kind}, sha256 string"))
