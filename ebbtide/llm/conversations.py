"""Repair of conversations whose turns were lost, repeated, emptied, cut off or given a wrong role.

A good conversation has an optional system turn and then pairs of a user and an
assistant turn, or no turn at all. Turns are kept, given another role, deleted
or inserted so that this holds at the least cost. What the rest of a conversation
costs depends on its last turn kept so far, so the search runs backwards over
vectors with a cost per such state. All vectors that can arise, taken up to a
constant, are few (``VECTORS``).

A conversation of any length is searched in chunks at the same time. Each chunk
speculates on the vector it starts from: it follows all of them at once, and
after a few turns those left differ by a constant only. Where a conversation spans
several chunks, their true vectors are then stitched together, a fix-up pass
redoes the turns before which the vectors still differed, and the stitched costs
lead from the first turn to the last along the cheapest edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.streaming.workdir import work_dir

ROLES = {"u": "user", "a": "assistant"}
#: Costs of the edits Keep, Rerole, Delete and Insert, and of a truncated turn that stays.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: A turn is a number below 16: its role's place in ROLE_INITIALS times four, plus its fault's place here.
FAULTS = ("", "blank", "duplicate", "truncated")
ROLE_INITIALS = "sua?"

#: Stands for a missing turn number; such turns come first.
NO_NUMBER = -(2**63)

#: Where the next turn leads, by its role's initial: from the beginning, a system, a user and an assistant turn.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: A conversation may end before its first turn and after an assistant's.
COMPLETE = (0, 3)
#: The one role that can be inserted in each state.
INSERTED = ("u", "u", "a", "u")


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs per state if turns may be inserted first."""
    for _ in range(3):
        costs = [min(cost, INSERT + costs[NEXT[state][INSERTED[state]]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def _edits(turn: int, state: int, after: tuple[int, ...]) -> list[tuple[int, str, str, int]]:
    """What can be done with a turn: cost with all that follows, the edit, the new role if any, and the next state."""
    role, fault = ROLE_INITIALS[turn // 4], FAULTS[turn % 4]
    out = [(DELETE + after[state], "D", "", state)]
    if fault not in ("blank", "duplicate"):
        stays = TRUNCATED if fault == "truncated" else 0
        for wanted, then in NEXT[state].items():
            if wanted == role:
                out.append((KEEP + stays + after[then], "K", "", then))
            elif wanted in ROLES:
                out.append((REROLE + stays + after[then], "R", wanted, then))
    return out


def _before(turn: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The cost vector before a turn, up to a constant, from the one after it."""
    costs = _with_inserts([min(_edits(turn, state, after))[0] for state in range(4)])
    return tuple(cost - min(costs) for cost in costs)


def _vectors() -> list[tuple[int, ...]]:
    """All cost vectors that can arise; the first is that of a conversation's end."""
    found = [_with_inserts([0 if state in COMPLETE else 99 for state in range(4)])]
    for vector in found:
        found += dict.fromkeys(v for v in (_before(turn, vector) for turn in range(16)) if v not in found)
    return found


VECTORS = _vectors()
END = 0
#: For each turn, the vector before it by the vector after it, as a table for ``bytes.translate``.
STEPS = [bytes(VECTORS.index(_before(turn, v)) for v in VECTORS).ljust(256, b"\0") for turn in range(16)]


@lru_cache(None)
def _cheapest(turn: int, state: int, after: int) -> tuple[str, tuple[str, ...], int]:
    """The ASCII-least cheapest edits up to and including a turn, each one's new role, and the next state."""
    vector = VECTORS[after]
    edits, roles = "", []
    while True:
        costs = _with_inserts([min(_edits(turn, s, vector))[0] for s in range(4)])
        options = _edits(turn, state, vector)
        inserted = INSERTED[state]
        options.append((INSERT + costs[NEXT[state][inserted]], "I", inserted, NEXT[state][inserted]))
        least = min(options)[0]
        _, edit, role, state = min((o for o in options if o[0] == least), key=lambda o: o[1])
        edits, roles = edits + edit, [*roles, role]
        if edit != "I":
            return edits, tuple(roles), state


def _costs(turns: bytes, after: int, known: bytes = b"") -> bytes:
    """The vector after every turn of a chunk, given the one after its last.

    ``known`` are vectors of the chunk from another start. Where they meet the
    new ones, both differ by a constant only, and the rest is taken from them.
    """
    out = bytearray(len(turns))
    for i in range(len(turns) - 1, -1, -1):
        if known and known[i] == after:
            return known[: i + 1] + bytes(out[i + 1 :])
        out[i] = after
        after = STEPS[turns[i]][after]
    return bytes(out)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of conversations from sorted turns; each lies in one batch, so its size is bounded.

    ``place`` orders chunks, ``before`` names the vector before the chunk for
    each vector after it, and ``costs`` holds those inside it if it ends the conversation.
    """
    place = TaskContext.get().partitionId() << 40
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, codes = batch.column("conv_id").to_numpy(), batch.column("code").to_numpy().astype(np.uint8)
        cut = np.concatenate(([0], np.flatnonzero(ids[1:] != ids[:-1]) + 1, [len(ids)]))
        turns = [codes[i:j].tobytes() for i, j in zip(cut[:-1], cut[1:], strict=True)]
        before = []
        for chunk in turns:
            vectors = bytes(range(len(VECTORS)))
            for turn in reversed(chunk):
                vectors = vectors.translate(STEPS[turn])
            before.append(vectors)
        lists = [pa.ListArray.from_arrays(pa.array(cut, pa.int32()), batch.column(c)) for c in ("turn", "key", "copies")]
        places = np.arange(len(turns)) + place
        place += len(turns)
        columns = [pa.array(ids[cut[:-1]]), pa.array(places), pa.array(turns), pa.array([_costs(t, END) for t in turns]), pa.array(before), *lists]
        yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "place", "codes", "costs", "before", "turns", "keys", "copies"])


def _stitch_costs(chunks: pd.DataFrame) -> pd.DataFrame:
    """The true vector after each chunk of one conversation, from its last chunk to its first."""
    chunks = chunks.sort_values("place", ascending=False)
    after, out = END, []
    for before in chunks["before"]:
        out.append(after)
        after = before[after]
    return chunks[["conv_id", "place"]].assign(after=out)


def _exits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fix up the costs inside chunks whose true vector is known, and follow them from every state."""
    for batch in batches:
        costs, exits = [], []
        for turns, known, after in zip(*(batch.column(c).to_pylist() for c in ("codes", "costs", "after")), strict=True):
            costs.append(_costs(turns, after, known))
            states = [0, 1, 2, 3]
            for turn, vector in zip(turns, costs[-1], strict=True):
                states = [_cheapest(turn, state, vector)[2] for state in states]
            exits.append(bytes(states))
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("place"), pa.array(costs), pa.array(exits)], names=["conv_id", "place", "fixed", "exits"])


def _stitch_states(chunks: pd.DataFrame) -> pd.DataFrame:
    """The state before each chunk of one conversation, from its first chunk to its last."""
    chunks = chunks.sort_values("place")
    state, out = 0, []
    for exits in chunks["exits"]:
        out.append(state)
        state = exits[state]
    return chunks[["conv_id", "place", "fixed"]].assign(state=out, last=chunks["place"] == chunks["place"].max())


TRACED = (
    "conv_id bigint, place bigint, audit string, cost bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
    "first_role int, last_role int, repaired array<struct<turn:bigint,key:bigint,role:string>>"
)
_LEGAL = np.zeros((4, 4), bool)
for _first, _second in ("su", "ua", "au"):
    _LEGAL[ROLE_INITIALS.index(_first), ROLE_INITIALS.index(_second)] = True


def _traced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each chunk's edits and what they leave, with its faults counted."""
    kinds = pa.list_(pa.struct([("turn", pa.int64()), ("key", pa.int64()), ("role", pa.string())]))
    price = {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            codes, state, audit, repaired, stay = row["codes"], row["state"], [], [], 0
            for turn, vector, at, key, copies in zip(codes, row["costs"], row["turns"], row["keys"], row["copies"], strict=True):
                edits, roles, state = _cheapest(turn, state, vector)
                # Further copies of a turn are duplicates, so they go.
                audit.append(edits + "D" * (copies - 1))
                stay += edits[-1] != "D" and FAULTS[turn % 4] == "truncated"
                for edit, role in zip(edits, roles, strict=True):
                    if edit != "D":
                        repaired.append({"turn": at, "key": None if edit == "I" else key, "role": ROLES.get(role)})
            while row["last"] and state not in COMPLETE:
                audit.append("I")
                repaired.append({"turn": None, "key": None, "role": ROLES[INSERTED[state]]})
                state = NEXT[state][INSERTED[state]]
            done = "".join(audit)
            turns, copies = np.frombuffer(codes, np.uint8), np.array(row["copies"])
            roles, faults = turns // 4, turns % 4
            more = int(copies.sum()) - len(copies)
            blank, duplicate = int(copies[faults == 1].sum()), int(copies[faults == 2].sum()) + int((copies - 1)[(faults == 0) | (faults == 3)].sum())
            illegal = more + int((~_LEGAL[roles[:-1], roles[1:]]).sum())
            cost = sum(done.count(edit) * each for edit, each in price.items()) + TRUNCATED * int(stay)
            rows.append((row["conv_id"], row["place"], done, cost, blank, duplicate, int((faults == 3).sum()), illegal, int(roles[0]), int(roles[-1]), repaired))
        types = [pa.int64(), pa.int64(), pa.string(), *[pa.int64()] * 5, pa.int32(), pa.int32(), kinds]
        names = [part.split()[0] for part in TRACED.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(column, t) for column, t in zip(zip(*rows, strict=True) if rows else [[]] * len(types), types, strict=True)], names=names)


class Repair(NamedTuple):
    """Repaired conversations: what was done to each, and the turns that they have now."""

    audits: DataFrame
    turns: DataFrame


def repair(turns: DataFrame, folder: str | None = None) -> Repair:
    """Repair conversations given as turns (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are taken in the order of ``turn``, nulls first; those that share a number
    come in a fixed order of their own. A null role or text counts as one space.
    Turns without a ``conv_id`` belong to no conversation and are left out.

    A turn is blank if its text has only ASCII blanks, else a duplicate if an earlier
    one has the same role and text, else truncated if it doesn't end in ``.``, ``!`` or
    ``?``. Blank turns and duplicates have to go.

    ``audits`` has per conversation ``gaps`` in its turn numbers, the number of each
    fault, ``illegal`` neighbours, the ``cost`` of the repair and its ``audit``, the
    initials of all edits; of equally cheap ones it is the first in ASCII order.
    ``turns`` has ``conv_id``, ``place`` and ``step`` (which order them), ``role`` and ``text``.
    """
    spark = turns.sparkSession
    folder = folder or work_dir(spark, "conversations")
    value = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    # Turns without a number get the lowest one, so that joins on it need no special case.
    number = F.coalesce(F.col("turn").cast("bigint"), F.lit(NO_NUMBER)).alias("turn")
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id"), number, value("role"), value("text"))
    rows = rows.withColumn("key", F.xxhash64("role", "text"))
    said = F.rtrim(F.translate("text", "\t\n\x0b\f\r", "     "))
    fault = F.when(said == "", 1).when(F.substring(said, -1, 1).isin(".", "!", "?"), 0).otherwise(3)
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 4).when(initial == "a", 8).otherwise(12)
    narrow = rows.groupBy("conv_id", "turn", "key").agg(F.count("*").alias("copies"), F.first(role + fault).alias("code"))

    # The first turn of each role and text stays; it is found by its number too, so no busy text meets all its copies.
    first = narrow.groupBy("conv_id", "key").agg(F.min("turn").alias("turn")).withColumn("is_first", F.lit(True))
    again = F.col("is_first").isNull() & (F.col("code") % 4 != 1)
    coded = narrow.join(first, ["conv_id", "turn", "key"], "left").withColumn("code", F.when(again, F.col("code") - F.col("code") % 4 + 2).otherwise(F.col("code")).cast("int"))
    ordered = coded.select("conv_id", "turn", "key", "copies", "code").repartitionByRange("conv_id", "turn", "key").sortWithinPartitions("conv_id", "turn", "key")
    ordered.mapInArrow(
        _chunks, "conv_id bigint, place bigint, codes binary, costs binary, before binary, turns array<bigint>, keys array<bigint>, copies array<bigint>"
    ).write.parquet(f"{folder}/chunks")
    chunks = spark.read.parquet(f"{folder}/chunks")

    # Only conversations in several chunks need stitching.
    many = chunks.groupBy("conv_id").agg(F.count("*").alias("n")).where("n > 1").select("conv_id")
    chunks.select("conv_id", "place", "before").join(many, "conv_id", "left_semi").groupBy("conv_id").applyInPandas(_stitch_costs, "conv_id bigint, place bigint, after int").write.parquet(f"{folder}/after")
    after = spark.read.parquet(f"{folder}/after")
    fixed = chunks.select("conv_id", "place", "codes", "costs").join(after, ["conv_id", "place"]).select("conv_id", "place", "codes", "costs", "after")
    states = fixed.mapInArrow(_exits, "conv_id bigint, place bigint, fixed binary, exits binary").groupBy("conv_id").applyInPandas(_stitch_states, "conv_id bigint, place bigint, fixed binary, state int, last boolean")
    placed = chunks.join(states, ["conv_id", "place"], "left").select(
        "conv_id", "place", "codes", F.coalesce("fixed", "costs").alias("costs"), F.coalesce("state", F.lit(0)).alias("state"), F.coalesce("last", F.lit(True)).alias("last"), "turns", "keys", "copies"
    )
    placed.mapInArrow(_traced, TRACED).write.parquet(f"{folder}/traced")
    traced = spark.read.parquet(f"{folder}/traced")

    parts = F.array_sort(F.collect_list(F.struct("place", "audit", "first_role", "last_role")))
    totals = traced.groupBy("conv_id").agg(parts.alias("parts"), *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")))
    # Neighbours in different chunks are compared here.
    legal = F.array(*(F.lit(10 * ROLE_INITIALS.index(a) + ROLE_INITIALS.index(b)) for a, b in ("su", "ua", "au")))
    seams = F.expr("transform(slice(parts, 2, size(parts)), (p, i) -> 10 * parts[i].last_role + p.first_role)")
    illegal = F.col("illegal") + F.size(F.filter(seams, lambda pair: ~F.array_contains(legal, pair)))
    turn = F.nullif(F.col("turn"), F.lit(NO_NUMBER))
    numbers = rows.groupBy("conv_id").agg(F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0)).alias("gaps"))
    audits = totals.join(numbers, "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", illegal.alias("illegal"), "cost", F.array_join(F.transform("parts", lambda p: p["audit"]), "").alias("audit")
    )

    kept = traced.select("conv_id", "place", F.posexplode("repaired").alias("step", "kept")).select("conv_id", "place", "step", F.col("kept.turn").alias("turn"), F.col("kept.key").alias("key"), F.col("kept.role").alias("new_role"))
    texts = rows.dropDuplicates(["conv_id", "turn", "key"])
    repaired = kept.join(texts, ["conv_id", "turn", "key"], "left").select("conv_id", "place", "step", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return Repair(audits, repaired)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each conversation from its sorted turns, fed one by one."""
    current, digest = None, hashlib.sha256()
    for batch in batches:
        ids, done = [], []
        for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
            if conv != current:
                if current is not None:
                    ids.append(current)
                    done.append(digest.hexdigest())
                current, digest = conv, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(done, pa.string())], names=["conv_id", "sha256"])
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], names=["conv_id", "sha256"])


def digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of every conversation's ``role:text`` lines, in lower-case hex.

    A digest reads its text in order, so one task reads all turns of a
    conversation; it holds one batch of them at a time.
    """
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return ordered.select("conv_id", "role", "text").mapInArrow(_hashed, "conv_id bigint, sha256 string")
