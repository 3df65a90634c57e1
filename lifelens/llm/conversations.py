"""Structure repair of conversations by block tables (the Four Russians' method).

A well-formed conversation is an optional system turn, then user and assistant turns in turn, at least
one pair. Every row is kept, given another role or deleted, and empty turns may be put in; each edit
has a cost, and the cheapest edits win, the first in alphabetical order among equals.

What the rest of a conversation will cost depends on its rows only through four numbers, one per state
of the grammar, and their differences are bounded: some dozens of cost vectors are all there is. So a
table gives, for every block of four rows and every vector behind it, the vector before it. A
conversation is passed from its end by one lookup per block. Then the edits are read off from its
start; a block's inner vectors are expanded only there, so ties are settled on exact costs.

Long conversations are cut into segments of bounded length. A segment is a function from the vector
behind it to the one before it, and from the state it is entered in to the state it is left in. Only
these small tables are chained along a conversation; no task needs all its rows.
"""
from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifelens.llm.frames import stored

SEGMENT = 1 << 15  # rows
BLOCK = 4
FIRST_LETTER = ord("A")  # a row is written as one letter: its role (system, user, assistant, other) times 4 plus its fault
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
# States of the grammar: nothing yet, after the system turn, after a user turn, after an assistant turn.
KEPT = {(0, 0): 1, (0, 1): 2, (1, 1): 2, (2, 2): 3, (3, 1): 2}  # (state, role) to state
OTHERWISE = (2, 2, 3, 2)  # state after the only turn that may be put in, or be the new role
ADDED = ("", "", "user", "assistant")  # what that turn is, by the state after it
LAST = (0, 4, 2, 0)  # costs of ending in each state


def costs_before(row: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Cheapest cost of a row and all that follows, for each state before it."""
    role, fault = divmod(row, 4)
    out = [3 + c for c in after]
    if fault <= TRUNCATED:
        for q in range(4):
            out[q] = min(out[q], 2 + fault + after[OTHERWISE[q]], fault + after[KEPT[q, role]] if (q, role) in KEPT else 99 + out[q])
    for _ in range(3):
        out = [min(c, 2 + out[OTHERWISE[q]]) for q, c in enumerate(out)]
    return tuple(out)


@lru_cache(1)
def tables() -> tuple[list[tuple[int, ...]], np.ndarray]:
    """All cost vectors less their minimum, that of the end first, and the number of the vector before
    each block, by the vector behind it and the block's number. The 17th row of the alphabet is no row."""
    vectors, number, single = [LAST], {LAST: 0}, []
    for v in vectors:  # grows while it is read
        single.append([])
        for row in range(16):
            new = costs_before(row, v)
            new = tuple(c - min(new) for c in new)
            if new not in number:
                number[new] = len(vectors)
                vectors.append(new)
            single[-1].append(number[new])
    one = np.c_[np.array(single), np.arange(len(vectors))]
    many = np.arange(len(vectors))[:, None]
    for _ in range(BLOCK):
        many = one[many].transpose(0, 2, 1).reshape(len(vectors), -1)
    return vectors, many.astype(np.uint8)


def blocks(rows: str) -> np.ndarray:
    """Numbers of a segment's blocks; missing rows of the first one are no rows."""
    letters = np.frombuffer(rows.encode(), np.uint8).astype(np.int64) - FIRST_LETTER
    return np.r_[np.full(-len(letters) % BLOCK, 16), letters].reshape(-1, BLOCK) @ 17 ** np.arange(BLOCK - 1, -1, -1)


@lru_cache(1 << 16)
def block_edits(block: int, behind: int, state: int) -> tuple[str, int]:
    """Edits of a block's rows, given the vector behind it and the state it is met in, and the state after them."""
    rows = [r for r in (block // 17**i % 17 for i in range(BLOCK - 1, -1, -1)) if r < 16]
    costs = [tables()[0][behind]]
    for r in reversed(rows):
        costs.append(costs_before(r, costs[-1]))
    out = ""
    for r in rows:
        now, after = costs.pop(), costs[-1]
        role, fault = divmod(r, 4)
        while True:
            if now[state] == 3 + after[state]:
                out += "D"
            elif now[state] == 2 + now[OTHERWISE[state]]:
                out, state = out + "I", OTHERWISE[state]
                continue
            elif (state, role) in KEPT and now[state] == fault + after[KEPT[state, role]]:
                out, state = out + "K", KEPT[state, role]
            else:
                out, state = out + "R", OTHERWISE[state]
            break
    return out, state


def segment_edits(rows: str, behind: int, state: int, last: bool) -> tuple[str, int]:
    """Edits of a segment, and the state after it."""
    numbers, table = blocks(rows).tolist(), tables()[1]
    ahead = [behind]
    for b in reversed(numbers):
        ahead.append(int(table[ahead[-1], b]))
    out = []
    for b, v in zip(numbers, reversed(ahead[:-1])):
        edits, state = block_edits(b, v, state)
        out.append(edits)
    return "".join(out) + "I" * (LAST[state] // 2 if last else 0), state


def vectors_before(segment: dict) -> list[int]:
    """The vector before a segment for each vector behind it."""
    vectors, table = tables()
    now = np.arange(len(vectors))
    for b in blocks(segment["rows"])[::-1]:
        now = table[now, b]
    return now.tolist()


def states_after(segment: dict) -> list[int]:
    """The state after a segment for each state it is entered in; a first segment is only entered in state 0."""
    return [segment_edits(segment["rows"], segment["behind"], q, False)[1] for q in range(1 if segment["first"] else 4)]


def followed(segments: DataFrame, name: str, table_of: Callable[[dict], list[int]], backwards: bool) -> DataFrame:
    """segments plus the value `name` with which each is met when tables are followed along its conversation from 0."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("table", pa.array([table_of(s) for s in batch.to_pylist()], pa.list_(pa.int32())))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, now = object(), 0
        for batch in batches:
            met = []
            for c, table in zip(batch.column("conv_id").to_pylist(), batch.column("table").to_pylist()):
                if c != conversation:
                    conversation, now = c, 0
                met.append(now)
                now = table[now]
            yield batch.drop_columns(["table"]).append_column(name, pa.array(met, pa.int32()))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in segments.schema)
    tabled = segments.mapInArrow(reduce, f"{schema}, table array<int>")
    order = F.desc("segment") if backwards else F.asc("segment")
    return tabled.repartition("conv_id").sortWithinPartitions("conv_id", order).mapInArrow(follow, f"{schema}, {name} int")


def row_fault(text: Column) -> Column:
    """Blank, truncated (the last character that isn't white space ends no sentence) or sound."""
    blank = ~F.coalesce(text.rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    return F.when(blank, BLANK).when(text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), SOUND).otherwise(TRUNCATED)


def in_order(turns: DataFrame) -> DataFrame:
    """turns plus `at`, which numbers all rows in the order of conversations and turns; a conversation's rows
    have neighbouring numbers, except where a new task begins."""
    opening = F.substring("text", 1, 40)  # splits many rows of one turn without sending whole texts as range bounds
    ranged = turns.repartitionByRange("conv_id", "turn", "role", opening).sortWithinPartitions("conv_id", "turn", "role", "text")
    return ranged.withColumn("at", F.monotonically_increasing_id())


def segments_of(turns: DataFrame, length: int) -> DataFrame:
    """(conv_id, segment, start, rows, before, first, last): the rows of each segment as letters, and the letter before them."""
    alike = [F.xxhash64("role", "text").alias("h"), F.xxhash64("text", F.lit(1), "role").alias("h2")]
    new = turns.groupBy("conv_id", *alike).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    known = turns.select("at", "conv_id", role.alias("role"), row_fault(F.col("text")).alias("fault")).join(new, "at", "left")
    fault = F.when((F.col("fault") != BLANK) & F.col("new").isNull(), DUPLICATE).otherwise(F.col("fault"))
    letters = F.sort_array(F.collect_list(F.struct("at", F.char(FIRST_LETTER + 4 * F.col("role") + fault).alias("letter"))))
    rows = F.array_join(F.transform(letters, lambda r: r["letter"]), "")
    cut = known.groupBy("conv_id", F.floor(F.col("at") / length).alias("segment")).agg(F.min("at").alias("start"), rows.alias("rows"))
    along = Window.partitionBy("conv_id").orderBy("segment")
    before = F.lag(F.right("rows", F.lit(1))).over(along)
    return cut.select("*", before.alias("before"), before.isNull().alias("first"), F.lead("segment").over(along).isNull().alias("last"))


def outcome(segment: dict) -> tuple[str, int, list[dict]]:
    """Edits of a segment, their cost and the turns they leave: at and step give their order, role only if it is new."""
    state, at, step, turns = segment["entry"], segment["start"], 0, []
    edits = segment_edits(segment["rows"], segment["behind"], state, segment["last"])[0]
    cost = 3 * edits.count("D") + 2 * edits.count("I") + 2 * edits.count("R")
    letters = segment["rows"].encode()
    for e in edits:
        role, fault = divmod(letters[at - segment["start"]] - FIRST_LETTER, 4) if e != "I" else (0, 0)
        if e != "D":
            state = KEPT[state, role] if e == "K" else OTHERWISE[state]
            turns.append({"at": at, "step": step, "role": None if e == "K" else ADDED[state], "added": e == "I"})
            cost += fault
        at, step = (at, step + 1) if e == "I" else (at + 1, 0)
    return edits, cost, turns


TURNS = pa.list_(pa.struct([("at", pa.int64()), ("step", pa.int32()), ("role", pa.string()), ("added", pa.bool_())]))


def repair_conversations(turns: DataFrame, length: int = SEGMENT) -> tuple[DataFrame, DataFrame]:
    """A report on each conversation, and the repaired turns, of turns (conv_id, turn, role, text).

    Rows are taken by turn, a null turn first; rows of one turn by role and text. A row's first fault
    counts: blank (no text but white space, or null), duplicate (role and text seen earlier in the
    conversation), truncated (the last character ends no sentence). A role counts by its first letter.
    Keeping a row costs 0, renaming its role to user or assistant 2, deleting it 3, putting in an empty
    turn 2; a truncated row that stays costs 1 more. Blank and duplicate rows must go. Rows without a
    conversation are one conversation. Other columns are ignored.

    The report has conv_id, gaps (missing numbers between the first and last turn), blank, duplicate,
    truncated, illegal (neighbours that may not follow each other), cost and audit (one letter per edit:
    Delete, Insert, Keep, Rerole). The turns have conv_id, at and step (their order), turn, role and
    text; turn is null for those put in. `length` is the most rows that one segment holds.
    """
    ordered = stored(in_order(turns.select("conv_id", "turn", "role", "text")), "turns")
    cut = stored(segments_of(ordered, length), "segments")
    met = followed(followed(cut, "behind", vectors_before, True), "entry", states_after, False)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edits, costs, left = zip(*map(outcome, batch.to_pylist())) if batch.num_rows else ((), (), ())
            new = [pa.array(edits, pa.string()), pa.array(costs, pa.int64()), pa.array(left, TURNS)]
            yield pa.RecordBatch.from_arrays([*batch.select(["conv_id", "segment", "rows", "before"]).columns, *new], names=["conv_id", "segment", "rows", "before", "edits", "cost", "turns"])

    kind = cut.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, segment long, rows string, before string, edits string, cost long, turns array<struct<at:long,step:int,role:string,added:boolean>>"
    edited = stored(met.mapInArrow(edit, schema), "edits")

    faulty = lambda fault: F.sum(F.regexp_count("rows", F.lit("[" + "".join(chr(FIRST_LETTER + 4 * r + fault) for r in range(4)) + "]"))).cast("long")
    roles = F.translate(F.concat(F.coalesce("before", F.lit("")), "rows"), "ABCDEFGHIJKLMNOP", "ssssuuuuaaaaoooo")
    illegal = F.length(roles) - 1 - F.regexp_count(roles, F.lit("(?=su|ua|au)"))
    audit = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("segment", "edits"))), lambda s: s["edits"]), "")
    report = edited.groupBy("conv_id").agg(
        faulty(BLANK).alias("blank"), faulty(DUPLICATE).alias("duplicate"), faulty(TRUNCATED).alias("truncated"),
        F.sum(illegal).cast("long").alias("illegal"), F.sum("cost").alias("cost"), audit.alias("audit"),
    )
    missing = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    gaps = ordered.groupBy(F.col("conv_id").alias("of")).agg(missing.alias("gaps"))
    report = report.join(gaps, F.col("conv_id").eqNullSafe(F.col("of"))).select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    left = edited.select("conv_id", F.explode("turns").alias("t")).select("conv_id", "t.*")
    kept = left.where("NOT added").withColumnRenamed("role", "new").join(ordered.drop("conv_id"), "at")
    kept = kept.select("conv_id", "at", "step", "turn", F.coalesce("new", "role").alias("role"), "text")
    added = left.where("added").select("conv_id", "at", "step", F.lit(None).cast(ordered.schema["turn"].dataType).alias("turn"), "role", F.lit("").alias("text"))
    return report, kept.unionByName(added)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of the repaired turns, written as role:text and joined by a line feed.

    The digest of a text needs its bytes in order, so one task reads a conversation, row by row.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, sha = None, None
        for batch in batches:
            done = []
            for c, role, text in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "role", "text"))):
                if sha is None or c != conversation:
                    if sha:
                        done.append((conversation, sha.hexdigest()))
                    conversation, sha, between = c, hashlib.sha256(), ""
                sha.update(f"{between}{role}:{text}".encode())
                between = "\n"
            yield rows(done, batch)
        if sha:
            yield rows([(conversation, sha.hexdigest())], batch)

    def rows(done: list[tuple], like: pa.RecordBatch) -> pa.RecordBatch:
        ids, hashes = zip(*done) if done else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(ids, like.schema.field("conv_id").type), pa.array(hashes, pa.string())], names=["conv_id", "sha256"])

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "at", "step").select("conv_id", "role", "text")
    return ordered.mapInArrow(digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")
