"""Repair of the turn structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn. Turns can
be kept, get another role, be deleted, or be inserted without text. The cheapest edits are found for each conversation by
depth-first branch and bound, over one letter for each turn; the texts stay in the tables.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logstream.llm import tables

WHITE_SPACE = " \t\n\x0b\x0c\r"
ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: Which roles may follow the last turn so far; nothing stands before the first.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
#: Costs of the edits. A truncated turn that isn't deleted costs more.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: What a letter of a conversation says, next to the initials of sound turns; capitals are truncated turns.
UNUSABLE, OTHER_ROLE, OTHER_ROLE_TRUNCATED = "x", "o", "O"


def _uses(turn: str, last: str) -> list[tuple[str, int, str]]:
    """(edit, cost, last role afterwards) of all that can be done with a turn, edits in ASCII order."""
    edits = [("D", DELETE, last)]
    if turn != UNUSABLE:
        more = TRUNCATED if turn.isupper() else 0
        role = turn.lower()
        if role in FOLLOWING[last]:
            edits.append(("K", more, role))
        edits += [("R", REROLE + more, other) for other in FOLLOWING[last] if other not in ("s", role)]
    return edits


USES = {(turn, last): _uses(turn, last) for turn in "suaoSUAOx" for last in FOLLOWING}
#: The role of a turn inserted after each role.
INSERTED = {last: roles[-1] for last, roles in FOLLOWING.items()}


def lower_bounds(turns: str) -> list[dict[str, int]]:
    """The least cost of using up the turns from each place on, by the last role before it.

    It is a bound and no more, as the conversation may then lack an answer.
    """
    bounds = [dict.fromkeys(FOLLOWING, 0)]
    for turn in reversed(turns):
        rest = {last: min(cost + bounds[-1][after] for _, cost, after in USES[turn, last]) for last in FOLLOWING}
        for _ in range(2):
            rest = {last: min(rest[last], INSERT + rest[INSERTED[last]]) for last in FOLLOWING}
        bounds.append(rest)
    return bounds[::-1]


def cheapest_edits(turns: str) -> tuple[int, str]:
    """The least cost of a repair, and its edits: Delete, Insert, Keep and Rerole, by their initials.

    Edits are tried in ASCII order, so of equally cheap repairs the first in that order is found first. A branch ends where
    its lower bound reaches the best repair so far, or where an earlier branch came to the same turn and role at no higher
    cost. Two more turns complete any conversation, which limits the cost from the start.
    """
    bounds = lower_bounds(turns)
    best_cost, best = bounds[0][""] + 2 * INSERT + 1, None
    reached = [dict.fromkeys(FOLLOWING, best_cost) for _ in bounds]
    edits, branches = [], [(0, "", 0, 0, "")]
    while branches:
        at, last, cost, depth, edit = branches.pop()
        if cost + bounds[at][last] >= best_cost or cost >= reached[at][last]:
            continue
        reached[at][last] = cost
        if depth:
            edits[depth - 1:] = [edit]
        if at == len(turns) and last in COMPLETE:
            best_cost, best = cost, "".join(edits)
            continue
        following = [(at, INSERTED[last], cost + INSERT, depth + 1, "I")]
        if at < len(turns):
            used = [(at + 1, after, cost + more, depth + 1, name) for name, more, after in USES[turns[at], last]]
            following = used[:1] + following + used[1:]
        branches += reversed(following)
    return best_cost, best


def edited_turns(turns: str, edits: str) -> Iterator[tuple[int | None, str | None]]:
    """(place in the conversation, new role) of each turn after the edits; None for an inserted turn and a kept role."""
    at, last = 0, ""
    for edit in edits:
        if edit == "I":
            last = INSERTED[last]
            yield None, ROLES[last]
            continue
        if edit == "K":
            last = turns[at].lower()
            yield at, None
        elif edit == "R":
            last = INSERTED[last]
            yield at, ROLES[last]
        at += 1


def with_faults(turns: DataFrame) -> DataFrame:
    """(conv_id, at, turn, role, text, fault) of every row, ``at`` being its place in the conversation from 0.

    Rows follow each other by turn, nulls first, then by role and text. ``fault`` is the first that applies of ``blank`` (no
    text but white space), ``duplicate`` (the same role and text came earlier) and ``truncated`` (no end mark), or null. A null
    role or text counts as a space. Rows without conv_id make up one conversation.
    """
    def filled(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(" ")).alias(name)

    # Dealt out once; both orders below are made within a conversation.
    rows = turns.select("conv_id", "turn", filled("role"), filled("text")).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "nth")
    said = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = F.when(said == "", "blank").when(F.col("nth") > 1, "duplicate").when(
        ~F.substring(said, -1, 1).isin(".", "!", "?"), "truncated")
    return rows.withColumn("nth", F.row_number().over(same)).select(
        "conv_id", (F.row_number().over(in_order) - 1).alias("at"), "turn", "role", "text", fault.alias("fault"))


def repairs(rows: DataFrame) -> DataFrame:
    """For each conversation of ``with_faults``, its numbers of faults and its cheapest repair.

    gaps: turn numbers missing between the first and the last. blank, duplicate, truncated: rows with that fault. illegal:
    neighbouring rows whose roles may not follow each other. cost and audit: the least cost and the initials of the edits.
    edits: (at, role) of the turns after the repair, as in ``edited_turns``. One task holds a letter and some numbers for each
    turn of a conversation, never its texts.
    """
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin(*ROLES), initial).otherwise(OTHER_ROLE)
    letter = F.when(F.col("fault").isin("blank", "duplicate"), UNUSABLE).when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    in_order = Window.partitionBy("conv_id").orderBy("at")
    pair = F.concat(F.lag(initial).over(in_order), initial)
    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(in_order))
    marked = rows.select("conv_id", "at", "turn", "fault", letter.alias("letter"), (~pair.isin("su", "ua", "au")).alias("illegal"),
                         new_turn.alias("new_turn"))
    found = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "letter"))), lambda x: x["letter"]), "").alias("turns"))

    names = [*found.columns[:-1], "cost", "audit", "edits"]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edit_type = pa.list_(pa.struct([("at", pa.int32()), ("role", pa.string())]))
        for batch in batches:
            letters = batch.column(batch.num_columns - 1).to_pylist()
            best = [cheapest_edits(turns) for turns in letters]
            edits = [[{"at": at, "role": role} for at, role in edited_turns(turns, audit)] for turns, (_, audit) in zip(letters, best)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([cost for cost, _ in best], pa.int64()), pa.array([audit for _, audit in best], pa.string()),
                 pa.array(edits, edit_type)], names)

    schema = found.drop("turns").select("*", F.lit(0).cast("long").alias("cost"), F.lit("").alias("audit"), F.array(F.struct(
        F.lit(None).cast("int").alias("at"), F.lit(None).cast("string").alias("role"))).alias("edits")).schema
    return found.mapInArrow(repair, schema)


def repaired(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns (conv_id, turn, role, text), numbered from 0, and the report of ``repairs`` without the edits.

    ``turns`` has conv_id, turn, role and text; other columns are not read. A conversation that is best deleted has no
    turns left, and an empty table gives two empty ones.
    """
    rows = tables.written(with_faults(turns), "conversation-turns")
    report = tables.written(repairs(rows), "conversation-repairs")
    edits = report.select(F.col("conv_id").alias("_conv"), F.posexplode("edits").alias("new_turn", "edit"))
    kept = edits.where("edit.at is not null").join(
        rows.select("conv_id", "at", "role", "text"),
        F.col("_conv").eqNullSafe(F.col("conv_id")) & (F.col("edit.at") == F.col("at")))
    added = edits.where("edit.at is null").select("_conv", "new_turn", "edit.role", F.lit("").alias("text"))
    result = kept.select("_conv", "new_turn", F.coalesce("edit.role", "role").alias("role"), "text").unionByName(added)
    return result.withColumnsRenamed({"_conv": "conv_id", "new_turn": "turn"}), report.drop("edits")


def digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of the ``role:text`` lines of each conversation in the order of ``turn``.

    Turns are hashed as they come, so a long conversation takes no more memory than a short one.
    """
    ordered = turns.select("conv_id", "turn", F.concat_ws(":", "role", "text").cast("binary").alias("line")).repartition(
        "conv_id").sortWithinPartitions("conv_id", "turn")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            ids, found = batch.column(0), []
            for conv_id, line in zip(ids.to_pylist(), batch.column(2)):
                if current and current[0] == conv_id:
                    current[1].update(b"\n")
                else:
                    found += [current] if current else []
                    current = conv_id, hashlib.sha256()
                current[1].update(line.as_buffer())
            yield _digest_rows(found, ids.type)
        if current:
            yield _digest_rows([current], ids.type)

    def _digest_rows(found: list, id_type: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([conv_id for conv_id, _ in found], id_type), pa.array([x.hexdigest() for _, x in found], pa.string())],
            ["conv_id", "sha256"])

    return ordered.mapInArrow(digest, turns.select("conv_id", F.lit("").alias("sha256")).schema)
