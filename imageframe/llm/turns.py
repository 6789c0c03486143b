"""Repair of conversations whose turns are missing, repeated, empty, cut short or of the wrong role.

A sound conversation has an optional system turn and then user and assistant
turns in alternation.  The repair is the cheapest list of edits (keep, give
another role, delete, insert) that leads to one, and the first in ASCII order
among equally cheap lists.

The cheapest cost from each row and grammar state to the end comes from a
backward pass, the edits from a forward pass.  Costs are stored only at
checkpoints, about the square root of a conversation's length apart.  Each
block between checkpoints is worked on by itself, so one conversation may
spread over the cluster, and its inner costs are computed anew when the edits
are written out.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from imageframe.llm.storage import sized, store
from imageframe.operators.ranking import group_scan
from imageframe.session import ship_package

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Conversations up to this length are one block.
LEAST_BLOCK = 64
SPACES = " \t\n\v\f\r"

# States: nothing yet, after a system, a user and an assistant turn. The next one for each role's initial:
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
# The role that may be inserted or given in each state.
_ROLE = ("user", "user", "assistant", "user")
_NEVER = 1 << 40


def _inserted(costs: list[int]) -> tuple[int, ...]:
    """Costs when turns may be inserted first."""
    user = min(costs[2], costs[3] + INSERT)
    return (min(costs[0], user + INSERT), min(costs[1], user + INSERT), user, min(costs[3], user + INSERT))


def _choices(code: str, state: int, after: tuple[int, ...]):
    """Edits of one row in ASCII order: initial, cost to the end, next state."""
    if code == "$":  # the end of the conversation
        yield "", 0 if state in (0, 3) else _NEVER, state
        return
    yield "D", DELETE + after[state], state
    if code != "x":
        extra = TRUNCATED if code.isupper() else 0
        kept = _NEXT[state].get(code.lower())
        if kept is not None:
            yield "K", extra + after[kept], kept
        given = _NEXT[state][_ROLE[state][0]]
        yield "R", extra + REROLE + after[given], given


def _costs(codes: str, end: tuple[int, ...]) -> list[tuple[int, ...]]:
    """Cost to the end from each row of a block and each state, given those at the block's end."""
    found = [tuple(end)]
    for code in reversed(codes):
        found.append(_inserted([min(cost for _, cost, _ in _choices(code, state, found[-1])) for state in range(4)]))
    return found[::-1]


@lru_cache(1 << 16)
def _transfer(codes: str) -> list[int]:
    """Cost from each state at a block's start to each state at its end, row by row."""
    columns = [_costs(codes, tuple(0 if k == state else _NEVER for k in range(4)))[0] for state in range(4)]
    return [min(columns[to][start], _NEVER) for start in range(4) for to in range(4)]


@lru_cache(1 << 16)
def _walk(codes: str, end: tuple[int, ...], state: int) -> tuple[int, str]:
    """The state that a block is left in, and the initials of its first cheapest edits."""
    costs, edits = _costs(codes, end), []
    for row, code in enumerate(codes):
        after = costs[row + 1]
        while True:
            to_go = costs[row][state]
            choices = list(_choices(code, state, after))
            given = _NEXT[state][_ROLE[state][0]]
            if choices[0][1] != to_go and INSERT + costs[row][given] == to_go:
                edits.append("I")
                state = given
                continue
            edit, _, state = next(c for c in choices if c[1] == to_go)
            edits.append(edit)
            break
    return state, "".join(edits)


def _steps(codes: str, edits: str, state: int, first: int) -> list[dict]:
    """A block's edits with the place of their row (none for an inserted turn) and the role they leave (none if deleted)."""
    steps, row = [], 0
    for edit in edits:
        role = None
        if edit in "IR":
            role = _ROLE[state]
            state = _NEXT[state][role[0]]
        elif edit == "K":
            state = _NEXT[state][codes[row].lower()]
        steps.append({"place": None if edit == "I" else first + row, "edit": edit, "role": role})
        row += edit != "I"
    return steps


def find_faults(turns: DataFrame, conversation: str = "conv_id", order: str = "turn") -> DataFrame:
    """The rows in order, each with its first ``fault``.

    Faults are ``blank`` (only white space), ``duplicate`` (role and text
    stand earlier in the conversation) and ``truncated`` (the text doesn't end
    with ``.``, ``!`` or ``?``).  Rows are ordered by ``order``, null first,
    ties by role and text.  Null roles and texts count as one space.
    """
    rows = turns.select(F.col(f"`{conversation}`").alias("conversation"), F.col(f"`{order}`").alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    keys = ("conversation", "turn", "role")
    # Texts only settle ties; their first characters are enough to deal rows out.
    ranged = rows.repartitionByRange(*keys, F.substring("text", 1, 32)).sortWithinPartitions(*keys, "text")
    placed = store(ranged.withColumn("place", F.monotonically_increasing_id()), "turns")
    firsts = placed.groupBy("conversation", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    last = F.substring(F.rtrim(F.col("text"), F.lit(SPACES)), -1, 1)
    fault = (F.when(last == "", "blank").when(F.col("is_first").isNull(), "duplicate").when(~last.isin(".", "!", "?"), "truncated"))
    return store(placed.join(firsts, "place", "left").withColumn("fault", fault).drop("is_first"), "turn-faults")


def _blocks(rows: DataFrame) -> DataFrame:
    """One row per block: its first place and a letter for each of its rows.

    ``x`` must go; others have the role's initial (``o``: none of the grammar's), in upper case if truncated.  A
    conversation's last block ends with ``$``.
    """
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    sizes = store(rows.groupBy("conversation").agg(F.min("place").alias("begin"), F.max("place").alias("end"), F.count("*").alias("rows")), "conversations")
    length = F.greatest(F.ceil(F.sqrt("rows")), F.lit(LEAST_BLOCK))
    # Places jump where a partition ends, so no block reaches from one into the next.
    block = F.floor((F.col("place") - F.col("begin")) / length)
    keyed = rows.select("conversation", "place", code.alias("code")).withColumnRenamed("conversation", "of").join(
        sized(sizes), F.col("of").eqNullSafe(F.col("conversation")))
    codes = F.array_join(F.sort_array(F.collect_list(F.struct("place", "code"))).getField("code"), "")
    found = keyed.groupBy("conversation", block.alias("block")).agg(F.min("place").alias("first"), codes.alias("codes"), (F.max("place") == F.max("end")).alias("ends"))
    return found.select("conversation", "first", F.when(F.col("ends"), F.concat("codes", F.lit("$"))).otherwise(F.col("codes")).alias("codes"))


def _in_order(blocks: DataFrame, value: str, fold, kind: str, name: str) -> DataFrame:
    """Apply ``fold`` to the values of each conversation's blocks in order; one result per block, keyed by its first place."""
    listed = blocks.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("first", value))).alias("blocks"))
    folded = F.udf(fold, f"array<{kind}>", useArrow=True)(F.col(f"blocks.{value}"))
    pairs = listed.select(F.explode(F.arrays_zip(F.col("blocks.first").alias("first"), folded.alias(name))).alias("pair"))
    return pairs.select("pair.*")


def _checkpoints(transfers) -> list[list[int]]:
    """Costs at the end of each block, from the last one back."""
    costs, found = [0] * 4, []
    for transfer in reversed(list(transfers)):
        found.append(costs)
        costs = [min(transfer[4 * start + to] + costs[to] for to in range(4)) for start in range(4)]
    return found[::-1]


def _entries(exits) -> list[int]:
    """The state in which each block begins."""
    state, found = 0, []
    for exit_states in exits:
        found.append(state)
        state = int(exit_states[state])
    return found


def repair_turns(faults: DataFrame) -> DataFrame:
    """The edits that repair each conversation, in order by ``block`` and ``step``.

    ``faults`` comes from :func:`find_faults`.  Blank and duplicate rows are
    always deleted.  Each edit has its initial (``K``, ``R``, ``D`` or
    ``I``), its ``cost``, and the ``role`` and ``text`` of the repaired
    conversation, which are null where a row is deleted and an empty text
    where a turn is inserted.  ``place`` is that of the row edited.  No rows
    give no edits.
    """
    ship_package(faults.sparkSession)
    blocks = store(_blocks(faults), "blocks")
    transfers = blocks.withColumn("transfer", F.udf(_transfer, "array<bigint>", useArrow=True)("codes"))
    ends = _in_order(transfers, "transfer", _checkpoints, "array<bigint>", "end")

    def ways(codes, end):
        found = [_walk(codes, tuple(map(int, end)), state) for state in range(4)]
        return {"exits": [f[0] for f in found], "edits": [f[1] for f in found]}

    walked = blocks.join(ends, "first").withColumn("ways", F.udf(ways, "exits array<int>, edits array<string>", useArrow=True)("codes", "end"))
    walked = store(walked.select("conversation", "first", "codes", "ways.*"), "block-edits")
    chosen = walked.join(_in_order(walked, "exits", _entries, "int", "state"), "first")
    steps = F.udf(_steps, "array<struct<place:bigint,edit:string,role:string>>", useArrow=True)("codes", F.col("edits")[F.col("state")], "state", "first")
    edits = chosen.select("conversation", F.col("first").alias("block"), F.posexplode(steps).alias("step", "e")).select("conversation", "block", "step", "e.*")

    rows = faults.select("place", F.col("role").alias("old_role"), "text", "fault")
    stays = F.col("edit") != "D"
    edited = edits.where("edit != 'I'").join(rows, "place").select(
        "conversation", "block", "step", "place", "edit", F.when(stays, F.coalesce("role", "old_role")).alias("role"), F.when(stays, F.col("text")).alias("text"),
        (F.when(~stays, DELETE).otherwise(F.when(F.col("edit") == "R", REROLE).otherwise(0) + F.when(F.col("fault") == "truncated", TRUNCATED).otherwise(0))).alias("cost"))
    return edited.unionByName(edits.where("edit = 'I'").withColumns({"text": F.lit(""), "cost": F.lit(INSERT)}))


def _read_in_order(batches):
    """Per conversation: the initials of its edits and a digest of the repaired turns, reading one row after another."""
    now, begun, initials, digest, empty = None, False, [], None, True

    def result():
        return pa.RecordBatch.from_pydict({"conversation": pa.array([now], kind), "audit": ["".join(initials)], "repaired_sha256": [digest.hexdigest()]})

    for batch in batches:
        kind = batch.schema.field("conversation").type
        for conversation, edit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conversation", "edit", "role", "text"))):
            if not begun or conversation != now:
                if begun:
                    yield result()
                now, begun, initials, digest, empty = conversation, True, [], hashlib.sha256(), True
            initials.append(edit)
            if role is not None:
                digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
                empty = False
    if begun:
        yield result()


def summarise_repairs(faults: DataFrame, edits: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and initials of its edits, and a digest of the repaired turns.

    ``gaps`` counts the numbers missing between the smallest and largest turn,
    ``illegal`` the neighbours whose roles can't follow each other.  The digest
    covers the lines ``role:text``; it needs a conversation's turns in order, so
    one task reads them, without holding them.
    """
    def count(condition: Column, name: str) -> Column:
        return F.count_if(condition).alias(name)

    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    found = faults.groupBy("conversation").agg(F.coalesce(span, F.lit(0)).cast("bigint").alias("gaps"), *[count(F.col("fault") == f, f) for f in ("blank", "duplicate", "truncated")])
    initials = faults.select("conversation", "place", F.substring("role", 1, 1).alias("initial"))
    pairs = group_scan(initials, ["conversation"], ["place"], {"before": ("initial", "lag")})
    neighbours = pairs.groupBy("conversation").agg(count(~F.concat("before", "initial").isin("su", "ua", "au"), "illegal"))
    costs = edits.groupBy("conversation").agg(F.sum("cost").alias("cost"))
    kind = edits.schema["conversation"].dataType.simpleString()
    ordered = edits.select("conversation", "block", "step", "edit", "role", "text").repartition("conversation").sortWithinPartitions("conversation", "block", "step")
    read = ordered.mapInArrow(_read_in_order, f"conversation {kind}, audit string, repaired_sha256 string")
    for other in (neighbours, costs, read):
        found = found.join(other.withColumnRenamed("conversation", "of"), F.col("conversation").eqNullSafe(F.col("of")), "left").drop("of")
    return found
