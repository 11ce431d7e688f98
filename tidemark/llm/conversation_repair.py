"""Find broken turns in conversations and repair the order of roles at the least cost.

Turns are read in the order of ``turn`` (nulls first, ties by role and text
hash). The first fault of a turn counts: blank, duplicate (role and text seen
earlier in the conversation) or truncated (no full stop, question or
exclamation mark at its end). ``repair_tables`` then finds the cheapest edits.

Two passes, both in bounded memory: the first reads one symbol per turn and
writes one edit per turn; the second streams the texts behind those edits. Rows
of one conversation come sorted to one task, so a long conversation is never
held whole, only its edits, which are part of the result anyway.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.repair_tables import INITIALS, MUST_GO, OTHER, TRUNCATED, Costs, due_role, state_after, tables_for
from tidemark.session import ship_package

WHITE = " \t\n\x0b\f\r"
FAULTS = ("", "truncated", "blank", "duplicate")
_LEGAL = {(2, 0), (0, 1), (1, 0)}
_PLAN = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
_ORDER = ["id", "turn", "role", "digest"]


def _turns(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    return turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"),
                        F.col(role_col).alias("role"), F.col(text_col).alias("text"),
                        F.md5(F.coalesce(text_col, F.lit(""))).alias("digest"))


def _marked(turns: DataFrame) -> DataFrame:
    """Each turn's fault and role initial, as one number, without its text."""
    last = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE)), F.lit(1))
    initial = F.instr(F.lit(INITIALS), F.substring("role", 1, 1))
    narrow = turns.select(
        *_ORDER, F.when(last == "", 2).when(last.isin(".", "!", "?"), 0).otherwise(1).alias("fault"),
        F.when((F.length("role") > 0) & (initial > 0), initial - 1).otherwise(OTHER).alias("initial"))
    copies = Window.partitionBy("id", "role", "digest").orderBy("turn")
    return (narrow.repartition("id").withColumn("copy", F.row_number().over(copies))
            .withColumn("fault", F.when((F.col("copy") > 1) & (F.col("fault") != 2), 3).otherwise(F.col("fault")))
            .select(*_ORDER, "copy", (F.col("fault") * 4 + F.col("initial")).alias("mark")))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``(id, marks, missing turns)`` of each conversation in sorted rows."""
    current, marks, gaps, previous, begun = None, bytearray(), 0, None, False
    for batch in batches:
        for key, turn, mark in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if not begun or key != current:
                if begun:
                    yield current, marks, gaps
                current, marks, gaps, previous, begun = key, bytearray(), 0, None, True
            marks.append(mark)
            if turn is not None:
                gaps += max(0, turn - previous - 1) if previous is not None else 0
                previous = turn
    if begun:
        yield current, marks, gaps


# From a mark (fault * 4 + initial) to the symbol that the tables know.
_SYMBOL = bytes(m if m < TRUNCATED * 2 else MUST_GO for m in range(16)) + bytes(240)


def _planned(costs: Costs, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, rows = tables_for(costs), []
        for key, marks, gaps in _conversations(batches):
            faults = [sum(marks.count(4 * f + i) for i in range(4)) for f in range(4)]
            illegal = sum((a % 4, b % 4) not in _LEGAL for a, b in zip(marks, marks[1:], strict=False))
            cost, audit = tables.repair(bytes(marks.translate(_SYMBOL)))
            rows.append((key, gaps, faults[2], faults[3], faults[1], illegal, cost, audit))
            if len(rows) == 10_000:
                yield _batch(rows, schema)
                rows = []
        yield _batch(rows, schema)
    return run


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, schema, strict=True)],
                                      schema=schema)


def _arrow(frame: DataFrame, ddl: str) -> tuple[pa.Schema, str]:
    """The Arrow schema and DDL of rows that start with ``frame``'s id."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    wanted = StructType([frame.schema["id"], *StructType.fromDDL(ddl).fields])
    return to_arrow_schema(wanted), wanted


def repair_plans(turns: DataFrame, costs: Costs = Costs(), id_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its faults, and the edits that repair it.

    ``gaps`` counts the turn numbers missing between the least and the
    greatest; ``illegal`` the neighbours whose role initials aren't system-user,
    user-assistant or assistant-user; ``audit`` has a letter per edit: K, R, D
    as the turns come, and I where an empty turn is put in.

    Null texts are blank, null and empty roles fit no place. Rows with a null
    id are one conversation; a repeated row is a duplicate. Other columns are
    ignored. An empty table gives no rows.
    """
    ship_package(turns.sparkSession)
    return _plans(_turns(turns, id_col, turn_col, role_col, text_col), costs)


def _plans(turns: DataFrame, costs: Costs) -> DataFrame:
    schema, wanted = _arrow(turns, _PLAN)
    return (_marked(turns).sortWithinPartitions(*_ORDER, "copy").select("id", "turn", "mark")
            .mapInArrow(_planned(costs, schema), wanted))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``(plan, role, text, edit)`` of every turn that stays; ``(plan, None, None, None)`` ends a conversation.

    The rows of a conversation come in order behind the row that holds its plan.
    """
    plan, edits, at, state = None, "", 0, 0

    def inserted():
        nonlocal at, state
        while at < len(edits) and edits[at] == "I":
            role = due_role(state)
            state, at = state_after(state, "I", ""), at + 1
            yield plan, role, "", "I"

    for batch in batches:
        for row in batch.to_pylist():
            if row["audit"] is not None:
                if plan is not None:
                    yield from inserted()
                    yield plan, None, None, None
                plan, edits, at, state = row, row["audit"], 0, 0
                continue
            yield from inserted()
            edit = edits[at]
            at += 1
            if edit != "D":
                role = row["role"] if edit == "K" else due_role(state)
                state = state_after(state, edit, row["role"][:1] if edit == "K" else "")
                yield plan, role, row["text"], edit
    if plan is not None:
        yield from inserted()
        yield plan, None, None, None


def _behind_plans(turns: DataFrame, costs: Costs) -> DataFrame:
    """Plans and texts together, each conversation's plan in front of its turns."""
    plans = _plans(turns, costs)
    return (plans.unionByName(turns, allowMissingColumns=True).repartition("id")
            .sortWithinPartitions("id", F.col("audit").isNull(), *_ORDER[1:]).drop("turn", "digest"))


def repaired_turns(turns: DataFrame, costs: Costs = Costs(), id_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The repaired conversations: ``id, position`` (from 0), ``role, text, edit`` per turn that stays.

    Odd rows count as in ``repair_plans``; a conversation of which nothing stays has no rows.
    """
    ship_package(turns.sparkSession)
    named = _turns(turns, id_col, turn_col, role_col, text_col)
    schema, wanted = _arrow(named, "position long, role string, text string, edit string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, position = [], 0
        for plan, role, text, edit in _repaired(batches):
            if edit is None:
                position = 0
                continue
            rows.append((plan["id"], position, role, text, edit))
            position += 1
            if len(rows) == 1_000:
                yield _batch(rows, schema)
                rows = []
        yield _batch(rows, schema)
    return _behind_plans(named, costs).mapInArrow(run, wanted)


def repaired_digests(turns: DataFrame, costs: Costs = Costs(), id_col: str = "conv_id", turn_col: str = "turn",
                     role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``repair_plans`` with the SHA-256 of each repaired conversation.

    It is taken over ``role:text`` of the turns that stay, joined by newlines,
    as they stream past.
    """
    ship_package(turns.sparkSession)
    named = _turns(turns, id_col, turn_col, role_col, text_col)
    schema, wanted = _arrow(named, f"{_PLAN}, repaired_sha256 string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, digest, between = [], hashlib.sha256(), ""
        for plan, role, text, edit in _repaired(batches):
            if edit is not None:
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
                continue
            rows.append((*(plan[name] for name in schema.names[:-1]), digest.hexdigest()))
            digest, between = hashlib.sha256(), ""
            if len(rows) == 10_000:
                yield _batch(rows, schema)
                rows = []
        yield _batch(rows, schema)
    return _behind_plans(named, costs).mapInArrow(run, wanted)
