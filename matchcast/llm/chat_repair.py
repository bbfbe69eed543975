"""Repairs the turns of conversations with the fewest edits: after repair, an optional system turn comes first, then user and
assistant turns in alternation.

Turns are sorted by conversation and read as a stream.  The cheapest edits of a conversation follow from one byte for each turn:
costs are computed from the last turn backwards, but only about the square root of their number is kept.  The walk forward
computes the others again, one stretch at a time.  So even a conversation with a large share of all turns needs little memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
SPACE = " \t\n\x0b\x0c\r"
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
#: What the last turn was: none yet, system, user, assistant.  A turn's role has the same numbers; 0 stands for any other role.
NONE, SYSTEM, USER, ASSISTANT = range(4)
_NAMES = {USER: "user", ASSISTANT: "assistant"}
_INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_NEVER = 1 << 60
_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_ROWS = 4096

Costs = tuple[int, int, int, int]


def _due(last: int) -> int:
    """The role that an edit gives to the turn after ``last``."""
    return ASSISTANT if last == USER else USER


def _allowed(last: int, role: int) -> bool:
    return role == _due(last) or (last == NONE and role == SYSTEM)


def _with_inserts(own: list[int]) -> Costs:
    """Costs after each last turn, when turns may also be inserted first."""
    user, assistant = min(own[USER], INSERT + own[ASSISTANT]), min(own[ASSISTANT], INSERT + own[USER])
    return min(own[NONE], INSERT + user), min(own[SYSTEM], INSERT + user), user, assistant


#: Costs behind the last turn: a conversation may end when it is empty or after an assistant.
_END = _with_inserts([0, _NEVER, _NEVER, 0])


def _choices(code: int, last: int, after: Costs) -> tuple[int, int, int]:
    """What deleting, keeping and reroling a turn cost in all, given the costs ``after`` it."""
    role, fault = code & 3, code >> 2
    if fault in (BLANK, DUPLICATE):
        return DELETE + after[last], _NEVER, _NEVER
    extra = UNFINISHED if fault == TRUNCATED else 0
    return (DELETE + after[last], extra + after[role] if _allowed(last, role) else _NEVER, extra + REROLE + after[_due(last)])


def _before(code: int, after: Costs) -> Costs:
    return _with_inserts([min(_choices(code, last, after)) for last in range(4)])


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """The least cost of repairing turns, and the edits: D(elete), I(nsert), K(eep) and R(erole).

    A turn's code is its role plus 4 times its fault.  Of equally cheap edits, the first in ASCII order are taken.
    """
    n, step = len(codes), isqrt(len(codes)) + 1
    saved, costs = {n: _END}, _END
    for i in range(n - 1, -1, -1):
        costs = _before(codes[i], costs)
        if i % step == 0:
            saved[i] = costs
    total, last, edits = costs[NONE], NONE, bytearray()
    for first in range(0, n, step):
        end = min(first + step, n)
        block = [saved[end]]
        for i in range(end - 1, first - 1, -1):
            block.append(_before(codes[i], block[-1]))
        block.reverse()
        for code, here, after in zip(codes[first:end], block, block[1:]):
            while True:
                delete, keep, rerole = _choices(code, last, after)
                if delete == here[last]:
                    edits += b"D"
                elif INSERT + here[_due(last)] == here[last]:
                    edits += b"I"
                    last = _due(last)
                    continue
                elif keep == here[last]:
                    edits += b"K"
                    last = code & 3
                else:
                    edits += b"R"
                    last = _due(last)
                break
    while last in (SYSTEM, USER):
        edits += b"I"
        last = _due(last)
    return total, edits.decode()


class _Chat:
    """What is known of one conversation while its turns pass by."""

    def __init__(self, conv_id) -> None:
        self.conv_id, self.codes = conv_id, bytearray()
        self.first = self.turn = None
        self.distinct = 0

    def add(self, turn, code: int) -> None:
        self.codes.append(code)
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn = turn
            self.distinct += 1

    def row(self) -> tuple:
        faults = [sum(self.codes.count(4 * fault + role) for role in range(4)) for fault in (BLANK, DUPLICATE, TRUNCATED)]
        roles = bytes(c & 3 for c in self.codes)
        legal = sum(a == SYSTEM and b == USER or a == USER and b == ASSISTANT or a == ASSISTANT and b == USER
                    for a, b in zip(roles, roles[1:]))
        cost, edits = cheapest_edits(bytes(self.codes))
        gaps = self.turn - self.first + 1 - self.distinct if self.distinct else 0
        return self.conv_id, gaps, *faults, len(roles) - 1 - legal, cost, edits


def _ordered(turns: DataFrame, *others: str) -> DataFrame:
    """The columns that put turns in order: the digest stands for the text."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    return (turns.select("conv_id", F.col("turn").cast("long").alias("turn"), text("role"), text("text"), *others)
            .withColumn("digest", F.md5("text")))


_ORDER = ("conv_id", "turn", "role", "digest")


def structure_report(turns: DataFrame) -> DataFrame:
    """One row for each conv_id: faults, and the cheapest edits that repair them (``edits``, one letter for each edit).

    A turn is blank if it has nothing but white space, else a duplicate if an earlier turn has the same role and text, else
    truncated if its last character is none of ``.!?``.  Blank and duplicate turns are deleted; a truncated turn that stays costs
    extra.  ``gaps`` counts missing turn numbers, ``illegal`` adjacent roles that may not follow each other; roles are told apart by
    their first letter.  Turns are taken by turn, null turns first, then by role and text.  Null roles and texts count as empty, and
    rows without a conv_id as one conversation.  Other columns are ignored.
    """
    text = F.rtrim("text", F.lit(SPACE))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(NONE)
    fault = (F.when(F.col("blank"), BLANK).when(seen, DUPLICATE)
             .when(F.col("last").isin(".", "!", "?"), SOUND).otherwise(TRUNCATED))
    short = (_ordered(turns).select("conv_id", "turn", "role", "digest", (text == "").alias("blank"), F.right(text, F.lit(1)).alias("last"))
             .repartition("conv_id").withColumn("code", role + 4 * fault).sortWithinPartitions(*_ORDER).select("conv_id", "turn", "code"))
    schema = StructType([short.schema["conv_id"], *(StructField(c, LongType()) for c in _COUNTS), StructField("edits", StringType())])

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat, rows, kinds = None, [], None

        def batch() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, names=schema.names)

        for b in batches:
            kinds = [b.schema.field("conv_id").type, *[pa.int64()] * len(_COUNTS), pa.string()]
            for conv_id, turn, code in zip(*(c.to_pylist() for c in b.columns)):
                if chat is None or conv_id != chat.conv_id:
                    if chat:
                        rows.append(chat.row())
                    chat = _Chat(conv_id)
                    if len(rows) >= _ROWS:
                        yield batch()
                chat.add(turn, code)
        if chat:
            rows.append(chat.row())
            yield batch()

    return short.mapInArrow(reports, schema)


def repaired_turns(turns: DataFrame, report: DataFrame) -> DataFrame:
    """The turns after the edits of ``report``, with their columns, ``place`` (from 0 in each conversation) and ``edit``.

    An inserted turn has an empty text and null in the other columns.  Columns of the table named ``place`` or ``edit`` give way.
    Each conversation's edits are sorted ahead of its turns, so both are read as one stream.
    """
    kept = [f for f in turns.schema if f.name.lower() not in ("place", "edit")]
    rows = turns.select(F.struct(*(F.col(f"`{f.name}`") for f in kept)).alias("row"))
    keys = _ordered(rows.select("row", "row.conv_id", "row.turn", "row.role", "row.text"), "row")
    heads = report.select("conv_id", "edits")
    both = (heads.unionByName(keys.drop("text"), allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("edits").isNull(), *_ORDER[1:]).select("conv_id", "edits", "row"))
    names = [f.name for f in kept]
    schema = StructType([StructField(f.name, StringType() if f.name in ("role", "text") else f.dataType) for f in kept]
                        + [StructField("place", LongType()), StructField("edit", StringType())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, at, last, place = "", 0, NONE, 0
        for b in batches:
            out = []
            roles = pc.struct_field(b["row"], "role").to_pylist()
            for i, head in enumerate(b["edits"].to_pylist()):
                if head is not None:
                    edits, at, last, place = head, 0, NONE, 0
                else:
                    edit, role = edits[at], None
                    at += 1
                    if edit == "R":
                        last = _due(last)
                        role = _NAMES[last]
                    elif edit == "K":
                        last = _INITIALS[roles[i][0]]
                    if edit != "D":
                        out.append((i, i, place, edit, role))
                        place += 1
                while at < len(edits) and edits[at] == "I":
                    last = _due(last)
                    out.append((i, None, place, "I", _NAMES[last]))
                    at, place = at + 1, place + 1
            if out:
                near, source, places, done, role = (pa.array(c, t) for c, t in zip(
                    zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())))
                fields = dict(zip(names, b["row"].take(source).flatten()))
                fields["conv_id"] = b["conv_id"].take(near)
                fields["role"] = pc.coalesce(role, fields["role"].cast(pa.string()))
                fields["text"] = pc.coalesce(fields["text"].cast(pa.string()), pa.scalar(""))
                yield pa.RecordBatch.from_arrays([*fields.values(), places, done], names=schema.names)

    return both.mapInArrow(apply, schema)
