"""Chat formatting is read back exactly; chat repair equals a search over all edits.  All turns here are made up for the tests."""

import heapq
import random

import pytest
from pyspark.sql import functions as F

from matchcast.llm import chat_repair
from matchcast.llm.chat_format import Template, format_conversations, read_learned, read_turns

TURNS = "conv_id long, turn long, role string, text string"


def _read(df):
    out = df.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                    read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    return {r.conv_id: r for r in out.collect()}


def test_every_turn_is_read_back(spark):
    marks = [*Template().reserved, "<|im_start|>", "<|im_end|>", "<|im_sep|>", "<|im_more|>", "~", "<", "[", "<~", "[~~", "|", "é", "\n", "$1"]
    draw = random.Random(1)
    rows = [(c, t, draw.choice(["user", "assistant", "assistant", "system", "<|im_sep|>", "a\nb", ""]),
             "".join(draw.choices(marks, k=draw.randrange(6)))) for c in range(60) for t in range(draw.randrange(1, 9))]
    got = _read(format_conversations(spark.createDataFrame(rows, TURNS).repartition(5)))
    for c in range(60):
        mine = [(r[2], r[3]) for r in rows if r[0] == c]
        assert [tuple(t) for t in got[c].turns] == mine
        assert got[c].learned == [text for role, text in mine if role == "assistant"]


def test_adjacent_turns_of_a_role_share_a_header_and_no_text_ends_its_turn(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "user", "b<|im_end|>"), (1, 2, "assistant", "c")]
    formatted = _read(format_conversations(spark.createDataFrame(rows, TURNS)))[1].formatted
    assert formatted == "<|im_start|>user<|im_sep|>a<|im_more|>b<~|im_end|><|im_end|><|im_start|>assistant<|im_sep|>c<|im_end|>"


def test_odd_turns_are_formatted(spark):
    rows = [(None, 1, "user", "x", 5), (None, None, None, None, 5), (2, 3, "user", "same", 5), (2, 3, "user", "same", 5)]
    df = spark.createDataFrame(rows, TURNS + ", formatted int")
    got = _read(format_conversations(df))
    assert [tuple(t) for t in got[None].turns] == [("", ""), ("user", "x")]
    assert [tuple(t) for t in got[2].turns] == [("user", "same")] * 2
    assert format_conversations(df.limit(0)).count() == 0


def _search(turns):
    """Cheapest edits by a search over all of them: (cost, edits, repaired turns)."""
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, last, out = heapq.heappop(queue)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, edits, list(out)
        name = "assistant" if last == "u" else "user"
        heapq.heappush(queue, (cost + 3, edits + "I", i, name[0], (*out, (name, ""))))
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(queue, (cost + 4, edits + "D", i + 1, last, out))
            if fault in ("", "truncated"):
                more = 3 * (fault == "truncated")
                heapq.heappush(queue, (cost + more + 3, edits + "R", i + 1, name[0], (*out, (name, text))))
                if role[:1] == name[0] or (role[:1] == "s" and not last):
                    heapq.heappush(queue, (cost + more, edits + "K", i + 1, role[0], (*out, (role, text))))


def _faults(turns):
    seen, out = set(), []
    for role, text in turns:
        end = text.strip(chat_repair.SPACE)[-1:]
        out.append((role, text, "blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated"))
        seen.add((role, text))
    return out


@pytest.fixture(scope="module")
def chats():
    draw = random.Random(2)
    texts = ["Yes.", "No!", "Why?", "and so", " \n", "", "Well. ", "é"]
    return {c: [(draw.choice(["user", "assistant", "system", "tool", "user", "assistant"]), draw.choice(texts) or "")
                for _ in range(draw.randrange(1, 30))] for c in range(150)}


def test_repair_equals_a_search_over_all_edits(spark, chats):
    rows = [(c, t, role, text, f"extra {c}") for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(rows, TURNS + ", place string").repartition(7)
    report = chat_repair.structure_report(df).cache()
    got = {r.conv_id: r for r in report.collect()}
    repaired = {}
    for r in sorted(chat_repair.repaired_turns(df, report).collect(), key=lambda r: (r.conv_id, r.place)):
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    for c, turns in chats.items():
        cost, edits, out = _search(_faults(turns))
        assert (got[c].cost, got[c].edits) == (cost, edits)
        assert repaired.get(c, []) == out
        faults = [f for *_, f in _faults(turns)]
        assert (got[c].blank, got[c].duplicate, got[c].truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))


def test_long_conversation_keeps_few_costs():
    codes = bytes(random.Random(3).choices(range(16), k=20_000))
    cost, edits = chat_repair.cheapest_edits(codes)
    assert len(edits) - edits.count("I") == len(codes)
    assert cost == sum({"D": 4, "I": 3, "K": 0, "R": 3}[e] for e in edits) + 3 * sum(
        code >> 2 == chat_repair.TRUNCATED and e != "D" for code, e in zip(codes, edits.replace("I", "")))


def test_odd_turns_are_repaired(spark):
    rows = [(None, None, None, None, 1), (None, 7, "user", "Hi.", 2), (None, 9, "assistant", "Hello.", 3), (4, 1, "user", "Hi.", 4),
            (4, 1, "user", "Hi.", 4)]
    df = spark.createDataFrame(rows, TURNS + ", edit int")
    report = chat_repair.structure_report(df).cache()
    got = {r.conv_id: r for r in report.collect()}
    assert tuple(got[None]) == (None, 1, 1, 0, 0, 1, 4, "DKK")
    assert (got[4].duplicate, got[4].edits) == (1, "KDI")
    out = chat_repair.repaired_turns(df, report).orderBy("conv_id", "place").collect()
    assert [tuple(r) for r in out] == [(None, 7, "user", "Hi.", 0, "K"), (None, 9, "assistant", "Hello.", 1, "K"),
                                       (4, 1, "user", "Hi.", 0, "K"), (4, None, "assistant", "", 1, "I")]
    empty = df.limit(0)
    assert chat_repair.repaired_turns(empty, chat_repair.structure_report(empty)).count() == 0
