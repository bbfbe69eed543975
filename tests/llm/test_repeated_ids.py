"""Documents that share an id or have none, and tables with columns named like the operators' own."""

import random

import pytest

from matchcast.llm import decontamination, line_dedup, near_dedup

WORDS = [f"word{i}" for i in range(300)]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(8)
    return [" ".join(draw.choices(WORDS, k=80)) for _ in range(4)]


def test_each_text_of_a_repeated_id_is_linked(spark, texts):
    rows = [(1, texts[0]), (1, texts[1]), (2, texts[0] + " more"), (3, texts[1] + " more"), (4, texts[2])]
    for order in (rows, rows[::-1]):
        found = near_dedup.near_duplicates(spark.createDataFrame(order, "doc_id long, text string")).collect()
        assert {(r.doc_id, r.component_id, r.kept) for r in found} == {(1, 1, True), (2, 1, False), (3, 1, False), (4, 4, True)}


def test_rows_are_dropped_by_text_and_not_by_id(spark, texts):
    rows = [(5, texts[0]), (9, texts[0] + " more"), (9, texts[1]), (None, texts[2]), (None, texts[2]), (None, texts[3]), (6, texts[3]), (7, ""), (7, "")]
    left = near_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(5, texts[0]), (9, texts[1]), (None, texts[2]), (None, texts[3]), (7, ""), (7, "")]
    assert sorted(map(str, map(tuple, left))) == sorted(map(str, want))


def test_columns_named_like_helpers_stay(spark, texts):
    names = ["owner", "dropped", "found", "id_key", "Text_Key", "_owner", "_drops", "_gone"]
    rows = [(i, t, *names) for i, t in enumerate([texts[0], texts[0], texts[1] + "\n" + texts[2], texts[3] + "\n" + texts[2], texts[2]])]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    items = spark.createDataFrame([(1, texts[1])], "item_id long, text string")
    for out, n in ((line_dedup.drop_repeated_lines(docs), 5), (near_dedup.drop_near_duplicates(docs), 4),
                   (decontamination.drop_contaminated(docs, items), 4)):
        got = out.collect()
        assert out.columns == docs.columns and len(got) == n
        assert all(tuple(r)[2:] == tuple(names) for r in got)
