"""Deduplication operators against brute force, on small texts made up for the tests."""

import random
from collections import defaultdict

import numpy as np
import pytest

from matchcast.llm import line_dedup, near_dedup, suffix_dedup, unit_dedup

WORDS = ["alpha", "beta", "gamma", "delta", "Ökonom", "zeta", "eta", "theta", "iota", "kappa", "lambda", "mu", "nu", "xi"]
SCHEMA = "doc_id long, text string, lang string, n_lines string"


def sentences(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Random texts with shared lines, copies, edited copies, periodic and very long texts, nulls and a repeated row."""
    rng = random.Random(5)
    lines = [sentences(rng, 8) for _ in range(6)]
    texts = ["\n".join([sentences(rng, 60), rng.choice(lines), f"  {rng.choice(lines).upper()}\t", sentences(rng, 30)]) for _ in range(30)]
    texts += [texts[3], texts[3], texts[4][:400] + " new end of it", texts[5] + " one word", "ab " * 200, "x" * 500, "\n\n", "", None, "word"]
    texts += [sentences(rng, 20_000)]
    words = texts[7].split()
    for _ in range(40):
        copy = list(words)
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(len(copy))] = "edited"
        texts.append(" ".join(copy))
    ids = rng.sample(range(1000), len(texts))
    out = [(i, t, "en", "own") for i, t in zip(ids, texts)]
    return [*out, out[0], (None, texts[8], None, None)]


def order(doc_id):
    return -(2**63) if doc_id is None else doc_id


def test_lines_that_three_documents_share_stay_in_the_last_one(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    held = defaultdict(list)
    key = lambda x: x.strip(" \t\n\r\x0b\x0c").lower() if x.isascii() else x.strip(" \t\n\r\x0b\x0c").encode().lower().decode()
    for doc, text, *_ in rows:
        for k in {key(x) for x in (text or "").split("\n")}:
            held[k].append(order(doc))
    gone = lambda doc, x: len(key(x)) >= 20 and len(held[key(x)]) >= 3 and max(held[key(x)]) != order(doc)
    want = sorted((order(d), "\n".join(x for x in (t or "").split("\n") if not gone(d, x))) for d, t, *_ in rows)
    got = line_dedup.drop_repeated_lines(df, counts=("n_lines", "n_dropped")).collect()
    assert sorted((order(r.doc_id), r.text) for r in got) == want
    assert sum(r.n_dropped for r in got) == sum(gone(d, x) for d, t, *_ in rows for x in (t or "").split("\n")) > 0


@pytest.mark.parametrize("crowded_pairs", [1_000_000, 0])
def test_near_duplicates_equal_all_pairs(spark, rows, crowded_pairs, monkeypatch):
    monkeypatch.setattr(near_dedup, "CROWDED_PAIRS", crowded_pairs)
    sets = {}
    for doc, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[order(doc)] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    component = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert {order(r.doc_id): (r.n_shingles, order(r.component_id)) for r in got} == {d: (len(s), component[d]) for d, s in sets.items()}
    kept = near_dedup.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "lang", "n_lines"]
    assert {order(r.doc_id) for r in kept.collect()} == {d for d in sets if component[d] == d}


def test_similar_sets_share_one_of_their_rarest_shingles(spark):
    rng = random.Random(2)
    base = [rng.sample(range(400), 60) for _ in range(8)]
    sets = [set(rng.choice(base)) ^ set(rng.sample(range(400), rng.randrange(16))) for _ in range(150)]
    table = spark.createDataFrame([(i, np.array(sorted(x), np.int64).tobytes()) for i, x in enumerate(sets)], "node long, shingles binary")
    held = defaultdict(set)
    for r in near_dedup._rarest_shingles(table.select("node"), table).collect():
        held[r.node].add(r.band)
    alike = [(a, b) for a in range(150) for b in range(a) if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])]
    assert len(alike) > 100 and all(held[a] & held[b] for a, b in alike)
    assert max(map(len, held.values())) <= max(map(len, sets)) // 4 + 1


def test_texts_around_one_long_notice_are_not_compared_pair_by_pair(spark, monkeypatch):
    rng, made, crossing = random.Random(3), [], near_dedup._crossing

    def counted(members, *rest):
        made.append(members.groupBy("band").count().selectExpr("max(count)").first()[0])
        return crossing(members, *rest)

    monkeypatch.setattr(near_dedup, "_crossing", counted)
    notice = " ".join(f"n{i}" for i in range(70))
    texts = [(i, notice + " " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(30))) for i in range(6000)]
    texts += [(6000 + i, texts[i][1] + " more") for i in range(20)]
    got = near_dedup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - 6000 if i >= 6000 else i for i, _ in texts}
    assert max(made) ** 2 <= near_dedup.CROWDED_PAIRS


@pytest.mark.parametrize("group_rows", [50_000, 3])
def test_repeated_strings_equal_brute_force(spark, rows, group_rows, monkeypatch):
    monkeypatch.setattr(suffix_dedup.repeated_spans, "__defaults__", (group_rows,))
    seen, want = set(), {}
    for doc, text in sorted({(order(d), t or "") for d, t, *_ in rows}):
        raw = text.encode()
        gone = [False] * len(raw)
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                gone[i : i + 100] = [True] * 100
            seen.add(raw[i : i + 100])
        want[doc] = bytes(b for b, g in zip(raw, gone) if not g), sum(g and not h for g, h in zip(gone, [False, *gone]))
    got = suffix_dedup.remove_repeated_strings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert {order(r.doc_id): (bytes(r.kept), r.n_spans) for r in got} == want


def test_repeated_passages_inside_paragraphs_keep_the_first(spark):
    passage = "Here one two three four five six seven eight. Short one. Then nine ten eleven twelve thirteen fourteen fifteen sixteen."
    texts = [(1, f"First text of its own words here. {passage} And more."), (2, f"Something else.\n{passage.lower()}"), (3, "Nothing shared."), (4, None)]
    df = spark.createDataFrame(texts, "doc_id long, text string")
    got = unit_dedup.repeated_units(df).collect()
    assert {(r.doc_id, r.first_doc_id) for r in got} == {(2, 1)}
    cut = {r.doc_id: r for r in unit_dedup.without_repeated_units(df).collect()}
    assert cut[1].text == texts[0][1] and cut[4].text == ""
    assert "nine ten" not in cut[2].text and cut[2].text == "".join(texts[1][1][p.start : p.end] for p in cut[2].kept)


@pytest.mark.parametrize("sentence_words, line_feeds", [(4, 0), (6, 1), (12, 0.3), (25, 0), (1000, 0)])
def test_passages_of_60_words_share_a_unit_wherever_they_stand(sentence_words, line_feeds):
    rng = random.Random(sentence_words)

    def prose(n: int) -> str:
        ends = [rng.random() * sentence_words < 1 for _ in range(n)]
        return "".join(f"w{rng.randrange(5000)}{'.' * end}" + ("\n" if end and rng.random() < line_feeds else " ") for end in ends)

    missed = 0
    for _ in range(1000):
        passage = prose(60)
        first, second = ({key for *_, key in unit_dedup.text_units(prose(rng.randrange(90)) + passage + prose(rng.randrange(90)))} for _ in range(2))
        missed += not first & second
    assert missed <= 10


def test_repeated_units_equal_a_plain_loop(spark, rows, monkeypatch):
    units = sorted({(order(d), start, end, key) for d, t, *_ in rows for start, end, key in unit_dedup.text_units(t or "")})
    first, want = {}, set()
    for doc, start, end, key in units:
        if first.setdefault(key, (doc, start)) != (doc, start):
            want.add((doc, start, end, *first[key]))
    assert want
    for share in (1000, 50, 1):
        monkeypatch.setattr(unit_dedup, "HOT_SHARE", share)
        got = unit_dedup.repeated_units(spark.createDataFrame(rows, SCHEMA)).collect()
        assert {(order(r.doc_id), r.start, r.end, order(r.first_doc_id), r.first_start) for r in got} == want


def test_units_are_disjoint_and_long_enough(rows):
    for _, text, *_ in rows:
        at = 0
        for start, end, key in unit_dedup.text_units(text or ""):
            assert at <= start < end <= len(text) and len(key) >= 8 * 8
            at = end


def test_empty_tables(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert line_dedup.drop_repeated_lines(df).count() == 0
    assert near_dedup.near_duplicates(df).count() == 0
    assert suffix_dedup.remove_repeated_strings(df).count() == 0
    assert unit_dedup.repeated_units(df).count() == 0
