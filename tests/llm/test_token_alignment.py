"""Aligned tokens equal a plain walk over both sequences, and link counts a plain count."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchcast.llm import token_alignment as ta

TEXTS = ["The cat sat on the mat.", "The cat  sat\n\n on the\tmat ", " leading", "trailing ", "", None, "naïve café – 東京 🙂🙂 ok", "=" * 700,
         "a" * 5000, "</s> <s> <|endoftext|> [INST]", "x　y   z", "word " * 300, "The cat sat on the mat.", "3.14159 2,000,000 1st",
         "\r\n \r\n", "nul\0 byte", " ", "ﬁ ligature é"]


@pytest.fixture(scope="module")
def paths():
    return ta.tokenizer_paths()


def _plain(text, tokenizer, aligner):
    """Groups found by walking both whole sequences byte by byte; none if a tokenizer changes the text."""
    a, b = tokenizer.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
    if not text or not b"".join(aligner.a_bytes[i] for i in a) == b"".join(aligner.b_bytes[i] for i in b) == (" " + text).encode():
        return []
    ends = [[], []]
    for side, (ids, parts) in enumerate(((a, aligner.a_bytes), (b, aligner.b_bytes))):
        at = 0
        for i in ids:
            at += len(parts[i])
            ends[side].append((at, i))
    groups, start = [], 0
    for cut in sorted({e for e, _ in ends[0]} & {e for e, _ in ends[1]}):
        groups.append(tuple([i for e, i in side if start < e <= cut] for side in ends))
        start = cut
    return groups


def test_alignment_equals_a_plain_walk(spark, paths):
    tokenizer = Tokenizer.from_file(paths[0])
    tokenizer.encode_special_tokens = True
    aligner = ta.Aligner(*paths)
    plain = [_plain(t or "", tokenizer, aligner) for t in TEXTS]
    links = [Counter() for _ in plain]
    for own, groups in zip(links, plain):
        for a, b in groups:
            for x, n in Counter(a).items():
                for y, m in Counter(b).items():
                    own[x, y] += n * m
    n = Counter(link for own in links for link in own)
    most = Counter()
    for (x, _), count in n.items():
        most[x] = max(most[x], count)
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(TEXTS)], "doc_id long, text string, links string").repartition(3)
    aligned = ta.aligned_tokens(docs, *paths).cache()
    got = {r.doc_id: r for r in ta.link_agreement(aligned).collect()}
    for i, (groups, own) in enumerate(zip(plain, links)):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        sums = (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(own.values()))
        best = sum(times for link, times in own.items() if n[link] == most[link[0]])
        assert (got[i].groups, *got[i][2:]) == (text, *sums, best, sum(n[link] * times for link, times in own.items())), TEXTS[i]


def test_counts_sent_in_parts_add_up(spark, paths, monkeypatch):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    aligned = ta.aligned_tokens(docs, *paths).cache()
    whole = ta.link_agreement(aligned).orderBy("doc_id").collect()
    monkeypatch.setattr(ta, "LINKS_AT_ONCE", 40)
    assert ta.link_agreement(aligned).orderBy("doc_id").collect() == whole


def test_groups_end_only_where_both_sides_do():
    assert ta.token_groups([2, 4, 5, 9], [1, 4, 9]) == [(2, 2), (4, 3)]
    assert ta.token_groups([3, 6, 9], [2, 5, 9]) == [(3, 3)]
    assert ta.token_groups(list(range(1, 4000)), list(range(1, 4000))) == [(i, i) for i in range(1, 4000)]


def test_empty_table(spark, paths):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert ta.link_agreement(ta.aligned_tokens(empty, *paths)).count() == 0
    assert ta.aligned_tokens(empty, *paths).select(F.max("n_a")).first()[0] is None
