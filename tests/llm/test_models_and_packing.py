"""Language, toxicity, likelihood, fingerprints, leaks and packing on small texts made up for the tests."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from matchcast.llm import decontamination, fingerprints, language_id, lm_scoring, packing, toxicity

LETTERS = {"aa": ["kala", "moni", "tuva", "sorin", "pelka"], "bb": ["schrund", "zwecht", "grimpf", "brocht", "stulz"]}


def text(rng, words, n=40):
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    rows = [(i, text(rng, LETTERS[lang]), lang) for i in range(80) for lang in [rng.choice(["aa", "bb"])]]
    rows += [(80, None, "aa"), (81, "", "bb"), (82, "12 34 !!", "aa"), (None, "kala moni", None), (5, "zwecht", "bb"), (83, text(rng, LETTERS["aa"], 30_000), "aa")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").cache()


def test_languages(docs):
    model = language_id.fit_languages(docs.where("doc_id % 4 <> 2"))
    got = language_id.predict_languages(docs, model).collect()
    assert len(got) == docs.count()
    want = {r.doc_id: r.lang for r in docs.collect()}
    assert all(r.lang_pred == want[r.doc_id] for r in got if r.doc_id is not None and r.doc_id < 80 and r.doc_id != 5)
    assert {r.doc_id for r in got if r.lang_pred == "und"} == {80, 81, 82}
    assert all(0 <= r.score <= 1 for r in got)
    assert {r.doc_id for r in language_id.keep_identified(docs, model).collect()} == set(want) - {80, 81, 82}


def test_texts_in_no_known_language_are_rejected(spark):
    """All texts are made up: words of random syllables for each language, and gibberish."""
    rng = random.Random(8)
    syllables = {"aa": "ka mo tu so pe la ni va rin".split(), "bb": "schr zwe gri bro stu mpf cht lz und".split(), "cc": "qui eau xo yaz ouj ix ezu gny".split()}
    words = {k: ["".join(rng.choices(v, k=rng.randint(1, 4))) for _ in range(600)] for k, v in syllables.items()}
    known = [(i, text(rng, words[lang], rng.choice([5, 20, 100, 400])), lang) for i in range(400) for lang in [("aa", "bb")[i % 2]]]
    model = language_id.fit_languages(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    noise = {"consonants": "bcdfghjklmnpqrstvwxz", "cyrillic": [chr(x) for x in range(0x430, 0x450)], "han": [chr(x) for x in range(0x4E00, 0x9FA5)]}
    for n in (30, 250, 2000):
        strange = [text(rng, words["cc"], n)] + [text(rng, ["".join(rng.choices(x, k=6)) for _ in range(n)], n) for x in noise.values()]
        assert all(rejected for *_, rejected in language_id.identify(strange, model)), n
    for n in (1, 3, 10, 250, 2000):
        own = [text(rng, words[lang], n) for lang in ("aa", "bb") for _ in range(50)]
        assert sum(rejected for *_, rejected in language_id.identify(own, model)) <= 1, n


def test_toxicity_is_learnt_from_labels(spark):
    rng = random.Random(4)
    plain = [f"w{i}" for i in range(60)]
    rows = [(i, text(rng, plain) + (f" {rng.choice(['nasty', 'vile'])} " + text(rng, plain) if i % 4 == 0 else "")) for i in range(600)]
    df = spark.createDataFrame([*rows, (600, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    index = toxicity.fit_examples(df, labels)
    got = {r.doc_id: r for r in toxicity.toxicity_scores(df, index).collect()}
    assert np.mean([got[i].predicted == (i % 4 == 0) for i in range(400, 600)]) > 0.97
    assert got[600].predicted == 0 and 0 <= got[600].score <= 1
    query = index.vector({t: 1 for t in list(index.idf)[:2]})
    rows, cosines = index.nearest(query, 7)
    full = np.zeros(len(index.labels))
    for t, w in query.items():
        full[index.postings[t][0]] += w * index.postings[t][1]
    assert cosines == pytest.approx(np.sort(full)[::-1][:7])


def test_likelihood_prefers_word_order(spark):
    rng = random.Random(6)
    lines = [" ".join(f"a{k} b{k} c{k}" for k in rng.choices(range(8), k=40)) for _ in range(300)]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)] + [(300, None)], "doc_id long, text string").coalesce(2)
    model = lm_scoring.fit_masked_model(df, rounds=3, batch_words=512)
    shuffled = [" ".join(rng.sample(x.split(), 120)) for x in lines]
    (n, own), (_, other) = (model.score([x.encode() for x in t]) for t in (lines, shuffled))
    assert (own > other).mean() > 0.95 and (n == 120).all()
    empty = lm_scoring.score_documents(df, model).where("doc_id = 300").first()
    assert (empty.n_words, empty.log_likelihood, empty.mean_log_likelihood) == (0, 0.0, None)


def test_every_word_has_its_own_count(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "COMMON", 50)
    rng = random.Random(9)
    rows = [(i, " ".join(f"w{int(rng.paretovariate(0.3)) % 200_000}" for _ in range(400))) for i in range(500)]
    df = spark.createDataFrame([*rows, (0, rows[1][1]), (None, "")], "doc_id long, text string").coalesce(2)
    want = Counter(w for _, x in [*rows, rows[1]] for w in x.split())
    model = lm_scoring.fit_masked_model(df)
    assert sorted(r.n for r in model.counts.collect()) == sorted(want.values())
    assert model.vocabulary.size >= len(want) ** 0.5 > 64 and len(model.vocabulary.keys) <= 50
    mass = np.exp(model.log_mass).sum()
    assert sum(want.values()) + len(want) <= mass <= sum(want.values()) + len(want) + model.vocabulary.size
    got = sorted((r.n_words, r.log_likelihood) for r in lm_scoring.score_documents(df, model).collect())
    assert np.allclose(got, sorted(zip(*model.score([r.text.encode() for r in df.collect()]))))


def test_fingerprints_estimate_weighted_jaccard():
    rng = np.random.default_rng(1)
    found = []
    for _ in range(120):
        terms = rng.integers(0, 2**63, 200).astype(np.uint64)
        a, b = rng.integers(1, 5, 200), rng.integers(1, 5, 200)
        same = fingerprints.weighted_samples(terms, a) == fingerprints.weighted_samples(terms, b)
        found.append(same.mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(found)) < 0.02
    assert fingerprints.fingerprint(b"") == fingerprints.fingerprint(b" \n") != fingerprints.fingerprint(b"one")


def test_leaks_with_other_names_and_numbers(spark):
    item = "A train leaves at 9 and Anna walks 12 km to meet Boris before the train with Anna arrives at noon."
    changed = item.replace("9", "7").replace("12 km", "30 miles").replace("Anna", "Clara").replace("Boris", "Dmitri")
    mixed_up = changed.replace("with Clara", "with Egon")
    rows = [(1, f"Some text before. {item} And more of it."), (2, f"Other words\n{changed} End."), (3, "A train leaves the city at dawn and nobody walks."), (4, None),
            (5, ""), (2, f"Other words\n{changed} End."), (6, f"Start. {mixed_up}")]
    bench = spark.createDataFrame([(7, item, "x"), (8, None, "x"), (9, "too short", "x")], "item_id long, text string, doc_id string")
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in decontamination.contaminated(df, bench).collect()}
    assert set(got) == {1, 2, 6} and got[1].changed == 0 and got[2].changed >= 4 and got[2].consistent
    assert not got[6].consistent and got[6].share < got[2].share
    assert {r.doc_id for r in decontamination.drop_contaminated(df, bench).collect()} == {3, 4, 5}


def test_leaks_with_longer_names_and_inserted_words(spark):
    item = "A train leaves at 9 and Anna walks 12 km to meet Boris before the train with Anna arrives at noon."
    words = item.split()
    rows = [(1, "So. " + item.replace("Anna", "Mary Ann").replace("Boris", "Jean Paul")),
            (2, " ".join([*words[:7], "often", *words[7:13], "just", *words[13:]])),
            (3, " ".join([*words[:6], *words[7:12], *words[13:]])),
            (4, "A train leaves the city at dawn and nobody walks to meet anyone before the train arrives.")]
    df, bench = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.contaminated(df, bench).collect()}
    assert set(got) == {1, 2, 3} and all(r.share > 0.75 and r.consistent for r in got.values())


def test_leaks_of_short_items_and_items_without_plain_words(spark):
    items = ["Who wrote the play?", "How many legs do 7 spiders have?", "What Is The Longest River In Northern Europe Called Today", "3 5 8 13 21 34 55 89 144 233 377", "", "?!"]
    rows = [(0, f"He asked: {items[0]} Nobody knew."), (1, "Well, how many legs do 12 spiders have? Many."), (2, f"Question: {items[2]}? Answer below."),
            (3, f"We saw {items[3]} and more."), (10, "Who wrote the book? How many legs do cats have?"), (11, "1 2 3 4 5 6 7 8 9 10 11 12"), (12, ""), (13, "Some Other Title Of Many Words In Capital Letters Here")]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(0, 0), (1, 1), (2, 2), (3, 3)}


def test_packing_is_a_round_trip(docs):
    path = packing.tokenizer_path()
    tokenizer, rows = Tokenizer.from_file(path), packing.pack_documents(docs, path, least_rows=20).collect()
    want = sorted(zlib.crc32(np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for r in docs.collect())
    whole = sorted(r.ids_crc32 for r in rows if r.length == r.doc_tokens)
    assert set(whole) <= set(want) and sum(r.length for r in rows) == sum(
        len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect())
    sequences = {}
    for r in rows:
        sequences.setdefault((r.sequence_id, r.tier), []).append((r.offset, r.length))
    for (_, tier), pieces in sequences.items():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= tier <= 4096


def test_words_get_the_tokenizers_own_ids():
    from matchcast.llm.tokens import WordTokenizer
    ours = WordTokenizer(packing.tokenizer_path())
    for x in ["Über", "naïve,", "don't", "ΑΣ", "éa", "x<|endoftext|>", "42nd", "Straße.", "日本語", "İstanbul", "ABC", "a b", os.sep]:
        assert ours.encoded(x.encode()) == np.array(ours.tokenizer.encode(x, add_special_tokens=False).ids, "<u4").tobytes()
