"""The corpus pipeline and the corpus jobs over a small folder of tables."""

import zlib

import pytest

import corpus_pipeline
from matchcast.llm import jobs
from matchcast.llm.packing import END_OF_DOCUMENT, tokenizer_path
from matchcast.llm.tokens import WordTokenizer


@pytest.fixture(scope="module")
def documents(spark, sf0001):
    return {r.doc_id: r for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}


def test_pieces_hold_each_documents_ids_once(spark, sf0001, documents):
    tokenizer, pieces, filled = WordTokenizer(tokenizer_path()), {}, {}
    for r in jobs.training_sequences(spark, sf0001).collect():
        pieces.setdefault(r.doc_id, []).append(r)
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert pieces.keys() == documents.keys() and any(len(p) > 1 for p in pieces.values())
    for doc_id, own in pieces.items():
        ids, at = tokenizer.encoded((documents[doc_id].text or "").encode()) + END_OF_DOCUMENT.to_bytes(4, "little"), 0
        for p in sorted(own, key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids) // 4
            at += p.length
            assert p.ids_crc32 == zlib.crc32(ids[4 * p.start : 4 * at])
        assert at == len(ids) // 4
    for parts in filled.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))] and sum(n for _, n in parts) <= 4096


def test_held_out_documents_do_not_shape_the_model(spark, sf0001, documents):
    found = jobs.document_languages(spark, sf0001).collect()
    held = [r for r in found if r.held_out]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in found) and len(found) == len(documents)
    right = [r.lang_pred == documents[r.doc_id].lang for r in held if documents[r.doc_id].lang and r.lang_pred != "und"]
    assert sum(right) >= 0.95 * len(right) > 0


def test_every_stage_works_on_what_the_last_one_kept(spark, sf0001, documents):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = corpus_pipeline.stored(stage(spark, docs, sf0001), "test-stage")
        assert out.columns == docs.columns and 0 < out.count() <= before, name
        docs, before = out, out.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
    assert before < len(documents)
