"""Removal of passages that repeat across a corpus, by hashing sentences, runs of short sentences and parts of long ones.

Each text is cut into units that don't depend on what stands around a passage.  A long sentence is cut where the words beside
the cut say so, and so is a run of short sentences or short lines; so a passage that begins and ends inside paragraphs
still shares units with its copies.  Units are normalised and grouped by digest over the whole corpus.  The earliest
occurrence stays, and the others are removed by their offsets in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.common import NO_ID, doc_key, few, mixed, stored

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_SENTENCE_END = re.compile(r"[.!?](?=\s)|\n")
_WORDS = np.dtype([("start", np.int64), ("end", np.int64), ("hash", np.uint64)])
_INSIDE = np.uint64(1 << 62)
REACH = 5
HOT_SHARE = 1000
UNITS = "h1 bigint, h2 bigint, doc_id bigint, start bigint, end bigint"


def _parts(starts: np.ndarray, ends: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """For each gap between words: whether one of ``ends`` lies in it, and whether a part of ``least_words`` or more words does so too."""
    part = np.searchsorted(ends, starts)
    long = np.bincount(part)[part] >= least_words
    new = part[1:] != part[:-1]
    return new, new & (long[1:] | long[:-1])


def text_units(text: str, least_words: int = 8) -> list[tuple[int, int, bytes]]:
    """(start, end, hashes of the words) of each unit with at least ``least_words`` words; offsets count code points.

    Case, white space and ASCII punctuation make no difference to a unit.  Sentences and lines of ``least_words`` words are
    always cut off from their neighbours.  Between those cuts, each gap between words has a value made of the two
    words beside it, lower at the end of a sentence, and a gap with the least value among ``REACH`` gaps on either side is
    a cut.  Pieces that are too short are joined to the next one, or the last one to the one before.
    """
    words = np.fromiter(((m.start(), m.end(), xxhash.xxh3_64_intdigest(m[0].lower())) for m in _WORD.finditer(text)), _WORDS)
    if len(words) < least_words:
        return []
    stops = np.fromiter((m.start() for m in _SENTENCE_END.finditer(text)), np.int64)
    feeds = np.fromiter((m.start() for m in re.finditer("\n", text)), np.int64)
    sentence, fixed = _parts(words["start"], stops, least_words)
    fixed |= _parts(words["start"], feeds, least_words)[1]

    hashes = np.ascontiguousarray(words["hash"])
    value = (mixed(hashes[:-1] + mixed(hashes[1:])) >> np.uint64(2)) + np.where(sentence, np.uint64(1), _INSIDE)
    value[fixed] = 0
    around = np.concatenate([np.zeros(1, np.uint64), value, np.zeros(1, np.uint64)])
    padded = np.pad(around, REACH, constant_values=np.iinfo(np.uint64).max)
    cuts = np.flatnonzero(around == np.lib.stride_tricks.sliding_window_view(padded, 2 * REACH + 1).min(axis=1))

    out: list[tuple[int, int]] = []
    first = begin = 0
    for cut, closes in zip(cuts[1:].tolist(), (around[cuts[1:]] == 0).tolist()):
        if cut - begin >= least_words:
            out.append((begin, cut))
            begin = cut
        elif closes and begin > first:
            out[-1] = (out[-1][0], cut)
        if closes:
            first = begin = cut
    return [(int(words["start"][a]), int(words["end"][b - 1]), hashes[a:b].tobytes()) for a, b in out]


def repeated_units(docs: DataFrame, least_words: int = 8) -> DataFrame:
    """One row for each unit to remove: doc_id, start, end, first_doc_id, first_start and copies.

    Occurrences are ranked by doc_id and offset, and the first of each unit is kept.  Offsets count code points of the
    original text, ``end`` not included.  Null and empty texts have no units.  A null doc_id ranks first.  A repeated row
    yields the same units at the same rank; these are kept or removed together.
    """
    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in few(batches):
            rows = []
            for doc, text in zip(b.column("doc_id").to_pylist(), b.column("text").to_pylist()):
                for start, end, key in text_units(text or "", least_words):
                    h = xxhash.xxh3_128_intdigest(key)
                    rows.append((h >> 64, h & 0xFFFFFFFFFFFFFFFF, doc & 0xFFFFFFFFFFFFFFFF, start, end))
            columns = np.array(rows, np.uint64).reshape(-1, 5).T.copy().view(np.int64)
            yield pa.record_batch(list(columns), ["h1", "h2", "doc_id", "start", "end"])

    found = stored(docs.select(doc_key().alias("doc_id"), "text").mapInArrow(units, UNITS), "text-units")
    first = stored(found.groupBy("h1", "h2").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("copies"))
                   .where("copies > 1"), "repeated-units")
    # Fewer than HOT_SHARE units can each make up more than that part of all rows.  They are broadcast, so that no task gets all their copies.
    hot = F.broadcast(first.where(F.col("copies") * HOT_SHARE > found.count()))
    usual = found.join(hot.select("h1", "h2"), ["h1", "h2"], "left_anti").join(first, ["h1", "h2"])
    later = found.join(hot, ["h1", "h2"]).unionByName(usual).where(F.struct("doc_id", "start") > F.col("first"))
    return later.select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "start", "end",
                        F.nullif(F.col("first.doc_id"), F.lit(NO_ID)).alias("first_doc_id"),
                        F.col("first.start").alias("first_start"), "copies")


def without_repeated_units(docs: DataFrame, least_words: int = 8) -> DataFrame:
    """(doc_id, text, kept) for each row of ``docs``: the text without its repeated units and the original
    (start, end) of every piece that is left, so that each character can be traced to its source."""
    gone = repeated_units(docs, least_words).groupBy(F.coalesce("doc_id", F.lit(NO_ID)).alias("owner")).agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("gone"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts, kept = [], []
            for text, spans in zip(b.column("text").to_pylist(), b.column("gone").to_pylist()):
                text, at, pieces = text or "", 0, []
                for span in [*(spans or ()), {"start": len(text), "end": len(text)}]:
                    if span["start"] > at:
                        pieces.append({"start": at, "end": span["start"]})
                    at = max(at, span["end"])
                texts.append("".join(text[p["start"] : p["end"]] for p in pieces))
                kept.append(pieces)
            spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch([b.column("doc_id"), pa.array(texts, pa.string()), pa.array(kept, spans)],
                                  ["doc_id", "text", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text").join(gone, doc_key() == F.col("owner"), "left")
            .mapInArrow(cut, f"doc_id {kind}, text string, kept array<struct<start: bigint, end: bigint>>"))
