"""Removal of lines that many documents share.

Lines are counted by hash.  The lines that are frequent enough go into an index: a minimal perfect hash for each shard of the
hash space, which gives each line a slot in compact arrays of fingerprints, counts and keepers.  Documents probe
those arrays; no line is joined with another.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from matchcast.llm.common import NO_ID, doc_key, few, free_name, ids_of, mixed, stored, utf8

INDEX = "shard int, blocks int, levels array<binary>, fingerprints binary, counts binary, keepers binary"


def line_key(line: bytes, least_chars: int) -> bytes | None:
    """A line without white space at its ends and with A-Z lower-cased; None if it has too few code points."""
    key = line.strip().lower()
    if len(key) < least_chars or len(key) < 4 * least_chars and len(key.decode("utf-8", "replace")) < least_chars:
        return None
    return key


def _hashed(key: bytes) -> tuple[int, int]:
    both = xxhash.xxh3_128_intdigest(key)
    return both >> 64, both & 0xFFFFFFFFFFFFFFFF


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    turn = np.uint64(level * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    return (mixed(keys[:, 0] + mixed(keys[:, 1] + turn)) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Gives n distinct keys, each of two 64-bit hashes, the numbers 0 to n - 1.  Other keys get -1 or any of those numbers.

    Each level is a bitmap with a bit for every slot that exactly one key falls into.  The other keys go on to the next level.
    """

    def __init__(self, levels: list[bytes]) -> None:
        self.levels = levels
        self.bits = [np.unpackbits(np.frombuffer(x, np.uint8)).astype(bool) for x in levels]
        before = np.cumsum([0, *(int(b.sum()) for b in self.bits)])
        self.ranks = [np.cumsum(b) - 1 + n for b, n in zip(self.bits, before)]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels: list[bytes] = []
        while len(keys):
            size = (2 * len(keys) + 7) // 8 * 8
            slots = _slots(keys, len(levels), size)
            alone = np.bincount(slots, minlength=size) == 1
            levels.append(np.packbits(alone).tobytes())
            keys = keys[~alone[slots]]
        return cls(levels)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.bits, self.ranks)):
            slots = _slots(keys[left], level, len(bits))
            hit = bits[slots]
            out[left[hit]] = ranks[slots[hit]]
            left = left[~hit]
        return out


def _keys(table: pa.Table) -> np.ndarray:
    return np.stack([table.column(c).to_numpy().view(np.uint64) for c in ("h1", "h2")], axis=1)


def frequent_lines(docs: DataFrame, least_docs: int, least_chars: int) -> DataFrame:
    """(h1, h2, doc_count, keeper) of each line key that at least ``least_docs`` documents hold; ``keeper`` is the largest id."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found: dict[bytes, list[int]] = {}
            for doc, text in zip(ids_of(b.column("doc_id")).tolist(), utf8(b.column("text"))):
                for key in {line_key(x, least_chars) for x in text.split(b"\n")} - {None}:
                    entry = found.setdefault(key, [0, doc])
                    entry[0] += 1
                    entry[1] = max(entry[1], doc)
            h = np.array([_hashed(k) for k in found], np.uint64).reshape(-1, 2).view(np.int64)
            counts = np.array(list(found.values()), np.int64).reshape(-1, 2)
            yield pa.record_batch([h[:, 0], h[:, 1], counts[:, 0], counts[:, 1]], ["h1", "h2", "n", "doc"])

    lines = docs.select(doc_key().alias("doc_id"), "text").mapInArrow(counted, "h1 bigint, h2 bigint, n bigint, doc bigint")
    return (lines.groupBy("h1", "h2").agg(F.sum("n").alias("doc_count"), F.max("doc").alias("keeper"))
            .where(F.col("doc_count") >= least_docs))


def line_index(lines: DataFrame, shards: int, probes_per_block: int, other_lines: int) -> DataFrame:
    """One row for each shard with its perfect hash and arrays.

    ``blocks`` says into how many groups the shard's probes are dealt: it follows from the counts, so that a line
    that a large share of all documents hold does not send them all to one task.
    """
    def built(table: pa.Table) -> pa.Table:
        keys, counts, keepers = _keys(table), table.column("doc_count").to_numpy(), table.column("keeper").to_numpy()
        perfect = PerfectHash.build(keys)
        order = np.argsort(perfect(keys))
        blocks = max(1, math.ceil((int(counts.sum()) + other_lines / shards) / probes_per_block))
        return pa.table({
            "shard": pa.array([table.column("shard")[0].as_py()], pa.int32()), "blocks": pa.array([blocks], pa.int32()),
            "levels": pa.array([perfect.levels], pa.list_(pa.binary())),
            "fingerprints": pa.array([keys[order, 1].tobytes()], pa.binary()),
            "counts": pa.array([np.minimum(counts[order], 2**32 - 1).astype("<u4").tobytes()], pa.binary()),
            "keepers": pa.array([keepers[order].tobytes()], pa.binary()),
        })

    shard = F.pmod(F.shiftrightunsigned("h1", 20), F.lit(shards)).cast("int")
    return lines.withColumn("shard", shard).groupBy("shard").applyInArrow(built, INDEX)


def repeated_lines(docs: DataFrame, least_docs: int = 3, least_chars: int = 20, lines_per_shard: int = 500_000,
                   probes_per_block: int = 400_000) -> DataFrame:
    """(doc_id, drops) for each document that loses lines: ``drops`` holds the hashes of the line keys to remove.

    A line key found in at least ``least_docs`` documents stays only in the largest doc_id that holds it.  A null doc_id is below
    all others.  Repeated rows count as documents of their own; rows that share the largest doc_id all keep the line.
    """
    lines = stored(frequent_lines(docs, least_docs, least_chars), "frequent-lines")
    size = lines.agg(F.count("*").alias("n")).first()
    shards = max(1, math.ceil(size.n / lines_per_shard))
    rows = docs.count()
    index = stored(line_index(lines, shards, probes_per_block, 16 * rows), "line-index")
    # As many entries as shards: one for each lines_per_shard frequent lines.
    blocks = np.zeros(shards, np.int64)
    for r in index.select("shard", "blocks").collect():
        blocks[r.shard] = r.blocks

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in few(batches):
            out: list[tuple[int, int, int]] = []
            for doc, text in zip(ids_of(b.column("doc_id")).tolist(), utf8(b.column("text"))):
                out += [(doc, *_hashed(k)) for k in {line_key(x, least_chars) for x in text.split(b"\n")} - {None}]
            doc = np.fromiter((x[0] for x in out), np.int64, len(out))
            h = np.array([x[1:] for x in out], np.uint64).reshape(-1, 2)
            shard = ((h[:, 0] >> np.uint64(20)).astype(np.int64) % shards).astype(np.int32)
            held = blocks[shard] > 0
            block = (mixed(doc.view(np.uint64)) % np.maximum(blocks[shard], 1).astype(np.uint64)).astype(np.int32)
            columns = [shard, block, doc, h[:, 0].copy().view(np.int64), h[:, 1].copy().view(np.int64)]
            yield pa.record_batch([pa.array(c[held]) for c in columns], ["shard", "block", "doc_id", "h1", "h2"])

    def probed(asked: pa.Table, arrays: pa.Table) -> pa.Table:
        if not asked.num_rows or not arrays.num_rows:
            return asked.select(["doc_id", "h1"]).slice(0, 0)
        row = arrays.slice(0, 1).to_pylist()[0]
        slots = PerfectHash(row["levels"])(keys := _keys(asked))
        same = np.frombuffer(row["fingerprints"], np.uint64)[slots] == keys[:, 1]
        often = np.frombuffer(row["counts"], "<u4")[slots] >= least_docs
        other = np.frombuffer(row["keepers"], np.int64)[slots] != asked.column("doc_id").to_numpy()
        return asked.select(["doc_id", "h1"]).filter(pa.array((slots >= 0) & same & often & other))

    asked = docs.select(doc_key().alias("doc_id"), "text").mapInArrow(
        probes, "shard int, block int, doc_id bigint, h1 bigint, h2 bigint")
    dealt = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    drops = asked.groupBy("shard", "block").cogroup(dealt.groupBy("shard", "block")).applyInArrow(
        probed, "doc_id bigint, h1 bigint")
    return drops.groupBy("doc_id").agg(F.collect_set("h1").alias("drops"))


def drop_repeated_lines(docs: DataFrame, least_docs: int = 3, least_chars: int = 20,
                        counts: tuple[str, str] | None = None) -> DataFrame:
    """``docs`` with the lines removed that ``repeated_lines`` names; the others stay, joined by line feeds.

    All columns are kept, and a null text becomes an empty one.  ``counts`` names two columns to add: the document's lines
    before, and the lines it lost.  They replace columns of the same name.
    """
    if counts:
        docs = docs.drop(*counts)
    owner, dropped = free_name(docs, "owner"), free_name(docs, "dropped")
    drops = repeated_lines(docs, least_docs, least_chars).select(F.col("doc_id").alias(owner), F.col("drops").alias(dropped))
    joined = docs.join(drops, doc_key() == F.col(owner), "left").drop(owner)
    given = docs.columns
    names = [*given, *(counts or ())]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in few(batches):
            texts, total, lost = [], [], []
            for text, drop in zip(utf8(b.column("text")), b.column(dropped).to_pylist()):
                lines = text.split(b"\n")
                kept = lines
                if drop:
                    gone = set(drop)
                    signed = lambda k: (h := _hashed(k)[0]) - (h >> 63 << 64)
                    kept = [x for x in lines if (k := line_key(x, least_chars)) is None or signed(k) not in gone]
                texts.append(b"\n".join(kept))
                total.append(len(lines))
                lost.append(len(lines) - len(kept))
            columns = [pa.array(texts, pa.binary()).cast(pa.string()) if c == "text" else b.column(c) for c in given]
            if counts:
                columns += [pa.array(total, pa.int64()), pa.array(lost, pa.int64())]
            yield pa.record_batch(columns, names)

    schema = docs.schema
    for name in counts or ():
        schema = schema.add(name, LongType())
    return joined.mapInArrow(cut, schema)
