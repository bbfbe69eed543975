"""Packing of tokenised documents into training sequences of several lengths.

Documents are routed to tiers by length: the parts that fill whole windows of the largest size go there, and what is left of
a document goes to the smallest tier that holds it.  Each tier fills its own windows, a piece being cut where a window
is full.  What remains open in a shorter tier fills the gap of the open long window.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.common import NO_ID, doc_key, few, ids_of, utf8
from matchcast.llm.tokens import WordTokenizer

TIERS = (512, 1024, 2048, 4096)
END_OF_DOCUMENT = 2
FIELDS = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
          "offset bigint, tier int, step_group bigint")


class TieredPacker:
    """Packs one partition's documents; ``place`` and ``finish`` give the pieces of the sequences that they
    close, as (document, start, length, sequence within its tier, offset, tier)."""

    def __init__(self, tiers: tuple[int, ...] = TIERS) -> None:
        self.tiers = sorted(tiers)
        self.open: dict[int, list[tuple[int, int, int]]] = {t: [] for t in self.tiers}
        self.filled = dict.fromkeys(self.tiers, 0)
        self.sequences = dict.fromkeys(self.tiers, 0)

    def _closed(self, tier: int) -> list[tuple[int, int, int, int, int, int]]:
        out, at = [], 0
        for doc, start, length in self.open[tier]:
            out.append((doc, start, length, self.sequences[tier], at, tier))
            at += length
        self.open[tier], self.filled[tier] = [], 0
        self.sequences[tier] += bool(out)
        return out

    def _add(self, tier: int, doc: int, start: int, length: int) -> list[tuple[int, int, int, int, int, int]]:
        out = []
        while length:
            part = min(length, tier - self.filled[tier])
            self.open[tier].append((doc, start, part))
            self.filled[tier] += part
            start, length = start + part, length - part
            if self.filled[tier] == tier:
                out += self._closed(tier)
        return out

    def place(self, doc: int, tokens: int) -> list[tuple[int, int, int, int, int, int]]:
        top = self.tiers[-1]
        whole = tokens // top * top
        out = []
        for start in range(0, whole, top):
            out.append((doc, start, top, self.sequences[top], 0, top))
            self.sequences[top] += 1
        if rest := tokens - whole:
            out += self._add(next(t for t in self.tiers if rest <= t), doc, whole, rest)
        return out

    def finish(self) -> list[tuple[int, int, int, int, int, int]]:
        """Move what is open in shorter tiers into the long window, so that one window at most is padded."""
        out, top = [], self.tiers[-1]
        for tier in self.tiers[-2::-1]:
            pieces, self.open[tier], self.filled[tier] = self.open[tier], [], 0
            for piece in pieces:
                out += self._add(top, *piece)
        return out + self._closed(top)


def pack_documents(docs: DataFrame, tokenizer_file: str, tiers: tuple[int, ...] = TIERS, step_tokens: int = 2**19,
                   least_rows: int = 2_000) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text); one row per piece.

    A document is its text's token ids and an end mark; a null text is empty.  ``start`` and ``length`` place the piece in its
    document, ``sequence_id`` and ``offset`` in its sequence, ``tier`` is that sequence's window.  All windows are full
    but one in each partition.  Sequences of one ``step_group`` have the same tier and together about ``step_tokens`` tokens.
    A repeated row is packed again.  A null doc_id stays null.

    Documents are spread by a hash of id and text and sorted within each partition, so a lost task is packed again alike.
    """
    spark = docs.sparkSession
    # Each partition leaves one window with padding, so small inputs get fewer partitions.
    count = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), docs.count() // least_rows))
    spread = (docs.select(doc_key().alias("doc_id"), "text").withColumn("order_hash", F.xxhash64("doc_id", "text"))
              .repartition(count, "order_hash").sortWithinPartitions("order_hash", "doc_id", "text")
              .withColumn("part", F.spark_partition_id()).select("doc_id", "text", "part"))

    names = [x.split()[0] for x in FIELDS.split(", ")]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer.shared(tokenizer_file)
        packer, part, number = TieredPacker(tiers), 0, 0
        waiting: dict[int, tuple[int, bytes, int]] = {}

        def rows(pieces: list[tuple[int, int, int, int, int, int]]) -> pa.RecordBatch:
            out = []
            for n, start, length, sequence, at, tier in pieces:
                doc, ids, left = waiting.pop(n)
                if left > length:
                    waiting[n] = doc, ids, left - length
                group = sequence // max(1, step_tokens // tier)
                out.append((doc, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), len(ids) // 4,
                            part << 40 | tier << 26 | sequence, at, tier, part << 40 | tier << 26 | group))
            columns = np.array(out, np.int64).reshape(-1, len(names)).T
            arrays = [pa.array(c, pa.int64()) for c in columns]
            arrays[0] = pa.array(columns[0], pa.int64(), mask=columns[0] == NO_ID)
            arrays[7] = arrays[7].cast(pa.int32())
            return pa.record_batch(arrays, names)

        for b in few(batches):
            tokenizer.forget()
            pieces = []
            for doc, text, part in zip(ids_of(b.column("doc_id")), utf8(b.column("text")), b.column("part").to_pylist()):
                ids = tokenizer.encoded(text) + END_OF_DOCUMENT.to_bytes(4, "little")
                waiting[number] = doc, ids, len(ids) // 4
                pieces += packer.place(number, len(ids) // 4)
                number += 1
            yield rows(pieces)
        yield rows(packer.finish())

    return spread.mapInArrow(packed, FIELDS)


def tokenizer_path(folder: str | None = None) -> str:
    """The word tokenizer's file in ``folder``, which defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
