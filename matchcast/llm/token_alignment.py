"""Aligns the tokens that two tokenizers make of the same text, and tells how usual each link between their ids is.

Both token sequences cover the same bytes.  They are cut wherever a token of each ends at the same byte.  The cuts are found by
halving: look for a common end near the middle, go on with both halves, and stop at stretches without one.  Neither tokenizer joins
text across a single space between words, so each distinct word is aligned once and kept.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.llm.common import stored
from matchcast.llm.tokens import byte_symbols

#: A link's number is ``a * SPAN + b`` for the ids a and b of the two tokenizers.
SPAN = 32_768
#: Links whose counts are sent to all tasks at once: 12 bytes each.
LINKS_AT_ONCE = 4_000_000
_LINK = np.dtype([("link", "<u4"), ("times", "<i8")])
_DOCS = 256
#: A single space between two words; both tokenizers start a new token there.
_BETWEEN = re.compile(r"(?<=\S) (?=\S)")
#: White space where a space next to it, or at an end of the text, is no such place.
_OTHER_SPACES = re.compile(r"^\s|\s\s|\s\Z")
#: How byte-level vocabularies of this kind cut a text before they merge bytes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@functools.lru_cache(256)
def _outwards(n: int) -> tuple[int, ...]:
    """The numbers below ``n``, those near the middle first."""
    return tuple(sorted(range(n), key=lambda i: abs(2 * i - n + 1)))


def token_groups(a_ends: list[int], b_ends: list[int]) -> list[tuple[int, int]]:
    """Ends of the groups, as numbers of tokens before them, for two sequences that end at the same byte."""
    groups, intervals = [], [(0, len(a_ends), 0, len(b_ends))]
    while intervals:
        a0, a1, b0, b1 = intervals.pop()
        if a1 - a0 > 1 and b1 - b0 > 1:
            for i in _outwards(a1 - a0 - 1):
                end = a_ends[a0 + i]
                j = bisect_left(b_ends, end, b0, b1 - 1)
                if b_ends[j] == end and j < b1 - 1:
                    intervals += (a0 + i + 1, a1, j + 1, b1), (a0, a0 + i + 1, b0, j + 1)
                    break
            else:
                groups.append((a1, b1))
        else:
            groups.append((a1, b1))
    return groups


class Aligner(dict):
    """Maps a word to what its alignment adds to its text's: the groups as text, four counts, and its links."""

    LIMIT = 300_000

    def __init__(self, a_path: str, b_path: str) -> None:
        super().__init__()
        symbols = byte_symbols()
        with open(a_path, encoding="utf-8") as file:
            tokenizer = json.load(file)
        special = {t["id"] for t in tokenizer["added_tokens"]}
        ranks = {bytes(symbols[c] for c in t): i for t, i in tokenizer["model"]["vocab"].items() if i not in special}
        self.a = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = {i: t for t, i in ranks.items()}
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        pieces = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.b_bytes = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in pieces]

    @classmethod
    @functools.cache
    def shared(cls, a_path: str, b_path: str) -> Aligner:
        """One aligner for each worker process, which keeps its words from task to task."""
        return cls(a_path, b_path)

    def aligned(self, word: str, b: list[int]) -> tuple[str, tuple[int, int, int, int], bytes] | None:
        """The alignment of a space and ``word``, whose second ids are ``b``; None if a tokenizer doesn't keep the bytes."""
        a = self.a.encode_ordinary(" " + word)
        a_parts, b_parts = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if not b"".join(a_parts) == b"".join(b_parts) == b" " + word.encode():
            return None
        texts, links, n_links, a0, b0 = [], [], 0, 0, 0
        groups = token_groups(list(accumulate(map(len, a_parts))), list(accumulate(map(len, b_parts))))
        for a1, b1 in groups:
            a_ids, b_ids = a[a0:a1], b[b0:b1]
            texts.append(f"{','.join(map(str, a_ids))}|{','.join(map(str, b_ids))}")
            n = len(a_ids) * len(b_ids)
            n_links += n
            if n < 16:
                for x in a_ids:
                    for y in b_ids:
                        links += x * SPAN + y, 1
            else:
                b_times = Counter(b_ids).items()
                for x, times in Counter(a_ids).items():
                    for y, more in b_times:
                        links += x * SPAN + y, times * more
            a0, b0 = a1, b1
        return ";".join(texts), (len(a), len(b), len(groups), n_links), struct.pack("<" + "Iq" * (len(links) // 2), *links)

    def texts(self, texts: list[str | None]) -> Iterator[tuple[str, tuple[int, int, int, int], bytes]]:
        """Alignment of each whole text."""
        words = [(_BETWEEN.split(t) if _OTHER_SPACES.search(t) else t.split(" ")) if t else [] for t in texts]
        new = [w for w in set().union(*words) if w not in self]
        self.update(zip(new, map(self.aligned, new, self.b.encode(new, num_threads=1))))
        for own in words:
            parts = [self[w] for w in own]
            if parts and None not in parts:
                groups, counts, links = zip(*parts)
                yield ";".join(groups), tuple(map(sum, zip(*counts))), b"".join(links)
            else:
                yield "", (0, 0, 0, 0), b""
        if len(self) > self.LIMIT:
            self.clear()


def aligned_tokens(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """For each document: ``groups``, four counts, and its distinct ``links`` with how many ``times`` each occurs.

    ``a_path`` names a byte-level BPE vocabulary (JSON), which reads a space and the text; ``b_path`` a ``sentencepiece``
    model, which adds the space itself.  A group is written ``a1,a2|b1``, groups are parted by ``;``.  Every token of a group is
    linked with every token of the other side.  Null and empty texts, and texts whose bytes a tokenizer changes, have no tokens.
    Repeated rows and ids stay rows of their own; other columns are ignored.
    """
    counts = ("n_a", "n_b", "n_groups", "n_links")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner.shared(a_path, b_path)
        for batch in batches:
            for start in range(0, batch.num_rows, _DOCS):
                ids, texts = batch.slice(start, _DOCS).columns
                groups, numbers, links = zip(*aligner.texts(texts.to_pylist()))
                pairs = np.frombuffer(b"".join(links), _LINK)
                doc = np.repeat(np.arange(len(links), dtype=np.uint64), [len(x) // _LINK.itemsize for x in links])
                key = doc << np.uint64(32) | pairs["link"]
                order = np.argsort(key, kind="stable")
                key = key[order]
                firsts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][: len(key)])
                times = np.add.reduceat(pairs["times"][order], firsts) if len(key) else np.zeros(0, np.int64)
                offsets = pa.array(np.searchsorted(key[firsts] >> np.uint64(32), np.arange(len(links) + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(groups), *map(pa.array, np.array(numbers, np.int64).T.copy()),
                     pa.ListArray.from_arrays(offsets, pa.array((key[firsts] & np.uint64(0xFFFFFFFF)).astype(np.int32))),
                     pa.ListArray.from_arrays(offsets, pa.array(times))],
                    names=["doc_id", "groups", *counts, "links", "times"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        align, f"doc_id {kind}, groups string, {', '.join(f'{c} long' for c in counts)}, links array<int>, times array<long>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """Each distinct link, the number of documents that hold it (``n``), and whether no link of its first id has more (``best``)."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.floor(F.col("link") / SPAN)))
    return counts.withColumn("best", F.col("n") == most)


def link_agreement(aligned: DataFrame) -> DataFrame:
    """Adds ``n_best``, the links that are the most usual of their first id, and ``count_sum``, the documents that hold each link.

    ``aligned`` should be a written table, because it is read more than once.  The counts go to the tasks in parts of bounded size,
    whatever their number; each part adds to the two sums.
    """
    spark = aligned.sparkSession
    counts = stored(link_counts(aligned), "token-links")
    parts = -(-counts.count() // LINKS_AT_ONCE) or 1
    out = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for part in range(parts):
        if part:
            out = stored(out, "token-link-sums")
        table = counts.where(F.col("link") % parts == part).orderBy("link").toArrow()
        link, n, best = (table[c].to_numpy() for c in ("link", "n", "best"))
        sent = spark.sparkContext.broadcast((link.astype(np.int32), np.where(best, n, -n)))

        def add(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            link, n = sent.value
            for b in batches:
                links, times = b["links"], b["times"].flatten().to_numpy()
                mine = links.flatten().to_numpy()
                at = np.minimum(np.searchsorted(link, mine), max(len(link) - 1, 0))
                found = n[at] * (link[at] == mine) if len(link) else np.zeros(len(mine), np.int64)
                ends = np.r_[0, np.cumsum(links.value_lengths().to_numpy())]
                total = lambda x: pa.array(np.diff(np.r_[0, np.cumsum(x)][ends]))
                columns = {name: b[name] for name in b.schema.names}
                columns["n_best"] = pc.add(b["n_best"], total(times * (found > 0)))
                columns["count_sum"] = pc.add(b["count_sum"], total(times * np.abs(found)))
                yield pa.RecordBatch.from_pydict(columns)

        out = out.mapInArrow(add, out.schema)
    return out.drop("links", "times")


def tokenizer_paths() -> tuple[str, str]:
    """The byte-level vocabulary and the piece model in the folder that ``TOKENIZER_DIR`` names."""
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
