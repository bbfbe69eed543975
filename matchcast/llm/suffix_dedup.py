"""Removal of long byte strings that occur earlier in the corpus, by a radix sort of suffixes to a limited depth.

Only suffixes that can share their first ``WIDTH`` bytes are sorted.  The first digit is the least gram of a window: equal
windows have the same one.  Grams that occur once in the corpus end there, and with them most suffixes.  The others are dealt to
tasks by gram and sorted by their next digits, from the most significant on, each pass keeping only groups of two or more.  After
the last digit a group is exactly one repeated window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.llm.common import NO_ID, doc_key, mixed, stored, utf8

WIDTH, GRAM, DIGIT = 100, 24, 25
_GRAMS = WIDTH - GRAM + 1
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15


def block_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from each position on."""
    part, width, done, out = _BYTES[data], 1, 0, None
    while size:
        power = np.uint64(pow(_BASE, width, 2**64))
        if size & 1:
            out = part if out is None else out[: len(part) - done] * power + part[done:]
            done += width
        size >>= 1
        if size:
            part = part[:-width] * power + part[width:]
            width *= 2
    return mixed(out)


def _sliding(x: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``size`` values."""
    width = 1
    while 2 * width <= size:
        x = pick(x[:-width], x[width:])
        width *= 2
    return pick(x[: len(x) - (size - width)], x[size - width :]) if size > width else x


def window_grams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all grams, and for each window of ``WIDTH`` bytes the least of the grams in it."""
    grams = block_hashes(data, GRAM)
    return grams, _sliding(grams, _GRAMS, np.minimum)


def chosen_grams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct least grams of a text's windows, and whether each stands in more than one place."""
    grams, least = window_grams(data)
    edge = np.zeros(_GRAMS - 1, np.uint64)
    chosen = grams[_sliding(np.concatenate([edge, least, edge]), _GRAMS, np.maximum) == grams]
    values, counts = np.unique(chosen, return_counts=True)
    return values, counts > 1


def repeated_windows(groups: np.ndarray, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Radix sort of the suffixes at ``starts``: (window, first window equal to it) for each that has an earlier one.

    ``groups`` holds the suffixes' first digit, and suffixes of one group are given in corpus order.  Each pass sorts by a hash of
    group and digit: equal suffixes come to stand together, and no other order is needed, so one quick sort does.
    """
    digits = block_hashes(data, DIGIT)
    order, group = np.arange(len(starts)), groups
    first = order
    for depth in range(0, WIDTH, DIGIT):
        digit = digits[starts[order] + depth]
        key = mixed(mixed(group.view(np.uint64)) + digit)
        turn = np.argsort(key)
        order, key = order[turn], key[turn]
        alike = np.append(False, key[1:] == key[:-1])[: len(key)]
        several = alike | np.append(alike[1:], False)[: len(key)]
        order, new = order[several], ~alike[several]
        group = np.cumsum(new) - 1
        first = np.minimum.reduceat(order, np.flatnonzero(new))[group] if len(order) else order
    later = order != first
    return order[later], first[later]


def _runs(mask_change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    heads = np.flatnonzero(mask_change)
    return heads, np.append(heads[1:], len(mask_change))


def repeated_spans(docs: DataFrame, group_rows: int = 50_000) -> DataFrame:
    """(doc, text_hash, spans): byte ranges of each text that repeat an earlier string of ``WIDTH`` bytes.

    Windows are ranked by doc_id, then by a hash of the text for texts that share an id, then by offset.
    Grams in more than ``group_rows`` documents could fill a task, so their windows are dealt out one by one by content.
    """
    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = []
            for doc, text in zip(b.column("doc").to_pylist(), utf8(b.column("text"))):
                if len(text) >= WIDTH:
                    values, twice = chosen_grams(np.frombuffer(text, np.uint8))
                    found.append((np.full(len(values), doc), values.view(np.int64), twice))
            columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)]
            yield pa.record_batch([pa.array(c) for c in columns], ["doc", "gram", "twice"])

    texts = docs.select(doc_key().alias("doc"), "text")
    holders = F.count("*").over(Window.partitionBy("gram"))
    shared = stored(texts.mapInArrow(grams, "doc bigint, gram bigint, twice boolean").withColumn("n", holders)
              .where("n > 1 or twice").groupBy("doc")
              .agg(F.collect_set(F.when(F.col("n") <= group_rows, F.col("gram"))).alias("grams"),
                   F.collect_set(F.when(F.col("n") > group_rows, F.col("gram"))).alias("hot")), "shared-grams")

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for doc, mark, text, some in zip(b.column("doc").to_pylist(), b.column("text_hash").to_pylist(), utf8(b.column("text")),
                                             b.column("grams").to_pylist()):
                if len(text) >= WIDTH:
                    least = window_grams(np.frombuffer(text, np.uint8))[1].view(np.int64)
                    heads, ends = _runs(np.append(True, least[1:] != least[:-1]))
                    for i in np.flatnonzero(np.isin(least[heads], some)):
                        rows.append((int(least[heads[i]]), doc, mark, int(heads[i]), text[heads[i] : ends[i] + WIDTH - 1]))
            columns = list(zip(*rows)) or [()] * 5
            names = ["gram", "doc", "text_hash", "start", "bytes"]
            yield pa.record_batch([pa.array(c, pa.binary() if n == "bytes" else pa.int64()) for c, n in zip(columns, names)], names)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for doc, mark, text, some in zip(b.column("doc").to_pylist(), b.column("text_hash").to_pylist(), utf8(b.column("text")),
                                             b.column("hot").to_pylist()):
                if len(text) >= WIDTH:
                    least = window_grams(np.frombuffer(text, np.uint8))[1].view(np.int64)
                    rows += [(xxhash.xxh3_128_digest(text[s : s + WIDTH]), doc, mark, int(s)) for s in np.flatnonzero(np.isin(least, some))]
            columns = list(zip(*rows)) or [()] * 4
            names = ["digest", "doc", "text_hash", "start"]
            yield pa.record_batch([pa.array(c, pa.binary() if n == "digest" else pa.int64()) for c, n in zip(columns, names)], names)

    marked = texts.withColumn("text_hash", F.xxhash64("text")).join(shared, "doc")

    def ranges(table: pa.Table) -> pa.RecordBatch:
        doc, mark, start, gram = (table.column(c).to_numpy() for c in ("doc", "text_hash", "start", "gram"))
        raw = table.column("bytes").to_pylist()
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        base = np.cumsum(sizes) - sizes
        windows = sizes - WIDTH + 1
        row = np.repeat(np.arange(len(raw)), windows)
        step = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        at, first = repeated_windows(gram[row], np.frombuffer(b"".join(raw), np.uint8), base[row] + step)
        offset = start[row] + step
        own = (doc[row[at]] == doc[row[first]]) & (mark[row[at]] == mark[row[first]]) & (offset[at] == offset[first])
        at = np.sort(at[~own])
        heads, ends = _runs(np.append(True, (at[1:] != at[:-1] + 1) | (row[at[1:]] != row[at[:-1]]))[: len(at)])
        last = at[ends - 1] if len(at) else at
        of = row[at[heads]]
        return pa.record_batch([pa.array(c) for c in (doc[of], mark[of], offset[at[heads]], offset[last] + WIDTH)],
                               ["doc", "text_hash", "start", "end"])

    def sorted_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for b in batches:
            waiting.append(b)
            if sum(x.num_rows for x in waiting) < group_rows:
                continue
            table = pa.Table.from_batches(waiting)
            gram = table.column("gram").to_numpy()
            whole = int(np.searchsorted(gram, gram[-1]))
            if whole:
                yield ranges(table.slice(0, whole))
            waiting = table.slice(whole).combine_chunks().to_batches()
        if sum(x.num_rows for x in waiting):
            yield ranges(pa.Table.from_batches(waiting))

    ranked = ["doc", "text_hash", "start"]
    found = (marked.mapInArrow(suffixes, "gram bigint, doc bigint, text_hash bigint, start bigint, bytes binary")
             .repartition("gram").sortWithinPartitions("gram", *ranked)
             .mapInArrow(sorted_suffixes, "doc bigint, text_hash bigint, start bigint, end bigint"))
    if shared.where(F.size("hot") > 0).limit(1).count():
        place = F.dense_rank().over(Window.partitionBy("digest").orderBy(*ranked))
        hot = (marked.where(F.size("hot") > 0).mapInArrow(windows, "digest binary, doc bigint, text_hash bigint, start bigint")
               .withColumn("place", place).where("place > 1").select(*ranked, (F.col("start") + WIDTH).alias("end")))
        found = found.unionByName(hot)
    return found.groupBy("doc", "text_hash").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans and the bytes that are left, as ``kept``.

    A byte goes if it lies in a string of ``WIDTH`` bytes that also starts earlier: in a smaller doc_id, or further up in the same
    text; the two may overlap.  Texts are UTF-8 and judged as they came in.  A null text is empty, and a null doc_id is below
    all others.  Rows that repeat both id and text count as one document and get the same result.
    """
    spans = repeated_spans(docs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for text, found in zip(utf8(b.column("text")), b.column("spans").to_pylist()):
                at, runs, pieces, end = 0, 0, [], -1
                for s in sorted((s["start"], s["end"]) for s in found or ()):
                    if s[0] > end:
                        runs += 1
                        pieces.append(text[at : s[0]])
                    at = end = max(end, s[1])
                kept = b"".join([*pieces, text[at:]])
                rows.append((len(text), len(text) - len(kept), runs, kept))
            size, gone, runs, kept = zip(*rows) if rows else ((),) * 4
            yield pa.record_batch([b.column("doc_id"), pa.array(size, pa.int64()), pa.array(gone, pa.int64()),
                                   pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                                  ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    texts = docs.select(doc_key().alias("doc"), "text").withColumn("text_hash", F.xxhash64("text"))
    return (texts.join(spans, ["doc", "text_hash"], "left")
            .select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "text", "spans")
            .mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"))
