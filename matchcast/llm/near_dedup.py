"""Near-duplicate documents by MinHash, with odd sketches to check candidates.

Each document's word shingles give a row of minima.  Equal runs of minima (bands) make candidates.  The minima are also folded into
a bitmap by parity: the bits in which two bitmaps differ tell how many minima differ, precisely so for similar
documents.  Candidates that pass this test are confirmed on their full shingle sets.  Where a band holds too many documents that
no link joins, such as pages around one long notice, candidates are found by their rarest shingles instead, which loses none.

Documents with the same shingle set count as one.  A large group of near copies is not compared pair by pair: first each
member is compared with the leaders of its bands, and then only with members that are not in its component yet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchcast.llm.common import NO_ID, doc_key, few, free_name, mixed, shingle_set, stored, utf8
from matchcast.llm.components import connected_components

SAMPLES, BANDS, BAND_ROWS, SKETCH_WORDS = 256, 32, 4, 16
SHARE = (3, 4)
CROWDED_PAIRS = 1_000_000
_FACTORS = mixed(np.arange(1, SAMPLES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_SHIFTS = mixed(np.arange(1001, SAMPLES + 1001, dtype=np.uint64)).astype(np.uint32)
SIGNATURES = "doc_id bigint, text_hash bigint, n_shingles bigint, digest binary, sketch array<bigint>, parity array<bigint>, bands array<bigint>"


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each of ``SAMPLES`` hash functions over a shingle set."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(x), 512):
        values = (x[None, start : start + 512] ^ _SHIFTS[:, None]) * _FACTORS[:, None]
        np.minimum(low, (values ^ values >> np.uint32(15)).min(axis=1), out=low)
    return low


def odd_sketch(low: np.ndarray) -> np.ndarray:
    """Bitmap in which each bit is the parity of the samples that fall on it."""
    bits = 64 * SKETCH_WORDS
    place = mixed(low.astype(np.uint64) << np.uint64(16) | np.arange(SAMPLES, dtype=np.uint64)) % np.uint64(bits)
    odd = np.bincount(place.astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def set_parity(shingles: np.ndarray) -> np.ndarray:
    """Odd sketch of the whole shingle set.  Each shingle that only one of two sets has changes one bit at most."""
    odd = np.bincount((shingles % np.uint64(64 * SKETCH_WORDS)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def most_differing_bits(similarity: float, spread: float = 4.0) -> int:
    """Bits in which the sketches of documents this similar differ at most, ``spread`` standard deviations of the samples allowed."""
    least = max(0.0, similarity - spread * math.sqrt(similarity * (1 - similarity) / SAMPLES))
    bits = 64 * SKETCH_WORDS
    mean = bits / 2 * (1 - (1 - 2 / bits) ** (2 * SAMPLES * (1 - least)))
    return math.ceil(mean + 2 * math.sqrt(mean / 2))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(doc_key().alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")


def signatures(docs: DataFrame, words: int = 5) -> DataFrame:
    """One row for each document with its shingle count, the digest of its shingle set, its sketch and its band keys."""
    turn = mixed(np.arange(1, BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in few(batches):
            sizes, digests, sketches, parities, bands = [], [], [], [], []
            for text in utf8(b.column("text")):
                shingles = shingle_set(text, words)
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                if len(shingles):
                    low = minima(shingles)
                    rows = low[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).astype(np.uint64)
                    sketches.append(odd_sketch(low))
                    parities.append(set_parity(shingles))
                    bands.append(mixed((rows * turn).sum(axis=1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
                else:
                    sketches.append(None)
                    parities.append(None)
                    bands.append(None)
            yield pa.record_batch([b.column("doc_id"), b.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                                   pa.array(sketches, pa.list_(pa.int64())), pa.array(parities, pa.list_(pa.int64())),
                                   pa.array(bands, pa.list_(pa.int64()))],
                                  ["doc_id", "text_hash", "n_shingles", "digest", "sketch", "parity", "bands"])

    return _keyed(docs).mapInArrow(signed, SIGNATURES).withColumn("node", F.xxhash64("digest"))


def _differing(a: str, b: str) -> Column:
    """Number of bits in which two sketches differ.

    One term for each word would make a method that the JVM doesn't compile, and joins on it many times slower.
    """
    bits = F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(bits, F.lit(0), lambda total, n: total + n)


def _may_link(limit: int) -> Column:
    """Whether the sizes and sketches of ``marks_a`` and ``marks_b`` allow a link.

    Of two sets as similar as required, the smaller has at least that share of the greater one's size.  They differ in at most
    a seventh of their summed sizes, and in no more bits of parity.
    """
    a, b = F.col("marks_a.n_shingles"), F.col("marks_b.n_shingles")
    most = (a + b) * (SHARE[1] - SHARE[0]) / (SHARE[1] + SHARE[0])
    return (SHARE[1] * F.least(a, b) >= SHARE[0] * F.greatest(a, b)) & (_differing("marks_a.sketch", "marks_b.sketch") <= limit) & (_differing("marks_a.parity", "marks_b.parity") <= most)


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle sets are similar enough."""
    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in few(batches):
            keep = []
            for x, y in zip(b.column("set_a").to_pylist(), b.column("set_b").to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                union = len(np.union1d(x, y))
                keep.append(SHARE[1] * (len(x) + len(y) - union) >= SHARE[0] * union)
            yield b.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.select("a", "b").join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
            .mapInArrow(confirmed, "a bigint, b bigint"))


def _sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(node, shingles) for the documents ``wanted`` (doc_id, text_hash)."""
    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in few(batches):
            sets = [shingle_set(t, words).tobytes() for t in utf8(b.column("text"))]
            yield pa.record_batch([pa.array([xxhash.xxh3_128_digest(x) for x in sets], pa.binary()), pa.array(sets, pa.binary())],
                                  ["digest", "shingles"])

    texts = _keyed(docs).join(wanted, ["doc_id", "text_hash"], "left_semi").select("text")
    return texts.mapInArrow(made, "digest binary, shingles binary").select(F.xxhash64("digest").alias("node"), "shingles")


def _between(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Of ``pairs`` (a, b, bits), the most similar one between any two components that ``links`` make so far."""
    found = connected_components(links)
    for side in ("a", "b"):
        pairs = (pairs.join(found.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}")), side, "left")
                 .withColumn(f"of_{side}", F.coalesce(f"of_{side}", side)))
    return (pairs.where("of_a <> of_b").groupBy(F.least("of_a", "of_b").alias("low"), F.greatest("of_a", "of_b").alias("high"))
            .agg(F.min(F.struct("bits", "a", "b")).alias("pair")).select("pair.a", "pair.b"))


def _placed(members: DataFrame, found: DataFrame) -> DataFrame:
    """``members`` with their component; a node without links is its own."""
    return members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _rarest_shingles(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """(band, node) with each node's rarest shingles among ``nodes`` as its bands.

    Two sets that are similar enough share at least ``SHARE`` of either.  So the rarest shingle that they share comes early in both:
    at most the rest of a set can come before it.  Shingles of one node only lead to no pair and are just counted.
    """
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in few(batches, 16):
            sets = [np.frombuffer(x, np.int64) for x in b.column("shingles").to_pylist()]
            sizes = np.array([len(x) for x in sets], np.int64)
            yield pa.record_batch([np.repeat(b.column("node").to_numpy(), sizes), np.concatenate(sets), np.repeat(sizes, sizes)],
                                  ["node", "band", "size"])

    shingles = sets.join(nodes, "node", "left_semi").select("node", "shingles").mapInArrow(listed, "node bigint, band bigint, size bigint")
    shared = shingles.join(shingles.groupBy("band").agg(F.count("*").alias("held")).where("held > 1"), "band")
    node = Window.partitionBy("node")
    early = F.floor(F.col("size") * (SHARE[1] - SHARE[0]) / SHARE[1]) + 1
    return (shared.withColumn("place", F.row_number().over(node.orderBy("held", "band")) + F.col("size") - F.count("*").over(node))
            .where(F.col("place") <= early).select("band", "node"))


def _without_crowds(members: DataFrame, sets: DataFrame, found: DataFrame) -> DataFrame:
    """``members`` (band, node), with bands that would make more than ``CROWDED_PAIRS`` pairs replaced by their nodes' rarest shingles."""
    sizes = _placed(members, found).groupBy("band", "component").agg(F.count("*").alias("n"))
    crowded = stored(sizes.groupBy("band").agg(F.sum("n").alias("n"), F.max("n").alias("most"))
                     .where((F.col("n") - F.col("most")) * F.col("n") > CROWDED_PAIRS).select("band"), "crowded-bands")
    members = members.select("band", "node")
    if crowded.isEmpty():
        return members
    nodes = members.join(crowded, "band", "left_semi").select("node").distinct()
    return members.join(crowded, "band", "left_anti").unionByName(stored(_rarest_shingles(nodes, sets), "rarest-shingles"))


def _crossing(members: DataFrame, sketches: DataFrame, found: DataFrame, limit: int) -> DataFrame:
    """Pairs (a, b) of one band that are in different components so far and whose sketches are alike.

    Of the band's greatest component only pairs with other members are made, never those within it.
    """
    placed = _placed(members, found)
    split = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                       F.mode("component", True).alias("main")).where("low <> high")
    placed = placed.join(split.select("band", "main"), "band").join(sketches, "node")
    minor = placed.where("component <> main").select(
        "band", F.col("node").alias("a"), F.col("component").alias("from"), F.col("marks").alias("marks_a"))
    other = placed.select("band", F.col("node").alias("b"), F.col("component").alias("to"), F.col("marks").alias("marks_b"), "main")
    return (minor.join(other, "band")
            .where((F.col("from") != F.col("to")) & ((F.col("to") == F.col("main")) | (F.col("a") < F.col("b"))) & _may_link(limit))
            .select("a", "b").distinct())


def _grouped(docs: DataFrame, words: int) -> DataFrame:
    """One row per document with its group: ``first`` is the group's least (doc_id, text_hash).  Nodes are distinct shingle sets."""
    signed = stored(signatures(docs, words), "signatures")
    shingled = signed.where("n_shingles > 0")
    classes = shingled.groupBy("node").agg(F.min(F.struct("doc_id", "text_hash")).alias("leader"), F.count("*").alias("copies"))
    leaders = stored(shingled.join(classes.select("node", "leader.*"), ["node", "doc_id", "text_hash"], "left_semi").groupBy("node")
                     .agg(F.first(F.struct("n_shingles", "sketch", "parity")).alias("marks"), F.first("bands").alias("bands"),
                          F.first(F.struct("doc_id", "text_hash")).alias("leader")), "leaders")

    # A band's members are compared with the member whose hash is least, under one of four orders.
    banded = leaders.select("node", F.posexplode("bands").alias("order", "band"))
    rank = F.struct(F.xxhash64("node", F.col("order") % 4).alias("h"), F.col("node").alias("id"))
    heads = banded.groupBy("band").agg(F.min(rank)["id"].alias("head"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = stored(banded.join(heads, "band").select("band", "node", "head"), "band-members")
    wanted = leaders.join(members.select("node").distinct(), "node", "left_semi").select("leader.*")
    sets = stored(_sets(docs, wanted, words).dropDuplicates(["node"]), "shingle-sets")

    sketches = leaders.select("node", "marks")
    limit = most_differing_bits(SHARE[0] / SHARE[1])
    starred = stored(members.where("node <> head").select(F.col("node").alias("a"), F.col("head").alias("b")).distinct()
                     .join(sketches.select(F.col("node").alias("a"), F.col("marks").alias("marks_a")), "a")
                     .join(sketches.select(F.col("node").alias("b"), F.col("marks").alias("marks_b")), "b")
                     .where(_may_link(limit)).select("a", "b", _differing("marks_a.sketch", "marks_b.sketch").alias("bits")), "head-pairs")
    nearest = starred.groupBy("a").agg(F.min(F.struct("bits", "b"))["b"].alias("b"))
    links = stored(_confirmed(nearest, sets), "near-links")
    # Heads of different components are joined by the most similar pair between them, before members are compared with each other.
    links = stored(links.unionByName(_confirmed(_between(starred, links), sets)), "near-links")
    found = connected_components(links)
    links = links.unionByName(_confirmed(_crossing(_without_crowds(members, sets, found), sketches, found, limit), sets))

    placed = classes.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    firsts = placed.groupBy("component").agg(F.min("leader").alias("first"))
    return (signed.select("doc_id", "text_hash", "n_shingles", "node")
            .join(placed.join(firsts, "component").select("node", "copies", "first"), "node", "left"))


def near_duplicates(docs: DataFrame, words: int = 5) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept and copies.

    Documents are linked if they share at least three quarters of the union of their sets of ``words``-word shingles.  The
    component is the smallest doc_id that links lead to; only that document is kept.  ``copies`` counts the documents
    with the same shingle set.  A document without words is linked with nothing.  Rows that repeat a doc_id get one
    row each, and each is grouped by its own text; a null doc_id counts as one id below all others.
    """
    component = F.coalesce("first.doc_id", "doc_id")
    return _grouped(docs, words).select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "n_shingles", F.nullif(component, F.lit(NO_ID)).alias("component_id"),
        (F.col("doc_id") == component).alias("kept"), F.coalesce("copies", F.lit(1)).alias("copies"))


def drop_near_duplicates(docs: DataFrame, words: int = 5) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that with the smallest doc_id; all columns stay.

    Documents are told apart by id and text, so rows that share an id, or have none, are judged one by one.  Documents without
    words all stay.
    """
    keys = free_name(docs, "id_key"), free_name(docs, "text_key")
    rows = stored(_grouped(docs, words).where("n_shingles > 0").groupBy(F.col("doc_id").alias(keys[0]), F.col("text_hash").alias(keys[1]))
                  .agg(F.count("*").alias("n"), F.first("first").alias("first")).select(
                      *keys, "n", (F.struct(*keys) == F.struct("first.doc_id", "first.text_hash")).alias("stays")), "near-groups")
    left = docs.withColumns(dict(zip(keys, (doc_key(), F.xxhash64("text"))))).join(rows.where("not stays"), list(keys), "left_anti")
    repeated = rows.where("stays and n > 1").select(*keys)
    if not repeated.isEmpty():
        left = left.join(repeated, list(keys), "left_anti").unionByName(left.join(repeated, list(keys), "left_semi").dropDuplicates(list(keys)))
    return left.select(docs.columns)
