"""Toxicity scores from the nearest labelled examples.

A text is a TF-IDF vector over the terms that tell toxic from other examples.  Its nearest examples by exact cosine vote with
weights that fall with distance.  The examples are held in an inverted index by blocks; each term's greatest weight in a
block bounds the cosines there, so blocks that can't hold a nearest example are passed over.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.common import doc_key

_PUNCTUATION = bytes(32 if b < 128 and not chr(b).isalnum() else b for b in range(256))
BLOCK = 64


def words_of(text: str) -> list[bytes]:
    """Lower-case words; ASCII punctuation separates them."""
    return text.lower().encode("utf-8", "replace").translate(_PUNCTUATION).split()


@dataclass
class ExampleIndex:
    """Labelled examples by term: ``postings`` gives for each term (example, weight) and (block, greatest weight)."""

    labels: np.ndarray
    example_ids: np.ndarray
    prior: float
    base: float
    idf: dict[int, float] = field(default_factory=dict)
    postings: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=dict)

    def vector(self, terms: dict[int, int]) -> dict[int, float]:
        weights = {t: (1 + np.log(n)) * self.idf[t] for t, n in terms.items()}
        length = np.sqrt(sum(w * w for w in weights.values()))
        return {t: w / length for t, w in weights.items()}

    def nearest(self, query: dict[int, float], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of greatest cosine, and the cosines; of equal ones the first examples count."""
        blocks = -(-len(self.labels) // BLOCK)
        bounds = np.zeros(blocks)
        for t, w in query.items():
            _, _, block, most = self.postings[t]
            bounds[block] += w * most
        cosines = np.zeros(len(self.labels))
        order, least = np.argsort(-bounds, kind="stable"), -1.0
        for start in range(0, blocks, 8):
            some = order[start : start + 8]
            if bounds[some[0]] + 1e-9 < least or bounds[some[0]] <= 0:
                break
            current = np.zeros(blocks, bool)
            current[some] = True
            for t, w in query.items():
                rows, weights, _, _ = self.postings[t]
                here = current[rows // BLOCK]
                cosines[rows[here]] += w * weights[here]
            if len(cosines) >= k:
                least = np.partition(cosines, -k)[-k]
        best = np.lexsort((np.arange(len(cosines)), -cosines))[:k]
        best = best[cosines[best] > 0]
        return best, cosines[best]

    def score(self, text: str, k: int) -> tuple[float, list[int], int]:
        """Probability of the toxic label, the ids of the nearest examples and the number of terms used."""
        found = {t: n for w, n in Counter(words_of(text)).items() if (t := xxhash.xxh3_64_intdigest(w)) in self.idf}
        if not found:
            return self.base, [], 0
        rows, cosines = self.nearest(self.vector(found), k)
        votes = (cosines / cosines[0]) ** 2
        score = (votes @ self.labels[rows] + self.prior) / (votes.sum() + 1)
        return float(min(max(score, 0.0), 1.0)), self.example_ids[rows[:5]].tolist(), len(found)


def fit_examples(docs: DataFrame, labels: DataFrame, per_class: int = 1500, least_examples: int = 4) -> ExampleIndex:
    """Index examples from ``docs`` (doc_id, text) with the labels of ``labels`` (doc_id, toxic).

    ``per_class`` bounds the fit: about that many toxic and as many other documents are used, chosen by a hash of the id.
    Terms count if they follow at least ``least_examples`` different words and clearly tell toxic from other examples.
    A document with several labels is toxic if one of them says so.  Null labels and ids are left out.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in known.where("toxic in (0, 1)").groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, per_class / max(sizes.get(1, 0), 1)).otherwise(per_class / max(sizes.get(0, 0), 1))
    drawn = known.where("toxic in (0, 1)").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003 < share)

    def hashed(word: bytes) -> int:
        h = xxhash.xxh3_64_intdigest(word)
        return h - (h >> 63 << 64)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for doc, toxic, text in zip(*(b.column(c).to_pylist() for c in ("doc_id", "toxic", "text"))):
                words = words_of(text or "")
                before = dict(zip(words[::-1], [*words[-2::-1], b""]))
                rows += [(doc, toxic, hashed(w), n, hashed(before[w])) for w, n in Counter(words).items()]
            doc, toxic, term, n, before = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.record_batch([pa.array(doc), pa.array(toxic.astype(np.int32)), pa.array(term), pa.array(n), pa.array(before)],
                                  ["doc_id", "toxic", "term", "n", "before"])

    # At most about twice per_class ids, so they fit into every executor.
    examples = docs.select(doc_key().alias("doc_id"), "text").join(F.broadcast(drawn.select(F.col("doc_id").cast("long"), "toxic")), "doc_id")
    terms = examples.mapInArrow(counted, "doc_id bigint, toxic int, term bigint, n bigint, before bigint")
    toxic_n, other_n = min(per_class, sizes.get(1, 0)) or 1, min(per_class, sizes.get(0, 0)) or 1
    p, q = F.col("toxic_docs") / toxic_n, F.col("other_docs") / other_n
    # Words of a text that was copied many times always follow the same word; they count once.
    telling = (terms.groupBy("term", "before").agg(F.max("toxic").alias("toxic"), F.max(1 - F.col("toxic")).alias("other"))
               .groupBy("term").agg(F.sum("toxic").alias("toxic_docs"), F.sum("other").alias("other_docs"))
               .where(F.col("toxic_docs") + F.col("other_docs") >= least_examples)
               .where(F.abs(p - q) > 3.5 * F.sqrt((p + q) / 2 * (1 / toxic_n + 1 / other_n)))
               .where((p > 4 * q) | (q > 4 * p)))
    rows = terms.join(telling.select("term"), "term").select("doc_id", "term", "n").collect()
    members = sorted((r.doc_id, r.toxic) for r in drawn.collect())

    place = {doc: i for i, (doc, _) in enumerate(members)}
    toxic = np.array([t for _, t in members], float)
    rate = sizes.get(1, 0) / max(1, sum(sizes.values()))
    with_terms = {r.doc_id for r in rows}
    without = {t: sum(1 for d, x in members if x == t and d not in with_terms) * sizes.get(t, 0) / max(1, (toxic == t).sum()) for t in (0, 1)}
    index = ExampleIndex(toxic, np.array([d for d, _ in members], np.int64), rate, (without[1] + rate) / (without[0] + without[1] + 1))
    by_doc: dict[int, dict[int, int]] = {}
    for r in rows:
        by_doc.setdefault(place[r.doc_id], {})[r.term & 0xFFFFFFFFFFFFFFFF] = r.n
    holders: dict[int, int] = {}
    for held in by_doc.values():
        for t in held:
            holders[t] = holders.get(t, 0) + 1
    index.idf = {t: float(np.log((1 + len(members)) / n)) + 0.1 for t, n in holders.items()}
    lists: dict[int, list[tuple[int, float]]] = {}
    for i in sorted(by_doc):
        for t, w in index.vector(by_doc[i]).items():
            lists.setdefault(t, []).append((i, w))
    for t, entries in lists.items():
        at, weights = np.array([i for i, _ in entries]), np.array([w for _, w in entries])
        block, start = np.unique(at // BLOCK, return_index=True)
        index.postings[t] = at, weights, block, np.maximum.reduceat(weights, start)
    return index


def toxicity_scores(docs: DataFrame, index: ExampleIndex, k: int = 15, threshold: float = 0.7) -> DataFrame:
    """One row per row of ``docs``: doc_id, score, predicted, evidence (ids of the nearest examples) and terms used.

    The score is the estimated probability of the toxic label.  A text without any telling term, such as a null or empty
    one, gets the rate of toxic labels among examples without such terms.  Only the text is looked at.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [index.score(t or "", k) for t in b.column("text").to_pylist()]
            yield pa.record_batch([b.column("doc_id"), pa.array([s for s, _, _ in found], pa.float64()),
                                   pa.array([int(s >= threshold) for s, _, _ in found], pa.int32()),
                                   pa.array([e for _, e, _ in found], pa.list_(pa.int64())),
                                   pa.array([n for _, _, n in found], pa.int64())],
                                  ["doc_id", "score", "predicted", "evidence", "terms"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scored, f"doc_id {kind}, score double, predicted int, evidence array<bigint>, terms bigint")
