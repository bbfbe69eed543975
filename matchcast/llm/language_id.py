"""Language identification with nearest centroids.

A text becomes a vector of hashed letter trigrams weighted by TF-IDF.  Each language is described by several
centroids, found by clustering its training texts, and a text gets the language of the centroid with the greatest
cosine.  A text is rejected if it is much farther from that centroid than texts of the language are.  What is usual depends on
how much a text holds, so it is measured on pieces of the training texts of every length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.common import few

DIMS = 4096
UNKNOWN = "und"
SHARPNESS = 25.0
#: A text is rejected below MARGIN times the cosine that all but LOW of a language's texts reach.
LOW, MARGIN = 0.01, 0.8
#: Texts are compared with others whose number of distinct trigrams rounds to the same power of two.
LEVELS = DIMS.bit_length()


@dataclass(frozen=True)
class LanguageModel:
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    #: Least cosine for each centroid's language and each power of two of distinct trigrams.
    least: np.ndarray


def trigram_counts(text: str) -> np.ndarray:
    """How often each hashed trigram of UTF-8 bytes occurs; runs of ASCII non-letters count as one space."""
    raw = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)
    letters = np.where(raw >= 97, raw, 32).astype(np.uint32)
    keep = np.ones(len(letters), bool)
    keep[1:] = (letters[1:] != 32) | (letters[:-1] != 32)
    b = letters[keep]
    code = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761) >> np.uint32(20)
    return np.bincount(code, minlength=DIMS)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = np.log1p(counts).astype(np.float32) * idf
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-9)


def _clustered(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means that starts from texts far from one another."""
    centres = x[:1]
    while len(centres) < min(k, len(x)):
        centres = np.vstack([centres, x[np.argmin((x @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        own = np.argmax(x @ centres.T, axis=1)
        sums = np.stack([x[own == i].sum(axis=0) if (own == i).any() else c for i, c in enumerate(centres)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def _pieces(text: str) -> list[str]:
    """The text, and a piece from its middle for every power of two of characters below its length."""
    sizes = [1 << k for k in range((len(text) - 1).bit_length())] if text else []
    return [text[(len(text) - n) // 2 :][:n] for n in sizes] + [text]


def _usual_cosines(text: str, idf: np.ndarray, centroids: np.ndarray, sums: np.ndarray) -> list[tuple[float, float]]:
    """(distinct trigrams, cosine) of a training text and its pieces.  The text itself is taken out of its centroid first."""
    counts = np.stack([trigram_counts(x) for x in _pieces(text)])
    x = _vectors(counts, idf)
    others = sums.copy()
    others[np.argmax(centroids @ x[-1])] -= x[-1]
    others /= np.maximum(np.linalg.norm(others, axis=1, keepdims=True), 1e-3)
    return list(zip((counts > 0).sum(axis=1).astype(float), (x @ others.T).max(axis=1).astype(float)))


def _least_cosines(sizes: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """Rejection limit at each level; levels without a text take theirs from the levels beside them."""
    level = np.round(np.log2(np.maximum(sizes, 1)))
    held = np.unique(level)
    return np.interp(np.arange(LEVELS), held, [MARGIN * np.quantile(cosines[level == k], LOW) for k in held])


def fit_languages(labelled: DataFrame, per_language: int = 500, clusters: int = 3) -> LanguageModel:
    """Fit centroids on ``labelled`` (doc_id, text, lang).

    ``per_language`` bounds the fit: about that many texts of each language are used, chosen by a hash of id and text.
    Rows without a text or a language are left out.
    """
    rows = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("lang_rows"))
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_003)) / 1_000_003
    sample = rows.join(F.broadcast(sizes), "lang").where(draw * F.col("lang_rows") < per_language).select("lang", "text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            counts = [np.minimum(trigram_counts(x), 65535).astype("<u2").tobytes() for x in b.column("text").to_pylist()]
            yield pa.record_batch([b.column("lang").cast(pa.string()), pa.array(counts, pa.binary())], ["lang", "counts"])

    fitted = sorted((r.lang, bytes(r.counts)) for r in sample.mapInArrow(counted, "lang string, counts binary").collect())
    if not fitted:
        return LanguageModel(np.ones(DIMS, np.float32), np.zeros((0, DIMS), np.float32), [], np.zeros((0, LEVELS)))
    counts = np.stack([np.frombuffer(c, "<u2") for _, c in fitted])
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 0.1
    x = _vectors(counts, idf)
    names = np.array([lang for lang, _ in fitted])
    centroids, languages, clusters_of = [], [], {}
    for lang in sorted(set(names)):
        own = _clustered(x[names == lang], clusters)
        centroids.append(own)
        languages += [lang] * len(own)
        nearest = np.argmax(x[names == lang] @ own.T, axis=1)
        clusters_of[lang] = own, np.stack([x[names == lang][nearest == i].sum(axis=0) for i in range(len(own))])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [(lang, *usual) for lang, text in zip(b.column("lang").to_pylist(), b.column("text").to_pylist())
                    for usual in _usual_cosines(text, idf, *clusters_of[lang])]
            lang, size, cosine = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch([pa.array(lang, pa.string()), pa.array(size, pa.float64()), pa.array(cosine, pa.float64())],
                                  ["lang", "size", "cosine"])

    usual = sample.mapInArrow(measured, "lang string, size double, cosine double").toArrow()
    of, size, cosine = (usual.column(c).to_numpy() for c in ("lang", "size", "cosine"))
    least = {lang: _least_cosines(size[of == lang], cosine[of == lang]) for lang in clusters_of}
    return LanguageModel(idf, np.vstack(centroids).astype(np.float32), languages, np.stack([least[lang] for lang in languages]))


def identify(texts: list[str | None], model: LanguageModel) -> list[tuple[str, float, float, bool]]:
    """Language, confidence from 0 to 1, cosine to the nearest centroid and whether it is rejected, for each text."""
    out = [(UNKNOWN, 0.0, 0.0, True)] * len(texts)
    rows = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
    if not model.languages:
        return out
    names = sorted(set(model.languages))
    owner = np.array([names.index(x) for x in model.languages])
    for start in range(0, len(rows), 64):
        part = rows[start : start + 64]
        counts = np.stack([trigram_counts(texts[i]) for i in part])
        level = np.log2(np.maximum((counts > 0).sum(axis=1), 1))
        cosines = _vectors(counts, model.idf) @ model.centroids.T
        best = np.stack([cosines[:, owner == k].max(axis=1) for k in range(len(names))], axis=1)
        power = np.exp(SHARPNESS * (best - best.max(axis=1, keepdims=True)))
        nearest = cosines.argmax(axis=1)
        for i, k, p, c, n in zip(part, nearest, power.max(axis=1) / power.sum(axis=1), cosines.max(axis=1), level):
            least = np.interp(n, np.arange(LEVELS), model.least[k])
            out[i] = (model.languages[k], min(float(p), 1.0), min(max(float(c), 0.0), 1.0), bool(c < least))
    return out


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per row of ``docs``: doc_id, lang_pred, score, cosine and rejected.

    ``lang_pred`` is the nearest centroid's language, or ``und`` for a text that is null or has no letter.  Such a text
    is rejected, and so is one much farther from its centroid than training texts with as many distinct trigrams.  Only the
    text is looked at.
    """
    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in few(batches):
            found = identify(b.column("text").to_pylist(), model)
            lang, score, cosine, rejected = zip(*found) if found else ((), (), (), ())
            yield pa.record_batch([b.column("doc_id"), pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                                   pa.array(cosine, pa.float64()), pa.array(rejected, pa.bool_())],
                                  ["doc_id", "lang_pred", "score", "cosine", "rejected"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        predicted, f"doc_id {kind}, lang_pred string, score double, cosine double, rejected boolean")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without the rows that ``predict_languages`` rejects; all columns stay as they are."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in few(batches):
            found = identify(b.column("text").to_pylist(), model)
            yield b.filter(pa.array([not rejected for *_, rejected in found], pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)
