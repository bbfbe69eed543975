"""Masked pseudo-likelihood of documents under a small bidirectional network.

The network predicts each word from the two words on either side.  It predicts the word's class; the word's share of its class
comes from its count over the whole corpus.  A document's score is the sum of the log-probabilities of all its words.

Whole words are counted, and the counts stay in a DataFrame that scoring joins.  The number of classes is about the square root of
the number of distinct words.  Half of the classes hold one frequent word each; the others share the remaining words by hash.
Classes are predicted in two steps, a group and a class within it, so the work for a word grows only with the fourth root of the
vocabulary.  Every partition trains a copy of the network on all its documents, and the copies are averaged by the number of words
they have seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.llm.common import stored, utf8, word_hashes

HIDDEN, LEAST_GROUPS = 24, 8
#: Counts of the most frequent words go to every task, up to this many; those of all other words are joined.
COMMON = 1 << 16
CONTEXT = (-2, -1, 1, 2)


def word_keys(text: bytes) -> np.ndarray:
    return word_hashes(text.lower().split()).view(np.int64)


class WindowNetwork:
    """One hidden layer over the classes of the words around a masked word; ``groups`` groups of as many classes."""

    def __init__(self, weights: np.ndarray, groups: int) -> None:
        self.groups, shapes = groups, self.shapes(groups)
        self.weights = weights.astype(np.float32)
        self.near, self.bias, self.top, self.top_bias, self.out, self.out_bias = self._parts(self.weights, shapes)
        self.moment, self.square, self.steps = np.zeros_like(self.weights), np.zeros_like(self.weights), 0

    @staticmethod
    def shapes(groups: int) -> tuple[tuple[int, ...], ...]:
        return ((len(CONTEXT), groups**2 + 1, HIDDEN), (HIDDEN,), (HIDDEN, groups), (groups,), (groups, HIDDEN, groups), (groups, groups))

    @staticmethod
    def _parts(flat: np.ndarray, shapes: tuple[tuple[int, ...], ...]) -> list[np.ndarray]:
        ends = np.cumsum([int(np.prod(x)) for x in shapes])
        return [p.reshape(x) for p, x in zip(np.split(flat, ends[:-1]), shapes)]

    @classmethod
    def start(cls, mass: np.ndarray, groups: int, seed: int = 7) -> np.ndarray:
        rng = np.random.default_rng(seed)
        near, bias, top, _, out, _ = (rng.normal(0, 0.1, x) for x in cls.shapes(groups))
        inner = mass.reshape(groups, groups)
        total = inner.sum(axis=1)
        parts = [near, bias, top, np.log(total / total.sum()), out, np.log(inner / total[:, None])]
        return np.concatenate([p.ravel() for p in parts]).astype(np.float32)

    def _hidden(self, around: np.ndarray) -> np.ndarray:
        return np.tanh(self.bias + sum(self.near[j][around[j]] for j in range(len(CONTEXT))))

    def _by_group(self, target: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Each group that occurs in ``target``, which is sorted by group, and where its words are."""
        ends = np.cumsum(np.bincount(target // self.groups, minlength=self.groups)).tolist()
        for g, (start, end) in enumerate(zip([0, *ends[:-1]], ends)):
            if end > start:
                yield g, slice(start, end)

    @staticmethod
    def _normalised(scores: np.ndarray) -> np.ndarray:
        scores -= scores.max(axis=1, keepdims=True)
        scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
        return scores

    def log_probabilities(self, around: np.ndarray, target: np.ndarray) -> np.ndarray:
        order = np.argsort((target // self.groups).astype(np.int16), kind="stable")
        hidden, target = self._hidden(around[:, order]), target[order]
        found = self._normalised(hidden @ self.top + self.top_bias)[np.arange(len(target)), target // self.groups]
        for g, at in self._by_group(target):
            inner = self._normalised(hidden[at] @ self.out[g] + self.out_bias[g])
            found[at] += inner[np.arange(len(inner)), target[at] % self.groups]
        out = np.empty_like(found)
        out[order] = found
        return out

    def learn(self, around: np.ndarray, target: np.ndarray, rate: float = 0.02) -> None:
        """One Adam step on the mean log-probability of ``target``."""
        order = np.argsort((target // self.groups).astype(np.int16), kind="stable")
        around, target = around[:, order], target[order]
        hidden, slope = self._hidden(around), np.zeros_like(self.weights)
        near, bias, top, top_bias, out, out_bias = self._parts(slope, self.shapes(self.groups))

        def missed(scores: np.ndarray, right: np.ndarray) -> np.ndarray:
            scores -= scores.max(axis=1, keepdims=True)
            off = np.exp(scores, out=scores)
            off /= off.sum(axis=1, keepdims=True) * np.float32(len(target))
            off[np.arange(len(right)), right] -= np.float32(1 / len(target))
            return off

        off = missed(hidden @ self.top + self.top_bias, target // self.groups)
        top[:], top_bias[:] = hidden.T @ off, off.sum(axis=0)
        back = off @ self.top.T
        for g, at in self._by_group(target):
            off = missed(hidden[at] @ self.out[g] + self.out_bias[g], target[at] % self.groups)
            out[g], out_bias[g] = hidden[at].T @ off, off.sum(axis=0)
            back[at] += off @ self.out[g].T
        back *= 1 - hidden**2
        bias[:] = back.sum(axis=0)
        for j in range(len(CONTEXT)):
            order = np.argsort(around[j].astype(np.min_scalar_type(self.groups**2)), kind="stable")
            held = around[j][order]
            first = np.flatnonzero(np.r_[True, held[1:] != held[:-1]])
            near[j][held[first]] = np.add.reduceat(back[order], first, axis=0)
        self.steps += 1
        self.moment *= np.float32(0.9)
        self.moment += np.float32(0.1) * slope
        slope *= slope
        self.square *= np.float32(0.99)
        self.square += np.float32(0.01) * slope
        np.sqrt(self.square, out=slope)
        slope *= np.float32(1 / np.sqrt(1 - 0.99**self.steps))
        slope += np.float32(1e-8)
        np.divide(self.moment, slope, out=slope)
        slope *= np.float32(rate / (1 - 0.9**self.steps))
        self.weights -= slope


def _masked(documents: list[np.ndarray], size: int, outside: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(classes around, class, position) for runs of ``size`` words; positions count the documents' words in order.

    ``outside`` is the class of places before and behind a document.
    """
    gap = np.full(2, outside, np.int64)
    line = np.concatenate([x for d in documents for x in (gap, d)] + [gap])
    words = np.flatnonzero(line < outside)
    for start in range(0, len(words), size):
        at = words[start : start + size]
        yield np.stack([line[at + j] for j in CONTEXT]), line[at], np.arange(start, start + len(at))


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words, sorted by key, and how all other words are dealt to classes."""

    groups: int
    keys: np.ndarray
    classes: np.ndarray
    log_counts: np.ndarray

    @property
    def size(self) -> int:
        return self.groups**2

    @property
    def shared(self) -> int:
        """The first class that words share."""
        return self.size // 2

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Class, log of the count and whether the count is known here, for each word."""
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        if not len(self.keys):
            return self.shared + _dealt(keys, self.size - self.shared), np.zeros(len(keys)), np.zeros(len(keys), bool)
        known = self.keys[at] == keys
        classes = np.where(known, self.classes[at], self.shared + _dealt(keys, self.size - self.shared))
        return classes, np.where(known, self.log_counts[at], 0.0), known


def _dealt(keys: np.ndarray, n: int) -> np.ndarray:
    return (keys.view(np.uint64) >> np.uint64(24)).astype(np.int64) % n


def _dealt_column(key: Column, n: int) -> Column:
    """``_dealt`` as a column expression."""
    return F.shiftrightunsigned(key, 24) % n


@dataclass(frozen=True)
class MaskedModel:
    weights: np.ndarray
    vocabulary: Vocabulary
    log_mass: np.ndarray
    #: (word, n) for every word of the corpus.
    counts: DataFrame | None

    def parts(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Number of words, log-probability and rare words of each text; the log counts of the rare words are still to be added."""
        network = WindowNetwork(self.weights, self.vocabulary.groups)
        keys = [word_keys(t) for t in texts]
        sizes = np.array([len(x) for x in keys], np.int64)
        words = np.concatenate([*keys, np.empty(0, np.int64)])
        classes, logs, known = self.vocabulary.look_up(words)
        logs = logs - self.log_mass[classes]
        ends = np.cumsum(sizes)[:-1]
        for around, target, at in _masked(np.split(classes, ends), 8192, self.vocabulary.size):
            logs[at] += network.log_probabilities(around, target)
        rare = [x[~k] for x, k in zip(np.split(words, ends), np.split(known, ends))]
        return sizes, np.bincount(np.repeat(np.arange(len(texts)), sizes), logs, minlength=len(texts)), rare

    def score(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Number of words and summed conditional log-probability of each text, for a few texts at hand."""
        sizes, logs, rare = self.parts(texts)
        wanted = np.unique(np.concatenate([*rare, np.empty(0, np.int64)])).tolist()
        found = {r.word: r.n for r in self.counts.where(F.col("word").isin(wanted)).collect()} if wanted else {}
        return sizes, logs + [sum(np.log(found.get(w, 0) + 1.0) for w in x.tolist()) for x in rare]


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word occurs in all texts; ``word`` is a 64-bit hash of the whole word."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keys, n = np.unique(np.concatenate([*map(word_keys, utf8(b.column("text"))), np.empty(0, np.int64)]), return_counts=True)
            yield pa.record_batch([pa.array(keys), pa.array(n.astype(np.int64))], ["word", "n"])

    return docs.select("text").mapInArrow(counted, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _vocabulary(counts: DataFrame) -> tuple[Vocabulary, np.ndarray]:
    """The vocabulary and the summed counts of each class.  Every count is one greater, so that unseen words have a share."""
    levels = counts.groupBy("n").agg(F.count("*").alias("words")).toArrow().to_pandas().sort_values("n", ascending=False)
    groups = max(LEAST_GROUPS, int(np.ceil(levels["words"].sum() ** 0.25)))
    fits = levels[levels["words"].cumsum() <= COMMON]
    common = counts.where(F.col("n") >= int(fits["n"].min() if len(fits) else 2**62)).toArrow()
    keys, n = (common.column(c).to_numpy().astype(np.int64) for c in ("word", "n"))
    size, own = groups**2, groups**2 // 2
    classes = own + _dealt(keys, size - own)
    frequent = np.lexsort((keys, -n))[:own]
    classes[frequent] = np.arange(len(frequent))
    order = np.argsort(keys)
    vocabulary = Vocabulary(groups, keys[order], classes[order], np.log(n[order] + 1.0))

    mass = np.ones(size)
    for r in counts.groupBy(_dealt_column(F.col("word"), size - own).alias("dealt")).agg(F.sum(F.col("n") + 1).alias("n")).collect():
        mass[own + r.dealt] += r.n
    np.subtract.at(mass, own + _dealt(keys[frequent], size - own), n[frequent] + 1.0)
    mass[: len(frequent)] = n[frequent] + 1.0
    return vocabulary, mass


def fit_masked_model(docs: DataFrame, rounds: int = 1, batch_words: int = 8192) -> MaskedModel:
    """Count and train on every document of ``docs``; ``rounds`` is the number of passes over the corpus."""
    texts, counts = docs.select("text"), stored(count_words(docs), "word-counts")
    vocabulary, mass = _vocabulary(counts)
    weights = WindowNetwork.start(mass, vocabulary.groups)

    for _ in range(rounds):
        begin = weights

        def trained(batches: Iterator[pa.RecordBatch], begin: np.ndarray = begin) -> Iterator[pa.RecordBatch]:
            network, seen = WindowNetwork(begin.copy(), vocabulary.groups), 0
            for b in batches:
                column = b.column("text")
                for start in range(0, len(column), 500):
                    documents = [vocabulary.look_up(word_keys(t))[0] for t in utf8(column.slice(start, 500))]
                    for around, target, _ in _masked(documents, batch_words, vocabulary.size):
                        network.learn(around, target)
                        seen += len(target)
            if seen:
                yield pa.record_batch([pa.array(np.arange(len(begin))), pa.array(network.weights.astype(np.float64) * seen),
                                       pa.array(np.full(len(begin), float(seen)))], ["place", "weight", "seen"])

        averaged = (texts.mapInArrow(trained, "place bigint, weight double, seen double").groupBy("place")
                    .agg((F.sum("weight") / F.sum("seen")).alias("weight")).toArrow())
        weights = begin.copy()
        weights[averaged.column("place").to_numpy()] = averaged.column("weight").to_numpy()
    return MaskedModel(weights, vocabulary, np.log(mass), counts)


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, log_likelihood and mean_log_likelihood.

    A text without words, such as a null one, has log_likelihood 0 and a null mean.
    """
    local = replace(model, counts=None)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start in range(0, b.num_rows, 500):
                part = b.slice(start, 500)
                words, logs, rare = local.parts(utf8(part.column("text")))
                ends = np.cumsum([0, *map(len, rare)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*rare, np.empty(0, np.int64)])))
                yield pa.record_batch([part.column("doc_id"), pa.array(words), pa.array(logs), lists], ["doc_id", "n_words", "logs", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    known = stored(docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, n_words bigint, logs double, rare array<bigint>")
                   .withColumn("row", F.monotonically_increasing_id()), "scored-words")
    rare = (known.select("row", F.explode("rare").alias("word")).join(model.counts, "word", "left")
            .groupBy("row").agg(F.sum(F.log(F.coalesce("n", F.lit(0)) + 1.0)).alias("rare_logs")))
    total = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    return (known.select("row", "doc_id", "n_words", "logs").join(rare, "row", "left")
            .select("doc_id", "n_words", total.alias("log_likelihood"),
                    F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("mean_log_likelihood")))
