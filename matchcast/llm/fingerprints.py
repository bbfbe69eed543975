"""Document fingerprints by consistent weighted sampling.

Each term of a text has a weight, and each of the fingerprint's places samples one (term, level) with gamma-distributed
draws that depend on the term alone.  Two texts agree in a place with the probability that equals the generalised
Jaccard similarity of their weighted terms: the sum of the lesser weights over the sum of the greater ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from matchcast.llm.common import mixed, utf8, word_hashes

PLACES = 64
_KEYS = mixed(np.arange(1, 3 * PLACES + 1, dtype=np.uint64)).astype(np.uint32).reshape(3, PLACES, 1)


def weighted_terms(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's pairs of neighbouring words and how often each occurs.  A text of one word is one term."""
    words = word_hashes(text.lower().split())
    pairs = words if len(words) < 2 else mixed(words[:-1] * np.uint64(3) + words[1:])
    return np.unique(pairs, return_counts=True)


def _draws(terms: np.ndarray, which: int) -> np.ndarray:
    """A uniform 32-bit number for each place and term."""
    x = (terms >> np.uint64(32)).astype(np.uint32)[None, :] ^ _KEYS[which]
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    return x ^ x >> np.uint32(16)


def _exponential(x: np.ndarray) -> np.ndarray:
    return -np.log1p(-(x + 0.5) / 2**32)


def weighted_samples(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """16 bits of the sampled (term, level) in each place; all zero if there is no term.

    The method draws r and c from Gamma(2, 1) and beta from 0 to 1 for each term and place.  They are made here of three
    exponential draws, of which the first alone decides for terms of weight 1.
    """
    best, out, places = np.full(PLACES, np.inf), np.zeros(PLACES, np.uint64), np.arange(PLACES)

    def offer(value: np.ndarray, sample: np.ndarray) -> None:
        better = value < best
        best[better], out[better] = value[better], mixed(sample)[better]

    once, often, logs = terms[weights == 1], terms[weights > 1], np.log(weights[weights > 1])
    for start in range(0, len(once), 512):
        t = once[start : start + 512]
        x = _draws(t, 0)
        at = x.argmin(axis=1)
        offer(_exponential(x[places, at]), t[at])
    for start in range(0, len(often), 512):
        t = often[start : start + 512]
        first, second, third = (_exponential(_draws(t, i)) for i in range(3))
        rest = np.log1p(second / first)
        r = rest + third
        level = np.floor((logs[None, start : start + 512] + third) / r)
        value = (first + second) * np.exp(third - r * (level + 1))
        at = value.argmin(axis=1)
        offer(value[places, at], t[at] + level[places, at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return (out >> np.uint64(48)).astype(">u2")


def fingerprint(text: bytes) -> str:
    """A text's samples as 4 hexadecimal digits for each place."""
    return weighted_samples(*weighted_terms(text)).tobytes().hex()


def with_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``df`` with the text columns that are the keys of ``columns`` replaced by fingerprints named by its values.

    Equal texts have equal fingerprints, and a null text counts as empty.  The other columns stay.
    """
    rest = [c for c in df.columns if c not in columns and c not in columns.values()]

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = [pa.array(list(map(fingerprint, utf8(b.column(c)))), pa.string()) for c in columns]
            yield pa.record_batch([*(b.column(c) for c in rest), *prints], [*rest, *columns.values()])

    schema = df.select(rest).schema
    for name in columns.values():
        schema = schema.add(name, StringType())
    return df.select(*rest, *columns).mapInArrow(made, schema)


def likeness(a: str, b: str) -> Column:
    """Share of places in which two fingerprints agree, from 0 to 1: an estimate of generalised Jaccard similarity."""
    same = (F.when(F.substring(a, 4 * i + 1, 4) == F.substring(b, 4 * i + 1, 4), 1).otherwise(0) for i in range(PLACES))
    return sum(same, F.lit(0)) / F.lit(float(PLACES))
