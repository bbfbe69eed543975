"""Helpers that the corpus operators share: document keys, word hashes and stored intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.session import new_output_path

NO_ID = -(2**63)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def doc_key(column: str = "doc_id") -> Column:
    """The document's number for joins and ordering.  A null id counts as one id below all others."""
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID))


def id_bucket(column: str, buckets: int) -> Column:
    """CRC-32 of the id written as text, modulo ``buckets``; used to hold documents out of a fit."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % buckets


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared output folder and read it back, so later steps never recompute it."""
    path = new_output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def few(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The batches in slices of ``rows``, so that a worker holds what it makes of a few texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if the table has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def utf8(column: pa.Array) -> list[bytes]:
    """A text column as UTF-8 bytes; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def ids_of(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(np.int64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(text: bytes, size: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A text with fewer words than
    ``size`` is one shingle; a text without words has none.
    """
    words = word_hashes(text.lower().split())
    if not len(words):
        return words
    width = min(size, len(words))
    n = len(words) - width + 1
    x = np.full(n, width, np.uint64)
    for i in range(width):
        x = x * _STEP + words[i : i + n]
    return np.unique(mixed(x))
