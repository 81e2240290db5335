"""Shared text helpers: vectorised words and hashes over Arrow batches,
column-adding Arrow maps, bounded samples and stored intermediates."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pricewise.session import fresh_dir

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\x0b\x0c\r")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256).astype(np.uint64)
_BYTE_CODES[_SPACE] = 0


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for n bytes."""
    size = max(SLICE_BYTES, n)
    if not _tables or next(iter(_tables)) < size:
        _tables.clear()
        _tables[size] = _powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)
    return next(iter(_tables.values()))


@dataclass
class Words:
    """Words of several texts: ``row`` is the text's place in its slice,
    ``start`` and ``end`` are byte positions in ``data``, ``code`` a 64-bit hash."""

    data: np.ndarray
    offsets: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def counts(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.rows)

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """Sum a per-byte flag over each text."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def text_slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a text column into runs of about ``limit`` bytes; nulls become empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield texts.slice(at, to - at)
        at = to


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words ``[^\\x20\\x09-\\x0D]+`` of each text of a slice, hashed without a Python loop.

    ``lower`` lower-cases A-Z first. A word never crosses texts. The bytes are
    hashed in runs of :data:`SLICE_BYTES` that end between words, so one very
    long text needs no more scratch memory than many short ones.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edge = offsets[:-1][np.diff(offsets) > 0]
    first[edge] = inside[edge]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    code = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(end, start[at] + SLICE_BYTES, "right")))
        base, stop = start[at], end[to - 1]
        power, inverse = _power_tables(stop - base)
        value = _BYTE_CODES[data[base:stop]] * power[:stop - base]
        begin = start[at:to] - base
        code[at:to] = np.add.reduceat(value, begin) * inverse[begin]
        at = to
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(data, offsets, row, start, end, mix(code))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` words within one text, and the place of its first word."""
    n = len(words.code) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(words.row[:n] == words.row[size - 1:])
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words.code[at + k]
    return mix(total), at


def add_columns(df: DataFrame, compute: Callable[[pa.RecordBatch], dict[str, pa.Array]],
                fields: list[StructField]) -> DataFrame:
    """Append columns that ``compute`` derives from each Arrow batch.

    A result column replaces an input column of the same name, in any case.
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = compute(batch)
                arrays = [batch.column(n) for n in names] + [made[f.name] for f in fields]
                yield pa.RecordBatch.from_arrays(arrays, names + [f.name for f in fields])

    return df.mapInArrow(run, StructType(kept + fields))


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """About ``limit`` rows at most, chosen by a hash of ``key``; all of a smaller frame."""
    share = limit / max(df.count(), limit)
    return df.filter(F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(1 << 30))
                     < F.lit(int(share * (1 << 30))))


def fold(key: str, parts: int) -> Column:
    """Stable part of a row: crc32 of the key as text, modulo ``parts``."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % parts


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the cluster's shared folder and read it back: computed once,
    kept when executors are lost."""
    folder = fresh_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
