"""Online packing: documents laid into full training sequences as they stream past."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from pricewise.llm.packing import token_encoder
from pricewise.llm.textops import stored

# Leftover sequences that one task merges: with 2048 tokens each, 8 MB of ids.
MERGED_TOGETHER = 1024

# A piece of a document: its key, the tokens before it, its ids (4 bytes each) and the document's tokens.
Piece = tuple[object, int, bytes, int]


@dataclass
class Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)


class Windows:
    """A fixed number of open sequences that pieces are placed in, one after the other.

    A piece goes where the least room is left after it. If it fits nowhere and no
    further sequence may be opened, its first tokens fill the fullest one, which
    is then complete. So every completed sequence is full, and memory never holds
    more than ``limit`` sequences.
    """

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.open: list[Window] = []

    def add(self, key: object, start: int, ids: bytes, total: int) -> Iterator[list[Piece]]:
        """Place a piece; yields each sequence that it completes."""
        at, n = 0, len(ids) // 4
        while at < n:
            fitting = [w for w in self.open if w.room >= n - at]
            if not fitting and len(self.open) < self.limit:
                fitting = [Window(self.capacity)]
                self.open += fitting
            window = min(fitting or self.open, key=lambda w: w.room)
            to = min(n, at + window.room)
            window.pieces.append((key, start + at, ids[4 * at:4 * to], total))
            window.room -= to - at
            at = to
            if not window.room:
                self.open.remove(window)
                yield window.pieces

    def merge(self) -> Iterator[list[Piece]]:
        """Move the pieces of the emptiest sequences to the others until one at most is open."""
        while len(self.open) > 1:
            emptiest = max(self.open, key=lambda w: w.room)
            self.open.remove(emptiest)
            self.limit = len(self.open)
            for piece in emptiest.pieces:
                yield from self.add(*piece)

    def finish(self) -> Iterator[list[Piece]]:
        """Cut what :meth:`merge` left into sequences whose lengths are powers of two, which need no padding."""
        pieces = [p for w in self.open for p in w.pieces]
        left = sum(len(ids) // 4 for _, _, ids, _ in pieces)
        self.open, self.limit, self.capacity = [], 1, 1 << max(left.bit_length() - 1, 0)
        for piece in pieces:
            for full in self.add(*piece):
                left -= self.capacity
                self.capacity = 1 << max(left.bit_length() - 1, 0)
                yield full


class _Rows:
    """Placed pieces as Arrow batches; a piece of an open sequence has no ``sequence_id`` but keeps its ids."""

    def __init__(self, schema: pa.Schema, level: int, with_ids: bool):
        self.schema, self.with_ids = schema, with_ids
        self.next = (level << 58) + (TaskContext.get().partitionId() << 34)
        self.rows: list[tuple] = []

    def add(self, pieces: list[Piece], closed: bool = True) -> None:
        offset = 0
        for key, start, ids, total in pieces:
            n = len(ids) // 4
            self.rows.append((key, start, n, zlib.crc32(ids), total, self.next if closed else None, offset,
                              ids if self.with_ids or not closed else None))
            offset += n
        self.next += closed

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * len(self.schema)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, self.schema)], schema=self.schema)


def pack_online(docs: DataFrame, tokenizer: str, capacity: int = 2048, windows: int = 32, separator: int = 1,
                text: str = "text", key: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """Lay whole tokenized documents into sequences of ``capacity`` tokens, none of them padded.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file of the byte-level
    kind. Each document ends with the token ``separator``; a null or empty text is
    that token alone. Every task streams its documents through ``windows`` open
    sequences and leaves one partly filled. Those are merged, 1,024 a task,
    until one is left over for the whole table; it is cut into sequences of 1024,
    512, ... tokens. A document is cut only where it completes a sequence.

    Returns one row per piece: ``key``, ``start`` (the document's tokens before
    it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``
    (its place there) and ``ids`` (little-endian unsigned 32-bit, NULL unless
    ``with_ids``). Repeated rows and rows without a key are packed like others;
    an empty table gives no row.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([separator], "<u4").tobytes()
    numbers = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = StructType([docs.schema[key], *(StructField(n, LongType()) for n in numbers), StructField("ids", BinaryType())])

    def documents(batch: pa.RecordBatch) -> Iterator[Piece]:
        encoder = token_encoder(definition.value)
        for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encoder.ids(value.as_py() or "") + end
            yield name, 0, ids, len(ids) // 4

    def pieces(batch: pa.RecordBatch) -> Iterator[Piece]:
        return zip(*(batch.column(n).to_pylist() for n in (key, "start", "ids", "doc_tokens")))

    def place(items, level: int, last: bool = False):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows, room = None, Windows(capacity, windows)
            for batch in batches:
                rows = rows or _Rows(pa.schema([pa.field(key, batch.column(0).type), *(pa.field(n, pa.int64()) for n in numbers),
                                                pa.field("ids", pa.binary())]), level, with_ids)
                for item in items(batch):
                    for full in room.add(*item):
                        rows.add(full)
                yield rows.take()
            if rows:
                for full in room.merge():
                    rows.add(full)
                for full in room.finish() if last else ():
                    rows.add(full)
                for window in room.open:
                    rows.add(window.pieces, closed=False)
                yield rows.take()
        return run

    placed = stored(docs.select(key, text).mapInArrow(place(documents, 0), schema), "packed-online")
    levels = [placed]
    while waiting := levels[-1].filter("sequence_id IS NULL AND offset = 0").count():
        tasks = -(-waiting // MERGED_TOGETHER)
        left = levels[-1].filter("sequence_id IS NULL").repartition(tasks)
        levels.append(stored(left.mapInArrow(place(pieces, len(levels), last=tasks == 1), schema), "packed-leftovers"))
    return reduce(DataFrame.unionAll, levels).filter(F.col("sequence_id").isNotNull())
