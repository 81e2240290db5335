"""Best-fit packing: tokenized documents laid into fixed-length training sequences."""

from __future__ import annotations

import json
import re
import zlib
from array import array
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from pricewise.llm.textops import stored

# A tokenizer of the byte-level family never joins text across a single blank
# that stands between two other characters, so the pieces between such blanks
# can be tokenized once each and remembered.
_BLANK_RUN = re.compile(r" \s")
_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")


# How byte-level tokenizers split text into words before merging bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_ranks(definition: str) -> dict[bytes, int] | None:
    """Each token's bytes and id, if ids follow the order of merges; else None."""
    model = json.loads(definition)["model"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in model.get("merges", [])]
    if [model["vocab"].get(a + b) for a, b in merges] != list(range(256, 256 + len(merges))):
        return None
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    return {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if i < 256 + len(merges)}


class _Encoder(dict):
    """Token ids (little-endian unsigned 32-bit) of each part of a text after a blank.

    Parts seen for the first time are encoded by a byte-pair encoder over the
    same vocabulary, which is faster on single words; those that may hold a
    special token go through the tokenizer itself, as do all parts when the
    vocabulary's ids do not follow its merges.
    """

    # About 90 MB in every worker; five times as many take twice that and save a sixth of the time.
    limit = 200_000

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = re.compile("|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
                                  or r"(?!)")
        ranks = byte_ranks(definition)
        self.plain = ranks and tiktoken.Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        if self.plain and not self.special.search(text):
            return array("I", self.plain.encode_ordinary(text)).tobytes()
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, part: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        found = self[part] = self.encode(" " + part)
        return found

    def ids(self, text: str) -> bytes:
        parts = _SAFE_CUT.split(text) if _BLANK_RUN.search(text) else text.split(" ")
        return self.encode(parts[0]) + b"".join(map(self.__getitem__, parts[1:]))


@lru_cache(maxsize=1)
def token_encoder(definition: str) -> _Encoder:
    return _Encoder(definition)


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, separator: int = 0,
                     text: str = "text", key: str = "doc_id") -> DataFrame:
    """Tokenize whole texts and cut documents longer than ``capacity`` into pieces.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file of the byte-level
    kind, read by the caller and sent to the executors. Each document ends with
    ``separator``; a null text counts as empty, so it is one piece of one token.
    All pieces but the first have full length. Returns ``key``, ``piece``,
    ``start``, ``length``, ``ids_crc32`` and ``place``, a number that differs
    from row to row.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([separator], "<u4").tobytes()
    names = ["piece", "start", "length", "ids_crc32", "place"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_encoder(definition.value)
        place = count(TaskContext.get().partitionId() << 40)
        for batch in batches:
            rows, source = [], []
            for i, value in enumerate(batch.column(1)):
                ids = memoryview(encoder.ids(value.as_py() or "") + end)
                n = len(ids) // 4
                start, to, piece = 0, (n - 1) % capacity + 1, 0
                while start < n:
                    rows.append((piece, start, to - start, zlib.crc32(ids[4 * start:4 * to]), next(place)))
                    source.append(i)
                    start, to, piece = to, to + capacity, piece + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(source, pa.int64())), *map(pa.array, np.array(rows, np.int64).reshape(-1, 5).T.copy())],
                [key, *names])

    return docs.select(key, text).mapInArrow(
        cut, StructType([docs.schema[key], *(StructField(n, LongType()) for n in names)]))


def _best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Best-fit decreasing: each length, largest first, goes where least room is left."""
    open_bins: dict[int, list[list[int]]] = defaultdict(list)
    room = np.zeros(capacity + 1, bool)
    bins = []
    for n in sorted(lengths, reverse=True):
        k = int(room[n:].argmax()) + n
        if room[k]:
            chosen = open_bins[k].pop()
            room[k] = bool(open_bins[k])
        else:
            chosen, k = [], capacity
            bins.append(chosen)
        chosen.append(n)
        open_bins[k - n].append(chosen)
        room[k - n] = True
    return bins


def _least_bins(stock: np.ndarray) -> int:
    """Bins that the lengths in stock need at least: Martello and Toth's second bound.

    For each limit, lengths over half a bin need one each. Those from the limit up
    to half a bin go beside the ones that leave room for them, or into further bins.
    """
    capacity = len(stock) - 1
    pieces, total = np.append(0, np.cumsum(stock)), np.append(0, np.cumsum(stock * np.arange(capacity + 1)))
    limit, half = np.arange(capacity // 2 + 1), capacity // 2 + 1
    large, roomy = pieces[-1] - pieces[half], capacity - limit + 1
    room = (pieces[roomy] - pieces[half]) * capacity - (total[roomy] - total[half])
    return int((large + np.maximum(0, -((room - total[half] + total[limit]) // capacity))).max())


def _raised(sums: int, most: int) -> int:
    """A set of sums, one bit each, with every sum raised by 0 to ``most``."""
    done = 1
    while done <= most:
        step = min(done, most + 1 - done)
        sums |= sums << step
        done += step
    return sums


def _dominated(way: list[int], free: int, waste: int) -> bool:
    """Whether a free length could take the place of some of the filling's, or of none, and waste no more.

    Giving back what it replaces is never worse: that fits wherever the free length would have gone.
    """
    one = several = 0
    for n in way:
        several |= (several | one) << n
        one |= 1 << n
    better = _raised(several, waste) | (_raised((one | 1) << 1, waste - 1) if waste else 0)
    return bool(free & better)


def _fillings(stock: np.ndarray, room: int) -> Iterator[list[int]]:
    """All ways to fill ``room`` from the lengths in stock, least waste first.

    Sets of reachable sums are bits of one number, so only choices that end at the
    wanted sum are followed. Of equal waste, those with the largest lengths come first.
    """
    lengths = np.flatnonzero(stock[:room + 1]).tolist()
    counts = stock[lengths].tolist()
    # Entry i: the sums that the i smallest lengths can make.
    reached, within = [1], (1 << room + 1) - 1
    for n, left in zip(lengths, counts):
        sums, step, left = reached[-1], 1, min(left, room // n)
        while left:
            step = min(step, left)
            sums |= sums << step * n
            left, step = left - step, 2 * step
        reached.append(sums & within)

    def ways(i: int, total: int) -> Iterator[list[int]]:
        if not total:
            yield []
            return
        i = min(i, bisect_right(lengths, total))
        while reached[i] >> total & 1:
            i -= 1
            n = lengths[i]
            for k in range(min(counts[i], total // n), 0, -1):
                if reached[i] >> total - k * n & 1:
                    for rest in ways(i, total - k * n):
                        yield [n] * k + rest

    sums = reached[-1]
    while sums:
        total = sums.bit_length() - 1
        sums ^= 1 << total
        yield from ways(len(lengths), total)


def complete_bins(lengths: list[int], capacity: int, max_nodes: int = 20_000) -> list[list[int]]:
    """Bin completion: few bins of ``capacity`` for the lengths, by branch and bound.

    Each level takes the largest length left and tries the undominated fillings
    around it, least waste first. A branch ends when its waste rules out beating
    the best solution so far, which starts as best-fit decreasing. The search ends
    when no fewer bins are possible, or after ``max_nodes`` fillings with the best
    solution found.
    """
    best = _best_fit(lengths, capacity)
    total = sum(lengths)
    stock = np.bincount(lengths, minlength=capacity + 1)
    least = _least_bins(stock)
    # Each open bin with the fillings still to try, and the waste up to each.
    path: list[tuple[list[int], Iterator[list[int]]]] = []
    wasted, deeper = [0], True
    for _ in range(max_nodes):
        if len(best) <= least:
            break
        if deeper:
            largest = capacity - int((stock[::-1] > 0).argmax())
            stock[largest] -= 1
            path.append(([largest], _fillings(stock, capacity - largest)))
            wasted.append(0)
        taken, ways = path[-1]
        np.add.at(stock, taken[1:], 1)
        del taken[1:]
        way, deeper = next(ways, None), False
        waste = capacity - taken[0] - sum(way or ())
        if way is None or wasted[-2] + waste > (len(best) - 1) * capacity - total:
            # All fillings still to come waste as much or more: give this bin back.
            path.pop()
            wasted.pop()
            stock[taken[0]] += 1
            if not path:
                break
            continue
        taken += way
        np.subtract.at(stock, way, 1)
        if _dominated(way, int.from_bytes(np.packbits(stock > 0, bitorder="little").tobytes(), "little"), waste):
            continue
        wasted[-1] = wasted[-2] + waste
        deeper = bool(stock.any())
        if not deeper:
            best = [list(t) for t, _ in path]
    return best


def pack(pieces: DataFrame, capacity: int = 2048, block: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: where each piece lies.

    ``pieces`` must be stored (its ``place`` column must not change between
    reads). Pieces are dealt evenly into blocks of about ``block`` rows,
    whatever their document or source, and each block is packed on its own: at
    most the last sequence of a block is left partly empty for want of pieces.
    An empty table gives an empty one.
    """
    blocks = max(1, round(pieces.count() / block))

    def lay(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place", ignore_index=True)
        waiting: dict[int, list[int]] = defaultdict(list)
        for i, n in enumerate(rows["length"]):
            waiting[n].append(i)
        full = waiting.pop(capacity, [])
        bins = complete_bins([n for n, at in waiting.items() for _ in at], capacity) if waiting else []
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for k, lengths in enumerate(bins):
            at = 0
            for n in lengths:
                i = waiting[n].pop()
                sequence[i], offset[i] = k, at
                at += n
        sequence[full] = np.arange(len(bins), len(bins) + len(full))
        return rows.drop(columns=["place", "block"]).assign(sequence_id=sequence + (int(key[0]) << 32), offset=offset)

    schema = StructType([f for f in pieces.schema if f.name != "place"]
                        + [StructField("sequence_id", LongType()), StructField("offset", LongType())])
    # A stated number of partitions keeps Spark from merging these small but slow blocks into one task.
    tasks = min(blocks, max(int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")), blocks // 64))
    return (pieces.withColumn("block", F.pmod(F.xxhash64("place"), F.lit(blocks))).repartition(tasks, "block")
            .groupBy("block").applyInPandas(lay, schema))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, **names: str) -> DataFrame:
    """Tokenize, store the pieces' lengths, and pack them: one row per piece."""
    return pack(stored(tokenized_pieces(docs, tokenizer, capacity, **names), "token-pieces"), capacity)
