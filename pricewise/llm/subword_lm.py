"""Subword lattice likelihood: log-probability of a text over all its segmentations.

The pieces are an existing tokenizer vocabulary and the words of the training
corpus. Each has a unigram score from counts over the whole corpus; a word's
probability is the sum over every way to cut it into pieces, the uncut word
included if training had it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.packing import WORD_PATTERN, byte_ranks
from pricewise.llm.textops import SLICE_BYTES, split_words, stored, text_slices

CHUNK_BYTES = 16 * SLICE_BYTES

_POSTINGS = "chunk long, word binary, rows binary, training long, ids array<long>"
_POSTINGS_ARROW = pa.schema([("chunk", pa.int64()), ("word", pa.binary()), ("rows", pa.binary()),
                             ("training", pa.int64()), ("ids", pa.list_(pa.int64()))])


def word_postings(docs: DataFrame, training: Column, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Words of each chunk of documents, lower-cased, with the rows that hold them.

    A chunk is a run of about :data:`CHUNK_BYTES` of text. One row per chunk and
    distinct word lists the chunk's rows it occurs in, once per occurrence (as
    unsigned 16-bit numbers, since a chunk has at most 65,536 rows), and counts the occurrences in rows where ``training`` holds. The row with an
    empty word lists the documents' keys and counts the training ones.
    """

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in (b.slice(k, 1 << 16) for b in batches for k in range(0, b.num_rows, 1 << 16)):
            at = 0
            for part in text_slices(batch.column(1), CHUNK_BYTES):
                taught = np.array(batch.column(2).slice(at, len(part)).to_pylist(), bool)
                ids = batch.column(0).slice(at, len(part)).cast(pa.int64())
                at += len(part)
                w = split_words(part, lower=True)
                order = np.argsort(w.code, kind="stable")
                code = w.code[order]
                first = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]])) if len(code) else np.zeros(0, int)
                rows = w.row[order].astype("<u2")
                data = w.data.tobytes()
                words = [data[a:b] for a, b in zip(w.start[order[first]].tolist(), w.end[order[first]].tolist())]
                counts = np.add.reduceat(taught[rows].astype(np.int64), first) if len(first) else np.zeros(0, np.int64)
                edges = 2 * np.concatenate([[0, 0], first[1:], [len(rows)]]).astype(np.int32)
                if not len(first):
                    edges = np.zeros(2, np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(first) + 1, chunk)), pa.array([b"", *words], pa.binary()),
                    pa.Array.from_buffers(pa.binary(), len(first) + 1, [None, pa.py_buffer(edges), pa.py_buffer(rows)]),
                    pa.array(np.concatenate([[taught.sum()], counts]).astype(np.int64)),
                    pa.array([ids.to_pylist()] + [None] * len(first), pa.list_(pa.int64()))], schema=_POSTINGS_ARROW)
                chunk += 1

    return (docs.select(F.col(key), F.col(text), F.coalesce(training, F.lit(False)).alias("training"))
            .mapInArrow(post, _POSTINGS))


@dataclass
class PieceModel:
    """Log-probabilities of a word's first piece, of each later piece, and of its end."""

    first: dict[bytes, float]
    later: dict[bytes, float]
    end: float
    longest: int

    def word(self, word: bytes) -> float:
        """Natural log of the word's probability, summed over all segmentations.

        Forward recursion in log space; the word is read with a blank before it,
        as the vocabulary's pieces are. Every single byte is a piece, so every
        word has a probability.
        """
        text = b" " + word
        n = len(text)
        reach = [-math.inf] * (n + 1)
        reach[0] = 0.0
        pieces = self.first
        for i in range(n):
            here = reach[i]
            if here == -math.inf:
                continue
            for j in range(i + 1, min(n, i + self.longest) + 1):
                score = pieces.get(text[i:j])
                if score is not None:
                    new, old = here + score, reach[j]
                    if old == -math.inf:
                        reach[j] = new
                    elif new > old:
                        reach[j] = new + math.log1p(math.exp(old - new))
                    else:
                        reach[j] = old + math.log1p(math.exp(new - old))
            pieces = self.later
        return reach[n] + self.end


@lru_cache(maxsize=1)
def _segmenter(definition: str) -> tuple[tiktoken.Encoding, dict[bytes, int]]:
    ranks = byte_ranks(definition)
    if ranks is None:
        raise ValueError("the vocabulary must be a byte-level one whose ids follow its merges")
    return tiktoken.Encoding("pieces", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}), ranks


def train_pieces(words: DataFrame, tokenizer: str, smoothing: float = 0.1) -> PieceModel:
    """Score the vocabulary's pieces by their use in all distinct training words.

    Words are cut on the executors; what reaches the caller is one count per
    piece of the vocabulary. Each distinct word counts once, since the pieces
    have to tell how likely a rare or new word is. The model is a proper
    distribution: a first piece starts with a blank, later ones do not.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    shared = words.sparkSession.sparkContext.broadcast(definition)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, ranks = _segmenter(shared.value)
        total = np.zeros(2 * len(ranks), np.int64)
        for batch in batches:
            for word in batch.column(0).to_pylist():
                try:
                    first, *later = encoding.encode_ordinary(" " + word.decode())
                except UnicodeDecodeError:
                    continue
                total[first] += 1
                for piece in later:
                    total[piece + len(ranks)] += 1
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "n"])

    found = words.select("word").mapInArrow(cut, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect()
    _, ranks = _segmenter(definition)
    counts = np.full(2 * len(ranks), smoothing)
    for row in found:
        counts[row["piece"]] += row["n"]
    starts = {p: counts[i] for p, i in ranks.items() if p[:1] == b" " and b" " not in p[1:]}
    others = {p: counts[i + len(ranks)] for p, i in ranks.items() if b" " not in p}
    n_words = sum(starts.values())
    all_first, all_later = n_words, sum(others.values()) + n_words
    return PieceModel({p: math.log(n / all_first) for p, n in starts.items()},
                      {p: math.log(n / all_later) for p, n in others.items()},
                      math.log(n_words / all_later), max(map(len, ranks)))


def score_documents(docs: DataFrame, training: Column, tokenizer: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Log10-probability of every whole text under the lattice model and a word model.

    Both learn from the rows where ``training`` holds. A text is its words
    (lower-cased, split at ASCII blanks) and one end; a null text is only an
    end. Returns ``key``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one word unigram) and ``score``. Rows
    with the same key are scored one by one. Without training rows every token
    is unknown.

    In the lattice, a training word's own edge has its count less a discount, and
    what the discounts free is spread over the segmentations into pieces.

    Word counts are one distributed table, joined to the words of each chunk of
    documents, so no task or broadcast holds the vocabulary.
    """
    postings = stored(word_postings(docs, training, text, key), "word-postings")
    words = (postings.filter(F.octet_length("word") > 0).groupBy("word").agg(F.sum("training").alias("n")))
    words = stored(words, "word-counts")
    ends = postings.filter(F.octet_length("word") == 0).agg(F.coalesce(F.sum("training"), F.lit(0))).first()[0]
    seen = words.filter("n > 0")
    used, distinct, once, twice = seen.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)),
                                           F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    discount = (once + 0.5) / (once + 2 * twice + 1)
    spare = discount * distinct / used if used else 1.0
    total, distinct = used + ends, distinct + (ends > 0)
    model = docs.sparkSession.sparkContext.broadcast(train_pieces(seen, tokenizer))
    log_end, log_word = math.log10((ends + 1) / (total + 2)), math.log10((used + 1) / (total + 2))

    def lattice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                cut = model.value.word(word) + math.log(spare)
                whole = math.log((n - discount) / used) if n else -math.inf
                most = max(cut, whole)
                found.append((most + math.log(math.exp(cut - most) + math.exp(whole - most))) / math.log(10) + log_word)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.float64())],
                                             ["word", "n", "lattice"])

    scored = words.mapInArrow(lattice, "word binary, n long, lattice double")
    joined = postings.drop("training").join(scored, "word", "left").select("chunk", "rows", "ids", "n", "lattice")

    def add_up(chunk: pa.Table) -> pa.Table:
        chunk = chunk.combine_chunks()
        header = chunk.filter(pa.compute.is_valid(chunk["ids"]))["ids"].combine_chunks().flatten()
        chunk = chunk.filter(pa.compute.is_null(chunk["ids"]))
        lists = chunk["rows"].to_pylist()
        rows, sizes = np.frombuffer(b"".join(lists), "<u2"), np.fromiter(map(len, lists), np.int64, len(lists)) // 2
        n = chunk["n"].to_numpy().astype(float)

        def total_of(value: np.ndarray) -> np.ndarray:
            return np.bincount(rows, np.repeat(value, sizes), minlength=len(header))

        tokens = np.bincount(rows, minlength=len(header)) + 1
        base = total_of(np.log10(n + 1)) + math.log10(ends + 1) - tokens * math.log10(total + distinct + 1)
        return pa.table({key: header, "n_tokens": tokens, "n_known": (total_of(n > 0) + (ends > 0)).astype(np.int64),
                         "train_tokens": np.full(len(header), total), "base_score": base,
                         "score": total_of(chunk["lattice"].to_numpy()) + log_end})

    return joined.groupBy("chunk").applyInArrow(
        add_up, f"{key} long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
