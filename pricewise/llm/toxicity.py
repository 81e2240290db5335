"""Toxicity: a bidirectional gated recurrent network with attention pooling.

The network reads overlapping windows of words. Each word enters with what its
spelling (3- to 5-grams of its characters) and the word itself tell about toxic
texts: smoothed log-odds learned from labelled documents. A document scores as
its most toxic window. Training and scoring are numpy; Spark spreads the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from pricewise.llm.textops import SLICE_BYTES, Words, add_columns, bounded_sample, mix, split_words, stored, text_slices

WINDOW, STRIDE, HIDDEN, INPUTS = 32, 24, 8, 3
BUCKETS = 1 << 17
FOLDS = 3
_GRAMS = (3, 4, 5)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _distinct(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Place of one occurrence of each distinct word, and each word's number among them."""
    _, first, which = np.unique(words.code, return_index=True, return_inverse=True)
    return first, which


def _grams(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character n-grams of the chosen words, edges marked, and where each word's begin."""
    size = words.end[chosen] - words.start[chosen]
    begin = np.concatenate([[0], np.cumsum(size + 2)])
    spelled = np.full(begin[-1] + max(_GRAMS), 32, np.uint64)
    inner = np.arange(size.sum()) + np.repeat(words.start[chosen] - np.concatenate([[0], np.cumsum(size)[:-1]]), size)
    spelled[np.arange(size.sum()) + np.repeat(begin[:-1] + 1 - np.concatenate([[0], np.cumsum(size)[:-1]]), size)] = words.data[inner]
    left = np.repeat(begin[1:], size + 2) - np.arange(begin[-1])
    total, rows = np.zeros(begin[-1], np.uint64), []
    for n in range(max(_GRAMS)):
        total = total * np.uint64(0x100000001B3) + spelled[n:n + begin[-1]]
        if n + 1 in _GRAMS:
            code = (mix(total + np.uint64(n << 56)) % np.uint64(BUCKETS - 1)).astype(np.int64) + 1
            rows.append(np.where(left > n, code, 0))
    return np.stack(rows, 1).ravel(), begin[:-1] * len(_GRAMS)


def _word_buckets(words: Words, chosen: np.ndarray) -> np.ndarray:
    return (words.code[chosen] % np.uint64(BUCKETS - 1)).astype(np.int64) + 1


def _inputs(words: Words, evidence: np.ndarray) -> np.ndarray:
    """Mean and largest evidence of each word's spelling, and that of the word itself."""
    if not len(words.code):
        return np.zeros((0, INPUTS), np.float32)
    chosen, which = _distinct(words)
    grams, begin = _grams(words, chosen)
    worth = evidence[0][grams]
    used = np.maximum(np.add.reduceat(grams > 0, begin, dtype=np.float32), 1)
    return np.stack([np.add.reduceat(worth, begin) / used, np.maximum.reduceat(worth, begin),
                     evidence[1][_word_buckets(words, chosen)]], 1).astype(np.float32)[which]


def _windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and length of all overlapping windows of texts with these word counts."""
    per_text = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(counts)), per_text)
    step = np.arange(per_text.sum()) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    first = (np.cumsum(counts) - counts)[text] + step * STRIDE
    return text, first, np.minimum(WINDOW, counts[text] - step * STRIDE)


def _lay(inputs: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Windows as one array (window, word, input), padded with zeros."""
    at = np.minimum(first[:, None] + np.arange(WINDOW), max(len(inputs) - 1, 0))
    return inputs[at] * (np.arange(WINDOW) < length[:, None])[:, :, None]


class Network:
    """The recurrent network: two directions, attention over their states, one logit."""

    def __init__(self, seed: int = 1):
        r = np.random.default_rng(seed)

        def start(*shape: int) -> np.ndarray:
            return r.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)

        self.p = {"attend": np.zeros(2 * HIDDEN, np.float32), "out": start(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for d in "fb":
            self.p |= {"x" + d: start(INPUTS, 3 * HIDDEN), "c" + d: np.zeros(3 * HIDDEN, np.float32),
                       "g" + d: start(HIDDEN, 2 * HIDDEN), "n" + d: start(HIDDEN, HIDDEN)}

    def _read(self, x: np.ndarray, live: np.ndarray, d: str, keep: list | None) -> np.ndarray:
        """States of one direction; a padded word leaves the state as it is."""
        p, n = self.p, len(x)
        into = x @ p["x" + d] + p["c" + d]
        h = np.zeros((n, HIDDEN), np.float32)
        states = np.empty((n, WINDOW, HIDDEN), np.float32)
        for t in range(WINDOW) if d == "f" else reversed(range(WINDOW)):
            gates = _sigmoid(into[:, t, :2 * HIDDEN] + h @ p["g" + d])
            reset, update = gates[:, :HIDDEN], gates[:, HIDDEN:] * live[:, t, None]
            new = np.tanh(into[:, t, 2 * HIDDEN:] + (reset * h) @ p["n" + d])
            if keep is not None:
                keep.append((t, h, reset, gates[:, HIDDEN:], new))
            h = h + update * (new - h)
            states[:, t] = h
        return states

    def forward(self, x: np.ndarray, length: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Logit of each window."""
        live = (np.arange(WINDOW) < length[:, None]).astype(np.float32)
        steps = {"f": [], "b": []} if keep is not None else {"f": None, "b": None}
        states = np.concatenate([self._read(x, live, d, steps[d]) for d in "fb"], 2)
        weight = np.exp(np.clip(states @ self.p["attend"], -30, 30)) * live
        weight /= np.maximum(weight.sum(1, keepdims=True), 1e-9)
        pooled = (weight[:, :, None] * states).sum(1)
        if keep is not None:
            keep |= {"live": live, "steps": steps, "states": states, "weight": weight, "pooled": pooled}
        return pooled @ self.p["out"] + self.p["bias"]

    def gradients(self, x: np.ndarray, length: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Mean gradient of the logistic loss, by back-propagation through time."""
        keep: dict = {}
        error = ((_sigmoid(self.forward(x, length, keep)) - y) / len(y)).astype(np.float32)
        p, states, weight, pooled = self.p, keep["states"], keep["weight"], keep["pooled"]
        g = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        to_pooled = error[:, None] * p["out"]
        to_score = weight * ((states - pooled[:, None]) * to_pooled[:, None]).sum(2)
        g["attend"] = np.einsum("bt,bth->h", to_score, states)
        to_states = weight[:, :, None] * to_pooled[:, None] + to_score[:, :, None] * p["attend"]
        for k, d in enumerate("fb"):
            g |= {name + d: np.zeros_like(p[name + d]) for name in "xcgn"}
            back = np.zeros((len(x), HIDDEN), np.float32)
            for t, h, reset, update, new in reversed(keep["steps"][d]):
                back = back + to_states[:, t, k * HIDDEN:(k + 1) * HIDDEN]
                live = keep["live"][:, t, None]
                to_new = back * update * live * (1 - new ** 2)
                to_held = to_new @ p["n" + d].T
                to_gates = np.concatenate([to_held * h * reset * (1 - reset),
                                           back * (new - h) * live * update * (1 - update)], 1)
                to_input = np.concatenate([to_gates, to_new], 1)
                g["x" + d] += x[:, t].T @ to_input
                g["c" + d] += to_input.sum(0)
                g["g" + d] += h.T @ to_gates
                g["n" + d] += (reset * h).T @ to_new
                back = back * (1 - update * live) + to_held * reset + to_gates @ p["g" + d].T
        return g

    def fit(self, x: np.ndarray, length: np.ndarray, y: np.ndarray, epochs: int = 12, batch: int = 256, rate: float = 0.02,
            least: int = 300, decay: float = 0.2) -> None:
        """Adam with weight decay over shuffled batches, at least ``least`` steps."""
        r = np.random.default_rng(2)
        m, v = ({k: np.zeros_like(a) for k, a in self.p.items()} for _ in range(2))
        step, steps = 0, max(least, epochs * len(y) // batch)
        while step < steps:
            order = r.permutation(len(y))
            for at in range(0, len(y), batch):
                step += 1
                own = order[at:at + batch]
                for k, grad in self.gradients(x[own], length[own], y[own]).items():
                    m[k] = 0.9 * m[k] + 0.1 * grad
                    v[k] = 0.99 * v[k] + 0.01 * grad ** 2
                    self.p[k] -= (decay * rate * self.p[k] + rate * (1 - step / (steps + len(y) / batch + 1)) * (m[k] / (1 - 0.9 ** step))
                                  / (np.sqrt(v[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)


@dataclass
class ToxicityModel:
    """Evidence of character n-grams and words by bucket, and the network; none of both without labels."""

    evidence: np.ndarray
    network: Network | None


def _log_odds(counts: np.ndarray, toxic: float, clean: float) -> np.ndarray:
    """Smoothed log-odds by bucket; 0 for buckets never seen, small for rarely seen ones."""
    seen = counts.sum(-1)
    odds = np.log((counts[..., 1] + 0.2) / (toxic + 0.4)) - np.log((counts[..., 0] + 0.2) / (clean + 0.4))
    odds = (odds * seen / (seen + 8)).astype(np.float32)
    odds[:, 0] = 0
    return odds


def train(labelled: DataFrame, label: str = "toxic", text: str = "text", key: str = "doc_id", max_rows: int = 8_000) -> ToxicityModel:
    """Train on labelled rows: ``label`` is 1 for toxic, 0 for clean; others teach nothing.

    At most about ``max_rows`` rows, chosen by a hash of ``key``, are used. Their
    texts stay on the executors, which return counts by bucket and each
    document's window with most evidence. The evidence that a document enters
    with is learned from other documents, so the network sees it as it will be
    for new texts. If either label is missing, the model scores every text 0.
    """
    rows = labelled.filter(F.col(label).isin(0, 1) & F.col(text).isNotNull())
    rows = stored(bounded_sample(rows, key, max_rows).select(
        F.col(text).alias("text"), F.col(label).cast("int").alias("label"),
        F.pmod(F.xxhash64(key), F.lit(FOLDS)).cast("int").alias("fold")), "toxicity-training")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FOLDS * 2 * BUCKETS * 2, np.int32)
        for batch in batches:
            label, fold = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            at = 0
            for part in text_slices(batch.column(0)):
                w = split_words(part, lower=True)
                for i in range(len(part)):
                    own = np.unique(w.code[slice(*np.searchsorted(w.row, [i, i + 1]))], return_index=True)[1] + np.searchsorted(w.row, i)
                    if len(own):
                        for kind, found in enumerate((_grams(w, own)[0], _word_buckets(w, own))):
                            total[((fold[at + i] * 2 + kind) * BUCKETS + np.unique(found)) * 2 + label[at + i]] += 1
                at += len(part)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used].astype(np.int64))], ["bucket", "n"])

    docs = np.zeros((FOLDS, 2))
    for r in rows.groupBy("fold", "label").count().collect():
        docs[r["fold"], r["label"]] = r["count"]
    if not docs.sum(0).all():
        return ToxicityModel(np.zeros((2, BUCKETS), np.float32), None)
    found = rows.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    counts = np.zeros(FOLDS * 2 * BUCKETS * 2)
    counts[found["bucket"]] = found["n"]
    counts = counts.reshape(FOLDS, 2, BUCKETS, 2)
    evidence = _log_odds(counts.sum(0), docs[:, 1].sum(), docs[:, 0].sum())
    held_out = [_log_odds(counts.sum(0) - counts[f], docs[:, 1].sum() - docs[f, 1], docs[:, 0].sum() - docs[f, 0]) for f in range(FOLDS)]
    shared = labelled.sparkSession.sparkContext.broadcast(held_out)

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (fold, label), own in batch.groupby(["fold", "label"]):
                for part in text_slices(pa.array(own["text"])):
                    w = split_words(part, lower=True)
                    inputs = _inputs(w, shared.value[fold])
                    text, first, length = _windows(w.counts())
                    if len(text):
                        laid = _lay(inputs, first, length)
                        strength = np.maximum(laid.sum(2), 0).max(1)
                        best = np.lexsort((-strength, text))[np.unique(text, return_index=True)[1]]
                        yield pd.DataFrame({"label": label, "length": length[best],
                                            "inputs": [a.ravel() for a in laid[best]]})

    chosen = rows.mapInPandas(choose, "label int, length int, inputs array<float>").toArrow().to_pandas()
    network = Network()
    if len(chosen):
        x = np.stack(chosen["inputs"]).reshape(-1, WINDOW, INPUTS).astype(np.float32)
        order = np.lexsort((x.sum((1, 2)), chosen["length"], chosen["label"]))
        network.fit(x[order], chosen["length"].to_numpy()[order], chosen["label"].to_numpy()[order])
    return ToxicityModel(evidence, network)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity``, from 0 to 1: the highest score of all overlapping windows.

    Every word of every text is in a window. A text that is null or has no word
    scores 0. Repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        m, found = shared.value, []
        for part in text_slices(batch.column(text), 4 * SLICE_BYTES):
            best = np.zeros(len(part))
            if m.network:
                w = split_words(part, lower=True)
                inputs = _inputs(w, m.evidence)
                rows, first, length = _windows(w.counts())
                for at in range(0, len(rows), 4096):
                    own = slice(at, at + 4096)
                    logits = m.network.forward(_lay(inputs, first[own], length[own]), length[own])
                    np.maximum.at(best, rows[own], _sigmoid(logits))
            found.append(best)
        return {"toxicity": pa.array(np.concatenate(found), pa.float64())}

    return add_columns(docs, compute, [StructField("toxicity", DoubleType())])
