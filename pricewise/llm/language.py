"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from pricewise.llm.textops import add_columns, bounded_sample, text_slices

UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")
_ORDERS = (1, 2, 3)
_FACTORS = [np.uint32(x) for x in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)]


@dataclass
class LanguageModel:
    """Log-probabilities: one row per language and one column per hashed n-gram."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray

    @property
    def bits(self) -> int:
        return (self.weights.shape[1] - 1).bit_length() - 1


def _features(texts: pa.Array, bits: int):
    """Hashed 1-, 2- and 3-grams of each lower-cased text of a slice.

    Yields arrays aligned with the characters, and the first character of each
    text. Two blanks follow each text, so n-grams never reach into the next one.
    """
    lowered = [t.lower() for t in texts.to_pylist()]
    starts = np.zeros(len(lowered) + 1, np.int64)
    np.cumsum([len(t) + 2 for t in lowered], out=starts[1:])
    chars = np.frombuffer(("  ".join(lowered) + "    ").encode("utf-32-le", "surrogatepass"), np.uint32)
    n = starts[-1]
    own = np.ones(n, bool)
    own[starts[1:] - 1] = own[starts[1:] - 2] = False
    found = []
    total = np.zeros(n, np.uint32)
    for k in _ORDERS:
        total = (total ^ (chars[k - 1:n + k - 1] + np.uint32(k))) * _FACTORS[k - 1]
        found.append(np.where(own, (total ^ (total >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - bits),
                              np.uint32(1 << bits)))
    return found, starts


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          max_rows: int = 20_000, bits: int = 15, smoothing: float = 0.5) -> LanguageModel:
    """Fit the model on labelled rows.

    At most about ``max_rows`` rows, chosen by a hash of ``key``, are counted;
    counting happens on the executors and only one number per language and
    n-gram reaches the caller. Rows without text or label teach nothing. No
    usable row gives a model without languages, which answers ``und``.
    """
    rows = bounded_sample(labelled.filter(F.col(text).isNotNull() & F.col(lang).isNotNull()), key, max_rows)

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            at = 0
            for part in text_slices(batch.column(0)):
                grams, starts = _features(part, bits)
                for name in set(langs[at:at + len(part)]):
                    mine = np.repeat(langs[at:at + len(part)] == name, np.diff(starts))
                    seen = totals.setdefault(name, np.zeros((1 << bits) + 1, np.int64))
                    for g in grams:
                        seen += np.bincount(g[mine], minlength=len(seen))
                at += len(part)
        for name, seen in totals.items():
            used = np.flatnonzero(seen[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(seen[used])],
                ["lang", "gram", "n"])

    docs = {r["lang"]: r["n"] for r in rows.groupBy(F.col(lang).cast("string").alias("lang"))
            .agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(docs)
    counts = np.zeros((len(languages), 1 << bits))
    found = (rows.select(F.col(text), F.col(lang).cast("string")).mapInArrow(count, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    if len(found):
        counts[found["lang"].map(languages.index), found["gram"]] = found["n"]
    counts += smoothing
    weights = np.log(counts / counts.sum(axis=1, keepdims=True))
    prior = np.log(np.array([docs[x] for x in languages], float) / max(1, sum(docs.values())))
    return LanguageModel(languages, prior, np.hstack([weights, np.zeros((len(languages), 1))]).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the posterior probability of that language.

    Every character of every text counts. Each batch is scored as a sparse
    count matrix times the broadcast log-probability matrix, one language at a
    time. A text that is null or has no letter is ``und`` with score 0, as is
    every text under a model without languages. Repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        m = shared.value
        names, sure = [], []
        for part in text_slices(batch.column(text)):
            grams, starts = _features(part, m.bits)
            total = np.zeros((len(part), len(m.languages)))
            for k, weights in enumerate(m.weights):
                worth = sum(weights[g] for g in grams)
                total[:, k] = np.add.reduceat(worth, starts[:-1], dtype=np.float64) + m.prior[k]
            known = [bool(m.languages) and _LETTER.search(t) is not None for t in part.to_pylist()]
            best = total.argmax(axis=1) if m.languages else np.zeros(len(part), int)
            for i, k in enumerate(best):
                names.append(m.languages[k] if known[i] else UNDETERMINED)
                sure.append(1 / np.exp(total[i] - total[i, k]).sum() if known[i] else 0.0)
        return {"lang_pred": pa.array(names, pa.string()), "score": pa.array(sure, pa.float64())}

    return add_columns(docs, score, [StructField("lang_pred", StringType()), StructField("score", DoubleType())])
