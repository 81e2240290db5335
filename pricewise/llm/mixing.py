"""Mixing sources to target weights by iterative proportional fitting.

Token weights are raked until their shares by source, language and topic match
target shares. Documents are then kept with probabilities in proportion to the
weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField

from pricewise.llm.textops import add_columns, bounded_sample, split_words, stored, text_slices

Targets = dict[str, dict[str | None, float]]

_WORD_BUCKETS = 512


def with_word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``tokens`` (words of the whole text) and ``words``, their counts by hashed word as 32-bit integers."""

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        tokens, words = [], []
        for part in text_slices(batch.column(text)):
            w = split_words(part, lower=True)
            bucket = (w.code % np.uint64(_WORD_BUCKETS)).astype(np.int64)
            counts = np.bincount(w.row * _WORD_BUCKETS + bucket, minlength=len(part) * _WORD_BUCKETS).reshape(len(part), -1)
            tokens.append(w.counts())
            words += [row.tobytes() for row in counts.astype(np.uint32)]
        return {"tokens": pa.array(np.concatenate(tokens)), "words": pa.array(words, pa.binary())}

    return add_columns(docs, compute, [StructField("tokens", LongType()), StructField("words", BinaryType())])


def _vectors(words: pa.Array) -> np.ndarray:
    """Unit vectors of the square roots of word counts."""
    counts = np.frombuffer(b"".join(words.to_pylist()), np.uint32).reshape(len(words), _WORD_BUCKETS)
    return _unit(np.sqrt(counts))


def _vector_parts(words: pa.Array, rows: int = 1_000) -> Iterator[np.ndarray]:
    """:func:`_vectors` of a column, ``rows`` at a time: a whole batch would take over 100 MB."""
    for at in range(0, len(words), rows):
        yield _vectors(words.slice(at, rows))


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _first_centres(docs: DataFrame, key: str, topics: int, max_rows: int = 4_000) -> np.ndarray:
    """Documents far from each other, out of about ``max_rows``, for the rounds over all documents to start from."""
    found = bounded_sample(docs, key, max_rows).select("words").toArrow()["words"].combine_chunks()
    if not len(found):
        return np.zeros((topics, _WORD_BUCKETS))
    x = _vectors(found)
    x = x[np.lexsort(x.T[:4])]
    centres = x[[0]]
    while len(centres) < topics:
        centres = np.vstack([centres, x[(x @ centres.T).max(1).argmin()]])
    return centres


def topic_centres(docs: DataFrame, key: str = "doc_id", topics: int = 8, rounds: int = 20) -> np.ndarray:
    """Centres of ``topics`` clusters of word use (spherical k-means) over all documents.

    ``docs`` has the columns of :func:`with_word_counts`. Each round sums the
    vectors nearest to each centre on the executors; only the sums reach the caller.
    """
    centres = _first_centres(docs, key, topics)
    for _ in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(centres)

        def sums(batches, shared=shared):
            total = np.zeros((topics, _WORD_BUCKETS))
            for batch in batches:
                for x in _vector_parts(batch.column(0)):
                    nearest = (x @ shared.value.T).argmax(1)
                    for k in range(topics):
                        total[k] += x[nearest == k].sum(0)
            yield pa.RecordBatch.from_arrays([pa.array(range(topics)), pa.array(list(total))], ["topic", "total"])

        parts = docs.select("words").mapInArrow(sums, "topic long, total array<double>")
        added = parts.select("topic", F.posexplode("total")).groupBy("topic", "pos").agg(F.sum("col").alias("total")).toArrow()
        total = np.zeros((topics, _WORD_BUCKETS))
        total[added["topic"].to_numpy(), added["pos"].to_numpy()] = added["total"].to_numpy()
        # Rounded, so that the order of the sums does not show.
        moved = np.where(total.any(1, keepdims=True), _unit(total), centres).round(9)
        settled, centres = np.abs(moved - centres).max() < 1e-8, moved
        if settled:
            break
    return centres


def with_topics(docs: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add ``topic``, the number of the nearest centre, to documents with word counts.

    A null or empty text has topic 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(centres)

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"topic": pa.array(np.concatenate([(x @ shared.value.T).argmax(1) for x in _vector_parts(batch.column("words"))]))}

    return add_columns(docs, compute, [StructField("topic", LongType())])


def _label(column: str) -> Column:
    """The column's value as text that also tells null from every value, so that plain joins match it."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def tempered_targets(docs: DataFrame, powers: dict[str, float], tokens: str = "tokens") -> dict[str, DataFrame]:
    """Table of ``value`` and target ``share`` for each column: its share of tokens to a power, scaled to one.

    A power under 1 raises small values and lowers large ones. Every value with
    tokens has a share of its own, and so has null.
    """
    targets = {}
    for column, power in powers.items():
        totals = docs.groupBy(F.col(column).cast("string").alias("value")).agg(F.sum(tokens).alias("n")).filter("n > 0")
        raised = stored(totals.select("value", F.pow("n", F.lit(float(power))).alias("share")), "mixing-targets")
        total = raised.agg(F.sum("share")).first()[0] or 1.0
        targets[column] = raised.withColumn("share", F.col("share") / F.lit(total))
    return targets


def rake(cells: pd.DataFrame, targets: Targets, rounds: int = 200, tolerance: float = 1e-9) -> np.ndarray:
    """Factor for the tokens of each cell so that each column's shares match its targets.

    Each round scales the cells to one column after the other. Targets for
    values without tokens are spread over the others.
    """
    weight = cells["tokens"].to_numpy(float)
    factor = np.ones(len(cells))
    sides = []
    for column, shares in targets.items():
        code, values = pd.factorize(cells[column], use_na_sentinel=False)
        goal = np.array([shares.get(None if pd.isna(v) else v, 0.0) for v in values])
        there = np.bincount(code, weight, minlength=len(values)) > 0
        goal = np.where(there, goal, 0)
        sides.append((code, goal / max(goal.sum(), 1e-300) * weight.sum()))
    for _ in range(rounds):
        off = 0.0
        for code, goal in sides:
            now = np.bincount(code, weight * factor, minlength=len(goal))
            scale = np.divide(goal, now, out=np.ones_like(goal), where=now > 0)
            off = max(off, np.abs(scale[goal > 0] - 1).max(initial=0))
            factor *= scale[code]
        if off < tolerance:
            break
    return factor


def _rake_tables(cells: DataFrame, targets: dict[str, DataFrame], rounds: int = 200, tolerance: float = 1e-6) -> DataFrame:
    """:func:`rake` for any number of cells: adds ``weight``, the product of one factor for each value.

    Factors stay in tables. Each step sums the cells by one column, with the
    factors of the others joined to them, and sets that column's factors anew.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    factors, goals = {}, {}
    for column, shares in targets.items():
        there = cells.groupBy(column).agg(F.sum("tokens").alias("n")).filter("n > 0").join(shares, column, "left").fillna(0.0, ["share"])
        there = stored(there.select(column, "share"), "mixing-goals")
        scale = total / max(there.agg(F.sum("share")).first()[0] or 0.0, 1e-300)
        goals[column] = there.select(column, (F.col("share") * F.lit(scale)).alias("goal"))
        factors[column] = there.select(column, F.lit(1.0).alias(f"_{column}"))

    def weighted() -> DataFrame:
        found = cells
        for column, factor in factors.items():
            found = found.join(factor, column, "left")
        return found.fillna(1.0, [f"_{c}" for c in factors])

    for _ in range(rounds):
        off = 0.0
        for column in targets:
            own, others = F.col(f"_{column}"), F.col("tokens").cast("double")
            for other in targets:
                others = others * F.col(f"_{other}") if other != column else others
            now = weighted().groupBy(column).agg(F.sum(others).alias("now"), F.max(own).alias("old"))
            new = F.when(F.col("now") > 0, F.col("goal") / F.col("now")).otherwise(F.col("old"))
            step = stored(now.join(goals[column], column).select(column, new.alias(f"_{column}"), "old"), "mixing-factors")
            moved = step.filter("old > 0").agg(F.max(F.abs(own / F.col("old") - 1))).first()[0]
            off, factors[column] = max(off, moved or 0.0), step.drop("old")
        if off < tolerance:
            break
    weight = F.lit(1.0)
    for column in targets:
        weight = weight * F.col(f"_{column}")
    return weighted().select(*cells.columns, weight.alias("weight"))


def fit_mixture(docs: DataFrame, targets: dict[str, DataFrame], tokens: str = "tokens", local: int = 200_000) -> DataFrame:
    """Total tokens by combination of values and rake the totals to the targets.

    Returns a row for each combination: its values as labels, ``tokens`` and
    ``weight``. Up to ``local`` combinations are raked in memory, which takes
    seconds; more are raked as tables.
    """
    spark = docs.sparkSession
    cells = stored(docs.groupBy(*[_label(c).alias(c) for c in targets]).agg(F.coalesce(F.sum(tokens), F.lit(0)).alias("tokens")), "mixing-cells")
    labelled = {c: t.select(_label("value").alias(c), "share") for c, t in targets.items()}
    if cells.count() > local:
        return stored(_rake_tables(cells, labelled), "mixing-weights")
    found = cells.toArrow().to_pandas().sort_values(list(targets), ignore_index=True)
    # Only values that occur matter, and there are no more of them than cells.
    shares = {c: t.join(cells.select(c).distinct(), c, "left_semi").toArrow().to_pydict() for c, t in labelled.items()}
    weight = rake(found, {c: dict(zip(t[c], t["share"])) for c, t in shares.items()})
    table = pa.Table.from_pandas(found.assign(weight=weight), preserve_index=False)
    return spark.createDataFrame(table) if len(found) else cells.withColumn("weight", F.lit(1.0))


def calibrated(cells: DataFrame, share: float) -> float:
    """Scale at which probabilities ``min(1, scale * weight)`` keep ``share`` of all tokens.

    Starts as if no probability reached 1, then takes the cells that do as kept
    whole and scales the others for the rest, until no more cells reach 1.
    """
    scale = 0.0
    while True:
        whole = F.col("weight") * F.lit(scale) >= 1
        total, kept, rest = cells.agg(F.sum("tokens"), F.sum(F.when(whole, F.col("tokens")).otherwise(0)),
                                      F.sum(F.when(whole, 0.0).otherwise(F.col("tokens") * F.col("weight")))).first()
        if not rest or (share * total - kept) / rest <= scale * (1 + 1e-12):
            return scale
        scale = (share * total - kept) / rest


def sample_documents(docs: DataFrame, mixture: DataFrame, share: float = 0.5, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """Add ``weight``, ``probability`` and ``kept``; about ``share`` of all tokens are kept.

    ``mixture`` is the result of :func:`fit_mixture`. Probabilities are in
    proportion to the weights, so kept tokens have the target shares, except that
    a combination too scarce for its target is kept whole. The choice depends on
    ``key`` and ``seed`` only: a rerun, or a repeated row, gets the same answer.
    """
    columns = [c for c in mixture.columns if c not in ("tokens", "weight")]
    scale = calibrated(mixture, share)
    table = mixture.select(*[F.col(c).alias(f"_{c}") for c in columns], F.col("weight").alias("_weight"))
    chance = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    kept = docs.drop("weight", "probability", "kept")
    return (kept.join(table, on=[_label(c) == F.col(f"_{c}") for c in columns], how="left")
            .select(*[kept[c] for c in kept.columns], F.coalesce("_weight", F.lit(0.0)).alias("weight"))
            .withColumn("probability", F.least(F.lit(1.0), F.col("weight") * F.lit(scale)))
            .withColumn("kept", chance < F.col("probability")))


def mix_to_targets(docs: DataFrame, powers: dict[str, float], share: float = 0.5, text: str = "text",
                   key: str = "doc_id") -> DataFrame:
    """Topics, tempered targets for the columns of ``powers``, raking and sampling in one.

    Returns ``key``, ``tokens``, the columns of ``powers``, ``weight``,
    ``probability`` and ``kept``. An empty table gives an empty one.
    """
    chosen = docs.select(key, text, *[c for c in powers if c != "topic"])
    counted = stored(with_word_counts(chosen, text).drop(text), "mixing-words")
    facts = stored(with_topics(counted, topic_centres(counted, key)).drop("words"), "mixing-facts")
    return sample_documents(facts, fit_mixture(facts, tempered_targets(facts, powers)), share, key)
