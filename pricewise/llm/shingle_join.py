"""N-gram Jaccard join: groups of documents that share most of their word shingles.

Candidates come from PartEnum signatures. Sets of similar size share a band; a
band cuts the domain of shingles into parts. Two sets with a Jaccard similarity
of 0.8 or more differ in at most a quarter as many shingles as either has, so
of more parts than that, one at least is the same in both. A set signs just
enough of its parts, the most telling ones first, so no link is lost. Documents
joined by signatures are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.textops import add_columns, bounded_sample, mix, split_words, stored, text_slices, windows
from pyspark.sql.types import ArrayType, LongType, StructField

SHINGLE = 5
PERCENT = 80
BAND = 1.5
BLOCK = 600
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(part: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 5-word shingles of each text of a slice: text numbers (ascending) and hashes.

    A text with fewer words has the whole sequence as one shingle; one without
    words has none.
    """
    w = split_words(part, lower=True)
    codes, at = windows(w, SHINGLE)
    rows = w.row[at]
    counts = w.counts()
    few = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    if len(few):
        first, whole = np.searchsorted(w.row, few), counts[few].astype(np.uint64)
        for k in range(SHINGLE - 1):
            more = counts[few] > k
            whole[more] = mix(whole[more] * _STEP + w.code[first[more] + k])
        rows, codes = np.concatenate([rows, few]), np.concatenate([codes, whole])
        order = np.argsort(rows, kind="stable")
        rows, codes = rows[order], codes[order]
    own = mix(codes ^ mix(rows.astype(np.uint64)))
    order = np.argsort(own, kind="stable")
    new = np.ones(len(order), bool)
    new[order[1:]] = own[order[1:]] != own[order[:-1]]
    return rows[new], codes[new]


def _sums(values: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Sum of 64-bit values of each row, modulo 2**64; rows ascend."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    edge = np.searchsorted(rows, np.arange(n + 1))
    return total[edge[1:]] - total[edge[:-1]]


def _band_start(band: np.ndarray) -> np.ndarray:
    return np.ceil(4 * BAND ** band).astype(np.int64)


def signatures(rows: np.ndarray, codes: np.ndarray, common: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of ``n`` sets: set numbers and 64-bit signatures.

    ``common`` holds hashes of shingles that very many documents have. It only
    steers which parts are signed: those with rare shingles, and with several,
    come first. Any choice of more parts than two similar sets can differ in
    keeps their link, since the rule of choice depends on a part's content alone.
    """
    size = np.bincount(rows, minlength=n)
    band = np.floor(np.log(np.maximum(size, 4) / 4) / np.log(BAND) + 1e-9).astype(np.int64)
    band += (_band_start(band + 1) <= size).astype(np.int64) - (_band_start(band) > size)
    rare = ~np.isin(codes, common)
    mixed = mix(codes + _STEP)
    sets, signs = [], []
    for lower in (0, 1):
        live = (size >= 4) & ((lower == 0) | ((band > 0) & (4 * size < 5 * _band_start(band))))
        level = band - lower
        parts = np.where(live, (0.6 * _band_start(level)).astype(np.int64) + 1, 0)
        offset = np.concatenate([[0], np.cumsum(parts)])
        own = live[rows]
        r = rows[own]
        slot = offset[r] + (mixed[own] % parts[r].astype(np.uint64)).astype(np.int64)
        order = np.argsort(slot, kind="stable")
        content = _sums(mixed[own][order], slot[order], offset[-1])
        whole = np.bincount(slot, minlength=offset[-1])
        telling = np.bincount(slot, rare[own], minlength=offset[-1]).astype(np.int64)
        weight = np.minimum(telling, 2) * 4 + np.minimum(whole, 3)
        holder = np.repeat(np.arange(n), parts)
        by_weight = np.bincount(holder * 12 + weight, minlength=12 * n).reshape(n, 12)[:, ::-1].cumsum(1)
        least = 11 - (by_weight > (size // 4)[:, None]).argmax(1)
        signed = np.flatnonzero(weight >= least[holder])
        place = (signed - offset[holder[signed]] + (level[holder[signed]] << 40)).astype(np.uint64)
        sets.append(holder[signed])
        signs.append(mix(content[signed] + mix(place)))
    return np.concatenate(sets), np.concatenate(signs)


def _common_shingles(docs: DataFrame, text: str, key: str, sample: int = 4_000, least: int = 6) -> np.ndarray:
    """Hashes of shingles that ``least`` or more of about ``sample`` documents have, sorted."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(shingle_sets(part)[1].view(np.int64))], ["code"])

    found = (bounded_sample(docs, key, sample).select(text).mapInArrow(spread, "code long")
             .groupBy("code").count().filter(F.col("count") >= least).select("code").toArrow().to_pandas())
    return np.sort(found["code"].to_numpy(np.int64).view(np.uint64))


def connected(edges: DataFrame, name: str) -> DataFrame:
    """Smallest member reachable from each node: ``node``, ``root``.

    ``edges`` has ``a`` and ``b``. Each pass links every node and its neighbours
    to the smallest of them, first for the larger neighbours and then for the
    smaller ones, until nothing changes. Passes are stored, and their number
    grows with the logarithm of the longest chain.
    """
    edges = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name)
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.unionAll(low.filter("low < a").select("a", F.col("low").alias("b"))).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                               F.col("low").alias("b")).filter("a <> b").distinct()
        edges = stored(small, name)
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def _signature_links(signed: DataFrame) -> DataFrame:
    """Link all sets that share a signature to the first of them.

    Rows are dealt and sorted by signature and read as a stream, so a signature
    that very many sets share needs no memory and gives one link for each.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_sign, last_set = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            sign, found = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            new = np.ones(len(sign), bool)
            new[1:] = sign[1:] != sign[:-1]
            new[0] = sign[0] != last_sign
            start = np.maximum.accumulate(np.where(new, np.arange(len(sign)), -1))
            first = np.where(start >= 0, found[start], last_set if last_set is not None else 0)
            last_sign, last_set = sign[-1], first[-1]
            pairs = pd.DataFrame({"a": found, "b": first})[found != first].drop_duplicates()
            yield pa.RecordBatch.from_pandas(pairs, preserve_index=False)

    return signed.repartition("sign").sortWithinPartitions("sign", "code").mapInArrow(link, "a long, b long").distinct()


def _exact_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links that join the documents of one or two blocks, after comparing all their sets."""
    rows = rows.sort_values("doc", ignore_index=True)
    sizes = rows["shingles"].map(len).to_numpy()
    holder = np.repeat(np.arange(len(rows)), sizes)
    _, column, times = np.unique(np.concatenate(rows["shingles"].to_list()), return_inverse=True, return_counts=True)
    own = times[column] > 1
    number = np.cumsum(times > 1) - 1
    holder, column = holder[own], number[column[own]]
    order = np.argsort(column, kind="stable")
    holder, column = holder[order], column[order]
    shared = np.zeros((len(rows), len(rows)), np.float32)
    for at in range(0, (column[-1] + 1) if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [at, at + 4096]))
        has = np.zeros((len(rows), 4096), np.float32)
        has[holder[part], column[part] - at] = 1
        shared += has @ has.T
    union = sizes[:, None] + sizes - shared
    linked = (100 * shared >= PERCENT * union) & ~np.eye(len(rows), dtype=bool)
    group, links = np.full(len(rows), -1), []
    for i in range(len(rows)):
        if group[i] < 0:
            group[i], reached = i, [i]
            while reached:
                for j in np.flatnonzero(linked[reached.pop()] & (group < 0)):
                    group[j] = i
                    reached.append(j)
                    links.append((i, j))
    ids = rows["doc"].to_numpy()
    return pd.DataFrame([(ids[i], ids[j]) for i, j in links], columns=["a", "b"], dtype="int64")


def similar_groups(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``: the smallest key reachable by links.

    Two documents link if their sets of 5-word shingles have a Jaccard
    similarity of 0.8 or more. A document without words has an empty set and
    links with nothing. Documents with equal sets are one candidate, however
    many they are. Rows are returned one by one; rows that repeat a key share its
    component. An empty table gives an empty one.
    """
    docs = docs.select(F.col(key), F.col(text))
    common = docs.sparkSession.sparkContext.broadcast(_common_shingles(docs, text, key))

    def describe(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        size, one, two, sign = [], [], [], []
        for part in text_slices(batch.column(text)):
            rows, codes = shingle_sets(part)
            n = len(part)
            size.append(np.bincount(rows, minlength=n))
            one.append(_sums(mix(codes), rows, n).view(np.int64))
            two.append(_sums(mix(codes ^ _STEP), rows, n).view(np.int64))
        return {k: pa.array(np.concatenate(v)) for k, v in (("n_shingles", size), ("one", one), ("two", two))}

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                rows, codes = shingle_sets(part)
                sets, signs = signatures(rows, codes, common.value, len(part))
                name = _sums(mix(codes), rows, len(part)).view(np.int64)
                _, first = np.unique(name, return_index=True)
                new = np.isin(sets, first)
                yield pa.RecordBatch.from_arrays([pa.array(signs[new].view(np.int64)), pa.array(name[sets[new]])], ["sign", "code"])

    fields = [StructField(n, LongType()) for n in ("n_shingles", "one", "two")]
    sets = stored(add_columns(docs, describe, fields).drop(text), "shingle-sets")
    candidates = connected(_signature_links(docs.select(text).mapInArrow(sign, "sign long, code long")), "candidate-links")
    copies = sets.filter("n_shingles > 0").groupBy("one", "two", "n_shingles").agg(F.min(key).alias("first"))
    families = candidates.select(F.col("node").alias("one"), F.col("root").alias("family"))
    families = families.unionAll(families.select(F.col("family").alias("one"), "family").distinct())
    members = stored(copies.join(families, "one").select(F.col("first").alias("doc"), "family"), "candidate-families")
    blocks = members.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))

    def shingles(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        lists = []
        for part in text_slices(batch.column(text)):
            rows, codes = shingle_sets(part)
            edge = np.searchsorted(rows, np.arange(len(part) + 1)).astype(np.int32)
            lists.append(pa.ListArray.from_arrays(pa.array(edge), pa.array(codes.view(np.int64))))
        return {"shingles": pa.concat_arrays(lists)}

    chosen = docs.join(members, docs[key] == members["doc"]).select("doc", "family", text).dropDuplicates(["doc"])
    chosen = add_columns(chosen, shingles, [StructField("shingles", ArrayType(LongType()))]).drop(text)
    own = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (chosen.join(blocks, "family").select("doc", "family", "shingles", own.alias("own"), other.alias("other"))
             .select("doc", "shingles", "family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    links = connected(dealt.groupBy("family", "i", "j").applyInPandas(
        lambda rows: _exact_links(rows), "a long, b long"), "similar-links")
    roots = links.select(F.col("node").alias("first"), "root")
    component = copies.join(roots, "first", "left").select("one", "two", "n_shingles", F.coalesce("root", "first").alias("component"))
    return (sets.join(component, ["one", "two", "n_shingles"], "left")
            .select(key, "n_shingles", F.coalesce("component", key).alias("component_id")))
