"""Phrase collocation mining: words that stand together more often than apart, with exact counts."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.llm.textops import Words, mix, split_words, stored, text_slices

MAX_WORDS = 4
# Bits of the filter of frequent phrases: 32 MB, whatever the table's size. When very many are frequent
# it lets more of the others through; these are then counted as well, and dropped.
FILTER_BITS = 28
# Hashes that a task gathers before it writes them out as sorted runs.
RUN_HASHES = 4_000_000
# Phrases a container holds before it bursts, and a task's trie before it writes out its largest subtrees.
BURST, TRIE_PHRASES = 4096, 500_000
# Bytes of text in which equal phrases are found at once.
SLICE = 4 << 20

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[list(_BREAKS)] = 10
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _pieces(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Lower-cased words of a slice, and for each word whether the next one follows in the same piece of text."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = _PLAIN[np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]]] if raw else np.zeros(0, np.uint8)
    plain = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(data)])
    words = split_words(plain)
    breaks = np.concatenate([[0], np.cumsum(words.data == 10)])
    place = breaks[words.start]
    return words, (place[1:] == place[:-1]) & (words.row[1:] == words.row[:-1])


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[list, np.ndarray, Words, np.ndarray]]:
    """For each slice of a batch: the languages of its rows, their hash at each word, its words and which have a successor."""
    at, groups = 0, batch.column(0).to_pylist()
    for texts in text_slices(batch.column(1), SLICE):
        own = groups[at:at + len(texts)]
        at += len(texts)
        seeds = {g: int.from_bytes(hashlib.blake2b(g.encode(), digest_size=8).digest(), "little") for g in set(own)}
        words, joined = _pieces(texts)
        yield own, np.array([seeds[g] for g in own], np.uint64)[words.row], words, joined


def _longer(hashes: np.ndarray, words: Words, at: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the phrases of ``n`` words at some places, from those of their first n-1 words."""
    return mix(hashes * _STEP + words.code[at + n - 1])


def _wanted(single: np.ndarray) -> np.ndarray:
    """Hashes under which words are marked that are part of a frequent pair."""
    return mix(single + _STEP)


class Filter:
    """Tells which hashes may be those of frequent phrases: a bit for each hash prefix."""

    def __init__(self, bits: bytes):
        self.bits = np.frombuffer(bits, np.uint8)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        bit = hashes >> np.uint64(64 - FILTER_BITS)
        return self.bits[bit >> np.uint64(3)] >> (np.uint64(7) - (bit & np.uint64(7))).astype(np.uint8) & 1 > 0


Counted = tuple[list[np.ndarray], list[np.ndarray]]


def words_and_pairs(seed: np.ndarray, words: Words, joined: np.ndarray) -> Counted:
    """Hashes of all words and pairs of a slice, to be counted."""
    single, at = mix(words.code ^ seed), np.flatnonzero(joined)
    return [single, _longer(single[at], words, at, 2)], []


def longer_phrases(frequent: Filter, seed: np.ndarray, words: Words, joined: np.ndarray) -> Counted:
    """Hashes of phrases made of frequent pairs, to be counted, and of the words in those pairs, to be marked."""
    single, at = mix(words.code ^ seed), np.flatnonzero(joined)
    hashes = _longer(single[at], words, at, 2)
    passed = frequent(hashes)
    at, hashes = at[passed], hashes[passed]
    follows = np.zeros(len(single) + MAX_WORDS, bool)
    follows[at] = True
    marked, counted = np.unique(_wanted(single[np.concatenate([at, at + 1])])), []
    for n in range(3, MAX_WORDS + 1):
        on = follows[at + n - 2]
        at, hashes = at[on], hashes[on]
        hashes = _longer(hashes, words, at, n)
        counted.append(hashes)
    return counted, [marked]


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and their summed counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[list[list[pa.Scalar]]]:
    """Rows with equal first ``keys`` columns, from batches that are sorted by them."""
    held = []
    for batch in batches:
        for i in range(batch.num_rows):
            row = [column[i] for column in batch.columns]
            if held and row[:keys] != held[0][:keys]:
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def frequent_filter(texts: DataFrame, least: int, hashes: Callable[[np.ndarray, Words, np.ndarray], Counted]) -> bytes:
    """A bit for each of 2**28 hash prefixes, set if a hash that occurs ``least`` times has it.

    ``texts`` has a language and a text; ``hashes`` gives those to count in a slice,
    and others to mark however often they occur. They are counted as sorted runs,
    each of one range of hash prefixes, and merged range by range.
    """
    size = texts.agg(F.sum(F.octet_length(texts.columns[1]))).first()[0] or 0
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Ranges of up to about 32 MB of text, so that one is merged in little memory.
    bits = min(max(tasks.bit_length() + 2, (size >> 25).bit_length()), FILTER_BITS - 3)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def written() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(counted), return_counts=True)
            if marked:
                more = np.unique(np.concatenate(marked))
                keys, counts = _merged(np.concatenate([keys, more]), np.concatenate([counts, np.full(len(more), least)]))
            edges = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)).tolist() + [len(keys)]
            parts = [p for p in range(1 << bits) if edges[p] < edges[p + 1]]
            counts = counts.astype(np.uint32)
            return pa.RecordBatch.from_arrays(
                [pa.array(parts, pa.int32()), *(pa.array([a[edges[p]:edges[p + 1]].tobytes() for p in parts], pa.binary())
                                                for a in (keys, counts))], ["part", "keys", "counts"])

        counted, marked = [], []
        for batch in batches:
            for _, seed, words, joined in _slices(batch):
                found = hashes(seed, words, joined)
                counted += found[0]
                marked += found[1]
                if sum(map(len, counted)) > RUN_HASHES:
                    yield written()
                    counted, marked = [], []
        if counted:
            yield written()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches, 1):
            keys, counts = (np.frombuffer(b"".join(r[i].as_py() for r in rows), kind) for i, kind in ((1, np.uint64), (2, np.uint32)))
            keys, counts = _merged(keys, counts.astype(np.int64))
            flags = np.zeros(1 << (FILTER_BITS - bits), bool)
            flags[(keys[counts >= least] >> np.uint64(64 - FILTER_BITS)).astype(np.int64) & (len(flags) - 1)] = True
            yield pa.RecordBatch.from_arrays([pa.array([rows[0][0].as_py()], pa.int32()), pa.array([np.packbits(flags).tobytes()])], ["part", "bits"])

    found = (texts.mapInArrow(runs, "part int, keys binary, counts binary").repartition(tasks, "part").sortWithinPartitions("part")
             .mapInArrow(merge, "part int, bits binary").toArrow())
    whole = bytearray(1 << (FILTER_BITS - 3))
    width = len(whole) >> bits
    for part, flags in zip(found["part"].to_pylist(), found["bits"].to_pylist()):
        whole[part * width:(part + 1) * width] = flags
    return bytes(whole)


class Container(dict):
    """Counts of phrases that begin alike, by their remaining words."""


class Branch(dict):
    """What follows a phrase, by the next word; ``here`` counts the phrase itself."""

    here = 0


class PhraseTrie:
    """Phrase counts in a shallow trie over word ids whose leaves are hash containers.

    A container that grows past :data:`BURST` phrases becomes a branch with a
    container for each next word. A phrase is a tuple of ids; its first also tells the language.
    """

    def __init__(self):
        self.top = Branch()
        self.size = 0

    def add(self, phrase: tuple, count: int) -> None:
        parent, node, at = None, self.top, 0
        while type(node) is Branch:
            if at == len(phrase):
                self.size += not node.here
                node.here += count
                return
            parent, node = node, node.get(phrase[at])
            at += 1
            if node is None:
                node = parent[phrase[at - 1]] = Container()
        rest = phrase[at:]
        if rest in node:
            node[rest] += count
            return
        node[rest] = count
        self.size += 1
        if len(node) > BURST:
            burst = parent[phrase[at - 1]] = Branch()
            burst.here = node.pop((), 0)
            for (word, *others), n in node.items():
                burst.setdefault(word, Container())[tuple(others)] = n

    def spill(self, keep: int = 0) -> Iterator[list[tuple[tuple, int]]]:
        """Take out whole subtrees, the largest first, until at most ``keep`` phrases are left."""
        sizes = {start: sum(1 for _ in _phrases(node, ())) for start, node in self.top.items()}
        for start in sorted(sizes, key=sizes.get, reverse=True):
            if self.size <= keep:
                return
            self.size -= sizes[start]
            yield list(_phrases(self.top.pop(start), (start,)))


def _phrases(node: Branch | Container, start: tuple) -> Iterator[tuple[tuple, int]]:
    if type(node) is Container:
        yield from ((start + rest, n) for rest, n in node.items())
        return
    if node.here:
        yield start, node.here
    for word, below in node.items():
        yield from _phrases(below, (*start, word))


def _slice_phrases(seed: np.ndarray, words: Words, joined: np.ndarray, frequent: Filter) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct phrases of one slice that pass the filter: their length, a place of each, and their counts.

    Phrases get numbers level by level: one of n words is known by the number of
    its first n-1 words and that of its last.
    """
    single = mix(words.code ^ seed)
    at = np.flatnonzero(frequent(_wanted(single)))
    known = np.zeros(len(single) + 1, bool)
    known[at] = True
    follows = np.append(joined, False) & known[1:]
    number, hashes = np.zeros(len(single), np.int64), single[at]
    _, first, number[at], counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    yield 1, at[first], counts
    last = number.copy()
    for n in range(2, MAX_WORDS + 1):
        on = at + n - 2 < len(follows)
        on[on] = follows[at[on] + n - 2]
        at, hashes = at[on], hashes[on]
        hashes = _longer(hashes, words, at, n)
        on = frequent(hashes)
        at, hashes = at[on], hashes[on]
        _, first, number[at], counts = np.unique(number[at] << 32 | last[at + n - 1], return_index=True, return_inverse=True, return_counts=True)
        yield n, at[first], counts


def phrase_counts(texts: DataFrame, least: int) -> DataFrame:
    """Phrases of up to four words that occur ``least`` times in a language, and the words in them, with exact counts.

    ``texts`` has a language and a text. One row per language has a NULL phrase and counts all its words.
    """
    pairs = frequent_filter(texts, least, words_and_pairs)
    context = texts.sparkSession.sparkContext
    known = context.broadcast(pairs)
    phrases = frequent_filter(texts, least, lambda *slice_: longer_phrases(Filter(known.value), *slice_))
    bits = context.broadcast((np.frombuffer(pairs, np.uint8) | np.frombuffer(phrases, np.uint8)).tobytes())

    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = 8 * tasks

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("part", pa.int32()), ("lang", pa.string()), ("phrases", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))])
        frequent = Filter(bits.value)
        trie, text_of, totals = PhraseTrie(), {}, {}

        def written(keep: int = 0) -> pa.RecordBatch:
            runs = defaultdict(list)
            for subtree in trie.spill(keep):
                for ((language, code), *rest), n in subtree:
                    phrase = " ".join(text_of[c] for c in (code, *rest))
                    runs[crc32(phrase.encode()) % parts, language].append((phrase, n))
            return batched(runs)

        def batched(runs: dict[tuple[int, str], list]) -> pa.RecordBatch:
            columns = zip(*((part, language, *zip(*sorted(run))) for (part, language), run in runs.items()))
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in batches:
            for languages, seed, words, joined in _slices(batch):
                for language, n in zip(languages, words.counts().tolist()):
                    totals[language] = totals.get(language, 0) + n
                for length, at, counts in _slice_phrases(seed, words, joined, frequent):
                    codes = words.code[at[:, None] + np.arange(length)].tolist()
                    if length == 1:
                        for (code,), i in zip(codes, at.tolist()):
                            if code not in text_of:
                                text_of[code] = words.data[words.start[i]:words.end[i]].tobytes().decode()
                    for row, phrase, n in zip(words.row[at].tolist(), codes, counts.tolist()):
                        trie.add(((languages[row], phrase[0]), *phrase[1:]), n)
            if trie.size > TRIE_PHRASES:
                yield written(TRIE_PHRASES // 2)
        if trie.size:
            yield written()
        if totals:
            yield batched({(0, language): [(None, n)] for language, n in totals.items()})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches, 2):
            run = pa.table([pa.concat_arrays([r[i].values for r in rows]) for i in (2, 3)], ["phrase", "n"])
            run = run.group_by("phrase").aggregate([("n", "sum")])
            run = run.filter(pc.or_(pc.greater_equal(run["n_sum"], least), pc.is_null(run["phrase"])))
            language = pa.repeat(rows[0][1], len(run))
            yield from pa.table([language, run["phrase"], run["n_sum"]], ["lang", "phrase", "n"]).to_batches()

    return (texts.mapInArrow(count, "part int, lang string, phrases array<string>, counts array<long>").repartition(tasks, "part")
            .sortWithinPartitions("part", "lang").mapInArrow(merge, "lang string, phrase string, n long"))


def _wide(name: str) -> Column:
    """A count whose products do not overflow."""
    return F.col(name).cast("decimal(19,0)")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, contained: int = 80,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to four words of each language that stand together most exclusively.

    A-Z are lower-cased. Phrases lie within a piece of text between the characters
    ``.,;:!?`` and line ends. A phrase that occurs ``a`` times is cut after its first
    k words, whose parts occur ``l`` and ``r`` times in all; its score is the floor
    of 2,000,000 * a / (l + r) at the cut where that is lowest. Phrases that occur
    within a longer one in ``contained`` percent of their places are left out.

    Two passes over the texts mark frequent pairs, then longer phrases made of them,
    in a filter of fixed size. A third one counts only these, in a trie for each
    task that writes out sorted runs, which meet by their whole phrase: a very
    frequent first word does not fall to one task.

    Returns ``lang`` (``und`` if NULL), ``rank``, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` (all words of the language) and ``score``. NULL and empty texts have no
    words; repeated rows count again.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    counts = stored(phrase_counts(texts, least), "phrase-counts")
    totals = counts.filter("phrase IS NULL").select("lang", F.col("n").alias("n"))
    known = counts.filter("phrase IS NOT NULL")
    phrases = known.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ", -1).alias("words")).filter(F.size("words") > 1)

    def part(start: Column | int, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    cut, size = F.col("cut"), F.size("words")
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(1, cut).alias("left"), part(cut + 1, size - cut).alias("right"))
    scored = (cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
              .withColumn("score", F.expr("2000000BD * CAST(a AS DECIMAL(19,0)) DIV (CAST(l AS DECIMAL(19,0)) + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest")))
    longer = phrases.filter(size > 2).withColumn("span", F.explode(F.sequence(F.lit(2), size - 1)))
    longer = longer.withColumn("start", F.explode(F.sequence(F.lit(1), size - F.col("span") + 1)))
    inside = longer.groupBy("lang", part(F.col("start"), F.col("span")).alias("phrase")).agg(F.max("a").alias("within"))
    free = scored.join(inside, ["lang", "phrase"], "left").filter(
        F.col("within").isNull() | (100 * _wide("within") < contained * _wide("a")))
    found = free.select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")
    # The best of each of many shares of a language come first, so that no task ranks all its phrases.
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = (found.withColumn("share", share).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order)))
            .filter(F.col("rank") <= top))
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .filter(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
