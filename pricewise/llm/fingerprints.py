"""Document fingerprints: homomorphic multiset hashes of a text's paragraphs.

A fingerprint is a wide vector. Every paragraph is hashed to a vector, and a
text's fingerprint is the sum over its paragraphs modulo powers of two. So the
order of paragraphs does not matter, and one can be added or removed without
reading the rest (:func:`combined`, :func:`without`). The first components add
up hashes of whole paragraphs and tell equal texts from different ones; the
others add up signs of the paragraph's word triples, so that the distance of two
fingerprints estimates how much the texts differ.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT = 4  # components that add up paragraph hashes modulo 2**32
SIGNS = 24  # components of two 32-bit counters each: word triples whose hash has a certain bit
_LOW = 0xFFFFFFFF
_PAIR = 0x1_0000_0001


def fingerprints(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """One row per distinct combination of ``keys`` and text.

    Adds ``sha256`` (lower-case hex of the text in UTF-8), ``n_chars``,
    ``vector`` (the components) and ``fingerprint`` (the vector as hex). A null
    text counts as empty. Repeated rows give one row, with the fingerprint of a
    single copy. Texts are reduced where they are read: one vector per document
    and task is shuffled.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    paragraphs = docs.select(*keys, F.sha2(value.cast("binary"), 256).alias("sha256"),
                             F.length(value).cast("long").alias("n_chars"),
                             F.posexplode(F.split(value, "\n")).alias("paragraph_no", "paragraph"))
    lists = paragraphs.select(*keys, "sha256", "n_chars", "paragraph_no",
                              # The seed comes first: behind the text, both would follow from one hash of it.
                              F.xxhash64(F.lit(1), "paragraph").alias("first"),
                              F.xxhash64(F.lit(2), "paragraph").alias("second"),
                              F.split("paragraph", " ").alias("words"))
    triples = F.transform("words", lambda word, i: F.xxhash64(
        word, F.get("words", i + 1), F.get("words", i + 2)))
    rows = lists.select(*keys, "sha256", "n_chars", "paragraph_no", "first", "second",
                        F.posexplode(triples).alias("word_no", "code"))

    once = F.col("word_no") == 0
    exact = [F.when(once, part).otherwise(0) for h in ("first", "second")
             for part in (F.col(h).bitwiseAND(_LOW), F.shiftrightunsigned(F.col(h), 32))]
    signs = [F.shiftrightunsigned(F.col("code"), k).bitwiseAND(_PAIR) for k in range(SIGNS)]
    parts = [*exact, F.lit(1).cast("long"), *signs]
    sums = rows.groupBy(*keys, "sha256", "n_chars").agg(
        F.sum(F.when(once & (F.col("paragraph_no") == 0), 1).otherwise(0)).alias("copies"),
        *[F.sum(p).alias(f"c{i}") for i, p in enumerate(parts)])
    single = [F.expr(f"c{i} div copies") for i in range(len(parts))]
    vector = F.array(*[c.bitwiseAND(_LOW) if i < EXACT else c for i, c in enumerate(single)])
    return sums.select(*keys, "sha256", "n_chars", vector.alias("vector")).withColumn("fingerprint", as_hex(F.col("vector")))


def as_hex(vector: Column) -> Column:
    """The components in order, 16 hex digits each."""
    return F.lower(F.concat_ws("", F.transform(vector, lambda c: F.lpad(F.hex(c), 16, "0"))))


def _per_component(a: Column, b: Column, sign: int) -> Column:
    size = EXACT + 1 + SIGNS
    return F.array(*[(a[i] + sign * b[i]).bitwiseAND(_LOW) if i < EXACT else a[i] + sign * b[i] for i in range(size)])


def combined(a: Column, b: Column) -> Column:
    """Vector of a text made of the paragraphs of two texts."""
    return _per_component(a, b, 1)


def without(a: Column, b: Column) -> Column:
    """Vector of the text that is left when the paragraphs of ``b`` are taken from ``a``."""
    return _per_component(a, b, -1)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of word triples that two texts have in common, from 0 to 1.

    1 for equal texts. Otherwise one minus the squared distance of the sign
    sums over the squared lengths of both; the standard error is about
    ``1 / sqrt(2 * SIGNS)``. Null when either vector is null.
    """
    count = EXACT

    def sums(v: Column) -> Column:
        pairs = F.slice(v, count + 2, SIGNS)
        halves = F.concat(F.transform(pairs, lambda x: x.bitwiseAND(_LOW)),
                          F.transform(pairs, lambda x: F.shiftrightunsigned(x, 32)))
        return F.transform(halves, lambda x: (2 * x - v[count]).cast("double"))

    def energy(v: Column) -> Column:
        return F.aggregate(v, F.lit(0.0), lambda total, x: total + x * x)

    both = energy(sums(a)) + energy(sums(b))
    apart = energy(F.zip_with(sums(a), sums(b), lambda x, y: x - y))
    same = reduce(lambda x, y: x & y, (a[i] == b[i] for i in range(EXACT)))
    return F.when(same, 1.0).otherwise(F.greatest(F.lit(0.0), 1 - apart / F.greatest(both, F.lit(1.0))))
