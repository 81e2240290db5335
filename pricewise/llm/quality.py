"""Quality rules: text statistics and a learned, readable list of conditions on them."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from pricewise.llm.textops import add_columns, bounded_sample, mix, split_words, text_slices, windows

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "n_lines", "n_distinct_words", "n_upper", "n_digits", "n_marks"]

# Quantities the rules may test: a statistic per unit of another.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "word_length": ("word_chars", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def _flags(chars: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars)] = True
    return out


_SYMBOLS, _MARKS, _DIGITS = _flags(b"#*$%&|<>"), _flags(b"!?;:=_~^@{}[]()"), _flags(b"0123456789")
_UPPER = _flags(bytes(range(65, 91)))
_CONTINUES = _flags(bytes(range(0x80, 0xC0)))
_BLANK = _flags(b" \t\n\x0b\x0c\r")


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns of :data:`STATISTICS`, counted over each whole text.

    ``n_repeat_words`` counts words inside 8-word windows that occur twice or
    more in the text. A null or empty text has zeros everywhere.
    """

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        parts = {name: [] for name in STATISTICS}
        for part in text_slices(batch.column(text)):
            w = split_words(part)
            hashes, at = windows(w, 8)
            hashes = mix(hashes ^ (w.row[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
            order = np.argsort(hashes)
            same = np.zeros(len(order) + 1, bool)
            same[1:-1] = hashes[order][1:] == hashes[order][:-1]
            repeated = at[order[same[1:] | same[:-1]]]
            cover = np.zeros(len(w.code) + 1, np.int64)
            np.add.at(cover, repeated, 1)
            np.add.at(cover, repeated + 8, -1)
            covered = np.cumsum(cover[:-1]) > 0
            lines = [[x for x in t.encode("utf-8", "surrogatepass").split(b"\n") if x and not x.isspace()]
                     for t in part.to_pylist()]
            within = mix(w.code ^ mix(w.row.astype(np.uint64)))
            by_word = np.argsort(within)
            new = np.ones(len(by_word), bool)
            new[1:] = within[by_word][1:] != within[by_word][:-1]
            values = {
                "n_words": w.counts(),
                "word_chars": w.per_row(~_CONTINUES[w.data] & ~_BLANK[w.data]),
                "n_symbols": w.per_row(_SYMBOLS[w.data]),
                "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
                "n_repeat_words": np.bincount(w.row[covered], minlength=w.rows),
                "n_lines": np.array([len(x) for x in lines], np.int64),
                "n_distinct_words": np.bincount(w.row[by_word[new]], minlength=w.rows),
                "n_upper": w.per_row(_UPPER[w.data]),
                "n_digits": w.per_row(_DIGITS[w.data]),
                "n_marks": w.per_row(_MARKS[w.data]),
            }
            for name in STATISTICS:
                parts[name].append(values[name])
        return {name: pa.array(np.concatenate(parts[name]).astype(np.int64)) for name in STATISTICS}

    return add_columns(docs, compute, [StructField(name, LongType()) for name in STATISTICS])


@dataclass(frozen=True)
class Condition:
    quantity: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        value = table[self.quantity]
        return value >= self.threshold if self.above else value < self.threshold

    def column(self) -> Column:
        value = quantity(self.quantity)
        return value >= self.threshold if self.above else value < self.threshold

    def __str__(self) -> str:
        return f"{self.quantity} {'>=' if self.above else '<'} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def quantity(name: str) -> Column:
    top, bottom = RATIOS[name]
    return F.col(top) / F.greatest(F.col(bottom), F.lit(1))


def _covers(rule: Rule, table: dict[str, np.ndarray], n: int) -> np.ndarray:
    return reduce(np.logical_and, (c.holds(table) for c in rule), np.ones(n, bool))


def _best_condition(table: dict[str, np.ndarray], bad: np.ndarray, live: np.ndarray) -> Condition | None:
    """The test that most raises the share of bad rows among the covered ones (FOIL gain)."""
    p, n = (bad & live).sum(), (~bad & live).sum()
    best, found = 1e-9, None
    for name, values in table.items():
        for cut in np.unique(np.quantile(values[live & bad], np.linspace(0, 1, 33))):
            for above in (True, False):
                c = Condition(name, above, float(cut))
                hit = c.holds(table) & live
                p1, n1 = (hit & bad).sum(), (hit & ~bad).sum()
                if p1:
                    gain = p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n)))
                    if gain > best:
                        best, found = gain, c
    return found


def learn_rules(statistics: DataFrame, label: str, key: str = "doc_id", max_rows: int = 20_000,
                max_rules: int = 16, max_conditions: int = 4, min_precision: float = 0.9) -> list[Rule]:
    """Learn an ordered list of rules for rows whose ``label`` is 0.

    Sequential covering: grow a conjunction on two thirds of the labelled rows,
    prune it on the rest, accept it if it rejects bad rows there and at least
    ``min_precision`` of what it rejects is bad, remove what it covers and go on. About ``max_rows``
    labelled rows at most are used, chosen by a hash of ``key``; only their
    statistics leave the executors. Without bad rows the list is empty.
    """
    rows = bounded_sample(statistics.filter(F.col(label).isNotNull()), key, max_rows)
    found = rows.select(F.col(label).cast("int").alias("label"), F.xxhash64(F.col(key)).alias("part"),
                        *[quantity(q).alias(q) for q in RATIOS]).toPandas().sort_values(["part", *RATIOS])
    bad = found["label"].to_numpy() == 0
    grow = found["part"].to_numpy() % 3 != 0
    table = {q: found[q].to_numpy(float) for q in RATIOS}
    left, rules = np.ones(len(bad), bool), []
    while len(rules) < max_rules and (bad & grow & left).sum() >= 3:
        rule: Rule = ()
        while len(rule) < max_conditions:
            live = _covers(rule, table, len(bad)) & grow & left
            if not (live & ~bad).any() or (c := _best_condition(table, bad, live)) is None:
                break
            rule += (c,)

        def precision(r: Rule) -> tuple[float, int]:
            hit = _covers(r, table, len(bad)) & ~grow & left
            return ((hit & bad).sum() + 1) / (hit.sum() + 1.1), int((hit & bad).sum())

        options = [rule[:k] for k in range(1, len(rule) + 1)]
        if not options:
            break
        rule = max(options, key=lambda r: (round(precision(r)[0], 2), precision(r)[1]))
        share, supported = precision(rule)
        if not supported or share < min_precision:
            break
        rules.append(rule)
        left &= ~_covers(rule, table, len(bad))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The rules as one ordered Spark conditional: false at the first that holds, else true."""
    out = None
    for rule in rules:
        test = reduce(lambda a, b: a & b, (c.column() for c in rule))
        out = F.when(test, False) if out is None else out.when(test, False)
    return F.lit(True) if out is None else out.otherwise(True)
