"""The integer-cents price grid equals an exact decimal computation of the
rule, over many random price ranges (a brute-force check)."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from pricewise.functions import grid

CENT = Decimal("0.01")


def exact_grid(lo: Decimal, hi: Decimal, n: int, rng: str) -> list[Decimal]:
    step = max(Decimal("0.10"), Decimal("0.01") * (lo + hi) / 2)
    a, b = {"above": (hi, hi * Decimal("1.10")), "below": (lo * Decimal("0.90"), lo),
            "between": (lo, hi)}[rng]
    out = set()
    for i in range(1, n + 1):
        raw = a + (b - a) * i / (n + 1)
        k = (raw / step).quantize(Decimal(1), rounding=ROUND_HALF_UP)
        price = (k * step).quantize(CENT, rounding=ROUND_HALF_UP)
        if price > 0:
            out.add(price)
    return sorted(out)


def test_grid_matches_exact_decimal_rule(spark):
    rnd = random.Random(7)
    cases = []
    for case in range(400):
        lo = rnd.randint(1, 20000)
        hi = lo + rnd.choice([0, 1, 2, 5, 37, rnd.randint(0, 30000)])
        cases.append((case, Decimal(lo) / 100, Decimal(hi) / 100, rnd.choice([5, 7, 9]),
                      rnd.choice(["above", "below", "between"])))
    df = spark.createDataFrame(cases, "case int, lo decimal(10,2), hi decimal(10,2), n int, rng string")
    got = {}
    for r in grid.explode_grid(df, "lo", "hi", "n", F.col("rng")).collect():
        got.setdefault(r.case, set()).add(r.candidate_price)
    for case, lo, hi, n, rng in cases:
        assert sorted(got.get(case, set())) == exact_grid(lo, hi, n, rng), (lo, hi, n, rng)
