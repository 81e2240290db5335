"""Small column expressions used throughout the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Division never raises on zero: a ratio is NULL when its
divisor is zero (or, for the ``*_pos`` variants, not positive).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewise.sources.schemas import MONEY_SUM

DOUBLE = T.DoubleType()
EXACT = T.DecimalType(38, 0)


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dbl(c) -> Column:
    return col(c).cast(DOUBLE)


def div(a, b) -> Column:
    """``a / b`` as a double, NULL when ``b`` is zero or NULL."""
    b = dbl(b)
    return F.when(b != 0, dbl(a) / b)


def div_pos(a, b) -> Column:
    """``a / b`` as a double, NULL unless ``b`` is positive."""
    b = dbl(b)
    return F.when(b > 0, dbl(a) / b)


def money_sum(c) -> Column:
    """Exact sum of a money column as decimal(38,2)."""
    return F.sum(col(c)).cast(MONEY_SUM)


def confidence(n_days, mean_units, stddev_units) -> Column:
    """Demand stability of one price: 1 − stddev / mean, clamped to [0, 1].

    Zero when the price was seen on fewer than two days or its mean daily
    units are NULL or 0.
    """
    m = dbl(mean_units)
    raw = F.lit(1.0) - dbl(stddev_units) / m
    return (F.when((col(n_days) < 2) | m.isNull() | (m == 0), F.lit(0.0))
            .otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), raw))))


def confidence_at_least(n_days, n_rows, units_sum, units_sq_sum, pct: int) -> Column:
    """Exact test of ``confidence >= pct / 100``, decided in integers.

    With ``n`` rows, ``S`` = Σunits and ``Q`` = Σunits², the sample variance is
    (nQ − S²) / (n(n − 1)) and the mean S / n, so for S > 0
    ``1 − sd / mean >= t``  ⇔  ``100² n (nQ − S²) <= (100 − 100t)² (n − 1) S²``.
    A negative mean clamps the confidence to 1. Floating point would misjudge
    prices that sit exactly on the threshold.
    """
    n = col(n_rows).cast(EXACT)
    s = col(units_sum).cast(EXACT)
    q = col(units_sq_sum).cast(EXACT)
    keep = 100 - int(pct)
    lhs = F.lit(10000).cast(EXACT) * n * (n * q - s * s)
    rhs = F.lit(keep * keep).cast(EXACT) * (n - 1) * s * s
    if pct <= 0:
        return (col(n_days) >= 0)
    return ((col(n_days) >= 2) & s.isNotNull() & (s != 0) &
            ((s < 0) | (lhs <= rhs)))


def top_one(order: list[Column], payload: dict[str, Column]) -> tuple[Column, list[str]]:
    """Aggregate that keeps the payload of the row with the greatest ``order``.

    ``order`` is compared left to right; NULL sorts lowest, so a NULL metric
    loses to any value. Returns the aggregate column (a struct) and the
    payload names. As an aggregate it combines map-side, so one very large
    group never has to be sorted in a single task.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [c.alias(name) for name, c in payload.items()]
    return F.max(F.struct(*fields)), list(payload)


def unpack(struct_col: str, names: list[str]) -> list[Column]:
    return [F.col(f"{struct_col}.{n}").alias(n) for n in names]


def round6(c) -> Column:
    """Metric rounded to 6 places before comparing, so float noise in equal
    values does not decide a ranking."""
    return F.round(dbl(c), 6)


def stable_sum(c) -> Column:
    """Sum of a double column that does not depend on row order.

    Floating-point addition is not associative, so a plain sum can change
    in its last bits with the partitioning; summing in a wide decimal (9
    places) and converting back gives the same total on every run.
    """
    return F.sum(col(c).cast("decimal(38,9)")).cast(DOUBLE)


def exact_stddev(n, s, q) -> Column:
    """Sample standard deviation from exact integer count, sum and sum of
    squares: sqrt((nQ − S²) / (n(n − 1))), NULL below two values."""
    n_, s_, q_ = col(n).cast(EXACT), col(s).cast(EXACT), col(q).cast(EXACT)
    var = (n_ * q_ - s_ * s_).cast(DOUBLE) / (n_ * (n_ - 1)).cast(DOUBLE)
    return F.when(col(n) >= 2, F.sqrt(F.greatest(var, F.lit(0.0))))


def exact_ratio4(a: str, b: str) -> Column:
    """Decimal ``a / b`` rounded half away from zero to 4 places; NULL on 0."""
    num = F.col(a).cast("decimal(24,6)")
    den = F.col(b).cast("decimal(24,6)")
    return F.when(den != 0, F.round(num / den, 4).cast(DOUBLE))


def day_bits(date_col: str, window_days: int) -> dict[str, Column]:
    """One bit per day of a trailing window, to be combined with ``bit_or``; see :func:`days_of`.

    Days of one window never share a bit, so distinct days are counted in fixed-size
    buffers, without a shuffle of their own.
    """
    words = -(-window_days // 64)
    place = F.pmod(F.unix_date(date_col), F.lit(64 * words))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(place, F.lit(64)))
    return {f"_days_{i}": F.when(F.floor(place / 64) == i, bit) for i in range(words)}


def days_of(bits: dict[str, Column]) -> Column:
    """The number of distinct days in combined :func:`day_bits`."""
    return sum((F.bit_count(F.coalesce(name, F.lit(0).cast("bigint"))) for name in bits), F.lit(0)).cast("bigint")
