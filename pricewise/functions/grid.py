"""Trial price grid, computed exactly in integer cents.

A curve with lowest and highest modeling prices ``lo`` and ``hi`` gets ``n``
evenly spaced trial prices: above ``hi`` when the best observed price is the
highest one, below ``lo`` when it is the lowest one, otherwise between them.
Each raw price is snapped to a step of ``max(0.10, 1% of the mid price)`` and
rounded half away from zero to cents.

Working in cents keeps half-way cases exact. With ``m = n + 1`` and
``Z = max(2000, lo + hi)`` (cents), the step in cents is ``Z / 200`` and the
snapped multiple of the step for trial ``i`` is ``k = round(20 N / (m Z))``,
where ``N`` is ``hi (10m + i)`` above, ``lo (9m + i)`` below and
``10 (lo m + (hi − lo) i)`` between. The price in cents is
``round(k Z / 200)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewise.sources.schemas import MONEY

ABOVE, BELOW, BETWEEN = "above", "below", "between"


def candidate_count(points) -> Column:
    """5 trial prices for two modeling points, 7 for three, 9 for more."""
    p = F.col(points) if isinstance(points, str) else points
    return F.when(p <= 2, F.lit(5)).when(p == 3, F.lit(7)).otherwise(F.lit(9)).cast("int")


def price_step(lo, hi, min_step: float = 0.10, fraction: float = 0.01) -> Column:
    lo = F.col(lo) if isinstance(lo, str) else lo
    hi = F.col(hi) if isinstance(hi, str) else hi
    return F.greatest(F.lit(min_step), F.lit(fraction) * (lo + hi).cast("double") / 2)


def explode_grid(df: DataFrame, lo: str, hi: str, n: str, grid_range: Column) -> DataFrame:
    """Add ``candidate_price`` (one row per distinct positive trial price).

    ``grid_range`` must evaluate to 'above', 'below' or 'between'. The input
    keeps all its columns; rows are multiplied by at most ``n``.
    """
    lo_c = (F.col(lo) * 100).cast("long")
    hi_c = (F.col(hi) * 100).cast("long")
    m = F.col(n).cast("long") + 1
    z = F.greatest(F.lit(2000).cast("long"), lo_c + hi_c)
    i = F.col("_grid_i").cast("long")
    big_n = (F.when(F.col("grid_range") == ABOVE, hi_c * (m * 10 + i))
             .when(F.col("grid_range") == BELOW, lo_c * (m * 9 + i))
             .otherwise((lo_c * m + (hi_c - lo_c) * i) * 10))
    # round-half-up of 20N/(mZ) for N >= 0, via floor((40N + mZ) / (2mZ)).
    k = F.floor((big_n * 40 + m * z) / (m * z * 2)).cast("long")
    cents = F.floor((k * z + 100) / 200).cast("long")
    out = (df.withColumn("grid_range", grid_range)
             .withColumn("_grid_i", F.explode(F.sequence(F.lit(1), F.col(n).cast("int"))))
             .withColumn("_cents", cents)
             .drop("_grid_i")
             .filter(F.col("_cents") > 0)
             .withColumn("candidate_price", (F.col("_cents").cast(T.DecimalType(20, 0)) / 100).cast(MONEY))
             .drop("_cents"))
    return out
