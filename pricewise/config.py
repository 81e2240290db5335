"""Business thresholds and defaults, gathered in one frozen object.

Every rule that classifies a price, a SKU or an advertising signal reads its
limits from a :class:`Thresholds` instance, so a team can tune a rule without
touching operator code. The defaults are the values the reports were defined
with.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Thresholds:
    # Trailing analysis window, in calendar days (the window end counts).
    window_days: int = 60
    # Marketplace and SKU qualification: enough selling days and units.
    qualify_min_days: int = 30
    qualify_min_units: int = 40
    # Dashboard price points: effective needs more than this many units ...
    dashboard_effective_min_units: int = 20
    # ... and a demand confidence of at least this much (as a fraction).
    dashboard_effective_min_confidence_pct: int = 50
    # A modeling point also needs this share of the SKU's units.
    dashboard_modeling_min_share: float = 0.05
    # Workspace price points (ad-aware): effective and modeling rules.
    workspace_effective_min_days: int = 3
    workspace_effective_min_units: int = 10
    workspace_effective_min_confidence_pct: int = 30
    workspace_modeling_min_days: int = 7
    workspace_modeling_min_units: int = 20
    workspace_modeling_min_confidence_pct: int = 50
    # Evidence scores: days and units at which the score saturates.
    evidence_full_days: int = 60
    evidence_full_units: int = 300
    # Benchmark estimate when no demand model exists: share of revenue.
    benchmark_share: float = 0.25
    # Price grid: smallest step, and the step as a fraction of the mid price.
    grid_min_step: float = 0.10
    grid_step_fraction: float = 0.01
    # Price grid: how far beyond an edge price the grid may reach (fraction).
    grid_edge_extension: float = 0.10
    # Advertising target: spend as a share of sales, and the ROAS cap/haircut.
    target_tacos: float = 0.08
    roas_cap: float = 5.0
    roas_haircut: float = 0.5
    # Advertising signals: efficient enough to scale, on some evidence (any of the three) ...
    scale_min_roas: float = 5.0
    scale_max_tacos: float = 0.05
    scale_min_spend: float = 50.0
    scale_min_clicks: int = 20
    scale_min_units: int = 3
    # ... inefficient at a noticeable spend ...
    inefficient_max_roas: float = 2.0
    inefficient_min_spend: float = 100.0
    # ... or healthy; more spend is advised from this ROAS on, too.
    healthy_min_roas: float = 3.0
    healthy_max_tacos: float = 0.10

    def __post_init__(self) -> None:
        if self.window_days < 1:
            raise ValueError("window_days must be at least 1")
        for name in ("dashboard_effective_min_confidence_pct",
                     "workspace_effective_min_confidence_pct",
                     "workspace_modeling_min_confidence_pct"):
            value = getattr(self, name)
            if not 0 <= value <= 100:
                raise ValueError(f"{name} must lie in [0, 100]")


DEFAULT_THRESHOLDS = Thresholds()

# The reporting date the runnable reports use when none is given: the close of
# the reporting period the sample tables cover. Jobs take as_of explicitly.
DEFAULT_AS_OF = _dt.date(2025, 12, 31)


def as_date(value) -> _dt.date:
    """Accept a date, a datetime or an ISO string and return a date."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def stamp_after(as_of) -> _dt.datetime:
    """Midnight UTC at the start of the day after ``as_of``: a run's stamp."""
    day = as_date(as_of) + _dt.timedelta(days=1)
    return _dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc)
