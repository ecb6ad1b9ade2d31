"""Scoring and position sizing configuration. All values are heuristics and are not fitted to data."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from dataclasses import dataclass

# Signal labels, from the highest score to the lowest.
STEALTH_ACCUMULATION = "STEALTH_ACCUMULATION"
ACCUMULATION = "ACCUMULATION"
NEUTRAL = "NEUTRAL"
DISTRIBUTION = "DISTRIBUTION"

# Sizing caveats, in order of precedence.
INSUFFICIENT_SAMPLE = "INSUFFICIENT_SAMPLE"
NO_EDGE = "NO_EDGE"
HIGH_VOLATILITY = "HIGH_VOLATILITY"
OK = "OK"

# Exports exclude records before this date.
HISTORY_START = dt.date(2024, 2, 1)

# Minimum mean daily traded value, in rupiah, for a ticker to count as highly liquid.
HIGH_LIQUIDITY = 5_000_000_000


@dataclass(frozen=True)
class ScoreConfig:
    """Weights and thresholds for combining four daily factor ranks into a labelled score.

    ``weights`` are in factor order: buying strength, conviction, persistence and price
    stability. ``min_value`` is the minimum liquidity, in rupiah traded per day.
    """

    weights: Sequence[float] = (0.40, 0.25, 0.20, 0.15)
    min_value: float = 1_000_000_000
    stealth_from: float = 85
    accumulation_from: float = 70
    distribution_up_to: float = 15

    def __post_init__(self) -> None:
        if (
            len(self.weights) != 4
            or min(self.weights) < 0
            or not math.isclose(sum(self.weights), 1)
        ):
            raise ValueError(
                f"weights must be four non-negative shares that add up to 1, not {self.weights}"
            )
        if not self.distribution_up_to < self.accumulation_from <= self.stealth_from:
            raise ValueError(
                "label cuts must rise from distribution through accumulation to stealth"
            )


@dataclass(frozen=True)
class SizingConfig:
    """Parameters for converting a measured edge into a portfolio weight.

    The weight is ``kelly_share`` of the full Kelly fraction. It is multiplied by ``haircut`` for
    fewer than ``thin_sample`` observations, again for a daily volatility above ``max_volatility``,
    and then capped at ``max_weight``. Samples smaller than ``min_sample`` are flagged with a caveat.
    """

    kelly_share: float = 0.25
    max_weight: float = 0.10
    haircut: float = 0.5
    thin_sample: int = 100
    min_sample: int = 50
    max_volatility: float = 0.05

    def __post_init__(self) -> None:
        for name in ("kelly_share", "max_weight", "haircut"):
            if not 0 <= getattr(self, name) <= 1:
                raise ValueError(f"{name} must lie between 0 and 1")


DEFAULT_SCORING = ScoreConfig()
DEFAULT_SIZING = SizingConfig()
