"""The gloom index, its mood labels, and the two policies for cleaning its input features."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from gloomcast.functions.numeric import clamp, round_half_even, round_half_up
from gloomcast.schemas import UNIT_INTERVAL_FEATURES


@dataclass(frozen=True)
class WeatherWeights:
    """Contributions of rain, 100% cloud cover and 100% humidity to the gloom index multiplier."""

    rain: float = 0.3
    clouds: float = 0.2
    humidity: float = 0.1


@dataclass(frozen=True)
class MoodScale:
    """Bin edges for the gloom index, with labels ordered from happiest to gloomiest.

    A value on an edge falls in the lower bin with ``closed="right"``, the upper with ``"left"``.
    """

    edges: tuple[float, ...] = (0.3, 0.6, 0.9, 1.2)
    labels: tuple[str, ...] = (
        "Happy & Sunny",
        "Slightly Melancholic",
        "Moderately Sad",
        "Quite Depressed",
        "Deeply Depressed",
    )
    closed: Literal["right", "left"] = "right"

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.edges) + 1:
            raise ValueError("a scale needs one more label than it has edges")
        if list(self.edges) != sorted(set(self.edges)):
            raise ValueError("the edges of a scale must ascend")
        if self.closed not in ("right", "left"):
            raise ValueError("a scale is closed on the 'right' or on the 'left'")


@dataclass(frozen=True)
class ScoringPolicy:
    """Scoring configuration: feature cleaning, weights, labels and rounding mode."""

    filled: tuple[str, ...]
    fill_value: float
    clamped: bool
    rounding: Callable[[Column, int], Column]
    scale: MoodScale = MoodScale()
    weights: WeatherWeights = WeatherWeights()
    decimals: int = 4

    def clean(self, feature: str, value: Column) -> Column:
        """Impute and optionally clamp an audio feature. Features not in ``filled`` pass through."""
        if feature not in self.filled:
            return value
        value = coalesce(value, lit(self.fill_value))
        return clamp(value) if self.clamped else value

    def rounded(self, value: Column) -> Column:
        return self.rounding(value, self.decimals)


# Impute missing features with 0 and clamp features to [0, 1].
STANDARD_POLICY = ScoringPolicy(
    filled=UNIT_INTERVAL_FEATURES,
    fill_value=0.0,
    clamped=True,
    rounding=round_half_even,
)

# Impute missing mood features with the midpoint and leave measured values unclamped.
NEUTRAL_POLICY = ScoringPolicy(
    filled=("danceability", "energy", "valence"),
    fill_value=0.5,
    clamped=False,
    rounding=round_half_up,
    scale=MoodScale(closed="left"),
)


def gloom_index(valence: Column, weights: WeatherWeights = WeatherWeights()) -> Column:
    """Compute the gloom index: ``1 - valence`` times a multiplier from the row's weather columns.

    A null rain flag counts as no rain; null cloud cover or humidity makes the index null.
    """
    rain = when(col("is_rainy"), float(weights.rain)).otherwise(0.0)
    clouds = col("clouds_avg") / 100 * weights.clouds
    humidity = col("humidity_avg") / 100 * weights.humidity
    return (1 - valence) * (1 + rain + clouds + humidity)


def mood_label(index: Column, scale: MoodScale = MoodScale()) -> Column:
    """Map a gloom index value to its mood label, preserving nulls."""
    label_expr = when(index.isNull(), lit(None))
    for edge, label in zip(scale.edges, scale.labels):
        label_expr = label_expr.when(
            index <= edge if scale.closed == "right" else index < edge, label
        )
    return label_expr.otherwise(scale.labels[-1])
