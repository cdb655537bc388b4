"""Review scoring configuration: category names, thresholds and points per rule.

Review priority ranks transactions for analysts. It is not a fraud classification, and rules must
not use the historical label.
"""

from __future__ import annotations

from dataclasses import dataclass

# Category values, in display order.
PRIORITIES = ("High", "Medium", "Low")
TIME_SEGMENTS = ("Morning", "Afternoon", "Evening", "Night")
TIME_WINDOWS = ("Business Hours", "Off Hours")
AMOUNT_RANGES = ("Very Low", "Low", "Medium", "High", "Very High")

# Allowed values for each categorical column in the Gold layer.
CATEGORIES = {
    "review_priority": PRIORITIES,
    "time_segment": TIME_SEGMENTS,
    "time_window": TIME_WINDOWS,
    "amount_range": AMOUNT_RANGES,
}


@dataclass(frozen=True)
class ScoreRule:
    """A review scoring rule. ``condition`` is a SQL predicate over the Silver columns."""

    reason: str
    points: int
    condition: str


_EXTREME_AMOUNT_CONDITION = "amount_bucket IN ('Very Low', 'Very High')"

# Rule order determines the order in which reasons are listed.
SCORE_RULES = (
    ScoreRule("Rapid repeated transaction", 3, "rapid_repeat_flag"),
    ScoreRule(
        "Repeated anonymized feature pattern", 2, "repeated_anonymized_pattern_flag"
    ),
    ScoreRule("Extreme amount bucket", 2, _EXTREME_AMOUNT_CONDITION),
    ScoreRule("Amount outlier", 1, "amount_outlier_flag"),
    ScoreRule(
        "Night-time context paired with extreme amount",
        1,
        f"{_EXTREME_AMOUNT_CONDITION} AND time_of_day = 'Night'",
    ),
    ScoreRule(
        "Rapid repeat during business hours",
        1,
        "rapid_repeat_flag AND time_band = 'Business Hours'",
    ),
)
NO_REASON = "No review indicators"


@dataclass(frozen=True)
class ScoringConfig:
    """Parameters for review scoring. Hour ranges and time windows are inclusive at both ends."""

    time_zero: str = "2026-08-01 00:00:00"
    morning_hours: tuple[int, int] = (5, 11)
    afternoon_hours: tuple[int, int] = (12, 16)
    evening_hours: tuple[int, int] = (17, 20)
    business_hours: tuple[int, int] = (9, 17)
    amount_edges: tuple[int, int, int, int] = (10, 50, 100, 500)
    outlier_z_score: float = 3.0
    rapid_repeat_seconds: int = 10
    pattern_seconds: int = 300
    score_rules: tuple[ScoreRule, ...] = SCORE_RULES
    high_priority_score: int = 5
    medium_priority_score: int = 3


DEFAULT_SCORING_CONFIG = ScoringConfig()
