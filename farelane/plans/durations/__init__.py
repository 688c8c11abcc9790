"""Fit ride duration models and use them to score rides and requests."""

from farelane.plans.durations.comparison import compare_duration_models
from farelane.plans.durations.fitting import (
    duration_line_statistics,
    duration_quadratic_trend,
    fit_duration_isotonic,
    fit_duration_line,
)
from farelane.plans.durations.scoring import (
    score_duration_requests,
    score_durations,
    score_durations_in_python,
)

__all__ = [
    "compare_duration_models",
    "duration_line_statistics",
    "duration_quadratic_trend",
    "fit_duration_isotonic",
    "fit_duration_line",
    "score_duration_requests",
    "score_durations",
    "score_durations_in_python",
]
